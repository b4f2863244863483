"""Running Python over text columns in Arrow batches."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

import orderlens

_SENT_TO: set[str] = set()

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_session(spark: SparkSession) -> None:
    """Give the executors this library and limit the batches that Python gets.

    Executors need not have the library installed: Spark's driver packs it once
    per application and serves the archive itself, so no executor reads the
    driver's folders. Batches are limited to 8 MB unless the session has a
    limit of its own; a number of rows alone says little about texts.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, str(8 << 20))
    package, context = Path(orderlens.__file__).parent, spark.sparkContext
    if context.applicationId not in _SENT_TO and package.is_dir():
        target = Path(tempfile.mkdtemp(prefix="orderlens-")) / "orderlens"
        context.addPyFile(shutil.make_archive(str(target), "zip", package.parent, package.name))
        _SENT_TO.add(context.applicationId)


def schema_of(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)


def utf8(column: pa.Array) -> Iterator[bytes | None]:
    """The values of a string column as UTF-8 bytes, without decoding them."""
    return (value.as_py() for value in column.cast(pa.binary()))


def append_columns(df: DataFrame, ddl: str, inputs: list[str], compute: Callable[..., list]) -> DataFrame:
    """Append the columns declared in ``ddl``, computed batch by batch.

    ``compute`` gets the Arrow arrays of the ``inputs`` columns and returns
    one sequence of values per new column. A column of ``df`` that has the
    name of a new one (in any case) is replaced.
    """
    prepare_session(df.sparkSession)
    added = schema_of(ddl)
    taken = {name.lower() for name in added.names}
    kept = [f for f in df.schema.fields if f.name.lower() not in taken]
    new_fields = list(to_arrow_schema(added))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = compute(*[batch.column(c) for c in inputs])
            old = [batch.column(f.name) for f in kept]
            new = [v if isinstance(v, pa.Array) else pa.array(v, f.type) for v, f in zip(values, new_fields)]
            yield pa.RecordBatch.from_arrays(old + new, names=[f.name for f in kept] + added.names)

    return df.mapInArrow(run, T.StructType(kept + added.fields))


def text_and_rest(docs: DataFrame, text: str) -> DataFrame:
    """``(rest, text)``: the text column beside a struct of all others, whose names then can't clash."""
    others = [F.col(c) for c in docs.columns if c != text]
    return docs.select(F.struct(F.lit(0).alias("_"), *others).alias("rest"), F.col(text).cast("string").alias("text"))


def joined_again(work: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """The columns of ``docs`` from ``rest`` and ``text``."""
    return work.select(*[F.col("text").alias(c) if c == text else F.col("rest").getField(c).alias(c) for c in docs.columns])
