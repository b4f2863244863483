"""Headed CSV extracts with declared types.

Writing: one folder of headed UTF-8 CSV files per table, columns in table
order, no index column, null as an empty unquoted field, text quoted only
when it holds a comma, quote or line break, and leading or trailing spaces
kept. Timestamps are written as ``yyyy-MM-dd HH:mm:ss`` with a fraction only
when it is non-zero, and money with two places.

Quotes inside text are doubled.

Reading: a bare date is its midnight; the declared schema is applied (never inferred), an unquoted empty
field is null, and a record that does not fit the types fails the load
(``FAILFAST``) instead of turning into nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

READ_OPTIONS = {
    "header": "true",
    "mode": "FAILFAST",
    # The header must name the declared columns in order.
    "enforceSchema": "false",
    "escape": '"',
    "encoding": "UTF-8",
    # An unquoted empty field is null and a quoted one ("") the empty string.
    # The parser hands Spark its nullValue for unquoted empty fields, and
    # Spark turns any field equal to nullValue into null, so nullValue must
    # be a marker no extract contains rather than the empty string.
    "nullValue": "\u0000",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd[ HH:mm:ss[.SSSSSS]]",
}

WRITE_OPTIONS = {
    "escape": '"',
    "header": "true",
    "encoding": "UTF-8",
    "nullValue": "",
    "emptyValue": '""',
    "quoteAll": "false",
    # One task has to read a whole file if text in it has line breaks.
    "maxRecordsPerFile": "1000000",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _one_line_each(spark: SparkSession, path: str) -> bool:
    """Whether every record stands on a line of its own.

    The first line of a record that goes on has an opening quote without its
    end, so an odd number of quotes. They are counted only where a line has any.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    return spark.read.text(path).where(F.contains("value", F.lit('"')) & (quotes % 2 == 1)).isEmpty()


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder (or file) of headed CSV with the declared schema.

    Every field is parsed whatever a query needs, so that a malformed record
    fails a mere count too: the condition always holds but needs all columns.
    A large file is read by many tasks, unless text in it has line breaks:
    only a reader from the start can then tell where a record begins.
    """
    lasting = {"multiLine": str(not _one_line_each(spark, path)).lower()}
    table = spark.read.options(**READ_OPTIONS, **lasting).schema(schema).csv(path)
    return table.where(F.xxhash64(*table.columns) >= F.lit(-(2**63)))


def _text_column(field: T.StructField):
    c = F.col(field.name)
    if isinstance(field.dataType, (T.TimestampNTZType, T.TimestampType)):
        # Casting to text prints the fraction only when it is non-zero.
        return c.cast("string").alias(field.name)
    return c


def write_csv_table(df: DataFrame, path: str, mode: str = "overwrite") -> int:
    """Write ``df`` as a folder of headed CSV files; returns the records written.

    The count is observed while the rows stream into the writer, so the
    table is not scanned twice.
    """
    observation = Observation(f"csv_rows_{abs(hash(path))}")
    out = df.select(*[_text_column(f) for f in df.schema.fields]).observe(
        observation, F.count(F.lit(1)).alias("rows")
    )
    out.write.mode(mode).options(**WRITE_OPTIONS).csv(path)
    return int(observation.get["rows"])
