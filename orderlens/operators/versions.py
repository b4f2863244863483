"""Order versions: keep the current row per order id, and merge export
versions into the orders table.

The winner of each order id is the greatest candidate under one total order,
``(updated_ts, source_exported_ts, source_export_file, source_line_no, the
remaining order columns in table order)`` with null lowest. Stored rows carry
null export coordinates, so on equal ``updated_ts`` an export beats a stored
row, and exports compare by export time, file and line. The merged table
keeps those coordinates, so applying export files one at a time, in any
order, or twice gives the same table as applying them together. The merge is
a single ``max`` aggregate per order id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.schemas import ORDER_COLUMNS

PROVENANCE_COLUMNS = ["source_exported_ts", "source_export_file", "source_line_no"]
MERGED_COLUMNS = ORDER_COLUMNS + PROVENANCE_COLUMNS

_TIE_BREAK = [c for c in ORDER_COLUMNS if c not in ("order_id", "updated_ts")]


def _with_provenance(rows: DataFrame) -> DataFrame:
    present = set(rows.columns)
    extra = [
        F.col(c) if c in present else F.lit(None).cast(t).alias(c)
        for c, t in zip(PROVENANCE_COLUMNS, ["timestamp_ntz", "string", "bigint"])
    ]
    return rows.select(*ORDER_COLUMNS, *extra)


def _greatest(candidates: DataFrame, *keys: str) -> DataFrame:
    """The greatest candidate per combination of ``keys``, which include the order id."""
    rank = F.struct(*[c for c in ("updated_ts", *PROVENANCE_COLUMNS, *_TIE_BREAK) if c not in keys])
    # Partitioned first, all versions of an order are sorted and combined once.
    best = _with_provenance(candidates).repartition("order_id").groupBy(*keys).agg(F.max(rank).alias("_best"))
    return best.select(*[F.col(c if c in keys else f"_best.{c}").alias(c) for c in MERGED_COLUMNS])


def latest_versions(candidates: DataFrame) -> DataFrame:
    """One row per order id: the greatest candidate (see module docs).

    ``candidates`` holds the order columns and, optionally, the provenance
    columns; the result has both, in ``MERGED_COLUMNS`` order.
    """
    return _greatest(candidates, "order_id")


def order_version_history(orders: DataFrame, valid_exports: DataFrame) -> DataFrame:
    """Every version of each order, one per ``updated_ts``, numbered from 1.

    A version holds from its ``updated_ts`` up to, but not including,
    ``valid_to``; the one with a null ``valid_to`` is the current one. Stored
    and exported versions with the same ``updated_ts`` compete as in a merge.
    """
    versions = _greatest(_with_provenance(orders).unionByName(export_candidates(valid_exports)), "order_id", "updated_ts")
    in_time = Window.partitionBy("order_id").orderBy("updated_ts")
    return versions.select(
        *ORDER_COLUMNS,
        F.row_number().over(in_time).cast("bigint").alias("version_no"),
        F.lead("updated_ts").over(in_time).alias("valid_to"),
    )


def deduplicate_orders(orders: DataFrame) -> DataFrame:
    """One current row per order id, the 14 order columns unchanged."""
    return latest_versions(orders.select(*ORDER_COLUMNS)).select(*ORDER_COLUMNS)


def export_candidates(valid_exports: DataFrame) -> DataFrame:
    """Valid export rows as merge candidates carrying their coordinates."""
    return valid_exports.select(
        *ORDER_COLUMNS,
        F.col("exported_ts").alias("source_exported_ts"),
        F.col("export_file").alias("source_export_file"),
        F.col("line_no").alias("source_line_no"),
    )


def merge_exports(current: DataFrame, valid_exports: DataFrame) -> DataFrame:
    """The orders table after applying export rows; keeps provenance columns.

    ``current`` is either the raw orders table or an earlier merge result.
    """
    return latest_versions(_with_provenance(current).unionByName(export_candidates(valid_exports)))


def upsert_order_exports(orders: DataFrame, valid_exports: DataFrame) -> DataFrame:
    """The 14 order columns of each order id's winner after the merge."""
    return merge_exports(orders, valid_exports).select(*ORDER_COLUMNS)
