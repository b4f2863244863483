"""Ordering sessions of users, kept current as order rows arrive.

Every micro-batch turns its own rows into sessions and writes these. Sessions
of different batches that touch are joined when they are read, so a batch costs
in proportion to its rows, and rows may arrive in any order.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions import elapsed_micros
from orderlens.plans import storage
from orderlens.schemas import ORDERS
from orderlens.sources.tables import table_path
from orderlens.streaming.jobs import orders_stream, output_folders, run

log = logging.getLogger(__name__)

#: A session goes on while the next row is created at most this much later.
GAP_HOURS = 1
#: Rows written more than this after their creation are too late to belong to a session.
LATE_HOURS = 24

PARTS = (
    "user_id long, session_start timestamp_ntz, session_end timestamp_ntz, order_rows long,"
    " order_ids array<long>, canceled_ids array<long>"
)


def reasons_to_set_aside() -> Column:
    """Why a row belongs to no session: all reasons that apply, none for most rows."""
    late = elapsed_micros("created_ts", "updated_ts") > LATE_HOURS * 3_600_000_000
    return F.array_compact(F.array(F.when(F.col("user_id").isNull(), "missing_user_id"), F.when(late, "late")))


def sessions_of(rows: DataFrame) -> DataFrame:
    """The sessions of ``rows`` alone, with the ids of their orders."""
    window = F.session_window("created_ts", f"{GAP_HOURS} hours")
    canceled = F.when(F.col("status") == "canceled", F.col("order_id"))
    return (
        rows.groupBy("user_id", window)
        .agg(
            F.min("created_ts").alias("session_start"),
            F.max("created_ts").alias("session_end"),
            F.count("*").alias("order_rows"),
            F.collect_set("order_id").alias("order_ids"),
            F.collect_set(canceled).alias("canceled_ids"),
        )
        .drop("session_window")
    )


def joined_sessions(parts: DataFrame) -> DataFrame:
    """Sessions from parts that were made apart: parts that overlap or follow each other within the gap are one."""
    earlier = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    reached = F.max("session_end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    starts = reached.isNull() | (F.col("session_start") > reached + F.make_dt_interval(hours=F.lit(GAP_HOURS)))
    numbered = parts.withColumn("starts", starts.cast("int")).withColumn(
        "number", F.sum("starts").over(earlier.rowsBetween(Window.unboundedPreceding, 0))
    )

    def distinct(ids: str) -> Column:
        return F.size(F.array_distinct(F.flatten(F.collect_list(ids)))).cast("bigint")

    return (
        numbered.groupBy("user_id", "number")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("order_rows").alias("order_rows"),
            distinct("order_ids").alias("orders"),
            distinct("canceled_ids").alias("canceled_orders"),
        )
        .drop("number")
    )


def _written(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    parts = [storage.finished(spark, f"{folder}/{name}") for name in storage.finished_names(spark, folder)]
    return spark.read.schema(schema).parquet(*parts) if parts else spark.createDataFrame([], schema)


def rows_set_aside(spark: SparkSession, output_dir: str) -> DataFrame:
    """All rows that belong to no session, each with its ``reasons``."""
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ORDERS.fields)
    return _written(spark, f"{output_dir}/set_aside", f"{columns}, reasons array<string>")


def streaming_order_sessions(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, max_files_per_trigger: int | None = None, trigger=None
) -> DataFrame:
    """Sessions of orders that a user placed at most an hour apart, as rows arrive.

    Rows without a user and rows written more than a day after their creation
    are set aside with the reasons (``rows_set_aside``); how many these are
    goes to the log. All others count in exactly one session.
    """
    out, checkpoint = output_folders(spark, "streaming_order_sessions", [table_path(tables_dir, "delivery_orders")], output_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        marked = batch.withColumn("reasons", reasons_to_set_aside())
        storage.commit_once(spark, f"{out}/set_aside/{batch_id:09}", lambda: marked.where("size(reasons) > 0"))
        storage.commit_once(spark, f"{out}/sessions/{batch_id:09}", lambda: sessions_of(marked.where("size(reasons) = 0")))

    run(orders_stream(spark, tables_dir, max_files_per_trigger), "append", checkpoint, write, trigger)
    log.info("%d rows set aside so far, see %s/set_aside", rows_set_aside(spark, out).count(), out)
    return joined_sessions(_written(spark, f"{out}/sessions", PARTS))
