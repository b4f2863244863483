"""Alerts on orders that wait too long for a courier.

The clock is the latest write time among all rows that have arrived, so it moves
on with other orders' rows, and an order's alert is raised without another row
of its own. Spark keeps each order's creation and first later milestone as the
state of a grouped stream; every micro-batch hands on the few orders that still
wait and whose time isn't up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import elapsed_micros
from orderlens.plans import storage
from orderlens.sources.tables import table_path
from orderlens.streaming.jobs import orders_stream, output_folders, run

#: Couriers are normally assigned within 11 minutes.
ALERT_AFTER_MINUTES = 12
#: Micro-batches between two summaries of the alerts so far.
SUMMARY_EVERY = 32

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

EVENTS = "order_id long, created long, change_no long, raised boolean"
WAITING = "order_id long, created long"


def _micros(ts: str) -> Column:
    """Microseconds since 1970, in whatever zone the session is."""
    return elapsed_micros(F.lit("1970-01-01").cast("timestamp_ntz"), ts)


def _read(spark: SparkSession, names: list[str], schema: str) -> DataFrame:
    if not names:
        return spark.createDataFrame([], schema).limit(0)  # so that Spark leaves out joins with it
    return spark.read.schema(schema).parquet(*[storage.finished(spark, n) for n in names])


def _last_changes(spark: SparkSession, out: str, end: int) -> DataFrame:
    """Each order's last change among the alerts of the batches before ``end``: the newest summary and what came after it."""
    start = max(end - 1, 0) // SUMMARY_EVERY * SUMMARY_EVERY
    names = [f"{out}/summaries/{start:09}"] if start else []
    changes = _read(spark, names + [f"{out}/alerts/{n:09}" for n in range(start, end)], EVENTS)
    last = changes.groupBy("order_id").agg(F.max(F.struct("change_no", "created", "raised")).alias("last"))
    return last.select("order_id", "last.created", "last.change_no", "last.raised")


def _judged(orders: DataFrame, known: DataFrame) -> DataFrame:
    """Orders without a courier in time, and those ``known`` to have waited before, with what was known of them.

    The row of the grand total, which has the clock, stays too.
    """
    wait = F.make_dt_interval(mins=F.lit(ALERT_AFTER_MINUTES))
    late = F.col("moved_ts").isNull() | (F.col("moved_ts") > F.col("created_ts") + wait)
    was = known.select("order_id", F.struct("created", "change_no", "raised").alias("was"))
    return (
        orders.withColumn("late", late & (F.col("total") == 0))
        .join(was, "order_id", "full")
        .where("late or total = 1 or was is not null")
        .select(
            "order_id",
            F.coalesce(_micros("created_ts"), "was.created").alias("created"),
            # Without new rows, an order waits on if it has an alert or never had one.
            F.coalesce("late", F.col("was.raised") | (F.col("was.change_no") == 0)).alias("late"),
            _micros("clock").alias("clock"),
            "was",
        )
    )


def _changes(judged: DataFrame, due: Column) -> DataFrame:
    """Alerts to withdraw and to raise, so that those stand that ``due`` orders need."""
    stands, number = F.coalesce("was.raised", F.lit(False)), F.coalesce("was.change_no", F.lit(0))
    right = stands & due & (F.col("was.created") == F.col("created"))
    withdrawn = F.struct(F.col("was.created").alias("created"), (number + 1).alias("change_no"), F.lit(False).alias("raised"))
    raised = F.struct("created", (number + stands.cast("long") + 1).alias("change_no"), F.lit(True).alias("raised"))
    changes = F.array_compact(F.array(F.when(stands & ~right, withdrawn), F.when(due & ~right, raised)))
    return judged.select("order_id", F.inline(changes))


def streaming_unassigned_orders(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, max_files_per_trigger: int | None = None, trigger=None
) -> DataFrame:
    """One alert for each order that has no courier, and has not ended, 12 minutes after its creation.

    Rows may arrive in any order. An alert that a later row disproves is
    withdrawn. Each micro-batch writes the alerts that it raises and
    withdraws under ``alerts/<batch>``; the result has those that stand. The
    state holds three times per order, since no row is too late to count.
    """
    out, checkpoint = output_folders(spark, "streaming_unassigned_orders", [table_path(tables_dir, "delivery_orders")], output_dir)
    orders = (
        orders_stream(spark, tables_dir, max_files_per_trigger)
        .rollup("order_id")  # the grand total has the clock
        .agg(
            F.grouping("order_id").alias("total"),
            F.min("created_ts").alias("created_ts"),
            F.min(F.least("assigned_ts", "picked_up_ts", "delivered_ts", "canceled_ts")).alias("moved_ts"),
            F.max("updated_ts").alias("clock"),
        )
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % SUMMARY_EVERY == 0:
            storage.commit_once(spark, f"{out}/summaries/{batch_id:09}", lambda: _last_changes(spark, out, batch_id))
        waiting = _read(spark, [f"{out}/waiting/{batch_id - 1:09}"] if batch_id else [], WAITING)
        known = _last_changes(spark, out, batch_id).unionByName(
            waiting.withColumns({"change_no": F.lit(0).cast("long"), "raised": F.lit(False)})
        )
        judged = _judged(batch, known).persist()
        try:
            clock = judged.agg(F.max("clock")).first()[0]
            due = F.col("created") + ALERT_AFTER_MINUTES * 60_000_000 <= F.lit(clock)
            storage.commit_once(spark, f"{out}/alerts/{batch_id:09}", lambda: _changes(judged, F.col("late") & due))
            storage.commit_once(
                spark, f"{out}/waiting/{batch_id:09}", lambda: judged.where(F.col("late") & ~due).select("order_id", "created")
            )
        finally:
            judged.unpersist()

    provider = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKSDB)  # keeps the orders on disk, not in memory
    try:
        run(orders, "update", checkpoint, write, trigger)
    finally:
        spark.conf.set(PROVIDER, provider)
    done = storage.finished_names(spark, f"{out}/alerts")
    last = _last_changes(spark, out, int(done[-1]) + 1 if done else 0).where("raised")
    created = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=(F.col("created") / 1_000_000).cast("decimal(18,6)"))
    return last.select("order_id", created.alias("created_ts")).withColumn(
        "alert_ts", F.col("created_ts") + F.make_dt_interval(mins=F.lit(ALERT_AFTER_MINUTES))
    )
