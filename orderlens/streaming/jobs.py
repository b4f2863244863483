"""Structured Streaming jobs over arriving order rows and export files.

Each job reads its source as a file stream (new Parquet files in a folder,
or one Parquet file), keeps progress and state in a checkpoint folder, and
publishes its result through ``foreachBatch``. A restart resumes from the
checkpoint: a micro-batch whose output was not committed is replayed, and
every output write is idempotent for its batch, so nothing is lost or
counted twice.

No row is dropped for lateness, so the aggregations run without a
watermark. Their state is bounded by the result's keys (days, statuses,
segments) or, for daily active users, by the distinct (day, user) pairs,
which the state store spreads over the cluster by key.

``run(...)`` drives a query with ``trigger(availableNow=True)``: it
processes everything present and stops, which suits scheduled runs; a
service passes ``trigger={"processingTime": "1 minute"}`` instead.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens import schemas
from orderlens.functions import calendar_date, rounded_ratio
from orderlens.operators import versions
from orderlens.plans import jobs, storage
from orderlens.sources.exports import valid_export_rows
from orderlens.sources.tables import table_path


def file_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over a folder, or over a single Parquet file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    p, fs = storage._fs(spark, path)
    if fs.exists(p) and not fs.getFileStatus(p).isDirectory():
        # A stream wants a folder or a pattern; this one fits just the file.
        parent = path.rstrip("/").rsplit("/", 1)[0]
        return reader.option("basePath", parent).parquet(f"{path[:-1]}[{path[-1]}]")
    return reader.parquet(path)


def run(stream: DataFrame, output_mode: str, checkpoint: str, on_batch: Callable[[DataFrame, int], None], trigger=None) -> None:
    """Start a query with a ``foreachBatch`` sink and wait for it to stop."""
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(on_batch)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    writer.start().awaitTermination()


def _snapshot_writer(spark: SparkSession, path: str, finish: Callable[[DataFrame], DataFrame] | None = None):
    """foreachBatch sink for complete-mode results: each batch adds a version
    of the result, so readers always find a whole one, and a replayed batch
    finds its own."""

    def write(batch: DataFrame, batch_id: int) -> None:
        storage.write_once(spark, f"{path}/{batch_id:09}", lambda: finish(batch) if finish else batch)

    return write


def output_folders(spark: SparkSession, job: str, inputs: list[str], output_dir: str | None) -> tuple[str, str]:
    out = output_dir or storage.lasting_dir(spark, job, inputs)
    return out, f"{out}/_checkpoint"


def orders_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    return file_stream(spark, table_path(tables_dir, "delivery_orders"), schemas.ORDERS, max_files_per_trigger)


def _finish(spark: SparkSession, result: str, stream: DataFrame, checkpoint: str, finish=None, trigger=None) -> DataFrame:
    run(stream, "complete", checkpoint, _snapshot_writer(spark, result, finish), trigger)
    done = storage.finished_names(spark, result)
    if done:
        return storage.read_finished(spark, f"{result}/{done[-1]}")
    nothing = spark.createDataFrame([], stream.schema)  # no file has arrived yet
    return finish(nothing) if finish else nothing


def streaming_dau(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, max_files_per_trigger: int | None = None, trigger=None
) -> DataFrame:
    """Daily active users kept current as order rows arrive.

    Distinct counts are not allowed on streams, so each (day, user) pair is
    deduplicated in state first and the pairs are then counted per day; a
    day whose rows all lack a user shows 0.
    """
    out, ckpt = output_folders(spark, "streaming_dau", [table_path(tables_dir, "delivery_orders")], output_dir)
    pairs = (
        orders_stream(spark, tables_dir, max_files_per_trigger)
        .select(calendar_date("created_ts").alias("date"), "user_id")
        .dropDuplicates(["date", "user_id"])
    )
    counts = pairs.groupBy("date").agg(F.count("user_id").alias("dau"))
    return _finish(spark, f"{out}/result", counts, ckpt, trigger=trigger)


def _status_ratios(counts: DataFrame) -> DataFrame:
    total = F.sum("orders").over(Window.partitionBy())
    return counts.select("status", "orders", rounded_ratio(F.col("orders") * 100, total, 2).alias("status_ratio"))


def streaming_status_shares(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, max_files_per_trigger: int | None = None, trigger=None
) -> DataFrame:
    """Running row counts per status and their percentage of all rows."""
    out, ckpt = output_folders(spark, "streaming_status_shares", [table_path(tables_dir, "delivery_orders")], output_dir)
    counts = orders_stream(spark, tables_dir, max_files_per_trigger).groupBy("status").agg(F.count(F.lit(1)).alias("orders"))
    return _finish(spark, f"{out}/result", counts, ckpt, _status_ratios, trigger)


def streaming_order_funnel(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, max_files_per_trigger: int | None = None, trigger=None
) -> DataFrame:
    """Milestone counts per creation day, counted independently."""
    out, ckpt = output_folders(spark, "streaming_order_funnel", [table_path(tables_dir, "delivery_orders")], output_dir)
    counts = (
        orders_stream(spark, tables_dir, max_files_per_trigger)
        .groupBy(calendar_date("created_ts").alias("date"))
        .agg(
            F.count("created_ts").alias("created_orders"),
            F.count("assigned_ts").alias("assigned_orders"),
            F.count("picked_up_ts").alias("picked_up_orders"),
            F.count("delivered_ts").alias("delivered_orders"),
        )
    )
    return _finish(spark, f"{out}/result", counts, ckpt, trigger=trigger)


def streaming_segment_cancellations(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, max_files_per_trigger: int | None = None, trigger=None
) -> DataFrame:
    """Canceled rows per restaurant city and category, as rows arrive.

    The stream is joined to the static restaurants table (every row of the
    same restaurant id; unlisted restaurants drop out).
    """
    inputs = [table_path(tables_dir, "delivery_orders"), table_path(tables_dir, "restaurants")]
    out, ckpt = output_folders(spark, "streaming_segment_cancellations", inputs, output_dir)
    restaurants = spark.read.parquet(table_path(tables_dir, "restaurants")).select("restaurant_id", "city", "category")
    counts = (
        orders_stream(spark, tables_dir, max_files_per_trigger)
        .where(F.col("status") == "canceled")
        .select("restaurant_id")
        .join(restaurants, "restaurant_id")
        .groupBy("city", "category")
        .agg(F.count(F.lit(1)).alias("canceled_orders"))
    )
    return _finish(spark, f"{out}/result", counts, ckpt, trigger=trigger)


# Continuous export upserts.

# Micro-batches between two compactions of the orders table.
COMPACT_EVERY = 8


def _finished_ids(spark: SparkSession, root: str, prefix: str, inner: str = "") -> dict[int, str]:
    """Folders of the finished results ``<root>/<prefix>=<n>`` (or ``inner``
    below them, if given) by ``n``, in increasing order."""
    p, fs = storage._fs(spark, root)
    found = {}
    for status in fs.listStatus(p) if fs.exists(p) else []:
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix + "="):
            folder = storage.finished(spark, f"{root}/{name}" + (f"/{inner}" if inner else ""))
            if folder:
                found[int(name.split("=", 1)[1])] = folder
    return dict(sorted(found.items()))


def current_orders(spark: SparkSession, out: str, seed_path: str, upto: int | None = None) -> DataFrame:
    """The merged orders table (order and provenance columns) after every
    committed micro-batch, or after those up to batch ``upto``.

    It is the newest committed compaction (``base/upto=<id>``), or the seed
    table when there is none, merged with the valid rows of the later
    batches' committed parses. The merge keeps the greatest version per
    order id under one total order, so merging on read gives the same table
    as rewriting it after every batch.
    """
    bases = {i: base for i, base in _finished_ids(spark, f"{out}/base", "upto").items() if upto is None or i <= upto}
    start = max(bases, default=None)
    table = spark.read.parquet(seed_path if start is None else bases[start])
    parsed = _finished_ids(spark, f"{out}/parsed", "batch", "parsed_exports")
    later = [folder for i, folder in parsed.items() if (start is None or i > start) and (upto is None or i <= upto)]
    valid = [f"{folder}/outcome=valid" for folder in later]
    valid = [path for path in valid if storage.exists(spark, path)]
    if not valid:
        return table if start is not None else versions.latest_versions(table)
    return versions.merge_exports(table, valid_export_rows(spark.read.parquet(*valid)))


def streaming_order_exports_upsert(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    exports_path: str | None = None,
    max_files_per_trigger: int | None = None,
    trigger=None,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Apply arriving export lines to the orders table as upserts.

    Each micro-batch validates its lines once and commits them, split by
    outcome, under ``parsed/batch=<id>/parsed_exports`` (invalid lines keep
    their text and reject reason); its valid rows, with their export
    coordinates, are the batch's change to the orders table. A batch
    therefore costs in proportion to its own lines, not to the table.
    Every ``compact_every`` batches the changes are folded into a new
    immutable ``base/upto=<id>``, so a read merges at most that many
    batches' rows into the newest base (see ``current_orders``), and when
    the query stops (after an ``availableNow`` run) the merged table of
    every committed batch is written as ``base/upto=<last id>``. The
    starting table is ``delivery_orders``.

    The merge keeps export provenance, so the result does not depend on how
    the lines were split into batches or in which order they arrived, and a
    replayed batch finds its committed parse or rewrites it with the same
    rows. Returns the 14 order columns of the current table.
    """
    source = exports_path or table_path(tables_dir, "order_exports")
    seed_path = table_path(tables_dir, "delivery_orders")
    out, ckpt = output_folders(spark, "streaming_order_exports_upsert", [seed_path, source], output_dir)

    def apply(batch: DataFrame, batch_id: int) -> None:
        jobs.parse_exports_to(spark, batch, f"{out}/parsed/batch={batch_id}")
        newest = max((i for i in _finished_ids(spark, f"{out}/base", "upto") if i <= batch_id), default=-1)
        parsed = _finished_ids(spark, f"{out}/parsed", "batch", "parsed_exports")
        since = [i for i in parsed if newest < i <= batch_id]
        if len(since) >= compact_every:
            storage.write_once(
                spark, f"{out}/base/upto={batch_id}", lambda: current_orders(spark, out, seed_path, upto=batch_id)
            )

    stream = file_stream(spark, source, schemas.ORDER_EXPORTS, max_files_per_trigger)
    run(stream, "append", ckpt, apply, trigger)
    # Publish the merged table of every committed batch (the seed table
    # alone, deduplicated, when none has arrived yet).
    last = max(_finished_ids(spark, f"{out}/parsed", "batch", "parsed_exports"), default=-1)
    merged = storage.write_once(
        spark, f"{out}/base/upto={last}", lambda: current_orders(spark, out, seed_path, upto=last)
    )
    return merged.select(*schemas.ORDER_COLUMNS)
