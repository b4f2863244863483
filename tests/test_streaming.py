"""Streaming jobs: rows arrive as several files, out of order and across a
restart; the final results equal the batch queries on the same rows."""

import os

import pytest
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.operators import activity, funnel, quality, versions
from orderlens.plans import jobs, storage
from orderlens.sources.exports import valid_export_rows
from orderlens.streaming import jobs as streaming

from tests.helpers import rows, same_rows


def _split(df, path, parts, seed):
    """Write ``df`` as ``parts`` Parquet files in a folder, rows shuffled."""
    df.withColumn("_part", (F.rand(seed) * parts).cast("int")).repartition(parts, "_part").drop("_part").write.parquet(path)


def _tables_dir(spark, data_dir, scratch_dir, parts=4):
    """A tables folder whose delivery_orders is a folder of several files."""
    src = f"{data_dir}/odd"
    _split(spark.read.parquet(f"{src}/delivery_orders.parquet"), f"{scratch_dir}/tables/delivery_orders.parquet", parts, 7)
    spark.read.parquet(f"{src}/restaurants.parquet").write.parquet(f"{scratch_dir}/tables/restaurants.parquet")
    return src, f"{scratch_dir}/tables"


def test_streaming_dau_survives_restart(spark, data_dir, scratch_dir):
    src, tables = _tables_dir(spark, data_dir, scratch_dir)
    out = f"{scratch_dir}/out"
    # First run sees one file per trigger and stops after the first.
    streaming.streaming_dau(spark, tables, out, max_files_per_trigger=1, trigger={"once": True})
    result = streaming.streaming_dau(spark, tables, out, max_files_per_trigger=1)
    expected = activity.active_users(spark.read.parquet(f"{src}/delivery_orders.parquet"), "day")
    ok, why = same_rows(rows(expected.collect()), rows(result.collect()))
    assert ok, why


def test_streaming_counts_match_batch(spark, data_dir, scratch_dir):
    src, tables = _tables_dir(spark, data_dir, scratch_dir)
    orders = spark.read.parquet(f"{src}/delivery_orders.parquet")

    shares = streaming.streaming_status_shares(spark, tables, f"{scratch_dir}/s", max_files_per_trigger=2)
    counts = orders.groupBy("status").agg(F.count(F.lit(1)).alias("orders"))
    assert rows(shares.select("status", "orders").collect()) == rows(counts.collect())

    fun = streaming.streaming_order_funnel(spark, tables, f"{scratch_dir}/f", max_files_per_trigger=2)
    batch = funnel.funnel(orders.withColumn("date", F.to_date("created_ts")), by=["date"]).select(
        "date", "created_orders", "assigned_orders", "picked_up_orders", "delivered_orders"
    )
    assert rows(fun.collect()) == rows(batch.collect())

    seg = streaming.streaming_segment_cancellations(spark, tables, f"{scratch_dir}/c", max_files_per_trigger=2)
    mix = jobs.segment_cancellation_mix(spark, src).select("city", "category", "canceled_orders")
    assert rows(seg.collect()) == rows(mix.collect())


def test_status_shares_null_status_counts(spark, data_dir, scratch_dir):
    src, tables = _tables_dir(spark, data_dir, scratch_dir)
    shares = streaming.streaming_status_shares(spark, tables, f"{scratch_dir}/s")
    batch = quality.status_shares(spark.read.parquet(f"{src}/delivery_orders.parquet"))
    assert rows(shares.select("status", "status_ratio").collect()) == rows(batch.collect())


@pytest.mark.parametrize("seed,compact_every", [(1, 8), (2, 2), (3, 1)])
def test_streaming_upsert_equals_batch_upsert(spark, data_dir, scratch_dir, seed, compact_every):
    src = f"{data_dir}/odd"
    exports_dir = f"{scratch_dir}/exports"
    _split(spark.read.parquet(f"{src}/order_exports.parquet"), exports_dir, 5, seed)
    out = f"{scratch_dir}/upsert"
    streaming.streaming_order_exports_upsert(
        spark, src, out, exports_path=exports_dir, max_files_per_trigger=2, trigger={"once": True},
        compact_every=compact_every,
    )
    result = streaming.streaming_order_exports_upsert(
        spark, src, out, exports_path=exports_dir, max_files_per_trigger=2, compact_every=compact_every
    )
    batch = jobs.upsert_order_exports(spark, src, f"{scratch_dir}/batch")
    assert result.count() == result.select("order_id").distinct().count()
    assert rows(result.collect()) == rows(batch.collect())


def test_streaming_upsert_compacts_and_reads_every_stage(spark, data_dir, scratch_dir):
    """With compaction after every second batch, the table read after any
    committed batch (a base plus later batches merged on read) equals one
    merge of the seed table with every valid row committed so far."""
    src = f"{data_dir}/odd"
    seed = f"{src}/delivery_orders.parquet"
    exports_dir = f"{scratch_dir}/exports"
    _split(spark.read.parquet(f"{src}/order_exports.parquet"), exports_dir, 5, 11)
    out = f"{scratch_dir}/upsert"
    streaming.streaming_order_exports_upsert(
        spark, src, out, exports_path=exports_dir, max_files_per_trigger=1, compact_every=2
    )
    parsed = streaming._finished_ids(spark, f"{out}/parsed", "batch", "parsed_exports")
    assert list(parsed) == [0, 1, 2, 3, 4]
    assert list(streaming._finished_ids(spark, f"{out}/base", "upto")) == [1, 3, 4]
    for i in parsed:
        folders = [f"{folder}/outcome=valid" for j, folder in parsed.items() if j <= i]
        existing = [f for f in folders if storage.exists(spark, f)]
        committed = spark.read.parquet(*existing)
        expected = versions.upsert_order_exports(spark.read.parquet(seed), valid_export_rows(committed))
        got = streaming.current_orders(spark, out, seed, upto=i).select(*expected.columns)
        assert rows(got.collect()) == rows(expected.collect()), i


def test_new_files_continue_the_default_checkpoint(spark, data_dir, scratch_dir):
    _, tables = _tables_dir(spark, data_dir, scratch_dir, parts=2)
    orders = spark.read.parquet(f"{tables}/delivery_orders.parquet")
    before, more = orders.count(), orders.limit(7).collect()
    first = streaming.streaming_status_shares(spark, tables)
    assert first.agg(F.sum("orders")).first()[0] == before
    spark.createDataFrame(more, orders.schema).write.mode("append").parquet(f"{tables}/delivery_orders.parquet")
    second = streaming.streaming_status_shares(spark, tables)
    assert second.agg(F.sum("orders")).first()[0] == before + 7
    folder = storage.lasting_dir(spark, "streaming_status_shares", [f"{tables}/delivery_orders.parquet"])
    assert storage.finished_names(spark, f"{folder}/result") == ["000000000", "000000001"]


def test_no_file_has_arrived(spark, data_dir, scratch_dir):
    tables = f"{scratch_dir}/tables"
    spark.createDataFrame([], schemas.RESTAURANTS).write.parquet(f"{tables}/restaurants.parquet")
    os.mkdir(f"{tables}/delivery_orders.parquet")
    for name in ("dau", "status_shares", "order_funnel", "segment_cancellations"):
        job = getattr(streaming, f"streaming_{name}")
        columns = job(spark, f"{data_dir}/odd", f"{scratch_dir}/{name}-some").columns
        nothing = job(spark, tables, f"{scratch_dir}/{name}")
        assert nothing.columns == columns and nothing.count() == 0
