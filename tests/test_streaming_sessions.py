"""Sessions and rows set aside equal a plain walk through each user's rows, however these arrive."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.streaming.sessions import rows_set_aside, streaming_order_sessions

HOUR = dt.timedelta(hours=1)


def expected(rows) -> set[tuple]:
    by_user, sessions = defaultdict(list), []
    for r in rows:
        if r.user_id is not None and r.updated_ts - r.created_ts <= 24 * HOUR:
            by_user[r.user_id].append(r)
    for own in by_user.values():
        own.sort(key=lambda r: r.created_ts)
        for before, r in zip([None, *own], own):
            if before is None or r.created_ts - before.created_ts > HOUR:
                sessions.append([])
            sessions[-1].append(r)
    return {
        (s[0].user_id, s[0].created_ts, s[-1].created_ts, len(s), len({r.order_id for r in s}), len({r.order_id for r in s if r.status == "canceled"}))
        for s in sessions
    }


def run_in_parts(spark, orders, folder: str, seed: int):
    path = f"{folder}/tables/delivery_orders.parquet"
    shuffled = orders.withColumn("part", (F.rand(seed) * 4).cast("int"))
    for part in (0, 1):
        shuffled.where(F.col("part") % 2 == part).drop("part").repartition(2).write.mode("append").parquet(path)
        result = streaming_order_sessions(spark, f"{folder}/tables", f"{folder}/out", max_files_per_trigger=1)
    found = [tuple(r) for r in result.collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.mark.parametrize("seed", [1, 2])
def test_every_row_is_in_a_session_or_set_aside(spark, data_dir, scratch_dir, seed):
    orders = spark.read.parquet(f"{data_dir}/odd/delivery_orders.parquet")
    rows = orders.collect()
    found = run_in_parts(spark, orders, scratch_dir, seed)
    assert found == expected(rows)
    aside = rows_set_aside(spark, f"{scratch_dir}/out").collect()
    assert len(aside) + sum(s[3] for s in found) == len(rows)
    for r in aside:
        late = r.updated_ts - r.created_ts > 24 * HOUR
        assert r.reasons == ["missing_user_id"] * (r.user_id is None) + ["late"] * late


def test_rows_an_hour_apart(spark, scratch_dir):
    """Made-up rows exactly an hour apart, a microsecond more, and in chains across batches."""
    start, rows = dt.datetime(2025, 1, 1), []
    for user, gaps in enumerate([[HOUR], [HOUR + dt.timedelta(microseconds=1)], [HOUR] * 6, [HOUR / 2, 2 * HOUR, HOUR]]):
        at = start
        for i, gap in enumerate([dt.timedelta(0), *gaps]):
            at += gap
            rows.append((len(rows), user, 1, at, None, None, None, None, "canceled" if i % 2 else "created", None, None, None, None, at))
    orders = spark.createDataFrame(rows, schemas.ORDERS)
    found = run_in_parts(spark, orders, scratch_dir, 3)
    assert found == expected(orders.collect()) and len(found) == 6
