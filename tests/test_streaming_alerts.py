"""Alerts on waiting orders equal a plain rule over all rows, however these arrive."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.plans import storage
from orderlens.streaming import alerts
from orderlens.streaming.alerts import streaming_unassigned_orders

WAIT = dt.timedelta(minutes=12)


def expected(rows) -> set[tuple]:
    clock, orders = max(r.updated_ts for r in rows), {}
    for r in rows:
        created, steps = orders.setdefault(r.order_id, ([], []))
        created.append(r.created_ts)
        steps += [t for t in (r.assigned_ts, r.picked_up_ts, r.delivered_ts, r.canceled_ts) if t]
    due = {o: min(created) + WAIT for o, (created, _) in orders.items()}
    return {(o, at - WAIT, at) for o, at in due.items() if at <= clock and not any(t <= at for t in orders[o][1])}


@pytest.mark.parametrize("seed", [1, 2])
def test_alerts_survive_restarts_and_any_order(spark, data_dir, scratch_dir, seed):
    orders = spark.read.parquet(f"{data_dir}/odd/delivery_orders.parquet")
    rows = orders.collect()
    path = f"{scratch_dir}/tables/delivery_orders.parquet"
    shuffled = orders.withColumn("part", (F.rand(seed) * 4).cast("int"))
    for part in (0, 1):
        shuffled.where(F.col("part") % 2 == part).drop("part").repartition(2).write.mode("append").parquet(path)
        result = streaming_unassigned_orders(spark, f"{scratch_dir}/tables", f"{scratch_dir}/out", max_files_per_trigger=1)
    found = [tuple(r) for r in result.collect()]
    assert len(found) == len(set(found)) and set(found) == expected(rows) and found
    again = streaming_unassigned_orders(spark, f"{scratch_dir}/tables", f"{scratch_dir}/out")
    assert {tuple(r) for r in again.collect()} == set(found)


def test_no_python_per_order(spark, data_dir, scratch_dir, monkeypatch):
    streams = []
    monkeypatch.setattr(alerts, "run", lambda stream, *_: streams.append(stream))
    streaming_unassigned_orders(spark, f"{data_dir}/sf0.001", scratch_dir)
    plan = streams[0]._jdf.queryExecution().analyzed().toString()
    assert "Aggregate" in plan and "Py" not in plan and "UDF" not in plan


def test_each_alert_is_raised_and_withdrawn_once(spark, scratch_dir, monkeypatch):
    """Made-up rows, one micro-batch each: minutes of creation, assignment and writing."""
    monkeypatch.setattr(alerts, "SUMMARY_EVERY", 2)
    commit, noon = storage.commit_once, dt.datetime(2025, 1, 1, 12)

    def stops_after_the_alerts(spark, path, build, *partition_by):
        commit(spark, path, build, *partition_by)
        if "/alerts/" in path:
            raise RuntimeError("stopped")

    batches = [
        ((1, 0, None, 0), []),
        ((2, 5, 6, 11), []),
        ((3, 5, 6, 12), [(1, 0, True)]),  # another order's row moves the clock
        ((1, 0, None, 13), []),
        ((1, -1, None, 13), [(1, 0, False), (1, -1, True)]),
        ((1, 0, 3, 14), [(1, -1, False)]),
        ((2, -20, None, 14), [(2, -20, True)]),
    ]
    for n, ((order_id, *minutes), changes) in enumerate(batches):
        created, assigned, written = (None if m is None else noon + dt.timedelta(minutes=m) for m in minutes)
        row = dict.fromkeys(schemas.ORDER_COLUMNS) | {"order_id": order_id, "created_ts": created, "assigned_ts": assigned, "updated_ts": written}
        spark.createDataFrame([row], schemas.ORDERS).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/tables/delivery_orders.parquet")
        with monkeypatch.context() as stopped:
            stopped.setattr(storage, "commit_once", stops_after_the_alerts)
            with pytest.raises(Exception, match="stopped"):
                streaming_unassigned_orders(spark, f"{scratch_dir}/tables", f"{scratch_dir}/out")
        result = streaming_unassigned_orders(spark, f"{scratch_dir}/tables", f"{scratch_dir}/out")
        found = storage.read_finished(spark, f"{scratch_dir}/out/alerts/{n:09}").orderBy("order_id", "change_no").collect()
        assert [(r.order_id, r.created, r.raised) for r in found] == [
            (o, round((noon + dt.timedelta(minutes=m) - dt.datetime(1970, 1, 1)).total_seconds() * 1e6), raised) for o, m, raised in changes
        ]
    assert [tuple(r) for r in result.collect()] == [(2, noon - dt.timedelta(minutes=20), noon - dt.timedelta(minutes=8))]
