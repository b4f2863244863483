"""Approximate aggregates stay within their stated error bounds."""

from pyspark.sql import functions as F

from orderlens.operators import activity, approx, operations
from orderlens.plans import jobs


def _within(exact, estimate, key, exact_col, est_col, rel=0.05):
    e = {tuple(r[k] for k in key): r[exact_col] for r in exact.collect()}
    a = {tuple(r[k] for k in key): r[est_col] for r in estimate.collect()}
    assert e.keys() == a.keys()
    for k, v in e.items():
        if v == 0:
            assert a[k] == 0
        else:
            assert abs(a[k] - v) <= rel * v, (k, v, a[k])


def test_approx_distinct_users(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    orders = spark.read.parquet(f"{folder}/delivery_orders.parquet")
    _within(activity.active_users(orders, "day"), approx.approx_dau(orders), ["date"], "dau", "dau_estimate")
    _within(activity.active_users(orders, "week"), approx.approx_wau(orders), ["year", "week"], "wau", "wau_estimate")
    _within(activity.active_users(orders, "month"), approx.approx_mau(orders), ["year", "month"], "mau", "mau_estimate")
    _within(
        jobs.segment_arpu(spark, folder),
        jobs.approx_segment_active_users(spark, folder),
        ["city", "category"],
        "active_users",
        "active_users_estimate",
    )


def test_approx_median_rank_error(spark, data_dir):
    orders = spark.read.parquet(f"{data_dir}/sf0.01/delivery_orders.parquet")
    row = approx.approx_median_delivery_time(orders).collect()[0]
    times = sorted(
        r.m for r in orders.where("delivered_ts IS NOT NULL").select(
            (F.round(F.timestamp_diff("MICROSECOND", "created_ts", "delivered_ts") / 600000) / 100).alias("m")
        ).collect()
    )
    n = len(times)
    assert row.delivered_orders == n
    for q, est in [(0.5, row.median_estimate), (0.9, row.p90_estimate)]:
        lo, hi = times[max(0, int((q - 0.01) * n) - 1)], times[min(n - 1, int((q + 0.01) * n))]
        assert lo <= est <= hi
    exact = operations.delivery_time_sla(orders).collect()[0].median_delivery_time
    assert abs(exact - row.median_estimate) < 5
