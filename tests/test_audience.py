"""Audiences estimated from stored daily summaries against exact sets of users."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from orderlens.operators import audience, quality
from orderlens.plans import jobs, storage


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_monthly_changes_equal_exact_sets(spark, data_dir, scratch_dir, folder):
    source = jobs.TableSource(spark, f"{data_dir}/{folder}")
    found = jobs.city_audience_changes(spark, source.folder, scratch_dir).collect()
    ordered = quality.in_normal_cities(source.orders().where("user_id IS NOT NULL"), source.restaurants())
    exact = {
        (r.city, r.month): set(r.users)
        for r in ordered.groupBy("city", F.trunc("created_ts", "month").alias("month")).agg(F.collect_set("user_id").alias("users")).collect()
    }
    assert {(r.city, r.month) for r in found} == set(exact)
    for r in found:
        before = exact.get((r.city, (r.month - dt.timedelta(days=1)).replace(day=1)), set())
        now = exact[r.city, r.month]
        assert (r.active_users, r.kept_users, r.lost_users) == (len(now), len(now & before), len(before - now))


def test_months_come_from_the_summaries_alone(spark, data_dir, scratch_dir):
    tables = f"{scratch_dir}/tables"
    os.mkdir(tables)
    for name in ("delivery_orders", "restaurants"):
        shutil.copy(f"{data_dir}/sf0.001/{name}.parquet", tables)
    changes = jobs.city_audience_changes(spark, tables, f"{scratch_dir}/out")
    os.remove(f"{tables}/delivery_orders.parquet")
    assert changes.count() > 0


def test_large_audiences_stay_within_five_percent(spark):
    """Made-up orders: 100,000 users in January, half of them and 50,000 others in February."""
    orders = spark.range(200_000).select(
        F.when(F.col("id") < 100_000, F.col("id")).otherwise(F.col("id") - 50_000).alias("user_id"),
        F.lit(1).alias("restaurant_id"),
        F.when(F.col("id") < 100_000, F.lit("2025-01-01")).otherwise(F.lit("2025-02-01")).cast("timestamp_ntz").alias("ts"),
        (F.col("id") % 20).cast("int").alias("day"),
    )
    orders = orders.select("user_id", "restaurant_id", F.date_add("ts", F.col("day")).cast("timestamp_ntz").alias("created_ts"))
    roster = spark.createDataFrame([(1, "Ordan", "sushi")], "restaurant_id bigint, city string, category string")
    daily = audience.daily_audiences(orders, roster)
    january, february = sorted(audience.monthly_audience_changes(daily).collect(), key=lambda r: r.month)
    assert january.active_users == pytest.approx(100_000, rel=0.05) and january.kept_users == january.lost_users == 0
    assert february.active_users == pytest.approx(100_000, rel=0.05)
    assert february.kept_users == pytest.approx(50_000, abs=7_500) and february.lost_users == pytest.approx(50_000, abs=7_500)
    again = audience.monthly_audience_changes(audience.daily_audiences(orders.repartition(7), roster)).collect()
    assert {tuple(r) for r in again} == {tuple(january), tuple(february)}
    week = audience.audience_between(daily, dt.date(2025, 1, 1), dt.date(2025, 1, 7)).first()
    assert week.active_users == pytest.approx(35_000, rel=0.05)
