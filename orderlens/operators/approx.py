"""Approximate aggregates for very large histories.

Distinct users use HyperLogLog++ (``approx_count_distinct``) with a 1%
relative standard deviation, so the 5% error bound holds with a margin of
five standard deviations; sketches merge map-side and their size does not
grow with the data. Quantiles use ``percentile_approx``, whose answers are
always observed values, with a rank error of ``1 / accuracy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import elapsed_hundredths
from orderlens.operators.activity import GRAINS, period_names
from orderlens.operators.funnel import with_restaurant

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_active_users(orders: DataFrame, grain: str, alias: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    g = GRAINS[grain]
    keys = period_names(grain)
    return (
        orders.select(*g.columns(F.col("created_ts")), "user_id")
        .groupBy(*keys)
        .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias(alias))
    )


def approx_dau(orders: DataFrame) -> DataFrame:
    return approx_active_users(orders, "day", "dau_estimate")


def approx_wau(orders: DataFrame) -> DataFrame:
    return approx_active_users(orders, "week", "wau_estimate").select("week", "year", "wau_estimate")


def approx_mau(orders: DataFrame) -> DataFrame:
    return approx_active_users(orders, "month", "mau_estimate").select("month", "year", "mau_estimate")


def approx_segment_active_users(orders: DataFrame, restaurants: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    delivered = orders.where(F.col("status") == "delivered").select("restaurant_id", "user_id")
    return (
        with_restaurant(delivered, restaurants, ["city", "category"])
        .groupBy("city", "category")
        .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("active_users_estimate"))
    )


def approx_median_delivery_time(orders: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count of delivered rows, and the approximate median and 90th
    percentile of per-row delivery minutes rounded to 2 places."""
    times = orders.where(F.col("delivered_ts").isNotNull()).select(
        elapsed_hundredths("created_ts", "delivered_ts").alias("_h")
    )
    agg = times.agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.percentile_approx("_h", [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select(
        "delivered_orders",
        (F.get("_q", 0) / F.lit(100.0)).alias("median_estimate"),
        (F.get("_q", 1) / F.lit(100.0)).alias("p90_estimate"),
    )
