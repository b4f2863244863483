"""Order funnel and cancellations.

Funnel stages are counted independently (a milestone timestamp is set), with
no check of time order or status, so dirty rows can push a conversion above 1.
``order_funnel`` and ``cancellation_timing`` also take the orders'
``quality.order_states``, with ``weight`` naming its count of rows.
Per-city variants join each order row to every restaurants row with its
restaurant id: the restaurant roster is small, so adaptive execution
broadcasts it, and a hot restaurant never concentrates rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import rounded_ratio, row_total
from orderlens.operators.shares import grand_total, with_group_total

# Funnel stages in order: (milestone column, output count column).
FUNNEL_STAGES = [
    ("created_ts", "created_orders"),
    ("assigned_ts", "assigned_orders"),
    ("picked_up_ts", "picked_up_orders"),
    ("delivered_ts", "delivered_orders"),
]


def _stage_ratio_name(prev: str, cur: str) -> str:
    return f"funnel_{cur.removesuffix('_ts')}_{prev.removesuffix('_ts')}"


def funnel(
    orders: DataFrame, by: list[str] | None = None, stages=FUNNEL_STAGES, weight: str | None = None
) -> DataFrame:
    """Rows reaching each milestone and each stage's conversion from the
    previous one (3 places; null for a zero divisor), optionally per group."""
    by = by or []
    counts = orders.groupBy(*by).agg(*[row_total(weight, F.col(ts).isNotNull()).alias(name) for ts, name in stages])
    out = [F.col(c) for c in by]
    for i, (ts, name) in enumerate(stages):
        if i > 0:
            prev_ts, prev_name = stages[i - 1]
            out.append(rounded_ratio(name, prev_name, 3).alias(_stage_ratio_name(prev_ts, ts)))
        out.append(F.col(name))
    return counts.select(*out)


def order_funnel(orders: DataFrame, weight: str | None = None) -> DataFrame:
    return funnel(orders, weight=weight)


def with_restaurant(orders: DataFrame, restaurants: DataFrame, columns: list[str], how: str = "inner") -> DataFrame:
    """Pair order rows with every restaurants row of their restaurant id."""
    return orders.join(restaurants.select("restaurant_id", *columns), on="restaurant_id", how=how)


def order_funnel_by_city(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    joined = with_restaurant(orders.select("restaurant_id", *[s for s, _ in FUNNEL_STAGES]), restaurants, ["city"])
    return funnel(joined, by=["city"])


def cancellation_timing(orders: DataFrame, weight: str | None = None) -> DataFrame:
    """Shares of all order rows canceled, canceled before courier
    assignment and canceled after it (3 places; null on an empty table)."""
    canceled = F.col("canceled_ts").isNotNull()
    assigned = F.col("assigned_ts").isNotNull()
    agg = orders.agg(
        row_total(weight).alias("_all"),
        row_total(weight, canceled).alias("_canceled"),
        row_total(weight, canceled & ~assigned).alias("_before"),
        row_total(weight, canceled & assigned).alias("_after"),
    )
    return agg.select(
        rounded_ratio("_canceled", "_all", 3).alias("total_canceled_ratio"),
        rounded_ratio("_before", "_all", 3).alias("canceled_before_assigned_ratio"),
        rounded_ratio("_after", "_all", 3).alias("canceled_after_assigned_ratio"),
    )


def cancellation_reasons(orders: DataFrame) -> DataFrame:
    """Rows with status 'canceled' per cancel reason (null is its own reason)
    and each reason's share of them, 3 places. Reasons are free text, so the
    divisor comes from a scalar subquery rather than from gathering every
    distinct reason in one place; it sums the per-reason counts, whose
    shuffle Spark reuses, so the orders are scanned once."""
    canceled = orders.where(F.col("status") == "canceled")
    counts = canceled.groupBy("cancel_reason").agg(F.count(F.lit(1)).alias("canceled_orders_by_reason"))
    return counts.select(
        "cancel_reason",
        "canceled_orders_by_reason",
        rounded_ratio("canceled_orders_by_reason", grand_total(counts, F.col("canceled_orders_by_reason")), 3).alias("canceled_ratio"),
    )


def cancellation_reasons_by_city(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Cancel-reason mix of canceled rows within each restaurant city."""
    canceled = orders.where(F.col("status") == "canceled").select("restaurant_id", "cancel_reason")
    counts = (
        with_restaurant(canceled, restaurants, ["city"])
        .groupBy("city", "cancel_reason")
        .agg(F.count(F.lit(1)).alias("canceled_orders"))
    )
    return with_group_total(counts, ["city"], "canceled_orders", "_city_total").select(
        "city",
        "cancel_reason",
        "canceled_orders",
        rounded_ratio("canceled_orders", "_city_total", 3).alias("reason_share"),
    )
