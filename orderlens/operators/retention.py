"""Cohorts and retention.

A user's cohort comes from its first order (any status), not from signup,
so each operator needs the user's whole history. The fact rows are first
reduced to distinct ``(user, period)`` pairs with a map-side partial
aggregate; a user then holds at most one row per calendar period, which
bounds the per-user window that finds the cohort no matter how many orders a
single heavy user places.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import (
    calendar_date,
    money_cents,
    month_label,
    monday_week_label,
    net_delivered_gmv,
    rounded_ratio,
    service_week_label,
    to_double,
)


def cohort_members(orders: DataFrame) -> DataFrame:
    """Each non-null user's first-order date and the size of that daily cohort.

    Cohort sizes are a per-day aggregate (one row per calendar day, so bounded
    by the length of the history), which Spark broadcasts once it knows its size.
    """
    firsts = (
        orders.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(calendar_date(F.min("created_ts")).alias("first_time_order"))
    )
    sizes = firsts.groupBy("first_time_order").agg(F.count(F.lit(1)).alias("cohort_size"))
    return firsts.join(sizes, "first_time_order").select("first_time_order", "user_id", "cohort_size")


def _activity_with_cohort(orders: DataFrame, label: Callable[[Column], Column]) -> DataFrame:
    """Distinct (user, period label) pairs with the user's first label."""
    pairs = (
        orders.where(F.col("user_id").isNotNull())
        .select("user_id", label(F.col("created_ts")).alias("period"))
        .distinct()
    )
    return pairs.withColumn("cohort", F.min("period").over(Window.partitionBy("user_id")))


def _users_by_cohort(orders: DataFrame, bucket: str, cohort_days: DataFrame | None) -> DataFrame:
    """Rows of ``cohort``, ``period`` and ``users``, to be added up per cohort
    and period; from the orders' ``cohort_days`` (see ``activity``) where given."""
    label = calendar_date if bucket == "day" else BUCKETS[bucket][0]
    if cohort_days is None:
        return _activity_with_cohort(orders, label).select("cohort", "period", F.lit(1).alias("users"))
    return cohort_days.where(F.col("_day_users") > 0).select(
        label(F.col("first_day")).alias("cohort"), label(F.col("day")).alias("period"), F.col(f"_{bucket}_users").alias("users")
    )


def day_n_retention(orders: DataFrame, days: tuple[int, ...] = (1, 7), cohort_days: DataFrame | None = None) -> DataFrame:
    """Per daily cohort: its size and, for each offset ``n`` in ``days``, the
    share of its users with an order exactly ``n`` calendar days after the
    cohort date (3 places). Young cohorts show 0."""
    activity = _users_by_cohort(orders, "day", cohort_days).withColumn("offset", F.datediff("period", "cohort"))
    wanted = activity.where(F.col("offset").isin(0, *days))

    def users_after(n: int) -> Column:
        return F.sum(F.when(F.col("offset") == n, F.col("users")).otherwise(F.lit(0)))

    agg = wanted.groupBy(F.col("cohort").alias("first_time_order")).agg(
        users_after(0).alias("cohort_size"),
        *[users_after(n).alias(f"_d{n}") for n in days],
    )
    return agg.select(
        "first_time_order",
        "cohort_size",
        *[rounded_ratio(f"_d{n}", "cohort_size", 3).alias(f"d{n}_retention") for n in days],
    )


def retention_d1_d7(orders: DataFrame, cohort_days: DataFrame | None = None) -> DataFrame:
    return day_n_retention(orders, (1, 7), cohort_days)


def _weeks_between(cohort: Column, period: Column) -> Column:
    return F.call_function("div", F.datediff(period, cohort), F.lit(7)).cast("long")


def _months_between(cohort: Column, period: Column) -> Column:
    return ((F.year(period) * 12 + F.month(period)) - (F.year(cohort) * 12 + F.month(cohort))).cast("long")


# Retention buckets: label function, offset function and output column names.
BUCKETS = {
    "service_week": (service_week_label, _weeks_between, ("first_week_order", "week_number", "retention_by_weeks")),
    "monday_week": (monday_week_label, _weeks_between, ("first_week_order", "week_number", "retention_by_weeks")),
    "month": (month_label, _months_between, ("first_month_order", "month_number", "retention_by_months")),
}


def retention_matrix(orders: DataFrame, bucket: str = "service_week", cohort_days: DataFrame | None = None) -> DataFrame:
    """Sparse cohort-by-offset retention matrix.

    One row per cohort and offset with activity: the cohort's distinct users
    active in that period and their share of the cohort (3 places). Offset 0
    is always 1.0; empty cells have no row.
    """
    _, offset, (cohort_name, offset_name, share_name) = BUCKETS[bucket]
    cells = (
        _users_by_cohort(orders, bucket, cohort_days)
        .groupBy("cohort", offset(F.col("cohort"), F.col("period")).alias("offset"))
        .agg(F.sum("users").alias("active_users"))
    )
    # Window over the aggregated matrix: one row per cohort and offset.
    size = F.max(F.when(F.col("offset") == 0, F.col("active_users"))).over(Window.partitionBy("cohort"))
    return cells.select(
        F.col("cohort").alias(cohort_name),
        F.col("offset").alias(offset_name),
        "active_users",
        rounded_ratio("active_users", size, 3).alias(share_name),
    )


def retention_weekly(orders: DataFrame, cohort_days: DataFrame | None = None) -> DataFrame:
    return retention_matrix(orders, "service_week", cohort_days)


def retention_weekly_monday(orders: DataFrame) -> DataFrame:
    return retention_matrix(orders, "monday_week")


def retention_monthly(orders: DataFrame) -> DataFrame:
    return retention_matrix(orders, "month")


def cohort_net_revenue(orders: DataFrame, bucket: str = "service_week") -> DataFrame:
    """The revenue side of the retention matrix.

    Cohorts are as in ``retention_matrix``: a user's first period with an
    order row of any status (rows without a user or creation time take no
    part). For each cohort and offset with delivered rows (``delivered_ts``
    set): the cohort's size, those rows, their net GMV (sum of amounts minus
    sum of discounts), the cumulative net GMV up to that offset and that
    cumulative value per cohort user (2 places).

    One pass over the orders: rows are first combined into one row per
    (user, period) carrying that period's delivered sums, so the per-user
    window that finds the cohort holds at most one row per period however
    many orders a user places. Cells then aggregate those rows; a cohort's
    size is its users at offset 0, and the running sum is a window over the
    aggregated cells, one row per cohort and offset.
    """
    label, offset, (cohort_name, offset_name, _) = BUCKETS[bucket]
    delivered = F.col("delivered_ts").isNotNull()
    pairs = (
        orders.where(F.col("user_id").isNotNull() & F.col("created_ts").isNotNull())
        .groupBy("user_id", label(F.col("created_ts")).alias("period"))
        .agg(
            F.count_if(delivered).alias("_delivered"),
            F.sum(F.when(delivered, F.col("total_amount"))).alias("_total"),
            F.sum(F.when(delivered, F.col("promo_discount"))).alias("_discount"),
        )
        .withColumn("cohort", F.min("period").over(Window.partitionBy("user_id")))
    )
    cells = (
        pairs.groupBy("cohort", offset(F.col("cohort"), F.col("period")).alias("offset"))
        .agg(
            F.count(F.lit(1)).alias("_users"),
            F.sum("_delivered").alias("delivered_orders"),
            F.sum("_total").alias("_total"),
            F.sum("_discount").alias("_discount"),
        )
        .withColumn("_net", net_delivered_gmv(F.col("_total"), F.col("_discount")))
    )
    cohort = Window.partitionBy("cohort")
    running = cohort.orderBy("offset").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    measured = cells.select(
        "cohort",
        "offset",
        F.max(F.when(F.col("offset") == 0, F.col("_users"))).over(cohort).alias("cohort_size"),
        "delivered_orders",
        "_net",
        F.sum("_net").over(running).alias("_cumulative"),
    )
    return measured.where(F.col("delivered_orders") > 0).select(
        F.col("cohort").alias(cohort_name),
        F.col("offset").alias(offset_name),
        "cohort_size",
        "delivered_orders",
        to_double("_net").alias("net_gmv"),
        to_double("_cumulative").alias("cumulative_net_gmv"),
        rounded_ratio(money_cents("_cumulative"), F.col("cohort_size") * 100, 2).alias("cumulative_net_gmv_per_user"),
    )


def cohort_net_revenue_weekly(orders: DataFrame) -> DataFrame:
    return cohort_net_revenue(orders, "service_week")
