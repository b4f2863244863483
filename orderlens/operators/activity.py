"""User activity: active users, orders per active user and new versus
returning users per day, Monday-based week or calendar month.

"Active" means having an order row in the period, whatever its status.

Distinct counts are planned by Spark as a partial aggregate on
``(period, user)`` before any shuffle, so a user or a day that holds a large
share of all rows is combined map-side. New-versus-returning avoids joining
fact rows back to each user's first order: a user is new in exactly one
period (the period of its first order), so

    new(period)       = users whose first order falls in the period
    returning(period) = active(period) - new(period)

which needs two small aggregates and a join of per-period rows only.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import (
    calendar_date,
    money_cents,
    monday_week_label,
    monday_week_number,
    month_label,
    month_text,
    net_delivered_gmv,
    rounded_ratio,
    service_week_label,
    to_double,
    year_text,
)


@dataclass(frozen=True)
class Grain:
    """A calendar grain: output period columns derived from a timestamp."""

    name: str
    columns: Callable[[Column], list[Column]]


DAY = Grain("day", lambda ts: [calendar_date(ts).alias("date")])
WEEK = Grain("week", lambda ts: [monday_week_number(ts).alias("week"), year_text(ts).alias("year")])
MONTH = Grain("month", lambda ts: [month_text(ts).alias("month"), year_text(ts).alias("year")])

GRAINS = {"day": DAY, "week": WEEK, "month": MONTH}


def _grain(grain: str | Grain) -> Grain:
    return GRAINS[grain] if isinstance(grain, str) else grain


def period_names(grain: str | Grain) -> list[str]:
    """Output names of a grain's period columns, e.g. ``['week', 'year']``."""
    return {"day": ["date"], "week": ["week", "year"], "month": ["month", "year"]}[_grain(grain).name]


def _with_period(orders: DataFrame, g: Grain, *extra: str) -> DataFrame:
    return orders.select(*g.columns(F.col("created_ts")), *extra)


#: The first date of the period that a date falls in, for every kind of period that ``cohort_days`` counts users in.
PERIOD_STARTS = {
    "day": lambda day: day,
    "week": lambda day: F.greatest(F.trunc(day, "week"), F.trunc(day, "year")),
    "month": month_label,
    "service_week": lambda day: F.date_add(service_week_label(day), 1),
    "monday_week": monday_week_label,
}


def cohort_days(orders: DataFrame) -> DataFrame:
    """Order rows and users per day (``day``), split by the day on which these users first ordered (``first_day``).

    Results per day, week or month add these rows up instead of reading the
    orders again. Distinct users add up because a user counts in
    ``_week_users`` only on their first day with an order in that week, and so
    on. Rows without a user count in ``_orders`` alone, under a null
    ``first_day``.

    Orders are combined per user and day before the window over a user's days,
    so a very active user has one row per day there.
    """
    user_days = orders.groupBy("user_id", calendar_date("created_ts").alias("day")).agg(F.count(F.lit(1)).alias("_orders"))
    so_far = Window.partitionBy("user_id").orderBy(F.col("day").asc_nulls_last())
    known = F.col("user_id").isNotNull()
    marked = user_days.select(
        "day", "_orders", known.alias("_known"), F.min("day").over(so_far).alias("_first"), F.lag("day").over(so_far).alias("_before")
    )
    new_in = {name: F.coalesce(F.col("_before") < start(F.col("day")), F.lit(True)) for name, start in PERIOD_STARTS.items()}
    return marked.groupBy(F.when(F.col("_known"), F.col("_first")).alias("first_day"), "day").agg(
        F.sum("_orders").alias("_orders"), *[F.count_if(F.col("_known") & new).alias(f"_{name}_users") for name, new in new_in.items()]
    )


def period_totals(orders: DataFrame, grain: str | Grain = "day", days: DataFrame | None = None) -> DataFrame:
    """Order rows (``_orders``) and distinct non-null users (``_users``) per
    period; added up from ``days``, the orders' ``cohort_days``, where given."""
    g = _grain(grain)
    if days is not None:
        return days.groupBy(*g.columns(F.col("day"))).agg(
            F.sum("_orders").alias("_orders"), F.sum(f"_{g.name}_users").alias("_users")
        )
    totals = [F.count(F.lit(1)).alias("_orders"), F.count_distinct("user_id").alias("_users")]
    return _with_period(orders, g, "user_id").groupBy(*period_names(g)).agg(*totals)


def active_users_of(totals: DataFrame, grain: str | Grain = "day", alias: str | None = None) -> DataFrame:
    """``active_users`` from ``period_totals``."""
    g = _grain(grain)
    alias = alias or {"day": "dau", "week": "wau", "month": "mau"}[g.name]
    return totals.select(*period_names(g), F.col("_users").alias(alias))


def orders_per_user_of(totals: DataFrame, grain: str | Grain = "day", alias: str | None = None) -> DataFrame:
    """``orders_per_user`` from ``period_totals``."""
    g = _grain(grain)
    names = {"day": "day_order_per_user", "week": "weekly_order_per_user", "month": "monthly_order_per_user"}
    return totals.select(*period_names(g), rounded_ratio("_orders", "_users", 3).alias(alias or names[g.name]))


def active_users(orders: DataFrame, grain: str | Grain = "day", alias: str | None = None) -> DataFrame:
    """Distinct non-null ordering users per period; a period whose rows all
    lack a user shows 0."""
    return active_users_of(period_totals(orders, grain), grain, alias)


def orders_per_user(orders: DataFrame, grain: str | Grain = "day", alias: str | None = None) -> DataFrame:
    """Order rows over distinct non-null users per period, 3 places."""
    return orders_per_user_of(period_totals(orders, grain), grain, alias)


def first_order_times(orders: DataFrame) -> DataFrame:
    """Each non-null user's earliest ``created_ts`` over the whole history."""
    return (
        orders.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min("created_ts").alias("first_order_ts"))
    )


def _active_and_new(orders: DataFrame, g: Grain) -> DataFrame:
    """Distinct non-null users per period, and those of them whose first order falls in it."""
    keys = period_names(g)
    known = orders.where(F.col("user_id").isNotNull())
    active = _with_period(known, g, "user_id").groupBy(*keys).agg(F.count_distinct("user_id").alias("_active"))
    new = (
        first_order_times(known)
        .select(*g.columns(F.col("first_order_ts")))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_new"))
    )
    return active.join(new, on=keys, how="left").select(*keys, "_active", F.coalesce("_new", F.lit(0)).alias("_new"))


def new_vs_returning(orders: DataFrame, grain: str | Grain = "day", days: DataFrame | None = None) -> DataFrame:
    """Active users per period split into ``new`` (the period of the user's
    first order) and ``returning``; an empty class has no row. Added up from
    ``days``, the orders' ``cohort_days``, where given."""
    g = _grain(grain)
    keys = period_names(g)
    if days is None:
        both = _active_and_new(orders, g)
    else:
        first = F.when(F.col("day") == F.col("first_day"), F.col("_day_users")).otherwise(F.lit(0))
        both = days.groupBy(*g.columns(F.col("day"))).agg(F.sum(f"_{g.name}_users").alias("_active"), F.sum(first).alias("_new"))
    classes = F.array(
        F.struct(F.lit("new").alias("user_type"), F.col("_new").alias("users_count")),
        F.struct(F.lit("returning").alias("user_type"), (F.col("_active") - F.col("_new")).alias("users_count")),
    )
    return (
        both.select(*keys, F.inline(classes))
        .where(F.col("users_count") > 0)
        .select(*keys, "user_type", "users_count")
    )


def changed_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """The dates on which two tables of daily figures differ, with both sides of each figure.

    A date that one side lacks has nulls there; two nulls are equal.
    """
    figures = [c for c in before.columns if c != "date"]
    sides = [
        table.select("date", *[F.col(c).alias(f"{c}_{side}") for c in figures])
        for side, table in (("before", before), ("after", after))
    ]
    differs = [~F.col(f"{c}_before").eqNullSafe(F.col(f"{c}_after")) for c in figures]
    return (
        sides[0]
        .join(sides[1], "date", "full")
        .where(F.array_contains(F.array(*differs), True))
        .select("date", *[f"{c}_{side}" for c in figures for side in ("before", "after")])
    )


def daily_order_kpis(orders: DataFrame) -> DataFrame:
    """One row per creation date: volume, outcomes, active users, net
    delivered GMV (exact to the cent) and AOV."""
    delivered = F.col("delivered_ts").isNotNull()
    agg = (
        orders.select(calendar_date("created_ts").alias("date"), "*")
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(F.col("status") == "delivered").alias("delivered_orders"),
            F.count_if(F.col("status") == "canceled").alias("canceled_orders"),
            F.count_distinct("user_id").alias("active_users"),
            F.count_if(delivered).alias("delivered_rows"),
            F.sum(F.when(delivered, F.col("total_amount"))).alias("_total"),
            F.sum(F.when(delivered, F.col("promo_discount"))).alias("_discount"),
        )
    )
    net = net_delivered_gmv(F.col("_total"), F.col("_discount"))
    return agg.select(
        "date",
        "orders",
        "delivered_orders",
        "canceled_orders",
        "active_users",
        "delivered_rows",
        to_double(net).alias("net_gmv"),
        rounded_ratio(money_cents(net), F.col("delivered_rows") * 100, 2).alias("aov"),
    )
