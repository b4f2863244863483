"""What customers do after their first order, and whether they will order again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import calendar_date, elapsed_micros, money_cents, net_delivered_gmv, rounded_ratio, to_double

#: Days in which a repeat order counts, and which a forecast looks ahead.
HORIZON_DAYS = 30


def _before(ts: Column, days: int) -> Column:
    return ts - F.make_dt_interval(F.lit(days))


def promo_acquisition_value(orders: DataFrame, days: int = HORIZON_DAYS) -> DataFrame:
    """Customers won with a promo order against the others: how many order
    again within ``days`` of the first order, and their net revenue in that time.

    ``orders`` has one row per order. Users whose first order is too recent to
    have had that time take no part.
    """
    known = orders.where("user_id IS NOT NULL")
    latest = known.agg(F.max("created_ts")).scalar()
    first = F.min(F.struct("created_ts", "order_id", "promo_discount"))
    won = known.groupBy("user_id").agg(first.alias("first")).where(F.col("first.created_ts") <= _before(latest, days))
    follow_up = (F.col("order_id") != F.col("first.order_id")) & (_before(F.col("created_ts"), days) < F.col("first.created_ts"))
    delivered = follow_up & F.col("delivered_ts").isNotNull()
    users = (
        known.join(won, "user_id")
        .groupBy("user_id")
        .agg(
            F.first("first.promo_discount").alias("discount"),
            F.bool_or(follow_up).alias("repeats"),
            F.sum(F.when(delivered, F.col("total_amount"))).alias("amount"),
            F.sum(F.when(delivered, F.col("promo_discount"))).alias("later_discount"),
        )
    )
    kind = F.when(F.col("discount") > 0, "promo").otherwise("regular")
    revenue = net_delivered_gmv(F.sum("amount"), F.sum("later_discount"))
    return (
        users.groupBy(kind.alias("first_order"))
        .agg(
            F.count("*").alias("users"),
            F.coalesce(F.sum("discount"), F.lit(0)).alias("discount"),
            F.count_if("repeats").alias("repeat_users"),
            revenue.alias("revenue"),
        )
        .select(
            "first_order",
            "users",
            to_double("discount").alias("first_discount"),
            "repeat_users",
            rounded_ratio("repeat_users", "users", 3).alias("repeat_share"),
            to_double("revenue").alias("followup_revenue"),
            rounded_ratio(money_cents("revenue"), F.col("users") * 100, 2).alias("revenue_per_user"),
        )
    )


def _chance(order_days: Column, observed: Column, shape: Column, scale: Column, days: int) -> Column:
    """The chance of an order within ``days`` for a user with that many order days in ``observed`` days."""
    return 1 - F.pow((scale + observed) / (scale + observed + days), shape + order_days)


def repeat_order_forecast(orders: DataFrame, days: int = HORIZON_DAYS) -> DataFrame:
    """Per user with an order before the cutoff, ``days`` before the latest
    order: the forecast chance of an order from the cutoff on, and whether there was one.

    Users order at random, each at a rate of their own, and rates follow a
    gamma distribution. Of a grid of such distributions, the one is taken that
    best forecasts the last ``days`` before the cutoff from the time before
    them, by squared error. Days with orders are counted, so repeated rows and
    several orders on a day don't matter. A history of less than ``days``
    can't be split that way; the first distribution of the grid serves then.
    """
    known = orders.where("user_id IS NOT NULL").select("user_id", "created_ts")
    cutoff = _before(known.agg(F.max("created_ts")).scalar(), days)
    split = _before(cutoff, days)
    active = known.groupBy("user_id", calendar_date("created_ts").alias("date")).agg(
        F.min("created_ts").alias("low"), F.max("created_ts").alias("high")
    )
    users = active.groupBy("user_id").agg(
        F.count_if(F.col("low") < cutoff).alias("order_days"),
        F.count_if(F.col("low") < split).alias("early_days"),
        F.bool_or((F.col("low") < cutoff) & (F.col("high") >= split)).cast("int").alias("ordered_before"),
        F.bool_or(F.col("high") >= cutoff).cast("int").alias("ordered"),
    )
    start = known.agg(F.min("created_ts")).scalar()

    def days_until(end: Column) -> Column:
        return elapsed_micros(start, end) / F.lit(86_400_000_000.0)

    shapes = F.explode(F.transform(F.sequence(F.lit(1), F.lit(60)), lambda i: i / 20))
    scales = F.explode(F.transform(F.sequence(F.lit(0), F.lit(20)), lambda i: F.pow(F.lit(2.0), i / 2)))
    # At most one row per number of days and outcome meets the grid.
    outcomes = users.where("early_days > 0").groupBy("early_days", "ordered_before").agg(F.count("*").alias("users"))
    missed = _chance(F.col("early_days"), days_until(split), F.col("shape"), F.col("scale"), days) - F.col("ordered_before")
    best = (
        outcomes.select("*", shapes.alias("shape"))
        .select("*", scales.alias("scale"))
        .groupBy("shape", "scale")
        .agg(F.sum(F.col("users") * missed * missed).alias("error"))
        .agg(F.min(F.struct("error", "shape", "scale")))
        .scalar()
    )
    shape, scale = (F.coalesce(best.getField(name), F.lit(least)) for name, least in (("shape", 0.05), ("scale", 1.0)))
    forecast = _chance(F.col("order_days"), days_until(cutoff), shape, scale, days)
    return users.where("order_days > 0").select("user_id", forecast.alias("probability"), "ordered")


def second_order_curve(orders: DataFrame) -> DataFrame:
    """Per number of days after which some user placed a second order: users
    who could still do so, those who did on that day, and the share of all who
    have done so by then.

    ``orders`` has one row per order. Users with one order count for as long as
    they have been observed, so recent customers neither lower the share nor
    drop out (the Kaplan-Meier estimate).
    """
    dates = orders.where("user_id IS NOT NULL").groupBy("user_id", calendar_date("created_ts").alias("date")).agg(F.count("*").alias("orders"))
    day = F.struct("date", "orders")
    users = dates.groupBy("user_id").agg(F.min(day).alias("first"), F.slice(F.array_sort(F.collect_list("date")), 2, 1).alias("next"))
    latest = dates.agg(F.max("date")).scalar()
    second = F.when(F.col("first.orders") > 1, F.col("first.date")).otherwise(F.get("next", F.lit(0)))
    waits = users.select(
        F.datediff(F.coalesce(second, latest), F.col("first.date")).cast("bigint").alias("day"), second.isNotNull().alias("finished")
    )
    by_day = waits.groupBy("day").agg(F.count("*").alias("users"), F.count_if("finished").alias("second_orders"))
    # One row per day of the calendar at most.
    later = Window.orderBy("day").rowsBetween(0, Window.unboundedFollowing)
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    share = F.col("second_orders") / F.col("users_at_risk")
    return (
        by_day.withColumn("users_at_risk", F.sum("users").over(later))
        .withColumn("ordered_share", 1 - F.product(1 - share).over(so_far))
        .where("second_orders > 0")
        .select("day", "users_at_risk", "second_orders", "ordered_share")
    )
