"""Delivery operations: delivery-time service level, pickup and assignment
times, and restaurant segments (city and category).

Durations are computed per row in whole hundredths of a minute (rounded half
away from zero), so means, shares and medians are exact. Medians come from a
histogram of those durations (see ``orderlens.operators.shares``), so the
ordering work per group is bounded by the distinct durations, not by rows.
Shares of a city's cancellations divide by a per-city total taken by a
window over the aggregated segments (at most one row per roster category).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import (
    elapsed_hundredths,
    elapsed_micros,
    hundredths_to_minutes,
    money_cents,
    net_delivered_gmv,
    rounded_ratio,
    to_double,
)
from orderlens.operators.funnel import with_restaurant
from orderlens.operators.quality import normal_city_forms, restaurant_cities
from orderlens.operators.shares import histogram_summary, with_segment_total

SLA_MINUTES = 45


def delivery_time_sla(orders: DataFrame, by_restaurant: DataFrame | None = None, sla_minutes: int = SLA_MINUTES) -> DataFrame:
    """Share of deliveries strictly under ``sla_minutes`` (2 places), mean
    delivery time (2 places) and exact median of per-row rounded times,
    over rows with ``delivered_ts`` set; per restaurant city when a
    restaurants table is given."""
    rows = orders.where(F.col("delivered_ts").isNotNull()).select(
        "restaurant_id", elapsed_hundredths("created_ts", "delivered_ts").alias("_h")
    )
    by: list[str] = []
    if by_restaurant is not None:
        rows = with_restaurant(rows, by_restaurant, ["city"])
        by = ["city"]
    agg = histogram_summary(rows, by, "_h", below=sla_minutes * 100)
    measures = [
        rounded_ratio("_below", "_n", 2).alias("share_orders_less_45_minutes"),
        rounded_ratio("_sum", F.col("_n") * 100, 2).alias("avg_delivery_time"),
        (F.col("_median") / F.lit(100.0)).alias("median_delivery_time"),
    ]
    if by:
        return agg.select("city", F.col("_n").alias("delivered_orders"), *measures)
    return agg.select(*measures)


def delivery_time_sla_by_city(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    return delivery_time_sla(orders, restaurants)


def normal_city_roster(restaurants: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Distinct ``(restaurant_id, city, *extra)`` rows with the city in
    normal form (NFC, trimmed, lower-cased): a restaurant listed under two
    spellings of one city counts once. Rows without a city are left out."""
    normal = normal_city_forms(restaurants)
    return (
        restaurants.where(F.col("restaurant_id").isNotNull())
        .join(normal, "city")
        .select("restaurant_id", F.col("normal_city").alias("city"), *extra)
        .distinct()
    )


def delivery_time_sla_by_normal_city(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """``delivery_time_sla_by_city`` keyed by the restaurant city's normal
    form, so spelling variants of a city report together."""
    return delivery_time_sla(orders, normal_city_roster(restaurants)).withColumnRenamed("city", "normal_city")


def pickup_time_summary(orders: DataFrame) -> DataFrame:
    """Assignment-to-pickup minutes: rows, mean, exact median and maximum."""
    rows = orders.where(F.col("assigned_ts").isNotNull() & F.col("picked_up_ts").isNotNull()).select(
        elapsed_hundredths("assigned_ts", "picked_up_ts").alias("_h")
    )
    agg = histogram_summary(rows, [], "_h")
    return agg.select(
        F.coalesce("_n", F.lit(0)).alias("orders"),
        rounded_ratio("_sum", F.col("_n") * 100, 2).alias("avg_pickup_minutes"),
        (F.col("_median") / F.lit(100.0)).alias("median_pickup_minutes"),
        hundredths_to_minutes("_max").alias("max_pickup_minutes"),
    )


def assignment_time_by_city(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Mean creation-to-assignment minutes per restaurant city over rows with
    both ``assigned_ts`` and ``delivered_ts`` set; the unrounded mean is
    rounded to 2 places once, from the exact sum of microseconds."""
    rows = orders.where(F.col("assigned_ts").isNotNull() & F.col("delivered_ts").isNotNull()).select(
        "restaurant_id", elapsed_micros("created_ts", "assigned_ts").cast("decimal(38,0)").alias("_us")
    )
    agg = with_restaurant(rows, restaurants, ["city"]).groupBy("city").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_us").alias("_sum")
    )
    return agg.select("city", rounded_ratio("_sum", F.col("_n").cast("decimal(20,0)") * 60_000_000, 2).alias("assignment_time_minutes"))


def segment_measures(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """One conditional aggregate per restaurant city and category over the
    order rows joined to the restaurants, shared by the segment reports:
    canceled rows, delivered rows, their distinct users and net GMV, and each
    segment's share of its city's cancellations."""
    status = F.col("status")
    delivered = status == "delivered"
    rows = with_restaurant(
        orders.where(status.isin("canceled", "delivered")).select(
            "restaurant_id", "status", "user_id", "total_amount", "promo_discount"
        ),
        restaurants,
        ["city", "category"],
    )
    agg = rows.groupBy("city", "category").agg(
        F.count_if(status == "canceled").alias("canceled_orders"),
        F.count_if(delivered).alias("_delivered_rows"),
        F.count_distinct(F.when(delivered, F.col("user_id"))).alias("active_users"),
        F.sum(F.when(delivered, F.col("total_amount"))).alias("_total"),
        F.sum(F.when(delivered, F.col("promo_discount"))).alias("_discount"),
    )
    net = net_delivered_gmv(F.col("_total"), F.col("_discount"))
    return with_segment_total(agg, ["city"], "canceled_orders", "_city_canceled").select(
        "city",
        "category",
        "canceled_orders",
        rounded_ratio("canceled_orders", "_city_canceled", 2).alias("cancellation_share_by_category"),
        "_delivered_rows",
        "active_users",
        rounded_ratio(money_cents(net), F.col("active_users") * 100, 2).alias("arpu"),
    )


def segment_cancellation_mix(orders: DataFrame, restaurants: DataFrame, measures: DataFrame | None = None) -> DataFrame:
    """Canceled rows per city and category and their share of the city's
    cancellations (2 places). A share of cancellations, not a rate. Taken from
    ``measures``, the orders' ``segment_measures``, where given."""
    if measures is not None:
        return measures.where(F.col("canceled_orders") > 0).select(
            "city", "category", "canceled_orders", "cancellation_share_by_category"
        )
    canceled = orders.where(F.col("status") == "canceled").select("restaurant_id")
    counts = (
        with_restaurant(canceled, restaurants, ["city", "category"])
        .groupBy("city", "category")
        .agg(F.count(F.lit(1)).alias("canceled_orders"))
    )
    return with_segment_total(counts, ["city"], "canceled_orders", "_city_total").select(
        "city",
        "category",
        "canceled_orders",
        rounded_ratio("canceled_orders", "_city_total", 2).alias("cancellation_share_by_category"),
    )


def segment_arpu(orders: DataFrame, restaurants: DataFrame, measures: DataFrame | None = None) -> DataFrame:
    """Distinct users and net GMV per user (2 places) of delivered-status
    rows per city and category. Taken from ``measures``, the orders'
    ``segment_measures``, where given."""
    if measures is not None:
        return measures.where(F.col("_delivered_rows") > 0).select("city", "category", "active_users", "arpu")
    delivered = orders.where(F.col("status") == "delivered").select(
        "restaurant_id", "user_id", "total_amount", "promo_discount"
    )
    agg = (
        with_restaurant(delivered, restaurants, ["city", "category"])
        .groupBy("city", "category")
        .agg(
            F.count_distinct("user_id").alias("active_users"),
            F.sum("total_amount").alias("_total"),
            F.sum("promo_discount").alias("_discount"),
        )
    )
    net = net_delivered_gmv(F.col("_total"), F.col("_discount"))
    return agg.select(
        "city",
        "category",
        "active_users",
        rounded_ratio(money_cents(net), F.col("active_users") * 100, 2).alias("arpu"),
    )


_SCORECARD = ["city", "category", "canceled_orders", "cancellation_share_by_category", "active_users", "arpu"]


def segment_scorecard(orders: DataFrame, restaurants: DataFrame, measures: DataFrame | None = None) -> DataFrame:
    """Segments with both cancellations and deliveries, non-null city and
    category. Shares are taken over the whole city first, so the visible
    shares of a city may sum to less than 1. ``measures`` are the orders'
    ``segment_measures``, if at hand."""
    m = segment_measures(orders, restaurants) if measures is None else measures
    return m.where(
        (F.col("canceled_orders") > 0)
        & (F.col("_delivered_rows") > 0)
        & F.col("city").isNotNull()
        & F.col("category").isNotNull()
    ).select(*_SCORECARD)


def segment_scorecard_full(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Every segment with cancellations or deliveries; the measures of the
    side a segment lacks are null."""
    m = segment_measures(orders, restaurants)
    has_canceled = F.col("canceled_orders") > 0
    has_delivered = F.col("_delivered_rows") > 0
    return m.where(has_canceled | has_delivered).select(
        "city",
        "category",
        F.when(has_canceled, F.col("canceled_orders")).alias("canceled_orders"),
        F.when(has_canceled, F.col("cancellation_share_by_category")).alias("cancellation_share_by_category"),
        F.when(has_delivered, F.col("active_users")).alias("active_users"),
        F.when(has_delivered, F.col("arpu")).alias("arpu"),
    )


def segment_scorecard_by_normal_city(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """``segment_scorecard`` with segments keyed by the restaurant city's
    normal form and the category, so spelling variants of a city form one
    segment and one city total."""
    roster = normal_city_roster(restaurants, ("category",))
    return segment_scorecard(orders, roster).withColumnRenamed("city", "normal_city")


def restaurant_scorecard(orders: DataFrame) -> DataFrame:
    """Per non-null restaurant id: rows, canceled rows, cancel rate (3
    places), net delivered GMV and mean delivery time (2 places)."""
    delivered = F.col("delivered_ts").isNotNull()
    agg = (
        orders.where(F.col("restaurant_id").isNotNull())
        .select(
            "restaurant_id",
            "status",
            "total_amount",
            "promo_discount",
            "delivered_ts",
            elapsed_hundredths("created_ts", "delivered_ts").alias("_h"),
        )
        .groupBy("restaurant_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(F.col("status") == "canceled").alias("canceled_orders"),
            F.sum(F.when(delivered, F.col("total_amount"))).alias("_total"),
            F.sum(F.when(delivered, F.col("promo_discount"))).alias("_discount"),
            F.count("_h").alias("_timed"),
            F.sum("_h").alias("_sum_h"),
        )
    )
    return agg.select(
        "restaurant_id",
        "orders",
        "canceled_orders",
        rounded_ratio("canceled_orders", "orders", 3).alias("cancel_rate"),
        to_double(net_delivered_gmv(F.col("_total"), F.col("_discount"))).alias("delivered_net_gmv"),
        rounded_ratio("_sum_h", F.col("_timed") * 100, 2).alias("avg_delivery_time"),
    )


def hourly_order_profile(orders: DataFrame) -> DataFrame:
    """Per ISO weekday of creation (1 = Monday) and hour of creation: order
    rows, rows with ``delivered_ts`` set and their mean created-to-delivered
    time (2 places, from per-row times rounded to hundredths of a minute).
    At most 168 groups, combined map-side before the shuffle."""
    rows = orders.where(F.col("created_ts").isNotNull()).select(
        (F.weekday("created_ts") + 1).alias("weekday"),
        F.hour("created_ts").alias("hour"),
        "delivered_ts",
        elapsed_hundredths("created_ts", "delivered_ts").alias("_h"),
    )
    agg = rows.groupBy("weekday", "hour").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("delivered_ts").alias("delivered_orders"),
        F.sum("_h").alias("_sum"),
    )
    return agg.select(
        "weekday",
        "hour",
        "orders",
        "delivered_orders",
        rounded_ratio("_sum", F.col("delivered_orders") * 100, 2).alias("avg_delivery_minutes"),
    )


def user_restaurant_city_mismatch(orders: DataFrame, users: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Orders placed outside the user's home city, per pair of cities.

    Cities compare by normal form (NFC, trimmed, lower-cased), so a spelling
    variant is not a mismatch. A user or restaurant listed with several
    cities takes part with each of them. One row per pair (``user_city``,
    ``restaurant_city``) of different normal forms: ``orders``, the distinct
    order ids placed by a user of the first city at a restaurant of the
    second; ``user_city_orders``, the distinct order ids placed by users of
    the first city at any listed restaurant; and ``mismatch_share``, their
    ratio (3 places). Rows with a null order, user, restaurant or city take
    no part.

    The restaurant roster is broadcast to the orders. These join users on the
    user id (adaptive execution splits a very active user's partition).
    The joined rows are read once: grouping sets count distinct order ids
    per city pair and per user city in one aggregation (partial counts are keyed
    by order id, so a hot city pair never lands in one task), and each user
    city's total reaches its pairs through a window over the aggregated
    rows, at most one per city pair.
    """
    user_city = (
        users.where(F.col("user_id").isNotNull())
        .join(normal_city_forms(users), "city")
        .select("user_id", F.col("normal_city").alias("user_city"))
        .distinct()
    )
    restaurant_city = restaurant_cities(restaurants).withColumnRenamed("city", "restaurant_city")
    placed = (
        orders.where(F.col("order_id").isNotNull())
        .select("order_id", "user_id", "restaurant_id")
        .join(restaurant_city, "restaurant_id")
        .join(user_city, "user_id")
    )
    # Grouping levels: 0 = (user city, restaurant city), 1 = user city.
    counts = placed.groupingSets(
        [["user_city", "restaurant_city"], ["user_city"]], "user_city", "restaurant_city"
    ).agg(F.grouping_id().alias("_level"), F.count_distinct("order_id").alias("_orders"))
    city_total = F.max(F.when(F.col("_level") == 1, F.col("_orders"))).over(Window.partitionBy("user_city"))
    cells = counts.select(
        "user_city", "restaurant_city", "_level", "_orders", city_total.alias("user_city_orders")
    )
    return cells.where((F.col("_level") == 0) & (F.col("user_city") != F.col("restaurant_city"))).select(
        "user_city",
        "restaurant_city",
        F.col("_orders").alias("orders"),
        "user_city_orders",
        rounded_ratio("_orders", "user_city_orders", 3).alias("mismatch_share"),
    )
