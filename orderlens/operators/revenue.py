"""Revenue: net GMV and average order value per period, promo versus regular
orders, and average revenue per paying user.

Money is summed as decimals, so totals are exact to the cent and independent
of partitioning; it becomes a double only in the output. Two definitions of
net revenue are in use and both are kept:

* difference of sums, ``sum(total_amount) - sum(promo_discount)``: a row
  with a null discount keeps its amount (period GMV, ARPU);
* sum of differences, ``sum(total_amount - promo_discount)``: a row with a
  null discount adds nothing (promo comparison).

Time buckets come from ``created_ts``; rows take part when ``delivered_ts``
is set, whatever the status.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import (
    month_label,
    month_text,
    money_cents,
    net_delivered_gmv,
    rounded_ratio,
    service_week_label,
    to_double,
    year_text,
)
from orderlens.operators.funnel import with_restaurant


def _delivered():
    return F.col("delivered_ts").isNotNull()

# Period buckets for GMV and AOV: label expression and output column names.
GMV_BUCKETS = {
    "service_week": (service_week_label, ("order_week", "week_orders", "net_week_gmv", "week_aov")),
    "month": (month_label, ("order_month", "month_orders", "net_month_gmv", "month_aov")),
}


def gmv_aov(orders: DataFrame, bucket: str = "service_week") -> DataFrame:
    """Delivered rows, net GMV and AOV (2 places) per period label."""
    label, (period, n, gmv, aov) = GMV_BUCKETS[bucket]
    agg = (
        orders.where(_delivered())
        .select(label(F.col("created_ts")).alias(period), "total_amount", "promo_discount")
        .groupBy(period)
        .agg(
            F.count(F.lit(1)).alias(n),
            F.sum("total_amount").alias("_total"),
            F.sum("promo_discount").alias("_discount"),
        )
    )
    net = net_delivered_gmv(F.col("_total"), F.col("_discount"))
    return agg.select(
        period,
        n,
        to_double(net).alias(gmv),
        rounded_ratio(money_cents(net), F.col(n) * 100, 2).alias(aov),
    )


def weekly_gmv_aov(orders: DataFrame) -> DataFrame:
    return gmv_aov(orders, "service_week")


def monthly_gmv_aov(orders: DataFrame) -> DataFrame:
    return gmv_aov(orders, "month")


def promo_comparison(orders: DataFrame, labels: tuple[str, str] = ("promo", "regular")) -> DataFrame:
    """Delivered promo rows (discount > 0) against the rest: revenue as a
    sum of net amounts, row count, share of rows (3 places), mean promo
    discount (2 places; 0 for regular rows) and AOV (2 places)."""
    promo_label, regular_label = labels
    is_promo = F.coalesce(F.col("promo_discount") > 0, F.lit(False))
    agg = (
        orders.where(_delivered())
        .select(
            F.when(is_promo, F.lit(promo_label)).otherwise(F.lit(regular_label)).alias("promo_orders"),
            (F.col("total_amount") - F.col("promo_discount")).alias("_net"),
            "promo_discount",
        )
        .groupBy("promo_orders")
        .agg(
            F.sum("_net").alias("_revenue"),
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("promo_discount").alias("_discount"),
            F.count("promo_discount").alias("_discounted"),
        )
    )
    # Window over the two label rows.
    all_rows = F.sum("total_orders").over(Window.partitionBy())
    mean_discount = F.when(
        F.col("promo_orders") == promo_label,
        rounded_ratio(money_cents("_discount"), F.col("_discounted") * 100, 2),
    ).otherwise(F.lit(0.0))
    return agg.select(
        "promo_orders",
        to_double("_revenue").alias("revenue"),
        "total_orders",
        rounded_ratio("total_orders", all_rows, 3).alias("orders_share"),
        mean_discount.alias("avg_promo_discount"),
        rounded_ratio(money_cents("_revenue"), F.col("total_orders") * 100, 2).alias("aov"),
    )


def _arpu(orders: DataFrame, keys: list, places: int) -> DataFrame:
    """Distinct users, net GMV (difference of sums) and their ratio per group."""
    agg = orders.groupBy(*keys).agg(
        F.count_distinct("user_id").alias("_users"),
        F.sum("total_amount").alias("_total"),
        F.sum("promo_discount").alias("_discount"),
    )
    return agg.withColumn("_net", net_delivered_gmv(F.col("_total"), F.col("_discount"))).withColumn(
        "_arpu", rounded_ratio(money_cents("_net"), F.col("_users") * 100, places)
    )


def monthly_arpu(orders: DataFrame) -> DataFrame:
    """Net GMV of delivered rows over their distinct users, per month (3 places)."""
    months = orders.where(_delivered()).select(
        month_text("created_ts").alias("month"),
        year_text("created_ts").alias("year"),
        "user_id",
        "total_amount",
        "promo_discount",
    )
    return _arpu(months, ["month", "year"], 3).select(F.col("_arpu").alias("month_arpu"), "month", "year")


def monthly_arpu_by_city(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Monthly ARPU of delivered rows per restaurant city (3 places)."""
    months = orders.where(_delivered()).select(
        "restaurant_id",
        month_text("created_ts").alias("month"),
        year_text("created_ts").alias("year"),
        "user_id",
        "total_amount",
        "promo_discount",
    )
    joined = with_restaurant(months, restaurants, ["city"])
    return _arpu(joined, ["city", "month", "year"], 3).select(
        "city",
        "month",
        "year",
        F.col("_users").alias("active_users"),
        to_double("_net").alias("net_gmv"),
        F.col("_arpu").alias("arpu"),
    )


# The revenue cube.

CUBE = ["city", "category", "month"]
CUBE_CELL = [*CUBE, "all_cities", "all_categories", "all_months"]


def revenue_changes(after: DataFrame, before: DataFrame | None, restaurants: DataFrame) -> DataFrame:
    """By how much the cells of the revenue cube change when the order rows
    ``before`` give way to ``after``; without ``before``, all is new.

    ``restaurants`` has one row per id. Orders of null or unlisted restaurants
    count under a null city and category. A cell is a city, category and
    month, or sums over all values where ``all_cities``, ``all_categories`` or
    ``all_months`` is 1. Rows that are on both sides change nothing.
    """
    columns = ["restaurant_id", "created_ts", "total_amount", "promo_discount"]
    signed = after.where(_delivered()).select(*columns, F.lit(1).alias("sign"))
    if before is not None:
        signed = signed.union(before.where(_delivered()).select(*columns, F.lit(-1).alias("sign")))
    net = money_cents("total_amount") - F.coalesce(money_cents("promo_discount"), F.lit(0))
    changes = {"orders": F.sum("orders").cast("bigint"), "net_cents": F.sum("net_cents").cast("decimal(38,0)")}
    counted = [c.alias(name) for name, c in changes.items()]
    parts = (
        signed.withColumns({"month": month_label("created_ts"), "orders": F.col("sign"), "net_cents": net * F.col("sign")})
        .groupBy("restaurant_id", "month")
        .agg(*counted)
        .join(restaurants.select("restaurant_id", "city", "category"), "restaurant_id", "left")
        .groupBy(*CUBE)
        .agg(*counted)
    )
    sums_over = [F.grouping(c).cast("int").alias(name) for c, name in zip(CUBE, CUBE_CELL[3:])]
    cells = parts.cube(*CUBE).agg(*sums_over, *counted).select(*CUBE_CELL, *changes)
    return cells.where("orders != 0 OR net_cents != 0")


def revenue_cube(changes: DataFrame) -> DataFrame:
    """The cube that all ``changes`` so far make: orders, net revenue and mean order value of every cell with orders."""
    cells = changes.groupBy(*CUBE_CELL).agg(F.sum("orders").alias("orders"), F.sum("net_cents").alias("_cents"))
    return cells.where("orders > 0").select(
        *CUBE_CELL,
        "orders",
        to_double(F.col("_cents") / 100).alias("net_gmv"),
        (rounded_ratio("_cents", "orders", 0) / 100).alias("aov"),
    )


def revenue_change_drivers(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Per city and month: the change of net revenue against the month before,
    split into the effects of more users, more orders per user and larger orders.

    ``orders`` has one row per order and ``restaurants`` one per id; orders of
    null or unlisted restaurants make up a city of their own, null. Revenue is
    the product of the three factors, so the logarithms of their changes add up
    to that of revenue, and each takes its share of the change (the logarithmic
    mean Divisia method). Cities without orders in the month before have no row.
    """
    known = orders.where(_delivered() & F.col("user_id").isNotNull())
    net = money_cents("total_amount") - F.coalesce(money_cents("promo_discount"), F.lit(0))
    months = (
        known.join(restaurants.select("restaurant_id", "city"), "restaurant_id", "left")
        .groupBy("city", month_label("created_ts").alias("month"))
        .agg(F.sum(net).alias("cents"), F.count(F.lit(1)).alias("orders"), F.count_distinct("user_id").alias("users"))
    )
    factors = F.struct(
        "month",
        (to_double("cents") / 100).alias("net"),
        F.col("users").cast("double").alias("users"),
        (F.col("orders") / F.col("users")).alias("frequency"),
        (to_double("cents") / 100 / F.col("orders")).alias("value"),
    )
    # One row per month of a city.
    before = F.lag("now").over(Window.partitionBy("city").orderBy("month"))
    compared = months.select("city", "month", factors.alias("now")).withColumn("before", before)
    compared = compared.where(F.col("before.month") == F.add_months("month", -1))
    now, then = F.col("now.net"), F.col("before.net")
    weight = F.when((now > 0) & (then > 0), F.when(now == then, now).otherwise((now - then) / F.log(now / then)))

    def effect(factor: str) -> Column:
        return weight * F.log(F.col(f"now.{factor}") / F.col(f"before.{factor}"))

    return compared.select(
        "city",
        "month",
        now.alias("net_gmv"),
        (now - then).alias("change"),
        effect("users").alias("users_effect"),
        effect("frequency").alias("frequency_effect"),
        effect("value").alias("order_value_effect"),
    )
