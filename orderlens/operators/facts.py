"""Enriched order rows and per-user order summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import calendar_date, elapsed_hundredths, hundredths_to_minutes, net_delivered_gmv, to_double
from orderlens.operators.funnel import with_restaurant


def order_facts(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Order rows with restaurant city and category, assignment and delivery
    minutes (2 places), net amount and a promo flag.

    A row pairs with every restaurants row of its restaurant id; a row with
    no listed restaurant is kept once with null city and category.
    """
    joined = with_restaurant(orders, restaurants, ["city", "category"], how="left")
    promo = F.col("promo_discount")
    return joined.select(
        "order_id",
        "user_id",
        "restaurant_id",
        "city",
        "category",
        "created_ts",
        "status",
        hundredths_to_minutes(elapsed_hundredths("created_ts", "assigned_ts")).alias("assign_minutes"),
        hundredths_to_minutes(elapsed_hundredths("created_ts", "delivered_ts")).alias("delivery_minutes"),
        (F.col("total_amount") - promo).alias("net_amount"),
        F.when(promo > 0, F.lit(1)).otherwise(F.lit(0)).cast("int").alias("is_promo"),
    )


def user_order_summary(orders: DataFrame) -> DataFrame:
    """Per non-null user: first and last order time, row counts, net
    delivered spend (exact to the cent, 0 when none) and daily cohort."""
    delivered = F.col("delivered_ts").isNotNull()
    agg = (
        orders.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.min("created_ts").alias("first_order_ts"),
            F.max("created_ts").alias("last_order_ts"),
            F.count(F.lit(1)).alias("orders"),
            F.count_if(F.col("status") == "delivered").alias("delivered_orders"),
            F.sum(F.when(delivered, F.col("total_amount"))).alias("_total"),
            F.sum(F.when(delivered, F.col("promo_discount"))).alias("_discount"),
        )
    )
    return agg.select(
        "user_id",
        "first_order_ts",
        "last_order_ts",
        "orders",
        "delivered_orders",
        to_double(net_delivered_gmv(F.col("_total"), F.col("_discount"))).alias("net_spend"),
        calendar_date("first_order_ts").alias("cohort_date"),
    )
