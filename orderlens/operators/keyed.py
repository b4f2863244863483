"""Tables with unique keys and valid references, made from tables without."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_row_per_key(rows: DataFrame, key: str) -> DataFrame:
    """One row per non-null ``key``: the greatest by the other columns in
    their order, null lowest, so the order of the input doesn't matter."""
    others = [c for c in rows.columns if c != key]
    best = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(F.struct(*others)).alias("_best"))
    return best.select(*[F.col(c if c == key else f"_best.{c}").alias(c) for c in rows.columns])


def check_references(orders: DataFrame, users: DataFrame, restaurants: DataFrame) -> DataFrame:
    """``orders`` with ``signup_ts`` and ``user_city`` of the user,
    ``restaurant_city`` and ``category`` of the restaurant, and
    ``reject_reasons``, which is empty when both are known.

    ``users`` and ``restaurants`` have one row per key, so every order stays one row.
    """
    user = users.select(F.col("user_id").alias("_user"), "signup_ts", F.col("city").alias("user_city"))
    restaurant = restaurants.select(
        F.col("restaurant_id").alias("_restaurant"), F.col("city").alias("restaurant_city"), "category"
    )
    reasons = F.array_compact(
        F.array(
            F.when(F.col("user_id").isNull(), "missing_user_id").when(F.col("_user").isNull(), "unlisted_user_id"),
            F.when(F.col("restaurant_id").isNull(), "missing_restaurant_id").when(
                F.col("_restaurant").isNull(), "unlisted_restaurant_id"
            ),
        )
    )
    return (
        orders.join(user, F.col("user_id") == F.col("_user"), "left")
        .join(restaurant, F.col("restaurant_id") == F.col("_restaurant"), "left")
        .select(*orders.columns, "signup_ts", "user_city", "restaurant_city", "category", reasons.alias("reject_reasons"))
    )
