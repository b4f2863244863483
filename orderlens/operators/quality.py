"""Data-quality audits: row counts, key uniqueness, orphans, status mix and
consistency checks of the order lifecycle.

Every audit is one scan with map-side partial aggregation, so a key that
holds a large share of all rows is combined before the shuffle.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions import calendar_date, elapsed_hundredths, elapsed_micros, fractional_minutes, rounded_ratio, row_total
from orderlens.operators.shares import grand_total


def row_count(df: DataFrame, alias: str, weight: str | None = None) -> DataFrame:
    """One row with the number of rows of ``df``, repeats included."""
    return df.agg(row_total(weight).alias(alias))


def order_states(orders: DataFrame) -> DataFrame:
    """The different states of order rows and how many rows (``_rows``) are in each.

    A state is the status and which milestones are set (true or null in the
    milestone's column). Results that only count orders by these take this
    small table with ``weight="_rows"`` instead of reading the orders each.
    """
    milestones = ["created_ts", "assigned_ts", "picked_up_ts", "delivered_ts", "canceled_ts"]
    return orders.groupBy(
        "status",
        *[F.when(F.col(c).isNotNull(), F.lit(True)).alias(c) for c in milestones],
    ).agg(F.count(F.lit(1)).alias("_rows"))


def duplicate_keys(df: DataFrame, key: str, alias: str = "occurrences") -> DataFrame:
    """Non-null keys that occur in two or more rows, with their row count."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias(alias))
        .where(F.col(alias) > 1)
    )


def orphans(child: DataFrame, parent: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Rows of ``child`` whose ``key`` is null or absent from ``parent``.

    A left anti join keeps every such child row once (repeats stay repeats)
    and never multiplies rows by repeated parent keys. Adaptive execution
    broadcasts a small parent and splits a skewed child partition otherwise.
    """
    return child.select(*columns).join(parent.select(key), on=key, how="left_anti").select(*columns)


def value_shares(
    df: DataFrame, column: str, alias: str, scale: int = 100, places: int = 2, weight: str | None = None
) -> DataFrame:
    """Share of rows per distinct value (null is its own value), times ``scale``.

    The divisor is the sum of the per-value counts, taken by a scalar
    subquery over the aggregated rows; Spark reuses the aggregation's shuffle
    for it, so the table is scanned once.
    """
    counts = df.groupBy(column).agg(row_total(weight).alias("_n"))
    return counts.select(column, rounded_ratio(F.col("_n") * scale, grand_total(counts, F.col("_n")), places).alias(alias))


def status_shares(orders: DataFrame, weight: str | None = None) -> DataFrame:
    """Each status's percentage of all order rows, 2 places."""
    return value_shares(orders, "status", "status_ratio", scale=100, places=2, weight=weight)


def status_timestamp_conflicts(orders: DataFrame) -> DataFrame:
    """Rows whose final status contradicts the delivered/canceled timestamps."""
    has_delivered = F.col("delivered_ts").isNotNull()
    has_canceled = F.col("canceled_ts").isNotNull()
    status = F.col("status")
    conflict = ((status == "delivered") & (~has_delivered | has_canceled)) | (
        (status == "canceled") & (~has_canceled | has_delivered)
    )
    return orders.where(F.coalesce(conflict, F.lit(False))).select(
        "order_id",
        "status",
        has_delivered.alias("has_delivered_ts"),
        has_canceled.alias("has_canceled_ts"),
    )


# Lifecycle rules: (rule name, earlier milestone, later milestone). A rule is
# broken when both are set and the later one is strictly before the earlier.
MILESTONE_RULES = [
    ("assigned_before_created", "created_ts", "assigned_ts"),
    ("picked_up_before_assigned", "assigned_ts", "picked_up_ts"),
    ("delivered_before_picked_up", "picked_up_ts", "delivered_ts"),
    ("delivered_before_created", "created_ts", "delivered_ts"),
    ("canceled_before_created", "created_ts", "canceled_ts"),
]


def milestone_order_violations(orders: DataFrame, rules=MILESTONE_RULES) -> DataFrame:
    """One row per order row and broken lifecycle rule, with the (negative)
    gap in fractional minutes. All rules are checked in a single scan."""
    checks = [
        F.when(
            F.col(later) < F.col(earlier),
            F.struct(F.lit(name).alias("rule"), fractional_minutes(earlier, later).alias("minutes")),
        )
        for name, earlier, later in rules
    ]
    broken = F.filter(F.array(*checks), lambda c: c.isNotNull())
    return (
        orders.select("order_id", F.explode(broken).alias("_v"))
        .select("order_id", F.col("_v.rule").alias("rule"), F.col("_v.minutes").alias("minutes"))
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Null count per column, with the table's row count, in one pass."""
    cols = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    pairs = F.array(
        *[F.struct(F.lit(c.lower()).alias("column_name"), F.col(f"_n{i}").alias("null_count")) for i, c in enumerate(cols)]
    )
    return counts.select(F.inline(pairs), F.col("_total").alias("total_rows"))


@F.pandas_udf(T.StringType())
def _normal_text(s: pd.Series) -> pd.Series:
    """Unicode NFC form, trimmed of surrounding white space, lower-cased."""
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v).strip().lower())


def spelling_variants(df: DataFrame, column: str, count_alias: str) -> DataFrame:
    """Distinct stored values whose normal form (NFC, trimmed, lower-cased) is
    shared by another distinct stored value.

    Values are first reduced to distinct ones with their row counts, so the
    Python normalisation runs once per distinct value, not per row.
    """
    distinct_values = (
        df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(count_alias))
    )
    normal = distinct_values.withColumn("normal_" + column, _normal_text(F.col(column)))
    shared = normal.groupBy("normal_" + column).agg(F.count(F.lit(1)).alias("_variants")).where("_variants > 1")
    return normal.join(shared.select("normal_" + column), "normal_" + column).select(
        column, "normal_" + column, count_alias
    )


def city_spelling_variants(restaurants: DataFrame) -> DataFrame:
    return spelling_variants(restaurants, "city", "restaurant_rows")


def users_in_both_arms(assignments: DataFrame) -> DataFrame:
    """Users whose assignment rows carry two or more distinct non-null arms."""
    return (
        assignments.where(F.col("ab_group").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count_distinct("ab_group").alias("arms"))
        .where(F.col("arms") >= 2)
    )



def normal_city_forms(*frames: DataFrame) -> DataFrame:
    """``(city, normal_city)`` for each distinct non-null ``city`` value of
    the given tables; the normal form is NFC, trimmed and lower-cased.

    The Python normalisation runs once per distinct spelling. The mapping
    is small (bounded by the distinct spellings), so when it is joined back
    to a large table adaptive execution broadcasts it after measuring it,
    and splits a skewed city's partition otherwise.
    """
    values = frames[0].select("city")
    for df in frames[1:]:
        values = values.unionByName(df.select("city"))
    distinct_values = values.where(F.col("city").isNotNull()).distinct()
    return distinct_values.select("city", _normal_text(F.col("city")).alias("normal_city"))


def with_normal_city(df: DataFrame) -> DataFrame:
    """``df`` with each ``city`` in its normal form; null stays null."""
    forms = normal_city_forms(df).withColumnRenamed("city", "_stored")
    return df.join(forms, F.col("city") == F.col("_stored"), "left").select(
        *[F.col("normal_city").alias("city") if c == "city" else F.col(c) for c in df.columns]
    )


def restaurant_cities(restaurants: DataFrame) -> DataFrame:
    """``(restaurant_id, city)``: every city that lists a restaurant, in its normal form.

    Each row of the roster is normalised by itself. Spark then still knows how
    small the roster is and broadcasts it, so orders needn't be shuffled by
    restaurant, of which one may have a tenth of them.
    """
    listed = restaurants.where("restaurant_id IS NOT NULL AND city IS NOT NULL")
    return listed.select("restaurant_id", _normal_text(F.col("city")).alias("city")).distinct()


def in_normal_cities(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """``orders`` once in each city that lists their restaurant, with the normal form as ``city``."""
    return orders.join(restaurant_cities(restaurants), "restaurant_id")


# Rows written more than this many minutes after the order ended count as
# late writes.
LATE_WRITE_MINUTES = 24 * 60


def late_written_orders(orders: DataFrame, late_after_minutes: int = LATE_WRITE_MINUTES) -> DataFrame:
    """Per day on which orders ended (delivered, else canceled): rows that
    ended that day with a write time, those written more than
    ``late_after_minutes`` after the end, their share (3 places) and the
    longest end-to-write delay in minutes (2 places, may be negative when
    every row was written before its recorded end)."""
    ended = F.coalesce("delivered_ts", "canceled_ts")
    rows = orders.where(ended.isNotNull() & F.col("updated_ts").isNotNull()).select(
        calendar_date(ended).alias("date"),
        elapsed_micros(ended, "updated_ts").alias("_us"),
        elapsed_hundredths(ended, "updated_ts").alias("_h"),
    )
    agg = rows.groupBy("date").agg(
        F.count(F.lit(1)).alias("ended_rows"),
        F.count_if(F.col("_us") > F.lit(late_after_minutes * 60_000_000)).alias("late_rows"),
        F.max("_h").alias("_max"),
    )
    return agg.select(
        "date",
        "ended_rows",
        "late_rows",
        rounded_ratio("late_rows", "ended_rows", 3).alias("late_share"),
        (F.col("_max") / F.lit(100.0)).alias("max_lag_minutes"),
    )
