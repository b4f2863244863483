"""City audiences from small daily summaries.

A summary stands for the set of users who ordered in a city on a date. It is a
sketch of at most 128 KB, whatever the number of users. Summaries can be
united, intersected and subtracted, so they answer for any period, and which
users stayed or left, without going back to the orders. Sets of up to 16,384
users are counted exactly; beyond that the standard error is below 1%.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import calendar_date, month_label
from orderlens.operators.quality import in_normal_cities

#: Binary logarithm of the hashes that a sketch keeps.
SKETCH_SIZE = 14


def daily_audiences(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """``(city, date, users)``: one summary per city and date with orders of known users.

    Orders count in every city that lists their restaurant, by the city's normal form.
    """
    ordered = in_normal_cities(orders.where(F.col("user_id").isNotNull()), restaurants)
    by_date = ordered.groupBy("city", calendar_date("created_ts").alias("date"))
    return by_date.agg(F.theta_sketch_agg("user_id", SKETCH_SIZE).alias("users"))


def _size(users: Column) -> Column:
    return F.coalesce(F.theta_sketch_estimate(users), F.lit(0)).cast("double")


def audience_between(daily: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Estimated active users per city from ``first`` to ``last``, both included."""
    days = daily.where(F.col("date").between(F.lit(first), F.lit(last)))
    united = days.groupBy("city").agg(F.theta_union_agg("users", SKETCH_SIZE).alias("users"))
    return united.select("city", _size(F.col("users")).alias("active_users"))


def monthly_audience_changes(daily: DataFrame) -> DataFrame:
    """Per city and month with active users: their estimated number, how many
    of them were active in the month before, and how many of that month's are gone."""
    months = daily.groupBy("city", month_label("date").alias("month")).agg(F.theta_union_agg("users", SKETCH_SIZE).alias("users"))
    before = F.lag(F.struct("month", "users")).over(Window.partitionBy("city").orderBy("month"))
    compared = months.withColumn("before", before).withColumn(
        "before", F.when(F.col("before.month") == F.add_months("month", -1), F.col("before.users"))
    )
    return compared.select(
        "city",
        "month",
        _size(F.col("users")).alias("active_users"),
        _size(F.theta_intersection("before", "users")).alias("kept_users"),
        _size(F.theta_difference("before", "users")).alias("lost_users"),
    )
