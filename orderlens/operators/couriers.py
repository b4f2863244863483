"""How many couriers were busy at once.

A trip adds one busy courier when it starts and takes one away when it ends;
the running sum of these changes is the number of trips under way. Running
sums are taken within an hour of a city, on top of what earlier hours left,
so no task has to order a whole city's trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import calendar_date, rounded_ratio
from orderlens.operators.quality import in_normal_cities


def _trip_end() -> Column:
    """When an order's trip ends. It lasts from ``assigned_ts`` up to, but not
    including, its delivery or else its cancellation."""
    return F.coalesce("delivered_ts", "canceled_ts")


def _is_trip() -> Column:
    """Orders without a positive duration are no trips."""
    return F.coalesce(_trip_end() > F.col("assigned_ts"), F.lit(False))


def _with_busy(moments: DataFrame, wanted: Column) -> DataFrame:
    """The ``wanted`` rows of ``moments``, one per ``city`` and ``ts``, with
    ``busy``: the sum of ``change`` in the city up to and at that moment."""
    hour = ["city", "date", "hour"]
    moments = moments.select("*", calendar_date("ts").alias("date"), F.hour("ts").alias("hour"))
    earlier = Window.partitionBy("city").orderBy("date", "hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        moments.groupBy(*hour)
        .agg(F.sum("change").alias("change"))
        .select(*hour, F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("carried"))
    )
    so_far = Window.partitionBy(*hour).orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    inside = moments.withColumn("inside", F.sum("change").over(so_far)).where(wanted)
    return inside.join(carried, hour).withColumn("busy", F.col("carried") + F.col("inside"))


def courier_demand_peaks(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Per city and date: the most trips under way at a moment at which one
    starts, and the earliest such moment.

    ``orders`` has one row per order. A restaurant listed in several cities
    counts in each; cities are compared by their normal form.
    """

    def change(ts: Column, by: int) -> Column:
        return F.struct(ts.alias("ts"), F.lit(by).alias("change"), F.lit(by > 0).alias("starts"))

    moments = (
        in_normal_cities(orders.where(_is_trip()), restaurants)
        .select("city", F.inline(F.array(change(F.col("assigned_ts"), 1), change(_trip_end(), -1))))
        .groupBy("city", "ts")
        .agg(F.sum("change").alias("change"), F.bool_or("starts").alias("starts"))
    )
    peak = F.min(F.struct((-F.col("busy")).alias("low"), "ts"))
    return (
        _with_busy(moments, F.col("starts"))
        .groupBy("city", "date")
        .agg(peak.alias("peak"))
        .select("city", "date", (-F.col("peak.low")).alias("peak_couriers"), F.col("peak.ts").alias("peak_ts"))
    )


def cancellations_by_courier_load(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Per city and load: orders placed at that load, those canceled, and their share (3 places).

    ``orders`` has one row per order. An order's load is the number of other
    orders' trips under way in the city at its ``created_ts``. Orders count in
    every city that lists their restaurant.
    """
    created = F.col("created_ts")
    # An order whose own trip is under way when it is created is counted apart.
    busy_itself = _is_trip() & (F.col("assigned_ts") <= created) & (created < _trip_end())
    canceled = F.col("status") == "canceled"
    counts = {
        "orders": ~busy_itself,
        "canceled": ~busy_itself & canceled,
        "own_orders": busy_itself,
        "own_canceled": busy_itself & canceled,
    }

    def change(ts: Column, by: int, counted: bool = False) -> Column:
        values = [(c.cast("int") if counted else F.lit(0)).alias(name) for name, c in counts.items()]
        return F.struct(ts.alias("ts"), F.lit(by).alias("change"), *values)

    placed = F.array(change(created, 0, counted=True))
    trip = F.array(change(F.col("assigned_ts"), 1), change(_trip_end(), -1))
    moments = (
        in_normal_cities(orders, restaurants)
        .select("city", F.inline(F.when(_is_trip(), F.concat(placed, trip)).otherwise(placed)))
        .groupBy("city", "ts")
        .agg(*[F.sum(c).alias(c) for c in ("change", *counts)])
    )
    others = F.struct(F.col("busy").alias("busy_couriers"), "orders", "canceled")
    own = F.struct((F.col("busy") - 1).alias("busy_couriers"), F.col("own_orders").alias("orders"), F.col("own_canceled").alias("canceled"))
    loads = _with_busy(moments, F.col("orders") + F.col("own_orders") > 0).select("city", F.inline(F.array(others, own)))
    return (
        loads.where("orders > 0")
        .groupBy("city", "busy_couriers")
        .agg(F.sum("orders").alias("orders"), F.sum("canceled").alias("canceled_orders"))
        .withColumn("cancel_rate", rounded_ratio("canceled_orders", "orders", 3))
    )
