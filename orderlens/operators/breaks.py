"""Dates on which a city's daily orders moved to a new level.

Each city's days are a short series, whatever the number of orders, so it is
cut into levels by exact search: the cut that explains the days best, with a
price on every break that follows from how much the days scatter.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import calendar_date
from orderlens.operators.quality import in_normal_cities

#: Days that a level lasts at least.
SHORTEST = 7
#: Breaks cost this many times the variance of the days times the logarithm of their number.
PRICE = 3


def find_breaks(values: np.ndarray, price: float, shortest: int = SHORTEST) -> list[int]:
    """Where the segments after the first start, so that the squared distances
    from the segments' means, plus ``price`` per break, are smallest.

    Of equally good cuts the one with the fewest breaks wins, then the earliest.
    """
    n = len(values)
    sums = np.concatenate(([0.0], np.cumsum(values - values.mean() if n else values)))
    squares = np.concatenate(([0.0], np.cumsum((values - values.mean()) ** 2 if n else values)))
    cost, breaks, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    cost[n] = -price  # the last segment ends without a break
    for i in range(n - shortest, -1, -1):
        ends = np.arange(i + shortest, n + 1)
        spread = squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i)
        total = spread + price + cost[ends]
        best = total.min()
        equal = ends[total <= best + 1e-10 * (1 + abs(best))]
        counted = breaks[equal] + (equal < n)
        following[i] = equal[np.argmin(counted)]
        cost[i], breaks[i] = best, counted.min()
    found, at = [], 0
    while n >= shortest and following[at] < n:
        at = int(following[at])
        found.append(at)
    return found


def _breaks_of_city(days: pd.DataFrame) -> pd.DataFrame:
    first, last = days["first"].iloc[0], days["last"].iloc[0]
    dates = pd.date_range(first, last)
    orders = days.set_index(pd.to_datetime(days["date"]))["orders"].reindex(dates, fill_value=0)
    usual = orders.groupby(dates.weekday).transform("mean")
    level = (orders / usual.where(usual > 0)).fillna(0.0).to_numpy()
    scatter = float(np.mean(np.diff(level) ** 2)) / 2 if len(level) > 1 else 0.0
    starts = find_breaks(level, PRICE * scatter * math.log(len(level)))
    edges, counts = [0, *starts, len(level)], orders.to_numpy()
    sizes = [(int(counts[a:b].sum()), b - a) for a, b in zip(edges, edges[1:])]
    means = [(200 * total + n) // (2 * n) / 100 for total, n in sizes]
    rows = {"city": days["city"].iloc[0], "break_date": dates[starts].date, "orders_before": means[:-1], "orders_after": means[1:]}
    return pd.DataFrame(rows, columns=list(rows))


def city_order_breaks(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Per city and break: its date, and the mean daily orders of the levels before and after it (2 places).

    ``orders`` has one row per order; it counts in every city that lists its
    restaurant, by the city's normal form. A day is compared with the city's
    mean on that weekday, which takes out the weekly pattern.
    """
    daily = in_normal_cities(orders, restaurants).groupBy("city", calendar_date("created_ts").alias("date")).agg(F.count("*").alias("orders"))
    every = Window.partitionBy(F.lit(0))
    spanned = daily.withColumns({"first": F.min("date").over(every), "last": F.max("date").over(every)})
    return spanned.groupBy("city").applyInPandas(
        _breaks_of_city, "city string, break_date date, orders_before double, orders_after double"
    )
