"""Breaks in daily orders: exact search against all possible cuts, planted breaks and false alarms."""

import datetime as dt
import itertools

import numpy as np

from orderlens import schemas
from orderlens.operators import breaks, quality, versions
from orderlens.plans import jobs


def all_cuts(values: np.ndarray, price: float, shortest: int) -> list[int]:
    """The best of all cuts, tried one by one."""
    tried = []
    for count in range(len(values) // shortest):
        for cut in itertools.combinations(range(1, len(values)), count):
            parts = np.split(values, cut)
            if min(map(len, parts)) >= shortest:
                tried.append((round(sum(((p - p.mean()) ** 2).sum() for p in parts) + price * count, 9), count, list(cut)))
    return min(tried)[2] if tried else []


def test_search_equals_all_cuts():
    rng = np.random.default_rng(3)
    for _ in range(300):
        values = rng.integers(0, 4, rng.integers(0, 13)).astype(float)
        price, shortest = float(rng.integers(0, 4)), int(rng.integers(1, 4))
        assert breaks.find_breaks(values, price, shortest) == all_cuts(values, price, shortest)


def test_planted_breaks_are_found_and_weekly_patterns_are_none(spark):
    """Made-up orders over 20 weeks: busy weekends everywhere, and twice as many from day 70 on in one city."""
    rng, rows = np.random.default_rng(5), []
    for restaurant, jump in ((1, 2), (2, 1)):
        for day in range(140):
            mean = 60 * (1.5 if day % 7 in (4, 5) else 1) * (jump if day >= 70 else 1)
            for _ in range(rng.poisson(mean)):
                created = dt.datetime(2025, 1, 6) + dt.timedelta(days=day)
                rows.append((len(rows), 1, restaurant, created, None, None, None, None, "created", None, None, None, None, created))
    roster = spark.createDataFrame([(1, "Ordan", "a"), (2, "Tresk", "a")], schemas.RESTAURANTS)
    found = breaks.city_order_breaks(spark.createDataFrame(rows, schemas.ORDERS), roster).collect()
    assert [r.city for r in found] == ["ordan"]
    assert abs((found[0].break_date - dt.date(2025, 1, 6)).days - 70) <= 1
    assert found[0].orders_after > 1.8 * found[0].orders_before


def test_levels_hold_all_orders(spark, data_dir):
    """The levels' means times their days add up to each city's orders."""
    source = jobs.TableSource(spark, f"{data_dir}/sf0.1")
    orders = versions.deduplicate_orders(source.orders())
    counted = {r.city: r["count"] for r in quality.in_normal_cities(orders, source.restaurants()).groupBy("city").count().collect()}
    first, last = (r.date() for r in orders.selectExpr("min(created_ts)", "max(created_ts)").first())
    by_city: dict[str, list] = {}
    for r in jobs.city_order_breaks(spark, source.folder).orderBy("city", "break_date").collect():
        by_city.setdefault(r.city, []).append(r)
    assert by_city
    for city, found in by_city.items():
        edges = [first, *[r.break_date for r in found], last + dt.timedelta(days=1)]
        means = [found[0].orders_before, *[r.orders_after for r in found]]
        days = [(b - a).days for a, b in zip(edges, edges[1:])]
        assert min(days) >= breaks.SHORTEST
        assert abs(sum(m * d for m, d in zip(means, days)) - counted[city]) <= 0.005 * sum(days)


def test_no_orders(spark):
    none = spark.createDataFrame([], schemas.ORDERS)
    assert breaks.city_order_breaks(none, spark.createDataFrame([], schemas.RESTAURANTS)).count() == 0
