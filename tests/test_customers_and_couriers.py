"""Courier peaks, the value of promo customers, repeat-order forecasts and the
significance of the experiment, on small made-up tables and on the sample."""

import datetime as dt
import math
from collections import defaultdict
from decimal import Decimal

import pytest

from orderlens import schemas
from orderlens.operators import couriers, customers, experiments, versions
from orderlens.plans import jobs

START = dt.datetime(2025, 1, 1)


def order(order_id, user=1, restaurant=1, created=0.0, assigned=None, delivered=None, canceled=None, status="delivered", amount="100", promo="0"):
    """A made-up order; times are hours after ``START``."""
    at = [None if h is None else START + dt.timedelta(hours=h) for h in (created, assigned, None, delivered, canceled)]
    discount = None if promo is None else Decimal(promo)
    return (order_id, user, restaurant, *at, status, None, Decimal(amount), Decimal(10), discount, START)


def orders(spark, *rows):
    return spark.createDataFrame(list(rows), schemas.ORDERS)


def test_peaks_count_trips_of_earlier_days_but_not_those_that_just_ended(spark):
    table = orders(
        spark,
        order(1, assigned=23, delivered=26),
        order(2, assigned=23.5, delivered=24.5),
        order(3, assigned=24.5, canceled=25),  # starts when order 2 ends
        order(4, assigned=25.5, delivered=27),
        order(5, assigned=26, delivered=26),  # no duration
        order(6, restaurant=9, assigned=24, delivered=30),  # unlisted
        order(7, restaurant=None, assigned=24, delivered=30),
    )
    roster = [(1, "Tresk", "a"), (1, " tresk", "b"), (1, "Ordan", "a"), (2, None, "a")]
    peaks = couriers.courier_demand_peaks(table, spark.createDataFrame(roster, schemas.RESTAURANTS))
    found = {(r.city, r.date.day): (r.peak_couriers, (r.peak_ts - START).total_seconds() / 3600) for r in peaks.collect()}
    assert found == {(c, day): peak for c in ("tresk", "ordan") for day, peak in ((1, (2, 23.5)), (2, (2, 24.5)))}


def test_promo_customers_within_thirty_days(spark):
    day = 24
    table = orders(
        spark,
        order(2, user=1, created=0, promo="5"),  # the smaller id is first
        order(3, user=1, created=0, delivered=1, amount="50", promo=None),
        order(4, user=1, created=30 * day, delivered=30 * day + 1),  # too late to count
        order(5, user=2, created=1, promo=None),
        order(6, user=2, created=day, status="canceled"),
        order(7, user=3, created=40 * day, promo="5"),  # first order too recent
        order(8, user=None, created=90 * day),
        order(9, user=4, created=70 * day - 30 * day),
        order(10, user=4, created=70 * day),
    )
    result = {tuple(r) for r in customers.promo_acquisition_value(table).collect()}
    assert result == {("promo", 2, 10.0, 1, 0.5, 50.0, 25.0), ("regular", 2, 0.0, 1, 0.5, 0.0, 0.0)}


def test_forecast_beats_the_overall_share(spark, data_dir):
    rows = jobs.repeat_order_forecast(spark, f"{data_dir}/sf0.01").collect()
    share = sum(r.ordered for r in rows) / len(rows)
    error = sum((r.probability - r.ordered) ** 2 for r in rows) / len(rows)
    assert error < 0.85 * share * (1 - share)
    assert all(0 <= r.probability <= 1 for r in rows)


def test_forecast_knows_nothing_after_the_cutoff(spark):
    day, past = 24, [order(i, user=i % 7, created=i * 13 % 1500) for i in range(200)]
    last = order(900, user=1, created=100 * day)
    later = [order(901 + i, user=i, created=80 * day) for i in range(5)]

    def forecasts(*rows):
        return {r.user_id: r.probability for r in customers.repeat_order_forecast(orders(spark, *rows)).collect()}

    assert forecasts(*past, last) == pytest.approx(forecasts(*past, last, *later))
    short = forecasts(order(1, user=1, created=0), order(2, user=2, created=31 * day))
    assert list(short) == [1] and 0 <= short[1] <= 1


def test_significance_equals_a_plain_computation(spark, data_dir):
    """The same formulas over Python lists, on a table with nulls and repeated rows."""
    folder = f"{data_dir}/odd"
    source = jobs.TableSource(spark, folder)
    arms, entered = defaultdict(set), {}
    for r in source.assignments().collect():
        arms[r.user_id].add(r.ab_group)
        entered[r.user_id] = min(r.assigned_ts, entered.get(r.user_id, r.assigned_ts))
    users = {u: dict.fromkeys(["orders", "delivered", "canceled", "gmv", "priced", "minutes", "timed"], 0.0) for u in arms if arms[u] in ({"A"}, {"B"})}
    for r in versions.deduplicate_orders(source.orders()).collect():
        if r.user_id in users and r.created_ts >= entered[r.user_id]:
            sums = users[r.user_id]
            sums["orders"] += 1
            sums["delivered"] += r.status == "delivered"
            sums["canceled"] += r.status == "canceled"
            if r.promo_discount is not None:
                sums["gmv"] += float(r.total_amount + r.delivery_fee - r.promo_discount)
                sums["priced"] += 1
            if r.status == "delivered" and r.delivered_ts:
                sums["minutes"] += (r.delivered_ts - r.created_ts).total_seconds() / 60
                sums["timed"] += 1
    parts = {
        "orders_per_user": ("orders", None),
        "delivered_rate": ("delivered", "orders"),
        "cancel_rate": ("canceled", "orders"),
        "aov": ("gmv", "priced"),
        "avg_delivery_minutes": ("minutes", "timed"),
    }
    rows = {r.metric: r for r in jobs.ab_test_significance(spark, folder).collect()}
    assert set(rows) == set(parts)
    for metric, (x, y) in parts.items():
        value, variance = {}, 0.0
        for arm in "AB":
            pairs = [(s[x], s[y] if y else 1.0) for u, s in users.items() if arms[u] == {arm}]
            n, total = len(pairs), sum(b for _, b in pairs)
            value[arm] = sum(a for a, _ in pairs) / total
            variance += n / (n - 1) * sum((a - value[arm] * b) ** 2 for a, b in pairs) / total**2
            assert n == rows[metric]["users_" + arm.lower()]
        z = (value["B"] - value["A"]) / math.sqrt(variance)
        assert rows[metric].value_a == pytest.approx(value["A"], rel=1e-5)
        assert rows[metric].std_error == pytest.approx(math.sqrt(variance), rel=1e-4)
        assert rows[metric].p_value == pytest.approx(math.erfc(abs(z) / math.sqrt(2)), abs=2e-3)


def test_empty_tables(spark):
    none, roster = orders(spark), spark.createDataFrame([], schemas.RESTAURANTS)
    assert not couriers.courier_demand_peaks(none, roster).collect()
    assert not customers.promo_acquisition_value(none).collect()
    assert not customers.repeat_order_forecast(none).collect()
    metrics = experiments.ab_test_significance(none, spark.createDataFrame([], schemas.AB_ASSIGNMENTS)).collect()
    assert [tuple(r)[1:] for r in metrics] == [(0, 0, None, None, None, None, None)] * 5
    lone = spark.createDataFrame([(1, "A", START)], schemas.AB_ASSIGNMENTS)
    values = {r.metric: (r.users_a, r.value_a, r.p_value) for r in experiments.ab_test_significance(none, lone).collect()}
    assert values["orders_per_user"] == (1, 0.0, None) and values["aov"] == (1, None, None)
