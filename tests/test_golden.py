"""Hand-worked results on an eight-order service history.

Users 1 to 5 (user 5 never orders); users 1, 3 and 5 are in arm A, 2 and 4
in arm B. Restaurants 10 (north, cat_0), 11 (north, cat_1) and 12 (south,
cat_0). Milestones are minutes after creation; every delivery fee is 100.
The orders straddle New Year 2025, so Monday-based week numbers 53 and 00
and Tuesday-to-Monday service weeks both show up.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.operators import activity, experiments, funnel, operations, quality, retention, revenue

from tests.helpers import rows, same_rows

# (order_id, user_id, restaurant_id, created, assigned, picked_up, delivered,
#  canceled, status, cancel_reason, total_amount, promo_discount)
ORDERS = [
    (1, 1, 10, "2024-12-30 10:00:00", 5, 15, 30, None, "delivered", None, 1000, 0),
    (2, 1, 10, "2024-12-31 23:50:00", 4, 20, 44, None, "delivered", None, 500, 50),
    (3, 1, 11, "2025-01-06 12:00:00", 6, 18, 45, None, "delivered", None, 800, 0),
    (4, 2, 10, "2024-12-30 11:00:00", None, None, None, 2, "canceled", "client", 600, 0),
    (5, 2, 10, "2025-01-01 09:00:00", 9, 25, 60, None, "delivered", None, 1200, 200),
    (6, 3, 12, "2025-01-01 18:00:00", 3, None, None, 6, "canceled", "courier", 400, 40),
    (7, 4, 12, "2025-01-07 08:00:00", 7, 20, None, 25, "canceled", "courier", 700, 0),
    (8, 4, 12, "2025-01-07 20:00:00", 5, None, None, 8, "canceled", "restaurant", 300, 0),
]


def _ts(s):
    return dt.datetime.fromisoformat(s)


def _after(created, minutes):
    return None if minutes is None else created + dt.timedelta(minutes=minutes)


@pytest.fixture(scope="module")
def tables(spark):
    order_rows = []
    for oid, uid, rid, created, a, p, d, c, status, reason, total, promo in ORDERS:
        t0 = _ts(created)
        order_rows.append(
            (
                oid, uid, rid, t0, _after(t0, a), _after(t0, p), _after(t0, d), _after(t0, c), status, reason,
                Decimal(total), Decimal(100), Decimal(promo), t0,
            )
        )
    orders = spark.createDataFrame(order_rows, schemas.ORDERS)
    restaurants = spark.createDataFrame(
        [(10, "north", "cat_0"), (11, "north", "cat_1"), (12, "south", "cat_0")], schemas.RESTAURANTS
    )
    signup = _ts("2024-01-01 00:00:00")
    assignments = spark.createDataFrame(
        [(1, "A", signup), (3, "A", signup), (5, "A", signup), (2, "B", signup), (4, "B", signup)], schemas.AB_ASSIGNMENTS
    )
    return orders, restaurants, assignments


def check(df, expected):
    ok, why = same_rows(rows(expected), rows(df.collect()))
    assert ok, why


def test_status_shares_are_percentages(tables):
    orders, _, _ = tables
    check(quality.status_shares(orders), [("canceled", 50.0), ("delivered", 50.0)])


def test_wau_splits_new_year_week(tables):
    orders, _, _ = tables
    wau = activity.active_users(orders, "week").select("wau", "week", "year")
    check(wau, [(2, "53", "2024"), (2, "00", "2025"), (2, "01", "2025")])


def test_mau_counts_canceled_orders(tables):
    orders, _, _ = tables
    check(activity.active_users(orders, "month").select("mau", "month", "year"), [(2, "12", "2024"), (4, "01", "2025")])


def test_orders_per_user_monthly(tables):
    orders, _, _ = tables
    check(activity.orders_per_user(orders, "month"), [("12", "2024", 1.5), ("01", "2025", 1.25)])


def test_new_vs_returning_monthly(tables):
    orders, _, _ = tables
    check(
        activity.new_vs_returning(orders, "month"),
        [("12", "2024", "new", 2), ("01", "2025", "new", 2), ("01", "2025", "returning", 2)],
    )


def test_new_vs_returning_weekly_week_and_year_must_match(tables):
    orders, _, _ = tables
    # User 1 first orders in 2024 week 53 and is returning in 2025 week 01;
    # user 2 orders in 2024 week 53 and again in 2025 week 00.
    check(
        activity.new_vs_returning(orders, "week"),
        [
            ("53", "2024", "new", 2),
            ("00", "2025", "new", 1),
            ("00", "2025", "returning", 1),
            ("01", "2025", "new", 1),
            ("01", "2025", "returning", 1),
        ],
    )


def test_order_funnel_ratios_are_step_to_step(tables):
    orders, _, _ = tables
    check(funnel.order_funnel(orders), [(8, 0.875, 7, 0.714, 5, 0.8, 4)])


def test_cancellation_timing_divides_by_all_orders(tables):
    orders, _, _ = tables
    check(funnel.cancellation_timing(orders), [(0.5, 0.125, 0.375)])


def test_cancellation_reasons(tables):
    orders, _, _ = tables
    check(funnel.cancellation_reasons(orders), [("courier", 2, 0.5), ("client", 1, 0.25), ("restaurant", 1, 0.25)])


def test_day_one_and_seven_retention_use_calendar_days(tables):
    orders, _, _ = tables
    check(
        retention.retention_d1_d7(orders),
        [
            (dt.date(2024, 12, 30), 2, 0.5, 0.5),
            (dt.date(2025, 1, 1), 1, 0.0, 0.0),
            (dt.date(2025, 1, 7), 1, 0.0, 0.0),
        ],
    )


def test_weekly_retention_uses_tuesday_weeks(tables):
    orders, _, _ = tables
    check(
        retention.retention_weekly(orders),
        [
            (dt.date(2024, 12, 23), 0, 2, 1.0),
            (dt.date(2024, 12, 23), 1, 2, 1.0),
            (dt.date(2024, 12, 30), 0, 1, 1.0),
            (dt.date(2025, 1, 6), 0, 1, 1.0),
        ],
    )


def test_weekly_gmv_uses_tuesday_weeks(tables):
    orders, _, _ = tables
    check(
        revenue.weekly_gmv_aov(orders),
        [(dt.date(2024, 12, 23), 1, 1000.0, 1000.0), (dt.date(2024, 12, 30), 3, 2250.0, 750.0)],
    )


def test_promo_comparison(tables):
    orders, _, _ = tables
    check(
        revenue.promo_comparison(orders),
        [("promo", 1450.0, 2, 0.5, 125.0, 725.0), ("regular", 1800.0, 2, 0.5, 0.0, 900.0)],
    )


def test_monthly_arpu_keeps_order_in_its_creation_month(tables):
    orders, _, _ = tables
    check(revenue.monthly_arpu(orders), [(1450.0, "12", "2024"), (900.0, "01", "2025")])


def test_delivery_time_sla_exactly_45_misses(tables):
    orders, _, _ = tables
    check(operations.delivery_time_sla(orders), [(0.5, 44.75, 44.5)])


def test_assignment_time_leaves_out_canceled_orders(tables):
    orders, restaurants, _ = tables
    check(operations.assignment_time_by_city(orders, restaurants), [("north", 6.0)])


def test_segment_scorecard_drops_one_sided_segments(tables):
    orders, restaurants, _ = tables
    check(operations.segment_scorecard(orders, restaurants), [("north", "cat_0", 1, 1.0, 2, 1225.0)])


def test_segment_scorecard_full_keeps_them(tables):
    orders, restaurants, _ = tables
    check(
        operations.segment_scorecard_full(orders, restaurants),
        [
            ("north", "cat_0", 1, 1.0, 2, 1225.0),
            ("north", "cat_1", None, None, 1, 800.0),
            ("south", "cat_0", 3, 1.0, None, None),
        ],
    )


def test_ab_group_sizes_include_users_without_orders(tables):
    _, _, assignments = tables
    check(experiments.ab_group_sizes(assignments), [("A", 3, 0.6), ("B", 2, 0.4)])


def test_ab_group_metrics(tables):
    orders, _, assignments = tables
    metrics = experiments.ab_group_metrics(experiments.ab_order_facts(orders, assignments))
    check(
        metrics,
        [
            ("A", 2, 4, 3, 1, 0.75, 0.25, 3010.0, 2, 0.5, 752.5, 4.5, 39.67),
            ("B", 2, 4, 1, 3, 0.25, 0.75, 3000.0, 1, 0.25, 750.0, 7.0, 60.0),
        ],
    )


def test_ab_lift_uses_rounded_delivery_means(tables):
    orders, _, assignments = tables
    lift = experiments.ab_lift(experiments.ab_group_metrics(experiments.ab_order_facts(orders, assignments)))
    check(lift, [(0.75, -0.5, -66.667, 0.25, 0.5, 200.0, 39.67, 20.33, 51.248)])


def test_ab_lift_swapping_arms_negates_absolute_differences(tables):
    orders, _, assignments = tables
    metrics = experiments.ab_group_metrics(experiments.ab_order_facts(orders, assignments))
    ab = experiments.ab_lift(metrics).collect()[0]
    ba = experiments.ab_lift(metrics, control="B", treatment="A").collect()[0]
    for column in ["diff_abs_delivered", "diff_abs_cancel", "diff_abs_delivery_minutes"]:
        assert ab[column] == -ba[column]


def test_ab_lift_has_no_row_when_an_arm_is_missing(tables):
    orders, _, assignments = tables
    only_a = assignments.where("ab_group = 'A'")
    metrics = experiments.ab_group_metrics(experiments.ab_order_facts(orders, only_a))
    assert experiments.ab_lift(metrics).count() == 0


def test_ab_lift_zero_control_cancellations_gives_null_percentage(spark, tables):
    orders, _, assignments = tables
    metrics = experiments.ab_group_metrics(experiments.ab_order_facts(orders.where("status = 'delivered'"), assignments))
    row = experiments.ab_lift(metrics).collect()[0]
    assert row["cancel_rate"] == 0.0
    assert row["diff_pct_cancel"] is None


@pytest.fixture(scope="module")
def odd_days(spark):
    """Orders that come twice, lack a user or a creation time, or stand on the edges of weeks and months."""
    days = ["2024-12-29", "2024-12-30", "2024-12-31", "2025-01-01", "2025-01-05", "2025-01-06", "2025-01-07", "2025-02-01", None]
    placed = [(user, day) for i, day in enumerate(days) for user in (1, 2, 3, None) if (i + (user or 0)) % 3 or day is None]
    placed += [(1, "2025-01-06"), (4, None), (5, "2025-01-06"), (5, "2025-01-07"), (5, "2025-01-13")]
    rows_ = [(user, day and f"{day} 23:59:59") for user, day in placed * 2]
    return spark.createDataFrame(rows_, "user_id bigint, created_ts string").withColumn("created_ts", F.col("created_ts").cast("timestamp_ntz"))


@pytest.mark.parametrize("grain", ["day", "week", "month"])
def test_periods_add_up_from_cohort_days(odd_days, grain):
    days = activity.cohort_days(odd_days)
    for result in (activity.period_totals, activity.new_vs_returning):
        check(result(odd_days, grain, days), result(odd_days, grain).collect())


@pytest.mark.parametrize("bucket", ["service_week", "monday_week", "month"])
def test_retention_adds_up_from_cohort_days(odd_days, bucket):
    days = activity.cohort_days(odd_days)
    check(retention.retention_matrix(odd_days, bucket, days), retention.retention_matrix(odd_days, bucket).collect())
    check(retention.retention_d1_d7(odd_days, days), retention.retention_d1_d7(odd_days).collect())


@pytest.mark.parametrize("result", [operations.segment_cancellation_mix, operations.segment_arpu, operations.segment_scorecard])
def test_segment_results_come_from_shared_measures(spark, tables, result):
    """Also with restaurants that are listed twice or lack a city or category, and orders without a user, status or discount."""
    orders, restaurants, _ = tables
    more = spark.createDataFrame(
        [(10, "north", "cat_0"), (12, None, "cat_0"), (11, "south", None), (13, "east", "cat_1"), (14, "west", "cat_1")], schemas.RESTAURANTS
    )
    unknown = orders.withColumns({"user_id": F.lit(None).cast("bigint"), "promo_discount": F.lit(None).cast("decimal(12,2)")})
    moved = [orders.withColumns({"restaurant_id": F.lit(i).cast("bigint"), "status": F.lit(to)}) for i, to in ((13, "canceled"), (14, "delivered"), (14, None))]
    orders, restaurants = orders.union(unknown).union(moved[0]).union(moved[1]).union(moved[2]), restaurants.union(more)
    check(result(orders, restaurants, operations.segment_measures(orders, restaurants)), result(orders, restaurants).collect())


@pytest.mark.parametrize("result", [quality.status_shares, funnel.order_funnel, funnel.cancellation_timing])
def test_counts_by_state_equal_counts_of_orders(tables, result):
    """Also for orders without a status or milestone, for repeated ones and for none."""
    orders, _, _ = tables
    bare = orders.withColumns({c: F.lit(None).cast(orders.schema[c].dataType) for c in ("status", "created_ts", "assigned_ts")})
    for rows_ in (orders.union(orders).union(bare), orders.limit(0)):
        states = quality.order_states(rows_)
        check(result(states, "_rows"), result(rows_).collect())
        check(quality.row_count(states, "n", "_rows"), [(rows_.count(),)])
