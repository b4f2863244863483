"""Every operator accepts empty tables; whole-table summaries keep their
single row with null measures (and zero counts)."""

import pytest

from orderlens import schemas
from orderlens.sources.exports import parse_export_lines, quarantine_summary
from orderlens.operators import (
    activity,
    approx,
    experiments,
    facts,
    funnel,
    operations,
    quality,
    retention,
    revenue,
    versions,
)


@pytest.fixture(scope="module")
def empty(spark):
    return (
        spark.createDataFrame([], schemas.ORDERS),
        spark.createDataFrame([], schemas.RESTAURANTS),
        spark.createDataFrame([], schemas.AB_ASSIGNMENTS),
        spark.createDataFrame([], schemas.USERS),
        spark.createDataFrame([], schemas.ORDER_EXPORTS),
    )


def test_row_producing_operators_return_nothing(empty):
    orders, restaurants, assignments, users, exports = empty
    frames = [
        activity.active_users(orders, "week"),
        activity.orders_per_user(orders, "month"),
        activity.new_vs_returning(orders, "day"),
        activity.daily_order_kpis(orders),
        retention.cohort_members(orders),
        retention.retention_d1_d7(orders),
        retention.retention_monthly(orders),
        revenue.weekly_gmv_aov(orders),
        revenue.promo_comparison(orders),
        revenue.monthly_arpu_by_city(orders, restaurants),
        operations.delivery_time_sla_by_city(orders, restaurants),
        operations.segment_scorecard_full(orders, restaurants),
        operations.restaurant_scorecard(orders),
        funnel.cancellation_reasons(orders),
        funnel.order_funnel_by_city(orders, restaurants),
        quality.status_shares(orders),
        quality.milestone_order_violations(orders),
        facts.order_facts(orders, restaurants),
        facts.user_order_summary(orders),
        experiments.ab_group_sizes(assignments),
        experiments.ab_lift(experiments.ab_group_metrics(experiments.ab_order_facts(orders, assignments))),
        versions.deduplicate_orders(orders),
        approx.approx_dau(orders),
        operations.hourly_order_profile(orders),
        operations.user_restaurant_city_mismatch(orders, users, restaurants),
        operations.delivery_time_sla_by_normal_city(orders, restaurants),
        operations.segment_scorecard_by_normal_city(orders, restaurants),
        quality.late_written_orders(orders),
        retention.cohort_net_revenue(orders),
        quarantine_summary(parse_export_lines(exports)),
    ]
    for df in frames:
        assert df.count() == 0


def test_whole_table_summaries_keep_one_row(empty):
    orders = empty[0]
    assert [tuple(r) for r in funnel.order_funnel(orders).collect()] == [(0, None, 0, None, 0, None, 0)]
    assert [tuple(r) for r in funnel.cancellation_timing(orders).collect()] == [(None, None, None)]
    assert [tuple(r) for r in operations.delivery_time_sla(orders).collect()] == [(None, None, None)]
    assert [tuple(r) for r in operations.pickup_time_summary(orders).collect()] == [(0, None, None, None)]
    assert [tuple(r) for r in quality.row_count(orders, "n").collect()] == [(0,)]
    assert sorted(r.null_count for r in quality.null_counts(orders).collect()) == [0] * 14
    assert [tuple(r) for r in approx.approx_median_delivery_time(orders).collect()] == [(0, None, None)]
