"""Report families: compute a group of results and write each one as its
own Parquet table, then return ``(result_name, rows)`` per result.

Reports resume after a stop: a result whose write was committed is not
recomputed, and a half-written one is written again (see
``orderlens.plans.storage``). Results that feed other results (experiment
facts, arm metrics) are read back from their written tables, which cuts
the lineage and keeps each later step from recomputing the earlier ones.

``refresh_all_reports`` is the entry point of a scheduled run: it validates
and merges pending export lines into the orders table, then runs all seven
families on the merged orders.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import activity, experiments, funnel, operations, quality, retention, revenue
from orderlens.plans import jobs, storage
from orderlens.schemas import ORDER_COLUMNS
from orderlens.sources.tables import TableSource

log = logging.getLogger(__name__)

_ORDER_TABLES = ["delivery_orders", "app_users", "restaurants", "ab_assignments", "order_exports"]


def order_states(orders: DataFrame, out_dir: str) -> DataFrame:
    """How many orders are in each state, written once for the results that only count orders by state."""
    return storage.write_once(orders.sparkSession, f"{out_dir}/_order_states", lambda: quality.order_states(orders))


def data_quality_results(orders: DataFrame, users: DataFrame, restaurants: DataFrame, out_dir: str) -> list:
    states = order_states(orders, out_dir)
    return [
        ("count_orders", lambda: quality.row_count(states, "orders_cnt", "_rows")),
        ("count_restaurants", lambda: quality.row_count(restaurants, "restaurants_cnt")),
        ("count_users", lambda: quality.row_count(users, "users_cnt")),
        ("duplicate_user_keys", lambda: quality.duplicate_keys(users, "user_id")),
        ("duplicate_restaurant_keys", lambda: quality.duplicate_keys(restaurants, "restaurant_id")),
        ("duplicate_order_keys", lambda: quality.duplicate_keys(orders, "order_id")),
        ("orders_without_user", lambda: quality.orphans(orders, users, "user_id", ["order_id", "user_id"])),
        (
            "orders_without_restaurant",
            lambda: quality.orphans(orders, restaurants, "restaurant_id", ["order_id", "restaurant_id"]),
        ),
        ("status_shares", lambda: quality.status_shares(states, "_rows")),
    ]


def cohort_days(orders: DataFrame, out_dir: str) -> DataFrame:
    """Orders and users per day and first day, written once: activity and
    retention results add these rows up instead of reading the orders each."""
    return storage.write_once(orders.sparkSession, f"{out_dir}/_cohort_days", lambda: activity.cohort_days(orders))


def activity_results(orders: DataFrame, out_dir: str) -> list:
    """Active users and orders per user come from the same totals per period, which are written first."""
    days = cohort_days(orders, out_dir)

    def totals(grain: str) -> DataFrame:
        return storage.read_finished(orders.sparkSession, f"{out_dir}/_{grain}_totals")

    return [
        ("_day_totals", lambda: activity.period_totals(orders, "day", days)),
        ("_week_totals", lambda: activity.period_totals(orders, "week", days)),
        ("_month_totals", lambda: activity.period_totals(orders, "month", days)),
        ("dau", lambda: activity.active_users_of(totals("day"), "day"), ["_day_totals"]),
        ("wau", lambda: activity.active_users_of(totals("week"), "week").select("wau", "week", "year"), ["_week_totals"]),
        ("mau", lambda: activity.active_users_of(totals("month"), "month").select("mau", "month", "year"), ["_month_totals"]),
        ("orders_per_user_daily", lambda: activity.orders_per_user_of(totals("day"), "day"), ["_day_totals"]),
        ("orders_per_user_weekly", lambda: activity.orders_per_user_of(totals("week"), "week"), ["_week_totals"]),
        ("orders_per_user_monthly", lambda: activity.orders_per_user_of(totals("month"), "month"), ["_month_totals"]),
        ("new_vs_returning_daily", lambda: activity.new_vs_returning(orders, "day", days)),
        ("new_vs_returning_weekly", lambda: activity.new_vs_returning(orders, "week", days)),
        ("new_vs_returning_monthly", lambda: activity.new_vs_returning(orders, "month", days)),
    ]


def funnel_results(orders: DataFrame, out_dir: str) -> list:
    states = order_states(orders, out_dir)
    return [
        ("order_funnel", lambda: funnel.order_funnel(states, "_rows")),
        ("cancellation_timing", lambda: funnel.cancellation_timing(states, "_rows")),
        ("cancellation_reasons", lambda: funnel.cancellation_reasons(orders)),
    ]


def retention_results(orders: DataFrame, out_dir: str) -> list:
    days = cohort_days(orders, out_dir)
    return [
        ("cohort_members", lambda: retention.cohort_members(orders)),
        ("retention_d1_d7", lambda: retention.retention_d1_d7(orders, days)),
        ("retention_weekly", lambda: retention.retention_weekly(orders, days)),
    ]


def revenue_results(orders: DataFrame) -> list:
    return [
        ("weekly_gmv_aov", lambda: revenue.weekly_gmv_aov(orders)),
        ("promo_comparison", lambda: revenue.promo_comparison(orders)),
        ("monthly_arpu", lambda: revenue.monthly_arpu(orders)),
    ]


def delivery_ops_results(orders: DataFrame, restaurants: DataFrame, out_dir: str) -> list:
    """The segment results come from the same measures per segment, which are written first."""

    def measures() -> DataFrame:
        return storage.read_finished(orders.sparkSession, f"{out_dir}/_segment_measures")

    return [
        ("_segment_measures", lambda: operations.segment_measures(orders, restaurants)),
        ("delivery_time_sla", lambda: operations.delivery_time_sla(orders)),
        ("assignment_time_by_city", lambda: operations.assignment_time_by_city(orders, restaurants)),
        (
            "segment_cancellation_mix",
            lambda: operations.segment_cancellation_mix(orders, restaurants, measures()),
            ["_segment_measures"],
        ),
        (
            "segment_arpu",
            lambda: operations.segment_arpu(orders, restaurants, measures()),
            ["_segment_measures"],
        ),
        (
            "segment_scorecard",
            lambda: operations.segment_scorecard(orders, restaurants, measures()),
            ["_segment_measures"],
        ),
    ]


def ab_test_results(spark: SparkSession, orders: DataFrame, assignments: DataFrame, out_dir: str) -> list:
    """Experiment results. Assignments are audited for users listed more than
    once before any join, since such users repeat their orders."""
    audit = storage.write_once(
        spark, f"{out_dir}/audits/duplicate_assignment_keys", lambda: quality.duplicate_keys(assignments, "user_id")
    )
    repeated = audit.count()
    if repeated:
        log.warning("%d users appear in more than one assignment row; their orders repeat per row", repeated)

    def facts() -> DataFrame:
        return storage.read_finished(spark, f"{out_dir}/ab_order_facts")

    def metrics() -> DataFrame:
        return storage.read_finished(spark, f"{out_dir}/ab_group_metrics")

    return [
        ("ab_group_sizes", lambda: experiments.ab_group_sizes(assignments)),
        ("ab_order_facts", lambda: experiments.ab_order_facts(orders, assignments)),
        ("ab_group_metrics", lambda: experiments.ab_group_metrics(facts()), ["ab_order_facts"]),
        ("ab_lift", lambda: experiments.ab_lift(metrics()), ["ab_group_metrics"]),
    ]


def _out(spark: SparkSession, job: str, tables_dir: str, output_dir: str | None) -> str:
    s = TableSource(spark, tables_dir)
    return storage.job_dir(spark, job, [s.path(n) for n in _ORDER_TABLES], output_dir)


def data_quality_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    s = TableSource(spark, tables_dir)
    out = _out(spark, "data_quality_report", tables_dir, output_dir)
    return storage.write_results(spark, out, data_quality_results(s.orders(), s.users(), s.restaurants(), out))


def activity_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    out = _out(spark, "activity_report", tables_dir, output_dir)
    return storage.write_results(spark, out, activity_results(TableSource(spark, tables_dir).orders(), out))


def funnel_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    out = _out(spark, "funnel_report", tables_dir, output_dir)
    return storage.write_results(spark, out, funnel_results(TableSource(spark, tables_dir).orders(), out))


def retention_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    out = _out(spark, "retention_report", tables_dir, output_dir)
    return storage.write_results(spark, out, retention_results(TableSource(spark, tables_dir).orders(), out))


def revenue_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    out = _out(spark, "revenue_report", tables_dir, output_dir)
    return storage.write_results(spark, out, revenue_results(TableSource(spark, tables_dir).orders()))


def delivery_ops_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    s = TableSource(spark, tables_dir)
    out = _out(spark, "delivery_ops_report", tables_dir, output_dir)
    return storage.write_results(spark, out, delivery_ops_results(s.orders(), s.restaurants(), out))


def ab_test_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    s = TableSource(spark, tables_dir)
    out = _out(spark, "ab_test_report", tables_dir, output_dir)
    return storage.write_results(spark, out, ab_test_results(spark, s.orders(), s.assignments(), out))


def all_report_results(spark: SparkSession, s: TableSource, orders: DataFrame, out_dir: str) -> list:
    """The 36 results of the seven families, on the given orders table."""
    users, restaurants, assignments = s.users(), s.restaurants(), s.assignments()
    return (
        data_quality_results(orders, users, restaurants, out_dir)
        + activity_results(orders, out_dir)
        + funnel_results(orders, out_dir)
        + retention_results(orders, out_dir)
        + revenue_results(orders)
        + delivery_ops_results(orders, restaurants, out_dir)
        + ab_test_results(spark, orders, assignments, out_dir)
    )


def refresh_all_reports(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validate and merge pending export lines into the orders table, then
    run every report family on the merged orders and write each result.

    Steps finish in order (parsed exports, merged orders, then each result),
    so a stopped run started again with the same ``output_dir`` resumes
    after the last finished step and writes each result once. Runs with the
    same ``output_dir`` build on the same merged orders.
    """
    s = TableSource(spark, tables_dir)
    out = output_dir or storage.lasting_dir(spark, "refresh_all_reports", [s.path(n) for n in _ORDER_TABLES])
    merged = jobs.merge_orders_table(spark, tables_dir, f"{out}/merged")
    orders = storage.read_finished(spark, merged).select(*ORDER_COLUMNS)
    results_dir = f"{_out(spark, 'refresh_all_reports', tables_dir, f'{out}/results')}/{merged.rsplit('/', 1)[-1]}"
    return storage.write_results(spark, results_dir, all_report_results(spark, s, orders, results_dir))
