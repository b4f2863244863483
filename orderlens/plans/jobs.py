"""Runnable jobs: each takes a SparkSession and the folder holding the
service's Parquet tables, and returns the job's result as a DataFrame.

Read-only analyses are lazy: nothing runs until the caller acts on the
result. Jobs whose purpose includes writing (ingestion, the orders merge,
CSV extracts, reports) write under the session's work folder (see
``orderlens.plans.storage``) or an explicit ``output_dir``, and return the
written table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import activity, approx, audience, breaks, couriers, customers, experiments, facts, funnel, keyed, operations
from orderlens.operators import quality, retention, revenue, versions
from orderlens.plans import storage
from orderlens.schemas import ORDER_COLUMNS, ORDER_EXPORTS, SERVICE_TABLES
from orderlens.sources import csv as csv_io
from orderlens.sources.exports import parse_export_lines, quarantine_summary, quarantined_export_lines, valid_export_rows
from orderlens.sources.tables import TableSource


def _src(spark: SparkSession, tables_dir: str) -> TableSource:
    return TableSource(spark, tables_dir)


# Data quality.


def count_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.row_count(_src(spark, tables_dir).orders(), "orders_cnt")


def count_restaurants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.row_count(_src(spark, tables_dir).restaurants(), "restaurants_cnt")


def count_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.row_count(_src(spark, tables_dir).users(), "users_cnt")


def duplicate_user_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_keys(_src(spark, tables_dir).users(), "user_id")


def duplicate_restaurant_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_keys(_src(spark, tables_dir).restaurants(), "restaurant_id")


def duplicate_order_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_keys(_src(spark, tables_dir).orders(), "order_id")


def duplicate_assignment_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_keys(_src(spark, tables_dir).assignments(), "user_id")


def orders_without_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _src(spark, tables_dir)
    return quality.orphans(s.orders(), s.users(), "user_id", ["order_id", "user_id"])


def orders_without_restaurant(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _src(spark, tables_dir)
    return quality.orphans(s.orders(), s.restaurants(), "restaurant_id", ["order_id", "restaurant_id"])


def assignments_without_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _src(spark, tables_dir)
    return quality.orphans(s.assignments(), s.users(), "user_id", ["user_id", "ab_group"])


def users_in_both_arms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.users_in_both_arms(_src(spark, tables_dir).assignments())


def status_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.status_shares(_src(spark, tables_dir).orders())


def status_timestamp_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.status_timestamp_conflicts(_src(spark, tables_dir).orders())


def milestone_order_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.milestone_order_violations(_src(spark, tables_dir).orders())


def order_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.null_counts(_src(spark, tables_dir).orders())


def city_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.city_spelling_variants(_src(spark, tables_dir).restaurants())


# User activity.


def dau(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.active_users(_src(spark, tables_dir).orders(), "day")


def wau(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.active_users(_src(spark, tables_dir).orders(), "week").select("wau", "week", "year")


def mau(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.active_users(_src(spark, tables_dir).orders(), "month").select("mau", "month", "year")


def orders_per_user_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.orders_per_user(_src(spark, tables_dir).orders(), "day")


def orders_per_user_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.orders_per_user(_src(spark, tables_dir).orders(), "week")


def orders_per_user_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.orders_per_user(_src(spark, tables_dir).orders(), "month")


def new_vs_returning_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.new_vs_returning(_src(spark, tables_dir).orders(), "day")


def new_vs_returning_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.new_vs_returning(_src(spark, tables_dir).orders(), "week")


def new_vs_returning_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.new_vs_returning(_src(spark, tables_dir).orders(), "month")


def daily_order_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.daily_order_kpis(_src(spark, tables_dir).orders())


# Funnel and cancellations.


def order_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnel.order_funnel(_src(spark, tables_dir).orders())


def order_funnel_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _src(spark, tables_dir)
    return funnel.order_funnel_by_city(s.orders(), s.restaurants())


def cancellation_timing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnel.cancellation_timing(_src(spark, tables_dir).orders())


def cancellation_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnel.cancellation_reasons(_src(spark, tables_dir).orders())


def cancellation_reasons_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _src(spark, tables_dir)
    return funnel.cancellation_reasons_by_city(s.orders(), s.restaurants())


# Cohorts and retention.


def cohort_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.cohort_members(_src(spark, tables_dir).orders())


def retention_d1_d7(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.retention_d1_d7(_src(spark, tables_dir).orders())


def retention_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.retention_weekly(_src(spark, tables_dir).orders())


def retention_weekly_monday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.retention_weekly_monday(_src(spark, tables_dir).orders())


def retention_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.retention_monthly(_src(spark, tables_dir).orders())


# Revenue.


def cohort_net_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative net delivered GMV per weekly (Tuesday-to-Monday) first-order
    cohort by weeks since the first order."""
    return retention.cohort_net_revenue_weekly(_src(spark, tables_dir).orders())


def weekly_gmv_aov(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.weekly_gmv_aov(_src(spark, tables_dir).orders())


def monthly_gmv_aov(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.monthly_gmv_aov(_src(spark, tables_dir).orders())


def promo_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.promo_comparison(_src(spark, tables_dir).orders())


def monthly_arpu(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.monthly_arpu(_src(spark, tables_dir).orders())


def monthly_arpu_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _src(spark, tables_dir)
    return revenue.monthly_arpu_by_city(s.orders(), s.restaurants())


def revenue_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _src(spark, tables_dir)
    return revenue.revenue_change_drivers(versions.deduplicate_orders(s.orders()), core_restaurants(s))


# Delivery operations.


def delivery_time_sla(spark: SparkSession, tables_dir: str) -> DataFrame:
    return operations.delivery_time_sla(_src(spark, tables_dir).orders())


def delivery_time_sla_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _src(spark, tables_dir)
    return operations.delivery_time_sla_by_city(s.orders(), s.restaurants())


def delivery_time_sla_by_normal_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _src(spark, tables_dir)
    return operations.delivery_time_sla_by_normal_city(s.orders(), s.restaurants())


def pickup_time_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return operations.pickup_time_summary(_src(spark, tables_dir).orders())


def assignment_time_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _src(spark, tables_dir)
    return operations.assignment_time_by_city(s.orders(), s.restaurants())


def segment_cancellation_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _src(spark, tables_dir)
    return operations.segment_cancellation_mix(s.orders(), s.restaurants())


def segment_arpu(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _src(spark, tables_dir)
    return operations.segment_arpu(s.orders(), s.restaurants())


def segment_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _src(spark, tables_dir)
    return operations.segment_scorecard(s.orders(), s.restaurants())


def segment_scorecard_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _src(spark, tables_dir)
    return operations.segment_scorecard_full(s.orders(), s.restaurants())


def segment_scorecard_by_normal_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _src(spark, tables_dir)
    return operations.segment_scorecard_by_normal_city(s.orders(), s.restaurants())


def restaurant_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return operations.restaurant_scorecard(_src(spark, tables_dir).orders())


def hourly_order_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return operations.hourly_order_profile(_src(spark, tables_dir).orders())


def user_restaurant_city_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _src(spark, tables_dir)
    return operations.user_restaurant_city_mismatch(s.orders(), s.users(), s.restaurants())


def late_written_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_written_orders(_src(spark, tables_dir).orders())


# Order and user facts.


def order_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _src(spark, tables_dir)
    return facts.order_facts(s.orders(), s.restaurants())


def user_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return facts.user_order_summary(_src(spark, tables_dir).orders())


# Experiments.


def ab_group_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return experiments.ab_group_sizes(_src(spark, tables_dir).assignments())


def ab_order_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _src(spark, tables_dir)
    return experiments.ab_order_facts(s.orders(), s.assignments())


def ab_group_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _src(spark, tables_dir)
    return experiments.ab_group_metrics(experiments.ab_order_facts(s.orders(), s.assignments()))


def ab_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _src(spark, tables_dir)
    return experiments.ab_lift(experiments.ab_group_metrics(experiments.ab_order_facts(s.orders(), s.assignments())))


def ab_test_significance(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _src(spark, tables_dir)
    return experiments.ab_test_significance(versions.deduplicate_orders(s.orders()), s.assignments())


def ab_arm_at_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _src(spark, tables_dir)
    return experiments.arm_at_order(versions.deduplicate_orders(s.orders()), s.assignments())


def ab_test_adjusted(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _src(spark, tables_dir)
    return experiments.ab_test_adjusted(versions.deduplicate_orders(s.orders()), s.assignments())


# Customers and couriers.


def second_order_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.second_order_curve(versions.deduplicate_orders(_src(spark, tables_dir).orders()))


def city_order_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _src(spark, tables_dir)
    return breaks.city_order_breaks(versions.deduplicate_orders(s.orders()), s.restaurants())


def promo_acquisition_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.promo_acquisition_value(versions.deduplicate_orders(_src(spark, tables_dir).orders()))


def repeat_order_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.repeat_order_forecast(_src(spark, tables_dir).orders())


def courier_demand_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _src(spark, tables_dir)
    return couriers.courier_demand_peaks(versions.deduplicate_orders(s.orders()), s.restaurants())


def cancellations_by_courier_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _src(spark, tables_dir)
    return couriers.cancellations_by_courier_load(versions.deduplicate_orders(s.orders()), s.restaurants())


# Approximate aggregates.


def city_audience_changes(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write a small summary of the active users of each city and date, and
    estimate from these each city's active, kept and lost users per month."""
    s = _src(spark, tables_dir)
    out = storage.job_dir(spark, "city_audience_changes", [s.path("delivery_orders"), s.path("restaurants")], output_dir)
    daily = storage.write_once(spark, f"{out}/daily_audiences", lambda: audience.daily_audiences(s.orders(), s.restaurants()))
    return audience.monthly_audience_changes(daily)


def approx_dau(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_dau(_src(spark, tables_dir).orders())


def approx_wau(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_wau(_src(spark, tables_dir).orders())


def approx_mau(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_mau(_src(spark, tables_dir).orders())


def approx_segment_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _src(spark, tables_dir)
    return approx.approx_segment_active_users(s.orders(), s.restaurants())


def approx_median_delivery_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_median_delivery_time(_src(spark, tables_dir).orders())


# Ingestion and the orders table.


def parse_exports_to(spark: SparkSession, exports: DataFrame, out_dir: str) -> str:
    """Parse export lines once and write them, split by outcome, as one
    table partitioned by ``outcome`` (``valid`` or ``quarantined``).

    Returns the folder of the written table. A finished write is reused.
    """
    outcome = F.when(F.col("reject_reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantined"))
    # Valid rows drop the raw line; quarantined rows keep it with the reason.
    line = F.when(F.col("reject_reason").isNotNull(), F.col("line"))
    parsed = parse_export_lines(exports).withColumns({"line": line, "outcome": outcome})
    return storage.commit_once(spark, f"{out_dir}/parsed_exports", lambda: parsed, "outcome")


def _parsed(spark: SparkSession, path: str, outcome: str) -> DataFrame:
    """Lines of one outcome. The schema is declared since a table without lines has no file to tell it."""
    lines = parse_export_lines(spark.createDataFrame([], ORDER_EXPORTS))
    return spark.read.schema(lines.withColumn("outcome", F.lit("")).schema).parquet(path).where(F.col("outcome") == outcome)


def valid_exports(spark: SparkSession, parsed_path: str) -> DataFrame:
    return valid_export_rows(_parsed(spark, parsed_path, "valid"))


def quarantined_exports(spark: SparkSession, parsed_path: str) -> DataFrame:
    return quarantined_export_lines(_parsed(spark, parsed_path, "quarantined"))


def load_order_exports(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Parse export lines, quarantine the invalid ones with a reason, write
    both, and return the typed rows of the valid lines."""
    s = _src(spark, tables_dir)
    out = storage.job_dir(spark, "load_order_exports", [s.path("order_exports")], output_dir)
    return valid_exports(spark, parse_exports_to(spark, s.exports(), out))


def export_quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected export lines per file and reason, parsed on the fly (nothing
    is written)."""
    return quarantine_summary(parse_export_lines(_src(spark, tables_dir).exports()))


def deduplicate_orders(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write and return the orders table reduced to one current row per id."""
    s = _src(spark, tables_dir)
    out = storage.job_dir(spark, "deduplicate_orders", [s.path("delivery_orders")], output_dir)
    return storage.write_once(spark, f"{out}/orders", lambda: versions.deduplicate_orders(s.orders()))


def merge_orders_table(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Validate export lines, merge the valid ones into the orders table and
    write the merged table (with provenance columns) under ``out_dir``.

    Returns the merged table's name. Every run with new exports or a changed
    ``delivery_orders`` adds a version: the one before it, merged with what is
    new. So exports that later runs no longer get stay applied, whatever else
    changes. A version's name has its number and the states of both inputs.
    Each step's output is finished before the next starts.
    """
    s = _src(spark, tables_dir)
    inputs = {name: storage.input_fingerprint(spark, [s.path(name)]) for name in ("delivery_orders", "order_exports")}
    chain = f"{out_dir}/orders-{hashlib.sha256(s.path('delivery_orders').encode()).hexdigest()[:16]}"
    done = storage.finished_names(spark, chain)
    new = {name for name, state in inputs.items() if not any(state in version.split("-")[1:] for version in done)}
    if not new:
        return f"{chain}/{done[-1]}"
    current = storage.read_finished(spark, f"{chain}/{done[-1]}") if done else s.orders()
    if done and "delivery_orders" in new:
        current = current.unionByName(s.orders(), allowMissingColumns=True)
    parsed = parse_exports_to(spark, s.exports(), f"{out_dir}/exports-{inputs['order_exports']}")
    merged = "-".join([f"{chain}/{len(done):06}", *inputs.values()])
    storage.commit_once(spark, merged, lambda: versions.merge_exports(current, valid_exports(spark, parsed)))
    return merged


def upsert_order_exports(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merge the newest valid export version of each order into the current
    orders table, on top of earlier runs with the same output folder; returns
    the merged 14 order columns."""
    s = _src(spark, tables_dir)
    out = output_dir or storage.lasting_dir(spark, "upsert_order_exports", [s.path("delivery_orders"), s.path("order_exports")])
    return storage.read_finished(spark, merge_orders_table(spark, tables_dir, out)).select(*ORDER_COLUMNS)


def core_restaurants(s: TableSource) -> DataFrame:
    """One row per restaurant id, with the city in its normal form."""
    return keyed.one_row_per_key(quality.with_normal_city(s.restaurants()), "restaurant_id")


def revenue_cube(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Bring the cube of delivered revenue by city, category and month up to
    date with the merged orders, and return it.

    The cube is kept as a table of changes, one part per version of the merged
    orders. A new version adds a part with the cells that its exports touch,
    worked out from the orders in them alone; parts written before stay as
    they are. A restart writes the parts that are missing. A changed roster of
    restaurants starts a new cube.
    """
    s = _src(spark, tables_dir)
    inputs = [s.path(name) for name in ("delivery_orders", "order_exports", "restaurants")]
    out = output_dir or storage.lasting_dir(spark, "revenue_cube", inputs)
    chain = merge_orders_table(spark, tables_dir, out).rsplit("/", 1)[0]
    cube = f"{out}/cube-{storage.input_fingerprint(spark, [s.path('restaurants')])}"
    merged, done = storage.finished_names(spark, chain), storage.finished_names(spark, cube)
    restaurants = core_restaurants(s)

    def changes(version: str, earlier: str | None) -> DataFrame:
        after = storage.read_finished(spark, f"{chain}/{version}")
        if earlier is None:
            return revenue.revenue_changes(after, None, restaurants)
        before = storage.read_finished(spark, f"{chain}/{earlier}")
        _, orders_state, exports_state = version.split("-")
        if orders_state == earlier.split("-")[1]:  # else any order may differ
            exported = valid_exports(spark, storage.finished(spark, f"{out}/exports-{exports_state}/parsed_exports"))
            touched = exported.select("order_id").distinct()
            after, before = (table.join(touched, "order_id", "left_semi") for table in (after, before))
        return revenue.revenue_changes(after, before, restaurants)

    start = merged.index(done[-1]) + 1 if done else len(merged) - 1
    for i in range(start, len(merged)):
        earlier = merged[i - 1] if done or i > start else None
        storage.commit_once(spark, f"{cube}/{merged[i]}", lambda: changes(merged[i], earlier))
    parts = [storage.finished(spark, f"{cube}/{name}") for name in storage.finished_names(spark, cube)]
    return revenue.revenue_cube(spark.read.parquet(*parts))


def order_version_history(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validate export lines, then write and return every known version of
    each order with the time span in which it held."""
    s = _src(spark, tables_dir)
    out = storage.job_dir(spark, "order_version_history", [s.path("delivery_orders"), s.path("order_exports")], output_dir)
    exports = valid_exports(spark, parse_exports_to(spark, s.exports(), out))
    return storage.write_once(spark, f"{out}/history", lambda: versions.order_version_history(s.orders(), exports))


def restate_daily_kpis(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the daily figures before and after late exports are applied, and
    return the days that change, with both."""
    s = _src(spark, tables_dir)
    out = storage.job_dir(spark, "restate_daily_kpis", [s.path("delivery_orders"), s.path("order_exports")], output_dir)
    exports = valid_exports(spark, parse_exports_to(spark, s.exports(), out))
    orders = storage.write_once(spark, f"{out}/orders", lambda: versions.deduplicate_orders(s.orders()))
    reported = storage.write_once(spark, f"{out}/reported_daily_kpis", lambda: activity.daily_order_kpis(orders))
    restated = storage.write_once(
        spark, f"{out}/daily_kpis", lambda: activity.daily_order_kpis(versions.merge_exports(orders, exports))
    )
    return activity.changed_days(reported, restated)


def build_core_tables(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write ``users`` and ``restaurants`` with one row per key, and the
    current orders split by ``outcome``: ``kept``, or ``rejected`` with the
    reasons. Returns the kept orders with their user's and restaurant's data."""
    s = _src(spark, tables_dir)
    inputs = [s.path(name) for name in ("delivery_orders", "app_users", "restaurants")]
    out = storage.job_dir(spark, "build_core_tables", inputs, output_dir)
    users = storage.write_once(spark, f"{out}/users", lambda: keyed.one_row_per_key(s.users(), "user_id"))
    restaurants = storage.write_once(
        spark,
        f"{out}/restaurants",
        lambda: core_restaurants(s),
    )
    checked = keyed.check_references(versions.deduplicate_orders(s.orders()), users, restaurants)
    checked = checked.withColumn("outcome", F.when(F.size("reject_reasons") == 0, "kept").otherwise("rejected"))
    written = storage.commit_once(spark, f"{out}/orders", lambda: checked, "outcome")
    return (
        spark.read.schema(checked.schema)
        .parquet(written)
        .where("outcome = 'kept'")
        .select(
            "order_id", "user_id", "restaurant_id", "created_ts", "status", "signup_ts", "user_city", "restaurant_city", "category"
        )
    )


# CSV extracts.


def write_csv_tables(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the four service tables as folders of headed CSV files and
    return ``(table_name, rows)`` with the records written per table."""
    s = _src(spark, tables_dir)
    out = storage.job_dir(spark, "write_csv_tables", [s.path(n) for n in SERVICE_TABLES], output_dir)
    frames = {
        "app_users": s.users(),
        "restaurants": s.restaurants(),
        "delivery_orders": s.orders(),
        "ab_assignments": s.assignments(),
    }
    written = [(name, csv_io.write_csv_table(df, f"{out}/{name}")) for name, df in frames.items()]
    return spark.createDataFrame(written, "table_name string, rows bigint")


def read_csv_tables(spark: SparkSession, csv_dir: str, names: Iterable[str] = SERVICE_TABLES) -> dict[str, DataFrame]:
    """Read the named CSV extracts under ``csv_dir``, by default all four, with declared schemas."""
    return {name: csv_io.read_csv_table(spark, f"{csv_dir}/{name}", SERVICE_TABLES[name]) for name in names}


def load_csv_tables(
    spark: SparkSession, csv_dir: str, output_dir: str | None = None, names: Iterable[str] = SERVICE_TABLES
) -> dict[str, DataFrame]:
    """Parse every record of the named CSV extracts, by default all four, into typed Parquet tables.

    Any malformed record in any of them fails the load. Extracts that an
    earlier load over the same files has finished are not read again.
    """
    out = storage.job_dir(spark, "load_csv_tables", [f"{csv_dir}/{name}" for name in names], output_dir)
    return {
        name: storage.write_once(spark, f"{out}/{name}", lambda name=name: read_csv_tables(spark, csv_dir, [name])[name])
        for name in names
    }
