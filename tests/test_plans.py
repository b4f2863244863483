"""Physical plans: filters and projections reach the Parquet scan, and the
hot paths stay in the JVM (no Python UDF, no window over raw order rows)."""

import pytest

from orderlens.plans import jobs, reports, storage


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["dau", "new_vs_returning_weekly", "retention_weekly", "weekly_gmv_aov", "delivery_time_sla", "segment_scorecard", "ab_lift"],
)
def test_no_python_in_hot_path(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_delivered_filter_is_pushed_and_columns_pruned(spark, data_dir):
    plan = _plan(jobs.weekly_gmv_aov(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(delivered_ts)]" in plan
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "status" not in read_schema and "user_id" not in read_schema


def test_status_filter_is_pushed(spark, data_dir):
    plan = _plan(jobs.cancellation_reasons(spark, f"{data_dir}/sf0.001"))
    assert "EqualTo(status,canceled)" in plan


def test_new_vs_returning_has_no_window(spark, data_dir):
    plan = _plan(jobs.new_vs_returning_daily(spark, f"{data_dir}/sf0.001"))
    assert "Window" not in plan


def _orders_scans(df) -> int:
    """Parquet scans of the orders table in the executed plan (reused
    exchanges are not scans)."""
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    return sum(1 for line in final.split("\n") if "Scan parquet" in line and "delivery_orders" in line)


@pytest.mark.parametrize(
    "name",
    [
        "user_restaurant_city_mismatch",
        "segment_scorecard",
        "segment_cancellation_mix",
        "cohort_net_revenue",
        "delivery_time_sla",
        "delivery_time_sla_by_city",
    ],
)
def test_orders_are_scanned_once(spark, data_dir, name):
    assert _orders_scans(getattr(jobs, name)(spark, f"{data_dir}/sf0.001")) == 1


@pytest.mark.parametrize("name", ["cancellation_reasons", "status_shares"])
def test_shares_of_a_total_add_no_scan(spark, data_dir, name):
    """Their only scan is in the subquery for the total, whose shuffle the main plan reuses."""
    assert _orders_scans(getattr(jobs, name)(spark, f"{data_dir}/sf0.001")) <= 1


def test_median_orders_only_a_block_per_task(spark, data_dir):
    """The exact median's value-level window is partitioned by value block,
    never by the whole group."""
    df = jobs.delivery_time_sla(spark, f"{data_dir}/sf0.001")
    df.collect()
    windows = [line.strip() for line in _plan(df).split("\n") if "Window [" in line]
    # Printed as "Window [expressions], [partition keys], [ordering]".
    by_value = [w for w in windows if w.rsplit("], [", 1)[-1].startswith("_h#")]
    assert by_value
    assert all("_blk" in w.rsplit("], [", 2)[-2] for w in by_value)


@pytest.mark.parametrize("name", ["user_restaurant_city_mismatch", "courier_demand_peaks", "cancellations_by_courier_load"])
def test_orders_are_not_shuffled_by_restaurant(spark, data_dir, name):
    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    assert "BroadcastHashJoin [restaurant_id" in final and "SortMergeJoin [restaurant_id" not in final


def test_active_users_and_orders_per_user_share_their_totals(spark, data_dir, scratch_dir):
    orders = jobs.TableSource(spark, f"{data_dir}/sf0.001").orders()
    results = {r[0]: r for r in reports.activity_results(orders, scratch_dir)}
    storage.write_once(spark, f"{scratch_dir}/_week_totals", results["_week_totals"][1])
    for name in ("wau", "orders_per_user_weekly"):
        _, build, after = results[name]
        assert after == ["_week_totals"] and "delivery_orders" not in _plan(build())


def test_activity_and_retention_results_share_one_pass_over_the_orders(spark, data_dir, scratch_dir):
    orders = jobs.TableSource(spark, f"{data_dir}/sf0.001").orders()
    results = reports.activity_results(orders, scratch_dir) + reports.retention_results(orders, scratch_dir)
    builds = {r[0]: r[1] for r in results if len(r) == 2}
    assert [name for name, build in builds.items() if "delivery_orders" in _plan(build())] == ["cohort_members"]


def test_segment_results_share_one_pass_over_the_orders(spark, data_dir, scratch_dir):
    tables = jobs.TableSource(spark, f"{data_dir}/sf0.001")
    results = {r[0]: r for r in reports.delivery_ops_results(tables.orders(), tables.restaurants(), scratch_dir)}
    storage.write_once(spark, f"{scratch_dir}/_segment_measures", results["_segment_measures"][1])
    for name in ("segment_cancellation_mix", "segment_arpu", "segment_scorecard"):
        _, build, after = results[name]
        assert after == ["_segment_measures"] and "delivery_orders" not in _plan(build())


def test_results_that_only_count_orders_by_state_share_one_pass(spark, data_dir, scratch_dir):
    s = jobs.TableSource(spark, f"{data_dir}/sf0.001")
    results = reports.data_quality_results(s.orders(), s.users(), s.restaurants(), scratch_dir) + reports.funnel_results(s.orders(), scratch_dir)
    reading = [name for name, build in results if "delivery_orders" in _plan(build())]
    assert reading == ["duplicate_order_keys", "orders_without_user", "orders_without_restaurant", "cancellation_reasons"]
