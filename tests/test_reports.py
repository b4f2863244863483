"""Report writers: every result written once, empty ones too, and a stopped
run resumes without recomputing finished results."""

import os

import pytest

from orderlens.operators import quality
from orderlens.plans import jobs, reports, storage


def test_data_quality_report_writes_every_audit(spark, data_dir, scratch_dir):
    out = f"{scratch_dir}/dq"
    summary = {r.result_name: r.rows for r in reports.data_quality_report(spark, f"{data_dir}/sf0.001", out).collect()}
    assert len(summary) == 9
    assert summary["count_orders"] == 1
    (out,) = (f"{out}/{state}" for state in os.listdir(out))
    for name, n in summary.items():
        assert storage.read_finished(spark, f"{out}/{name}").count() == n


def test_each_input_gets_its_own_result(spark, data_dir, scratch_dir):
    out = f"{scratch_dir}/orders"
    for folder in (f"{data_dir}/sf0.001", f"{data_dir}/sf0.01"):
        expected = spark.read.parquet(f"{folder}/delivery_orders.parquet").select("order_id").distinct().count()
        assert jobs.deduplicate_orders(spark, folder, out).count() == expected


def test_empty_result_is_written(spark, scratch_dir):
    empty = spark.createDataFrame([(1,), (2,)], "user_id bigint")
    summary = storage.write_results(spark, scratch_dir, [("dups", lambda: quality.duplicate_keys(empty, "user_id"))])
    assert summary.collect()[0].rows == 0
    assert storage.read_finished(spark, f"{scratch_dir}/dups").columns == ["user_id", "occurrences"]


def test_what_a_stopped_write_left_is_never_a_result(spark, scratch_dir):
    """A partial copy, as a stopped rename on an object store leaves it, and an attempt without its end."""
    spark.range(3).write.parquet(f"{scratch_dir}/ten")
    os.remove(f"{scratch_dir}/ten/_SUCCESS")
    spark.range(4).write.parquet(f"{scratch_dir}/ten/{storage.ATTEMPT}0")
    os.remove(f"{scratch_dir}/ten/{storage.ATTEMPT}0/_SUCCESS")
    assert storage.finished(spark, f"{scratch_dir}/ten") is None
    assert storage.write_once(spark, f"{scratch_dir}/ten", lambda: spark.range(10)).count() == 10
    assert storage.write_once(spark, f"{scratch_dir}/ten", lambda: spark.range(20)).count() == 10


def test_restart_resumes_after_last_committed_result(spark, scratch_dir):
    calls = []

    def build(name, fail=False):
        def run():
            calls.append(name)
            if fail:
                raise RuntimeError("stopped")
            return spark.range(3)

        return run

    with pytest.raises(RuntimeError):
        storage.write_results(spark, scratch_dir, [("a", build("a")), ("b", build("b", fail=True)), ("c", build("c"))])
    summary = storage.write_results(spark, scratch_dir, [("a", build("a")), ("b", build("b")), ("c", build("c"))])
    # Results finished before the stop are not built again.
    assert sorted(calls) == ["a", "b", "b", "c"]
    assert {r.result_name: r.rows for r in summary.collect()} == {"a": 3, "b": 3, "c": 3}


def test_dependent_results_wait_for_their_inputs(spark, scratch_dir):
    results = [
        ("second", lambda: storage.read_finished(spark, f"{scratch_dir}/first").selectExpr("id * 2 AS id"), ["first"]),
        ("first", lambda: spark.range(5)),
    ]
    summary = {r.result_name: r.rows for r in storage.write_results(spark, scratch_dir, results).collect()}
    assert summary == {"second": 5, "first": 5}


def test_refresh_all_reports_writes_36_results(spark, data_dir, scratch_dir):
    out = f"{scratch_dir}/refresh"
    first = {r.result_name: r.rows for r in reports.refresh_all_reports(spark, f"{data_dir}/odd", out).collect()}
    assert len(first) == 36
    assert first["duplicate_order_keys"] == 0
    again = {r.result_name: r.rows for r in reports.refresh_all_reports(spark, f"{data_dir}/odd", out).collect()}
    assert again == first
