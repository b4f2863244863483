"""Order histories, restated daily figures and keyed tables agree with the
current orders that they are made of, also where no export has arrived."""

import shutil

import pytest
from pyspark.sql import functions as F

from orderlens.plans import jobs
from orderlens.schemas import ORDER_COLUMNS

from tests.helpers import rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_ends_in_the_merged_orders(spark, data_dir, scratch_dir, folder):
    history = jobs.order_version_history(spark, f"{data_dir}/{folder}", scratch_dir)
    current = history.where("valid_to IS NULL").select(*ORDER_COLUMNS)
    merged = jobs.upsert_order_exports(spark, f"{data_dir}/{folder}", scratch_dir + "/merged")
    assert rows(current.collect()) == rows(merged.collect())
    versions = {(r.order_id, r.version_no): r for r in history.collect()}
    for (order_id, number), r in versions.items():
        following = versions.get((order_id, number + 1))
        assert r.valid_to == (following.updated_ts if following else None)
        assert number == 1 or (order_id, number - 1) in versions
    stored = jobs.TableSource(spark, f"{data_dir}/{folder}").orders().select("order_id", "updated_ts").distinct()
    assert stored.exceptAll(history.select("order_id", "updated_ts")).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_restated_days(spark, data_dir, scratch_dir, folder):
    changed = {r.date: r for r in jobs.restate_daily_kpis(spark, f"{data_dir}/{folder}", scratch_dir).collect()}
    before, after = (
        {r.date: r for r in jobs.activity.daily_order_kpis(table).collect()}
        for table in (
            jobs.deduplicate_orders(spark, f"{data_dir}/{folder}", scratch_dir + "/current"),
            jobs.upsert_order_exports(spark, f"{data_dir}/{folder}", scratch_dir + "/merged"),
        )
    )
    assert set(changed) == {d for d in before | after if before.get(d) != after.get(d)}
    for date, row in changed.items():
        for side, table in (("before", before), ("after", after)):
            for figure in ("orders", "active_users", "net_gmv", "aov"):
                assert row[f"{figure}_{side}"] == (table[date][figure] if date in table else None)


@pytest.fixture()
def without_exports(spark, data_dir, tmp_path):
    folder = tmp_path / "tables"
    folder.mkdir()
    for name in ("delivery_orders", "app_users", "restaurants"):
        shutil.copy(f"{data_dir}/sf0.001/{name}.parquet", folder)
    spark.read.parquet(f"{data_dir}/sf0.001/order_exports.parquet").limit(0).write.parquet(f"{folder}/order_exports.parquet")
    return str(folder)


def test_without_exports_nothing_is_restated(spark, without_exports, scratch_dir):
    assert jobs.load_order_exports(spark, without_exports, scratch_dir + "/a").count() == 0
    assert jobs.restate_daily_kpis(spark, without_exports, scratch_dir + "/b").count() == 0
    assert jobs.order_version_history(spark, without_exports, scratch_dir + "/c").where("version_no = 1").count() > 0


def test_every_current_order_is_kept_or_rejected_with_reasons(spark, data_dir, scratch_dir):
    folder = f"{data_dir}/odd"
    kept = jobs.build_core_tables(spark, folder, scratch_dir)
    (written,) = {f.rsplit("/outcome=", 1)[0] for f in spark.read.parquet(f"{scratch_dir}/*/orders").inputFiles()}
    checked = spark.read.parquet(written)
    current = jobs.deduplicate_orders(spark, folder, scratch_dir + "/current")
    assert rows(checked.select(*ORDER_COLUMNS).collect()) == rows(current.collect())
    rejected = checked.where("outcome = 'rejected'")
    assert kept.count() + rejected.count() == current.count()
    unknown = rejected.where("user_id IS NULL").select(F.array_contains("reject_reasons", "missing_user_id")).distinct()
    assert [r[0] for r in unknown.collect()] == [True]
    assert rejected.where("size(reject_reasons) = 0").isEmpty()
