"""The maintained revenue cube equals one made anew, and only touched figures are written."""

import os

from pyspark.sql import functions as F

from orderlens.plans import jobs, storage

from tests.helpers import rows


def test_late_exports_change_only_what_they_touch(spark, data_dir, scratch_dir):
    source, tables = f"{data_dir}/odd", f"{scratch_dir}/tables"
    os.mkdir(tables)
    for name in ("delivery_orders", "restaurants"):
        os.symlink(f"{source}/{name}.parquet", f"{tables}/{name}.parquet")
    exports = spark.read.parquet(f"{source}/order_exports.parquet")
    march = F.col("line").contains(",2025-03-") & ~F.col("line").contains(",2025-02-")
    for name, part in (("first", ~march), ("march", march), ("both", F.lit(True))):
        exports.where(part).write.parquet(f"{scratch_dir}/{name}")

    def cube(arrived: str, out: str) -> list[tuple]:
        link = f"{tables}/order_exports.parquet"
        if os.path.lexists(link):
            os.remove(link)
        os.symlink(f"{scratch_dir}/{arrived}", link)
        return rows(jobs.revenue_cube(spark, tables, f"{scratch_dir}/{out}").collect())

    def parts(out: str) -> dict[str, list]:
        (folder,) = (f"{scratch_dir}/{out}/{n}" for n in os.listdir(f"{scratch_dir}/{out}") if n.startswith("cube-"))
        return {n: storage.read_finished(spark, f"{folder}/{n}").collect() for n in storage.finished_names(spark, folder)}

    cube("first", "apart")
    before = parts("apart")
    apart = cube("march", "apart")
    assert apart == cube("march", "apart") == cube("both", "together")
    assert apart == cube("first", "apart")  # known exports add nothing
    after = parts("apart")
    (added,) = set(after) - set(before)
    assert all(after[name] == before[name] for name in before)
    assert {str(r.month) for r in after[added] if r.month} == {"2025-03-01"}
    assert len(after[added]) < len(after[min(after)])
