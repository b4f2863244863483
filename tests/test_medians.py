"""Exact medians from value histograms agree with a brute-force median on
rows that spread over many value blocks, including negative values, ties,
odd and even counts, a null group and null values."""

from __future__ import annotations

import random
import statistics

from pyspark.sql import functions as F

from orderlens.functions import rounded_ratio
from orderlens.operators.shares import MEDIAN_BLOCK, histogram_summary


def _brute(values):
    v = [x for x in values if x is not None]
    if not v:
        return None
    return float(statistics.median(v))


def test_histogram_median_matches_brute_force(spark):
    rnd = random.Random(5)
    groups = {
        "wide": [rnd.randint(-3 * MEDIAN_BLOCK, 40 * MEDIAN_BLOCK) for _ in range(2001)],
        "even": [rnd.randint(0, 5 * MEDIAN_BLOCK) for _ in range(1000)],
        "ties": [7] * 50 + [MEDIAN_BLOCK * 3] * 50,
        "single": [-12345],
        None: [rnd.randint(0, 100) for _ in range(11)] + [None, None],
    }
    data = [(g, v) for g, vals in groups.items() for v in vals]
    df = spark.createDataFrame(data, "g string, v long").repartition(7)
    got = {r["g"]: r for r in histogram_summary(df, ["g"], "v", below=1000).collect()}
    assert set(got) == set(groups)
    for g, vals in groups.items():
        present = [x for x in vals if x is not None]
        assert got[g]["_median"] == _brute(vals), g
        assert got[g]["_n"] == len(present)
        assert got[g]["_sum"] == sum(present)
        assert got[g]["_max"] == max(present)
        assert got[g]["_below"] == sum(1 for x in present if x < 1000)


def test_histogram_median_without_groups(spark):
    rnd = random.Random(9)
    vals = [rnd.randint(-50 * MEDIAN_BLOCK, 50 * MEDIAN_BLOCK) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in vals], "v long")
    row = histogram_summary(df, [], "v").first()
    assert row["_median"] == _brute(vals)
    assert row["_n"] == len(vals)


def test_mean_minutes_of_very_many_rows(spark):
    """A count of 10**12 rows neither overflows nor loses digits."""
    counted = spark.createDataFrame([(10**12,)], "n long").select(F.col("n").cast("decimal(20,0)").alias("n"))
    total = (F.col("n") * 450_000_000).cast("decimal(38,0)")
    minutes = rounded_ratio(total, F.col("n") * 60_000_000, 2)
    assert counted.select(minutes.alias("m")).first().m == 7.5
