"""Shares of a total and exact medians, planned so that no task receives a
group of unbounded size.

* A grand total comes from a scalar subquery: Spark runs a one-row
  aggregate and hands its value to every task, so the rows being divided
  never meet in one partition.
* A per-group total (for example per city) is an aggregate of the already
  aggregated rows, one row per group value, broadcast back to them. Callers
  use it only for groups drawn from a bounded dimension (cities of the
  restaurant roster), which bounds what is broadcast. When the other keys
  are bounded too (roster categories), a window over the aggregated rows
  does the same in one pass.
* An exact median is read off a value histogram: rows are first counted per
  (group, value) with map-side combining; running counts over coarse blocks
  of values find the blocks holding the middle ranks, and only those blocks'
  values are ordered, so no task orders more than a block of values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def grand_total(df: DataFrame, value: Column | None = None) -> Column:
    """A scalar subquery: the row count of ``df``, or the sum of ``value``."""
    agg = F.count(F.lit(1)) if value is None else F.sum(value)
    return df.agg(agg.alias("_total")).scalar()


def with_group_total(counts: DataFrame, keys: list[str], value: str, alias: str) -> DataFrame:
    """``counts`` with ``alias``, the sum of ``value`` over rows sharing
    ``keys`` (null keys match each other)."""
    totals = counts.groupBy(*keys).agg(F.sum(value).alias(alias))
    renamed = totals.select(*[F.col(k).alias(f"_total_{k}") for k in keys], alias)
    match = [counts[k].eqNullSafe(renamed[f"_total_{k}"]) for k in keys]
    joined = counts.join(renamed, on=match, how="inner")
    return joined.drop(*[f"_total_{k}" for k in keys])


def with_segment_total(counts: DataFrame, keys: list[str], value: str, alias: str) -> DataFrame:
    """Like ``with_group_total``, for aggregated rows whose other keys come
    from a bounded dimension (the categories of the restaurant roster): the
    total is a window over the aggregated rows, so a group holds at most one
    row per category, and the aggregation is computed once instead of being
    joined to a second, pruned copy of itself."""
    return counts.withColumn(alias, F.sum(value).over(Window.partitionBy(*keys)))


# Distinct values per coarse block of the two-level median.
MEDIAN_BLOCK = 1000


def _join_on(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with nulls matching each other; no keys joins every
    row of ``left`` to the (single-row) ``right``."""
    if not keys:
        return left.join(right, how=how)
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    match = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    return left.join(renamed, on=match, how=how).drop(*[f"_r_{k}" for k in keys])


def histogram_summary(df: DataFrame, by: list[str], value: str, below: int | None = None) -> DataFrame:
    """Per group: row count ``_n``, sum ``_sum``, maximum ``_max``, exact
    median ``_median`` (the mean of the two middle values for an even count)
    of the integral column ``value``, and, when ``below`` is given, ``_below``,
    the rows with ``value < below``. Rows with a null value are ignored.

    Rows are counted per (group, value) with map-side combining. The median
    then takes two steps so that no task orders more than a block of values:
    running counts over coarse blocks of ``MEDIAN_BLOCK`` consecutive values
    locate the one or two blocks holding the middle ranks, and only the
    values of those blocks are ordered.
    """
    hist = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_c"))
    aggs = [
        F.sum("_c").alias("_n"),
        F.sum(F.col(value) * F.col("_c")).alias("_sum"),
        F.max(value).alias("_max"),
    ]
    if below is not None:
        aggs.append(F.sum(F.when(F.col(value) < below, F.col("_c")).otherwise(F.lit(0))).alias("_below"))
    totals = hist.groupBy(*by).agg(*aggs)
    ranks = totals.select(
        *by,
        F.call_function("div", F.col("_n") + 1, F.lit(2)).alias("_lo"),
        F.call_function("div", F.col("_n") + 2, F.lit(2)).alias("_hi"),
    )

    block = F.call_function("div", F.col(value), F.lit(MEDIAN_BLOCK))
    blocks = hist.groupBy(*by, block.alias("_blk")).agg(F.sum("_c").alias("_bc"))
    # One row per group and block: bounded by the value range over the block size.
    through = Window.partitionBy(*by).orderBy("_blk").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    blocks = blocks.select(*by, "_blk", (F.sum("_bc").over(through) - F.col("_bc")).alias("_before"), "_bc")

    def holds(rank: str):
        return (F.col("_before") < F.col(rank)) & (F.col(rank) <= F.col("_before") + F.col("_bc"))

    targets = _join_on(blocks, ranks, by).where(holds("_lo") | holds("_hi")).select(*by, "_blk", "_before", "_lo", "_hi")
    fine = _join_on(hist.withColumn("_blk", block), targets, [*by, "_blk"])
    # At most two blocks per group, each holding at most MEDIAN_BLOCK values.
    within = Window.partitionBy(*by, "_blk").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = fine.select(*by, value, "_lo", "_hi", (F.col("_before") + F.sum("_c").over(within)).alias("_cum"))
    medians = ranked.groupBy(*by).agg(
        ((F.min(F.when(F.col("_cum") >= F.col("_lo"), F.col(value))) + F.min(F.when(F.col("_cum") >= F.col("_hi"), F.col(value))))
         / F.lit(2.0)).alias("_median")
    )
    return _join_on(totals, medians, by, how="left")
