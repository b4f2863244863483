"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.scratch import stored


def _digest(edges: DataFrame) -> tuple:
    """Row count and an order-free digest, to see whether a round changed anything."""
    mixed = F.xxhash64("node", "root")
    row = edges.agg(F.count("*"), F.bit_xor(mixed), F.sum(F.shiftright(mixed, 16))).first()
    return tuple(row)


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges(a, b)``, where ``root`` is the
    smallest node that can be reached; roots themselves have no row.

    Each round hangs every node's larger neighbours, then its smaller ones,
    on the smallest node next to it, so components shrink to stars in a
    number of rounds that grows with the logarithm of their length. Rounds
    are written out, so a lost executor costs one round at most. Loops and
    repeated edges are allowed; without edges the result is empty.
    """
    ordered = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    current = stored(ordered.where("node > root").distinct(), "edges")
    before = _digest(current)
    while before[0]:
        both = current.union(current.select("root", "node")).toDF("node", "other")
        lowest = both.groupBy("node").agg(F.min("other").alias("low"))
        hung = (
            both.where("other > node")
            .join(lowest.select("node", F.least("low", "node").alias("low")), "node")
            .select(F.col("other").alias("node"), F.col("low").alias("root"))
            .distinct()
        )
        lowest = hung.groupBy("node").agg(F.min("root").alias("low"))
        rehung = hung.join(lowest, "node").select(
            F.explode(
                F.array(
                    F.struct("node", F.col("low").alias("root")),
                    F.struct(F.col("root").alias("node"), F.col("low").alias("root")),
                )
            ).alias("edge")
        )
        current = stored(rehung.select("edge.*").where("node > root").distinct(), "edges")
        after = _digest(current)
        if after == before:
            break
        before = after
    return current
