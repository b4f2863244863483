"""Mixing sources to target weights.

A source's weight is its share of all tokens raised to an exponent between 0
and 1 and normalised: 1 keeps the shares, 0 makes all sources equal. The
exponent is the smallest one at which no source is repeated more often than
allowed and the weights' entropy is not above its target. The token budget of
each source then says how often it is read: some full passes and a part of one.

Every pass reads a source in an order of its own, drawn from a hash of the
document. The sources are then merged so that at any point of the training
stream each has given the same share of its tokens, and the stream is cut into
blocks of a fixed token budget. So each block holds its budget to within one
document, and of each source its weight, to within one document on either side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlens.llm.scratch import stored

#: Ranges into which a pass, and the stream, are cut to sum up tokens in order.
RANGES = 4096
#: Exponents that one pass over the sources tries; it narrows the interval as eight halvings do.
INNER = 255


def word_count(text: Column) -> Column:
    """Words between white space; null for null."""
    return F.regexp_count(text, F.lit(r"[^ \t-\r]+")).cast("long")


def _exponent(sources: DataFrame, total: float, largest: float, max_repeats: float, target_entropy: float | None) -> float:
    """The smallest exponent in [0, 1] that meets both limits, by bisection.

    Repeats and entropy fall as the exponent grows from 0 to 1.
    """
    low, high = 0.0, 1.0
    for _ in range(3):
        width = (high - low) / (INNER + 1)
        tried = F.lit(low) + F.col("step") * F.lit(width)
        raised = F.pow(F.col("tokens") / F.lit(total), F.col("exponent"))
        repeats = F.pow(F.col("tokens") / F.lit(largest), F.col("exponent") - 1)
        judged = (
            sources.select("tokens", F.explode(F.sequence(F.lit(0), F.lit(INNER))).alias("step"))
            .withColumn("exponent", tried)
            .groupBy("exponent")
            .agg(F.sum(raised).alias("norm"), F.sum(raised * F.log(raised)).alias("spread"), F.max(repeats).alias("repeats"))
        )
        fits = F.col("repeats") <= max_repeats
        if target_entropy is not None:
            fits &= F.log("norm") - F.col("spread") / F.col("norm") <= target_entropy
        first = judged.where(fits).agg(F.min("exponent")).first()[0]
        high = high if first is None else first
        low = max(low, high - width)
    return high


def source_weights(
    sizes: DataFrame, max_repeats: float = 2.0, target_entropy: float | None = None, budget: float | None = None
) -> DataFrame:
    """``(source, tokens, weight, repeats)`` from ``sizes(source, tokens)``.

    ``repeats`` is how often each source is read for a stream of ``budget``
    tokens. Without a budget the largest source is read once, so that no
    document is left out. Sources without tokens get weight 0 and are read
    once.
    """
    filled = sizes.where("tokens > 0")
    total, largest = filled.agg(F.sum("tokens"), F.max("tokens")).first()
    if total is None:
        return sizes.select("source", "tokens", F.lit(0.0).alias("weight"), F.lit(1.0).alias("repeats"))
    raised = F.pow(F.col("tokens") / F.lit(float(largest)), F.lit(_exponent(filled, total, largest, max_repeats, target_entropy)))
    norm = filled.agg(F.sum(raised)).first()[0]
    tokens = largest * norm if budget is None else budget
    weight = F.when(F.col("tokens") > 0, raised / norm).otherwise(0.0)
    repeats = F.when(F.col("tokens") > 0, F.round(weight * tokens / F.col("tokens"), 9)).otherwise(1.0)
    return sizes.select("source", "tokens", weight.alias("weight"), repeats.alias("repeats"))


def _partial_passes(facts: DataFrame, weights: DataFrame) -> DataFrame:
    """``(source, full, cut)``: full passes, and the draw below which a document gets one more.

    The tokens of a source are summed by range of draws first, so only the
    documents of the range in which the budget ends are put in order.
    """
    width = F.col("draw") * RANGES
    by_range = facts.groupBy("source", F.floor(width).alias("range")).agg(F.sum("tokens").alias("tokens"))
    running = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    wanted = weights.select(
        F.col("source").alias("name"),
        F.floor("repeats").cast("int").alias("full"),
        ((F.col("repeats") - F.floor("repeats")) * F.col("tokens")).alias("part"),
    )
    before = by_range.withColumn("before", F.coalesce(F.sum("tokens").over(running), F.lit(0)))
    last = stored(
        before.join(wanted, F.col("source").eqNullSafe(F.col("name")))
        .where("before < part AND before + tokens >= part")
        .select("name", "range", F.col("part") - F.col("before")),
        "mix-ranges",
    ).toDF("name", "range", "left")
    inside = facts.withColumn("range", F.floor(width)).join(
        last.withColumnRenamed("range", "at"), F.col("source").eqNullSafe(F.col("name")) & (F.col("range") == F.col("at"))
    )
    order = Window.partitionBy("source").orderBy("draw").rangeBetween(Window.unboundedPreceding, 0)
    ends = (
        inside.withColumn("reached", F.sum("tokens").over(order))
        .where("reached <= left")
        .groupBy(F.col("source").alias("ended"))
        .agg(F.max("draw").alias("draw"))
    )
    return (
        wanted.join(last.withColumnRenamed("name", "cut_name"), F.col("name").eqNullSafe(F.col("cut_name")), "left")
        .join(ends, F.col("name").eqNullSafe(F.col("ended")), "left")
        .select(F.col("name"), "full", F.coalesce("draw", F.col("range") / RANGES - 1e-12, F.lit(-1.0)).alias("cut"))
    )


def _with_tokens_before(rows: DataFrame, groups: list[str], ranges: list[str], order: list[str]) -> DataFrame:
    """Append ``before``: the tokens of all rows of the group that come before this one.

    Rows are ordered by range and within it; only the rows of one range are put
    in order together, on top of the sums of the ranges before it.
    """
    earlier = Window.partitionBy(*groups).orderBy(*ranges).rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(*groups, *ranges).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    by_range = rows.groupBy(*groups, *ranges).agg(F.sum("tokens").alias("range_tokens"))
    carried = by_range.select(*groups, *ranges, F.coalesce(F.sum("range_tokens").over(earlier), F.lit(0)).alias("carried"))
    return (
        rows.withColumn("inside", F.coalesce(F.sum("tokens").over(inside), F.lit(0)))
        .join(carried, [*groups, *ranges])
        .withColumn("before", F.col("carried") + F.col("inside"))
        .drop("carried", "inside")
    )


def _places(readings: DataFrame, block_tokens: int) -> DataFrame:
    """``(doc, places)`` from one row ``(doc, source_id, epoch, draw, tokens)`` per reading."""
    cut = readings.withColumn("range", F.floor(F.col("draw") * RANGES))
    in_source = stored(_with_tokens_before(cut, ["source_id"], ["epoch", "range"], ["draw", "doc"]), "mix-readings")
    totals = in_source.groupBy("source_id").agg(F.sum("tokens").alias("source_tokens"))
    share = F.coalesce(F.col("before") / F.nullif("source_tokens", F.lit(0)), F.col("draw"))
    merged = in_source.join(totals, "source_id").select("doc", "source_id", "epoch", "tokens", share.alias("share"))
    merged = merged.withColumn("range", F.floor(F.col("share") * RANGES * 16))
    at = _with_tokens_before(merged, [], ["range"], ["share", "source_id", "epoch", "doc"])
    block = F.floor(F.col("before") / block_tokens).cast("long")
    place = F.struct("epoch", block.alias("block"), (F.col("before") - block * block_tokens).alias("rank"))
    return at.groupBy("doc").agg(F.sort_array(F.collect_list(place)).alias("places"))


def mix_sources(
    docs: DataFrame,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
    max_repeats: float = 2.0,
    target_entropy: float | None = None,
    budget: float | None = None,
    block_tokens: int = 1_000_000,
    seed: int = 0,
) -> DataFrame:
    """The documents that the mix reads, each with its places in the training stream.

    New columns: ``n_tokens``, the words of the text; ``source_weight``; and
    ``places``, one ``(epoch, block, rank)`` for every time that it is read,
    where ``rank`` is the number of tokens before it in the block. A block
    starts with the first document that starts in it, so it holds
    ``block_tokens`` but for at most one document; the last may hold less.

    Documents that the budget leaves out have no row. Null sources are one
    source. A null or empty text has no tokens and is read with its source.
    Rows with equal key, source and text are read at one place.
    """
    document = F.xxhash64(F.lit(seed), F.col(key), F.col(source), F.col(text))
    words = F.coalesce(word_count(F.col(text)), F.lit(0))

    def draw(*of: Column) -> Column:
        return F.pmod(F.xxhash64(*of), F.lit(1 << 52)) / float(1 << 52)

    facts = docs.select(document.alias("doc"), F.col(source).alias("source"), words.alias("tokens"))
    facts = facts.groupBy("doc").agg(F.first("source").alias("source"), F.sum("tokens").alias("tokens"))
    facts = stored(facts.withColumn("draw", draw(F.col("doc"))), "mix-facts")
    weights = stored(
        source_weights(facts.groupBy("source").agg(F.sum("tokens").alias("tokens")), max_repeats, target_entropy, budget),
        "mix-weights",
    )
    passes = stored(_partial_passes(facts, weights), "mix-passes")
    times = F.col("full") + (F.col("draw") <= F.col("cut")).cast("int")
    readings = (
        facts.join(passes, F.col("source").eqNullSafe(F.col("name")))
        .where(times > 0)
        .select("doc", F.xxhash64("source").alias("source_id"), "tokens", F.explode(F.sequence(F.lit(0), times - 1)).alias("epoch"))
        .withColumn("draw", draw(F.col("doc"), F.col("epoch")))
    )
    weight = weights.select(F.xxhash64("source").alias("source_id"), "weight")
    new = ("n_tokens", "source_weight", "places")
    rows = docs.select(
        document.alias("doc"), F.xxhash64(F.col(source)).alias("source_id"), words.alias("n_tokens"),
        F.struct(F.lit(0).alias("_"), *[c for c in docs.columns if c.lower() not in new]).alias("rest"),
    )
    return (
        rows.join(stored(_places(readings, block_tokens), "mix-places"), "doc")
        .join(weight, "source_id")
        .select("rest.*", "n_tokens", F.col("weight").alias("source_weight"), "places")
        .drop("_")
    )
