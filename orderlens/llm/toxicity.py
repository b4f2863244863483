"""Toxic passages by maximum-scoring segments.

Words get log-odds of toxic against other training texts, with a Dirichlet prior
that follows their share in both, and lose a standard error of that estimate, so
only well-attested ones count. In a text, the segments with the highest sums are
its toxic passages; one pass finds them all. A sum is significant if clean text
of that length would rarely reach it, by the extreme-value distribution of
segment scores.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.arrow import append_columns, utf8
from orderlens.llm.contamination import words_of
from orderlens.llm.scratch import stored

#: The score, after a standard error, above which a word is toxic.
TELLING = 1
#: The score of words that tell nothing, which ends passages that trail off.
OTHER = -0.01
#: Weight of the Dirichlet prior, in texts.
PRIOR_TEXTS = 20


@dataclass(frozen=True)
class ToxicityModel:
    """Scores of toxic words and of all others, and what clean text looks like."""

    scores: dict[bytes, float]
    other: float
    #: Share of toxic texts in training.
    prior: float

    def word_scores(self, words: list[bytes]) -> list[tuple[int, float]]:
        """``(position, score)`` of the words that don't score as all others."""
        if self.scores.keys().isdisjoint(words):
            return []
        return [(at, self.scores[word]) for at, word in enumerate(words) if word in self.scores]


def top_segments(scores: list[tuple[int, float]], other: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(start, end, sum)``.

    ``scores`` has the words of other than the usual score, in order; those in
    between add ``other`` each. Candidates are kept on a stack with the sums
    before and after them; a new one swallows those that it can extend.
    """
    stack: list[tuple[int, int, float, float]] = []
    total, after = 0.0, 0
    for at, score in scores:
        total += other * (at - after)
        after = at + 1
        before, total = total, total + score
        if score <= 0:
            continue
        start, low = at, before
        while stack:
            j = len(stack) - 1
            while j >= 0 and stack[j][2] >= low:
                j -= 1
            if j < 0 or stack[j][3] >= total:
                break
            start, low = stack[j][0], stack[j][2]
            del stack[j:]
        stack.append((start, after, low, total))
    return [(start, end, high - low) for start, end, low, high in stack]


def judge(words: list[bytes], model: ToxicityModel) -> tuple[float, list[tuple[int, int, float]]]:
    """The probability that a text is toxic, and its significant passages.

    The excess of each passage over the score that chance reaches in a text of
    this length is summed up; the rest is Bayes' rule with the training share.
    """
    segments = top_segments(model.word_scores(words), model.other)
    if not segments:
        return model.prior, []
    chance = math.log(max(len(words), 1.0))
    excess = [s - chance for *_, s in segments]
    level = sum(e for e in excess if e > 0) or max(excess)
    by_chance = -math.expm1(-math.exp(-min(max(level, -30.0), 600.0)))
    score = model.prior / (model.prior + (1 - model.prior) * by_chance)
    return score, [s for s, e in zip(segments, excess) if e > 0]


def _counted(texts: pa.Array, labels: pa.Array) -> list:
    """In how many texts of a batch each word occurs, in the first row."""
    counts = {0: Counter(), 1: Counter()}
    for t, label in zip(utf8(texts), labels.to_pylist()):
        counts[label].update(set(words_of(t)))
    rows = [{"word": w, "label": k, "n": n} for k, c in counts.items() for w, n in c.items()]
    return [[rows, *[[]] * (len(texts) - 1)]]


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 200_000, key: str = "doc_id", text: str = "text") -> ToxicityModel:
    """Fit on texts with a label ``toxic`` (0 or 1) in ``labels``.

    At most about ``max_rows`` labelled rows are used, chosen by a hash of
    their key; that bounds the model and the label table that is sent to all
    executors. Null labels are ignored. Without toxic examples nothing scores.
    """
    usable = labels.where("toxic IN (0, 1)").select(key, F.col("toxic").cast("int").alias("label"))
    n = usable.count()
    if n > max_rows:
        usable = usable.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < int(1e6 * max_rows / n))
    known = docs.select(key, F.col(text).alias("text")).join(F.broadcast(usable), key)
    counted = append_columns(
        known.select("text", "label"), "words array<struct<word: binary, label: int, n: long>>", ["text", "label"], _counted
    )
    in_class = F.sum(F.when(F.col("w.label") == 1, F.col("w.n")).otherwise(0))
    counts = counted.select(F.explode("words").alias("w")).groupBy("w.word").agg(in_class.alias("toxic"), F.sum("w.n").alias("all"))
    # One text is never enough for a word to score.
    counts = stored(counts.where("all > 1"), "word-counts")
    every, toxic = known.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < toxic < every:
        return ToxicityModel({}, OTHER, toxic / max(every, 1))
    expected = F.lit(PRIOR_TEXTS) * F.col("all") / every
    hits, misses = F.col("toxic") + expected, F.col("all") - F.col("toxic") + expected
    ratio = F.log(hits / (toxic + PRIOR_TEXTS - hits)) - F.log(misses / (every - toxic + PRIOR_TEXTS - misses))
    error = F.sqrt(1 / hits + 1 / misses)
    # A word that is in every text tells nothing, and has no finite odds.
    scored = counts.where(F.col("all") < every).select("word", (ratio - error).alias("score")).where(F.col("score") > TELLING)
    scores = {bytes(r["word"]): r["score"] for r in scored.toLocalIterator()}
    return ToxicityModel(scores, OTHER, toxic / every)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Append ``toxicity``, a probability, and ``toxic_passages``, word spans with their scores.

    A null or empty text has no passage and the training share as its score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> list:
        judged = [judge(words_of(t), shared.value) for t in utf8(texts)]
        passages = [[{"start": a, "end": b, "score": s} for a, b, s in found] for _, found in judged]
        return [[score for score, _ in judged], passages]

    return append_columns(docs, "toxicity double, toxic_passages array<struct<start: long, end: long, score: double>>", [text], compute)
