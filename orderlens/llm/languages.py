"""Language of texts and web pages from several kinds of evidence.

Bayes' rule combines four sources: how likely each language's letter sequences
make the text; the language that the page's markup declares, trusted as far as
declarations agree with texts; the suffix of the address; and the host. What
hosts and suffixes publish is counted over the whole table, without the row in
question, and smoothed downwards: all rows inform a suffix, a suffix its hosts.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.arrow import append_columns, utf8
from orderlens.llm.scratch import stored

#: Letter sequences are counted in this many buckets.
BUCKETS = 1 << 16
#: Rows by which a suffix's or host's counts are smoothed.
SMOOTHING = 10
#: Training texts that each language has at least, if there are so many.
LEAST_TEXTS = 200

_MARKUP = re.compile(rb"(?s)<!--.*?-->|<(script|style)\b.*?</\1\s*>|<[^>]*>|&\w+;|&#\w+;", re.IGNORECASE)
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[:128] = 32
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)


def sequences(text: bytes | None) -> np.ndarray:
    """Buckets of all runs of four bytes of the text's letters; other ASCII characters count as spaces."""
    codes = _FOLD[np.frombuffer(b" " + (text or b"") + b" ", np.uint8)]
    codes = codes[np.append(True, (codes[1:] != 32) | (codes[:-1] != 32))]
    if len(codes) < 4:
        return np.zeros(0, np.int64)
    packed = codes[:-3] << 24 | codes[1:-2] << 16 | codes[2:-1] << 8 | codes[3:]
    return (packed * np.uint32(2654435761) >> np.uint32(16)).astype(np.int64)


def train(docs: DataFrame, text: str = "text", lang: str = "lang", max_rows: int = 20_000) -> tuple[list[str], np.ndarray]:
    """Languages, and the log-probability of each bucket in each, from texts of known language.

    About ``max_rows`` texts are used, dealt evenly over the languages of all rows
    but no fewer than ``LEAST_TEXTS`` of each, and chosen by a hash of the text; a
    language with fewer texts has all of them used. Languages are codes of two or
    three lower-case letters; other rows are ignored.
    """
    known = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where(F.col("lang").rlike(r"^[a-z]{2,3}\z") & F.col("text").isNotNull())
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if sum(sizes.values()) > max_rows:
        each = max(max_rows // len(sizes), LEAST_TEXTS)
        shares = known.sparkSession.createDataFrame([(c, each / n) for c, n in sizes.items()], "lang string, share double")
        drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 40)) < F.col("share") * float(1 << 40)
        known = known.join(F.broadcast(shares), "lang").where(drawn).select("lang", "text")

    def count(texts: pa.Array, langs: pa.Array) -> list:
        sums: dict[str, np.ndarray] = {}
        for t, code in zip(utf8(texts), langs.to_pylist()):
            sums[code] = sums.get(code, 0) + np.bincount(sequences(t), minlength=BUCKETS)
        rows = [{"lang": c, "bucket": int(b), "n": int(v[b])} for c, v in sums.items() for b in np.flatnonzero(v)]
        return [[rows, *[[]] * (len(texts) - 1)]]

    counted = append_columns(known, "counts array<struct<lang: string, bucket: int, n: long>>", ["text", "lang"], count)
    sums = counted.select(F.explode("counts").alias("c")).groupBy("c.lang", "c.bucket").agg(F.sum("c.n").alias("n")).toPandas()
    langs = sorted(sums["lang"].unique())
    table = np.full((len(langs), BUCKETS), 0.5)
    table[[langs.index(c) for c in sums["lang"]], sums["bucket"].to_numpy(int)] += sums["n"].to_numpy(float)
    return langs, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)


def _smoothed(rows: DataFrame, langs: list[str]) -> DataFrame:
    """Append ``prior``: per language, its share on the row's host without the row itself."""
    sums = [F.sum(F.get("likely", F.lit(i))) for i in range(len(langs))]

    def counts(by: list[str], name: str) -> DataFrame:
        return rows.groupBy(*by).agg(F.array(*sums).alias(name))

    every = rows.agg(F.array(*sums)).first()[0]
    hosts = stored(counts(["suffix", "host"], "on_host").join(counts(["suffix"], "on_suffix"), "suffix"), "hosts")

    def share(counted: Column, above: Column) -> Column:
        total = F.aggregate(counted, F.lit(0.0), lambda a, b: a + b)
        return F.zip_with(counted, above, lambda n, p: (n + SMOOTHING * p) / (total + SMOOTHING))

    def others(name: str) -> Column:
        return F.zip_with(name, "likely", lambda n, own: F.greatest(n - own, F.lit(0.0)))

    everywhere = F.array(*[F.lit((n + 1.0) / (sum(every) + len(langs))) for n in every])
    return rows.join(hosts, ["suffix", "host"]).withColumn(
        "prior", share(others("on_host"), share(others("on_suffix"), everywhere))
    )


def identify_languages(texts: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """``texts`` without its text, with ``language`` and its ``probability``.

    ``texts`` has ``text``, which may be HTML, ``declared`` (a language tag or
    null) and ``host`` (null for none), besides columns that are passed on.
    Without text the other evidence decides; without any, the most frequent
    language. Without a trained language both results are null.
    """
    langs, table = model
    others = [c for c in texts.columns if c.lower() not in ("text", "declared", "host", "language", "probability")]
    if not langs:
        return texts.select(*others, F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("probability"))
    shared = texts.sparkSession.sparkContext.broadcast(np.ascontiguousarray(table.T))

    def weigh(column: pa.Array) -> list:
        fits = np.zeros((len(column), len(langs)))
        for i, t in enumerate(utf8(column)):
            found = sequences(_MARKUP.sub(b" ", t) if t and t.lstrip()[:1] == b"<" else t)
            for at in range(0, len(found), 1 << 16):
                fits[i] += shared.value[found[at : at + (1 << 16)]].sum(axis=0) / 4  # each letter is in four sequences
        odds = np.exp(fits - fits.max(axis=1, keepdims=True, initial=-np.inf))
        return [list(fits), list(odds / odds.sum(axis=1, keepdims=True))]

    host = F.coalesce("host", F.lit(""))
    tag = F.lower(F.regexp_extract(F.coalesce("declared", F.lit("")), r"^\s*([A-Za-z]{2,3})(?![A-Za-z])", 1))
    work = append_columns(
        texts.select(
            F.struct(F.lit(0).alias("_"), *others).alias("rest"),
            "text",
            tag.alias("declared"),
            host.alias("host"),
            F.substring_index(host, ".", -1).alias("suffix"),
        ),
        "fits array<double>, likely array<double>",
        ["text"],
        weigh,
    ).drop("text")
    rows = _smoothed(stored(work, "language-fits"), langs)
    agree = F.transform(F.array(*map(F.lit, langs)), lambda code: F.when(F.col("declared") == code, F.lit(0.9)).otherwise(0.1 / len(langs)))
    trust = F.when(F.col("declared").isin(langs), agree).otherwise(F.array(*[F.lit(1.0)] * len(langs)))
    fused = F.zip_with("fits", F.zip_with("prior", trust, lambda p, d: F.log(p * d)), lambda a, b: a + b)
    best = F.array_max("fused")
    norm = F.aggregate("fused", F.lit(0.0), lambda total, x: total + F.exp(x - best))
    language = F.get(F.array(*map(F.lit, langs)), F.array_position("fused", best).cast("int") - 1)
    return rows.withColumn("fused", fused).select(
        *[F.col("rest").getField(c).alias(c) for c in others], language.alias("language"), (1 / norm).alias("probability")
    )
