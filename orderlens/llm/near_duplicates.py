"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits, each the majority vote of the hashes of
its word shingles, so texts that share most shingles differ in few bits.
Documents whose fingerprints differ in at most ``max_bits`` are linked, and
linked documents form groups.

Links are found without comparing all fingerprints. The 64 bits are cut into
``max_bits + 1`` segments that lie on a ring. If two fingerprints differ in at
most ``max_bits``, then from some segment on, every chain of consecutive
segments differs in no more than its share of those bits: one segment in none,
two in at most one, and so on. Of the second segment, one half is therefore
equal as well, so fingerprints meet under keys made of one segment and half of
the next. Within a key, chains are checked in order of length and the last one
is the full distance. Equal fingerprints are reduced to one before that, and a
key with many near fingerprints passes on a spanning forest, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.arrow import append_columns, prepare_session, utf8
from orderlens.llm.components import connected_components
from orderlens.llm.scratch import stored

SEED = 42
#: Runs of equal keys up to this length are compared pair by pair.
SHORT_RUN = 16

_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1
_BYTE_OFFSETS = np.arange(8) * 256


def simhash(text: bytes | None, shingle_words: int) -> int:
    """The fingerprint of one text as an unsigned number; no words give 0."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    width = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a : b - 1], SEED) for a, b in zip(starts, starts[width:])), np.uint64, len(words) - width + 1
    )
    counts = np.zeros((8, 256), np.int64)
    for at in range(0, len(hashes), 1 << 20):
        part = hashes[at : at + (1 << 20)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.bincount((part + _BYTE_OFFSETS).ravel(), minlength=2048).reshape(8, 256)
    majority = (counts @ _BITS).ravel() * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = 4) -> DataFrame:
    """Append ``fingerprint`` (a long with the 64 bits). A null text has no words."""

    def compute(texts: pa.Array) -> list:
        values = [simhash(t, shingle_words) for t in utf8(texts)]
        return [np.array(values, np.uint64).view(np.int64)]

    return append_columns(docs, "fingerprint long", [text], compute)


def _ring(max_bits: int) -> np.ndarray:
    """``[start, length - 1]``: the mask of that many segments from ``start`` on."""
    cuts = np.linspace(0, 64, max_bits + 2).astype(int)
    segments = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(cuts, cuts[1:])]
    n = len(segments)
    return np.array([list(accumulate(segments[(i + k) % n] for k in range(n))) for i in range(n)], np.uint64)


def _keys(max_bits: int) -> list[int]:
    """Masks under which linked fingerprints meet: a segment and a half of the next."""
    masks = []
    for one, two in (tuple(map(int, row[:2])) for row in _ring(max_bits)):
        following = [1 << i for i in range(64) if (two ^ one) >> i & 1]
        half = len(following) // 2
        masks += [one | sum(following[:half]), one | sum(following[half:])]
    return masks


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _linked(difference: np.ndarray, start: np.ndarray, ring: np.ndarray) -> np.ndarray:
    """Which differences keep every chain from ``start`` within its share of the bits."""
    max_bits = ring.shape[1] - 1
    alive = np.arange(len(difference))
    for length in range(2, max_bits + 2):
        budget = length * max_bits // (max_bits + 1)
        chain = difference[alive] & ring[start[alive], length - 1]
        alive = alive[np.bitwise_count(chain) <= budget]
    return alive


def _links_of_run(prints: np.ndarray, start: int, ring: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """A spanning forest of one run, by search from one fingerprint to the next unreached."""
    found, todo, rest = [], [], prints
    while len(rest):
        if not todo:
            todo, rest = [rest[0]], rest[1:]
        here = todo.pop()
        near = _linked(rest ^ here, np.full(len(rest), start), ring)
        if len(near):
            found.append((np.full(len(near), here), rest[near]))
            todo.extend(rest[near])
            rest = np.delete(rest, near)
    return found


def _links(keys: np.ndarray, prints: np.ndarray, ring: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links within the runs of equal keys. The lowest bits of a key name its mask."""
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    lengths = np.diff(np.append(starts, len(keys)))
    segment = ((keys & 255) // 2).astype(np.int64)
    found = []
    for at in np.flatnonzero(lengths > SHORT_RUN):
        a = starts[at]
        found += _links_of_run(prints[a : a + lengths[at]], segment[a], ring)
    short = np.repeat(lengths <= SHORT_RUN, lengths)
    for step in range(1, min(SHORT_RUN, int(lengths.max(initial=1)))):
        first = np.flatnonzero((keys[step:] == keys[:-step]) & short[step:])
        near = first[_linked(prints[first] ^ prints[first + step], segment[first], ring)]
        found.append((prints[near], prints[near + step]))
    return found


def _link_partition(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links among rows ``(key, fingerprint)`` sorted by key; the last run waits for the next batch."""
    ring, waiting = _ring(max_bits), []

    def flush(pieces: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        if pieces and sum(map(len, pieces)):
            rows = np.concatenate(pieces)
            pairs = _links(rows[:, 0], rows[:, 1].astype(np.int64).view(np.uint64), ring)
            if pairs:
                a, b = (np.concatenate(side).view(np.int64) for side in zip(*pairs))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.column_stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()])
        last = np.searchsorted(rows[:, 0], rows[-1, 0])
        if last or (waiting and waiting[-1][-1, 0] != rows[0, 0]):
            yield from flush([*waiting, rows[:last]])
            waiting = []
        waiting.append(rows[last:])
    yield from flush(waiting)


def fingerprint_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """``(a, b)``: links that connect the distinct values of ``fingerprint`` as all
    pairs with at most ``max_bits`` differing bits would."""
    prepare_session(prints.sparkSession)
    keys = [
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(_signed(mask)))).bitwiseAND(F.lit(-256)) + F.lit(i)
        for i, mask in enumerate(_keys(max_bits))
    ]
    return (
        prints.select(F.explode(F.array(*keys)).alias("key"), "fingerprint")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(lambda batches: _link_partition(batches, max_bits), "a long, b long")
    )


def near_duplicate_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """``(<key>, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest key in the row's group. Texts without
    words, null ones included, share the fingerprint 0 and so one group. Rows
    with a null key are grouped like others but never name a group unless it
    has no other key. Repeated rows stay repeated. An empty table gives an
    empty result; other columns of ``docs`` are ignored.
    """
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    marked = stored(fingerprints(texts, "text", shingle_words).select("key", "fingerprint"), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min("key").alias("first"))
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits))
    grouped = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    named = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = stored(grouped.join(named, "root").select("fingerprint", "component_id"), "groups")
    return marked.join(labels, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")


def keep_one_per_group(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one with the smallest key.

    Repeated rows of that key are reduced to one. Rows with a null key can't
    be told apart and all stay.
    """
    groups = near_duplicate_groups(docs, key, text, shingle_words, max_bits)
    times = groups.groupBy(key).agg(F.count("*").alias("times"), F.min("component_id").alias("first"))
    leave = stored(times.where((F.col(key) != F.col("first")) | (F.col("times") > 1)), "leave").select(
        key, (F.col(key) == F.col("first")).alias("repeated")
    )
    single = docs.join(leave, key, "left_anti")
    repeated = leave.where("repeated")
    if not repeated.isEmpty():
        single = single.unionByName(docs.join(repeated, key, "left_semi").dropDuplicates([key]))
    return single.select(docs.columns)
