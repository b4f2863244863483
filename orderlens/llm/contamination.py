"""Benchmark decontamination: find and remove test items inside training texts.

The normalised words of all test items form one suffix automaton. Reading a
training text through it gives, at every word, the longest run of words ending
there that occurs in some item. A run of ``window`` words or more covers a
window of an item; items shorter than that count when they occur whole. Words
that no item contains reset the automaton, so only the runs of known words in
between are walked.

The automaton of a block of items is built on Spark's driver and broadcast; a
block holds at most ``block_words`` words. If the items need several blocks, the
texts are screened first, by hashes of the items' windows: 8 bytes for each word
of the items, and their vocabulary. Only texts that share a hash, few as a rule,
then pass through the automata, one after another.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.arrow import append_columns, joined_again, text_and_rest, utf8
from orderlens.plans.storage import base_dir

WINDOW = 10
BLOCK_WORDS = 200_000

_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def words_of(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all characters beyond ASCII, A-Z in lower case."""
    return text.translate(_FOLD).split() if text else []


@dataclass
class SuffixAutomaton:
    """All runs of words of the added items, with the items that own each window."""

    window: int = WINDOW
    vocabulary: dict[bytes, int] = field(default_factory=dict)
    step: list[dict[int, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    #: Items by the state of one of their windows, or by the state of the whole item if shorter.
    owners: dict[int, set[str]] = field(default_factory=lambda: defaultdict(set))
    whole: dict[int, int] = field(default_factory=dict)

    @classmethod
    def of(cls, items: list[tuple[str, list[bytes]]], window: int = WINDOW) -> SuffixAutomaton:
        made = cls(window)
        coded = [(name, [made.vocabulary.setdefault(w, len(made.vocabulary) + 1) for w in words]) for name, words in items]
        for _, codes in coded:
            last = 0
            for code in codes:
                last = made._extend(last, code)
        for name, codes in coded:
            state = 0
            for at, code in enumerate(codes, 1):
                state = made.step[state][code]
                if at >= window:
                    made.owners[made._suffix(state, window)].add(name)
            if 0 < len(codes) < window:
                state = made._suffix(state, len(codes))
                made.owners[state].add(name)
                made.whole[state] = len(codes)
        made._inherit()
        return made

    def _new(self, length: int, step: dict[int, int], link: int) -> int:
        self.step.append(step)
        self.link.append(link)
        self.length.append(length)
        return len(self.step) - 1

    def _split(self, state: int, code: int, target: int) -> int:
        """A copy of ``target`` for the runs that end here and are shorter than its longest."""
        copy = self._new(self.length[state] + 1, dict(self.step[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.step[state].get(code) == target:
            self.step[state][code] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, code: int) -> int:
        known = self.step[last].get(code)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, code, known)
        state = self._new(self.length[last] + 1, {}, 0)
        while last >= 0 and code not in self.step[last]:
            self.step[last][code] = state
            last = self.link[last]
        if last >= 0:
            target = self.step[last][code]
            exact = self.length[target] == self.length[last] + 1
            self.link[state] = target if exact else self._split(last, code, target)
        return state

    def _suffix(self, state: int, length: int) -> int:
        """The state of the last ``length`` words of a match that ends in ``state``."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def _inherit(self) -> None:
        """For every state, the short whole items that end in its runs."""
        self.short: list[tuple[int, ...]] = [()] * len(self.step)
        if self.whole:
            for state in sorted(range(1, len(self.step)), key=self.length.__getitem__):
                own = (state,) if state in self.whole else ()
                self.short[state] = self.short[self.link[state]] + own

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word spans ``[start, end)`` that occurrences cover, joined where they overlap, and the items."""
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        codes = np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int64, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate(([0], codes != 0, [0]))))
        least = min([self.window, *self.whole.values()])
        for begin, end in edges.reshape(-1, 2)[np.diff(edges.reshape(-1, 2)).ravel() >= least].tolist():
            self._walk(codes[begin:end].tolist(), begin, spans, items)
        return spans, items

    def _walk(self, codes: list[int], begin: int, spans: list[tuple[int, int]], items: set[str]) -> None:
        step, link, length, state, matched = self.step, self.link, self.length, 0, 0
        for end, code in enumerate(codes, begin + 1):
            following = step[state].get(code)
            while following is None:
                state = link[state]
                matched = length[state]
                following = step[state].get(code)
            state, matched = following, matched + 1
            found = [(s, self.whole[s]) for s in self.short[state] if self.whole[s] <= matched]
            if matched >= self.window:
                found.append((self._suffix(state, self.window), matched))
            for owner, size in found:
                items |= self.owners[owner]
                start = end - size
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, end))


def _blocks(items: DataFrame, key: str, text: str, block_words: int, window: int) -> list[DataFrame]:
    """The items in blocks; one that is longer than a block is cut into overlapping pieces."""

    def cut(names: pa.Array, texts: pa.Array) -> list:
        pieces = []
        for words in map(words_of, utf8(texts)):
            starts = range(0, max(1, len(words) - window + 1), max(1, block_words // 2))
            pieces.append([words[at : at + block_words // 2 + window - 1] for at in starts] if words else [])
        return [pieces]

    named = items.select(F.col(key).cast("string").alias("item"), F.col(text).alias("text")).where("item is not null")
    pieces = (
        append_columns(named, "pieces array<array<binary>>", ["item", "text"], cut)
        .select("item", F.explode("pieces").alias("words"))
        .distinct()
        .checkpoint()
    )
    total = pieces.agg(F.coalesce(F.sum(F.size("words")), F.lit(0))).first()[0]
    count = -(-2 * total // block_words) if total > block_words else 1
    place = F.pmod(F.xxhash64("item", "words"), F.lit(count))
    return [pieces.where(place == i) for i in range(count)]


def _run_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words."""
    hashes = np.zeros(max(0, len(codes) - size + 1), np.uint64)
    for i in range(size if len(hashes) else 0):
        hashes = (hashes ^ codes[i : i + len(hashes)]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
    return hashes


@dataclass
class WindowScreen:
    """Tells which texts may hold a window of some item, or a whole item that is shorter."""

    vocabulary: dict[bytes, int]
    #: Sorted hashes by the number of words that they stand for.
    hashes: dict[int, np.ndarray]

    @classmethod
    def of(cls, items: Iterable[list[bytes]], window: int) -> WindowScreen:
        vocabulary: dict[bytes, int] = {}
        found = defaultdict(list)
        for words in items:
            codes = np.array([vocabulary.setdefault(w, len(vocabulary) + 1) for w in words], np.uint64)
            size = min(window, len(words))
            if size:
                found[size].append(_run_hashes(codes, size))
        return cls(vocabulary, {size: np.unique(np.concatenate(parts)) for size, parts in found.items()})

    def may_hit(self, words: list[bytes]) -> bool:
        codes = np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.uint64, len(words))
        unknown = np.concatenate(([0], np.cumsum(codes == 0)))
        for size, known in self.hashes.items():
            runs = _run_hashes(codes, size)[unknown[size:] == unknown[:-size]] if len(words) >= size else codes[:0]
            if len(runs) and (known[np.searchsorted(known, runs) % len(known)] == runs).any():
                return True
        return False


def mark_contamination(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    block_words: int = BLOCK_WORDS,
    cut: bool = False,
) -> DataFrame:
    """Append what the test items cover in each text of ``docs``.

    New columns: ``n_words``; ``hit_spans``, the covered word positions as
    ``[start, end)`` pairs, joined where they touch; ``hit_items``, the sorted
    keys of the items that occur. A null or empty text has no words and no
    hits. Items without a key or without words are left out; rows that share
    a key are one item. Without items nothing is hit. With ``cut``, the texts
    come back without the covered passages; the new columns still describe them as they were.
    """
    base_dir(docs.sparkSession)
    ddl = "n_words long, hit_spans array<struct<start: long, end: long>>, hit_items array<string>"
    marked, clean = docs, None
    blocks = _blocks(items, item_key, item_text, block_words, window)
    if len(blocks) > 1:
        every = (list(map(bytes, r["words"])) for block in blocks for r in block.toLocalIterator())
        screen = docs.sparkSession.sparkContext.broadcast(WindowScreen.of(every, window))

        def look(texts: pa.Array) -> list:
            """Texts that may be hit have no spans yet, all others an empty list."""
            split = [words_of(t) for t in utf8(texts)]
            nothing = [None if screen.value.may_hit(words) else [] for words in split]
            return [[len(words) for words in split], nothing, nothing]

        screened = append_columns(docs, ddl, [text], look)
        clean, marked = screened.where("hit_spans IS NOT NULL"), screened.where("hit_spans IS NULL").checkpoint()
    for number, block in enumerate(blocks):
        rows = [(r["item"], list(map(bytes, r["words"]))) for r in block.toLocalIterator()]
        shared = docs.sparkSession.sparkContext.broadcast(SuffixAutomaton.of(rows, window))
        # Cutting in a step of its own would take a second Python process beside every running task.
        cut_now = cut and number == len(blocks) - 1

        def compute(texts: pa.Array, *earlier: pa.Array, shared=shared, cut_now=cut_now) -> list:
            counts, spans, names, left = [], [], [], []
            for i, t in enumerate(utf8(texts)):
                words = words_of(t)
                found, items = shared.value.hits(words)
                if earlier:
                    found = _joined([*found, *((s["start"], s["end"]) for s in earlier[0][i].as_py())])
                    items |= set(earlier[1][i].as_py())
                counts.append(len(words))
                spans.append([{"start": a, "end": b} for a, b in found])
                names.append(sorted(items))
                if cut_now:
                    left.append(without_spans(t, found) if found else t)
            return [counts, spans, names] + [pa.array(left, pa.binary()).cast("string")] * cut_now

        if number:
            marked = marked.checkpoint()
        new = f"{ddl}, `{text}` string" if cut_now else ddl
        marked = append_columns(marked, new, [text] + ["hit_spans", "hit_items"] * bool(number), compute)
    return marked if clean is None else marked.unionByName(clean)


def _joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def without_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``text`` without the words in ``spans`` and what stands between them."""
    places = [m.span() for m in _WORD.finditer(text.translate(_FOLD))]
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at : places[start][0]])
        at = places[end - 1][1]
    return b"".join([*kept, text[at:]])


def remove_contamination(
    docs: DataFrame, items: DataFrame, text: str = "text", max_coverage: float = 0.5, window: int = WINDOW
) -> DataFrame:
    """``docs`` without the passages of test items; columns stay as they are.

    A document of which more than ``max_coverage`` of the words are covered is
    dropped as a whole. All other documents, those without words included, stay.
    """
    marked = mark_contamination(text_and_rest(docs, text), items, "text", window=window, cut=True)
    covered = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return joined_again(marked.where(covered <= F.lit(max_coverage) * F.col("n_words")), docs, text)
