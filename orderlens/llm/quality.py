"""Quality rules for documents, applied to lines first.

Lines that break a punctuation, navigation or boilerplate rule are removed.
A document is then rejected if it loses too large a part of its text that way,
or if the whole text is too short or repeats itself too much.
"""

from __future__ import annotations

from collections import Counter
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.arrow import append_columns, joined_again, text_and_rest, utf8

MIN_WORDS = 20
MAX_REPEATED = 0.3
MAX_LOST = 0.5
REPEAT_WINDOW = 8

#: Classes of UTF-8 bytes: 1 white space, 2 symbol, 3 later byte of a character, 0 other.
_CLASS = np.zeros(256, np.uint8)
_CLASS[[32, *range(9, 14)]] = 1
_CLASS[list(b"#*$%&|<>")] = 2
_CLASS[128:192] = 3

_SYMBOLS = b"#*$%&|<>"
_SEPARATORS = [c.encode() for c in "|»›·•"]
_SENTENCE_ENDS = tuple(c.encode() for c in ".!?:;…。！？।؟")
_CLOSERS = b"\"')]"
#: Phrases that mark a line as boilerplate, in lower case: English, French, German and Spanish.
_BOILERPLATE = [
    phrase.encode()
    for phrase in [
        "all rights reserved",
        "click here",
        "cookie policy",
        "cookie settings",
        "enable javascript",
        "licensed under",
        "lorem ipsum",
        "powered by",
        "privacy policy",
        "read more",
        "released under the",
        "sign up for",
        "subscribe to our",
        "terms of service",
        "terms of use",
        "this work is licensed under",
        "we use cookies",
        "cliquez ici",
        "conditions d'utilisation",
        "en savoir plus",
        "inscrivez-vous à",
        "lire la suite",
        "mentions légales",
        "nous utilisons des cookies",
        "politique de confidentialité",
        "tous droits réservés",
        "alle rechte vorbehalten",
        "allgemeine geschäftsbedingungen",
        "hier klicken",
        "jetzt weiterlesen",
        "melden sie sich für",
        "unsere datenschutzerklärung",
        "wir verwenden cookies",
        "aviso legal",
        "condiciones de uso",
        "haga clic aquí",
        "leer más",
        "política de privacidad",
        "suscríbase a",
        "todos los derechos reservados",
        "utilizamos cookies",
    ]
]
#: Part of a line's words that such phrases must make up.
_BOILERPLATE_SHARE = 0.25


def _phrase_words(line: bytes, phrases: list[bytes]) -> int:
    """Words of the line in standard phrases, none counted twice."""
    found = 0
    for phrase in sorted(phrases, key=len, reverse=True):
        times = line.count(phrase)
        if times:
            found += times * len(phrase.split())
            line = line.replace(phrase, b"\0")
    return found


def broken_rule(line: bytes, phrases: list[bytes] = _BOILERPLATE) -> str | None:
    """The first rule that a line with words breaks, if any.

    Punctuation: more symbols than words, or doubled exclamation or question
    marks after half of the words. Navigation: separators between short items,
    or a few words that end no sentence. Boilerplate: standard phrases that
    make up a good part of the line, or a line in which most words only repeat the
    one before. A long paragraph may mention such a phrase.
    """
    words = line.split()
    symbols = len(line) - len(line.translate(None, _SYMBOLS))
    if symbols > len(words) or 2 * (line.count(b"!!") + line.count(b"??")) > len(words):
        return "punctuation"
    separators = sum(map(line.count, _SEPARATORS))
    if separators > 1 and 4 * separators >= len(words):
        return "navigation"
    if len(words) < 4 and not line.rstrip().rstrip(_CLOSERS).endswith(_SENTENCE_ENDS):
        return "navigation"
    if 2 * sum(map(eq, words, words[1:])) > len(words):
        return "boilerplate"
    if phrases and _phrase_words(line.lower(), phrases) >= _BOILERPLATE_SHARE * len(words):
        return "boilerplate"
    return None


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """Words inside windows of ``window`` words that occur at least twice, first occurrences included."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    sums, width = codes, 1
    while width < window:  # windows made of two shorter ones, which may overlap
        step = min(width, window - width)
        sums, width = sums[:-step] * np.uint64(0x9E3779B97F4A7C15) + sums[step:] * np.uint64(0xC2B2AE3D27D4EB4F), width + step
        sums ^= sums >> np.uint64(29)
    ordered = np.sort(sums)
    if not (ordered[1:] == ordered[:-1]).any():
        return 0
    order = np.argsort(sums)
    one, other = order[:-1], order[1:]
    same = sums[one] == sums[other]
    for i in range(window):
        same &= codes[one + i] == codes[other + i]
    edges = np.zeros(len(words) + 1, np.int64)
    alike = np.unique(np.concatenate((one[same], other[same])))
    edges[alike] += 1
    edges[alike + window] -= 1
    return int((np.cumsum(edges) > 0).sum())


def measure(text: bytes | None) -> tuple:
    """Counts of one text, the rule counts of its lines, and the text without broken lines."""
    text = text or b""
    kinds = np.bincount(_CLASS[np.frombuffer(text, np.uint8)], minlength=4)
    words = text.split()
    lines = text.split(b"\n")
    filled = [line for line in lines if line.strip()]
    folded = text.lower()
    phrases = [p for p in _BOILERPLATE if p in folded]
    broken = {line: broken_rule(line, phrases) for line in set(filled)}
    rules = Counter(broken[line] for line in filled)
    good = [line for line in lines if not broken.get(line)]
    total, left = sum(map(len, filled)), sum(map(len, good))
    return (
        len(words),
        int(kinds[0] + kinds[2]),
        int(kinds[2]),
        len(filled) - len(broken),
        repeated_words(words),
        *(rules[r] for r in ("punctuation", "navigation", "boilerplate")),
        1 - min(left, total) / total if total else 0.0,
        b"\n".join(good),
    )


def apply_quality_rules(
    docs: DataFrame,
    text: str = "text",
    min_words: int = MIN_WORDS,
    max_repeated: float = MAX_REPEATED,
    max_lost: float = MAX_LOST,
) -> DataFrame:
    """Append the measures, the cleaned text and the verdict to every row of ``docs``.

    New columns: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``; ``n_punctuation_lines``, ``n_navigation_lines``,
    ``n_boilerplate_lines``, the removed lines by rule; ``lost``, the removed
    part of the text; ``clean_text``; ``base_failed``, whether the text has
    fewer than ``min_words`` words or more than ``max_repeated`` of them in
    repeated passages; ``kept``, which also needs ``lost`` of at most
    ``max_lost``. A null text is treated as empty, which fails.
    """
    ddl = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
        " n_punctuation_lines long, n_navigation_lines long, n_boilerplate_lines long, lost double, clean_text string"
    )

    def compute(texts: pa.Array) -> list:
        *numbers, clean = zip(*map(measure, utf8(texts)))
        return [*numbers, pa.array(clean, pa.binary()).cast("string")]

    percent = F.lit(round(100 * max_repeated))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > percent * F.col("n_words"))
    return (
        append_columns(docs, ddl, [text], compute)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("lost") <= max_lost))
    )


def keep_good_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass, with their broken lines removed; columns stay as they are."""
    judged = apply_quality_rules(text_and_rest(docs, text)).where("kept").withColumn("text", F.col("clean_text"))
    return joined_again(judged, docs, text)
