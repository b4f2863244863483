"""Replacing personal data in texts by surrogates.

Every detected entity gets a made-up stand-in of its own kind: a phone number
keeps its country code and punctuation, a card number its first digit and a
valid check digit, a name its script and the gender that its title or first
name tells. Surrogates are derived from a secret key and the entity's normal form,
so all spellings of one entity get the same one in every document.

Two entities could draw the same surrogate, or a surrogate could be somebody's
real entry elsewhere in the texts. The distinct entities of the whole table are
checked for both, and those concerned draw again until neither is left.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlens.llm.arrow import append_columns, joined_again, text_and_rest, utf8
from orderlens.llm.scratch import stored

#: Titles by the gender they tell; "n" for none.
TITLES = {
    "f": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "госпожа", "Κυρία"],
    "m": ["Mr", "Mister", "Herr", "Monsieur", "Señor", "Sr", "господин", "Κύριος"],
    "n": ["Dr", "Prof"],
}
#: Common first names. With another capitalised word behind it, each starts a name that needs no title.
FIRST_NAMES = {
    "f": (
        "Alice Amelia Amy Anna Anne Barbara Camille Carmen Caroline Catherine Charlotte Chloe Christine Claire Claudia Diana"
        " Elena Elisabeth Elizabeth Emily Emma Eva Hannah Heidi Helen Isabel Jane Jennifer Jessica Julia Karen Katharina Laura"
        " Lena Linda Lisa Louise Lucia Maria Marie Martha Martina Mary Michelle Monika Nathalie Nicole Olivia Patricia Petra"
        " Rachel Rebecca Sabine Sandra Sarah Silvia Simone Sofia Sophie Stephanie Susan Teresa Ursula Victoria"
    ).split(),
    "m": (
        "Adam Alexander Andreas Andrew Anthony Antonio Benjamin Bernd Brian Carlos Charles Christian Christopher Daniel David"
        " Dieter Eduardo Edward Eric Fernando Francisco Franz George Hans Heinrich Henry Jacques James Javier Jean John Jonathan"
        " Jorge Joseph Juan Karl Kevin Klaus Lucas Luis Manuel Martin Matthew Michael Miguel Nicolas Oliver Pablo Patrick Paul"
        " Pedro Peter Philippe Pierre Richard Robert Samuel Stefan Steven Thomas Walter William Wolfgang"
    ).split(),
}
_GENDER = {title: gender for gender, titles in TITLES.items() for title in titles}
_GENDER_OF_FIRST = {name: gender for gender, names in FIRST_NAMES.items() for name in names}
_TITLES = "|".join(sorted(_GENDER, key=len, reverse=True))
_NAME = r"[^\W\d_a-z][^\W\d_]+(?:(?:-|['’](?!s\b))[^\W\d_]+)*"

#: Calling codes of countries.
_COUNTRY = r"(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
#: Thousands set apart, as in 25 000 000 or 12.500.000; nine digits that start with 6 to 9 may be a phone number.
_AMOUNT = r"(?:\d{1,2}|[1-5]\d\d)(?P<apart>[ .])\d{3}(?:(?P=apart)\d{3})+(?![ .-]?\d)"
_GAP = r"[ ./()-]{0,3}"
#: Phone numbers by their count of digits: with a country code, with a leading 0, and without either.
_PHONE = (
    rf"(?:\+|00(?!\d{{14}}))(?:1(?:{_GAP}\d){{10}}|3[34](?: ?\(0\))?(?:{_GAP}\d){{9}}|[2-9](?:{_GAP}\d){{7,14}})"
    r"|0\d(?P<gap>[ .-]?)\d\d(?:(?P=gap)\d\d){3}"
    rf"|(?=(?:{_GAP}\d){{8,12}}(?!\w))(?:\(0\d{{1,4}}\)|0\d{{2,4}})[ /-]{{1,3}}\d{{2,8}}(?:[ -]\d{{1,4}}){{0,4}}"
    r"|[6-9]\d\d(?:[ .-]\d\d){3}|[89]\d[ .-]\d{3}(?:[ .-]\d\d){2}"
    rf"|(?<!\d[ .])(?!{_AMOUNT})(?:(?:\(\d{{2,4}}\)[ .-]?|\d{{2,4}}[ -])\d{{3,4}}[ .-]?\d{{3,4}}|\d{{2,4}}\.\d{{3,4}}[.-]\d{{3,4}})"
)

_DIGIT = re.compile(rb"[0-9]")
_TITLE_HINTS = [title.encode() + end for title in _GENDER for end in (b" ", b". ")]
_SECRET_HINTS = [b"assw", b"ecret", b"oken", b"api", b"Api", b"API", b"ASSW", b"ECRET", b"OKEN"]

#: Patterns with the test that a text must pass to be searched; earlier ones win where two overlap.
_SEARCHES = [
    (lambda t: b"@" in t, re.compile(r"(?<![\w.%+-])(?P<email>[\w.%+-]+@[\w-]+(?:\.[\w-]+)+)")),
    (lambda t: b"AKIA" in t, re.compile(r"(?P<key>AKIA[0-9A-Z]{16})(?![^\W_])")),
    (
        lambda t: any(hint in t for hint in _SECRET_HINTS),
        re.compile(
            # Prose may have a colon after "secret" or "token", so what follows must look made up.
            r"(?:(?i:password|passwd)[\"']?\s*[=:]|(?i:secret|token|api[_-]?key)[\"']?\s*"
            r"(?:=|:(?=\s*[\"']?[\w+/.-]*(?:\d|[a-z][A-Z]))))"
            r"\s*[\"']?(?P<secret>(?=[_+/.-]*[^\W_])[\w+/.-]{6,}=*)"
        ),
    ),
    (_DIGIT.search, re.compile(r"(?<![^\W_])(?P<iban>[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?)(?![^\W_])")),
    (
        _DIGIT.search,
        re.compile(
            r"(?=[+(\d])(?<![\w.-])(?:"
            r"(?P<ssn>\d{3}-\d{2}-\d{4})(?![\w-])"
            r"|(?P<card>[2-6]\d{3}(?:[ -]?\d{4}){2}[ -]?\d{1,7}|3\d{3}[ -]?\d{6}[ -]?\d{5})(?!\w)"
            r"|(?P<ip>(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d))(?!\w|\.\d)"
            rf"|(?P<phone>{_PHONE})(?!\w))"
        ),
    ),
    (lambda t: any(hint in t for hint in _TITLE_HINTS), re.compile(rf"(?<!\w)(?:{_TITLES})\.? (?P<name>{_NAME}(?: {_NAME}){{0,2}})")),
    (
        re.compile("|".join(f"{name} " for name in _GENDER_OF_FIRST).encode()).search,
        re.compile(rf"(?<!\w)(?P<person>(?:{'|'.join(_GENDER_OF_FIRST)}) {_NAME})"),
    ),
]

_VOWELS = {"LATIN": "aeiou", "CYRILLIC": "аеиоу", "GREEK": "αειο"}
_CONSONANTS = {"LATIN": "bdfgklmnprstv", "CYRILLIC": "бвгдзклмнпрст", "GREEK": "βγδκλμνπρστ"}
_ENDINGS = {
    ("LATIN", "f"): "a",
    ("LATIN", "m"): "o",
    ("CYRILLIC", "f"): "а",
    ("CYRILLIC", "m"): "в",
    ("GREEK", "f"): "α",
    ("GREEK", "m"): "ος",
}


def _draws(key: bytes, *what: object) -> Iterator[int]:
    """An endless stream of numbers below 2**32 that the key and the entity decide."""
    block = 0
    while True:
        digest = blake2b(repr((*what, block)).encode(), key=key).digest()
        yield from (int.from_bytes(digest[i : i + 4], "big") for i in range(0, 64, 4))
        block += 1


def _script(word: str) -> str:
    return "CYRILLIC" if "Ѐ" <= word[0] <= "ӿ" else "GREEK" if "Ͱ" <= word[0] <= "Ͽ" else "LATIN"


def _luhn(digits: str) -> int:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10


def _like(text: str, draws: Iterator[int]) -> str:
    """Digits for digits, letters for letters, all else as it is."""
    kinds = {"0": "0123456789", "a": "abcdefghijklmnopqrstuvwxyz", "A": "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    out = []
    for c in text:
        kind = kinds.get("0" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else "")
        out.append(kind[next(draws) % len(kind)] if kind else c)
    return "".join(out)


def normal_form(kind: str, found: str) -> str:
    """What all spellings of an entity have in common."""
    if kind == "phone":
        national = re.sub(rf"^(?:\+|00){_COUNTRY}(?:\D*\(0\))?|^\(?0", "", found)
        return re.sub(r"\D", "", national)[-10:]
    if kind in ("card", "ssn"):
        return re.sub(r"\D", "", found)
    if kind == "iban":
        return found.replace(" ", "")
    return found.lower() if kind == "email" or kind.startswith("name") else found


def surrogate(kind: str, normal: str, attempt: int, key: bytes) -> str:
    """The stand-in for a normal form; each attempt draws anew.

    Every fourth attempt makes it one character longer than the format has, so
    there is a free value however many entities share a format.
    """
    draws = _draws(key, _base(kind), normal, attempt)
    more = "0" * (attempt // 4)
    if kind.startswith("name"):
        script, gender = _script(normal), kind[-1]
        size = max(2, len(normal) // 2) + attempt // 4
        parts = (_CONSONANTS[script][next(draws) % len(_CONSONANTS[script])] + _VOWELS[script][next(draws) % len(_VOWELS[script])] for _ in range(size))
        return "".join(parts)[: -1 if gender != "n" else None] + _ENDINGS.get((script, gender), "")
    if kind == "email":
        user, _, host = normal.partition("@")
        place = _like(host.rpartition(".")[0], _draws(key, "host", host))
        return f"{_like(user + more, draws)}@{place}.example"
    if kind == "ip":
        return ".".join(str(1 + next(draws) % 254) for _ in range(4)) + _like(more, draws)
    if kind == "key":
        return normal[:4] + _like(normal[4:] + more, draws)
    if kind == "iban":
        return normal[:2] + _like(normal[2:] + more, draws)
    if kind == "card":
        made = normal[0] + _like(normal[1:-1] + more, draws)
        check = _luhn(normal)
        return made + next(d for d in "0123456789" if _luhn(made + d) == check)
    made = _like(normal + more, draws)
    return str(2 + next(draws) % 8) + made[1:] if kind == "phone" else made


def _dressed(kind: str, found: str, made: str) -> str:
    """The surrogate of a normal form, written the way the entity was."""
    if kind in ("phone", "card", "ssn", "iban"):
        slots = [i for i, c in enumerate(found) if c.isalnum()][-len(made) :]
        out = list(found)
        for i, c in zip(slots, made):
            out[i] = c
        return "".join(out) + made[len(slots) :]
    if kind.startswith("name"):
        return made.upper() if found.isupper() else made.capitalize()
    return made


def entities(text: bytes | None) -> list[tuple[str, str, int, int]]:
    """``(kind, found, start, end)`` of every entity, in the order of the (decoded) text."""
    patterns = [pattern for hint, pattern in _SEARCHES if hint(text)] if text else []
    if not patterns:
        return []
    whole, out, free_from = text.decode(errors="replace"), [], 0
    matches = ((m.start(m.lastgroup), i, m) for i, p in enumerate(patterns) for m in p.finditer(whole))
    for start, _, m in sorted(matches, key=lambda x: x[:2]):
        if start < free_from:
            continue
        kind = m.lastgroup
        if kind == "card" and _luhn(normal_form(kind, m[kind])):  # its check digit is wrong
            continue
        free_from = m.end(kind)
        if kind not in ("name", "person"):
            out.append((kind, m[kind], start, free_from))
            continue
        gender = _GENDER_OF_FIRST[m[kind].split()[0]] if kind == "person" else _GENDER[whole[m.start() : start].rstrip(". ")]
        words = list(takewhile(lambda word: not word[0][0].islower(), re.finditer(r"\S+", m[kind])))
        for word in words:
            role = "n" if word is words[-1] else gender
            out.append((f"name_{role}", word[0], start + word.start(), start + word.end()))
    return _with_mentions(whole, out)


def _with_mentions(text: str, found: list[tuple[str, str, int, int]]) -> list[tuple[str, str, int, int]]:
    """``found`` and, between its entities, all other mentions of its names."""
    names = {form for kind, name, *_ in found if kind.startswith("name") for form in (name, name.upper(), name.title())}
    if not names:
        return found
    mention = re.compile(rf"(?<!\w)(?:{'|'.join(map(re.escape, sorted(names, key=len, reverse=True)))})(?!\w)")
    out, at = [], 0
    for entity in [*found, None]:
        end = entity[2] if entity else len(text)
        out += [("name_n", m[0], *m.span()) for m in mention.finditer(text, at, end)]
        if entity:
            out.append(entity)
            at = entity[3]
    return out


def _base(kind: str) -> str:
    """The kind without the gender of a name."""
    return kind.partition("_")[0]


def _settled(found: DataFrame, key: bytes) -> DataFrame:
    """``(kind, normal, attempt)`` of names with a gender and of entities that must not use their first draw."""

    def draw(kinds: pa.Array, normals: pa.Array, attempts: pa.Array) -> list:
        return [[surrogate(k, n, a, key) for k, n, a in zip(*(c.to_pylist() for c in (kinds, normals, attempts)))]]

    inputs = ["kind", "normal", "attempt"]
    state = stored(append_columns(found.withColumn("attempt", F.lit(0)), "made string", inputs, draw), "surrogates")
    base = F.substring_index("kind", "_", 1)
    real = found.select(base.alias("base"), F.col("normal").alias("made"), F.lit(1).alias("is_real"))
    while True:
        order = Window.partitionBy("base", "made").orderBy("attempt", "normal")
        ranked = state.withColumn("base", base).withColumn("rank", F.row_number().over(order)).join(real, ["base", "made"], "left")
        again = (F.col("rank") > 1) | F.col("is_real").isNotNull()
        judged = stored(ranked.select(*inputs, "made", again.alias("again")), "surrogates")
        if judged.where("again").isEmpty():
            return judged.where("attempt > 0 OR kind IN ('name_f', 'name_m')").select(*inputs)
        redrawn = append_columns(
            judged.where("again").select("kind", "normal", (F.col("attempt") + 1).alias("attempt")), "made string", inputs, draw
        )
        state = judged.where("not again").drop("again").unionByName(redrawn)


def replace_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Append ``clean_text``, the text with surrogates, and ``n_entities``, the number of replacements.

    Kinds: e-mail addresses, phone, card, social security and bank account
    numbers, IP addresses, access keys and other secrets, and names that follow a
    title or start with a common first name somewhere in the text, with all
    their mentions there. A name has one surrogate, of the gender that titles
    and first names give it in all texts. A null text stays null with no replacement; texts without entities
    stay as they are.
    """
    secret = blake2b(key.encode()).digest()

    def listed(texts: pa.Array) -> list:
        return [[[{"kind": k, "normal": normal_form(k, f)} for k, f, *_ in entities(t)] for t in utf8(texts)]]

    twin = F.xxhash64(text)
    occurring = (
        append_columns(docs.select(text, twin.alias("twin")), "found array<struct<kind: string, normal: string>>", [text], listed)
        .select("twin", F.explode("found").alias("found"))
        .select("twin", "found.*")
        .distinct()
    )
    occurring = stored(occurring, "entities")
    base = F.substring_index("kind", "_", 1)
    occurring = occurring.withColumn("base", base)
    told = F.array_except(F.collect_set("kind"), F.array(F.lit("name_n")))
    kind = F.when(F.size(told) == 1, F.get(told, F.lit(0))).otherwise("name_n")
    redrawn = _settled(occurring.groupBy("base", "normal").agg(kind.alias("kind")).select("kind", "normal"), secret)
    redrawn = redrawn.withColumn("base", base)
    entry = F.struct("kind", "normal", "attempt")
    changes = stored(
        occurring.select("twin", "base", "normal").distinct().join(redrawn, ["base", "normal"]).groupBy("twin").agg(F.collect_list(entry).alias("redrawn")), "redrawn"
    )

    def replace(texts: pa.Array, changed: pa.Array) -> list:
        out, counts = [], []
        for t, entries in zip(utf8(texts), changed.to_pylist()):
            found = entities(t)
            counts.append(len(found))
            if found:
                settled = {(_base(e["kind"]), e["normal"]): (e["kind"], e["attempt"]) for e in entries or ()}
                whole, at, parts = t.decode(errors="replace"), 0, []
                for kind, raw, start, end in found:
                    normal = normal_form(kind, raw)
                    usual = "name_n" if kind.startswith("name") else kind
                    kind, attempt = settled.get((_base(kind), normal), (usual, 0))
                    made = surrogate(kind, normal, attempt, secret)
                    parts += [whole[at:start], _dressed(kind, raw, made)]
                    at = end
                t = "".join([*parts, whole[at:]]).encode()
            out.append(t)
        return [pa.array(out, pa.binary()).cast("string"), counts]

    matched = text_and_rest(docs, text).withColumn("twin", F.xxhash64("text")).join(changes, "twin", "left")
    work = append_columns(matched, "clean_text string, n_entities long", ["text", "redrawn"], replace)
    others = [c for c in docs.columns if c.lower() not in ("clean_text", "n_entities")]
    return work.select(
        *[F.col("text") if c == text else F.col("rest").getField(c).alias(c) for c in others], "clean_text", "n_entities"
    )


def without_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with surrogates in its texts; columns stay as they are."""
    work = replace_personal_data(text_and_rest(docs, text), key).withColumn("text", F.col("clean_text"))
    return joined_again(work, docs, text)
