"""Spelling variants: rare words that differ by one character from a common one.

Two words are near if one inserted, deleted or replaced character turns one
into the other. As multisets of letters they then differ in at most two
letters. Letters are dealt into three classes, so of at least one class both
words have exactly the same letters: that class is a signature under which
near words meet.

Words made of the same syllables share many letters, so signatures alone
gather far more words than are near. One edit also leaves two of the thirds of
a word as they are, and the join asks for those as well. What meets is then
compared character by character.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.scratch import stored

#: Classes of letters: one more than the letters in which near words may differ.
CLASSES = 3
SHORT_WORD = 100
WORD = r"[a-zÀ-ÿ]+"


def words_of(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per word of every text, ``word`` beside the other columns.

    Words are runs of the letters of western European languages; A to Z are
    lower-cased. Null texts have no words. A column named ``word`` is replaced.
    """
    small = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    others = [F.col(c) for c in docs.columns if c.lower() not in (text.lower(), "word")]
    return docs.select(*others, F.explode(F.regexp_extract_all(small, F.lit(WORD), F.lit(0))).alias("word"))


def _signatures(word: Column, size: Column) -> Column:
    """Keys under which ``word`` meets the words near it, if the shorter of the two has ``size`` characters."""
    first, second = F.floor(size / 3).cast("int"), F.floor(size * 2 / 3).cast("int")
    from_end = lambda n: F.right(word, n)
    unchanged = [
        F.left(word, second),
        from_end(size - first),
        F.concat_ws("\0", F.left(word, first), from_end(size - second)),
    ]
    letters = F.array_sort(F.filter(F.split(word, ""), lambda c: c != ""))

    def letters_of_class(i: int) -> Column:
        return F.array_join(F.filter(letters, lambda c: F.ascii(c) % CLASSES == i), "")

    classes = [letters_of_class(i) for i in range(CLASSES)]
    return F.array(
        *[F.xxhash64(size, F.lit(i), F.lit(k), same, part) for i, same in enumerate(classes) for k, part in enumerate(unchanged)]
    )


def _one_edit(a: Column, b: Column) -> Column:
    """Whether one edit turns ``a`` into ``b``, which is as long or one character longer.

    The edit distance takes time with the square of the length; long words are
    compared after the first character in which they differ.
    """
    at = F.array_position(F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: x.eqNullSafe(y)), False)
    replaced = F.char_length(a) == F.char_length(b)
    same_rest = F.substr(a, at + F.when(replaced, 1).otherwise(0)) == F.substr(b, at + 1)
    return F.when(F.char_length(b) <= SHORT_WORD, F.levenshtein(a, b, 1) == 1).otherwise(same_rest)


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near, near_n)``: for each row of ``words(word, n)``, distinct by word, every word one edit away."""
    length = F.char_length("word")
    same = words.select(F.explode(_signatures(F.col("word"), length)).alias("key"), "word", "n")
    longer = words.select(F.explode(_signatures(F.col("word"), length - 1)).alias("key"), "word", "n")
    a = same.toDF("key", "a", "a_n")
    b = same.withColumn("longer", F.lit(False)).union(longer.withColumn("longer", F.lit(True))).toDF("key", "b", "b_n", "longer")
    met = a.join(b, "key").where((F.col("longer") | (F.col("a") < F.col("b"))) & _one_edit(F.col("a"), F.col("b")))
    pairs = met.select("a", "a_n", "b", "b_n").distinct()
    sides = F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")),
    )
    return pairs.select(F.explode(sides).alias("side")).select("side.*")


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the steps from word to ``form`` end.

    Every step leads to a more frequent word, so there is an end; each round
    doubles the steps taken.
    """
    steps = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = steps.toDF("root", "next")
        further = stored(
            steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
            "spelling-roots",
        )
        steps = further.select("word", "root")
        if further.where("moved").isEmpty():
            return steps


def spelling_variants(occurrences: DataFrame, min_letters: int = 7, min_count: int = 2, times: int = 10) -> DataFrame:
    """Group the words of ``occurrences(word)``, one row per occurrence, by spelling.

    Returns one row per distinct word with at least ``min_letters`` characters
    (4 or more) and ``min_count`` occurrences:

    * ``n``: its occurrences, and ``n_near``: how many of the words are near;
    * ``form``, ``form_n``: the most frequent near word (of equals the first in
      the order of code points), if it occurs at least ``times`` times as
      often; else null. ``times`` is 2 or more;
    * ``root``: where following forms ends; the word itself if it has none.

    Null words are ignored, other columns too; an empty table gives an empty result.
    """
    if min_letters < 4 or times < 2:
        raise ValueError("min_letters must be at least 4 and times at least 2")
    long_enough = occurrences.where(F.char_length("word") >= min_letters)
    words = stored(long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    counted = stored(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "best.form", (-F.col("best.less")).alias("form_n")
        ),
        "near-words",
    )
    common = F.col("form_n") >= F.col("n") * times
    counted = counted.withColumns({c: F.when(common, F.col(c)) for c in ("form", "form_n")})
    roots = _roots(counted.where("form IS NOT NULL"))
    return counted.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
