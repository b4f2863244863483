from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from orderlens.llm.spelling import spelling_variants, words_of
from tests.llm.helpers import odd_documents


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def by_all_pairs(occurrences: list[str], min_letters: int, min_count: int, times: int) -> list[tuple]:
    counts = {w: n for w, n in Counter(occurrences).items() if len(w) >= min_letters and n >= min_count}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= times * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return sorted((w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items())


def found(spark, occurrences: list[str], **settings) -> list[tuple]:
    words = spark.createDataFrame([(w,) for w in occurrences], "word string")
    return sorted(tuple(r) for r in spelling_variants(words, **settings).collect())


@settings(max_examples=6, deadline=None)
@given(st.lists(st.text("abeé", min_size=3, max_size=6), max_size=400))
def test_equals_all_pairs(spark, occurrences):
    assert found(spark, occurrences, min_letters=4, min_count=1, times=2) == by_all_pairs(occurrences, 4, 1, 2)


def test_forms_lead_to_the_most_frequent_spelling(spark):
    occurrences = ["necessary"] * 200 + ["necesary"] * 20 + ["neccesary"] * 2 + ["necessari"] * 15 + ["different"] * 3
    result = found(spark, occurrences)
    assert result == by_all_pairs(occurrences, 7, 2, 10)
    assert ("neccesary", "necesary", "necessary", 2, 1, 20) in result


def test_words_of_odd_texts(spark):
    docs = odd_documents(spark, "word", "n", "key")
    assert words_of(docs).where("doc_id = 5").select("word").distinct().count() == 1
    assert {r.word for r in words_of(docs).where("doc_id = 4").collect()} == {"one", "short", "line"}
    result = {r.word: r.n for r in spelling_variants(words_of(docs), min_letters=4).collect()}
    assert result == {"short": 2, "line": 2, "word": 50_000}


def test_long_words_equal_all_pairs(spark):
    long = "abcdefghij" * 20
    changed = [long + "a", long[1:], long[:99] + "é" + long[100:], long[:50] + "é" + long[50:], "é" + long[:-2] + "é"]
    occurrences = [long] * 9 + changed
    assert found(spark, occurrences, min_count=1, times=2) == by_all_pairs(occurrences, 7, 1, 2)
    assert [r[4] for r in found(spark, ["a" * 500_000, "a" * 500_001], min_count=1)] == [1, 1]


def test_nulls_and_empty_tables(spark):
    assert found(spark, []) == []
    assert found(spark, [None, None, "", "different", "different"]) == [("different", None, "different", 2, 0, None)]
