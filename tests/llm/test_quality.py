import random
from collections import Counter

import pytest

from orderlens.llm.quality import apply_quality_rules, broken_rule, keep_good_documents, repeated_words
from tests.llm.helpers import odd_documents


def test_repeated_words_equals_plain_count():
    rng = random.Random(1)
    for _ in range(500):
        words = rng.choices([b"a", b"b"], k=rng.randint(0, 60))
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        inside = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        assert repeated_words(words) == len(inside)


@pytest.mark.parametrize(
    ("line", "rule"),
    [
        ("The lake froze in the first week of winter.", None),
        ("Home | News | Sports | Contact", "navigation"),
        ("Next page", "navigation"),
        ("win%%% cash### now$$$ free&&&", "punctuation"),
        ("BUY!! THIS!! NOW!!", "punctuation"),
        ("We use cookies to improve your visit to this site.", "boilerplate"),
        ("same same same same same same", "boilerplate"),
        ("This work is licensed under the GNU General Public License, version 3.", "boilerplate"),
        ("The mill by the river was powered by water until the owners bought an engine from the town.", None),
    ],
)
def test_line_rules(line, rule):
    assert broken_rule(line.encode()) == rule


def test_counts_and_verdicts(spark):
    good = "\n".join(" ".join(f"word{i}{j}" for j in range(10)) + "." for i in range(8))
    mostly_menu = good + "\n" + "\n".join(f"Part {i} | Part {i + 1} | Part {i + 2} | Part {i + 3}" for i in range(40))
    docs = spark.createDataFrame([(1, good), (2, mostly_menu), (3, good + "\n\n" + good.split("\n")[0])], "doc_id long, text string")
    found = {r.doc_id: r for r in apply_quality_rules(docs).collect()}
    assert [found[i].kept for i in (1, 2, 3)] == [True, False, True]
    assert (found[1].n_words, found[1].word_chars, found[2].n_symbols) == (80, len("".join(good.split())), 120)
    assert (found[1].n_dup_lines, found[3].n_dup_lines) == (0, 1)


def test_clean_single_line_may_mention_a_phrase(spark):
    text = " ".join(f"word{i}" for i in range(200)) + " and you can read more in the terms of use."
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert [r.text for r in keep_good_documents(docs).collect()] == [text]


def test_odd_rows(spark):
    docs = odd_documents(spark, "N_Words", "kept")
    found = apply_quality_rules(docs).collect()
    assert {r.doc_id for r in found if r.kept} <= {5}
    assert [r.n_words for r in found if r.doc_id <= 3] == [0, 0, 0]
    assert keep_good_documents(docs).columns == docs.columns
    assert apply_quality_rules(docs.limit(0)).count() == 0
