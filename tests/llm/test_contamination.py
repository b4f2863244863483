import random

from orderlens.llm.contamination import SuffixAutomaton, WindowScreen, mark_contamination, remove_contamination, words_of
from tests.llm.helpers import odd_documents


def slow_hits(items, words, window):
    covered, names = [0] * len(words), set()
    for name, item in items:
        size = min(window, len(item))
        for a in range(len(item) - size + 1) if size else ():
            for at in range(len(words) - size + 1):
                if words[at : at + size] == item[a : a + size]:
                    names.add(name)
                    covered[at : at + size] = [1] * size
    return sum(covered), names


def test_automaton_equals_window_by_window_search():
    rng = random.Random(2)
    for _ in range(1500):
        letters = [b"a", b"b", b"c"][: rng.randint(1, 3)]
        items = [(str(i), rng.choices(letters, k=rng.randint(0, 9))) for i in range(rng.randint(0, 4))]
        words, window = rng.choices([*letters, b"z"], k=rng.randint(0, 25)), rng.randint(1, 5)
        spans, names = SuffixAutomaton.of(items, window).hits(words)
        assert (sum(b - a for a, b in spans), names) == slow_hits(items, words, window)
        assert WindowScreen.of([i for _, i in items], window).may_hit(words) == bool(spans)


def test_blocks_of_items_give_the_same_hits(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("abcd", k=60)) for _ in range(20)]
    items = spark.createDataFrame([(i, t[:80]) for i, t in enumerate(texts)], "item_id long, text string")
    texts += [" ".join(rng.choices("abcdwxyz", k=60)) for _ in range(20)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = [
        {r.doc_id: (r.n_words, r.hit_spans, r.hit_items) for r in mark_contamination(docs, items, block_words=n).collect()}
        for n in (10_000, 150)
    ]
    assert found[0] == found[1]


def test_passage_is_cut_out_and_mostly_covered_documents_go(spark):
    item = "Which of the seven lakes froze first in the winter of that year?"
    rows = [(1, f"Kept before. {item} Kept after, with more words than the item has: one two three four five six."), (2, item), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([("q", item), (None, "x"), ("e", None)], "item_id string, text string")
    left = {r.doc_id: r.text for r in remove_contamination(docs, items).collect()}
    assert left == {1: rows[0][1].replace(item[:-1], ""), 3: None}


def test_texts_are_searched_and_cut_in_one_python_step(spark):
    """Each further step in a row needs a Python process of its own beside every running task."""
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([("q", "b")], "item_id string, text string")
    plan = remove_contamination(docs, items)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1


def test_blocks_of_items_cut_the_same_passages(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices("abcd", k=60)) for _ in range(20)]
    items = spark.createDataFrame([(i, t[:80]) for i, t in enumerate(texts)], "item_id long, text string")
    texts += [" ".join(rng.choices("abcdwxyz", k=60)) for _ in range(20)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    left = [{r.doc_id: r.text for r in mark_contamination(docs, items, block_words=n, cut=True).collect()} for n in (10_000, 150)]
    assert left[0] == left[1]
    assert all(len(left[0][i]) <= len(texts[i]) - 79 for i in range(20))


def test_odd_rows_and_no_items(spark):
    docs = odd_documents(spark, "n_words", "hit_items")
    items = spark.createDataFrame([("s", "short LINE")], "item_id string, text string")
    found = mark_contamination(docs, items).collect()
    assert [r.n_words for r in found if r.doc_id in (1, 2, 3)] == [0, 0, 0]
    assert [r.hit_items for r in found if r.doc_id == 4] == [["s"], ["s"]]
    assert not any(r.hit_items for r in mark_contamination(docs, items.limit(0)).collect())
    assert remove_contamination(docs, items).columns == docs.columns


def test_words():
    assert words_of("Don't STOP-3 Été@x".encode()) == [b"don", b"t", b"stop", b"3", "Été".encode(), b"x"]
