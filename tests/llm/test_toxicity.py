"""The abusive words are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from orderlens.llm.toxicity import score_toxicity, top_segments, train
from tests.llm.helpers import odd_documents


def slow_segments(values):
    """The best segment, then the same on its left and right."""
    sums = [(sum(values[a:b]), a - b, a, b) for a in range(len(values)) for b in range(a + 1, len(values) + 1)]
    best = max(sums, default=(0, 0, 0, 0))
    if best[0] <= 0:
        return []
    _, _, a, b = best
    right = [(x + b, y + b) for x, y in slow_segments(values[b:])]
    return [*slow_segments(values[:a]), (a, b), *right]


def test_segments_equal_recursive_search():
    rng = random.Random(4)
    for _ in range(500):
        values = [-1 if rng.random() < 0.4 else rng.uniform(-3, 3) for _ in range(rng.randint(0, 14))]
        found = top_segments([(i, v) for i, v in enumerate(values) if v != -1], -1)
        assert [(a, b) for a, b, _ in found] == slow_segments(values)


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(8)
    clean = [f"w{i:03}x" for i in range(300)]
    rows = []
    for i in range(600):
        toxic = int(i % 6 == 0)
        words = rng.choices(clean, k=60)
        for at in rng.sample(range(60), 5 * toxic):
            words[at] = rng.choice(["grumbler", "blathead", "snorkface", "mudwit"])
        rows.append((i, " ".join(words), toxic))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_held_out_accuracy_and_passages(labelled):
    model = train(labelled.drop("toxic"), labelled.where("doc_id % 5 != 0").select("doc_id", "toxic"))
    held = score_toxicity(labelled.where("doc_id % 5 = 0"), model).collect()
    assert sum((r.toxicity >= 0.5) == r.toxic for r in held) >= 0.98 * len(held)
    for r in held:
        if r.toxic:
            inside = [w for p in r.toxic_passages for w in r.text.split()[p.start : p.end]]
            assert any(not w.startswith("w") for w in inside)


def test_whole_words_decide(spark):
    """Most words that begin like the toxic ones are clean, and the other way round."""
    rng = random.Random(5)
    rows = []
    for i in range(600):
        toxic = int(i % 6 == 0)
        words = rng.choices([f"w{j:03}x" for j in range(300)], k=40) + rng.choices(["écrouer", "écroulait", "écrous"], k=2)
        words += rng.choices(["écrouton", "écroutard"], k=4) + ["mudwits"] * 2 if toxic else ["mudwitness"] * (i % 7 == 0)
        rng.shuffle(words)
        rows.append((i, " ".join(words), toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    scores = dict(model.word_scores([w.encode() for w in ["écrouton", "écroutards", "écrouer", "mudwits", "mudwitted", "mudwitness"]]))
    assert set(scores) == {0, 3} and min(scores.values()) > 1


def test_odd_rows_and_labels(spark, labelled):
    model = train(labelled.drop("toxic"), labelled.select("doc_id", "toxic"))
    docs = odd_documents(spark, "toxicity")
    assert {r.toxicity for r in score_toxicity(docs, model).collect()} == {model.prior}
    assert score_toxicity(docs.limit(0), model).count() == 0
    none = train(docs, spark.createDataFrame([(1, None), (4, 0)], "doc_id long, toxic int"))
    assert none.scores == {} and none.prior == 0
    assert train(docs, labelled.select("doc_id", F.col("toxic")).limit(0)).prior == 0
