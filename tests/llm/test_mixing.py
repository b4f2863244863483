import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from orderlens.llm.mixing import mix_sources, source_weights
from tests.llm.helpers import odd_documents


@pytest.fixture()
def docs(spark):
    sizes = {"big": 3000, "mid": 600, "small": 150}
    rows = [(i, s, "w " * (5 + i % 7)) for s, n in sizes.items() for i in range(n)]
    return spark.createDataFrame(rows, "n long, source string, text string").select(
        F.xxhash64("source", "n").alias("doc_id"), "source", "text"
    )


def used(mixed):
    read = F.sum(F.col("n_tokens") * F.size("places"))
    return {r.source: r[1] / r[2] for r in mixed.groupBy("source").agg(read, F.sum("n_tokens")).collect()}


def test_repetition_limit_and_whole_sources(docs):
    mixed = mix_sources(docs, max_repeats=2.5).cache()
    assert mixed.count() == docs.count()
    assert used(mixed) == pytest.approx({"big": 1.0, "mid": 5 ** (math.log(2.5) / math.log(20)), "small": 2.5}, rel=0.03)


def test_weights_meet_target_entropy_and_budget(spark, docs):
    sizes = spark.createDataFrame([("a", 800), ("b", 150), ("c", 50), ("none", 0)], "source string, tokens long")
    rows = source_weights(sizes, 99, target_entropy=0.9, budget=500.0).collect()
    weights = [r.weight for r in rows if r.weight]
    assert sum(weights) == pytest.approx(1)
    assert -sum(w * math.log(w) for w in weights) == pytest.approx(0.9, abs=1e-4)
    assert sum(r.tokens * r.repeats for r in rows) == pytest.approx(500, rel=1e-6)
    part = mix_sources(docs, max_repeats=99, budget=3000.0)
    assert part.agg(F.sum(F.col("n_tokens") * F.size("places"))).first()[0] == pytest.approx(3000, rel=0.05)


@pytest.mark.parametrize("block_tokens", [500, 2000])
def test_every_block_keeps_its_budget_and_the_weights(docs, block_tokens):
    longest = 11
    mixed = mix_sources(docs, max_repeats=2.5, block_tokens=block_tokens)
    rows = mixed.select("doc_id", "source", "n_tokens", "source_weight", F.explode("places").alias("p")).select("*", "p.*").collect()
    weight = {r.source: r.source_weight for r in rows}
    blocks = defaultdict(Counter)
    for r in rows:
        blocks[r.block][r.source] += r.n_tokens
    assert sorted(blocks) == list(range(len(blocks)))
    for number, tokens in blocks.items():
        if number < len(blocks) - 1:
            assert abs(tokens.total() - block_tokens) < longest
            assert all(abs(tokens[s] - w * block_tokens) < 3 * longest for s, w in weight.items())
    for block in blocks:
        before = 0
        inside = sorted((r.rank, r.n_tokens) for r in rows if r.block == block)
        for rank, n in inside:
            assert rank == before + inside[0][0]
            before += n
    assert len({(r.doc_id, r.epoch) for r in rows}) == len(rows)


def test_odd_rows(spark):
    odd = odd_documents(spark, "places", "n_tokens")
    assert sorted(r.doc_id for r in mix_sources(odd).collect()) == [1, 2, 3, 4, 4, 5, 6]
    assert mix_sources(odd.limit(0)).count() == 0
