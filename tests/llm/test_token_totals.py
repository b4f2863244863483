import os
import re

import pytest

from orderlens.llm import token_totals
from orderlens.llm.token_totals import commit_batch, count_tokens, signed_changes
from tests.llm.helpers import odd_documents

SCHEMA = "doc_id long, source string, lang string, tokenizer string, tokens long"


def totals(spark, folder):
    return {(r.source, r.lang, r.tokenizer): (r.documents, r.tokens) for r in token_totals.token_totals(spark, folder).collect()}


def test_totals_follow_inserts_deletes_and_recounts(spark, scratch_dir):
    first = [(1, "a", "en", "v1", 10), (2, "a", "en", "v1", 20), (3, "b", None, "v1", 5)]
    second = [(1, "a", "en", "v1", 12), (3, "a", None, "v1", 5), (4, "b", "de", "v2", 7)]
    old, new = (spark.createDataFrame(rows, SCHEMA) for rows in (first, second))
    commit_batch(signed_changes(None, old), scratch_dir, "1")
    assert totals(spark, scratch_dir) == {("a", "en", "v1"): (2, 30), ("b", None, "v1"): (1, 5)}
    for _ in range(2):  # the second commit of a batch changes nothing
        commit_batch(signed_changes(old, new), scratch_dir, "2")
    assert totals(spark, scratch_dir) == {("a", "en", "v1"): (1, 12), ("a", None, "v1"): (1, 5), ("b", "de", "v2"): (1, 7)}
    os.remove(next(f"{d}/{f}" for d, _, fs in os.walk(f"{scratch_dir}/batch=2") for f in fs if f == "_SUCCESS"))
    assert totals(spark, scratch_dir)["a", "en", "v1"] == (2, 30)


def test_repeated_rows_count_as_often_as_they_occur(spark, scratch_dir):
    one, other = (1, "a", "en", "v1", 10), (2, "b", None, "v1", 5)
    old, new = (spark.createDataFrame(rows, SCHEMA) for rows in ([one, one, other], [one, other, other, other]))
    commit_batch(signed_changes(None, old), scratch_dir, "1")
    commit_batch(signed_changes(old, new), scratch_dir, "2")
    assert totals(spark, scratch_dir) == {("a", "en", "v1"): (1, 10), ("b", None, "v1"): (3, 15)}


@pytest.fixture()
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_odd_rows_and_empty_totals(spark, scratch_dir, rank_file):
    docs = odd_documents(spark, "tokens", "tokenizer")
    found = {r.doc_id: r.tokens for r in count_tokens(docs, rank_file, "v1").collect()}
    assert (found[1], found[2], found[4]) == (0, 0, 4)
    assert found[6] == 50_001
    assert totals(spark, scratch_dir + "/none") == {}


def test_long_white_space_counts_as_the_tokenizer_would(monkeypatch, rank_file):
    with open(rank_file, "rb") as file:
        encoding = token_totals._encoding(file.read())
    texts = ["a" + space * n + end for space in (" ", "\n", " \n", "\t ", "　") for n in (9, 40) for end in ("", "b", "!", "\n", "7")]
    plain = [len(encoding.encode_ordinary(t)) for t in texts]
    monkeypatch.setattr(token_totals, "_LONG_SPACE", re.compile(r"\s{5,}"))
    assert [token_totals._count(t, encoding) for t in texts] == plain
    monkeypatch.undo()
    assert token_totals._count("a" + " " * 1_000_000 + "b", encoding) > 1000


def test_only_changed_texts_are_counted(spark, scratch_dir, rank_file, monkeypatch):
    schema = "doc_id long, source string, lang string, text string"
    first = [(1, "a", "en", "one"), (2, "a", "en", "two words"), (3, "b", "de", "drei"), (3, "b", "de", "drei"), (4, None, None, None)]
    second = [(1, "a", "en", "one changed"), (2, "a", "en", "two words"), (3, "b", "de", "drei"), (4, None, None, None), (5, "b", "de", "ganz neu")]
    tokenized = []
    counting = token_totals.count_tokens

    def watched(docs, *settings):
        tokenized.append(sorted(r.text for r in docs.collect()))
        return counting(docs, *settings)

    def update(rows, folder, state):
        docs = spark.createDataFrame(rows, schema)
        result = token_totals.update_totals(docs, f"{scratch_dir}/{folder}", state, rank_file, "v1")
        return {(r.source, r.lang): (r.documents, r.tokens) for r in result.collect()}

    monkeypatch.setattr(token_totals, "count_tokens", watched)
    before = update(first, "kept", "s1")
    assert update(first, "kept", "s1") == before and len(tokenized) == 1
    after = update(second, "kept", "s2")
    assert tokenized[1] == ["ganz neu", "one changed"]
    assert after == update(second, "anew", "s2") != before
    assert update(first, "kept", "s1") == before
    assert after[None, None] == (1, 0)
