import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlens.llm import conversation_trie
from orderlens.llm.conversation_trie import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]
TURNS = "conv_id long, turn long, role string, text string"


def by_walking(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """The same nodes from a plain set of prefixes."""
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    result = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) > len(n) and m[: len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = sorted(c for c in convs if len(conversations[c]) == len(node))
        digest = hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()
        parent = min(members[node[:-1]]) if node else None
        result.add((min(convs), len(node), parent, len(convs), len(children), len(leaves), saved, digest))
    return result


def found(spark, conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    rows = [(c, i, *turn) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    nodes = prefix_trie(spark.createDataFrame(rows, TURNS), ids)
    assert nodes.columns == COLUMNS
    result = [tuple(r) for r in nodes.collect()]
    assert len(result) == len(set(result))
    return set(result)


turns = st.lists(st.tuples(st.sampled_from(["user", ""]), st.sampled_from(["", "é", "yes"])), max_size=4)


@pytest.mark.parametrize("cells", [1 << 16, 2])
@settings(max_examples=4, deadline=None)
@given(conversations=st.dictionaries(st.integers(-50, 50), turns, max_size=40))
def test_equals_a_plain_set_of_prefixes(spark, cells, conversations):
    """With two cells the sketch clears next to nothing, and the result is the same."""
    before = conversation_trie.LEAST_CELLS, conversation_trie.MOST_CELLS
    conversation_trie.LEAST_CELLS = conversation_trie.MOST_CELLS = cells
    try:
        assert found(spark, conversations) == by_walking(conversations)
    finally:
        conversation_trie.LEAST_CELLS, conversation_trie.MOST_CELLS = before


def test_a_very_common_opening(spark):
    """These chat turns are made up for the test."""
    hello, how = ("user", "Hello"), ("assistant", "How can I help?")
    conversations = {c: [hello, how, ("user", str(c % 7))][: c % 4] for c in range(3000)}
    assert found(spark, conversations) == by_walking(conversations)


def test_nulls_ties_and_other_columns(spark):
    """These chat turns are made up for the test."""
    rows = [
        (1, None, "user", None, 5),
        (1, 1, None, "b", 5),
        (2, 1, "", "b", 6),
        (2, None, "user", "", 6),
        (3, 7, "user", "x", 6),
        (3, 7, "user", "x", 6),
        (None, 1, "user", "x", 6),
    ]
    nodes = prefix_trie(spark.createDataFrame(rows, TURNS + ", depth int"))
    expected = by_walking({1: [("user", ""), ("", "b")], 2: [("user", ""), ("", "b")], 3: [("user", "x")] * 2})
    assert {tuple(r) for r in nodes.collect()} == expected


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
