import random

import xxhash

from orderlens.llm.near_duplicates import keep_one_per_group, near_duplicate_groups, simhash
from tests.llm.helpers import odd_documents


def slow_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def slow_groups(rows):
    prints = {key: slow_simhash(text) for key, text in rows}
    group = {key: key for key in prints}
    for _ in prints:
        for a in prints:
            near = [group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4]
            group[a] = min(near)
    return group


def test_groups_equal_all_pairs(spark):
    rng = random.Random(5)
    base = [[rng.choice("abcdefghij") + str(rng.randrange(60)) for _ in range(150)] for _ in range(12)]
    rows = []
    for key in range(160):
        words = list(rng.choice(base))
        for _ in range(rng.randrange(5)):
            words[rng.randrange(len(words))] = "changed"
        rows.append((key, " ".join(words)))
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == slow_groups(rows)
    assert len({r.component_id for r in found}) < len(rows)


def test_simhash_of_short_and_mixed_case_texts():
    for text in ("", "A", "a b\tC", "a b c d", "a b c d e É"):
        assert simhash(text.encode(), 4) == slow_simhash(text)
    assert simhash(None, 4) == 0


def test_odd_rows_and_empty_table(spark):
    docs = odd_documents(spark, "fingerprint", "component_id")
    found = near_duplicate_groups(docs).collect()
    assert sorted(r.doc_id for r in found) == [1, 2, 3, 4, 4, 5, 6]
    assert {r.component_id for r in found if r.doc_id <= 3} == {1}
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 5, 6]
    assert near_duplicate_groups(docs.limit(0)).count() == 0
