"""The corpus queries over stored tables, every column against a plain computation."""

import hashlib
import os
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from orderlens.llm import contamination, near_duplicates, queries, token_totals

CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir) -> str:
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def texts(spark, tables) -> dict[int, str | None]:
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return {r.doc_id: r.text for r in docs.select("doc_id", "text").orderBy("doc_id").collect()}


def test_packed_document_ids(spark, tables, texts):
    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).encode
    expected, start = [], 0
    for doc_id, text in texts.items():
        ids = encode(text or "", add_special_tokens=False).ids + [2]
        expected.append((doc_id, start, len(ids), crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    result = queries.packed_document_ids(spark, tables)
    assert result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert [tuple(r) for r in result.orderBy("doc_id").collect()] == expected


def test_document_token_totals(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("source", "lang", "text").collect()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        encode = token_totals._encoding(file.read()).encode_ordinary
    expected = defaultdict(lambda: [0, 0])
    for r in docs:
        expected[r.source, r.lang][0] += 1
        expected[r.source, r.lang][1] += len(encode(r.text or ""))
    result = queries.document_token_totals(spark, tables).collect()
    assert {(r.source, r.lang): [r.documents, r.tokens] for r in result} == expected


def collected(df, *columns: str) -> list[tuple]:
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_quality_verdicts(spark, tables, texts):
    expected = []
    for doc_id, text in texts.items():
        words, seen, repeated, n_dup = re.findall(r"[^ \t-\r]+", text or ""), set(), set(), 0
        for line in (text or "").split("\n"):
            n_dup += bool(re.search(r"[^ \t-\r]", line)) and line in seen
            seen.add(line)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        times = Counter(windows)
        for i, window in enumerate(windows):
            if times[window] > 1:
                repeated.update(range(i, i + 8))
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        expected.append((doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), n_dup, len(repeated), failed))
    result = queries.quality_verdicts(spark, tables)
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert collected(result, *columns) == expected
    assert result.where("kept AND base_failed").isEmpty() and not result.where("kept").isEmpty()


def test_url_verdicts(spark, tables):
    def judged(page_id: int, url: str | None) -> tuple:
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (found[1].translate(CAPITALS), found[2]) if found else ("", "")
        fitting = [
            (host_rule.count(".") + len(host_rule), len(path_rule), host_rule + path_rule, verdict)
            for verdict, host_rule, path_rule in queries.URL_RULES
            if ("." + host).endswith("." + host_rule) and path.startswith(path_rule)
        ]
        best = max(fitting, default=(0, 0, None, None))
        return page_id, host, path, best[2], best[3]

    pages = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url").collect()
    found = collected(queries.url_verdicts(spark, tables), "page_id", "host", "path", "rule", "verdict")
    for expected, (page_id, host, path, rule, verdict) in zip(sorted(judged(*p) for p in pages), found, strict=True):
        assert expected[:4] == (page_id, host, path, rule)
        assert verdict in ("allow", "block") and expected[4] in (None, verdict)


def test_benchmark_leaks(spark, tables, texts):
    def words_of(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(CAPITALS))

    windows = defaultdict(set)
    for item in spark.read.parquet(f"{tables}/benchmark.parquet").collect():
        words = words_of(item.text)
        for i in range(max(1, len(words) - 9) if words and item.item_id is not None else 0):
            windows[tuple(words[i : i + 10])].add(str(item.item_id))
    sizes, expected = {len(w) for w in windows}, []
    for doc_id, text in texts.items():
        words, hit, items = words_of(text), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                owners = windows.get(tuple(words[i : i + size]))
                if owners:
                    hit.update(range(i, i + size))
                    items |= owners
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        expected.append((doc_id, len(words), len(hit), len(items), digest, bool(hit)))
    columns = ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    assert collected(queries.benchmark_leaks(spark, tables), *columns) == expected


def test_near_duplicates(spark, tables, texts):
    prints = []
    for text in texts.values():
        words = re.findall(r"[^ \t-\r]+", (text or "").translate(CAPITALS))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    ids, values = list(texts), np.array(prints, np.uint64)
    component = dict(zip(ids, ids))
    changed = True
    while changed:  # the smallest id spreads along the links
        changed = False
        for i, doc_id in enumerate(ids):
            near = np.flatnonzero(np.bitwise_count(values ^ values[i]) <= 4)
            least = min(component[ids[j]] for j in near)
            for j in near:
                if component[ids[j]] != least:
                    component[ids[j]], changed = least, True
    expected = [(i, f"{p:016x}", component[i]) for i, p in zip(ids, prints)]
    assert collected(queries.near_duplicates_of_documents(spark, tables), "doc_id", "fingerprint", "component_id") == expected


def test_toxicity_scores(spark, tables, texts):
    result = queries.toxicity_scores(spark, tables).collect()
    assert sorted(r.doc_id for r in result) == list(texts)
    for r in result:
        assert r.held_out == (crc32(str(r.doc_id).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5)


def test_pipeline_from_end_to_end(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    good = {r.doc_id for r in queries.quality_verdicts(spark, tables).where("kept").collect()}
    mixed = corpus_pipeline.run(spark, tables)
    assert mixed.columns[: len(docs.columns)] == docs.columns
    rows = mixed.collect()
    assert {r.doc_id for r in rows} <= good and len(rows) > 0.5 * len(good)
    assert not contamination.mark_contamination(mixed.select("text"), spark.read.parquet(f"{tables}/benchmark.parquet")).where("size(hit_spans) > 0").count()
    groups = near_duplicates.near_duplicate_groups(docs.where(docs.doc_id.isin(*good)).select("doc_id", "text"))
    assert len(rows) <= groups.select("component_id").distinct().count() * 1.1
