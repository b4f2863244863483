import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderlens.llm import packed_ids
from orderlens.llm.packed_ids import TokenFile, TokenFileWriter, open_token_file, read_token_ids, write_token_ids
from tests.llm.helpers import odd_documents

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = [*"aAéÉΣσçßÿ1 2\n\t'st.!\"\u0301\x1c\x85\u3000中İ\u212a", "<|endoftext|>", "<|ENDOFTEXT|>", "the.", "Don't"]
SIGNS = [*"=<>\u0338’×÷ßÀÞþÿŸ—0#%|(_\x00\xa0\u0327", "'ll", "''re", "ve", "É", "ñ"]


@given(st.integers(1, 32), st.data())
def test_packed_ids_come_back(bits, data):
    ids = np.array(data.draw(st.lists(st.integers(0, 2**bits - 1), max_size=50)), np.uint32)
    packed = packed_ids.pack(ids, bits)
    assert len(packed) == (len(ids) * bits + 7) // 8
    assert packed_ids.unpack(packed, len(ids), bits).tolist() == ids.tolist()


@pytest.mark.parametrize("bits", [7, 16, 17])
def test_any_part_of_a_file_can_be_read(monkeypatch, bits):
    monkeypatch.setattr(packed_ids, "BLOCK_IDS", 10)
    documents = [np.arange(n, dtype=np.uint32) % 2**bits for n in (0, 3, 10, 47, 1)]
    everything = np.concatenate(documents)
    held = []
    sink_file = type("Sink", (), {"write": lambda self, b: held.append(bytes(b)), "close": lambda self: None, "closed": False})()
    writer = TokenFileWriter(pa.PythonFile(sink_file, "w"), bits, pa.int64())
    for key, ids in enumerate(documents):
        writer.add(key, ids)
    writer.close()
    file = TokenFile(pa.BufferReader(b"".join(held)))
    assert [file.document(i).tolist() for i in range(5)] == [d.tolist() for d in documents]
    for start in range(len(everything)):
        for stop in range(start, len(everything) + 1):
            assert file.ids(start, stop).tolist() == everything[start:stop].tolist()


@settings(max_examples=3000, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=40).map("".join))
def test_words_encoded_apart_equal_the_whole_text(text):
    with open(WORDS, "rb") as file:
        definition = file.read()
    apart, whole = packed_ids._encoder(definition, True), packed_ids._encoder(definition, False)
    assert apart(text.encode()).tolist() == whole(text.encode()).tolist()


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.lists(st.sampled_from([*PIECES, *SIGNS]), max_size=12).map("".join), max_size=6), st.integers(1, 40))
def test_texts_encoded_together_equal_each_alone(texts, most_bytes):
    with open(WORDS, "rb") as file:
        definition = file.read()
    apart, whole = packed_ids._encoder(definition, True), packed_ids._encoder(definition, False)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(packed_ids, "SPLIT_BYTES", most_bytes)
        together = [ids.tolist() for ids in apart.encode_all(text.encode() for text in texts)]
    assert together == [whole(text.encode()).tolist() for text in texts]


def test_words_are_encoded_once_whatever_stands_around_them(monkeypatch):
    encoded, encode_word = [], packed_ids._WordIds.__missing__
    monkeypatch.setattr(packed_ids._WordIds, "__missing__", lambda self, word: encoded.append(word.decode()) or encode_word(self, word))
    with open(WORDS, "rb") as file:
        encode = packed_ids._encoder.__wrapped__(file.read(), True)
    encode("École, (école) ÉCOLE%% école2 road|road*** road's".encode())
    assert sorted(encoded) == sorted(["école", ",", "(", ")", "%%", "2", "road", "|", "***", "'s"])


def written(spark, folder: str, docs, **settings) -> list[tuple]:
    write_token_ids(docs, folder, WORDS, end_id=2, **settings)
    rows = read_token_ids(spark, folder).orderBy("start").collect()
    return [(r.key, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in rows]


def test_files_hold_all_documents_in_order(spark, scratch_dir, monkeypatch):
    docs = odd_documents(spark, "key", "start", "ids", "file").repartition(3)
    result = written(spark, f"{scratch_dir}/whole", docs)
    encode = Tokenizer.from_file(WORDS).encode
    texts = sorted((r.doc_id, r.text or "") for r in docs.collect())
    expected = [encode(text, add_special_tokens=False).ids + [2] for _, text in texts]
    assert [r[0] for r in result] == [key for key, _ in texts]
    assert [r[2] for r in result] == expected
    assert [r[1] for r in result] == [sum(map(len, expected[:i])) for i in range(len(expected))]
    assert written(spark, f"{scratch_dir}/apart", docs, words_apart=True) == result


def test_files_of_tasks_that_did_not_count_are_ignored(spark, scratch_dir):
    docs = spark.createDataFrame([(None, "one"), (2, "two"), (1, "one two")], "doc_id long, text string")
    result = written(spark, scratch_dir, docs)
    name = next(n for n in os.listdir(f"{scratch_dir}/ids") if n.endswith(".ids"))
    with open(f"{scratch_dir}/ids/{name}", "rb") as file, open(f"{scratch_dir}/ids/000000-000000-lost.ids", "wb") as copy:
        copy.write(file.read())
    assert read_token_ids(spark, scratch_dir).count() == 3
    assert [r[0] for r in result] == [None, 1, 2]
    assert open_token_file(f"{scratch_dir}/ids/{name}").document(0)[-1] == 2


def test_empty_tables_and_other_files(spark, scratch_dir):
    assert written(spark, scratch_dir, spark.createDataFrame([], "doc_id string, text string")) == []
    with pytest.raises(ValueError):
        TokenFile(pa.BufferReader(b"something else"))
