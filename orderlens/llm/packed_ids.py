"""Token ids of documents in files of fixed-width bits.

Every id takes as many bits as the largest id of the vocabulary needs. Ids are
packed in blocks, so a reader fetches and unpacks only the blocks that it
wants. A file holds, one after another:

* the blocks; each starts at a whole byte;
* the offset of every block and of the end of the last, as 64-bit numbers;
* the table of documents, ``key`` and ``n_tokens``, as an Arrow stream;
* 40 bytes with the number of ids, ids in a full block, bits of an id, the
  offsets of the two parts before, and the format's name.

Numbers are little-endian.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from string import ascii_letters
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

from orderlens.llm.arrow import prepare_session, utf8

TRAILER = struct.Struct("<QIIQQ8s")
NAME = b"packids1"
BLOCK_IDS = 1 << 16
#: Ids after which the next document starts a new file.
FILE_IDS = 1 << 23
#: Words whose ids a worker remembers, and the longest of them.
REMEMBERED, LONGEST = 1 << 19, 64
SMALL_LETTERS = re.compile("[a-zß-öø-ÿ]+")
#: What a byte of a text can be. Bytes of other than ASCII characters are FOREIGN.
FOREIGN, SPACE, LETTER, SIGN, APOSTROPHE = range(5)
KINDS = np.repeat(np.array([SIGN, FOREIGN], np.uint8), 128)
KINDS[list(b" \t\n\v\f\r")] = SPACE
KINDS[list(ascii_letters.encode())] = LETTER
KINDS[ord("'")] = APOSTROPHE
#: Bytes of texts that are split into words at once, unless one text has more.
SPLIT_BYTES = 8 << 20
#: Bytes of ids that a reading task returns at once.
CHUNK = 8 << 20


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each, lowest bit first."""
    spread = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=bits, bitorder="little")
    return np.packbits(spread, bitorder="little").tobytes()


def unpack(packed: bytes, count: int, bits: int) -> np.ndarray:
    """The first ``count`` ids of a block."""
    spread = np.unpackbits(np.frombuffer(packed, np.uint8), count=count * bits, bitorder="little").reshape(count, bits)
    ids = np.zeros((count, 4), np.uint8)
    ids[:, : (bits + 7) // 8] = np.packbits(spread, axis=1, bitorder="little")
    return ids.view("<u4").ravel()


class TokenFileWriter:
    """Writes one file, document by document."""

    def __init__(self, out: pa.NativeFile, bits: int, key_type: pa.DataType):
        self.out, self.bits, self.key_type = out, bits, key_type
        self.keys, self.lengths, self.offsets = [], [], [0]
        self.waiting, self.n_waiting, self.n_ids = [], 0, 0

    def add(self, key: object, ids: np.ndarray) -> None:
        self.keys.append(key)
        self.lengths.append(len(ids))
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        self.n_ids += len(ids)
        if self.n_waiting >= BLOCK_IDS:
            self._write_blocks(self.n_waiting - self.n_waiting % BLOCK_IDS)

    def _write_blocks(self, count: int) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.empty(0, np.uint32)
        for at in range(0, count, BLOCK_IDS):
            packed = pack(ids[at : min(at + BLOCK_IDS, count)], self.bits)
            self.out.write(packed)
            self.offsets.append(self.offsets[-1] + len(packed))
        self.waiting, self.n_waiting = [ids[count:].copy()], len(ids) - count

    def close(self) -> None:
        self._write_blocks(self.n_waiting)
        table = pa.RecordBatch.from_arrays([pa.array(self.keys, self.key_type), pa.array(self.lengths, pa.int64())], ["key", "n_tokens"])
        offsets, end = np.array(self.offsets, "<u8").tobytes(), self.offsets[-1]
        self.out.write(offsets)
        with pa.ipc.new_stream(self.out, table.schema) as stream:
            stream.write_batch(table)
        self.out.write(TRAILER.pack(self.n_ids, BLOCK_IDS, self.bits, end, end + len(offsets), NAME))
        self.out.close()


class TokenFile:
    """Random access to the ids of one file."""

    def __init__(self, source: pa.NativeFile):
        self.source, size = source, source.size()
        end = source.read_at(TRAILER.size, size - TRAILER.size) if size >= TRAILER.size else b""
        if end[-len(NAME) :] != NAME:
            raise ValueError("not a file of packed token ids")
        self.n_ids, self.block_ids, self.bits, offsets, table, _ = TRAILER.unpack(end)
        self.offsets = np.frombuffer(source.read_at(table - offsets, offsets), "<u8").astype(np.int64)
        documents = pa.ipc.open_stream(source.read_at(size - TRAILER.size - table, table)).read_all()
        self.keys = documents["key"].combine_chunks()
        self.starts = np.concatenate(([0], np.cumsum(documents["n_tokens"].to_numpy()))).astype(np.int64)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``, from the blocks that hold them."""
        if stop <= start:
            return np.empty(0, np.uint32)
        first, last = start // self.block_ids, (stop - 1) // self.block_ids
        at = int(self.offsets[first])
        packed = self.source.read_at(int(self.offsets[last + 1]) - at, at)
        blocks = []
        for i in range(first, last + 1):
            count = min(self.block_ids, self.n_ids - i * self.block_ids)
            blocks.append(unpack(packed[self.offsets[i] - at : self.offsets[i + 1] - at], count, self.bits))
        return np.concatenate(blocks)[start - first * self.block_ids : stop - first * self.block_ids]

    def document(self, number: int) -> np.ndarray:
        return self.ids(int(self.starts[number]), int(self.starts[number + 1]))


def open_token_file(path: str) -> TokenFile:
    system, inside = fs.FileSystem.from_uri(path)
    return TokenFile(system.open_input_file(inside))


def split_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """The lower-case words of all ``texts``, and how many of them precede each text and the end.

    Words end at white space and wherever letters (A to Z and those of
    Latin-1) meet other ASCII characters. An apostrophe stays with the letters
    after it, since tokenizers know endings such as ``'s``.
    """
    joined = np.frombuffer(bytearray(b"\n").join([b"", *texts, b""]).lower(), np.uint8)
    kinds = KINDS[joined]
    accented = np.flatnonzero(joined == 0xC3) + 1  # the second bytes of À to ÿ
    accented = accented[(joined[accented] >= 0x80) & (joined[accented] < 0xC0) & (joined[accented] | 0x20 != 0xB7)]  # × and ÷
    joined[accented[joined[accented] < 0x9F]] |= 0x20  # capitals; ß comes after them
    kinds[accented] = kinds[accented - 1] = LETTER

    before, here = kinds[:-1], kinds[1:]
    starts = (before == SPACE) | ((before == LETTER) & (here >= SIGN)) | ((before == SIGN) & (here == LETTER))
    inside = here != SPACE
    offsets = np.flatnonzero(np.append(starts[inside], True))
    words = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(joined[1:][inside])]
    )
    texts_at = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return words, np.searchsorted(np.flatnonzero(starts & inside), texts_at)


class _WordIds(dict):
    """Ids of lower-case words as 32-bit numbers. Frequent words are encoded once."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer, self.merge = tokenizer, tokenizer.model.tokenize
        split = tokenizer.pre_tokenizer.pre_tokenize_str if tokenizer.pre_tokenizer else lambda text: [(text, None)]
        self.letters = {n: "".join(part for part, _ in split(chr(n))) for n in range(0xDF, 0x100)}

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if word.isalpha():  # a to z: nothing to normalise or to split
            found = [token.id for token in self.merge(text)]
        elif SMALL_LETTERS.fullmatch(text):  # nothing to normalise
            found = [token.id for token in self.merge(text.translate(self.letters))]
        else:
            found = self.tokenizer.encode(text, add_special_tokens=False).ids
        ids = struct.pack(f"<{len(found)}I", *found)
        if len(word) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids


class _Encoder:
    """Gives the ids of texts. With ``words_apart``, every different word of many texts is looked up once."""

    def __init__(self, definition: bytes, words_apart: bool):
        self.tokenizer, self.words_apart = Tokenizer.from_buffer(definition), words_apart
        self.special = [token.content.encode().lower() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known = _WordIds(self.tokenizer)

    def __call__(self, text: bytes) -> np.ndarray:
        return next(self.encode_all([text]))

    def encode_all(self, texts: Iterable[bytes]) -> Iterator[np.ndarray]:
        """The ids of each text, in order."""
        waiting, size = [], 0
        for text in texts:
            small = text.lower()
            if text and (not self.words_apart or any(token in small for token in self.special)):
                yield from self._by_words(waiting)
                yield np.array(self.tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False).ids, "<u4")
                waiting, size = [], 0
                continue
            waiting.append(text)
            size += len(text)
            if size >= SPLIT_BYTES:
                yield from self._by_words(waiting)
                waiting, size = [], 0
        yield from self._by_words(waiting)

    def _by_words(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        if not texts:
            return
        words, firsts = split_words(texts)
        different = words.dictionary_encode()
        found = pa.array([self.known[word] for word in different.dictionary.to_pylist()], pa.large_binary())
        _, offsets, ids = found.take(different.indices).buffers()
        ids = np.frombuffer(ids or b"", "<u4")
        bounds = np.frombuffer(offsets, np.int64)[firsts] // 4
        for start, stop in pairwise(bounds.tolist()):
            yield ids[start:stop]


@lru_cache(maxsize=2)
def _encoder(definition: bytes, words_apart: bool) -> _Encoder:
    return _Encoder(definition, words_apart)


def write_token_ids(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
    words_apart: bool = False,
) -> None:
    """Encode all texts and write their ids to ``folder``, a new one, in the order of ``key``.

    ``end_id`` follows every document; null and empty texts consist of it
    alone. Rows with a null key come first. Repeated keys all stay, in an
    order that depends only on their texts. Other columns are ignored. Set
    ``words_apart`` if the tokenizer lower-cases texts, drops white space and
    splits letters from digits and punctuation: words are then encoded one by
    one and remembered, with the same result.

    Tasks write files of their own below ``folder/ids`` and report them;
    ``folder/files`` lists those of the tasks that counted, in order. What a
    lost or repeated task has written besides is never read.
    """
    spark = docs.sparkSession
    prepare_session(spark)
    with open(tokenizer_file, "rb") as file:
        content = file.read()
    bits = max(Tokenizer.from_buffer(content).get_vocab_size(with_added_tokens=True) - 1, end_id, 1).bit_length()
    definition = spark.sparkContext.broadcast(content)
    key_type = to_arrow_type(docs.schema[key].dataType)
    target = f"{folder}/ids"
    system, inside = fs.FileSystem.from_uri(target)
    system.create_dir(inside)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = _encoder(definition.value, words_apart), np.array([end_id], "<u4")
        system, inside = fs.FileSystem.from_uri(target)
        task, attempt, number, writer = TaskContext.get().partitionId(), uuid4().hex, 0, None

        def finished() -> pa.RecordBatch:
            writer.close()
            values = [task, number, name, writer.n_ids, writer.keys[0]]
            types = [pa.int32(), pa.int32(), pa.string(), pa.int64(), key_type]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], ["task", "number", "file", "n_ids", "first_key"])

        for batch in batches:
            texts = (value or b"" for value in utf8(batch.column(1)))
            for at, ids in zip(batch.column(0), encode.encode_all(texts)):
                if writer is None:
                    name = f"{task:06d}-{number:06d}-{attempt}.ids"
                    writer = TokenFileWriter(system.open_output_stream(f"{inside}/{name}"), bits, key_type)
                writer.add(at.as_py(), np.concatenate([ids, end]))
                if writer.n_ids >= FILE_IDS:
                    yield finished()
                    writer, number = None, number + 1
        if writer is not None:
            yield finished()

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    order = ["key", F.xxhash64("text")]
    kind = docs.schema[key].dataType.simpleString()
    files = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        run, f"task int, number int, file string, n_ids long, first_key {kind}"
    )
    files.write.parquet(f"{folder}/files")


def read_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """``(key, start, ids)`` for every document written to ``folder``.

    ``start`` counts the ids of all documents before it; ``ids`` are unsigned
    32-bit numbers, little-endian.
    """
    prepare_session(spark)
    files = spark.read.parquet(f"{folder}/files")
    before = Window.orderBy("task", "number").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("file_start"))
    kind = spark.read.parquet(f"{folder}/files").schema["first_key"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                file = TokenFile(pa.BufferReader(content.as_buffer()))
                first, n_docs = 0, len(file.keys)
                while first < n_docs:
                    start = file.starts[first]
                    last = max(first + 1, int(np.searchsorted(file.starts, start + CHUNK // 4, "right")) - 1)
                    ids = file.ids(int(start), int(file.starts[last]))
                    inside = file.starts[first : last + 1]
                    column = pa.LargeBinaryArray.from_buffers(
                        pa.large_binary(), last - first, [None, pa.py_buffer((inside - start) * 4), pa.py_buffer(ids)]
                    ).cast(pa.binary())
                    names = pa.array([path.as_py().rsplit("/", 1)[-1]] * (last - first))
                    yield pa.RecordBatch.from_arrays(
                        [names, file.keys.slice(first, last - first), pa.array(inside[:-1]), column], ["file", "key", "start", "ids"]
                    )
                    first = last

    contents = spark.read.format("binaryFile").load(f"{folder}/ids").select("path", "content")
    documents = contents.mapInArrow(run, f"file string, key {kind.simpleString()}, start long, ids binary")
    return documents.join(files, "file").select("key", (F.col("start") + F.col("file_start")).alias("start"), "ids")
