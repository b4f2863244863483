"""Token totals that are kept up to date by signed changes.

A change says by how much the documents and tokens of a source, language and
tokenizer version grew or shrank. Changes are summed and committed in batches;
the totals are the sum over all committed batches. Committing a batch again,
after a failure or by mistake, changes nothing.

``update_totals`` finds the changes itself. It keeps a digest and the token
count of every document, so it only tokenizes texts that it has not seen.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache
from uuid import uuid4

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.arrow import append_columns, utf8
from orderlens.plans.storage import commit_once, finished_names, read_finished

KEYS = ["source", "lang", "tokenizer"]
TOTALS = "source string, lang string, tokenizer string, documents long, tokens long"
#: How the tokenizer cuts texts into pieces before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: Runs of white space from this length on are encoded apart from the rest: the pattern looks ahead in them.
LONG_SPACE = 10_000
_LONG_SPACE = re.compile(rf"\s{{{LONG_SPACE},}}")


def _count(text: str, encoding: tiktoken.Encoding) -> int:
    """The number of tokens of a text of any length."""
    total, at = 0, 0
    for space in _LONG_SPACE.finditer(text):
        # The last space before a word belongs to the word.
        end = space.end() - (space.end() < len(text))
        total += len(encoding.encode_ordinary(text[at : space.start()]))
        total += len(encoding._encode_single_piece(text[space.start() : end]))
        at = end
    return total + len(encoding.encode_ordinary(text[at:]))


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})


def count_tokens(docs: DataFrame, rank_file: str, tokenizer: str, text: str = "text") -> DataFrame:
    """Append ``tokenizer``, its version, and ``tokens``, the length of the text in tokens; null texts have 0.

    ``rank_file`` is read where the job is started and sent to the executors.
    """
    with open(rank_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def compute(texts: pa.Array) -> list:
        encoding = _encoding(ranks.value)
        return [[_count(t.decode(errors="replace"), encoding) if t else 0 for t in utf8(texts)]]

    return append_columns(docs, "tokens long", [text], compute).withColumn("tokenizer", F.lit(tokenizer))


def signed_changes(before: DataFrame | None, after: DataFrame, key: str = "doc_id") -> DataFrame:
    """Changes between two states of counted documents: what is gone counts down, what is new counts up.

    Both have the key, ``source``, ``lang``, ``tokenizer`` and ``tokens``; a
    document that was counted anew or moved to another source does both. Equal
    rows count as often as they occur.
    Without an earlier state all documents are new.
    """
    new = after.select(*KEYS, F.lit(1).cast("long").alias("documents"), "tokens")
    if before is None:
        return new
    signed = [state.select(key, *KEYS, "tokens", F.lit(sign).cast("long").alias("sign")) for state, sign in ((before, -1), (after, 1))]
    summed = signed[0].unionByName(signed[1]).groupBy(key, *KEYS, "tokens").agg(F.sum("sign").alias("documents"))
    return summed.where("documents != 0").select(*KEYS, "documents", (F.col("documents") * F.col("tokens")).alias("tokens"))


def _committed(spark: SparkSession, folder: str) -> dict[str, str]:
    """The attempt that counts for each batch: of those that finished, the first by name."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/batch=*/attempt=*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    attempts = sorted((str(f.getPath().getParent().getParent().getName()), str(f.getPath().getParent())) for f in found)
    return dict(reversed(attempts))


def commit_batch(changes: DataFrame, folder: str, batch: str) -> None:
    """Add the summed changes to the totals in ``folder``, once for each name of a batch.

    Each attempt writes to a folder of its own, which counts only when Spark
    has finished it, so a stopped or doubled run can't count twice.
    """
    spark = changes.sparkSession
    if f"batch={batch}" not in _committed(spark, folder):
        summed = changes.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        summed.write.parquet(f"{folder}/batch={batch}/attempt={uuid4().hex}")


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version over all committed batches.

    Keys whose documents are all gone have no row.
    """
    paths = list(_committed(spark, folder).values())
    batches = spark.read.schema(TOTALS).parquet(*paths) if paths else spark.createDataFrame([], TOTALS)
    summed = batches.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return summed.where("documents != 0 OR tokens != 0")


def texts_to_count(docs: DataFrame, before: DataFrame | None) -> DataFrame:
    """``(digest, text)``: each text of ``docs(digest, text)`` once whose digest ``before`` does not have."""
    fresh = docs.select("digest").where("digest IS NOT NULL").distinct()
    if before is not None:
        fresh = fresh.join(before.select("digest"), "digest", "left_anti")
    new = docs.join(fresh, "digest", "left_semi") if before is not None else docs.where("digest IS NOT NULL")
    return new.select("digest", "text")


def update_totals(docs: DataFrame, folder: str, state: str, rank_file: str, tokenizer: str, key: str = "doc_id") -> DataFrame:
    """Bring the totals in ``folder`` up to date with ``docs`` and return them.

    ``docs`` has the key, ``source``, ``lang`` and ``text``; ``state`` names its
    content, and a state that has been counted is not counted again. Documents
    that are new, changed or gone since the last run become a batch of signed
    changes. A run that was stopped is finished by the next.
    """
    spark = docs.sparkSession
    counted, totals = f"{folder}/counted-{tokenizer}", f"{folder}/totals"
    done = finished_names(spark, counted)
    if not any(name.endswith(f"-{state}") for name in done[-1:]):
        before = read_finished(spark, f"{counted}/{done[-1]}") if done else None
        known = docs.select(F.col(key).alias("key"), "source", "lang", "text", F.md5("text").alias("digest"))

        def count() -> DataFrame:
            tokens = count_tokens(texts_to_count(known, before), rank_file, tokenizer).select("digest", "tokens")
            if before is not None:
                tokens = tokens.union(before.select("digest", "tokens").where("digest IS NOT NULL"))
            tokens = tokens.groupBy("digest").agg(F.first("tokens").alias("tokens"))
            return known.drop("text").join(tokens, "digest", "left").select(
                "key", "source", "lang", "digest", F.lit(tokenizer).alias("tokenizer"), F.coalesce("tokens", F.lit(0)).alias("tokens")
            )

        done.append(f"{len(done):06}-{state}")
        commit_once(spark, f"{counted}/{done[-1]}", count)
    for earlier, name in zip([None, *done], done):
        if f"batch={tokenizer}-{name}" not in _committed(spark, totals):
            old = read_finished(spark, f"{counted}/{earlier}") if earlier else None
            changes = signed_changes(old, read_finished(spark, f"{counted}/{name}"), "key")
            commit_batch(changes, totals, f"{tokenizer}-{name}")
    return token_totals(spark, totals)
