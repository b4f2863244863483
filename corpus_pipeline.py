"""From raw documents to a training mix.

Each stage takes the documents that the one before it kept, and its result is
written before the next stage reads it, so a stopped run loses one stage at
most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderlens.llm import contamination, mixing, near_duplicates, quality, surrogates
from orderlens.llm.queries import surrogate_key
from orderlens.llm.scratch import stored
from orderlens.sources.tables import read_table


def clean_lines_and_reject(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules, and the broken lines of the others."""
    return quality.keep_good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every near-duplicate group."""
    return near_duplicates.keep_one_per_group(docs, shingle_words=4, max_bits=4)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of benchmark items out; drop documents that consist mostly of them."""
    return contamination.remove_contamination(docs, read_table(spark, folder, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put surrogates in place of personal data."""
    return surrogates.without_personal_data(docs, surrogate_key(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add how often, and where in the training stream, each document is read."""
    return mixing.mix_sources(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", clean_lines_and_reject),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("personal data", replace_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
