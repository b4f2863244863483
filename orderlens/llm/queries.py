"""The corpus operators applied to whole stored tables with production settings.

Each function takes the session and the folder that holds the tables.
"""

from __future__ import annotations

import os
import secrets
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import (
    contamination,
    languages,
    mixing,
    near_duplicates,
    packed_ids,
    page_text,
    quality,
    surrogates,
    token_totals,
    toxicity,
    url_rules,
)
from orderlens.plans.storage import base_dir, input_fingerprint, lasting_dir
from orderlens.sources.tables import read_table, table_path

#: Session setting with the secret from which surrogates are derived. Spark hides settings of such a name in its logs.
SURROGATE_KEY = "spark.orderlens.surrogateSecret"


def surrogate_key(spark: SparkSession) -> str:
    """The session's secret; without one, a new secret that lasts for this session.

    Set it to get the same surrogates in later runs.
    """
    if not spark.conf.get(SURROGATE_KEY, None):
        spark.conf.set(SURROGATE_KEY, secrets.token_hex(32))
    return spark.conf.get(SURROGATE_KEY)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures and the verdict of the quality rules for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost"]
    return quality.apply_quality_rules(docs).select("doc_id", *columns)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document occur in benchmark items, and in which items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    marked = contamination.mark_contamination(docs, read_table(spark, folder, "benchmark"))
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return marked.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        (F.size("hit_spans") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading of a document in the mixed training stream: its pass, block and rank."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix_sources(docs)
    return mixed.select("doc_id", "source", "n_tokens", "source_weight", F.explode("places").alias("place")).select(
        "doc_id", "source", "n_tokens", "source_weight", "place.*"
    )


def texts_with_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with personal data replaced, and the number of replacements."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, surrogate_key(spark)).select(
        "doc_id", F.col("clean_text").alias("text"), "n_entities"
    )


def near_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


#: Verdict, host and path of each rule for web addresses.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict for the address of every page."""
    values = ", ".join(str(rule) for rule in URL_RULES)
    rules = spark.sql(f"SELECT * FROM VALUES {values} AS rules(verdict, host, path)")
    return url_rules.judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), rules)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that saw four fifths of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.train(docs, read_table(spark, folder, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
        F.size("toxic_passages").cast("long").alias("n_passages"),
    )


def document_token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of all documents by source, language and tokenizer, brought up to date since the last run."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs, path = read_table(spark, folder, "documents"), table_path(folder, "documents")
    totals = lasting_dir(spark, "token_totals", [path])
    return token_totals.update_totals(docs, totals, input_fingerprint(spark, [path]), ranks, "byte_bpe_50k")


def packed_document_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from the files that hold them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    files = f"{base_dir(spark)}/orderlens-llm/token-ids-{uuid4().hex}"
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed_ids.write_token_ids(docs, files, tokenizer, end_id=2, words_apart=True)
    return packed_ids.read_token_ids(spark, files).select(
        F.col("key").alias("doc_id"),
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def text_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document and page; one of ``doc_id`` and ``page_id`` is null.

    A document's source takes the place of a host; it declares no language.
    """
    docs = read_table(spark, folder, "documents")
    none = F.lit(None).cast("string")
    pages = read_table(spark, folder, "pages")
    declared = F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([A-Za-z-]+)", 1)
    texts = docs.select("doc_id", F.lit(None).cast("long").alias("page_id"), "text", none.alias("declared"), F.col("source").alias("host"))
    texts = texts.unionByName(
        pages.select(
            F.lit(None).cast("long").alias("doc_id"),
            "page_id",
            F.col("html").alias("text"),
            declared.alias("declared"),
            url_rules.host_of(F.col("url")).alias("host"),
        )
    )
    return languages.identify_languages(texts, languages.train(docs))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    text = F.col("main_text")
    return page_text.extract_main_text(pages).select(
        "page_id", "url", text.alias("text"), F.char_length(text).cast("long").alias("n_chars")
    )
