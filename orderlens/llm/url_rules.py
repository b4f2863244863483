"""Allowing and blocking web addresses by host and path rules.

A rule names a host, which stands for all its subdomains too, and the start of
a path. Every address is expanded into the expressions under which a rule could
be listed: each suffix of its host with each leading part of its path. The
expressions meet the rules on a short prefix of their hash; the full digest,
the path and the rules' precedence decide afterwards.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hexadecimal digits of the hash on which addresses and rules are joined.
PREFIX_DIGITS = 8


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to the query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _slashes(path: Column) -> Column:
    return F.length(path) - F.length(F.replace(path, F.lit("/"), F.lit("")))


def _leading(path: str, slashes: str) -> Column:
    """The path up to and with that many slashes; nothing for 0."""
    return F.expr(f"if({slashes} > 0, concat(substring_index({path}, '/', {slashes}), '/'), '')")


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Append ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has ``verdict`` (allow or block), ``host`` and ``path``. A rule
    fits an address on its host or a subdomain whose path starts with the
    rule's. The longest fitting rule wins; among equally long ones the one
    with the longer host, then the blocking one. Without a fitting rule
    ``rule`` is null and ``verdict`` is ``default``. Null addresses and those
    without ``://`` have an empty host and path. Columns of ``pages`` with the
    names of new ones are replaced.
    """
    named = rules.select(
        "verdict",
        F.col("host").alias("rule_host"),
        F.col("path").alias("rule_path"),
        F.concat("host", "path").alias("rule"),
    ).where("rule is not null")
    named = named.withColumn("depth", _slashes(F.col("rule_path"))).withColumn(
        "digest", F.sha2(F.concat("rule_host", _leading("rule_path", "depth")), 256)
    )
    labels, slashes = named.agg(F.max(F.size(F.split("rule_host", r"\."))), F.max("depth")).first()

    seen = pages.select(host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path")).distinct()
    expressions = (
        seen.withColumn("parts", F.split("host", r"\."))
        .withColumn("taken", F.explode(F.sequence(F.lit(1), F.least(F.size("parts"), F.lit(labels or 1)))))
        .withColumn("depth", F.explode(F.sequence(F.lit(0), F.least(_slashes(F.col("path")), F.lit(slashes or 0)))))
        .withColumn("suffix", F.expr("array_join(slice(parts, -taken, taken), '.')"))
        .withColumn("lead", _leading("path", "depth"))
        .select("host", "path", F.sha2(F.concat("suffix", "lead"), 256).alias("full"))
    )
    short = F.substring("full", 1, PREFIX_DIGITS) == F.substring("digest", 1, PREFIX_DIGITS)
    order = F.struct(F.length("rule"), F.length("rule_host"), F.col("verdict") == "block", "rule", "verdict")
    found = (
        expressions.join(named, short)
        .where(F.col("full") == F.col("digest"))
        .where(F.startswith("path", "rule_path"))
        .groupBy(F.col("host").alias("at_host"), F.col("path").alias("at_path"))
        .agg(F.max(order).alias("best"))
    )
    others = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    placed = pages.select(*others, host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    return placed.join(found, (F.col("host") == F.col("at_host")) & (F.col("path") == F.col("at_path")), "left").select(
        *others, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
