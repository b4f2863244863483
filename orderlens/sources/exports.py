"""Raw order export lines: parse, validate and quarantine.

Each export line is one order version: 14 comma-separated fields in the
column order of the orders table, no quoting, an empty field for null,
timestamps written ``yyyy-MM-dd HH:mm:ss``. Parsing and validation are
built-in column expressions (``split``, regular expressions, ``try_cast``),
so they run inside whole-stage code generation and never leave the JVM.

``parse_export_lines`` returns every input line once, with the typed fields
and a ``reject_reason`` that is null for a valid line. Valid plus
quarantined lines therefore always equal the input lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import rounded_ratio
from orderlens.schemas import ORDER_COLUMNS, ORDER_STATUSES

FIELD_COUNT = len(ORDER_COLUMNS)

# Field formats: optionally signed base-10 integer; calendar time
# yyyy-MM-dd HH:mm:ss; optionally signed decimal with at most ten integer
# digits and two decimals.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
AMOUNT_PATTERN = r"^[+-]?[0-9]{1,10}(\.[0-9]{1,2})?\z"

_KIND = {
    "order_id": "id",
    "user_id": "id",
    "restaurant_id": "id",
    "created_ts": "ts",
    "assigned_ts": "ts",
    "picked_up_ts": "ts",
    "delivered_ts": "ts",
    "canceled_ts": "ts",
    "status": "status",
    "cancel_reason": "text",
    "total_amount": "amount",
    "delivery_fee": "amount",
    "promo_discount": "amount",
    "updated_ts": "ts",
}
REQUIRED = {"order_id", "created_ts", "status", "total_amount", "delivery_fee", "updated_ts"}


def _typed(raw: Column, kind: str) -> tuple[Column, Column]:
    """(typed value, is_valid) of a non-empty raw field."""
    if kind == "id":
        value = F.when(raw.rlike(INTEGER_PATTERN), raw).try_cast("bigint")
    elif kind == "ts":
        value = F.when(raw.rlike(TIMESTAMP_PATTERN), raw).try_cast("timestamp_ntz")
    elif kind == "amount":
        value = F.when(raw.rlike(AMOUNT_PATTERN), raw).try_cast("decimal(12,2)")
    elif kind == "status":
        value = F.when(raw.isin(*ORDER_STATUSES), raw)
    else:
        value = raw
    return value, value.isNotNull()


def parse_export_lines(exports: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed order fields and a reject reason (null when valid) per line.

    Keeps ``export_file``, ``line_no``, ``exported_ts`` and the raw line.
    """
    fields = F.split(F.col(line_col), ",", -1)
    checks = [F.when(F.size(fields) != FIELD_COUNT, F.lit("field_count"))]
    typed = []
    for i, name in enumerate(ORDER_COLUMNS):
        raw = F.nullif(F.get(fields, i), F.lit(""))
        value, ok = _typed(raw, _KIND[name])
        if name in REQUIRED:
            checks.append(F.when(raw.isNull(), F.lit(f"missing_{name}")))
        checks.append(F.when(raw.isNotNull() & ~ok, F.lit(f"invalid_{name}")))
        typed.append(value.alias(name))
    reason = F.coalesce(*checks)
    return exports.select("export_file", "line_no", "exported_ts", *typed, F.col(line_col).alias("line"), reason.alias("reject_reason"))


def valid_export_rows(parsed: DataFrame) -> DataFrame:
    """Typed rows of the valid lines, with their export coordinates."""
    return parsed.where(F.col("reject_reason").isNull()).select("export_file", "line_no", "exported_ts", *ORDER_COLUMNS)


def quarantined_export_lines(parsed: DataFrame) -> DataFrame:
    """Invalid lines with their coordinates and the first rule they break."""
    return parsed.where(F.col("reject_reason").isNotNull()).select(
        "export_file", "line_no", "exported_ts", "line", "reject_reason"
    )


def quarantine_summary(parsed: DataFrame) -> DataFrame:
    """Per export file and reject reason: the rejected lines, all lines of
    the file, the rejected share (3 places) and the first and last rejected
    line numbers. A reason that fills most of a file points at a broken
    exporter, a handful of lines at isolated bad records.

    Lines are counted per (file, outcome) with map-side combining; the file
    totals then sum those few rows per file (at most one per reason)."""
    counts = parsed.groupBy("export_file", "reject_reason").agg(
        F.count(F.lit(1)).alias("rejected_lines"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
    )
    file_lines = F.sum("rejected_lines").over(Window.partitionBy("export_file"))
    return (
        counts.withColumn("file_lines", file_lines)
        .where(F.col("reject_reason").isNotNull())
        .select(
            "export_file",
            "reject_reason",
            "rejected_lines",
            "file_lines",
            rounded_ratio("rejected_lines", "file_lines", 3).alias("rejected_share"),
            "first_line_no",
            "last_line_no",
        )
    )
