"""Export-line validation, the current-row rule and the export merge laws."""

import datetime as dt
import itertools
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.operators import versions
from orderlens.plans import jobs, reports, storage
from orderlens.sources.exports import parse_export_lines, quarantined_export_lines, valid_export_rows

from tests.helpers import rows

GOOD = "9000000000001,700000000001,40001,2025-01-07 22:54:59,2025-01-07 23:01:13,,,,assigned,,1533.02,183.01,0.00,2025-01-08 00:56:26"

# Made-up export lines for the test: one valid line and one per kind of fault.
LINES = [
    ("good", GOOD),
    ("header", ",".join(schemas.ORDER_COLUMNS)),
    ("too_few_fields", GOOD.rsplit(",", 1)[0]),
    ("impossible_date", GOOD.replace("2025-01-07 22:54:59", "2025-02-30 22:54:59")),
    ("decimal_comma", GOOD.replace("1533.02", "1533,02 RUB")),
    ("upper_case_status", GOOD.replace("assigned", "ASSIGNED")),
    ("unknown_status", GOOD.replace("assigned", "lost")),
    ("empty_order_id", "," + GOOD.split(",", 1)[1]),
    ("id_with_space", " " + GOOD),
    ("id_too_large", GOOD.replace("9000000000001", "99999999999999999999")),
    ("three_decimals", GOOD.replace("1533.02", "1533.021")),
    ("signed_amount", GOOD.replace("1533.02", "+1533.0")),
    ("id_with_line_feed", GOOD.replace("9000000000001,", "9000000000001\n,")),
    ("amount_with_return", GOOD.replace("1533.02", "1533.02\r")),
    ("time_with_line_feed", GOOD + "\n"),
    ("long_reason", GOOD.replace("assigned,,", "assigned," + "Ωxé漢" * 700 + ",")),
    ("reason_with_spaces", GOOD.replace("assigned,,", "assigned,  client ,")),
]
VALID = {"good", "signed_amount", "long_reason", "reason_with_spaces"}


@pytest.fixture(scope="module")
def parsed(spark):
    exported = dt.datetime(2025, 4, 1, 0, 0, 1)
    df = spark.createDataFrame(
        [(f"export/{name}.csv", i + 2, exported, line) for i, (name, line) in enumerate(LINES)], schemas.ORDER_EXPORTS
    )
    return parse_export_lines(df)


def test_each_line_is_valid_or_quarantined_once(parsed):
    valid = {r.export_file for r in valid_export_rows(parsed).collect()}
    quarantined = {r.export_file for r in quarantined_export_lines(parsed).collect()}
    assert valid == {f"export/{n}.csv" for n in VALID}
    assert valid | quarantined == {f"export/{n}.csv" for n, _ in LINES}
    assert not valid & quarantined


def test_quarantine_keeps_line_and_reason(parsed):
    q = {r.export_file: r for r in quarantined_export_lines(parsed).collect()}
    assert q["export/too_few_fields.csv"].reject_reason == "field_count"
    assert q["export/empty_order_id.csv"].reject_reason == "missing_order_id"
    assert q["export/impossible_date.csv"].reject_reason == "invalid_created_ts"
    assert q["export/header.csv"].line == ",".join(schemas.ORDER_COLUMNS)


def test_valid_fields_are_typed_and_text_kept(parsed):
    v = {r.export_file: r for r in valid_export_rows(parsed).collect()}
    good = v["export/good.csv"]
    assert good.order_id == 9000000000001
    assert good.total_amount == Decimal("1533.02")
    assert good.picked_up_ts is None and good.cancel_reason is None
    assert v["export/reason_with_spaces.csv"].cancel_reason == "  client "
    assert v["export/long_reason.csv"].cancel_reason == "Ωxé漢" * 700


def _order(oid, updated, status="assigned", user=1):
    t = dt.datetime(2025, 1, 1, 10, 0)
    return (oid, user, 40001, t, None, None, None, None, status, None, Decimal("500.00"), Decimal("99.00"),
            Decimal("0.00"), updated)


def _export(order, file, line_no, exported):
    return (file, line_no, exported, *order)


EXPORT_SCHEMA = "export_file string, line_no bigint, exported_ts timestamp_ntz, " + ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in schemas.ORDERS.fields
)


def test_deduplicate_keeps_newest_and_breaks_ties_by_columns(spark):
    t1, t2 = dt.datetime(2025, 1, 1, 11), dt.datetime(2025, 1, 1, 12)
    orders = spark.createDataFrame(
        [
            _order(1, t1, "assigned"),
            _order(1, t2, "delivered"),
            _order(1, t2, "delivered"),
            _order(2, t1, "canceled", user=5),
            _order(2, t1, "canceled", user=None),
            _order(3, t1),
        ],
        schemas.ORDERS,
    )
    out = versions.deduplicate_orders(orders)
    got = {r.order_id: r for r in out.collect()}
    assert len(got) == 3 and out.count() == 3
    assert got[1].status == "delivered"
    assert got[2].user_id == 5
    again = versions.deduplicate_orders(out)
    assert rows(again.collect()) == rows(out.collect())


@pytest.fixture(scope="module")
def merge_case(spark):
    t1, t2, t3 = (dt.datetime(2025, 1, 1, h) for h in (11, 12, 13))
    stored = spark.createDataFrame([_order(1, t2), _order(2, t2), _order(3, t1)], schemas.ORDERS)
    e1, e2 = dt.datetime(2025, 4, 1, 1), dt.datetime(2025, 4, 2, 1)
    exports = [
        _export(_order(1, t1, "canceled"), "f0.csv", 2, e1),  # older than stored: ignored
        _export(_order(2, t2, "delivered"), "f0.csv", 3, e1),  # tie with stored: export wins
        _export(_order(2, t2, "canceled"), "f1.csv", 2, e2),  # later export of the tie wins
        _export(_order(3, t3, "delivered"), "f1.csv", 3, e2),
        _export(_order(4, t1, "created"), "f1.csv", 4, e2),  # missed by the snapshot
        _export(_order(3, t3, "delivered"), "f2.csv", 2, e2),  # resent line
    ]
    return stored, spark.createDataFrame(exports, EXPORT_SCHEMA)


def test_upsert_rules(merge_case):
    stored, exports = merge_case
    got = {r.order_id: r.status for r in versions.upsert_order_exports(stored, exports).collect()}
    assert got == {1: "assigned", 2: "canceled", 3: "delivered", 4: "created"}


def test_upsert_is_idempotent_and_order_free(merge_case):
    stored, exports = merge_case
    together = rows(versions.upsert_order_exports(stored, exports).collect())
    files = ["f0.csv", "f1.csv", "f2.csv"]
    for order in itertools.permutations(files):
        table = stored
        for f in order:
            table = versions.merge_exports(table, exports.where(F.col("export_file") == f))
        assert rows(table.select(*schemas.ORDER_COLUMNS).collect()) == together
    twice = versions.merge_exports(versions.merge_exports(stored, exports), exports)
    assert rows(twice.select(*schemas.ORDER_COLUMNS).collect()) == together


def test_upserts_build_on_each_other(spark, data_dir, scratch_dir, monkeypatch):
    """Two runs with one export file each equal one run with both, also when
    the library and the stored orders change in between."""
    source = f"{data_dir}/odd"
    exports = spark.read.parquet(f"{source}/order_exports.parquet").withColumn("half", F.pmod(F.hash("export_file"), F.lit(2)))
    for name, part in (("first", "half = 0"), ("second", "half = 1"), ("both", "true")):
        exports.where(part).drop("half").write.parquet(f"{scratch_dir}/{name}")
    orders = spark.read.parquet(f"{source}/delivery_orders.parquet")
    orders.where("order_id % 3 > 0").write.parquet(f"{scratch_dir}/fewer")
    orders.write.parquet(f"{scratch_dir}/all")
    tables = f"{scratch_dir}/tables"
    os.mkdir(tables)
    for name in ("app_users", "restaurants", "ab_assignments"):
        os.symlink(f"{source}/{name}.parquet", f"{tables}/{name}.parquet")

    def point(name: str, folder: str) -> None:
        link = f"{tables}/{name}.parquet"
        if os.path.lexists(link):
            os.remove(link)
        os.symlink(f"{scratch_dir}/{folder}", link)

    def reported(spark, source, orders, out_dir):
        return [("orders", lambda: orders)]

    monkeypatch.setattr(reports, "all_report_results", reported)
    results = {}
    for out, runs in (("apart", [("fewer", "first"), ("all", "second")]), ("together", [("all", "both")])):
        for stored, arrived in runs:
            monkeypatch.setattr(storage, "__version__", f"{out}-{stored}")
            point("delivery_orders", stored)
            point("order_exports", arrived)
            results[out] = rows(jobs.upsert_order_exports(spark, tables, f"{scratch_dir}/{out}").collect())
            counted = reports.refresh_all_reports(spark, tables, f"{scratch_dir}/{out}-reports").first().rows
            assert counted == len(results[out])
    assert results["apart"] == results["together"]
