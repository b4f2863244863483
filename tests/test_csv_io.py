"""CSV extracts: exact round trips with awkward text, and failing loads."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.plans import jobs
from orderlens.sources.csv import read_csv_table, write_csv_table

from tests.helpers import rows


def test_round_trip_keeps_text_nulls_and_fractions(spark, scratch_dir):
    created = dt.datetime(2024, 12, 31, 23, 59, 59)
    # Made-up reasons with commas, quotes, a line break, edge spaces, an
    # empty string and decomposed Unicode.
    reasons = [None, "", "a,b", 'say "hi"', "two\nlines", "  padded  ", "Lunégrad"]
    data = []
    for i, reason in enumerate(reasons):
        data.append(
            (
                i, None if i == 3 else 700 + i, 40001, created.replace(microsecond=i * 120000),
                None, None, None, None, "canceled", reason,
                Decimal("300.00"), Decimal("0.00"), None if i == 2 else Decimal("12.50"), created,
            )
        )
    df = spark.createDataFrame(data, schemas.ORDERS)
    path = f"{scratch_dir}/orders_csv"
    assert write_csv_table(df, path) == len(data)
    back = read_csv_table(spark, path, schemas.ORDERS)
    assert rows(back.collect()) == rows(df.collect())


def test_timestamps_written_without_zero_fraction(spark, scratch_dir):
    df = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1, 10, 0, 0), "x"), (2, dt.datetime(2024, 1, 1, 10, 0, 0, 500000), "y")],
        "user_id bigint, signup_ts timestamp_ntz, city string",
    )
    path = f"{scratch_dir}/users_csv"
    write_csv_table(df, path)
    text = spark.read.text(path).collect()
    lines = sorted(r.value for r in text)
    assert "1,2024-01-01 10:00:00,x" in lines
    assert "2,2024-01-01 10:00:00.5,y" in lines
    assert "user_id,signup_ts,city" in lines


def test_malformed_record_fails_the_load(spark, scratch_dir):
    path = f"{scratch_dir}/bad_users.csv"
    with open(path, "w") as f:
        f.write("user_id,signup_ts,city\n1,2024-01-01 00:00:00,Ordan\nnot_a_number,2024-01-01 00:00:00,Ordan\n")
    with pytest.raises(Exception):
        read_csv_table(spark, path, schemas.USERS).collect()


def test_write_csv_tables_counts_every_row(spark, data_dir, scratch_dir):
    folder = f"{data_dir}/odd"
    written = {r.table_name: r.rows for r in jobs.write_csv_tables(spark, folder, scratch_dir).collect()}
    (out,) = os.listdir(scratch_dir)
    for name, schema in schemas.SERVICE_TABLES.items():
        source = spark.read.parquet(f"{folder}/{name}.parquet")
        assert written[name] == source.count()
        back = read_csv_table(spark, f"{scratch_dir}/{out}/{name}", schema)
        assert rows(back.collect()) == rows(source.select(*[f.name for f in schema.fields]).collect())


def _users_csv(scratch_dir, name, text):
    with open(f"{scratch_dir}/{name}", "w") as f:
        f.write(text)
    return f"{scratch_dir}/{name}"


def test_doubled_quotes_and_bare_dates_load(spark, scratch_dir):
    path = _users_csv(scratch_dir, "u.csv", 'user_id,signup_ts,city\n1,2024-01-02,"The ""Old"" Town, \\"\n2,2024-01-02 03:04:05,\n')
    found = read_csv_table(spark, path, schemas.USERS).orderBy("user_id").collect()
    assert [tuple(r) for r in found] == [
        (1, dt.datetime(2024, 1, 2), 'The "Old" Town, \\'),
        (2, dt.datetime(2024, 1, 2, 3, 4, 5), None),
    ]


@pytest.mark.parametrize(
    "text", ["user_id,signup_ts,city\nx,2024-01-02,A\n", "user_id,city,signup_ts\n1,A,2024-01-02\n"], ids=["malformed", "reordered"]
)
def test_counting_a_bad_extract_fails(spark, scratch_dir, text):
    path = _users_csv(scratch_dir, "bad.csv", text)
    with pytest.raises(Exception):
        read_csv_table(spark, path, schemas.USERS).count()


def test_any_malformed_extract_fails_the_load(spark, data_dir, scratch_dir):
    jobs.write_csv_tables(spark, f"{data_dir}/sf0.001", f"{scratch_dir}/csv")
    (state,) = os.listdir(f"{scratch_dir}/csv")
    extracts = f"{scratch_dir}/csv/{state}"
    loaded = jobs.load_csv_tables(spark, extracts, f"{scratch_dir}/typed")
    assert loaded["delivery_orders"].count() == spark.read.parquet(f"{data_dir}/sf0.001/delivery_orders.parquet").count()
    _users_csv(f"{extracts}/app_users", "part-bad.csv", "user_id,signup_ts,city\nx,2024-01-02,A\n")
    with pytest.raises(Exception):
        jobs.load_csv_tables(spark, extracts, f"{scratch_dir}/typed")


def test_finished_extracts_are_not_read_again(spark, data_dir, scratch_dir, monkeypatch):
    """A load that stopped at one extract goes on with it."""
    jobs.write_csv_tables(spark, f"{data_dir}/sf0.001", f"{scratch_dir}/csv")
    (state,) = os.listdir(f"{scratch_dir}/csv")
    extracts, typed, read = f"{scratch_dir}/csv/{state}", f"{scratch_dir}/typed", []

    def reader(spark, path, schema, stop=None):
        read.append(path.rsplit("/", 1)[-1])
        if read[-1] == stop:
            raise RuntimeError("stopped")
        return read_csv_table(spark, path, schema)

    monkeypatch.setattr(jobs.csv_io, "read_csv_table", lambda *args: reader(*args, stop="restaurants"))
    with pytest.raises(RuntimeError):
        jobs.load_csv_tables(spark, extracts, typed)
    assert read == ["delivery_orders", "app_users", "restaurants"]
    monkeypatch.setattr(jobs.csv_io, "read_csv_table", reader)
    first = jobs.load_csv_tables(spark, extracts, typed)
    assert read[3:] == ["restaurants", "ab_assignments"]
    again = jobs.load_csv_tables(spark, extracts, typed)
    assert len(read) == 5 and {n: t.count() for n, t in again.items()} == {n: t.count() for n, t in first.items()}


def test_one_large_extract_is_read_by_many_tasks(spark, scratch_dir):
    """Made-up users; the second extract has a line break in a city."""
    users = spark.range(20_000).selectExpr("id AS user_id", "timestamp_ntz '2025-01-01 00:00:00' AS signup_ts", "'The \"Old\" Town' AS city")
    broken = users.withColumn("city", F.when(F.col("user_id") == 7, "two\nlines").otherwise(F.col("city")))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        for table, name in ((users, "plain"), (broken, "broken")):
            write_csv_table(table.coalesce(1), f"{scratch_dir}/{name}")
            back = read_csv_table(spark, f"{scratch_dir}/{name}", schemas.USERS)
            assert (back.rdd.getNumPartitions() > 4) == (name == "plain")
            assert back.exceptAll(table).isEmpty() and back.count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
