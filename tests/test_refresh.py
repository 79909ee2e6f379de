"""The batch refresh over a CSV landing folder: the two-run case and lifecycle cases."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from pricedrift.operators.snapshots import previous_snapshot_date
from pricedrift.plans.refresh import daily_refresh, read_quarantine, write_quarantine
from pricedrift.plans.reports import alert_digest_job
from pricedrift.sources.outbox import read_outbox
from pricedrift.sources.summary_store import (
    read_location,
    snapshot_append,
    snapshot_replace,
    summary_create,
    summary_register,
)
from tests.landing_files import  new_dir

D1, D4, D5 = dt.date(2024, 1, 1), dt.date(2024, 1, 4), dt.date(2024, 1, 5)

EXPECTED_COMPARISON = {
    ("Toyota", "JP", 110.0, 100.0, 10.0),
    ("Ford", "US", 150.0, 200.0, -25.0),
    ("Audi", "DE", 109996.0, 100000.0, 10.0),
    ("Seat", "ES", 109994.0, 100000.0, 9.99),
    ("BMW", "DE", 315.0, 300.0, 5.0),
    ("Kia", "KR", 40.0, 0.0, None),
    ("Fiat", "IT", 90.0, None, None),
    ("Tesla", "US", 500.0, None, None),
    (None, "US", 100.0, None, None),
    (None, "US", None, 50.0, None),
}

EXPECTED_SUBJECT = "[Price Trend] 2024-01-04 change ≥ 10.0% (3 affected)"
EXPECTED_MESSAGE = (
    "Significant price change:\n"
    "Audi | DE | today=109996.00 | prev=100000.00 | Δ%=10.00\n"
    "Ford | US | today=150.00 | prev=200.00 | Δ%=-25.00\n"
    "Toyota | JP | today=110.00 | prev=100.00 | Δ%=10.00"
)


def rows_of(df):
    return {tuple(r) for r in df.collect()}


def dated(spark, loc, day):
    return read_location(spark, loc).where(F.col("ingest_date") == day)


def files_of(loc, day):
    part = os.path.join(loc, f"ingest_date={day.isoformat()}")
    return {f: os.stat(os.path.join(part, f)).st_mtime_ns for f in os.listdir(part)}


def test_table_at_another_location_is_an_error(spark):
    first, second = os.path.join(new_dir(), "summary"), os.path.join(new_dir(), "summary")
    snapshot = spark.createDataFrame([("Kia", "KR", 1.0, D1)], "make string, country string, avg_price double, ingest_date date")
    summary_create(snapshot, first, "placed", "pricedrift_places")
    summary_create(snapshot, first, "placed", "pricedrift_places")
    with pytest.raises(ValueError, match="placed"):
        summary_create(snapshot, second, "placed", "pricedrift_places")


def test_unreadable_store_is_not_an_empty_one(spark):
    folder = new_dir()
    os.makedirs(os.path.join(folder, "ingest_date=2024-01-01", "other=1"))
    for part in ("ingest_date=2024-01-01/a.parquet", "ingest_date=2024-01-01/other=1/b.parquet"):
        with open(os.path.join(folder, part), "w") as file:
            file.write("not Parquet")  # made up: a damaged file
    with pytest.raises(Exception):
        read_location(spark, folder).collect()


def test_digest_goes_to_the_outbox_once_per_run(spark):
    tables, sent = new_dir(), os.path.join(new_dir(), "outbox")
    schema = "make string, country string, avg_price double, ingest_date date"
    rows = [("Kia", "KR", 100.0, D1), ("Kia", "KR", 120.0, D4), ("BMW", "DE", 5.0, D1), ("BMW", "DE", 5.1, D4)]
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(tables, "price_summary.parquet"))
    assert read_outbox(spark, sent).count() == 0
    for runs in (1, 2):
        digest = alert_digest_job(spark, tables, outbox_location=sent).collect()
        assert [r["affected"] for r in digest] == [1]
        assert [r["message"] for r in read_outbox(spark, sent).collect()] == [digest[0]["message"]] * runs
    assert alert_digest_job(spark, tables, 50.0, sent).count() == 0
    assert read_outbox(spark, sent).count() == 2
