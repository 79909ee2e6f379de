"""Stored dates with repeated groups are rebuilt from the landing; all others stay as they are."""

from __future__ import annotations

import datetime as dt

from pricedrift.plans.refresh import repair_summary
from pricedrift.sources.summary_store import read_location, snapshot_append


def test_only_damaged_dates_are_rebuilt(spark, tmp_path):
    early, whole, damaged = dt.date(2025, 1, 1), dt.date(2026, 1, 2), dt.date(2026, 1, 3)
    stored = [
        ("BMW", "DE", 1.0, early), ("BMW", "DE", 2.0, early),  # damaged, but nothing had landed yet
        ("BMW", "DE", 7.0, whole), (None, "DE", 8.0, whole),
        (None, "DE", 5.0, damaged), (None, "DE", 5.0, damaged), ("Gone", "X", 5.0, damaged),
    ]
    where = str(tmp_path / "summary")
    snapshot_append(spark.createDataFrame(stored, "make string, country string, avg_price double, ingest_date date"), where)
    noon = dt.datetime(2026, 1, 1, 12, tzinfo=dt.timezone.utc)
    landed = [("a.csv", noon, "BMW", "DE", "10"), ("a.csv", noon, "BMW", "DE", "20"), ("a.csv", noon, "", "DE", "n/a"), ("b.txt", noon, "BMW", "DE", "99")]
    rows = spark.createDataFrame(landed, "object_key string, landed_at timestamp, make string, country string, price string")

    content = lambda: sorted((tuple(r) for r in read_location(spark, where).select("make", "country", "avg_price", "ingest_date").collect()), key=repr)
    want = sorted([*stored[:4], ("BMW", "DE", 15.0, damaged), (None, "DE", None, damaged)], key=repr)
    assert repair_summary(rows, where) == [early, damaged]
    assert content() == want
    repair_summary(rows, where)
    assert content() == want
