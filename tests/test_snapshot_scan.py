"""One date's stored snapshot, row by row."""

from __future__ import annotations

import datetime as dt

from pricedrift.operators.snapshots import snapshot_scan

EARLY, LATE = dt.date(2024, 1, 1), dt.date(2024, 1, 4)


def test_rows_of_one_date_as_stored(spark):
    rows = [("Kia", "KR", 1.0, EARLY), ("Kia", "KR", 2.0, LATE), ("Kia", "KR", 2.0, LATE), (None, "US", None, LATE), ("BMW", None, -1.0, LATE)]
    summary = spark.createDataFrame(rows, "make string, country string, avg_price double, ingest_date date")
    read = lambda *day: sorted((tuple(r) for r in snapshot_scan(summary, *day).collect()), key=repr)
    latest = sorted([("Kia", "KR", 2.0), ("Kia", "KR", 2.0), (None, "US", None), ("BMW", None, -1.0)], key=repr)
    assert read() == read(LATE) == latest
    assert read(EARLY) == read("2024-01-01") == [("Kia", "KR", 1.0)]
    assert read(dt.date(2024, 1, 2)) == []
