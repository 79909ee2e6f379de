"""Snapshot comparisons and alerts on a small history with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from pricedrift.operators.audit import dealer_volume
from pricedrift.operators.changes import snapshot_drift
from pricedrift.plans import reports

D1, D2 = dt.date(2026, 1, 1), dt.date(2026, 1, 5)
NAN = float("nan")

EARLIER = [("BMW", "DE", 100.0), ("Kia", "KR", 0.0), ("Audi", "DE", NAN), ("Ford", "US", 50.0), (None, "DE", 10.0), ("Old", "X", 5.0),
           ("Seat", "ES", 200.0), ("Seat", "ES", 100.0)]
LATER = [("BMW", "DE", 110.0), ("Kia", "KR", 5.0), ("Audi", "DE", 10.0), ("Ford", "US", 52.0), (None, "DE", 20.0), ("New", "Y", 7.0),
         ("Seat", "ES", 110.0)]

# NULL keys never pair, a repeated key pairs with each of its rows, a baseline of 0 gives no change.
COMPARED = [
    ("BMW", "DE", 110.0, 100.0, 10.0), ("Kia", "KR", 5.0, 0.0, None), ("Audi", "DE", 10.0, NAN, NAN), ("Ford", "US", 52.0, 50.0, 4.0),
    (None, "DE", 20.0, None, None), (None, "DE", None, 10.0, None), ("Old", "X", None, 5.0, None), ("New", "Y", 7.0, None, None),
    ("Seat", "ES", 110.0, 200.0, -45.0), ("Seat", "ES", 110.0, 100.0, 10.0),
]
ALERTS = [COMPARED[0], COMPARED[8], COMPARED[9]]
LINES = [
    "BMW | DE | today=110.00 | prev=100.00 | Δ%=10.00",
    "Seat | ES | today=110.00 | prev=100.00 | Δ%=10.00",
    "Seat | ES | today=110.00 | prev=200.00 | Δ%=-45.00",
]
DIGEST = ("[Price Trend] 2026-01-05 change ≥ 10.0% (3 affected)", "Significant price change:\n" + "\n".join(LINES), 3)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("history"))
    rows = [(*r, D1) for r in EARLIER] + [(*r, D2) for r in LATER]
    spark.createDataFrame(rows, "make string, country string, avg_price double, ingest_date date").write.parquet(f"{path}/price_summary.parquet")
    return path


def same(got, want):
    text = lambda rows: sorted(repr(tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)) for r in rows)
    assert text(got) == text(want)


def test_latest_comparison(spark, folder):
    same(reports.snapshot_compare_job(spark, folder).collect(), [r[:4] for r in COMPARED])
    same(reports.pct_change_job(spark, folder).collect(), COMPARED)
    same(reports.threshold_filter_job(spark, folder).collect(), ALERTS)
    assert sorted(r.line for r in reports.alert_lines_job(spark, folder).collect()) == LINES
    same(reports.alert_digest_job(spark, folder).collect(), [DIGEST])
    assert reports.alert_digest_job(spark, folder, 50.0).collect() == []


def test_history(spark, folder):
    later = reports.change_history_job(spark, folder).where("ingest_date = '2026-01-05'")
    same(later.collect(), [(D2, D1, *r) for r in COMPARED])
    alerts = reports.alert_history_job(spark, folder).select("ingest_date", "make", "country", "avg_price", "prev_avg_price", "pct_change")
    same(alerts.collect(), [(D2, *r) for r in ALERTS])
    same(reports.digest_history_job(spark, folder).collect(), [(D2, *DIGEST)])


def test_counts(spark, folder):
    assert [tuple(r) for r in reports.group_churn_job(spark, folder).collect()] == [(D2, D1, 6, 2, 2)]
    swept = {r.threshold: r.alerts for r in reports.threshold_sweep_job(spark, folder).collect()}
    assert swept == {5.0: 3, 10.0: 3, 15.0: 1, 20.0: 1, 25.0: 1, 50.0: 0}


def test_a_summary_does_not_drift_from_itself(spark, folder):
    summary = spark.read.parquet(f"{folder}/price_summary.parquet").where("ingest_date = '2026-01-05'")
    assert [tuple(r) for r in snapshot_drift(summary, summary).collect()] == [(D2, 7, 0, 0, 0)]


def test_dealer_volume(spark):
    noon = dt.datetime(2026, 1, 1, 12, tzinfo=dt.timezone.utc)
    rows = [
        ("in/2026/01/01/jo/a.csv", noon, "BMW", "DE", " 1.5e3 "), ("in/2026/01/01/jo/a.csv", noon, "BMW", "DE", " 1.5e3 "),
        ("in/2026/01/01/jo/b.txt", noon, "BMW", "DE", "1"), ("in/2026/01/01/jo/c.CSV", noon + dt.timedelta(days=1), "", "DE", "1"),
        ("short.csv", noon, "BMW", None, "NaN"),
    ]
    landed = spark.createDataFrame(rows, "object_key string, landed_at timestamp, make string, country string, price string")
    day = noon.date()
    same(dealer_volume(landed).collect(), [("jo", day, 2, 3, 2), ("jo", day + dt.timedelta(days=1), 1, 1, 0), (None, day, 1, 1, 0)])
