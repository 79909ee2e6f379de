"""Monthly moves, causes of alerts, restated alerts and waiting times, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import subprocess
import sys

from pricedrift.operators.schedule import upload_freshness
from pricedrift.operators.trends import alert_causes, monthly_price_trend, restated_alerts

LANDED = "object_key string, landed_at timestamp, make string, country string, price double"


def at(month, day, hour=12, minute=0, second=0, micro=0):
    return dt.datetime(2026, month, day, hour, minute, second, micro, tzinfo=dt.timezone.utc)


def rows_of(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


def test_monthly_trend_needs_the_month_just_before(spark):
    rows = [
        ("a.csv", at(1, 31, 23), "BMW", "DE", 100.0), ("a.csv", at(1, 31, 23), "BMW", "DE", 100.0), ("a.csv", at(2, 1, 0), "BMW", "DE", 150.0),
        ("a.csv", at(2, 2), "BMW", "DE", None), ("a.csv", at(4, 1), "BMW", "DE", 90.0), ("a.csv", at(1, 1), None, "DE", 5.0),
        ("a.csv", at(2, 1), None, "DE", 6.0), ("a.csv", at(3, 1), "Kia", "KR", None), ("a.csv", at(4, 1), "Kia", "KR", 7.0),
    ]
    jan, feb, mar, apr = (dt.date(2026, m, 1) for m in (1, 2, 3, 4))
    want = [
        (jan, "BMW", "DE", 2, 100.0, None, None), (feb, "BMW", "DE", 1, 150.0, 100.0, 50.0), (apr, "BMW", "DE", 1, 90.0, None, None),
        (jan, None, "DE", 1, 5.0, None, None), (feb, None, "DE", 1, 6.0, None, None),
        (mar, "Kia", "KR", 0, None, None, None), (apr, "Kia", "KR", 1, 7.0, None, None),
    ]
    assert rows_of(monthly_price_trend(spark.createDataFrame(rows, LANDED))) == sorted(want, key=repr)


def test_causes_of_alerts(spark):
    rows = [
        ("old.csv", at(1, 1), "BMW", "DE", 100.0), ("old.csv", at(1, 1), "Kia", "KR", 10.0), ("old.csv", at(1, 1), None, "DE", 1.0),
        # The mean goes from 100 to 130; without b.csv to 145, without c.csv nowhere.
        ("b.csv", at(1, 5), "BMW", "DE", 100.0), ("c.csv", at(1, 6), "BMW", "DE", 190.0), ("c.csv", at(1, 6), "BMW", "DE", None),
        ("b.csv", at(1, 5), "Kia", "KR", 20.0), ("b.csv", at(1, 5), None, "DE", 100.0), ("late.csv", at(2, 1), "Kia", "KR", 900.0),
    ]
    second = dt.date(2026, 1, 8)
    want = [
        (second, "BMW", "DE", "b.csv", 1, 30.0, 45.0, False), (second, "BMW", "DE", "c.csv", 1, 30.0, 0.0, True),
        (second, "Kia", "KR", "b.csv", 1, 50.0, 0.0, True),
    ]
    assert rows_of(alert_causes(spark.createDataFrame(rows, LANDED), [dt.date(2026, 1, 1), second])) == want


FIRST_QUERY = """
import datetime as dt, sys
from pyspark.sql import SparkSession
from pricedrift.plans.reports import alert_causes_job
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
for row in alert_causes_job(spark, sys.argv[1], dt.date(2026, 1, 1), dt.date(2026, 1, 22)).collect():
    print(row.run_date, *row[1:])
"""


def test_causes_of_alerts_as_the_first_query_of_a_session(spark, tmp_path):
    rows = [("a.csv", at(1, 1), "BMW", "DE", "100"), ("b.csv", at(1, 5), "BMW", "DE", "200"), ("c.csv", at(1, 19), "BMW", "DE", "POA")]
    stored = spark.createDataFrame(rows, LANDED.replace("double", "string"))
    stored.write.parquet(str(tmp_path / "listing_rows.parquet"))
    done = subprocess.run([sys.executable, "-c", FIRST_QUERY, str(tmp_path)], capture_output=True, text=True)
    assert done.returncode == 0, done.stderr[-2000:]
    assert done.stdout.splitlines() == ["2026-01-08 BMW DE b.csv 1 50.0 0.0 True"]


def test_late_rows_restate_alerts(spark):
    first, second = dt.date(2026, 1, 2), dt.date(2026, 1, 9)
    stored = [("BMW", "DE", 100.0, first), ("BMW", "DE", 150.0, second), ("Kia", "KR", 10.0, first), ("Kia", "KR", 10.0, second),
              ("VW", "DE", 10.0, first), ("VW", "DE", 15.0, second)]
    summary = spark.createDataFrame(stored, "make string, country string, avg_price double, ingest_date date")
    rows = [
        # Exported for the first date but landed for the second: the alert vanishes.
        ("incoming/2026/01/01/jo/a.csv", at(1, 1), "BMW", "DE", 100.0), ("incoming/2026/01/02/jo/b.csv", at(1, 8), "BMW", "DE", 200.0),
        # Landed after the last date, exported for it: an alert appears.
        ("incoming/2026/01/01/jo/a.csv", at(1, 1), "Kia", "KR", 10.0), ("incoming/2026/01/09/jo/c.csv", at(3, 1), "Kia", "KR", 20.0),
        # No valid export date: never late, so the alert stays.
        ("incoming/2026/02/31/jo/d.csv", at(1, 1), "VW", "DE", 10.0), ("incoming/2026/00/01/jo/d.csv", at(1, 8), "VW", "DE", 20.0),
    ]
    got = rows_of(restated_alerts(summary, spark.createDataFrame(rows, LANDED)))
    assert got == [(second, "BMW", "DE", 50.0, None), (second, "Kia", "KR", None, 50.0)]
    assert restated_alerts(summary.limit(0), spark.createDataFrame(rows, LANDED)).collect() == []


def test_waiting_time_of_uploads(spark):
    rows = [("a.csv", at(1, 1, 10, 0)), ("b.CSV", at(1, 1, 10, 30)), ("b.CSV", at(1, 1, 10, 30)), ("c.csv", at(1, 3)), ("d.txt", at(1, 1)),
            ("e.csv", at(1, 1, 10, 20))]
    notices = [("a.csv", at(1, 1, 10, 20)), ("a.csv", at(1, 1, 10, 20)), (None, at(1, 2, 9, 0, 1, 999_999)), ("x.csv", at(1, 2, 9, 30))]
    got = upload_freshness(
        spark.createDataFrame(rows, "object_key string, landed_at timestamp"),
        spark.createDataFrame(notices, "key string, received_at timestamp"),
    )
    waits = {r.object_key: (r.own_notices, r.waited_seconds) for r in got.collect()}
    assert waits == {"a.csv": (2, 1200), "b.CSV": (0, 22 * 3600 + 1801), "c.csv": (0, None), "e.csv": (0, 0)}
    assert got.count() == 4
