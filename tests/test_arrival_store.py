"""The store of arrivals: few folders however many loads, each counted once; refreshes by arriving objects."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from pricedrift.plans.partials import read_partials, store_partials
from pricedrift.sources.summary_store import read_location
from pricedrift.streaming.refresh_streams import object_refresh, read_alerts
from tests.landing_files import new_dir

UTC = dt.timezone.utc
ROWS = "object_key string, landed_at timestamp, make string, country string, price string"


def test_loads_stay_few_and_count_once(spark):
    where = os.path.join(new_dir(), "partials")
    at = lambda i: dt.datetime(2024, 1, 1 + i % 5, 8, tzinfo=UTC)
    store_partials(spark.createDataFrame([("old.csv", at(0), "A", "X", "1000")], ROWS), where, -1)
    total, days = 1000, {dt.date(2024, 1, 1)}
    for i in range(50):
        rows = [] if i % 7 == 3 else [(f"{i}.csv", at(i), "A", "X", str(i)), (f"{i}.csv", at(i), None, "X", "n/a"), ("x.txt", at(i), "B", "X", "9")]
        for _ in range(1 + i % 3 % 2):  # some loads are replayed
            touched = store_partials(spark.createDataFrame(rows, ROWS), where, i)
        assert touched == ([at(i).date()] if rows else [])
        total, days = total + i * bool(rows), days | set(touched)
        assert len([f for f in os.listdir(where) if f.startswith("slot=")]) <= 1 + (i + 1).bit_length()
        if i % 10 == 9 or i < 4:
            sums = read_partials(spark, where).groupBy("make").agg(F.sum("_sum"), F.sum("_cnt")).collect()
            assert {r[0]: r[1] for r in sums}["A"] == total
    assert {r[0].date() for r in read_partials(spark, where).select("_day").distinct().collect()} == days
