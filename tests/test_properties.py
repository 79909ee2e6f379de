"""Laws of the jobs, checked against brute-force versions on the small tables."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricedrift.operators.changes import change_history, threshold_filter
from pricedrift.operators.snapshots import daily_snapshot, snapshots_as_of, snapshots_at
from pricedrift.plans.refresh import price_moves
from pricedrift.sources.tables import csv_landing, read_listing_rows, read_summary
from tests.conftest import spark_rows

SLOW = settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
DAYS = st.dates(min_value=dt.date(2024, 12, 20), max_value=dt.date(2026, 8, 1))


def brute(landing, days):
    out = None
    for d in days:
        snap = daily_snapshot(landing, d)
        out = snap if out is None else out.unionByName(snap)
    return out


@SLOW
@given(st.lists(DAYS, min_size=1, max_size=4, unique=True))
def test_many_dates_equal_one_by_one(spark, tables_tiny, days):
    landing = csv_landing(read_listing_rows(spark, tables_tiny))
    assert spark_rows(snapshots_as_of(landing, days)) == spark_rows(brute(landing, days))


@SLOW
@given(st.lists(st.integers(min_value=0, max_value=600 * 24), min_size=1, max_size=3, unique=True))
def test_instant_cutoffs_equal_filters(spark, tables_tiny, hours):
    landing = csv_landing(read_listing_rows(spark, tables_tiny))
    start = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    instants = sorted(start + dt.timedelta(hours=h, seconds=17) for h in hours)
    labels = [dt.date(2000, 1, 1) + dt.timedelta(days=i) for i in range(len(instants))]
    got = snapshots_at(landing, dict(zip(labels, instants)))
    want = None
    for label, t in zip(labels, instants):
        snap = (
            landing.where(F.col("landed_at") <= F.lit(t))
            .groupBy("make", "country")
            .agg(F.avg("price").alias("avg_price"))
            .withColumn("ingest_date", F.lit(label))
        )
        want = snap if want is None else want.unionByName(snap)
    assert spark_rows(got) == spark_rows(want)


def test_splitting_files_changes_nothing(spark, tables_tiny, scratch):
    rows = read_listing_rows(spark, tables_tiny)
    one = f"{scratch}/split-one"
    many = f"{scratch}/split-many"
    rows.coalesce(1).write.mode("overwrite").parquet(one)
    rows.repartition(7).write.mode("overwrite").parquet(many)
    day = dt.date(2026, 6, 30)
    a = daily_snapshot(csv_landing(spark.read.parquet(one)), day)
    b = daily_snapshot(csv_landing(spark.read.parquet(many)), day)
    assert spark_rows(a) == spark_rows(b)


@SLOW
@given(st.floats(min_value=0.0, max_value=60.0), st.floats(min_value=0.0, max_value=60.0))
def test_higher_threshold_keeps_a_subset(spark, tables_tiny, t1, t2):
    lo, hi = sorted((t1, t2))
    hist = change_history(read_summary(spark, tables_tiny)).cache()
    low = set(spark_rows(threshold_filter(hist, lo)))
    high = set(spark_rows(threshold_filter(hist, hi)))
    assert high <= low


def test_price_moves_equal_joined_snapshots(spark, tables_tiny):
    landing = csv_landing(read_listing_rows(spark, tables_tiny))
    cur_day, base_day = dt.date(2026, 6, 30), dt.date(2025, 12, 31)
    got = price_moves(landing, cur_day, base_day)
    cur = daily_snapshot(landing, cur_day).drop("ingest_date")
    base = daily_snapshot(landing, base_day).drop("ingest_date").withColumnRenamed("avg_price", "prev_avg_price")
    from pricedrift.operators.changes import with_pct_change

    want = threshold_filter(with_pct_change(cur.join(base, ["make", "country"])))
    assert spark_rows(got) == spark_rows(want)


def test_price_moves_edges(spark):
    utc = dt.timezone.utc
    early, late = dt.datetime(2024, 1, 1, 9, tzinfo=utc), dt.datetime(2024, 2, 1, 9, tzinfo=utc)
    # Made-up landing rows: (make, country, price, landed_at).
    rows = [
        ("A", "X", 100.0, early), ("A", "X", 140.0, late),      # +20 %: alerts
        (None, "X", 100.0, early), (None, "X", 300.0, late),    # NULL key: never paired
        ("Z", "X", 0.0, early), ("Z", "X", 50.0, late),         # zero baseline: no change
        ("N", "X", 10.0, late),                                 # only in the current snapshot
        ("S", "X", 100.0, early), ("S", "X", 119.0, late),      # +9.5 %: below the threshold
    ]
    landing = spark.createDataFrame(rows, "make string, country string, price double, landed_at timestamp")
    got = [tuple(r) for r in price_moves(landing, dt.date(2024, 2, 1), dt.date(2024, 1, 1)).collect()]
    assert got == [("A", "X", 120.0, 100.0, 20.0)]
