"""Stored partial sums: replays and retries never count rows twice; set-based replays equal loops."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from pricedrift.operators.snapshots import daily_snapshot, snapshots_from_partials
from pricedrift.plans.partials import (
    EXTENT,
    extend_day_partials,
    read_day_partials,
    read_partials,
    store_partials,
)
from pricedrift.plans.refresh import backfill_summary, daily_refresh, history_replay
from pricedrift.sources.summary_store import read_location
from pricedrift.sources.tables import csv_landing, read_listing_rows
from tests.conftest import spark_rows
from tests.landing_files import  new_dir

DAY = dt.date(2026, 6, 30)


def test_replayed_load_replaces_itself(spark, tables_tiny):
    rows = read_listing_rows(spark, tables_tiny)
    where = os.path.join(new_dir(), "partials")
    early = rows.where(F.col("landed_at") < F.lit(dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)))
    late = rows.subtract(early)
    store_partials(early, where, 0)
    store_partials(late, where, 1)
    store_partials(late, where, 1)  # the same micro-batch again
    got = snapshots_from_partials(read_partials(spark, where), [DAY])
    assert spark_rows(got) == spark_rows(daily_snapshot(csv_landing(rows), DAY))


def test_repeated_extension_counts_once(spark, tables_tiny):
    rows = read_listing_rows(spark, tables_tiny)
    where = os.path.join(new_dir(), "days")
    extend_day_partials(rows, where, dt.date(2025, 6, 30))
    # A retry of the next extension whose extent marker was never written:
    extend_day_partials(rows, where, dt.date(2025, 12, 31))
    marker = os.path.join(where, EXTENT)
    newest = sorted(os.listdir(marker))
    extend_day_partials(rows, where, DAY)
    for f in os.listdir(marker):
        if f not in newest:
            os.remove(os.path.join(marker, f))  # drop the marker this test's own run just wrote
    extend_day_partials(rows, where, DAY)
    got = snapshots_from_partials(read_day_partials(spark, where), [DAY])
    assert spark_rows(got) == spark_rows(daily_snapshot(csv_landing(rows), DAY))


def test_history_replay_equals_a_loop_of_refreshes(spark, tables_tiny):
    rows = read_listing_rows(spark, tables_tiny)
    dates = [dt.date(2025, 1, 7) + dt.timedelta(days=35 * i) for i in range(6)]
    looped, replayed = os.path.join(new_dir(), "loop"), os.path.join(new_dir(), "set")
    want = None
    for d in dates:
        a = daily_refresh(rows, looped, d).withColumn("run_date", F.lit(d))
        want = a if want is None else want.unionByName(a)
    got = history_replay(rows, replayed, dates)
    cols = ["run_date", "make", "country", "avg_price", "prev_avg_price", "pct_change"]
    assert spark_rows(got.select(cols)) == spark_rows(want.select(cols))
    assert spark_rows(read_location(spark, looped)) == spark_rows(read_location(spark, replayed))
