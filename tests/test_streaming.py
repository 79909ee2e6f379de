"""Streaming refreshes: restarts, replays and equality with the batch results."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F
from pricedrift.sources.outbox import outbox, read_outbox
from pricedrift.sources.summary_store import read_location
from pricedrift.streaming.refresh_streams import (
    arrival_refresh,
    read_alerts,
    notice_refresh,
    read_run_alerts,
    start_running_snapshot,
    start_upload_watch,
)
from tests.landing_files import  new_dir

D1, D4 = dt.date(2024, 1, 1), dt.date(2024, 1, 4)
UTC = dt.timezone.utc


def _notice(i, at, key):
    # A made-up upload notification for the tests.
    payload = json.dumps({"Records": [{"s3": {"bucket": {"name": "landing"}, "object": {"key": key}}}]})
    return (i, at, payload)


NOTICE_SCHEMA = "notice_id long, received_at timestamp, payload string"


def test_upload_watch_exactly_once(spark):
    feed, work = new_dir(), new_dir()
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    t = dt.datetime(2024, 1, 1, 9, tzinfo=UTC)
    first = [_notice(1, t, "a.csv"), _notice(2, t, "b.txt"), (3, t, "ping")]
    second = [_notice(4, t, "c.CSV"), _notice(1, t, "a.csv")]  # a redelivery keeps its own row

    def stream():
        return spark.readStream.schema(NOTICE_SCHEMA).parquet(feed)

    spark.createDataFrame(first, NOTICE_SCHEMA).coalesce(1).write.mode("append").parquet(feed)
    start_upload_watch(stream(), out, ckpt).awaitTermination()
    spark.createDataFrame(second, NOTICE_SCHEMA).coalesce(1).write.mode("append").parquet(feed)
    start_upload_watch(stream(), out, ckpt).awaitTermination()
    start_upload_watch(stream(), out, ckpt).awaitTermination()
    got = sorted(r["notice_id"] for r in spark.read.parquet(out).collect())
    assert got == [1, 1, 3, 4]


def test_running_snapshot_matches_batch_after_restart(spark):
    feed, work = new_dir(), new_dir()
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    schema = "object_key string, landed_at timestamp, make string, country string, price string"
    t = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows1 = [("a.csv", t, "BMW", "DE", "300"), ("a.csv", t, "BMW", "DE", "n/a"), ("n.txt", t, "BMW", "DE", "1")]
    rows2 = [("b.csv", t, "BMW", "DE", "500"), ("b.csv", t, "", "US", "7"), ("b.csv", t, "Kia", "KR", None)]

    def stream():
        return spark.readStream.schema(schema).parquet(feed)

    spark.createDataFrame(rows1, schema).coalesce(1).write.mode("append").parquet(feed)
    start_running_snapshot(stream(), out, ckpt).awaitTermination()
    spark.createDataFrame(rows2, schema).coalesce(1).write.mode("append").parquet(feed)
    start_running_snapshot(stream(), out, ckpt).awaitTermination()
    got = {(r["make"], r["country"]): r["avg_price"] for r in spark.read.parquet(out).collect()}
    assert got == {("BMW", "DE"): 400.0, (None, "US"): 7.0, ("Kia", "KR"): None}


def test_notice_refresh_last_run_of_a_day_wins(spark):
    feed, work = new_dir(), new_dir()
    loc, ckpt, parts = os.path.join(work, "summary"), os.path.join(work, "ckpt"), os.path.join(work, "partials")
    rows_schema = "object_key string, landed_at timestamp, make string, country string, price string"
    landed = [
        ("a.csv", dt.datetime(2024, 1, 1, 8, tzinfo=UTC), "BMW", "DE", "100"),
        ("b.csv", dt.datetime(2024, 1, 1, 12, tzinfo=UTC), "BMW", "DE", "300"),
        ("c.csv", dt.datetime(2024, 1, 1, 20, tzinfo=UTC), "BMW", "DE", "900"),
    ]
    rows = spark.createDataFrame(landed, rows_schema)
    notices = [
        _notice(1, dt.datetime(2024, 1, 1, 8, 0, 5, tzinfo=UTC), "a.csv"),
        _notice(2, dt.datetime(2024, 1, 1, 12, 0, 5, tzinfo=UTC), "b.csv"),
        _notice(3, dt.datetime(2024, 1, 1, 21, 0, 0, tzinfo=UTC), "c.txt"),  # not a trigger
    ]
    spark.createDataFrame(notices, NOTICE_SCHEMA).coalesce(1).write.mode("append").parquet(feed)
    stream = spark.readStream.schema(NOTICE_SCHEMA).parquet(feed)
    notice_refresh(stream, lambda: rows, loc, ckpt, parts).awaitTermination()
    got = [tuple(r) for r in read_location(spark, loc).collect()]
    assert got == [("BMW", "DE", 200.0, D1)]


def test_every_run_of_a_date_alerts(spark):
    feed, work = new_dir(), new_dir()
    loc, ckpt, parts, alerts_at, sent_to = (os.path.join(work, n) for n in ("summary", "ckpt", "partials", "alerts", "outbox"))
    at = lambda day, hour: dt.datetime(2024, 1, day, hour, tzinfo=UTC)
    landed = [("a.csv", at(1, 8), "BMW", "DE", "100"), ("b.csv", at(2, 8), "BMW", "DE", "300"), ("c.csv", at(2, 12), "BMW", "DE", "-100")]
    rows = spark.createDataFrame(landed, "object_key string, landed_at timestamp, make string, country string, price string")
    # The mean is 100, then 200 at the first run of the second day, and 100 again at its last.
    notices = [_notice(1, at(1, 9), "a.csv"), _notice(2, at(2, 9), "b.csv"), _notice(3, at(2, 13), "c.csv")]
    spark.createDataFrame(notices, NOTICE_SCHEMA).coalesce(1).write.mode("append").parquet(feed)
    stream = spark.readStream.schema(NOTICE_SCHEMA).parquet(feed)
    notice_refresh(stream, lambda: rows, loc, ckpt, parts, alerts_location=alerts_at, publish=outbox(spark, sent_to)).awaitTermination()
    stored = read_run_alerts(spark, alerts_at).withColumn("run_at", F.unix_seconds("run_at")).collect()
    assert [tuple(r) for r in stored] == [(dt.date(2024, 1, 2), int(at(2, 9).timestamp()), "BMW", "DE", 200.0, 100.0, 100.0)]
    assert [r["affected"] for r in read_outbox(spark, sent_to).collect()] == [1]
    assert {r["ingest_date"].day: r["avg_price"] for r in read_location(spark, loc).collect()} == {1: 100.0, 2: 100.0}


def test_notices_find_what_landed_after_the_start(spark):
    feed, landing, work = new_dir(), new_dir(), new_dir()
    loc, ckpt, parts = os.path.join(work, "summary"), os.path.join(work, "ckpt"), os.path.join(work, "partials")
    rows_schema = "object_key string, landed_at timestamp, make string, country string, price string"

    def land_row(day, price):
        row = (f"{day}.csv", dt.datetime(2024, 1, day, 8, tzinfo=UTC), "BMW", "DE", price)
        spark.createDataFrame([row], rows_schema).write.mode("append").parquet(landing)

    def tell(day):
        notice = _notice(day, dt.datetime(2024, 1, day, 9, tzinfo=UTC), f"{day}.csv")
        spark.createDataFrame([notice], NOTICE_SCHEMA).coalesce(1).write.mode("append").parquet(feed)

    def start(trigger=None):
        stream = spark.readStream.schema(NOTICE_SCHEMA).parquet(feed)
        return notice_refresh(stream, lambda: spark.read.parquet(landing), loc, ckpt, parts, trigger=trigger)

    land_row(1, "100")
    tell(1)
    query = start({"processingTime": "0 seconds"})
    query.processAllAvailable()
    land_row(2, "300")
    tell(2)
    query.processAllAvailable()
    query.stop()
    land_row(3, "500")
    tell(3)
    start().awaitTermination()
    means = {r["ingest_date"].day: r["avg_price"] for r in read_location(spark, loc).collect()}
    assert means == {1: 100.0, 2: 200.0, 3: 300.0}
