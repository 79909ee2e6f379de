"""Column expressions: price parsing, percentage change, formatting, dates, URL decoding."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from pricedrift.functions.columns import (
    amount_text,
    blank_to_null,
    is_csv_key,
    pct_change,
    price_value,
    reaches,
    url_decode_plus,
    utc_date,
)


def test_price_text(spark):
    cases = [
        ("12500", 12500.0), ("12500.00", 12500.0), ("8487.50", 8487.5), ("  5473 ", 5473.0),
        ("-1", -1.0), ("0", 0.0), ("12.5e3", 12500.0), ("31.345E3", 31345.0), ("+7", 7.0),
        ("12.", 12.0), (".5", 0.5),
        ("", None), ("   ", None), (None, None), ("n/a", None), ("POA", None), ("NaN", None),
        ("12,500", None), ("€2445", None), ("1.5d", None), ("0x10", None), ("Infinity", None),
        ("1 000", None),
    ]
    df = spark.createDataFrame(cases, "t string, want double")
    got = df.select("t", price_value("t").alias("v"), "want").collect()
    for r in got:
        assert r["v"] == r["want"], r


def test_keys_and_suffix(spark):
    df = spark.createDataFrame([("", "a.CSV"), (" ", "b.csv.gz"), (None, "c.Csv"), ("BMW", "d.txt")], "k string, key string")
    got = df.select(blank_to_null("k").alias("k"), is_csv_key("key").alias("csv")).collect()
    assert [tuple(r) for r in got] == [(None, True), (" ", False), (None, True), ("BMW", False)]


def test_pct_change_edges(spark):
    # current, baseline, expected change, alerts at 10
    cases = [
        (None, 100.0, None, False),
        (0.0, 100.0, -100.0, True),
        (-50.0, -100.0, -50.0, True),
        (21999.0, 20000.0, 9.99, False),
        (float("nan"), 100.0, float("nan"), False),
        (40.0, 0.0, None, False),
        (90.0, None, None, False),
        (110.0, 100.0, 10.0, True),
        (109996.0, 100000.0, 10.0, True),
        (109994.0, 100000.0, 9.99, False),
    ]
    df = spark.createDataFrame(cases, "cur double, prev double, want double, alert boolean")
    rows = df.select("want", "alert", pct_change("cur", "prev").alias("p")).select(
        "want", "alert", "p", F.coalesce(reaches("p", 10.0), F.lit(False)).alias("hit")
    ).collect()
    for r in rows:
        if r["want"] is None:
            assert r["p"] is None
        elif math.isnan(r["want"]):
            assert math.isnan(r["p"])
        else:
            assert r["p"] == r["want"]
        assert r["hit"] == r["alert"]


def test_amount_text(spark):
    # 9.995 * 100 is 999.4999... in doubles, so it rounds down; 0.125 * 100 is an exact half.
    values = [109996.0, -25.0, 12345678.9, 9.995, 0.125, -0.125, -0.001, 1e20]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(amount_text("x")).collect()]
    assert got == ["109996.00", "-25.00", "12345678.90", "9.99", "0.13", "-0.13", "0.00", "100000000000000000000.00"]


def test_utc_date_ignores_session_zone(spark):
    instant = dt.datetime(2025, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = spark.createDataFrame([(instant,)], "t timestamp").select(utc_date("t")).first()[0]
            assert got == dt.date(2025, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_url_decode(spark):
    cases = [("a+b%2Fc.CSV", "a b/c.CSV"), ("a%2Bb.csv", "a+b.csv"), ("x%2Ecsv", "x.csv"),
             ("100%.csv", "100%.csv"), ("100%.txt", "100%.txt"), ("n.csv.gz", "n.csv.gz"),
             ("Bestand+%C3%9Cbersicht.csv", "Bestand Übersicht.csv"), ("50%+off%2", "50% off%2")]
    df = spark.createDataFrame(cases, "raw string, want string")
    for r in df.select(url_decode_plus("raw").alias("got"), "want").collect():
        assert r["got"] == r["want"]
