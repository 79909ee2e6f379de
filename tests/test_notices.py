"""Upload notifications: decoding, all records, and which ones trigger a refresh."""

from __future__ import annotations

import json

from pricedrift.sources.notices import (
    upload_decode,
    upload_decode_all,
    upload_filter,
    upload_filter_any_record,
)


def _payload(*keys, bucket="landing"):
    # Made-up notification bodies in the object store's event layout.
    return json.dumps({"Records": [{"s3": {"bucket": {"name": bucket}, "object": {"key": k}}} for k in keys]})


def test_decode_and_trigger(spark):
    rows = [
        (1, _payload("a+b%2Fc.CSV"), "a b/c.CSV", True),
        (2, _payload("a%2Bb.csv"), "a+b.csv", True),
        (3, _payload("x%2Ecsv"), "x.csv", True),
        (4, _payload("100%.csv"), "100%.csv", True),
        (5, _payload("100%.txt"), "100%.txt", False),
        (6, _payload("n.csv.gz"), "n.csv.gz", False),
        (7, "{}", None, True),
        (8, '{"Records":[]}', None, True),
        (9, json.dumps({"Records": [{"s3": {"object": {"key": "k.csv"}}}]}), None, True),
        (10, json.dumps({"Records": [{"s3": {"bucket": {"name": "b"}}}]}), None, True),
        (11, "ping", None, True),
        (12, "", None, True),
        (13, _payload("notes.txt", "data.csv"), "notes.txt", False),
        (14, _payload("n.csv.bak"), "n.csv.bak", False),
        (15, _payload("noext"), "noext", False),
        (16, _payload("q.csv").replace('"', "'"), None, True),
    ]
    df = spark.createDataFrame([(i, p) for i, p, _, _ in rows], "notice_id long, payload string")
    decoded = {r["notice_id"]: r for r in upload_decode(df).collect()}
    kept = {r["notice_id"] for r in upload_filter(upload_decode(df)).collect()}
    for i, _, key, trig in rows:
        assert decoded[i]["key"] == key, i
        assert (decoded[i]["bucket"] is None) == (key is None), i
        assert (i in kept) == trig, i


def test_decode_all_records(spark):
    df = spark.createDataFrame(
        [(1, _payload("notes.txt", "data.csv")), (2, "{}"), (3, "ping"), (4, _payload("x+y.csv"))],
        "notice_id long, payload string",
    )
    got = sorted(tuple(r) for r in upload_decode_all(df).select("notice_id", "record_no", "bucket", "key").collect())
    assert got == [(1, 1, "landing", "notes.txt"), (1, 2, "landing", "data.csv"), (4, 1, "landing", "x y.csv")]


def test_any_record_mode(spark):
    df = spark.createDataFrame(
        [(1, _payload("notes.txt", "data.csv")), (2, "{}"), (3, _payload("a.txt")), (4, _payload("x.csv", "y.csv"))],
        "notice_id long, payload string",
    )
    got = sorted(tuple(r) for r in upload_filter_any_record(df).select("notice_id", "bucket", "key").collect())
    assert got == [(1, "landing", "data.csv"), (2, None, None), (4, "landing", "x.csv")]


def test_text_behind_the_json_value_is_refused(spark):
    # Made-up notification bodies.
    body = '{"Records":[{"s3":{"bucket":{"name":"b"},"object":{"key":"a.csv"}}}]}'
    rows = [(1, f" {body}\n"), (2, f"{body} garbage"), (3, f"{body}{body}"), (4, f"{body},{body}")]
    decoded = upload_decode(spark.createDataFrame(rows, "notice_id long, payload string")).orderBy("notice_id").collect()
    assert [r.key for r in decoded] == ["a.csv", None, None, None]
