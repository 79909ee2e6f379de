"""Upload notifications: decoding the object-store event JSON and choosing triggers.

A notification body looks like
``{"Records":[{"s3":{"bucket":{"name":...},"object":{"key":...}}}]}`` with more
fields beside those; keys are URL-encoded with '+' for space. Everything here
is column expressions over a batch or a stream of notices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricedrift.functions.columns import is_csv_key, url_decode_plus

RECORDS_SCHEMA = (
    "Records array<struct<s3:struct<bucket:struct<name:string>,object:struct<key:string>>>>"
)


# Parse as standard JSON: no single-quoted strings, no NaN or Infinity tokens.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}


def records(payload: str | Column = "payload") -> Column:
    """The ``Records`` array of a payload; NULL for text that is not such JSON."""
    p = F.col(payload) if isinstance(payload, str) else payload
    # The parser ignores text behind a complete value; as the one element of an array it must end there.
    values = F.from_json(F.concat(F.lit("["), p, F.lit("]")), f"array<struct<{RECORDS_SCHEMA.replace(' ', ':', 1)}>>", STRICT_JSON)
    return F.when(F.size(values) == 1, F.get(values, 0).getField("Records"))


def upload_decode(notices: DataFrame, payload: str = "payload") -> DataFrame:
    """Bucket and decoded key of each notice's first record.

    Both are NULL when the payload is not JSON, has no or empty ``Records``, or
    its first record lacks the bucket name or the key (a manual or broken
    delivery). Other records are ignored. Keeps the notice's other columns.
    """
    first = F.get(records(payload), 0).getField("s3")
    bucket = first.getField("bucket").getField("name")
    key = first.getField("object").getField("key")
    complete = bucket.isNotNull() & key.isNotNull()
    others = [c for c in notices.columns if c != payload]
    return notices.select(
        *others,
        F.when(complete, bucket).alias("bucket"),
        F.when(complete, url_decode_plus(key)).alias("key"),
    )


def upload_decode_all(notices: DataFrame, payload: str = "payload") -> DataFrame:
    """One row per record of every notice: record_no (from 1), bucket, key.

    Notices whose payload is not JSON or has no records give no rows; a missing
    bucket or key is NULL on its own.
    """
    others = [c for c in notices.columns if c != payload]
    exploded = notices.select(*others, F.posexplode(records(payload)).alias("_pos", "_rec"))
    s3 = F.col("_rec").getField("s3")
    return exploded.select(
        *others,
        (F.col("_pos") + 1).cast("int").alias("record_no"),
        s3.getField("bucket").getField("name").alias("bucket"),
        url_decode_plus(s3.getField("object").getField("key")).alias("key"),
    )


def triggers_refresh(key: str | Column = "key") -> Column:
    """A CSV key in any letter case, or no key at all (a manual run)."""
    k = F.col(key) if isinstance(key, str) else key
    return k.isNull() | (k == "") | is_csv_key(k)


def upload_filter(decoded: DataFrame) -> DataFrame:
    """Decoded notices that should trigger a refresh."""
    return decoded.where(triggers_refresh("key"))


def upload_filter_any_record(notices: DataFrame, payload: str = "payload") -> DataFrame:
    """Notices that trigger a refresh when any of their records would, not only the first.

    One row per triggering notice with the bucket and key of its first
    triggering record. A notice without records (a manual or broken delivery)
    triggers with NULL bucket and key, as in ``upload_filter``.
    """
    others = [c for c in notices.columns if c != payload]
    recs = notices.select(*others, F.posexplode_outer(records(payload)).alias("_pos", "_rec"))
    s3 = F.col("_rec").getField("s3")
    bucket = s3.getField("bucket").getField("name")
    key = s3.getField("object").getField("key")
    complete = bucket.isNotNull() & key.isNotNull()
    decoded = recs.select(
        *others,
        "_pos",
        F.when(complete, bucket).alias("bucket"),
        F.when(complete, url_decode_plus(key)).alias("key"),
    )
    kept = decoded.where(triggers_refresh("key"))
    first = F.min_by(F.struct("bucket", "key"), F.coalesce(F.col("_pos"), F.lit(-1))).alias("_first")
    return kept.groupBy(*others).agg(first).select(*others, "_first.bucket", "_first.key")
