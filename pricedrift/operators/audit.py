"""Data-quality reports on the landing rows and the stored summary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricedrift.functions.columns import has_price_text, is_csv_key, price_value, utc_date
from pricedrift.operators.snapshots import KEYS


def summary_audit(summary: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Per stored date: rows, distinct groups, repeated keys, NULL keys and unusable averages.

    Groups count NULL as a value. Two aggregation steps: per (date, keys) first,
    which also folds the row-level counters, then per date.
    """
    avg = F.col("avg_price")
    any_null_key = F.lit(False)
    for k in keys:
        any_null_key = any_null_key | F.col(k).isNull()
    per_key = summary.groupBy("ingest_date", *keys).agg(
        F.count("*").alias("_rows"),
        F.count_if(any_null_key).alias("_null_key"),
        F.count_if(avg.isNull()).alias("_null_avg"),
        F.count_if(F.isnan(avg)).alias("_nan_avg"),
        F.count_if(avg <= 0).alias("_nonpos"),
    )
    out = per_key.groupBy("ingest_date").agg(
        F.sum("_rows").alias("rows"),
        F.count("*").alias("groups"),
        F.sum("_null_key").alias("null_key_rows"),
        F.sum("_null_avg").alias("null_avg_rows"),
        F.sum("_nan_avg").alias("nan_avg_rows"),
        F.sum("_nonpos").alias("nonpositive_avg_rows"),
    )
    return out.select(
        "ingest_date",
        F.col("rows").cast("bigint"),
        F.col("groups").cast("bigint"),
        (F.col("rows") - F.col("groups")).cast("bigint").alias("repeated_keys"),
        *[F.col(c).cast("bigint") for c in ("null_key_rows", "null_avg_rows", "nan_avg_rows", "nonpositive_avg_rows")],
    )


def _keyed(keys: Sequence[str]):
    ok = F.lit(True)
    for k in keys:
        ok = ok & F.col(k).isNotNull() & (F.col(k) != "")
    return ok


def landing_audit(rows: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Per landed object: is_csv, landed_at, data_rows, priced_rows, keyed_rows.

    Computed for every object, CSV or not, from the raw text columns. One
    aggregation on object_key with map-side combine, so a huge object costs one
    partial row per task.
    """
    return rows.groupBy("object_key").agg(
        F.max("landed_at").alias("landed_at"),
        F.count("*").alias("data_rows"),
        F.count(price_value("price")).alias("priced_rows"),
        F.count_if(_keyed(keys)).alias("keyed_rows"),
    ).select(
        "object_key",
        is_csv_key("object_key").alias("is_csv"),
        "landed_at",
        F.col("data_rows").cast("bigint"),
        F.col("priced_rows").cast("bigint"),
        F.col("keyed_rows").cast("bigint"),
    )


def landing_quarantine(rows: DataFrame) -> DataFrame:
    """CSV landing rows the snapshot cannot use fully, each with its first failing reason.

    Reasons, in order: missing_make, missing_country, missing_price (NULL or
    blank), bad_price (not a plain number). Clean rows are absent; columns are
    kept exactly as landed. A narrow filter: no shuffle.
    """
    make, country, price = F.col("make"), F.col("country"), F.col("price")
    reason = (
        F.when(make.isNull() | (make == ""), F.lit("missing_make"))
        .when(country.isNull() | (country == ""), F.lit("missing_country"))
        .when(price.isNull() | ~has_price_text(price), F.lit("missing_price"))
        .when(price_value(price).isNull(), F.lit("bad_price"))
    )
    return (
        rows.where(is_csv_key("object_key"))
        .select("object_key", "landed_at", "make", "country", "price", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


# A landing key names its export date as .../YYYY/MM/DD/... (e.g. incoming/2025/03/14/<dealer>/...).
KEY_DATE = r"(?:^|/)([0-9]{4})/([0-9]{2})/([0-9]{2})/"


def dealer_volume(rows: DataFrame) -> DataFrame:
    """Uploads per dealer and UTC landing date, to spot dealers that stop uploading.

    The dealer is the fifth part of an object key such as
    ``incoming/2025/03/14/<dealer>/<file>``, NULL for shorter keys. Output:
    dealer, landed_on, objects, rows and usable_rows (CSV rows with both keys
    and a price). Objects are counted first, so a hot dealer costs one row per
    object and task.
    """
    parts = F.split("object_key", "/", -1)
    filled = lambda c: F.coalesce(F.col(c), F.lit("")) != ""
    usable = is_csv_key("object_key") & filled("make") & filled("country") & price_value("price").isNotNull()
    per_object = rows.groupBy("object_key", utc_date("landed_at").alias("landed_on")).agg(
        F.count("*").alias("rows"), F.count_if(usable).alias("usable_rows")
    )
    per_object = per_object.withColumn("dealer", F.when(F.size(parts) >= 6, F.get(parts, 4)))
    return per_object.groupBy("dealer", "landed_on").agg(
        F.count("*").alias("objects"), F.sum("rows").alias("rows"), F.sum("usable_rows").alias("usable_rows")
    )


def late_landings(rows: DataFrame) -> DataFrame:
    """Per CSV object whose key names an export date: how many days after it the object landed.

    Output: object_key, export_date, landed_on (UTC), lag_days, data_rows.
    A late object changes every snapshot dated between its export date and its
    landing date once those snapshots are recomputed. One aggregation on
    object_key with map-side combine.
    """
    parts = [F.regexp_extract("object_key", KEY_DATE, i) for i in (1, 2, 3)]
    export = F.try_to_date(F.concat_ws("-", *parts), "yyyy-MM-dd")
    per_object = rows.where(is_csv_key("object_key")).groupBy("object_key").agg(
        F.max("landed_at").alias("_landed_at"), F.count("*").alias("data_rows")
    )
    out = per_object.select(
        "object_key",
        export.alias("export_date"),
        utc_date("_landed_at").alias("landed_on"),
        F.col("data_rows").cast("bigint"),
    ).where(F.col("export_date").isNotNull())
    return out.select(
        "object_key",
        "export_date",
        "landed_on",
        F.date_diff("landed_on", "export_date").cast("int").alias("lag_days"),
        "data_rows",
    )


LINE_FIELDS = ("listing_ref", "make", "model", "year", "country", "price", "mileage_km", "notes")


def _line_text(fields) -> Column:
    # NULL and empty text stay distinct, and field borders cannot shift.
    return F.concat_ws("\u0001", *[F.coalesce(F.concat(F.lit("v"), F.col(f)), F.lit("n")) for f in fields])


def duplicate_uploads(rows: DataFrame, fields=LINE_FIELDS) -> DataFrame:
    """CSV objects whose data lines equal an earlier CSV object's lines, as a multiset.

    Output, one row per later copy: object_key, original_key (the earliest
    landed object with the same lines; ties broken by key), landed_at,
    data_rows. The cumulative mean counts such lines once per copy.

    Each object is reduced to an order-free fingerprint (row count plus exact
    decimal sums of two independent 64-bit hashes of its lines) by one
    aggregation with map-side combine, so a huge object never sits in one
    task. Objects are then grouped by fingerprint; no pairs are formed.
    """
    line = _line_text(fields)
    per_object = rows.where(is_csv_key("object_key")).groupBy("object_key").agg(
        F.max("landed_at").alias("landed_at"),
        F.count("*").alias("data_rows"),
        F.sum(F.xxhash64(line).cast("decimal(38,0)")).alias("_h1"),
        F.sum(F.xxhash64(F.lit("salt"), line).cast("decimal(38,0)")).alias("_h2"),
    )
    fp = ["data_rows", "_h1", "_h2"]
    firsts = per_object.groupBy(*fp).agg(
        F.min_by("object_key", F.struct("landed_at", "object_key")).alias("original_key"),
        F.count("*").alias("_copies"),
    ).where(F.col("_copies") > 1)
    return (
        per_object.join(firsts, fp)
        .where(F.col("object_key") != F.col("original_key"))
        .select("object_key", "original_key", "landed_at", F.col("data_rows").cast("bigint"))
    )


def repeated_files(rows: DataFrame, fields=LINE_FIELDS) -> DataFrame:
    """CSV files with the same lines as an earlier one, a file being an object key and the instant it landed.

    Output, one row per later copy: object_key, landed_at, original_key and
    original_landed_at (the earliest file with these lines; ties broken by key).
    Files are compared by row count and sums of two hashes of their lines, so no
    file has to fit into one task and no pairs are formed.
    """
    line = _line_text(fields)
    files = rows.where(is_csv_key("object_key")).groupBy("object_key", "landed_at").agg(
        F.count("*").alias("_rows"),
        F.sum(F.xxhash64(line).cast("decimal(38,0)")).alias("_h1"),
        F.sum(F.xxhash64(F.lit("salt"), line).cast("decimal(38,0)")).alias("_h2"),
    )
    same = ["_rows", "_h1", "_h2"]
    first = files.groupBy(*same).agg(F.min(F.struct("landed_at", "object_key")).alias("_first"), F.count("*").alias("_files"))
    file = F.struct("landed_at", "object_key")
    return files.join(first.where("_files > 1"), same).where(file != F.col("_first")).select(
        "object_key", "landed_at", F.col("_first.object_key").alias("original_key"), F.col("_first.landed_at").alias("original_landed_at")
    )
