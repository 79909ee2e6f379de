"""Readers for the tracker's stored tables.

A *tables folder* holds one Parquet dataset per table, named ``<table>.parquet``:
``listing_rows`` (landed CSV lines, one row per data line, fields kept as text),
``upload_notices`` (upload notifications as received) and ``price_summary``
(the curated snapshot history). Each reader selects only the columns the jobs
use, so the scan never reads the wide free-text columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricedrift.functions.columns import blank_to_null, is_csv_key, price_value

LANDING_COLUMNS = ("object_key", "landed_at", "make", "country", "price")
SUMMARY_SCHEMA = "make string, country string, avg_price double, ingest_date date"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_listing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw landed rows with the five columns the jobs use, text as uploaded."""
    return spark.read.parquet(table_path(tables_dir, "listing_rows")).select(*LANDING_COLUMNS)


def read_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "upload_notices")).select(
        "notice_id", "received_at", "payload"
    )


def read_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored snapshot history: make, country, avg_price, ingest_date."""
    return spark.read.parquet(table_path(tables_dir, "price_summary")).select(
        "make", "country", "avg_price", "ingest_date"
    )


def csv_landing(rows: DataFrame) -> DataFrame:
    """Landed rows as the snapshot sees them.

    Keeps only objects whose key ends in '.csv' (any case), turns empty keys into
    NULL and parses the price text (NULL when not a plain number). Output columns:
    object_key, landed_at, make, country, price (double).
    """
    return rows.where(is_csv_key("object_key")).select(
        "object_key",
        "landed_at",
        blank_to_null("make").alias("make"),
        blank_to_null("country").alias("country"),
        price_value("price").alias("price"),
    )
