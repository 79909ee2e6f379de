"""Ready-to-run jobs over a tables folder, each taking ``(spark, tables_dir)``.

The folder holds ``listing_rows``, ``upload_notices`` and ``price_summary`` as
Parquet (see ``pricedrift.sources.tables``). Every job reads whole tables and
returns a lazy DataFrame; the caller decides whether to show, write or collect
it. Defaults are the standard configuration: the nightly report date below, a
10 % alert threshold and weekly replays from the first full week of data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pricedrift.operators import alerts as alerts_ops
from pricedrift.operators import audit, changes, levels, schedule, snapshots, trends
from pricedrift.plans import refresh
from pricedrift.sources import listings, notices, tables
from pricedrift.sources.outbox import outbox
from pricedrift.sources.summary_store import fresh_location

# Standard alert threshold.
THRESHOLD_PCT = 10.0


def _landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.csv_landing(tables.read_listing_rows(spark, tables_dir))


# --- snapshots ---------------------------------------------------------------


def daily_snapshot_job(spark: SparkSession, tables_dir: str, run_date: dt.date) -> DataFrame:
    """Mean price per (make, country) over all CSV rows landed by ``run_date``."""
    return snapshots.daily_snapshot(_landing(spark, tables_dir), run_date)


def snapshot_backfill_job(
    spark: SparkSession,
    tables_dir: str,
    first: dt.date,
    last: dt.date,
    location: str | None = None,
) -> DataFrame:
    """Cumulative snapshots for every 7th day from ``first`` to ``last``, one scan.

    They replace exactly these dates of the summary at ``location``, by default a
    new folder under the session's shared work folder, and are returned as stored.
    """
    where = location or fresh_location(spark, "backfill-summary")
    return refresh.backfill_summary(tables.read_listing_rows(spark, tables_dir), where, snapshots.weekly_dates(first, last))


def previous_snapshot_date_job(spark: SparkSession, tables_dir: str, run_date: dt.date) -> DataFrame:
    """The latest stored snapshot date before ``run_date``."""
    return snapshots.previous_snapshot_date(tables.read_summary(spark, tables_dir), run_date)


def snapshot_scan_job(spark: SparkSession, tables_dir: str, day: dt.date | None = None) -> DataFrame:
    """One stored snapshot, the latest unless ``day`` is given."""
    return snapshots.snapshot_scan(tables.read_summary(spark, tables_dir), day)


# --- the latest comparison -----------------------------------------------------


def snapshot_compare_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest stored snapshot paired with the one before it."""
    cur, prev = changes.latest_pair(tables.read_summary(spark, tables_dir))
    return changes.snapshot_compare(cur, prev)


def pct_change_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest comparison with the rounded percentage change."""
    return changes.latest_changes(tables.read_summary(spark, tables_dir))


def threshold_filter_job(spark: SparkSession, tables_dir: str, threshold_pct: float = THRESHOLD_PCT) -> DataFrame:
    """The latest comparison's alerts."""
    return changes.threshold_filter(changes.latest_changes(tables.read_summary(spark, tables_dir)), threshold_pct)


def alert_lines_job(spark: SparkSession, tables_dir: str, threshold_pct: float = THRESHOLD_PCT) -> DataFrame:
    """Text lines of the latest comparison's alerts."""
    return alerts_ops.alert_lines(threshold_filter_job(spark, tables_dir, threshold_pct))


def alert_digest_job(
    spark: SparkSession, tables_dir: str, threshold_pct: float = THRESHOLD_PCT, outbox_location: str | None = None
) -> DataFrame:
    """Send the digest message of the latest stored date and return it; without alerts nothing is sent.

    It is sent once per call to the outbox at ``outbox_location``, by default a
    new folder under the session's shared work folder.
    """
    summary = tables.read_summary(spark, tables_dir)
    lines = alerts_ops.alert_lines(changes.threshold_filter(changes.latest_changes(summary), threshold_pct))
    digest = alerts_ops.alert_digest(lines, snapshots.latest_date(summary), threshold_pct)
    sent = refresh.send(digest, outbox(spark, outbox_location or fresh_location(spark, "outbox")))
    return spark.createDataFrame(sent, digest.schema)


# --- the whole history -------------------------------------------------------


def change_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored snapshot compared with its predecessor."""
    return changes.change_history(tables.read_summary(spark, tables_dir))


def alert_history_job(spark: SparkSession, tables_dir: str, threshold_pct: float = THRESHOLD_PCT) -> DataFrame:
    """Every alert the stored history would have raised."""
    return changes.alert_history(tables.read_summary(spark, tables_dir), threshold_pct)


def digest_history_job(spark: SparkSession, tables_dir: str, threshold_pct: float = THRESHOLD_PCT) -> DataFrame:
    """The digest each stored date would have produced."""
    return alerts_ops.digest_history(alert_history_job(spark, tables_dir, threshold_pct), threshold_pct)


def group_churn_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored date: matched, new and vanished groups."""
    return changes.group_churn(tables.read_summary(spark, tables_dir))


def threshold_sweep_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert counts of the whole history at several thresholds."""
    return changes.threshold_sweep(change_history_job(spark, tables_dir))


def summary_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored date: repeated keys, NULL keys and unusable averages."""
    return audit.summary_audit(tables.read_summary(spark, tables_dir))


def snapshot_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored date: stored means against a recomputation from the landing rows.

    All stored dates are recomputed from one landing scan.
    """
    summary = tables.read_summary(spark, tables_dir)
    days = [r["ingest_date"] for r in summary.select("ingest_date").distinct().collect()]
    recomputed = snapshots.snapshots_as_of(_landing(spark, tables_dir), days)
    return changes.snapshot_drift(summary, recomputed)


def restated_alerts_job(spark: SparkSession, tables_dir: str, threshold_pct: float = THRESHOLD_PCT) -> DataFrame:
    """Alerts that would appear, vanish or change if every stored date counted its late rows."""
    return trends.restated_alerts(tables.read_summary(spark, tables_dir), _landing(spark, tables_dir), threshold_pct)


def alert_causes_job(
    spark: SparkSession,
    tables_dir: str,
    first: dt.date,
    last: dt.date,
    threshold_pct: float = THRESHOLD_PCT,
) -> DataFrame:
    """The uploads behind every alert of weekly refreshes, and the change without each of them."""
    return trends.alert_causes(_landing(spark, tables_dir), snapshots.weekly_dates(first, last), threshold_pct)


def monthly_price_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price of each month's own listings against the month before."""
    return trends.monthly_price_trend(_landing(spark, tables_dir))


def price_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly price level per (make, country) against comparable cars."""
    return levels.price_index(spark.read.parquet(tables.table_path(tables_dir, "listing_rows")))


def spelling_merge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price per (make, country), whatever the spelling."""
    return levels.spelling_merge(_landing(spark, tables_dir))


# --- landing and notifications -------------------------------------------------


def landing_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed object: CSV or not, and how many of its rows are usable."""
    return audit.landing_audit(tables.read_listing_rows(spark, tables_dir))


def landing_quarantine_job(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Set aside the CSV landing rows the snapshot cannot use fully, with the first reason, and return them as stored.

    They are written to ``location``, by default a new folder under the session's shared work folder.
    """
    where = location or fresh_location(spark, "quarantine")
    refresh.write_quarantine(tables.read_listing_rows(spark, tables_dir), where)
    return refresh.read_quarantine(spark, where).drop("landed_on")


def dealer_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dealer and landing date: objects, rows and usable rows uploaded."""
    return audit.dealer_volume(tables.read_listing_rows(spark, tables_dir))


def late_landings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per CSV object: export date named in its key, landing date and the lag between them."""
    return audit.late_landings(tables.read_listing_rows(spark, tables_dir))


def duplicate_uploads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed objects whose lines repeat an earlier object's lines."""
    rows = spark.read.parquet(tables.table_path(tables_dir, "listing_rows"))
    return audit.duplicate_uploads(rows)


def upload_decode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bucket and decoded key of each notification's first record."""
    return notices.upload_decode(tables.read_notices(spark, tables_dir)).select("notice_id", "bucket", "key")


def upload_decode_all_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bucket and decoded key of every record of every notification."""
    return notices.upload_decode_all(tables.read_notices(spark, tables_dir)).select(
        "notice_id", "record_no", "bucket", "key"
    )


def upload_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notifications that trigger a refresh."""
    decoded = notices.upload_decode(tables.read_notices(spark, tables_dir))
    return notices.upload_filter(decoded).select("notice_id", "received_at", "bucket", "key")


def run_schedule_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC date: how many refreshes the notifications trigger and the last one's instant."""
    return schedule.run_schedule(upload_filter_job(spark, tables_dir))


def upload_freshness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed CSV object: its notifications and the wait for the first refresh that counted it."""
    return schedule.upload_freshness(tables.read_listing_rows(spark, tables_dir), upload_filter_job(spark, tables_dir))


# --- replays that write a summary ----------------------------------------------


def history_replay_job(
    spark: SparkSession,
    tables_dir: str,
    first: dt.date,
    last: dt.date,
    threshold_pct: float = THRESHOLD_PCT,
    location: str | None = None,
) -> DataFrame:
    """Weekly refreshes from an empty summary, with every run's alerts.

    The summary is written to ``location``, by default a new folder under the
    session's shared work folder (``spark.checkpoint.dir``).
    """
    where = location or fresh_location(spark, "replay-summary")
    rows = tables.read_listing_rows(spark, tables_dir)
    return refresh.history_replay(rows, where, snapshots.weekly_dates(first, last), threshold_pct)


def listings_load_job(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """The listings table after a load of everything that has landed, stored at ``location`` (a new folder by default)."""
    where = location or fresh_location(spark, "listings")
    listings.load_listings(spark, lambda: spark.read.parquet(tables.table_path(tables_dir, "listing_rows")), where)
    return listings.read_listings(spark, where)
