"""Refresh runs: snapshot the landing, store it, compare with the previous snapshot, alert.

``daily_refresh`` is one run for one date. ``refresh_from_partials`` and ``refresh_at_instants`` refresh several dates at
once (the streaming entry points use them per micro-batch); the latter two read
stored partial sums (see ``pricedrift.plans.partials``) instead of the whole
landing history. ``history_replay`` produces what a run per date would have
produced for a whole list of dates, from one landing scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pricedrift.functions.columns import as_date, end_of_day_utc, landed_by, utc_date
from pricedrift.operators.alerts import DEFAULT_LABEL, alert_digest, alert_lines, digest_history
from pricedrift.operators.audit import landing_quarantine, repeated_files
from pricedrift.operators.changes import (
    alert_history,
    date_links,
    snapshot_compare,
    threshold_filter,
    with_pct_change,
)
from pricedrift.operators.snapshots import (
    KEYS,
    daily_snapshot,
    date_before,
    mean_spans,
    snapshots_as_of,
    snapshots_at_from_partials,
    snapshots_from_partials,
)
from pricedrift.sources.outbox import Outbox
from pricedrift.sources.summary_store import (
    checkpointed,
    clear_partitions,
    read_location,
    read_stored,
    replace_dates,
    snapshot_replace,
)
from pricedrift.plans.partials import extend_day_partials, read_day_partials
from pricedrift.sources.tables import csv_landing

Publisher = Callable[[str, str, int], None]


def compare_with_previous(summary: DataFrame, run_date: dt.date | str, keys=KEYS) -> DataFrame:
    """The stored snapshot of ``run_date`` compared with the latest earlier one.

    Output: ``keys``, avg_price, prev_avg_price, pct_change. Without an earlier
    snapshot every row has a NULL change.
    """
    day = F.lit(as_date(run_date))
    cur = summary.where(F.col("ingest_date") == day)
    prev = summary.where(F.col("ingest_date") == date_before(summary, day))
    return with_pct_change(snapshot_compare(cur, prev, keys))


def publish_digest(alerts: DataFrame, run_date, threshold_pct: float, label: str, publish: Publisher) -> int:
    """Build the run's digest and hand it to ``publish``; returns the alert count.

    The digest is at most one row, so fetching it is the only driver-side step.
    """
    return sum(r["affected"] for r in send(alert_digest(alert_lines(alerts), run_date, threshold_pct, label), publish))


def send(digests: DataFrame, publish: Publisher) -> list[Row]:
    """Hand each digest (at most one per date) to ``publish``; returns those sent."""
    rows = digests.collect()
    for row in rows:
        publish(row["subject"], row["message"], row["affected"])
    return rows


def publish_digests(alerts: DataFrame, threshold_pct: float, label: str, publish: Publisher) -> int:
    """Send one digest per date of ``alerts`` (which carry ingest_date), or per run if they carry run_at; returns how many were sent.

    An outbox takes all digests in one write. Otherwise each is one row that reaches the driver.
    """
    per = [c for c in ("ingest_date", "run_at") if c in alerts.columns]
    digests = digest_history(alerts, threshold_pct, label, per=per)
    if isinstance(publish, Outbox):
        publish.put(digests)
        return alerts.select(*per).distinct().count()
    return len(send(digests.orderBy(*per), publish))


QUARANTINE_COLUMNS = (
    "object_key string, landed_at timestamp, make string, country string, price string, reason string"
)


def read_quarantine(spark: SparkSession, location: str) -> DataFrame:
    """The rows set aside by ``write_quarantine``, with their UTC landing date ``landed_on``."""
    return read_stored(spark, location, f"{QUARANTINE_COLUMNS}, landed_on date")


def write_quarantine(landing_rows: DataFrame, location: str, run_date: dt.date | str | None = None) -> None:
    """Set aside the landed rows that snapshots cannot use, each row once, by landing date.

    With ``run_date``, rows landed by it are covered, and only those landed from
    the last stored date on are read; that date is replaced, since more rows may
    have landed on it. Without, all rows are read and their dates replaced.
    """
    spark = landing_rows.sparkSession
    last = None
    if run_date is not None:
        day = as_date(run_date)
        landing_rows = landing_rows.where(landed_by("landed_at", day))
        stored = read_quarantine(spark, location).where(F.col("landed_on") <= F.lit(day))
        last = stored.agg(F.max("landed_on")).first()[0]
        if last:
            landing_rows = landing_rows.where(~landed_by("landed_at", last - dt.timedelta(days=1)))
    bad = landing_quarantine(landing_rows).withColumn("landed_on", utc_date("landed_at"))
    (
        bad.hint("rebalance", "landed_on")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("landed_on")
        .parquet(location)
    )
    if last and bad.where(F.col("landed_on") == F.lit(last)).isEmpty():
        clear_partitions(spark, location, QUARANTINE_COLUMNS, "landed_on", [last])


def daily_refresh(
    landing_rows: DataFrame,
    location: str,
    run_date: dt.date | str,
    threshold_pct: float = 10.0,
    table: str | None = None,
    database: str | None = None,
    label: str = DEFAULT_LABEL,
    publish: Publisher | None = None,
    quarantine_location: str | None = None,
    partials_location: str | None = None,
) -> DataFrame:
    """One batch run for ``run_date``; returns its alerts.

    1. Mean price per (make, country) over every CSV row landed by the date.
    2. Replace that date in the summary folder (created if absent); other dates
       are untouched, a failed write keeps the old partition, an empty snapshot
       leaves the date empty.
    3. Compare with the latest earlier stored date; keep changes reaching the
       threshold. No earlier date means no alerts.
    4. If ``publish`` is given and there are alerts, send the digest. Reruns
       send again; consumers can deduplicate on date and keys.

    ``landing_rows`` are raw landed rows (object_key, landed_at, make, country,
    price text). The returned alerts are checkpointed, so later writes to the
    summary do not change them.

    With ``partials_location``, days before ``run_date`` come from the store of
    closed-day partial sums (extended as needed, see ``extend_day_partials``)
    and only rows landed on ``run_date`` itself are read raw, so a nightly run
    no longer rescans the landing history.
    """
    spark = landing_rows.sparkSession
    day = as_date(run_date)
    snapshot = snapshot_for(landing_rows, day, partials_location)
    snapshot_replace(snapshot, location, day, table=table, database=database)
    if quarantine_location:
        write_quarantine(landing_rows, quarantine_location, day)
    summary = read_location(spark, location)
    alerts = checkpointed(threshold_filter(compare_with_previous(summary, day), threshold_pct))
    if publish is not None:
        publish_digest(alerts, day, threshold_pct, label, publish)
    return alerts


def snapshot_for(landing_rows: DataFrame, day: dt.date, partials_location: str | None = None) -> DataFrame:
    """The snapshot as of ``day``: from all landing rows, or from closed-day partials plus that day's rows."""
    landing = csv_landing(landing_rows)
    if not partials_location:
        return daily_snapshot(landing, day)
    spark = landing_rows.sparkSession
    extend_day_partials(landing_rows, partials_location, day - dt.timedelta(days=1))
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    stored = read_day_partials(spark, partials_location).where(F.col("_day") < F.lit(start))
    last_instant = end_of_day_utc(day) - dt.timedelta(microseconds=1)
    return snapshots_at_from_partials(stored, landing, {day: last_instant})


def backfill_summary(landing_rows: DataFrame, location: str, dates: Sequence[dt.date | str]) -> DataFrame:
    """Rebuild the cumulative snapshots of ``dates`` and replace exactly those dates.

    One landing scan and one write for all dates; each date's rows go to one
    task so every partition gets one file. A requested date with no rows
    landed by it is left empty. Returns the snapshots as stored.
    """
    spark = landing_rows.sparkSession
    wanted = sorted({as_date(d) for d in dates})
    replace_exactly(checkpointed(snapshots_as_of(csv_landing(landing_rows), wanted)), wanted, location)
    return read_location(spark, location).where(F.col("ingest_date").isin(wanted))


def repair_summary(landing_rows: DataFrame, location: str) -> list[dt.date]:
    """Rebuild from the landing each stored date on which a (make, country) pair has several rows.

    A run that failed to remove an earlier run's files leaves such repeats. Only
    these dates are rewritten, swapped at commit, so a failed repair keeps the
    old rows; a second repair finds nothing to do. A date before any landed row
    stays as it is. Returns the damaged dates.
    """
    stored = read_location(landing_rows.sparkSession, location).where(F.col("ingest_date").isNotNull())
    repeated = stored.groupBy("ingest_date", *KEYS).count().where("count > 1")
    damaged = sorted(r["ingest_date"] for r in repeated.select("ingest_date").distinct().collect())
    if damaged:
        replace_dates(snapshots_as_of(csv_landing(landing_rows), damaged).repartition("ingest_date"), location)
    return damaged


def withdraw_reuploads(landing_rows: DataFrame, location: str, withdrawn_location: str) -> DataFrame:
    """Rebuild the stored dates on which re-uploaded CSV files counted a second time, without those files.

    ``landing_rows`` are whole rows as uploaded. The withdrawn files, each with
    the file it copies, are stored in the new folder ``withdrawn_location`` and
    returned; the landing itself isn't touched. Stored dates before the first
    withdrawn file landed keep their rows. The others are swapped at commit, so a
    failed run keeps the old rows and can be repeated with another folder.
    """
    spark = landing_rows.sparkSession
    repeated_files(landing_rows).write.parquet(withdrawn_location)
    withdrawn = spark.read.parquet(withdrawn_location)
    first = withdrawn.agg(F.min(utc_date("landed_at")).alias("day")).first()["day"]
    if first is not None:
        stored = read_location(spark, location).where(F.col("ingest_date") >= F.lit(first))
        affected = sorted(r["ingest_date"] for r in stored.select("ingest_date").distinct().collect())
        if affected:
            staying = landing_rows.join(withdrawn, ["object_key", "landed_at"], "left_anti")
            replace_exactly(checkpointed(snapshots_as_of(csv_landing(staying), affected)), affected, location)
    return withdrawn


def replace_exactly(snaps: DataFrame, wanted: list[dt.date], location: str) -> set[dt.date]:
    """Make each of ``wanted`` hold exactly its rows of ``snaps`` (none if it has none).

    ``snaps`` should be materialized (it is read twice). Returns the dates
    that received rows.
    """
    spark = snaps.sparkSession
    present = {r["ingest_date"] for r in snaps.select("ingest_date").distinct().collect()}
    if present:
        replace_dates(snaps.repartition("ingest_date"), location)
    missing = [d for d in wanted if d not in present]
    if missing:
        stored = read_location(spark, location).where(F.col("ingest_date").isin(missing))
        stale = sorted(r["ingest_date"] for r in stored.select("ingest_date").distinct().collect())
        clear_partitions(spark, location, "make string, country string, avg_price double", "ingest_date", stale)
    return present


def _store_and_alert(snaps: DataFrame, wanted: list[dt.date], location: str, threshold_pct: float) -> DataFrame:
    """Replace ``wanted`` dates with ``snaps`` and return their alerts (with ingest_date)."""
    spark = snaps.sparkSession
    replace_exactly(checkpointed(snaps), wanted, location)
    summary = read_location(spark, location)
    alerts = alert_history(summary, threshold_pct, only_dates=wanted).select(
        "ingest_date", "make", "country", "avg_price", "prev_avg_price", "pct_change"
    )
    return checkpointed(alerts)


def refresh_from_partials(
    partials: DataFrame, location: str, dates: Sequence[dt.date | str], threshold_pct: float = 10.0
) -> DataFrame:
    """Refresh several dates at once from stored landing partials; return their alerts with ingest_date.

    ``partials`` holds ``landing_partials`` rows (possibly several per group and
    day, from different loads); reading them costs groups times days, however
    large the landing data is.
    """
    wanted = sorted({as_date(d) for d in dates})
    if not wanted:
        raise ValueError("at least one date is needed")
    return _store_and_alert(snapshots_from_partials(partials, wanted), wanted, location, threshold_pct)


def refresh_at_instants(
    landing_rows: DataFrame,
    location: str,
    runs: DataFrame,
    partials_location: str,
    threshold_pct: float = 10.0,
) -> DataFrame:
    """One run per instant (``run_at``) of ``runs``, all at once, reading only what landed recently; returns the alerts of every run.

    A run belongs to its instant's UTC date. The summary keeps the last run of
    each date, with which runs of later dates are compared. Days before the
    earliest run's day come from the day-partials store (extended first,
    scanning only days it does not cover yet); rows from that day on are read
    raw. Output: ingest_date, run_at, make, country, avg_price, prev_avg_price,
    pct_change.

    A group's mean is compared once per date and change, not once per run; only
    what reaches the threshold is then matched with the runs it was seen by.
    """
    spark = landing_rows.sparkSession
    columns = ["ingest_date", "run_at", *KEYS, "avg_price", "prev_avg_price", "pct_change"]
    runs = checkpointed(runs.where("run_at IS NOT NULL").select(utc_date("run_at").alias("ingest_date"), "run_at").distinct())
    last_runs = runs.groupBy("ingest_date").agg(F.max("run_at").alias("last_run"))
    days = sorted(r["ingest_date"] for r in last_runs.select("ingest_date").collect())  # no more than the calendar has
    if not days:
        nothing = read_location(spark, location).limit(0).withColumns({c: F.lit(None).cast("double") for c in columns[-2:]})
        return nothing.withColumn("run_at", F.lit(None).cast("timestamp")).select(*columns)
    first = days[0]
    extend_day_partials(landing_rows, partials_location, first - dt.timedelta(days=1))
    start = dt.datetime(first.year, first.month, first.day, tzinfo=dt.timezone.utc)
    stored = read_day_partials(spark, partials_location).where(F.col("_day") < F.lit(start))
    spans = mean_spans(stored, csv_landing(landing_rows).where(landed_by("landed_at", days[-1])), start)
    spans = spans.where(F.col("until").isNull() | (F.col("until") > F.lit(start)))
    ending = F.coalesce(utc_date(F.col("until") - F.expr("INTERVAL 1 MICROSECOND")), F.lit(days[-1]))
    dates = F.sequence(F.greatest(utc_date("since"), F.lit(first)), ending)
    spans = checkpointed(spans.withColumn("ingest_date", F.explode(dates)).join(last_runs, "ingest_date"))

    within = lambda instant: (F.col("since") <= F.col(instant)) & (F.col("until").isNull() | (F.col(instant) < F.col("until")))
    replace_exactly(spans.where(within("last_run")).select(*KEYS, "avg_price", "ingest_date"), days, location)
    summary = read_location(spark, location)
    before = summary.select(F.col("ingest_date").alias("prev_day"), *KEYS, F.col("avg_price").alias("prev_avg_price"))
    compared = spans.join(date_links(summary), "ingest_date").join(before, ["prev_day", *KEYS])
    moved = threshold_filter(with_pct_change(compared), threshold_pct)
    return checkpointed(moved.join(runs, "ingest_date").where(within("run_at")).select(*columns))


def history_replay(
    landing_rows: DataFrame,
    location: str,
    dates: Sequence[dt.date | str],
    threshold_pct: float = 10.0,
) -> DataFrame:
    """The alerts a daily refresh on each of ``dates``, in order, would have raised.

    Equivalent to running ``daily_refresh`` date by date from the folder's
    current contents, because each run only adds its own date and compares it
    with the latest earlier stored date. Output: run_date, make, country,
    avg_price, prev_avg_price, pct_change.
    """
    spark = landing_rows.sparkSession
    backfill_summary(landing_rows, location, dates)
    summary = read_location(spark, location)
    wanted = [as_date(d) for d in dates]
    return (
        alert_history(summary, threshold_pct)
        .where(F.col("ingest_date").isin(wanted))
        .select(
            F.col("ingest_date").alias("run_date"),
            "make",
            "country",
            "avg_price",
            "prev_avg_price",
            "pct_change",
        )
    )


def price_moves(
    landing: DataFrame,
    current_date: dt.date | str,
    baseline_date: dt.date | str,
    threshold_pct: float = 10.0,
    keys: Sequence[str] = KEYS,
    value: str = "price",
    landed_col: str = "landed_at",
) -> DataFrame:
    """Groups whose cumulative mean moved by at least the threshold between two dates.

    Both snapshots come from one scan and one aggregation: every row landed by
    the current date feeds the current mean, and the rows landed by the
    baseline date also feed the baseline mean through a conditional average.
    No join is needed. Only groups present in both snapshots with non-NULL keys
    are compared, as an equi-join on the keys would. ``landing`` has parsed
    columns: ``keys``, ``value`` (double) and ``landed_col`` (timestamp).
    Output: ``keys``, avg_price, prev_avg_price, pct_change.
    """
    cur_day, base_day = as_date(current_date), as_date(baseline_date)
    in_base = landed_by(landed_col, base_day)
    agg = (
        landing.where(landed_by(landed_col, cur_day))
        .groupBy(*keys)
        .agg(
            F.avg(value).alias("avg_price"),
            F.avg(F.when(in_base, F.col(value))).alias("prev_avg_price"),
            F.count_if(in_base).alias("_base_rows"),
        )
    )
    both = agg.where(F.col("_base_rows") > 0)
    for k in keys:
        both = both.where(F.col(k).isNotNull())
    return threshold_filter(with_pct_change(both.select(*keys, "avg_price", "prev_avg_price")), threshold_pct)
