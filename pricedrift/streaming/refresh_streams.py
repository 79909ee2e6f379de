"""Structured Streaming entry points: refresh as uploads arrive.

Three ways to drive the refresh:

* ``arrival_refresh`` watches the landing rows themselves; every CSV object
  that lands triggers the refresh of its UTC landing date. It is incremental:
  new rows are folded into stored per-day partial sums, and snapshots are
  computed from those, never by rescanning the landing data.
* ``object_refresh`` watches the landing folder for objects instead of rows, so a
  file with nothing but a header line triggers its date's refresh too.
* ``notice_refresh`` watches upload notifications, the way an object store
  announces uploads; a notice naming a CSV key, or no key, triggers a refresh
  as of its arrival instant. A notice carries no rows, so closed landing days
  are folded once into stored per-day partial sums and each micro-batch reads
  raw only the rows landed since its earliest run date.

A snapshot is cumulative: it covers everything landed by its date, never the
new file alone. Replacing a date is idempotent, so a replayed micro-batch
leaves the same table; alerts are delivered at least once. Progress lives in
the checkpoint location, so a restarted query skips committed input and loses
none.

``running_snapshot`` keeps the mean per group current without any rescan, as a
stateful streaming aggregation; it suits append-only landing data.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricedrift.functions.columns import is_csv_key, utc_date
from pricedrift.operators.alerts import DEFAULT_LABEL
from pricedrift.operators.snapshots import KEYS
from pricedrift.plans.partials import read_partials, store_partials
from pricedrift.plans.refresh import Publisher, publish_digests, refresh_at_instants, refresh_from_partials
from pricedrift.sources.landing import rows_of
from pricedrift.sources.notices import upload_decode, upload_filter
from pricedrift.sources.summary_store import clear_partitions, read_stored, temporary_tables, work_table
from pricedrift.sources.tables import csv_landing

ALERT_COLUMNS = "make string, country string, avg_price double, prev_avg_price double, pct_change double"

AlertSink = Callable[[DataFrame, int], None]


def _start(stream: DataFrame, fn, checkpoint: str, trigger: dict | None, name: str | None) -> StreamingQuery:
    w = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    w = w.trigger(**(trigger or {"availableNow": True}))
    return w.start()


def _store_alerts(alerts: DataFrame, alerts_location: str | None, refreshed) -> None:
    """Make each refreshed date's alert partition hold exactly its new alerts.

    Dates with alerts are replaced by dynamic overwrite; refreshed dates that no
    longer alert are emptied, so no stale alert survives a later refresh.
    """
    if not alerts_location:
        return
    spark = alerts.sparkSession
    alerting = {r["ingest_date"] for r in alerts.select("ingest_date").distinct().collect()}
    if alerting:
        (
            alerts.repartition("ingest_date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("ingest_date")
            .parquet(alerts_location)
        )
    quiet = [d for d in refreshed if d not in alerting]
    if quiet:
        stored = read_alerts(spark, alerts_location).where(F.col("ingest_date").isin(quiet))
        stale = sorted(r["ingest_date"] for r in stored.select("ingest_date").distinct().collect())
        clear_partitions(spark, alerts_location, ALERT_COLUMNS, "ingest_date", stale)


def read_alerts(spark, location: str) -> DataFrame:
    """The stored alerts of the streaming refreshes; empty (with schema) when there are none."""
    return read_stored(spark, location, f"{ALERT_COLUMNS}, ingest_date date").select("ingest_date", "make", "country", "avg_price", "prev_avg_price", "pct_change")


def read_run_alerts(spark, location: str) -> DataFrame:
    """The stored alerts of every run of ``notice_refresh``; empty (with schema) when there are none."""
    stored = read_stored(spark, location, f"ingest_date date, run_at timestamp, {ALERT_COLUMNS}, batch_id bigint")
    return stored.select("ingest_date", "run_at", "make", "country", "avg_price", "prev_avg_price", "pct_change")


def _deliver(alerts, epoch_id, threshold_pct, on_alerts, publish, label) -> None:
    """Hand a micro-batch's alerts on and publish one digest per date or run.

    The alerts can be read until the micro-batch ends, not later.

    Runs after the summary is written, so a failure here replays the batch:
    delivery is at least once.
    """
    if on_alerts is not None:
        on_alerts(alerts, epoch_id)
    if publish is not None:
        publish_digests(alerts, threshold_pct, label, publish)


def arrival_refresh(
    rows_stream: DataFrame,
    location: str,
    checkpoint: str,
    partials_location: str,
    threshold_pct: float = 10.0,
    alerts_location: str | None = None,
    on_alerts: AlertSink | None = None,
    publish: Publisher | None = None,
    label: str = DEFAULT_LABEL,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Refresh the UTC landing date of every CSV row that arrives on ``rows_stream``.

    Incremental: each micro-batch reduces only its own new rows to per-group,
    per-landing-day partial sums and stores them in ``partials_location`` under
    the batch id (a replayed batch replaces its own partials, never adds them
    twice). The earliest touched date and every later landing date, whose means
    include it, are then recomputed from all stored partials, so an object that
    arrives late corrects the dates after it too. The partials'
    size grows with groups times days, not with landed rows, so no
    micro-batch rescans the landing data. Dates are replaced in the summary at
    ``location`` and compared with the latest earlier stored date; alerts (with
    ingest_date) go to ``alerts_location``, replacing that date's alerts, and
    to ``on_alerts``.

    ``rows_stream`` carries raw landing rows (object_key, landed_at, make,
    country, price text), for example ``landing_stream`` over the landing
    folder. With ``publish``, each refreshed date with alerts sends its digest.
    Rows that landed before the stream started are brought in once with
    ``store_partials(rows, partials_location, load_id=-1)``. Non-CSV
    objects trigger nothing.
    """
    spark = rows_stream.sparkSession

    def run(batch: DataFrame, epoch_id: int) -> None:
        with temporary_tables(spark):
            days = store_partials(batch, partials_location, epoch_id)
            alerts = _refresh_since(spark, days, partials_location, location, threshold_pct, alerts_location)
            if alerts is not None:
                _deliver(alerts, epoch_id, threshold_pct, on_alerts, publish, label)

    return _start(rows_stream, run, checkpoint, trigger, name)


def _refresh_since(spark, days, partials_location, location, threshold_pct, alerts_location) -> DataFrame | None:
    """Recompute the first of ``days`` and every later landing date from the stored partials; returns their alerts."""
    if not days:
        return None
    stored = read_partials(spark, partials_location)
    since = stored.select(utc_date("_day").alias("day")).where(F.col("day") >= F.lit(days[0])).distinct()
    days = sorted(r["day"] for r in since.collect())
    alerts = refresh_from_partials(stored, location, days, threshold_pct)
    _store_alerts(alerts, alerts_location, days)
    return alerts


def object_refresh(
    objects_stream: DataFrame,
    read_landing: Callable[[], DataFrame],
    location: str,
    checkpoint: str,
    partials_location: str,
    threshold_pct: float = 10.0,
    alerts_location: str | None = None,
    on_alerts: AlertSink | None = None,
    publish: Publisher | None = None,
    label: str = DEFAULT_LABEL,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Refresh the UTC landing date of every CSV object that arrives, even if it holds a header line only.

    ``objects_stream`` carries the objects themselves (object_key, landed_at), for
    example ``landing_objects`` over the landing folder. ``read_landing`` returns the
    landing rows as they are when called; each micro-batch takes from them the rows of
    its own objects, looking only at what landed in the batch's span of time. All else
    is as in ``arrival_refresh``: partial sums are stored under the batch id, so a
    replayed batch counts once, later dates are corrected when an object comes late,
    and progress lies in the checkpoint location. On a date with nothing but empty
    objects the means are those of the day before.
    """
    spark = objects_stream.sparkSession

    def run(batch: DataFrame, epoch_id: int) -> None:
        with temporary_tables(spark):
            objects = work_table(batch.where(is_csv_key("object_key")).select("object_key", "landed_at").distinct(), "objects")
            days = store_partials(rows_of(read_landing(), objects), partials_location, epoch_id, objects)
            alerts = _refresh_since(spark, days, partials_location, location, threshold_pct, alerts_location)
            if alerts is not None:
                _deliver(alerts, epoch_id, threshold_pct, on_alerts, publish, label)

    return _start(objects_stream, run, checkpoint, trigger, name)


def notice_triggers(notice_stream: DataFrame) -> DataFrame:
    """Triggering notices with their run date and arrival instant in microseconds."""
    decoded = upload_filter(upload_decode(notice_stream))
    return decoded.select(
        utc_date("received_at").alias("day"), F.unix_micros("received_at").alias("at_us")
    )


def notice_refresh(
    notice_stream: DataFrame,
    read_landing: Callable[[], DataFrame],
    location: str,
    checkpoint: str,
    partials_location: str,
    threshold_pct: float = 10.0,
    alerts_location: str | None = None,
    on_alerts: AlertSink | None = None,
    publish: Publisher | None = None,
    label: str = DEFAULT_LABEL,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Refresh as of each triggering notification's arrival.

    A run at instant t is dated by t's UTC date and covers CSV rows landed at
    or before t. The summary keeps each date's last run; the alerts of every run
    go to ``alerts_location`` (see ``read_run_alerts``), stored by micro-batch so
    that a replayed one replaces its own, to ``on_alerts`` and, as one digest per
    run, to ``publish``. Redelivered notices simply rerun.

    ``read_landing`` returns the whole landing table as it is when called. It is
    called in every micro-batch, so uploads that land after the stream has
    started are found. Closed days are folded once into the day-partials store at
    ``partials_location``; each micro-batch then reads raw only the rows landed
    from its earliest run date on, so the landing history is scanned once, not
    once per notice.
    """
    spark, triggers = notice_stream.sparkSession, notice_triggers(notice_stream)

    def run(batch: DataFrame, epoch_id: int) -> None:
        with temporary_tables(spark):
            runs = batch.select(F.timestamp_micros("at_us").alias("run_at"))
            alerts = refresh_at_instants(read_landing(), location, runs, partials_location, threshold_pct)
            if alerts_location:
                by_batch = alerts.withColumn("batch_id", F.lit(epoch_id).cast("bigint")).write.mode("overwrite")
                by_batch.option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(alerts_location)
            _deliver(alerts, epoch_id, threshold_pct, on_alerts, publish, label)

    return _start(triggers, run, checkpoint, trigger, name)


def running_snapshot(rows_stream: DataFrame, keys=KEYS) -> DataFrame:
    """Streaming mean price per group over every CSV row seen so far.

    A stateful aggregation: the state holds one (sum, count) per group, so each
    micro-batch costs its own rows plus the touched groups, never a rescan.
    """
    return csv_landing(rows_stream).groupBy(*keys).agg(F.avg("price").cast("double").alias("avg_price"))


def start_running_snapshot(
    rows_stream: DataFrame,
    location: str,
    checkpoint: str,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Keep ``location`` holding the current running snapshot as Parquet.

    Complete output mode: each micro-batch rewrites the (small, one row per
    group) result; the aggregation state itself is checkpointed.
    """
    agg = running_snapshot(rows_stream)

    def run(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(location)

    w = agg.writeStream.outputMode("complete").foreachBatch(run).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    return w.trigger(**(trigger or {"availableNow": True})).start()


def upload_watch(notice_stream: DataFrame) -> DataFrame:
    """Streaming notices that should trigger a refresh, decoded."""
    return upload_filter(upload_decode(notice_stream)).select("notice_id", "received_at", "bucket", "key")


def start_upload_watch(
    notice_stream: DataFrame,
    location: str,
    checkpoint: str,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Append triggering notices to ``location`` with the exactly-once file sink."""
    w = (
        upload_watch(notice_stream)
        .writeStream.format("parquet")
        .option("path", location)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if name:
        w = w.queryName(name)
    return w.trigger(**(trigger or {"availableNow": True})).start()
