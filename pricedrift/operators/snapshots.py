"""Snapshots: the mean price per group as of a date, and lookups on the history.

A snapshot is *cumulative*: it covers every landed CSV row up to and including
its date, not only the latest upload. The summary table stores one snapshot per
``ingest_date``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricedrift.functions.columns import MICROS_PER_DAY, as_date, end_of_day_utc, landed_by

KEYS = ("make", "country")


def daily_snapshot(
    landing: DataFrame,
    run_date: dt.date | str,
    keys: Sequence[str] = KEYS,
    value: str = "price",
    landed_col: str = "landed_at",
) -> DataFrame:
    """Mean ``value`` per ``keys`` over rows landed by ``run_date`` (UTC), stamped with it.

    NULL values are ignored and an all-NULL group gives NULL; NULL keys form their
    own groups; repeated rows all count. The date test is a plain comparison on
    the landing timestamp, so it is pushed into the scan. Partial aggregation
    runs before the shuffle, so a hot group costs one row per task.
    """
    day = as_date(run_date)
    return (
        landing.where(landed_by(landed_col, day))
        .groupBy(*keys)
        .agg(F.avg(value).cast("double").alias("avg_price"))
        .withColumn("ingest_date", F.lit(day))
    )


def weekly_dates(first: dt.date | str, last: dt.date | str, step_days: int = 7) -> list[dt.date]:
    """``first`` and every ``step_days``-th day after it, up to ``last`` inclusive."""
    a, b = as_date(first), as_date(last)
    out = []
    while a <= b:
        out.append(a)
        a += dt.timedelta(days=step_days)
    return out


def _day_start(landed_col: str) -> Column:
    micros = F.unix_micros(F.col(landed_col))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_DAY)))


def landing_partials(
    landing: DataFrame,
    keys: Sequence[str] = KEYS,
    value: str = "price",
    landed_col: str = "landed_at",
) -> DataFrame:
    """Per group and UTC landing day: ``_day`` (day start), ``_sum``, ``_cnt``.

    The additive pre-aggregate every cumulative snapshot can be computed from.
    Groups whose rows all lack a value still get a row (``_cnt`` 0), so they
    appear in snapshots with a NULL mean. Partials of disjoint row sets can be
    stored side by side and summed later.
    """
    return landing.groupBy(*keys, _day_start(landed_col).alias("_day")).agg(
        F.sum(value).alias("_sum"), F.count(value).alias("_cnt")
    )


def _running(
    reduced: DataFrame,
    labels: Sequence[dt.date],
    bounds: Sequence[dt.datetime],
    keys: Sequence[str],
) -> DataFrame:
    """Cumulative means for ascending cut-offs from per-bucket partial sums.

    ``reduced`` has ``keys``, ``_bucket`` (an instant no bound falls inside),
    ``_sum`` and ``_cnt``. Each bucket goes to the first cut-off it counts
    towards; a running sum per group over cut-offs gives every snapshot, and a
    cut-off with no new rows repeats the previous value, so a group appears
    from its first landing on. Works on reduced rows only: its cost grows with
    groups times buckets, not with landed rows.
    """
    n = len(bounds)
    bound_arr = F.array(*[F.lit(b) for b in bounds])
    label_arr = F.array(*[F.lit(d) for d in labels])
    # Index of the first cut-off the bucket counts towards: bounds at or before it
    # are already closed.
    slot = F.size(F.filter(bound_arr, lambda b: b <= F.col("_bucket")))
    per_slot = (
        reduced.where(F.col("_bucket") < F.lit(bounds[-1]))
        .groupBy(*keys, slot.alias("_slot"))
        .agg(F.sum("_sum").alias("_sum"), F.sum("_cnt").alias("_cnt"))
    )
    w = Window.partitionBy(*keys).orderBy("_slot")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    running = per_slot.select(
        *keys,
        "_slot",
        F.sum("_sum").over(upto).alias("_rsum"),
        F.sum("_cnt").over(upto).alias("_rcnt"),
        F.coalesce(F.lead("_slot").over(w), F.lit(n)).alias("_next"),
    )
    return running.select(
        *keys,
        F.when(F.col("_rcnt") > 0, F.col("_rsum") / F.col("_rcnt")).cast("double").alias("avg_price"),
        F.explode(F.sequence(F.col("_slot"), F.col("_next") - 1)).alias("_i"),
    ).select(*keys, "avg_price", F.element_at(label_arr, F.col("_i") + 1).alias("ingest_date"))


def _day_bounds(dates: Sequence[dt.date | str]) -> tuple[list[dt.date], list[dt.datetime]]:
    days = sorted({as_date(d) for d in dates})
    if not days:
        raise ValueError("at least one snapshot date is needed")
    return days, [end_of_day_utc(d) for d in days]


def snapshots_from_partials(
    partials: DataFrame, dates: Sequence[dt.date | str], keys: Sequence[str] = KEYS
) -> DataFrame:
    """Cumulative snapshots for ``dates`` from stored ``landing_partials`` rows; rows without a count are ignored."""
    days, bounds = _day_bounds(dates)
    reduced = partials.where("_cnt IS NOT NULL").select(*keys, F.col("_day").alias("_bucket"), "_sum", "_cnt")
    return _running(reduced, days, bounds, keys)


def snapshots_as_of(
    landing: DataFrame,
    dates: Sequence[dt.date | str],
    keys: Sequence[str] = KEYS,
    value: str = "price",
    landed_col: str = "landed_at",
) -> DataFrame:
    """Cumulative snapshots for many dates from a single scan of the landing rows.

    Equal to ``daily_snapshot`` for each date, unioned. Rows are reduced to
    per-group, per-landing-day partial sums (map-side combine, one shuffle)
    before the cumulative step, so the work after the scan grows with groups
    times days, not with rows. Output: ``keys``, avg_price, ingest_date. A date
    with no rows landed by it contributes no rows.
    """
    days, bounds = _day_bounds(dates)
    scoped = landing.where(F.col(landed_col) < F.lit(bounds[-1]))
    return snapshots_from_partials(landing_partials(scoped, keys, value, landed_col), days, keys)


def snapshots_at(
    landing: DataFrame,
    cutoffs: dict[dt.date, dt.datetime],
    keys: Sequence[str] = KEYS,
    value: str = "price",
    landed_col: str = "landed_at",
) -> DataFrame:
    """Snapshots at given instants: rows landed at or before ``cutoffs[d]``, stamped ``d``.

    Cut-offs must ascend with their dates. Rows are pre-aggregated per group
    and landing instant (one instant per uploaded object).
    """
    if not cutoffs:
        raise ValueError("at least one cut-off is needed")
    items = sorted(cutoffs.items())
    labels = [as_date(d) for d, _ in items]
    bounds = [t + dt.timedelta(microseconds=1) for _, t in items]
    if any(b2 <= b1 for b1, b2 in zip(bounds, bounds[1:])):
        raise ValueError("cut-offs must increase with their dates")
    reduced = (
        landing.where(F.col(landed_col) < F.lit(bounds[-1]))
        .groupBy(*keys, F.col(landed_col).alias("_bucket"))
        .agg(F.sum(value).alias("_sum"), F.count(value).alias("_cnt"))
    )
    return _running(reduced, labels, bounds, keys)


def snapshots_at_from_partials(
    day_partials: DataFrame,
    recent: DataFrame,
    cutoffs: dict[dt.date, dt.datetime],
    keys: Sequence[str] = KEYS,
    value: str = "price",
    landed_col: str = "landed_at",
) -> DataFrame:
    """Snapshots at instants from stored day partials plus the recent raw rows.

    ``day_partials`` (``landing_partials`` rows) must cover exactly the days
    before the earliest cut-off's UTC day; ``recent`` holds the landing rows
    from that day on. Only the recent rows are aggregated per landing instant,
    so the cost grows with what landed since, not with the whole history.
    """
    if not cutoffs:
        raise ValueError("at least one cut-off is needed")
    items = sorted(cutoffs.items())
    labels = [as_date(d) for d, _ in items]
    bounds = [t + dt.timedelta(microseconds=1) for _, t in items]
    if any(b2 <= b1 for b1, b2 in zip(bounds, bounds[1:])):
        raise ValueError("cut-offs must increase with their dates")
    start = dt.datetime(labels[0].year, labels[0].month, labels[0].day, tzinfo=dt.timezone.utc)
    older = day_partials.select(*keys, F.col("_day").alias("_bucket"), "_sum", "_cnt")
    newer = (
        recent.where((F.col(landed_col) >= F.lit(start)) & (F.col(landed_col) < F.lit(bounds[-1])))
        .groupBy(*keys, F.col(landed_col).alias("_bucket"))
        .agg(F.sum(value).alias("_sum"), F.count(value).alias("_cnt"))
    )
    return _running(older.unionByName(newer), labels, bounds, keys)


def mean_spans(
    day_partials: DataFrame,
    recent: DataFrame,
    start: dt.datetime,
    keys: Sequence[str] = KEYS,
    value: str = "price",
    landed_col: str = "landed_at",
) -> DataFrame:
    """How the cumulative mean of each group moved from ``start`` on: one row per span of time in which it stayed.

    ``day_partials`` (``landing_partials`` rows) covers the days before ``start``, the
    beginning of a UTC day; ``recent`` holds the landing rows from then on. Output:
    ``keys``, avg_price, ``since`` (the landing that set the mean; the epoch if before
    ``start``) and ``until`` (the next landing of the group; NULL at the end). Grows with
    what landed, however many instants are asked for later.
    """
    sums = F.sum("_sum").alias("_sum"), F.sum("_cnt").alias("_cnt")
    older = day_partials.where("_cnt IS NOT NULL").groupBy(*keys).agg(*sums).withColumn("since", F.timestamp_micros(F.lit(0).cast("long")))
    newer = recent.where(F.col(landed_col) >= F.lit(start)).groupBy(*keys, F.col(landed_col).alias("since"))
    newer = newer.agg(F.sum(value).alias("_sum"), F.count(value).alias("_cnt"))
    by_time = Window.partitionBy(*keys).orderBy("since")
    upto = by_time.rowsBetween(Window.unboundedPreceding, 0)
    total, count = F.sum("_sum").over(upto), F.sum("_cnt").over(upto)
    mean = F.when(count > 0, total / count).cast("double").alias("avg_price")
    return older.unionByName(newer).select(*keys, mean, "since", F.lead("since").over(by_time).alias("until"))


def previous_snapshot_date(summary: DataFrame, run_date: dt.date | str | Column) -> DataFrame:
    """One row: ``prev_day``, the latest ``ingest_date`` strictly before ``run_date``.

    One date for the whole table, not per group; NULL when there is none.
    """
    d = run_date if isinstance(run_date, Column) else F.lit(as_date(run_date))
    return summary.where(F.col("ingest_date") < d).agg(F.max("ingest_date").alias("prev_day"))


def latest_date(summary: DataFrame) -> Column:
    """Scalar subquery: the greatest ``ingest_date`` of the summary."""
    return summary.select(F.max("ingest_date")).scalar()


def date_before(summary: DataFrame, day: Column) -> Column:
    """Scalar subquery: the greatest ``ingest_date`` strictly before ``day``."""
    return summary.where(F.col("ingest_date") < day).select(F.max("ingest_date")).scalar()


def snapshot_scan(summary: DataFrame, day: dt.date | str | Column | None = None) -> DataFrame:
    """Rows of one date, exactly as stored (repeats, NULLs and NaN kept).

    ``day`` defaults to the latest stored date. On a table partitioned by
    ``ingest_date`` a literal day prunes to that one folder.
    """
    if day is None:
        d = latest_date(summary)
    elif isinstance(day, Column):
        d = day
    else:
        d = F.lit(as_date(day))
    return summary.where(F.col("ingest_date") == d).select("make", "country", "avg_price")
