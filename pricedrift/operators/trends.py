"""What the stored alerts miss or hide: monthly moves, the uploads behind an alert, late rows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricedrift.functions.columns import MICROS_PER_DAY, landed_by, pct_change, reaches, utc_date
from pricedrift.operators.changes import alert_history
from pricedrift.operators.snapshots import KEYS, snapshots_as_of


def monthly_price_trend(landing: DataFrame) -> DataFrame:
    """Mean price of each month's own listings per (make, country), against the month before.

    A cumulative mean moves little once many rows have landed, so a recent price
    change shows here first. Output: month (its first day), make, country,
    priced_rows, avg_price, prev_avg_price, pct_change. The baseline is the
    calendar month just before; a group without rows in it, or with a NULL key,
    has none. The window runs over monthly means, not over landed rows.
    """
    month = F.trunc(utc_date("landed_at"), "month")
    means = landing.groupBy(month.alias("month"), *KEYS).agg(
        F.count("price").alias("priced_rows"), F.avg("price").alias("avg_price")
    )
    w = Window.partitionBy(*KEYS).orderBy("month")
    follows = F.lag("month").over(w) == F.add_months("month", -1)
    keyed = F.col("make").isNotNull() & F.col("country").isNotNull()
    return means.withColumn("prev_avg_price", F.when(keyed & follows, F.lag("avg_price").over(w))).withColumn(
        "pct_change", pct_change("avg_price", "prev_avg_price")
    )


def alert_causes(landing: DataFrame, dates: Sequence[dt.date], threshold_pct: float = 10.0) -> DataFrame:
    """The uploads behind each alert of refreshes run on ``dates``, and the change without each of them.

    Output, one row per alert and object with priced rows that landed since the
    previous run: run_date, make, country, object_key, new_rows, pct_change,
    pct_without (the change if these rows had not landed) and decisive (without
    them there would be no alert).

    One scan reduces the rows to sums per group, object and landing day, and these
    to sums per run. Windows then add up each group's runs beside its objects. Joining
    the sums with themselves can fail in a session's first query, as Spark then mixes
    up the landing times of the two sides.
    """
    runs = F.array(*[F.lit(d) for d in sorted(dates)])
    run_date = F.get(F.filter(runs, lambda d: d >= F.col("_day")), F.lit(0))
    keyed = F.col("make").isNotNull() & F.col("country").isNotNull()
    parts = (
        landing.where(F.col("price").isNotNull() & keyed & landed_by("landed_at", max(dates)))
        .groupBy(utc_date("landed_at").alias("_day"), *KEYS, "object_key")
        .agg(F.sum("price").alias("_sum"), F.count("*").alias("new_rows"))
        .groupBy(run_date.alias("run_date"), *KEYS, "object_key")
        .agg(F.sum("_sum").alias("_sum"), F.sum("new_rows").alias("new_rows"))
    )
    run = Window.partitionBy(*KEYS, "run_date")
    before = Window.partitionBy(*KEYS).orderBy(F.unix_date("run_date")).rangeBetween(Window.unboundedPreceding, -1)
    sums = parts.select(
        "*",
        F.sum("_sum").over(before).alias("_old_sum"),
        F.sum("new_rows").over(before).alias("_old_rows"),
        F.sum("_sum").over(run).alias("_run_sum"),
        F.sum("new_rows").over(run).alias("_run_rows"),
    )
    rest = (F.col("_total") - F.col("_sum")) / (F.col("_rows") - F.col("new_rows"))
    return (
        sums.withColumn("_total", F.col("_old_sum") + F.col("_run_sum"))
        .withColumn("_rows", F.col("_old_rows") + F.col("_run_rows"))
        .withColumn("_prev", F.col("_old_sum") / F.col("_old_rows"))
        .withColumn("pct_change", pct_change(F.col("_total") / F.col("_rows"), "_prev"))
        .where(reaches("pct_change", threshold_pct))
        .withColumn("pct_without", pct_change(rest, "_prev"))
        .withColumn("decisive", ~reaches("pct_without", threshold_pct))
        .select("run_date", *KEYS, "object_key", "new_rows", "pct_change", "pct_without", "decisive")
    )


# The export date in keys such as incoming/2025/03/14/<dealer>/<file>.
EXPORT_DATE = r"(?:^|/)incoming/([0-9]{4})/([0-9]{2})/([0-9]{2})(?:/|$)"


def _counted_from(key: str, landed_at: str) -> Column:
    parts = [F.regexp_extract(key, EXPORT_DATE, i) for i in (1, 2, 3)]
    exported = F.try_to_date(F.concat_ws("-", *parts), "yyyy-MM-dd")
    return F.least(F.col(landed_at), F.timestamp_micros(F.unix_date(exported).cast("long") * MICROS_PER_DAY))


def restated_alerts(summary: DataFrame, landing: DataFrame, threshold_pct: float = 10.0) -> DataFrame:
    """Alerts that appear, vanish or change if every stored date is recomputed with its late rows.

    A row counts from the day it was exported, as its object key says, or from
    the day it landed if that is earlier or the key names no date. Output:
    ingest_date, make, country, old_pct_change and new_pct_change, NULL where
    there is no alert. Of several stored alerts of a group the one farthest from
    0 counts, the positive one on a tie.

    The stored dates (one per run) are listed first; one landing scan then gives
    all their snapshots. A date before any row has no snapshot, and the first
    that has one raises no alert either way.
    """
    days = [r["ingest_date"] for r in summary.where("ingest_date IS NOT NULL").select("ingest_date").distinct().collect()]
    keys = ["ingest_date", *KEYS]
    farthest = F.max_by("pct_change", F.struct(F.abs("pct_change"), "pct_change"))
    old = alert_history(summary, threshold_pct).groupBy(*keys).agg(farthest.alias("old_pct_change"))
    if not days:
        return old.withColumn("new_pct_change", F.lit(None).cast("double"))
    restated = snapshots_as_of(landing.withColumn("landed_at", _counted_from("object_key", "landed_at")), days)
    new = alert_history(restated, threshold_pct).select(*keys, F.col("pct_change").alias("new_pct_change"))
    return old.join(new, keys, "full").where(~F.col("old_pct_change").eqNullSafe(F.col("new_pct_change")))
