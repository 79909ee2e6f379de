"""Stored partial sums of the landing rows, so refreshes need not rescan it.

Two stores, both Parquet and both safe to write again after a failure:

* Arrivals (``store_partials``): per-(group, landing day) sums of what each
  micro-batch brought. Loads are merged like the digits of a binary counter: the
  n-th load goes to the slot of n's lowest set bit, together with the loads in all
  lower slots. So a thousand loads lie in ten folders, and a load is rewritten
  about ten times. A load reads lower slots and writes its own, so it can be
  repeated after a failure; what it merged is told apart by ``through_load``.
* Closed days (``extend_day_partials``): the same sums for every row landed up
  to a day, extended forward from a recorded extent, one partition per
  extension keyed by its first day. Repeating an extension replaces it.

Either store grows with groups times days, not with landed rows; summing its
rows per group over the days up to a date gives the snapshot of that date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricedrift.functions.columns import MICROS_PER_DAY, as_date, is_csv_key, landed_by, utc_date
from pricedrift.operators.snapshots import KEYS, landing_partials
from pricedrift.sources.summary_store import checkpointed, read_stored
from pricedrift.sources.tables import csv_landing


_ARRIVALS = ", ".join([*(f"{k} string" for k in KEYS), "_day timestamp, _sum double, _cnt bigint, through_load bigint, slot int"])


def _live(through: int) -> Column:
    """Rows of the slots that together hold loads 1 to ``through`` once each, and of the history before them."""
    passed = F.expr(f"shiftright({through}L, slot)")
    whole = F.expr(f"shiftleft(shiftright({through}L, slot), slot)")
    return (F.col("slot") == -1) | ((passed % 2 == 1) & (F.col("through_load") == whole))


def store_partials(landing_rows: DataFrame, location: str, load_id: int, objects: DataFrame | None = None) -> list[dt.date]:
    """Add the landing partials of ``landing_rows`` to ``location`` as load ``load_id``.

    Loads are numbered 0, 1, 2, ... without gaps, as micro-batches are; an empty one
    counts too. The latest may be stored again (a replayed micro-batch): it replaces
    itself. Load -1 is what landed before the first one. ``objects`` (object_key,
    landed_at) names objects that landed, so that those without rows are known too.
    Returns the UTC landing days the load touched.
    """
    spark, number = landing_rows.sparkSession, load_id + 1
    slot = (number & -number).bit_length() - 1 if number else -1
    stored = read_stored(spark, location, _ARRIVALS)
    if number == 1 and not stored.where("through_load > 1").isEmpty():
        raise ValueError(f"{location} holds later loads of another stream")
    columns = [*KEYS, "_day", "_sum", "_cnt"]
    # Rows without a count say that something landed on a day; the one without a day, that there was a load.
    mark = spark.range(1).select(*(F.lit(None).cast(kind).alias(c) for c, kind in zip(columns, ("string", "string", "timestamp", "double", "bigint"), strict=True)))
    new = landing_partials(csv_landing(landing_rows)).select(*columns).union(mark)
    if objects is not None:
        days = objects.where(is_csv_key("object_key")).select(F.timestamp_micros(F.unix_date(utc_date("landed_at")).cast("long") * MICROS_PER_DAY).alias("_day")).distinct()
        new = new.unionByName(days, allowMissingColumns=True)
    new = checkpointed(new)
    merged = new
    if slot > 0:
        lower = stored.where(_live(number - 1) & F.col("slot").between(0, slot - 1)).select(*columns)
        merged = new.union(lower).groupBy(*KEYS, "_day", F.col("_cnt").isNull()).agg(F.sum("_sum").alias("_sum"), F.sum("_cnt").alias("_cnt"))
    (
        merged.select(*columns, F.lit(number).cast("bigint").alias("through_load"), F.lit(slot).alias("slot"))
        .coalesce(max(1, spark.sparkContext.defaultParallelism))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("slot")
        .parquet(location)
    )
    found = new.where("_day IS NOT NULL").select(utc_date("_day").alias("day")).distinct().collect()
    return sorted(r["day"] for r in found)


def read_partials(spark, location: str) -> DataFrame:
    """The partials of all loads. Groups have a ``_cnt``; rows without one only name a ``_day`` on which an object landed."""
    stored = read_stored(spark, location, _ARRIVALS)
    through = stored.agg(F.max("through_load")).first()[0] or 0
    return stored.where(_live(through) & F.col("_day").isNotNull()).select(*KEYS, "_day", "_sum", "_cnt")


EXTENT = "_extent"


def read_day_partials(spark, location: str, keys=KEYS) -> DataFrame:
    """The day-partials store; empty (with its schema) before anything is stored."""
    schema = ", ".join([f"`{k}` string" for k in keys] + ["_day timestamp", "_sum double", "_cnt bigint", "from_day date"])
    return read_stored(spark, location, schema)


def partials_extent(spark, location: str) -> dt.date | None:
    """The last UTC day the day-partials store at ``location`` covers, if any."""
    return read_stored(spark, f"{location}/{EXTENT}", "through_day date").agg(F.max("through_day")).first()[0]


def extend_day_partials(landing_rows: DataFrame, location: str, through_day: dt.date | str) -> None:
    """Make the store at ``location`` cover every CSV row landed by the end of ``through_day``.

    Only days after the stored extent are scanned, so repeated calls read each
    landed row once. Each extension is one partition, keyed by the first day it
    covers and written with dynamic overwrite, so repeating an extension (after
    a failure before the extent was recorded) replaces it rather than counting
    its rows twice. ``landing_rows`` must have been read after ``through_day``
    ended. A day that has not ended yet is refused: rows keep landing on it.
    """
    spark = landing_rows.sparkSession
    day = as_date(through_day)
    if day >= dt.datetime.now(dt.timezone.utc).date():
        raise ValueError(f"{day} has not ended yet")
    have = partials_extent(spark, location)
    if have is not None and have >= day:
        return
    rows = landing_rows.where(landed_by("landed_at", day))
    if have is not None:
        rows = rows.where(~landed_by("landed_at", have))
    from_day = have + dt.timedelta(days=1) if have is not None else dt.date(1970, 1, 1)
    parts = landing_partials(csv_landing(rows)).withColumn("from_day", F.lit(from_day))
    (
        parts.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("from_day")
        .parquet(location)
    )
    spark.createDataFrame([(day,)], "through_day date").write.mode("append").parquet(f"{location}/{EXTENT}")
