"""When the refresh runs, as seen from the upload notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricedrift.functions.columns import is_csv_key, utc_date


def run_schedule(triggering: DataFrame) -> DataFrame:
    """Per UTC date of ``received_at``: run_date, runs, last_run_at.

    ``triggering`` holds the notices that trigger a refresh; redeliveries count.
    """
    return (
        triggering.groupBy(utc_date("received_at").alias("run_date"))
        .agg(F.count("*").alias("runs"), F.max("received_at").alias("last_run_at"))
        .select("run_date", F.col("runs").cast("bigint"), "last_run_at")
    )


def upload_freshness(rows: DataFrame, triggering: DataFrame) -> DataFrame:
    """How long each landed CSV object waited for the first refresh that counted it.

    Every refresh reads the whole landing, so the first one at or after
    ``landed_at`` counts, whichever object triggered it. Output: object_key,
    landed_at, own_notices (triggering notices that name the object),
    first_run_at and waited_seconds (whole seconds), both NULL if no run followed.

    Instants are ordered within their hour only; a small table with one row per
    hour tells the first run of any later hour.
    """
    objects = rows.where(is_csv_key("object_key")).select("object_key", "landed_at").distinct()
    own = triggering.groupBy(F.col("key").alias("object_key")).agg(F.count("*").alias("own_notices"))

    hour = F.floor(F.unix_seconds("at") / 3600).alias("hour")
    runs = triggering.where("received_at IS NOT NULL").select(F.col("received_at").alias("at"), F.col("received_at").alias("run"))
    landings = objects.where("landed_at IS NOT NULL").select(F.col("landed_at").alias("at"), F.lit(None).cast("timestamp").alias("run"))
    # Latest first, so the frame up to an instant holds the runs at or after it.
    within = Window.partitionBy("hour").orderBy(F.desc("at"))
    later = Window.orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    instants = runs.union(landings).groupBy("at").agg(F.max("run").alias("run")).select("at", "run", hour)
    by_hour = instants.groupBy("hour").agg(F.min("run").alias("first")).select("hour", F.min("first").over(later).alias("next_run"))
    first_run = (
        instants.withColumn("run", F.min("run").over(within))
        .join(by_hour, "hour")
        .select(F.col("at").alias("landed_at"), F.coalesce("run", "next_run").alias("first_run_at"))
    )
    waited = F.floor((F.unix_micros("first_run_at") - F.unix_micros("landed_at")) / 1_000_000).cast("bigint")
    return (
        objects.join(first_run, "landed_at", "left")
        .join(own, "object_key", "left")
        .select("object_key", "landed_at", F.coalesce("own_notices", F.lit(0)).alias("own_notices"), "first_run_at", waited.alias("waited_seconds"))
    )
