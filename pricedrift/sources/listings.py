"""The listings table: all landed CSV rows, typed and columnar, so that later jobs need not reread the CSV files.

The table is Parquet, partitioned by the UTC landing date. A folder inside it
records which objects each date holds. A load replaces whole dates: those on which
an object landed that isn't recorded yet. So a load that failed half-way is simply
repeated, and rows are neither lost nor doubled whatever it had written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricedrift.functions.columns import blank_to_null, end_of_day_utc, is_csv_key, price_value, utc_date, whole_number
from pricedrift.sources.summary_store import read_stored, temporary_tables, work_table

# What price lists may hold besides make, country and price.
DETAILS = ("listing_ref", "model", "year", "mileage_km", "notes")
LISTINGS_SCHEMA = (
    "object_key string, landed_at timestamp, landed_on date, listing_ref string, make string, model string, "
    "year bigint, country string, price double, mileage_km bigint, notes string"
)
OBJECTS = "_objects"
_OBJECTS_SCHEMA = "object_key string, landed_at timestamp, landed_on date"


def typed_listings(landing_rows: DataFrame) -> DataFrame:
    """CSV landing rows with all ``DETAILS``, typed; no row is dropped for a bad value, which becomes NULL.

    Numbers may have white space around them; empty text becomes NULL, other text is kept exactly.
    """
    text = ("listing_ref", "make", "model", "country", "notes")
    rows = landing_rows.where(is_csv_key("object_key")).withColumns({c: blank_to_null(c) for c in text})
    rows = rows.withColumns(
        {"landed_on": utc_date("landed_at"), "price": price_value("price"), "year": whole_number("year"), "mileage_km": whole_number("mileage_km")}
    )
    return rows.select(*(field.split()[0] for field in LISTINGS_SCHEMA.split(", ")))


def read_listings(spark: SparkSession, location: str) -> DataFrame:
    """The listings table; empty (with its schema) before the first load."""
    names = [field.split()[0] for field in LISTINGS_SCHEMA.split(", ")]
    return read_stored(spark, location, LISTINGS_SCHEMA).select(*names)


def load_listings(spark: SparkSession, read_landing: Callable[[], DataFrame], location: str) -> list[dt.date]:
    """Bring the listings table at ``location`` up to date; returns the landing dates it wrote.

    ``read_landing`` returns the landing rows as they are when called, with
    ``DETAILS``, for example ``read_landing_folder`` with ``optional=DETAILS``. Only
    keys and times of objects are read from dates that are complete already.
    """
    with temporary_tables(spark):
        landed = read_landing().where(is_csv_key("object_key")).select("object_key", "landed_at").distinct()
        objects = work_table(landed.withColumn("landed_on", utc_date("landed_at")), "landed-objects")
        known = read_stored(spark, f"{location}/{OBJECTS}", _OBJECTS_SCHEMA)
        new = objects.join(known, ["object_key", "landed_at"], "left_anti").select("landed_on").distinct()
        days = sorted(r["landed_on"] for r in new.collect())
        if not days:
            return []
        start = end_of_day_utc(days[0] - dt.timedelta(days=1))
        # Read after the objects: a row that landed in between is there, and its object is found to be new next time.
        rows = read_landing().where((F.col("landed_at") >= F.lit(start)) & (F.col("landed_at") < F.lit(end_of_day_utc(days[-1]))))
        _replace_days(typed_listings(rows).where(F.col("landed_on").isin(days)), location)
        _replace_days(objects.where(F.col("landed_on").isin(days)), f"{location}/{OBJECTS}")
    return days


def _replace_days(rows: DataFrame, location: str) -> None:
    """Make each landing date in ``rows`` hold exactly its rows; a date of very many rows is written by several tasks."""
    by_day = rows.hint("rebalance", "landed_on").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    by_day.partitionBy("landed_on").parquet(location)
