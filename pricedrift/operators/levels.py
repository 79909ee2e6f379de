"""Price levels that the plain mean per (make, country) hides: like for like, and across spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricedrift.functions.columns import blank_to_null, is_csv_key, price_value, utc_date
from pricedrift.operators.snapshots import KEYS

COMPARABLE = ("make", "country", "model", "year")


def price_index(rows: DataFrame) -> DataFrame:
    """Monthly price level per (make, country) against comparable cars, 100 being their usual price.

    ``rows`` are landed rows as uploaded. Comparable cars share make, country,
    model and year; their usual price is the median over all months. Rows without
    one of these or without a price above 0 don't count, nor do comparable cars
    that all landed in one month, which say nothing about a move. Output: month
    (its first day), make, country, compared_rows and price_index, the median of
    price / usual price times 100.

    Equal prices are counted before they are shuffled, so the medians handle
    distinct prices, not rows.
    """
    present = F.lit(True)
    for name in COMPARABLE:
        present = present & blank_to_null(name).isNotNull()
    priced = rows.where(is_csv_key("object_key") & present).select(
        F.trunc(utc_date("landed_at"), "month").alias("month"), *COMPARABLE, price_value("price").alias("price")
    )
    counted = priced.where("price > 0").groupBy("month", *COMPARABLE, "price").agg(F.count("*").alias("n"))
    usual = counted.groupBy(*COMPARABLE).agg(
        F.percentile("price", 0.5, F.col("n")).alias("usual"), F.min("month").alias("first"), F.max("month").alias("last")
    )
    against = counted.join(usual.where("first < last"), list(COMPARABLE)).withColumn("ratio", F.col("price") / F.col("usual"))
    return against.groupBy("month", *KEYS).agg(
        F.sum("n").alias("compared_rows"), (F.percentile("ratio", 0.5, F.col("n")) * 100).alias("price_index")
    )


def _plain_spelling(text: str) -> Column:
    """Trimmed, in lower case and composed Unicode form; NULL if nothing is left."""
    lower = F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), r"(?U)^\s+|\s+$", ""))
    # Spark has no function for it, but the Unicode library that its collations use does.
    return blank_to_null(F.java_method(F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), lower, F.lit(False)))


def spelling_merge(landing: DataFrame) -> DataFrame:
    """Mean price per (make, country), with spellings merged that differ only in case, outer white space or Unicode form.

    Each make and country is shown by its most frequent spelling in the whole
    landing, the smallest by code point on a tie. NULL, empty text and white space
    alone are one group, shown as NULL. Output: make, country, spellings (distinct
    pairs as landed), rows and avg_price.

    Rows are first summed per pair as landed; only those few sums are spelled anew.
    """
    pairs = landing.groupBy(*KEYS).agg(F.count("*").alias("rows"), F.count("price").alias("priced"), F.sum("price").alias("total"))
    pairs = pairs.withColumns({f"plain_{k}": _plain_spelling(k) for k in KEYS})

    def shown(key: str) -> Column:
        most_frequent = F.min(F.struct(-F.col(f"rows_{key}"), key)).over(Window.partitionBy(f"plain_{key}"))[key]
        return F.when(F.col(f"plain_{key}").isNotNull(), most_frequent)

    for key in KEYS:
        pairs = pairs.withColumn(f"rows_{key}", F.sum("rows").over(Window.partitionBy(f"plain_{key}", key)))
        pairs = pairs.withColumn(f"shown_{key}", shown(key))
    merged = pairs.groupBy(*(F.col(f"shown_{k}").alias(k) for k in KEYS))
    return merged.agg(
        F.count("*").alias("spellings"), F.sum("rows").alias("rows"), F.try_divide(F.sum("total"), F.sum("priced")).alias("avg_price")
    )
