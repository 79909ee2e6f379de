"""Alert text: one line per alert and the digest message of a run.

Line:    ``{make} | {country} | today={avg} | prev={prev} | Δ%={pct}``
Subject: ``[{label} Trend] {date} change ≥ {threshold}% ({count} affected)``
Body:    ``Significant price change:``, a newline, then the lines sorted by code
point and joined by newlines.

Numbers are rounded half away from zero to two places and printed plainly with
exactly two decimals.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricedrift.functions.columns import amount_text, as_date
from pricedrift.operators.snapshots import KEYS

BODY_HEADER = "Significant price change:"
DEFAULT_LABEL = "Price"


def alert_line(keys: Sequence[str] = KEYS) -> Column:
    parts: list[Column] = []
    for k in keys:
        parts += [F.col(k), F.lit(" | ")]
    parts += [
        F.lit("today="),
        amount_text("avg_price"),
        F.lit(" | prev="),
        amount_text("prev_avg_price"),
        F.lit(" | Δ%="),
        amount_text("pct_change"),
    ]
    return F.concat(*parts)


def alert_lines(alerts: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """``keys`` plus ``line``, one row per alert."""
    return alerts.select(*keys, alert_line(keys).alias("line"))


def _threshold_text(threshold_pct: float) -> str:
    # Printed the way a Python float prints: 10 -> '10.0', 12.5 -> '12.5'.
    return repr(float(threshold_pct))


def subject_text(day: Column, affected: Column, threshold_pct: float, label: str) -> Column:
    return F.concat(
        F.lit(f"[{label} Trend] "),
        F.date_format(day, "yyyy-MM-dd"),
        F.lit(f" change ≥ {_threshold_text(threshold_pct)}% ("),
        affected.cast("string"),
        F.lit(" affected)"),
    )


def _message(lines: Column) -> Column:
    return F.concat(F.lit(BODY_HEADER + "\n"), F.array_join(F.array_sort(lines), "\n"))


def alert_digest(
    lines: DataFrame,
    run_date: dt.date | str | Column,
    threshold_pct: float = 10.0,
    label: str = DEFAULT_LABEL,
) -> DataFrame:
    """One row (subject, message, affected) for a run's alert lines; no row without lines.

    The message is a single value holding every line, as the notification needs.
    Its size is bounded by the number of groups in one snapshot, not by the
    volume of landed data.
    """
    day = run_date if isinstance(run_date, Column) else F.lit(as_date(run_date))
    agg = lines.agg(F.count("*").alias("affected"), F.collect_list("line").alias("_lines"))
    return agg.where(F.col("affected") > 0).select(
        subject_text(day, F.col("affected"), threshold_pct, label).alias("subject"),
        _message(F.col("_lines")).alias("message"),
        F.col("affected").cast("bigint"),
    )


def digest_history(
    alerts: DataFrame,
    threshold_pct: float = 10.0,
    label: str = DEFAULT_LABEL,
    keys: Sequence[str] = KEYS,
    per: Sequence[str] = ("ingest_date",),
) -> DataFrame:
    """The digest each date's alerts would produce: ingest_date, subject, message, affected.

    ``per`` names the columns that tell digests apart, ingest_date among them.
    """
    per_day = alerts.groupBy(*per).agg(
        F.count("*").alias("affected"), F.collect_list(alert_line(keys)).alias("_lines")
    )
    return per_day.select(
        *per,
        subject_text(F.col("ingest_date"), F.col("affected"), threshold_pct, label).alias("subject"),
        _message(F.col("_lines")).alias("message"),
        F.col("affected").cast("bigint"),
    )
