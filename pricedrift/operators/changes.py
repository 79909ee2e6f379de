"""Comparing snapshots: pairing, percentage change, thresholds and history.

Pairs match on equal keys with plain equality, so a NULL key never matches and
shows up as an unpaired row on its side. Repeated keys give one row per pair,
as a relational join does.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricedrift.functions.columns import pct_change, reaches
from pricedrift.operators.snapshots import KEYS, date_before, latest_date


def snapshot_compare(cur: DataFrame, prev: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Full outer equi-join of two snapshots on ``keys``.

    ``cur`` and ``prev`` each carry ``keys`` and ``avg_price``. Output: ``keys``,
    avg_price (from ``cur``), prev_avg_price (from ``prev``); new and vanished
    groups are kept with NULL on the missing side. Keys are coalesced by the join.
    """
    c = cur.select(*keys, "avg_price")
    p = prev.select(*keys, F.col("avg_price").alias("prev_avg_price"))
    return c.join(p, list(keys), "full").select(*keys, "avg_price", "prev_avg_price")


def with_pct_change(compared: DataFrame) -> DataFrame:
    """Adds ``pct_change`` of avg_price against prev_avg_price (see ``pct_change``)."""
    return compared.withColumn("pct_change", pct_change("avg_price", "prev_avg_price"))


def threshold_filter(changes: DataFrame, threshold_pct: float = 10.0) -> DataFrame:
    """Rows whose rounded change is at least ``threshold_pct`` in either direction."""
    return changes.where(reaches("pct_change", threshold_pct))


def latest_pair(summary: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The latest stored snapshot and the one before it, as two lazy frames.

    The dates are scalar subqueries, so nothing is fetched to the driver.
    """
    m = latest_date(summary)
    p = date_before(summary, m)
    cur = summary.where(F.col("ingest_date") == m)
    prev = summary.where(F.col("ingest_date") == p)
    return cur, prev


def latest_changes(summary: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """The latest snapshot compared with the previous one, with ``pct_change``."""
    cur, prev = latest_pair(summary)
    return with_pct_change(snapshot_compare(cur, prev, keys))


def date_links(summary: DataFrame) -> DataFrame:
    """Each stored date with the stored date before it: ``ingest_date``, ``prev_day``.

    Works on the distinct dates only (one per stored snapshot, a few hundred a
    year), so the single ordered window over them is cheap. Joins against this
    small frame are left to adaptive execution, which broadcasts it after
    measuring it and falls back to a shuffle join if it were ever large.
    """
    dates = summary.select("ingest_date").distinct()
    return dates.select(
        "ingest_date", F.lag("ingest_date").over(Window.orderBy("ingest_date")).alias("prev_day")
    )


def paired_history(
    summary: DataFrame, keys: Sequence[str] = KEYS, only_dates: Sequence | None = None
) -> DataFrame:
    """Every stored snapshot joined with its predecessor, in one shuffle join.

    Each row of date D is the current side of D; each row of date P is also the
    baseline side of the date that follows P. Both sides are keyed by the date
    they are compared on, so the whole history is one equi-join on
    (date, ``keys``) instead of a loop over dates. Adds ``_cur``/``_prev``
    markers telling which sides are present. ``only_dates`` limits the current
    side to those dates (and the baseline side to their predecessors).
    """
    links = date_links(summary)
    if only_dates is not None:
        links = links.where(F.col("ingest_date").isin(list(only_dates)))
    nxt = links.where(F.col("prev_day").isNotNull()).select(
        F.col("prev_day").alias("_base_day"), F.col("ingest_date").alias("_for_day")
    )
    cur = summary.join(links.where(F.col("prev_day").isNotNull()), "ingest_date").select(
        "ingest_date", "prev_day", *keys, "avg_price", F.lit(True).alias("_cur")
    )
    prev = summary.join(nxt, summary["ingest_date"] == nxt["_base_day"]).select(
        F.col("_for_day").alias("ingest_date"),
        F.col("_base_day").alias("_prev_day"),
        *keys,
        F.col("avg_price").alias("prev_avg_price"),
        F.lit(True).alias("_prev"),
    )
    joined = cur.join(prev, ["ingest_date", *keys], "full")
    return joined.select(
        "ingest_date",
        F.coalesce("prev_day", "_prev_day").alias("prev_day"),
        *keys,
        "avg_price",
        "prev_avg_price",
        F.coalesce("_cur", F.lit(False)).alias("_cur"),
        F.coalesce("_prev", F.lit(False)).alias("_prev"),
    )


def change_history(
    summary: DataFrame, keys: Sequence[str] = KEYS, only_dates: Sequence | None = None
) -> DataFrame:
    """Every stored snapshot but the first compared with the one before it.

    Output: ingest_date, prev_day, ``keys``, avg_price, prev_avg_price, pct_change.
    """
    return paired_history(summary, keys, only_dates).select(
        "ingest_date",
        "prev_day",
        *keys,
        "avg_price",
        "prev_avg_price",
        pct_change("avg_price", "prev_avg_price").alias("pct_change"),
    )


def alert_history(
    summary: DataFrame,
    threshold_pct: float = 10.0,
    keys: Sequence[str] = KEYS,
    only_dates: Sequence | None = None,
) -> DataFrame:
    """The rows of ``change_history`` that reach the threshold."""
    return threshold_filter(change_history(summary, keys, only_dates), threshold_pct)


def group_churn(summary: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Per stored date but the first: matched pairs, new groups and vanished groups."""
    h = paired_history(summary, keys)
    return h.groupBy("ingest_date", "prev_day").agg(
        F.count_if(F.col("_cur") & F.col("_prev")).alias("matched"),
        F.count_if(F.col("_cur") & ~F.col("_prev")).alias("new_groups"),
        F.count_if(~F.col("_cur") & F.col("_prev")).alias("vanished_groups"),
    )


DEFAULT_SWEEP = (5.0, 10.0, 15.0, 20.0, 25.0, 50.0)


def threshold_sweep(changes: DataFrame, thresholds: Sequence[float] = DEFAULT_SWEEP) -> DataFrame:
    """Number of changes reaching each threshold: ``threshold``, ``alerts``.

    One pass with a conditional count per threshold, then unpivoted to rows; no
    join between changes and thresholds.
    """
    ts = [float(t) for t in thresholds]
    counts = changes.agg(
        *[F.count_if(reaches("pct_change", t)).alias(f"_t{i}") for i, t in enumerate(ts)]
    )
    pairs = F.array(
        *[F.struct(F.lit(t).alias("threshold"), F.col(f"_t{i}").alias("alerts")) for i, t in enumerate(ts)]
    )
    return counts.select(F.inline(pairs)).select(
        F.col("threshold").cast("double"), F.col("alerts").cast("bigint")
    )


def snapshot_drift(stored: DataFrame, recomputed: DataFrame, keys: Sequence[str] = KEYS, tolerance: float = 1e-9) -> DataFrame:
    """Per stored date: how the stored snapshot compares with a recomputation.

    Pairs rows on (ingest_date, ``keys``); here NULL keys pair with each other. Output:
    ingest_date, matched (pairs whose means agree within ``tolerance``,
    relative, NULL equal to NULL, NaN equal to NaN), changed (other pairs),
    only_stored, only_recomputed. Dates come from ``stored``.
    """
    s = stored.select("ingest_date", *keys, F.col("avg_price").alias("_s"), F.lit(True).alias("_in_s"))
    r = recomputed.select("ingest_date", *keys, F.col("avg_price").alias("_r"), F.lit(True).alias("_in_r"))
    dates = stored.select("ingest_date").distinct()
    r = r.join(dates, "ingest_date", "left_semi")
    r = r.select(*(F.col(c).alias(f"_{c}") for c in ("ingest_date", *keys)), "_r", "_in_r")
    paired = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ("ingest_date", *keys)))
    j = s.join(r, paired, "full").withColumn("ingest_date", F.coalesce("ingest_date", "_ingest_date"))
    both = F.col("_in_s") & F.col("_in_r")
    # Spark orders NaN above every number and equal to itself, so numbers are
    # compared only when neither side is NaN.
    numbers = ~F.isnan("_s") & ~F.isnan("_r")
    close = F.abs(F.col("_s") - F.col("_r")) <= F.lit(tolerance) * F.greatest(F.abs("_s"), F.abs("_r"), F.lit(1.0))
    same = (
        (F.col("_s").isNull() & F.col("_r").isNull())
        | (F.isnan("_s") & F.isnan("_r"))
        | (numbers & close)
    )
    same = F.coalesce(same, F.lit(False))
    both = F.coalesce(both, F.lit(False))
    return j.groupBy("ingest_date").agg(
        F.count_if(both & same).alias("matched"),
        F.count_if(both & ~same).alias("changed"),
        F.count_if(F.col("_in_s") & F.col("_in_r").isNull()).alias("only_stored"),
        F.count_if(F.col("_in_r") & F.col("_in_s").isNull()).alias("only_recomputed"),
    )
