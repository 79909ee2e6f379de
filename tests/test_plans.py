"""Physical plans: column pruning, pushed filters, partition pruning, no Python UDFs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricedrift.operators.audit import landing_quarantine
from pricedrift.operators.snapshots import snapshots_as_of
from pricedrift.plans import reports
from pricedrift.sources.summary_store import read_location, replace_dates
from pricedrift.sources.tables import csv_landing, read_listing_rows, read_summary
from tests.conftest import dated


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


# The last two jobs return what they stored, so the frames that they store are looked at.
LANDING_SCANS = {
    "daily_snapshot": dated(reports.daily_snapshot_job),
    "landing_audit": reports.landing_audit_job,
    "landing_quarantine": lambda spark, folder: landing_quarantine(read_listing_rows(spark, folder)),
    "snapshot_backfill": lambda spark, folder: snapshots_as_of(csv_landing(read_listing_rows(spark, folder)), ["2026-01-01", "2026-06-30"]),
}


@pytest.mark.parametrize("name", sorted(LANDING_SCANS))
def test_landing_scans_read_only_needed_columns(spark, tables_small, name):
    plan = plan_of(LANDING_SCANS[name](spark, tables_small))
    assert "ReadSchema: struct<object_key:string,landed_at:timestamp,make:string,country:string,price:string>" in plan
    assert "notes" not in plan


def test_landing_date_reaches_the_scan(spark, tables_small):
    plan = plan_of(dated(reports.daily_snapshot_job)(spark, tables_small))
    assert "LessThan(landed_at," in plan


def test_snapshot_read_prunes_partitions(spark, tables_small, scratch):
    loc = f"{scratch}/pruned-summary"
    replace_dates(read_summary(spark, tables_small), loc)
    df = read_location(spark, loc).where(F.col("ingest_date") == F.lit(dt.date(2026, 6, 26)))
    plan = plan_of(df)
    assert "PartitionFilters: [isnotnull(ingest_date" in plan and "(ingest_date" in plan
    assert df.count() > 0


@pytest.mark.parametrize("name", [n for n in dir(reports) if n.endswith("_job") and n != "history_replay_job"])
def test_no_python_udfs(spark, tables_small, name):
    plan = plan_of(dated(getattr(reports, name))(spark, tables_small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan
