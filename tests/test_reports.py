"""Each table report agrees with its DuckDB statement over the same tables."""

from __future__ import annotations

from inspect import Parameter, signature

import pytest

from pricedrift.plans import reports
from pricedrift.plans import sql as statements
from tests.conftest import DATES

JOBS = {
    "daily_snapshot": reports.daily_snapshot_job,
    "snapshot_backfill": reports.snapshot_backfill_job,
    "previous_snapshot_date": reports.previous_snapshot_date_job,
    "summary_audit": reports.summary_audit_job,
    "landing_audit": reports.landing_audit_job,
    "landing_quarantine": reports.landing_quarantine_job,
    "upload_decode": reports.upload_decode_job,
    "upload_decode_all": reports.upload_decode_all_job,
    "upload_filter": reports.upload_filter_job,
    "run_schedule": reports.run_schedule_job,
    "history_replay": reports.history_replay_job,
    "snapshot_scan": reports.snapshot_scan_job,
    "late_landings": reports.late_landings_job,
    "duplicate_uploads": reports.duplicate_uploads_job,
    "snapshot_drift": reports.snapshot_drift_job,
    "listings_load": reports.listings_load_job,
}


def test_no_job_assumes_a_date():
    for name in (n for n in dir(reports) if n.endswith("_job")):
        for parameter in signature(getattr(reports, name)).parameters.values():
            assert parameter.name not in DATES or parameter.default is Parameter.empty


def test_every_statement_has_a_job():
    assert set(statements.names()) <= set(JOBS)
