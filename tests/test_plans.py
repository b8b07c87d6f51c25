"""Physical-plan properties that matter at scale: JVM-only work, pushed filters, pruned columns."""

from __future__ import annotations

import pytest

from fleetscope.plans import audit, backups, indexes


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_capture_filter_reaches_the_scan(spark, sf001):
    plan = _plan(backups.backup_freshness(spark, sf001))
    assert "LessThanOrEqual(date_captured" in plan
    assert "In(type, [D,I,L])" in plan


@pytest.mark.parametrize(
    "job",
    [audit.audit_activity_daily, audit.audit_sessions, audit.audit_rollover, audit.audit_top_principals_approx],
)
def test_audit_statement_text_is_not_read(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert scans and all("statement" not in line for line in scans)


def test_index_reports_need_no_shuffle(spark, sf001):
    for job in (indexes.index_size, indexes.index_details, indexes.index_column_lists, indexes.unused_indexes):
        assert "Exchange" not in _plan(job(spark, sf001))


def test_audit_rollover_reads_and_deals_out_the_trail_once(spark, sf001):
    job = audit.audit_rollover(spark, sf001)
    job.collect()
    ran = _plan(job).split("Initial Plan")[0]
    assert ran.count("FileScan") == 1
    dealt = [line for line in ran.splitlines() if "record_bytes" in line and "ReusedExchange" in line]
    assert len(dealt) == 1
