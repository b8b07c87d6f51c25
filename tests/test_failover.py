"""Incident reports against SQL, and the borders of the time that an incident looks back on."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from fleetscope.operators import failover as ops
from fleetscope.plans import failover
from tests.compare import assert_same_rows
from tests.conftest import duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_incident_evidence(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    report = failover.replica_incident_report(spark, root)
    assert_same_rows(report.drop("detail").collect(), duck(root).execute(failover.INCIDENT_EVIDENCE_SQL).fetchall(), "incidents")
    found = report.where("source is not null")
    assert found.count() > 0 and found.where("source = 'errorlog' and detail is null").count() == 0


def test_both_ends_of_the_lookback_count(spark):
    start = dt.datetime(2026, 12, 1, 9)
    incident = [("a", "r", start, "g", "PRIMARY", "HEALTHY"), ("a", "r", start + dt.timedelta(hours=1), "g", None, "NOT_HEALTHY"), ("b", "r", start, "g", None, "NOT_HEALTHY")]
    incidents = spark.createDataFrame(
        incident, "server_name string, replica_id string, period_start timestamp_ntz, group_name string, role_desc string, synchronization_health_desc string"
    )
    minutes = {-121: 0, -120: 1, -60: 2, 0: 2, 1: 1, 60: 1, 61: 0}
    rows = [("a", str(m), start + dt.timedelta(minutes=m)) for m in minutes]
    records = spark.createDataFrame(rows, "server_name string, source_id string, record_time timestamp_ntz")
    report = ops.incident_report(incidents, records, dt.timedelta(hours=2)).collect()
    assert {m: sum(r.source_id == str(m) for r in report) for m in minutes} == minutes
    assert [r.source_id for r in report if r.server_name == "b"] == [None]
