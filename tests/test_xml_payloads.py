"""XML payload parsing against a row-by-row ElementTree reading."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest

from fleetscope.operators import security, telemetry
from fleetscope.schemas import DDL_EVENTS, RING_BUFFER_RECORDS
from fleetscope.sources import read_table
from tests import xml_oracle
from tests.compare import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_timeline_matches_elementtree(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    actual = telemetry.cpu_memory_timeline(read_table(spark, root, "ring_buffer_records")).collect()
    assert_same_rows(actual, xml_oracle.timeline(os.path.join(root, "ring_buffer_records.parquet")), "timeline")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_security_log_matches_elementtree(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    actual = security.security_event_log(read_table(spark, root, "ddl_events")).collect()
    assert_same_rows(actual, xml_oracle.security_log(os.path.join(root, "ddl_events.parquet")), "security")


def test_hourly_summary_matches_pandas(spark, sf001):
    rows = xml_oracle.timeline(os.path.join(sf001, "ring_buffer_records.parquet"))
    df = pd.DataFrame(rows, columns=["server_name", "date_captured", "timestamp", "event_time", "p", "t", "m"])
    df["hour"] = df.event_time.dt.floor("h")
    df["bad"] = df[["p", "t", "m"]].isna().all(axis=1)
    expected = [
        (
            s,
            h.to_pydatetime(),
            len(g),
            None if g.p.isna().all() else g.p.mean(),
            None if g.t.isna().all() else int(g.t.max()),
            None if g.m.isna().all() else g.m.mean(),
            int(g.bad.sum()),
        )
        for (s, h), g in df.groupby(["server_name", "hour"])
    ]
    actual = telemetry.cpu_memory_hourly(telemetry.cpu_memory_timeline(read_table(spark, sf001, "ring_buffer_records")))
    assert_same_rows(actual.collect(), expected, "hourly")


def _ring(spark, records):
    t = dt.datetime(2026, 12, 1, 12, 0, 0)
    rows = [("srv", t, 1_000_000, rtype, ts, rec) for rtype, ts, rec in records]
    return spark.createDataFrame(rows, RING_BUFFER_RECORDS)


def test_timeline_edge_records(spark):
    # Made-up records for the test: repeated nodes, a missing node, junk after the root,
    # a truncated payload and another buffer type that mentions SystemHealth.
    health = "<Record><SchedulerMonitorEvent><SystemHealth>{}</SystemHealth></SchedulerMonitorEvent></Record>"
    records = [
        ("RING_BUFFER_SCHEDULER_MONITOR", 1_000_500, health.format("<SystemIdle>70</SystemIdle><SystemIdle>10</SystemIdle>"
                                                                  "<ProcessUtilization>20</ProcessUtilization>")),
        ("RING_BUFFER_SCHEDULER_MONITOR", 999_000, health.format("<MemoryUtilization>90</MemoryUtilization>") + "<"),
        ("RING_BUFFER_SCHEDULER_MONITOR", 999_500, health.format("<SystemIdle>5</SystemIdle>")[:60]),
        ("RING_BUFFER_RESOURCE_MONITOR", 999_700, health.format("<SystemIdle>5</SystemIdle>")),
        ("RING_BUFFER_SCHEDULER_MONITOR", 999_800, "<Record><SystemHealth/></Record>"),
    ]
    out = {r.timestamp: r for r in telemetry.cpu_memory_timeline(_ring(spark, records)).collect()}
    assert set(out) == {1_000_500, 999_000, 999_500}
    first = out[1_000_500]
    assert (first.process_cpu, first.total_cpu, first.memory_utilization) == (20, 30, None)
    assert first.event_time == dt.datetime(2026, 12, 1, 12, 0, 0, 500_000)
    junk = out[999_000]
    assert (junk.process_cpu, junk.total_cpu, junk.memory_utilization) == (None, None, 90)
    assert junk.event_time == dt.datetime(2026, 12, 1, 11, 59, 59)
    cut = out[999_500]
    assert (cut.process_cpu, cut.total_cpu, cut.memory_utilization) == (None, None, None)


def test_security_log_edge_events(spark):
    # Made-up DDL events for the test, one of them deliberately truncated.
    t = dt.datetime(2026, 12, 1, 8, 0, 0)
    good = (
        "<EVENT_INSTANCE><EventType>ADD_SERVER_ROLE_MEMBER</EventType><ObjectName>CORP\\x</ObjectName>"
        "<TSQLCommand><SetOptions A=\"ON\"/><CommandText>ALTER SERVER ROLE [sysadmin] ADD MEMBER [a&amp;b]</CommandText>"
        "</TSQLCommand></EVENT_INSTANCE><"
    )
    long_cmd = "<EVENT_INSTANCE><EventType>GRANT</EventType><TSQLCommand><CommandText>" + "x" * 6000 + "</CommandText></TSQLCommand></EVENT_INSTANCE>"
    rows = [
        (1, "srv", "DDL_SERVER_SECURITY_EVENTS", t, "CORP\\admin", good),
        (1, "srv", "DDL_SERVER_SECURITY_EVENTS", t, "CORP\\admin", good),
        (2, "srv", "DDL_DATABASE_SECURITY_EVENTS", t, None, good[:50]),
        (3, "srv", "DDL_TABLE_EVENTS", t, "u", good),
        (4, "srv", "DDL_DATABASE_SECURITY_EVENTS", t, "u", long_cmd),
    ]
    out = {r.event_id: r for r in security.security_event_log(spark.createDataFrame(rows, DDL_EVENTS)).collect()}
    assert set(out) == {1, 2, 4}
    assert out[1].event_type == "ADD_SERVER_ROLE_MEMBER" and out[1].schema_name is None
    assert out[1].tsql_command == "ALTER SERVER ROLE [sysadmin] ADD MEMBER [a&b]"
    assert out[2].event_type is None and out[2].tsql_command is None and out[2].login_name is None
    assert len(out[4].tsql_command) == 5000


def test_payload_with_a_document_type_does_not_fail(spark):
    # Made-up event for the test, carrying a DTD that the XPath reader refuses.
    x = (
        '<!DOCTYPE a [<!ENTITY e "x">]><EVENT_INSTANCE><EventType>A</EventType>'
        "<TSQLCommand><CommandText>c</CommandText></TSQLCommand></EVENT_INSTANCE>"
    )
    rows = [(1, "s", "DDL_SERVER_SECURITY_EVENTS", dt.datetime(2026, 1, 1), "u", x)]
    out = security.security_event_log(spark.createDataFrame(rows, DDL_EVENTS)).collect()
    assert len(out) == 1 and out[0].tsql_command is None
