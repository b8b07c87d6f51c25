"""Small built inputs with odd rows, checked against brute-force or SQL versions."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from fleetscope.functions import html_escape, legacy_datetime_stamp, quote_name
from fleetscope.operators import audit, backups, constraints, errorlog, storage
from fleetscope.schemas import ADMIN_ALLOWLIST, AUDIT_EVENTS, ERRORLOG_LINES
from fleetscope.sources import read_table
from tests.compare import assert_same_rows
from tests.conftest import duck


def test_legacy_stamp_and_text_helpers(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2022, 9, 2, 15, 5), "a<b&c", "a]b"), (dt.datetime(2027, 1, 1, 0, 0), ">", "x")],
        "t timestamp_ntz, s string, n string",
    )
    rows = df.select(legacy_datetime_stamp(F.col("t")), html_escape("s"), quote_name("n")).collect()
    assert rows[0] == ("Sep__2_2022__3_05PM", "a&lt;b&amp;c", "[a]]b]")
    assert rows[1] == ("Jan__1_2027_12_00AM", "&gt;", "[x]")


@pytest.mark.parametrize("max_rows", [1, 7, 50, 10_000])
def test_retention_purge_cap_matches_sql(spark, sf001, max_rows):
    history = read_table(spark, sf001, "file_snapshots").select(
        "server_name", "date_captured", "database_id", "file_id", "num_of_reads"
    )
    got = storage.retention_purge(history, max_rows=max_rows).collect()
    expected = duck(sf001).execute(
        f"""
        WITH r AS (
            SELECT server_name, date_captured, database_id, file_id, num_of_reads,
                   CASE WHEN date_captured < TIMESTAMP '2026-12-22 00:00:00' THEN row_number() OVER (
                       PARTITION BY server_name, date_captured < TIMESTAMP '2026-12-22 00:00:00'
                       ORDER BY date_captured, database_id, file_id) END AS k
            FROM file_snapshots)
        SELECT server_name, date_captured, database_id, file_id, num_of_reads FROM r WHERE k IS NULL OR k > {max_rows}
        """
    ).fetchall()
    assert_same_rows(got, expected, f"purge {max_rows}")


def test_purge_rounds_equal_repeated_purges(spark, sf001):
    history = read_table(spark, sf001, "file_snapshots").select(
        "server_name", "date_captured", "database_id", "file_id", "num_of_reads"
    )
    max_rows = 37
    rounds = {r.server_name: r for r in storage.retention_purge_rounds(history, max_rows=max_rows).collect()}
    current = history
    runs = {s: 0 for s in rounds}
    for _ in range(200):
        before = {r.server_name: r["count"] for r in current.groupBy("server_name").count().collect()}
        current = spark.createDataFrame(storage.retention_purge(current, max_rows=max_rows).collect(), history.schema)
        after = {r.server_name: r["count"] for r in current.groupBy("server_name").count().collect()}
        changed = [s for s in before if before[s] != after.get(s, 0)]
        if not changed:
            break
        for s in changed:
            runs[s] += 1
    for s, r in rounds.items():
        assert r.rounds == runs[s]
        assert r.remaining_rows == after[s]


def test_one_purge_leaves_the_newest_expired_row(spark):
    t = dt.datetime(2026, 12, 1)
    rows = [("s", t + dt.timedelta(hours=h), 1, 1, 0) for h in range(3)] + [("s", dt.datetime(2026, 12, 22), 1, 1, 0)]
    df = spark.createDataFrame(rows, "server_name string, date_captured timestamp_ntz, database_id int, file_id int, num_of_reads long")
    left = sorted(r.date_captured for r in storage.retention_purge(df, max_rows=2).collect())
    assert left == [t + dt.timedelta(hours=2), dt.datetime(2026, 12, 22)]


def test_rollover_with_small_segments_matches_sql(spark, sf001):
    got = audit.audit_rollover(read_table(spark, sf001, "audit_events"), max_bytes=50_000, max_rollover=3).collect()
    expected = duck(sf001).execute(
        """
        WITH e AS (SELECT DISTINCT event_id, server_name, event_time, record_bytes FROM audit_events WHERE event_time IS NOT NULL),
        r AS (SELECT *, coalesce(sum(coalesce(record_bytes, 0)) OVER (PARTITION BY server_name ORDER BY event_time, event_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) // 50000 AS segment FROM e)
        SELECT event_id, server_name, event_time, record_bytes, segment::BIGINT FROM r
        WHERE segment >= (SELECT max(segment) FROM r r2 WHERE r2.server_name = r.server_name) - 3
        """
    ).fetchall()
    assert_same_rows(got, expected, "rollover")


def test_rollover_with_repeats_and_missing_values(spark):
    t = dt.datetime(2026, 12, 1, 8)
    rows = [
        (1, "s", t, 60),
        (2, "s", t + dt.timedelta(seconds=10), None),
        (3, "s", t + dt.timedelta(seconds=10), 60),
        (3, "s", t + dt.timedelta(seconds=10), 60),
        (4, "s", t + dt.timedelta(minutes=2), 100),
        (5, "s", t + dt.timedelta(minutes=3), 5),
        (6, None, t, 60),
        (7, "s", None, 900),
        (8, "t", t, None),
    ]
    df = spark.createDataFrame(rows, "event_id long, server_name string, event_time timestamp_ntz, record_bytes long")
    kept = {n: sorted((r.event_id, r.segment) for r in audit.audit_rollover(df, 100, n).collect()) for n in (0, 1, 2)}
    assert kept[0] == [(5, 2), (8, 0)]
    assert kept[1] == [(4, 1), (5, 2), (8, 0)]
    assert kept[2] == [(1, 0), (2, 0), (3, 0), (4, 1), (5, 2), (8, 0)]
    assert audit.audit_rollover(df.limit(0)).collect() == []


@pytest.mark.parametrize("gap", [1, 7, 240])
def test_sessions_with_other_gaps_match_sql(spark, sf001, gap):
    got = audit.audit_sessions(read_table(spark, sf001, "audit_events"), gap).collect()
    expected = duck(sf001).execute(
        f"""
        WITH e AS (SELECT DISTINCT event_id, server_name, principal_name, event_time, succeeded FROM audit_events
                   WHERE event_time IS NOT NULL AND principal_name IS NOT NULL),
        f AS (SELECT *, CASE WHEN lag(event_time) OVER w IS NULL OR event_time - lag(event_time) OVER w > INTERVAL {gap} MINUTE
                             THEN 1 ELSE 0 END AS starts
              FROM e WINDOW w AS (PARTITION BY server_name, principal_name ORDER BY event_time, event_id)),
        s AS (SELECT *, sum(starts) OVER (PARTITION BY server_name, principal_name ORDER BY event_time, event_id) AS n FROM f)
        SELECT server_name, principal_name, min(event_time), max(event_time), count(*), count(*) FILTER (WHERE NOT succeeded)
        FROM s GROUP BY server_name, principal_name, n
        """
    ).fetchall()
    assert_same_rows(got, expected, f"sessions {gap}")


def test_session_boundary_is_inclusive(spark):
    t = dt.datetime(2026, 11, 1, 10, 0)
    rows = [
        (1, "s", "f", t, "G", True, "p", None, None, 1),
        (2, "s", "f", t + dt.timedelta(minutes=30), "G", False, "p", None, None, 1),
        (3, "s", "f", t + dt.timedelta(minutes=60, microseconds=1), "G", True, "p", None, None, 1),
        (3, "s", "f", t + dt.timedelta(minutes=60, microseconds=1), "G", True, "p", None, None, 1),
    ]
    out = sorted(audit.audit_sessions(spark.createDataFrame(rows, AUDIT_EVENTS)).collect())
    assert [(r.events, r.failures) for r in out] == [(2, 1), (1, 0)]


def test_month_windows_are_unbroken_and_cover_each_range(spark, sf001):
    ranges = backups.history_ranges(read_table(spark, sf001, "backup_history"))
    months = backups.month_windows(ranges).collect()
    by_key = {}
    for m in months:
        by_key.setdefault((m.server_name, m.database_key), []).append(m)
    for r in ranges.collect():
        ms = sorted(by_key[(r.server_name, r.database_key)], key=lambda m: m.month_start)
        assert ms[0].month_start <= r.start_date <= ms[0].month_end
        assert ms[-1].month_start <= r.end_date - dt.timedelta(days=1) <= ms[-1].month_end
        for a, b in zip(ms, ms[1:]):
            assert b.month_start == a.month_end + dt.timedelta(days=1)
    leap = spark.createDataFrame([("s", "d", dt.date(2024, 1, 31), dt.date(2024, 3, 1))], "server_name string, database_key string, start_date date, end_date date")
    feb = [m for m in backups.month_windows(leap).collect() if m.month_start.month == 2][0]
    assert feb.month_end == dt.date(2024, 2, 29) and feb.file_name == "Output-February_2024.csv"
    assert feb.label == "BETWEEN 2024-02-01 AND 2024-02-29"


def test_defaults_only_fill_omitted_columns(spark, sf001):
    allow = read_table(spark, sf001, "admin_allowlist")
    full = constraints.apply_defaults(allow)
    assert sorted(full.collect(), key=repr) == sorted(allow.collect(), key=repr)
    omitted = constraints.apply_defaults(allow.drop("is_active", "date_captured", "captured_by"))
    assert omitted.count() == allow.count()
    assert omitted.filter("is_active AND captured_by = 'CORP\\\\svc_review' AND date_captured = TIMESTAMP_NTZ'2027-01-01 00:00:00'").count() == allow.count()
    assert omitted.columns == full.columns


def test_constraint_rules_on_built_rows(spark):
    # Made-up approval rows for the test: a repeated key in other spellings, a null login, an over-long name.
    rows = [
        ("srv", "x", True, None, None, dt.datetime(2026, 1, 1), "me"),
        ("SRV ", "X", True, None, None, dt.datetime(2026, 1, 1), "me"),
        ("srv", None, None, None, None, None, None),
        ("gone", "y" * 130, True, None, "c" * 2001, dt.datetime(2026, 1, 1), "me"),
    ]
    allow = spark.createDataFrame(rows, ADMIN_ALLOWLIST)
    servers = spark.createDataFrame([("srv", True, None, None, dt.datetime(2026, 1, 1), "me")], "server_name string, is_active boolean, date_disabled timestamp_ntz, comments string, date_captured timestamp_ntz, captured_by string")
    pk = constraints.primary_key_violations(allow, "admin_allowlist", ["server_name", "login_name"]).collect()
    assert sorted(((r.server_key, r.login_key, r.rows, r.has_null) for r in pk), key=repr) == sorted(
        [("srv", None, 1, True), ("srv", "x", 2, False)], key=repr
    )
    fk = constraints.foreign_key_violations(allow, servers).select("server_name").collect()
    assert [r.server_name for r in fk] == ["gone"]
    cv = sorted(((r.column_name, r.rule, r.actual_length) for r in constraints.column_violations(allow, "admin_allowlist").collect()), key=repr)
    assert cv == sorted([
        ("captured_by", "not_null", None), ("comments", "max_length", 2001), ("date_captured", "not_null", None),
        ("is_active", "not_null", None), ("login_name", "max_length", 130), ("login_name", "not_null", None),
    ], key=repr)


def test_errorlog_parsing_of_built_lines(spark):
    # Made-up log lines for the test, including a continuation line and one without text.
    rows = [
        ("s", "ERRORLOG", 1, "2026-10-01 11:01:58.93 Server      Logging SQL Server messages in file '/var/log/db/ERRORLOG'."),
        ("s", "ERRORLOG", 2, "        continuation text  "),
        ("s", "ERRORLOG", 3, "2026-10-02 00:00:00.00 spid5s"),
        ("s", "ERRORLOG", 4, "2026-10-02 00:00:01.50 Logon   Error: 18456, Severity: 14, State: 8."),
        ("s", "ERRORLOG", 5, "2026-10-02 00:00:02.50 Logon   Error: 18456, Severity: 16, State: 8."),
    ]
    parsed = {r.line_no: r for r in errorlog.parse_lines(spark.createDataFrame(rows, ERRORLOG_LINES)).collect()}
    assert parsed[1].process_info == "Server" and parsed[1].log_date == dt.datetime(2026, 10, 1, 11, 1, 58, 930000)
    assert parsed[2].log_date is None and parsed[2].log_text == "continuation text"
    assert parsed[3].process_info == "spid5s" and parsed[3].log_text == ""
    directory = errorlog.errorlog_directory(errorlog.parse_lines(spark.createDataFrame(rows, ERRORLOG_LINES))).collect()
    assert directory[0].log_directory == "/var/log/db/"
    summary = errorlog.errorlog_error_summary(errorlog.parse_lines(spark.createDataFrame(rows, ERRORLOG_LINES))).collect()
    assert [(r.error_number, r.occurrences, r.max_severity) for r in summary] == [(18456, 2, 16)]


def test_results_survive_repartitioning(spark, sf001):
    events = read_table(spark, sf001, "audit_events")
    a = audit.audit_activity_daily(events).collect()
    b = audit.audit_activity_daily(events.repartition(17)).collect()
    assert_same_rows(a, b, "repartitioned")


def test_adding_a_server_changes_no_other_server(spark, sf001):
    history = read_table(spark, sf001, "backup_history")
    catalog = read_table(spark, sf001, "db_catalog")
    base = backups.backup_freshness(catalog, history).collect()
    def clone(df):
        return df.withColumn("server_name", F.concat(F.col("server_name"), F.lit(".clone")))

    more = backups.backup_freshness(catalog.unionByName(clone(catalog)), history.unionByName(clone(history))).collect()
    assert_same_rows([r for r in more if not r.server_name.endswith(".clone")], base, "other servers")
    assert len(more) == 2 * len(base)


def test_every_exported_table_reads_with_its_schema(spark, data_root):
    from fleetscope.schemas import TABLES

    for folder in ["sf0.001", "odd"]:
        for name in TABLES:
            assert read_table(spark, os.path.join(data_root, folder), name).schema == TABLES[name]


def test_impossible_log_date_gives_null_time(spark):
    # Made-up log line for the test with a month that does not exist.
    rows = [("s", "ERRORLOG", 1, "2026-13-45 11:01:58.93 Server      text")]
    parsed = errorlog.parse_lines(spark.createDataFrame(rows, ERRORLOG_LINES)).collect()
    assert parsed[0].log_date is None and parsed[0].process_info == "Server" and parsed[0].log_text == "text"
