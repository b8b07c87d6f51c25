"""Streaming jobs: several micro-batches, a stop and restart, and re-landed files."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetscope.operators import audit, security, storage, telemetry
from fleetscope.plans import streams
from fleetscope.schemas import AUDIT_EVENTS
from fleetscope.sources import read_table
from fleetscope.streaming import jobs
from tests.compare import assert_same_rows
from tests.conftest import duck


def land(source: str, folder: str, parts: int, prefix: str) -> list[str]:
    """Split one export into ``parts`` files in ``folder`` (row order kept)."""
    table = pq.read_table(source)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"{prefix}-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def run(query_factory):
    started = query_factory()
    for q in started if isinstance(started, list) else [started]:
        q.awaitTermination()
        assert q.exception() is None


@pytest.fixture()
def dirs(tmp_path):
    stage, landing = tmp_path / "stage", tmp_path / "landing"
    stage.mkdir()
    landing.mkdir()
    return str(stage), str(landing), str(tmp_path)


def _two_phase(source, dirs, start, newest_first=False):
    """Land half the files, run, land the rest plus a re-sent copy, run again from the checkpoint."""
    stage, landing, base = dirs
    files = land(source, stage, 4, "export")
    if newest_first:
        files = files[::-1]
    for f in files[:2]:
        shutil.copy(f, landing)
    run(start)
    for f in files[2:]:
        shutil.copy(f, landing)
    shutil.copy(files[0], os.path.join(landing, "export-resent.parquet"))
    run(start)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audit_event_stream(spark, data_root, dirs, folder):
    sf001 = os.path.join(data_root, folder)
    base = dirs[2]
    landing = jobs.Landing(dirs[1], max_files_per_trigger=1)
    start = lambda: jobs.audit_event_stream(
        spark, landing, f"{base}/audit", f"{base}/quarantine", f"{base}/cp", available_now=True
    )
    _two_phase(os.path.join(sf001, "audit_events.parquet"), dirs, start)
    events = read_table(spark, sf001, "audit_events")
    expected = audit.audit_policy_filter(audit.well_formed(events))
    got = jobs.audit_table(spark, f"{base}/audit").rows().select(*audit.RECORD_COLUMNS)
    assert_same_rows(got.collect(), expected.collect(), "audit stream")
    quarantined = spark.read.parquet(f"{base}/quarantine")
    assert quarantined.select("event_id").distinct().count() == audit.malformed(events).select("event_id").distinct().count()
    assert quarantined.join(expected, "event_id").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_security_event_stream(spark, data_root, dirs, folder):
    sf001 = os.path.join(data_root, folder)
    base = dirs[2]
    start = lambda: jobs.security_event_stream(
        spark, jobs.Landing(dirs[1], max_files_per_trigger=1), f"{base}/log", f"{base}/cp", available_now=True
    )
    _two_phase(os.path.join(sf001, "ddl_events.parquet"), dirs, start)
    expected = security.security_event_log(read_table(spark, sf001, "ddl_events"))
    got = jobs.security_table(spark, f"{base}/log").rows().select(*expected.columns)
    assert_same_rows(got.collect(), expected.collect(), "security stream")


@pytest.mark.parametrize("newest_first", [False, True])
def test_file_io_capture_stream(spark, sf001, dirs, newest_first):
    base = dirs[2]
    start = lambda: jobs.file_io_capture_stream(
        spark, jobs.Landing(dirs[1], max_files_per_trigger=1), f"{base}/history", f"{base}/cp", available_now=True
    )
    _two_phase(os.path.join(sf001, "file_snapshots.parquet"), dirs, start, newest_first)
    expected = storage.appended_rows(read_table(spark, sf001, "file_snapshots"))
    got = jobs.io_history_table(spark, f"{base}/history").rows().select(*expected.columns)
    assert_same_rows(got.collect(), expected.collect(), "io stream")


def test_backup_history_merge(spark, sf001, dirs):
    base = dirs[2]
    start = lambda: jobs.backup_history_merge(
        spark, jobs.Landing(dirs[1], max_files_per_trigger=1), f"{base}/history", f"{base}/cp", available_now=True
    )
    _two_phase(os.path.join(sf001, "backup_history.parquet"), dirs, start)
    expected = read_table(spark, sf001, "backup_history").distinct()
    got = jobs.read_backup_history(spark, f"{base}/history").select(*expected.columns)
    assert_same_rows(got.collect(), expected.collect(), "backup merge")
    assert got.count() == got.select("backup_set_id").distinct().count()


def test_cpu_memory_stream_keeps_latest_capture(spark, sf001, dirs):
    stage, landing, base = dirs
    source = os.path.join(sf001, "ring_buffer_records.parquet")
    table = pq.read_table(source)
    # A second, later export of the first half of the records: same records, read one hour later.
    later = table.slice(0, table.num_rows // 2)
    later = later.set_column(
        later.schema.get_field_index("date_captured"),
        "date_captured",
        pa.compute.add(later["date_captured"], pa.scalar(dt.timedelta(hours=1), pa.duration("us"))),
    )
    later = later.set_column(later.schema.get_field_index("ms_ticks"), "ms_ticks", pa.compute.add(later["ms_ticks"], 3_600_000))
    pq.write_table(later, os.path.join(stage, "later.parquet"))
    start = lambda: jobs.cpu_memory_stream(
        spark, jobs.Landing(landing, max_files_per_trigger=1), f"{base}/timeline", f"{base}/cp", available_now=True
    )
    _two_phase(source, dirs, start)
    shutil.copy(os.path.join(stage, "later.parquet"), landing)
    run(start)
    both = spark.read.parquet(source).unionByName(spark.read.parquet(os.path.join(stage, "later.parquet")))
    expected = telemetry.latest_record_per_key(telemetry.cpu_memory_timeline(both))
    got = jobs.read_timeline(spark, f"{base}/timeline").select(*expected.columns)
    assert_same_rows(got.collect(), expected.collect(), "cpu stream")


@pytest.mark.parametrize("newest_first", [False, True])
def test_failed_login_bursts(spark, data_root, dirs, newest_first):
    sf01 = os.path.join(data_root, "sf0.1")
    base = dirs[2]
    start = lambda: jobs.failed_login_bursts(
        spark, jobs.Landing(dirs[1], max_files_per_trigger=1), f"{base}/bursts", f"{base}/cp", threshold=2,
        available_now=True,
    )
    _two_phase(os.path.join(sf01, "audit_events.parquet"), dirs, start, newest_first)
    expected = duck(sf01).execute(
        """
        WITH e AS (SELECT DISTINCT event_id, server_name, principal_name, event_time FROM audit_events
                   WHERE action_group = 'FAILED_LOGIN_GROUP' AND event_time IS NOT NULL AND principal_name IS NOT NULL)
        SELECT server_name, principal_name, time_bucket(INTERVAL 5 MINUTE, event_time),
               time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE, count(*)
        FROM e GROUP BY ALL HAVING count(*) >= 2
        """
    ).fetchall()
    assert expected, "the sample needs at least one window with two failures"
    got = jobs.read_bursts(spark, f"{base}/bursts")
    rows = [] if got is None else got.select("server_name", "principal_name", "window_start", "window_end", "failures").collect()
    assert_same_rows(rows, expected, "bursts")


def test_empty_landing_folder_writes_nothing(spark, dirs):
    base = dirs[2]
    run(lambda: jobs.security_event_stream(spark, jobs.Landing(dirs[1]), f"{base}/log", f"{base}/cp", available_now=True))
    assert jobs.security_table(spark, f"{base}/log").rows().count() == 0


@pytest.mark.parametrize("name", ["audit_event_stream", "security_event_stream", "failed_login_bursts", "backup_history_merge"])
def test_exports_of_several_files_and_empty_exports(spark, data_root, tmp_path, name):
    source = os.path.join(data_root, "sf0.001")
    table = {"security_event_stream": "ddl_events", "backup_history_merge": "backup_history"}.get(name, "audit_events")
    whole = spark.read.parquet(os.path.join(source, f"{table}.parquet"))
    whole.repartition(3).write.parquet(str(tmp_path / f"several/{table}.parquet"))
    whole.limit(0).write.parquet(str(tmp_path / f"empty/{table}.parquet"))
    more = {"threshold": 1} if name == "failed_login_bursts" else {}
    one = getattr(streams, name)(spark, source, **more).collect()
    assert one
    assert_same_rows(getattr(streams, name)(spark, str(tmp_path / "several"), **more).collect(), one, name)
    assert getattr(streams, name)(spark, str(tmp_path / "empty"), **more).collect() == []


def test_repeats_after_the_retention_and_events_from_the_future(spark, tmp_path):
    def event(number, minute, year=2026):
        at = dt.datetime(year, 12, 1, 8, minute)
        return (number, "a", "f", at, "FAILED_LOGIN_GROUP", False, "p", None, None, 10)

    landing, base = str(tmp_path / "landing"), str(tmp_path)
    os.makedirs(landing)
    batches = [[event(1, 0), event(2, 1)], [event(3, 0, 2099)], [event(1, 0), event(4, 2)]]
    for number, batch in enumerate(batches):
        spark.createDataFrame(batch, AUDIT_EVENTS).coalesce(1).write.parquet(f"{landing}/{number}")
        files = jobs.Landing(f"{landing}/*")
        run(lambda: jobs.failed_login_bursts(spark, files, f"{base}/bursts", f"{base}/cp1", 2, available_now=True))
        run(
            lambda: jobs.audit_event_stream(
                spark, files, f"{base}/audit", f"{base}/bad", f"{base}/cp2", available_now=True, retention="1 second"
            )
        )
    assert [(r.window_start.minute, r.failures) for r in jobs.read_bursts(spark, f"{base}/bursts").collect()] == [(0, 3)]
    assert sorted(r.event_id for r in jobs.read_events(jobs.audit_table(spark, f"{base}/audit")).collect()) == [1, 2, 3, 4]
