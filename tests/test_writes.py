"""Jobs that write tables: round trips, reruns, replays and layout."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetscope.operators import backups as backup_ops
from fleetscope.operators import security
from fleetscope.plans import backups, storage, streams, telemetry
from fleetscope.schemas import ADMIN_ALLOWLIST
from fleetscope.sinks.csv import read_monthly_csv, write_monthly_csv
from fleetscope.sinks import days
from fleetscope.sources import read_table
from tests.compare import assert_same_rows


def test_time_clustered_files_cover_disjoint_sorted_ranges(spark, sf001, tmp_path):
    path = str(tmp_path / "log")
    written = telemetry.time_clustered_write(spark, sf001, log_path=path, partitions=4)
    expected = security.security_event_log(read_table(spark, sf001, "ddl_events")).select(*telemetry.TIME_CLUSTERED_COLUMNS)
    assert_same_rows(written.collect(), expected.collect(), "written log")
    ranges = []
    for f in sorted(glob.glob(os.path.join(path, "*.parquet"))):
        times = pq.read_table(f, columns=["post_time"]).column("post_time").to_pylist()
        if times:
            assert times == sorted(times)
            ranges.append((times[0], times[-1]))
    assert len(ranges) > 1
    ranges.sort()
    for (_, end), (start, _) in zip(ranges, ranges[1:]):
        assert end <= start


def test_freshness_report_rerun_replaces_only_its_date(spark, sf001, tmp_path):
    path = str(tmp_path / "report")
    first = backups.backup_freshness_report(spark, sf001, report_path=path).count()  # counted before the rerun
    other = dt.datetime(2026, 12, 15)
    backups.backup_freshness_report(spark, sf001, as_of=other, report_path=path)
    again = backups.backup_freshness_report(spark, sf001, report_path=path)
    assert again.count() == first
    schema = again.withColumn("capture_date", F.current_date()).schema
    table = backups.freshness_reports(spark, path, schema).rows()
    assert table.where(F.col("capture_date") == dt.date(2027, 1, 1)).count() == first
    dates = {r.capture_date for r in table.select("capture_date").distinct().collect()}
    assert dates == {dt.date(2027, 1, 1), dt.date(2026, 12, 15)}


def test_monthly_export_round_trip_and_rerun(spark, sf001, tmp_path):
    path = str(tmp_path / "csv")
    first = backups.monthly_backup_export(spark, sf001, export_path=path).collect()
    expected = backup_ops.export_rows(read_table(spark, sf001, "backup_history"))
    assert_same_rows(first, expected.collect(), "export")
    folders = sorted(os.listdir(path))
    assert all(f.startswith("file_name=Output-") or f.startswith("_") for f in folders)
    again = backups.monthly_backup_export(spark, sf001, export_path=path)
    assert again.count() == len(first)


def test_history_append_is_not_idempotent(spark, sf001, tmp_path):
    path = str(tmp_path / "history")
    once = storage.history_append(spark, sf001, history_path=path).count()
    twice = storage.history_append(spark, sf001, history_path=path).count()
    assert twice == 2 * once
    assert all(d.name.startswith("capture_date=") for d in os.scandir(path) if d.is_dir())


def test_file_io_capture_goes_on_from_the_last_purge(spark, sf001, tmp_path):
    folder = str(tmp_path / "capture")
    cutoff = dt.datetime(2026, 12, 22)
    expired = [
        storage.file_io_capture(spark, sf001, max_rows=20, folder=folder).filter(F.col("date_captured") < cutoff).count()
        for _ in range(2)
    ]
    snapshots = read_table(spark, sf001, "file_snapshots")
    per_server = [r["count"] for r in snapshots.filter(F.col("date_captured") < cutoff).groupBy("server_name").count().collect()]
    assert expired == [sum(max(0, n - 20 * k) for n in per_server) for k in (1, 2)]
    assert storage.file_io_capture(spark, sf001, as_of=dt.datetime(2027, 2, 1), folder=str(tmp_path / "late")).count() == 0


def test_a_late_capture_enters_the_history_and_purged_rows_stay_out(spark, sf001, tmp_path):
    """The second run gets a capture that the first lacked, between captures it had; only days that change are written."""
    snapshots = read_table(spark, sf001, "file_snapshots")
    server = snapshots.orderBy("server_name").first().server_name
    times = [r[0] for r in snapshots.where(F.col("server_name") == server).select("date_captured").distinct().orderBy("date_captured").collect()]
    late = (F.col("server_name") == server) & (F.col("date_captured") == times[-2])
    for name, rows in (("first", snapshots.where(~late)), ("second", snapshots)):
        rows.write.parquet(str(tmp_path / name / "file_snapshots.parquet"))
        read_table(spark, sf001, "db_catalog").write.parquet(str(tmp_path / name / "db_catalog.parquet"))
    folder = str(tmp_path / "lasting")
    run = lambda name, most: storage.file_io_capture(spark, str(tmp_path / name), max_rows=most, folder=folder)
    expected = storage.file_io_capture(spark, str(tmp_path / "second"), folder=str(tmp_path / "fresh")).collect()
    assert run("first", 10_000).where(late).count() == 0
    written = set(glob.glob(f"{folder}/history/data/writer=upkeep/*/*"))
    assert_same_rows(run("second", 0).collect(), expected, "history with the late capture")
    assert set(glob.glob(f"{folder}/history/data/writer=upkeep/*/*")) == written
    assert_same_rows(run("second", 10_000).collect(), expected, "history after one more run")


def test_freshness_report_without_captures_is_empty(spark, sf001, tmp_path):
    assert backups.backup_freshness_report(spark, sf001, dt.datetime(2000, 1, 1), str(tmp_path / "r")).collect() == []


def test_monthly_csv_keeps_every_value(spark, tmp_path):
    at = dt.datetime(2026, 12, 1)
    names = ["", None, "a\nb", 'say "x"', "ends in \\", " blank ", "\\N?"]
    rows = spark.createDataFrame([(i, n, at) for i, n in enumerate(names)], "id int, name string, at timestamp_ntz")
    write_monthly_csv(rows, "at", str(tmp_path / "csv"))
    back = read_monthly_csv(spark, str(tmp_path / "csv"), rows.schema)
    assert [r.name for r in back.orderBy("id").collect()] == names


def _winners(rows):
    """Brute-force allowlist merge: per normalized key, the greatest date_captured (null oldest)."""
    best = {}
    for r in rows:
        if r["server_name"] is None or r["login_name"] is None:
            continue
        key = (r["server_name"].rstrip(" ").lower(), r["login_name"].rstrip(" ").lower())
        stamp = r["date_captured"] or dt.datetime.min
        if key not in best or stamp > best[key][0]:
            best[key] = (stamp, r)
    return best


def test_allowlist_upsert_in_batches_with_replay(spark, sf001, tmp_path):
    allow = read_table(spark, sf001, "admin_allowlist")
    rows = [r.asDict() for r in allow.collect()]
    target, quarantine = str(tmp_path / "allow"), str(tmp_path / "quarantine")
    batches = [rows[i::3] for i in range(3)]
    for batch in batches + [batches[0]]:
        streams.merge_allowlist(spark.createDataFrame(batch, ADMIN_ALLOWLIST), target, quarantine)
    merged = streams.read_allowlist(spark, target).collect()
    best = _winners(rows)
    assert len(merged) == len(best)
    for m in merged:
        stamp, r = best[(m.server_key, m.login_key)]
        assert (m.date_captured or dt.datetime.min) == stamp
        assert m.is_active == (True if r["is_active"] is None else r["is_active"])
    assert spark.read.parquet(quarantine).count() == len(
        {repr(r) for r in rows if r["server_name"] is None or r["login_name"] is None}
    )
