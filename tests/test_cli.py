"""The command-line runner lists jobs and writes a job's result."""

from __future__ import annotations

from fleetscope.__main__ import main


def test_run_writes_parquet(spark, sf0001, tmp_path):
    out = str(tmp_path / "status")
    assert main(["log_backup_status", sf0001, "--out", out, "--as-of", "2027-01-01T00:00:00"]) == 0
    written = spark.read.parquet(out)
    assert written.count() > 0 and "log_backup_minutes_ago" in written.columns
