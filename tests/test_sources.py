"""Sources other than the Parquet exports: text error logs and JSON audit files."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetscope.plans import audit
from fleetscope.sources import read_table
from fleetscope.sources.errorlog_files import read_errorlog_files
from tests.compare import assert_same_rows


def test_text_error_logs_round_trip(spark, sf001, tmp_path):
    lines = pd.read_parquet(os.path.join(sf001, "errorlog_lines.parquet"))
    for (server, log_file), group in lines.groupby(["server_name", "log_file"]):
        folder = tmp_path / server
        folder.mkdir(exist_ok=True)
        text = "\n".join(group.sort_values("line_no").line) + "\n"
        (folder / log_file).write_text(text, encoding="utf-8")
    got = read_errorlog_files(spark, str(tmp_path / "*" / "ERRORLOG*"))
    # Files were written from consecutive lines, so line numbers restart at 1 per file.
    expected = read_table(spark, sf001, "errorlog_lines")
    renumbered = expected.withColumn(
        "line_no", F.row_number().over(Window.partitionBy("server_name", "log_file").orderBy("line_no"))
    )
    assert_same_rows(got.collect(), renumbered.collect(), "text logs")


def test_lines_are_numbered_across_the_splits_of_a_file(spark, tmp_path):
    """Files of several splits and of one, with long and empty lines at the borders."""
    texts = {
        "a/ERRORLOG": [f"line {i} " + "x" * (i * 37 % 300) for i in range(400)],
        "a/ERRORLOG.1": ["", "", "y" * 9000, "", "end"],
        "b/ERRORLOG": [],
    }
    for name, lines in texts.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes("".join(f"{line}\r\n" for line in lines).encode())
    held = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    try:
        got = read_errorlog_files(spark, str(tmp_path / "*" / "ERRORLOG*"))
        assert got.rdd.getNumPartitions() > 10
        found = {tuple(r) for r in got.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", held)
    assert found == {(*name.split("/"), i + 1, line) for name, lines in texts.items() for i, line in enumerate(lines)}


def test_audit_file_scan_reads_json_exports(spark, sf001, tmp_path):
    events = read_table(spark, sf001, "audit_events")
    folder = str(tmp_path / "json")
    events.write.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(folder)
    got = audit.audit_file_scan(spark, sf001, pattern=os.path.join(folder, "*.json"), fmt="json")
    assert_same_rows(got.collect(), events.collect(), "json audit files")


def test_audit_file_scan_keeps_nulls_and_reads_every_file(spark, sf001, tmp_path):
    events = read_table(spark, sf001, "audit_events").withColumn("audit_file", F.lit(None).cast("string"))
    folder = str(tmp_path / "parquet")
    events.repartition(3).write.parquet(folder)
    got = audit.audit_file_scan(spark, sf001, pattern=os.path.join(folder, "*.parquet"))
    assert got.filter(F.col("audit_file").isNotNull()).count() == 0
    assert got.count() == events.count()
    assert audit.landed_file(got).select("landed_file").distinct().count() == 3


def test_text_error_logs_with_windows_line_endings(spark, tmp_path):
    # Made-up log lines for the test, written with CRLF endings as Windows hosts do.
    folder = tmp_path / "srv-a"
    folder.mkdir()
    lines = ["2026-10-01 11:01:58.93 Server      first", "        continued", "2026-10-01 11:02:00.00 spid5s      last"]
    (folder / "ERRORLOG.1").write_bytes(("\r\n".join(lines) + "\r\n").encode("utf-8"))
    got = sorted(read_errorlog_files(spark, str(tmp_path / "*" / "ERRORLOG*")).collect())
    assert [(r.server_name, r.log_file, r.line_no, r.line) for r in got] == [
        ("srv-a", "ERRORLOG.1", i + 1, line) for i, line in enumerate(lines)
    ]
