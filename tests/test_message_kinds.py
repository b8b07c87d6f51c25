"""Learned kinds of error-log messages. All log lines here are made up for the tests."""

from __future__ import annotations

import os
import random
from datetime import date, datetime, timedelta

from fleetscope.plans import telemetry
from fleetscope.schemas import ERRORLOG_LINES

END = datetime(2026, 11, 30, 12)


def _written(spark, folder, messages):
    rows = []
    for n, (server, days_ago, text) in enumerate(messages):
        stamp = (END - timedelta(days=days_ago)).strftime("%Y-%m-%d %H:%M:%S.00")
        values = {"server_name": server, "log_file": "ERRORLOG", "line_no": n, "line": f"{stamp} spid{n % 90}      {text}"}
        rows.append(tuple(values.get(f.name) for f in ERRORLOG_LINES.fields))
    spark.createDataFrame(rows, ERRORLOG_LINES).write.parquet(os.path.join(folder, "errorlog_lines.parquet"))
    return str(folder)


def test_new_and_frequent_kinds_are_reported(spark, tmp_path):
    rng = random.Random(1)
    name = lambda: "".join(rng.sample("abcdefghij", 6))
    usual = [(f"s{d % 5}", d, f"Recovery completed for database {name()} in {rng.randint(1, 99)} second(s).") for d in range(60) for _ in range(4)]
    usual += [(f"s{d % 5}", d, f"Error: {number}, Severity: 14, State: {d}.") for d in range(60) for number in range(18450, 18458)]
    burst = [("s1", 2, "Error: 18451, Severity: 14, State: 8.")] * 40
    fault = [("s2", 1, f"I/O error on file '/data/{name()}.mdf' at offset 0x{n:08x}") for n in range(3)]
    recovered = "Recovery completed for database <name> in # second(s)."
    elsewhere = [("s9", 0, "Recovery completed for database master in 3 second(s).")]
    root = _written(spark, tmp_path, usual + burst + fault + elsewhere + [("s3", 30, "")])
    found = {(r.kind, r.server_name): r for r in telemetry.errorlog_message_kinds(spark, root, folder=str(tmp_path / "job")).collect()}
    error, fault = "Error: 18451, Severity: #, State: #.", "I/O error on file '*' at offset #"
    assert {k: (r.status, r.messages) for k, r in found.items()} == {
        (error, None): ("frequent", 47),
        (error, "s1"): ("frequent", 42),
        (fault, None): ("new", 3),
        (fault, "s2"): ("new", 3),
        (recovered, "s9"): ("new_here", 1),
    }
    assert abs(found[error, None].expected - 7) < 1e-9
    kinds = {r.kind for r in spark.read.parquet(str(tmp_path / "job" / "kinds")).collect()}
    assert recovered in kinds and len(kinds) == 10


def test_every_dated_message_has_one_kind(spark, data_root, tmp_path):
    for folder in ("sf0.01", "odd"):
        job = tmp_path / folder
        telemetry.errorlog_message_kinds(spark, os.path.join(data_root, folder), folder=str(job)).collect()
        daily, kinds = spark.read.parquet(str(job / "daily")), spark.read.parquet(str(job / "kinds"))
        assert kinds.count() == daily.select("pattern").distinct().count() == kinds.join(daily, "pattern", "left_semi").count()


def test_empty_logs(spark, tmp_path):
    root = _written(spark, tmp_path, [])
    assert telemetry.errorlog_message_kinds(spark, root, date(2026, 11, 30), folder=str(tmp_path / "job")).collect() == []
