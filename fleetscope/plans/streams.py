"""Stream and merge jobs run to completion over an export folder.

Each function treats the export folder as the landing folder of one table,
runs the streaming job with an available-now trigger (all landed files,
then stop) and returns the maintained table as written. Production
deployments start the same jobs from :mod:`fleetscope.streaming.jobs` with a
processing-time trigger and long-lived checkpoint and table folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions import name_key
from fleetscope.operators import telemetry
from fleetscope.operators.audit import AUDITED_GROUPS
from fleetscope.session import job_folder
from fleetscope.streaming import jobs
from fleetscope.streaming.merge import append_changes, insert_new, latest_rows
from fleetscope.sources import read_table

AUDIT_EVENT_STREAM_SQL = """
SELECT DISTINCT event_id, server_name, event_time, action_group, succeeded, principal_name, database_name,
       statement, record_bytes
FROM audit_events
WHERE event_time IS NOT NULL AND action_group IS NOT NULL AND record_bytes IS NOT NULL
  AND action_group IN ({groups})
""".format(groups=", ".join(f"'{g}'" for g in AUDITED_GROUPS))

FILE_IO_CAPTURE_STREAM_SQL = """
SELECT DISTINCT CAST(date_captured AS DATE) AS capture_date, server_name, date_captured, database_id, file_id,
       type_desc AS type, name AS logical_name, num_of_reads AS reads, num_of_bytes_read // 1024 AS reads_kb,
       num_of_writes AS writes, num_of_bytes_written // 1024 AS writes_kb, io_stall AS total_io_stall_ms,
       round(CAST(size_on_disk_bytes AS DECIMAL(20,0)) / 1048576, 2)::DECIMAL(20,2) AS file_size_mb, physical_name
FROM file_snapshots
"""

BACKUP_HISTORY_MERGE_SQL = "SELECT DISTINCT * FROM backup_history"

FAILED_LOGIN_BURSTS_SQL = """
WITH e AS (
    SELECT DISTINCT event_id, server_name, principal_name, event_time FROM audit_events
    WHERE action_group = 'FAILED_LOGIN_GROUP' AND event_time IS NOT NULL AND principal_name IS NOT NULL
)
SELECT server_name, principal_name, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE AS window_end, count(*) AS failures
FROM e GROUP BY ALL HAVING count(*) >= 5
"""

AUDIT_COLUMNS = [
    "event_id",
    "server_name",
    "event_time",
    "action_group",
    "succeeded",
    "principal_name",
    "database_name",
    "statement",
    "record_bytes",
]
SECURITY_COLUMNS = [
    "event_id",
    "server_name",
    "post_time",
    "login_name",
    "event_type",
    "schema_name",
    "object_name",
    "object_type",
    "database_name",
    "tsql_command",
]
TIMELINE_COLUMNS = ["server_name", "timestamp", "event_time", "process_cpu", "total_cpu", "memory_utilization"]
HISTORY_COLUMNS = [
    "capture_date",
    "server_name",
    "date_captured",
    "database_id",
    "file_id",
    "type",
    "logical_name",
    "reads",
    "reads_kb",
    "writes",
    "writes_kb",
    "total_io_stall_ms",
    "file_size_mb",
    "physical_name",
]
BACKUP_COLUMNS = [
    "backup_set_id",
    "server_name",
    "database_name",
    "type",
    "backup_start_date",
    "backup_finish_date",
    "backup_size",
    "is_copy_only",
]
BURST_COLUMNS = ["server_name", "principal_name", "window_start", "window_end", "failures"]
ALLOWLIST_COLUMNS = [
    "server_key",
    "login_key",
    "is_active",
    "date_disabled",
    "comments",
    "date_captured",
    "captured_by",
]


def _landing(root: str, table: str) -> jobs.Landing:
    """The table's export, be it one file or a folder of files: as a pattern, its path stands for either."""
    return jobs.Landing(f"{root}/{table}.parque[t]")


def _finish(queries) -> None:
    for query in queries if isinstance(queries, list) else [queries]:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def _result(written: DataFrame | None, columns: list[str], batch: DataFrame) -> DataFrame:
    """Columns of the written table; without any row written, an empty table as the batch operator would return it."""
    if written is None:
        return batch.sparkSession.createDataFrame([], batch.select(*columns).schema)
    return written.select(*columns)


def audit_event_stream(spark: SparkSession, root: str) -> DataFrame:
    """Audited records of the audit export after the stream has consumed it."""
    base = job_folder(spark, "audit_stream")
    _finish(
        jobs.audit_event_stream(
            spark, _landing(root, "audit_events"), f"{base}/audit", f"{base}/quarantine", f"{base}/checkpoint", True
        )
    )
    return jobs.read_events(jobs.audit_table(spark, f"{base}/audit")).select(*AUDIT_COLUMNS)


def security_event_stream(spark: SparkSession, root: str) -> DataFrame:
    """Security log built by the stream from the DDL export."""
    base = job_folder(spark, "security_stream")
    _finish(jobs.security_event_stream(spark, _landing(root, "ddl_events"), f"{base}/log", f"{base}/checkpoint", True))
    return jobs.security_table(spark, f"{base}/log").rows().select(*SECURITY_COLUMNS)


def cpu_memory_stream(spark: SparkSession, root: str) -> DataFrame:
    """CPU and memory timeline maintained by the stream from the ring-buffer export."""
    base = job_folder(spark, "cpu_stream")
    _finish(
        jobs.cpu_memory_stream(spark, _landing(root, "ring_buffer_records"), f"{base}/timeline", f"{base}/checkpoint", True)
    )
    batch = telemetry.cpu_memory_timeline(read_table(spark, root, "ring_buffer_records"))
    return _result(jobs.read_timeline(spark, f"{base}/timeline"), TIMELINE_COLUMNS, batch)


def file_io_capture_stream(spark: SparkSession, root: str) -> DataFrame:
    """I/O history appended by the stream from the file snapshot export."""
    base = job_folder(spark, "io_stream")
    _finish(
        jobs.file_io_capture_stream(spark, _landing(root, "file_snapshots"), f"{base}/history", f"{base}/checkpoint", True)
    )
    return jobs.read_events(jobs.io_history_table(spark, f"{base}/history")).select(*HISTORY_COLUMNS)


def backup_history_merge(spark: SparkSession, root: str) -> DataFrame:
    """Central backup history after merging the export by backup_set_id."""
    base = job_folder(spark, "backup_merge")
    _finish(jobs.backup_history_merge(spark, _landing(root, "backup_history"), f"{base}/history", f"{base}/checkpoint", True))
    batch = read_table(spark, root, "backup_history")
    return _result(jobs.read_backup_history(spark, f"{base}/history"), BACKUP_COLUMNS, batch)


def failed_login_bursts(spark: SparkSession, root: str, threshold: int = 5) -> DataFrame:
    """Five-minute windows with at least ``threshold`` failed logins per server and principal."""
    base = job_folder(spark, "login_bursts")
    _finish(
        jobs.failed_login_bursts(
            spark, _landing(root, "audit_events"), f"{base}/bursts", f"{base}/checkpoint", threshold, available_now=True
        )
    )
    written = jobs.read_bursts(spark, f"{base}/bursts")
    if written is None:
        return spark.createDataFrame([], "server_name string, principal_name string, window_start timestamp_ntz, "
                                     "window_end timestamp_ntz, failures bigint")
    return written.select(*BURST_COLUMNS)


def allowlist_rows(approvals: DataFrame) -> DataFrame:
    """Approval rows keyed by normalized server and login, with the active default applied."""
    return approvals.select(
        name_key("server_name").alias("server_key"),
        name_key("login_name").alias("login_key"),
        F.coalesce(F.col("is_active"), F.lit(True)).alias("is_active"),
        "date_disabled",
        "comments",
        "date_captured",
        "captured_by",
    )


def merge_allowlist(approvals: DataFrame, target: str, quarantine: str) -> None:
    """Merge one batch of approval rows into the clean allowlist at ``target``.

    Rows without a server or login go to quarantine. Per key the row with
    the greatest date_captured wins (null counts as oldest); on a tie the
    stored row stays, so replaying a batch changes nothing.
    """
    bad = approvals.filter(F.col("server_name").isNull() | F.col("login_name").isNull())
    insert_new(bad.withColumn("record_hash", F.sha2(F.to_json(F.struct(*approvals.columns)), 256)), quarantine, ["record_hash"])
    good = allowlist_rows(approvals.filter(F.col("server_name").isNotNull() & F.col("login_name").isNotNull()))
    append_changes(good, target)


def read_allowlist(spark: SparkSession, target: str) -> DataFrame:
    """The clean allowlist: per server and login, the approval with the greatest date_captured."""
    order = [F.col("date_captured").desc_nulls_last()]
    return latest_rows(spark.read.parquet(target), ["server_key", "login_key"], order, newest_wins_ties=False)


def allowlist_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The clean allowlist after merging the exported approval rows."""
    base = job_folder(spark, "allowlist")
    merge_allowlist(read_table(spark, root, "admin_allowlist"), f"{base}/allowlist", f"{base}/quarantine")
    return read_allowlist(spark, f"{base}/allowlist").select(*ALLOWLIST_COLUMNS)
