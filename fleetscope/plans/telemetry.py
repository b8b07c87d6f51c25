"""CPU, memory, error-log and security-log jobs over the exported telemetry."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope import DEFAULT_AS_OF
from fleetscope.operators import compliance
from fleetscope.operators import errorlog as elog
from fleetscope.operators import messages
from fleetscope.operators import security as sec
from fleetscope.operators import telemetry as ops
from fleetscope.session import job_folder, run_folder
from fleetscope.sinks import overwrite_table, read_written, time_clustered
from fleetscope.sources import read_table

ERRORLOG_SEARCH_SQL = r"""
WITH p AS (
    SELECT server_name, log_file, line_no,
           regexp_matches(line, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{2}') AS dated,
           regexp_extract(line, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{2})(.*)$', 2) AS rest, line
    FROM errorlog_lines
)
SELECT server_name, log_file, line_no,
       CASE WHEN dated THEN (strptime(substr(line, 1, 19), '%Y-%m-%d %H:%M:%S') + to_milliseconds(CAST(substr(line, 21, 2) AS INTEGER) * 10)) END AS log_date,
       CASE WHEN dated THEN regexp_extract(rest, '^ *(\S*)(.*)$', 1) END AS process_info,
       trim(CASE WHEN dated THEN regexp_extract(rest, '^ *(\S*)(.*)$', 2) ELSE line END, ' ') AS log_text
FROM p
WHERE contains(lower(trim(CASE WHEN dated THEN regexp_extract(rest, '^ *(\S*)(.*)$', 2) ELSE line END, ' ')),
               lower('Logging SQL Server messages in file'))
"""

ERRORLOG_DIRECTORY_SQL = r"""
WITH p AS (
    SELECT server_name, (strptime(substr(line, 1, 19), '%Y-%m-%d %H:%M:%S') + to_milliseconds(CAST(substr(line, 21, 2) AS INTEGER) * 10)) AS log_date,
           trim(regexp_extract(regexp_extract(line, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{2})(.*)$', 2),
                               '^ *(\S*)(.*)$', 2), ' ') AS log_text
    FROM errorlog_lines WHERE regexp_matches(line, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{2}')
),
s AS (SELECT * FROM p WHERE starts_with(log_text, 'Logging SQL Server messages in file '''))
SELECT server_name, substr(arg_max(log_text, (log_date, log_text)), 38, length(arg_max(log_text, (log_date, log_text))) - 47)
           AS log_directory,
       max(log_date) AS log_date
FROM s GROUP BY server_name
"""

ERRORLOG_ERROR_SUMMARY_SQL = r"""
WITH p AS (
    SELECT server_name, (strptime(substr(line, 1, 19), '%Y-%m-%d %H:%M:%S') + to_milliseconds(CAST(substr(line, 21, 2) AS INTEGER) * 10)) AS log_date,
           trim(regexp_extract(regexp_extract(line, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{2})(.*)$', 2),
                               '^ *(\S*)(.*)$', 2), ' ') AS log_text
    FROM errorlog_lines WHERE regexp_matches(line, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{2}')
)
SELECT server_name, CAST(log_date AS DATE) AS log_day,
       CAST(regexp_extract(log_text, '^Error: (\d+), Severity: (\d+), State: (\d+)\.', 1) AS INTEGER) AS error_number,
       count(*) AS occurrences,
       max(CAST(regexp_extract(log_text, '^Error: (\d+), Severity: (\d+), State: (\d+)\.', 2) AS INTEGER)) AS max_severity
FROM p WHERE regexp_matches(log_text, '^Error: (\d+), Severity: (\d+), State: (\d+)\.')
GROUP BY ALL
"""


ERRORLOG_FAILED_LOGINS_SQL = r"""
WITH p AS (
    SELECT server_name, (strptime(substr(line, 1, 19), '%Y-%m-%d %H:%M:%S') + to_milliseconds(CAST(substr(line, 21, 2) AS INTEGER) * 10)) AS log_date,
           trim(regexp_extract(regexp_extract(line, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{2})(.*)$', 2),
                               '^ *(\S*)(.*)$', 2), ' ') AS log_text
    FROM errorlog_lines WHERE regexp_matches(line, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{2}')
)
SELECT server_name, CAST(log_date AS DATE) AS log_day,
       regexp_extract(log_text, '^Login failed for user ''(.*)''\. Reason: (.*)$', 1) AS login_name,
       count(*) AS failures, min(log_date) AS first_failure, max(log_date) AS last_failure,
       list_sort(list(DISTINCT regexp_extract(log_text, '^Login failed for user ''(.*)''\. Reason: (.*)$', 2))) AS reasons
FROM p WHERE regexp_matches(log_text, '^Login failed for user ''(.*)''\. Reason: (.*)$')
GROUP BY ALL
"""


def ring_buffers(spark: SparkSession, root: str) -> DataFrame:
    """Ring-buffer records as exported."""
    return read_table(spark, root, "ring_buffer_records")


def cpu_memory_timeline(spark: SparkSession, root: str) -> DataFrame:
    """CPU and memory series from scheduler-monitor records."""
    return ops.cpu_memory_timeline(ring_buffers(spark, root))


def cpu_memory_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly CPU and memory summary per server."""
    return ops.cpu_memory_hourly(ops.cpu_memory_timeline(ring_buffers(spark, root)))


def cpu_load_forecast(spark: SparkSession, root: str, prior_samples: int = 60) -> DataFrame:
    """Next-day hourly CPU forecast per server."""
    return ops.cpu_load_forecast(ops.cpu_memory_timeline(ring_buffers(spark, root)), prior_samples)


def errorlog_search(spark: SparkSession, root: str, needle: str = "Logging SQL Server messages in file") -> DataFrame:
    """Parsed error-log lines containing a phrase."""
    return elog.errorlog_search(elog.parse_lines(read_table(spark, root, "errorlog_lines")), needle)


def errorlog_directory(spark: SparkSession, root: str) -> DataFrame:
    """Each server's error-log directory."""
    return elog.errorlog_directory(elog.parse_lines(read_table(spark, root, "errorlog_lines")))


def errorlog_error_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily error counts per server and error number."""
    return elog.errorlog_error_summary(elog.parse_lines(read_table(spark, root, "errorlog_lines")))


def errorlog_failed_logins(spark: SparkSession, root: str) -> DataFrame:
    """Failed logins from the error logs per server, day and login."""
    return elog.errorlog_failed_logins(elog.parse_lines(read_table(spark, root, "errorlog_lines")))


def errorlog_message_kinds(
    spark: SparkSession, root: str, last_day: date | None = None, recent_days: int = 7, folder: str | None = None
) -> DataFrame:
    """Kinds of error-log messages that are new or suddenly frequent in the week up to ``last_day``.

    ``last_day`` defaults to the last day in the logs. The learned kinds are
    kept in the table ``kinds``, one row per message pattern.
    """
    base = folder or job_folder(spark, "errorlog_message_kinds")
    daily = messages.daily_patterns(elog.parse_lines(read_table(spark, root, "errorlog_lines")))
    overwrite_table(daily, f"{base}/daily")
    daily = read_written(spark, f"{base}/daily", daily.schema)
    kinds = messages.message_kinds(daily)
    overwrite_table(kinds, f"{base}/kinds")
    kinds = read_written(spark, f"{base}/kinds", kinds.schema)
    first, last = daily.agg(F.min("log_day"), F.max("log_day")).first()
    last = last_day or last or DEFAULT_AS_OF.date()
    return messages.unusual_kinds(daily, kinds, first or last, last, recent_days)


def security_event_log(spark: SparkSession, root: str) -> DataFrame:
    """Security audit log from DDL events."""
    return sec.security_event_log(read_table(spark, root, "ddl_events"))


def unapproved_role_grants(spark: SparkSession, root: str) -> DataFrame:
    """Server role additions of members without approval."""
    log = sec.security_event_log(read_table(spark, root, "ddl_events"))
    return compliance.unapproved_role_grants(log, read_table(spark, root, "admin_allowlist"))


TIME_CLUSTERED_COLUMNS = [
    "event_id",
    "server_name",
    "post_time",
    "login_name",
    "event_type",
    "object_name",
    "database_name",
    "tsql_command",
]


def time_clustered_write(
    spark: SparkSession, root: str, log_path: str | None = None, partitions: int | None = None
) -> DataFrame:
    """Write the security log range-partitioned and sorted by post_time; returns the table read back.

    Range partitioning gives each file a post_time range disjoint from the
    others, and sorting within partitions orders rows inside each file, so
    Parquet min/max statistics let time-range reads skip files. Raw events are
    laid out first and parsed on the way to the files, each once.
    """
    events = sec.security_events(read_table(spark, root, "ddl_events")).dropDuplicates(["event_id"])
    log = sec.parse_security_events(time_clustered(events, "post_time", partitions)).select(*TIME_CLUSTERED_COLUMNS)
    path = log_path or f"{run_folder(spark, 'security_log')}/log"
    overwrite_table(log, path)
    return read_written(spark, path, log.schema)
