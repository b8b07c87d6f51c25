"""Audit-trail jobs over the exported audit records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.operators import audit as ops
from fleetscope.schemas import AUDIT_EVENTS
from fleetscope.sources import read_table, table_path

_GROUPS = ", ".join(f"'{g}'" for g in ops.AUDITED_GROUPS)

AUDIT_FILE_SCAN_SQL = "SELECT * FROM audit_events"

AUDIT_POLICY_FILTER_SQL = f"""
SELECT DISTINCT event_id, server_name, event_time, action_group, succeeded, principal_name, database_name,
       statement, record_bytes
FROM audit_events WHERE action_group IN ({_GROUPS})
"""

AUDIT_ROLLOVER_SQL = """
WITH e AS (SELECT DISTINCT event_id, server_name, event_time, record_bytes FROM audit_events WHERE event_time IS NOT NULL),
r AS (
    SELECT *, coalesce(sum(coalesce(record_bytes, 0)) OVER (PARTITION BY server_name ORDER BY event_time, event_id
                                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
              // 104857600 AS segment
    FROM e
)
SELECT event_id, server_name, event_time, record_bytes, segment::BIGINT AS segment FROM r
WHERE segment >= (SELECT max(segment) FROM r r2 WHERE r2.server_name = r.server_name) - 10
"""

AUDIT_ACTIVITY_DAILY_SQL = """
WITH e AS (SELECT DISTINCT * EXCLUDE (audit_file) FROM audit_events WHERE event_time IS NOT NULL)
SELECT server_name, CAST(event_time AS DATE) AS event_day, action_group, count(*) AS events,
       count(*) FILTER (WHERE NOT succeeded) AS failures, count(DISTINCT principal_name) AS principals,
       coalesce(sum(record_bytes), 0)::BIGINT AS total_bytes
FROM e GROUP BY ALL
"""

AUDIT_SESSIONS_SQL = """
WITH e AS (
    SELECT DISTINCT event_id, server_name, principal_name, event_time, succeeded FROM audit_events
    WHERE event_time IS NOT NULL AND principal_name IS NOT NULL
),
f AS (
    SELECT *, CASE WHEN lag(event_time) OVER w IS NULL OR event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE
                   THEN 1 ELSE 0 END AS starts
    FROM e WINDOW w AS (PARTITION BY server_name, principal_name ORDER BY event_time, event_id)
),
s AS (SELECT *, sum(starts) OVER (PARTITION BY server_name, principal_name ORDER BY event_time, event_id) AS session FROM f)
SELECT server_name, principal_name, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS events, count(*) FILTER (WHERE NOT succeeded) AS failures
FROM s GROUP BY server_name, principal_name, session
"""

AUDIT_TOP_PRINCIPALS_APPROX_SQL = """
WITH c AS (
    SELECT server_name, principal_name, count(DISTINCT event_id) AS estimated_events FROM audit_events
    WHERE principal_name IS NOT NULL GROUP BY ALL
),
r AS (SELECT *, row_number() OVER (PARTITION BY server_name ORDER BY estimated_events DESC, principal_name) AS rank FROM c)
SELECT server_name, CAST(rank AS INTEGER) AS rank, principal_name, estimated_events FROM r WHERE rank <= 10
"""

AUDIT_STATEMENT_SEARCH_SQL = """
SELECT DISTINCT event_id, server_name, event_time, action_group, principal_name, statement
FROM audit_events WHERE contains(lower(statement), lower('ADD MEMBER'))
"""

DEFAULT_NEEDLE = "ADD MEMBER"


def audit_file_scan(spark: SparkSession, root: str, pattern: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Every landed audit export file matching a wildcard, read as one table with an explicit schema.

    Columns are copied as exported (nulls stay null); ``audit_file`` is the
    host's name for the audit file the record came from. ``pattern``
    defaults to the export folder's audit table and may match many files
    (JSON exports with ``fmt="json"``).
    """
    path = pattern or table_path(root, "audit_events")
    return spark.read.schema(AUDIT_EVENTS).format(fmt).load(path)


def landed_file(df: DataFrame) -> DataFrame:
    """Add ``landed_file``: the name of the file each record was read from."""
    return df.withColumn("landed_file", F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1))


def audit_policy_filter(spark: SparkSession, root: str) -> DataFrame:
    """Audit events in the audited action groups."""
    return ops.audit_policy_filter(read_table(spark, root, "audit_events"))


def audit_rollover(spark: SparkSession, root: str, max_bytes: int = 104_857_600, max_rollover: int = 10) -> DataFrame:
    """Size-based retention of each server's audit trail."""
    return ops.audit_rollover(read_table(spark, root, "audit_events"), max_bytes, max_rollover)


def audit_activity_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily audit activity per server and action group."""
    return ops.audit_activity_daily(read_table(spark, root, "audit_events"))


def audit_distinct_principals_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct principals per server and day."""
    return ops.audit_distinct_principals_approx(read_table(spark, root, "audit_events"))


def audit_top_principals_approx(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Most active principals per server."""
    return ops.audit_top_principals(read_table(spark, root, "audit_events"), k)


def audit_sessions(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Activity sessions per server and principal."""
    return ops.audit_sessions(read_table(spark, root, "audit_events"), gap_minutes)


def audit_statement_search(spark: SparkSession, root: str, needle: str = DEFAULT_NEEDLE) -> DataFrame:
    """Audit records whose statement contains a phrase."""
    return ops.audit_statement_search(read_table(spark, root, "audit_events"), needle)



AUDIT_PRINCIPAL_BASELINE_SQL = """
WITH h AS (
    SELECT server_name, principal_name, date_trunc('hour', event_time) AS hour_start, count(DISTINCT event_id) AS events
    FROM audit_events WHERE event_time IS NOT NULL AND principal_name IS NOT NULL GROUP BY ALL
), u AS (
    SELECT *, (sum(events) OVER w - events) / nullif(count(*) OVER w - 1, 0) AS usual_per_hour
    FROM h WINDOW w AS (PARTITION BY server_name, principal_name)
)
SELECT server_name, principal_name, hour_start::TIMESTAMP AS hour_start, events, usual_per_hour::DOUBLE AS usual_per_hour,
       coalesce(events >= 2 * usual_per_hour, false) AS unusual
FROM u
"""


def audit_principal_baseline(spark: SparkSession, root: str, factor: float = 2.0) -> DataFrame:
    """Hours in which principals were active, against their usual hourly rate."""
    return ops.audit_principal_baseline(read_table(spark, root, "audit_events"), factor)
