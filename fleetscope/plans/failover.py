"""Readiness for failovers of availability groups, and reports on those that happened."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope import DEFAULT_AS_OF
from fleetscope.operators import errorlog, security
from fleetscope.operators import failover as ops
from fleetscope.plans.backups import REPLICA_HEALTH_PERIODS_SQL
from fleetscope.session import job_folder
from fleetscope.sinks import read_current, replace_table
from fleetscope.sources import read_table

FAILOVER_LOGIN_GAPS_SQL = """
WITH l AS (
    SELECT lower(rtrim(server_name, ' ')) AS server_key, lower(rtrim(login_name, ' ')) AS login_key, sysadmin, is_disabled, date_captured
    FROM server_logins WHERE date_captured <= TIMESTAMP '2027-01-01 00:00:00'
),
own AS (
    SELECT server_key, login_key, bool_or(sysadmin) AS is_admin, NOT bool_and(is_disabled) AS is_enabled
    FROM l WHERE (server_key, date_captured) IN (SELECT server_key, max(date_captured) FROM l GROUP BY server_key) GROUP BY ALL
),
members AS (
    SELECT group_id, min(group_name) AS group_name, lower(rtrim(replica_server_name, ' ')) AS server_key FROM ag_replicas GROUP BY ALL
),
present AS (SELECT * FROM members WHERE server_key IN (SELECT server_key FROM own)),
pairs AS (
    SELECT a.group_id, a.group_name, a.server_key, o.login_key, b.server_key AS other, o.is_admin AS other_admin, o.is_enabled AS other_enabled,
           m.login_key IS NULL AS missing, m.is_admin, m.is_enabled
    FROM present a JOIN present b ON a.group_id = b.group_id AND a.server_key <> b.server_key
    JOIN own o ON o.server_key = b.server_key LEFT JOIN own m ON m.server_key = a.server_key AND m.login_key = o.login_key
)
SELECT group_id, group_name, server_key, login_key, 'missing' AS gap, count(*) AS members_with FROM pairs WHERE missing GROUP BY ALL
UNION ALL
SELECT group_id, group_name, server_key, login_key, 'disabled', count(*) FROM pairs WHERE NOT missing AND NOT is_enabled AND other_enabled GROUP BY ALL
UNION ALL
SELECT group_id, group_name, server_key, login_key, 'not_admin', count(*) FROM pairs WHERE NOT missing AND NOT is_admin AND other_admin GROUP BY ALL
"""

#: Incidents with the ids and times of their evidence; details of DDL events come out of XML.
INCIDENT_EVIDENCE_SQL = f"""
WITH periods AS ({REPLICA_HEALTH_PERIODS_SQL}),
dated AS (
    SELECT *, row_number() OVER w AS n, lag(role_desc) OVER w AS before FROM periods WINDOW w AS (PARTITION BY server_name, replica_id ORDER BY period_start)
),
incidents AS (
    SELECT * FROM dated WHERE n > 1 AND (synchronization_health_desc <> 'HEALTHY' OR role_desc IS DISTINCT FROM before)
),
records AS (
    SELECT DISTINCT server_name, 'audit' AS source, CAST(event_id AS VARCHAR) AS source_id, event_time AS record_time FROM audit_events
    UNION ALL
    SELECT DISTINCT server_name, 'ddl', CAST(event_id AS VARCHAR), post_time FROM ddl_events
    UNION ALL
    SELECT DISTINCT server_name, 'errorlog', log_file || ':' || line_no, try_strptime(substr(line, 1, 22), '%Y-%m-%d %H:%M:%S.%g') FROM errorlog_lines
)
SELECT i.server_name, i.replica_id, i.period_start, i.group_name, i.role_desc, i.synchronization_health_desc, r.source, r.source_id, r.record_time
FROM incidents i LEFT JOIN records r
  ON r.server_name = i.server_name AND r.record_time BETWEEN i.period_start - INTERVAL 2 HOUR AND i.period_start
"""


def failover_login_gaps(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Logins that would be missing, disabled or without sysadmin after a failover."""
    return ops.failover_login_gaps(read_table(spark, root, "ag_replicas"), read_table(spark, root, "server_logins"), as_of)


def replica_incident_report(
    spark: SparkSession, root: str, lookback: timedelta = timedelta(hours=2), folder: str | None = None
) -> DataFrame:
    """For every failover or loss of health, what its server logged in the time before; written as a table.

    Records are first cut down to those that some incident looks back on, so
    only their XML is parsed and repeats are sought among them alone.
    """
    incidents = ops.replica_incidents(read_table(spark, root, "ag_replica_states"))

    def near(records: DataFrame, time: str, keys: list[str]) -> DataFrame:
        return ops.before_incidents(records, time, incidents, lookback).dropDuplicates(keys)

    def entries(records: DataFrame, source: str, source_id, time: str, detail: str) -> DataFrame:
        named = source_id.cast("string").alias("source_id")
        return records.select("server_name", F.lit(source).alias("source"), named, F.col(time).alias("record_time"), F.col(detail).alias("detail"))

    audited = near(read_table(spark, root, "audit_events"), "event_time", ["event_id"])
    ddl = security.parse_security_events(near(read_table(spark, root, "ddl_events"), "post_time", ["event_id"]))
    lines = near(errorlog.parse_lines(read_table(spark, root, "errorlog_lines")), "log_date", ["server_name", "log_file", "line_no"])
    line = F.concat("log_file", F.lit(":"), F.col("line_no").cast("string"))
    records = (
        entries(audited, "audit", F.col("event_id"), "event_time", "statement")
        .unionByName(entries(ddl, "ddl", F.col("event_id"), "post_time", "tsql_command"))
        .unionByName(entries(lines, "errorlog", line, "log_date", "log_text"))
    )
    columns = [*ops.INCIDENT, "group_name", "role_desc", "synchronization_health_desc", "source", "source_id", "record_time", "detail"]
    report = ops.incident_report(incidents, records, lookback).select(*columns)
    path = f"{folder or job_folder(spark, 'replica_incidents')}/report"
    replace_table(report, path)
    return read_current(spark, path, report.schema)
