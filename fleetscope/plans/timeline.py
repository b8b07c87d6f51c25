"""One security timeline of the fleet out of DDL events, audit records, error logs and login captures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.operators import audit, compliance, errorlog, security
from fleetscope.session import job_folder
from fleetscope.sinks import overwrite_table, read_written
from fleetscope.sources import read_table

FAILED_LOGIN = "Login failed for user"


def _entries(events: DataFrame, source: str, time: str, source_id: Column, actor: Column, action: Column, detail: str) -> DataFrame:
    return events.select(
        "server_name",
        F.col(time).alias("event_time"),
        F.lit(source).alias("source"),
        source_id.cast("string").alias("source_id"),
        actor.cast("string").alias("actor"),
        action.alias("action"),
        F.col(detail).alias("detail"),
    )


def timeline(ddl: DataFrame, audited: DataFrame, failed_logins: DataFrame, membership: DataFrame) -> DataFrame:
    """Entries of the four sources in common columns; an incident that two sources saw has two entries.

    A failed login's actor is the name in the first quotes after the phrase,
    null without quotes. Entries without a time are kept.
    """
    quoted = f"(?is){FAILED_LOGIN}[^']*'([^']*)'"
    user = F.when(F.col("log_text").rlike(quoted), F.regexp_extract("log_text", quoted, 1))
    line = F.concat(F.col("log_file"), F.lit(":"), F.col("line_no").cast("string"))
    parts = [
        _entries(ddl, "ddl", "post_time", F.col("event_id"), F.col("login_name"), F.col("event_type"), "tsql_command"),
        _entries(audited, "audit", "event_time", F.col("event_id"), F.col("principal_name"), F.col("action_group"), "statement"),
        _entries(failed_logins, "errorlog", "log_date", line, user, F.lit("LOGIN_FAILED"), "log_text"),
        _entries(membership, "membership", "date_captured", F.col("login_key"), F.lit(None), F.col("change"), "login_key"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])


def security_timeline(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the fleet's security timeline as one table, replacing the last one, and return it."""
    rows = timeline(
        security.security_event_log(read_table(spark, root, "ddl_events")),
        audit.audit_policy_filter(read_table(spark, root, "audit_events")),
        errorlog.errorlog_search(errorlog.parse_lines(read_table(spark, root, "errorlog_lines")), FAILED_LOGIN),
        compliance.admin_membership_changes(read_table(spark, root, "server_logins")),
    )
    path = f"{folder or job_folder(spark, 'security_timeline')}/timeline"
    overwrite_table(rows, path)
    return read_written(spark, path, rows.schema)
