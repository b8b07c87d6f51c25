"""Backup, log-chain and catalog jobs over the exported catalog and backup history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetscope import DEFAULT_AS_OF
from fleetscope.functions.times import moment
from fleetscope.operators import backups as ops
from fleetscope.operators import catalog as cat
from fleetscope.schemas import BACKUP_HISTORY
from fleetscope.session import job_folder, run_folder
from fleetscope.sinks import DayTable
from fleetscope.sinks.csv import read_monthly_csv, write_monthly_csv
from fleetscope.sources import read_table, snapshot_scan as _snapshot_scan

_CURRENT_CATALOG = """
current_catalog AS (
    SELECT c.* FROM db_catalog c
    JOIN (SELECT server_name, max(date_captured) AS latest FROM db_catalog
          WHERE date_captured <= TIMESTAMP '2027-01-01 00:00:00' GROUP BY server_name) x
      ON c.server_name = x.server_name AND c.date_captured = x.latest
)
"""

SNAPSHOT_SCAN_SQL = f"WITH {_CURRENT_CATALOG} SELECT * FROM current_catalog"

BACKUP_FRESHNESS_REPORT_SQL = f"""WITH {_CURRENT_CATALOG},
joined AS (
    SELECT c.server_name, c.name AS database_name, c.recovery_model_desc, c.state_desc, c.is_preferred_replica,
           h.type, h.backup_finish_date
    FROM current_catalog c
    LEFT JOIN backup_history h
      ON h.server_name = c.server_name AND lower(rtrim(h.database_name, ' ')) = lower(rtrim(c.name, ' '))
    WHERE c.state = 0 AND c.database_id <> 2
)
SELECT server_name, database_name,
       max(backup_finish_date) FILTER (WHERE type = 'D') AS last_full,
       CAST(date_diff('day', CAST(max(backup_finish_date) FILTER (WHERE type = 'D') AS DATE), DATE '2027-01-01') AS INTEGER)
           AS full_backup_age_days,
       max(backup_finish_date) FILTER (WHERE type = 'I') AS last_differential,
       max(backup_finish_date) FILTER (WHERE type = 'L') AS last_log,
       recovery_model_desc, state_desc, is_preferred_replica,
       TIMESTAMP '2027-01-01 00:00:00' AS date_captured
FROM joined
GROUP BY server_name, database_name, recovery_model_desc, state_desc, is_preferred_replica
"""

BACKUP_PLAN_SQL = f"""WITH {_CURRENT_CATALOG},
stamp AS (
    SELECT replace(replace(strftime(t, '%b') || ' ' || lpad(strftime(t, '%-d'), 2, ' ') || ' ' || strftime(t, '%Y') || ' '
           || lpad(strftime(t, '%-I'), 2, ' ') || ':' || strftime(t, '%M') || strftime(t, '%p'), ' ', '_'), ':', '_') AS s
    FROM (SELECT TIMESTAMP '2027-01-01 00:00:00' AS t)
),
steps AS (SELECT 1 AS step, 'FULL' AS backup_type, '.bak' AS ext UNION ALL SELECT 2, 'LOG', '.trn')
SELECT c.server_name, c.name AS database_name, steps.step, steps.backup_type,
       'C:\\Temp\\' || c.server_name || '_' || c.name || '_' || stamp.s || steps.ext AS target_path
FROM current_catalog c, steps, stamp
WHERE c.database_id > 4 AND (steps.step = 1 OR c.recovery_model <> 3)
"""

LOG_BACKUP_STATUS_SQL = f"""WITH {_CURRENT_CATALOG}
SELECT server_name, name AS database_name, recovery_model_desc, state_desc, log_stats.log_backup_time,
       CASE WHEN recovery_model_desc = 'SIMPLE' THEN 0
            ELSE date_diff('minute', date_trunc('minute', log_stats.log_backup_time), TIMESTAMP '2027-01-01 00:00:00')
       END::BIGINT AS log_backup_minutes_ago,
       log_stats.log_truncation_holdup_reason,
       round(log_stats.total_log_size_mb) AS log_size_mb,
       log_stats.total_vlf_count AS vlf_count,
       TIMESTAMP '2027-01-01 00:00:00' AS date_captured
FROM current_catalog WHERE log_stats IS NOT NULL
"""

LOG_BACKUP_GAPS_SQL = """
WITH logs AS (
    SELECT DISTINCT backup_set_id, server_name, lower(rtrim(database_name, ' ')) AS database_key, backup_finish_date
    FROM backup_history WHERE type = 'L' AND backup_finish_date IS NOT NULL
),
gaps AS (
    SELECT server_name, database_key, backup_finish_date AS gap_start,
           epoch_us(lead(backup_finish_date) OVER (PARTITION BY server_name, database_key
                                                   ORDER BY backup_finish_date, backup_set_id))
           - epoch_us(backup_finish_date) AS gap_us
    FROM logs
)
SELECT server_name, database_key, count(*) AS log_backups,
       max(gap_us) / 1e6 AS max_gap_seconds,
       arg_min(gap_start, (-gap_us, gap_start)) FILTER (WHERE gap_us IS NOT NULL) AS gap_start
FROM gaps GROUP BY server_name, database_key HAVING count(*) >= 2
"""

BACKUP_VOLUME_DAILY_SQL = """
WITH sets AS (SELECT DISTINCT * FROM backup_history WHERE backup_finish_date IS NOT NULL)
SELECT server_name, CAST(backup_finish_date AS DATE) AS finish_date, type,
       count(*) AS backups, sum(backup_size)::BIGINT AS total_bytes, max(backup_size) AS largest_bytes
FROM sets GROUP BY ALL
"""

MONTH_WINDOWS_SQL = """
WITH ranges AS (
    SELECT server_name, lower(rtrim(database_name, ' ')) AS database_key,
           CAST(min(backup_finish_date) AS DATE) AS start_date,
           CAST(max(backup_finish_date) AS DATE) + 1 AS end_date
    FROM backup_history WHERE backup_finish_date IS NOT NULL GROUP BY ALL
),
months AS (
    SELECT server_name, database_key, CAST(m AS DATE) AS month_start
    FROM ranges, generate_series(date_trunc('month', start_date), date_trunc('month', end_date - 1), INTERVAL 1 MONTH) AS g(m)
)
SELECT server_name, database_key, month_start, last_day(month_start) AS month_end,
       'BETWEEN ' || strftime(month_start, '%Y-%m-%d') || ' AND ' || strftime(last_day(month_start), '%Y-%m-%d') AS label,
       'Output-' || strftime(month_start, '%B') || '_' || strftime(month_start, '%Y') || '.csv' AS file_name,
       'D:\\Temp\\' || 'Output-' || strftime(month_start, '%B') || '_' || strftime(month_start, '%Y') || '.csv' AS file_path
FROM months
"""

MONTHLY_BACKUP_EXPORT_SQL = """
SELECT 'Output-' || strftime(backup_finish_date, '%B') || '_' || strftime(backup_finish_date, '%Y') || '.csv' AS file_name, *
FROM backup_history WHERE backup_finish_date IS NOT NULL
"""

DATABASE_INVENTORY_CHANGES_SQL = """
WITH caps AS (
    SELECT server_name, date_captured,
           lag(date_captured) OVER (PARTITION BY server_name ORDER BY date_captured) AS previous_capture
    FROM (SELECT DISTINCT server_name, date_captured FROM db_catalog)
)
SELECT server_name, date_captured, previous_capture, database_id, database_name, change, previous_state, state
FROM (
    SELECT c.server_name, c.date_captured, c.previous_capture,
           coalesce(cur.database_id, prev.database_id) AS database_id,
           coalesce(cur.name, prev.name) AS database_name,
           CASE WHEN prev.database_id IS NULL THEN 'added'
                WHEN cur.database_id IS NULL THEN 'dropped'
                WHEN cur.state <> prev.state THEN 'state_changed' END AS change,
           prev.state AS previous_state, cur.state AS state
    FROM caps c
    JOIN (SELECT server_name, date_captured AS cap, database_id FROM db_catalog) ids ON ids.server_name = c.server_name AND ids.cap IN (c.date_captured, c.previous_capture)
    LEFT JOIN db_catalog cur ON cur.server_name = c.server_name AND cur.date_captured = c.date_captured
                             AND cur.database_id = ids.database_id
    LEFT JOIN db_catalog prev ON prev.server_name = c.server_name AND prev.date_captured = c.previous_capture
                              AND prev.database_id = ids.database_id
    WHERE c.previous_capture IS NOT NULL
    GROUP BY ALL
)
WHERE change IS NOT NULL
"""

AVAILABILITY_HEALTH_SQL = """
WITH cur AS (
    SELECT r.* FROM ag_replicas r
    JOIN (SELECT server_name, max(date_captured) AS latest FROM ag_replicas GROUP BY server_name) x
      ON r.server_name = x.server_name AND r.date_captured = x.latest
    WHERE r.is_local
),
listeners AS (
    SELECT server_name, replica_id, unnest(listeners) AS l FROM cur
)
SELECT c.server_name, c.group_name, c.replica_id, l.l.dns_name AS listener_name, l.l.port AS port,
       l.l.ip_configuration_string_from_cluster AS ip, c.role_desc, c.availability_mode_desc,
       c.failover_mode_desc, c.synchronization_health_desc
FROM cur c LEFT JOIN listeners l ON l.server_name = c.server_name AND l.replica_id = c.replica_id
"""


ORPHANED_BACKUPS_SQL = f"""WITH {_CURRENT_CATALOG},
sets AS (SELECT DISTINCT * FROM backup_history),
per_db AS (
    SELECT server_name, lower(rtrim(database_name, ' ')) AS database_key, count(*) AS backup_sets,
           max(backup_finish_date) AS last_finish, sum(backup_size)::BIGINT AS total_bytes
    FROM sets GROUP BY ALL
)
SELECT p.* FROM per_db p
WHERE p.server_name IN (SELECT server_name FROM current_catalog)
  AND NOT EXISTS (SELECT 1 FROM current_catalog c
                  WHERE c.server_name = p.server_name AND lower(rtrim(c.name, ' ')) = p.database_key)
"""


def orphaned_backups(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Backup history of databases no longer in their server's current catalog."""
    return ops.orphaned_backups(read_table(spark, root, "db_catalog"), read_table(spark, root, "backup_history"), as_of)


def snapshot_scan(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each server's latest catalog capture at or before ``as_of``, read with the declared schema."""
    return _snapshot_scan(spark, root, "db_catalog", as_of)


def backup_freshness(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Latest backups per online database (the report's rows, not written)."""
    return ops.backup_freshness(read_table(spark, root, "db_catalog"), read_table(spark, root, "backup_history"), as_of)


def backup_freshness_report(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, report_path: str | None = None
) -> DataFrame:
    """Write the freshness report as a table by capture date; returns that date's report.

    A rerun for the same date replaces that date's report alone, and readers
    have the earlier one until the new one is complete.
    """
    rows = backup_freshness(spark, root, as_of).withColumn("capture_date", F.lit(as_of.date()))
    table = freshness_reports(spark, report_path or f"{job_folder(spark, 'backup_freshness')}/report", rows.schema)
    table.rewrite([as_of.date()], rows, {})
    return table.rows().where(F.col("capture_date") == as_of.date()).drop("capture_date")


def freshness_reports(spark: SparkSession, path: str, schema: StructType) -> DayTable:
    """All dated freshness reports at ``path``."""
    return DayTable(spark, path, schema, "capture_date", ["server_name", "database_name"])


def backup_plan(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, location: str = "C:\\Temp\\") -> DataFrame:
    """Manual backup manifest."""
    return ops.backup_plan(read_table(spark, root, "db_catalog"), as_of, location)


def log_backup_status(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Log backup age, truncation holdup, log size and VLF count per database."""
    return ops.log_backup_status(read_table(spark, root, "db_catalog"), as_of)


def log_backup_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Longest gap between consecutive log backups per database."""
    return ops.log_backup_gaps(read_table(spark, root, "backup_history"))


def backup_volume_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily backup count and bytes per server and type."""
    return ops.backup_volume_daily(read_table(spark, root, "backup_history"))


def month_windows(spark: SparkSession, root: str, prefix: str = "D:\\Temp\\") -> DataFrame:
    """Calendar-month windows over each database's span of backup history."""
    return ops.month_windows(ops.history_ranges(read_table(spark, root, "backup_history")), prefix)


def monthly_backup_export(spark: SparkSession, root: str, export_path: str | None = None) -> DataFrame:
    """Export backup history as CSV, one folder per month file name; returns the rows read back.

    Rows without a finish date are not exported; a rerun overwrites only the
    months it exports.
    """
    path = export_path or f"{run_folder(spark, 'backup_export')}/csv"
    write_monthly_csv(read_table(spark, root, "backup_history"), "backup_finish_date", path)
    return read_monthly_csv(spark, path, BACKUP_HISTORY)


def database_inventory_changes(spark: SparkSession, root: str) -> DataFrame:
    """Databases added, dropped or changing state between catalog captures."""
    return cat.database_inventory_changes(read_table(spark, root, "db_catalog"))


def availability_health(spark: SparkSession, root: str) -> DataFrame:
    """Local availability replicas with their listeners."""
    return cat.availability_health(read_table(spark, root, "ag_replicas"))


REPLICA_HEALTH_PERIODS_SQL = """
WITH s AS (
    SELECT *, row_number() OVER (PARTITION BY server_name, replica_id ORDER BY date_captured)
              - row_number() OVER (PARTITION BY server_name, replica_id, role_desc, synchronization_health_desc
                                   ORDER BY date_captured) AS run
    FROM ag_replica_states WHERE is_local
),
p AS (
    SELECT server_name, replica_id, role_desc, synchronization_health_desc, min(date_captured) AS period_start,
           arg_min(group_name, date_captured) AS group_name, count(*) AS captures
    FROM s GROUP BY server_name, replica_id, role_desc, synchronization_health_desc, run
)
SELECT server_name, replica_id, period_start,
       lead(period_start) OVER (PARTITION BY server_name, replica_id ORDER BY period_start) AS period_end,
       group_name, role_desc, synchronization_health_desc, captures
FROM p
"""


def replica_health_periods(spark: SparkSession, root: str) -> DataFrame:
    """Health history of each local availability replica: outages, failovers and how long they lasted."""
    return cat.replica_health_periods(read_table(spark, root, "ag_replica_states"))
