"""Restore readiness jobs: state of each database's backup chain, and plans for a restore to a point in time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetscope import DEFAULT_AS_OF
from fleetscope.operators import recovery as ops
from fleetscope.session import job_folder
from fleetscope.sinks import overwrite_table, read_written
from fleetscope.sources import read_table

DEFAULT_TARGET = datetime(2026, 12, 15, 12)

_SETS = """
sets AS (
    SELECT DISTINCT h.server_name, lower(rtrim(h.database_name, ' ')) AS database_key, h.backup_set_id, h.type,
           coalesce(h.is_copy_only, false) AS is_copy_only, h.backup_finish_date,
           p.first_lsn, p.last_lsn, p.checkpoint_lsn, p.differential_base_lsn
    FROM backup_history h JOIN backup_lsns p ON p.backup_set_id = h.backup_set_id
    WHERE h.backup_finish_date IS NOT NULL
)
"""

BACKUP_CHAIN_STATUS_SQL = f"""
WITH {_SETS},
fulls AS (
    SELECT * FROM sets WHERE type = 'D'
    QUALIFY row_number() OVER (PARTITION BY server_name, database_key ORDER BY last_lsn DESC, backup_set_id) = 1
),
logs AS (
    SELECT l.*, f.last_lsn AS full_lsn,
           row_number() OVER w AS n,
           l.first_lsn > coalesce(lag(l.last_lsn) OVER w, f.last_lsn) AS gap
    FROM sets l LEFT JOIN fulls f ON f.server_name = l.server_name AND f.database_key = l.database_key
    WHERE l.type = 'L' AND NOT l.is_copy_only AND (f.last_lsn IS NULL OR l.last_lsn > f.last_lsn)
    WINDOW w AS (PARTITION BY l.server_name, l.database_key ORDER BY l.last_lsn, l.first_lsn, l.backup_set_id)
),
chains AS (
    SELECT server_name, database_key, count(*) AS logs, arg_max(backup_finish_date, n) AS newest, min(n) FILTER (WHERE gap) AS gap_at
    FROM logs GROUP BY ALL
)
SELECT d.server_name, d.database_key,
       CASE WHEN f.backup_set_id IS NULL THEN 'no_full' WHEN c.logs IS NULL THEN 'no_log'
            WHEN c.gap_at IS NOT NULL THEN 'broken' ELSE 'unbroken' END AS status,
       f.backup_set_id, f.backup_finish_date, coalesce(c.logs, 0), c.newest,
       CASE WHEN f.backup_set_id IS NOT NULL THEN coalesce(
           (SELECT l.backup_finish_date FROM logs l WHERE l.server_name = d.server_name AND l.database_key = d.database_key
            AND l.n = coalesce(c.gap_at - 1, c.logs)), f.backup_finish_date) END AS recoverable_to
FROM (SELECT DISTINCT server_name, database_key FROM sets WHERE type IN ('D', 'L')) d
LEFT JOIN fulls f ON f.server_name = d.server_name AND f.database_key = d.database_key
LEFT JOIN chains c ON c.server_name = d.server_name AND c.database_key = d.database_key
"""

RESTORE_PLAN_SQL = f"""
WITH RECURSIVE {_SETS},
fulls AS (
    SELECT * FROM sets WHERE type = 'D' AND backup_finish_date <= TIMESTAMP '2026-12-15 12:00:00'
    QUALIFY row_number() OVER (PARTITION BY server_name, database_key ORDER BY last_lsn DESC, first_lsn, backup_set_id) = 1
),
differentials AS (
    SELECT i.* FROM sets i JOIN fulls f ON f.server_name = i.server_name AND f.database_key = i.database_key
    WHERE i.type = 'I' AND i.backup_finish_date <= TIMESTAMP '2026-12-15 12:00:00'
      AND i.differential_base_lsn = f.checkpoint_lsn AND i.last_lsn > f.last_lsn
    QUALIFY row_number() OVER (PARTITION BY i.server_name, i.database_key ORDER BY i.last_lsn DESC, i.first_lsn, i.backup_set_id) = 1
),
based AS (
    SELECT *, 1 AS step FROM fulls UNION ALL SELECT *, 2 FROM differentials
),
logs AS (
    SELECT * FROM sets WHERE type = 'L' AND NOT is_copy_only
    QUALIFY row_number() OVER (PARTITION BY server_name, database_key, last_lsn ORDER BY first_lsn, backup_set_id) = 1
),
follows AS (
    SELECT *, lag(last_lsn) OVER (PARTITION BY server_name, database_key ORDER BY last_lsn) AS log_before FROM logs
),
plan AS (
    SELECT server_name, database_key, step, backup_set_id, type, backup_finish_date, last_lsn FROM based
    QUALIFY row_number() OVER (PARTITION BY server_name, database_key ORDER BY step DESC) = 1
    UNION ALL
    SELECT l.server_name, l.database_key, p.step + 1, l.backup_set_id, l.type, l.backup_finish_date, l.last_lsn
    FROM plan p JOIN follows l ON l.server_name = p.server_name AND l.database_key = p.database_key
     AND l.last_lsn > p.last_lsn AND coalesce(l.log_before, p.last_lsn) <= p.last_lsn AND l.first_lsn <= p.last_lsn
    WHERE p.type <> 'L' OR p.backup_finish_date <= TIMESTAMP '2026-12-15 12:00:00'
)
SELECT server_name, database_key, step, backup_set_id, type, backup_finish_date,
       CASE WHEN backup_finish_date > TIMESTAMP '2026-12-15 12:00:00' THEN TIMESTAMP '2026-12-15 12:00:00' END AS stop_at
FROM (SELECT server_name, database_key, step, backup_set_id, type, backup_finish_date FROM based
      UNION SELECT server_name, database_key, step, backup_set_id, type, backup_finish_date FROM plan)
"""


def backup_chain_status(spark: SparkSession, root: str) -> DataFrame:
    """State of each database's log chain since its newest full backup, and how far it can be recovered."""
    return ops.backup_chain_status(read_table(spark, root, "backup_history"), read_table(spark, root, "backup_lsns"))


def restore_plan(spark: SparkSession, root: str, target: datetime = DEFAULT_TARGET, folder: str | None = None) -> DataFrame:
    """Write the backups that restore every database to ``target``, in order, and return that plan.

    Databases that have no full backup to start from are written beside the
    plan, to the table ``unrestorable``. A rerun replaces both tables.
    """
    base = folder or job_folder(spark, "restore_plan")
    sets = ops.positioned_sets(read_table(spark, root, "backup_history"), read_table(spark, root, "backup_lsns"))
    overwrite_table(sets, f"{base}/sets")
    sets = read_written(spark, f"{base}/sets", sets.schema)
    overwrite_table(ops.restore_bases(sets, target), f"{base}/bases")
    bases = spark.read.parquet(f"{base}/bases")
    overwrite_table(ops.unrestorable_databases(bases), f"{base}/unrestorable")
    plan = ops.restore_plan(sets, bases, target)
    overwrite_table(plan, f"{base}/plan")
    return read_written(spark, f"{base}/plan", plan.schema)


def backup_retention_plan(
    spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, days: int = 10, folder: str | None = None
) -> DataFrame:
    """Write and return the clean-up plan of all backup sets.

    A set is deletable once no restore to any moment of the last ``days`` days
    takes it. A rerun replaces the plan.
    """
    base = folder or job_folder(spark, "backup_retention_plan")
    history, lsns = read_table(spark, root, "backup_history"), read_table(spark, root, "backup_lsns")
    sets = ops.positioned_sets(history, lsns)
    overwrite_table(sets, f"{base}/sets")
    plan = ops.backup_retention_plan(history, lsns, read_written(spark, f"{base}/sets", sets.schema), as_of, days)
    overwrite_table(plan, f"{base}/plan")
    return read_written(spark, f"{base}/plan", plan.schema)
