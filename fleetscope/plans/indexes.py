"""Index report jobs over the exported index catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope import DEFAULT_AS_OF
from fleetscope.operators import indexes as ops
from fleetscope.session import job_folder, run_folder
from fleetscope.sinks import overwrite_table, read_written
from fleetscope.sources import read_table

_COLUMNS = """
cols AS (
    SELECT server_name, database_id, object_id, index_id, unnest(index_columns, recursive := true)
    FROM index_catalog
),
keys AS (
    SELECT server_name, database_id, object_id, index_id,
           string_agg('[' || replace(column_name, ']', ']]') || ']' || CASE WHEN is_descending_key THEN ' DESC' ELSE ' ASC' END,
                      ', ' ORDER BY key_ordinal) AS key_columns,
           string_agg(column_name || CASE WHEN is_descending_key THEN '(-)' ELSE '' END, ', ' ORDER BY key_ordinal) AS index_keys
    FROM cols WHERE NOT coalesce(is_included_column, false) GROUP BY ALL
),
incl AS (
    SELECT server_name, database_id, object_id, index_id,
           string_agg('[' || replace(column_name, ']', ']]') || ']', ', ' ORDER BY index_column_id) AS included_columns
    FROM cols WHERE coalesce(is_included_column, false) GROUP BY ALL
),
parts AS (
    SELECT server_name, database_id, object_id, index_id, unnest(partitions, recursive := true) FROM index_catalog
),
sizes AS (
    SELECT server_name, database_id, object_id, index_id, "rows",
           round(sum(total_pages) * 8 / 1024.0, 2)::DECIMAL(18,2) AS size_mb
    FROM parts GROUP BY ALL
)
"""

_DESCRIPTION = (
    "lower(i.type_desc) || CASE WHEN i.is_unique THEN ', unique' ELSE '' END"
    " || CASE WHEN i.is_primary_key THEN ', primary key' ELSE '' END || ' located on ' || i.data_space_name"
)

_JOIN = "USING (server_name, database_id, object_id, index_id)"

INDEX_SIZE_SQL = f"""WITH {_COLUMNS}
SELECT i.server_name, i.database_id, i.schema_name, i.table_name, i.object_id, i.index_id, i.index_name, s."rows", s.size_mb
FROM index_catalog i JOIN sizes s {_JOIN}
WHERE i.object_type = 'U' AND NOT i.is_ms_shipped
"""

INDEX_COLUMN_LISTS_SQL = f"""WITH {_COLUMNS}
SELECT i.server_name, i.database_id, i.object_id, i.index_id, i.table_name, i.index_name, i.type_desc,
       k.key_columns, n.included_columns
FROM index_catalog i LEFT JOIN keys k {_JOIN} LEFT JOIN incl n {_JOIN}
WHERE i.index_id > 0 AND NOT i.is_ms_shipped
"""

INDEX_DEFINITIONS_SQL = f"""WITH {_COLUMNS}
SELECT i.server_name, i.database_id, i.schema_name, i.table_name, i.object_id, i.index_id, i.index_name,
       {_DESCRIPTION} AS index_description, coalesce(k.index_keys, '') AS index_keys
FROM index_catalog i LEFT JOIN keys k {_JOIN}
WHERE i.object_type = 'U' AND NOT i.is_ms_shipped AND i.index_id > 0
"""

INDEX_USAGE_SQL = """
SELECT server_name, database_id, object_id, index_id, usage.user_seeks, usage.user_scans, usage.user_lookups,
       usage.user_updates, usage.last_user_seek, usage.last_user_scan, usage.last_user_lookup, usage.last_user_update
FROM index_catalog WHERE object_type = 'U' AND index_id <> 0 AND usage IS NOT NULL
"""

INDEX_DETAILS_SQL = f"""WITH {_COLUMNS}
SELECT i.server_name, i.database_id, i.schema_name, i.table_name, i.object_id, i.index_id, i.index_name, s."rows",
       CAST(trunc(s.size_mb) AS BIGINT) AS size_mb, {_DESCRIPTION} AS index_description,
       coalesce(k.index_keys, '') AS index_keys
FROM index_catalog i JOIN sizes s {_JOIN} LEFT JOIN keys k {_JOIN}
WHERE i.object_type = 'U' AND NOT i.is_ms_shipped AND i.index_id > 0
"""

INDEX_REPORT_SQL = f"""WITH {_COLUMNS}
SELECT i.server_name, i.database_id, i.schema_name, i.table_name, i.index_name, s."rows",
       CAST(trunc(s.size_mb) AS BIGINT) AS size_mb,
       i.usage.user_seeks, i.usage.user_scans, i.usage.user_lookups, i.usage.user_updates,
       i.usage.last_user_seek, i.usage.last_user_scan, i.usage.last_user_lookup, i.usage.last_user_update,
       {_DESCRIPTION} AS index_description, coalesce(k.index_keys, '') AS index_keys, n.included_columns,
       TIMESTAMP '2027-01-01 00:00:00' AS date_captured
FROM index_catalog i JOIN sizes s {_JOIN} LEFT JOIN keys k {_JOIN} LEFT JOIN incl n {_JOIN}
WHERE i.object_type = 'U' AND NOT i.is_ms_shipped AND i.index_id > 0 AND i.index_name IS NOT NULL
"""

UNUSED_INDEXES_SQL = f"""WITH {_COLUMNS},
tot AS (
    SELECT server_name, database_id, object_id, index_id, sum("rows")::BIGINT AS total_rows,
           round(sum(total_pages) * 8 / 1024.0, 2)::DECIMAL(18,2) AS size_mb
    FROM parts GROUP BY ALL
)
SELECT i.server_name, i.database_id, i.schema_name, i.table_name, i.object_id, i.index_id, i.index_name,
       coalesce(i.usage.user_updates, 0) AS user_updates, coalesce(t.total_rows, 0) AS total_rows,
       coalesce(t.size_mb, 0)::DECIMAL(18,2) AS size_mb
FROM index_catalog i LEFT JOIN tot t {_JOIN}
WHERE i.object_type = 'U' AND NOT i.is_ms_shipped AND i.index_id > 1 AND NOT i.is_unique AND NOT i.is_primary_key
  AND (i.usage IS NULL OR i.usage.user_seeks + i.usage.user_scans + i.usage.user_lookups = 0)
"""

DUPLICATE_INDEXES_SQL = f"""WITH {_COLUMNS},
lists AS (
    SELECT i.server_name, i.database_id, i.object_id, i.table_name, i.index_name, k.key_columns
    FROM index_catalog i LEFT JOIN keys k {_JOIN}
    WHERE i.index_id > 0 AND NOT i.is_ms_shipped
)
SELECT server_name, database_id, object_id, min(table_name) AS table_name, key_columns,
       list_sort(list(index_name)) AS index_names, count(*) AS index_count
FROM lists GROUP BY server_name, database_id, object_id, key_columns HAVING count(*) >= 2
"""

FILEGROUP_MAP_SQL = """
SELECT server_name, database_id, schema_name, table_name, index_name, index_id, data_space_name AS filegroup_name
FROM index_catalog WHERE object_type = 'U' AND NOT is_partition_scheme
"""


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "index_catalog")


def index_size(spark: SparkSession, root: str) -> DataFrame:
    """Index size per distinct partition row count."""
    return ops.index_size(_catalog(spark, root))


def index_column_lists(spark: SparkSession, root: str) -> DataFrame:
    """Key and included column lists per index."""
    return ops.index_column_lists(_catalog(spark, root))


def index_definitions(spark: SparkSession, root: str) -> DataFrame:
    """Index descriptions and key lists."""
    return ops.index_definitions(_catalog(spark, root))


def index_usage(spark: SparkSession, root: str) -> DataFrame:
    """Usage counters of used indexes."""
    return ops.index_usage(_catalog(spark, root))


def index_details(spark: SparkSession, root: str) -> DataFrame:
    """Index definitions with rows and whole-MB size."""
    return ops.index_details(_catalog(spark, root))


def index_report(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, report_path: str | None = None) -> DataFrame:
    """Write the fleet index report as a table and return it as written."""
    report = ops.index_report(_catalog(spark, root), as_of)
    path = report_path or f"{run_folder(spark, 'index_report')}/report"
    overwrite_table(report, path)
    return read_written(spark, path, report.schema)


def unused_indexes(spark: SparkSession, root: str) -> DataFrame:
    """Indexes maintained but never read."""
    return ops.unused_indexes(_catalog(spark, root))


def duplicate_indexes(spark: SparkSession, root: str) -> DataFrame:
    """Indexes of a table with identical key lists."""
    return ops.duplicate_indexes(_catalog(spark, root))


def filegroup_map(spark: SparkSession, root: str) -> DataFrame:
    """Filegroup of each table and index."""
    return ops.filegroup_map(_catalog(spark, root))


INDEX_USAGE_GROWTH_SQL = """
WITH steps AS (
    SELECT *, user_seeks + user_scans + user_lookups AS total,
           lag(user_seeks) OVER w AS seeks0, lag(user_scans) OVER w AS scans0, lag(user_lookups) OVER w AS lookups0,
           lag(user_updates) OVER w AS updates0, row_number() OVER w AS n
    FROM index_usage_history
    WINDOW w AS (PARTITION BY server_name, database_id, object_id, index_id ORDER BY date_captured)
),
gains AS (
    SELECT *, user_seeks < seeks0 OR user_scans < scans0 OR user_lookups < lookups0 OR user_updates < updates0 AS reset,
           CASE WHEN reset THEN total ELSE total - seeks0 - scans0 - lookups0 END AS reads_gained,
           CASE WHEN reset THEN user_updates ELSE user_updates - updates0 END AS updates_gained
    FROM steps
),
growth AS (
    SELECT server_name, database_id, object_id, index_id, count(*) AS captures, min(date_captured) AS first_capture,
           max(date_captured) AS last_capture, coalesce(sum(reads_gained), 0)::BIGINT AS reads,
           coalesce(sum(updates_gained), 0)::BIGINT AS updates,
           list(reads_gained ORDER BY n DESC) AS latest,
           max(date_captured) FILTER (WHERE reads_gained > 0) AS last_read
    FROM gains GROUP BY ALL
)
SELECT g.server_name, g.database_id, g.object_id, g.index_id, c.schema_name, c.table_name, c.index_name, g.captures,
       g.first_capture, g.last_capture, g.reads, g.updates, g.latest[1], g.latest[2], g.last_read
FROM growth g LEFT JOIN index_catalog c
  ON c.server_name = g.server_name AND c.database_id = g.database_id AND c.object_id = g.object_id AND c.index_id = g.index_id
"""


def index_usage_growth(spark: SparkSession, root: str) -> DataFrame:
    """Reads and updates each index gained over all its usage captures, whatever restarts came between."""
    return ops.usage_growth(read_table(spark, root, "index_usage_history"), read_table(spark, root, "index_catalog"))


INDEX_CLEANUP_PLAN_SQL = f"""WITH {_COLUMNS},
shapes AS (
    SELECT server_name, database_id, object_id, index_id,
           coalesce(list((column_id, coalesce(is_descending_key, false)) ORDER BY key_ordinal)
                    FILTER (WHERE NOT coalesce(is_included_column, false)), []) AS ks,
           list(DISTINCT column_id) AS cs
    FROM cols GROUP BY ALL
),
unused AS ({UNUSED_INDEXES_SQL}),
growth AS ({INDEX_USAGE_GROWTH_SQL}),
named AS (
    SELECT i.*, s.ks, s.cs, k.key_columns, n.included_columns,
           NOT i.is_unique AND NOT i.is_primary_key AND i.index_name IS NOT NULL AS candidate,
           candidate AND u.index_id IS NOT NULL AND coalesce(g.reads, 0) = 0 AS unread,
           (SELECT round(coalesce(sum(p.total_pages), 0) * 8 / 1024.0, 2)::DECIMAL(18,2) FROM parts p
            WHERE p.server_name = i.server_name AND p.database_id = i.database_id AND p.object_id = i.object_id AND p.index_id = i.index_id) AS size_mb,
           '[' || replace(i.index_name, ']', ']]') || ']' AS q,
           '[' || replace(i.schema_name, ']', ']]') || '].[' || replace(i.table_name, ']', ']]') || ']' AS t
    FROM index_catalog i LEFT JOIN shapes s {_JOIN} LEFT JOIN keys k {_JOIN} LEFT JOIN incl n {_JOIN}
    LEFT JOIN unused u {_JOIN} LEFT JOIN growth g {_JOIN}
    WHERE i.object_type = 'U' AND NOT i.is_ms_shipped AND i.index_id > 1
),
covers AS (
    SELECT x.server_name, x.database_id, x.object_id, x.index_id, y.index_id AS by_id, y.index_name AS by_name,
           len(y.ks) AS by_keys, len(y.cs) AS by_columns, y.candidate AS by_candidate
    FROM named x JOIN named y ON x.server_name = y.server_name AND x.database_id = y.database_id AND x.object_id = y.object_id
    WHERE x.candidate AND NOT x.unread AND NOT y.unread AND x.type_desc = 'NONCLUSTERED' AND y.type_desc = 'NONCLUSTERED'
      AND x.index_id <> y.index_id AND y.ks[1:len(x.ks)] = x.ks AND list_has_all(y.cs, x.cs)
      AND (NOT (x.ks = y.ks AND list_has_all(x.cs, y.cs)) OR NOT y.candidate OR y.index_id < x.index_id)
),
best AS (
    SELECT * FROM covers c
    WHERE NOT EXISTS (SELECT 1 FROM covers d WHERE d.server_name = c.server_name AND d.database_id = c.database_id
                      AND d.object_id = c.object_id AND d.index_id = c.by_id)
    QUALIFY row_number() OVER (PARTITION BY server_name, database_id, object_id, index_id
                               ORDER BY by_keys DESC, by_columns DESC, by_candidate, by_id) = 1
)
SELECT i.server_name, i.database_id, i.object_id, i.index_id, i.schema_name, i.table_name, i.index_name,
       CASE WHEN i.unread THEN 'unread' ELSE 'covered' END AS reason, b.by_name, i.size_mb,
       'DROP INDEX ' || i.q || ' ON ' || i.t,
       'CREATE ' || i.type_desc || ' INDEX ' || i.q || ' ON ' || i.t || ' (' ||
       CASE WHEN i.type_desc LIKE '%COLUMNSTORE' THEN
            (SELECT string_agg('[' || replace(c.column_name, ']', ']]') || ']', ', ' ORDER BY c.index_column_id) FROM cols c
             WHERE c.server_name = i.server_name AND c.database_id = i.database_id AND c.object_id = i.object_id AND c.index_id = i.index_id) || ')'
            ELSE i.key_columns || ')' || coalesce(' INCLUDE (' || i.included_columns || ')', '') END ||
       CASE WHEN i.is_partition_scheme THEN '' ELSE ' ON [' || i.data_space_name || ']' END
FROM named i LEFT JOIN best b {_JOIN}
WHERE i.unread OR b.index_id IS NOT NULL
"""


def index_cleanup_plan(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write and return the script of indexes to drop, with what builds each again. A rerun replaces it."""
    plan = ops.index_cleanup_plan(_catalog(spark, root), read_table(spark, root, "index_usage_history"))
    path = f"{folder or job_folder(spark, 'index_cleanup_plan')}/script"
    overwrite_table(plan, path)
    return read_written(spark, path, plan.schema)
