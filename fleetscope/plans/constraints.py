"""Constraint checks over the exported inventory and allowlist tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope.operators import constraints as ops
from fleetscope.sources import read_table

COLUMN_VIOLATIONS_SQL = """
WITH s AS (SELECT 'db_servers' AS table_name, server_name, NULL::VARCHAR AS login_name, is_active, date_captured,
                  captured_by, comments FROM db_servers),
a AS (SELECT 'admin_allowlist' AS table_name, server_name, login_name, is_active, date_captured, captured_by, comments
      FROM admin_allowlist)
SELECT table_name, server_name, login_name, 'server_name' AS column_name, 'not_null' AS rule, NULL::INTEGER AS actual_length FROM s WHERE server_name IS NULL
UNION ALL SELECT table_name, server_name, login_name, 'is_active', 'not_null', NULL FROM s WHERE is_active IS NULL
UNION ALL SELECT table_name, server_name, login_name, 'date_captured', 'not_null', NULL FROM s WHERE date_captured IS NULL
UNION ALL SELECT table_name, server_name, login_name, 'captured_by', 'not_null', NULL FROM s WHERE captured_by IS NULL
UNION ALL SELECT table_name, server_name, login_name, 'server_name', 'max_length', length(server_name) FROM s WHERE length(server_name) > 128
UNION ALL SELECT table_name, server_name, login_name, 'captured_by', 'max_length', length(captured_by) FROM s WHERE length(captured_by) > 128
UNION ALL SELECT table_name, server_name, login_name, 'comments', 'max_length', length(comments) FROM s WHERE length(comments) > 2000
UNION ALL SELECT table_name, server_name, login_name, 'server_name', 'not_null', NULL FROM a WHERE server_name IS NULL
UNION ALL SELECT table_name, server_name, login_name, 'login_name', 'not_null', NULL FROM a WHERE login_name IS NULL
UNION ALL SELECT table_name, server_name, login_name, 'is_active', 'not_null', NULL FROM a WHERE is_active IS NULL
UNION ALL SELECT table_name, server_name, login_name, 'date_captured', 'not_null', NULL FROM a WHERE date_captured IS NULL
UNION ALL SELECT table_name, server_name, login_name, 'captured_by', 'not_null', NULL FROM a WHERE captured_by IS NULL
UNION ALL SELECT table_name, server_name, login_name, 'server_name', 'max_length', length(server_name) FROM a WHERE length(server_name) > 128
UNION ALL SELECT table_name, server_name, login_name, 'login_name', 'max_length', length(login_name) FROM a WHERE length(login_name) > 128
UNION ALL SELECT table_name, server_name, login_name, 'captured_by', 'max_length', length(captured_by) FROM a WHERE length(captured_by) > 128
UNION ALL SELECT table_name, server_name, login_name, 'comments', 'max_length', length(comments) FROM a WHERE length(comments) > 2000
"""

PRIMARY_KEY_VIOLATIONS_SQL = """
SELECT 'db_servers' AS table_name, lower(rtrim(server_name, ' ')) AS server_key, NULL::VARCHAR AS login_key,
       count(*) AS "rows", lower(rtrim(server_name, ' ')) IS NULL AS has_null
FROM db_servers GROUP BY 2 HAVING count(*) > 1 OR lower(rtrim(server_name, ' ')) IS NULL
UNION ALL
SELECT 'admin_allowlist', lower(rtrim(server_name, ' ')), lower(rtrim(login_name, ' ')), count(*),
       lower(rtrim(server_name, ' ')) IS NULL OR lower(rtrim(login_name, ' ')) IS NULL
FROM admin_allowlist GROUP BY 2, 3
HAVING count(*) > 1 OR lower(rtrim(server_name, ' ')) IS NULL OR lower(rtrim(login_name, ' ')) IS NULL
"""

FOREIGN_KEY_VIOLATIONS_SQL = """
SELECT a.server_name, a.login_name FROM admin_allowlist a
WHERE a.server_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM db_servers s WHERE lower(rtrim(s.server_name, ' ')) = lower(rtrim(a.server_name, ' ')))
"""


def column_violations(spark: SparkSession, root: str) -> DataFrame:
    """NOT NULL and length violations of the inventory and allowlist."""
    servers = ops.column_violations(read_table(spark, root, "db_servers"), "db_servers")
    allowlist = ops.column_violations(read_table(spark, root, "admin_allowlist"), "admin_allowlist")
    return servers.unionByName(allowlist)


def primary_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Null or repeated keys of the inventory and allowlist."""
    servers = ops.primary_key_violations(read_table(spark, root, "db_servers"), "db_servers", ["server_name"])
    allowlist = ops.primary_key_violations(
        read_table(spark, root, "admin_allowlist"), "admin_allowlist", ["server_name", "login_name"]
    )
    return servers.unionByName(allowlist)


def foreign_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Allowlist rows whose server is not in the inventory."""
    return ops.foreign_key_violations(read_table(spark, root, "admin_allowlist"), read_table(spark, root, "db_servers")).select(
        "server_name", "login_name"
    )
