"""Declared constraints of the inventory and allowlist tables, checked over Parquet data.

Parquet enforces no defaults, NOT NULL, length limits or keys, so these
operators apply defaults on insert and report violations as rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope import DEFAULT_AS_OF
from fleetscope.functions.times import moment
from fleetscope.functions import name_key

DEFAULT_ACTOR = "CORP\\svc_review"

# Per table: columns that must not be null, and column length limits in characters.
RULES = {
    "db_servers": {
        "not_null": ["server_name", "is_active", "date_captured", "captured_by"],
        "max_length": {"server_name": 128, "captured_by": 128, "comments": 2000},
    },
    "admin_allowlist": {
        "not_null": ["server_name", "login_name", "is_active", "date_captured", "captured_by"],
        "max_length": {"server_name": 128, "login_name": 128, "captured_by": 128, "comments": 2000},
    },
}


def apply_defaults(rows: DataFrame, as_of=DEFAULT_AS_OF, actor: str = DEFAULT_ACTOR) -> DataFrame:
    """Add omitted approval columns with their defaults: active, capture time, capturing user.

    Only absent columns are added; a present column keeps its values,
    explicit nulls included.
    """
    defaults = {
        "is_active": F.lit(True),
        "date_captured": moment(as_of),
        "captured_by": F.lit(actor),
    }
    missing = {name: value for name, value in defaults.items() if name not in rows.columns}
    filled = rows.withColumns(missing) if missing else rows
    order = ["server_name", "login_name", "is_active", "date_disabled", "comments", "date_captured", "captured_by"]
    return filled.select(*[c for c in order if c in filled.columns])


def _violation(column: str, rule: str, broken: Column, length: Column | None) -> Column:
    return F.when(
        broken,
        F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule"), length.alias("actual_length")),
    )


def column_violations(df: DataFrame, table_name: str) -> DataFrame:
    """One row per record, column and broken rule (repeated records each count)."""
    rules = RULES[table_name]
    checks = [
        _violation(c, "not_null", F.col(c).isNull(), F.lit(None).cast("int")) for c in rules["not_null"]
    ] + [
        _violation(c, "max_length", F.length(c) > F.lit(limit), F.length(c).cast("int"))
        for c, limit in rules["max_length"].items()
    ]
    login = F.col("login_name") if "login_name" in df.columns else F.lit(None).cast("string")
    found = df.select(
        F.lit(table_name).alias("table_name"),
        "server_name",
        login.alias("login_name"),
        F.explode(F.filter(F.array(*checks), lambda v: v.isNotNull())).alias("v"),
    )
    return found.select("table_name", "server_name", "login_name", "v.column_name", "v.rule", "v.actual_length")


def primary_key_violations(df: DataFrame, table_name: str, keys: list[str]) -> DataFrame:
    """Normalized keys that have a null part or occur in more than one row, with their row counts."""
    server_key = name_key(keys[0]).alias("server_key")
    login_key = (name_key(keys[1]) if len(keys) > 1 else F.lit(None).cast("string")).alias("login_key")
    grouped = df.groupBy(server_key, login_key).agg(F.count(F.lit(1)).alias("rows"))
    has_null = F.col("server_key").isNull()
    if len(keys) > 1:
        has_null = has_null | F.col("login_key").isNull()
    return (
        grouped.withColumn("has_null", has_null)
        .filter(F.col("has_null") | (F.col("rows") > 1))
        .select(F.lit(table_name).alias("table_name"), "server_key", "login_key", "rows", "has_null")
    )


def foreign_key_violations(child: DataFrame, parent: DataFrame, child_key: str = "server_name", parent_key: str = "server_name") -> DataFrame:
    """Child rows whose non-null key matches no parent key (normalized), repeats kept."""
    parents = parent.select(name_key(parent_key).alias("_parent_key")).distinct()
    rows = child.filter(F.col(child_key).isNotNull())
    return rows.join(parents, name_key(rows[child_key]) == parents["_parent_key"], "left_anti")
