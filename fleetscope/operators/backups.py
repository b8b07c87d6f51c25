"""Backup and transaction-log health across the fleet.

Inputs are the database catalog captures (``db_catalog``) and the backup
sets the servers report (``backup_history``). History matches databases by
server and normalized name, because exports keep each host's spelling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope import DEFAULT_AS_OF
from fleetscope.functions import legacy_datetime_stamp, month_file_name, name_key
from fleetscope.functions.times import moment, wall_micros, with_month_file
from fleetscope.sources import latest_capture

BACKUP_TYPES = {"D": "last_full", "I": "last_differential", "L": "last_log"}


def _as_of(as_of):
    return moment(as_of)


def backup_freshness(catalog: DataFrame, history: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Latest full, differential and log backup of each online database (not tempdb).

    History is reduced to one row per (server, database key) before the
    join: a partial aggregate of conditional maxima, so the join sees one
    row per database however long the history is. Databases never backed
    up keep null times.
    """
    current = latest_capture(catalog, as_of).filter((F.col("state") == 0) & (F.col("database_id") != 2))
    relevant = history.filter(F.col("type").isin(*BACKUP_TYPES) & F.col("backup_finish_date").isNotNull())
    latest = relevant.groupBy("server_name", name_key("database_name").alias("database_key")).agg(
        *[
            F.max(F.when(F.col("type") == code, F.col("backup_finish_date"))).alias(alias)
            for code, alias in BACKUP_TYPES.items()
        ]
    )
    dbs = current.select(
        "server_name",
        F.col("name").alias("database_name"),
        name_key("name").alias("database_key"),
        "recovery_model_desc",
        "state_desc",
        "is_preferred_replica",
    )
    joined = dbs.join(latest, ["server_name", "database_key"], "left")
    return joined.select(
        "server_name",
        "database_name",
        "last_full",
        F.datediff(F.to_date(_as_of(as_of)), F.to_date("last_full")).alias("full_backup_age_days"),
        "last_differential",
        "last_log",
        "recovery_model_desc",
        "state_desc",
        "is_preferred_replica",
        _as_of(as_of).alias("date_captured"),
    )


def backup_plan(catalog: DataFrame, as_of=DEFAULT_AS_OF, location: str = "C:\\Temp\\") -> DataFrame:
    """Manifest of manual backups: a full step for each user database, a log step unless in simple recovery."""
    current = latest_capture(catalog, as_of).filter(F.col("database_id") > 4)
    stamp = legacy_datetime_stamp(_as_of(as_of))
    steps = F.filter(
        F.array(
            F.struct(F.lit(1).alias("step"), F.lit("FULL").alias("backup_type"), F.lit(".bak").alias("ext")),
            F.when(
                F.col("recovery_model") != 3,
                F.struct(F.lit(2).alias("step"), F.lit("LOG").alias("backup_type"), F.lit(".trn").alias("ext")),
            ),
        ),
        lambda s: s.isNotNull(),
    )
    planned = current.select("server_name", F.col("name").alias("database_name"), F.explode(steps).alias("s"))
    return planned.select(
        "server_name",
        "database_name",
        F.col("s.step").alias("step"),
        F.col("s.backup_type").alias("backup_type"),
        F.concat(
            F.lit(location), F.col("server_name"), F.lit("_"), F.col("database_name"), F.lit("_"), stamp, F.col("s.ext")
        ).alias("target_path"),
    )


def log_backup_status(catalog: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Recovery model, last log backup and its age in minute boundaries, log size and VLF count."""
    current = latest_capture(catalog, as_of).filter(F.col("log_stats").isNotNull())
    minute = 60_000_000
    minutes = F.floor(wall_micros(_as_of(as_of)) / minute) - F.floor(wall_micros(F.col("log_stats.log_backup_time")) / minute)
    return current.select(
        "server_name",
        F.col("name").alias("database_name"),
        "recovery_model_desc",
        "state_desc",
        F.col("log_stats.log_backup_time").alias("log_backup_time"),
        F.when(F.col("recovery_model_desc") == "SIMPLE", F.lit(0).cast("long"))
        .otherwise(minutes.cast("long"))
        .alias("log_backup_minutes_ago"),
        F.col("log_stats.log_truncation_holdup_reason").alias("log_truncation_holdup_reason"),
        F.round(F.col("log_stats.total_log_size_mb"), 0).alias("log_size_mb"),
        F.col("log_stats.total_vlf_count").alias("vlf_count"),
        _as_of(as_of).alias("date_captured"),
    )


def distinct_backup_sets(history: DataFrame) -> DataFrame:
    """One row per backup_set_id (repeated export rows of an id are identical)."""
    return history.dropDuplicates(["backup_set_id"])


def log_backup_gaps(history: DataFrame) -> DataFrame:
    """Longest interval between consecutive log backups of each database, with where it starts."""
    logs = distinct_backup_sets(
        history.filter((F.col("type") == "L") & F.col("backup_finish_date").isNotNull())
    ).select("server_name", name_key("database_name").alias("database_key"), "backup_set_id", "backup_finish_date")
    order = Window.partitionBy("server_name", "database_key").orderBy("backup_finish_date", "backup_set_id")
    micros = wall_micros(F.col("backup_finish_date"))
    gaps = logs.select(
        "server_name",
        "database_key",
        F.col("backup_finish_date").alias("gap_start"),
        ((F.lead(micros).over(order) - micros) / F.lit(1_000_000.0)).alias("gap_seconds"),
    )
    per_db = gaps.groupBy("server_name", "database_key").agg(
        F.count(F.lit(1)).alias("log_backups"),
        F.min(F.when(F.col("gap_seconds").isNotNull(), F.struct((-F.col("gap_seconds")).alias("neg"), "gap_start"))).alias(
            "widest"
        ),
    )
    return per_db.filter(F.col("log_backups") >= 2).select(
        "server_name",
        "database_key",
        "log_backups",
        (-F.col("widest.neg")).alias("max_gap_seconds"),
        F.col("widest.gap_start").alias("gap_start"),
    )


def backup_volume_daily(history: DataFrame) -> DataFrame:
    """Backup count, total and largest size per server, finish day and backup type."""
    sets = distinct_backup_sets(history.filter(F.col("backup_finish_date").isNotNull()))
    return sets.groupBy("server_name", F.to_date("backup_finish_date").alias("finish_date"), "type").agg(
        F.count(F.lit(1)).alias("backups"),
        F.sum("backup_size").alias("total_bytes"),
        F.max("backup_size").alias("largest_bytes"),
    )


def history_ranges(history: DataFrame) -> DataFrame:
    """Per server and database key: [first finish day, day after the last finish) of its backup history."""
    return (
        history.filter(F.col("backup_finish_date").isNotNull())
        .groupBy("server_name", name_key("database_name").alias("database_key"))
        .agg(F.min("backup_finish_date").alias("first"), F.max("backup_finish_date").alias("last"))
        .select(
            "server_name",
            "database_key",
            F.to_date("first").alias("start_date"),
            F.date_add(F.to_date("last"), 1).alias("end_date"),
        )
    )


def month_windows(ranges: DataFrame, prefix: str = "D:\\Temp\\", keys: tuple[str, ...] = ("server_name", "database_key")) -> DataFrame:
    """One row per calendar month overlapping each [start_date, end_date) range.

    Months come from ``sequence`` over month starts, so they form an
    unbroken series; ``last_day`` gives month ends (leap years included).
    """
    months = ranges.filter(F.col("start_date") < F.col("end_date")).select(
        *keys,
        F.explode(
            F.sequence(
                F.trunc("start_date", "month"),
                F.trunc(F.date_sub("end_date", 1), "month"),
                F.expr("INTERVAL 1 MONTH"),
            )
        ).alias("month_start"),
    )
    file_name = month_file_name(F.col("month_start"))
    return months.select(
        *keys,
        "month_start",
        F.last_day("month_start").alias("month_end"),
        F.concat(
            F.lit("BETWEEN "),
            F.date_format("month_start", "yyyy-MM-dd"),
            F.lit(" AND "),
            F.date_format(F.last_day("month_start"), "yyyy-MM-dd"),
        ).alias("label"),
        file_name.alias("file_name"),
        F.concat(F.lit(prefix), file_name).alias("file_path"),
    )


def export_rows(history: DataFrame) -> DataFrame:
    """Backup history rows to export, each tagged with its month's file name (repeats stay)."""
    return with_month_file(history, "backup_finish_date")

def orphaned_backups(catalog: DataFrame, history: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Backup history of databases absent from their server's current catalog.

    Dropped or renamed databases leave backup sets behind that still occupy
    backup storage. History is reduced to one row per (server, database key)
    first; the anti join then compares per-database rows only.
    """
    current = latest_capture(catalog, as_of).select("server_name", name_key("name").alias("database_key"))
    sets = distinct_backup_sets(history)
    per_db = sets.groupBy("server_name", name_key("database_name").alias("database_key")).agg(
        F.count(F.lit(1)).alias("backup_sets"),
        F.max("backup_finish_date").alias("last_finish"),
        F.sum("backup_size").alias("total_bytes"),
    )
    servers = current.select("server_name").distinct()
    known = per_db.join(servers, "server_name", "left_semi")
    return known.join(current, ["server_name", "database_key"], "left_anti")
