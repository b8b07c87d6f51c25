"""Catalog history and availability groups: what changed between captures, replica health."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.sources import latest_capture


def capture_steps(df: DataFrame, by: str = "server_name", time_col: str = "date_captured") -> DataFrame:
    """Each distinct capture of a server with the previous and next capture times.

    The window runs over distinct capture times only (a few per server), not
    over the captured rows.
    """
    order = Window.partitionBy(by).orderBy(time_col)
    return (
        df.select(by, time_col)
        .distinct()
        .select(
            by,
            time_col,
            F.lag(time_col).over(order).alias("previous_capture"),
            F.lead(time_col).over(order).alias("next_capture"),
        )
    )


def database_inventory_changes(catalog: DataFrame) -> DataFrame:
    """Databases added, dropped or changing state between consecutive catalog captures of each server."""
    steps = capture_steps(catalog)
    rows = catalog.select("server_name", "date_captured", "database_id", "name", "state")
    current = rows.join(steps.filter(F.col("previous_capture").isNotNull()), ["server_name", "date_captured"]).select(
        "server_name", "date_captured", "previous_capture", "database_id", "name", "state", F.lit(True).alias("_now")
    )
    before = rows.join(steps.filter(F.col("next_capture").isNotNull()), ["server_name", "date_captured"]).select(
        "server_name",
        F.col("next_capture").alias("date_captured"),
        F.col("date_captured").alias("previous_capture"),
        "database_id",
        F.col("name").alias("previous_name"),
        F.col("state").alias("previous_state"),
        F.lit(True).alias("_before"),
    )
    both = current.join(before, ["server_name", "date_captured", "previous_capture", "database_id"], "full_outer")
    change = (
        F.when(F.col("_before").isNull(), F.lit("added"))
        .when(F.col("_now").isNull(), F.lit("dropped"))
        .when(F.col("state") != F.col("previous_state"), F.lit("state_changed"))
    )
    return (
        both.select(
            "server_name",
            "date_captured",
            "previous_capture",
            "database_id",
            F.coalesce("name", "previous_name").alias("database_name"),
            change.alias("change"),
            "previous_state",
            "state",
        )
        .filter(F.col("change").isNotNull())
    )


def availability_health(replicas: DataFrame) -> DataFrame:
    """One row per local replica and listener of each server's latest capture (no listener keeps one row)."""
    current = latest_capture(replicas, as_of=None).filter(F.col("is_local"))
    exploded = current.select("*", F.explode_outer("listeners").alias("listener"))
    return exploded.select(
        "server_name",
        "group_name",
        "replica_id",
        F.col("listener.dns_name").alias("listener_name"),
        F.col("listener.port").alias("port"),
        F.col("listener.ip_configuration_string_from_cluster").alias("ip"),
        "role_desc",
        "availability_mode_desc",
        "failover_mode_desc",
        "synchronization_health_desc",
    )


def replica_health_periods(states: DataFrame) -> DataFrame:
    """Periods that each local replica spent in one role and synchronization health.

    A period ends where the replica's next one starts; the latest is open. A
    missing capture does not end a period.
    """
    replica = ["server_name", "replica_id"]
    order = Window.partitionBy(*replica).orderBy("date_captured")
    condition = ["role_desc", "synchronization_health_desc"]
    same = [F.col(c).eqNullSafe(F.lag(c).over(order)) for c in condition]
    periods = (
        states.filter("is_local")
        .withColumn("_starts", F.when(F.row_number().over(order) == 1, 1).when(same[0] & same[1], 0).otherwise(1))
        .withColumn("_period", F.sum("_starts").over(order))
        .groupBy(*replica, "_period", *condition)
        .agg(
            F.min("date_captured").alias("period_start"),
            F.min(F.struct("date_captured", "group_name")).alias("_first"),
            F.count(F.lit(1)).alias("captures"),
        )
    )
    return periods.select(
        *replica,
        "period_start",
        F.lead("period_start").over(Window.partitionBy(*replica).orderBy("period_start")).alias("period_end"),
        F.col("_first.group_name").alias("group_name"),
        *condition,
        "captures",
    )
