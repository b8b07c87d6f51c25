"""Availability groups before and after a failover: logins that differ between members, and what preceded an incident."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope import DEFAULT_AS_OF
from fleetscope.functions import name_key
from fleetscope.functions.times import wall_micros
from fleetscope.operators.catalog import replica_health_periods
from fleetscope.sources import latest_capture

INCIDENT = ["server_name", "replica_id", "period_start"]


def failover_login_gaps(replicas: DataFrame, logins: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Logins that a group member lacks, has disabled or without sysadmin, while another member does better.

    Names compare without case and trailing spaces. A member's logins are
    those of its latest capture; members without one are left out.
    """
    keyed = logins.withColumn("server_key", name_key("server_name"))
    own = (
        latest_capture(keyed, as_of, by=("server_key",))
        .groupBy("server_key", name_key("login_name").alias("login_key"))
        .agg(F.max("sysadmin").alias("is_admin"), (~F.min("is_disabled")).alias("is_enabled"))
    )
    members = replicas.groupBy("group_id", name_key("replica_server_name").alias("server_key")).agg(F.min("group_name").alias("group_name"))
    members = members.join(own.select("server_key").distinct(), "server_key", "left_semi")
    per_group = (
        members.join(own, "server_key")
        .groupBy("group_id", "login_key")
        .agg(
            F.count(F.lit(1)).alias("with_login"),
            F.count_if("is_enabled").alias("with_enabled"),
            F.count_if("is_admin").alias("with_admin"),
        )
    )
    # a group has few members, so every member meets every login of its group
    each = members.join(per_group, "group_id").join(own, ["server_key", "login_key"], "left")

    def gap(name: str, applies: Column, better: str) -> Column:
        return F.when(applies & (F.col(better) > 0), F.struct(F.lit(name).alias("gap"), F.col(better).alias("members_with")))

    missing = F.col("is_enabled").isNull()
    gaps = F.array_compact(
        F.array(
            gap("missing", missing, "with_login"),
            gap("disabled", ~missing & ~F.col("is_enabled"), "with_enabled"),
            gap("not_admin", ~missing & ~F.col("is_admin"), "with_admin"),
        )
    )
    return each.select("group_id", "group_name", "server_key", "login_key", F.inline(gaps))


def replica_incidents(states: DataFrame) -> DataFrame:
    """Periods of a replica, but its first, that began with a new role or without health."""
    order = Window.partitionBy("server_name", "replica_id").orderBy("period_start")
    changed = ~F.col("role_desc").eqNullSafe(F.lag("role_desc").over(order))
    periods = replica_health_periods(states).withColumn("_after", F.row_number().over(order) > 1).withColumn("_changed", changed)
    incidents = periods.filter(F.col("_after") & ((F.col("synchronization_health_desc") != "HEALTHY") | F.col("_changed")))
    return incidents.select(*INCIDENT, "group_name", "role_desc", "synchronization_health_desc")


def _slot(time: Column, lookback: timedelta) -> Column:
    return F.floor(wall_micros(time) / (lookback // timedelta(microseconds=1)))


def _looked_at(incidents: DataFrame, lookback: timedelta) -> DataFrame:
    """The span before each incident, once for each of the two slots of that length that it touches."""
    last = _slot(F.col("period_start"), lookback)
    spans = incidents.select(*INCIDENT, (F.col("period_start") - F.lit(lookback)).alias("since"), F.explode(F.array(last - 1, last)).alias("slot"))
    return spans.withColumnRenamed("server_name", "server")


def _inside(time: str, spans: DataFrame, records: DataFrame, lookback: timedelta) -> Column:
    """An equality on server and slot keeps the join from comparing all records of a server with all its incidents."""
    at = records[time]
    same = (records["server_name"] == spans["server"]) & (_slot(at, lookback) == spans["slot"])
    return same & (at >= spans["since"]) & (at <= spans["period_start"])


def before_incidents(records: DataFrame, time: str, incidents: DataFrame, lookback: timedelta) -> DataFrame:
    """Only the records that some incident on their server looks back on."""
    spans = _looked_at(incidents, lookback)
    return records.join(spans, _inside(time, spans, records, lookback), "left_semi")


def incident_report(incidents: DataFrame, records: DataFrame, lookback: timedelta) -> DataFrame:
    """Each incident with the records of its server in the time before it; one row without any if there are none."""
    spans = _looked_at(incidents, lookback)
    found = records.join(spans, _inside("record_time", spans, records, lookback)).drop("server", "since", "slot")
    return incidents.join(found, INCIDENT, "left")
