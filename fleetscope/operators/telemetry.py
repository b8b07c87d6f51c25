"""CPU and memory utilisation from scheduler-monitor ring-buffer records.

Each ring-buffer record is stamped with the server's millisecond tick
counter; the export carries the tick value and wall-clock time at which it
was read, so ``event_time = date_captured + (timestamp - ms_ticks) ms``.
Records are parsed once with ``from_xml``; malformed ones keep their row
with null measures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.xml import cut_after, first_nested, parse_xml, well_formed

SCHEDULER_MONITOR = "RING_BUFFER_SCHEDULER_MONITOR"

_HEALTH_SCHEMA = (
    "SchedulerMonitorEvent array<struct<SystemHealth: array<struct<"
    "SystemIdle: array<string>, ProcessUtilization: array<string>, MemoryUtilization: array<string>>>>>"
)


def cpu_memory_timeline(records: DataFrame) -> DataFrame:
    """One row per scheduler-monitor health record: event time, process and total CPU, memory use."""
    health = records.filter(
        (F.col("ring_buffer_type") == SCHEDULER_MONITOR) & F.col("record").contains("<SystemHealth>")
    )
    parsed = health.select(
        "server_name",
        "date_captured",
        "timestamp",
        "ms_ticks",
        parse_xml(cut_after(F.col("record"), "</Record>"), _HEALTH_SCHEMA).alias("x"),
    )
    ok = well_formed(F.col("x"))
    events = F.col("x.SchedulerMonitorEvent")

    def measure(name: str, dtype: str):
        return F.when(ok, first_nested(events, "SystemHealth", name).try_cast(dtype))

    return parsed.select(
        "server_name",
        "date_captured",
        "timestamp",
        F.timestamp_add("MILLISECOND", F.col("timestamp") - F.col("ms_ticks"), F.col("date_captured")).alias(
            "event_time"
        ),
        measure("ProcessUtilization", "int").alias("process_cpu"),
        (F.lit(100) - measure("SystemIdle", "int")).alias("total_cpu"),
        measure("MemoryUtilization", "bigint").alias("memory_utilization"),
    )


def cpu_memory_hourly(timeline: DataFrame) -> DataFrame:
    """Hourly samples, mean process CPU, peak total CPU, mean memory use and unreadable records per server."""
    return timeline.groupBy("server_name", F.date_trunc("hour", "event_time").cast("timestamp_ntz").alias("hour")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg("process_cpu").alias("avg_process_cpu"),
        F.max("total_cpu").alias("max_total_cpu"),
        F.avg("memory_utilization").alias("avg_memory_utilization"),
        F.count_if(
            F.col("process_cpu").isNull() & F.col("total_cpu").isNull() & F.col("memory_utilization").isNull()
        ).alias("bad_records"),
    )


def cpu_load_forecast(timeline: DataFrame, prior_samples: int = 60) -> DataFrame:
    """Next-day hourly CPU forecast per server: 24 rows for the day after its latest sample.

    The model is the server's mean total CPU plus an hour-of-day effect
    shrunk towards zero by the evidence behind it: an hour of day seen in
    ``n`` samples keeps ``n / (n + prior_samples)`` of its deviation from the
    server mean; unseen hours get the server mean. The band is two standard
    deviations of the server's hourly averages. Everything is computed from
    per-server and per-hour aggregates; no series is collected in one place.
    """
    readable = timeline.filter(F.col("total_cpu").isNotNull())
    hourly = readable.groupBy("server_name", F.date_trunc("hour", "event_time").alias("hour_ts")).agg(
        F.sum("total_cpu").alias("cpu_sum"),
        F.sum("process_cpu").alias("pcpu_sum"),
        F.count("process_cpu").alias("pcpu_n"),
        F.count(F.lit(1)).alias("n"),
    )
    summary = hourly.groupBy("server_name").agg(
        F.max("hour_ts").alias("last_hour"),
        (F.sum("cpu_sum") / F.sum("n")).alias("mean_cpu"),
        (F.sum("pcpu_sum") / F.sum("pcpu_n")).alias("mean_pcpu"),
        F.coalesce(F.stddev_samp(F.col("cpu_sum") / F.col("n")), F.lit(0.0)).alias("sd"),
    )
    profile = hourly.groupBy("server_name", F.hour("hour_ts").alias("hour_of_day")).agg(
        (F.sum("cpu_sum") / F.sum("n")).alias("hod_cpu"),
        (F.sum("pcpu_sum") / F.sum("pcpu_n")).alias("hod_pcpu"),
        F.sum("n").alias("samples"),
    )
    day = summary.select(
        "*",
        F.date_add(F.to_date("last_hour"), 1).alias("forecast_date"),
        F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour_of_day"),
    )
    joined = day.join(profile, ["server_name", "hour_of_day"], "left")
    weight = F.coalesce(F.col("samples") / (F.col("samples") + F.lit(prior_samples)), F.lit(0.0))
    estimate = F.col("mean_cpu") + weight * F.coalesce(F.col("hod_cpu") - F.col("mean_cpu"), F.lit(0.0))
    predicted = F.least(F.lit(100.0), F.greatest(F.lit(0.0), estimate))
    process = F.col("mean_pcpu") + weight * F.coalesce(F.col("hod_pcpu") - F.col("mean_pcpu"), F.lit(0.0))
    return joined.select(
        "server_name",
        F.timestamp_add("HOUR", F.col("hour_of_day"), F.col("forecast_date").cast("timestamp_ntz")).alias("forecast_hour"),
        predicted.alias("predicted_total_cpu"),
        F.greatest(F.lit(0.0), predicted - 2 * F.col("sd")).alias("lower_total_cpu"),
        F.least(F.lit(100.0), predicted + 2 * F.col("sd")).alias("upper_total_cpu"),
        process.alias("predicted_process_cpu"),
        F.coalesce(F.col("samples"), F.lit(0)).cast("long").alias("samples"),
    )


def latest_record_per_key(timeline: DataFrame) -> DataFrame:
    """One timeline row per (server, record timestamp): the one from the latest capture."""
    order = Window.partitionBy("server_name", "timestamp").orderBy(F.col("date_captured").desc())
    return timeline.withColumn("_r", F.row_number().over(order)).filter(F.col("_r") == 1).drop("_r")
