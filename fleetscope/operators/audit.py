"""Server audit trail: policy filter, size-based retention, activity and sessions.

The audit trail is the largest table and its principals are skewed (a few
issue most events, one hub server writes a large share). Exported records
repeat, so results count distinct ``event_id``. Nothing here puts one
server's or principal's whole trail into a single task: per-key ordering
work is split into time buckets whose summaries are combined afterwards.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.times import wall_micros

# The action groups named in the server audit specification.
AUDITED_GROUPS = (
    "DATABASE_ROLE_MEMBER_CHANGE_GROUP",
    "SERVER_ROLE_MEMBER_CHANGE_GROUP",
    "AUDIT_CHANGE_GROUP",
    "DATABASE_PERMISSION_CHANGE_GROUP",
    "DATABASE_OBJECT_PERMISSION_CHANGE_GROUP",
    "SCHEMA_OBJECT_PERMISSION_CHANGE_GROUP",
    "SERVER_OBJECT_PERMISSION_CHANGE_GROUP",
    "SERVER_PERMISSION_CHANGE_GROUP",
    "FAILED_LOGIN_GROUP",
    "DATABASE_CHANGE_GROUP",
    "DATABASE_OBJECT_CHANGE_GROUP",
    "DATABASE_PRINCIPAL_CHANGE_GROUP",
    "SCHEMA_OBJECT_CHANGE_GROUP",
    "SERVER_OBJECT_CHANGE_GROUP",
    "SERVER_PRINCIPAL_CHANGE_GROUP",
    "APPLICATION_ROLE_CHANGE_PASSWORD_GROUP",
    "LOGIN_CHANGE_PASSWORD_GROUP",
    "SERVER_STATE_CHANGE_GROUP",
    "DATABASE_OWNERSHIP_CHANGE_GROUP",
    "DATABASE_OBJECT_OWNERSHIP_CHANGE_GROUP",
    "SCHEMA_OBJECT_OWNERSHIP_CHANGE_GROUP",
    "TRACE_CHANGE_GROUP",
)

RECORD_COLUMNS = [
    "event_id",
    "server_name",
    "event_time",
    "action_group",
    "succeeded",
    "principal_name",
    "database_name",
    "statement",
    "record_bytes",
]


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event_id (repeated records are identical copies).

    This is what ``dropDuplicates`` does, written as an aggregate: Spark then
    sees that two uses in a query are equal and shuffles what follows once.
    """
    others = [F.first(c).alias(c) for c in events.columns if c != "event_id"]
    return events.groupBy("event_id").agg(*others).select(*events.columns)


def audit_policy_filter(events: DataFrame, groups: tuple[str, ...] = AUDITED_GROUPS) -> DataFrame:
    """Distinct events whose action group is one of the audited groups."""
    return distinct_events(events.filter(F.col("action_group").isin(*groups))).select(*RECORD_COLUMNS)


def malformed(events: DataFrame) -> DataFrame:
    """Records missing event_time, action_group or record_bytes."""
    return events.filter(
        F.col("event_time").isNull() | F.col("action_group").isNull() | F.col("record_bytes").isNull()
    )


def well_formed(events: DataFrame) -> DataFrame:
    """Records carrying event_time, action_group and record_bytes."""
    return events.filter(
        F.col("event_time").isNotNull() & F.col("action_group").isNotNull() & F.col("record_bytes").isNotNull()
    )


def audit_rollover(events: DataFrame, max_bytes: int = 104_857_600, max_rollover: int = 10, bucket: str = "minute") -> DataFrame:
    """Size-based retention: keep each server's current segment and the ``max_rollover`` before it.

    bytes_before is a running total in (event_time, event_id) order, computed
    in two levels: totals per time bucket, a running sum over a server's
    buckets, then a running sum inside each bucket only. The server's largest
    segment comes from its last bucket's summary. Events are dealt out by
    server and bucket once, which serves the totals and the ordering alike.
    """
    time_bucket = F.date_trunc(bucket, "event_time").alias("bucket")
    dealt = (
        distinct_events(events.filter(F.col("event_time").isNotNull()))
        .select("event_id", "server_name", "event_time", "record_bytes", time_bucket)
        .filter(F.col("server_name").isNotNull() & F.col("bucket").isNotNull())
        .repartition("server_name", "bucket")
    )
    size = F.coalesce("record_bytes", F.lit(0).cast("long"))
    per_bucket = dealt.groupBy("server_name", "bucket").agg(
        F.sum(size).alias("bucket_bytes"),
        F.max_by(size, F.struct("event_time", "event_id")).alias("last_bytes"),
    )
    by_bucket = Window.partitionBy("server_name").orderBy("bucket")
    earlier = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    whole = by_bucket.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = per_bucket.select(
        "server_name",
        "bucket",
        "bucket_bytes",
        F.coalesce(F.sum("bucket_bytes").over(earlier), F.lit(0)).alias("offset"),
        (F.sum("bucket_bytes").over(whole) - F.last("last_bytes").over(whole)).alias("last_before"),
    ).withColumn("oldest_segment", F.expr(f"last_before div {int(max_bytes)}") - F.lit(max_rollover))
    # buckets that end before the oldest segment kept need no ordering of their rows
    recent = offsets.filter(F.expr(f"(offset + bucket_bytes) div {int(max_bytes)}") >= F.col("oldest_segment"))
    within = Window.partitionBy("server_name", "bucket").orderBy("event_time", "event_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    placed = dealt.join(recent.select("server_name", "bucket", "offset", "oldest_segment"), ["server_name", "bucket"])
    return (
        placed.withColumn("bytes_before", F.col("offset") + F.coalesce(F.sum(size).over(within), F.lit(0)))
        .withColumn("segment", F.expr(f"bytes_before div {int(max_bytes)}"))
        .filter(F.col("segment") >= F.col("oldest_segment"))
        .select("event_id", "server_name", "event_time", "record_bytes", "segment")
    )


def audit_activity_daily(events: DataFrame) -> DataFrame:
    """Per server, day and action group: events, failures, distinct principals and bytes."""
    rows = distinct_events(events.filter(F.col("event_time").isNotNull()))
    return rows.groupBy("server_name", F.to_date("event_time").alias("event_day"), "action_group").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(~F.col("succeeded")).alias("failures"),
        F.count_distinct("principal_name").alias("principals"),
        F.coalesce(F.sum("record_bytes"), F.lit(0).cast("long")).alias("total_bytes"),
    )


def audit_distinct_principals_approx(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per server and day: HyperLogLog estimate of distinct principals and the exact event count.

    ``rsd`` is the estimate's relative standard error, at most. Server-days are
    many and most have few principals, so the sketches are ones that grow with
    what they hold; at a fixed size, a task's memory would grow with the fleet.
    """
    lg_k = max(4, math.ceil(2 * math.log2(1.04 / rsd)))
    rows = distinct_events(
        events.filter(F.col("event_time").isNotNull() & F.col("principal_name").isNotNull()).select(
            "event_id", "server_name", "event_time", "principal_name"
        )
    )
    # names are hashed first, since sketches leave out empty strings
    sketch = F.hll_sketch_agg(F.xxhash64("principal_name"), lg_k)
    return rows.groupBy("server_name", F.to_date("event_time").alias("event_day")).agg(
        F.hll_sketch_estimate(sketch).alias("principals_estimate"),
        F.count(F.lit(1)).alias("events"),
    )


def audit_top_principals(events: DataFrame, k: int = 10) -> DataFrame:
    """Per server, its ``k`` most active principals by distinct events (ties by name).

    Counts are exact: a distinct aggregate per (server, principal), which is
    shuffled on (server, principal, event_id) first so a hot principal is
    spread over many tasks; the top ``k`` is then taken over the per-principal
    counts only.
    """
    counts = (
        events.filter(F.col("principal_name").isNotNull())
        .groupBy("server_name", "principal_name")
        .agg(F.count_distinct("event_id").alias("estimated_events"))
    )
    order = Window.partitionBy("server_name").orderBy(F.col("estimated_events").desc(), F.col("principal_name"))
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= F.lit(k))
        .select("server_name", F.col("rank").cast("int"), "principal_name", "estimated_events")
    )


def audit_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Runs of a principal's events on a server separated by gaps of at most ``gap_minutes``.

    Events are first summarised per time bucket of the gap's width: two
    events in one bucket are less than a gap apart, so each bucket lies
    inside one session. Sessions are then formed over the bucket summaries
    (start, end, counts), which are far fewer than the events.
    """
    gap_us = gap_minutes * 60 * 1_000_000
    rows = distinct_events(events.filter(F.col("event_time").isNotNull() & F.col("principal_name").isNotNull()))
    micros = wall_micros(F.col("event_time"))
    buckets = rows.groupBy("server_name", "principal_name", F.floor(micros / F.lit(gap_us)).alias("bucket")).agg(
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(~F.col("succeeded")).alias("failures"),
    )
    key = Window.partitionBy("server_name", "principal_name").orderBy("bucket")
    gap = wall_micros(F.col("first_time")) - wall_micros(F.lag("last_time").over(key))
    flagged = buckets.withColumn("starts", F.when(gap.isNull() | (gap > F.lit(gap_us)), 1).otherwise(0))
    numbered = flagged.withColumn(
        "session", F.sum("starts").over(key.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy("server_name", "principal_name", "session").agg(
        F.min("first_time").alias("session_start"),
        F.max("last_time").alias("session_end"),
        F.sum("events").alias("events"),
        F.sum("failures").alias("failures"),
    ).drop("session")


def audit_statement_search(events: DataFrame, needle: str) -> DataFrame:
    """Distinct events whose statement contains ``needle``, both lower-cased."""
    if not needle:
        raise ValueError("needle must be a non-empty string")
    hits = events.filter(F.lower("statement").contains(F.lower(F.lit(needle))))
    return distinct_events(hits).select(
        "event_id", "server_name", "event_time", "action_group", "principal_name", "statement"
    )


def audit_principal_baseline(events: DataFrame, factor: float = 2.0) -> DataFrame:
    """Each principal's events per hour on a server against its average in all other hours with events.

    ``unusual`` marks hours with at least ``factor`` times that average; a
    principal seen in one hour only has no average and nothing unusual. Events
    are reduced to one row per hour first, so a busy principal's history is
    its number of hours, not of events.
    """
    rows = distinct_events(
        events.filter(F.col("event_time").isNotNull() & F.col("principal_name").isNotNull()).select(
            "event_id", "server_name", "principal_name", "event_time"
        )
    )
    hour = F.window("event_time", "1 hour")["start"].alias("hour_start")
    hourly = rows.groupBy("server_name", "principal_name", hour).agg(F.count(F.lit(1)).alias("events"))
    totals = hourly.groupBy("server_name", "principal_name").agg(
        F.sum("events").alias("all_events"), F.count(F.lit(1)).alias("hours")
    )
    usual = F.when(F.col("hours") > 1, (F.col("all_events") - F.col("events")) / (F.col("hours") - 1))
    return hourly.join(totals, ["server_name", "principal_name"]).select(
        "server_name",
        "principal_name",
        "hour_start",
        "events",
        usual.alias("usual_per_hour"),
        F.coalesce(F.col("events") >= usual * factor, F.lit(False)).alias("unusual"),
    )
