"""Streaming jobs over landed export files.

Every job reads a landing folder as a file stream with an explicit schema and
applies the same operators as the batch reports. Append-only tables are
``DayTable``s: a micro-batch is one append, named by its stream and number, so
that a replayed batch adds nothing. Repeats that arrive soon are dropped on
the way, others when closed days are compacted (``plans.upkeep``) and until
then by readers who ask for distinct events (``read_events``). The small
security log is checked exactly against the days a batch touches. Tables whose
rows get replaced (latest capture wins, running window counts, re-sent backup
sets) are written as changes and resolved on read (``read_timeline``,
``read_backup_history``, ``read_bursts``).

In production the trigger fires about every second; ``available_now=True``
processes everything landed so far and stops, which is how batch schedulers
and tests run them.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fleetscope.operators import audit, security, storage, telemetry
from fleetscope.sinks import DayTable, append_table
from fleetscope.schemas import AUDIT_EVENTS, BACKUP_HISTORY, DDL_EVENTS, FILE_SNAPSHOTS, RING_BUFFER_RECORDS
from fleetscope.streaming.merge import append_changes, latest_rows, read_if_exists, touched_partitions


@dataclass(frozen=True)
class Landing:
    """Where export files land: a folder (or a pattern of folders) and a file-name pattern inside it."""

    folder: str
    pattern: str = "*.parquet"
    fmt: str = "parquet"
    max_files_per_trigger: int | None = None

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        reader = spark.readStream.schema(schema).format(self.fmt).option("pathGlobFilter", self.pattern)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        return reader.load(self.folder)


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool, name: str) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def _empty(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def _audit_rows(events: DataFrame) -> DataFrame:
    """Well-formed records of the audited groups with their ``event_date``."""
    kept = audit.well_formed(events).filter(F.col("action_group").isin(*audit.AUDITED_GROUPS))
    return kept.select(*audit.RECORD_COLUMNS, F.to_date("event_time").alias("event_date"))


def _security_rows(events: DataFrame) -> DataFrame:
    """Parsed events of the security groups with their ``post_date``."""
    return security.parse_security_events(security.security_events(events)).withColumn("post_date", F.to_date("post_time"))


def audit_table(spark: SparkSession, path: str) -> DayTable:
    """Audited records by the date of the event."""
    return DayTable(spark, path, _audit_rows(_empty(spark, AUDIT_EVENTS)).schema, "event_date", ["event_id"])


def security_table(spark: SparkSession, path: str) -> DayTable:
    """The security log by the date of the event."""
    return DayTable(spark, path, _security_rows(_empty(spark, DDL_EVENTS)).schema, "post_date", ["event_id"])


def io_history_table(spark: SparkSession, path: str) -> DayTable:
    """File I/O history by capture date."""
    keys = ["server_name", "date_captured", "database_id", "file_id"]
    return DayTable(spark, path, storage.appended_rows(_empty(spark, FILE_SNAPSHOTS)).schema, "capture_date", keys)


def read_events(table: DayTable) -> DataFrame:
    """Each record of an appended table once, however late a repeat arrived and whether or not its day is compacted."""
    return table.rows().dropDuplicates(table.keys)


def read_timeline(spark: SparkSession, target: str) -> DataFrame | None:
    """The CPU and memory timeline: of records exported more than once, the row from the latest capture."""
    changes = read_if_exists(spark, target)
    order = [F.col("date_captured").desc()]
    return None if changes is None else latest_rows(changes, ["server_name", "timestamp"], order, newest_wins_ties=False)


def read_backup_history(spark: SparkSession, target: str) -> DataFrame | None:
    """The central backup history: each backup set as it was last received."""
    changes = read_if_exists(spark, target)
    return None if changes is None else latest_rows(changes, ["backup_set_id"], [], newest_wins_ties=True)


def read_bursts(spark: SparkSession, target: str) -> DataFrame | None:
    """The bursts of failed logins found so far, with their latest counts."""
    changes = read_if_exists(spark, f"{target}/bursts")
    keys = ["server_name", "principal_name", "window_start"]
    return None if changes is None else latest_rows(changes, keys, [F.col("failures").desc()], newest_wins_ties=True)


def _deduplicated(stream: DataFrame, keys: list[str], retention: str) -> DataFrame:
    """Drop records whose key already arrived within ``retention`` of arrival time.

    The watermark is on the arrival time of each micro-batch
    (``current_timestamp()``, fixed per batch and replayed identically from
    the offset log), not on event time: an event that arrives days late is
    still kept, while the deduplication state only holds keys that arrived
    within ``retention`` (RocksDB state store, checkpointed). The check costs
    the same however large the table written so far is.
    """
    return (
        stream.withColumn("_arrived", F.current_timestamp())
        .withWatermark("_arrived", retention)
        .dropDuplicatesWithinWatermark(keys)
        .drop("_arrived")
    )


def _append_batches(stream: DataFrame, table: DayTable, checkpoint: str, available_now: bool, name: str) -> StreamingQuery:
    """Append every micro-batch to ``table`` under the stream's id, which a restart from the checkpoint keeps."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        own = batch.sparkSession
        replace(table, spark=own).append(batch, own.sparkContext.getLocalProperty("sql.streaming.queryId"), batch_id)

    return _start(stream, handle, checkpoint, available_now, name)


def _file_sink(stream: DataFrame, target: str, partition_col: str, checkpoint: str, available_now: bool, name: str):
    """Exactly-once Parquet file sink: its commit log makes a replayed micro-batch invisible to readers."""
    writer = (
        stream.writeStream.format("parquet")
        .partitionBy(partition_col)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start(target)


def audit_event_stream(
    spark: SparkSession,
    landing: Landing,
    target: str,
    quarantine: str,
    checkpoint: str,
    available_now: bool = False,
    retention: str = "7 days",
) -> list[StreamingQuery]:
    """Apply the audit policy to arriving records; malformed ones go to quarantine, never to the result.

    Two queries share the landing folder: audited well-formed records are
    appended to the audit table (``audit_table``) by event date, without
    repeats that arrive within ``retention`` (``read_events`` and compaction
    drop later ones); malformed records are appended as they arrive to the
    quarantine table. Late records are kept like any other. Both sinks are
    exactly-once across restarts from their checkpoints.
    """
    raw = landing.read(spark, AUDIT_EVENTS)
    kept = _deduplicated(_audit_rows(raw), ["event_id"], retention)
    bad = audit.malformed(raw).withColumn("received_date", F.current_date())
    return [
        _append_batches(kept, audit_table(spark, target), f"{checkpoint}/audit", available_now, "audit_event_stream"),
        _file_sink(bad, quarantine, "received_date", f"{checkpoint}/quarantine", available_now, "audit_quarantine"),
    ]


def security_event_stream(
    spark: SparkSession, landing: Landing, target: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Parse arriving security DDL events into the security log, dropping events already written.

    Security DDL is rare, so each micro-batch is checked exactly against the
    days of the log (``security_table``) that it touches: an event re-sent at
    any later time, or a batch replayed after a crash, adds nothing.
    """
    table = security_table(spark, target)

    def handle(batch: DataFrame, batch_id: int) -> None:
        own = replace(table, spark=batch.sparkSession)
        rows = _security_rows(batch.dropDuplicates(["event_id"]))
        days = [r.post_date for r in rows.select("post_date").distinct().collect()]
        known = own.rows().filter(F.col("post_date").isin(days)).select("event_id")
        writer = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        own.append(rows.join(known, "event_id", "left_anti"), writer, batch_id)

    return _start(landing.read(spark, DDL_EVENTS), handle, checkpoint, available_now, "security_event_stream")


def cpu_memory_stream(
    spark: SparkSession, landing: Landing, target: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Turn landed ring-buffer exports into timeline rows, one per (server, record timestamp).

    When exports overlap, the row computed from the latest capture wins. The
    table is partitioned by the record's tick day (timestamp div one day), a
    fixed attribute of the key.
    """

    def handle(batch: DataFrame, _batch_id: int) -> None:
        rows = telemetry.cpu_memory_timeline(batch).withColumn("tick_day", F.expr("timestamp div 86400000"))
        append_changes(rows, target, "tick_day")

    return _start(landing.read(spark, RING_BUFFER_RECORDS), handle, checkpoint, available_now, "cpu_memory_stream")


def file_io_capture_stream(
    spark: SparkSession,
    landing: Landing,
    target: str,
    checkpoint: str,
    available_now: bool = False,
    retention: str = "30 days",
) -> StreamingQuery:
    """Append landed file snapshots to the I/O history (``io_history_table``), once per (server, capture, database, file)."""
    table = io_history_table(spark, target)
    snapshots = _deduplicated(landing.read(spark, FILE_SNAPSHOTS), table.keys, retention)
    return _append_batches(storage.appended_rows(snapshots), table, checkpoint, available_now, "file_io_capture_stream")


def backup_history_merge(
    spark: SparkSession, landing: Landing, target: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Merge landed backup-history exports into the central history by backup_set_id.

    A new id is inserted; a known one is replaced by the incoming row. The
    table is partitioned by the backup's start date, fixed for a backup set.
    """

    def handle(batch: DataFrame, _batch_id: int) -> None:
        rows = batch.withColumn("backup_date", F.to_date("backup_start_date"))
        append_changes(rows, target, "backup_date")

    return _start(landing.read(spark, BACKUP_HISTORY), handle, checkpoint, available_now, "backup_history_merge")


def failed_login_bursts(
    spark: SparkSession,
    landing: Landing,
    target: str,
    checkpoint: str,
    threshold: int = 5,
    available_now: bool = False,
) -> StreamingQuery:
    """Failed logins per server, principal and five-minute window, kept when at least ``threshold``.

    Windows are aligned to midnight. Each micro-batch appends its failed
    logins to ``target``/logins and then counts the windows that it touches
    over all logins stored for those dates. So no record is too late to count,
    an event dated far in the future affects its own window alone, and a
    repeated record or a replayed batch never counts twice.
    """
    logins = landing.read(spark, AUDIT_EVENTS).filter(
        (F.col("action_group") == "FAILED_LOGIN_GROUP")
        & F.col("event_time").isNotNull()
        & F.col("principal_name").isNotNull()
    )
    window = ["server_name", "principal_name", "window_start", "window_end", "window_date"]

    def handle(batch: DataFrame, _batch_id: int) -> None:
        span = F.window("event_time", "5 minutes")
        rows = batch.select("event_id", "server_name", "principal_name", span.alias("w")).select(
            "event_id",
            "server_name",
            "principal_name",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            F.to_date("w.start").alias("window_date"),
        )
        append_table(rows, f"{target}/logins", ["window_date"])
        stored = touched_partitions(rows, f"{target}/logins", "window_date")
        if stored is None:
            return
        counts = (
            stored.join(rows.select(*window).distinct(), window, "left_semi")
            .groupBy(*window)
            .agg(F.count_distinct("event_id").alias("failures"))
        )
        append_changes(counts.filter(F.col("failures") >= threshold), f"{target}/bursts", "window_date")

    return _start(logins, handle, checkpoint, available_now, "failed_login_bursts")
