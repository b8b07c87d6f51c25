"""File I/O history, retention and transaction-log layout from file snapshots.

``file_snapshots`` holds cumulative per-file counters and the file catalog,
captured at intervals per server. History rows copy the counters; deltas,
latencies and sizes are derived from them.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope import DEFAULT_AS_OF
from fleetscope.functions.times import moment
from fleetscope.sources import latest_capture

MB = 1_048_576


def size_mb(bytes_col: Column) -> Column:
    """Bytes as MB rounded half up to two places, ``decimal(20,2)`` (131,072 bytes is 0.13)."""
    return F.round(bytes_col.cast("decimal(20,0)") / F.lit(MB).cast("decimal(8,0)"), 2).cast("decimal(20,2)")


def _history_columns(with_name: bool) -> list[Column]:
    cols = [
        F.col("server_name"),
        F.col("date_captured"),
        F.col("database_id"),
        F.col("file_id"),
    ]
    if with_name:
        cols.append(F.col("database_name"))
    cols += [
        F.col("type_desc").alias("type"),
        F.col("name").alias("logical_name"),
        F.col("num_of_reads").alias("reads"),
        F.expr("num_of_bytes_read div 1024").alias("reads_kb"),
    ]
    if with_name:
        cols.append(F.col("io_stall_read_ms").alias("reads_io_stalls_ms"))
    cols += [
        F.col("num_of_writes").alias("writes"),
        F.expr("num_of_bytes_written div 1024").alias("writes_kb"),
    ]
    if with_name:
        cols.append(F.col("io_stall_write_ms").alias("writes_io_stalls_ms"))
    cols += [
        F.col("io_stall").alias("total_io_stall_ms"),
        size_mb(F.col("size_on_disk_bytes")).alias("file_size_mb"),
        F.col("physical_name"),
    ]
    return cols


def catalog_names_asof(snapshots: DataFrame, catalog: DataFrame) -> DataFrame:
    """Database name for each snapshot row from the server's catalog capture in force at that time.

    An as-of join on capture times: the distinct snapshot and catalog
    capture times of a server are merged into one ordered list, and each
    snapshot time takes the last catalog time at or before it
    (``last(..., ignorenulls)`` over the list). This is linear in the number
    of capture times; names are then looked up by equi-joins.
    """
    snap_times = snapshots.select(
        "server_name", F.col("date_captured").alias("t"), F.lit(1).alias("is_snapshot"), F.lit(None).cast("timestamp_ntz").alias("cat")
    ).distinct()
    cat_times = catalog.select(
        "server_name", F.col("date_captured").alias("t"), F.lit(0).alias("is_snapshot"), F.col("date_captured").alias("cat")
    ).distinct()
    upto = Window.partitionBy("server_name").orderBy("t", "is_snapshot").rowsBetween(Window.unboundedPreceding, 0)
    in_force = (
        snap_times.unionByName(cat_times)
        .withColumn("cat_time", F.last("cat", ignorenulls=True).over(upto))
        .filter((F.col("is_snapshot") == 1) & F.col("cat_time").isNotNull())
        .select("server_name", F.col("t").alias("snap_time"), "cat_time")
    )
    names = catalog.select(
        "server_name", F.col("date_captured").alias("cat_time"), "database_id", F.col("name").alias("database_name")
    )
    return in_force.join(names, ["server_name", "cat_time"]).select(
        "server_name", "snap_time", "database_id", "database_name"
    )


def file_io_snapshot(snapshots: DataFrame, catalog: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per file of each server's latest capture: names, counters, KB and MB, counters copied."""
    files = latest_capture(snapshots, as_of)
    names = latest_capture(catalog, as_of).select("server_name", "database_id", F.col("name").alias("database_name"))
    return files.join(names, ["server_name", "database_id"], "left").select(*_history_columns(True))


def history_rows(snapshots: DataFrame, catalog: DataFrame) -> DataFrame:
    """One history row per snapshot row, named from the catalog capture in force at that time."""
    names = catalog_names_asof(snapshots, catalog).withColumnRenamed("snap_time", "date_captured")
    return snapshots.join(names, ["server_name", "date_captured", "database_id"], "left").select(
        *_history_columns(True)
    )


def appended_rows(snapshots: DataFrame) -> DataFrame:
    """Snapshot rows as appended to the history table, with their capture_date partition value."""
    return snapshots.select(F.to_date("date_captured").alias("capture_date"), *_history_columns(False))


def by_capture_date(rows: DataFrame) -> DataFrame:
    """Lay history rows out for a write partitioned by capture_date.

    Range partitioning on (capture_date, server_name, date_captured) gives
    each task a contiguous slice, so a day's folder gets a few files rather
    than one per input task, and a day holding most rows is still split.
    """
    return rows.repartitionByRange("capture_date", "server_name", "date_captured")


def purge_cutoff(as_of=DEFAULT_AS_OF, days: int = 10):
    """The retention cutoff: ``as_of`` minus ``days``, keeping the time of day."""
    return as_of - timedelta(days=days)


def retention_purge(
    history: DataFrame, as_of=DEFAULT_AS_OF, days: int = 10, max_rows: int = 10000
) -> DataFrame:
    """History after one capped purge: per server, the ``max_rows`` oldest expired rows are gone.

    Expired means strictly before the cutoff; age order is date_captured,
    then database_id, then file_id. Rather than ranking all of a server's
    expired rows in one task, expired rows are counted per capture time (a
    partial aggregate), a running sum over those few counts locates the
    capture where the cap falls, and only that capture's rows are ranked. The
    newest row to remove is then one boundary per server; the history itself
    is filtered against it and never shuffled by file.
    """
    cutoff = moment(purge_cutoff(as_of, days))
    expired = history.filter(F.col("date_captured") < cutoff)
    per_capture = expired.groupBy("server_name", "date_captured").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("server_name").orderBy("date_captured").rowsBetween(Window.unboundedPreceding, -1)
    bounds = per_capture.select(
        "server_name", "date_captured", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("removed_before")
    )
    last = bounds.filter((F.col("removed_before") < max_rows) & (F.col("removed_before") + F.col("n") >= max_rows))
    within = Window.partitionBy("server_name", "date_captured").orderBy("database_id", "file_id")
    newest_removed = (
        expired.join(last, ["server_name", "date_captured"])
        .withColumn("_rank", F.col("removed_before") + F.row_number().over(within))
        .filter(F.col("_rank") == max_rows)
        .select("server_name", F.struct("date_captured", "database_id", "file_id").alias("_removed"))
    )
    newer = F.struct("date_captured", "database_id", "file_id") > F.col("_removed")
    kept = (F.col("date_captured") >= cutoff) | F.coalesce(newer, F.lit(max_rows <= 0))
    return history.join(newest_removed, "server_name", "left").filter(kept).select(*history.columns)


def retention_purge_rounds(
    history: DataFrame, as_of=DEFAULT_AS_OF, days: int = 10, max_rows: int = 10000
) -> DataFrame:
    """Per server: expired rows, capped purge runs needed to remove them all, and rows that remain."""
    cutoff = moment(purge_cutoff(as_of, days))
    per_server = history.groupBy("server_name").agg(
        F.count_if(F.col("date_captured") < cutoff).alias("expired_rows"),
        F.count_if(F.col("date_captured") >= cutoff).alias("remaining_rows"),
    )
    return per_server.select(
        "server_name",
        "expired_rows",
        F.ceil(F.col("expired_rows") / F.lit(max_rows)).cast("long").alias("rounds"),
        "remaining_rows",
    )


def file_io_deltas(snapshots: DataFrame) -> DataFrame:
    """Per file and capture interval: counter increases and average latencies, resets flagged."""
    order = Window.partitionBy("server_name", "database_id", "file_id").orderBy("date_captured")
    counters = ["num_of_reads", "num_of_writes", "io_stall_read_ms", "io_stall_write_ms"]
    lagged = snapshots.select(
        "server_name",
        "database_id",
        "file_id",
        F.lag("date_captured").over(order).alias("interval_start"),
        F.col("date_captured").alias("interval_end"),
        *[F.col(c) for c in counters],
        *[F.lag(c).over(order).alias(f"prev_{c}") for c in counters],
    ).filter(F.col("interval_start").isNotNull())
    reset = F.greatest(*[F.col(c) < F.col(f"prev_{c}") for c in counters])

    def delta(c: str) -> Column:
        return F.when(~F.col("reset"), F.col(c) - F.col(f"prev_{c}"))

    with_reset = lagged.withColumn("reset", reset)
    deltas = with_reset.select(
        "server_name",
        "database_id",
        "file_id",
        "interval_start",
        "interval_end",
        "reset",
        delta("num_of_reads").alias("reads_delta"),
        delta("num_of_writes").alias("writes_delta"),
        delta("io_stall_read_ms").alias("read_stall_ms_delta"),
        delta("io_stall_write_ms").alias("write_stall_ms_delta"),
    )
    return deltas.select(
        "*",
        F.when(F.col("reads_delta") != 0, F.col("read_stall_ms_delta") / F.col("reads_delta")).alias("avg_read_ms"),
        F.when(F.col("writes_delta") != 0, F.col("write_stall_ms_delta") / F.col("writes_delta")).alias("avg_write_ms"),
    )


def io_latency_percentiles(deltas: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of per-interval read latency per server.

    ``percentile_approx`` keeps a bounded sketch per server and partition
    (rank error at most n / accuracy) and merges sketches, so a server with
    most of the intervals never needs its values in one place.
    """
    values = deltas.filter(F.col("avg_read_ms").isNotNull())
    return values.groupBy("server_name").agg(
        F.count(F.lit(1)).alias("intervals"),
        F.percentile_approx("avg_read_ms", 0.5, accuracy).alias("p50_read_ms"),
        F.percentile_approx("avg_read_ms", 0.95, accuracy).alias("p95_read_ms"),
        F.max("avg_read_ms").alias("max_read_ms"),
    )


def _vlf_sum(c: str = "vlf_sizes_mb") -> Column:
    return F.aggregate(F.col(c), F.lit(0.0), lambda acc, x: acc + x)


def vlf_by_database(snapshots: DataFrame, catalog: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """VLF count and total size per current catalog database (array sizes summed, no explode)."""
    files = latest_capture(snapshots, as_of).filter(F.size("vlf_sizes_mb") > 0)
    per_db = files.groupBy("server_name", "database_id").agg(
        F.sum(F.size("vlf_sizes_mb")).cast("long").alias("vlf_count"), F.sum(_vlf_sum()).alias("vlf_size_mb")
    )
    names = latest_capture(catalog, as_of).select("server_name", "database_id", F.col("name").alias("database_name"))
    return per_db.join(names, ["server_name", "database_id"]).select(
        "server_name",
        "database_name",
        "vlf_count",
        "vlf_size_mb",
        moment(as_of).alias("date_captured"),
    )


def vlf_by_file(snapshots: DataFrame, catalog: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per log file of the latest capture: VLF count and min, max, average and total VLF size."""
    files = latest_capture(snapshots, as_of).filter((F.col("type_desc") == "LOG") & (F.size("vlf_sizes_mb") > 0))
    names = latest_capture(catalog, as_of).select("server_name", "database_id", F.col("name").alias("database_name"))
    total = _vlf_sum()
    return files.join(names, ["server_name", "database_id"], "left").select(
        "server_name",
        "database_id",
        "database_name",
        F.col("name").alias("log_file_name"),
        "file_id",
        F.size("vlf_sizes_mb").cast("long").alias("vlf_count"),
        F.array_min("vlf_sizes_mb").alias("min_vlf_mb"),
        F.array_max("vlf_sizes_mb").alias("max_vlf_mb"),
        (total / F.size("vlf_sizes_mb")).alias("avg_vlf_mb"),
        total.alias("total_vlf_mb"),
        moment(as_of).alias("date_captured"),
    )


def database_size_trend(snapshots: DataFrame) -> DataFrame:
    """Database size per capture from its files, with growth since its previous capture."""
    per_capture = snapshots.groupBy("server_name", "database_id", "date_captured").agg(
        F.count(F.lit(1)).alias("files"),
        (F.sum("size_on_disk_bytes") / F.lit(float(MB))).alias("total_size_mb"),
        (
            F.coalesce(F.sum(F.when(F.col("type_desc") == "LOG", F.col("size_on_disk_bytes"))), F.lit(0))
            / F.lit(float(MB))
        ).alias("log_size_mb"),
    )
    order = Window.partitionBy("server_name", "database_id").orderBy("date_captured")
    return per_capture.withColumn("growth_mb", F.col("total_size_mb") - F.lag("total_size_mb").over(order))
