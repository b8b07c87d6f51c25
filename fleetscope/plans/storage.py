"""File I/O capture, retention and log layout jobs over the exported file snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetscope import DEFAULT_AS_OF
from fleetscope.operators import storage as ops
from fleetscope.session import job_folder, run_folder
from fleetscope.sinks import DayTable, append_table
from fleetscope.sources import read_table

_LATEST = """
current_files AS (
    SELECT f.* FROM file_snapshots f
    JOIN (SELECT server_name, max(date_captured) AS latest FROM file_snapshots
          WHERE date_captured <= TIMESTAMP '2027-01-01 00:00:00' GROUP BY server_name) x
      ON f.server_name = x.server_name AND f.date_captured = x.latest
),
current_catalog AS (
    SELECT c.* FROM db_catalog c
    JOIN (SELECT server_name, max(date_captured) AS latest FROM db_catalog
          WHERE date_captured <= TIMESTAMP '2027-01-01 00:00:00' GROUP BY server_name) x
      ON c.server_name = x.server_name AND c.date_captured = x.latest
)
"""

_HISTORY_COLUMNS = """
    f.server_name, f.date_captured, f.database_id, f.file_id, c.name AS database_name, f.type_desc AS type,
    f.name AS logical_name, f.num_of_reads AS reads, f.num_of_bytes_read // 1024 AS reads_kb,
    f.io_stall_read_ms AS reads_io_stalls_ms, f.num_of_writes AS writes, f.num_of_bytes_written // 1024 AS writes_kb,
    f.io_stall_write_ms AS writes_io_stalls_ms, f.io_stall AS total_io_stall_ms,
    round(CAST(f.size_on_disk_bytes AS DECIMAL(20,0)) / 1048576, 2)::DECIMAL(20,2) AS file_size_mb, f.physical_name
"""

FILE_IO_SNAPSHOT_SQL = f"""WITH {_LATEST}
SELECT {_HISTORY_COLUMNS}
FROM current_files f LEFT JOIN current_catalog c ON c.server_name = f.server_name AND c.database_id = f.database_id
"""

FILE_IO_CAPTURE_SQL = f"""
WITH in_force AS (
    SELECT s.server_name, s.date_captured AS snap_time, max(c.date_captured) AS cat_time
    FROM (SELECT DISTINCT server_name, date_captured FROM file_snapshots) s
    JOIN (SELECT DISTINCT server_name, date_captured FROM db_catalog) c
      ON c.server_name = s.server_name AND c.date_captured <= s.date_captured
    GROUP BY ALL
),
hist AS (
    SELECT {_HISTORY_COLUMNS}
    FROM file_snapshots f
    LEFT JOIN in_force i ON i.server_name = f.server_name AND i.snap_time = f.date_captured
    LEFT JOIN db_catalog c ON c.server_name = f.server_name AND c.date_captured = i.cat_time
                          AND c.database_id = f.database_id
),
ranked AS (
    SELECT *, CASE WHEN date_captured < TIMESTAMP '2026-12-22 00:00:00'
                   THEN row_number() OVER (PARTITION BY server_name, date_captured < TIMESTAMP '2026-12-22 00:00:00'
                                           ORDER BY date_captured, database_id, file_id) END AS age_rank
    FROM hist
)
SELECT * EXCLUDE (age_rank) FROM ranked WHERE age_rank IS NULL OR age_rank > 10000
"""

HISTORY_APPEND_SQL = """
SELECT CAST(date_captured AS DATE) AS capture_date, server_name, date_captured, database_id, file_id,
       type_desc AS type, name AS logical_name, num_of_reads AS reads, num_of_bytes_read // 1024 AS reads_kb,
       num_of_writes AS writes, num_of_bytes_written // 1024 AS writes_kb, io_stall AS total_io_stall_ms,
       round(CAST(size_on_disk_bytes AS DECIMAL(20,0)) / 1048576, 2)::DECIMAL(20,2) AS file_size_mb, physical_name
FROM file_snapshots
"""

RETENTION_PURGE_SQL = """
WITH ranked AS (
    SELECT server_name, date_captured, database_id, file_id, num_of_reads,
           CASE WHEN date_captured < TIMESTAMP '2026-12-22 00:00:00'
                THEN row_number() OVER (PARTITION BY server_name, date_captured < TIMESTAMP '2026-12-22 00:00:00'
                                        ORDER BY date_captured, database_id, file_id) END AS age_rank
    FROM file_snapshots
)
SELECT server_name, date_captured, database_id, file_id, num_of_reads FROM ranked
WHERE age_rank IS NULL OR age_rank > 10000
"""

RETENTION_PURGE_ROUNDS_SQL = """
SELECT server_name,
       count(*) FILTER (WHERE date_captured < TIMESTAMP '2026-12-22 00:00:00') AS expired_rows,
       CAST(ceil(count(*) FILTER (WHERE date_captured < TIMESTAMP '2026-12-22 00:00:00') / 10000) AS BIGINT) AS rounds,
       count(*) FILTER (WHERE date_captured >= TIMESTAMP '2026-12-22 00:00:00') AS remaining_rows
FROM file_snapshots GROUP BY server_name
"""

FILE_IO_DELTAS_SQL = """
WITH l AS (
    SELECT server_name, database_id, file_id,
           lag(date_captured) OVER w AS interval_start, date_captured AS interval_end,
           num_of_reads - lag(num_of_reads) OVER w AS dr, num_of_writes - lag(num_of_writes) OVER w AS dw,
           io_stall_read_ms - lag(io_stall_read_ms) OVER w AS dsr, io_stall_write_ms - lag(io_stall_write_ms) OVER w AS dsw
    FROM file_snapshots
    WINDOW w AS (PARTITION BY server_name, database_id, file_id ORDER BY date_captured)
),
r AS (SELECT *, (dr < 0 OR dw < 0 OR dsr < 0 OR dsw < 0) AS reset FROM l WHERE interval_start IS NOT NULL)
SELECT server_name, database_id, file_id, interval_start, interval_end, reset,
       CASE WHEN NOT reset THEN dr END AS reads_delta, CASE WHEN NOT reset THEN dw END AS writes_delta,
       CASE WHEN NOT reset THEN dsr END AS read_stall_ms_delta, CASE WHEN NOT reset THEN dsw END AS write_stall_ms_delta,
       CASE WHEN NOT reset AND dr <> 0 THEN dsr / dr END AS avg_read_ms,
       CASE WHEN NOT reset AND dw <> 0 THEN dsw / dw END AS avg_write_ms
FROM r
"""

VLF_BY_DATABASE_SQL = f"""WITH {_LATEST},
per_db AS (
    SELECT server_name, database_id, sum(len(vlf_sizes_mb))::BIGINT AS vlf_count,
           sum(list_sum(vlf_sizes_mb)) AS vlf_size_mb
    FROM current_files WHERE len(vlf_sizes_mb) > 0 GROUP BY ALL
)
SELECT p.server_name, c.name AS database_name, p.vlf_count, p.vlf_size_mb, TIMESTAMP '2027-01-01 00:00:00' AS date_captured
FROM per_db p JOIN current_catalog c ON c.server_name = p.server_name AND c.database_id = p.database_id
"""

VLF_BY_FILE_SQL = f"""WITH {_LATEST}
SELECT f.server_name, f.database_id, c.name AS database_name, f.name AS log_file_name, f.file_id,
       len(f.vlf_sizes_mb)::BIGINT AS vlf_count, list_min(f.vlf_sizes_mb) AS min_vlf_mb,
       list_max(f.vlf_sizes_mb) AS max_vlf_mb, list_sum(f.vlf_sizes_mb) / len(f.vlf_sizes_mb) AS avg_vlf_mb,
       list_sum(f.vlf_sizes_mb) AS total_vlf_mb, TIMESTAMP '2027-01-01 00:00:00' AS date_captured
FROM current_files f LEFT JOIN current_catalog c ON c.server_name = f.server_name AND c.database_id = f.database_id
WHERE f.type_desc = 'LOG' AND len(f.vlf_sizes_mb) > 0
"""

DATABASE_SIZE_TREND_SQL = """
WITH p AS (
    SELECT server_name, database_id, date_captured, count(*) AS files,
           sum(size_on_disk_bytes) / 1048576.0 AS total_size_mb,
           coalesce(sum(size_on_disk_bytes) FILTER (WHERE type_desc = 'LOG'), 0) / 1048576.0 AS log_size_mb
    FROM file_snapshots GROUP BY ALL
)
SELECT *, total_size_mb - lag(total_size_mb) OVER (PARTITION BY server_name, database_id ORDER BY date_captured) AS growth_mb
FROM p
"""


def file_io_snapshot(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per file of each server's latest capture, with database name and sizes."""
    return ops.file_io_snapshot(read_table(spark, root, "file_snapshots"), read_table(spark, root, "db_catalog"), as_of)


def history_append(spark: SparkSession, root: str, history_path: str | None = None) -> DataFrame:
    """Append snapshot rows to a history table partitioned by capture date; returns the table read back."""
    rows = ops.appended_rows(read_table(spark, root, "file_snapshots"))
    path = history_path or f"{run_folder(spark, 'io_history')}/history"
    append_table(ops.by_capture_date(rows), path, ["capture_date"])
    return spark.read.parquet(path).select(*rows.columns)


def capture_tables(spark: SparkSession, base: str, schema: StructType) -> tuple[DayTable, DayTable]:
    """The captured I/O history under ``base``, and the list of captures that were ever entered into it."""
    keys = ["server_name", "date_captured", "database_id", "file_id"]
    captures = StructType([schema[c] for c in ("server_name", "date_captured", "capture_date")])
    return DayTable(spark, f"{base}/history", schema, "capture_date", keys), DayTable(
        spark, f"{base}/captures", captures, "capture_date", ["server_name", "date_captured"]
    )


def file_io_capture(
    spark: SparkSession,
    root: str,
    as_of=DEFAULT_AS_OF,
    days: int = 10,
    max_rows: int = 10000,
    folder: str | None = None,
) -> DataFrame:
    """The scheduled capture: enter new captures into the history, then purge expired rows.

    A capture is new if it was never entered before, however late it arrives;
    the list of captures outlives the purge, so purged rows do not come back.
    The purge writes the surviving rows of the days that lose some to a new
    place; all other days stay as they are. Returns the history.
    """
    rows = ops.history_rows(read_table(spark, root, "file_snapshots"), read_table(spark, root, "db_catalog"))
    dated = rows.withColumn("capture_date", F.to_date("date_captured"))
    history, captures = capture_tables(spark, folder or job_folder(spark, "io_capture"), dated.schema)
    capture = captures.schema.names
    # captures in the history are known too: a run may have stopped before it listed them
    known = captures.rows().union(history.rows().select(*capture)).distinct()
    fresh = dated.join(known, capture, "left_anti").select(*dated.columns)
    history.append_next(ops.by_capture_date(fresh), "capture")
    listed = history.rows().select(*capture).distinct().join(captures.rows(), capture, "left_anti")
    captures.append_next(listed.select(*capture), "capture")

    last_day = ops.purge_cutoff(as_of, days).date()
    expiring = history.rows().filter(F.col("capture_date") <= last_day)
    survivors = ops.retention_purge(expiring, as_of, days, max_rows)
    left = survivors.groupBy("capture_date").agg(F.count(F.lit(1)).alias("left"))
    sizes = expiring.groupBy("capture_date").agg(F.count(F.lit(1)).alias("n")).join(left, "capture_date", "left")
    losing = [r.capture_date for r in sizes.filter(F.coalesce("left", F.lit(0)) < F.col("n")).collect()]
    if losing:
        merged = history.appended(F.col("capture_date").isin(losing))
        history.rewrite(losing, survivors.filter(F.col("capture_date").isin(losing)), merged)
    return history.rows().select(*rows.columns)


def purge_history(snapshots: DataFrame) -> DataFrame:
    """History rows as used by the retention jobs: key columns and the read counter."""
    return snapshots.select("server_name", "date_captured", "database_id", "file_id", "num_of_reads")


def retention_purge(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 10, max_rows: int = 10000
) -> DataFrame:
    """History after one capped purge."""
    return ops.retention_purge(purge_history(read_table(spark, root, "file_snapshots")), as_of, days, max_rows)


def retention_purge_rounds(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 10, max_rows: int = 10000
) -> DataFrame:
    """Capped purge runs needed per server."""
    return ops.retention_purge_rounds(purge_history(read_table(spark, root, "file_snapshots")), as_of, days, max_rows)


def file_io_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Per-interval I/O deltas and latencies."""
    return ops.file_io_deltas(read_table(spark, root, "file_snapshots"))


def io_latency_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate read-latency percentiles per server."""
    return ops.io_latency_percentiles(ops.file_io_deltas(read_table(spark, root, "file_snapshots")))


def vlf_by_database(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """VLF count and size per database."""
    return ops.vlf_by_database(read_table(spark, root, "file_snapshots"), read_table(spark, root, "db_catalog"), as_of)


def vlf_by_file(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """VLF statistics per log file."""
    return ops.vlf_by_file(read_table(spark, root, "file_snapshots"), read_table(spark, root, "db_catalog"), as_of)


def database_size_trend(spark: SparkSession, root: str) -> DataFrame:
    """Database size per capture with growth."""
    return ops.database_size_trend(read_table(spark, root, "file_snapshots"))
