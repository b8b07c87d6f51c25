"""Key-based tables for streams and merges: changes are appended, the latest row per key is resolved on read.

Parquet has no MERGE. Rewriting the partitions that a batch touches would lose
rows if the job stopped between removing old files and placing new ones, and
would write a partition again for every small batch. Appended changes lose
nothing, and a replayed batch adds rows that resolve to the same result.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.sinks import append_table


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        text = str(err)
        if "PATH_NOT_FOUND" in text or "UNABLE_TO_INFER_SCHEMA" in text or "Unable to infer schema" in text:
            return None
        raise


def _touched(batch: DataFrame, partition_col: str) -> list:
    """Partition values present in a batch (a handful of dates or buckets per micro-batch)."""
    return [r[0] for r in batch.select(partition_col).distinct().collect()]


def touched_partitions(batch: DataFrame, path: str, partition_col: str) -> DataFrame | None:
    """The table's partitions that hold rows of the batch's partition values; None before the first write."""
    current = read_if_exists(batch.sparkSession, path)
    return None if current is None else current.filter(F.col(partition_col).isin(_touched(batch, partition_col)))


def insert_new(batch: DataFrame, path: str, keys: list[str], partition_col: str | None = None) -> None:
    """Append the batch's rows whose key is not yet in the table (each key once)."""
    fresh = batch.dropDuplicates(keys)
    existing = touched_partitions(fresh, path, partition_col) if partition_col else read_if_exists(batch.sparkSession, path)
    if existing is not None:
        fresh = fresh.join(existing.select(*keys), keys, "left_anti")
    append_table(fresh, path, [partition_col] if partition_col else None)


def append_changes(batch: DataFrame, path: str, partition_col: str | None = None) -> None:
    """Append new or changed rows with the time at which they were received."""
    append_table(batch.withColumn("received_at", F.current_timestamp()), path, [partition_col] if partition_col else None)


def latest_rows(changes: DataFrame, keys: list[str], order: list[Column], newest_wins_ties: bool) -> DataFrame:
    """One row per key of a table of changes: the first by ``order``.

    On a tie the row received last wins when ``newest_wins_ties`` (replace
    semantics), otherwise the one received first.
    """
    received = F.col("received_at").desc() if newest_wins_ties else F.col("received_at").asc()
    ranked = changes.withColumn("_r", F.row_number().over(Window.partitionBy(*keys).orderBy(*order, received)))
    return ranked.filter(F.col("_r") == 1).drop("_r", "received_at")
