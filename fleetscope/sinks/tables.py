"""Parquet table writes with the replace, append and partition semantics the jobs need."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the whole table at ``path`` (static overwrite: every earlier row is gone).

    An empty ``df`` still writes a schema-only file, so the table then reads
    back as empty instead of missing.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows to the table at ``path`` (not idempotent: a repeated append adds copies)."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_written(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read back a table written by this library, with its schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def time_clustered(df: DataFrame, time_col: str, partitions: int | None = None) -> DataFrame:
    """``df`` range-partitioned and sorted by ``time_col``, ready to be written.

    Each written file covers a ``time_col`` range disjoint from the other
    files' ranges (equal times never straddle two files) and is sorted
    inside, so Parquet min/max statistics let time-range reads skip files.
    Ranges come from a sample of ``df``, which is computed for it once more,
    so costly columns are better added afterwards.
    """
    ranged = df.repartitionByRange(partitions, time_col) if partitions else df.repartitionByRange(time_col)
    return ranged.sortWithinPartitions(time_col)


def _versions(spark: SparkSession, path: str) -> tuple[list[int], list[int]]:
    """Numbers of all version folders under ``path``, and of those that were written to the end."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(conf)
    if not files.exists(root):
        return [], []
    names = [s.getPath().getName() for s in files.listStatus(root)]
    found = [int(n[len("version-") :]) for n in names if n.startswith("version-")]
    done = [n for n in found if files.exists(jvm.org.apache.hadoop.fs.Path(f"{path}/version-{n:06d}/_SUCCESS"))]
    return found, done


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest completely written version of the table at ``path``, None before the first."""
    _, done = _versions(spark, path)
    return f"{path}/version-{max(done):06d}" if done else None


def next_version(spark: SparkSession, path: str) -> str:
    """Folder for the next version; readers switch to it when its last file is in place."""
    found, _ = _versions(spark, path)
    return f"{path}/version-{max(found, default=0) + 1:06d}"


def replace_table(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` by writing a new version; until it is complete, readers get the one before."""
    overwrite_table(df, next_version(df.sparkSession, path))


def read_current(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The newest complete version of a table that ``replace_table`` writes."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no complete version of a table at {path}")
    return read_written(spark, version, schema)
