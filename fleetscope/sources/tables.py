"""Typed scans of exported tables and per-server capture selection."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope import DEFAULT_AS_OF
from fleetscope.functions.times import moment
from fleetscope.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Location of one exported table under ``root`` (``<root>/<name>.parquet``)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan one exported table with its declared schema (never inferred)."""
    return spark.read.schema(TABLES[name]).format(fmt).load(table_path(root, name))


def latest_capture(
    df: DataFrame,
    as_of=DEFAULT_AS_OF,
    by: tuple[str, ...] = ("server_name",),
    time_col: str = "date_captured",
) -> DataFrame:
    """Rows of each group's greatest ``time_col`` at or before ``as_of`` (no bound when None).

    The per-group maximum is a partial (map-side combined) aggregate with one
    row per server, joined back with a left semi join; adaptive execution
    broadcasts it when its measured size is small and falls back to a
    shuffle join otherwise. No window puts a whole server into one task.
    """
    eligible = df if as_of is None else df.filter(F.col(time_col) <= moment(as_of))
    latest = eligible.groupBy(*by).agg(F.max(time_col).alias("_latest_capture"))
    cond = [eligible[c].eqNullSafe(latest[c]) for c in by] + [
        eligible[time_col] == latest["_latest_capture"]
    ]
    return eligible.join(latest, cond, "left_semi")


def snapshot_scan(
    spark: SparkSession, root: str, relation: str = "db_catalog", as_of=DEFAULT_AS_OF, fmt: str = "parquet"
) -> DataFrame:
    """Typed scan of a catalog export keeping each server's latest capture at or before ``as_of``."""
    return latest_capture(read_table(spark, root, relation, fmt), as_of)
