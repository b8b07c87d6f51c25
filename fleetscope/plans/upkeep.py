"""Nightly upkeep of the tables that streams append to."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope import DEFAULT_AS_OF
from fleetscope.sinks import DayTable
from fleetscope.streaming import jobs


def lasting_tables(spark: SparkSession, folder: str) -> dict[str, DayTable]:
    """The audit table, the security log and the I/O history under ``folder``, as the streams write them."""
    return {
        "audit": jobs.audit_table(spark, f"{folder}/audit"),
        "security": jobs.security_table(spark, f"{folder}/security"),
        "io_history": jobs.io_history_table(spark, f"{folder}/io_history"),
    }


def table_upkeep(tables: dict[str, DayTable], as_of=DEFAULT_AS_OF, quiet_days: int = 3) -> DataFrame:
    """Compact the closed days of every table, and report rows and files of each day.

    A day is closed when it ended at least ``quiet_days`` before ``as_of``.
    Its rows are rewritten into few files, one row per record; rows that
    arrive later are merged by the next run, and a run without any changes
    nothing. Returns ``table_name``, ``event_day``, ``is_closed``,
    ``rows_before``, ``rows_after`` and ``files_after``.
    """
    reports = []
    for name, table in tables.items():
        now = table.snapshot()
        table.compact(as_of, quiet_days, now)
        before = table.spark.createDataFrame([*now.n_rows.items()], "day date, rows_before long")
        closed = F.col("day") < F.lit((as_of - timedelta(days=quiet_days)).date())
        reports.append(
            before.join(table.contents(), "day").select(
                F.lit(name).alias("table_name"),
                F.col("day").alias("event_day"),
                closed.alias("is_closed"),
                "rows_before",
                F.col("n_rows").alias("rows_after"),
                F.col("n_files").alias("files_after"),
            )
        )
    report = reports[0]
    for more in reports[1:]:
        report = report.unionByName(more)
    return report
