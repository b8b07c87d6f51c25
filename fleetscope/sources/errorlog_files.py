"""Raw error-log text files read into (server_name, log_file, line_no, line) rows.

Hosts keep their error logs as text files (``ERRORLOG`` is current,
``ERRORLOG.n`` older), landed as ``<root>/<server_name>/<log_file>``. The
result has the ``errorlog_lines`` schema and feeds the same parsing operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.session import shared_root

#: Most splits whose line counts are sent to all executors (about 100 bytes each); beyond it they are joined by a shuffle.
SMALL = 100_000


def read_errorlog_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Lines of every error-log file matching ``pattern`` (e.g. ``/landing/*/ERRORLOG*``), numbered from 1 per file.

    A large file is read by several tasks, each of which knows only its own
    split. A first pass counts the lines of every split; running sums of these
    few counts say where a split's numbers begin. Lines end in ``\\n`` or
    ``\\r\\n``; an empty file has none.
    """
    shared_root(spark)
    lines = spark.read.text(pattern, lineSep="\n").select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),  # consecutive inside a split
        F.regexp_replace("value", r"\r$", "").alias("line"),
    )
    counts = lines.groupBy("path", "split").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    begins = counts.select("path", "split", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")).checkpoint()
    numbered = lines.join(F.broadcast(begins) if begins.count() <= SMALL else begins, ["path", "split"])
    parts = F.split("path", "/")
    return numbered.select(
        F.element_at(parts, -2).alias("server_name"),
        F.element_at(parts, -1).alias("log_file"),
        (F.col("before") + F.col("place") - F.col("first") + 1).cast("int").alias("line_no"),
        "line",
    )
