"""Monthly CSV folders: one folder per calendar month, named ``Output-<Month>_<year>.csv``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from fleetscope.functions.times import with_month_file

# Keep microseconds, blanks at either end, empty strings, quotes, backslashes and line breaks intact in the CSV files.
CSV_OPTIONS = {
    "nullValue": "\\N",
    "escape": '"',
    "multiLine": "true",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# A file whose values may hold line breaks is read by one task.
ROWS_PER_FILE = 1_000_000


def write_monthly_csv(df: DataFrame, date_col: str, path: str) -> None:
    """Write ``df`` as CSV with a header, one folder per month of ``date_col``.

    Range partitioning keeps each month in few tasks (few files per folder)
    while a very large month is still split by ``date_col``. A rerun
    replaces only the months it writes.
    """
    (
        with_month_file(df, date_col)
        .repartitionByRange("file_name", date_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .options(**CSV_OPTIONS)
        .partitionBy("file_name")
        .csv(path)
    )


def read_monthly_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read monthly CSV folders back with ``schema`` plus their ``file_name`` first."""
    full = StructType([*schema.fields, StructField("file_name", StringType())])
    back = spark.read.schema(full).option("header", True).options(**CSV_OPTIONS).csv(path)
    return back.select("file_name", *schema.fieldNames())
