"""Error-log lines parsed into date, process and text, and what the logs say."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STARTUP_PREFIX = "Logging SQL Server messages in file '"
_DATED = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{2})(.*)$"
_PROCESS = r"^ *(\S*)(.*)$"
_ERROR = r"^Error: (\d+), Severity: (\d+), State: (\d+)\."


def parse_lines(lines: DataFrame) -> DataFrame:
    """``log_date``, ``process_info`` and ``log_text`` for every line; continuation lines get no date or process.

    A dated line starts with ``yyyy-MM-dd HH:mm:ss.SS``; the process is the
    next run of non-space characters and the text is the rest, trimmed.
    """
    stamp = F.regexp_extract("line", _DATED, 1)
    rest = F.regexp_extract("line", _DATED, 2)
    dated = stamp != ""
    # An impossible date (month 13) gives a null time instead of failing the job.
    log_date = F.try_to_timestamp(F.when(dated, stamp), F.lit("yyyy-MM-dd HH:mm:ss.SS")).cast("timestamp_ntz")
    return lines.select(
        "server_name",
        "log_file",
        "line_no",
        F.when(dated, log_date).alias("log_date"),
        F.when(dated, F.regexp_extract(rest, _PROCESS, 1)).alias("process_info"),
        F.trim(F.when(dated, F.regexp_extract(rest, _PROCESS, 2)).otherwise(F.col("line"))).alias("log_text"),
    )


def errorlog_search(parsed: DataFrame, needle: str = "Logging SQL Server messages in file") -> DataFrame:
    """Parsed lines whose text contains ``needle``, ignoring case."""
    return parsed.filter(F.lower("log_text").contains(needle.lower()))


def errorlog_directory(parsed: DataFrame) -> DataFrame:
    """Each server's log directory from its latest start-up line (ties by the greatest text).

    The directory is the text without its 37-character prefix and the
    10-character ``ERRORLOG'.`` suffix. The latest line per server is a
    ``max`` over (date, text) structs: a partial aggregate, one row per server.
    """
    startup = parsed.filter(F.col("log_date").isNotNull() & F.col("log_text").startswith(STARTUP_PREFIX))
    latest = startup.groupBy("server_name").agg(F.max(F.struct("log_date", "log_text")).alias("m"))
    return latest.select(
        "server_name",
        F.expr("substring(m.log_text, 38, length(m.log_text) - 47)").alias("log_directory"),
        F.col("m.log_date").alias("log_date"),
    )


def errorlog_error_summary(parsed: DataFrame) -> DataFrame:
    """Daily occurrences and highest severity per server and error number."""
    errors = parsed.filter(F.col("log_date").isNotNull() & F.col("log_text").rlike(_ERROR)).select(
        "server_name",
        F.to_date("log_date").alias("log_day"),
        F.regexp_extract("log_text", _ERROR, 1).cast("int").alias("error_number"),
        F.regexp_extract("log_text", _ERROR, 2).cast("int").alias("severity"),
    )
    return errors.groupBy("server_name", "log_day", "error_number").agg(
        F.count(F.lit(1)).alias("occurrences"), F.max("severity").alias("max_severity")
    )


_LOGIN_FAILED = r"^Login failed for user '(.*)'\. Reason: (.*)$"


def errorlog_failed_logins(parsed: DataFrame) -> DataFrame:
    """Failed logins recorded in the error logs, per server, day and login.

    Complements the audit trail on servers whose audit does not capture
    failed logins: ``failures`` counts the dated ``Login failed for user``
    lines, with the first and last time and the distinct reasons given.
    """
    failed = parsed.filter(F.col("log_date").isNotNull() & F.col("log_text").rlike(_LOGIN_FAILED)).select(
        "server_name",
        "log_date",
        F.regexp_extract("log_text", _LOGIN_FAILED, 1).alias("login_name"),
        F.regexp_extract("log_text", _LOGIN_FAILED, 2).alias("reason"),
    )
    return failed.groupBy("server_name", F.to_date("log_date").alias("log_day"), "login_name").agg(
        F.count(F.lit(1)).alias("failures"),
        F.min("log_date").alias("first_failure"),
        F.max("log_date").alias("last_failure"),
        F.array_sort(F.collect_set("reason")).alias("reasons"),
    )
