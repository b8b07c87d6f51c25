"""Date and time expressions."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def legacy_datetime_stamp(ts: Column) -> Column:
    """Default host datetime text with spaces and colons replaced by ``_``.

    The host's default rendering is ``Mon dd yyyy hh:miAM`` with the day and
    the 12-hour clock hour right-aligned in two places, e.g.
    ``Sep  2 2022  3:05PM``; replacing blanks and colons gives
    ``Sep__2_2022__3_05PM``, usable in a file name.
    """
    text = F.concat(
        F.date_format(ts, "MMM"),
        F.lit(" "),
        F.lpad(F.date_format(ts, "d"), 2, " "),
        F.lit(" "),
        F.date_format(ts, "yyyy"),
        F.lit(" "),
        F.lpad(F.date_format(ts, "h"), 2, " "),
        F.lit(":"),
        F.date_format(ts, "mm"),
        F.date_format(ts, "a"),
    )
    return F.translate(text, " :", "__")


def month_file_name(d: Column) -> Column:
    """``Output-<English month name>_<yyyy>.csv`` for the month of ``d``."""
    return F.concat(F.lit("Output-"), F.date_format(d, "MMMM"), F.lit("_"), F.date_format(d, "yyyy"), F.lit(".csv"))


def with_month_file(df: DataFrame, date_col: str) -> DataFrame:
    """Rows with a non-null ``date_col``, each tagged first with its month's ``file_name`` (repeats stay)."""
    return df.filter(F.col(date_col).isNotNull()).select(month_file_name(F.col(date_col)).alias("file_name"), *df.columns)


def moment(at: date | datetime) -> Column:
    """A wall-clock time as a literal, the same whatever time zone this machine or the session is in."""
    return F.lit(at.isoformat()).cast("timestamp_ntz")


def wall_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to ``ts`` on the same clock, without a time zone between them."""
    since = ts - moment(datetime(1970, 1, 1))
    return (since.cast("interval second").cast("decimal(20,6)") * 1_000_000).cast("long")
