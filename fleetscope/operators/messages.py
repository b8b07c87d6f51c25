"""Kinds of error-log messages, learned from the logs, and which of them are unusual lately.

Messages of one kind differ only in what they name: numbers, quoted values,
databases, files. Numbers and quoted values are seen from their form. Plain
names are learned: a place between the same neighbouring words that many
different words have filled holds a name.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_QUOTED = r"'[^']*'|\"[^\"]*\""
# The number of an error says what happened, so it stays; all other numbers go.
_NUMBER = r"(?<!^Error: \d{0,9})(0x[0-9A-Fa-f]+|\d+)"
_AROUND = {"before_2": -2, "before_1": -1, "after_1": 1, "after_2": 2}


def message_pattern(text: Column) -> Column:
    """Text with quoted values as ``'*'``, numbers as ``#`` and single spaces."""
    return F.regexp_replace(F.regexp_replace(F.regexp_replace(text, _QUOTED, "'*'"), _NUMBER, "#"), r"\s+", " ")


def daily_patterns(parsed: DataFrame) -> DataFrame:
    """Messages per pattern, server and day, with one of the texts; lines without a date continue another and are left out."""
    dated = parsed.filter(F.col("log_date").isNotNull() & (F.col("log_text") != ""))
    return dated.groupBy(message_pattern(F.col("log_text")).alias("pattern"), "server_name", F.to_date("log_date").alias("log_day")).agg(
        F.count(F.lit(1)).alias("messages"), F.min("log_text").alias("example")
    )


def message_kinds(patterns: DataFrame, names: int = 5) -> DataFrame:
    """``kind`` of every distinct ``pattern``: its text with learned names as ``<name>``.

    A place counts as a name if more than ``names`` different words stand
    between the same two words before and after it, over all patterns. Error
    numbers, the only digits in a pattern, are never names.
    """
    words = F.split("pattern", " ")
    placed = patterns.select("pattern").distinct().select("pattern", words.alias("words"), F.posexplode(words).alias("place", "word"))
    slots = placed.select(
        "pattern",
        "place",
        "word",
        *[
            F.when(F.col("place") + n >= 0, F.coalesce(F.get("words", F.col("place") + n), F.lit(""))).otherwise("").alias(side)
            for side, n in _AROUND.items()
        ],
    )
    sides = list(_AROUND)
    named = slots.select(*sides, "word").distinct().groupBy(*sides).agg(F.count(F.lit(1)).alias("_words")).filter(F.col("_words") > names)
    marked = F.when(F.col("_words").isNull() | F.col("word").rlike(r"\d"), F.col("word")).otherwise(F.concat(F.lit("<name>"), F.regexp_extract("word", r"[.,:;)]*$", 0)))
    ordered = F.array_sort(F.collect_list(F.struct("place", marked.alias("word"))))
    return slots.join(named, sides, "left").groupBy("pattern").agg(F.array_join(F.transform(ordered, lambda w: w["word"]), " ").alias("kind"))


def unusual_kinds(daily: DataFrame, kinds: DataFrame, first_day: date, last_day: date, recent_days: int = 7, deviations: float = 3.0) -> DataFrame:
    """Kinds that are new in the last ``recent_days`` days, or much more frequent than before.

    Judged for each server and, with a null ``server_name``, for the whole
    fleet, since the trouble of one server is lost in the fleet's totals.
    ``status`` is ``new`` if no server had such a message before that period,
    ``new_here`` if only others had, and ``frequent`` if there are at least
    twice as many as ``expected`` from the days since ``first_day`` and more than
    ``deviations`` standard deviations of a Poisson count above that.
    """
    begin = last_day - timedelta(days=recent_days - 1)
    recent = F.col("log_day") >= F.lit(begin)
    share = F.lit(recent_days / max((begin - first_day).days, 1))
    counted = lambda which: F.coalesce(F.sum(F.when(which, F.col("messages"))), F.lit(0).cast("long"))
    per_server = (
        daily.filter(F.col("log_day") <= F.lit(last_day))
        .join(kinds, "pattern")
        .groupBy("kind", "server_name")
        .agg(
            counted(recent).alias("messages"),
            counted(~recent).alias("earlier"),
            F.min("log_day").alias("first_day"),
            F.max_by("example", F.struct("log_day", "example")).alias("example"),
        )
        .withColumn("fleet_first_day", F.min("first_day").over(Window.partitionBy("kind")))
    )
    fleet = per_server.groupBy("kind").agg(
        F.lit(None).cast("string").alias("server_name"),
        F.sum("messages").alias("messages"),
        F.sum("earlier").alias("earlier"),
        F.min("first_day").alias("first_day"),
        F.max_by("example", F.struct("messages", "example")).alias("example"),
        F.min("first_day").alias("fleet_first_day"),
    )
    expected = F.col("earlier") * share
    above = F.col("messages") - expected
    frequent = (above >= expected) & (above > F.lit(deviations) * F.sqrt(F.greatest(expected, F.lit(1.0))))
    status = (
        F.when(F.col("fleet_first_day") >= F.lit(begin), "new").when(F.col("first_day") >= F.lit(begin), "new_here").when(frequent, "frequent")
    )
    judged = per_server.unionByName(fleet).select("kind", "server_name", status.alias("status"), "messages", expected.alias("expected"), "first_day", "example")
    return judged.filter(F.col("status").isNotNull())
