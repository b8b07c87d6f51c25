"""Exact deduplication of texts that stays balanced when one text fills much of the table."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def normalised(text: Column) -> Column:
    """Text with every run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", salts: int | None = None) -> DataFrame:
    """Which row stays of each group of equal texts.

    Equal texts are combined in three steps, each of which compares whole
    texts and not only digests: inside every input task (partial aggregation),
    per digest and salt, and across the salts of a digest. The last step sees
    one row per salt, without the keys that it stands for; its result then goes
    back to each salt's keys. So no task sees more than a salt's share of the
    rows of a very frequent text.

    Returns one row per input row: ``key``, ``keep_id`` (smallest key of the
    group), ``group_size``, ``kept`` and ``text_sha256`` of the normalised
    text. Null and empty texts are equal; an empty table gives an empty result;
    other columns are ignored. Rows without a key count too, and are kept only
    where no row of their group has one. ``salts`` defaults to the shuffle
    partitions.
    """
    spark = docs.sparkSession
    salts = salts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(key).alias("_id"), normalised(F.col(text)).alias("_text")).select(
        "_id", "_text", F.sha2("_text", 256).alias("_digest"), F.pmod(F.xxhash64("_id"), F.lit(salts)).alias("_salt")
    )
    # Both uses below need the same columns of this step, so Spark shuffles the texts for it once.
    salted = rows.groupBy("_digest", "_text", "_salt").agg(F.min("_id").alias("_least"), F.collect_list(F.struct("_id")).alias("_ids"))
    groups = (
        salted.select("_digest", "_text", "_salt", "_least", F.size("_ids").cast("long").alias("_rows"))
        .groupBy("_digest", "_text")
        .agg(F.min("_least").alias("keep_id"), F.sum("_rows").alias("group_size"), F.collect_list(F.struct("_salt", "_least")).alias("_parts"))
        .select("keep_id", "group_size", F.col("_digest").alias("text_sha256"), F.inline("_parts").alias("_part_salt", "_part_least"))
    )
    # Null-safe throughout: plain equality would add a filter to one of the two uses only.
    same_part = reduce(and_, [F.col(a).eqNullSafe(F.col(b)) for a, b in (("_digest", "text_sha256"), ("_salt", "_part_salt"), ("_least", "_part_least"))])
    members = salted.select("_digest", "_salt", "_least", "_ids").join(groups, same_part)
    return members.select(F.inline("_ids").alias(key), "keep_id", "group_size", "text_sha256").select(
        key, "keep_id", "group_size", F.col(key).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One whole row of each group of equal texts: one with the smallest key, or any if none has a key.

    Rows are chosen, not keys, so it does not matter if several have the same
    key. Every input task first reduces its rows to one per text, so a very
    frequent text stays balanced here too. Whole texts are compared.
    """
    rows = docs.select(
        normalised(F.col(text)).alias("_text"),
        F.struct(F.col(key).isNull().alias("missing"), F.col(key).alias("key")).alias("_order"),
        F.struct("*").alias("_row"),
    )
    kept = rows.groupBy(F.sha2("_text", 256), "_text").agg(F.min_by("_row", "_order").alias("_row"))
    return kept.select("_row.*")
