"""Preparation of a text corpus for training: from raw documents to packed token sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm import exact_dedup, language_id, near_dedup, packing, passage_dedup
from fleetscope.llm.jobs import WORD_TOKENIZER, tokenizer_path
from fleetscope.session import run_folder


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number for each row in a column of a free name, for steps that match rows.

    Document ids may be missing or stand for several texts. Numbers follow
    from the place in the files that ``docs`` was read from, so every read of
    them gives the same ones.
    """
    name = "row"
    while name in (c.lower() for c in docs.columns):
        name += "_"
    return docs.withColumn(name, F.monotonically_increasing_id()), name


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; ``lang`` is filled in where it was missing."""
    whole = docs.select(F.struct(*docs.columns).alias("row"), "text")
    found = language_id.with_language(whole, language_id.train_language_model(docs), ["row"])
    found = found.where(F.col("lang_pred") != language_id.UNDETERMINED)
    kept = {c: F.col("row")[c] for c in docs.columns}
    return found.select(*[column.alias(c) for c, column in {**kept, "lang": F.coalesce(kept["lang"], "lang_pred")}.items()])


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles agree to 80 percent or more: the one with the smallest id."""
    rows, row = _numbered(docs)
    groups = near_dedup.near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"))
    members = groups.select(F.col("doc_id").alias(row), "component_id").join(rows.select(row, F.col("doc_id").alias("id")), row)
    order = F.struct(F.col("id").isNull(), "id", row)
    stays = members.groupBy("component_id").agg(F.min_by(row, order).alias(row))
    return rows.join(stays.select(row), row, "left_semi").select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that others repeat; a text without any keeps its white space, an emptied one goes."""
    rows, row = _numbered(docs)
    cut = passage_dedup.remove_repeated_passages(rows.select(F.col(row).alias("doc_id"), "text")).where("n_removed > 0")
    changed = rows.join(cut.select(F.col("doc_id").alias(row), F.struct("text").alias(f"{row}_cut")), row, "left")
    left = F.col(f"{row}_cut")["text"]
    new = {"text": F.coalesce(left, "text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(left.isNull(), F.col("n_chars")).otherwise(F.length(left))
    return changed.where(left.isNull() | (left != "")).select(*[new.get(c, F.col(c)).alias(c) for c in docs.columns])


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document piece with its place in sequences of 2048 tokens."""
    return packing.pack(packing.token_pieces(docs, tokenizer_path(WORD_TOKENIZER)))


STAGES = [
    ("language identification", identified),
    ("exact deduplication", without_copies),
    ("near deduplication", without_near_copies),
    ("repeated passage removal", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``, each to what the one before it wrote."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
