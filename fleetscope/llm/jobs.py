"""The corpus operators over a folder of exported tables: (spark, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm import (
    byte_dedup,
    clustering,
    exact_dedup,
    html_text,
    importance_resampling,
    language_id,
    near_dedup,
    packing,
    passage_dedup,
    piece_sampling,
    quality,
    simhash_dedup,
    vector_search,
)

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.exact_duplicates(_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out from training."""
    docs = _table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language_id.train_language_model(docs.where(~held_out))
    return language_id.identify_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document piece in training sequences of 2048 tokens."""
    docs = _table(spark, root, "documents")
    return packing.pack(packing.token_pieces(docs, tokenizer_path(WORD_TOKENIZER), with_ids=False))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose two-word shingles agree to 80 percent or more."""
    return near_dedup.near_duplicates(_table(spark, root, "documents"), words=2, percent=80)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the 35-word passages that occur more than once, as counts and a digest."""
    kept = passage_dedup.remove_repeated_passages(_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 highest inner products for every twentieth vector, against all vectors."""
    vectors = vector_search.integer_vectors(_table(spark, root, "embeddings"))
    return vector_search.top_k(vectors, vectors.where("vec_id % 20 = 0"), 20)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_text(_table(spark, root, "pages"))


def sampled_pieces(spark: SparkSession, root: str) -> DataFrame:
    """A sampled segmentation of every document into pieces: ``doc_id``, ``ids``, ``n_pieces``."""
    encoded = piece_sampling.encode_sampled(_table(spark, root, "documents"), tokenizer_path(PIECE_MODEL))
    return encoded.withColumn("n_pieces", F.size("ids"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document between 0 and 1, learned from heuristic labellers alone."""
    docs = _table(spark, root, "documents")
    return quality.score_quality(docs, quality.train_quality_model(docs))


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the 50-byte strings that earlier documents have, as counts and a digest."""
    kept = byte_dedup.remove_earlier_strings(_table(spark, root, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose fingerprints of three-word shingles differ in three bits or fewer."""
    return simhash_dedup.simhash_duplicates(_table(spark, root, "documents"), words=3, radius=3)


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark's texts, with all weights and scores."""
    return importance_resampling.resample(_table(spark, root, "documents"), _table(spark, root, "benchmark"), percent=10, seed=2024)


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings of 64 components in 40 clusters after five rounds."""
    return clustering.cluster_vectors(_table(spark, root, "embeddings"), clusters=40, rounds=5, width=64, seed=2)
