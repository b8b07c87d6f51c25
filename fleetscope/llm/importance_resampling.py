"""Selection of documents that resemble a target text collection, by importance resampling of hashed features."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of one text that are split into words at a time.
PIECE = 1 << 20
#: Thresholds that one count job tries; 15 narrow a range like four steps of halving.
TRIED = 15

_LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def _feature_buckets(text: bytes, longest: int, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """(new words, buckets of the features that end in them) for each piece of a text."""
    at, held = 0, []
    while at < len(text):
        cut = text.find(b" ", at + PIECE) if len(text) > at + PIECE else -1
        end = len(text) if cut < 0 else cut
        words = held + text[at:end].split()
        hashes = [crc32(w) for w in words[len(held) :]]
        for n in range(2, longest + 1):
            hashes += [crc32(b" ".join(words[i : i + n])) for i in range(max(0, len(held) - n + 1), len(words) - n + 1)]
        yield len(words) - len(held), np.array(hashes, dtype=np.int64) % buckets
        at, held = end, words[max(0, len(words) - longest + 1) :] if longest > 1 else []


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    for text in batch.column("text"):
        yield text.as_buffer().to_pybytes().translate(_LETTERS) if text.is_valid else b""


def feature_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket; one row per bucket reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in _texts(batch):
                for _, found in _feature_buckets(text, longest, buckets):
                    if len(found):
                        part = np.bincount(found)
                        counts[: len(part)] += part
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(held, pa.int32()), "n": pa.array(counts[held])})

    out = np.zeros(buckets, dtype=np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket adds to a document's weight: 1000 times the log ratio of smoothed shares, rounded down."""
    s, t = source.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t))))).astype(np.int64)


def document_weights(docs: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``: the sum of the gains of all features of a text."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.zeros((batch.num_rows, 3), dtype=np.int64)
            for row, text in zip(rows, _texts(batch)):
                for words, found in _feature_buckets(text, longest, len(gains)):
                    row += words, len(found), gains[found].sum()
            columns = {name: pa.array(column) for name, column in zip(("n_words", "n_features", "weight"), rows.T.copy())}
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), **columns})

    schema = "doc_id long, n_words long, n_features long, weight long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(weigh, schema)


def kth_highest(rows: DataFrame, value: Column, k: int) -> tuple[int, int]:
    """The ``k``-th highest of whole-numbered values, and how many are higher, by bisection.

    Each job counts the values at or above several thresholds and leaves a
    sixteenth of the range, so nothing is sorted and only counts reach the driver.
    """
    low, high = rows.agg(F.min(value), F.max(value)).first()
    above = 0
    while low < high:
        tried = sorted({low + (high - low + 1) * i // (TRIED + 1) for i in range(1, TRIED + 1)} - {low})
        counts = rows.agg(*[F.count(F.when(value >= F.lit(t), True)) for t in tried]).first()
        for threshold, count in zip(tried, counts):
            if count < k:
                high, above = threshold - 1, count
                break
            low = threshold
    return low, above


def _ranked(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Rows with their ``rank`` (from 1) in the given order, from ranges of rows and the sizes of the ranges before."""
    place = F.monotonically_increasing_id()
    held = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    held = held.select("*", F.shiftright(place, 33).alias("_range"), place.bitwiseAND(F.lit((1 << 33) - 1)).alias("_at")).checkpoint()
    sizes = dict(held.groupBy("_range").count().collect())
    before = np.cumsum([0] + [sizes.get(i, 0) for i in range(max(sizes, default=0))]).tolist()
    start = F.element_at(F.array(*[F.lit(n).cast("long") for n in before]), F.col("_range").cast("int") + 1)
    return held.withColumn("rank", start + F.col("_at") + 1).drop("_range", "_at")


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    seed: int = 2024,
    longest: int = 1,
    buckets: int = 10_000,
    least_words: int = 20,
) -> DataFrame:
    """Draw ``percent`` of the documents so that their features are spread like those of the ``target`` texts.

    Features are runs of 1 to ``longest`` words (letters, digits and
    non-ASCII characters; A-Z lower-cased), hashed into ``buckets``. Steps:

    1. Bucket counts of both collections give an array of gains, which scores
       every document. Gumbel noise from a hash of seed and ``doc_id`` is added,
       so that the highest scores are a draw without replacement.
    2. Scores are persisted, and count jobs bisect for the score and, among
       ties, the ``doc_id`` up to which documents are drawn.
    3. Only drawn documents are range-partitioned and sorted, for their ranks.

    Returns per input row ``doc_id``, ``n_features``, ``weight``, ``score`` and
    ``rank`` (null if not drawn). Documents of fewer than ``least_words`` words
    are scored but never drawn or counted. Without a ``doc_id`` there is no
    score and no draw. Null texts have no features; of repeated rows at the
    cutoff any are drawn. An empty table gives an empty result.
    """
    gains = bucket_gains(feature_counts(docs, longest, buckets), feature_counts(target, longest, buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))
    scored = document_weights(docs, gains, longest).withColumn("score", score).checkpoint()
    able = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    pool = scored.where(able)
    wanted = pool.count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not wanted:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    cutoff, higher = kth_highest(pool, F.col("score"), wanted)
    tied, _ = kth_highest(pool.where(F.col("score") == cutoff), -F.col("doc_id"), wanted - higher)
    drawn = able & ((F.col("score") > cutoff) | ((F.col("score") == cutoff) & (F.col("doc_id") <= -tied)))
    ranked = _ranked(scored.where(drawn).select(*columns), [F.desc("score"), F.asc("doc_id")])
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    others = scored.where(~F.coalesce(drawn, F.lit(False))).select(*columns, F.lit(None).cast("long").alias("rank"))
    return ranked.union(others)
