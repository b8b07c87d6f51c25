"""Exact top-k search by integer inner product, with a three-phase uniform threshold."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.llm.arrays import lists

#: Vectors of a block; two blocks are multiplied at a time.
BLOCK = 4096
#: Parts into which the components are split; each part gives a score list of its own.
PARTS = 2


def integer_vectors(vectors: DataFrame, key: str = "vec_id", column: str = "embedding", scale: float = 64.0) -> DataFrame:
    """``vec_id`` and ``v``: every component x as floor(scale * x); vectors with null or non-finite parts are left out."""
    x = F.col(column)
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform(x, lambda c: F.floor(c.cast("double") * scale).cast("double"))
    return vectors.where(x.isNotNull() & finite).select(F.col(key).cast("long").alias("vec_id"), whole.alias("v"))


def _blocks(vectors: DataFrame, count: int, cutoff: bool = False) -> DataFrame:
    """One row per block of vectors: ``block``, ``ids``, ``width`` and the values one after another."""

    def block(group: pa.Table) -> pa.Table:
        column = group.column("v").combine_chunks()
        widths = column.value_lengths().to_numpy().astype(np.int64)
        values = np.zeros((len(widths), max(1, int(widths.max()))))
        values[np.arange(values.shape[1]) < widths[:, None]] = column.flatten().to_numpy()
        row = {
            "block": group.column("block").slice(0, 1),
            "ids": lists(group.column("vec_id").to_numpy(), np.array([len(widths)]), pa.int64()),
            "width": pa.array([values.shape[1]], pa.int32()),
            "v": lists(values.ravel(), np.array([values.size]), pa.float64()),
        }
        if cutoff:
            row["cutoff"] = lists(group.column("cutoff").to_numpy(), np.array([len(widths)]), pa.float64())
        return pa.table(row)

    keyed = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int"))
    kinds = "block int, ids array<long>, width int, v array<double>" + ", cutoff array<double>" * cutoff
    return keyed.groupBy("block").applyInArrow(block, kinds)


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(query ids, their parts, candidate ids, their parts, cutoffs) of each pair of blocks."""
    for batch in batches:
        for row in range(batch.num_rows):
            q_ids, c_ids = (batch.column(c)[row].values.to_numpy() for c in ("q_ids", "ids"))
            q_width, width = (batch.column(c)[row].as_py() for c in ("q_width", "width"))
            shared = min(q_width, width)
            q = batch.column("q_v")[row].values.to_numpy().reshape(-1, q_width)[:, :shared]
            c = batch.column("v")[row].values.to_numpy().reshape(-1, width)[:, :shared]
            cuts = np.array_split(np.arange(shared), PARTS)
            cutoff = batch.column("cutoff")[row].values.to_numpy() if "cutoff" in batch.schema.names else None
            for at in range(0, len(q_ids), 256):
                part = q[at : at + 256]
                scores = np.stack([part[:, own] @ c[:, own].T for own in cuts])
                scores[:, q_ids[at : at + 256, None] == c_ids] = -np.inf
                yield q_ids[at : at + 256], scores, c_ids, None if cutoff is None else cutoff[at : at + 256]


def _highest(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of the k highest values of each row, in any order."""
    k = min(k, scores.shape[1])
    return np.argpartition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k :]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, ties to the smaller id.

    Both tables come from ``integer_vectors``; a query's own row is no
    candidate, and missing components count as 0. Components are split into
    parts, so that each part alone gives a list of partial scores:

    1. The highest entries of every part's list are scored in full. A query's
       k-th highest score among them is a safe cutoff: at least k vectors reach it.
    2. A vector that reaches the cutoff has, in at least one part, its uniform share
       of it. Each query's cutoff goes to all blocks, and the entries at or above the
       share are collected.
    3. The scores that these entries lack are resolved exactly, and the best k stay.

    Vectors are multiplied in pairs of blocks; a block sends at most k entries
    per query. With fewer than k candidates all are returned. Scores are exact
    while they stay below 2 ** 53. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``.
    """
    count = max(1, -(-vectors.count() // BLOCK))
    asked = max(1, -(-queries.count() // BLOCK))
    candidates = _blocks(vectors, count)

    def paired(blocks: DataFrame) -> DataFrame:
        renamed = blocks.select(
            F.col("ids").alias("q_ids"),
            F.col("width").alias("q_width"),
            F.col("v").alias("q_v"),
            *(["cutoff"] if "cutoff" in blocks.columns else []),
            F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("block"),
        )
        return renamed.join(candidates, "block").repartition(max(count, asked), F.col("block"), F.col("q_ids")[0])

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, scores, _, _ in _matrices(batches):
            total, listed = scores.sum(axis=0), np.zeros(scores.shape[1:], dtype=bool)
            for own in scores:
                np.put_along_axis(listed, _highest(own, k), True, axis=1)
            total[~listed] = -np.inf
            best = np.take_along_axis(total, _highest(total, k), axis=1)
            real = np.isfinite(best)
            yield pa.RecordBatch.from_pydict(
                {"vec_id": pa.array(np.repeat(ids, real.sum(axis=1))), "score": pa.array(best[real])}
            )

    def sufficient(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, scores, c_ids, cutoff in _matrices(batches):
            share = cutoff[None, :, None] / PARTS
            query, entry = np.nonzero((scores >= share).any(axis=0) & np.isfinite(scores[0]))
            total = scores[:, query, entry].sum(axis=0)
            enough = total >= cutoff[query]
            query, entry, total = query[enough], entry[enough], total[enough]
            order = np.lexsort((c_ids[entry], -total, query))
            query, entry, total = query[order], entry[order], total[order]
            rank = np.arange(len(query)) - np.searchsorted(query, query)
            kept = rank < k
            yield pa.RecordBatch.from_pydict(
                {
                    "query_id": pa.array(ids[query[kept]], pa.int64()),
                    "vec_id": pa.array(c_ids[entry[kept]], pa.int64()),
                    "score": pa.array(total[kept].astype(np.int64)),
                }
            )

    listed = paired(_blocks(queries, asked)).mapInArrow(first, "vec_id long, score double")
    by_score = Window.partitionBy("vec_id").orderBy(F.desc("score"))
    cutoffs = listed.withColumn("at", F.row_number().over(by_score)).where(F.col("at") <= k)
    cutoffs = cutoffs.where(F.col("at") == k).select("vec_id", F.col("score").alias("cutoff"))
    known = queries.join(cutoffs, "vec_id", "left").withColumn("cutoff", F.coalesce("cutoff", F.lit(float("-inf"))))
    entries = paired(_blocks(known, asked, cutoff=True)).mapInArrow(sufficient, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = entries.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
