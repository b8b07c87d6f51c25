"""Near-duplicate documents: bottom-k sketches propose, exact set comparison decides."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.arrays import chunks, lists, run_hashes, text_bytes, word_hashes, word_spans
from fleetscope.llm.components import connected_components

#: Values that a sketch retains.
SKETCH = 32
#: Share of the pairs right at the wanted similarity whose sketches may agree in too few values to be proposed.
LOSS = 1e-7
#: Documents of a candidate group that one task compares; larger groups are compared in pairs of blocks.
BLOCK = 4096



def least_shared(percent: int) -> int:
    """Values in which the sketches of two sets with that similarity agree, but for a share ``LOSS`` of such pairs; 1 at least."""
    p, chance, least = percent / 100, 0.0, 0
    while (chance := chance + comb(SKETCH, least) * p**least * (1 - p) ** (SKETCH - least)) <= LOSS:
        least += 1
    return max(1, least)


_UPPER = np.arange(256, dtype=np.uint8)
_UPPER[ord("A") : ord("Z") + 1] += 32


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """(ids, hashes, hashes per text): the sorted distinct shingles of each text."""
    for batch in batches:
        data, bounds = text_bytes(batch.column("text"))
        for a, b in chunks(bounds):
            own, limits = _UPPER[data[bounds[a] : bounds[b]]], bounds[a : b + 1] - bounds[a]
            starts, ends = word_spans(own, limits)
            hashes = word_hashes(own, starts, ends)
            text = np.searchsorted(limits, starts, side="right") - 1
            grams, owner = run_hashes(hashes, words), text[: max(0, len(text) - words + 1)]
            whole = owner == text[words - 1 :]
            grams, owner = grams[whole], owner[whole]
            counts = np.bincount(text, minlength=b - a)
            for i in np.flatnonzero((counts > 0) & (counts < words)):
                short = run_hashes(hashes[text == i], int(counts[i]))
                grams, owner = np.append(grams, short), np.append(owner, i)
            order = np.lexsort((grams, owner))
            grams, owner = grams[order], owner[order]
            first = np.ones(len(grams), dtype=bool)
            first[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
            grams, owner = grams[first], owner[first]
            yield batch.column("doc_id").slice(a, b - a), grams, np.bincount(owner, minlength=b - a)


def shingle_sketches(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_hash`` (of the whole set) and ``sketch`` (its smallest hashes)."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, grams, counts in _sets(batches, words):
            begins = np.cumsum(counts) - counts
            kept = np.minimum(counts, SKETCH)
            rank = np.arange(len(grams)) - np.repeat(begins, counts)
            sums = np.concatenate([[0], np.cumsum(grams * (grams >> np.uint64(7)), dtype=np.uint64)]).astype(np.uint64)
            whole = (sums[begins + counts] - sums[begins]) ^ counts.astype(np.uint64)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": ids,
                    "n_shingles": pa.array(counts, pa.int64()),
                    "set_hash": pa.array(whole.view(np.int64)),
                    "sketch": lists(grams[rank < SKETCH].view(np.int64), kept, pa.int64()),
                }
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, set_hash long, sketch array<long>"
    )


def _similar_sketches(sketches: np.ndarray, at: int, others: np.ndarray, least: float) -> np.ndarray:
    """Which of ``others`` reach ``least`` by the share of common values in the sketch of the union."""
    both = np.sort(np.hstack([sketches[others], np.broadcast_to(sketches[at], (len(others), SKETCH))]), axis=1)
    real = both != np.uint64(2**64 - 1)
    again = np.zeros_like(real)
    again[:, 1:] = (both[:, 1:] == both[:, :-1]) & real[:, 1:]
    rank = np.cumsum(real & ~again, axis=1)
    inside = rank <= SKETCH
    return (again & inside).sum(axis=1) >= least * np.maximum(1, np.minimum(rank[:, -1], SKETCH))


def _links_of_lists(batches: Iterator[pd.DataFrame], least: int) -> Iterator[pd.DataFrame]:
    """Links that connect the sketches of each inverted list with ``least`` values in common; rows come sorted by value."""
    rest = long_list = None

    def link(ids: np.ndarray, sketches: np.ndarray) -> list[tuple[int, int]]:
        if len(ids) > BLOCK:  # too many to compare here; the exact step separates them
            return [(int(ids.min()), int(i)) for i in ids]
        found, left = [], np.arange(len(ids))
        while len(left) > 1:
            front, left = [left[0]], left[1:]
            while front and len(left):
                at = front.pop()
                near = _similar_sketches(sketches, at, left, least / SKETCH)
                found += [(int(ids[at]), int(i)) for i in ids[left[near]]]
                front += left[near].tolist()
                left = left[~near]
        return found

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        values, ids = rows["value"].to_numpy(), rows["doc_id"].to_numpy()
        sketches = np.full((len(rows), SKETCH), 2**64 - 1, dtype=np.uint64)
        for i, s in enumerate(rows["sketch"]):
            sketches[i, : len(s)] = np.asarray(s, dtype=np.int64).view(np.uint64)
        edges = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))
        found = [x for a, b in zip(edges, edges[1:]) if b - a > 1 for x in link(ids[a:b], sketches[a:b])]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64").drop_duplicates()

    for rows in batches:
        rows = rows if rest is None else pd.concat([rest, rows], ignore_index=True)
        if long_list is not None:  # its other rows are no longer here to compare with
            value, leader = long_list
            more = rows["value"].to_numpy() == value
            yield pd.DataFrame({"a": leader, "b": rows[more]["doc_id"]})
            rows = rows[~more]
            if not len(rows):
                continue
            long_list = None
        last = rows["value"].to_numpy() == rows["value"].iloc[-1] if len(rows) else np.zeros(0, bool)
        if last.sum() > 4 * BLOCK:  # a very long list: keep only its value and first document, to link the next rows to
            yield links(rows[~last])
            part = rows[last]
            long_list, rest = (part["value"].iloc[0], part["doc_id"].iloc[0]), None
            yield pd.DataFrame({"a": long_list[1], "b": part["doc_id"].iloc[1:]})
        else:
            yield links(rows[~last])
            rest = rows[last]
    if rest is not None:
        yield links(rest)


def _compare(flat: np.ndarray, counts: np.ndarray, ids: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect sets with 100 * intersection >= percent * union exactly as all such pairs do."""
    _, dense = np.unique(flat, return_inverse=True)
    ends = np.cumsum(counts)
    marked, found, left = np.zeros(dense.max() + 1, dtype=bool), [], np.argsort(ids, kind="stable")
    values = [dense[e - c : e] for e, c in zip(ends, counts)]

    def stacked(which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.concatenate([values[i] for i in which]), np.cumsum(counts[which]) - counts[which]

    while len(left) > 1:
        root, front, left = left[0], [left[0]], left[1:]
        joined, begins = stacked(left)
        while front and len(left):
            at = front.pop()
            marked[values[at]] = True
            common = np.add.reduceat(marked[joined], begins, dtype=np.int64)
            marked[values[at]] = False
            near = 100 * common >= percent * (counts[left] + counts[at] - common)
            if near.any():
                found += [(int(ids[root]), int(ids[i])) for i in left[near]]
                front += left[near].tolist()
                left = left[~near]
                if len(left):
                    joined, begins = stacked(left)
    return found


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents that are linked by similar sets of word shingles.

    Two documents are linked if 100 * intersection >= ``percent`` * union of
    their distinct ``words``-word shingles (A-Z lower-cased; a shorter text is
    one shingle). The steps:

    1. One hash function orders the shingles; a document's sketch is its 32
       smallest hashes. Equal sets continue as one.
    2. Inverted lists of the retained values propose links. Only the rarest
       values of a sketch are listed, as many as make two similar sketches
       meet in one of them; the sketch of the union then estimates the similarity.
       Links are kept as a forest, never as all pairs of a group. Of pairs
       right at ``percent``, one in ten million may not be proposed, down to 40
       percent; below that the loss grows.
    3. Inside each connected group of proposals the full sets are compared
       exactly. A task holds at most two blocks of documents; larger groups
       are compared block by block.

    Returns per document ``doc_id``, ``n_shingles``, ``component_id`` (smallest
    ``doc_id`` reachable over links) and ``kept``. A null or blank text has no
    shingles and no links; an empty table gives an empty result.
    """
    least = least_shared(percent)
    sketches = shingle_sketches(docs, words).checkpoint()
    sets = sketches.where("n_shingles > 0").groupBy("set_hash", "n_shingles", "sketch").agg(F.min("doc_id").alias("doc_id"))
    postings = sets.select("doc_id", F.explode("sketch").alias("value"))
    frequent = postings.groupBy("value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    size = F.least(F.col("n_shingles"), F.lit(SKETCH))
    listed = F.when(F.col("n_shingles") < SKETCH, size - F.ceil(size * percent / 100) + 1).otherwise(SKETCH - least + 1)
    rarest = (
        postings.join(frequent, "value")
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_list(F.struct("n", "value"))).alias("shared"))
        .join(sets.select("doc_id", "n_shingles", "sketch"), "doc_id")
        .withColumn("take", listed - (size - F.size("shared")))
        .where("take > 0")
        .select("doc_id", "sketch", F.explode(F.slice("shared", F.lit(1), F.col("take").cast("int"))).alias("s"))
        .select("doc_id", "sketch", F.col("s.value").alias("value"))
    )
    proposed = (
        rarest.repartition("value").sortWithinPartitions("value").mapInPandas(partial(_links_of_lists, least=least), "a long, b long").where("a <> b")
    )
    groups = connected_components(proposed)

    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    blocks = F.ceil(F.col("n") / BLOCK)
    members = (
        groups.join(sizes, "component")
        .withColumn("block", F.pmod(F.xxhash64("node"), blocks))
        .select("node", "component", "block", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"))
        .select("node", "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, grams, counts in _sets(batches, words):
            yield pa.RecordBatch.from_pydict({"node": ids, "shingles": lists(grams.view(np.int64), counts, pa.int64())})

    texts = docs.select(F.col("doc_id").cast("long"), "text").join(groups.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    compared = members.join(texts.mapInArrow(full_sets, "node long, shingles array<long>"), "node")

    def exact(group: pa.Table) -> pa.Table:
        column = group.column("shingles").combine_chunks()
        flat = column.flatten().to_numpy()
        counts = np.diff(column.offsets.to_numpy()).astype(np.int64)
        found = _compare(flat, counts, group.column("node").to_numpy(), percent)
        return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([x for _, x in found], pa.int64())})

    links = compared.groupBy("component", "low", "high").applyInArrow(exact, "a long, b long")
    linked = connected_components(links)
    classes = sets.join(linked, sets["doc_id"] == linked["node"], "left").select(
        "set_hash", "n_shingles", "sketch", F.coalesce("component", "doc_id").alias("component_id")
    )
    own = F.coalesce(F.col("component_id"), F.col("doc_id"))
    return (
        sketches.join(classes, ["set_hash", "n_shingles", "sketch"], "left")
        .select("doc_id", "n_shingles", own.alias("component_id"), (own == F.col("doc_id")).alias("kept"))
    )


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that stay: one document of each group, with all columns."""
    kept = near_duplicates(docs, words, percent).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")
