"""Near-duplicate documents by SimHash fingerprints, with a covering family of bit masks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from fleetscope.llm.arrays import whole_runs
from fleetscope.llm.components import connected_components

#: Fingerprints of a bucket that are compared at once; larger buckets are split by further masks.
BUCKET = 4096

_WHITE = bytes([0x20, *range(0x09, 0x0E)])
_SPACED = bytes(0x20 if b in _WHITE else b for b in range(256))


def _fingerprint(text: bytes, words: int) -> int:
    """Bit i is set if it is set in over half of the hashes of the text's shingles; 0 without words."""
    own = np.frombuffer(text.lower().translate(_SPACED), np.uint8)
    space = own == 0x20
    own = own[~space | np.append(False, ~space[:-1])] if len(own) else own
    joined = own.tobytes().rstrip(b" ")
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 0x20)
    span = min(words, len(gaps) + 1)
    starts, ends = np.append(0, gaps + 1)[: len(gaps) + 2 - span], np.append(gaps, len(joined))[span - 1 :]
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(starts), 1 << 16):
        part = zip(starts[at : at + (1 << 16)].tolist(), ends[at : at + (1 << 16)].tolist())
        hashes = b"".join([xxh64_digest(joined[a:b], 42) for a, b in part])
        counts += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(starts)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``doc_id`` and ``bits``, the 64-bit SimHash of all ``words``-word shingles, repeats included.

    A-Z is lower-cased, words are runs without ASCII white space and a shingle
    joins them by one space; a shorter text is one shingle. A null or blank
    text has fingerprint 0.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [_fingerprint(text.as_buffer().to_pybytes() if text.is_valid else b"", words) for text in batch.column("text")]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "bits": pa.array(bits, pa.int64())})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(hashed, "doc_id long, bits long")


def covering_masks(positions: list[int], radius: int) -> list[int]:
    """Masks over the given bit positions, one of which hides any ``radius`` of them together.

    Every position gets a non-zero vector of ``radius + 1`` bits, and each
    non-zero vector v makes a mask of the positions whose vector has an odd
    product with v. For any ``radius`` positions some v is orthogonal to all
    their vectors, so values that differ nowhere else agree under its mask.
    """
    vectors = range(1, 2 ** (radius + 1))
    own = {p: vectors[i % len(vectors)] for i, p in enumerate(positions)}
    return [sum(1 << p for p in positions if (own[p] & v).bit_count() % 2) for v in vectors]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _linked(bits: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links that connect the values of a bucket exactly as all pairs within the radius do; fewer than it has values."""
    left = np.unique(bits)
    while len(left) > 1:
        front, left = [left[0]], left[1:]
        while front and len(left):
            at = front.pop()
            near = np.bitwise_count(left ^ at) <= radius
            if near.any():
                yield from ((int(at), int(x)) for x in left[near])
                front += list(left[near])
                left = left[~near]


def fingerprint_links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links ``a``, ``b`` between distinct values of ``bits``, whose components are those of all pairs within ``radius`` bits.

    Each value goes to one bucket per covering mask. A bucket of over
    ``BUCKET`` values is split by covering masks of the bits that its own mask
    leaves free, so no link is lost. After that split the values of a bucket
    agree in all but about 16 bits, which bounds its size whatever the data.
    """
    masks = covering_masks(list(range(64)), radius)
    placed = prints.select("bits", F.posexplode(F.array(*[F.lit(_signed(m)) for m in masks])).alias("mask", "under")).select(
        "bits", "mask", F.xxhash64("mask", F.col("bits").bitwiseAND(F.col("under"))).alias("bucket")
    )
    sizes = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    finer = [
        (i, _signed(m | s)) for i, m in enumerate(masks) for s in covering_masks([p for p in range(64) if not m >> p & 1], radius)
    ]
    splits = F.broadcast(prints.sparkSession.createDataFrame(finer, "large int, finer long"))
    part = F.xxhash64("mask", "finer", F.col("bits").bitwiseAND(F.col("finer")))
    split = (F.col("mask") == F.col("large")) & (F.col("n") > BUCKET)
    buckets = placed.join(sizes, "bucket").join(splits, split, "left").select("bits", F.when(F.col("finer").isNull(), F.col("bucket")).otherwise(part).alias("bucket"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, edges in whole_runs(batches, "bucket"):
            bits = rows.column("bits").to_numpy()
            found = [x for a, b in zip(edges, edges[1:]) if b - a > 1 for x in _linked(bits[a:b], radius)]
            yield pa.RecordBatch.from_pydict({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return buckets.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(compare, "a long, b long")


def simhash_duplicates(docs: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """Groups of documents linked by fingerprints that differ in at most ``radius`` bits.

    Equal fingerprints continue as one, so copies cost one row however many
    there are. Returns one row per input row: ``doc_id``, ``fingerprint`` (16
    hex digits) and ``component_id`` (smallest ``doc_id`` reachable over links,
    its own included). Rows without ``doc_id`` link others and get their
    group's id, null if no member has one. Null and blank texts share
    fingerprint 0 and link like others; an empty table gives an empty result.
    """
    prints = fingerprints(docs, words).checkpoint()
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("least"))
    components = connected_components(fingerprint_links(distinct, radius))
    classes = distinct.join(components.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "least", F.coalesce("component", "bits").alias("class")
    )
    smallest = classes.groupBy("class").agg(F.min("least").alias("component_id"))
    members = classes.join(smallest, "class").select("bits", "component_id")
    return prints.join(members, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
