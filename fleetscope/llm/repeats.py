"""Records of keyed places in documents, brought together to find the keys that occur more than once.

A record says that some key (a hashed run of text) occurs at a place of a
document. Records travel packed, one row for many of them, grouped by a code
that depends on the key alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetscope.llm.arrays import lists

RECORDS = "code int, stretch long, records binary"
FOUND = "doc_id long, places array<int>, counts array<int>"

_PLACE = [("doc", "<i8"), ("place", "<i4"), ("count", "<i4")]
_KEYED = np.dtype([*_PLACE, ("high", "<u8"), ("low", "<u8")])
_PLACE = np.dtype(_PLACE)


def _packed(records: np.ndarray, edges: np.ndarray) -> pa.Array:
    """The records from each edge to the next as one value.

    A value has the first byte of all its records, then the second, and so on:
    the many bytes that hardly change stand together and compress well.
    """
    table = records.view(np.uint8).reshape(len(records), records.dtype.itemsize)
    return pa.array([table[a:b].T.tobytes() for a, b in zip(edges, np.append(edges[1:], len(records)))], pa.binary())


def _unpacked(group: pa.Table, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """All records of the rows of a group, and where each row's begin."""
    rows = [np.frombuffer(row, np.uint8).reshape(kind.itemsize, -1).T for row in group.column("records").to_pylist()]
    begins = np.cumsum([0] + [len(row) for row in rows[:-1]])
    return np.ascontiguousarray(np.concatenate(rows)).view(kind).ravel(), begins


def _runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order that sorts by the keys, the first most significant, and where each run of equal keys begins in it."""
    order = np.lexsort(keys[::-1])
    fresh = np.ones(len(order), dtype=bool)
    if len(order):
        fresh[1:] = np.any([k[order[1:]] != k[order[:-1]] for k in keys], axis=0)
    return order, np.flatnonzero(fresh)


def record_rows(
    docs: np.ndarray,
    places: np.ndarray,
    high: np.ndarray,
    low: np.ndarray,
    codes: np.ndarray,
    groups: int,
    earliest: int | None = None,
    bits: int = 64,
) -> pa.RecordBatch:
    """Rows with the records of one stretch of text; ``codes`` (below ``groups``) must follow from the keys.

    A key that occurs several times here is sent once with its count, and the
    other places are known to repeat: they travel apart, under a negative code
    of this stretch. So a key that fills the table costs one record per
    stretch of text in its group. A stretch is named by its first document.

    With ``earliest`` only places in documents after the key's first document
    are known, and they are sent with that number as their count.

    ``bits`` of ``high`` are sent. Fewer than all will do where a group only
    proposes what is compared in full later: no equal keys are told apart.
    """
    stretch = int(docs[0]) if len(docs) else 0
    by_doc = np.argsort(docs, kind="stable")
    docs, places, high, low = docs[by_doc], places[by_doc], high[by_doc], low[by_doc]
    codes = codes[by_doc].astype(np.int16 if groups < 1 << 15 else np.int64)
    order, begins = _runs(high, low)
    counts = np.diff(np.append(begins, len(order)))
    weights, known = np.empty(len(order), dtype=np.int32), np.ones(len(order), dtype=bool)
    weights[order] = np.repeat(counts, counts)
    known[order[begins]] = False
    if earliest is not None:
        known[order] = docs[order] != np.repeat(docs[order[begins]], counts)
        weights = np.where(known, earliest, 1)
    codes[known] = -1 - stretch % groups
    order = np.argsort(codes, kind="stable")
    weights, codes = weights[order], codes[order]
    records = np.zeros(len(order), dtype=_KEYED)
    records["doc"], records["place"], records["count"] = docs[order], places[order], weights
    records["high"], records["low"] = np.where(codes >= 0, high[order] >> np.uint64(64 - bits), 0), np.where(codes >= 0, low[order], 0)
    edges = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])) if len(codes) else np.zeros(0, np.int64)
    named = pa.array(np.full(len(edges), stretch), pa.int64())
    return pa.RecordBatch.from_pydict({"code": pa.array(codes[edges], pa.int32()), "stretch": named, "records": _packed(records, edges)})


def equal_keys(high: np.ndarray, low: np.ndarray, weights: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """How often each record's key occurs in its group."""
    order, begins = _runs(high, low)
    out = np.zeros(len(order), dtype=np.int64)
    if len(order):
        out[order] = np.repeat(np.add.reduceat(weights[order], begins), np.diff(np.append(begins, len(order))))
    return out


def repeated_places(records: DataFrame, count: Callable[..., np.ndarray] = equal_keys) -> DataFrame:
    """Per document, the places whose key occurs more than once, and how often.

    A group answers every stretch of text that sent it records with at most one
    row, so it never writes more rows than it received.
    """

    def meet(group: pa.Table) -> pa.Table:
        found, begins = _unpacked(group, _KEYED)
        counts = found["count"].astype(np.int64)
        if group.column("code")[0].as_py() >= 0:
            counts = count(found["high"], found["low"], counts, found["doc"])
        kept = np.flatnonzero(counts > 1)
        places = np.empty(len(kept), dtype=_PLACE)
        places["doc"], places["place"], places["count"] = found["doc"][kept], found["place"][kept], np.minimum(counts[kept], 2**31 - 1)
        row = np.searchsorted(begins, kept, side="right") - 1
        edges = np.flatnonzero(np.append(True, row[1:] != row[:-1])) if len(row) else np.zeros(0, np.int64)
        return pa.table({"stretch": group.column("stretch").take(pa.array(row[edges])), "records": _packed(places, edges)})

    def by_document(group: pa.Table) -> pa.Table:
        found, _ = _unpacked(group, _PLACE)
        found = found[np.argsort(found["doc"], kind="stable")]
        owners, sizes = np.unique(found["doc"], return_counts=True)
        return pa.table(
            {
                "doc_id": pa.array(owners, pa.int64()),
                "places": lists(np.ascontiguousarray(found["place"]), sizes, pa.int32()),
                "counts": lists(np.ascontiguousarray(found["count"]), sizes, pa.int32()),
            }
        )

    found = records.groupBy("code").applyInArrow(meet, "stretch long, records binary")
    return found.groupBy("stretch").applyInArrow(by_document, FOUND)


def per_text(column: pa.Array, first: int, last: int, bounds: np.ndarray) -> np.ndarray:
    """Places of texts ``first`` to ``last`` as positions in their joined symbols; ``bounds`` has where each text begins."""
    part = column.slice(first, last - first)
    counts = part.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    return part.flatten().to_numpy() + np.repeat(bounds[: last - first], counts)


def batches_of(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
