"""Removal of byte strings that an earlier document has, found by merging Burrows-Wheeler transforms."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm import repeats
from fleetscope.llm.arrays import chunks, lists, mixed, run_hashes, span_hashes, spread, text_bytes

#: Characters of a shard, whose transform is sorted on its own.
SHARD = 1 << 16
#: Rounds of the merge after which rows that stand alone are left out.
ALONE_ROUNDS = 4
#: What is known of an anchor's surroundings: an earlier document has all of them, or some may have a part.
WHOLE, PART = 3, 2


def _anchors(data: np.ndarray, bounds: np.ndarray, length: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the least run of ``size`` bytes in each window of ``length``, and the hashes of all runs."""
    runs = run_hashes(data.astype(np.uint64) + np.uint64(1), size)
    if len(data) < length:
        return np.zeros(0, np.int64), runs
    bits = np.uint64(max(20, len(runs).bit_length()))
    least = (runs >> bits << bits) | np.arange(len(runs), dtype=np.uint64)
    width, have = length - size + 1, 1
    while have < width:
        step = min(have, width - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    whole = text[: len(text) - length + 1] == text[length - 1 :]
    at = least[whole] & ((np.uint64(1) << bits) - np.uint64(1))
    # the least run never moves back from one window to the next
    return at[np.append(True, at[1:] != at[:-1])[: len(at)]].astype(np.int64), runs


def shard_transform(text: np.ndarray, before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Burrows-Wheeler transform of a shard of strings that are read in circles.

    ``before`` and ``after`` have each place's neighbours. Returns the places in
    suffix order, the symbol before each, and the row of the suffix that begins there.
    """
    key, step, known = text.astype(np.uint64), after, 1
    while known < 8:
        key, step, known = (key << np.uint64(8 * known)) | key[step], step[step], 2 * known
    _, rank = np.unique(key, return_inverse=True)
    while known < 64 and (bits := int(rank.max()).bit_length()) and rank.max() + 1 < len(rank):
        key, at, fitting = rank, step, min(63 // bits, -(-64 // known))
        for _ in range(fitting - 1):
            key, at = (key << bits) | rank[at], step[at]
        _, rank = np.unique(key, return_inverse=True)
        step, known = at, known * fitting
    order = np.argsort(rank, kind="stable").astype(np.int32)
    row = np.empty(len(order), dtype=np.int32)
    row[order] = np.arange(len(order), dtype=np.int32)
    return order, text[before[order]], row[before[order]]


def merge_transforms(shards: list[tuple[np.ndarray, np.ndarray]], rows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave rows of shard transforms by the ``length`` symbols before their suffixes.

    Each shard gives its symbols and the row of the suffix one symbol longer.
    A round deals the rows out by the two symbols before them, in their present
    order, and steps to the longer suffixes. After h rounds these stand in the
    order of their first 2 * h symbols, those that agree in them together. No
    suffix is compared. A row that stands alone will never agree with another
    one, so it is left out.
    Returns the rows reached, in order, and the number of each row's interval,
    whose suffixes share ``length`` symbols.
    """
    starts = np.cumsum([0, *(len(symbols) for symbols, _ in shards)])
    symbols = np.concatenate([s for s, _ in shards])
    longer = np.concatenate([rows + np.int32(start) for (_, rows), start in zip(shards, starts)])
    interval = np.zeros(len(rows), dtype=np.int32)
    pairs, longer_by_two = symbols | (symbols[longer].astype(np.uint16) << 8), longer[longer]
    rounds = [(symbols, longer)] * (length % 2) + [(pairs, longer_by_two)] * (length // 2)
    for done, (symbols, longer) in enumerate(rounds, 1):
        own = symbols[rows]
        dealt = np.argsort(own, kind="stable")
        own, interval = own[dealt], interval[dealt]
        fresh = np.ones(len(rows) + 1, dtype=bool)
        fresh[1:-1] = (own[1:] != own[:-1]) | (interval[1:] != interval[:-1])
        rows, interval = longer[rows[dealt]], np.cumsum(fresh[:-1], dtype=np.int32)
        if done % ALONE_ROUNDS == 0:
            shared = ~(fresh[:-1] & fresh[1:])
            rows, interval = rows[shared], interval[shared]
    return rows, interval


def earliest_documents(text: np.ndarray, sizes: np.ndarray, docs: np.ndarray, length: int) -> np.ndarray:
    """For each place, the least document among the strings that have the same ``length`` bytes somewhere.

    ``text`` holds the strings one after another, each ending in a 0 of its
    own. Places without ``length`` bytes before that, and those whose bytes
    occur once, may get the greatest number.
    """
    ends = np.cumsum(sizes)
    begins = ends - sizes
    before, after = np.arange(len(text)) - 1, np.arange(len(text)) + 1
    before[begins], after[ends - 1] = ends - 1, begins
    cuts = np.unique(np.append(np.searchsorted(ends, np.arange(0, len(text), SHARD), side="left"), len(sizes)))
    shards, places = [], []
    for a, b in zip(cuts, cuts[1:]):
        at, stop = begins[a], ends[b - 1]
        order, symbols, rows = shard_transform(text[at:stop], before[at:stop] - at, after[at:stop] - at)
        shards.append((symbols, rows))
        places.append(order + at)
    place = np.concatenate(places)
    # only suffixes with ``length`` symbols before them in their string lead to a whole one
    rows, interval = merge_transforms(shards, np.flatnonzero(spread(sizes)[place] >= length).astype(np.int32), length)
    out = np.full(len(text), np.iinfo(np.int64).max)
    if len(rows):
        place = place[rows]
        edges = np.flatnonzero(np.append(True, interval[1:] != interval[:-1]))
        least = np.minimum.reduceat(np.repeat(docs, sizes)[place], edges)
        out[place] = np.repeat(least, np.diff(np.append(edges, len(interval))))
    return out


def _extended(data: np.ndarray, begins: np.ndarray, sizes: np.ndarray, anchors: np.ndarray, size: int, more: int) -> np.ndarray:
    """Which strings agree with another one in their anchor and ``more`` bytes on one side of it.

    A string that two surroundings share has at least ``more`` bytes on one
    side of the anchor, so the others cannot share one.
    """
    codes = mixed(data.astype(np.uint64) + np.uint64(1))
    found = np.zeros(len(begins), dtype=bool)
    for first, last in ((anchors - more, anchors + size), (anchors, anchors + size + more)):
        whole = np.flatnonzero((first >= begins) & (last <= begins + sizes))
        _, kind, counts = np.unique(span_hashes(codes, first[whole], last[whole]), return_inverse=True, return_counts=True)
        found[whole] |= counts[kind] > 1
    return found


def _surroundings(high: np.ndarray, low: np.ndarray, weights: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """WHOLE where an earlier document has the same surroundings, PART where others share only the anchor, else 0."""
    order = np.lexsort((docs, low, high))
    high, low, docs = high[order], low[order], docs[order]
    anchor = np.ones(len(order), dtype=bool)
    anchor[1:] = high[1:] != high[:-1]
    context = anchor.copy()
    context[1:] |= low[1:] != low[:-1]
    begins = np.flatnonzero(context)
    first = np.repeat(docs[begins], np.diff(np.append(begins, len(order))))
    kinds = np.bincount(np.cumsum(anchor) - 1, weights=context)[np.cumsum(anchor) - 1]
    out = np.empty(len(order), dtype=np.int64)
    out[order] = np.where(docs > first, WHOLE, np.where(kinds > 1, PART, 0))
    return out


def remove_earlier_strings(docs: DataFrame, length: int = 50) -> DataFrame:
    """Drop every byte covered by a ``length``-byte string that a document with a smaller ``doc_id`` has too.

    Texts are UTF-8 bytes, matches stay inside one document, and strings are
    judged on the input. Every string of ``length`` bytes has an anchor, its
    run of ``2 * length // 5`` bytes with the least hash, so equal strings meet at
    equal anchors:

    1. Anchors that occur once are left aside.
    2. The bytes around an anchor that lie in any string with it are its
       surroundings. Copies of the same surroundings are combined.
    3. Surroundings that differ but agree beyond the anchor are compared by merging
       their Burrows-Wheeler transforms: the merged order has an interval for
       each repeated string, and the least document of the interval decides.
       A shared string has half of its other bytes on one side of the anchor, so
       surroundings are grouped by the anchor with those on its left, and again
       with those on its right: a frequent anchor alone brings nothing together.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept`` (the other bytes). A null text is empty; an empty table
    gives an empty result.
    """
    size = 2 * length // 5
    reach = length - size
    half = reach // 2
    groups = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("long"), "text")

    def anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column("text"))
            ids = batch.column("doc_id").to_numpy()
            for a, b in chunks(bounds):
                limits = bounds[a : b + 1] - bounds[a]
                at, runs = _anchors(data[bounds[a] : bounds[b]], limits, length, size)
                owner = np.searchsorted(limits, at, side="right") - 1
                keys = runs[at]
                codes = keys % np.uint64(groups)
                yield repeats.record_rows(ids[a:b][owner], at - limits[owner], keys, np.zeros_like(keys), codes, groups, bits=32)

    def known_places(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Per stretch of text: bytes, document ids, limits, document, place and count of each found anchor."""
        for batch in batches:
            batch = batch.filter(batch.column("places").is_valid())
            data, bounds = text_bytes(batch.column("text"))
            ids = batch.column("doc_id").to_numpy()
            for a, b in chunks(bounds):
                limits = bounds[a : b + 1] - bounds[a]
                at = repeats.per_text(batch.column("places"), a, b, limits)
                counts = batch.column("counts").slice(a, b - a).flatten().to_numpy()
                yield data[bounds[a] : bounds[b]], ids[a:b], limits, np.searchsorted(limits, at, side="right") - 1, at, counts

    def surrounding_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data, ids, limits, owner, at, _ in known_places(batches):
            codes = mixed(data.astype(np.uint64) + np.uint64(1))
            high = span_hashes(codes, at, at + size)
            first, last = np.maximum(limits[owner], at - reach), np.minimum(limits[owner + 1], at + size + reach)
            low = mixed(span_hashes(codes, first, last) + (at - first).astype(np.uint64))
            yield repeats.record_rows(ids[owner], at - limits[owner], high, low, high % np.uint64(groups), groups, WHOLE, bits=32)

    def string_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data, ids, limits, owner, at, counts in known_places(batches):
            part = counts == PART
            owner, at = owner[part], at[part]
            codes = mixed(data.astype(np.uint64) + np.uint64(1))
            left = np.flatnonzero(at - half >= limits[owner])
            right = np.flatnonzero(at + length - half <= limits[owner + 1])
            keys = [span_hashes(codes, at[left] - half, at[left] + size), span_hashes(codes, at[right], at[right] + length - half)]
            code = (np.concatenate(keys) % np.uint64(16 * groups)).astype(np.int64)
            order = np.argsort(code, kind="stable")
            is_left, of = order < len(left), np.concatenate([left, right])[order]
            owner, at, code = owner[of], at[of], code[order]
            first = np.maximum(limits[owner], at - np.where(is_left, reach, half))
            last = np.minimum(limits[owner + 1], at + np.where(is_left, length - half, length))
            edges = np.flatnonzero(np.append(True, code[1:] != code[:-1])) if len(code) else np.zeros(0, np.int64)
            rows = np.diff(np.append(edges, len(code)))
            sizes = last - first
            flat = data[np.repeat(first, sizes) + spread(sizes)].tobytes()
            stops = np.concatenate([[0], np.cumsum(sizes)])[np.append(edges, len(code))]
            yield pa.RecordBatch.from_pydict(
                {
                    "code": pa.array(code[edges], pa.int32()),
                    "docs": lists(ids[owner], rows, pa.int64()),
                    "places": lists((first - limits[owner]).astype(np.int32), rows, pa.int32()),
                    "sizes": lists(sizes.astype(np.int32), rows, pa.int32()),
                    "anchors": lists((at - first).astype(np.int32), rows, pa.int32()),
                    "strings": pa.array([flat[x:y] for x, y in zip(stops, stops[1:])], pa.binary()),
                }
            )

    def compare(group: pa.Table) -> pa.Table:
        columns = ("docs", "places", "sizes", "anchors")
        docs_, places, sizes, anchors = (group.column(c).combine_chunks().flatten().to_numpy() for c in columns)
        data = np.frombuffer(b"".join(group.column("strings").to_pylist()), np.uint8)
        sizes = sizes.astype(np.int64)
        begins = np.cumsum(sizes) - sizes
        kept = _extended(data, begins, sizes, begins + anchors, size, half)
        if not kept.any():
            return pa.table({"doc_id": pa.array([], pa.int64()), "starts": pa.array([], pa.list_(pa.int32()))})
        data, docs_, places, sizes = data[np.repeat(kept, sizes)], docs_[kept], places[kept], sizes[kept]
        text = np.zeros(len(data) + len(sizes), dtype=np.uint8)
        ended = np.ones(len(text), dtype=bool)
        ended[np.cumsum(sizes + 1) - 1] = False
        text[ended] = data
        least = earliest_documents(text, sizes + 1, docs_, length)
        owner = np.repeat(np.arange(len(sizes)), sizes + 1)
        hit = np.flatnonzero(least < docs_[owner])
        place = places[owner[hit]] + spread(sizes + 1)[hit]
        order = np.lexsort((place, docs_[owner[hit]]))
        owners, counts = np.unique(docs_[owner[hit]], return_counts=True)
        return pa.table({"doc_id": pa.array(owners, pa.int64()), "starts": lists(place[order].astype(np.int32), counts, pa.int32())})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in repeats.batches_of(batches):
            kept, removed, spans = [], [], []
            raw = [t or b"" for t in batch.column("text").cast(pa.large_binary()).to_pylist()]
            for i, text in enumerate(raw):
                change = np.zeros(len(text) + 1, dtype=np.int64)
                if (places := batch.column("places")[i]).is_valid:
                    at = places.values.to_numpy()[batch.column("counts")[i].values.to_numpy() == WHOLE].astype(np.int64)
                    first, last = np.maximum(0, at - reach), np.minimum(len(text), at + size + reach)
                    np.add.at(change, first, 1)
                    np.add.at(change, last, -1)
                if (starts := batch.column("starts")[i]).is_valid:
                    at = np.unique(starts.values.to_numpy())
                    change[at] += 1
                    change[at + length] -= 1
                gone = np.cumsum(change[:-1]) > 0
                removed.append(int(gone.sum()))
                spans.append(int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()))
                kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes() if removed[-1] else text)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_bytes": pa.array(map(len, raw), pa.int64()),
                    "n_removed": pa.array(removed, pa.int64()),
                    "n_spans": pa.array(spans, pa.int64()),
                    "kept": pa.array(kept, pa.binary()),
                }
            )

    anchors = repeats.repeated_places(texts.mapInArrow(anchor_rows, repeats.RECORDS))
    surroundings = repeats.repeated_places(
        texts.join(anchors, "doc_id", "left").mapInArrow(surrounding_rows, repeats.RECORDS), _surroundings
    )
    strings = texts.join(surroundings, "doc_id", "left").mapInArrow(
        string_rows, "code int, docs array<long>, places array<int>, sizes array<int>, anchors array<int>, strings binary"
    )
    found = strings.groupBy("code").applyInArrow(compare, "doc_id long, starts array<int>")
    starts = found.groupBy("doc_id").agg(F.flatten(F.collect_list("starts")).alias("starts"))
    return (
        texts.join(surroundings, "doc_id", "left")
        .join(starts, "doc_id", "left")
        .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    )
