"""Removal of word passages that occur more than once, found in suffix trees that are split by prefixes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm import repeats
from fleetscope.llm.arrays import chunks, mixed, run_hashes, text_bytes, word_hashes, word_spans

#: Suffixes that a prefix may begin before it is lengthened: what one subtree holds in memory, about 24 bytes each.
SUBTREE = 4_000_000
#: Prefixes are counted in this many classes.
CLASSES = 1 << 16


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and where each text's words begin (and the last ends)."""
    starts, ends = word_spans(data, bounds)
    return word_hashes(data, starts, ends), np.searchsorted(starts, bounds)


def _anchors(words: np.ndarray, begins: np.ndarray, length: int, sizes: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(window starts inside one text, the place of the least short run in each window, hashes of the short runs)."""
    runs = run_hashes(words, sizes[0])
    if len(words) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), runs
    text = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    starts = np.flatnonzero(text[: len(text) - length + 1] == text[length - 1 :])
    least = np.lib.stride_tricks.sliding_window_view(runs, length - sizes[0] + 1).argmin(axis=1)
    return starts, starts + least[starts], runs


def _symbols(words: np.ndarray, starts: np.ndarray, parts: tuple[int, ...]) -> list[np.ndarray]:
    """The symbols of the suffixes that begin at ``starts``."""
    return [run_hashes(words, size)[starts + at] for size, at in zip(parts, np.cumsum((0, *parts)))]


def _prefixes(symbols: list[np.ndarray]) -> list[np.ndarray]:
    """Hashes of the prefixes of one, two and three symbols."""
    two = mixed(symbols[0] + (symbols[1] >> np.uint64(32)))
    return [symbols[0], two, mixed(two + (symbols[2] >> np.uint64(32)))]


def _frequent_prefixes(texts: DataFrame, length: int, parts: tuple[int, ...]) -> np.ndarray:
    """Classes of prefixes, of one and of two symbols, in which more than ``SUBTREE`` suffixes begin.

    All texts are counted. At most two numbers per class reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * CLASSES, dtype=np.int64)
        for batch in batches:
            data, bounds = text_bytes(batch.column("text"))
            for a, b in chunks(bounds):
                words, begins = _words(data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a])
                if len(words) >= length:
                    text = np.repeat(np.arange(b - a), np.diff(begins))
                    starts = np.flatnonzero(text[: len(text) - length + 1] == text[length - 1 :])
                    for own, prefix in zip((counts[:CLASSES], counts[CLASSES:]), _prefixes(_symbols(words, starts, parts))):
                        own += np.bincount((prefix % np.uint64(CLASSES)).astype(np.int64), minlength=CLASSES)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"class": pa.array(held, pa.int32()), "n": pa.array(counts[held])})

    totals = texts.select("text").mapInArrow(count, "class int, n long").groupBy("class").agg(F.sum("n").alias("n"))
    found = np.zeros(2 * CLASSES, dtype=bool)
    found[[r["class"] for r in totals.where(F.col("n") > SUBTREE).collect()]] = True
    return found.reshape(2, CLASSES)


def _deep_nodes(first: np.ndarray, rest: np.ndarray, weights: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """How many suffixes share all symbols with each one, from the depths between neighbouring leaves of a subtree."""
    leaves = np.lexsort((rest, first))
    first, rest = first[leaves], rest[leaves]
    depth = np.zeros(len(leaves), dtype=np.int8)
    depth[1:] = first[1:] == first[:-1]
    depth[1:] += (depth[1:] == 1) & (rest[1:] >> np.uint64(32) == rest[:-1] >> np.uint64(32))
    depth[1:] += (depth[1:] == 2) & (rest[1:] == rest[:-1])
    nodes = np.flatnonzero(depth < 3)
    out = np.zeros(len(leaves), dtype=np.int64)
    if len(leaves):
        out[leaves] = np.repeat(np.add.reduceat(weights[leaves], nodes), np.diff(np.append(nodes, len(leaves))))
    return out


def repeated_windows(docs: DataFrame, length: int = 35) -> DataFrame:
    """``doc_id``, ``places``: starts of the ``length``-word windows that occur more than once.

    A suffix is the text from some word on. Below ``length`` words the tree
    decides nothing, so a suffix ends there and is written as three symbols,
    each the hash of a third of its words.

    1. Every window has an anchor, its run of ``length // 3`` words with the
       least hash. Equal windows have equal anchors, so the suffix of a window
       whose anchor occurs once is a leaf of its own and is left out.
    2. The tree is split into subtrees by prefixes of one symbol. A prefix that
       too many suffixes share is lengthened to two or all three symbols.
    3. A subtree is its sorted suffixes and the depths that neighbours share;
       the leaves below its nodes of full depth are the repeated windows.
    """
    parts = (length // 3, length // 3, length - 2 * (length // 3))
    groups = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    lengthened = _frequent_prefixes(texts, length, parts)

    def anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column("text"))
            ids = batch.column("doc_id").to_numpy()
            for a, b in chunks(bounds):
                words, begins = _words(data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a])
                _, at, runs = _anchors(words, begins, length, parts)
                at = np.unique(at)
                owner = np.searchsorted(begins, at, side="right") - 1
                keys = runs[at]
                yield repeats.record_rows(
                    ids[a:b][owner], at - begins[owner], keys, np.zeros_like(keys), keys % np.uint64(groups), groups, bits=32
                )

    anchors = repeats.repeated_places(texts.mapInArrow(anchor_rows, repeats.RECORDS))

    def suffix_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("places").is_valid())
            data, bounds = text_bytes(batch.column("text"))
            ids = batch.column("doc_id").to_numpy()
            for a, b in chunks(bounds):
                words, begins = _words(data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a])
                starts, at, _ = _anchors(words, begins, length, parts)
                repeated = np.zeros(len(words) + 1, dtype=bool)
                repeated[repeats.per_text(batch.column("places"), a, b, begins)] = True
                starts = starts[repeated[at]]
                symbols = _symbols(words, starts, parts)
                one, two, three = _prefixes(symbols)
                long = [classes[(p % np.uint64(CLASSES)).astype(np.int64)] for classes, p in zip(lengthened, (one, two))]
                prefix = np.where(long[0], np.where(long[1], three, two), one)
                low = (symbols[1] & np.uint64(0xFFFFFFFF00000000)) | (symbols[2] >> np.uint64(32))
                owner = np.searchsorted(begins, starts, side="right") - 1
                codes = mixed(prefix) % np.uint64(groups)
                yield repeats.record_rows(ids[a:b][owner], starts - begins[owner], symbols[0], low, codes, groups)

    # a left join, as later for the result, so that both read the same shuffled texts
    suffixes = texts.join(anchors, "doc_id", "left").mapInArrow(suffix_rows, repeats.RECORDS)
    return repeats.repeated_places(suffixes, _deep_nodes)


def remove_repeated_passages(docs: DataFrame, length: int = 35) -> DataFrame:
    """Drop every word that lies in a ``length``-word window which occurs again anywhere.

    Words are runs of characters other than ASCII white space. All places of a
    repeated window go, the first included, and windows are judged on the
    input. Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text`` (kept
    words joined by one space). A null or blank text has no words and becomes
    empty; an empty table gives an empty result.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in repeats.batches_of(batches):
            kept, total, removed = [], [], []
            texts = batch.column("text").cast(pa.large_binary()).to_pylist()
            for text, places in zip(texts, batch.column("places")):
                words = (text or b"").split()
                total.append(len(words))
                if places.is_valid:
                    change = np.zeros(len(words) + 1, dtype=np.int64)
                    starts = np.unique(places.values.to_numpy())
                    change[starts] += 1
                    change[starts + length] -= 1
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_words": pa.array(total, pa.int64()),
                    "n_removed": pa.array(removed, pa.int64()),
                    "text": pa.array(kept, pa.binary()).cast(pa.string()),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    found = repeated_windows(docs, length).select("doc_id", "places")
    return texts.join(found, "doc_id", "left").mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string")
