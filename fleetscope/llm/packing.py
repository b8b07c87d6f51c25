"""Packing of tokenised documents into sequences of fixed capacity."""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.llm.arrays import chunks, lists, spread, text_bytes
from fleetscope.session import shared_root

#: Words whose ids a Python worker keeps between batches, about 200 bytes each.
KEPT_WORDS = 800_000
#: Bytes of text encoded at a time; a word that repeats among them is looked up once.
ENCODED_BYTES = 8 << 20


def _word_encoder(tokenizer):
    """Function from Arrow texts to (ids, ids per text).

    The tokenizer must ignore case and split at white space and between letters
    and punctuation before it merges, so that a text's ids are those of its
    words, and a word's those of its lower-case form and a full stop or comma
    after it. Each distinct form is then encoded once. Words of ASCII letters
    must reach the tokenizer's model as they are, and are handed to it directly.
    """
    pieces_of = tokenizer.model.tokenize
    known: dict[str, bytes] = {}

    def encode_new(words: list[str]) -> None:
        known.update((w, array("I", [p.id for p in pieces_of(w)]).tobytes()) for w in words if w.isascii() and w.isalpha())
        others = [w for w in words if w not in known]
        for at in range(0, len(others), 20_000):
            part = others[at : at + 20_000]
            encoded = tokenizer.encode_batch_fast(part, add_special_tokens=False)
            known.update((w, array("I", e.ids).tobytes()) for w, e in zip(part, encoded))

    encode_new([".", ","])
    marks = dict(known)

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        split = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        # the last character is judged in lower case: that of a dotted capital I is a combining dot, which stays with the mark
        ends = [w[-1] if w[-1:] in marks and w[-2:-1].lower()[-1:].isalpha() else "" for w in words]
        words = [w[:-1] if end else w for w, end in zip(words, ends)]
        words = [w if "\u03a3" in w else w.lower() for w in words]  # a capital sigma's lower case depends on its place
        if len(known) > KEPT_WORDS:
            known.clear()
            known.update(marks)
        encode_new(list({w for w in words if w not in known}))
        ids = [known[w] + marks[end] if end else known[w] for w, end in zip(words, ends)]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat, begins = np.frombuffer(b"".join(ids), np.uint32), np.cumsum(sizes) - sizes
        codes = coded.indices.to_numpy()
        counts = sizes[codes]
        stops = np.concatenate([[0], np.cumsum(counts)])
        bounds = split.offsets.to_numpy() - split.offsets[0].as_py()
        at = np.repeat(begins[codes] - stops[:-1], counts)
        at += np.arange(len(at))
        return flat[at], np.diff(stops[bounds])

    return encode


def token_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0, with_ids: bool = True
) -> DataFrame:
    """Tokenise whole texts, end each with ``end_id`` and cut those over ``capacity`` into pieces.

    ``tokenizer_file`` is a ``tokenizers`` JSON file whose pre-tokenizer splits
    at white space. Returns ``doc_id``, ``piece`` (from 0), ``start`` (the
    document's ids before it), ``length``, ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit numbers) and, if asked for, ``ids``. A null
    or empty text is one piece that holds ``end_id`` alone.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        encode = _word_encoder(Tokenizer.from_str(definition.value))
        for whole in batches:
            _, bounds = text_bytes(whole.column(1))
            for a, b in chunks(bounds, ENCODED_BYTES, texts=whole.num_rows):
                batch = whole.slice(a, b - a)
                ids, sizes = encode(batch.column(1))
                ends = np.cumsum(sizes + 1)
                out = np.full(ends[-1], end_id, dtype="<u4")
                mine = np.ones(len(out), dtype=bool)
                mine[ends - 1] = False
                out[mine] = ids
                pieces = -(-(sizes + 1) // capacity)
                piece = spread(pieces)
                start = piece * capacity
                length = np.minimum(capacity, np.repeat(sizes + 1, pieces) - start)
                stops = np.cumsum(length)
                crc = [zlib.crc32(out[x:y]) for x, y in zip(stops - length, stops)]
                rows = {
                    "doc_id": batch.column(0).take(pa.array(np.repeat(np.arange(len(sizes)), pieces))),
                    "piece": pa.array(piece, pa.int32()),
                    "start": pa.array(start, pa.int64()),
                    "length": pa.array(length, pa.int64()),
                    "ids_crc32": pa.array(crc, pa.int64()),
                }
                if with_ids:
                    rows["ids"] = lists(out.astype(np.int32), length, pa.int32())
                yield pa.RecordBatch.from_pydict(rows)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def fullest_fill(counts: np.ndarray, room: int) -> dict[int, int]:
    """How many of each length fill ``room`` best; ``counts[n]`` pieces of length n are left.

    Bit s of a bitset says that some choice sums to s. Lengths enter in powers
    of two of their count, each step a shift of the bitset, and the steps are
    walked back from the highest sum.
    """
    reach, limit, steps = 1, (1 << (room + 1)) - 1, []
    for length in np.flatnonzero(counts[: room + 1])[::-1].tolist():
        left, copies = min(int(counts[length]), room // length), 1
        while left:
            copies = min(copies, left)
            steps.append((length, copies, reach))
            reach |= (reach << (length * copies)) & limit
            left, copies = left - copies, copies * 2
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, {}
    for length, copies, before in reversed(steps):
        if not before >> total & 1:
            total -= length * copies
            chosen[length] = chosen.get(length, 0) + copies
    return chosen


def packing_plan(counts: np.ndarray, capacity: int) -> list[tuple[int, int, dict[int, int]]]:
    """(first sequence, number of sequences, pieces of each length in one) until no piece is left.

    Minimum bin slack: each sequence takes the longest piece left and the
    choice of others that fills it best. The same choice repeats while its
    lengths last, so there are at most as many entries as distinct lengths,
    however many documents there are.
    """
    counts, plan, first = counts.copy(), [], 0
    while (left := np.flatnonzero(counts)).size:
        longest = int(left[-1])
        counts[longest] -= 1
        fill = fullest_fill(counts, capacity - longest)
        counts[longest] += 1
        fill[longest] = fill.get(longest, 0) + 1
        times = min(int(counts[n]) // k for n, k in fill.items())
        for n, k in fill.items():
            counts[n] -= k * times
        plan.append((first, times, fill))
        first += times
    return plan


def _places(plan: list[tuple[int, int, dict[int, int]]]) -> dict[int, np.ndarray]:
    """Per length, columns (rank of the first piece, first sequence, copies in a sequence, offset)."""
    places: dict[int, list[tuple[int, int, int, int]]] = {}
    used: dict[int, int] = {}
    for first, times, fill in plan:
        offset = 0
        for length, copies in sorted(fill.items(), reverse=True):
            places.setdefault(length, []).append((used.get(length, 0), first, copies, offset))
            used[length] = used.get(length, 0) + copies * times
            offset += length * copies
    return {n: np.array(rows, dtype=np.int64).T for n, rows in places.items()}


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece (``doc_id``, ``piece``, ``length`` and more) a ``sequence_id`` and an ``offset``.

    The plan needs only how many pieces have each length: at most ``capacity``
    numbers, whatever the size of the table. Pieces of one length are then
    numbered in two levels (counts of small groups, then inside each group)
    and look their place up in the plan. ``pieces`` is checkpointed first, so
    that its texts are tokenised once.
    """
    spark = pieces.sparkSession
    shared_root(spark)
    pieces = pieces.checkpoint()
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    places = spark.sparkContext.broadcast(_places(packing_plan(counts, capacity)))

    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id"), F.lit(groups)))
    sizes = keyed.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("length", "_group", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    inner = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    ranked = (
        keyed.withColumn("_own", F.row_number().over(inner))
        .join(before, ["length", "_group"])
        .select(*pieces.columns, (F.col("_before") + F.col("_own") - 1).alias("_rank"))
    )

    columns = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "_rank"))
            sequence, offset = np.zeros(len(rank), np.int64), np.zeros(len(rank), np.int64)
            for n in np.unique(length).tolist():
                mine = np.flatnonzero(length == n)
                ranks, first, copies, base = places.value[n]
                at = np.searchsorted(ranks, rank[mine], side="right") - 1
                within = rank[mine] - ranks[at]
                sequence[mine] = first[at] + within // copies[at]
                offset[mine] = base[at] + within % copies[at] * n
            kept = {c: batch.column(c) for c in columns}
            yield pa.RecordBatch.from_pydict(kept | {"sequence_id": pa.array(sequence), "offset": pa.array(offset)})

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, schema + ", sequence_id long, offset long")
