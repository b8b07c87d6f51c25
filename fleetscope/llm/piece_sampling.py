"""SentencePiece encoding with reproducibly sampled segmentations, and its lossless decoding."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.arrays import lists, mixed, span_hashes, spread

#: Characters whose distinct words are segmented together; one longer text is taken whole.
CHUNK_CHARACTERS = 1 << 20
#: The mark for a space in pieces, and a code beyond Unicode for the same character in a text.
SPACE, MARK_IN_TEXT = 0x2581, 0x110000
_FILTER_BITS = 22


def load_pieces(model_file: str, flatness: float = 1.0) -> dict[str, np.ndarray]:
    """Piece tables of a SentencePiece model with byte pieces.

    Models that merge pairs rank their pieces but give no probabilities; a
    piece gets log-probability -``flatness`` * log(rank + 3), as word
    frequencies fall with their rank.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    size = model.get_piece_size()
    byte_ids = np.zeros(256, dtype=np.int64)
    out, words, ids = [], [], []
    for i in range(size):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
            out.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            out.append(b"")
        else:
            words.append(piece)
            ids.append(i)
            out.append(piece.replace(chr(SPACE), " ").encode())
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    sizes = np.array([len(w) for w in words])
    ends = np.cumsum(sizes)
    hashes = span_hashes(mixed(codes.astype(np.uint64)), ends - sizes, ends)
    order = np.argsort(hashes)
    seen = np.zeros(1 << _FILTER_BITS, dtype=bool)
    seen[hashes >> np.uint64(64 - _FILTER_BITS)] = True
    chances = -flatness * np.log(np.arange(size) + 3.0)
    return {
        "hashes": hashes[order],
        "ids": np.array(ids)[order],
        "chances": chances[np.array(ids)[order]] - np.log(np.exp(chances).sum()),
        "seen": seen,
        "longest": sizes.max(),
        "byte_ids": byte_ids,
        "bytes": np.frombuffer(b"".join(out), np.uint8),
        "byte_ends": np.cumsum([len(b) for b in out]),
    }


def _lattice(codes: np.ndarray, sizes: np.ndarray, pieces: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Edges of the lattices of words that stand one after another, sorted by where they end.

    Returns starts, ends, piece ids and log-probabilities. An id of -1 spells
    one character in bytes; it exists only where no piece is that character.
    """
    n, hashed = len(codes), mixed(codes.astype(np.uint64))
    stop = np.repeat(np.cumsum(sizes), sizes)
    starts, ends, ids, chances = [], [], [], []
    spelled = np.ones(n, dtype=bool)
    for length in range(1, min(int(pieces["longest"]), int(sizes.max(initial=0))) + 1):
        at = np.flatnonzero(np.arange(n) + length <= stop)
        h = span_hashes(hashed, at, at + length)
        maybe = pieces["seen"][h >> np.uint64(64 - _FILTER_BITS)]
        at, h = at[maybe], h[maybe]
        found = np.minimum(np.searchsorted(pieces["hashes"], h), len(pieces["hashes"]) - 1)
        real = pieces["hashes"][found] == h
        at, found = at[real], found[real]
        if length == 1:
            spelled[at] = False
        starts.append(at)
        ends.append(at + length)
        ids.append(pieces["ids"][found])
        chances.append(pieces["chances"][found])
    at = np.flatnonzero(spelled)
    columns = (
        np.concatenate([*starts, at]).astype(np.int64),
        np.concatenate([*ends, at + 1]).astype(np.int64),
        np.concatenate([*ids, np.full(len(at), -1)]).astype(np.int64),
        np.concatenate([*chances, np.full(len(at), pieces["chances"].min())]),
    )
    order = np.argsort(columns[1], kind="stable")
    return tuple(c[order] for c in columns)


def _filtered(starts: np.ndarray, ends: np.ndarray, chances: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Forward filtering: the share of each edge among those that end where it does."""
    first = np.cumsum(sizes) - sizes
    word = np.searchsorted(first, ends - 1, side="right") - 1
    depth = ends - first[word]
    by_depth = np.argsort(depth, kind="stable")
    bounds = np.searchsorted(depth[by_depth], np.arange(1, int(sizes.max(initial=0)) + 2))
    total, share = np.zeros(int(sizes.sum()) + 1), np.zeros(len(starts))
    for a, b in zip(bounds, bounds[1:]):
        edges = by_depth[a:b]
        before = np.where(starts[edges] == first[word[edges]], 0.0, total[starts[edges]]) + chances[edges]
        groups = np.flatnonzero(np.append(True, ends[edges][1:] != ends[edges][:-1]))
        counts = np.diff(np.append(groups, len(edges)))
        highest = np.maximum.reduceat(before, groups)
        weight = np.exp(before - np.repeat(highest, counts))
        summed = np.add.reduceat(weight, groups)
        share[edges] = weight / np.repeat(summed, counts)
        total[ends[edges][groups]] = highest + np.log(summed)
    return share


def sample_pieces(texts: list[str], keys: np.ndarray, pieces: dict, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """(ids, ids per text) of one sampled segmentation of each text.

    A space is written into the pieces, and one is put before the text. No
    piece runs from another character into a space, so a text's lattice falls
    into those of its words; each distinct word is filtered forwards once, and
    all its occurrences are sampled backwards together.
    """
    codes = np.frombuffer("".join([" " + t for t in texts]).encode("utf-32-le"), np.uint32).astype(np.int64)
    codes = np.where(codes == SPACE, MARK_IN_TEXT, np.where(codes == 32, SPACE, codes))
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    text_starts = np.concatenate([[0], text_ends[:-1]])
    mark = codes == SPACE
    fresh = mark & ~np.concatenate([[False], mark[:-1]])
    fresh[text_starts] = True
    starts = np.flatnonzero(fresh)
    ends = np.append(starts[1:], len(codes))
    _, example, word = np.unique(span_hashes(mixed(codes.astype(np.uint64)), starts, ends), return_index=True, return_inverse=True)
    sizes = (ends - starts)[example]
    base = np.cumsum(sizes) - sizes
    distinct = codes[np.repeat(starts[example], sizes) + spread(sizes)]
    e_start, e_end, e_id, chances = _lattice(distinct, sizes, pieces)
    running = np.cumsum(_filtered(e_start, e_end, chances, sizes))
    first_edge = np.searchsorted(e_end, np.arange(len(distinct) + 2))

    edge_at = np.full(len(codes) + 1, -1, dtype=np.int64)
    active, at = np.arange(len(starts)), sizes[word]
    text = np.searchsorted(text_ends, starts, side="right")
    salt = mixed(keys.astype(np.int64).view(np.uint64) + np.uint64(seed))
    while len(active):
        node = base[word[active]] + at[active]
        place = starts[active] + at[active]
        own = text[active]
        random = mixed(salt[own] + (place - text_starts[own]).astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
        low, high = first_edge[node], first_edge[node + 1] - 1
        before = np.where(low > 0, running[low - 1], 0.0)
        wanted = before + (random >> np.uint64(11)).astype(np.float64) / 2**53 * (running[high] - before)
        edge, going = low.copy(), np.flatnonzero((running[low] <= wanted) & (low < high))
        while len(going):
            edge[going] += 1
            going = going[(running[edge[going]] <= wanted[going]) & (edge[going] < high[going])]
        edge_at[place] = edge
        at[active] -= e_end[edge] - e_start[edge]
        active = active[at[active] > 0]

    places = np.flatnonzero(edge_at >= 0)
    ids = e_id[edge_at[places]]
    counts = np.ones(len(ids), dtype=np.int64)
    spelled = np.flatnonzero(ids < 0)
    if len(spelled):
        kinds, which = np.unique(codes[places[spelled] - 1], return_inverse=True)
        bytes_of = [chr(SPACE if c == MARK_IN_TEXT else c).encode() for c in kinds.tolist()]
        counts[spelled] = np.array([len(b) for b in bytes_of])[which]
    out = np.repeat(ids, counts)
    if len(spelled):
        out[out < 0] = pieces["byte_ids"][np.frombuffer(b"".join([bytes_of[i] for i in which]), np.uint8)]
    total = np.concatenate([[0], np.cumsum(counts)])
    return out, np.diff(total[np.searchsorted(places, np.concatenate([[0], text_ends]), side="right")])


def restore_texts(ids: np.ndarray, counts: np.ndarray, pieces: dict) -> list[str]:
    """The texts that were encoded."""
    ends = pieces["byte_ends"]
    sizes = np.diff(np.concatenate([[0], ends]))[ids]
    data = pieces["bytes"][np.repeat(ends[ids] - sizes, sizes) + spread(sizes)].tobytes()
    bounds = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts)])]
    return [data[a + 1 : b].decode() for a, b in zip(bounds.tolist(), bounds[1:].tolist())]


def encode_sampled(docs: DataFrame, model_file: str, seed: int = 0, flatness: float = 1.0) -> DataFrame:
    """``doc_id`` and ``ids``: one sampled segmentation of each whole text.

    The sample depends on ``seed``, ``doc_id`` and the text alone, not on how
    rows are dealt out. A null text has null ids; an empty one has the piece of
    the space that is put before every text.
    """
    held = docs.sparkSession.sparkContext.broadcast(load_pieces(model_file, flatness))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            keys = batch.column("doc_id").fill_null(0).to_numpy()
            at = 0
            while at < len(texts):
                stop, size = at, 0
                while stop < len(texts) and (stop == at or size + len(texts[stop] or "") <= CHUNK_CHARACTERS):
                    size += len(texts[stop] or "")
                    stop += 1
                ids, counts = sample_pieces([t or "" for t in texts[at:stop]], keys[at:stop], held.value, seed)
                encoded = lists(ids.astype(np.int32), counts, pa.int32())
                missing = pa.array([t is None for t in texts[at:stop]])
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch.column("doc_id").slice(at, stop - at),
                        "ids": pa.compute.if_else(missing, pa.scalar(None, pa.list_(pa.int32())), encoded),
                    }
                )
                at = stop

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and ``text`` from ``doc_id`` and ``ids``: exactly the encoded text, null for null."""
    held = encoded.sparkSession.sparkContext.broadcast(load_pieces(model_file))

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                ids = batch.column("ids")
                counts = ids.value_lengths().fill_null(0).to_numpy().astype(np.int64)
                texts = restore_texts(ids.flatten().to_numpy(), counts, held.value)
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string(), mask=~ids.is_valid().to_numpy(False))}
                )

    return encoded.select("doc_id", "ids").mapInArrow(restore, "doc_id long, text string")
