"""Texts and words as numpy arrays, for operators that work on Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that an operator turns into arrays at a time; one longer text is taken whole.
CHUNK_BYTES = 1 << 20
#: Texts at a time, however short.
CHUNK_TEXTS = 1000

_WHITE = np.zeros(256, dtype=bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts one after another, and where each begins (and the last ends); null is empty."""
    texts = column.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return held[ends[0] : ends[-1]], ends - ends[0]


def chunks(bounds: np.ndarray, size: int = CHUNK_BYTES, texts: int = CHUNK_TEXTS) -> Iterator[tuple[int, int]]:
    """Ranges of up to ``texts`` texts that hold up to ``size`` bytes together, or one longer text."""
    first, n = 0, len(bounds) - 1
    while first < n:
        fitting = int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1
        last = min(max(first + 1, fitting), first + texts)
        yield first, last
        first = last


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_table(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64; the usual sizes are kept."""
    held = _powers.get(base)
    if held is None or len(held) < n:
        held = np.full(max(n, CHUNK_BYTES + 1), base, dtype=np.uint64)
        held[0] = 1
        held = np.cumprod(held, dtype=np.uint64)
        if n <= 4 * CHUNK_BYTES:
            _powers[base] = held
    return held[:n]


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word: a run of bytes without ASCII white space inside one text."""
    inside = np.concatenate([[False], ~_WHITE[data], [False]])
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[bounds] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return starts, ends


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of 64-bit codes, from running sums of a polynomial in an odd base."""
    n = len(codes) + 1
    sums = np.zeros(n, dtype=np.uint64)
    np.cumsum(codes * _power_table(_BASE, n)[:-1], out=sums[1:])
    inverse = pow(_BASE, -1, 1 << 64)
    return mixed((sums[ends] - sums[starts]) * _power_table(inverse, n)[starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each word's bytes."""
    return span_hashes(_BYTE_CODES[data], starts, ends)


def run_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive symbols, in order of their first symbol.

    Runs of 1, 2, 4, ... symbols are built from two halves each, and those that
    make up ``length`` are put together.
    """
    n = max(0, len(symbols) - length + 1)
    out, done, part, size, base = np.zeros(n, dtype=np.uint64), 0, symbols, 1, _BASE
    while n and done < length:
        if length & size:
            out = out * np.uint64(base) + part[done : done + n]
            done += size
        if done < length:
            part = part[:-size] * np.uint64(base) + part[size:]
            size, base = 2 * size, base * base % (1 << 64)
    return mixed(out)


def spread(counts: np.ndarray) -> np.ndarray:
    """0 .. count - 1 for each count, one after another."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)


def lists(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    """Arrow lists of the given lengths over consecutive values."""
    ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values, type=kind))


def gram_table(data: np.ndarray, bounds: np.ndarray, codes: np.ndarray, sizes: tuple[int, ...], bits: int) -> np.ndarray:
    """One row per text: square roots of hashed counts of neighbouring bytes, scaled to length 1.

    ``codes`` says what each byte counts as, ``sizes`` how many neighbours form
    a gram; a row has 2 ** ``bits`` columns.
    """
    n, width, code = len(bounds) - 1, 1 << bits, codes[data]
    text = np.repeat(np.arange(n), np.diff(bounds))
    counts = np.zeros(n * width)
    for size in sizes:
        if len(data) >= size:
            gram = code[: len(code) - size + 1].copy()
            for i in range(1, size):
                gram = gram * np.uint32(1000003) + code[i : len(code) - size + 1 + i]
            gram = (gram * np.uint32(2654435761) + np.uint32(size)) >> np.uint32(32 - bits)
            whole = text[: len(gram)] == text[size - 1 :]
            counts += np.bincount((text[: len(gram)] * width + gram)[whole], minlength=n * width)
    table = np.sqrt(counts).reshape(n, width)
    return table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-12)


def whole_runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows that come sorted by ``key``, never cut inside a run of equal keys, and where the runs begin and end."""
    held: list[pa.RecordBatch] = []

    def ready(rows: pa.Table) -> tuple[pa.Table, np.ndarray]:
        keys = rows.column(key).to_numpy()
        return rows, np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))

    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if held and held[-1].column(key)[0].as_py() != keys[0]:
            yield ready(pa.Table.from_batches(held))
            held = []
        if last:
            yield ready(pa.Table.from_batches([*held, batch.slice(0, last)]))
            held = []
        held.append(batch.slice(last))
    if held:
        yield ready(pa.Table.from_batches(held))
