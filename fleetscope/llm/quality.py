"""Text quality learned without labels: heuristic labellers, their accuracies, and a linear scorer."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.arrays import chunks, gram_table, text_bytes, word_hashes, word_spans

ABSTAIN, LOW, HIGH = 0, 1, 2
#: Each labeller: what it measures per text, the value from which the text looks bad, the value up to which it looks good.
LABELLERS = {
    "symbols": (0.08, 0.02),
    "capitals": (0.40, 0.12),
    "digits": (0.20, 0.03),
    "repetition": (0.70, 0.50),
    "repeated neighbours": (0.10, 0.02),
    "long words": (0.25, 0.10),
    "words without a sentence": (60.0, 30.0),
    "bars": (0.10, 0.01),
}
#: Bytes from which a text's own evidence outweighs the share of good texts in general.
EVIDENCE_BYTES = 200
_BITS = 11
_PLAIN = np.arange(256, dtype=np.uint32)

_KIND = np.zeros(256, dtype=np.uint8)
_KIND[33:127] = 1
_KIND[[ord(c) for c in ".,'\"-:;()?"]] = 0
_KIND[ord("0") : ord("9") + 1] = 2
_KIND[ord("A") : ord("Z") + 1] = 3
_KIND[ord("a") : ord("z") + 1] = 4
_ENDS = np.zeros(256, dtype=bool)
_ENDS[[ord(c) for c in ".?!"]] = True


def _votes(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One column per labeller and one row per text; a text without words gets no votes."""
    n = len(bounds) - 1
    text = np.repeat(np.arange(n), np.diff(bounds))
    kinds = np.bincount(text * 5 + _KIND[data], minlength=5 * n).reshape(n, 5)
    starts, ends = word_spans(data, bounds)
    owner = np.searchsorted(bounds, starts, side="right") - 1
    words = np.bincount(owner, minlength=n)
    hashes = word_hashes(data, starts, ends)
    order = np.lexsort((hashes, owner))
    again = np.zeros(len(order), dtype=bool)
    again[1:] = (hashes[order[1:]] == hashes[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
    next_same = np.zeros(len(order), dtype=bool)
    next_same[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])

    def share(which: np.ndarray) -> np.ndarray:
        return np.bincount(owner[which], minlength=n) / np.maximum(1, words)

    sentences = np.bincount(owner[_ENDS[data[ends - 1]]], minlength=n)
    letters = np.maximum(1, kinds[:, 3] + kinds[:, 4])
    visible = np.maximum(1, kinds[:, 1:].sum(axis=1))
    measures = np.column_stack(
        [
            kinds[:, 1] / visible,
            kinds[:, 3] / letters,
            kinds[:, 2] / visible,
            np.bincount(owner[order[again]], minlength=n) / np.maximum(1, words),
            share(next_same),
            share(ends - starts > 20),
            words / np.maximum(1, sentences),
            share((ends - starts == 1) & (data[starts] == ord("|"))),
        ]
    )
    bad, good = np.array(list(LABELLERS.values())).T
    votes = np.where(measures >= bad, LOW, np.where(measures <= good, HIGH, ABSTAIN))
    return np.where(words[:, None] > 0, votes, ABSTAIN)


def label_model(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability of good quality for each pattern of votes, by expectation-maximisation.

    Each labeller has its own chance of every vote given good or bad quality,
    independent of the others. They start from the majority of votes and are
    then estimated in turn with the probabilities of the patterns.
    """
    cast = np.maximum(1, (votes != ABSTAIN).sum(axis=1))
    good = np.clip(((votes == HIGH).sum(axis=1) - 2 * (votes == LOW).sum(axis=1)) / cast, 0.05, 0.95)
    for _ in range(rounds):
        weight = np.stack([counts * (1 - good), counts * good])
        chance = np.stack([(weight @ (votes == v)) + 0.5 for v in (ABSTAIN, LOW, HIGH)], axis=-1)
        chance /= chance.sum(axis=-1, keepdims=True)
        fit = np.log(weight.sum(axis=1) + 1)[:, None] + sum(np.log(chance[:, j, votes[:, j]]) for j in range(votes.shape[1]))
        good = 1 / (1 + np.exp(np.clip(fit[0] - fit[1], -500, 500)))
    return good


def _logistic(x: np.ndarray, good: np.ndarray, rounds: int = 400, strength: float = 1e-4) -> np.ndarray:
    """Weights and bias of a logistic regression on probable labels, both classes weighing the same."""
    x = np.hstack([x, np.ones((len(x), 1))])
    share = good / max(1e-9, 2 * good.sum()) + (1 - good) / max(1e-9, 2 * (1 - good).sum())
    w, velocity = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    for _ in range(rounds):
        ahead = w + 0.9 * velocity
        slope = x.T @ (share * (1 / (1 + np.exp(-x @ ahead)) - good)) + strength * ahead
        velocity = 0.9 * velocity - 2.0 * slope
        w = w + velocity
    return w


def _vote_codes(votes: np.ndarray) -> np.ndarray:
    return votes @ 3 ** np.arange(votes.shape[1])


def _observed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = text_bytes(batch.column("text"))
        for a, b in chunks(bounds):
            codes = _vote_codes(_votes(data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a]))
            yield pa.RecordBatch.from_pydict({"code": pa.array(codes, pa.int32())})


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = text_bytes(batch.column("text"))
        for a, b in chunks(bounds):
            own, limits = data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a]
            x = gram_table(own, limits, _PLAIN, (1, 2), _BITS).astype(np.float32)
            yield pa.RecordBatch.from_pydict(
                {"code": pa.array(_vote_codes(_votes(own, limits)), pa.int32()), "x": pa.array([r.tobytes() for r in x], pa.binary())}
            )


def train_quality_model(docs: DataFrame, sample: int = 3000) -> np.ndarray | None:
    """Weights, bias and prior of the scorer, learned from the texts alone.

    The labellers' accuracies come from the votes on all documents, counted
    per pattern (at most 3 ** 8 numbers). The scorer is fitted on up to
    ``sample`` documents, chosen evenly by a hash of ``doc_id``. Without any
    text the result is None.
    """
    texts = docs.where("text is not null").select("doc_id", "text")
    patterns = texts.select("text").mapInArrow(_observed, "code int").groupBy("code").count().collect()
    if not patterns:
        return None
    codes = np.array([r["code"] for r in patterns])
    counts = np.array([r["count"] for r in patterns], dtype=np.float64)
    chances = label_model(codes[:, None] // 3 ** np.arange(len(LABELLERS)) % 3, counts)
    share = np.clip((chances @ counts) / counts.sum(), 0.01, 0.99)
    good = dict(zip(codes.tolist(), chances))
    chosen = texts.select("doc_id", F.xxhash64("doc_id").alias("_at")).orderBy("_at", "doc_id").limit(sample)
    rows = (
        texts.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi")
        .select("text")
        .mapInArrow(_sampled, "code int, x binary")
        .collect()
    )
    x = np.array([np.frombuffer(r["x"], np.float32) for r in rows], dtype=np.float64)
    return np.append(_logistic(x, np.array([good[r["code"]] for r in rows])), np.log(share / (1 - share)))


def score_quality(docs: DataFrame, model: np.ndarray | None, least: float = 0.5) -> DataFrame:
    """``doc_id``, ``quality`` (0 to 1) and ``kept`` (quality of at least ``least``) of every whole text.

    The shorter a text, the closer its score stays to the share of good texts.
    A null or blank text has quality 0, as has every text without a model.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column("text"))
            for a, b in chunks(bounds):
                own, limits = data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a]
                quality = np.zeros(b - a)
                if held.value is not None:
                    x = gram_table(own, limits, _PLAIN, (1, 2), _BITS)
                    starts, _ = word_spans(own, limits)
                    filled = np.diff(np.searchsorted(starts, limits)) > 0
                    weights, bias, prior = held.value[:-2], held.value[-2], held.value[-1]
                    own_share = np.diff(limits) / (np.diff(limits) + EVIDENCE_BYTES)
                    odds = prior + own_share * (x @ weights + bias - prior)
                    quality = np.where(filled, 1 / (1 + np.exp(-odds)), 0.0)
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": batch.column("doc_id").slice(a, b - a), "quality": pa.array(quality), "kept": pa.array(quality >= least)}
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, quality double, kept boolean")
