"""Language identification in two steps: the family first, then the language within it."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetscope.llm.arrays import chunks, gram_table, text_bytes

#: Families of common language codes; any other code is a family of its own.
FAMILIES = {
    "germanic": ("da", "de", "en", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "pl", "ru", "sk", "uk"),
}
UNDETERMINED = "und"

_FOLDED = np.arange(256, dtype=np.uint32)
_FOLDED[ord("A") : ord("Z") + 1] += 32
_FOLDED[: ord("A")] = 32
_FOLDED[[*range(ord("Z") + 1, ord("a")), *range(ord("z") + 1, 128)]] = 32


def _features(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Two and three neighbouring letters of each text; case and ASCII punctuation do not count."""
    return gram_table(data, bounds, _FOLDED, (2, 3), 11)


def _separator(x: np.ndarray, positive: np.ndarray, rounds: int = 300, strength: float = 1e-4) -> np.ndarray:
    """Weights and bias of a linear support vector machine (squared hinge loss, balanced classes)."""
    x = np.hstack([x, np.ones((len(x), 1))])
    y = np.where(positive, 1.0, -1.0)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum()))
    w, velocity = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    for _ in range(rounds):
        ahead = w + 0.9 * velocity
        slack = np.maximum(0, 1 - y * (x @ ahead))
        velocity = 0.9 * velocity - 0.25 * (strength * ahead - 2 * x.T @ (share * slack * y))
        w = w + velocity
    return w


def fit_languages(x: np.ndarray, languages: np.ndarray, families: dict[str, tuple[str, ...]] = FAMILIES) -> dict:
    """Model from feature rows: one separator per family against the rest, one per pair of languages of a family."""
    family_of = {code: name for name, codes in families.items() for code in codes}
    kinds = np.array([family_of.get(code, code) for code in languages])
    names = sorted(set(kinds))
    members = [sorted(set(languages[kinds == k])) for k in names]
    pairs = []
    for codes in members:
        of_two = {(a, b): np.isin(languages, (a, b)) for a, b in combinations(codes, 2)}
        pairs.append({(a, b): _separator(x[rows], languages[rows] == a) for (a, b), rows in of_two.items()})
    return {"members": members, "first": np.array([_separator(x, kinds == k) for k in names]), "pairs": pairs}


def predict_languages(model: dict, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Most likely language of each feature row and a score between 0 and 1."""
    x = np.hstack([x, np.ones((len(x), 1))])
    margins = x @ model["first"].T
    family = margins.argmax(axis=1)
    score = 1 / (1 + np.exp(-4 * margins.max(axis=1)))
    language = np.empty(len(x), dtype=object)
    for k, codes in enumerate(model["members"]):
        mine = np.flatnonzero(family == k)
        support = np.zeros((len(mine), len(codes)))
        for (a, b), w in model["pairs"][k].items():
            chance = 1 / (1 + np.exp(-4 * (x[mine] @ w)))
            support[:, codes.index(a)] += (chance >= 0.5) + 1e-3 * chance
            support[:, codes.index(b)] += (chance < 0.5) + 1e-3 * (1 - chance)
            score[mine] *= np.maximum(chance, 1 - chance)
        language[mine] = np.array(codes, dtype=object)[support.argmax(axis=1)]
    return language, score


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = text_bytes(batch.column("text"))
        for a, b in chunks(bounds):
            x = _features(data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a]).astype(np.float32)
            yield pa.RecordBatch.from_pydict(
                {"lang": batch.column("lang").slice(a, b - a), "x": pa.array([row.tobytes() for row in x], pa.binary())}
            )


def train_language_model(docs: DataFrame, sample: int = 3000) -> dict | None:
    """Learn from ``text`` and ``lang`` of up to ``sample`` rows, chosen evenly by a hash of ``doc_id``.

    Rows without language or text are not used; without any usable row the
    result is None.
    """
    labelled = docs.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    chosen = labelled.select("doc_id", F.xxhash64("doc_id").alias("_at")).orderBy("_at", "doc_id").limit(sample)
    rows = (
        labelled.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi")
        .select("lang", "text")
        .mapInArrow(_feature_rows, "lang string, x binary")
        .collect()
    )
    if not rows:
        return None
    x = np.array([np.frombuffer(r["x"], np.float32) for r in rows], dtype=np.float64)
    return fit_languages(x, np.array([r["lang"] for r in rows], dtype=object))


def with_language(docs: DataFrame, model: dict | None, columns: list[str] | None = None) -> DataFrame:
    """Each row of ``docs`` once, with ``lang_pred`` and ``score`` from its whole text alone.

    Rows are not matched by an id, so one without an id or with that of another
    row is kept as it is. ``columns`` are those to keep, by default all. A null
    text, one without letters, or a missing model gives ``und`` with score 0.
    """
    columns = columns or docs.columns
    held = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column("text"))
            letters = batch.column("_letters").to_numpy(zero_copy_only=False).astype(bool)
            for a, b in chunks(bounds):
                language, score = np.full(b - a, UNDETERMINED, dtype=object), np.zeros(b - a)
                if held.value is not None:
                    x = _features(data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a])
                    named, sure = predict_languages(held.value, x)
                    language, score = np.where(letters[a:b], named, language), np.where(letters[a:b], sure, score)
                kept = {c: batch.column(c).slice(a, b - a) for c in columns}
                found = {"lang_pred": pa.array(language, pa.string()), "score": pa.array(score, pa.float64())}
                yield pa.RecordBatch.from_pydict(kept | found)

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("_letters")
    schema = StructType([docs.schema[c] for c in columns]).add("lang_pred", "string").add("score", "double")
    return docs.select("*", letters).mapInArrow(predict, schema)


def identify_language(docs: DataFrame, model: dict | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row; see ``with_language``."""
    return with_language(docs.select(F.col("doc_id").cast("long"), "text"), model, ["doc_id"])
