"""Exact k-means over integer vectors, with distance bounds that follow the total displacement of the centroids."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.arrays import lists
from fleetscope.llm.vector_search import integer_vectors
from fleetscope.session import run_folder

STATE = "vec_id long, cluster int, v array<long>, upper double, lower double, seen int"


def squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of every row to every centroid."""
    if max(np.abs(x).max(initial=0), np.abs(centroids).max(initial=0)) < 1 << 22 and x.shape[1] <= 256:
        a, b = x.astype(float), centroids.astype(float)  # every sum stays below 2 ** 53
        return ((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)).astype(np.int64)
    return np.stack([((x - c) ** 2).sum(axis=1) for c in centroids], axis=1)


def assigned(x: np.ndarray, history: np.ndarray, state: tuple[np.ndarray, ...] | None) -> tuple[np.ndarray, ...]:
    """(cluster, upper bound, lower bound, round of evaluation) of every row for the latest centroids of ``history``.

    ``upper`` bounds the distance to the row's own centroid and ``lower`` that
    to every other one, both as of round ``seen``. A centroid is now at most as
    much nearer or farther as it has moved in total since then. Rows whose
    loosened bounds no longer separate are scanned exactly.
    """
    now, latest = len(history) - 1, history[-1]
    if state is None:
        cluster, seen = np.zeros(len(x), np.int32), np.full(len(x), now, np.int32)
        upper, lower = np.full(len(x), np.inf), np.zeros(len(x))
    else:
        cluster, upper, lower, seen = (a.copy() for a in state)
    moved = np.sqrt(((history - latest).astype(float) ** 2).sum(axis=2))
    order = np.argsort(moved, axis=1)
    far, next_far = order[:, -1], order[:, -2] if len(latest) > 1 else order[:, -1]
    others = np.where(far[seen] == cluster, moved[seen, next_far[seen]], moved[seen, far[seen]])
    doubtful = np.flatnonzero(~((upper + moved[seen, cluster]) * (1 + 1e-9) < (lower - others) * (1 - 1e-9)))
    for rows in np.array_split(doubtful, len(doubtful) // 4096 + 1):
        squares = squared_distances(x[rows], latest)
        own = squares.argmin(axis=1)
        cluster[rows], upper[rows] = own, np.sqrt(squares[np.arange(len(rows)), own])
        squares[np.arange(len(rows)), own] = np.iinfo(np.int64).max
        lower[rows], seen[rows] = np.sqrt(squares.min(axis=1)), now
    return cluster, upper, lower, seen


def _components(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = 40,
    rounds: int = 5,
    width: int = 64,
    seed: int = 2,
    key: str = "vec_id",
    column: str = "embedding",
    scale: float = 256.0,
) -> DataFrame:
    """Lloyd's algorithm in whole numbers, with the same result on any partitioning.

    Vectors of ``width`` finite components take part, each component as
    floor(scale * x); others are left out. The first centroids are the vectors
    with the smallest hashes of seed and id. Each round assigns all vectors to
    the nearest centroid (ties to the smaller number) and moves every centroid
    that has vectors to their mean, rounded down.

    Rounds write the vectors with their bounds as a table in the shared folder.
    The driver keeps the centroids of all rounds, a few numbers per cluster,
    and so a vector is compared with all centroids only when the displacement
    since its last evaluation leaves its bounds in doubt.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia``,
    ``inertia`` and ``centroid_sha256``. With fewer vectors than ``clusters``
    each starts a cluster. Distances are exact while components stay below
    2 ** 28. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    kept = integer_vectors(vectors.where(F.size(column) == width), key, column, scale).withColumn("v", F.col("v").cast("array<long>"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(order, "v").limit(clusters).collect()
    if not first:
        schema = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
        return spark.createDataFrame([], schema)
    history = np.array([[r.v for r in first]], dtype=np.int64)

    def placed(history: np.ndarray, last: bool):
        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x, state = _components(batch.column("v"), width), None
                if "seen" in batch.schema.names:
                    state = tuple(batch.column(c).to_numpy() for c in ("cluster", "upper", "lower", "seen"))
                cluster, upper, lower, seen = assigned(x, history, state)
                row = {"vec_id": batch.column("vec_id"), "cluster": pa.array(cluster, pa.int32())}
                if last:
                    row["distance"] = pa.array(((x - history[-1][cluster]) ** 2).sum(axis=1))
                else:
                    row["v"] = lists(x.ravel(), np.full(len(x), width), pa.int64())
                    row |= {"upper": pa.array(upper), "lower": pa.array(lower), "seen": pa.array(seen, pa.int32())}
                yield pa.RecordBatch.from_pydict(row)

        return place

    folder, state = run_folder(spark, "clusters"), kept
    for number in range(rounds):
        state.mapInArrow(placed(history, False), STATE).write.parquet(f"{folder}/{number}")
        state = spark.read.parquet(f"{folder}/{number}")
        sums = state.groupBy("cluster").agg(F.count(F.lit(1)), *[F.sum(F.col("v")[i]) for i in range(width)]).collect()
        moved = history[-1].copy()
        for cluster, count, *totals in sums:
            moved[cluster] = [total // count for total in totals]
        history = np.append(history, moved[None], axis=0)

    final = state.mapInArrow(placed(history, True), "vec_id long, cluster int, distance long").checkpoint()
    inertia = dict(final.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in history[-1].tolist()]
    totals = spark.createDataFrame(
        [(c, own, sum(inertia.values()), digests[c]) for c, own in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return final.join(F.broadcast(totals), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
