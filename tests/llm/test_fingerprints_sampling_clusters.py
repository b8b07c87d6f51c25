"""Fingerprint groups, importance resampling and clustering against brute-force versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from fleetscope.llm import clustering, importance_resampling, jobs, simhash_dedup

SCHEMA = "doc_id long, text string, bits string, score string, least string, mask int"


def _ascii_lower(text: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def _draw(pick: random.Random, n: int) -> str:
    return " ".join("".join(pick.choices("abcdeXéß7", k=pick.randint(1, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: near copies, exact copies, blanks, odd white space and one very long text."""
    pick = random.Random(4)
    base = _draw(pick, 400).split()
    texts = {i: _draw(pick, pick.randint(1, 80)) for i in range(60)}
    for i in range(60, 100):
        changed = list(base)
        for _ in range(pick.randint(0, 6)):
            changed[pick.randrange(400)] = "new"
        texts[i] = " ".join(changed)
    texts |= {100: None, 101: "", 102: " \t\n", 103: "One", 104: "oNE\n", 105: "a  b", 106: _draw(pick, 70_000), 107: texts[3].replace(" ", "\r\n\x0b "), 108: "x" * 9000}
    return texts


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "b", None, "x", 1) for i, t in texts.items()], SCHEMA).repartition(3)


def _fingerprint(text: str | None) -> int:
    words = re.findall("[^\x20\x09-\x0d]+", _ascii_lower(text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _least_reachable(nodes, links) -> dict:
    least = {n: n for n in nodes}
    while any(least[a] != least[b] for a, b in links):
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


@pytest.mark.parametrize("bucket", [4096, 4])
def test_fingerprint_groups(spark, docs, texts, monkeypatch, bucket):
    monkeypatch.setattr(simhash_dedup, "BUCKET", bucket)
    prints = {i: _fingerprint(t) for i, t in texts.items()}
    links = [(a, b) for a, b in combinations(texts, 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    assert any(prints[a] != prints[b] for a, b in links)
    least = _least_reachable(texts, links)
    expected = {(i, f"{prints[i]:016x}", least[i]) for i in texts}
    assert {tuple(r) for r in simhash_dedup.simhash_duplicates(docs).collect()} == expected


def test_rows_without_id_and_repeated_rows_keep_their_group(spark):
    rows = [(None, "a b c d"), (5, "a b c d"), (5, "a b c d"), (None, "quite another text"), (None, None)]
    got = simhash_dedup.simhash_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    found = Counter((r.doc_id, r.component_id) for r in got.collect())
    assert found == {(None, 5): 1, (5, 5): 2, (None, None): 2}
    assert simhash_dedup.simhash_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_every_choice_of_bits_is_hidden_by_a_mask():
    for positions in (list(range(64)), list(range(3, 60, 2))):
        masks = simhash_dedup.covering_masks(positions, 3)
        for chosen in combinations(positions, 3):
            together = sum(1 << p for p in chosen)
            assert any(not m & together for m in masks)


def test_links_within_the_radius_connect_like_all_pairs(spark):
    """One bucket of many close values, small enough buckets or not, and far values."""
    pick = random.Random(9)
    near = {sum(1 << b for b in pick.sample(range(0, 60, 4), pick.randint(0, 5))) for _ in range(300)}
    values = sorted(near | {pick.getrandbits(63) for _ in range(50)})
    least = _least_reachable(values, [(a, b) for a, b in combinations(values, 2) if (a ^ b).bit_count() <= 3])
    frame = spark.createDataFrame([(v,) for v in values], "bits long")
    for bucket in (4096, 10):
        simhash_dedup.BUCKET, held = bucket, simhash_dedup.BUCKET
        links = [(r.a, r.b) for r in simhash_dedup.fingerprint_links(frame).collect()]
        simhash_dedup.BUCKET = held
        assert all((a ^ b).bit_count() <= 3 for a, b in links)
        assert _least_reachable(values, links) == least


@pytest.mark.parametrize("longest, piece", [(1, 1 << 20), (2, 50)])
def test_resampling(spark, docs, texts, monkeypatch, longest, piece):
    monkeypatch.setattr(importance_resampling, "PIECE", piece)
    target = [texts[60], texts[3], None, "And, one; more-text"]

    def features(text):
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", _ascii_lower(text or ""))
        found = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(f.encode()) % 100 for f in found]

    own = {i: features(t) for i, t in texts.items()}
    source, wanted = Counter(b for _, f in own.values() for b in f), Counter(b for t in target for b in features(t)[1])
    s, t = source.total() + 100, wanted.total() + 100
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * s / ((source[b] + 1) * t))) for b in range(100)]
    rows = {}
    for i, (n, found) in own.items():
        weight = sum(gain[b] for b in found)
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = (n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
    pool = sorted((-r[3], i) for i, r in rows.items() if r[0] >= 20)
    rank = {i: n + 1 for n, (_, i) in enumerate(pool[: len(pool) * 30 // 100])}
    expected = {(i, *r[1:], rank.get(i)) for i, r in rows.items()}
    others = spark.createDataFrame([(x,) for x in target], "text string")
    got = importance_resampling.resample(docs, others, percent=30, seed=7, longest=longest, buckets=100)
    assert {tuple(r) for r in got.collect()} == expected


def test_resampling_of_odd_tables(spark, docs):
    few = spark.createDataFrame([(None, "a " * 30), (1, "b " * 30), (1, "b " * 30), (2, None)], "doc_id long, text string")
    got = importance_resampling.resample(few, few, percent=50).collect()
    assert sorted((str(r.doc_id), r["rank"]) for r in got if r["rank"]) == [("1", 1)] and len(got) == 4
    assert {r.doc_id for r in got if r.score is None} == {None}
    assert importance_resampling.resample(docs.limit(0), docs).collect() == []
    assert importance_resampling.resample(docs, docs.limit(0)).count() == docs.count()


def test_highest_values_by_counting(spark):
    pick = random.Random(2)
    values = [pick.randint(-50, 2000) for _ in range(300)] + [7] * 40
    frame = spark.createDataFrame([(v,) for v in values], "x long")
    for k in (1, 2, 150, 320, 340):
        value = sorted(values, reverse=True)[k - 1]
        assert importance_resampling.kth_highest(frame, frame["x"], k) == (value, sum(v > value for v in values))


def _clusters(vectors: dict[int, list[int]], k: int, rounds: int) -> dict[int, tuple]:
    first = sorted(vectors, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:k]
    centroids = [vectors[i] for i in first]
    distance = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min(range(len(centroids)), key=lambda c: (distance(v, centroids[c]), c))
    for _ in range(rounds):
        own = {i: nearest(v) for i, v in vectors.items()}
        for c in range(len(centroids)):
            members = [vectors[i] for i in own if own[i] == c]
            if members:
                centroids[c] = [sum(column) // len(members) for column in zip(*members)]
    own = {i: nearest(v) for i, v in vectors.items()}
    cost = {i: distance(v, centroids[own[i]]) for i, v in vectors.items()}
    digest = lambda c: hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()
    return {(i, c, cost[i], sum(cost[j] for j in own if own[j] == c), sum(cost.values()), digest(c)) for i, c in own.items()}


@pytest.mark.parametrize("size", [1.0, 40_000.0])
def test_clusters(spark, size):
    pick = np.random.default_rng(3)
    rows = [(i, (size * (pick.normal(size=6) + i % 5)).astype(np.float32).tolist(), None) for i in range(400)]
    rows += [(500 + i, rows[7][1], 1) for i in range(60)]
    odd = [(900, None, 1), (901, [1.0] * 5, 1), (902, [math.nan] * 6, 1), (903, [None] * 6, 1), (904, [math.inf] * 6, 1), (905, [], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, cluster int").repartition(3)
    whole = {i: [math.floor(256 * x) for x in v] for i, v, _ in rows}
    got = clustering.cluster_vectors(table, clusters=9, rounds=4, width=6)
    assert {tuple(r) for r in got.collect()} == _clusters(whole, 9, 4)
    few = clustering.cluster_vectors(table.where("vec_id < 3"), clusters=9, width=6)
    assert {tuple(r) for r in few.collect()} == _clusters({i: whole[i] for i in range(3)}, 9, 5)
    assert clustering.cluster_vectors(table.where("vec_id > 899"), width=6).collect() == []


def test_bounds_spare_most_scans_and_change_nothing(monkeypatch):
    pick = np.random.default_rng(8)
    x = (pick.integers(0, 12, (3000, 1)) * 500 + pick.integers(0, 200, (3000, 4))).astype(np.int64)
    history, scanned, whole = x[None, :20].copy(), [], clustering.squared_distances
    monkeypatch.setattr(clustering, "squared_distances", lambda a, c: scanned.append(len(a)) or whole(a, c))
    state = None
    for _ in range(8):
        state = clustering.assigned(x, history, state)
        assert (state[0] == whole(x, history[-1]).argmin(axis=1)).all()
        moved = np.array([x[state[0] == c].sum(axis=0) // max(1, (state[0] == c).sum()) for c in range(20)])
        history = np.append(history, moved[None], axis=0)
    assert sum(scanned) < 0.6 * 8 * len(x)


def test_jobs_return_what_they_promise(spark, sf0001):
    groups = jobs.fingerprint_groups(spark, sf0001)
    assert groups.columns == ["doc_id", "fingerprint", "component_id"]
    drawn = jobs.resampled_documents(spark, sf0001)
    assert [t for _, t in drawn.dtypes] == ["bigint"] * 5
    documents = spark.read.parquet(f"{sf0001}/documents.parquet").count()
    assert drawn.count() == groups.count() == documents
    able = drawn.where("n_features >= 20").count()
    assert sorted(r["rank"] for r in drawn.where("rank is not null").collect()) == list(range(1, able // 10 + 1))
    clusters = jobs.vector_clusters(spark, sf0001).collect()
    assert {r.cluster for r in clusters} <= set(range(40)) and len({r.vec_id for r in clusters}) == len(clusters)
