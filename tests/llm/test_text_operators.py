"""Corpus operators against brute-force versions on small built tables, odd rows included."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter
from itertools import combinations, groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from fleetscope.llm import arrays, byte_dedup, exact_dedup, language_id, near_dedup, packing, passage_dedup, piece_sampling, quality
from fleetscope.llm.components import connected_components
from fleetscope.llm.jobs import PIECE_MODEL, WORD_TOKENIZER, tokenizer_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, places string, code string"
WORDS = re.compile("[^\x20\x09-\x0d]+")


def _texts() -> dict[int, str | None]:
    """Made-up texts: copies, near copies, shared passages, repeats, blanks, and one very long text."""
    pick = random.Random(7)
    words = ["".join(pick.choices("abcdefgéß", k=pick.randint(1, 7))) for _ in range(3000)]
    draw = lambda n: " ".join(pick.choices(words, k=n))
    texts = {i: draw(pick.randint(1, 200)) for i in range(40)}
    passage, base = draw(50), draw(150).split()
    for i in range(40, 50):
        texts[i] = f"{draw(20)}\n{passage}  {draw(5)}"
    for i in range(50, 62):
        changed = list(base)
        for _ in range(i - 50):
            changed[pick.randrange(150)] = "new" + str(pick.random())
        texts[i] = " ".join(changed)
    texts |= {70 + i: texts[3].replace(" ", " \t", i) for i in range(5)}
    texts |= {80: None, 81: "", 82: " \n ", 83: "one", 84: "ONE", 85: "a b " * 60, 86: draw(30_000), 87: "x" * 5000, 88: "é" * 70}
    return texts


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "de" if i % 2 else None, None, None, "x", None) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, nothing, texts):
    groups: dict[str, list[int]] = {}
    for i, t in texts.items():
        groups.setdefault(re.sub("[\x20\x09-\x0d]+", " ", t or ""), []).append(i)
    expected = {(i, min(g), len(g), i == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    for salts in (1, 7):
        assert {tuple(r) for r in exact_dedup.exact_duplicates(docs, salts=salts).collect()} == expected
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.exact_duplicates(nothing).collect() == []


def test_exact_duplicates_without_keys(spark):
    rows = [(None, "a"), (7, "a"), (7, "a"), (9, "a"), (None, "b"), (None, None), (3, "")]
    found = exact_dedup.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), salts=3).drop("text_sha256").collect()
    expected = [(None, 7, 4, False), (7, 7, 4, True), (7, 7, 4, True), (9, 7, 4, False), (None, None, 1, True), (None, 3, 2, False), (3, 3, 2, True)]
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)


def test_exact_duplicates_shuffle_texts_once_per_step(docs):
    found = exact_dedup.exact_duplicates(docs)
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("ReusedExchange") == 1


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates(docs, nothing, texts, words):
    sets = {}
    for i, t in texts.items():
        found = WORDS.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in t or ""))
        sets[i] = {tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()
    least = {i: i for i in texts}
    changed = True
    pairs = [(a, b) for a, b in combinations(texts, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in pairs:
            if least[a] != least[b]:
                least[a] = least[b] = min(least[a], least[b])
                changed = True
    expected = {(i, len(sets[i]), least[i], least[i] == i) for i in texts}
    assert {tuple(r) for r in near_dedup.near_duplicates(docs, words).collect()} == expected
    assert near_dedup.near_duplicates(nothing, words).collect() == []


def test_pairs_far_below_the_usual_similarity_are_linked_too(spark):
    """Made-up pairs that share a little over half of their words, each pair with words of its own."""
    rows = []
    for i in range(300):
        own = lambda side: " ".join(f"{side}{i}x{k}" for k in range(24))
        both = " ".join(f"s{i}x{k}" for k in range(50))
        rows += [(2 * i, f"{both} {own('a')}"), (2 * i + 1, f"{both} {own('b')}")]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=1, percent=50)
    assert {(r.doc_id, r.component_id) for r in found.collect()} == {(i, i - i % 2) for i in range(600)}
    assert near_dedup.least_shared(80) == 12 and near_dedup.least_shared(1) == 1


def test_blocks_of_a_large_group_link_as_one(docs, monkeypatch):
    whole = {tuple(r) for r in near_dedup.near_duplicates(docs, 2).collect()}
    monkeypatch.setattr(near_dedup, "BLOCK", 4)
    assert {tuple(r) for r in near_dedup.near_duplicates(docs, 2).collect()} == whole


def test_all_rows_of_a_very_long_list_are_linked(monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 4)
    rows = lambda value, ids: pd.DataFrame({"value": value, "doc_id": ids, "sketch": [[1000 * i + k for k in range(32)] for i in ids]})
    batches = [rows(1, range(20)), rows(1, range(20, 23)), rows(1, range(23, 24)), pd.concat([rows(1, range(24, 26)), rows(2, range(30, 32))])]
    found = pd.concat(near_dedup._links_of_lists(iter(batches), 12))
    assert set(found["a"]) == {0} and set(found["b"]) == set(range(1, 26))


def test_connected_components(spark):
    chain = [(i, i + 1) for i in range(100, 130)] + [(5, 3), (3, 5), (7, 7)]
    got = {tuple(r) for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {(i, 100) for i in range(100, 131)} | {(3, 3), (5, 3)}


@pytest.mark.parametrize("subtree", [4_000_000, 3, 0])
def test_repeated_passages(docs, nothing, texts, monkeypatch, subtree):
    monkeypatch.setattr(passage_dedup, "SUBTREE", subtree)  # prefixes of one, of more and of all symbols
    words = {i: WORDS.findall(t or "") for i, t in texts.items()}
    seen = Counter(tuple(w[k : k + 35]) for w in words.values() for k in range(len(w) - 34))
    expected = set()
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - 34) if seen[tuple(w[k : k + 35])] > 1 for j in range(35)}
        expected.add((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    assert any(0 < r[2] < r[1] for r in expected)
    assert {tuple(r) for r in passage_dedup.remove_repeated_passages(docs).collect()} == expected
    assert passage_dedup.remove_repeated_passages(nothing).collect() == []


def test_frequent_prefixes_change_no_result(spark):
    """A phrase occurs over 100,000 times in all, but seldom in the stretches of text that share a passage around it."""
    names = [f"w{i}" for i in range(1000)]
    data, bounds = arrays.text_bytes(pa.array(names))
    codes = arrays.word_hashes(data, bounds[:-1], bounds[1:])
    least = min(range(1000), key=lambda i: arrays.run_hashes(np.repeat(codes[i], 11), 11)[0])
    draw = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    phrase = " ".join([names[least]] * 11)
    passage = f"{draw('a', 20)} {phrase} {draw('b', 20)}"
    # the second text is over a megabyte long, so it is always a stretch of its own
    stretches = [passage, f"{draw('c', 150_000)} {phrase} {draw('d', 40)} {passage}", " ".join([names[least]] * 100_100)]
    frames = [spark.createDataFrame([(i, t)], "doc_id long, text string").coalesce(1) for i, t in enumerate(stretches)]
    got = passage_dedup.remove_repeated_passages(frames[0].union(frames[1]).union(frames[2]))
    assert {r.doc_id: r.n_removed for r in got.collect()} == {0: 51, 1: 51, 2: 100_100}


def test_strings_of_earlier_documents(docs, nothing, texts):
    seen, expected = set(), set()
    for i, t in sorted(texts.items()):
        data = (t or "").encode()
        own = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = np.zeros(len(data), dtype=bool)
        for k, s in enumerate(own):
            if s in seen:
                gone[k : k + 50] = True
        seen.update(own)
        kept = bytes(np.frombuffer(data, np.uint8)[~gone])
        expected.add((i, len(data), int(gone.sum()), sum(v for v, _ in groupby(gone.tolist())), kept))
    got = {(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in byte_dedup.remove_earlier_strings(docs).collect()}
    assert got == expected
    assert byte_dedup.remove_earlier_strings(nothing).collect() == []


def test_anchors_with_half_their_hash_in_common_stay_apart(spark):
    """Two strings in one stretch of text whose anchors differ only in the lower half of the hash; a third text has the second."""
    data = np.random.default_rng(5).integers(97, 123, 8_000_000, dtype=np.uint8)
    at, runs = byte_dedup._anchors(data, np.array([0, len(data)]), 50, 20)
    at = at[np.argsort(runs[at], kind="stable")]
    near = np.flatnonzero(runs[at[1:]] >> np.uint64(32) == runs[at[:-1]] >> np.uint64(32))
    groups = np.uint64(spark.conf.get("spark.sql.shuffle.partitions"))
    x, y = next((at[i], at[i + 1]) for i in near if runs[at[i]] % groups != runs[at[i + 1]] % groups)

    def around(place):
        for start in range(place - 30, place + 1):
            own = data[start : start + 50]
            if byte_dedup._anchors(own, np.array([0, 50]), 50, 20)[0].tolist() == [place - start]:
                return own.tobytes().decode()

    halves = spark.sparkContext.parallelize([(0, around(x)), (1, around(y)), (2, around(y)), (3, "")], 2)
    got = byte_dedup.remove_earlier_strings(spark.createDataFrame(halves, "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_removed for r in got} == {0: 0, 1: 0, 2: 50, 3: 0}


def test_surroundings_of_a_frequent_anchor_spread_over_groups(spark, monkeypatch):
    pick = random.Random(11)
    draw = lambda n: "".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    hashed = lambda t: arrays.run_hashes(np.frombuffer(t.encode(), np.uint8).astype(np.uint64) + np.uint64(1), 20)[0]
    phrase = min((draw(20) for _ in range(3000)), key=hashed)
    left, right = draw(30), draw(30)
    texts = [draw(60) + phrase + draw(60) for _ in range(400)]
    texts += [draw(40) + phrase + right + "1", draw(50) + phrase + right + "2", "3" + left + phrase + draw(40), "4" + left + phrase + draw(50)]
    extended = byte_dedup._extended

    def small(data, begins, *others):
        assert len(begins) < 100
        return extended(data, begins, *others)

    monkeypatch.setattr(byte_dedup, "_extended", small)
    got = byte_dedup.remove_earlier_strings(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_removed for r in got if r.n_removed} == {401: 50, 403: 50}


def test_packing(docs, nothing, texts):
    from tokenizers import Tokenizer

    path = tokenizer_path(WORD_TOKENIZER)
    tokenizer, capacity = Tokenizer.from_file(path), 256
    rows = packing.pack(packing.token_pieces(docs, path, capacity), capacity).collect()
    by_doc, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(by_doc.setdefault(r.doc_id, [])) and r.length == len(r.ids)
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        by_doc[r.doc_id] += r.ids
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert by_doc == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in texts.items()}
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= capacity
    assert len(sequences) <= 1.01 * sum(r.length for r in rows) / capacity
    assert packing.pack(packing.token_pieces(nothing, path)).collect() == []


def test_words_are_encoded_as_the_tokenizer_does():
    """Random strings of letters with unusual lower cases, marks, digits and white space."""
    from tokenizers import Tokenizer

    tokenizer, pick = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER)), random.Random(6)
    letters = "aAbzİıIΣσςßẞÀéÉŒǅ.,,..;'-_09 \t\n\u0307\u0301中😀"
    texts = ["İ.", "aİ, b.", "İ\u0307."] + ["".join(pick.choices(letters, k=pick.randint(0, 12))) for _ in range(20_000)]
    ids, sizes = packing._word_encoder(tokenizer)(pa.array(texts))
    expected = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    found = [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])]
    assert [t for t, x, y in zip(texts, found, expected) if x != y] == []


def test_fullest_fill_matches_every_choice():
    pick = random.Random(3)
    for _ in range(100):
        lengths = [pick.randint(1, 30) for _ in range(7)]
        room = pick.randint(1, 60)
        fill = packing.fullest_fill(np.bincount(lengths, minlength=61), room)
        best = max(sum(c) for n in range(8) for c in combinations(lengths, n) if sum(c) <= room)
        assert sum(n * k for n, k in fill.items()) == best
        assert all(lengths.count(n) >= k for n, k in fill.items())


def test_sampled_pieces_restore_every_text(spark, docs, nothing, texts):
    path = tokenizer_path(PIECE_MODEL)
    marks = spark.createDataFrame([(-1, "▁ ▁a\r\n  \x00😀 "), (-2, "   ")], "doc_id long, text string")
    both = docs.select("doc_id", "text").union(marks)
    encoded = piece_sampling.encode_sampled(both, path, seed=1)
    first = {r.doc_id: r.ids for r in encoded.collect()}
    assert {tuple(r) for r in piece_sampling.decode(encoded, path).collect()} == {tuple(r) for r in both.collect()}
    assert first == {r.doc_id: r.ids for r in piece_sampling.encode_sampled(both.coalesce(1), path, seed=1).collect()}
    assert first != {r.doc_id: r.ids for r in piece_sampling.encode_sampled(both, path, seed=2).collect()}
    assert piece_sampling.encode_sampled(nothing, path).collect() == []


def test_languages_of_held_out_texts(spark, data_root, docs, nothing):
    table = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = language_id.train_language_model(table.where("doc_id % 2 = 0"))
    found = language_id.identify_language(table.where("doc_id % 2 = 1 and length(text) > 100"), model).join(table, "doc_id")
    right, total = found.where("lang_pred = lang").count(), found.where("lang is not null").count()
    assert right >= 0.98 * total
    odd = {r.doc_id: r for r in language_id.identify_language(docs, model).collect()}
    assert [odd[i].lang_pred for i in (80, 81, 82)] == ["und"] * 3 and len(odd) == docs.count()
    assert language_id.train_language_model(nothing) is None
    assert {r.lang_pred for r in language_id.identify_language(docs, None).collect()} == {"und"}
    assert {r.lang_pred for r in language_id.identify_language(docs, language_id.train_language_model(docs)).collect()} <= {"de", "und"}


def test_quality_agrees_with_labels_it_never_saw(spark, data_root, docs, nothing):
    table = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").withColumnRenamed("quality", "label")
    scored = quality.score_quality(table, quality.train_quality_model(table)).join(labels, "doc_id")
    counts = {(r.label, r.kept): r["count"] for r in scored.groupBy("label", "kept").count().collect()}
    assert counts.get((1, False), 0) <= 0.01 * counts[1, True]
    assert counts.get((0, True), 0) <= 0.1 * counts[0, False]
    assert quality.train_quality_model(nothing) is None
    odd = {r.doc_id: r for r in quality.score_quality(docs, quality.train_quality_model(docs)).collect()}
    assert len(odd) == docs.count() and [odd[i].quality for i in (80, 81, 82)] == [0.0] * 3
