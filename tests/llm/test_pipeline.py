"""The corpus pipeline, stage by stage."""

from __future__ import annotations

import corpus_pipeline


def _draw(seed: int, n: int) -> str:
    letters = "abcdefghijklmnopqrstuvwxyz"
    return " ".join("".join(letters[(seed * 5003 + 31 * i) // 26**k % 26] for k in range(4)) for i in range(n))


def test_rows_that_occur_twice_or_have_no_id_stay_once(spark, tmp_path):
    texts = [(0, _draw(1, 80)), (0, _draw(1, 80)), (1, _draw(2, 20)), (1, _draw(2, 20))]
    texts += [(None, _draw(3, 80)), (None, _draw(3, 80)), (None, _draw(4, 20)), (None, f"{_draw(5, 40)} {_draw(6, 40)}"), (2, f"{_draw(7, 40)} {_draw(6, 40)}")]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in texts], schema)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
    expected = {*texts[:7], (None, _draw(5, 40)), (2, _draw(7, 40))}
    got = [(r.doc_id, r.text) for r in docs.collect()]
    assert len(got) == len(expected) and set(got) == expected
    packed = corpus_pipeline.packed(spark, docs, str(tmp_path))
    assert packed.count() == len(expected)


def test_ids_and_column_names_do_not_matter(spark, tmp_path):
    """Two texts under one id, rows without id or text, and columns named like helpers of the stages."""
    texts = [(7, _draw(1, 80)), (7, f"{_draw(2, 40)} {_draw(3, 40)}"), (7, _draw(4, 20)), (None, f"{_draw(5, 40)} {_draw(3, 40)}"), (None, _draw(6, 50)), (1, None)]
    names = ["score", "lang_pred", "_letters", "_cut", "row", "row_cut", "component_id", "places", "_text", "id"]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{n} string" for n in names)
    docs = spark.createDataFrame([(i, t, "en", None, None, *names) for i, t in texts], schema)
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
        assert [f.name for f in docs.schema] == [n.split()[0] for n in schema.split(", ")]
    rows = docs.collect()
    expected = {(7, _draw(1, 80)), (7, _draw(2, 40)), (7, _draw(4, 20)), (None, _draw(5, 40)), (None, _draw(6, 50))}
    assert {(r.doc_id, r.text) for r in rows} == expected and len(rows) == len(expected)
    assert {tuple(r)[5:] for r in rows} == {tuple(names)}
    assert corpus_pipeline.packed(spark, docs, str(tmp_path)).count() == len(expected)


def test_stages_keep_clean_documents_and_act_on_the_others(spark, tmp_path):
    shared = _draw(90, 60)
    texts = [_draw(1, 80), _draw(2, 80), _draw(1, 80), f"{_draw(3, 99)} end", f"{_draw(3, 99)} fin"]
    texts += [f"{_draw(4, 50)} {shared}", f"{shared} {_draw(5, 50)}", None, "", "12 34"]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    table.write.parquet(str(tmp_path / "documents.parquet"))
    docs, left = table, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == table.columns
        left.append({r.doc_id for r in docs.collect()})
    assert left == [set(range(7)), {0, 1, 3, 4, 5, 6}, {0, 1, 3, 5, 6}, {0, 1, 3, 5, 6}]
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert kept[0] == texts[0] and kept[5] == _draw(4, 50) and kept[6] == _draw(5, 50)
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == left[-1]
