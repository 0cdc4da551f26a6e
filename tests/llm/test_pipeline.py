"""The document pipeline on invented documents."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    rnd = random.Random(2)
    letters = {"xa": "abcdef", "xb": "stuvwz"}
    prose = lambda lang, n: " ".join("".join(rnd.choices(letters[lang], k=4)) for _ in range(n))
    item, base = prose("xa", 30), prose("xb", 100)
    rows = [(i, prose(lang, 80), lang) for i, lang in enumerate(["xa", "xb"] * 40)]
    rows += [(100, base, "xb"), (101, base + " " + prose("xb", 2), "xb"), (102, f"{prose('xa', 30)} {item} {prose('xa', 9)}", "xa")]
    rows += [(103, prose("xa", 40) + " jo@mail.example", None), (104, None, "xa"), (105, "12 34", None), (103, prose("xa", 50), "xa")]
    docs = spark.createDataFrame([(i, t, lang, "s", None, "own") for i, t, lang in rows], "doc_id long, text string, lang string, source string, n_chars long, score string")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, str(tmp_path)).collect(), docs.schema)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "score"]
        kept.append({r.doc_id for r in docs.collect()})
    everything = {i for i, _, _ in rows}
    assert kept[0] == everything - {104, 105}
    assert kept[1] == kept[0] - {101}
    assert kept[2] == kept[3] == kept[1] - {102}
    assert docs.where("text like '%<EMAIL>'").count() == 1 and docs.where("doc_id = 103").count() == 2
    out = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    assert {r.doc_id for r in out} == kept[3]


def test_run(spark, sf001):
    assert corpus_pipeline.run(spark, sf001).count() > 500
