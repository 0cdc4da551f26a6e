"""Quality scores: sparse vectors, learning, and held-out accuracy."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from txrisk.llm import quality_classifier as qc

ODD_TEXTS = [None, "", "   \n", "a", "Ärger Ärger Ärger", "x!! y!! x!! y!!", "one two one two | three", " wide blank"]


def expected_shape(text: str | None) -> list[float]:
    """The values of a text's vector, largest first, from a plain count of its n-grams."""
    tokens = [m.group() for m in re.finditer(r"(?:[A-Za-z0-9]|[^\x00-\x7f])+|([\x21-\x2f\x3a-\x40\x5b-\x60\x7b-\x7e])\1*", (text or "").lower())]
    pairs = Counter(zip(tokens, tokens[1:]))
    counts = [*Counter(tokens).values(), *pairs.values()]
    if repeats := sum(pairs.values()) - len(pairs):
        counts.append(repeats)
    norm = math.sqrt(sum(c * c for c in counts))
    return sorted((c / norm for c in counts), reverse=True)


def test_vectors_count_words_and_pairs():
    row, bucket, value = qc.sparse_vectors(pa.array(ODD_TEXTS))
    for i, text in enumerate(ODD_TEXTS):
        assert sorted(value[row == i], reverse=True) == pytest.approx(expected_shape(text)), text
    assert (bucket[row == 5] == 0).sum() == 1   # this text repeats pairs
    again = qc.sparse_vectors(pa.array(["between", *ODD_TEXTS[4:5]]))
    assert np.array_equal(bucket[row == 4], again[1][again[0] == 1])   # neighbours don't matter


def test_learns_marks_and_repeats_but_not_the_words(spark, make_docs):
    """Texts made up for the test: the bad ones repeat a phrase or carry marks, whatever their words."""
    rnd = np.random.default_rng(1)

    def text(i):
        words = ["".join(rnd.choice(list("aeioulnrst"), 5)) for _ in range(30)]
        if i % 4 == 0:
            return " ".join(w + "@@" for w in words)
        return " ".join(words[:3] * 10 if i % 4 == 1 else words)

    docs = make_docs([(i, text(i)) for i in range(600)])
    labels = spark.createDataFrame([(i, int(i % 4 > 1)) for i in range(400)], "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in qc.predict(docs, qc.fit(docs, labels), ["doc_id"]).collect()}
    assert len(scores) == 600
    right = [(scores[i] >= 0.5) == (i % 4 > 1) for i in range(400, 600)]
    assert np.mean(right) > 0.95


def test_odd_rows_and_labels(spark, make_docs):
    """Null and empty texts get the bias score; null and unknown labels teach nothing; other columns are left alone."""
    docs = make_docs([(None, "no id"), (1, None), (2, ""), (3, "good words here"), (3, "good words here"), (4, "x " * 50_000)])
    docs = docs.withColumnRenamed("source", "score").withColumnRenamed("lang", "label")
    labels = spark.createDataFrame([(3, 1), (3, 0), (4, 0), (1, None), (2, 7), (None, 1)], "doc_id long, quality int")
    rows = qc.predict(docs, qc.fit(docs, labels), ["doc_id"]).collect()
    assert len(rows) == 6 and all(0 <= r["score"] <= 1 for r in rows)
    by_id = {r["doc_id"]: r["score"] for r in rows}
    assert by_id[1] == by_id[2] and by_id[3] > by_id[4]


def test_without_labels_or_documents(spark, make_docs):
    docs = make_docs([(1, "text")])
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [r["score"] for r in qc.predict(docs, qc.fit(docs, none), ["doc_id"]).collect()] == [0.5]
    model = qc.fit(docs.limit(0), none)
    assert qc.predict(docs.limit(0), model, ["doc_id"]).count() == 0


def test_held_out_accuracy(spark, sf001):
    """Documents that took no part in learning are told apart."""
    found = qc.document_scores(spark, sf001)
    assert found.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()
    labels = spark.read.parquet(f"{sf001}/labels.parquet").where("quality is not null").select("doc_id", "quality")
    rows = found.where("held_out").join(labels, "doc_id").collect()
    good, bad = ([r["score"] for r in rows if r["quality"] == q] for q in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.97
    assert np.mean([r["predicted"] == r["quality"] for r in rows]) > 0.95
