"""Language identification: held-out accuracy, rejection, and small or empty tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from txrisk.llm import language_id


def test_held_out_documents_are_recognised(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = language_id.document_languages(spark, sf001)
    assert found.count() == docs.count()
    rows = found.where("held_out").join(docs.select("doc_id", "lang"), "doc_id").where("lang is not null").collect()
    assert np.mean([r["lang_pred"] == r["lang"] for r in rows]) > 0.98
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_odd_rows(spark, make_docs):
    """Made-up words of two languages; null, empty and letterless texts, copies and clashing names."""
    north, south = "skov fjord vind bjerg hav strand ", "playa monte viento bosque arena costa "
    rows = [(i, (north if i % 2 else south) * (1 + i % 5)) for i in range(60)] + [(i, north) for i in range(60, 90)]
    rows += [(100, None), (101, ""), (102, "123 !!"), (103, south * 5_000)]
    docs = make_docs(rows).withColumn("lang", F.when(F.col("doc_id") < 90, F.when(F.col("text").startswith("skov"), "n").otherwise("s")))
    docs = docs.withColumnRenamed("source", "accepted")
    found = {r["doc_id"]: r for r in language_id.predict(docs, language_id.fit(docs), ["doc_id"]).collect()}
    assert all(found[i]["lang_pred"] == ("n" if i % 2 else "s") for i in range(60)) and found[103]["lang_pred"] == "s"
    assert {(found[i]["lang_pred"], found[i]["score"], found[i]["accepted"]) for i in (100, 101, 102)} == {("und", 0.0, False)}


@pytest.mark.parametrize("rows", [[], [(1, "text without any label"), (2, None)]])
def test_without_labels(spark, make_docs, rows):
    docs = make_docs(rows).withColumn("lang", F.lit(None).cast("string"))
    model = language_id.fit(docs)
    found = language_id.predict(docs, model, ["doc_id"]).collect()
    assert [(r["lang_pred"], r["score"]) for r in found] == [("und", 0.0)] * len(rows)
    assert language_id.keep_recognised(docs, model).count() == 0
