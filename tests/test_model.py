"""Feature preparation and the classifier on small inputs built here."""

from __future__ import annotations

import datetime as dt
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from txrisk.operators import classifier, features
from txrisk.sources.bundle import Bundle, load_bundle, save_bundle

DAY = dt.date(2025, 1, 1)


def _staging_rows(spark, n, rng, signal=True):
    rows = []
    for i in range(n):
        fraud = bool(rng.random() < 0.1)
        v = [float(rng.standard_normal() + (3.0 if (fraud and signal and k < 3) else 0.0)) for k in range(28)]
        rows.append((i, DAY, *v, float(rng.uniform(1, 500)), "B2B" if i % 3 == 0 else "B2C",
                     float(i % 31), "LOCAL" if i % 4 == 0 else "EXPAT", 20 + i % 50, i % 2, (i // 2) % 2,
                     ["Cedar Flats", "Opal Heights", None][i % 3], fraud))
    cols = (["transaction_id long", "transaction_date date"] + [f"v{k} double" for k in range(1, 29)]
            + ["amount double", "transaction_type string", "time_days double", "customer_type string",
               "age int", "is_3ds int", "is_tokenized int", "geo_area string", "is_fraud boolean"])
    return spark.createDataFrame(rows, ", ".join(cols))


def test_scaling_uses_the_population_deviation(spark):
    rows = _staging_rows(spark, 3, np.random.default_rng(4)).withColumn("amount", F.col("transaction_id") + 1.0)
    spec = features.fit_features(rows)
    scaled = [r.features[spec.names.index("amount")] for r in features.apply_features(rows, spec).orderBy("transaction_id").collect()]
    assert [round(v, 6) for v in scaled] == [-1.224745, 0.0, 1.224745]


def test_features_fitted_on_train_only(spark):
    rng = np.random.default_rng(1)
    df = _staging_rows(spark, 300, rng)
    train = df.where(F.col("transaction_id") < 200)
    spec = features.fit_features(train)
    assert spec.areas == ["Cedar Flats", "Opal Heights"]
    assert spec.names[:29] == [f"v{k}" for k in range(1, 29)] + ["amount"]
    out = features.apply_features(train, spec).collect()
    mat = np.array([[np.nan if v is None else v for v in r.features] for r in out])
    assert np.allclose(np.nanmean(mat, axis=0), 0, atol=1e-9)
    stds = np.nanstd(mat, axis=0)
    assert np.all((np.abs(stds - 1) < 1e-9) | (stds < 1e-12))


def test_unknown_values_are_null_and_unseen_area_zero(spark):
    rng = np.random.default_rng(2)
    df = _staging_rows(spark, 50, rng)
    spec = features.fit_features(df)
    odd = df.limit(1).withColumn("transaction_type", F.lit("b2b ")).withColumn("geo_area", F.lit("Nowhere"))
    row = features.apply_features(odd, spec).first()
    names = row.feature_names
    assert row.features[names.index("transaction_type")] is None
    raw_zero = [(0.0 - m) / s for m, s in zip(spec.means[-2:], spec.stds[-2:])]
    assert row.features[-2:] == pytest.approx(raw_zero)


def test_classifier_finds_planted_signal_and_bundle_round_trip(spark):
    rng = np.random.default_rng(3)
    df = _staging_rows(spark, 600, rng)
    spec = features.fit_features(df)
    prepared = features.apply_features(df, spec, keep=["transaction_id", "transaction_date", "is_fraud"])
    model = classifier.train_classifier(prepared, pos_weight=5.0, rounds=20)
    scored = classifier.score(prepared, model).select("is_fraud", "risk_score").collect()
    s = np.array([r.risk_score for r in scored])
    y = np.array([r.is_fraud for r in scored])
    assert np.all((s >= 0) & (s <= 1))
    pos, neg = s[y], s[~y]
    auc = np.mean([(p > n) + 0.5 * (p == n) for p in pos for n in neg])
    assert auc > 0.9
    path = tempfile.mkdtemp(prefix="bundle-") + "/b"
    save_bundle(spark, Bundle(model, spec, 0.2, "test_v1", 5.0), path)
    loaded = load_bundle(spark, path)
    assert (loaded.threshold, loaded.model_version) == (0.2, "test_v1")
    again = classifier.score(features.apply_features(df, loaded.spec, keep=["transaction_id"]), loaded.model)
    before = classifier.score(prepared, model).select("transaction_id", F.col("risk_score").alias("a"))
    assert again.join(before, "transaction_id").where(F.col("risk_score") != F.col("a")).count() == 0


def test_models_of_several_weights_take_the_jobs_of_one(spark):
    rows = _staging_rows(spark, 400, np.random.default_rng(5))
    prepared = features.apply_features(rows, features.fit_features(rows), keep=["transaction_id", "is_fraud"]).cache()
    jobs, models = {}, {}
    for weights in ([1.0], [9.0, 3.0, 1.0]):
        spark.sparkContext.setJobGroup(f"fit-{len(weights)}", "")
        models[len(weights)] = classifier.train_classifiers(prepared, weights, rounds=5)
        jobs[len(weights)] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"fit-{len(weights)}"))
    assert 0 < jobs[3] <= jobs[1] + 3
    assert models[3][2] == models[1][0] and models[3][0] != models[3][1]
    # The first tree holds the weighted mean label of each leaf, here compared with a plain calculation.
    first = models[1][0]
    data = prepared.select("features", "is_fraud").collect()
    leaf_of = {}
    for r in data:
        node = 0
        while node < 7:
            x = r.features[first.features[0][node]] or 0.0
            node = 2 * node + (1 if x <= first.thresholds[0][node] else 2)
        leaf_of.setdefault(node - 7, []).append(1.0 if r.is_fraud else -1.0)
    for leaf, labels in leaf_of.items():
        assert first.leaves[0][leaf] == pytest.approx(np.mean(labels), abs=1e-5)


def test_class_weight_candidates(spark):
    df = spark.createDataFrame([(False,)] * 90 + [(True,)] * 10, "is_fraud boolean")
    rows = classifier.class_weight_candidates(df).collect()
    assert [r.pos_weight for r in rows] == [9.0, 4.5, 2.25, 1.125, 0.5625, 10.0]


def test_training_job_laws(spark):
    import os

    from txrisk.plans import modeling

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    summary = modeling.train_fraud_classifier(spark, folder).first()
    assert summary.operational_thr <= summary.best_thr
    board = modeling.select_class_weight(spark, folder).collect()
    assert len(board) == 6 and sum(r.chosen for r in board) == 1
    assert board[5].pos_weight == 10.0
    test_rows = modeling.stratified_split(spark, folder).where("split = 'test'").count()
    assert summary.tn + summary.fp + summary.fn + summary.tp == test_rows
    same = modeling.save_and_load_model_bundle(spark, folder)
    assert same.where(~F.col("same")).count() == 0 and same.count() > 0
    scores = modeling.score_transactions(spark, folder)
    assert scores.where((F.col("risk_score") < 0) | (F.col("risk_score") > 1)).count() == 0
