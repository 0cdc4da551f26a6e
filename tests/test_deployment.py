"""Model contests and deployments that later sessions find."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from txrisk.operators import classifier
from txrisk.plans import deployment
from txrisk.plans.inputs import Inputs
from txrisk.plans.modeling import ModelInputs, score_with_bundle
from txrisk.plans.stored import open_warehouse
from txrisk.session import new_run_dir
from txrisk.sources.warehouse import Warehouse


def test_contest_deploys_the_cheaper_model(spark, sf001, monkeypatch):
    monkeypatch.setattr(classifier.train_classifier, "__defaults__", (10, *classifier.train_classifier.__defaults__[1:]))
    monkeypatch.setattr(classifier.select_class_weight, "__defaults__", (10,))
    wh = Warehouse(spark, new_run_dir(spark, "contest-test"))
    with pytest.raises(LookupError):
        deployment.deployed(wh)
    rows = {r.model_role: r for r in deployment.contest(wh, sf001).collect()}
    fact = Inputs(spark, sf001).fact
    later = fact.where("transaction_date >= '2025-01-25'")
    for role, day in (("champion", "2025-01-15"), ("challenger", "2025-01-25")):
        assert rows[role].n_given == fact.where(F.col("transaction_date") < day).count()
        assert rows[role].n_scored == later.count()
        assert rows[role].no_model_cost == later.where("is_fraud").agg(F.sum("cost_if_fraud")).first()[0]
    winner = min(rows.values(), key=lambda r: (r.total_cost, r.model_role != "champion"))
    assert [r.model_role for r in rows.values() if r.deployed] == [winner.model_role]

    # Another session scores with the winner, and gets the contest's figures.
    reopened = open_warehouse(spark.newSession(), wh.root)
    bundle = deployment.deployed(reopened)
    assert bundle.model_version.startswith(winner.model_role)
    assert reopened.read("deployments").count() == (1 if winner.model_role == "champion" else 2)
    source = ModelInputs(spark, sf001).source_rows.where("transaction_date >= '2025-01-25'")
    flagged = score_with_bundle(source, bundle).where(F.col("risk_score") >= bundle.threshold).join(later.where("NOT is_fraud"), "transaction_id")
    assert flagged.count() == winner.fp


def test_money_lost_with_and_without_the_model(spark):
    rows = [(0.9, True, 100), (0.2, True, 30), (0.9, False, 7), (0.5, False, 7), (0.1, False, 7)]
    scored = spark.createDataFrame([(s, f, Decimal(c)) for s, f, c in rows], "risk_score double, is_fraud boolean, cost_if_fraud decimal(18,6)")
    assert tuple(deployment.judged(scored, 0.5).first()) == (5, 2, 1, Decimal(130), Decimal(130))
    assert tuple(deployment.judged(scored.limit(0), 0.5).first()) == (0, 0, 0, 0, 0)


def test_nothing_to_learn_from(spark, sf001):
    assert deployment.fit_before(spark, sf001, dt.date(2024, 1, 1), "none") == (None, 0)
