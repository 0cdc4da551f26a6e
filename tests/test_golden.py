"""Metric and threshold arithmetic against known worked examples."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from txrisk.operators import metrics, thresholds


def test_classification_report_known_counts(spark):
    cm = spark.createDataFrame([("classifier", 56589, 275, 11, 87)],
                               "flag_name string, tn long, fp long, fn long, tp long")
    rep = {r.label: r for r in metrics.classification_report(cm).collect()}
    r4 = lambda x: round(x, 4)
    assert (r4(rep["1"].precision), r4(rep["1"].recall), r4(rep["1"].f1)) == (0.2403, 0.8878, 0.3783)
    assert (r4(rep["0"].precision), r4(rep["0"].recall), r4(rep["0"].f1)) == (0.9998, 0.9952, 0.9975)
    assert r4(rep["accuracy"].f1) == 0.9950 and rep["accuracy"].precision is None
    assert (r4(rep["macro avg"].precision), r4(rep["macro avg"].recall), r4(rep["macro avg"].f1)) == (0.6201, 0.9415, 0.6879)
    assert (r4(rep["weighted avg"].precision), r4(rep["weighted avg"].recall), r4(rep["weighted avg"].f1)) == (0.9985, 0.9950, 0.9964)
    assert rep["1"].support == 98 and rep["0"].support == 56864


def test_annual_projection_known_inputs(spark):
    # 56,953 main rows (274 flagged legitimate, one missed fraud costing 8,347.087779) and 9
    # high-value rows.
    rows = ([(False, True, Decimal("100"), Decimal("419"))] * 274
            + [(True, False, Decimal("100"), Decimal("8347.087779"))]
            + [(False, False, Decimal("100"), Decimal("419"))] * (56953 - 275)
            + [(False, False, Decimal("60000"), Decimal("251400"))] * 9)
    df = spark.createDataFrame(rows, "is_fraud boolean, flag_xgb boolean, amount decimal(18,6), cost_if_fraud decimal(18,6)")
    r = metrics.annual_cost_projection(df).first()
    assert (r.n_main, r.n_high, r.n_fp, r.n_fn) == (56953, 9, 274, 1)
    assert round(r.annual_fp_cost, 2) == 2886590.70
    assert round(r.annual_fn_cost, 2) == 1758731.82
    assert round(r.annual_manual_cost, 2) == 379260.09
    assert round(r.annual_total_cost, 2) == 5024582.61


def test_ensemble_uplift_known_counts(spark):
    rows = ([(True, True, True)] * 87 + [(True, False, False)] * 11
            + [(False, True, True)] * 275 + [(False, False, True)] * 336 + [(False, False, False)] * 50)
    df = spark.createDataFrame(rows, "is_fraud boolean, flag_xgb boolean, ensemble_flag boolean")
    r = metrics.ensemble_uplift(df).first()
    assert (r.extra_frauds_caught, r.extra_false_positives) == (0, 336)
    assert (round(r.ensemble_precision, 4), round(r.ensemble_recall, 4)) == (0.1246, 0.8878)


def test_cost_curve_worked_example(spark):
    rows = [(False, 0.05, Decimal("1")), (False, 0.2, Decimal("1")), (False, 0.6, Decimal("1")),
            (True, 0.2, Decimal("41.9")), (True, 0.9, Decimal("419"))]
    df = spark.createDataFrame(rows, "is_fraud boolean, risk_score double, cost_if_fraud decimal(18,6)")
    grid = ((0.1, 0.1, 1), (0.2, 0.2, 1), (0.5, 0.5, 1), (0.95, 0.95, 1))
    curve = thresholds.cost_curve(df, segments=grid).collect()
    assert [float(r.cost) for r in curve] == [100.0, 100.0, 91.9, 460.9]
    assert thresholds.best_threshold(thresholds.cost_curve(df, segments=grid)).first().thr == 0.5


def test_cost_curve_matches_brute_force(spark):
    import numpy as np
    rng = np.random.default_rng(7)
    scores = rng.random(400).round(3)
    fraud = rng.random(400) < 0.2
    costs = (rng.random(400) * 1000).round(2)
    df = spark.createDataFrame(
        [(bool(f), float(s), Decimal(str(c))) for f, s, c in zip(fraud, scores, costs)],
        "is_fraud boolean, risk_score double, cost_if_fraud decimal(18,6)")
    curve = thresholds.cost_curve(df).collect()
    for r in curve:
        flagged = scores >= r.thr
        fp = int((flagged & ~fraud).sum())
        fn = int((~flagged & fraud).sum())
        assert (r.fp, r.fn) == (fp, fn)
        want = 50 * fp + sum(Decimal(str(c)) for c, m in zip(costs, ~flagged & fraud) if m)
        assert r.cost == want


def test_operational_zone_example(spark):
    curve = spark.createDataFrame(
        [(0, 0.05, Decimal(101)), (1, 0.12, Decimal(104)), (2, 0.15, Decimal(120)),
         (3, 0.20, Decimal(100)), (4, 0.25, Decimal(103))],
        "idx int, thr double, cost decimal(38,6)").withColumn("fp", F.lit(0).cast("long")) \
        .withColumn("fn", F.lit(0).cast("long"))
    r = thresholds.operational_threshold(curve).first()
    assert r.best_thr == 0.20 and r.zone_lo == 0.12 and r.zone_hi == 0.25 and r.operational_thr == 0.12


def test_zero_cost_falls_back_to_best(spark):
    curve = spark.createDataFrame([(0, 0.1, Decimal(0)), (1, 0.2, Decimal(0))],
                                  "idx int, thr double, cost decimal(38,6)") \
        .withColumn("fp", F.lit(0).cast("long")).withColumn("fn", F.lit(0).cast("long"))
    r = thresholds.operational_threshold(curve).first()
    assert r.operational_thr == r.best_thr == 0.1


def test_full_grid_shape():
    g = thresholds.grid_values()
    assert len(g) == 160 and len(set(g)) == 158
    assert round(g[9], 4) == 0.1621 and round(g[10], 4) == 0.1790


def test_exact_quantiles_match_numpy(spark):
    import numpy as np

    from txrisk.operators.quantiles import exact_quantiles

    rng = np.random.default_rng(9)
    vals = np.round(rng.random(1001), 2)          # many ties
    groups = rng.integers(0, 3, 1001)
    df = spark.createDataFrame([(int(g), float(v)) for g, v in zip(groups, vals)] + [(1, float("nan")), (2, None)],
                               "g int, v double")
    probs = [0.0, 0.01, 0.5, 0.99, 0.995, 1.0]
    got = {(r.g, r.p): (r.n, r.quantile) for r in exact_quantiles(df, "v", probs, group="g").collect()}
    for g in range(3):
        x = vals[groups == g]
        for p in probs:
            n, q = got[(g, p)]
            assert n == len(x)
            assert q == pytest.approx(float(np.percentile(x, 100 * p)), abs=1e-12)
