"""Calibration, customer behaviour, version comparison and alerts: reference SQL and worked cases."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest
from txrisk.operators import calibration, customers
from txrisk.plans import warehouse
from txrisk.plans.inputs import Inputs


def test_calibration_steps(spark):
    rows = [("a", 0.1, False), ("a", 0.2, True), ("a", 0.3, False), ("a", 0.4, True), ("none", 0.7, False), ("none", 0.9, False)]
    labelled = spark.createDataFrame(rows, "model_version string, risk_score double, is_fraud boolean")
    steps = calibration.fit_calibration(labelled)
    got = {(r.model_version, r.risk_score): r.calibrated_score for r in calibration.calibrated(labelled, steps).collect()}
    assert got == {("a", 0.1): 0, ("a", 0.2): 0.5, ("a", 0.3): 0.5, ("a", 0.4): 1, ("none", 0.7): 0, ("none", 0.9): 0}
    # New scores take the step they fall on; an unknown version has none.
    new = spark.createDataFrame([("a", x) for x in (0.0, 0.15, 0.25, 0.39, 1.0)] + [("b", 0.5)], "model_version string, risk_score double")
    got = {r.risk_score: r.calibrated_score for r in calibration.calibrated(new, steps).collect()}
    assert got == {0.0: 0, 0.15: 0, 0.25: 0.5, 0.39: 0.5, 1.0: 1, 0.5: None}
    assert calibration.fit_calibration(labelled.limit(0)).count() == 0


def test_decisions_weigh_amounts(spark):
    """Made-up scores: half of the earlier ones at 0.5 were fraud, so only large amounts are flagged."""
    early, late = dt.date(2025, 1, 1), dt.date(2025, 1, 30)
    rows = [(1, early, "a", 0.5, 10, True, False), (2, early, "a", 0.5, 10, False, False), (3, late, "a", 0.5, 99, True, True),
            (4, late, "a", 0.6, 101, False, False), (5, late, "b", 0.9, 1, False, True)]
    scored = spark.createDataFrame([(*r[:4], Decimal(r[4]), *r[5:]) for r in rows],
                                   "transaction_id long, transaction_date date, model_version string, risk_score double, "
                                   "cost_if_fraud decimal(18,6), is_fraud boolean, flag_xgb boolean")
    decided = calibration.decide_by_expected_cost(scored)
    assert {r.transaction_id: (r.fraud_probability, r.flag_by_cost) for r in decided.collect()} == {3: (0.5, False), 4: (0.5, True), 5: (None, True)}
    costs = {r.flag_name: (r.fp, r.fn, r.total_cost) for r in calibration.decision_costs(decided).collect()}
    assert costs == {"flag_by_cost": (2, 1, Decimal(199)), "flag_xgb": (1, 0, Decimal(50))}


def test_velocity_at_the_edges(spark):
    """Made-up payments: equal times, exactly a day apart, around midnight, and one busy customer."""
    base = dt.datetime(2025, 1, 2, 0, 0, 0)
    offsets = [(1, 0), (1, 0), (1, 86_400), (1, 86_400.000001), (1, 90_000), (2, -0.5), (2, 0.5), (3, 0), (3, 400_000)]
    offsets += [(4, (i * 7919) % 200_000) for i in range(1_500)]
    rows = [(i, base.date(), c, base + dt.timedelta(seconds=s), Decimal(i + 1)) for i, (c, s) in enumerate(offsets)]
    fact = spark.createDataFrame(rows, "transaction_id long, transaction_date date, customer_id long, transaction_ts timestamp, amount decimal(18,6)")
    by_customer = defaultdict(list)
    for i, _, c, at, amount in rows:
        by_customer[c].append((at, amount))
    for slots in (24, 1, 96):
        got = {r.transaction_id: r for r in customers.customer_velocity(fact, slots).collect()}
        assert len(got) == len(rows)
        for i, _, c, at, _ in rows:
            earlier = [(t, a) for t, a in by_customer[c] if t < at]
            day = [a for t, a in earlier if at - t <= dt.timedelta(days=1)]
            last = max((t for t, _ in earlier), default=None)
            assert (got[i].n_prior_24h, got[i].amount_prior_24h) == (len(day), sum(day))
            assert got[i].seconds_since_previous == (None if last is None else (at - last).total_seconds())
