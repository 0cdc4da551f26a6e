"""Boundary cases of loading and reporting, on small raw batches made up for these tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from txrisk import schemas
from txrisk.operators import loading, sinks, validation, views
from txrisk.plans.loading_jobs import load_new_batches
from txrisk.sources.warehouse import Warehouse

INGESTED = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)


def raw_row(tid, batch, t=1000.0, amount="10.00", cls=0, area="Cedar Flats", customer=1,
            ctype="LOCAL", age=30, is_3ds=1, tok=0, ttype="B2C"):
    # Made-up delivery rows for the tests.
    v = [0.1] * 28
    return (tid, batch, INGESTED, t, *v, None if amount is None else Decimal(amount), cls, ttype,
            None if t is None else t / 86400, area, customer, ctype, age, is_3ds, tok)


def raw_df(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW)


def geo(spark):
    return spark.createDataFrame([(1, "Cedar Flats"), (2, "Opal Heights")], schemas.DIM_GEO)


def customers(spark):
    return spark.createDataFrame([(1, "EXPAT", 29), (9, "LOCAL", 50)], schemas.DIM_CUSTOMER)


def fact_of(spark, rows):
    raw = raw_df(spark, rows)
    acc = validation.accepted_rows(raw)
    dim = loading.load_geo_dimension(acc, geo(spark))
    return loading.build_fact(acc, dim)


def test_high_value_cost_rounding_and_dates(spark):
    fact = {r.transaction_id: r for r in fact_of(spark, [
        raw_row(1, 1, t=86399.5, amount="49999.999999"),
        raw_row(2, 1, t=86400.0, amount="50000.000000"),
        raw_row(3, 1, t=259200.0, amount="0.000050"),
    ]).collect()}
    assert not fact[1].flag_over_50k and fact[2].flag_over_50k
    assert fact[3].cost_if_fraud == Decimal("0.000210")
    assert [fact[i].transaction_date for i in (1, 2, 3)] == [
        dt.date(2025, 1, 1), dt.date(2025, 1, 2), dt.date(2025, 1, 4)]
    assert fact[1].transaction_ts == dt.datetime(2025, 1, 1, 23, 59, 59, 500000)


def test_incomplete_rows_dropped(spark):
    rows = [raw_row(1, 1), raw_row(2, 1, customer=None), raw_row(3, 1, amount=None),
            raw_row(4, 1, cls=None), raw_row(5, 1, area=None)]
    assert [r.transaction_id for r in fact_of(spark, rows).collect()] == [1]


@pytest.mark.parametrize("bad,rule", [
    (dict(amount="-1.00"), "amount_negative"),
    (dict(t=None), "time_missing"),
    (dict(is_3ds=None), "control_missing"),
    (dict(age=121), "age_value"),
    (dict(ctype="expat"), "customer_type_value"),
    (dict(ttype="b2b "), "type_value"),
    (dict(cls=2), "class_value"),
    (dict(tok=2), "control_value"),
])
def test_bad_row_rejects_its_batch(spark, bad, rule):
    raw = raw_df(spark, [raw_row(1, 1), raw_row(2, 2, customer=2, **bad), raw_row(3, 2)])
    got = {(r.batch_id, r.rule) for r in validation.validate_raw_batches(raw).collect()}
    assert got == {(2, rule)}
    assert [r.batch_id for r in validation.accepted_batches(raw).collect()] == [1]


def test_customer_conflict_and_later_change(spark):
    raw = raw_df(spark, [
        raw_row(1, 1, customer=5, ctype="LOCAL", age=40),
        raw_row(2, 1, customer=5, ctype="LOCAL", age=41),     # conflict: batch 1 rejected
        raw_row(3, 2, customer=1, ctype="LOCAL", age=31),     # stored customer 1 changes
        raw_row(4, 3, customer=1, ctype="EXPAT", age=32),     # and changes again later
    ])
    conflicts = validation.conflicting_customers(raw).collect()
    assert [(r.batch_id, r.customer_id, r.n_pairs, r.n_rows) for r in conflicts] == [(1, 5, 2, 2)]
    dim = {r.customer_id: (r.customer_type, r.age) for r in
           loading.upsert_customer_dimension(validation.accepted_rows(raw), customers(spark)).collect()}
    assert dim == {1: ("EXPAT", 32), 9: ("LOCAL", 50)}


def test_redelivery_keeps_first_batch(spark):
    rows = [raw_row(1, 2, amount="20.00"), raw_row(1, 2, amount="20.00"), raw_row(1, 3, amount="99.00")]
    fact = fact_of(spark, rows).collect()
    assert len(fact) == 1 and fact[0].amount == Decimal("20.000000")


def test_new_area_variants_get_new_ids(spark):
    raw = raw_df(spark, [raw_row(1, 1, area=" Cedar Flats"), raw_row(2, 1, area="cedar flats"),
                         raw_row(3, 1, area="Cedar Flats")])
    dim = {r.geo_area_name: r.geo_area_id for r in
           loading.load_geo_dimension(validation.accepted_rows(raw), geo(spark)).collect()}
    assert dim["Cedar Flats"] == 1 and dim["Opal Heights"] == 2
    assert sorted([dim[" Cedar Flats"], dim["cedar flats"]]) == [3, 4]


def test_day_without_fraud(spark):
    fact = fact_of(spark, [raw_row(1, 1, t=10.0, amount="10.00"), raw_row(2, 1, t=20.0, amount="20.01"),
                           raw_row(3, 1, t=90000.0, cls=1, amount="5.00")])
    days = {r.transaction_date: r for r in views.daily_monitoring(fact).collect()}
    d1 = days[dt.date(2025, 1, 1)]
    assert d1.fraud_amount == Decimal("0.00") and d1.avg_amount_fraud is None
    assert d1.avg_amount == Decimal("15.01")   # 15.005 rounds half up
    assert days[dt.date(2025, 1, 2)].fraud_rate_pct == Decimal("100.0000")


def test_latest_score_ties_and_unscored(spark):
    fact = fact_of(spark, [raw_row(1, 1), raw_row(2, 1), raw_row(3, 1)])
    d = dt.date(2025, 1, 1)
    t1 = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)
    t2 = dt.datetime(2025, 2, 2, tzinfo=dt.timezone.utc)
    scores = spark.createDataFrame([
        (1, d, "gbt_v1", t1, 0.1, 0.5, False), (1, d, "gbt_v1", t2, 0.2, 0.5, False),
        (2, d, "gbt_v2", t1, 0.3, 0.5, False), (2, d, "gbt_v2_hotfix", t1, 0.4, 0.5, False),
        (2, d, "gbt_v2_hotfix", t1, 0.4, 0.5, False),
        (1, dt.date(2025, 1, 2), "gbt_v9", t2, 0.9, 0.5, True),   # wrong date: an orphan
    ], schemas.MODEL_SCORES)
    got = {r.transaction_id: (r.model_version, r.risk_score) for r in
           views.latest_model_score(fact, scores).collect()}
    assert got == {1: ("gbt_v1", 0.2), 2: ("gbt_v2_hotfix", 0.4)}


def test_natural_key_ambiguity_and_threshold_equality(spark):
    fact = fact_of(spark, [raw_row(1, 1, t=5.0, customer=7, amount="50.00"),
                           raw_row(2, 1, t=5.0, customer=7, amount="50.000000"),
                           raw_row(3, 1, t=6.0, customer=7, amount="50.00")])
    scored = spark.createDataFrame(
        [(5.0, 7, Decimal("50"), 0.2), (6.0, 7, Decimal("50"), 0.1621), (6.5, 7, Decimal("50"), 0.3),
         (None, 7, Decimal("50"), 0.3)],
        "time_seconds double, customer_id long, amount decimal(18,6), risk_score double")
    m = {(r.time_seconds, r.reason) for r in sinks.match_natural_keys(scored, fact).collect()}
    assert m == {(5.0, "ambiguous"), (6.0, None), (6.5, "no_match"), (None, "null_key")}
    keyed = sinks.match_natural_keys(scored, fact).where("reason IS NULL")
    stamped = sinks.stamp_scores(keyed, "xgb_v4", 0.1621, dt.datetime(2025, 3, 1)).first()
    assert stamped.flag_xgb and stamped.transaction_id == 3


def test_invalid_score_rejects_batch(spark):
    df = spark.createDataFrame([(0.5,), (float("nan"),)], "risk_score double")
    assert sinks.only_if_valid(df, df).count() == 0


def test_rerun_and_restart_load_nothing_twice(spark, tmp_path):
    raw = raw_df(spark, [raw_row(1, 1), raw_row(2, 2), raw_row(1, 3), raw_row(3, 3)])
    wh = Warehouse(spark, str(tmp_path / "wh"))
    load_new_batches(wh, raw.where("batch_id = 1"), geo(spark), customers(spark))
    load_new_batches(wh, raw, geo(spark), customers(spark))
    report = load_new_batches(wh, raw, geo(spark), customers(spark))
    assert sorted(r.transaction_id for r in wh.read("fact_transactions").collect()) == [1, 2, 3]
    assert {r.batch_id: r.n_loaded for r in report.collect()} == {1: 1, 2: 1, 3: 1}


def test_anomaly_rows_validation(spark):
    fact = fact_of(spark, [raw_row(1, 1), raw_row(2, 1), raw_row(3, 1)])
    d = dt.date(2025, 1, 1)
    t = dt.datetime(2025, 2, 3, tzinfo=dt.timezone.utc)
    now = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    rows = spark.createDataFrame([
        (1, d, "m1", t, 0.5, True, False), (1, d, "m1", t, 0.5, True, False),   # exact repeat
        (2, d, "m1", t, 0.1, False, False), (2, d, "m1", t, 0.2, False, False),  # clashing key
        (3, d, "m1", None, None, None, None),                                    # defaults
        (9, d, "m1", t, 0.3, False, True),                                       # unknown
    ], schemas.ANOMALY_SCORES)
    stored, quarantined = sinks.validate_anomaly_rows(rows, fact, now)
    got = {(r.transaction_id, r.scored_at, r.iforest_score) for r in stored.collect()}
    assert got == {(1, t.replace(tzinfo=None), 0.5), (3, now.replace(tzinfo=None), None)}
    reasons = sorted(r.reason for r in quarantined.collect())
    assert reasons == ["key_clash", "key_clash", "unknown_transaction"]
