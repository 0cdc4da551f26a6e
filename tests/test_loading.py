"""Loading, integrity and reporting queries against their DuckDB reference SQL."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_multiset
from txrisk.operators import integrity, loading, validation, views
from txrisk.plans import reporting, warehouse

CASES = [
    (warehouse.validate_raw_batches, validation.VALIDATE_RAW_BATCHES_SQL),
    (warehouse.conflicting_customers, validation.CONFLICTING_CUSTOMERS_SQL),
    (warehouse.load_geo_dimension, loading.LOAD_GEO_DIMENSION_SQL),
    (warehouse.upsert_customer_dimension, loading.UPSERT_CUSTOMER_DIMENSION_SQL),
    (warehouse.load_fact_transactions, loading.LOAD_FACT_TRANSACTIONS_SQL),
    (warehouse.duplicate_transaction_keys, integrity.DUPLICATE_TRANSACTION_KEYS_SQL),
    (warehouse.natural_key_collisions, integrity.NATURAL_KEY_COLLISIONS_SQL),
    (warehouse.duplicate_score_keys, integrity.DUPLICATE_SCORE_KEYS_SQL),
    (warehouse.orphan_rows, integrity.ORPHAN_ROWS_SQL),
    (warehouse.scoring_bridge, integrity.SCORING_BRIDGE_SQL),
    (reporting.fraud_rate_by_geo, views.FRAUD_RATE_BY_GEO_SQL),
    (reporting.fraud_rate_by_controls, views.FRAUD_RATE_BY_CONTROLS_SQL),
    (reporting.daily_monitoring, views.DAILY_MONITORING_SQL),
    (reporting.customer_risk_profile, views.CUSTOMER_RISK_PROFILE_SQL),
    (reporting.dataset_profile, views.DATASET_PROFILE_SQL),
    (reporting.latest_model_score, views.LATEST_MODEL_SCORE_SQL),
    (reporting.expected_loss, views.EXPECTED_LOSS_SQL),
    (reporting.investigation_queue, views.INVESTIGATION_QUEUE_SQL),
    (reporting.high_value_review_list, views.HIGH_VALUE_REVIEW_LIST_SQL),
    (reporting.model_version_monitoring, views.MODEL_VERSION_MONITORING_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_same_multiset(query(spark, folder), folder, sql)


def test_queue_order(spark, sf001):
    q = reporting.investigation_queue(spark, sf001).collect()
    assert [r.queue_rank for r in q] == list(range(1, len(q) + 1))
    keys = [(-r.expected_loss_aed, -r.risk_score, r.transaction_id) for r in q]
    assert keys == sorted(keys)


def test_registered_views_answer_sql(spark, sf001):
    names = reporting.register_views(spark, sf001)
    assert "v_investigation_queue" in names
    n = spark.sql("SELECT count(*) AS n FROM v_investigation_queue").first().n
    assert n == reporting.investigation_queue(spark, sf001).count()
    top = spark.sql("SELECT geo_area_name FROM v_fraud_rate_by_geo LIMIT 1").first()
    assert top is not None
