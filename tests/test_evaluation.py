"""Threshold, evaluation, distribution and chart queries against DuckDB reference SQL."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_multiset
from txrisk.operators import distributions, metrics, reports, thresholds, views
from txrisk.plans import charts, evaluation

CASES = [
    (evaluation.cost_curve, thresholds.COST_CURVE_SQL),
    (evaluation.best_threshold, thresholds.BEST_THRESHOLD_SQL),
    (evaluation.threshold_sensitivity, thresholds.THRESHOLD_SENSITIVITY_SQL),
    (evaluation.operational_threshold, thresholds.OPERATIONAL_THRESHOLD_SQL),
    (evaluation.threshold_comparison, thresholds.THRESHOLD_COMPARISON_SQL),
    (evaluation.critical_zone, thresholds.CRITICAL_ZONE_SQL),
    (evaluation.ensemble_flags, metrics.ENSEMBLE_FLAGS_SQL),
    (evaluation.confusion_matrix, metrics.CONFUSION_MATRIX_SQL),
    (evaluation.classification_report, metrics.CLASSIFICATION_REPORT_SQL),
    (evaluation.flag_counts, metrics.FLAG_COUNTS_SQL),
    (evaluation.ensemble_uplift, metrics.ENSEMBLE_UPLIFT_SQL),
    (evaluation.annual_cost_projection, metrics.ANNUAL_COST_PROJECTION_SQL),
    (evaluation.fraud_capture_summary, metrics.FRAUD_CAPTURE_SUMMARY_SQL),
    (evaluation.fraud_outcomes, metrics.FRAUD_OUTCOMES_SQL),
    (evaluation.score_stats, distributions.SCORE_STATS_SQL),
    (evaluation.score_histogram, distributions.SCORE_HISTOGRAM_SQL),
    (evaluation.score_histogram_by_class, distributions.SCORE_HISTOGRAM_BY_CLASS_SQL),
    (evaluation.expected_loss_histogram, distributions.EXPECTED_LOSS_HISTOGRAM_SQL),
    (charts.segment_expected_loss, reports.SEGMENT_EXPECTED_LOSS_SQL),
    (charts.top_segments, reports.TOP_SEGMENTS_SQL),
    (charts.top_transactions, reports.TOP_TRANSACTIONS_SQL),
    (charts.fraud_rate_series, views.FRAUD_RATE_SERIES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, query, sql):
    assert_same_multiset(query(spark, sf001), sf001, sql)


def test_percentile_flags(spark, sf001):
    # Rows whose scoring time defaults to "now" differ in that column only; compare the rest.
    got = evaluation.percentile_flags(spark, sf001).drop("scored_at")
    sql = f"SELECT * EXCLUDE (scored_at) FROM ({metrics.PERCENTILE_FLAGS_SQL})"
    assert_same_multiset(got, sf001, sql)
