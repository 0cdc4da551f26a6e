"""Threshold, evaluation and distribution queries over the expected-loss rows.

The evaluation rows are the expected-loss rows (every scored, loaded transaction with its
label, latest score, cost if fraud and classifier flag).  Callers of the operators may pass
one split's rows instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators import distributions, metrics, quantiles, sinks, thresholds, views
from txrisk.plans.inputs import Inputs

IFOREST_FLAG_PERCENTILE = 0.995


class EvaluationInputs(Inputs):
    """Inputs plus the expected-loss rows and the validated anomaly rows."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.now = dt.datetime.now(dt.timezone.utc)

    @property
    def el(self) -> DataFrame:
        if not hasattr(self, "_el"):
            self._el = views.scored_transactions(self.fact, self.scores, self.latest)
        return self._el

    @property
    def anomaly_scores(self) -> DataFrame:
        stored, _ = sinks.validate_anomaly_rows(self.table("anomaly_rows"), self.fact, self.now)
        return stored


def _curve(spark, folder) -> DataFrame:
    return thresholds.cost_curve(EvaluationInputs(spark, folder).el)


def cost_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Cost, false positives and misses at each of the 160 full-grid thresholds."""
    return _curve(spark, folder)


def best_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """The cheapest threshold (lowest on ties)."""
    return thresholds.best_threshold(_curve(spark, folder))


def threshold_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Curve points within 0.10 of the best threshold, with cost increase in percent."""
    return thresholds.threshold_sensitivity(_curve(spark, folder).cache())


def operational_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """The robust zone within 5% of the minimum cost and its lowest threshold."""
    return thresholds.operational_threshold(_curve(spark, folder).cache())


def threshold_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Errors and cost at the best versus the operational threshold."""
    return thresholds.threshold_comparison(_curve(spark, folder).cache())


def critical_zone(spark: SparkSession, folder: str) -> DataFrame:
    """The cost curve at and above threshold 0.90."""
    return thresholds.critical_zone(_curve(spark, folder))


def ensemble_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Classifier flag combined with the stored detector flags."""
    inp = EvaluationInputs(spark, folder)
    return metrics.ensemble_flags(inp.el, inp.anomaly_scores)


def _with_ensemble(inp: EvaluationInputs) -> DataFrame:
    return metrics.with_detector_flags(inp.el, inp.anomaly_scores).withColumn(
        "ensemble_flag", metrics.ensemble_flag())


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """tn, fp, fn, tp of the classifier flag and of the ensemble flag."""
    rows = _with_ensemble(EvaluationInputs(spark, folder))
    return metrics.confusion_matrix(rows, {"classifier": F.col("flag_xgb"),
                                           "ensemble": F.col("ensemble_flag")})


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, with averages, for both flags."""
    return metrics.classification_report(confusion_matrix(spark, folder))


def annual_cost_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly cost of false alarms, missed fraud and manual review."""
    return metrics.annual_cost_projection(EvaluationInputs(spark, folder).el)


def flag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows flagged by the classifier and by each detector."""
    inp = EvaluationInputs(spark, folder)
    return metrics.flag_counts(inp.el, inp.anomaly_scores)


def fraud_capture_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Frauds caught and missed by the classifier, with their fraud cost."""
    return metrics.fraud_capture_summary(EvaluationInputs(spark, folder).el)


def fraud_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Every scored fraud as caught or missed."""
    return metrics.fraud_outcomes(EvaluationInputs(spark, folder).el)


def ensemble_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """What the detectors add to the classifier."""
    return metrics.ensemble_uplift(_with_ensemble(EvaluationInputs(spark, folder)))


def score_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class score distribution summary."""
    return distributions.score_stats(EvaluationInputs(spark, folder).el)


def score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """100-bin histogram of latest risk scores."""
    return distributions.histogram(EvaluationInputs(spark, folder).el, "risk_score", 100)


def score_histogram_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """80-bin histograms of latest risk scores, per class."""
    return distributions.histogram(EvaluationInputs(spark, folder).el, "risk_score", 80,
                                   group="is_fraud")


def expected_loss_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """70-bin histogram of expected loss."""
    return distributions.histogram(EvaluationInputs(spark, folder).el, "expected_loss_aed", 70)


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate per-class score quantiles for drift monitoring."""
    return distributions.approx_score_quantiles(EvaluationInputs(spark, folder).el)


def _percentile_flags(spark, folder, exact: bool) -> DataFrame:
    inp = EvaluationInputs(spark, folder)
    fit = inp.anomaly_scores.where(F.col("iforest_score").isNotNull()
                                   & ~F.isnan("iforest_score"))
    cut = (quantiles.exact_quantile_value if exact else quantiles.approx_quantile_value)(
        fit, "iforest_score", IFOREST_FLAG_PERCENTILE)
    return fit.crossJoin(F.broadcast(cut)).select(   # one-row side
        "transaction_id", "transaction_date", "model_version", "scored_at", "iforest_score",
        "cut", (F.col("iforest_score") >= F.col("cut")).alias("flag"))


def percentile_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Forest scores at or above their exact interpolated 99.5th percentile."""
    return _percentile_flags(spark, folder, exact=True)


def approx_percentile_flags(spark: SparkSession, folder: str) -> DataFrame:
    """As percentile_flags, with an approximate percentile for very large tables."""
    return _percentile_flags(spark, folder, exact=False)
