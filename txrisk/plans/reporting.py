"""Reporting queries: fraud-rate views, latest scores, expected loss and the queue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators import views
from txrisk.plans.inputs import Inputs


def fraud_rate_by_geo(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud rate, volume and money per area name."""
    return views.fraud_rate_by_geo(Inputs(spark, folder).fact)


def fraud_rate_by_controls(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud rate, volume and money per type and security-control combination."""
    return views.fraud_rate_by_controls(Inputs(spark, folder).fact)


def daily_monitoring(spark: SparkSession, folder: str) -> DataFrame:
    """Daily volume, frauds, rate, money and average amounts."""
    return views.daily_monitoring(Inputs(spark, folder).fact)


def customer_risk_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per-customer risk measures with current type and age."""
    inp = Inputs(spark, folder)
    return views.customer_risk_profile(inp.fact, inp.dim_customer)


def dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One-row profile of the loaded data."""
    return views.dataset_profile(Inputs(spark, folder).fact)


def latest_model_score(spark: SparkSession, folder: str) -> DataFrame:
    """Newest score of each scored, loaded transaction."""
    inp = Inputs(spark, folder)
    return views.latest_model_score(inp.fact, inp.scores, inp.latest)


def expected_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Latest risk score times cost if fraud, per scored transaction."""
    inp = Inputs(spark, folder)
    return views.expected_loss(inp.fact, inp.scores, inp.latest)


def investigation_queue(spark: SparkSession, folder: str) -> DataFrame:
    """The top 500 transactions by expected loss."""
    return views.investigation_queue(expected_loss(spark, folder))


def register_views(spark: SparkSession, folder: str) -> list[str]:
    """Make the warehouse tables and the reporting views of ``folder`` queryable by SQL as
    temporary views; returns their names."""
    inp = Inputs(spark, folder)
    frames = {
        "dim_geo_area": inp.dim_geo,
        "dim_customer": inp.dim_customer,
        "fact_transactions": inp.fact,
        "model_scores": inp.scores,
    } | views.named_reports(inp.fact, inp.dim_customer, inp.scores, inp.latest)
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return list(frames)


def high_value_review_list(spark: SparkSession, folder: str) -> DataFrame:
    """High-value payments for manual review, with their latest score."""
    inp = Inputs(spark, folder)
    return views.high_value_review_list(inp.fact, inp.scores, inp.latest)


def model_version_monitoring(spark: SparkSession, folder: str) -> DataFrame:
    """Daily score volume, mean and flag rate per model version."""
    inp = Inputs(spark, folder)
    return views.model_version_monitoring(inp.fact, inp.scores)
