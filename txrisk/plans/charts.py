"""Chart datasets over the expected-loss rows and the daily monitoring view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators import reports, views
from txrisk.plans.inputs import Inputs


def segment_expected_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Total expected loss per area, type, 3DS and tokenisation segment."""
    inp = Inputs(spark, folder)
    return reports.segment_expected_loss(views.expected_loss(inp.fact, inp.scores, inp.latest))


def top_segments(spark: SparkSession, folder: str) -> DataFrame:
    """The 15 largest loss segments, labelled, in millions."""
    inp = Inputs(spark, folder)
    return reports.top_segments(views.expected_loss(inp.fact, inp.scores, inp.latest))


def top_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 largest expected losses, labelled, in thousands."""
    inp = Inputs(spark, folder)
    return reports.top_transactions(views.expected_loss(inp.fact, inp.scores, inp.latest))


def fraud_rate_series(spark: SparkSession, folder: str) -> DataFrame:
    """Daily fraud rate in date order."""
    return reports.fraud_rate_series(views.daily_monitoring(Inputs(spark, folder).fact))
