"""Loading and integrity queries over an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators import integrity, validation
from txrisk.plans.inputs import Inputs


def validate_raw_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking each staging, dimension or fact rule, per batch."""
    return Inputs(spark, folder).violations


def conflicting_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with two or more (type, age) pairs inside one batch."""
    return validation.conflicting_customers(Inputs(spark, folder).raw)


def load_geo_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Stored areas plus new names from accepted batches."""
    return Inputs(spark, folder).dim_geo


def upsert_customer_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Stored customers overwritten or extended by accepted batches, in batch order."""
    return Inputs(spark, folder).dim_customer


def load_fact_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The transaction fact built from accepted batches."""
    return Inputs(spark, folder).fact


def duplicate_transaction_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction keys delivered more than once among loadable rows of accepted batches."""
    return integrity.duplicate_transaction_keys(Inputs(spark, folder).accepted_rows)


def natural_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Natural keys shared by different loaded transactions."""
    return integrity.natural_key_collisions(Inputs(spark, folder).fact)


def duplicate_score_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Score-history keys stored more than once."""
    scores = Inputs(spark, folder).scores
    return integrity.duplicate_keys(
        scores, ["transaction_id", "transaction_date", "model_version", "scored_at"]
    )


def orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Score, anomaly and alert rows whose transaction key matches no loaded transaction."""
    inp = Inputs(spark, folder)
    return integrity.orphan_rows(
        inp.fact,
        {
            "model_scores": inp.scores,
            "anomaly_scores": inp.table("anomaly_rows"),
            "alerts": inp.table("alert_requests"),
        },
    )


def scoring_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction keys with their natural key, for key-less scorers."""
    return integrity.scoring_bridge(Inputs(spark, folder).fact)
