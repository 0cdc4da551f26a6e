"""Chart datasets: loss segments, top transactions and the fraud-rate series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions import nan_label, tf_flag

SEGMENT_KEYS = ["geo_area_name", "transaction_type", "is_3ds", "is_tokenized"]


def _valid_loss() -> F.Column:
    return F.col("expected_loss_aed").isNotNull() & ~F.isnan("expected_loss_aed")


def segment_expected_loss(el: DataFrame) -> DataFrame:
    """Total expected loss and row count per area x type x 3DS x tokenisation (null keys kept)."""
    return el.where(_valid_loss()).groupBy(*SEGMENT_KEYS).agg(
        F.count(F.lit(1)).alias("n_tx"), F.sum("expected_loss_aed").alias("expected_loss_aed")
    )


def top_segments(el: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` largest loss segments with chart labels and loss in millions."""
    order = [F.desc("expected_loss_aed")] + [F.asc_nulls_last(c) for c in SEGMENT_KEYS]
    top = segment_expected_loss(el).orderBy(*order).limit(k)
    label = F.concat_ws(
        " | ",
        nan_label("geo_area_name"),
        nan_label("transaction_type"),
        F.concat(F.lit("3DS="), nan_label(tf_flag("is_3ds"))),
        F.concat(F.lit("TOK="), nan_label(tf_flag("is_tokenized"))),
    )
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("segment_rank"),
        label.alias("segment"), *SEGMENT_KEYS, "expected_loss_aed",
        (F.col("expected_loss_aed") / F.lit(1e6)).alias("expected_loss_m"),
    ).orderBy("segment_rank")


def top_transactions(el: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` largest expected losses, labelled ``id | area``, with loss in thousands."""
    order = [F.desc("expected_loss_aed"), F.asc("transaction_id"), F.asc("transaction_date")]
    top = el.where(_valid_loss()).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("txn_rank"),
        "transaction_id", "transaction_date",
        F.concat_ws(" | ", F.col("transaction_id").cast("string"), nan_label("geo_area_name"))
        .alias("label"),
        "expected_loss_aed",
        (F.col("expected_loss_aed") / F.lit(1e3)).alias("expected_loss_k"),
    ).orderBy("txn_rank")


def fraud_rate_series(daily: DataFrame) -> DataFrame:
    """Date and fraud rate in date order; days without transactions are absent."""
    return daily.select("transaction_date", "fraud_rate_pct").orderBy("transaction_date")


def _el_query(body: str) -> str:
    from txrisk.operators.views import LATEST_SCORE_CTES
    return f"WITH {LATEST_SCORE_CTES}\n{body}"


_SEGMENTS = """, seg AS (
  SELECT geo_area_name, transaction_type, is_3ds, is_tokenized, count(*) AS n_tx,
         sum(expected_loss_aed) AS expected_loss_aed
  FROM el WHERE expected_loss_aed IS NOT NULL AND NOT isnan(expected_loss_aed)
  GROUP BY ALL
)"""

SEGMENT_EXPECTED_LOSS_SQL = _el_query(_SEGMENTS + "\nSELECT * FROM seg")

TOP_SEGMENTS_SQL = _el_query(_SEGMENTS + """
SELECT CAST(row_number() OVER w AS INTEGER) AS segment_rank,
  concat_ws(' | ', coalesce(geo_area_name, 'nan'), coalesce(transaction_type, 'nan'),
            '3DS=' || coalesce(CASE WHEN is_3ds THEN 'T' WHEN NOT is_3ds THEN 'F' END, 'nan'),
            'TOK=' || coalesce(CASE WHEN is_tokenized THEN 'T' WHEN NOT is_tokenized THEN 'F' END, 'nan')) AS segment,
  geo_area_name, transaction_type, is_3ds, is_tokenized, expected_loss_aed,
  expected_loss_aed / 1000000.0::DOUBLE AS expected_loss_m
FROM seg
WINDOW w AS (ORDER BY expected_loss_aed DESC, geo_area_name ASC NULLS LAST, transaction_type ASC NULLS LAST,
             is_3ds ASC NULLS LAST, is_tokenized ASC NULLS LAST)
ORDER BY segment_rank LIMIT 15""")

TOP_TRANSACTIONS_SQL = _el_query("""
SELECT CAST(row_number() OVER (ORDER BY expected_loss_aed DESC, transaction_id, transaction_date) AS INTEGER) AS txn_rank,
  transaction_id, transaction_date,
  CAST(transaction_id AS VARCHAR) || ' | ' || coalesce(geo_area_name, 'nan') AS label,
  expected_loss_aed, expected_loss_aed / 1000.0::DOUBLE AS expected_loss_k
FROM el WHERE expected_loss_aed IS NOT NULL AND NOT isnan(expected_loss_aed)
ORDER BY txn_rank LIMIT 20""")
