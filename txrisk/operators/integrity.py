"""Key and reference checks on loaded and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions import event_date
from txrisk.operators.loading import LOADED_FACT_CTES, loadable_rows
from txrisk.schemas import TXN_KEY


def duplicate_keys(df: DataFrame, key: list[str], count_col: str = "n") -> DataFrame:
    """Keys occurring in two or more rows, with their row count (copies included)."""
    return (
        df.groupBy(*key)
        .agg(F.count(F.lit(1)).alias(count_col))
        .where(F.col(count_col) >= 2)
    )


def duplicate_transaction_keys(rows: DataFrame) -> DataFrame:
    """Transaction keys delivered more than once among loadable rows of accepted batches."""
    keyed = loadable_rows(rows).where(F.col("time_seconds").isNotNull()).select(
        "transaction_id", event_date().alias("transaction_date")
    )
    return duplicate_keys(keyed, TXN_KEY)


def natural_key_collisions(fact: DataFrame) -> DataFrame:
    """(time_seconds, customer_id, amount) keys shared by two or more loaded transactions."""
    return (
        fact.groupBy("time_seconds", "customer_id", "amount")
        .agg(F.count_distinct("transaction_id").alias("n_transactions"))
        .where(F.col("n_transactions") >= 2)
    )


def orphan_rows(fact_keys: DataFrame, children: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose transaction key has no fact row, counted per source and key.

    Children are counted per key first (map-side combined), then anti-joined to the fact keys.
    """
    parents = fact_keys.select(*TXN_KEY)
    out = None
    for source, child in children.items():
        counted = (
            child.groupBy(*TXN_KEY)
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .join(parents, TXN_KEY, "left_anti")
            .select(F.lit(source).alias("source"), *TXN_KEY, "n_rows")
        )
        out = counted if out is None else out.unionByName(counted)
    return out


def scoring_bridge(fact: DataFrame) -> DataFrame:
    """Transaction keys with the natural key columns a key-less scorer identifies rows by."""
    return fact.select(
        "transaction_id", "transaction_date", "time_seconds", "customer_id", "amount",
        "transaction_type", "geo_area_id",
    )


# Reference SQL (DuckDB).
DUPLICATE_TRANSACTION_KEYS_SQL = f"""WITH {LOADED_FACT_CTES}
SELECT transaction_id,
       DATE '1970-01-01' + CAST((1735689600000000 + CAST(round(time_seconds * 1000000) AS BIGINT)) // 86400000000 AS INTEGER) AS transaction_date,
       count(*) AS n
FROM accepted_raw
WHERE customer_id IS NOT NULL AND amount IS NOT NULL AND class IS NOT NULL
  AND geo_area IS NOT NULL AND time_seconds IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 2"""

NATURAL_KEY_COLLISIONS_SQL = f"""WITH {LOADED_FACT_CTES}
SELECT time_seconds, customer_id, amount, count(DISTINCT transaction_id) AS n_transactions
FROM fact GROUP BY 1, 2, 3 HAVING count(DISTINCT transaction_id) >= 2"""

DUPLICATE_SCORE_KEYS_SQL = """SELECT transaction_id, transaction_date, model_version, scored_at, count(*) AS n
FROM score_history GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2"""

ORPHAN_ROWS_SQL = f"""WITH {LOADED_FACT_CTES},
children AS (
  SELECT 'model_scores' AS source, transaction_id, transaction_date FROM score_history
  UNION ALL SELECT 'anomaly_scores', transaction_id, transaction_date FROM anomaly_rows
  UNION ALL SELECT 'alerts', transaction_id, transaction_date FROM alert_requests
)
SELECT c.source, c.transaction_id, c.transaction_date, count(*) AS n_rows
FROM children c
WHERE NOT EXISTS (SELECT 1 FROM fact f WHERE f.transaction_id = c.transaction_id
                  AND f.transaction_date = c.transaction_date)
GROUP BY 1, 2, 3"""

SCORING_BRIDGE_SQL = f"""WITH {LOADED_FACT_CTES}
SELECT transaction_id, transaction_date, time_seconds, customer_id, amount, transaction_type, geo_area_id
FROM fact"""
