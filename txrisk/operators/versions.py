"""Model versions compared on the transactions that both have scored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.config import FP_COST
from txrisk.operators.loading import LOADED_FACT_CTES
from txrisk.schemas import TXN_KEY


def compare_model_versions(fact: DataFrame, scores: DataFrame, fp_cost: int = FP_COST) -> DataFrame:
    """Frauds caught, false alarms and money cost of each pair of versions over common transactions.

    A version's newest score of a transaction counts, with the flag stored beside it.  Transactions
    with the same label and the same versions and flags are added up before versions are paired, so
    pairs are made of a few sums and not of rows.
    """
    flags = scores.groupBy(*TXN_KEY, "model_version").agg(F.max_by("flag_xgb", "scored_at").alias("flag"))
    given = flags.groupBy(*TXN_KEY).agg(F.array_sort(F.collect_list(F.struct("model_version", "flag"))).alias("flags"))   # one per version
    sums = fact.select(*TXN_KEY, "is_fraud", "cost_if_fraud").join(given.where(F.size("flags") > 1), TXN_KEY).groupBy("is_fraud", "flags").agg(
        F.count(F.lit(1)).alias("n"), F.sum("cost_if_fraud").cast("decimal(38,6)").alias("cost"))
    pairs = sums.withColumn("a", F.explode("flags")).withColumn("b", F.explode("flags")).where("a.model_version < b.model_version")

    def count(condition: str):
        return F.coalesce(F.sum(F.when(F.expr(condition), F.col("n"))), F.lit(0))

    def cost(side: str):
        missed = F.sum(F.when(F.expr(f"is_fraud AND NOT {side}.flag"), F.col("cost")))
        alarms = count(f"NOT is_fraud AND {side}.flag") * fp_cost
        return (F.coalesce(missed, F.lit(0)) + alarms).cast("decimal(38,6)")

    return pairs.groupBy(F.col("a.model_version").alias("version_a"), F.col("b.model_version").alias("version_b")).agg(
        F.sum("n").alias("n_common"), count("a.flag <> b.flag").alias("n_flag_changed"),
        count("is_fraud AND a.flag").alias("caught_a"), count("is_fraud AND b.flag").alias("caught_b"),
        count("NOT is_fraud AND a.flag").alias("false_alarms_a"), count("NOT is_fraud AND b.flag").alias("false_alarms_b"),
        cost("a").alias("cost_a"), cost("b").alias("cost_b"))


# Reference SQL (DuckDB).
COMPARE_MODEL_VERSIONS_SQL = f"""WITH {LOADED_FACT_CTES},
newest AS (
  SELECT s.transaction_id, s.transaction_date, s.model_version, s.flag_xgb AS flag, f.is_fraud, f.cost_if_fraud
  FROM score_history s JOIN fact f USING (transaction_id, transaction_date)
  QUALIFY row_number() OVER (PARTITION BY s.transaction_id, s.transaction_date, s.model_version ORDER BY s.scored_at DESC) = 1
)
SELECT a.model_version AS version_a, b.model_version AS version_b, count(*) AS n_common,
  count(*) FILTER (WHERE a.flag <> b.flag) AS n_flag_changed,
  count(*) FILTER (WHERE a.is_fraud AND a.flag) AS caught_a, count(*) FILTER (WHERE a.is_fraud AND b.flag) AS caught_b,
  count(*) FILTER (WHERE NOT a.is_fraud AND a.flag) AS false_alarms_a,
  count(*) FILTER (WHERE NOT a.is_fraud AND b.flag) AS false_alarms_b,
  CAST(50 * count(*) FILTER (WHERE NOT a.is_fraud AND a.flag)
    + coalesce(sum(a.cost_if_fraud) FILTER (WHERE a.is_fraud AND NOT a.flag), 0) AS DECIMAL(38,6)) AS cost_a,
  CAST(50 * count(*) FILTER (WHERE NOT a.is_fraud AND b.flag)
    + coalesce(sum(a.cost_if_fraud) FILTER (WHERE a.is_fraud AND NOT b.flag), 0) AS DECIMAL(38,6)) AS cost_b
FROM newest a JOIN newest b ON a.transaction_id = b.transaction_id AND a.transaction_date = b.transaction_date
  AND a.model_version < b.model_version
GROUP BY a.model_version, b.model_version"""
