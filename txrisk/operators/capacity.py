"""How many transactions analysts should review a day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.config import FP_COST
from txrisk.operators.ids import rank_within_groups, running_total
from txrisk.operators.views import LATEST_SCORE_CTES


def daily_review_capacity(scored: DataFrame, review_cost: int = FP_COST) -> DataFrame:
    """What every daily capacity costs: reviews of legitimate rows and the frauds left unreviewed.

    Each date's rows are reviewed by expected loss, then risk score, highest first.  One row per
    capacity from 0 to the most rows of any date; ``is_best`` marks the cheapest, the lowest on a tie.
    Rows are first added up by their rank over all dates, so a capacity's figures are running totals.
    Without ``scored`` rows there is only capacity 0.
    """
    rows = scored.select("transaction_date", "transaction_id", "is_fraud", "cost_if_fraud",
                         (-F.col("expected_loss_aed")).alias("_loss"), (-F.col("risk_score")).alias("_score"))
    ranked = rank_within_groups(rows, "transaction_date", ["_loss", "_score", "transaction_id"], "_rank")
    fraud_cost = F.when(F.col("is_fraud"), F.col("cost_if_fraud")).otherwise(F.lit(0)).cast("decimal(38,6)")
    steps = ranked.groupBy((F.col("_rank") + 1).alias("capacity")).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if("is_fraud").alias("_frauds"), F.sum(fraud_cost).alias("_saved"))
    none = scored.sparkSession.createDataFrame([(0, 0, 0)], "capacity long, _n long, _frauds long").withColumn(
        "_saved", F.lit(0).cast("decimal(38,6)"))
    totals = steps.unionByName(none)
    for amount, total in (("_n", "n_reviewed"), ("_frauds", "n_caught"), ("_saved", "saved")):
        totals = running_total(totals, ["capacity"], amount, total)
    costs = totals.crossJoin(F.broadcast(totals.agg(F.max("saved").alias("lost")))).select(   # one-row side
        "capacity", "n_reviewed", "n_caught",
        (F.col("lost") - F.col("saved") + (F.col("n_reviewed") - F.col("n_caught")) * review_cost)
        .cast("decimal(38,6)").alias("total_cost"))
    best = costs.agg(F.min(F.struct("total_cost", "capacity"))["capacity"].alias("best"))
    return costs.crossJoin(F.broadcast(best)).withColumn("is_best", F.col("capacity") == F.col("best")).drop("best")


# Reference SQL (DuckDB): every capacity against every scored row.
DAILY_REVIEW_CAPACITY_SQL = f"""WITH {LATEST_SCORE_CTES},
ranked AS (
  SELECT is_fraud, cost_if_fraud, row_number() OVER (
    PARTITION BY transaction_date ORDER BY risk_score * CAST(cost_if_fraud AS DOUBLE) DESC, risk_score DESC, transaction_id) AS r
  FROM el
),
capacities AS (SELECT unnest(range(0, coalesce((SELECT max(r) FROM ranked), 0) + 1)) AS capacity),
costs AS (
  SELECT capacity, count(*) FILTER (WHERE r <= capacity) AS n_reviewed,
    count(*) FILTER (WHERE r <= capacity AND is_fraud) AS n_caught,
    CAST(coalesce(sum(CASE WHEN is_fraud AND r > capacity THEN cost_if_fraud
                           WHEN NOT is_fraud AND r <= capacity THEN 50 ELSE 0 END), 0) AS DECIMAL(38,6)) AS total_cost
  FROM capacities LEFT JOIN ranked ON true GROUP BY capacity
)
SELECT *, row_number() OVER (ORDER BY total_cost, capacity) = 1 AS is_best FROM costs"""
