"""Fraud probabilities from risk scores, by isotonic regression per model version.

Counts per distinct score are pooled within ranges of scores in parallel, then the pools of all
ranges once more.  Pooling in any order gives the same function, and what the ranges leave is small:
a range of n transactions has at most about n ** (2/3) pools, since their fraud rates all differ.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.config import FP_COST
from txrisk.operators.views import LATEST_SCORE_CTES

CELLS = 1_000
_POOLS = "model_version string, from_score double, n_transactions long, n_fraud long"


def pool(rows: pd.DataFrame) -> pd.DataFrame:
    """Merge neighbouring rows (sorted by version and score) until fraud rates rise within a version."""
    pools: list[list] = []
    for version, score, n, fraud in zip(*(rows[c].tolist() for c in ("model_version", "from_score", "n_transactions", "n_fraud"))):
        while pools and pools[-1][0] == version and pools[-1][3] * n >= fraud * pools[-1][2]:
            _, score, more, frauds = pools.pop()
            n, fraud = n + more, fraud + frauds
        pools.append([version, score, n, fraud])
    return pd.DataFrame(pools, columns=["model_version", "from_score", "n_transactions", "n_fraud"])


def _pool_range(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pools of one task's range.  They are merged batch by batch, so only pools are kept."""
    left = pd.DataFrame()
    for part in parts:
        left = pool(pd.concat([left, part]))
    if len(left):
        yield left


def fit_calibration(labelled: DataFrame) -> DataFrame:
    """The rising step function from ``risk_score`` to the fraud rate that is closest to the labels
    ``is_fraud``, for each ``model_version``.

    One row per step: it holds from ``from_score`` up to, but without, ``to_score`` (null: no end),
    with ``n_transactions`` and ``n_fraud`` on it.  Rows without a version, score or label don't count.
    """
    counts = labelled.dropna(subset=["model_version", "risk_score", "is_fraud"]).groupBy(
        "model_version", F.col("risk_score").alias("from_score")).agg(
        F.count(F.lit(1)).alias("n_transactions"), F.count_if("is_fraud").alias("n_fraud"))
    order = ["model_version", "from_score"]
    ranges = counts.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(_pool_range, _POOLS)
    steps = ranges.groupBy("model_version").applyInPandas(lambda rows: pool(rows.sort_values("from_score")), _POOLS)
    following = F.lead("from_score").over(Window.partitionBy("model_version").orderBy("from_score"))
    return steps.select("model_version", "from_score", following.alias("to_score"), "n_transactions", "n_fraud")


def calibrated(scored: DataFrame, steps: DataFrame) -> DataFrame:
    """``scored`` with ``calibrated_score``, the fraud rate of its score's step in ``steps``.

    A score below all steps gets the lowest one; a version without steps gets null.  Steps are looked
    up by a grid over the scores, so each row meets only the few steps of its cell.
    """
    def cell(score: Column) -> Column:
        return F.floor(F.greatest(F.lit(0.0), F.least(F.lit(1.0), score)) * CELLS)

    lowest = F.row_number().over(Window.partitionBy("model_version").orderBy("from_score")) == 1
    table = steps.select(
        F.col("model_version").alias("_version"), F.when(lowest, float("-inf")).otherwise(F.col("from_score")).alias("_from"),
        F.coalesce("to_score", F.lit(float("inf"))).alias("_to"), (F.col("n_fraud") / F.col("n_transactions")).alias("calibrated_score"))
    table = table.withColumn("_cell", F.explode(F.sequence(cell(F.col("_from")), cell(F.col("_to")))))
    score = F.col("risk_score")
    fits = (F.col("model_version") == F.col("_version")) & (cell(score) == F.col("_cell")) & (score >= F.col("_from")) & (
        (score < F.col("_to")) | (F.col("_to") == float("inf")))
    return scored.join(table, fits, "left").select(*[scored[c] for c in scored.columns], "calibrated_score")


def decide_by_expected_cost(scored: DataFrame, day: dt.date = dt.date(2025, 1, 25), review_cost: int = FP_COST) -> DataFrame:
    """Transactions from ``day`` on, flagged by cost where their expected fraud cost exceeds
    ``review_cost``.

    Fraud probabilities come from earlier transactions alone.  A model version without any has none,
    and its transactions keep the classifier's flag.
    """
    past = F.col("transaction_date") < F.lit(day)
    found = calibrated(scored.where(~past), fit_calibration(scored.where(past)))
    by_cost = F.col("calibrated_score") * F.col("cost_if_fraud").cast("double") > review_cost
    return found.select("transaction_id", "transaction_date", "model_version", "risk_score", "cost_if_fraud",
                        F.col("calibrated_score").alias("fraud_probability"), F.coalesce(by_cost, "flag_xgb").alias("flag_by_cost"),
                        "flag_xgb", *[c for c in ("is_fraud",) if c in scored.columns])


def decision_costs(decided: DataFrame, review_cost: int = FP_COST) -> DataFrame:
    """False alarms, missed frauds and total cost under each of both flags."""
    flags = F.explode(F.array(*[F.struct(F.lit(c).alias("flag_name"), F.col(c).alias("flag")) for c in ("flag_by_cost", "flag_xgb")]))
    missed, alarm = F.col("is_fraud") & ~F.col("flag"), ~F.col("is_fraud") & F.col("flag")
    lost = F.coalesce(F.sum(F.when(missed, F.col("cost_if_fraud"))), F.lit(0))
    return decided.select("is_fraud", "cost_if_fraud", flags.alias("f")).select("is_fraud", "cost_if_fraud", "f.*").groupBy("flag_name").agg(
        F.count_if(alarm).alias("fp"), F.count_if(missed).alias("fn"),
        (lost + F.count_if(alarm) * review_cost).cast("decimal(38,6)").alias("total_cost"))


# Reference SQL (DuckDB): the least rate of all spans that end at a score or later, and of these the
# greatest over all spans that start at it or earlier.
_STEP_CTES = """
counts AS (
  SELECT model_version, risk_score, count(*) AS n, count(*) FILTER (WHERE is_fraud) AS fraud FROM {rows} GROUP BY ALL
),
sums AS (
  SELECT *, sum(n) OVER w AS sum_n, sum(fraud) OVER w AS sum_fraud FROM counts
  WINDOW w AS (PARTITION BY model_version ORDER BY risk_score)
),
spans AS (
  SELECT model_version, a.risk_score AS first_score, b.risk_score AS last_score,
    CAST(b.sum_fraud - a.sum_fraud + a.fraud AS DOUBLE) / CAST(b.sum_n - a.sum_n + a.n AS DOUBLE) AS rate
  FROM sums a JOIN sums b USING (model_version) WHERE a.risk_score <= b.risk_score
),
least_rates AS (
  SELECT model_version, last_score AS risk_score,
    min(rate) OVER (PARTITION BY model_version, first_score ORDER BY last_score DESC) AS rate
  FROM spans
),
steps AS (SELECT model_version, risk_score, max(rate) AS calibrated_score FROM least_rates GROUP BY ALL)"""

CALIBRATE_RISK_SCORES_SQL = f"""WITH {LATEST_SCORE_CTES},{_STEP_CTES.format(rows="el")}
SELECT transaction_id, transaction_date, model_version, risk_score, calibrated_score,
  calibrated_score * CAST(cost_if_fraud AS DOUBLE) AS calibrated_loss_aed
FROM el JOIN steps USING (model_version, risk_score)"""

DECIDE_BY_EXPECTED_COST_SQL = f"""WITH {LATEST_SCORE_CTES},
past AS (SELECT * FROM el WHERE transaction_date < DATE '2025-01-25'),{_STEP_CTES.format(rows="past")},
decided AS (
  SELECT el.*, coalesce(
    (SELECT arg_max(s.calibrated_score, s.risk_score) FROM steps s WHERE s.model_version = el.model_version AND s.risk_score <= el.risk_score),
    (SELECT min(s.calibrated_score) FROM steps s WHERE s.model_version = el.model_version)) AS fraud_probability
  FROM el WHERE transaction_date >= DATE '2025-01-25'
)
SELECT transaction_id, transaction_date, model_version, risk_score, cost_if_fraud, fraud_probability,
  coalesce(fraud_probability * CAST(cost_if_fraud AS DOUBLE) > 50, flag_xgb) AS flag_by_cost, flag_xgb
FROM decided"""
