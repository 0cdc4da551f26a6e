"""Reporting views over the transaction fact and the score history.

The fraud-rate aggregates share the core measures ``n_tx``, ``n_fraud``, ``fraud_rate_pct``
and ``total_amount``; all group on small keys and combine partial aggregates map-side, so a
hot area or customer is pre-aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.config import QUEUE_SIZE
from txrisk.functions import avg_half_up, money_sum, rate_pct
from txrisk.operators.loading import LOADED_FACT_CTES
from txrisk.schemas import TXN_KEY


def _core_measures(with_fraud_amount: bool = True) -> list[Column]:
    n_tx = F.count(F.lit(1))
    n_fraud = F.count_if(F.col("is_fraud"))
    cols = [
        n_tx.alias("n_tx"),
        n_fraud.alias("n_fraud"),
        rate_pct(n_fraud, n_tx).alias("fraud_rate_pct"),
        money_sum("amount").alias("total_amount"),
    ]
    if with_fraud_amount:
        cols.append(
            money_sum(F.when(F.col("is_fraud"), F.col("amount")).otherwise(F.lit(0)))
            .alias("fraud_amount")
        )
    return cols


def _rate_order(*tie_keys: str) -> list[Column]:
    return [F.desc("fraud_rate_pct"), F.desc("n_tx"), *[F.asc_nulls_first(k) for k in tie_keys]]


def fraud_rate_by_geo(fact: DataFrame) -> DataFrame:
    """Core measures and fraud amount per area name exactly as delivered."""
    return (
        fact.groupBy("geo_area_name").agg(*_core_measures())
        .orderBy(*_rate_order("geo_area_name"))
    )


def fraud_rate_by_controls(fact: DataFrame) -> DataFrame:
    """Core measures per observed transaction type x 3DS x tokenisation."""
    keys = ["transaction_type", "is_3ds", "is_tokenized"]
    return fact.groupBy(*keys).agg(*_core_measures()).orderBy(*_rate_order(*keys))


def daily_monitoring(fact: DataFrame) -> DataFrame:
    """Core measures per transaction date, plus mean amount overall and over frauds."""
    return (
        fact.groupBy("transaction_date")
        .agg(
            *_core_measures(),
            avg_half_up("amount").alias("avg_amount"),
            avg_half_up(F.when(F.col("is_fraud"), F.col("amount"))).alias("avg_amount_fraud"),
        )
        .orderBy("transaction_date")
    )


def daily_totals(fact: DataFrame) -> DataFrame:
    """Exact counts and sums per day, which can be added up over several loads."""
    return fact.groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("n_tx"), F.count_if("is_fraud").alias("n_fraud"),
        F.sum(F.col("amount").cast("decimal(38,6)")).alias("sum_amount"),
        F.sum(F.when(F.col("is_fraud"), F.col("amount")).otherwise(F.lit(0)).cast("decimal(38,6)"))
        .alias("sum_fraud_amount"))


def customer_risk_profile(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Per-customer measures with the dimension's current type and age.

    Aggregates by customer first, so the join sees one row per customer.
    """
    per_customer = fact.groupBy("customer_id").agg(
        *_core_measures(with_fraud_amount=False),
        F.round(F.max("amount"), 2).cast("decimal(20,2)").alias("max_amount"),
        F.count_if(F.col("flag_over_50k")).alias("n_over_50k"),
    )
    return (
        per_customer.join(dim_customer.select("customer_id", "customer_type", "age"), "customer_id")
        .select("customer_id", "customer_type", "age", "n_tx", "n_fraud", "fraud_rate_pct",
                "total_amount", "max_amount", "n_over_50k")
        .orderBy(*_rate_order("customer_id"))
    )


def dataset_profile(fact: DataFrame) -> DataFrame:
    """One row: rows, frauds, rate, high-value rows, customers, days and exact total amount."""
    n = F.count(F.lit(1))
    n_fraud = F.count_if(F.col("is_fraud"))
    return fact.agg(
        n.alias("n_rows"),
        n_fraud.alias("n_fraud"),
        rate_pct(n_fraud, n).alias("fraud_rate_pct"),
        F.count_if(F.col("flag_over_50k")).alias("n_over_50k"),
        F.count_distinct("customer_id").alias("n_customers"),
        F.count_distinct("transaction_date").alias("n_days"),
        F.sum(F.col("amount").cast("decimal(38,6)")).cast("decimal(38,6)").alias("total_amount"),
    )


SCORE_COLUMNS = ["model_version", "scored_at", "risk_score", "threshold_used", "flag_xgb"]


def newest_scores(scores: DataFrame) -> DataFrame:
    """Newest score per transaction key: latest ``scored_at``, then greatest model version."""
    w = Window.partitionBy(*TXN_KEY).orderBy(F.desc("scored_at"), F.desc("model_version"))
    return (
        scores.select(*TXN_KEY, *SCORE_COLUMNS)
        .withColumn("_rn", F.row_number().over(w))
        .where("_rn = 1")
        .drop("_rn")
    )


def latest_model_score(fact: DataFrame, scores: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    """Newest score of each loaded transaction that has one; unscored ones are absent.

    ``latest`` may be a stored table of newest scores per key, saving the window over the
    whole history.
    """
    latest = newest_scores(scores) if latest is None else latest.select(*TXN_KEY, *SCORE_COLUMNS)
    return latest.join(fact.select(*TXN_KEY), TXN_KEY, "left_semi")


EXPECTED_LOSS_COLUMNS = [
    "transaction_id", "transaction_date", "transaction_ts", "customer_id", "geo_area_name",
    "transaction_type", "is_3ds", "is_tokenized", "amount", "cost_if_fraud",
    "model_version", "scored_at", "risk_score", "expected_loss_aed", "threshold_used", "flag_xgb",
]


def scored_transactions(fact: DataFrame, scores: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    """Expected-loss rows plus the fraud label: the evaluation rows of the decision reports.

    Joins the newest score per key to the fact once (both sides shuffle on the key once);
    ``latest`` may be a stored table of newest scores per key.
    """
    latest = newest_scores(scores) if latest is None else latest.select(*TXN_KEY, *SCORE_COLUMNS)
    return fact.join(latest, TXN_KEY).select(
        *[c for c in EXPECTED_LOSS_COLUMNS if c != "expected_loss_aed" and c in fact.columns],
        "model_version", "scored_at", "risk_score",
        (F.col("risk_score") * F.col("cost_if_fraud").cast("double")).alias("expected_loss_aed"),
        "threshold_used", "flag_xgb", "is_fraud",
    ).select(*EXPECTED_LOSS_COLUMNS, "is_fraud")


def expected_loss(fact: DataFrame, scores: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    """Latest score times cost if fraud, with transaction context; reads the fact once."""
    return scored_transactions(fact, scores, latest).select(*EXPECTED_LOSS_COLUMNS)


def queue_order() -> list[Column]:
    """Expected loss, then risk score, both descending; then the transaction key."""
    return [F.desc("expected_loss_aed"), F.desc("risk_score"), F.asc("transaction_id"),
            F.asc("transaction_date")]


def investigation_queue(el: DataFrame, k: int = QUEUE_SIZE) -> DataFrame:
    """Top ``k`` rows by expected loss, then risk score (flagged or not), ranked from 1.

    Sort-and-limit plans as a per-partition top-k merged in one place; only ``k`` rows move.
    """
    top = el.orderBy(*queue_order()).limit(k)
    ranked = top.withColumn("queue_rank", F.row_number().over(Window.orderBy(*queue_order())))
    return ranked.select(
        F.col("queue_rank").cast("int"), "transaction_id", "transaction_date", "transaction_ts",
        "customer_id", "geo_area_name", "transaction_type", "is_3ds", "is_tokenized", "amount",
        "risk_score", "expected_loss_aed", "model_version", "scored_at",
    ).orderBy("queue_rank")


def named_reports(fact: DataFrame, dim_customer: DataFrame, scores: DataFrame, latest: DataFrame) -> dict[str, DataFrame]:
    """The reporting views of a warehouse by the name under which SQL finds them."""
    loss = expected_loss(fact, scores, latest)
    return {
        "v_fraud_rate_by_geo": fraud_rate_by_geo(fact),
        "v_fraud_rate_by_controls": fraud_rate_by_controls(fact),
        "v_daily_monitoring": daily_monitoring(fact),
        "v_customer_risk_profile": customer_risk_profile(fact, dim_customer),
        "v_latest_model_score": latest_model_score(fact, scores, latest),
        "v_expected_loss": loss,
        "v_investigation_queue": investigation_queue(loss),
        "v_scoring_bridge": fact.select("transaction_id", "transaction_date", "time_seconds", "customer_id", "amount",
                                        "transaction_type", "geo_area_id"),
    }


# Reference SQL (DuckDB).
def _rate_sql(num: str, den: str) -> str:
    return (f"CASE WHEN {den} > 0 THEN CAST(CAST((2000000 * {num} + {den}) // (2 * {den}) "
            "AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(9,4)) END")


def _avg_sql(col: str) -> str:
    total = f"CAST(sum({col}) * 1000000 AS HUGEINT)"
    n = f"count({col})"
    return (f"CASE WHEN {n} > 0 THEN CAST(CAST((2 * {total} + {n} * 10000) // (2 * {n} * 10000) "
            f"AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END")


_CORE_SQL = f"""count(*) AS n_tx,
  count(*) FILTER (WHERE is_fraud) AS n_fraud,
  {_rate_sql("count(*) FILTER (WHERE is_fraud)", "count(*)")} AS fraud_rate_pct,
  CAST(round(sum(amount), 2) AS DECIMAL(38,2)) AS total_amount"""
_FRAUD_AMOUNT_SQL = "CAST(round(sum(CASE WHEN is_fraud THEN amount ELSE 0 END), 2) AS DECIMAL(38,2)) AS fraud_amount"

FRAUD_RATE_BY_GEO_SQL = f"""WITH {LOADED_FACT_CTES}
SELECT geo_area_name, {_CORE_SQL}, {_FRAUD_AMOUNT_SQL}
FROM fact GROUP BY geo_area_name
ORDER BY fraud_rate_pct DESC, n_tx DESC, geo_area_name"""

FRAUD_RATE_BY_CONTROLS_SQL = f"""WITH {LOADED_FACT_CTES}
SELECT transaction_type, is_3ds, is_tokenized, {_CORE_SQL}, {_FRAUD_AMOUNT_SQL}
FROM fact GROUP BY 1, 2, 3
ORDER BY fraud_rate_pct DESC, n_tx DESC"""

DAILY_MONITORING_SQL = f"""WITH {LOADED_FACT_CTES}
SELECT transaction_date, {_CORE_SQL}, {_FRAUD_AMOUNT_SQL},
  {_avg_sql("amount")} AS avg_amount,
  {_avg_sql("CASE WHEN is_fraud THEN amount END")} AS avg_amount_fraud
FROM fact GROUP BY transaction_date ORDER BY transaction_date"""

CUSTOMER_RISK_PROFILE_SQL = f"""WITH {LOADED_FACT_CTES}
SELECT c.customer_id, c.customer_type, c.age, {_CORE_SQL},
  CAST(round(max(amount), 2) AS DECIMAL(20,2)) AS max_amount,
  count(*) FILTER (WHERE flag_over_50k) AS n_over_50k
FROM (SELECT customer_id AS fact_customer_id, amount, is_fraud, flag_over_50k FROM fact) f
JOIN dim_customer c ON c.customer_id = f.fact_customer_id
GROUP BY c.customer_id, c.customer_type, c.age
ORDER BY fraud_rate_pct DESC, n_tx DESC, customer_id"""

DATASET_PROFILE_SQL = f"""WITH {LOADED_FACT_CTES}
SELECT count(*) AS n_rows,
  count(*) FILTER (WHERE is_fraud) AS n_fraud,
  {_rate_sql("count(*) FILTER (WHERE is_fraud)", "count(*)")} AS fraud_rate_pct,
  count(*) FILTER (WHERE flag_over_50k) AS n_over_50k,
  count(DISTINCT customer_id) AS n_customers,
  count(DISTINCT transaction_date) AS n_days,
  CAST(sum(amount) AS DECIMAL(38,6)) AS total_amount
FROM fact"""

LATEST_SCORE_CTES = LOADED_FACT_CTES + """,
latest AS (
  SELECT s.transaction_id, s.transaction_date, s.model_version, s.scored_at, s.risk_score,
         s.threshold_used, s.flag_xgb
  FROM score_history s
  WHERE EXISTS (SELECT 1 FROM fact f WHERE f.transaction_id = s.transaction_id
                AND f.transaction_date = s.transaction_date)
  QUALIFY row_number() OVER (PARTITION BY s.transaction_id, s.transaction_date
                             ORDER BY s.scored_at DESC, s.model_version DESC) = 1
),
el AS (
  SELECT f.transaction_id, f.transaction_date, f.transaction_ts, f.customer_id, f.geo_area_name,
         f.transaction_type, f.is_3ds, f.is_tokenized, f.amount, f.cost_if_fraud,
         l.model_version, l.scored_at, l.risk_score,
         l.risk_score * CAST(f.cost_if_fraud AS DOUBLE) AS expected_loss_aed,
         l.threshold_used, l.flag_xgb, f.is_fraud
  FROM fact f JOIN latest l USING (transaction_id, transaction_date)
)"""

LATEST_MODEL_SCORE_SQL = f"WITH {LATEST_SCORE_CTES} SELECT * FROM latest"

EXPECTED_LOSS_SQL = f"WITH {LATEST_SCORE_CTES} SELECT * EXCLUDE (is_fraud) FROM el"

INVESTIGATION_QUEUE_SQL = f"""WITH {LATEST_SCORE_CTES}
SELECT CAST(row_number() OVER (ORDER BY expected_loss_aed DESC, risk_score DESC, transaction_id, transaction_date) AS INTEGER) AS queue_rank,
  transaction_id, transaction_date, transaction_ts, customer_id, geo_area_name, transaction_type,
  is_3ds, is_tokenized, amount, risk_score, expected_loss_aed, model_version, scored_at
FROM el
ORDER BY expected_loss_aed DESC, risk_score DESC, transaction_id, transaction_date
LIMIT 500"""

FRAUD_RATE_SERIES_SQL = f"""WITH {LOADED_FACT_CTES}
SELECT transaction_date, {_rate_sql("count(*) FILTER (WHERE is_fraud)", "count(*)")} AS fraud_rate_pct
FROM fact GROUP BY transaction_date ORDER BY transaction_date"""


def high_value_review_list(fact: DataFrame, scores: DataFrame, latest: DataFrame | None = None,
                           review_cost: int = 200) -> DataFrame:
    """Payments at or above the high-value limit, which are reviewed by hand instead of by the
    model, with their latest score when one exists; largest amounts first."""
    latest = (newest_scores(scores) if latest is None else latest).select(
        *TXN_KEY, "model_version", "risk_score")
    return (
        fact.where(F.col("flag_over_50k"))
        .join(latest, TXN_KEY, "left")
        .select("transaction_id", "transaction_date", "transaction_ts", "customer_id",
                "geo_area_name", "amount", "cost_if_fraud", "is_fraud", "model_version",
                "risk_score", F.lit(review_cost).cast("int").alias("review_cost"))
        .orderBy(F.desc("amount"), "transaction_id", "transaction_date")
    )


def model_version_monitoring(fact: DataFrame, scores: DataFrame) -> DataFrame:
    """Per model version and transaction date: stored scores of loaded transactions, their
    mean, and how many were flagged, for watching a model's behaviour drift over time."""
    scored = scores.join(fact.select(*TXN_KEY), TXN_KEY, "left_semi")
    n = F.count(F.lit(1))
    flagged = F.count_if("flag_xgb")
    return scored.groupBy("model_version", "transaction_date").agg(
        n.alias("n_scores"), F.avg("risk_score").alias("mean_risk_score"),
        flagged.alias("n_flagged"), (F.lit(100.0) * flagged / n).alias("flag_rate_pct"),
    ).orderBy("model_version", "transaction_date")


HIGH_VALUE_REVIEW_LIST_SQL = f"""WITH {LATEST_SCORE_CTES}
SELECT f.transaction_id, f.transaction_date, f.transaction_ts, f.customer_id, f.geo_area_name, f.amount,
       f.cost_if_fraud, f.is_fraud, l.model_version, l.risk_score, 200 AS review_cost
FROM fact f LEFT JOIN (
  SELECT s.transaction_id, s.transaction_date, s.model_version, s.risk_score FROM score_history s
  QUALIFY row_number() OVER (PARTITION BY s.transaction_id, s.transaction_date
                             ORDER BY s.scored_at DESC, s.model_version DESC) = 1
) l USING (transaction_id, transaction_date)
WHERE f.flag_over_50k
ORDER BY f.amount DESC, f.transaction_id, f.transaction_date"""

MODEL_VERSION_MONITORING_SQL = f"""WITH {LOADED_FACT_CTES}
SELECT s.model_version, s.transaction_date, count(*) AS n_scores, avg(s.risk_score) AS mean_risk_score,
       count(*) FILTER (WHERE s.flag_xgb) AS n_flagged,
       100.0::DOUBLE * count(*) FILTER (WHERE s.flag_xgb) / count(*) AS flag_rate_pct
FROM score_history s
WHERE EXISTS (SELECT 1 FROM fact f WHERE f.transaction_id = s.transaction_id AND f.transaction_date = s.transaction_date)
GROUP BY 1, 2 ORDER BY 1, 2"""
