"""Validation of rows bound for the append-only history tables.

Each validator returns the rows to store and the rows to quarantine (with a reason); nothing
is written here.  A time that defaults to "now" is one value for the whole batch, passed in.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.schemas import TXN_KEY

NATURAL_KEY = ["time_seconds", "customer_id", "amount"]


def validate_anomaly_rows(rows: DataFrame, fact: DataFrame, now: dt.datetime
                          ) -> tuple[DataFrame, DataFrame]:
    """Detector output ready to store, and the rows quarantined.

    A null ``scored_at`` becomes ``now``.  Rows of unknown transactions are quarantined; exact
    repeats are stored once; distinct rows sharing a key after filling are all quarantined.
    One grouping by the stored key collects each key's distinct variants (a handful at most)
    and decides both the repeat and the clash rule in a single shuffle.
    """
    key4 = TXN_KEY + ["model_version", "scored_at"]
    values = ["iforest_score", "iforest_flag", "lof_flag"]
    filled = rows.withColumn("scored_at", F.coalesce(F.col("scored_at"), F.lit(now)))
    keys = fact.select(*TXN_KEY).withColumn("_known", F.lit(True))
    grouped = filled.groupBy(*key4).agg(F.collect_set(F.struct(*values)).alias("_v"))
    checked = grouped.join(keys, TXN_KEY, "left")
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_transaction"))
              .when(F.size("_v") > 1, F.lit("key_clash")))
    checked = checked.withColumn("_reason", reason)
    stored = checked.where(F.col("_reason").isNull()).select(
        *key4, F.col("_v")[0].alias("_one")).select(*key4, *[F.col(f"_one.{c}").alias(c) for c in values])
    bad = checked.where(F.col("_reason").isNotNull()).select(
        *key4, "_reason", F.explode("_v").alias("_one"))
    quarantined = bad.select(
        F.lit("anomaly_rows").alias("source"), F.col("_reason").alias("reason"),
        F.to_json(F.struct(*key4, *[F.col(f"_one.{c}").alias(c) for c in values])).alias("row"))
    return stored.select("transaction_id", "transaction_date", "model_version", "scored_at",
                         "iforest_score", "iforest_flag", "lof_flag"), quarantined


def is_json(text: Column) -> Column:
    """Whether ``text`` is well-formed JSON, repeated keys included (the last one counts for readers).

    ``try_parse_json`` refuses repeated keys, so objects that it refuses are read key by key; putting
    the text before another key of an outer object shows whether anything follows it.
    """
    wrapped = F.json_object_keys(F.concat(F.lit('{"x":'), text, F.lit(',"y":0}')))
    repeated = F.json_object_keys(text).isNotNull() & (F.size(wrapped) == 2)
    return F.try_parse_json(text).isNotNull() | F.coalesce(repeated, F.lit(False))


def validate_alert_requests(requests: DataFrame, fact: DataFrame, now: dt.datetime
                            ) -> tuple[DataFrame, DataFrame]:
    """Alert requests to store (without ids yet) and the requests quarantined with a reason.

    A retried request (same ``request_id``) counts once.  Null details become ``{}`` and a null
    ``created_at`` becomes ``now``; the alert type is stored exactly as given.
    """
    reqs = requests.dropDuplicates(["request_id"])
    keyed = reqs.join(fact.select(*TXN_KEY).withColumn("_known", F.lit(True)), TXN_KEY, "left")
    details_ok = F.col("details").isNull() | is_json(F.col("details"))
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_transaction"))
        .when(F.col("alert_type").isNull(), F.lit("null_alert_type"))
        .when(F.col("severity").isNull() | ~F.col("severity").between(1, 5), F.lit("bad_severity"))
        .when(~details_ok, F.lit("invalid_details"))
    )
    checked = keyed.withColumn("_reason", reason).drop("_known")
    good = checked.where(F.col("_reason").isNull()).select(
        "request_id",
        F.coalesce(F.col("created_at"), F.lit(now)).alias("created_at"),
        *TXN_KEY, "alert_type", F.col("severity").cast("smallint").alias("severity"),
        F.coalesce(F.col("details"), F.lit("{}")).alias("details"),
    )
    bad = checked.where(F.col("_reason").isNotNull())
    quarantined = bad.select(
        F.lit("alert_requests").alias("source"), F.col("_reason").alias("reason"),
        F.to_json(F.struct(*[c for c in bad.columns if c != "_reason"])).alias("row"))
    return good, quarantined


def match_natural_keys(scored: DataFrame, fact: DataFrame) -> DataFrame:
    """Scorer rows with their transaction key when the natural key identifies exactly one
    transaction and occurs once among the scorer rows; ``reason`` says why not otherwise.

    Keys compare exactly: time as a double, amount as a decimal.  Both sides are counted per
    key before joining, so no key's rows are paired with each other; of ``fact``, only rows with a
    delivered key are grouped.
    """
    has_key = F.col("time_seconds").isNotNull() & F.col("customer_id").isNotNull() \
        & F.col("amount").isNotNull()
    s_counts = scored.where(has_key).groupBy(*NATURAL_KEY).agg(F.count(F.lit(1)).alias("_ns"))
    f_counts = fact.join(s_counts, NATURAL_KEY, "left_semi").groupBy(*NATURAL_KEY).agg(
        F.count(F.lit(1)).alias("_nf"),
        F.min("transaction_id").alias("_tid"),
        F.min_by("transaction_date", "transaction_id").alias("_tdate"),
    )
    joined = scored.join(s_counts, NATURAL_KEY, "left").join(f_counts, NATURAL_KEY, "left")
    reason = (
        F.when(~has_key, F.lit("null_key"))
        .when((F.col("_ns") > 1) | (F.col("_nf") > 1), F.lit("ambiguous"))
        .when(F.col("_nf").isNull(), F.lit("no_match"))
    )
    return joined.select(
        *scored.columns,
        F.when(reason.isNull(), F.col("_tid")).alias("transaction_id"),
        F.when(reason.isNull(), F.col("_tdate")).alias("transaction_date"),
        reason.alias("reason"),
    )


def scores_valid(scores: DataFrame, score: str = "risk_score") -> DataFrame:
    """One row, column ``ok``: every score is a number in [0, 1]."""
    bad = F.col(score).isNull() | F.isnan(score) | (F.col(score) < 0) | (F.col(score) > 1)
    return scores.agg((F.count_if(bad) == 0).alias("ok"))


def stamp_scores(keyed: DataFrame, model_version: str, threshold: float,
                 scored_at: dt.datetime) -> DataFrame:
    """Model-score rows: version, one scoring time, the threshold and the flag (at or above)."""
    if not 0.0 <= threshold <= 1.0:
        raise ValueError(f"threshold {threshold} outside [0, 1]")
    return keyed.select(
        *TXN_KEY, F.lit(model_version).alias("model_version"),
        F.lit(scored_at).cast("timestamp").alias("scored_at"),
        F.col("risk_score").cast("double").alias("risk_score"),
        F.lit(float(threshold)).alias("threshold_used"),
        (F.col("risk_score") >= F.lit(float(threshold))).alias("flag_xgb"),
    )


def only_if_valid(rows: DataFrame, scores: DataFrame) -> DataFrame:
    """``rows`` when every score in ``scores`` is valid, else no rows (the batch is rejected)."""
    return rows.crossJoin(F.broadcast(scores_valid(scores))).where("ok").drop("ok")   # one-row side


def _fact_ctes() -> str:
    from txrisk.operators.loading import LOADED_FACT_CTES
    return LOADED_FACT_CTES


# Reference SQL (DuckDB).
UNMATCHED_SCORER_ROWS_SQL = f"""WITH {_fact_ctes()},
sk AS (SELECT time_seconds, customer_id, amount, count(*) AS n FROM scorer_output
       WHERE time_seconds IS NOT NULL AND customer_id IS NOT NULL AND amount IS NOT NULL GROUP BY ALL),
fk AS (SELECT time_seconds, customer_id, amount, count(*) AS n FROM fact GROUP BY ALL),
ok AS (SELECT count(*) FILTER (WHERE risk_score IS NULL OR isnan(risk_score) OR risk_score < 0 OR risk_score > 1) = 0 AS ok
       FROM scorer_output),
classified AS (
  SELECT s.time_seconds, s.customer_id, s.amount, s.risk_score,
    CASE WHEN s.time_seconds IS NULL OR s.customer_id IS NULL OR s.amount IS NULL THEN 'null_key'
         WHEN sk.n > 1 OR fk.n > 1 THEN 'ambiguous'
         WHEN fk.n IS NULL THEN 'no_match'
         WHEN NOT (SELECT ok FROM ok) THEN 'batch_rejected' END AS reason
  FROM scorer_output s
  LEFT JOIN sk ON sk.time_seconds = s.time_seconds AND sk.customer_id = s.customer_id AND sk.amount = s.amount
  LEFT JOIN fk ON fk.time_seconds = s.time_seconds AND fk.customer_id = s.customer_id AND fk.amount = s.amount
)
SELECT * FROM classified WHERE reason IS NOT NULL"""

# The appended rows without the batch's scoring time, which is taken when the job runs.
ATTACHED_SCORES_SQL = f"""WITH {_fact_ctes()},
sk AS (SELECT time_seconds, customer_id, amount, count(*) AS n FROM scorer_output
       WHERE time_seconds IS NOT NULL AND customer_id IS NOT NULL AND amount IS NOT NULL GROUP BY ALL),
fk AS (SELECT time_seconds, customer_id, amount, count(*) AS n, min(transaction_id) AS tid,
              arg_min(transaction_date, transaction_id) AS tdate FROM fact GROUP BY ALL),
ok AS (SELECT count(*) FILTER (WHERE risk_score IS NULL OR isnan(risk_score) OR risk_score < 0 OR risk_score > 1) = 0 AS ok
       FROM scorer_output)
SELECT fk.tid AS transaction_id, fk.tdate AS transaction_date, 'xgb_v4' AS model_version,
       s.risk_score, 0.1621::DOUBLE AS threshold_used, s.risk_score >= 0.1621::DOUBLE AS flag_xgb
FROM scorer_output s
JOIN sk ON sk.time_seconds = s.time_seconds AND sk.customer_id = s.customer_id AND sk.amount = s.amount
JOIN fk ON fk.time_seconds = s.time_seconds AND fk.customer_id = s.customer_id AND fk.amount = s.amount, ok
WHERE sk.n = 1 AND fk.n = 1 AND ok.ok"""
