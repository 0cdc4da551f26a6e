"""Evaluation of flags against fraud labels, and the money they imply."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.config import ANNUAL_VOLUME, FP_COST, HIGH_VALUE_LIMIT, MANUAL_REVIEW_COST
from txrisk.schemas import TXN_KEY


def confusion_matrix(rows: DataFrame, flags: dict[str, Column], label: str = "is_fraud") -> DataFrame:
    """One row per flag: tn, fp, fn, tp, all computed in a single aggregate pass."""
    y = F.col(label)
    cells = []
    for name, flag in flags.items():
        f = F.coalesce(flag, F.lit(False))
        cells.append(F.struct(F.lit(name).alias("flag_name"),
                              F.count_if(~y & ~f).alias("tn"), F.count_if(~y & f).alias("fp"),
                              F.count_if(y & ~f).alias("fn"), F.count_if(y & f).alias("tp")))
    return rows.agg(F.array(*cells).alias("_cm")).select(F.inline("_cm"))


def _ratio(a: Column, b: Column) -> Column:
    return F.when(b != 0, a.cast("double") / b.cast("double")).otherwise(F.lit(0.0))


def _f1(p: Column, r: Column) -> Column:
    return F.when((p + r) != 0, F.lit(2.0) * p * r / (p + r)).otherwise(F.lit(0.0))


def classification_report(cm: DataFrame) -> DataFrame:
    """Per flag: precision, recall, F1 and support per class, accuracy, macro and weighted means.

    An undefined ratio is 0.  Values are unrounded doubles.
    """
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    s0, s1 = tn + fp, tp + fn
    total = s0 + s1
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    base = cm.select("flag_name", p0.alias("p0"), r0.alias("r0"), p1.alias("p1"), r1.alias("r1"),
                     s0.alias("s0"), s1.alias("s1"), total.alias("total"),
                     _ratio(tn + tp, total).alias("acc"))
    base = base.withColumn("f0", _f1(F.col("p0"), F.col("r0"))).withColumn(
        "f1_", _f1(F.col("p1"), F.col("r1")))

    def w(a: str, b: str) -> Column:
        return F.when(F.col("total") != 0,
                      (F.col(a) * F.col("s0") + F.col(b) * F.col("s1")) / F.col("total")).otherwise(0.0)

    def m(a: str, b: str) -> Column:
        return (F.col(a) + F.col(b)) / F.lit(2.0)

    null = F.lit(None).cast("double")
    rows = [
        ("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        ("1", F.col("p1"), F.col("r1"), F.col("f1_"), F.col("s1")),
        ("accuracy", null, null, F.col("acc"), F.col("total")),
        ("macro avg", m("p0", "p1"), m("r0", "r1"), m("f0", "f1_"), F.col("total")),
        ("weighted avg", w("p0", "p1"), w("r0", "r1"), w("f0", "f1_"), F.col("total")),
    ]
    parts = F.array(*[F.struct(F.lit(lab).alias("label"), p.alias("precision"), r.alias("recall"),
                               f.alias("f1"), s.cast("long").alias("support"))
                      for lab, p, r, f, s in rows])
    return base.select("flag_name", F.inline(parts))


def annual_cost_projection(rows: DataFrame, flag: str = "flag_xgb", annual_volume: int = ANNUAL_VOLUME,
                           fp_cost: int = FP_COST, manual_cost: int = MANUAL_REVIEW_COST,
                           high_value=HIGH_VALUE_LIMIT) -> DataFrame:
    """Yearly cost of false alarms, missed fraud and manual review, scaled from the rows.

    Main rows are below ``high_value``; the model handles them.  Rates are over main rows.
    """
    main = F.col("amount") < F.lit(high_value)
    y, f = F.col("is_fraud"), F.coalesce(F.col(flag), F.lit(False))
    agg = rows.agg(
        F.count_if(main).alias("n_main"),
        F.count_if(~main).alias("n_high"),
        F.count_if(main & ~y & f).alias("n_fp"),
        F.count_if(main & y & ~f).alias("n_fn"),
        F.sum(F.when(main & y & ~f, F.col("cost_if_fraud"))).alias("_fn_cost"),
    )
    ok = F.col("n_main") > 0
    scale = F.when(ok, F.lit(float(annual_volume)) / F.col("n_main").cast("double"))
    fp_c = (F.col("n_fp") * F.lit(fp_cost)).cast("double") * scale
    fn_c = F.coalesce(F.col("_fn_cost"), F.lit(0)).cast("double") * scale
    man_c = (F.col("n_high") * F.lit(manual_cost)).cast("double") * scale
    return agg.select(
        "n_main", "n_high", "n_fp", "n_fn",
        F.when(ok, F.col("n_fp").cast("double") / F.col("n_main").cast("double")).alias("fp_rate"),
        F.when(ok, F.col("n_fn").cast("double") / F.col("n_main").cast("double")).alias("fn_rate"),
        fp_c.alias("annual_fp_cost"), fn_c.alias("annual_fn_cost"), man_c.alias("annual_manual_cost"),
        (fp_c + fn_c + man_c).alias("annual_total_cost"),
    )


def detector_flags(anomaly_scores: DataFrame) -> DataFrame:
    """Per transaction key: whether any stored anomaly row has each detector flag true."""
    return anomaly_scores.groupBy(*TXN_KEY).agg(
        F.bool_or(F.coalesce(F.col("iforest_flag"), F.lit(False))).alias("iforest_flag"),
        F.bool_or(F.coalesce(F.col("lof_flag"), F.lit(False))).alias("lof_flag"),
    )


def with_detector_flags(el: DataFrame, anomaly_scores: DataFrame) -> DataFrame:
    """Expected-loss rows with per-transaction detector flags (no row or null is false)."""
    det = detector_flags(anomaly_scores)
    return el.join(det, TXN_KEY, "left").withColumn(
        "iforest_flag", F.coalesce("iforest_flag", F.lit(False))
    ).withColumn("lof_flag", F.coalesce("lof_flag", F.lit(False)))


def ensemble_flag(high_value=HIGH_VALUE_LIMIT) -> Column:
    """Classifier flag, or a detector flag on a predicted-legitimate payment below the limit."""
    xgb = F.col("flag_xgb")
    return xgb | (~xgb & (F.col("amount") < F.lit(high_value))
                  & (F.col("iforest_flag") | F.col("lof_flag")))


def ensemble_flags(el: DataFrame, anomaly_scores: DataFrame) -> DataFrame:
    """One row per expected-loss row with both detector flags and the ensemble flag."""
    return with_detector_flags(el, anomaly_scores).select(
        *TXN_KEY, "flag_xgb", "iforest_flag", "lof_flag", ensemble_flag().alias("ensemble_flag")
    )


def flag_counts(el: DataFrame, anomaly_scores: DataFrame) -> DataFrame:
    """Rows flagged by the classifier, each detector and either detector."""
    rows = with_detector_flags(el, anomaly_scores)
    return rows.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if("flag_xgb").alias("n_flag_xgb"),
        F.count_if("iforest_flag").alias("n_iforest_flag"),
        F.count_if("lof_flag").alias("n_lof_flag"),
        F.count_if(F.col("iforest_flag") | F.col("lof_flag")).alias("n_either_detector"),
    )


def ensemble_uplift(rows: DataFrame, base: str = "flag_xgb", new: str = "ensemble_flag") -> DataFrame:
    """Extra frauds and false alarms of ``new`` over ``base``, and ``new``'s precision and recall."""
    y, b, n = F.col("is_fraud"), F.col(base), F.col(new)
    agg = rows.agg(
        (F.count_if(y & n) - F.count_if(y & b)).alias("extra_frauds_caught"),
        (F.count_if(~y & n) - F.count_if(~y & b)).alias("extra_false_positives"),
        F.count_if(y & n).alias("ensemble_tp"),
        F.count_if(~y & n).alias("ensemble_fp"),
        F.count_if(y & ~n).alias("ensemble_fn"),
    )
    tp, fp, fn = F.col("ensemble_tp"), F.col("ensemble_fp"), F.col("ensemble_fn")
    return agg.select("*", _ratio(tp, tp + fp).alias("ensemble_precision"),
                      _ratio(tp, tp + fn).alias("ensemble_recall"))


def fraud_capture_summary(el: DataFrame, flag: str = "flag_xgb") -> DataFrame:
    """Frauds caught and missed by ``flag``, with the summed fraud cost of each group."""
    frauds = el.where(F.col("is_fraud"))
    f = F.coalesce(F.col(flag), F.lit(False))
    zero = F.lit(0).cast("decimal(38,6)")
    return frauds.agg(
        F.count(F.lit(1)).alias("n_fraud"),
        F.count_if(f).alias("n_detected"),
        F.count_if(~f).alias("n_missed"),
        F.coalesce(F.sum(F.when(f, F.col("cost_if_fraud").cast("decimal(38,6)"))), zero)
        .cast("decimal(38,6)").alias("cost_detected"),
        F.coalesce(F.sum(F.when(~f, F.col("cost_if_fraud").cast("decimal(38,6)"))), zero)
        .cast("decimal(38,6)").alias("cost_missed"),
    )


def fraud_outcomes(el: DataFrame, flag: str = "flag_xgb") -> DataFrame:
    """Every fraud row as caught or missed by ``flag``."""
    return el.where(F.col("is_fraud")).select(
        *TXN_KEY, "amount", "cost_if_fraud", "risk_score",
        F.when(F.coalesce(F.col(flag), F.lit(False)), F.lit("caught")).otherwise(F.lit("missed"))
        .alias("outcome"),
    )


# Reference SQL (DuckDB).  A null scored_at of an anomaly row becomes the query's start time.
def _ensemble_ctes() -> str:
    from txrisk.operators.views import LATEST_SCORE_CTES
    return LATEST_SCORE_CTES + """,
anom_filled AS (
  SELECT transaction_id, transaction_date, model_version, coalesce(scored_at, now()) AS scored_at,
         iforest_score, iforest_flag, lof_flag FROM anomaly_rows
),
anom_known AS (
  SELECT DISTINCT a.* FROM anom_filled a
  WHERE EXISTS (SELECT 1 FROM fact f WHERE f.transaction_id = a.transaction_id
                AND f.transaction_date = a.transaction_date)
),
anom_clash AS (
  SELECT transaction_id, transaction_date, model_version, scored_at FROM anom_known
  GROUP BY ALL HAVING count(*) > 1
),
anom_stored AS (
  SELECT k.* FROM anom_known k WHERE NOT EXISTS (
    SELECT 1 FROM anom_clash c WHERE c.transaction_id = k.transaction_id
      AND c.transaction_date = k.transaction_date AND c.model_version = k.model_version
      AND c.scored_at = k.scored_at)
),
det AS (
  SELECT transaction_id, transaction_date,
         bool_or(coalesce(iforest_flag, false)) AS iforest_flag,
         bool_or(coalesce(lof_flag, false)) AS lof_flag
  FROM anom_stored GROUP BY 1, 2
),
ens AS (
  SELECT e.*, coalesce(d.iforest_flag, false) AS iforest_flag, coalesce(d.lof_flag, false) AS lof_flag,
         e.flag_xgb OR (NOT e.flag_xgb AND e.amount < 50000
                        AND (coalesce(d.iforest_flag, false) OR coalesce(d.lof_flag, false))) AS ensemble_flag
  FROM el e LEFT JOIN det d USING (transaction_id, transaction_date)
),
cm AS (
  SELECT 'classifier' AS flag_name,
    count(*) FILTER (WHERE NOT is_fraud AND NOT flag_xgb) AS tn,
    count(*) FILTER (WHERE NOT is_fraud AND flag_xgb) AS fp,
    count(*) FILTER (WHERE is_fraud AND NOT flag_xgb) AS fn,
    count(*) FILTER (WHERE is_fraud AND flag_xgb) AS tp FROM ens
  UNION ALL
  SELECT 'ensemble',
    count(*) FILTER (WHERE NOT is_fraud AND NOT ensemble_flag),
    count(*) FILTER (WHERE NOT is_fraud AND ensemble_flag),
    count(*) FILTER (WHERE is_fraud AND NOT ensemble_flag),
    count(*) FILTER (WHERE is_fraud AND ensemble_flag) FROM ens
)"""


def _div_sql(a: str, b: str) -> str:
    return f"CASE WHEN ({b}) <> 0 THEN CAST({a} AS DOUBLE) / CAST({b} AS DOUBLE) ELSE 0.0 END"


def _f1_sql(p: str, r: str) -> str:
    return f"CASE WHEN ({p}) + ({r}) <> 0 THEN 2.0 * ({p}) * ({r}) / (({p}) + ({r})) ELSE 0.0 END"


ENSEMBLE_FLAGS_SQL = f"""WITH {_ensemble_ctes()}
SELECT transaction_id, transaction_date, flag_xgb, iforest_flag, lof_flag, ensemble_flag FROM ens"""

CONFUSION_MATRIX_SQL = f"WITH {_ensemble_ctes()} SELECT * FROM cm"

CLASSIFICATION_REPORT_SQL = f"""WITH {_ensemble_ctes()},
base AS (
  SELECT flag_name, tn + fp AS s0, tp + fn AS s1, tn + fp + tp + fn AS total,
    {_div_sql("tn", "tn + fn")} AS p0, {_div_sql("tn", "tn + fp")} AS r0,
    {_div_sql("tp", "tp + fp")} AS p1, {_div_sql("tp", "tp + fn")} AS r1,
    {_div_sql("tn + tp", "tn + fp + tp + fn")} AS acc
  FROM cm
),
b2 AS (SELECT *, {_f1_sql("p0", "r0")} AS f0, {_f1_sql("p1", "r1")} AS f1_ FROM base)
SELECT flag_name, '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM b2
UNION ALL SELECT flag_name, '1', p1, r1, f1_, s1 FROM b2
UNION ALL SELECT flag_name, 'accuracy', NULL, NULL, acc, total FROM b2
UNION ALL SELECT flag_name, 'macro avg', (p0 + p1) / 2.0, (r0 + r1) / 2.0, (f0 + f1_) / 2.0, total FROM b2
UNION ALL SELECT flag_name, 'weighted avg',
  CASE WHEN total <> 0 THEN (p0 * s0 + p1 * s1) / total ELSE 0.0 END,
  CASE WHEN total <> 0 THEN (r0 * s0 + r1 * s1) / total ELSE 0.0 END,
  CASE WHEN total <> 0 THEN (f0 * s0 + f1_ * s1) / total ELSE 0.0 END, total FROM b2"""

FLAG_COUNTS_SQL = f"""WITH {_ensemble_ctes()}
SELECT count(*) AS n_rows, count(*) FILTER (WHERE flag_xgb) AS n_flag_xgb,
  count(*) FILTER (WHERE iforest_flag) AS n_iforest_flag, count(*) FILTER (WHERE lof_flag) AS n_lof_flag,
  count(*) FILTER (WHERE iforest_flag OR lof_flag) AS n_either_detector
FROM ens"""

ENSEMBLE_UPLIFT_SQL = f"""WITH {_ensemble_ctes()},
u AS (
  SELECT count(*) FILTER (WHERE is_fraud AND ensemble_flag) - count(*) FILTER (WHERE is_fraud AND flag_xgb) AS extra_frauds_caught,
    count(*) FILTER (WHERE NOT is_fraud AND ensemble_flag) - count(*) FILTER (WHERE NOT is_fraud AND flag_xgb) AS extra_false_positives,
    count(*) FILTER (WHERE is_fraud AND ensemble_flag) AS ensemble_tp,
    count(*) FILTER (WHERE NOT is_fraud AND ensemble_flag) AS ensemble_fp,
    count(*) FILTER (WHERE is_fraud AND NOT ensemble_flag) AS ensemble_fn
  FROM ens
)
SELECT *, {_div_sql("ensemble_tp", "ensemble_tp + ensemble_fp")} AS ensemble_precision,
  {_div_sql("ensemble_tp", "ensemble_tp + ensemble_fn")} AS ensemble_recall FROM u"""


def _el_query(select: str) -> str:
    from txrisk.operators.views import LATEST_SCORE_CTES
    return f"WITH {LATEST_SCORE_CTES}\n{select}"


ANNUAL_COST_PROJECTION_SQL = _el_query("""
, a AS (
  SELECT count(*) FILTER (WHERE amount < 50000) AS n_main,
    count(*) FILTER (WHERE NOT amount < 50000) AS n_high,
    count(*) FILTER (WHERE amount < 50000 AND NOT is_fraud AND flag_xgb) AS n_fp,
    count(*) FILTER (WHERE amount < 50000 AND is_fraud AND NOT flag_xgb) AS n_fn,
    coalesce(sum(cost_if_fraud) FILTER (WHERE amount < 50000 AND is_fraud AND NOT flag_xgb), 0) AS fn_cost
  FROM el
), s AS (SELECT *, CASE WHEN n_main > 0 THEN 12000000.0::DOUBLE / CAST(n_main AS DOUBLE) END AS scale FROM a)
SELECT n_main, n_high, n_fp, n_fn,
  CASE WHEN n_main > 0 THEN CAST(n_fp AS DOUBLE) / CAST(n_main AS DOUBLE) END AS fp_rate,
  CASE WHEN n_main > 0 THEN CAST(n_fn AS DOUBLE) / CAST(n_main AS DOUBLE) END AS fn_rate,
  CAST(n_fp * 50 AS DOUBLE) * scale AS annual_fp_cost,
  CAST(fn_cost AS DOUBLE) * scale AS annual_fn_cost,
  CAST(n_high * 200 AS DOUBLE) * scale AS annual_manual_cost,
  CAST(n_fp * 50 AS DOUBLE) * scale + CAST(fn_cost AS DOUBLE) * scale + CAST(n_high * 200 AS DOUBLE) * scale AS annual_total_cost
FROM s""")

FRAUD_CAPTURE_SUMMARY_SQL = _el_query("""
SELECT count(*) AS n_fraud, count(*) FILTER (WHERE flag_xgb) AS n_detected,
  count(*) FILTER (WHERE NOT flag_xgb) AS n_missed,
  CAST(coalesce(sum(cost_if_fraud) FILTER (WHERE flag_xgb), 0) AS DECIMAL(38,6)) AS cost_detected,
  CAST(coalesce(sum(cost_if_fraud) FILTER (WHERE NOT flag_xgb), 0) AS DECIMAL(38,6)) AS cost_missed
FROM el WHERE is_fraud""")

FRAUD_OUTCOMES_SQL = _el_query("""
SELECT transaction_id, transaction_date, amount, cost_if_fraud, risk_score,
  CASE WHEN flag_xgb THEN 'caught' ELSE 'missed' END AS outcome
FROM el WHERE is_fraud""")

PERCENTILE_FLAGS_SQL = f"""WITH {_ensemble_ctes()},
fit AS (SELECT * FROM anom_stored WHERE iforest_score IS NOT NULL AND NOT isnan(iforest_score)),
c AS (SELECT quantile_cont(iforest_score, 0.995) AS cut FROM fit)
SELECT transaction_id, transaction_date, model_version, scored_at, iforest_score, c.cut,
       iforest_score >= c.cut AS flag
FROM fit, c"""
