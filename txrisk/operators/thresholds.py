"""Cost-based threshold selection.

A transaction is flagged at threshold ``t`` when its score is at or above ``t``.  The cost of a
threshold is the review cost of its false alarms plus the fraud cost of its missed frauds.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.config import FP_COST

# Grid segments: (start, stop, points); each segment includes both ends, so 0.5 and 0.9 repeat.
FULL_GRID = ((0.01, 0.50, 30), (0.50, 0.90, 30), (0.90, 0.999, 100))
QUICK_GRID = ((0.01, 0.50, 20), (0.50, 0.90, 20), (0.90, 0.999, 60))

SENSITIVITY_WINDOW = 0.10
ROBUST_TOLERANCE_PCT = 5.0
CRITICAL_FROM = 0.90


def grid_values(segments=FULL_GRID) -> list[float]:
    """Grid thresholds in index order (non-decreasing)."""
    return [float(x) for a, b, n in segments for x in np.linspace(a, b, n)]


def threshold_grid(spark: SparkSession, segments=FULL_GRID) -> DataFrame:
    """``(idx, thr)``, one row per grid point, repeated thresholds kept."""
    values = grid_values(segments)
    return spark.createDataFrame(list(enumerate(values)), "idx int, thr double")


def grid_position(score: Column, values: list[float]) -> Column:
    """Number of grid values at or below ``score``, for a non-decreasing grid.

    A balanced CASE tree: about log2(len(values)) comparisons per row, all in generated code.
    """
    def count(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(score >= F.lit(values[mid]), count(mid + 1, hi)).otherwise(count(lo, mid))
    return count(0, len(values))


def cost_curve(rows: DataFrame, segments=FULL_GRID, fp_cost: int = FP_COST,
               label: str = "is_fraud", score: str = "risk_score",
               cost: str = "cost_if_fraud") -> DataFrame:
    """Cost, false positives and false negatives at every grid threshold.

    Each row gets ``b``, the number of grid points at or below its score, so it is flagged at
    exactly the indexes below ``b``.  Rows are aggregated by ``b`` (at most one group per grid
    point), and running sums over those groups give every threshold's counts in one pass.
    """
    spark = rows.sparkSession
    values = grid_values(segments)
    n = len(values)
    bucketed = rows.select(
        grid_position(F.col(score), values).alias("b"),
        F.col(label).alias("_fraud"),
        F.col(cost).cast("decimal(38,6)").alias("_cost"),
    )
    per_bucket = bucketed.groupBy("b").agg(
        F.count_if(~F.col("_fraud")).alias("n_legit"),
        F.count_if(F.col("_fraud")).alias("n_fraud"),
        F.coalesce(F.sum(F.when(F.col("_fraud"), F.col("_cost"))), F.lit(0).cast("decimal(38,6)"))
        .alias("fraud_cost"),
    )
    # At most n + 1 bucket totals: packed into one row, keyed by bucket.
    packed = per_bucket.agg(F.map_from_entries(F.collect_list(F.struct(
        "b", F.struct("n_legit", "n_fraud", "fraud_cost")))).alias("m"))
    zero = F.struct(F.lit(0).cast("long").alias("n_legit"), F.lit(0).cast("long").alias("n_fraud"),
                    F.lit(0).cast("decimal(38,6)").alias("fraud_cost"))
    dense = F.transform(F.sequence(F.lit(0), F.lit(n)),
                        lambda i: F.coalesce(F.element_at(F.col("m"), i), zero))
    legit_total = F.aggregate(F.col("_dense"), F.lit(0).cast("long"), lambda acc, x: acc + x["n_legit"])
    thr = F.array(*[F.lit(v) for v in values])

    def upto(i, field, start):
        return F.aggregate(F.slice(F.col("_dense"), 1, i + 1), start, lambda acc, x: acc + x[field])

    points = F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: F.struct(
        i.alias("idx"), F.element_at(thr, i + 1).alias("thr"),
        upto(i, "n_legit", F.lit(0).cast("long")).alias("legit_upto"),
        upto(i, "n_fraud", F.lit(0).cast("long")).alias("fraud_upto"),
        upto(i, "fraud_cost", F.lit(0).cast("decimal(38,6)")).alias("cost_upto")))
    curve = packed.select(dense.alias("_dense")).select(
        legit_total.alias("legit_total"), F.inline(points))
    fp = F.col("legit_total") - F.col("legit_upto")
    return curve.select(
        F.col("idx").cast("int"), "thr",
        (F.lit(fp_cost) * fp + F.col("cost_upto")).cast("decimal(38,6)").alias("cost"),
        fp.cast("long").alias("fp"), F.col("fraud_upto").cast("long").alias("fn"),
    ).orderBy("idx")


def best_threshold(curve: DataFrame) -> DataFrame:
    """The cheapest curve point; among equal costs the lowest index."""
    return curve.orderBy("cost", "idx").limit(1)


def threshold_sensitivity(curve: DataFrame, window: float = SENSITIVITY_WINDOW) -> DataFrame:
    """Curve points within an absolute ``window`` of the best threshold, with cost increase."""
    best = best_threshold(curve).select(F.col("thr").alias("_best"), F.col("cost").alias("_min"))
    lo = F.greatest(F.lit(0.0), F.col("_best") - F.lit(window))
    hi = F.least(F.lit(1.0), F.col("_best") + F.lit(window))
    delta = F.when(
        F.col("_min") != 0,
        (F.col("cost") - F.col("_min")).cast("double") / F.col("_min").cast("double") * F.lit(100.0),
    )
    return (
        curve.crossJoin(F.broadcast(best))   # one-row side
        .where(F.col("thr").between(lo, hi))
        .select("idx", "thr", "cost", "fp", "fn", delta.alias("delta_cost_pct"),
                (F.abs(F.col("thr") - F.col("_best")) < F.lit(1e-6)).alias("is_best"))
        .orderBy("idx")
    )


def operational_threshold(curve: DataFrame, tolerance_pct: float = ROBUST_TOLERANCE_PCT,
                          window: float = SENSITIVITY_WINDOW) -> DataFrame:
    """Zone of near-optimal thresholds and its lowest point, the operational threshold."""
    best = best_threshold(curve).select(F.col("thr").alias("best_thr"))
    zone = (
        threshold_sensitivity(curve, window)
        .where(F.col("delta_cost_pct") <= F.lit(tolerance_pct))
        .agg(F.min("thr").alias("_lo"), F.max("thr").alias("_hi"))
    )
    out = best.crossJoin(zone).select(
        "best_thr",
        F.coalesce("_lo", "best_thr").alias("zone_lo"),
        F.coalesce("_hi", "best_thr").alias("zone_hi"),
    )
    return out.select(
        "best_thr", "zone_lo", "zone_hi",
        (F.col("zone_hi") - F.col("zone_lo")).alias("zone_width"),
        F.col("zone_lo").alias("operational_thr"),
    )


def _nearest(curve: DataFrame, target: DataFrame, target_col: str, prefix: str) -> DataFrame:
    w = Window.orderBy(F.abs(F.col("thr") - F.col(target_col)), F.col("idx"))
    near = (
        curve.crossJoin(F.broadcast(target.select(target_col)))   # one-row side
        .withColumn("_rn", F.row_number().over(w))
        .where("_rn = 1")
    )
    return near.select(*[F.col(c).alias(f"{prefix}_{c}") for c in ("thr", "fp", "fn", "cost")])


def threshold_comparison(curve: DataFrame) -> DataFrame:
    """Errors and costs at the best and operational thresholds, and what the switch costs."""
    op = operational_threshold(curve)
    best = _nearest(curve, op, "best_thr", "best")
    oper = _nearest(curve, op, "operational_thr", "oper")
    extra_cost = (F.col("oper_cost") - F.col("best_cost")).cast("decimal(38,6)")
    return best.crossJoin(oper).select(
        "best_thr", "best_fp", "best_fn", "best_cost",
        "oper_thr", "oper_fp", "oper_fn", "oper_cost",
        (F.col("best_fn") - F.col("oper_fn")).alias("extra_frauds_caught"),
        extra_cost.alias("extra_cost"),
        F.when(F.col("best_cost") != 0,
               extra_cost.cast("double") / F.col("best_cost").cast("double") * F.lit(100.0))
        .alias("extra_cost_pct"),
    )


def critical_zone(curve: DataFrame, lo: float = CRITICAL_FROM) -> DataFrame:
    """The curve at and above threshold ``lo``."""
    return curve.where(F.col("thr") >= F.lit(lo)).orderBy("idx")


# Reference SQL (DuckDB): a brute-force sweep, every row against every grid point.
def grid_values_sql(segments=FULL_GRID) -> str:
    return ", ".join(f"({i}, {v:.17e})" for i, v in enumerate(grid_values(segments)))


def cost_curve_sql(rows_sql: str, fp_cost: int = FP_COST) -> str:
    """Brute-force cost curve over ``rows_sql`` (columns is_fraud, risk_score, cost_if_fraud)."""
    return f"""grid(idx, thr) AS (VALUES {grid_values_sql()}),
curve AS (
  SELECT CAST(g.idx AS INTEGER) AS idx, g.thr,
    CAST({fp_cost} * count(r.risk_score) FILTER (WHERE NOT r.is_fraud AND r.risk_score >= g.thr)
         + coalesce(sum(r.cost_if_fraud) FILTER (WHERE r.is_fraud AND r.risk_score < g.thr), 0)
         AS DECIMAL(38,6)) AS cost,
    count(r.risk_score) FILTER (WHERE NOT r.is_fraud AND r.risk_score >= g.thr) AS fp,
    count(r.risk_score) FILTER (WHERE r.is_fraud AND r.risk_score < g.thr) AS fn
  FROM grid g LEFT JOIN ({rows_sql}) r ON TRUE
  GROUP BY g.idx, g.thr
),
best AS (SELECT * FROM curve ORDER BY cost, idx LIMIT 1),
sensitivity AS (
  SELECT c.idx, c.thr, c.cost, c.fp, c.fn,
    CASE WHEN b.cost <> 0 THEN CAST(c.cost - b.cost AS DOUBLE) / CAST(b.cost AS DOUBLE) * 100.0 END AS delta_cost_pct,
    abs(c.thr - b.thr) < 1e-6 AS is_best
  FROM curve c, best b
  WHERE c.thr BETWEEN greatest(0.0::DOUBLE, b.thr - 0.1::DOUBLE) AND least(1.0::DOUBLE, b.thr + 0.1::DOUBLE)
),
operational AS (
  SELECT b.thr AS best_thr, coalesce(z.lo, b.thr) AS zone_lo, coalesce(z.hi, b.thr) AS zone_hi,
         coalesce(z.hi, b.thr) - coalesce(z.lo, b.thr) AS zone_width, coalesce(z.lo, b.thr) AS operational_thr
  FROM best b, (SELECT min(thr) AS lo, max(thr) AS hi FROM sensitivity WHERE delta_cost_pct <= 5.0) z
),
near_best AS (
  SELECT c.* FROM curve c, operational o ORDER BY abs(c.thr - o.best_thr), c.idx LIMIT 1
),
near_oper AS (
  SELECT c.* FROM curve c, operational o ORDER BY abs(c.thr - o.operational_thr), c.idx LIMIT 1
),
comparison AS (
  SELECT b.thr AS best_thr, b.fp AS best_fp, b.fn AS best_fn, b.cost AS best_cost,
         o.thr AS oper_thr, o.fp AS oper_fp, o.fn AS oper_fn, o.cost AS oper_cost,
         b.fn - o.fn AS extra_frauds_caught,
         CAST(o.cost - b.cost AS DECIMAL(38,6)) AS extra_cost,
         CASE WHEN b.cost <> 0 THEN CAST(o.cost - b.cost AS DOUBLE) / CAST(b.cost AS DOUBLE) * 100.0 END AS extra_cost_pct
  FROM near_best b, near_oper o
)"""


def _curve_query(select: str) -> str:
    from txrisk.operators.views import LATEST_SCORE_CTES
    rows = "SELECT is_fraud, risk_score, cost_if_fraud FROM el"
    return f"WITH {LATEST_SCORE_CTES},\n{cost_curve_sql(rows)}\n{select}"


COST_CURVE_SQL = _curve_query("SELECT * FROM curve ORDER BY idx")
BEST_THRESHOLD_SQL = _curve_query("SELECT * FROM best")
THRESHOLD_SENSITIVITY_SQL = _curve_query("SELECT * FROM sensitivity ORDER BY idx")
OPERATIONAL_THRESHOLD_SQL = _curve_query("SELECT * FROM operational")
THRESHOLD_COMPARISON_SQL = _curve_query("SELECT * FROM comparison")
CRITICAL_ZONE_SQL = _curve_query("SELECT * FROM curve WHERE thr >= 0.9::DOUBLE ORDER BY idx")
