"""Score distributions: per-class statistics, equal-width histograms and quantiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.operators.quantiles import APPROX_ACCURACY, exact_quantiles

SCORE_CUTS = (0.5, 0.9, 0.99)
MONITOR_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def score_stats(rows: DataFrame, label: str = "is_fraud", score: str = "risk_score",
                cuts=SCORE_CUTS) -> DataFrame:
    """Per class: count, min, max, exact median, mean and percent strictly above each cut."""
    n = F.count(F.lit(1))
    stats = rows.groupBy(label).agg(
        n.alias("n"),
        F.min(score).alias("min_score"),
        F.max(score).alias("max_score"),
        F.avg(score).alias("mean_score"),
        *[(F.lit(100.0) * F.count_if(F.col(score) > F.lit(c)) / n)
          .alias("pct_above_" + str(c).replace(".", "_")) for c in cuts],
    )
    median = exact_quantiles(rows, score, [0.5], group=label).select(
        label, F.col("quantile").alias("median_score")
    )
    return stats.join(median, label, "left").select(
        label, "n", "min_score", "max_score", "median_score", "mean_score",
        *["pct_above_" + str(c).replace(".", "_") for c in cuts],
    ).orderBy(label)


def _edge(i: Column, lo: Column, step: Column, hi: Column, bins: int) -> Column:
    # Same arithmetic as an evenly spaced range: i * step + lo, the last edge exactly hi.
    return F.when(i >= F.lit(bins), hi).otherwise(i.cast("double") * step + lo)


def histogram(rows: DataFrame, value: str, bins: int, group: str | None = None) -> DataFrame:
    """Equal-width counts between the observed minimum and maximum, empty bins included.

    A value falls in the bin whose lower edge is at or below it and whose upper edge is above
    it; the maximum goes to the last bin.  When minimum equals maximum the range is widened by
    0.5 on each side.  Only the range (one row per group) is joined back to the rows.
    """
    gkeys = [group] if group else []
    clean = rows.where(F.col(value).isNotNull() & ~F.isnan(F.col(value)))
    ranges = clean.groupBy(*gkeys).agg(F.min(value).alias("_min"), F.max(value).alias("_max"))
    # One row per group: computed once and reused as a small table, so the rows are read
    # twice in all (range, then counts) instead of once per use of the range.
    rng = rows.sparkSession.createDataFrame(ranges.collect(), ranges.schema)
    rng = rng.select(
        *gkeys,
        F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")).alias("_lo"),
        F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max")).alias("_hi"),
    ).withColumn("_step", (F.col("_hi") - F.col("_lo")) / F.lit(bins))
    joined = clean.join(F.broadcast(rng), gkeys) if gkeys else clean.crossJoin(F.broadcast(rng))
    lo, hi, step, x = F.col("_lo"), F.col("_hi"), F.col("_step"), F.col(value)
    guess = F.least(F.greatest(F.floor((x - lo) / step).cast("int"), F.lit(0)), F.lit(bins - 1))
    b1 = F.when(x < _edge(guess, lo, step, hi, bins), guess - 1).otherwise(guess)
    b2 = F.when((b1 < bins - 1) & (x >= _edge(b1 + 1, lo, step, hi, bins)), b1 + 1).otherwise(b1)
    counts = joined.select(*gkeys, b2.alias("bin")).groupBy(*gkeys, "bin").agg(
        F.count(F.lit(1)).alias("n")
    )
    all_bins = rng.select(*gkeys, "_lo", "_hi", "_step",
                          F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    b = F.col("bin")
    return (
        all_bins.join(counts, gkeys + ["bin"], "left")
        .select(*gkeys, b.cast("int").alias("bin"),
                _edge(b, lo, step, hi, bins).alias("bin_lo"),
                _edge(b + 1, lo, step, hi, bins).alias("bin_hi"),
                F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))
        .orderBy(*gkeys, "bin")
    )


def approx_score_quantiles(rows: DataFrame, label: str = "is_fraud", score: str = "risk_score",
                           qs=MONITOR_QUANTILES, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Per class and q: an observed score within ``n / accuracy`` ranks of q, and exact n."""
    agg = rows.where(F.col(score).isNotNull() & ~F.isnan(F.col(score))).groupBy(label).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(score, list(qs), accuracy).alias("_qv"),
    )
    return agg.select(
        label,
        F.posexplode("_qv").alias("_i", "score"),
        "n",
    ).select(label, F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("_i") + 1).alias("q"),
             "n", "score").orderBy(label, "q")


# Reference SQL fragments (DuckDB).
def histogram_sql(source_sql: str, value: str, bins: int, group: str | None = None) -> str:
    """Equal-width histogram with the same edge arithmetic, over a subquery."""
    g = f"{group}, " if group else ""
    gj = f"USING ({group})" if group else "ON TRUE"
    return f"""src AS (SELECT {g}{value} AS x FROM ({source_sql}) WHERE {value} IS NOT NULL AND NOT isnan({value})),
rng0 AS (SELECT {g}min(x) AS mn, max(x) AS mx FROM src {"GROUP BY " + group if group else ""}),
rng AS (SELECT {g}CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
                 CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi FROM rng0),
rng2 AS (SELECT *, (hi - lo) / {bins}.0 AS step FROM rng),
edges AS (SELECT {g}CAST(b AS INTEGER) AS bin,
                 CAST(b AS DOUBLE) * step + lo AS bin_lo,
                 CASE WHEN b + 1 >= {bins} THEN hi ELSE CAST(b + 1 AS DOUBLE) * step + lo END AS bin_hi
          FROM rng2, range(0, {bins}) t(b)),
hits AS (
  SELECT {"s." + group + ", " if group else ""}e.bin FROM src s JOIN edges e {gj}
  WHERE (s.x >= e.bin_lo AND s.x < e.bin_hi) OR (e.bin = {bins - 1} AND s.x = e.bin_hi)
),
hist AS (
  SELECT {"e." + group + ", " if group else ""}e.bin, e.bin_lo, e.bin_hi, count(h.bin) AS n
  FROM edges e LEFT JOIN hits h ON h.bin = e.bin {"AND h." + group + " = e." + group if group else ""}
  GROUP BY ALL
)"""


def _el_query(body: str) -> str:
    from txrisk.operators.views import LATEST_SCORE_CTES
    return f"WITH {LATEST_SCORE_CTES},\n{body}"


SCORE_STATS_SQL = _el_query("""s AS (SELECT 1 AS one)
SELECT is_fraud, count(*) AS n, min(risk_score) AS min_score, max(risk_score) AS max_score,
  quantile_cont(risk_score, 0.5) AS median_score, avg(risk_score) AS mean_score,
  100.0::DOUBLE * count(*) FILTER (WHERE risk_score > 0.5) / count(*) AS pct_above_0_5,
  100.0::DOUBLE * count(*) FILTER (WHERE risk_score > 0.9) / count(*) AS pct_above_0_9,
  100.0::DOUBLE * count(*) FILTER (WHERE risk_score > 0.99) / count(*) AS pct_above_0_99
FROM el GROUP BY is_fraud ORDER BY is_fraud""")

SCORE_HISTOGRAM_SQL = _el_query(
    histogram_sql("SELECT risk_score FROM el", "risk_score", 100)
    + "\nSELECT bin, bin_lo, bin_hi, n FROM hist ORDER BY bin")

SCORE_HISTOGRAM_BY_CLASS_SQL = _el_query(
    histogram_sql("SELECT is_fraud, risk_score FROM el", "risk_score", 80, group="is_fraud")
    + "\nSELECT is_fraud, bin, bin_lo, bin_hi, n FROM hist ORDER BY is_fraud, bin")

EXPECTED_LOSS_HISTOGRAM_SQL = _el_query(
    histogram_sql("SELECT expected_loss_aed FROM el", "expected_loss_aed", 70)
    + "\nSELECT bin, bin_lo, bin_hi, n FROM hist ORDER BY bin")
