"""Exact and approximate quantiles that scale past one task's memory.

Spark's exact ``percentile`` holds every distinct value of a group in one buffer.  Here equal values
are counted first, so a value that most rows share is one row from then on.  The counts are
range-partitioned and accumulated (see :func:`txrisk.operators.ids.running_total`), which gives
the ranks that each value covers.  A quantile is the linear interpolation at position
``p * (n - 1)`` between the sorted values at its floor and ceiling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.operators.ids import running_total

APPROX_ACCURACY = 10_000   # rank error at most n / 10,000


def _valid(col: str) -> Column:
    return F.col(col).isNotNull() & ~F.isnan(F.col(col))


def exact_quantiles(df: DataFrame, value: str, probs: list[float],
                    group: str | None = None) -> DataFrame:
    """Interpolated quantiles of ``value`` per ``group`` (or overall).

    Returns ``[group,] p, n, quantile``.  Null and NaN values are ignored, and so are rows without
    a group.  Groups are few (they are sent to all tasks as a small table).
    """
    keys = [group] if group else []
    clean = df.where(_valid(value)).select(*keys, F.col(value).alias("_v"))
    if group:
        clean = clean.where(F.col(group).isNotNull())
    counts = clean.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
    ranked = running_total(counts, [*keys, "_v"], "_c", "_end").withColumn("_begin", F.col("_end") - F.col("_c"))
    position = F.col("p") * (F.col("n") - 1)
    wanted = (
        ranked.groupBy(*keys).agg(F.min("_begin").alias("_start"), F.sum("_c").alias("n"))
        .withColumn("p", F.explode(F.array(*[F.lit(float(p)) for p in probs])))
        .withColumn("_lo", F.col("_start") + F.floor(position))
        .withColumn("_hi", F.col("_start") + F.ceil(position))
        .withColumn("_frac", position - F.floor(position))
    )
    covers = lambda rank: (F.col(rank) >= F.col("_begin")) & (F.col(rank) < F.col("_end"))
    at = lambda rank: F.max(F.when(covers(rank), F.col("_v")))
    near = ranked.join(F.broadcast(wanted), keys) if keys else ranked.crossJoin(F.broadcast(wanted))
    return (
        near.where(covers("_lo") | covers("_hi"))
        .groupBy(*keys, "p", "n", "_frac").agg(at("_lo").alias("_vlo"), at("_hi").alias("_vhi"))
        .select(*keys, "p", "n",
                (F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("_frac")).alias("quantile"))
    )


def exact_quantile_value(df: DataFrame, value: str, p: float) -> DataFrame:
    """One row, column ``cut``: the interpolated ``p`` quantile of ``value``."""
    return exact_quantiles(df, value, [p]).select(F.col("quantile").alias("cut"))


def approx_quantile_value(df: DataFrame, value: str, p: float,
                          accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """One row, column ``cut``: an observed value within ``n / accuracy`` ranks of ``p``."""
    return df.where(_valid(value)).agg(
        F.percentile_approx(value, p, accuracy).alias("cut")
    )
