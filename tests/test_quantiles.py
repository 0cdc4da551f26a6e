"""Exact quantiles where most rows share one value."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from txrisk.operators.ids import running_total
from txrisk.operators.quantiles import exact_quantiles

PROBS = [0.0, 0.04, 0.5, 0.953, 0.995, 1.0]


def test_value_shared_by_most_rows(spark):
    values = [0.5] * 900 + [i / 100 for i in range(100)]
    df = spark.createDataFrame([(v,) for v in values], "n double")
    got = {r.p: r.quantile for r in exact_quantiles(df, "n", PROBS).collect()}
    assert got == pytest.approx({p: float(np.quantile(values, p)) for p in PROBS})


def test_no_rows_give_no_quantile(spark):
    assert exact_quantiles(spark.createDataFrame([], "v double"), "v", PROBS).collect() == []


def test_running_total_over_several_partitions(spark):
    df = spark.range(0, 5000, 1, 8).select("id", (F.col("id") % 7).alias("amount"))
    got = {r.id: r.total for r in running_total(df, ["id"], "amount", "total").collect()}
    assert got == dict(enumerate(np.cumsum(np.arange(5000) % 7).tolist()))
