"""Sink jobs: validated appends, id recovery by natural key, alerts and the date purge."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from txrisk.operators import sinks
from txrisk.plans import deletion
from txrisk.plans.inputs import Inputs


def test_purge_cascades(spark, sf001):
    key, fact = ["transaction_id", "transaction_date"], Inputs(spark, sf001).fact
    day = fact.groupBy("transaction_date").count().orderBy(F.desc("count"), "transaction_date").first()[0]
    out = {r.table_name: r for r in deletion.purge_transactions_by_date(spark, sf001, day).collect()}
    assert set(out) == {"fact_transactions", "model_scores", "anomaly_scores", "alerts"}
    purged = fact.where(F.col("transaction_date") == F.lit(day))
    scores = spark.read.parquet(f"{sf001}/score_history.parquet")
    for name, rows in (("fact_transactions", fact), ("model_scores", scores)):
        gone = rows.join(purged.select(*key), key, "left_semi").count()
        assert gone > 0
        assert (out[name].n_deleted, out[name].n_remaining) == (gone, rows.count() - gone)
    assert out["anomaly_scores"].n_deleted > 0


def test_details_with_repeated_keys_are_json(spark):
    good = ['{"a":1,"a":2}', '{"a":{"b":1,"b":2}}', "{}", "[1]"]
    bad = ['{"a":1', '{"a":1,"a":2} x', '{"a":1,"a":2},"y":{}', '{"a":1,"a":2}}', '{"a":1,"a":}', '{"a":1,"a":[1,}', "x", ""]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string").select("t", sinks.is_json(F.col("t")).alias("ok")).collect()
    assert {r.t for r in rows if r.ok} == set(good)


def test_files_follow_the_size_of_the_data(spark, sf001):
    """However many tasks write a small fact table, each date gets one file."""
    from txrisk.plans.inputs import loaded_warehouse

    wh = loaded_warehouse(spark, sf001)
    fact = wh.read("fact_transactions").repartition(40)
    files = wh.read_segment("fact_transactions", wh.stage("fact_transactions", fact)[0]).inputFiles()
    assert len(files) == fact.select("transaction_date").distinct().count()
