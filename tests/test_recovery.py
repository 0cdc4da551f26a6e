"""Rows, ids and reports that must not get lost or stale.  All input rows are made up here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from txrisk import schemas
from txrisk.plans import reporting
from txrisk.plans.loading_jobs import load_new_batches
from txrisk.session import new_run_dir
from txrisk.sources.csv_io import read_staging_csv
from txrisk.sources.warehouse import Warehouse
from txrisk.streaming import jobs

TABLES = ("card_txn_raw", "geo_area_dim", "card_customers", "score_history")


def copy_inputs(spark, source, target):
    for name in TABLES:
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{target}/{name}.parquet")


def test_appended_score_shows_in_next_report(spark, sf001, tmp_path):
    folder = str(tmp_path)
    copy_inputs(spark, sf001, folder)
    old = reporting.latest_model_score(spark, folder).orderBy("transaction_id").first()
    newer = spark.read.parquet(f"{folder}/score_history.parquet").where(F.col("transaction_id") == old.transaction_id).limit(1)
    newer.withColumn("scored_at", F.lit(dt.datetime(2030, 1, 1))).withColumn("risk_score", F.lit(0.123456)).write.mode("append").parquet(
        f"{folder}/score_history.parquet")
    got = reporting.latest_model_score(spark, folder).where(F.col("transaction_id") == old.transaction_id).collect()
    assert [r.risk_score for r in got] == [0.123456]


def test_two_score_streams_store_all_rows(spark, sf001, tmp_path):
    wh = new_run_dir(spark, "two-streams")
    rows = spark.read.schema(schemas.MODEL_SCORES).parquet(f"{sf001}/score_history.parquet").limit(2).collect()
    for i, row in enumerate(rows):
        spark.createDataFrame([row], schemas.MODEL_SCORES).write.parquet(str(tmp_path / f"in{i}"))
        jobs.run_score_append_stream(spark, str(tmp_path / f"in{i}"), wh, str(tmp_path / f"check{i}"))
    assert Warehouse(spark, wh).read("model_scores").count() == 2


def test_late_rows_of_a_loaded_batch_stop_the_stream(spark, sf001, tmp_path):
    raw = spark.read.parquet(f"{sf001}/card_txn_raw.parquet")
    batch = raw.where(F.col("batch_id") == raw.agg(F.min("batch_id")).first()[0])
    stored = [spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("geo_area_dim", "card_customers")]
    source, args = str(tmp_path / "in"), (new_run_dir(spark, "late"), str(tmp_path / "check"), *stored)
    batch.coalesce(1).write.parquet(source)
    jobs.run_load_stream(spark, source, *args)
    report = Warehouse(spark, args[0]).read("batch_report").first()
    assert report.n_rows == batch.count()
    batch.limit(1).write.mode("append").parquet(source)
    with pytest.raises(Exception, match="loaded already"):
        jobs.run_load_stream(spark, source, *args)


def test_dimensions_start_without_raw_rows(spark, sf001):
    wh = Warehouse(spark, new_run_dir(spark, "no-rows"))
    raw, geo, customers = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in TABLES[:3])
    load_new_batches(wh, raw.limit(0), geo, customers)
    assert wh.read("dim_geo_area").count() == geo.count() and wh.read("dim_customer").count() == customers.count()


def test_bad_value_fails_whatever_is_selected(spark, tmp_path):
    names = [f.name for f in schemas.STAGING.fields]
    values = ["x" if n == "amount" else "" for n in names]
    (tmp_path / "raw.csv").write_text(f"{','.join(names)}\n{','.join(values)}\n")
    with pytest.raises(Exception):
        read_staging_csv(spark, str(tmp_path)).select(names[0]).count()
