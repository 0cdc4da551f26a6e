"""Streams whose micro-batches hold several delivered files, on small batches made up for these tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.test_edge_cases import customers, geo, raw_df, raw_row
from txrisk.operators import views
from txrisk.session import new_run_dir
from txrisk.streaming import jobs

# Batch 1 is refused for the class value 7; batches 2 and 3 deliver transaction 1 again.
BATCHES = [
    [raw_row(1, 1, amount="999.00"), raw_row(2, 1, cls=7)],
    [raw_row(1, 2, amount="20.00"), raw_row(3, 2)],
    [raw_row(1, 3, amount="30.00"), raw_row(4, 3, customer=2), raw_row(3, 3, amount="31.00")],
]


def deliver(spark, source, batches):
    for rows in batches:
        raw_df(spark, rows).coalesce(1).write.mode("append").parquet(source)


@pytest.fixture(params=["together", "one by one"])
def cut(request, monkeypatch):
    """How many micro-batches the first two and the last file make."""
    if request.param == "together":
        return 1, 2
    monkeypatch.setattr(jobs, "BYTES_PER_TRIGGER", 1)
    return 2, 3


def test_load_stream(spark, cut, monkeypatch):
    base, runs, scored = new_run_dir(spark, "load-stream-test"), [], []

    def count(wh, batch, epoch):
        runs.append(epoch)

    def score(rows, bundle):
        scored.extend((r.transaction_id, float(r.amount)) for r in rows.collect())
        return rows.select("transaction_id", "transaction_date", F.lit(0.5).alias("risk_score"))

    monkeypatch.setattr(jobs, "score_with_bundle", score)
    hooks = (count, jobs.update_daily_state, jobs.score_new_transactions(None, "v1", 0.3), lambda wh, *_: jobs.rebuild_queue(wh))
    for part, n in zip((BATCHES[:2], BATCHES[2:]), cut, strict=True):
        deliver(spark, f"{base}/source", part)
        jobs.run_load_stream(spark, f"{base}/source", f"{base}/wh", f"{base}/checkpoint", geo(spark), customers(spark), hooks)
        assert len(runs) == n
    wh = jobs.Warehouse(spark, f"{base}/wh")
    fact = wh.read("fact_transactions")
    loaded = [(1, 20.0), (3, 10.0), (4, 10.0)]
    assert sorted((r.transaction_id, float(r.amount)) for r in fact.collect()) == loaded
    assert sorted(scored) == loaded
    assert wh.read("model_scores").count() == 3
    assert sorted(r.transaction_id for r in wh.read("investigation_queue").collect()) == [1, 3, 4]
    days = jobs.daily_monitoring_from_state(wh.read("daily_state")).collect()
    assert days == views.daily_monitoring(fact).collect()


def test_area_ids_do_not_depend_on_the_number_of_micro_batches(spark, cut):
    base = new_run_dir(spark, "area-stream-test")
    deliver(spark, f"{base}/source", [[raw_row(1, 1, area="Zinc Bay")], [raw_row(2, 2, area="Alder Point")]])
    jobs.run_load_stream(spark, f"{base}/source", f"{base}/wh", f"{base}/checkpoint", geo(spark), customers(spark))
    areas = {r.geo_area_name: r.geo_area_id for r in jobs.Warehouse(spark, f"{base}/wh").read("dim_geo_area").collect()}
    assert areas["Zinc Bay"] == 3 and areas["Alder Point"] == 4


def test_each_id_passes_once_from_its_first_delivery(spark, cut):
    base = new_run_dir(spark, "dedup-stream-test")
    for part, n in zip((BATCHES[:2], BATCHES[2:]), cut, strict=True):
        deliver(spark, f"{base}/source", part)
        query = jobs.run_dedup_stream(spark, f"{base}/source", f"{base}/sink", f"{base}/checkpoint")
        assert query.lastProgress["batchId"] + 1 == n
    passed = spark.read.parquet(f"{base}/sink").select("transaction_id", "batch_id").collect()
    assert sorted(map(tuple, passed)) == [(1, 1), (2, 1), (3, 2), (4, 3)]
