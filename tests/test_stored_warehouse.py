"""Warehouses across sessions, corrected inputs, and deletion that leaves no file behind."""

from __future__ import annotations

import datetime as dt
import subprocess
import sys
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from txrisk.plans import reporting
from txrisk.plans.deletion import TRANSACTION_TABLES, busiest_customer, delete_customer, purge_date
from txrisk.plans.loading_jobs import load_new_batches
from txrisk.plans.score_tables import append_score_rows
from txrisk.plans.stored import CONTENTS, contents, open_warehouse, report_frames, reopen_warehouse, store_warehouse
from txrisk.schemas import TXN_KEY
from txrisk.session import new_run_dir
from txrisk.sources.warehouse import Warehouse
from txrisk.streaming import jobs

SECOND_PROCESS = """
import sys
from pyspark.sql import SparkSession
from txrisk.plans.stored import contents, open_warehouse, register_stored_views
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.session.timeZone", "UTC").getOrCreate()
wh = open_warehouse(spark, sys.argv[1])
register_stored_views(wh)
queue = spark.sql("select sum(transaction_id * queue_rank) s from v_investigation_queue").first()["s"]
print("FOUND", queue, *[tuple(r) for r in contents(wh).collect()], sep="|")
"""


@pytest.fixture(scope="module")
def stored(spark, sf001):
    return store_warehouse(spark, sf001, new_run_dir(spark, "stored-test"))


def test_second_process_reports_without_loading(spark, stored):
    run = subprocess.run([sys.executable, "-c", SECOND_PROCESS, stored.root], capture_output=True, text=True, timeout=300)
    line = next(x for x in run.stdout.splitlines() if x.startswith("FOUND"))
    queue = report_frames(stored)["v_investigation_queue"].agg(F.sum(F.col("transaction_id") * F.col("queue_rank"))).first()[0]
    assert line.split("|")[1:] == [str(queue), *[str(tuple(r)) for r in contents(stored).collect()]]


def test_contents_match_the_inputs(spark, sf001):
    rows = {r["table_name"]: r for r in reopen_warehouse(spark, sf001).collect()}
    assert tuple(rows) == CONTENTS
    history = spark.read.parquet(f"{sf001}/score_history.parquet").agg(F.count("*"), F.min("transaction_date"), F.max("transaction_date"))
    assert tuple(rows["model_scores"])[1:] == tuple(history.first())
    assert rows["dim_customer"]["first_date"] is None and rows["alerts"]["n_rows"] > 0


def test_appended_score_shows_in_reopened_reports(spark, sf001):
    root = new_run_dir(spark, "append-test")
    first = store_warehouse(spark, sf001, root)
    before = report_frames(first)["v_latest_model_score"].orderBy("transaction_id").first()
    row = spark.createDataFrame([before.asDict() | {"scored_at": dt.datetime(2031, 1, 1), "risk_score": 0.25}],
                                first.read("model_scores").schema)
    append_score_rows(open_warehouse(spark.newSession(), root), row)
    latest = report_frames(first)["v_latest_model_score"].where(F.col("transaction_id") == before.transaction_id)
    assert [r.risk_score for r in latest.collect()] == [0.25]
    n = first.read("model_scores").count()
    store_warehouse(spark, sf001, root)   # a second run adds nothing
    assert report_frames(first)["model_scores"].count() == n


def test_no_warehouse_at_the_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        open_warehouse(spark, str(tmp_path / "nothing"))


def test_corrected_inputs_reach_the_next_report(spark, sf001, tmp_path):
    """A changed stored dimension, and rows that arrive late for a loaded batch."""
    folder = str(tmp_path)
    frames = {t: spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("card_txn_raw", "geo_area_dim", "card_customers", "score_history")}
    for name, frame in frames.items():
        frame.write.parquet(f"{folder}/{name}.parquet")
    n = reporting.dataset_profile(spark, folder).first()["n_rows"]
    spark.createDataFrame([(-7, "LOCAL", 111)], frames["card_customers"].schema).write.mode("append").parquet(f"{folder}/card_customers.parquet")
    reporting.register_views(spark, folder)
    assert spark.table("dim_customer").where("customer_id = -7").first()["age"] == 111
    late = reporting.Inputs(spark, folder).accepted_rows.dropna(subset=["customer_id", "amount", "class", "geo_area"]).limit(1)
    spark.createDataFrame([late.first().asDict() | {"transaction_id": -5}], late.schema) \
        .write.mode("append").parquet(f"{folder}/card_txn_raw.parquet")
    assert reporting.dataset_profile(spark, folder).first()["n_rows"] == n + 1


def test_late_rows_are_an_error_in_a_stored_warehouse(spark, sf001, stored):
    raw, geo, customers = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("card_txn_raw", "geo_area_dim", "card_customers"))
    with pytest.raises(ValueError, match="loaded already"):
        load_new_batches(stored, raw.unionByName(raw.limit(1)), geo, customers)


def on_disk(wh, name, condition):
    """Rows in any file of a table, read without Spark."""
    path = f"{wh.root.removeprefix('file:')}/tables/{name}/**/*.parquet"
    return duckdb.sql(f"SELECT count(*) FROM read_parquet('{path}', hive_partitioning = true, union_by_name = true) WHERE {condition}").fetchall()[0][0]


def rows_of(wh, name):
    return Counter(map(tuple, wh.read(name).collect()))


def test_erased_customer_is_in_no_file(spark, sf001):
    wh = store_warehouse(spark, sf001, new_run_dir(spark, "erase-test"))
    jobs.update_daily_state(wh, None, 0)
    jobs.rebuild_queue(wh)
    customer = busiest_customer(wh)
    keys = {tuple(r) for r in wh.read("fact_transactions").where(F.col("customer_id") == customer).select(*TXN_KEY).collect()}
    before = {t: rows_of(wh, t) for t in (*TRANSACTION_TABLES, "dim_customer")}
    at = {t: [wh.read(t).columns.index(c) for c in TXN_KEY] for t in TRANSACTION_TABLES}
    ids = ", ".join(str(i) for i, _ in keys)
    assert all(on_disk(wh, t, f"transaction_id IN ({ids})") for t in (*TRANSACTION_TABLES, "investigation_queue"))

    summary = {r["table_name"]: (r["n_deleted"], r["n_remaining"]) for r in delete_customer(wh, customer).collect()}
    for name, rows in before.items():
        gone = Counter({r: n for r, n in rows.items() if (r[0] == customer if name == "dim_customer" else tuple(r[i] for i in at[name]) in keys)})
        assert rows_of(wh, name) == rows - gone
        assert summary[name] == (gone.total(), (rows - gone).total()) and gone
    for name in ("fact_transactions", "dim_customer"):
        assert on_disk(wh, name, f"customer_id = {customer}") == 0
    for name in ("model_scores", "anomaly_scores", "alerts", "latest_scores", "investigation_queue"):
        assert on_disk(wh, name, f"transaction_id IN ({ids}) AND (transaction_id, CAST(transaction_date AS VARCHAR)) IN "
                                 f"({', '.join(str((i, str(d))) for i, d in keys)})") == 0, name
    # What depends on the fact follows, and streams don't take rewritten rows for new ones.
    jobs.update_daily_state(wh, None, 1)
    assert Counter(map(tuple, jobs.daily_monitoring_from_state(wh.read("daily_state")).collect())) == Counter(
        map(tuple, report_frames(wh)["v_daily_monitoring"].collect()))
    assert delete_customer(wh, customer).agg(F.sum("n_deleted")).first()[0] == 0
    assert delete_customer(wh, None).agg(F.sum("n_deleted")).first()[0] == 0


def test_purged_date_leaves_no_partition(spark, sf001):
    wh = store_warehouse(spark, sf001, new_run_dir(spark, "purge-test"))
    day = dt.date(2025, 1, 5)
    before = {t: rows_of(wh, t) for t in CONTENTS}
    summary = {r["table_name"]: (r["n_deleted"], r["n_remaining"]) for r in purge_date(wh, day).collect()}
    assert set(summary) == set(TRANSACTION_TABLES) and summary["fact_transactions"][0] > 0
    assert on_disk(wh, "fact_transactions", "transaction_date = '2025-01-05'") == 0
    assert all(rows_of(wh, t) == before[t] for t in ("dim_geo_area", "dim_customer"))
    assert all((before[t] - rows_of(wh, t)).total() == summary[t][0] for t in TRANSACTION_TABLES)


def test_nothing_to_delete(spark):
    wh = Warehouse(spark, new_run_dir(spark, "empty-test"))
    assert busiest_customer(wh) is None
    assert {r["n_remaining"] for r in delete_customer(wh, 5).collect()} == {0}
