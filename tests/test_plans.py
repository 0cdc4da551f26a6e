"""Plan properties: reports stay in the JVM, and results do not depend on partitioning."""

from __future__ import annotations

import pytest

from txrisk.operators import views
from txrisk.plans import charts, evaluation, modeling, reporting, warehouse
from txrisk.session import small_table
from txrisk.sources.warehouse import TABLES, Warehouse

JVM_ONLY = [
    warehouse.load_fact_transactions, warehouse.validate_raw_batches, warehouse.orphan_rows,
    reporting.fraud_rate_by_geo, reporting.daily_monitoring, reporting.customer_risk_profile,
    reporting.investigation_queue, evaluation.cost_curve, evaluation.confusion_matrix,
    evaluation.score_histogram, charts.top_segments,
]


@pytest.mark.parametrize("query", JVM_ONLY, ids=[q.__name__ for q in JVM_ONLY])
def test_no_python_in_plan(spark, sf001, query):
    plan = query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_fact_scan_reads_only_needed_columns(spark, sf001):
    plan = reporting.fraud_rate_by_geo(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert scans and all("v1:" not in line and "customer_id" not in line for line in scans)
    assert any("ReadSchema: struct<geo_area_name:string,amount:decimal(18,6),is_fraud:boolean>" in line
               for line in scans)


def test_batch_filter_reaches_raw_scan(spark, sf001):
    from txrisk.plans.inputs import Inputs
    plan = Inputs(spark, sf001).accepted_rows._jdf.queryExecution().executedPlan().toString()
    assert any("PushedFilters: [In(batch_id" in line for line in plan.splitlines() if "FileScan" in line)


def test_split_independent_of_partitioning(spark, sf001):
    before = {(r.transaction_id, r.split) for r in modeling.stratified_split(spark, sf001).collect()}
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = {(r.transaction_id, r.split) for r in
                 modeling.stratified_split(spark, sf001).repartition(5).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after


def test_tables_without_rows_drop_out_of_plans(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    scored = views.scored_transactions(wh.read("fact_transactions"), wh.read("model_scores"), wh.read("latest_scores"))
    assert scored._jdf.queryExecution().optimizedPlan().toString().startswith("LocalRelation <empty>")
    rows = [(1, "missing_area", None), (2, "null_label", 3)]   # made up for the test
    assert [tuple(r) for r in small_table(spark, rows, TABLES["batch_rejections"][0]).collect()] == rows
