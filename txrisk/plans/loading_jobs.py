"""Warehouse load jobs: apply newly delivered raw batches to a warehouse, incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators import loading, validation
from txrisk.session import new_run_dir, small_table
from txrisk.sources.tables import read_table, table_version
from txrisk.sources.warehouse import TABLES, Warehouse


def changed_batches(wh: Warehouse, raw: DataFrame) -> list[int]:
    """Loaded batches for which ``raw`` holds more rows than when they were loaded."""
    done = wh.state()["batches"]
    if not done:
        return []
    now = raw.where(F.col("batch_id").isin(done)).groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_now"))
    late = now.join(wh.read("batch_report"), "batch_id").where("n_now > n_rows").select("batch_id")
    return sorted(r["batch_id"] for r in late.collect())   # one row per batch


def load_new_batches(wh: Warehouse, raw: DataFrame, stored_geo: DataFrame,
                     stored_customers: DataFrame, meta: dict | None = None,
                     areas_by_batch: bool = False) -> DataFrame:
    """Validate and load the batches of ``raw`` that the warehouse has not seen.

    Rejected batches change nothing but are recorded (with the rules they broke), so they stay
    rejected.  Dimensions, fact rows and the batch report are written as new segments and made
    visible together by one manifest version.  Returns the report of every batch seen so far.
    A dimension that the warehouse does not hold yet starts from ``stored_geo`` or
    ``stored_customers``.  ``meta`` is published together with the batches.  Rows that came after
    their batch was loaded are an error, since they would get lost.  With ``areas_by_batch``, new
    areas get the ids that loading the batches one by one would give them.
    """
    spark = wh.spark
    state = wh.state(refresh=True)
    if late := changed_batches(wh, raw):
        raise ValueError(f"rows arrived for batches that are loaded already: {late}")
    done = state["batches"]
    new_raw = raw.where(~F.col("batch_id").isin(done)) if done else raw
    counts = validation.batch_rule_counts(new_raw).collect()   # one row per new batch
    started = {name: bool(state["tables"][name]) for name in ("dim_geo_area", "dim_customer")}
    geo = wh.read("dim_geo_area") if started["dim_geo_area"] else stored_geo
    customers = wh.read("dim_customer") if started["dim_customer"] else stored_customers
    if not counts:
        if not all(started.values()):
            wh.publish(tables={"dim_geo_area": wh.stage("dim_geo_area", geo),
                               "dim_customer": wh.stage("dim_customer", customers)}, meta=meta)
        return wh.read("batch_report")
    rules = validation.RULE_NAMES
    rejections = [(r["batch_id"], rule, int(r[rule])) for r in counts for rule in rules if r[rule] > 0]
    rejected = {b for b, _, _ in rejections}
    accepted = sorted(r["batch_id"] for r in counts if r["batch_id"] not in rejected)
    rejected_seg = wh.stage("batch_rejections", small_table(spark, rejections, TABLES["batch_rejections"][0]))

    updates = {}
    appends = {"batch_rejections": rejected_seg}
    loaded: dict[int, int] = {}
    if accepted:
        rows = new_raw.where(F.col("batch_id").isin(accepted))
        geo_seg = wh.stage("dim_geo_area", loading.load_geo_dimension(rows, geo, areas_by_batch))
        cust_seg = wh.stage("dim_customer", loading.upsert_customer_dimension(rows, customers))
        staged_geo = wh.read_segment("dim_geo_area", geo_seg[0])
        stored = wh.read("fact_transactions") if state["tables"]["fact_transactions"] else None
        fact_new = loading.build_fact(rows, staged_geo, stored, keep_batch=True)
        # The files keep each row's batch beside the table's columns, so rows are built once and counted there.
        fact_seg = wh.stage("fact_transactions", fact_new, extra=("batch_id",))
        written = spark.read.schema("batch_id long").parquet(fact_seg[0]["path"])
        loaded = {r["batch_id"]: r["n"] for r in
                  written.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n")).collect()}
        updates = {"dim_geo_area": geo_seg, "dim_customer": cust_seg}
        appends["fact_transactions"] = fact_seg
    elif not all(started.values()):
        # Nothing accepted: the warehouse still starts from the stored dimensions.
        updates = {"dim_geo_area": wh.stage("dim_geo_area", geo),
                   "dim_customer": wh.stage("dim_customer", customers)}
    ok = set(accepted)
    report = [
        (int(r["batch_id"]), r["batch_id"] in ok, int(r["n_rows"]),
         int(r["n_incomplete"]) if r["batch_id"] in ok else 0,
         int(loaded.get(r["batch_id"], 0)))
        for r in counts
    ]
    appends["batch_report"] = wh.stage("batch_report", small_table(spark, report, TABLES["batch_report"][0]))
    wh.publish(tables=updates, appends=appends, batches=[r[0] for r in report], meta=meta)
    return wh.read("batch_report")


def load_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load all raw batches of ``folder`` into a new warehouse; one report row per batch."""
    wh = Warehouse(spark, new_run_dir(spark, "warehouse"))
    return load_new_batches(wh, read_table(spark, folder, "card_txn_raw"),
                            read_table(spark, folder, "geo_area_dim"),
                            read_table(spark, folder, "card_customers"))


def warehouse_from_inputs(spark: SparkSession, folder: str, job: str = "warehouse") -> Warehouse:
    """A new warehouse holding the loaded batches of ``folder`` and its stored score history.

    It starts from the files of the warehouse that reports read, so only what is not loaded yet is
    loaded; what a job appends stays its own.
    """
    from txrisk.plans.inputs import loaded_warehouse
    wh = loaded_warehouse(spark, folder)
    history = list(table_version(spark, folder, "score_history"))
    if wh.state()["meta"].get("score_history") != history:
        wh.publish(tables={"model_scores": wh.stage("model_scores", read_table(spark, folder, "score_history"))},
                   meta={"score_history": history})
    return wh.branch(new_run_dir(spark, job))
