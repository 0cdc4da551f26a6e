"""Repair of rejected batches: their sound rows are loaded, their faulty ones quarantined."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators import loading, validation
from txrisk.plans.loading_jobs import load_new_batches
from txrisk.session import checkpointed, new_run_dir
from txrisk.sources.tables import read_table
from txrisk.sources.warehouse import Warehouse


def recover_batches(wh: Warehouse, raw: DataFrame) -> DataFrame:
    """Recover the batches of ``raw`` that the warehouse rejected and has not recovered yet.

    A row that breaks a rule is quarantined with all rules it breaks.  The others are loaded as in a
    regular load, in batch order, except that customers already stored keep their values, since later
    batches may have set them.  All changes are published together.  Returns one row per recovered
    batch, those of earlier runs included.
    """
    spark = wh.spark
    wh.state(refresh=True)
    open_batches = wh.read("batch_report").where("NOT accepted").join(wh.read("recovery_report"), "batch_id", "left_anti")
    batches = [r["batch_id"] for r in open_batches.select("batch_id").collect()]   # one row per batch
    if batches:
        marked = checkpointed(validation.with_broken_rules(raw.where(F.col("batch_id").isin(batches))))
        sound = marked.where(F.size("broken_rules") == 0)
        faulty = marked.where(F.size("broken_rules") > 0)

        customers = wh.read("dim_customer")
        first = sound.where("customer_id is not null").groupBy("customer_id").agg(
            F.min_by(F.struct("customer_type", "age"), "batch_id").alias("v")).select("customer_id", "v.customer_type", "v.age")
        new_customers = first.join(customers.select("customer_id"), "customer_id", "left_anti")
        areas = wh.stage("dim_geo_area", loading.load_geo_dimension(sound, wh.read("dim_geo_area")))
        fact = checkpointed(loading.build_fact(sound, wh.read_segment("dim_geo_area", areas[0]), wh.read("fact_transactions"), keep_batch=True))

        counts = marked.groupBy("batch_id").agg(
            F.count(F.lit(1)).alias("n_rows"), F.count_if(F.size("broken_rules") > 0).alias("n_quarantined"),
            F.count_if((F.size("broken_rules") == 0) & ~validation.is_loadable()).alias("n_dropped"))
        loaded = fact.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_loaded"))
        report = counts.join(loaded, "batch_id", "left").na.fill(0, ["n_loaded"])
        refused = faulty.select(F.lit("card_txn_raw").alias("source"), F.concat_ws(",", "broken_rules").alias("reason"),
                                F.to_json(F.struct(*raw.columns)).alias("row"))
        wh.publish(tables={"dim_geo_area": areas},
                   appends={"dim_customer": wh.stage("dim_customer", new_customers), "fact_transactions": wh.stage("fact_transactions", fact),
                            "quarantine": wh.stage("quarantine", refused), "recovery_report": wh.stage("recovery_report", report)})
    return wh.read("recovery_report")


def recover_rejected_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Load ``folder``'s batches into a warehouse, then recover those it rejected."""
    wh = Warehouse(spark, new_run_dir(spark, "recovery"))
    raw = read_table(spark, folder, "card_txn_raw")
    load_new_batches(wh, raw, read_table(spark, folder, "geo_area_dim"), read_table(spark, folder, "card_customers"))
    return recover_batches(wh, raw)


# Reference SQL (DuckDB).
RECOVER_REJECTED_BATCHES_SQL = f"""WITH {loading.LOADED_FACT_CTES},
marked AS (
  SELECT r.*, {validation.ROW_IS_FAULTY_SQL} OR EXISTS (
    SELECT 1 FROM conflicting c WHERE c.batch_id = r.batch_id AND c.customer_id = r.customer_id) AS faulty,
    customer_id IS NULL OR amount IS NULL OR class IS NULL OR geo_area IS NULL AS incomplete
  FROM card_txn_raw r WHERE batch_id NOT IN (SELECT batch_id FROM accepted)
),
recovered AS (
  SELECT transaction_id, min(batch_id) AS batch_id FROM marked WHERE NOT faulty AND NOT incomplete
    AND transaction_id NOT IN (SELECT transaction_id FROM fact)
  GROUP BY transaction_id
),
loaded AS (SELECT batch_id, count(*) AS n_loaded FROM recovered GROUP BY batch_id)
SELECT batch_id, count(*) AS n_rows, count(*) FILTER (WHERE faulty) AS n_quarantined,
  count(*) FILTER (WHERE NOT faulty AND incomplete) AS n_dropped, coalesce(any_value(n_loaded), 0) AS n_loaded
FROM marked LEFT JOIN loaded USING (batch_id) GROUP BY batch_id"""
