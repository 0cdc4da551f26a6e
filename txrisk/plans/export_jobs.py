"""Report exports to CSV and the chart datasets built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators import distributions, reports, views
from txrisk.plans.inputs import Inputs
from txrisk.session import checkpointed, new_run_dir
from txrisk.sources.csv_io import parse_flag, parse_number, read_export_csv, write_csv

EXPORTS = ("investigation_queue", "daily_monitoring", "expected_loss")


def export_report_folders(inp: Inputs, out_dir: str) -> DataFrame:
    """Write the queue, daily monitoring and expected loss as CSV folders with headers."""
    spark = inp.spark
    el = checkpointed(views.expected_loss(inp.fact, inp.scores, inp.latest))
    frames = {
        "investigation_queue": views.investigation_queue(el),
        "daily_monitoring": views.daily_monitoring(inp.fact),
        "expected_loss": el,
    }
    for name, df in frames.items():
        write_csv(df, f"{out_dir}/{name}")
    counted = None
    for name in EXPORTS:
        c = read_export_csv(spark, f"{out_dir}/{name}").agg(F.count(F.lit(1)).alias("n_rows")) \
            .select(F.lit(name).alias("export_name"), "n_rows")
        counted = c if counted is None else counted.unionByName(c)
    return counted


def export_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Export the three reports of ``folder``'s warehouse; rows written per export."""
    return export_report_folders(Inputs(spark, folder), new_run_dir(spark, "exports"))


def chart_frames(spark: SparkSession, export_dir: str) -> dict[str, DataFrame]:
    """The four chart datasets from exported daily-monitoring and expected-loss CSV files."""
    daily = read_export_csv(spark, f"{export_dir}/daily_monitoring").select(
        F.to_date("transaction_date").alias("transaction_date"),
        F.col("fraud_rate_pct").cast("decimal(9,4)").alias("fraud_rate_pct"))
    raw_el = read_export_csv(spark, f"{export_dir}/expected_loss")
    el = raw_el.select(
        F.col("transaction_id").cast("long").alias("transaction_id"),
        F.to_date("transaction_date").alias("transaction_date"),
        "geo_area_name", "transaction_type",
        parse_flag("is_3ds").alias("is_3ds"), parse_flag("is_tokenized").alias("is_tokenized"),
        parse_number("expected_loss_aed").alias("expected_loss_aed"),
    ).where(F.col("expected_loss_aed").isNotNull())
    return {
        "fraud_rate_series": reports.fraud_rate_series(daily),
        "expected_loss_histogram": distributions.histogram(el, "expected_loss_aed", 70),
        "top_segments": reports.top_segments(el),
        "top_transactions": reports.top_transactions(el),
    }


def chart_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Export the reports, read the CSV files back, and write the four chart datasets."""
    out = new_run_dir(spark, "charts")
    export_report_folders(Inputs(spark, folder), f"{out}/exports").collect()
    frames = chart_frames(spark, f"{out}/exports")
    counted = None
    for name, df in frames.items():
        df.write.parquet(f"{out}/charts/{name}")
        c = spark.read.parquet(f"{out}/charts/{name}").agg(F.count(F.lit(1)).alias("n_rows")) \
            .select(F.lit(name).alias("dataset"), "n_rows")
        counted = c if counted is None else counted.unionByName(c)
    return counted
