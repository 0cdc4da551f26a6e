"""Warehouses that outlive a session: store one at the caller's path, reopen it, report from it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators import views
from txrisk.plans.loading_jobs import load_new_batches
from txrisk.plans.score_tables import append_score_rows
from txrisk.plans.sink_jobs import store_alerts, store_anomaly_scores
from txrisk.session import new_run_dir
from txrisk.sources.tables import read_table
from txrisk.sources.warehouse import TABLES, Warehouse

CONTENTS = ("dim_geo_area", "dim_customer", "fact_transactions", "model_scores", "anomaly_scores", "alerts")


def store_warehouse(spark: SparkSession, folder: str, root: str) -> Warehouse:
    """Load the delivered tables of ``folder`` into the warehouse at ``root``: batches, stored
    scores, detector output and alert requests.

    A store that stopped part way is finished by running it again; running it after success loads
    new batches and alerts only.
    """
    wh = Warehouse(spark, root)
    load_new_batches(wh, *(read_table(spark, folder, t) for t in ("card_txn_raw", "geo_area_dim", "card_customers")))
    stored, now = wh.state()["meta"], dt.datetime.now(dt.timezone.utc)
    if not stored.get("has_scores"):
        append_score_rows(wh, read_table(spark, folder, "score_history"), meta={"has_scores": True})
    if not stored.get("has_anomalies"):
        store_anomaly_scores(wh, read_table(spark, folder, "anomaly_rows"), now, meta={"has_anomalies": True})
    store_alerts(wh, read_table(spark, folder, "alert_requests"), now)
    return wh


def open_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """The warehouse that some session stored at ``root``; an error if there is none."""
    wh = Warehouse(spark, root)
    if wh.is_new():
        raise FileNotFoundError(f"no warehouse at {root}")
    return wh


def report_frames(wh: Warehouse) -> dict[str, DataFrame]:
    """All tables and reporting views of the newest version, by name."""
    wh.state(refresh=True)
    frames = {name: wh.read(name) for name in CONTENTS}
    return frames | views.named_reports(frames["fact_transactions"], frames["dim_customer"], frames["model_scores"],
                                        wh.read("latest_scores"))


def register_stored_views(wh: Warehouse) -> list[str]:
    """Make tables and reports of ``wh`` queryable by SQL in its session; returns their names.
    Views show the version of this call, so call again after an append."""
    frames = report_frames(wh)
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return list(frames)


def contents(wh: Warehouse) -> DataFrame:
    """Rows and first and last transaction date of every stored table."""
    frames = report_frames(wh)
    parts = []
    for name in CONTENTS:
        date = F.col("transaction_date") if TABLES[name][1] else F.lit(None).cast("date")
        parts.append(frames[name].agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows"),
                                      F.min(date).alias("first_date"), F.max(date).alias("last_date")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def reopen_warehouse(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Store ``folder``'s tables in a warehouse at ``root`` (default: a new folder), then open it in
    a second session that knows only the path, with all views; what each table holds."""
    root = root or new_run_dir(spark, "stored")
    store_warehouse(spark, folder, root)
    wh = open_warehouse(spark.newSession(), root)
    register_stored_views(wh)
    return contents(wh)
