"""The nightly job: load new batches, score what they added, rebuild the queue."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.operators import views
from txrisk.plans.loading_jobs import load_new_batches
from txrisk.plans.modeling import feature_source_rows, score_batch_job
from txrisk.schemas import TXN_KEY
from txrisk.sources.bundle import Bundle
from txrisk.sources.warehouse import Warehouse

QUEUE_COLUMNS = ["queue_rank", "transaction_id", "transaction_date", "risk_score",
                 "expected_loss_aed", "model_version", "scored_at"]


def nightly_refresh(wh: Warehouse, raw: DataFrame, stored_geo: DataFrame, stored_customers: DataFrame,
                    bundle: Bundle, model_version: str, threshold: float,
                    now: dt.datetime | None = None) -> DataFrame:
    """Load the batches of ``raw`` the warehouse has not seen, score the transactions they
    added with ``bundle``, and return the rebuilt investigation queue."""
    now = now or dt.datetime.now(dt.timezone.utc)
    seen = set(wh.state(refresh=True)["batches"])
    before = wh.read("fact_transactions").select(*TXN_KEY)
    report = load_new_batches(wh, raw, stored_geo, stored_customers)
    new_batches = [r["batch_id"] for r in report.where("accepted").select("batch_id").collect()
                   if r["batch_id"] not in seen]   # one row per batch
    if new_batches:
        added = wh.read("fact_transactions").select(*TXN_KEY).join(before, TXN_KEY, "left_anti")
        rows = feature_source_rows(raw.where(F.col("batch_id").isin(new_batches))).join(
            added, TXN_KEY, "left_semi")
        score_batch_job(wh, bundle, rows, model_version, threshold, now)
    el = views.expected_loss(wh.read("fact_transactions"), wh.read("model_scores"),
                             wh.read("latest_scores"))
    return views.investigation_queue(el).select(*QUEUE_COLUMNS)
