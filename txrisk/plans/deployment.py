"""Which model a warehouse scores with: saved bundles, the record of deployments, and the contest
between the deployed model and a newer one."""

from __future__ import annotations

import datetime as dt
import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.config import FP_COST
from txrisk.operators import classifier, views
from txrisk.plans.loading_jobs import warehouse_from_inputs
from txrisk.plans.modeling import (
    LABEL_COLUMNS,
    ModelInputs,
    now_utc,
    score_batch_job,
    score_with_bundle,
    train_bundle,
)
from txrisk.schemas import DEPLOYMENTS, TXN_KEY
from txrisk.session import new_run_dir
from txrisk.sources.bundle import Bundle, load_bundle, save_bundle
from txrisk.sources.warehouse import Warehouse


def keep_bundle(wh: Warehouse, bundle: Bundle) -> str:
    """Save ``bundle`` in the warehouse's folder, not deployed yet; its path."""
    path = f"{wh.root}/models/{bundle.model_version}-{uuid.uuid4().hex[:12]}"
    save_bundle(wh.spark, bundle, path)
    return path


def deploy(wh: Warehouse, path: str, model_version: str, role: str) -> None:
    """Make the bundle kept at ``path`` the one to score with.  Earlier deployments stay on record
    (table ``deployments``), with their bundles."""
    row = wh.spark.createDataFrame([(now_utc(), model_version, role, path)], DEPLOYMENTS)
    wh.state(refresh=True)
    wh.publish(appends={"deployments": wh.stage("deployments", row)}, meta={"deployed": path})


def deployed(wh: Warehouse) -> Bundle:
    """The deployed bundle, for any session that opens the warehouse."""
    path = wh.state(refresh=True)["meta"].get("deployed")
    if path is None:
        raise LookupError(f"no model is deployed in {wh.root}")
    return load_bundle(wh.spark, path)


def fit_before(spark: SparkSession, folder: str, day: dt.date, version: str) -> tuple[Bundle | None, int]:
    """A tuned bundle from the transactions before ``day``, and how many these are.

    Without a fraud to learn from, the bundle flags nothing; without any row there is none.
    """
    inp = ModelInputs(spark, folder, before=day)
    given, train = inp.split.count(), inp.part("train") if inp.split.where("split = 'train'").limit(1).count() else None
    if train is None:
        return None, given
    if train.where("is_fraud").limit(1).count() == 0:
        model = classifier.train_classifier(train, 1.0, rounds=1)
        return Bundle(model, inp.spec, math.inf, version, 1.0), given
    return train_bundle(inp, version, new_run_dir(spark, f"training-{version}"))[0], given


def judged(scored: DataFrame, threshold: float) -> DataFrame:
    """One row: transactions scored, false alarms, missed frauds, and money lost with and without
    the model."""
    flag, fraud = F.col("risk_score") >= F.lit(threshold), F.col("is_fraud")
    missed = F.sum(F.when(fraud & ~flag, F.col("cost_if_fraud")))
    alarms = F.count_if(~fraud & flag)
    return scored.agg(
        F.count(F.lit(1)).alias("n_scored"), alarms.alias("fp"), F.count_if(fraud & ~flag).alias("fn"),
        (F.coalesce(missed, F.lit(0)) + alarms * FP_COST).cast("decimal(38,6)").alias("total_cost"),
        F.coalesce(F.sum(F.when(fraud, F.col("cost_if_fraud"))), F.lit(0)).cast("decimal(38,6)").alias("no_model_cost"))


def contest(wh: Warehouse, folder: str, champion_before: dt.date = dt.date(2025, 1, 15),
                        challenger_before: dt.date = dt.date(2025, 1, 25)) -> DataFrame:
    """Fit a challenger on newer data than the deployed champion's, compare both on transactions later
    than either has seen, and deploy in ``wh`` the one that loses less money (the champion on a tie)."""
    spark = wh.spark
    later = ModelInputs(spark, folder).source_rows.where(F.col("transaction_date") >= F.lit(challenger_before))
    kept, rows = {}, []
    for role, day in (("champion", champion_before), ("challenger", challenger_before)):
        bundle, given = fit_before(spark, folder, day, f"{role}_{day:%Y%m%d}")
        labels = later.select(*TXN_KEY, *LABEL_COLUMNS)
        scored = labels.withColumn("risk_score", F.lit(0.0)) if bundle is None else score_with_bundle(later, bundle).join(labels, TXN_KEY)
        rows.append((role, given, *judged(scored, bundle.threshold if bundle else math.inf).first()))
        if bundle:
            kept[role] = keep_bundle(wh, bundle), bundle.model_version, role
            if role == "champion":
                deploy(wh, *kept[role])
    winner = min(rows, key=lambda r: (r[5], r[0] != "champion"))[0]
    if winner != "champion" and winner in kept:
        deploy(wh, *kept[winner])
    return spark.createDataFrame(
        [(*r, r[0] == winner) for r in rows],
        "model_role string, n_given long, n_scored long, fp long, fn long, total_cost decimal(38,6), "
        "no_model_cost decimal(38,6), deployed boolean")


def champion_challenger(spark: SparkSession, folder: str) -> DataFrame:
    """Contest between the deployed model and one from ten more days, in a new warehouse."""
    return contest(Warehouse(spark, new_run_dir(spark, "contest")), folder)


def retrain_and_redeploy(spark: SparkSession, folder: str, new_version: str = "xgb_v5") -> DataFrame:
    """Retrain, save a new bundle version, rescore every transaction and rebuild the queue."""
    inp = ModelInputs(spark, folder)
    out = new_run_dir(spark, f"retrain-{new_version}")
    bundle, _ = train_bundle(inp, new_version, out)
    wh = warehouse_from_inputs(spark, folder)
    deploy(wh, f"{out}/bundle", new_version, "retrained")
    appended = score_batch_job(wh, bundle, inp.source_rows, new_version, bundle.threshold, now_utc())
    queue = views.investigation_queue(views.expected_loss(
        wh.read("fact_transactions"), wh.read("model_scores"), wh.read("latest_scores")))
    queue.write.parquet(f"{out}/investigation_queue")
    counts = appended.agg(F.count(F.lit(1)).alias("n_scored"), F.count_if("flag_xgb").alias("n_flagged"))
    q = spark.read.parquet(f"{out}/investigation_queue").agg(F.count(F.lit(1)).alias("queue_size"))
    return counts.crossJoin(q).select(
        F.lit(new_version).alias("model_version"), F.lit(bundle.threshold).alias("operational_thr"),
        "n_scored", "n_flagged", "queue_size")
