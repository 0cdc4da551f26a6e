"""Streaming loaders, monitors and sinks."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk import schemas
from txrisk.functions import money_sum, rate_pct
from txrisk.functions.columns import avg_from_totals
from txrisk.operators import loading, sinks, views
from txrisk.plans.loading_jobs import load_new_batches
from txrisk.plans.modeling import feature_source_rows, score_with_bundle
from txrisk.plans.score_tables import append_score_rows
from txrisk.plans.sink_jobs import store_alerts
from txrisk.schemas import TXN_KEY
from txrisk.sources.bundle import Bundle
from txrisk.sources.warehouse import Warehouse

Hook = Callable[[Warehouse, DataFrame, int], None]


BYTES_PER_TRIGGER = 1 << 30


def file_stream(spark: SparkSession, source: str, schema) -> DataFrame:
    """A stream of Parquet files arriving in ``source``.

    A micro-batch takes whole files up to ``BYTES_PER_TRIGGER``, so that their number follows the
    size of the data and not the number of files.
    """
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", BYTES_PER_TRIGGER).parquet(source)


def _run(writer, checkpoint: str, available_now: bool = True):
    q = writer.option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="1 minute")
    query = q.start()
    if available_now:
        query.awaitTermination()
    return query


def unprocessed_fact(wh: Warehouse, consumer: str) -> tuple[DataFrame | None, list[str]]:
    """Fact rows of published segments that ``consumer`` has not processed yet."""
    done = set(wh.state()["meta"].get(consumer, []))
    segs = [s for s in wh.segments("fact_transactions") if s["path"] not in done]
    if not segs:
        return None, []
    frames = [wh.read_segment("fact_transactions", s) for s in segs]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out, sorted(done | {s["path"] for s in segs})


def update_daily_state(wh: Warehouse, batch: DataFrame, epoch: int) -> None:
    """Add newly loaded fact rows to the per-day totals, late days included (idempotent)."""
    new, processed = unprocessed_fact(wh, "daily_state")
    if new is None:
        return
    delta = views.daily_totals(new)
    merged = wh.read("daily_state").unionByName(delta).groupBy("transaction_date").agg(
        F.sum("n_tx").alias("n_tx"), F.sum("n_fraud").alias("n_fraud"),
        F.sum("sum_amount").cast("decimal(38,6)").alias("sum_amount"),
        F.sum("sum_fraud_amount").cast("decimal(38,6)").alias("sum_fraud_amount"))
    seg = wh.stage("daily_state", merged)
    wh.publish(tables={"daily_state": seg}, meta={"daily_state": processed})


def daily_monitoring_from_state(state: DataFrame) -> DataFrame:
    """The daily monitoring view from stored per-day totals (same measures and rounding)."""
    two = lambda c: F.round(F.col(c), 2).cast("decimal(38,2)")
    return state.select(
        "transaction_date", "n_tx", "n_fraud", rate_pct(F.col("n_fraud"), F.col("n_tx")).alias("fraud_rate_pct"),
        two("sum_amount").alias("total_amount"), two("sum_fraud_amount").alias("fraud_amount"),
        avg_from_totals(F.col("sum_amount"), F.col("n_tx")).alias("avg_amount"),
        avg_from_totals(F.col("sum_fraud_amount"), F.col("n_fraud")).alias("avg_amount_fraud"),
    ).orderBy("transaction_date")


def score_new_transactions(bundle: Bundle, model_version: str, threshold: float) -> Hook:
    """Hook: score each newly loaded transaction once and append the scores."""
    def hook(wh: Warehouse, batch: DataFrame, epoch: int) -> None:
        new, processed = unprocessed_fact(wh, f"scored:{model_version}")
        if new is None:
            return
        # A rejected batch may carry the same transactions with other values.
        accepted = wh.read("batch_report").where("accepted").select("batch_id")
        rows = feature_source_rows(batch.join(accepted, "batch_id", "left_semi")).join(
            new.select(*TXN_KEY), TXN_KEY, "left_semi")
        keyed = score_with_bundle(rows, bundle)
        now = dt.datetime.now(dt.timezone.utc)
        stamped = sinks.stamp_scores(keyed, model_version, threshold, now)
        append_score_rows(wh, stamped, meta={f"scored:{model_version}": processed}, check=True)
    return hook


def rebuild_queue(wh: Warehouse, batch: DataFrame | None = None, epoch: int | None = None) -> None:
    """Recompute the top-500 expected-loss queue from the current fact and score history."""
    el = views.expected_loss(wh.read("fact_transactions"), wh.read("model_scores"),
                             wh.read("latest_scores"))
    q = views.investigation_queue(el).select(
        "queue_rank", "transaction_id", "transaction_date", "risk_score", "expected_loss_aed",
        "model_version", "scored_at")
    wh.publish(tables={"investigation_queue": wh.stage("investigation_queue", q)})


def run_load_stream(spark: SparkSession, source: str, wh_root: str, checkpoint: str,
                    stored_geo: DataFrame, stored_customers: DataFrame,
                    hooks: tuple[Hook, ...] = (), available_now: bool = True):
    """Load raw batch files as they arrive; each micro-batch is loaded like a nightly run.

    Batches arrive whole, one file each, in ``batch_id`` order; a micro-batch may hold several.
    A replayed micro-batch finds its batches committed and loads nothing twice;
    rows that come later for a loaded batch stop the stream with an error instead of getting
    lost.  Hooks consume newly published fact segments exactly once.
    """
    def handle(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        wh = Warehouse(spark, wh_root)
        state, arrival = wh.state(refresh=True), [checkpoint, epoch]
        arrivals = state["meta"].get("arrivals", {})
        here = [r["batch_id"] for r in batch.select("batch_id").distinct().collect()]
        late = [b for b in here if b in state["batches"] and arrivals.get(str(b)) != arrival]
        if late:
            raise ValueError(f"rows arrived for batches that are loaded already: {sorted(late)}")
        load_new_batches(wh, batch, stored_geo, stored_customers,
                         meta={"arrivals": arrivals | {str(b): arrival for b in here}}, areas_by_batch=True)
        for hook in hooks:
            wh.state(refresh=True)
            hook(wh, batch, epoch)
        batch.unpersist()

    writer = file_stream(spark, source, schemas.RAW).writeStream.foreachBatch(handle)
    return _run(writer, checkpoint, available_now)


def run_dedup_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                     available_now: bool = True):
    """Pass each transaction id on once, from its first delivery (batches arrive in order).

    The Parquet files in ``sink`` hold every id passed on, so a re-delivery is dropped however late
    it comes.  A replayed micro-batch adds only what its first run had not written yet.
    """
    cols = ["transaction_id", "batch_id", "ingested_at", "time_seconds", "customer_id", "amount",
            "class", "geo_area"]
    records = file_stream(spark, source, schemas.RAW).select(*cols)
    spark.createDataFrame([], records.schema).write.mode("ignore").parquet(sink)

    def handle(batch: DataFrame, epoch: int) -> None:
        seen = spark.read.schema(records.schema).parquet(sink).select("transaction_id")
        new = loading.first_deliveries(batch).join(seen, "transaction_id", "left_anti")
        new.write.mode("append").parquet(sink)

    return _run(records.writeStream.foreachBatch(handle), checkpoint, available_now)


def run_latest_score_stream(spark: SparkSession, source: str, changes: str, checkpoint: str,
                            available_now: bool = True):
    """Keep the newest score per transaction key in the state store; changed keys are appended
    to ``changes`` with their epoch, and :func:`latest_from_changes` reads the current table."""
    rows = file_stream(spark, source, schemas.MODEL_SCORES)
    cols = ["model_version", "scored_at", "risk_score", "threshold_used", "flag_xgb"]
    latest = rows.groupBy(*TXN_KEY).agg(
        F.max_by(F.struct(*cols), F.struct("scored_at", "model_version")).alias("v"))

    def handle(df: DataFrame, epoch: int) -> None:
        df.select(*TXN_KEY, *[F.col(f"v.{c}").alias(c) for c in cols], F.lit(epoch).alias("epoch")) \
            .write.mode("append").parquet(changes)

    return _run(latest.writeStream.outputMode("update").foreachBatch(handle), checkpoint, available_now)


def latest_from_changes(spark: SparkSession, changes: str) -> DataFrame:
    """Current newest score per key: each key's row from the latest epoch that changed it."""
    cols = ["model_version", "scored_at", "risk_score", "threshold_used", "flag_xgb"]
    ch = spark.read.parquet(changes)
    return ch.groupBy(*TXN_KEY).agg(F.max_by(F.struct(*cols), "epoch").alias("v")).select(
        *TXN_KEY, *[F.col(f"v.{c}").alias(c) for c in cols])


def run_score_append_stream(spark: SparkSession, source: str, wh_root: str, checkpoint: str,
                            hooks: tuple[Callable[[Warehouse], None], ...] = (),
                            available_now: bool = True):
    """Append arriving score rows to the warehouse history once per epoch of this stream, which
    its checkpoint folder tells apart from others that write to the same warehouse."""
    def handle(df: DataFrame, epoch: int) -> None:
        wh = Warehouse(spark, wh_root)
        last = f"score_epoch:{checkpoint}"
        if epoch > wh.state(refresh=True)["meta"].get(last, -1):
            append_score_rows(wh, df, meta={last: epoch})
        for hook in hooks:
            wh.state(refresh=True)
            hook(wh)

    writer = file_stream(spark, source, schemas.MODEL_SCORES).writeStream.foreachBatch(handle)
    return _run(writer, checkpoint, available_now)


def run_alert_stream(spark: SparkSession, source: str, wh_root: str, checkpoint: str, schema,
                     available_now: bool = True):
    """Store alert requests as they arrive: validated, retries stored once, bad ones
    quarantined; a defaulted creation time is the micro-batch's time."""
    def handle(df: DataFrame, epoch: int) -> None:
        wh = Warehouse(spark, wh_root)
        wh.state(refresh=True)
        store_alerts(wh, df, dt.datetime.now(dt.timezone.utc))

    writer = file_stream(spark, source, schema).writeStream.foreachBatch(handle)
    return _run(writer, checkpoint, available_now)
