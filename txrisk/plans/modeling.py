"""Model jobs: split, features, class-weight search, threshold tuning, bundles and scoring."""

from __future__ import annotations

import datetime as dt
import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.config import DEPLOYED_MODEL_VERSION, DEPLOYED_THRESHOLD
from txrisk.functions import cost_if_fraud, event_date
from txrisk.operators import classifier, features, loading, metrics, thresholds
from txrisk.plans.inputs import Inputs
from txrisk.schemas import TXN_KEY, V_COLUMNS
from txrisk.session import checkpointed, lasting_root, new_run_dir
from txrisk.sources.bundle import BUNDLE_FORMAT, Bundle, load_bundle, save_bundle
from txrisk.sources.tables import table_version

LABEL_COLUMNS = ["is_fraud", "cost_if_fraud", "amount"]


def feature_source_rows(accepted_rows: DataFrame) -> DataFrame:
    """Staging values of the delivery each loaded transaction keeps, with label and cost."""
    rows = loading.first_deliveries(loading.loadable_rows(accepted_rows))
    return rows.select(
        "transaction_id", event_date().alias("transaction_date"), *V_COLUMNS, "amount",
        "transaction_type", "time_days", "customer_type", "age", "is_3ds", "is_tokenized",
        "geo_area", (F.col("class") == 1).alias("is_fraud"), cost_if_fraud().alias("cost_if_fraud"),
    )


class ModelInputs(Inputs):
    """Inputs plus the labelled feature source rows, the split and the fitted features.

    With ``before``, only transactions of earlier dates are split and learned from.
    """

    def __init__(self, spark: SparkSession, folder: str, before: dt.date | None = None):
        super().__init__(spark, folder)
        self.before = before

    @cached_property
    def source_rows(self) -> DataFrame:
        return feature_source_rows(self.accepted_rows)

    @cached_property
    def split(self) -> DataFrame:
        rows = self.fact.select(*TXN_KEY, "is_fraud")
        if self.before:
            rows = rows.where(F.col("transaction_date") < F.lit(self.before))
        return features.stratified_split(rows).select(*TXN_KEY, "is_fraud", "split")

    @cached_property
    def labelled(self) -> DataFrame:
        return self.source_rows.join(self.split.select(*TXN_KEY, "split"), TXN_KEY)

    @cached_property
    def spec(self) -> features.FeatureSpec:
        return features.fit_features(self.labelled.where(F.col("split") == "train"))

    @cached_property
    def prepared(self) -> DataFrame:
        """Scaled features of every transaction, with split and label; lineage cut once here
        because model fits and scoring read it many times."""
        return checkpointed(features.apply_features(
            self.labelled, self.spec, keep=TXN_KEY + ["split"] + LABEL_COLUMNS).drop("feature_names"))

    def part(self, name: str) -> DataFrame:
        return self.prepared.where(F.col("split") == name)


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Train / val / test assignment of every loaded transaction."""
    return ModelInputs(spark, folder).split.select(*TXN_KEY, "split")


def split_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, frauds and fraud rate per split."""
    s = ModelInputs(spark, folder).split
    n, nf = F.count(F.lit(1)), F.count_if("is_fraud")
    return s.groupBy("split").agg(n.alias("n_rows"), nf.alias("n_fraud"),
                                  (F.lit(100.0) * nf / n).alias("fraud_rate_pct")).orderBy("split")


def class_weight_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Positive-class weights to try, from the training split's class ratio."""
    s = ModelInputs(spark, folder).split
    return classifier.class_weight_candidates(s.where(F.col("split") == "train"))


def prepare_features(spark: SparkSession, folder: str) -> DataFrame:
    """Scaled feature vector of every loaded transaction, fitted on the training split."""
    inp = ModelInputs(spark, folder)
    return features.apply_features(inp.labelled, inp.spec)


def _candidates(inp: ModelInputs) -> list[tuple[int, float]]:
    rows = classifier.class_weight_candidates(inp.part("train")).collect()   # six rows
    return [(r["candidate_idx"], r["pos_weight"] if r["pos_weight"] is not None else 1.0)
            for r in rows]


def train_classifier(spark: SparkSession, folder: str, candidate_idx: int = 0) -> DataFrame:
    """Train with one candidate weight (default: the class ratio) and score validation rows."""
    inp = ModelInputs(spark, folder)
    weight = dict(_candidates(inp))[candidate_idx]
    model = classifier.train_classifier(inp.part("train"), weight)
    return classifier.score(inp.part("val"), model, keep=TXN_KEY)


def select_class_weight(spark: SparkSession, folder: str) -> DataFrame:
    """Leaderboard of the class-weight search on the quick threshold grid (recorded by the
    training job)."""
    return spark.read.parquet(f"{deployed_training(spark, folder)}/leaderboard").orderBy("candidate_idx")


def train_bundle(inp: ModelInputs, model_version: str, out_dir: str) -> tuple[Bundle, DataFrame]:
    """The training job: search weights, tune thresholds on validation, evaluate on test, save.

    Writes the bundle, the leaderboard and the validation cost curve under ``out_dir`` and
    returns the bundle with the one-row summary.
    """
    spark = inp.spark
    train, val, test = inp.part("train"), inp.part("val"), inp.part("test")
    board, models, chosen = classifier.select_class_weight(train, val, _candidates(inp))
    board.write.parquet(f"{out_dir}/leaderboard")
    model = models[chosen]
    val_scored = classifier.score(val, model, keep=TXN_KEY + LABEL_COLUMNS)
    curve = thresholds.cost_curve(val_scored)
    curve.write.parquet(f"{out_dir}/validation_cost_curve")
    curve = spark.read.parquet(f"{out_dir}/validation_cost_curve")
    op = thresholds.operational_threshold(curve).first()
    best = thresholds.best_threshold(curve).first()
    weight = board.where("chosen").first()["pos_weight"]
    bundle = Bundle(model=model, spec=inp.spec, threshold=float(op["operational_thr"]),
                    model_version=model_version, pos_weight=float(weight))
    save_bundle(spark, bundle, f"{out_dir}/bundle")
    test_scored = classifier.score(test, model, keep=TXN_KEY + LABEL_COLUMNS).withColumn(
        "flag", F.col("risk_score") >= F.lit(bundle.threshold))
    cm = metrics.confusion_matrix(test_scored, {"test": F.col("flag")}).first()
    summary = spark.createDataFrame(
        [(float(weight), float(best["thr"]), bundle.threshold, best["cost"],
          cm["tn"], cm["fp"], cm["fn"], cm["tp"])],
        "pos_weight double, best_thr double, operational_thr double, min_cost decimal(38,6), "
        "tn long, fp long, fn long, tp long")
    return bundle, summary


def deployed_dir(spark: SparkSession, folder: str) -> str:
    """Where the training job's output for the present tables of ``folder`` is on record."""
    versions = [table_version(spark, folder, t) for t in ("card_txn_raw", "geo_area_dim", "card_customers")]
    key = hashlib.sha1(f"{folder.rstrip('/')} {versions} {BUNDLE_FORMAT}".encode()).hexdigest()[:16]
    return f"{lasting_root(spark)}/txrisk-deployed/{key}"


def deployed_training(spark: SparkSession, folder: str) -> str:
    """Folder of the training job's output for ``folder``'s warehouse (bundle, leaderboard,
    validation cost curve, summary); the job runs once, and later jobs and sessions reuse its output
    until the tables change.

    Training writes into a fresh folder and publishes a one-row pointer last, so a training
    run that stopped part way is simply run again.
    """
    pointer = f"{deployed_dir(spark, folder)}/current"
    try:
        return spark.read.parquet(pointer).first()["path"]
    except Exception as err:   # not trained yet for these inputs
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
    out = new_run_dir(spark, "training")
    _, summary = train_bundle(ModelInputs(spark, folder), DEPLOYED_MODEL_VERSION, out)
    summary.write.parquet(f"{out}/summary")
    spark.createDataFrame([(out,)], "path string").coalesce(1).write.parquet(pointer)
    return out


def train_fraud_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """The training job's one-row summary (bundle, leaderboard and curve saved beside it)."""
    return spark.read.parquet(f"{deployed_training(spark, folder)}/summary")


def deployed_bundle(spark: SparkSession, folder: str) -> Bundle:
    """The bundle deployed for ``folder``'s warehouse."""
    return load_bundle(spark, f"{deployed_training(spark, folder)}/bundle")


def score_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud probability of every loaded transaction from the deployed bundle."""
    inp = ModelInputs(spark, folder)
    bundle = deployed_bundle(spark, folder)
    return score_with_bundle(inp.source_rows, bundle)


def score_with_bundle(rows: DataFrame, bundle: Bundle) -> DataFrame:
    """Score staging-valued rows with a bundle's own feature state; nothing is refitted."""
    prepared = features.apply_features(rows, bundle.spec)
    return classifier.score(prepared, bundle.model, keep=TXN_KEY)


def save_and_load_model_bundle(spark: SparkSession, folder: str) -> DataFrame:
    """Save the trained bundle, load it back and compare scores row by row."""
    inp = ModelInputs(spark, folder)
    out = new_run_dir(spark, "bundle-roundtrip")
    bundle = deployed_bundle(spark, folder)
    save_bundle(spark, bundle, f"{out}/bundle")
    loaded = load_bundle(spark, f"{out}/bundle")
    if (loaded.threshold, loaded.model_version) != (bundle.threshold, bundle.model_version):
        raise AssertionError("loaded bundle differs from the saved one")
    before = score_with_bundle(inp.source_rows, bundle).withColumnRenamed("risk_score", "score_before")
    after = score_with_bundle(inp.source_rows, loaded).withColumnRenamed("risk_score", "score_after")
    return before.join(after, TXN_KEY).select(
        *TXN_KEY, "score_before", "score_after",
        (F.col("score_before") == F.col("score_after")).alias("same"))


def now_utc() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def score_batch_job(wh, bundle: Bundle, rows: DataFrame, model_version: str, threshold: float,
                    scored_at: dt.datetime) -> DataFrame:
    """Production scoring: features from the bundle, score, flag, append to the history."""
    from txrisk.plans.sink_jobs import append_scores
    keyed = score_with_bundle(rows, bundle)
    return append_scores(wh, keyed, model_version, threshold, scored_at)


def score_batch(spark: SparkSession, folder: str,
                model_version: str = DEPLOYED_MODEL_VERSION,
                threshold: float = DEPLOYED_THRESHOLD) -> DataFrame:
    """Score every loaded transaction with the deployed bundle and append to the history."""
    from txrisk.plans.loading_jobs import warehouse_from_inputs
    inp = ModelInputs(spark, folder)
    bundle = deployed_bundle(spark, folder)
    wh = warehouse_from_inputs(spark, folder)
    return score_batch_job(wh, bundle, inp.source_rows, model_version, threshold, now_utc())
