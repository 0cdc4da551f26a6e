"""Class-weighted boosted-tree fraud classifier.

First-order boosting on log loss; fraud rows carry the candidate positive weight and legitimate
rows weight 1.  The models of all candidate weights are fitted together.
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from txrisk.operators import quantiles, thresholds
from txrisk.operators.boosting import BoostedTrees, fit_boosted_trees
from txrisk.session import checkpointed

GBT_DEPTH = 3
GBT_STEP = 0.1
GBT_ROUNDS = 100
WEIGHT_DIVISORS = (1, 2, 4, 8, 16)
FIXED_WEIGHT = 10.0
PARALLEL_TUNINGS = 3


def class_weight_candidates(train: DataFrame, label: str = "is_fraud") -> DataFrame:
    """Six positive-class weights: the negative/positive ratio over 1, 2, 4, 8, 16, then 10."""
    counts = train.agg(F.count_if(~F.col(label)).alias("n_neg"), F.count_if(F.col(label)).alias("n_pos"))
    ratio = F.when(F.col("n_pos") > 0, F.col("n_neg").cast("double") / F.col("n_pos").cast("double"))
    weights = F.array(*[ratio / F.lit(float(d)) for d in WEIGHT_DIVISORS], F.lit(FIXED_WEIGHT))
    return counts.select("n_neg", "n_pos", ratio.alias("ratio"),
                         F.posexplode(weights).alias("candidate_idx", "pos_weight")).select(
        F.col("candidate_idx").cast("int"), "n_neg", "n_pos", "ratio", "pos_weight")


def train_classifier(train: DataFrame, pos_weight: float, rounds: int = GBT_ROUNDS,
                     depth: int = GBT_DEPTH, step: float = GBT_STEP, label: str = "is_fraud") -> BoostedTrees:
    """Fit boosted trees on ``features`` of the training rows, fraud rows weighted ``pos_weight``."""
    return train_classifiers(train, [pos_weight], rounds, depth, step, label)[0]


def train_classifiers(train: DataFrame, pos_weights: list[float], rounds: int = GBT_ROUNDS,
                      depth: int = GBT_DEPTH, step: float = GBT_STEP, label: str = "is_fraud") -> list[BoostedTrees]:
    """The models of :func:`train_classifier` for several weights, fitted in the same jobs.

    Raises ``ValueError`` when there are no training rows (for example when every delivered
    batch was rejected).
    """
    if train.limit(1).count() == 0:
        raise ValueError("no training rows: the warehouse holds no loaded transactions to fit on")
    return fit_boosted_trees(train, [float(w) for w in pos_weights], rounds, depth, step, label)


def score(df: DataFrame, model: BoostedTrees, keep: list[str] | None = None) -> DataFrame:
    """``risk_score``: the model's fraud-class probability for each row's ``features``."""
    cols = keep if keep is not None else [c for c in df.columns if c not in ("features", "feature_names")]
    return df.select(*cols, model.probability().alias("risk_score"))


def select_class_weight(train: DataFrame, val: DataFrame, candidates: list[tuple[int, float]],
                        rounds: int = GBT_ROUNDS):
    """Fit one model per candidate weight and tune each on the quick grid against validation cost.

    Returns ``(leaderboard, models)``; the leaderboard has one row per candidate with its best
    quick-grid threshold, minimum cost, errors, median fraud score and ``chosen`` (least cost,
    ties to the lowest candidate).
    """
    spark = train.sparkSession
    fitted = train_classifiers(train, [weight for _, weight in candidates], rounds=rounds)
    models = {idx: model for (idx, _), model in zip(candidates, fitted)}
    scored = checkpointed(val.select("transaction_id", "is_fraud", "cost_if_fraud",
                                     *[m.probability().alias(f"score_{idx}") for idx, m in models.items()]))

    def tuned(candidate: tuple[int, float]) -> DataFrame:
        idx, weight = candidate
        val_scored = scored.select("transaction_id", "is_fraud", "cost_if_fraud",
                                   F.col(f"score_{idx}").alias("risk_score"))
        best = thresholds.best_threshold(
            thresholds.cost_curve(val_scored, segments=thresholds.QUICK_GRID))
        median = val_scored.where("is_fraud").agg(F.count(F.lit(1)).alias("_n")).join(
            quantiles.exact_quantiles(val_scored.where("is_fraud"), "risk_score", [0.5]),
            how="left").select(F.col("quantile").alias("fraud_median"))
        return best.crossJoin(median).select(
            F.lit(idx).alias("candidate_idx"), F.lit(float(weight)).alias("pos_weight"),
            F.col("thr").alias("best_thr"), F.col("cost").alias("min_cost"), "fp", "fn",
            "fraud_median")

    # Exact quantiles run short jobs of their own, so several at once keep the cluster busy.
    with ThreadPool(PARALLEL_TUNINGS) as pool:
        boards = pool.map(inheritable_thread_target(spark)(tuned), candidates)
    board = boards[0]
    for b in boards[1:]:
        board = board.unionByName(b)
    rows = board.collect()   # one row per candidate
    chosen = min(rows, key=lambda r: (r["min_cost"], r["candidate_idx"]))["candidate_idx"]
    out = spark.createDataFrame(
        [(int(r["candidate_idx"]), float(r["pos_weight"]), float(r["best_thr"]), r["min_cost"],
          int(r["fp"]), int(r["fn"]), r["fraud_median"], r["candidate_idx"] == chosen) for r in rows],
        "candidate_idx int, pos_weight double, best_thr double, min_cost decimal(38,6), fp long, "
        "fn long, fraud_median double, chosen boolean")
    return out.orderBy("candidate_idx"), models, chosen
