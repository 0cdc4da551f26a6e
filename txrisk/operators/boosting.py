"""Gradient-boosted trees on log loss for several class weights at once, as Spark jobs.

Feature values become numbers of at most ``BINS`` bins, and the binned rows stay cached in blocks.
Each level of a tree takes one job: every task adds up the residuals of its rows per bin, for the
models of all class weights together, and the best splits follow from these sums.  Of two sibling
nodes only the smaller is added up; the other one is what remains of their parent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.session import work_root

BINS = 32
QUANTILE_ACCURACY = 1000
ROWS_PER_TASK = 1_000_000      # at most, once every core has work
CHECKPOINT_ROUNDS = 25
UNIT = 2.0 ** 20               # residuals are whole multiples of 1 / UNIT, so sums do not depend on their order
NO_SPLIT = 255                 # no bin lies above it


@dataclass
class BoostedTrees:
    """Trees that are complete to their depth, nodes in breadth-first order.  A row goes right where its
    feature exceeds the threshold; the sum of its leaves is half its log-odds."""

    features: list[list[int]]
    thresholds: list[list[float]]
    leaves: list[list[float]]

    def probability(self, features: str = "features") -> Column:
        """The positive class's probability for each row; unknown values count as 0."""
        trees = [np.asarray(part) for part in (self.features, self.thresholds, self.leaves)]

        @F.arrow_udf("double")
        def scored(rows: pa.Array) -> pa.Array:
            x, margin = matrix(rows), np.zeros(len(rows))
            for feature, threshold, leaf in zip(*trees):
                margin += leaf[places(x, feature, threshold, len(leaf).bit_length() - 1)]
            return pa.array(1.0 / (1.0 + np.exp(-2.0 * margin)))

        return scored(F.col(features))


def matrix(rows: pa.Array) -> np.ndarray:
    """A column of equally long arrays with one line per feature; nulls become 0."""
    values = rows.flatten().fill_null(0.0).to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(values.reshape(len(rows), -1).T) if len(rows) else np.zeros((0, 0))


def places(x: np.ndarray, feature: np.ndarray, limit: np.ndarray, depth: int) -> np.ndarray:
    """Which of a tree's nodes at ``depth`` each column of ``x`` reaches."""
    at = np.zeros(x.shape[1], dtype=np.uint8)
    for level in range(depth):
        right, first = np.zeros(len(at), dtype=bool), 2 ** level - 1
        for node in range(2 ** level):
            right |= (at == node) & ~(x[feature[first + node]] <= limit[first + node])
        at = 2 * at + right
    return at


def feature_cuts(train: DataFrame) -> list[np.ndarray]:
    """Per feature, the values between its bins: quantiles of the training rows, without the largest value."""
    width = train.select(F.size("features").alias("n")).first()["n"]
    steps = F.array(*[F.lit(i / (BINS - 1)) for i in range(BINS)])
    value = lambda i: F.coalesce(F.col("features")[i], F.lit(0.0))
    found = train.agg(*[F.percentile_approx(value(i), steps, QUANTILE_ACCURACY).alias(f"q{i}")
                        for i in range(width)]).first()
    return [np.unique([v for v in q if v == v and not v >= q[-1]]) for q in found]   # NaN is the largest


def binned_blocks(train: DataFrame, cuts: list[np.ndarray], label: str, models: int) -> RDD:
    """Blocks of training rows: bins (a line per feature), labels, and a line of margins per model."""
    def binned(batches):
        for batch in batches:
            x = matrix(batch.column(0))
            if x.size:
                bins = np.stack([np.searchsorted(c, v) for c, v in zip(cuts, x)]).astype(np.uint8)
                fraud = batch.column(1).to_numpy(zero_copy_only=False).astype(np.uint8)
                yield pa.RecordBatch.from_pydict({"bins": [bins.tobytes()], "fraud": [fraud.tobytes()]})

    def block(row):
        fraud = np.frombuffer(row.fraud, dtype=np.uint8).astype(bool)
        return np.frombuffer(row.bins, dtype=np.uint8).reshape(len(cuts), -1), fraud, np.zeros((models, len(fraud)))

    rows = train.select("features", F.coalesce(label, F.lit(False)))
    tasks = max(train.sparkSession.sparkContext.defaultParallelism, train.count() // ROWS_PER_TASK)
    return rows.coalesce(tasks).mapInArrow(binned, "bins binary, fraud binary").rdd.map(block)


def bin_sums(bins: np.ndarray, sizes: np.ndarray, weights: list[np.ndarray | None]) -> np.ndarray:
    """Per entry of ``weights``, its sums over the rows of each bin (None: their number), the bins of all
    features side by side.  Features with two bins, such as indicators, take one product."""
    starts, two = np.cumsum(sizes) - sizes, sizes == 2
    out = np.empty((len(weights), sizes.sum()))
    values = np.stack([np.ones(bins.shape[1]) if w is None else w for w in weights])
    upper = values @ bins[two].astype(float).T
    out[:, starts[two] + 1], out[:, starts[two]] = upper, values.sum(axis=1, keepdims=True) - upper
    for f in np.flatnonzero(~two):
        line = bins[f].astype(np.intp)
        for k, w in enumerate(weights):
            out[k, starts[f] : starts[f] + sizes[f]] = np.bincount(line, w, sizes[f])
    return out


def residuals(fraud: np.ndarray, margin: np.ndarray, weight: float, first: bool) -> np.ndarray:
    """Weighted targets of the next tree: the signed label at first, then the slope of the log loss."""
    sign = np.where(fraud, 1.0, -1.0)
    target = sign if first else 4.0 * sign / (1.0 + np.exp(2.0 * sign * margin))
    return np.rint(np.where(fraud, weight, 1.0) * target * UNIT)


def fit_boosted_trees(train: DataFrame, weights: list[float], rounds: int, depth: int, step: float,
                      label: str) -> list[BoostedTrees]:
    """One model per entry of ``weights``, the weight of positive rows; other rows have weight 1."""
    work_root(train.sparkSession)
    cuts = feature_cuts(train)
    sizes = np.array([len(c) + 1 for c in cuts])
    starts = np.cumsum(sizes) - sizes
    feature_of, last = np.repeat(np.arange(len(sizes)), sizes), starts + sizes - 1
    models, inner = range(len(weights)), 2 ** depth - 1
    out = [BoostedTrees([], [], []) for _ in models]

    def added(blocks: RDD, sums) -> np.ndarray:
        def part(found):
            total = None
            for block in found:
                total = sums(*block) if total is None else total + sums(*block)
            return [] if total is None else [total]
        return sum(blocks.mapPartitions(part).collect())   # one table of sums per task

    def best_split(sums: np.ndarray, weight: float):
        """The best feature and bin for a node with these sums (residuals, rows, positive rows), and
        the sums on its left."""
        before = np.cumsum(sums, axis=1)
        left = before - (before[:, starts] - sums[:, starts])[:, feature_of]
        whole = sums[:, : sizes[0]].sum(axis=1, keepdims=True)
        value = lambda s: s[0] ** 2 / np.maximum(s[1] + (weight - 1.0) * s[2], 1e-300)
        gain = np.where((left[1] > 0) & (left[1] < whole[1]), value(left) + value(whole - left), -np.inf)
        gain[last] = -np.inf
        best = int(np.argmax(gain))
        if not gain[best] > value(whole)[0] * (1 + 1e-12):
            return None
        return feature_of[best], best - starts[feature_of[best]], left[:, best]

    blocks = binned_blocks(train, cuts, label, len(weights)).persist(StorageLevel.MEMORY_AND_DISK)
    counts = added(blocks, lambda bins, fraud, _: np.concatenate(
        [bin_sums(bins, sizes, [None]), bin_sums(bins[:, fraud], sizes, [None])]))
    older = None
    for number in range(rounds):
        feature = np.zeros((len(weights), inner), dtype=int)
        limit = np.full((len(weights), inner), NO_SPLIT, dtype=np.uint8)
        totals = [{} for _ in models]   # per node, numbered in breadth-first order: its residuals and rows
        nodes = [{} for _ in models]    # of the present level: sums per bin
        for level in range(depth):
            first = 2 ** level - 1
            # Places of the nodes to add up, per model: the smaller one of each pair.
            slot = np.full((len(weights), 2 ** level), -1)
            for m in models:
                pairs = [(n, n + 1) for n in range(first, 2 * first + 1, 2) if n in totals[m]] if level else [(0, 0)]
                for place, pair in enumerate(pairs):
                    slot[m, min(pair, key=lambda n: totals[m][n][1] if level else 0) - first] = place
            slots = int(slot.max()) + 1
            if slots == 0:
                break

            def sums(bins, fraud, margin, feature=feature, limit=limit, slot=slot, slots=slots, level=level, number=number):
                if level == 0:
                    return bin_sums(bins, sizes, [residuals(fraud, margin[m], w, number == 0) for m, w in enumerate(weights)])
                found = np.zeros((len(weights), slots, 3, sizes.sum()))
                for m, weight in enumerate(weights):
                    here = slot[m][places(bins, feature[m], limit[m], level)]
                    for place in range(slots):
                        rows = np.flatnonzero(here == place)
                        x, y = bins[:, rows], fraud[rows]
                        found[m, place, :2] = bin_sums(x, sizes, [residuals(y, margin[m][rows], weight, number == 0), None])
                        found[m, place, 2] = bin_sums(x[:, y], sizes, [None])
                return found

            table = added(blocks, sums)
            if level == 0 and older is not None:
                older.unpersist()
            for m in models:
                parents, nodes[m] = nodes[m], {}
                if level == 0:
                    nodes[m][0] = np.concatenate([table[m : m + 1], counts])
                    totals[m][0] = nodes[m][0][:, : sizes[0]].sum(axis=1)
                for n in (first + np.flatnonzero(slot[m] >= 0)) if level else ():
                    other = n + 1 if n % 2 else n - 1
                    nodes[m][n] = table[m, slot[m, n - first]]
                    nodes[m][other] = parents[(n - 1) // 2] - nodes[m][n]
                for n, here in nodes[m].items():
                    if split := best_split(here, weights[m]):
                        feature[m, n], limit[m, n], left = split
                        totals[m][2 * n + 1], totals[m][2 * n + 2] = left, totals[m][n] - left
        leaves = np.zeros((len(weights), inner + 1))
        for m in models:
            for place in range(inner + 1):
                n = inner + place
                while n not in totals[m]:   # below a node that was not split
                    n = (n - 1) // 2
                residual, rows, positive = totals[m][n]
                leaves[m, place] = residual / UNIT / (rows + (weights[m] - 1.0) * positive)
            leaves[m] *= step if number else 1.0
            out[m].features.append(feature[m].tolist())
            out[m].thresholds.append([float(cuts[f][c]) if c != NO_SPLIT else float("inf")
                                      for f, c in zip(feature[m], limit[m])])
            out[m].leaves.append(leaves[m].tolist())

        def moved(block, feature=feature, limit=limit, leaves=leaves):
            bins, fraud, margin = block
            return bins, fraud, np.stack([margin[m] + leaves[m][places(bins, feature[m], limit[m], depth)]
                                          for m in range(len(margin))])

        older, blocks = blocks, blocks.map(moved).persist(StorageLevel.MEMORY_AND_DISK)
        if number % CHECKPOINT_ROUNDS == CHECKPOINT_ROUNDS - 1:
            blocks.checkpoint()
    older.unpersist()
    blocks.unpersist()
    return out
