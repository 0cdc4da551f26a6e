"""Hard negatives for contrastive training, from candidate lists that clusters of anchors share.

Anchors of one label that point in similar directions form a cluster.  The angle between a
candidate and the cluster's centre, less the widest angle of a member, bounds the candidate's
inner product with every member from above.  So the candidates are sorted by that bound once per
cluster; each member walks the common list and stops as soon as no later candidate can enter its
result.  Results are exact.

Anchors are handled in blocks of bounded size.  For each block two passes read all candidates,
in parallel: one finds each anchor's positives among the rows of its label, one its negatives
among the others.  Since a cluster has one label, each candidate enters each cluster's list once.
A task keeps only the best rows per anchor, which are merged afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.session import checkpointed, new_run_dir

SCALE = 256
LARGEST = 2.0**26
BLOCK_ANCHORS = 16_384
CLUSTER_ANCHORS = 64
WALK_STEP = 1_024
FOUND = "anchor long, slot int, other long, score long"


@dataclass
class Cluster:
    """Members (positions in the block), their label, unit centre and widest angle to it."""

    members: np.ndarray
    label: int
    centre: np.ndarray
    width: float


@dataclass
class Anchors:
    """A block of anchors: ids, labels and integer vectors, and its clusters."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    clusters: list[Cluster]


def integer_vectors(column: pa.Array, dims: int) -> np.ndarray:
    """floor(256 * x) of all components, with zeros after the end of vectors shorter than ``dims``."""
    lengths = np.asarray(pc.list_value_length(column), np.int64)
    flat = np.clip(np.floor(SCALE * np.asarray(column.flatten(), np.float64)), -LARGEST, LARGEST)
    row = np.repeat(np.arange(len(lengths)), lengths)
    at = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out = np.zeros((len(lengths), dims))
    out[row[at < dims], at[at < dims]] = flat[at < dims]
    return out


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-300)


def clustered(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Anchors:
    """Split the anchors of each label into clusters by three rounds of spherical k-means."""
    unit, clusters = _unit(vectors), []
    for label in np.unique(labels):
        mine = np.flatnonzero(labels == label)
        centres = unit[mine[:: CLUSTER_ANCHORS]]
        for _ in range(3):
            nearest = (unit[mine] @ centres.T).argmax(1)
            sums = np.zeros_like(centres)
            np.add.at(sums, nearest, unit[mine])
            centres = _unit(sums)
        for k in np.unique(nearest):
            members = mine[nearest == k]
            pointing = unit[members][np.abs(vectors[members]).max(1, initial=0) > 0]
            cosines = np.clip(pointing @ centres[k], -1, 1)
            clusters.append(Cluster(members, int(label), centres[k], float(np.arccos(cosines).max(initial=0))))
    return Anchors(ids, labels, vectors, clusters)


class BestRows:
    """The ``size`` best rows of each query so far: higher scores first, then smaller ids.

    A query takes scores from its ``low`` to its ``high`` only.
    """

    def __init__(self, low: np.ndarray, high: np.ndarray, size: int):
        self.low, self.high, self.size = low, high, size
        self.scores = np.full((len(low), size), -np.inf)
        self.ids = np.zeros((len(low), size), np.int64)

    def least(self, queries: np.ndarray) -> np.ndarray:
        """The lowest score that can still enter each of the ``queries``."""
        return np.maximum(self.low[queries], self.scores[queries, -1])

    def add(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Offer the rows ``ids`` to ``queries``, with one line of ``scores`` for each of them."""
        fits = (scores <= self.high[queries][:, None]) & (scores >= self.least(queries)[:, None])
        touched = np.flatnonzero(fits.any(1))
        if not len(touched):
            return
        fits, scores, queries = fits[touched], scores[touched], queries[touched]
        if fits.shape[1] > self.size:
            last = np.partition(np.where(fits, scores, -np.inf), -self.size, axis=1)[:, -self.size]
            fits &= scores >= last[:, None]
        line, column = np.nonzero(fits)
        line = np.concatenate([line, np.repeat(np.arange(len(queries)), self.size)])
        value = np.concatenate([scores[fits], self.scores[queries].ravel()])
        row = np.concatenate([ids[column], self.ids[queries].ravel()])
        order = np.lexsort((row, -value, line))
        line, value, row = line[order], value[order], row[order]
        rank = np.arange(len(line)) - np.searchsorted(line, line)
        best = rank < self.size
        self.scores[queries[line[best]], rank[best]] = value[best]
        self.ids[queries[line[best]], rank[best]] = row[best]


def walk(anchors: Anchors, best: BestRows, slots: int, same_label: bool,
         ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
    """Offer all candidates of a chunk to the queries of all anchors (``slots`` each)."""
    norms = np.linalg.norm(vectors, axis=1)
    longest = np.linalg.norm(anchors.vectors, axis=1)
    exact = np.float32 if norms.max(initial=0) * longest.max(initial=0) < 2**24 else np.float64
    unit, vectors, mine = _unit(vectors), vectors.astype(exact), anchors.vectors.astype(exact)
    for cluster in anchors.clusters:
        listed = np.flatnonzero((labels == cluster.label) == same_label)
        angles = np.arccos(np.clip(unit[listed] @ cluster.centre, -1, 1))
        bounds = norms[listed] * np.cos(np.maximum(angles - cluster.width, 0))
        order = np.argsort(-bounds)
        listed, bounds = listed[order], bounds[order]
        slack = 1e-7 * norms[listed].max(initial=0)   # rounding of the angles
        walking = cluster.members
        for start in range(0, len(listed), WALK_STEP):
            queries = walking[:, None] * slots + np.arange(slots)
            reach = (bounds[start] + slack) * longest[walking] + 0.5
            walking = walking[(best.least(queries.ravel()).reshape(queries.shape) <= reach[:, None]).any(1)]
            if not len(walking):
                break
            block = listed[start : start + WALK_STEP]
            scores = mine[walking] @ vectors[block].T
            if same_label:
                scores[anchors.ids[walking][:, None] == ids[block]] = -np.inf
            for slot in range(slots):
                best.add(walking * slots + slot, scores, ids[block])


def _best_of(rows: DataFrame, anchors: Anchors, low: np.ndarray, high: np.ndarray, size: int, same_label: bool) -> DataFrame:
    """The ``size`` best rows per query, as (anchor, slot, other, score, rank).

    ``low`` and ``high`` have one line per anchor and one column per slot.
    """
    shared = rows.sparkSession.sparkContext.broadcast((anchors, low, high))
    slots, dims = low.shape[1], anchors.vectors.shape[1]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, low, high = shared.value
        best = BestRows(low.ravel(), high.ravel(), size)
        for batch in batches:
            walk(anchors, best, slots, same_label, np.asarray(batch.column("id")), np.asarray(batch.column("label")),
                 integer_vectors(batch.column("vector"), dims))
        query, place = np.nonzero(best.scores > -np.inf)
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchors.ids[query // slots]), pa.array((query % slots).astype(np.int32)),
             pa.array(best.ids[query, place]), pa.array(best.scores[query, place].astype(np.int64))],
            names=["anchor", "slot", "other", "score"])

    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "other")
    found = rows.mapInArrow(search, FOUND).withColumn("rank", F.row_number().over(order))
    return found.where(F.col("rank") <= size)


def _negatives_of(rows: DataFrame, block: pa.Table, positives: int, negatives: int, low: int, high: int) -> DataFrame:
    """Positives and negatives of one block of anchors."""
    vectors = block.column("vector").combine_chunks()
    dims = pc.max(pc.list_value_length(vectors)).as_py()
    anchors = clustered(np.asarray(block.column("id")), np.asarray(block.column("label")), integer_vectors(vectors, dims))
    anywhere = np.full((len(anchors.ids), 1), np.inf)
    near = _best_of(rows, anchors, -anywhere, anywhere, positives, same_label=True).toArrow()
    # Slot k holds the k-th positive; a slot without one takes no score.
    by_id = np.argsort(anchors.ids)
    line = by_id[np.searchsorted(anchors.ids, np.asarray(near["anchor"]), sorter=by_id)]
    slot, score = np.asarray(near["rank"]) - 1, np.asarray(near["score"])
    least, most = np.full((len(by_id), positives), np.inf), np.full((len(by_id), positives), -np.inf)
    least[line, slot], most[line, slot] = -(-low * score // 100), high * score // 100
    spark = rows.sparkSession
    positive = spark.createDataFrame(near.select(["anchor", "rank", "other", "score"])).select(
        "anchor", (F.col("rank") - 1).alias("slot"), F.col("other").alias("positive_id"), F.col("score").alias("positive_score"))
    found = _best_of(rows, anchors, least, most, negatives, same_label=False)
    return found.join(positive, ["anchor", "slot"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("other").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, id_column: str = "vec_id", vector: str = "embedding",
                        label: str = "label", positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """For every anchor and each of its best ``positives`` (rows of its label), the best ``negatives``
    among rows of other labels whose score is ``low`` to ``high`` percent of the positive's.

    A score is the inner product of the vectors, each component x taken as floor(256 * x); higher
    scores come first, ties by smaller id.  Returns anchor_id, positive_id, rank, negative_id,
    positive_score and negative_score.

    Rows with a null id, label or vector, or with a null or non-finite component, take no part.
    Components beyond 262,144 in size count as that, and shorter vectors as if zeros followed.
    Rows that repeat an id count each, but an anchor's id is searched for once (its least label and
    vector) and never meets itself.  Without anchors the result is empty.
    """
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    used = rows.where(F.col(id_column).isNotNull() & F.col(label).isNotNull() & sound)
    cells = [F.col(id_column).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector")]
    candidates = used.select(*cells)
    anchors = used.where(is_anchor).select(*cells).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
    anchors = checkpointed(anchors.select("id", "row.*"))
    blocks = -(-anchors.count() // BLOCK_ANCHORS)
    spark, folder = rows.sparkSession, new_run_dir(rows.sparkSession, "negatives")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    for number in range(blocks):   # one block of anchors is in memory at a time
        block = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).toArrow()
        if block.num_rows:
            _negatives_of(candidates, block, positives, negatives, low, high).write.mode("append").parquet(folder)
    return spark.read.schema(schema).parquet(folder) if blocks else spark.createDataFrame([], schema)
