"""Hard negatives against a search over all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from txrisk.llm import hard_negatives as hn


def brute_force(rows, every, positives=5, negatives=3):
    """All anchors, positives and negatives by comparing each anchor with each row."""
    sound = [(i, [math.floor(256 * x) for x in v], y) for i, v, y in rows
             if y is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for a, va, label in sound:
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(va, v)), i, y) for i, v, y in sound if i != a)
        for minus, p, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [(-s, i) for s, i, y in scored if y != label and -50 * minus <= -100 * s <= -95 * minus][:negatives]
            found |= {(a, p, rank + 1, i, -minus, s) for rank, (s, i) in enumerate(fits)}
    return found


def mined(spark, rows, every):
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("rank", F.lit("x"))
    found = hn.mine_hard_negatives(frame.repartition(4), F.col("vec_id") % every == 0).collect()
    assert len(found) == len({tuple(r) for r in found})
    return {tuple(r) for r in found}


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_equals_all_pairs(spark, monkeypatch, spread):
    """Narrow and wide groups, ties through repeated vectors, several blocks, clusters and steps."""
    monkeypatch.setattr(hn, "BLOCK_ANCHORS", 40)
    monkeypatch.setattr(hn, "CLUSTER_ANCHORS", 8)
    monkeypatch.setattr(hn, "WALK_STEP", 16)
    rnd = np.random.default_rng(3)
    centres = rnd.normal(size=(6, 8))
    vectors = centres[rnd.integers(0, 6, 700)] + spread * rnd.normal(size=(700, 8))
    vectors[100:160] = vectors[99]
    vectors = np.float32(vectors / np.linalg.norm(vectors, axis=1, keepdims=True) * rnd.choice([0.5, 1, 2], (700, 1)))
    rows = [(i, v.tolist(), int(i * 7 % 4)) for i, v in enumerate(vectors)]
    found = mined(spark, rows, 5)
    assert found and found == brute_force(rows, 5)


def test_walks_stop_early(monkeypatch):
    """With narrow clusters most candidates are never compared."""
    rnd = np.random.default_rng(5)
    centres = rnd.normal(size=(50, 16))
    vectors = np.floor(256 * (np.repeat(centres, 200, axis=0) + 0.01 * rnd.normal(size=(10_000, 16))))
    ids, labels = np.arange(10_000), np.zeros(10_000, np.int64)
    anchors = hn.clustered(ids[::100], labels[::100], vectors[::100])
    seen = []

    class Counting(hn.BestRows):
        def add(self, queries, scores, ids):
            seen.append(scores.size)
            super().add(queries, scores, ids)

    best = Counting(np.full(100, -np.inf), np.full(100, np.inf), 5)
    monkeypatch.setattr(hn, "WALK_STEP", 100)
    hn.walk(anchors, best, 1, True, ids, labels, vectors)
    assert sum(seen) < 0.9 * 100 * 10_000


def test_odd_rows(spark):
    """Null labels, vectors and components, non-finite values, zero, huge and short vectors."""
    good = [(i, [1.0, i / 40, -0.5 * (i % 3)], i % 2) for i in range(1, 40)]
    odd = [(50, None, 1), (60, [1.0, None, 0.0], 1), (70, [1.0, float("nan"), 0.0], 1), (80, [1.0, 1.0, 1.0], None),
           (90, [float("inf"), 0.0, 0.0], 0), (100, [0.0, 0.0, 0.0], 0), (110, [2.0, 1.0], 1), (120, [], 1)]
    assert mined(spark, good + odd, 10) == brute_force(good + odd, 10)
    assert mined(spark, [(10, [1e30, 0.0], 0), (11, [1.0, 0.0], 0), (12, [0.6, 0.0], 1)], 10)


def test_nothing_to_mine(spark):
    assert mined(spark, [], 5) == set()
    assert mined(spark, [(1, [1.0], 0)], 5) == set()
    assert mined(spark, [(5, [1.0], 0)], 5) == set()
    assert mined(spark, [(5, [1.0], 0), (6, [1.0], 0)], 5) == set()
