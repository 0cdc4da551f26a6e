"""Quality classifier: logistic regression on hashed word n-grams.

A text is a sparse vector over a fixed number of buckets.  Its tokens are runs of letters and
digits in lower case, and runs of one other character, so that marks stuck to a word count by
themselves.  Every token and every pair of neighbouring tokens adds one to its hashed bucket;
bucket 0 counts the pairs that the text repeats.  The vector has length 1.

The weights are learned with follow-the-regularised-leader updates (FTRL-Proximal), one example
at a time, with a learning rate per bucket and an L1 penalty that leaves rare buckets at zero.
A score is the logistic function of one sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm import columns

BUCKET_BITS = 18
THRESHOLD = 0.3

# Byte classes: 0 blank, 1 letters, digits and all bytes beyond ASCII; other characters by themselves.
TOKEN_CLASS = np.arange(256, dtype=np.uint8)
TOKEN_CLASS[columns.SPACE] = 0
TOKEN_CLASS[[i for i in range(256) if i >= 128 or chr(i).isalnum()]] = 1
LOWER = np.array([ord(chr(i).lower()) if i < 128 else i for i in range(256)], np.uint8)


@dataclass
class QualityModel:
    """Weight of each bucket and the bias."""

    weights: np.ndarray
    bias: float


def sparse_vectors(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, bucket and value of every non-zero entry, sorted by text and bucket."""
    data, bounds = columns.text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    kind = TOKEN_CLASS[data]
    opens = np.ones(len(data) + 1, bool)
    opens[1:-1] = kind[1:] != kind[:-1]
    opens[bounds] = True
    edges = np.flatnonzero(opens)
    starts, ends = edges[:-1], edges[1:]
    word = kind[starts] > 0
    starts, ends = starts[word], ends[word]
    single = columns.word_hashes(LOWER[data], starts, ends)
    text = np.searchsorted(bounds, starts, "right") - 1
    together = np.flatnonzero(text[1:] == text[:-1])
    double = columns.mixed(single[together] * np.uint64(columns.BASE) + single[together + 1])

    shift = np.uint64(64 - BUCKET_BITS)
    size = 1 << BUCKET_BITS
    pairs, times = np.unique(text[together] * size + np.maximum(double >> shift, 1).astype(np.int64), return_counts=True)
    repeated = np.bincount(pairs // size, times - 1, len(bounds) - 1)
    with_repeats = np.flatnonzero(repeated)
    words, word_times = np.unique(text * size + np.maximum(single >> shift, 1).astype(np.int64), return_counts=True)
    keys = np.concatenate([with_repeats * size, pairs, words])
    values = np.concatenate([repeated[with_repeats], times, word_times]).astype(np.float64)
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    row = keys // size
    norm = np.sqrt(np.bincount(row, values**2, len(bounds) - 1))
    return row, keys % size, values / norm[row]


def train(examples: list[tuple[np.ndarray, np.ndarray]], labels: list[int], updates: int = 32_000,
          alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1, seed: int = 7) -> QualityModel:
    """Weights learned from sparse ``examples`` (buckets, values) and their 0/1 ``labels``, in whole
    passes over them until ``updates`` are made.

    Buckets appear once or twice per example.  Without examples every score is one half.
    """
    size = (1 << BUCKET_BITS) + 1   # the last one is the bias
    z, n, penalty = np.zeros(size), np.zeros(size), np.full(size, l1)
    penalty[-1] = 0

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - penalty[at], 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    rnd = np.random.default_rng(seed)
    for _ in range(-(-updates // len(examples)) if examples else 0):
        for i in rnd.permutation(len(examples)):
            at, value = examples[i]
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w @ value, -35, 35))) - labels[i]
            gradient = error * value
            step = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / alpha
            z[at] += gradient - step * w
            n[at] += gradient**2
    learned = weights(slice(None))
    return QualityModel(learned[:-1].astype(np.float32), float(learned[-1]))


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sparse vector of each text as two binary values, beside its label."""
    for batch in batches:
        for part in columns.slices(batch):
            row, bucket, value = sparse_vectors(part.column("text"))
            bounds = np.searchsorted(row, np.arange(part.num_rows + 1))
            yield pa.RecordBatch.from_arrays(
                [part.column("label"), columns.strings(bucket.astype(np.int32).view(np.uint8), bounds * 4).cast(pa.binary()),
                 columns.strings(value.astype(np.float32).view(np.uint8), bounds * 4).cast(pa.binary())],
                names=["label", "buckets", "values"])


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", most: int = 8_000) -> QualityModel:
    """A model learned from ``most`` labelled documents at most.

    ``labels`` gives 0 or 1 per ``key``; other values, null included, teach nothing.  The sample is
    drawn by a hash of the key, so it keeps the shares of both labels, and only its keys are sent
    to the documents.  Of repeated documents with one key the least text counts.  If only one label
    occurs, all scores lean towards it.
    """
    chosen = labels.where(F.col(label).isin(0, 1)).groupBy(key).agg(F.max(label).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64(key), key).limit(most)
    rows = docs.select(key, "text").join(F.broadcast(chosen), key)   # ``most`` rows
    rows = rows.groupBy(key).agg(F.min("text").alias("text"), F.first("label").alias("label"))
    found = rows.select("text", "label").mapInArrow(_vectors, "label int, buckets binary, values binary").collect()
    found.sort(key=lambda r: (r["buckets"], r["values"], r["label"]))
    bias = np.array([1 << BUCKET_BITS]), np.ones(1)
    examples = [(np.concatenate([np.frombuffer(r["buckets"], np.int32), bias[0]]),
                 np.concatenate([np.frombuffer(r["values"], np.float32), bias[1]])) for r in found]
    return train(examples, [r["label"] for r in found])


def predict(docs: DataFrame, model: QualityModel, keep: list[str | Column]) -> DataFrame:
    """``keep`` (columns of ``docs``) with ``score``, the probability of label 1 from the whole text.

    A null text counts as empty; an empty text has the score that the bias alone gives.
    """
    kept = docs.select(F.col("text").alias("__text"), F.struct(*keep).alias("__row"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in columns.slices(batch, "__text"):
                row, bucket, value = sparse_vectors(part.column("__text"))
                logit = np.bincount(row, model.weights[bucket] * value, part.num_rows) + model.bias
                yield pa.RecordBatch.from_arrays(
                    [part.column("__row"), pa.array(1 / (1 + np.exp(-np.clip(logit, -500, 500))))], names=["__row", "score"])

    kind = kept.schema["__row"].dataType.simpleString()
    return kept.mapInArrow(score, f"__row {kind}, score double").select("__row.*", "score")


def held_out(key: str = "doc_id") -> Column:
    """The fifth of all documents that is kept from learning: crc32 of the id as text, modulo 5, is 0."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from labelled documents that aren't held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    scored = predict(docs, fit(docs, labels.where(~held_out())), ["doc_id", held_out().alias("held_out")])
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
