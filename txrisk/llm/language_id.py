"""Language identification with averaged hashed subword embeddings and a linear softmax.

A text is the average of the embeddings of its subwords (runs of 2 to 4 bytes inside a word,
with its edges marked), each hashed to a fixed table, followed by a linear softmax.  The model is
trained by stochastic gradient descent in NumPy on a bounded sample of labelled texts.  Since
averaging and scoring are both linear, a trained model reduces to one score row per subword
bucket, so scoring a text is a table lookup and a sum.

A held-back part of the sample sets the softmax temperature, which makes the score a usable
probability; a prediction that is more likely wrong than right is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm import columns

BUCKET_BITS = 17
SIZES = (2, 3, 4)
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Score row of each subword bucket (row 0 is empty), bias and labels."""

    scores: np.ndarray
    bias: np.ndarray
    labels: list[str]
    min_score: float


def subwords(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets (0: no subword) of the subwords that start at each byte, one row per size, and
    where each text begins in them.  Letters are compared in lower case; digits, punctuation and
    white space separate words."""
    text = np.concatenate([np.insert(columns.folded(data, digits=False), bounds, 32), np.full(max(SIZES), 32, np.uint8)])
    blank, n = text == 32, len(data) + len(bounds)
    code, rows = text[:n].astype(np.uint32), []
    inner = np.zeros(n, bool)
    for size in range(2, max(SIZES) + 1):
        code = (code << np.uint32(8)) | text[size - 1 : n + size - 1]
        if size == 2:
            empty = blank[:n] & blank[1 : n + 1]
        else:
            inner |= blank[size - 2 : n + size - 2]
            empty = inner
        if size in SIZES:
            bucket = ((code + np.uint32(size)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
            rows.append(np.where(empty, 0, np.maximum(bucket, 1)))
    return np.stack(rows), bounds[:-1] + np.arange(len(bounds) - 1)


def train(texts: list[str], labels: list[str], dims: int = 16, steps: int = 12_000, rate: float = 0.5, seed: int = 7) -> LanguageModel:
    """Fit on random stretches of the texts (so short texts are scored well too), each language
    drawn equally often.

    Every fifth text is held back to calibrate the temperature.
    """
    names = sorted(set(labels))
    rnd = np.random.default_rng(seed)
    table = rnd.normal(0, 0.1, (1 << BUCKET_BITS, dims)).astype(np.float32)
    weights, bias = np.zeros((dims, len(names)), np.float32), np.zeros(len(names), np.float32)
    grams = [subwords(*columns.text_bytes(pa.array([t])))[0].T.ravel() for t in texts]
    grams = [g[g > 0] for g in grams]
    target = np.array([names.index(x) for x in labels])
    usable = np.array([i for i, g in enumerate(grams) if len(g)])
    held = usable[::5] if len(usable) >= 50 else usable
    fitted = np.setdiff1d(usable, held) if len(usable) >= 50 else usable

    def probabilities(logits: np.ndarray) -> np.ndarray:
        e = np.exp(logits - logits.max(-1, keepdims=True))
        return e / e.sum(-1, keepdims=True)

    pools = [p for k in range(len(names)) if len(p := fitted[target[fitted] == k])]
    for done in range(steps if pools else 0):
        step = rate * (1 - done / steps)
        i = rnd.choice(pools[done % len(pools)])
        g = grams[i]
        length = min(len(g), int(np.exp(rnd.uniform(np.log(12), np.log(3000)))))
        start = rnd.integers(0, len(g) - length + 1)
        used, times = np.unique(g[start : start + length], return_counts=True)
        share = (times / length).astype(np.float32)
        hidden = share @ table[used]
        error = probabilities(hidden @ weights + bias)
        error[target[i]] -= 1
        table[used] -= step * 10 * share[:, None] * (weights @ error)
        weights -= step * np.outer(hidden, error)
        bias -= step * 0.1 * error
    scores = table @ weights
    scores[0] = 0
    logits = np.array([scores[grams[i]].mean(0) + bias for i in held]).reshape(len(held), len(names))
    scales = np.geomspace(0.25, 32, 57)
    loss = [-np.log(probabilities(s * logits)[np.arange(len(held)), target[held]] + 1e-9).mean() for s in scales] if len(held) else [0]
    scale = np.float32(scales[int(np.argmin(loss))])
    return LanguageModel(scores * scale, bias * scale, names, 0.0 if len(names) == 1 else 0.5)


def sample_labelled(docs: DataFrame, per_language: int, max_chars: int) -> tuple[list[str], list[str]]:
    """About ``per_language`` different texts of each language with their labels, chosen by a hash of
    the text; texts over ``max_chars`` characters are left to the others."""
    rows = docs.where(F.col("lang").isNotNull() & F.length("text").between(1, max_chars))
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.approx_count_distinct("text").alias("n")).collect()}
    share = F.lit(0.0)
    for lang, n in counts.items():
        share = F.when(F.col("lang") == lang, min(1.0, per_language / max(n, 1))).otherwise(share)
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003
    found = rows.where(draw < share).select("text", "lang").distinct().collect()
    found.sort(key=lambda r: (r["text"], r["lang"]))
    return [r["text"] for r in found], [r["lang"] for r in found]


def fit(labelled: DataFrame, per_language: int = 600, max_chars: int = 20_000) -> LanguageModel:
    """A model learned from ``text`` and ``lang`` of a bounded sample of ``labelled``.  Without any
    labelled text it knows no language and rejects everything."""
    return train(*sample_labelled(labelled.select("text", "lang"), per_language, max_chars))


def predict(docs: DataFrame, model: LanguageModel, keep: list[str | Column]) -> DataFrame:
    """``keep`` (columns of ``docs``) with ``lang_pred``, ``score`` and ``accepted``.

    Every whole text is scored.  A text that is null or has no letter is predicted ``und`` with
    score 0.  ``accepted`` is false for these and where the calibrated score is under one half.
    """
    kept = docs.select(F.col("text").alias("__text"), F.struct(*keep).alias("__row"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        labels = np.array([*model.labels, UNKNOWN], object)
        for batch in batches:
            for part in columns.slices(batch, "__text"):
                data, bounds = columns.text_bytes(part.column("__text"))
                total, count = np.zeros((part.num_rows, len(model.labels))), np.zeros(part.num_rows)
                grams, begins = subwords(data, bounds)
                for row in grams:
                    total += np.add.reduceat(model.scores[row], begins, axis=0)
                    count += np.add.reduceat((row > 0).astype(np.int64), begins)
                logits = total / np.maximum(count, 1)[:, None] + model.bias
                logits = np.column_stack([logits, np.full(part.num_rows, -np.inf if model.labels else 0.0)])
                e = np.exp(logits - logits.max(1, keepdims=True))
                best = np.where(count > 0, e.argmax(1), len(model.labels))
                sure = np.where(best < len(model.labels), e.max(1) / e.sum(1), 0.0)
                has_letter = np.asarray(pc.fill_null(pc.match_substring_regex(part.column("__text"), r"\pL"), False))
                best, sure = np.where(has_letter, best, len(model.labels)), np.where(has_letter, sure, 0.0)
                yield pa.RecordBatch.from_arrays(
                    [part.column("__row"), pa.array(labels[best], pa.string()), pa.array(sure), pa.array(has_letter & (sure >= model.min_score))],
                    names=["__row", "lang_pred", "score", "accepted"],
                )

    kind = kept.schema["__row"].dataType.simpleString()
    return kept.mapInArrow(score, f"__row {kind}, lang_pred string, score double, accepted boolean").select("__row.*", "lang_pred", "score", "accepted")


def keep_recognised(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows and columns of ``docs`` whose prediction is accepted."""
    return predict(docs, model, [F.struct("*").alias("row")]).where("accepted").select("row.*")


def held_out(id_column: str = "doc_id") -> Column:
    """The third of all documents that is kept from learning: crc32 of the id as text, modulo 3, is 1."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled documents that aren't held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    model = fit(docs.where(~held_out()))
    return predict(docs, model, ["doc_id", held_out().alias("held_out")])
