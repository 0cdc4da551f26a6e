"""Finds benchmark items inside training documents, also when they were edited or paraphrased.

Triples of nearby words of each item serve as seeds.  Words may be left out or put in between, so
every copy that scores at least a half has a seed, whatever edits it holds (items of nine words or
more; shorter ones need three of their words close together).  No seed is dropped for being common:
where a document holds too few of an item's words for the score, a cheap bound settles it.
Elsewhere the item is aligned with the document around its seeds by the Smith-Waterman method, and
the alignment score relative to a verbatim copy decides.

Words are compared without case and punctuation.  Documents stay where they are: the items of one
block (a bounded number of words) are sent to the tasks, block after block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm import columns

#: Places of a seed's second and third word after its first.  Three words in a row in the item may
#: have one word put in at each side of the middle one or two at one side; one may also be replaced.
ITEM_SEEDS = ((1, 2), (1, 3), (2, 3))
TEXT_SEEDS = (*ITEM_SEEDS, (2, 4), (1, 4), (3, 4))
SEED_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
BLOCK_WORDS = 1_000_000
MISMATCH, GAP = 0.5, 0.5
MIN_SCORE = 0.5
MATCHES = "array<struct<item_id:bigint,score:double,first_word:int,last_word:int>>"


@dataclass
class Items:
    """Word hashes of benchmark items, and the seeds: hash, item and position, sorted by hash.
    ``table`` marks the leading bits of all seeds."""

    ids: list[int]
    words: list[np.ndarray]
    length: np.ndarray
    seeds: np.ndarray
    item: np.ndarray
    place: np.ndarray
    table: np.ndarray


def folded_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts and the n+1 word bounds."""
    data, bounds = columns.text_bytes(texts)
    data = columns.folded(data, digits=True)
    starts, ends, bounds = columns.word_spans(data, bounds)
    return columns.word_hashes(data, starts, ends), bounds


def triples(words: np.ndarray, second: int, third: int) -> np.ndarray:
    """Hashes of each word with those ``second`` and ``third`` places after it."""
    n = max(0, len(words) - third)
    return words[:n] * SEED_FACTORS[0] + words[second : second + n] * SEED_FACTORS[1] + words[third:]


def leading_bits(seeds: np.ndarray, table: np.ndarray) -> np.ndarray:
    return seeds >> np.uint64(65 - len(table).bit_length())


def items_of(rows: list) -> Items:
    """Items with all their seeds; those of fewer words than a seed have none."""
    words, bounds = folded_words(pa.array([r["text"] for r in rows], pa.string()))
    each = [words[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    grams = [(i, triples(w, *places)) for i, w in enumerate(each) for places in ITEM_SEEDS]
    seeds = np.concatenate([*(g for _, g in grams), np.zeros(0, np.uint64)])
    item = np.repeat(np.array([i for i, _ in grams], np.int64), [len(g) for _, g in grams])
    place = np.concatenate([*(np.arange(len(g)) for _, g in grams), np.zeros(0, np.int64)]).astype(np.int64)
    order = np.argsort(seeds, kind="stable")
    table = np.zeros(1 << min(24, len(seeds).bit_length() + 5), bool)
    table[leading_bits(seeds, table)] = True
    return Items([r["item_id"] for r in rows], each, np.diff(bounds), seeds[order], item[order], place[order], table)


def hits(words: np.ndarray, bounds: np.ndarray, items: Items) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the seeds in texts, given their words and word bounds."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for places in TEXT_SEEDS:
        grams = triples(words, *places)
        at = np.flatnonzero(items.table[leading_bits(grams, items.table)])
        at = at[np.isin(grams[at], items.seeds)]
        at = at[at + places[1] < bounds[np.searchsorted(bounds, at, "right")]]
        found.append((at, grams[at]))
    at, seeds = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.argsort(at, kind="stable")
    return at[order], seeds[order]


def align(item: np.ndarray, text: np.ndarray) -> tuple[float, int, int]:
    """Best local alignment: its score per item word (1: verbatim), and the first and last word of
    ``text`` in it."""
    steps = GAP * np.arange(len(text) + 1)
    score, origin = np.zeros(len(text) + 1), np.arange(len(text) + 1)
    best = (0.0, 0, 0)
    for word in item:
        diagonal = score[:-1] + np.where(text == word, 1.0, -MISMATCH)
        new, begun = np.zeros(len(text) + 1), np.arange(len(text) + 1)
        up = score[1:] - GAP
        new[1:] = np.maximum(np.maximum(diagonal, up), 0)
        begun[1:] = np.where(new[1:] <= 0, begun[1:], np.where(diagonal >= up, origin[:-1], origin[1:]))
        # A gap in the item carries the best value to the left along, less the gap's length.
        raised = new + steps
        from_left = np.maximum.accumulate(raised)
        source = np.maximum.accumulate(np.where(raised == from_left, np.arange(len(raised)), 0))
        score, origin = from_left - steps, begun[source]
        end = int(score.argmax())
        if score[end] > best[0]:
            best = (float(score[end]), int(origin[end]), end - 1)
    return best[0] / len(item), best[1], best[2]


def matches_of(words: np.ndarray, at: np.ndarray, seeds: np.ndarray, items: Items, min_score: float) -> list[dict]:
    """Items that align with a document, given its words and where its seeds are."""
    first, last = (np.searchsorted(items.seeds, seeds, side) for side in ("left", "right"))
    size = last - first
    row = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
    short, found = words.astype(np.uint16), {}
    for i, start, stop in stretches(items.item[row], np.repeat(at, size) - items.place[row], items):
        start, stop = max(0, start), min(len(words), stop)
        # An alignment scores at most one for each word of the item that the stretch holds.  Parts of
        # the hashes do here: two words taken for one only let more stretches through.
        held = (items.words[i].astype(np.uint16)[:, None] == short[start:stop]).any(1)
        if np.count_nonzero(held) < min_score * len(held):
            continue
        score, left, right = align(items.words[i], words[start:stop])
        if score >= min_score and score > found.get(i, {"score": 0})["score"]:
            found[i] = {"item_id": items.ids[i], "score": score, "first_word": start + left, "last_word": start + right}
    return [found[i] for i in sorted(found)]


def stretches(item: np.ndarray, begin: np.ndarray, items: Items) -> Iterator[tuple[int, int, int]]:
    """Per item, the stretches of the document where a copy may lie, overlapping ones joined.

    A copy that scores a half has at most as many words put in as the item has words.
    """
    order = np.lexsort((begin, item))
    item, begin = item[order], begin[order]
    length = items.length[item]
    opens = np.ones(len(item), bool)
    opens[1:] = (item[1:] != item[:-1]) | (begin[1:] - begin[:-1] > 3 * length[1:])
    closes = np.append(opens[1:], True)[: len(item)]
    yield from zip(item[opens].tolist(), (begin - length)[opens].tolist(), (begin + 2 * length)[closes].tolist(), strict=True)


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``docs`` with ``matches``: the items (``item_id``, ``text``) found in each document, with the
    alignment score (1: verbatim) and the first and last word of the copy.

    Whole texts are searched; a null text matches nothing, nor does an item that is null or has
    fewer than three words.  Repeated rows are searched one by one.  An input column named
    ``matches`` is replaced.
    """
    docs = docs.drop("matches")
    names = docs.columns
    benchmark = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null")
    words = benchmark.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0
    blocks = max(1, -(-words // BLOCK_WORDS))
    found = docs.withColumn("matches", F.array().cast(MATCHES))
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        items = items_of(sorted(rows, key=lambda r: (r["text"], r["item_id"] or 0)))
        found = _with_matches(found, items, min_score)
    return found.select(*names, "matches")


def _with_matches(docs: DataFrame, items: Items, min_score: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)
    names = docs.columns
    kept = docs.select("text", F.struct(*[docs[c] for c in names if c not in ("text", "matches")]).alias("__row"), F.col("matches").alias("__before"))
    row = kept.schema["__row"].dataType.simpleString()
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("first_word", pa.int32()), ("last_word", pa.int32())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        for batch in batches:
            for part in columns.slices(batch):
                words, bounds = folded_words(part.column("text"))
                at, seeds = hits(words, bounds, items)
                cuts = np.searchsorted(at, bounds)
                matches = [
                    matches_of(words[a:b], at[i:j] - a, seeds[i:j], items, min_score) if j > i else []
                    for a, b, i, j in zip(bounds[:-1], bounds[1:], cuts[:-1], cuts[1:], strict=True)
                ]
                yield part.append_column("matches", pa.array(matches, kind))

    found = kept.mapInArrow(search, f"text string, __row {row}, __before {MATCHES}, matches {MATCHES}")
    other = [F.col("text") if c == "text" else F.col(f"__row.`{c}`") for c in names if c != "matches"]
    return found.select(*other, F.concat("__before", "matches").alias("matches"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains, with score and place."""
    docs, benchmark = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    return find_benchmark_items(docs.select("doc_id", "text"), benchmark).select("doc_id", F.explode("matches").alias("m")).select("doc_id", "m.*")
