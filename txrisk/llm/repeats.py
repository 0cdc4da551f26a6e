"""Which windows of fixed length also start earlier in a corpus, found through shared anchors.

A window is ``length`` consecutive symbols (words or bytes) of one document.  Its anchor is the
smallest hash among the short seeds inside it, so equal windows have equal anchors wherever they
occur.  Neighbouring windows mostly share their anchor; such a run of windows travels as one
row, which keeps the shuffle at a small fraction of the text.  Runs with the same anchor meet in
one place:

* a run whose whole content occurred before is a repeat from end to end;
* where runs share the anchor but differ in content, the match ends somewhere inside, and only
  these runs are compared window by window (``open_runs``).

Runs repeated inside one slice of a task are settled there and travel no further, so a passage
that a third of all documents share reaches its group once per slice, not once per document.

Documents are ordered by ``doc`` (null ids first), then by ``tag``, a checksum of the text that
tells apart different rows with one id; rows that agree in both are the same document delivered
twice, and neither makes the other a repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.llm import columns
from txrisk.session import checkpointed

RUNS = "anchor long, content long, doc long, place long, windows int, later boolean"
LATER = "doc long, place long, windows int"
SHIFT = 32
LOW = (1 << SHIFT) - 1


def doc_key(id_column: str = "doc_id") -> Column:
    """The id for ordering and joining: null ids first."""
    return F.coalesce(F.col(id_column).cast("long"), F.lit(-(2**63)))


def text_tag(text_column: str = "text") -> Column:
    """A 31-bit checksum that tells apart rows with one id and different texts."""
    return F.coalesce(F.crc32(F.col(text_column).cast("binary")), F.lit(0)) % (1 << 31)


def keyed(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id, the text and the internal key (doc, tag) of each document; other columns go."""
    return docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.col(text_column).alias("text"),
        doc_key(id_column).alias("doc"),
        text_tag(text_column).alias("tag"),
    )


def symbols(texts: pa.Array, words: bool) -> tuple[np.ndarray, np.ndarray]:
    """What windows are made of, word hashes or bytes, with the n+1 bounds of the texts."""
    data, bounds = columns.text_bytes(texts)
    if not words:
        return data, bounds
    starts, ends, bounds = columns.word_spans(data, bounds)
    return columns.word_hashes(data, starts, ends), bounds


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[: len(values) - (width - step)], values[width - step :])


def runs_of(values: np.ndarray, bounds: np.ndarray, length: int, seed: int) -> tuple[np.ndarray, ...]:
    """Start, number of windows, anchor and content hash of each run of windows."""
    if len(values) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64))
    sums = columns.running(values)
    seeds = columns.window_hashes(sums, seed)
    ranked = (seeds & np.uint64(~LOW & (1 << 64) - 1)) | np.arange(len(seeds), dtype=np.uint64)
    at = sliding_min(ranked, length - seed + 1) & np.uint64(LOW)
    whole = np.ones(len(values), bool)
    for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        whole[max(start, stop - length + 1) : stop] = False
    whole = whole[: len(at)]
    cuts = np.flatnonzero((at[1:] != at[:-1]) | (whole[1:] != whole[:-1])) + 1
    starts, stops = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(at)]])
    kept = whole[starts]
    starts, stops = starts[kept], stops[kept]
    content = columns.span_hashes(sums, starts, stops - 1 + length)
    return starts, stops - starts, seeds[at[starts].astype(np.int64)], content


def later_rows(names: np.ndarray, doc: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Marks each row whose name also has an earlier (doc, place) among these rows."""
    later = np.zeros(len(names), bool)
    order = np.argsort(names)
    ranked = names[order]
    same = ranked[1:] == ranked[:-1]
    shared = np.zeros(len(names), bool)
    shared[1:], shared[:-1] = same, shared[:-1] | same
    rows = order[shared]
    rows = rows[np.lexsort((place[rows], doc[rows], names[rows]))]
    if len(rows):
        opens = np.concatenate([[True], names[rows[1:]] != names[rows[:-1]]])
        first = rows[np.flatnonzero(opens)[np.cumsum(opens) - 1]]
        later[rows] = (doc[rows] != doc[first]) | (place[rows] != place[first])
    return later


def places(batch: pa.RecordBatch, bounds: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Document key and place (tag and start inside the document) of positions in a slice."""
    row = np.searchsorted(bounds, starts, "right") - 1
    doc, tag = (np.asarray(batch.column(c), np.int64) for c in ("doc", "tag"))
    return doc[row], (tag[row] << SHIFT) | (starts - bounds[row])


def matched_runs(docs: DataFrame, length: int, seed: int, words: bool) -> DataFrame:
    """Runs whose anchor occurs more than once, written to the checkpoint folder.

    ``later`` runs are repeats as a whole; the others match earlier or later text in part.
    ``alike`` is the number of runs with the same anchor and other content.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in columns.slices(batch):
                values, bounds = symbols(part.column("text"), words)
                starts, windows, anchor, content = runs_of(values, bounds, length, seed)
                doc, place = places(part, bounds, starts)
                later = later_rows(content, doc, place)
                anchor = np.where(later, content ^ columns.mixed(place.astype(np.uint64)), anchor)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (anchor.view(np.int64), content.view(np.int64), doc, place, windows.astype(np.int32), later)],
                    names=["anchor", "content", "doc", "place", "windows", "later"],
                )

    same = Window.partitionBy("anchor", "content").orderBy("doc", "place")
    group = Window.partitionBy("anchor")
    found = (
        docs.select("doc", "tag", "text")
        .mapInArrow(find, RUNS)
        .repartition("anchor")
        .withColumn("first_doc", F.first("doc").over(same))
        .withColumn("first_place", F.first("place").over(same))
        .withColumn("mixed", F.min("content").over(group) != F.max("content").over(group))
        .withColumn("later", F.expr("later or doc != first_doc or place != first_place"))
        .where("later or mixed")
        .select("anchor", "doc", "place", "windows", "later")
    )
    return checkpointed(found)


def by_document(rows: DataFrame) -> DataFrame:
    """Runs gathered per document: doc, tag and arrays of starts, windows and (if given) anchors."""
    start = F.col("place").bitwiseAND(F.lit(LOW)).alias("start")
    runs = rows.groupBy("doc", F.shiftright("place", SHIFT).alias("tag")).agg(
        F.collect_list(F.struct(start, *(c for c in rows.columns if c in ("windows", "anchor")))).alias("run")
    )
    return runs.select("doc", "tag", F.col("run.start").alias("starts"), *(F.col(f"run.{c}").alias(c) for c in rows.columns if c in ("windows", "anchor")))


def positions(batch: pa.RecordBatch, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First position in the slice, and number of windows, of all runs listed in ``batch``."""
    starts, windows = batch.column("starts"), batch.column("windows")
    each = np.diff(np.asarray(starts.offsets)) if len(starts) else np.zeros(0, np.int64)
    each = np.where(np.asarray(starts.is_valid()), each, 0)
    at = np.repeat(bounds[:-1], each) + np.asarray(starts.flatten(), np.int64)
    return at, np.asarray(windows.flatten(), np.int64)


def each_window(starts: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Positions of all windows of the runs."""
    before = np.cumsum(windows) - windows
    return np.repeat(starts - before, windows) + np.arange(windows.sum())


def later_windows(docs: DataFrame, open_runs: DataFrame, length: int, words: bool) -> DataFrame:
    """Compare runs that match in part, window by window: those that also start earlier.

    Each window is named by the hash of its symbols.  The earliest place of a name is found with
    a partial aggregation before the shuffle, then joined to the other places of that name.
    """

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in columns.slices(batch):
                values, bounds = symbols(part.column("text"), words)
                at = np.unique(each_window(*positions(part, bounds)))
                names = columns.span_hashes(columns.running(values), at, at + length)
                doc, place = places(part, bounds, at)
                later = later_rows(names, doc, place)
                names = np.where(later, names ^ columns.mixed(place.astype(np.uint64)), names)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (names.view(np.int64), doc, place, later)], names=["name", "doc", "place", "later"]
                )

    same = Window.partitionBy("name").orderBy("doc", "place")
    return (
        docs.join(by_document(open_runs.drop("anchor")), ["doc", "tag"])
        .select("doc", "tag", "text", "starts", "windows")
        .mapInArrow(name, "name long, doc long, place long, later boolean")
        .withColumn("first_doc", F.first("doc").over(same))
        .withColumn("first_place", F.first("place").over(same))
        .where("later or doc != first_doc or place != first_place")
        .select("doc", "place", F.lit(1).alias("windows"))
    )


def covered(batch: pa.RecordBatch, bounds: np.ndarray, length: int) -> np.ndarray:
    """Marks every symbol of the slice that lies in one of the windows listed in ``batch``."""
    starts, windows = positions(batch, bounds)
    depth = np.zeros(bounds[-1] + 1, np.int64)
    np.add.at(depth, starts, 1)
    np.add.at(depth, starts + windows - 1 + length, -1)
    return np.cumsum(depth[:-1]) > 0
