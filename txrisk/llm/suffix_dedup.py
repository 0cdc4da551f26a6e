"""Removal of repeated byte strings through ranks of suffixes.

The longest previous factor of a position is the longest string starting there that also starts
earlier.  It has at least ``length`` bytes exactly if the position is not the smallest of those
whose suffixes agree in ``length`` bytes.  Only this is needed, so the factors themselves are not
computed: suffixes are ranked by their first bytes, and equal ranks name equal strings.

One ranking over a whole corpus would neither fit a task nor be needed: equal strings have the
same anchor (see ``repeats``), so each group of runs with one anchor is ranked by itself.
Runs that are equal from end to end are represented in it by their first copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.llm import columns, repeats

SEED_BYTES = 20
ARRAY_BYTES = 2 << 20
RUNS_PER_ANCHOR = 20_000


def suffix_ranks(text: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order, and ranks that are equal where suffixes agree in their first ``width`` bytes
    (a power of two from 8 up), by prefix doubling."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    key = np.zeros(len(text), np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | padded[i : len(text) + i]
    reach = 8
    while True:
        order = np.argsort(key)
        ranked = key[order]
        rank = np.empty(len(text), np.uint64)
        rank[order] = np.cumsum(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
        if reach >= width:
            return order, rank
        ahead = np.zeros(len(text), np.uint64)
        ahead[: max(0, len(text) - reach)] = rank[reach:]
        key = (rank << np.uint64(32)) | ahead
        reach *= 2


def has_previous_factor(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Marks each of the ascending ``starts`` whose longest previous factor, among strings that
    begin at one of them, has at least ``length`` (8 or more) bytes."""
    width = 8
    while 2 * width <= length:
        width *= 2
    _, rank = suffix_ranks(text, width)
    # The first and the last `width` of `length` bytes overlap: equal ranks of both mean equal strings.
    names = (rank[starts] << np.uint64(32)) | rank[starts + length - width]
    order = np.argsort(names)
    ranked = names[order]
    opens = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    marked = np.ones(len(starts), bool)
    marked[np.minimum.reduceat(order, opens)] = False
    return marked


def _previous_factors(docs: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """Windows of the given runs that also start earlier, from one suffix array per anchor group."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in columns.slices(batch):
                data, bounds = columns.text_bytes(part.column("text"))
                starts, windows = repeats.positions(part, bounds)
                order = np.argsort(starts)
                doc, place = repeats.places(part, bounds, starts[order])
                anchor = np.asarray(part.column("anchor").flatten(), np.int64)[order]
                size = windows[order] - 1 + length
                text = data[repeats.each_window(starts[order], size)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), pa.array(doc), pa.array(place), columns.strings(text, np.concatenate([[0], np.cumsum(size)])).cast(pa.binary())],
                    names=["anchor", "doc", "place", "bytes"],
                )

    def factors(group: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(group).combine_chunks().to_batches()[0]
        doc, place = (np.asarray(table.column(c), np.int64) for c in ("doc", "place"))
        data, bounds = columns.text_bytes(table.column("bytes"))
        order = np.lexsort((place, doc))
        order = order[np.concatenate([[True], (np.diff(doc[order]) != 0) | (np.diff(place[order]) != 0)])]
        size = np.diff(bounds)[order]
        text = data[repeats.each_window(bounds[order], size)]
        windows = size - length + 1
        begins = np.cumsum(size) - size
        starts = repeats.each_window(begins, windows)
        at = starts[has_previous_factor(text, starts, length)]
        row = np.searchsorted(begins, at, "right") - 1
        place = place[order][row] + at - begins[row]
        return pa.RecordBatch.from_arrays([pa.array(doc[order][row]), pa.array(place)], names=["doc", "place"])

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by anchor; an array is built when enough whole groups are there."""
        held, size = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            anchor = np.asarray(batch.column("anchor"), np.int64)
            if held and size >= ARRAY_BYTES:
                last = held[-1].column("anchor")[-1].as_py()
                cut_at = int(np.searchsorted(anchor, last, "right"))
                if cut_at < batch.num_rows:
                    yield factors([*held, batch.slice(0, cut_at)])
                    held, size, batch = [], 0, batch.slice(cut_at)
            held.append(batch)
            size += int(np.diff(columns.text_bytes(batch.column("bytes"))[1]).sum())
        if held:
            yield factors(held)

    return (
        docs.join(repeats.by_document(runs.select("doc", "place", "windows", "anchor")), ["doc", "tag"])
        .select("doc", "tag", "text", "starts", "windows", "anchor")
        .mapInArrow(cut, "anchor long, doc long, place long, bytes binary")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(stream, "doc long, place long")
        .withColumn("windows", F.lit(1))
    )


def remove_repeated_strings(docs: DataFrame, length: int = 100) -> DataFrame:
    """The bytes that remain of each document once repeated strings are gone.

    A text is its UTF-8 bytes.  A byte is removed if it lies in a string of ``length`` bytes that
    also starts earlier: in a document with a smaller ``doc_id``, or earlier in the same one, even
    if the two overlap.  Strings are judged on the input, never across documents.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept``, the remaining bytes as binary, since a cut may fall inside a character.  A null
    text is empty.  Null ids, repeated ids and repeated rows are treated as in
    ``substring_dedup.remove_repeated_passages``.
    """
    docs = repeats.keyed(docs)
    runs = repeats.matched_runs(docs, length, SEED_BYTES, words=False)
    # A very common string ends at other bytes in each document, which would put a run of every
    # document into one array; such groups are compared by window names, which shuffle freely.
    alike = F.count("*").over(Window.partitionBy("anchor"))
    partial = runs.where("not later").withColumn("common", alike > RUNS_PER_ANCHOR)
    later = (
        runs.where("later")
        .select("doc", "place", "windows")
        .union(_previous_factors(docs, partial.where("not common"), length))
        .union(repeats.later_windows(docs, partial.where("common"), length, words=False))
    )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in columns.slices(batch):
                data, bounds = columns.text_bytes(part.column("text"))
                gone = repeats.covered(part, bounds, length)
                opens = gone.copy()
                opens[1:] &= ~gone[:-1]
                inner = bounds[:-1][np.diff(bounds) > 0]
                opens[inner] = gone[inner]
                removed, spans = (np.concatenate([[0], np.cumsum(x)])[bounds] for x in (gone, opens))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(np.diff(x)) for x in (bounds, removed, spans)), columns.strings(data[~gone], bounds - removed).cast(pa.binary())],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    return (
        docs.join(repeats.by_document(later), ["doc", "tag"], "left")
        .select("doc_id", "text", "starts", "windows")
        .mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    )


def unique_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What ``remove_repeated_strings`` keeps of every document, as counts and a digest."""
    kept = remove_repeated_strings(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
