"""Packing of tokenised documents into sequences of fixed length by linear grouping.

Bin packing with few distinct sizes is easy, so the large lengths are first made few: sorted, cut
into groups of equal cardinality, and rounded up to the largest of their group.  For these sizes
the fullest combinations (configurations) are found and used as often as the counts allow.  Then
the actual documents take the places of their rounded sizes, which leaves a little room in most
sequences, and the small documents go where they fit best.

Pieces are dealt evenly by a hash into batches of about ``BATCH_PIECES``, each packed by itself.
A batch wastes at most its last sequence or so, whatever the size of the table.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm import columns, tokens
from txrisk.session import checkpointed

BATCH_PIECES = 100_000
GROUPS = 600
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def configuration(sizes: list[int], counts: list[int], room: int) -> list[int]:
    """How many of each size (given largest first) to put together: one of the largest that is
    left, and what fills the rest of the room best."""
    first = next(i for i, n in enumerate(counts) if n)
    used = [0] * len(sizes)
    used[first] = 1
    reach, steps = 1, []
    limit = (1 << (room - sizes[first] + 1)) - 1
    for i in range(first, len(sizes)):
        for _ in range(min(counts[i] - used[i] * (i == first), (room - sizes[first]) // sizes[i])):
            wider = reach | (reach << sizes[i]) & limit
            if wider == reach:
                break
            steps.append((i, reach))
            reach = wider
    total = reach.bit_length() - 1
    for i, before in reversed(steps):
        if not before >> total & 1:
            used[i] += 1
            total -= sizes[i]
    return used


def pack(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length (1 to ``room``), using few sequences."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    n_full, n_large = (int((lengths >= x).sum()) for x in (room, room // 8))
    bins[order[:n_full]] = np.arange(n_full)
    large, small = order[n_full:n_large], order[n_large:]
    filled: list[int] = []
    if len(large):
        groups = np.array_split(large, min(GROUPS, len(large)))
        sizes = [int(lengths[g[0]]) for g in groups]
        left = [len(g) for g in groups]
        while any(left):
            used = configuration(sizes, left, room)
            times = min(n // u for n, u in zip(left, used, strict=True) if u)
            opened = n_full + len(filled) + np.arange(times)
            level = np.zeros(times, np.int64)
            for i, u in enumerate(used):
                for _ in range(u):
                    rows = groups[i][left[i] - times : left[i]]
                    bins[rows], offsets[rows] = opened, level
                    level += lengths[rows]
                    left[i] -= times
            filled += level.tolist()
    by_room: list[list[int]] = [[] for _ in range(room + 1)]
    some = 0
    for number, level in enumerate(filled):
        by_room[room - level].append(number)
        some |= 1 << (room - level)
    for row in small.tolist():
        length = int(lengths[row])
        fits = some >> length
        if fits:
            free = length + (fits & -fits).bit_length() - 1
            number = by_room[free].pop()
            if not by_room[free]:
                some ^= 1 << free
        else:
            free, number = room, len(filled)
            filled.append(0)
        bins[row], offsets[row] = n_full + number, room - free
        by_room[free - length].append(number)
        some |= 1 << (free - length)
    return bins, offsets


def token_pieces(docs: DataFrame, tokenizer: str, room: int = 2048, end_id: int = 0) -> DataFrame:
    """Pieces of at most ``room`` ids of every whole text (null: empty) with ``end_id`` added.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before it), ``length``
    and ``ids_crc32`` of its ids as little-endian unsigned 32-bit integers.  Repeated rows and ids
    are cut one by one.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(tokenizer, tokens.WORD_LEVEL)
        for batch in batches:
            for part in columns.slices(batch):
                ids, bounds = encoder.encode(part.column("text"), end_id)
                size = np.diff(bounds)
                times = -(-size // room)
                row, piece = np.repeat(np.arange(len(size)), times), tokens.spread(np.zeros(len(size), np.int64), times)
                start, length = piece * room, np.minimum(size[row] - piece * room, room)
                data, at = memoryview(ids.astype("<u4").view(np.uint8)), (bounds[row] + start) * 4
                crc = [zlib.crc32(data[a:b]) for a, b in zip(at.tolist(), (at + length * 4).tolist(), strict=True)]
                doc = part.column("doc_id").take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [doc, pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc, pa.int64())],
                    names=[c.split()[0] for c in PIECES.split(", ")],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def pack_documents(docs: DataFrame, tokenizer: str, room: int = 2048, end_id: int = 0) -> DataFrame:
    """``token_pieces`` of every document with ``sequence_id`` and ``offset``, its place there.

    Each sequence is filled from offset 0 without gaps.  An empty table gives no sequences.
    """
    pieces = checkpointed(token_pieces(docs, tokenizer, room, end_id))
    batches = max(1, round(pieces.count() / BATCH_PIECES))

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece", "ids_crc32", "length"], ignore_index=True)
        bins, rows["offset"] = pack(rows["length"].to_numpy(), room)
        rows["sequence_id"] = bins * batches + rows["batch"]
        return rows.drop(columns="batch")

    dealt = pieces.withColumn("batch", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(batches)))
    return dealt.groupBy("batch").applyInPandas(place, PIECES + ", offset long, sequence_id long")


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer or tokens.tokenizer_file("word_bpe_49k.json"))
