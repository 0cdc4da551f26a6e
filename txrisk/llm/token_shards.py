"""Token-id files with Re-Pair grammar compression and random access.

Documents are encoded in ascending id order into blocks of about ``BLOCK_TOKENS`` ids.  In each
block, frequent pairs of neighbouring ids are replaced by new symbols (nonterminals), again and
again, until no pair is frequent.  A block stores what is left of the sequence, the rules, and the
number of ids that each symbol stands for, so any stretch can be found and expanded without
decoding what lies before it.

The files are Parquet tables written by Spark, one row per block, so they work on any storage
that Spark reaches and a lost executor's share is written again.

Columns of a block: ``shard`` and ``block`` (its place in the order), ``first_token`` (ids before
it in the shard), ``n_tokens``, and little-endian arrays ``doc_ids`` (int64), ``doc_ends``
(int64, ids up to each document's end), ``symbols`` (uint32), ``rules`` (uint32 pairs; rule i is
symbol ``FIRST_RULE`` + i) and ``rule_lengths`` (uint32).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from txrisk.llm import columns, tokens
from txrisk.session import new_run_dir

BLOCK_TOKENS = 1 << 20
FIRST_RULE = 1 << 24
LEAST_COUNT = 24
NULL_ID = -(2**63)
BLOCK = pa.schema(
    [("shard", pa.int32()), ("block", pa.int32()), ("first_token", pa.int64()), ("n_tokens", pa.int64())]
    + [(c, pa.binary()) for c in ("doc_ids", "doc_ends", "symbols", "rules", "rule_lengths")]
)


def compress(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair: the remaining symbols, the rules (n x 2) and the length of each rule's expansion.

    Each round replaces every pair found ``LEAST_COUNT`` times or more; where such pairs overlap,
    the left one is replaced.  Rounds end when no pair is found so often.
    """
    symbols, made, lengths = ids.astype(np.uint32), [np.zeros((0, 2), np.uint32)], np.zeros(0, np.uint32)
    while len(symbols) > 1:
        pairs = (symbols[:-1].astype(np.uint64) << np.uint64(32)) | symbols[1:]
        order = np.argsort(pairs)
        ranked = pairs[order]
        opens = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
        counts = np.diff(np.concatenate([opens, [len(ranked)]]))
        frequent = np.flatnonzero(counts >= LEAST_COUNT)
        if not len(frequent):
            break
        rule_of = np.zeros(len(pairs), np.uint32)
        rule_of[order[tokens.spread(opens[frequent], counts[frequent])]] = np.repeat(
            np.arange(len(frequent), dtype=np.uint32) + np.uint32(FIRST_RULE + len(lengths)), counts[frequent]
        )
        # In a stretch of overlapping pairs, every second one is replaced.
        hit = rule_of > 0
        begins = np.flatnonzero(hit & ~np.concatenate([[False], hit[:-1]]))
        at = np.flatnonzero(hit)
        at = at[(at - begins[np.searchsorted(begins, at, "right") - 1]) % 2 == 0]
        rules = np.stack([ranked[opens[frequent]] >> np.uint64(32), ranked[opens[frequent]] & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32)
        made.append(rules)
        lengths = np.concatenate([lengths, symbol_lengths(rules, lengths).sum(1, dtype=np.uint32)])
        symbols[at] = rule_of[at]
        symbols = np.delete(symbols, at + 1)
    return symbols, np.concatenate(made), lengths


def symbol_lengths(symbols: np.ndarray, rule_lengths: np.ndarray) -> np.ndarray:
    """How many ids each symbol stands for."""
    if not len(rule_lengths):
        return np.ones(symbols.shape, np.uint32)
    is_rule = symbols >= FIRST_RULE
    return np.where(is_rule, rule_lengths[np.where(is_rule, symbols - np.uint32(FIRST_RULE), 0)], np.uint32(1))


def expand(symbols: np.ndarray, rules: np.ndarray) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    while len(at := np.flatnonzero(symbols >= FIRST_RULE)):
        pairs = rules[symbols[at] - np.uint32(FIRST_RULE)]
        symbols = np.insert(symbols, at + 1, pairs[:, 1])
        symbols[at + np.arange(len(at))] = pairs[:, 0]
    return symbols


def read_stretch(block: dict, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a block, expanding only the symbols that cover them."""
    symbols, lengths = (np.frombuffer(block[c], np.uint32) for c in ("symbols", "rule_lengths"))
    ends = np.cumsum(symbol_lengths(symbols, lengths), dtype=np.int64)
    first, last = np.searchsorted(ends, [start, stop - 1], "right")
    before = int(ends[first - 1]) if first else 0
    return expand(symbols[first : last + 1], np.frombuffer(block["rules"], np.uint32).reshape(-1, 2))[start - before : stop - before]


def write_token_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Encode every whole text (null: empty), add ``end_id``, and write the files to ``path``.

    Documents go in ascending ``doc_id`` order, null ids first; rows with one id are ordered by
    their text.  ``tokenizer`` is a byte-level BPE file that every executor can open.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, block, first = TaskContext.get().partitionId(), 0, 0
        held, size = [], 0

        def packed() -> pa.RecordBatch:
            ids = np.concatenate([x[0] for x in held])
            doc_ends = np.cumsum(np.concatenate([np.diff(x[1]) for x in held]), dtype=np.int64)
            parts = (np.concatenate([x[2] for x in held]), doc_ends, *compress(ids))
            row = [shard, block, first, len(ids), *(np.ascontiguousarray(x).tobytes() for x in parts)]
            return pa.RecordBatch.from_pylist([dict(zip(BLOCK.names, row, strict=True))], BLOCK)

        encoder = tokens.encoder(tokenizer, tokens.BYTE_LEVEL)
        for batch in batches:
            for part in columns.slices(batch):
                ids, bounds = encoder.encode(part.column("text"), end_id)
                held.append((ids, bounds, np.asarray(part.column("doc"), np.int64)))
                size += len(ids)
                if size >= BLOCK_TOKENS:
                    yield packed()
                    held, size, block, first = [], 0, block + 1, first + size
        if held:
            yield packed()

    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID)).alias("doc"), "text", F.xxhash64("text").alias("tie"))
    ordered = keyed.repartitionByRange("doc", "tie").sortWithinPartitions("doc", "tie").select("doc", "text")
    ordered.mapInArrow(encode, from_arrow_schema(BLOCK)).write.parquet(path)


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the files in ``path``: ``doc_id``, ``start`` (ids of all documents before it)
    and ``ids``, its ids as little-endian unsigned 32-bit integers."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                symbols, rules = (np.frombuffer(block[c], np.uint32) for c in ("symbols", "rules"))
                ids = expand(symbols, rules.reshape(-1, 2)).astype("<u4").view(np.uint8)
                ends, doc = (np.frombuffer(block[c], np.int64) for c in ("doc_ends", "doc_ids"))
                bounds = np.concatenate([[0], ends])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(doc), block["shard"], np.int32)),
                        pa.array(doc, mask=doc == NULL_ID),
                        pa.array(block["first_token"] + bounds[:-1]),
                        columns.strings(ids, bounds * 4).cast(pa.binary()),
                    ],
                    names=["shard", "doc_id", "place", "ids"],
                )

    blocks = spark.read.parquet(path)
    # One row per shard, so this window and the broadcast hold as many rows as there are tasks.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n")).select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    docs = blocks.mapInArrow(decode, "shard int, doc_id long, place long, ids binary")
    return docs.join(F.broadcast(shards), "shard").select("doc_id", (F.col("before") + F.col("place")).alias("start"), "ids")


def tokenised_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token shards, read the files back, and digest each document's ids."""
    path = new_run_dir(spark, "token-shards")
    write_token_shards(spark.read.parquet(f"{folder}/documents.parquet"), path, tokenizer or tokens.tokenizer_file("byte_bpe_50k.json"))
    return read_token_shards(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
