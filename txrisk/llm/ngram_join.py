"""Similarity join on word n-grams by chosen paths.

Texts are sets of word 5-grams; two are linked if the Jaccard similarity of their sets is at least
a threshold.  Sets are split recursively: at every node of a tree each set chooses about
1/threshold of its n-grams by a hash that all sets share, and moves on to one child per choice.
Similar sets choose the same n-gram with good probability, unrelated ones hardly ever, so a node
that holds few sets is compared by brute force and only a crowded one is split further.  The split
is repeated over ``TREES`` independent trees, enough to bring the chance of missing a pair at the
threshold under ``MISSED`` even where all nodes above the last level are crowded.

A pair is compared only in the first leaf that both sets reach, so links are counted once and never
written out as pairs: a leaf returns the number of links of each set and its smallest connection.
Texts with equal sets are one member of the join, however many there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm import columns, repeats
from txrisk.session import checkpointed, new_run_dir

WORDS = 5
SIMILARITY = 0.8
LEVELS = 3
MISSED = 0.001
CROWDED = 1000
BLOCK = 1000
TOKEN_CHUNK = 8192
MOST_SENT = 2_000_000


def trees_needed(missed: float, levels: int) -> int:
    """Trees in which at most this share of the pairs at the threshold have no common node at the
    last level.

    At each node such a pair has one choice in common on average if one set contains the other, and
    more otherwise.  The number of common choices follows a Poisson law at worst, which gives the
    chance that all common paths of a tree end before the last level.
    """
    apart = 0.0
    for _ in range(levels):
        apart = math.exp(apart - 1)
    return math.ceil(math.log(missed) / math.log(apart))


TREES = trees_needed(MISSED, LEVELS)


def token_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted distinct n-gram hashes of each text.  A text of one to four words has its whole word
    sequence as its only n-gram."""
    words, bounds = repeats.symbols(texts, words=True)
    sums = columns.running(words)
    grams = columns.window_hashes(sums, WORDS)
    sets = [np.unique(grams[a : b - WORDS + 1]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
    short = np.flatnonzero((np.diff(bounds) > 0) & (np.diff(bounds) < WORDS))
    for row, only in zip(short.tolist(), columns.span_hashes(sums, bounds[short], bounds[short + 1]), strict=True):
        sets[row] = np.array([only])
    return sets


def chosen_paths(grams: np.ndarray, similarity: float) -> list[dict]:
    """The nodes that a set reaches: one entry per path of up to ``LEVELS`` choices in each tree.
    Where a set chooses nothing, the path ends."""
    limit = np.uint64(min(2**64 - 1, int(2**64 / (similarity * len(grams)))))
    nodes, above, paths = columns.mixed(np.arange(1, TREES + 1, dtype=np.uint64)), [{} for _ in range(TREES)], []
    for level in range(1, LEVELS + 1):
        drawn = columns.mixed(grams[None, :] ^ nodes[:, None])
        parent, gram = np.nonzero(drawn <= limit)
        chosen = drawn[parent, gram]
        ended = np.bincount(parent, minlength=len(nodes)) == 0
        paths += [above[i] for i in np.flatnonzero(ended) if above[i]]
        above = [above[i] | {f"n{level}": n} for i, n in zip(parent.tolist(), chosen.view(np.int64).tolist(), strict=True)]
        nodes = columns.mixed(chosen)
    return paths + above


def joined(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All sets in one array, and the n+1 bounds between them."""
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.cumsum([0, *map(len, sets)])


def sorted_groups(batches: Iterator[pa.RecordBatch], key: list[str]) -> Iterator[pa.Table]:
    """Whole groups from batches sorted by ``key``."""
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if not len(table):
            continue
        keys = np.stack([np.asarray(table[k]) for k in key], 1)
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(table)]
        for start, stop in zip(cuts, cuts[1:], strict=False):
            if held and tuple(keys[start]) != last:
                yield pa.concat_tables(held).combine_chunks()
                held = []
            held.append(table.slice(start, stop - start))
            last = tuple(keys[start])
    if held:
        yield pa.concat_tables(held).combine_chunks()


def products(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections of arrays of distinct values."""
    size = np.array([len(s) for s in sets])
    total = np.zeros((len(sets), len(sets)), np.float32)
    _, code, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    row, kept = np.repeat(np.arange(len(sets)), size), shared[code]
    row, code = row[kept], (np.cumsum(shared) - 1)[code[kept]]
    for start in range(0, int(shared.sum()), TOKEN_CHUNK):
        here = (code >= start) & (code < start + TOKEN_CHUNK)
        part = np.zeros((len(sets), min(TOKEN_CHUNK, int(shared.sum()) - start)), np.float32)
        part[row[here], code[here] - start] = 1
        total += part @ part.T
    np.fill_diagonal(total, size)
    return total


def first_meeting(leaf: int, leaves: list[np.ndarray], blocks: np.ndarray, cell: int) -> np.ndarray:
    """Pairs of a leaf's members that meet in no smaller leaf and belong to this cell of blocks."""
    earlier = products([x[x < leaf] for x in leaves])
    low, high = cell >> 32, cell & 0xFFFFFFFF
    of_cell = (np.minimum.outer(blocks, blocks) == low) & (np.maximum.outer(blocks, blocks) == high)
    return np.triu((earlier == 0) & of_cell, 1)


def components(linked: np.ndarray) -> np.ndarray:
    """Smallest member that each row of a symmetric link matrix is connected to."""
    label = np.arange(len(linked))
    while True:
        near = np.where(linked, label, len(label)).min(1, initial=len(label))
        new = np.minimum(label, near)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def smallest_connected(edges: DataFrame) -> DataFrame:
    """Connected components of ``edges`` (``a``, ``b``): every node with the smallest one in reach.

    Each round links all neighbours of a node to the smallest of them (first those above the node,
    then those below), which halves distances; it ends when nothing changes.
    """
    now = checkpointed(edges.where("a != b").selectExpr("greatest(a, b) as a", "least(a, b) as b").distinct())
    while True:
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        new = checkpointed(small)
        if new.count() == now.count() and new.exceptAll(now).isEmpty():
            return new.select(F.col("a").alias("node"), F.col("b").alias("root"))
        now = new


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` written as a table and read back."""
    path = new_run_dir(rows.sparkSession, "ngram-join")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def few(keys: DataFrame) -> DataFrame:
    """A stored table of document keys, marked to be sent to all tasks if it has at most
    ``MOST_SENT`` rows, which spares a shuffle of all texts; a longer one is joined by shuffle."""
    return F.broadcast(keys) if keys.count() <= MOST_SENT else keys


def _classes(docs: DataFrame, similarity: float) -> DataFrame:
    """``doc_id``, its key (``doc``, ``tag``), the smallest key in its class, and ``n_links``."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(f"n{i}", pa.int64()) for i in range(1, LEVELS + 1)]))
        for batch in batches:
            for part in columns.slices(batch):
                sets, bounds = joined(token_sets(part.column("text")))
                keys = columns.span_hashes(columns.running(sets), bounds[:-1], bounds[1:]).view(np.int64)
                sets = np.split(sets, bounds[1:-1])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("doc"), part.column("tag"), pa.array(keys, mask=np.diff(bounds) == 0),
                     pa.array(np.diff(bounds)), pa.array([chosen_paths(s, similarity) if len(s) else [] for s in sets], kind)],
                    names=["doc_id", "doc", "tag", "set", "size", "paths"],
                )

    node = ",".join(f"n{i}:bigint" for i in range(1, LEVELS + 1))
    walked = checkpointed(docs.select("doc_id", "doc", "tag", "text").mapInArrow(walk, f"doc_id long, doc long, tag long, set long, size long, paths array<struct<{node}>>"))
    members = walked.where("set is not null").groupBy("set").agg(F.min(F.struct("doc", "tag")).alias("at"), F.first("size").alias("size"), F.first("paths").alias("paths"))
    rows = members.select("set", "size", F.explode("paths").alias("p")).select("set", "size", "p.*")
    leaves = None
    for level in range(1, LEVELS + 1):
        here = f"n{level}"
        rows = rows.where(F.col(here).isNotNull())
        crowd = rows.groupBy(here).agg(F.count("*").alias("crowd")).where("crowd > 1")
        rows = rows.join(crowd, here)
        settled = rows.where(F.col("crowd") <= CROWDED) if level < LEVELS else rows
        settled = settled.select("set", "size", F.col(here).alias("leaf"), "crowd")
        leaves = settled if leaves is None else leaves.union(settled)
        rows = rows.where(F.col("crowd") > CROWDED).drop("crowd", here)
    gathered = leaves.groupBy("set", "size").agg(F.collect_set(F.struct("leaf", "crowd")).alias("reached"))
    # A crowded last leaf is cut into blocks, and each pair of blocks is a task of its own.
    blocks = F.ceil(F.col("r.crowd") / BLOCK).cast("long")
    own = F.pmod("set", F.col("blocks"))
    cells = F.expr("transform(sequence(0L, blocks - 1), j -> least(own, j) * 4294967296 + greatest(own, j))")
    met = (
        gathered.select("set", "size", F.col("reached.leaf").alias("leaves"), F.explode("reached").alias("r"))
        .select("set", "size", "leaves", "r.leaf", blocks.alias("blocks"))
        .withColumn("own", own)
        .withColumn("cell", F.explode(cells))
        .select("leaf", "cell", "own", "set", "leaves", "size")
    )

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["leaf", "cell"]):
            pairs, size = pairs_of(group), np.asarray(group["size"])
            if pairs is None:
                continue
            # Sets whose sizes differ by more than the threshold can't be similar.
            pairs &= np.minimum.outer(size, size) >= similarity * np.maximum.outer(size, size)
            if (used := pairs.any(0) | pairs.any(1)).any():
                yield from group.filter(pa.array(used)).drop_columns("size").to_batches()

    def pairs_of(group: pa.Table) -> np.ndarray | None:
        if len(group) < 2:
            return None
        leaves = [np.asarray(x.values) for x in group["leaves"]]
        return first_meeting(group["leaf"][0].as_py(), leaves, np.asarray(group["own"]), group["cell"][0].as_py())

    kind = "leaf long, cell long, own long, set long, leaves array<bigint>"
    needed = met.repartition("leaf", "cell").sortWithinPartitions("leaf", "cell", "set").mapInArrow(meet, kind)

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in columns.slices(batch):
                # Half of each hash is enough to compare two sets.
                grams, bounds = joined([np.unique((g >> np.uint64(32)).astype(np.uint32)) for g in token_sets(part.column("text"))])
                grams = grams.astype(np.uint32).view(np.uint8)
                yield part.drop_columns(["text"]).append_column("grams", columns.strings(grams, bounds * 4).cast(pa.binary()))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["leaf", "cell"]):
            names = np.asarray(group["set"])
            group = group.take(np.unique(names, return_index=True)[1])
            pairs = pairs_of(group)
            if pairs is None:
                continue
            names = np.asarray(group["set"])
            grams = [np.frombuffer(x.as_buffer(), np.uint32) for x in group["grams"]]
            size, common = np.array([len(g) for g in grams], np.float64), products(grams).astype(np.float64)
            linked = pairs & (common >= similarity * (size[:, None] + size - common))
            linked |= linked.T
            some = linked.any(1)
            if some.any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[some]), pa.array(names[components(linked)][some]), pa.array(linked.sum(1)[some])], names=["set", "near", "n"]
                )

    located = needed.groupBy("set").agg(F.collect_list(F.struct("leaf", "cell", "own", "set", "leaves")).alias("r"))
    located = stored(located.join(members.select("set", "at.*"), "set").select("doc", "tag", "r"))
    needed = few(located.select("doc", "tag"))
    found = checkpointed(
        docs.select("doc", "tag", "text").join(needed, ["doc", "tag"], "left_semi").join(located, ["doc", "tag"])
        .select("text", F.explode("r").alias("r")).select("text", "r.*")
        .mapInArrow(fetch, "leaf long, cell long, own long, set long, leaves array<bigint>, grams binary")
        .repartition("leaf", "cell").sortWithinPartitions("leaf", "cell")
        .mapInArrow(compare, "set long, near long, n long")
    )
    roots = smallest_connected(found.select(F.col("set").alias("a"), F.col("near").alias("b")))
    counts = found.groupBy("set").agg(F.sum("n").alias("n_links"))
    classed = walked.select("doc_id", "doc", "tag", "set").join(counts, "set", "left").join(roots.withColumnRenamed("node", "set"), "set", "left")
    classed = classed.withColumn("root", F.coalesce("root", "set"))
    first = classed.where("root is not null").groupBy("root").agg(F.min(F.struct("doc", "tag")).alias("first"))
    return classed.join(first, "root", "left").select(
        "doc_id", "doc", "tag", F.coalesce("first", F.struct("doc", "tag")).alias("first"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def similar_groups(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The near-duplicate class and the number of links of every document.

    Returns ``doc_id``, ``class_id`` (smallest id in its class: all documents that a chain of links
    or equal n-gram sets connects; null ids come first) and ``n_links`` (other n-gram sets with at
    least ``similarity``).  A null, empty or blank text is a class of its own.  Repeated rows and
    ids are texts like any other.  Other input columns are ignored.
    """
    first = F.when(F.col("first.doc") > -(2**63), F.col("first.doc"))
    return _classes(repeats.keyed(docs), similarity).select("doc_id", first.alias("class_id"), "n_links")


def keep_one_per_group(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each class of ``similar_groups``, that with the smallest id.

    Of exact repeats of a row, one stays.
    """
    names = docs.columns
    key = ["doc", "tag"]
    rows = docs.select(F.struct("*").alias("row"), repeats.doc_key().alias("doc"), repeats.text_tag().alias("tag"))
    keys = _classes(repeats.keyed(docs), similarity).groupBy(*key).agg(F.min("first").alias("first"), F.count("*").alias("n"))
    # Most documents stay, so only the others and the repeated rows are listed.
    listed = stored(keys.select(*key, F.expr("first.doc = doc and first.tag = tag").alias("stays"), "n").where("not stays or n > 1"))
    repeated = rows.join(few(listed.where("stays").select(*key)), key, "left_semi").dropDuplicates(key)
    return rows.join(few(listed.select(*key)), key, "left_anti").union(repeated).select(*(F.col(f"row.`{c}`") for c in names))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return similar_groups(spark.read.parquet(f"{folder}/documents.parquet"))
