"""Prefix tree of conversations, for training that computes shared beginnings once.

Conversations that start with the same turns share the nodes of these turns.  The tree is built
as z-fast tries: a compacted node stands for an edge without branches, and a hash table finds it
by its handle, the prefix whose length is the two-fattest number on the edge (the one divisible
by the highest power of two).  A fat binary search over handles locates where a conversation leaves
the trie, with one look-up per bit of its length.

Turns travel as 16-byte digests.  One shuffle by conversation orders the turns and joins equal
conversations; another, by ranges of the whole sequence, gives each task a contiguous part of the
tree.  A task inserts its conversations in batches, one trie each, and expands the edges into one
row per depth.  Only prefixes of a batch's first and last conversation can go on in other batches;
these few rows are merged at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.session import new_run_dir

TURN = 16                 # bytes of a turn's digest
CHUNK_IDS = 1_000         # ids in one row, so that rows stay small
GROUP_CONVERSATIONS = 50_000
TRIE_TURNS = 500_000      # turns of distinct conversations in one trie

RUNS = pa.schema([("path", pa.binary()), ("words", pa.binary()), ("first_id", pa.int64()), ("n", pa.int64()), ("ids", pa.string())])
NODES = pa.schema([("key", pa.binary()), ("parent_key", pa.binary()), ("conv_id", pa.int64()), ("depth", pa.int64()),
                   ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
                   ("saved_tokens", pa.int64()), ("words", pa.int64()), ("ends_sha256", pa.string())])
RUNS_DDL = "path binary, words binary, first_id long, n long, ids string"
NODES_DDL = ("key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
             "n_leaves long, saved_tokens long, words long, ends_sha256 string")


def equal_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of ascending ids with equal turns, from digests sorted by conversation and turn."""
    groups: dict[bytes, tuple[bytes, list[int]]] = {}
    held = 0

    def flushed() -> pa.RecordBatch:
        rows = [(path, words, ids[i], len(ids[i : i + CHUNK_IDS]), ",".join(map(str, ids[i : i + CHUNK_IDS])))
                for path, (words, ids) in groups.items() for i in range(0, len(ids), CHUNK_IDS)]
        groups.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), RUNS)], schema=RUNS)

    def add(conversation: int, digests: list[bytes], words: list[np.ndarray]) -> None:
        path = b"".join(digests)
        groups.setdefault(path, (b"".join(w.tobytes() for w in words), []))[1].append(conversation)

    current, digests, words = None, [], []
    for batch in batches:
        ids, digest = np.asarray(batch.column("conv_id")), np.array(batch.column("digest").to_pylist(), object)
        count = np.asarray(batch.column("words"), np.int64)
        starts = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]])) if len(ids) else []
        for start, stop in zip(starts, [*starts[1:], len(ids)]):
            if ids[start] != current:
                if current is not None:
                    add(current, digests, words)
                    held += 1
                current, digests, words = int(ids[start]), [], []
            turns = digest[start:stop]
            digests.extend(turns)
            words.append(count[start:stop][turns != b""])
        if held >= GROUP_CONVERSATIONS:
            yield flushed()
            held = 0
    if current is not None:
        add(current, digests, words)
        yield flushed()


def two_fattest(low: int, high: int) -> int:
    """The number in (low, high] that is divisible by the highest power of two."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


def shared_turns(a: bytes, b: bytes, known: int, most: int) -> int:
    """Turns at the start of both sequences, ``known`` to ``most`` of them."""
    while known < most:
        middle = (known + most + 1) // 2
        if a[known * TURN : middle * TURN] == b[known * TURN : middle * TURN]:
            known = middle
        else:
            most = middle - 1
    return known


class Node:
    """The edge from depth ``low`` (exclusive) to ``high`` on ``path``, and what ends or hangs there."""

    __slots__ = ("path", "words", "low", "high", "parent", "children", "ends", "first", "sha",
                 "n", "leaves", "saved", "open_to")

    def __init__(self, path: bytes, words: np.ndarray, low: int, high: int, parent: Node | None):
        self.path, self.words, self.low, self.high, self.parent = path, words, low, high, parent
        self.children: dict[bytes, Node] = {}
        self.ends, self.first, self.sha = 0, None, None

    def turn(self) -> bytes:
        """The turn that leads from the parent into this edge."""
        return self.path[self.low * TURN : (self.low + 1) * TURN]


class ZFastTrie:
    """Distinct conversations, inserted in ascending order of their turns' digests."""

    def __init__(self) -> None:
        self.root = Node(b"", np.zeros(0, np.int64), 0, 0, None)
        self.handles: dict[bytes, Node] = {}
        self.turns, self.lowest, self.highest = 0, None, b""

    def _attach(self, node: Node) -> None:
        node.parent.children[node.turn()] = node
        self.handles[node.path[: two_fattest(node.low, node.high) * TURN]] = node

    def locate(self, path: bytes) -> Node:
        """The deepest node whose handle starts ``path``: its exit node or that node's parent."""
        node, low, high = self.root, 0, len(path) // TURN
        while low < high:
            middle = two_fattest(low, high)
            found = self.handles.get(path[: middle * TURN])
            if found is None:
                high = middle - 1
            else:
                node, low = found, found.high
        return node

    def _split(self, node: Node, depth: int) -> Node:
        """Cut the edge of ``node`` at ``depth``; the upper part."""
        upper = Node(node.path, node.words, node.low, depth, node.parent)
        del self.handles[node.path[: two_fattest(node.low, node.high) * TURN]]
        self._attach(upper)
        node.low, node.parent = depth, upper
        self._attach(node)
        return upper

    def insert(self, path: bytes, words: np.ndarray, n: int, first: int, sha: str) -> None:
        """Add ``n`` equal conversations, the smallest with id ``first``."""
        length = len(path) // TURN
        node = self.locate(path)
        shared = shared_turns(path, node.path, node.low, min(length, node.high))
        if shared == node.high < length:
            below = node.children.get(path[shared * TURN : (shared + 1) * TURN])
            if below is not None:
                node = below
                shared = shared_turns(path, node.path, node.low, min(length, node.high))
        if shared < node.high:
            node = self._split(node, shared)
        if shared < length:
            node = Node(path, words, shared, length, node)
            self._attach(node)
        node.ends, node.first, node.sha = n, first, sha
        self.turns += length
        self.lowest, self.highest = path if self.lowest is None else self.lowest, path

    def _summed(self) -> list[Node]:
        """All nodes, parents first, with the sums over their subtrees.  ``open_to`` is the depth down
        to which an edge may go on outside this trie."""
        nodes = [self.root]
        for node in nodes:   # grows while it is read
            nodes.extend(node.children.values())
        for node in reversed(nodes):
            below = node.children.values()
            node.n = node.ends + sum(k.n for k in below)
            node.first = min(x for x in [node.first, *(k.first for k in below)] if x is not None)
            node.leaves = sum(k.leaves for k in below) or 1
            node.saved = sum(k.saved for k in below) + (node.n - 1) * int(node.words[node.low : node.high].sum())
        self.root.open_to = 0
        for node in nodes[1:]:
            node.open_to = -1
            if node.parent.open_to == node.low:
                node.open_to = max(shared_turns(node.path, end, node.low, min(node.high, len(end) // TURN))
                                   for end in (self.lowest, self.highest) if end[: node.low * TURN] == node.path[: node.low * TURN])
        return nodes

    def expanded(self) -> pa.RecordBatch:
        """One row per depth of every edge.

        Rows that may go on elsewhere have a ``key``; their sums leave out children with a key.
        Rows below such a row name it by ``parent_key``.
        """
        keys: dict[tuple[int, bytes], bytes] = {(0, b""): b""}
        for end in (self.lowest, self.highest):
            key = b""
            for depth in range(1, len(end) // TURN + 1):
                turn = end[(depth - 1) * TURN : depth * TURN]
                step = key + turn
                key = keys[depth, step] = blake2b(step, digest_size=TURN).digest()
        rows = []
        names = {self.root: b""}   # key of a node's last depth, if it has one
        for node in self._summed():
            within = [names.get(node.parent)] if node.parent else []
            for depth in range(node.low + 1, max(node.open_to, node.low) + 1):
                turn = node.path[(depth - 1) * TURN : depth * TURN]
                within.append(keys[depth, within[-1] + turn])
            if node.parent and node.open_to == node.high:
                names[node] = within[-1]
            below = list(node.children.values())
            closed = [k for k in below if k.open_to <= k.low]
            children, leaves, saved = len(below), node.leaves, sum(k.saved for k in below)
            for depth in range(node.high, node.low if node.parent else -1, -1):
                words = int(node.words[depth - 1]) if depth else 0
                sha = node.sha if depth == node.high else None
                if depth <= node.open_to:
                    if depth == node.high:
                        inner = len(closed), sum(k.leaves for k in closed), sum(k.saved for k in closed)
                    else:
                        inner = (1, leaves, saved) if depth == node.open_to else (0, 0, 0)
                    place = depth - node.low
                    rows.append((within[place] if depth else b"", within[place - 1] if depth else None,
                                 node.first, depth, None, node.n, *inner, words, sha))
                else:
                    saved += (node.n - 1) * words
                    above = within[-1] if depth - 1 == max(node.open_to, node.low) else None
                    parent = None if above is not None else node.first if depth - 1 > node.low else node.parent.first
                    rows.append((None, above, node.first, depth, parent, node.n, children, leaves, saved, words, sha))
                children = 1
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), NODES)], schema=NODES)


def tree_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Expanded nodes of the conversations of one task, from runs sorted by path and first id."""
    trie = ZFastTrie()
    path = words = first = digest = None
    n = 0
    for batch in batches:
        for row in zip(*(batch.column(name).to_pylist() for name in RUNS.names)):
            if row[0] != path:
                if path is not None:
                    trie.insert(path, np.frombuffer(words, np.int64), n, first, digest.hexdigest())
                if trie.turns >= TRIE_TURNS:
                    yield trie.expanded()
                    trie = ZFastTrie()
                path, words, first, n, digest = row[0], row[1], row[2], 0, sha256()
            digest.update(("," * (n > 0) + row[4]).encode())
            n += row[3]
    if path is not None:
        trie.insert(path, np.frombuffer(words, np.int64), n, first, digest.hexdigest())
        yield trie.expanded()


def _joined(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Whole sums of the merged rows with a key, from the deepest up."""
    rows = sorted((r for part in parts for r in part.to_dict("records")), key=lambda r: -r["depth"])
    by_key = {r["key"]: r for r in rows}
    for r in rows:
        r["n_leaves"] = r["n_leaves"] or 1
        r["saved_tokens"] += (r["n_convs"] - 1) * r["words"]
        if r["depth"]:
            above = by_key[r["parent_key"]]
            above["n_children"] += 1
            above["n_leaves"] += r["n_leaves"]
            above["saved_tokens"] += r["saved_tokens"]
            r["parent_conv_id"] = above["conv_id"]
    if rows:
        out = pd.DataFrame(rows)
        out["parent_conv_id"] = out["parent_conv_id"].astype("Int64")
        yield out


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    ``conversations`` (conv_id) may name further ones without any turn.  Turns are ordered by
    ``turn``, nulls first; equal ones by their content.  A null role or text counts as empty, rows
    without conv_id are left out, and repeated rows are repeated turns.

    Returns conv_id (the smallest member), depth, parent_conv_id (the parent's conv_id; null at the
    root), n_convs (members), n_children, n_leaves (childless nodes of the subtree), saved_tokens
    (words that sharing saves in the subtree) and ends_sha256 (hash of the comma-joined ids that end
    here).  Without conversations the result is empty.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").alias("turn"),
        F.unhex(F.md5(F.concat_ws(":", F.length(role).cast("string"), role, text))).alias("digest"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("int").alias("words"))
    if conversations is not None:
        named = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        rows = rows.unionByName(named.withColumns({"turn": F.lit(None), "digest": F.lit(b""), "words": F.lit(0)}))
    ordered = rows.repartitionByRange("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "digest")
    runs = ordered.mapInArrow(equal_conversations, RUNS_DDL)
    parts = runs.repartitionByRange("path").sortWithinPartitions("path", "first_id").mapInArrow(tree_nodes, NODES_DDL)

    spark, folder = turns.sparkSession, new_run_dir(turns.sparkSession, "tree")
    parts.write.parquet(f"{folder}/parts")
    parts = spark.read.schema(NODES_DDL).parquet(f"{folder}/parts")
    # At most two paths per trie have keys, however many conversations it holds.
    merged = parts.where("key is not null").groupBy("key", "parent_key", "depth", "words").agg(
        F.min("conv_id").alias("conv_id"), F.lit(None).cast("long").alias("parent_conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")], F.max("ends_sha256").alias("ends_sha256"))
    merged.select(*NODES.names).coalesce(1).mapInPandas(_joined, NODES_DDL).write.parquet(f"{folder}/merged")
    merged = spark.read.schema(NODES_DDL).parquet(f"{folder}/merged")

    inner = parts.where("key is null")
    below = inner.where("parent_key is not null").drop("parent_conv_id").join(
        merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id")), "parent_key")
    nodes = merged.unionByName(inner.where("parent_key is null")).unionByName(below.select(*NODES.names))
    return nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
