"""The prefix tree against a plain dictionary of all beginnings."""

from __future__ import annotations

import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from txrisk.llm import conversation_trie as ct

SCHEMA = "conv_id long, turn long, role string, text string, key string"


def brute_force(rows, named=()):
    """Every node from the list of each conversation's turns."""
    turns = defaultdict(list, {c: [] for c in named if c is not None})
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(ts)) for c, ts in turns.items()}
    members = defaultdict(set)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].add(conv)
    children = defaultdict(set)
    for path in members:
        if path:
            children[path[:-1]].add(path)
    found = set()
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        saved = sum((len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p)
        ends = ",".join(str(c) for c in sorted(convs) if paths[c] == path)
        found.add((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), len(children[path]),
                   sum(not children[p] for p in below), saved, sha256(ends.encode()).hexdigest()))
    return found


def tree(spark, rows, named=None, parts=4):
    frame = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(parts)
    also = None if named is None else spark.createDataFrame([(c,) for c in named], "conv_id long")
    found = ct.prefix_tree(frame, also).collect()
    assert len(found) == len({tuple(r) for r in found})
    return {tuple(r) for r in found}


def conversations(seed, n, longest, words):
    """Made-up chat turns: few different ones, so that beginnings and whole conversations repeat."""
    rnd = np.random.default_rng(seed)
    for conv in range(n):
        for turn in range(rnd.integers(1, longest + 1)):
            yield int(conv), turn, "user" if turn % 2 == 0 else "assistant", " ".join(["word"] * int(rnd.integers(0, words)))


@pytest.mark.parametrize("seed, longest, words", [(1, 3, 2), (2, 9, 2), (3, 6, 4), (4, 40, 1)])
def test_equals_dictionary_of_beginnings(spark, seed, longest, words):
    rows = list(conversations(seed, 150, longest, words))
    assert tree(spark, rows) == brute_force(rows)


def test_tries_of_any_size_give_one_tree():
    """A stream cut into small batches and tries merges into the same nodes."""
    rnd = np.random.default_rng(9)
    paths = sorted({b"".join(bytes([x]) * ct.TURN for x in rnd.integers(0, 3, rnd.integers(0, 12))) for _ in range(400)})
    trie = ct.ZFastTrie()
    for i, path in enumerate(paths):
        trie.insert(path, np.ones(len(path) // ct.TURN, np.int64), 1, i, "")
    for i, path in enumerate(paths):
        node = trie.locate(path)
        assert path.startswith(node.path[: node.high * ct.TURN]) and node.first == i
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ct, "TRIE_TURNS", 30)
        runs = [(p, np.ones(len(p) // ct.TURN, np.int64).tobytes(), i, 1, str(i)) for i, p in enumerate(paths)]
        batches = [pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*runs[k : k + 7]), ct.RUNS)], schema=ct.RUNS)
                   for k in range(0, len(runs), 7)]
        parts = [r for b in ct.tree_nodes(iter(batches)) for r in b.to_pylist()]
    closed = [r for r in parts if r["key"] is None]
    shared = {r["key"] for r in parts if r["key"] is not None}
    distinct = {p[: d * ct.TURN] for p in paths for d in range(len(p) // ct.TURN + 1)}
    assert len(closed) + len(shared) == len(distinct)


def test_odd_rows(spark):
    """Made-up turns with nulls, repeats, ties, a long text and conversations without turns."""
    rows = [(1, None, None, None), (1, 0, "user", "a b"), (1, 0, "user", "a b"), (2, 0, "user", "a b"), (2, None, "", ""),
            (3, 5, "us", "er:x"), (4, 5, "user", ":x"), (None, 0, "user", "lost"), (5, 0, "user", "w " * 200_000),
            (6, 0, "user", "w " * 200_000), (-7, 1, "user", " no-break wide\x0btab")]
    assert tree(spark, rows, [1, 8, 8, 9, None]) == brute_force(rows, [1, 8, 8, 9])
    assert tree(spark, [], [3]) == brute_force([], [3])
    assert tree(spark, []) == set()


def test_many_equal_conversations(spark):
    """Ids of a large group are hashed in numeric order, from many rows."""
    rows = [(i, 0, "user", "same") for i in range(5_000)] + [(i, 0, "user", f"other {i}") for i in range(5_000, 5_050)]
    assert tree(spark, rows, parts=8) == brute_force(rows)
