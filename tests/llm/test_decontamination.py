"""Benchmark decontamination: alignment against a plain table, and copies with made-up edits."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from txrisk.llm import decontamination as dc


def smith_waterman(item, text):
    score = [[0.0] * (len(text) + 1) for _ in range(len(item) + 1)]
    for i, a in enumerate(item, 1):
        for j, b in enumerate(text, 1):
            diagonal = score[i - 1][j - 1] + (1 if a == b else -dc.MISMATCH)
            score[i][j] = max(0, diagonal, score[i - 1][j] - dc.GAP, score[i][j - 1] - dc.GAP)
    return max(map(max, score)) / len(item)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 4), min_size=1, max_size=12), st.lists(st.integers(0, 4), max_size=20))
def test_alignment_score(item, text):
    score, first, last = dc.align(np.array(item, np.uint64), np.array(text, np.uint64))
    assert abs(score - smith_waterman(item, text)) < 1e-9
    if score:
        assert 0 <= first <= last < len(text)
        assert abs(smith_waterman(item, text[first : last + 1]) - score) < 1e-9


def test_edited_copies(spark, make_docs):
    rnd = random.Random(4)
    word = lambda: "".join(rnd.choice("abcdefghij") for _ in range(rnd.randint(2, 3)))
    prose = lambda n: [word() for _ in range(n)]
    items = [prose(rnd.randint(15, 50)) for _ in range(30)]

    def edited(words):
        words = list(words)
        for _ in range(len(words) // 6):
            at = rnd.randrange(len(words))
            words[at : at + rnd.randint(0, 1)] = [word()] * rnd.randint(0, 1)
        return words

    rows, want = [], {}
    for i in range(90):
        before, after = prose(rnd.randint(0, 200)), prose(rnd.randint(0, 200))
        copy = [items[i % 30], edited(items[i % 30]), []][i // 30]
        rows.append((i, " ".join([*before, *copy, *after]).upper().replace(" ", ", " if i % 2 else "\n")))
        if copy:
            want[i] = (i % 30, len(before))
    rows += [(500, None), (501, ""), (502, " ".join(items[0])), (502, " ".join(items[0]))]
    benchmark = spark.createDataFrame([*((i, " ".join(t)) for i, t in enumerate(items)), (98, None), (99, "too short")], "item_id long, text string")
    docs = make_docs(rows).selectExpr("*", "'own' as item_id", "1 as matches")
    got = {r.doc_id: r for r in dc.find_benchmark_items(docs, benchmark).collect()}
    assert len(got) == 93 and all(r.item_id == "own" for r in got.values())
    found = {i: r.matches[0] for i, r in got.items() if r.matches}
    assert set(found) == {*want, 502} and all(len(r.matches) < 2 for r in got.values())
    assert all(found[i].item_id == item for i, (item, _) in want.items())
    assert all(found[i].score == 1 and found[i].first_word == want[i][1] for i in range(30))
    assert dc.find_benchmark_items(make_docs([]), benchmark).collect() == []
    assert all(not r.matches for r in dc.find_benchmark_items(make_docs(rows), benchmark.limit(0)).collect())


def test_every_copy_that_scores_a_half_is_found():
    """Made-up copies with up to a third of the words replaced, or with words left out or put in."""
    rnd = random.Random(9)
    word = lambda: "".join(rnd.choice("abcdefghij") for _ in range(4))
    put_in, scored = [0, 0.1, 0.5, 1], 0
    for i in range(1500):
        item = [word() for _ in range(rnd.randint(9, 54))]
        replaced, dropped, added = rnd.choice([0, 0.25, 0.3]), rnd.choice([0, 0.1]), rnd.choice(put_in)
        copy = [[w if rnd.random() >= replaced else word()] * (rnd.random() >= dropped) + [word()] * (rnd.random() < added) for w in item]
        if i % 5 == 0:
            copy = [[word() if at % 3 == 2 else w] for at, w in enumerate(item)]
        text = [word() for _ in range(30)] + [w for part in copy for w in part] + [word() for _ in range(30)]
        items = dc.items_of([{"item_id": 7, "text": " ".join(item)}])
        words, bounds = dc.folded_words(pa.array([" ".join(text)]))
        score = dc.align(items.words[0], words)[0]
        got = dc.matches_of(words, *dc.hits(words, bounds, items), items, dc.MIN_SCORE)
        assert [m["score"] for m in got] == [score] * (score >= dc.MIN_SCORE)
        scored += score >= dc.MIN_SCORE
    assert scored > 500


def test_heavily_edited_copies_among_common_phrases(spark, make_docs):
    """Made-up copies with 30 % of the words replaced, in a corpus that repeats the items' other words."""
    rnd = random.Random(5)
    items = [[f"w{i}x{j}" for j in range(40)] for i in range(20)]
    copies = []
    for item in items:
        replaced = set(rnd.sample(range(40), 12))
        copies.append(" ".join("other" if j in replaced else w for j, w in enumerate(item)))
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    common = [(100 + i, " ".join(items[i % 20][:12])) for i in range(400)]
    got = dc.find_benchmark_items(make_docs([*enumerate(copies), *common]), benchmark).collect()
    assert {r.doc_id: [m.item_id for m in r.matches] for r in got if r.matches} == {i: [i] for i in range(20)}


def test_items_in_blocks(spark, make_docs, monkeypatch):
    monkeypatch.setattr(dc, "BLOCK_WORDS", 12)
    items = [(i, " ".join(f"w{i}x{j}" for j in range(10))) for i in range(5)]
    docs = make_docs([(1, f"start {items[0][1]} and {items[3][1]}"), (2, items[4][1]), (3, "nothing here at all")])
    got = dc.find_benchmark_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: sorted(m.item_id for m in r.matches) for r in got} == {1: [0, 3], 2: [4], 3: []}
