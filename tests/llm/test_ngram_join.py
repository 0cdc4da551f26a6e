"""The n-gram similarity join against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np

from txrisk.llm import ngram_join


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(rows):
    """Class and number of links per row from all pairs of distinct sets."""
    sets = {i: frozenset(shingles(t)) for i, t in rows}
    distinct = list({s for s in sets.values() if s})
    links = {s: [o for o in distinct if o != s and len(s & o) >= 0.8 * len(s | o)] for s in distinct}
    out = {}
    for i, s in sets.items():
        seen, todo = {s}, [s]
        while todo and s:
            new = [o for o in links[todo.pop()] if o not in seen]
            seen.update(new)
            todo += new
        out[i] = (min((j for j, o in sets.items() if o in seen), default=i) if s else i, len(links.get(s, [])))
    return out


def corpus(seed=1):
    """Invented texts: edited copies, chains of edits, exact copies and a shared passage."""
    rnd = random.Random(seed)
    word = lambda: "".join(rnd.choice("abcdefgh") for _ in range(4))
    prose = lambda n: [word() for _ in range(n)]
    texts = [prose(rnd.randint(1, 80)) for _ in range(40)]
    for base in (prose(150), prose(60)):
        for _ in range(30):
            base = list(base)
            base[rnd.randrange(len(base))] = word()
            texts += [base, base[: rnd.randint(len(base) * 3 // 4, len(base))]]
    passage = prose(40)
    texts += [[*prose(20), *passage] for _ in range(40)] + [texts[50]] * 15
    rows = [(i * 3, " ".join(t)) for i, t in enumerate(texts)]
    return [*rows, (1000, None), (1001, ""), (1002, " \n"), (1003, "one"), (1004, "one"), (1005, "one two"), (1006, "a " * 3000)]


def check(rows, got):
    assert len(got) == len(rows)
    want = brute(rows)
    wrong = {r.doc_id: (r.class_id, r.n_links, want[r.doc_id]) for r in got if (r.class_id, r.n_links) != want[r.doc_id]}
    assert not wrong


def test_matches_all_pairs(make_docs):
    rows = corpus()
    check(rows, ngram_join.similar_groups(make_docs(rows)).collect())


def test_crowded_nodes_are_split_and_cut_into_blocks(make_docs, monkeypatch):
    monkeypatch.setattr(ngram_join, "CROWDED", 6)
    monkeypatch.setattr(ngram_join, "BLOCK", 7)
    rows = corpus(2)
    check(rows, ngram_join.similar_groups(make_docs(rows)).collect())


def test_few_pairs_are_missed_at_the_last_level():
    """Pairs at the threshold, of equal size or one within the other, that meet in no last leaf."""
    rnd = np.random.default_rng(3)
    last = lambda grams: {p["n3"] for p in ngram_join.chosen_paths(grams, 0.8) if "n3" in p}
    for own in ((0, 40), (20, 20)):
        missed = 0
        for _ in range(4000):
            common, left, right = (rnd.integers(0, 2**63, n, dtype=np.uint64) for n in (160, *own))
            missed += not last(np.append(common, left)) & last(np.append(common, right))
        assert missed <= 2 * ngram_join.MISSED * 4000


def test_empty_table_and_repeated_rows(make_docs):
    assert ngram_join.similar_groups(make_docs([])).collect() == []
    rows = [(5, "a b c d e f g"), (5, "a b c d e f g"), (None, "a b c d e f g"), (6, "x")]
    got = ngram_join.similar_groups(make_docs(rows)).collect()
    assert sorted((r.doc_id or 0, r.class_id, r.n_links) for r in got) == [(0, None, 0), (5, None, 0), (5, None, 0), (6, 6, 0)]
    docs = make_docs([*rows[:2], (7, "a b c d e f g"), (8, None), (8, None), (9, None)]).selectExpr("*", "'own' as tag")
    assert sorted(ngram_join.keep_one_per_group(docs).select("doc_id", "tag").collect()) == [(5, "own"), (8, "own"), (9, "own")]


def test_long_key_lists_are_joined_by_shuffle(make_docs, monkeypatch):
    docs = make_docs([*corpus(3), (3, "one two three"), (3, "one two three")])
    sent = sorted(r.doc_id for r in ngram_join.keep_one_per_group(docs).collect())
    monkeypatch.setattr(ngram_join, "MOST_SENT", 0)
    assert sorted(r.doc_id for r in ngram_join.keep_one_per_group(docs).collect()) == sent
