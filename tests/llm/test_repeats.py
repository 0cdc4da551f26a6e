"""Removal of repeated passages and strings against brute-force versions."""

from __future__ import annotations

import random
import re

import numpy as np

from txrisk.llm import columns, repeats, substring_dedup, suffix_dedup


def brute(rows, length, units):
    """Units left of each document when every earlier window is looked up in a dictionary."""
    seen, out = {}, []
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        seq = units(text or "")
        gone = [False] * len(seq)
        for i in range(len(seq) - length + 1):
            if seen.setdefault(tuple(seq[i : i + length]), (doc_id, i)) != (doc_id, i):
                gone[i : i + length] = [True] * length
        out.append((doc_id, seq, gone))
    return out


def corpus(seed=5):
    """Invented texts with copies, edits, shared passages, loops and odd white space."""
    rnd = random.Random(seed)
    word = lambda: "".join(rnd.choice("abcdé") for _ in range(rnd.randint(1, 4)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared, base = prose(45), prose(120)
    rows = [(i, prose(rnd.randint(0, 90))) for i in range(30)]
    rows += [(100 + i, f"{prose(rnd.randint(0, 30))}\n{shared}\t{prose(rnd.randint(0, 30))}") for i in range(25)]
    for i in range(20):
        words = base.split()
        words[rnd.randrange(len(words))] = word()
        rows.append((200 + i, " ".join(words)))
    rows += [(300, base), (301, base), (-4, base[:200]), (302, "x " * 70), (303, "ab" * 150), (304, "x y " * 40)]
    return [*rows, (400, None), (401, ""), (402, "  \n\x0b "), (403, "w" * 5000), (404, " ".join(["q"] * 30))]


def test_passages_match_brute_force(make_docs):
    rows = corpus()
    got = {r.doc_id: r for r in substring_dedup.remove_repeated_passages(make_docs(rows)).collect()}
    assert len(got) == len(rows)
    for doc_id, words, gone in brute(rows, 20, lambda t: re.findall(r"[^\x20\x09-\x0D]+", t)):
        assert got[doc_id].n_words == len(words) and got[doc_id].n_removed == sum(gone), doc_id
        assert got[doc_id].kept == " ".join(w for w, g in zip(words, gone, strict=True) if not g)


def check_strings(rows, got):
    assert len(got) == len(rows)
    for doc_id, data, gone in brute(rows, 100, lambda t: t.encode()):
        row = got[doc_id]
        assert (row.n_bytes, row.n_removed) == (len(data), sum(gone)), doc_id
        assert row.n_spans == len(re.findall("1+", "".join("01"[g] for g in gone)))
        assert bytes(row.kept) == bytes(b for b, g in zip(data, gone, strict=True) if not g)


def test_strings_match_brute_force(make_docs):
    rows = corpus(8)
    check_strings(rows, {r.doc_id: r for r in suffix_dedup.remove_repeated_strings(make_docs(rows)).collect()})


def test_common_strings_compared_by_name(make_docs, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "RUNS_PER_ANCHOR", 3)
    rows = corpus(9)
    check_strings(rows, {r.doc_id: r for r in suffix_dedup.remove_repeated_strings(make_docs(rows)).collect()})


def test_repeated_rows_and_ids(make_docs):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(7, text), (7, text), (8, text), (None, text + " end"), (9, "short"), (9, "other")]
    got = substring_dedup.remove_repeated_passages(make_docs(rows)).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in got) == [
        (0, 41, 0), (7, 40, 40), (7, 40, 40), (8, 40, 40), (9, 1, 0), (9, 1, 0)
    ]
    alone = substring_dedup.remove_repeated_passages(make_docs(rows[:2])).collect()
    assert [r.n_removed for r in alone] == [0, 0]


def test_empty_table(make_docs):
    assert substring_dedup.remove_repeated_passages(make_docs([])).collect() == []
    assert suffix_dedup.remove_repeated_strings(make_docs([])).collect() == []


def test_suffix_order():
    text = np.frombuffer(b"banana bandana banana" * 3, np.uint8)
    order, rank = suffix_dedup.suffix_ranks(text, 64)
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text.tobytes()[i:])
    assert len(set(rank.tolist())) == len(text)


def test_equal_windows_share_anchor():
    words = np.arange(400, dtype=np.uint64) * np.uint64(77)
    values = np.concatenate([words[:200], words[50:120]])
    starts, windows, anchor, _ = repeats.runs_of(values, np.array([0, 200, 270]), 20, 6)
    at = dict(zip(repeats.each_window(starts, windows).tolist(), np.repeat(anchor, windows).tolist(), strict=True))
    assert len(at) == 181 + 51 and all(at[50 + i] == at[200 + i] for i in range(51))
    assert len(columns.powers(10)[0]) >= 10
