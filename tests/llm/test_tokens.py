"""Tokenised output: cached encoding, grammar compression, shard files and packing."""

from __future__ import annotations

import random
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from txrisk.llm import packing, token_shards, tokens

FILES = {"byte_bpe_50k.json": tokens.BYTE_LEVEL, "word_bpe_49k.json": tokens.WORD_LEVEL}
# Invented texts with white space of many kinds.
ODD = [None, "", " ", "a", "a  b \n\n c\n d ", "x\t\n y　z", "Ärger's  <|endoftext|> 12\r\n", "é ́e", "\x1c a\x1cb \n", "Don't\n\tstop" * 50, "Größe, Élan. ÀÿØÞ ß, ÷x × Über"]


@cache
def load(name):
    return Tokenizer.from_file(tokens.tokenizer_file(name))


def plain(name, texts, end_id):
    tokenizer = load(name)
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, end_id] for t in texts]


@pytest.mark.parametrize("name", FILES)
@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab'sé1.!  \n\n\t\r\x1c\x85 Σ́"), max_size=30), max_size=4))
def test_cached_encoding_equals_plain_encoding(name, texts):
    ids, bounds = tokens.encoder(tokens.tokenizer_file(name), FILES[name]).encode(pa.array(texts + ODD, pa.string()), 2)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:], strict=False)] == plain(name, texts + ODD, 2)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=400), st.integers(0, 399))
def test_grammar_round_trip(ids, at):
    ids = np.array(ids * 5, np.uint32)
    symbols, rules, lengths = token_shards.compress(ids)
    assert token_shards.expand(symbols, rules).tolist() == ids.tolist()
    assert token_shards.symbol_lengths(symbols, lengths).sum() == len(ids)
    block = {"symbols": symbols.tobytes(), "rules": rules.tobytes(), "rule_lengths": lengths.tobytes()}
    if at + 7 <= len(ids):
        assert token_shards.read_stretch(block, at, at + 7).tolist() == ids[at : at + 7].tolist()


@pytest.mark.parametrize("name", FILES)
def test_real_words(name, sf001):
    docs = pq.read_table(f"{sf001}/documents.parquet", columns=["text"])["text"].combine_chunks()
    ids, bounds = tokens.encoder(tokens.tokenizer_file(name), FILES[name]).encode(docs, 2)
    assert ids.tolist() == [i for row in plain(name, docs.to_pylist(), 2) for i in row] and len(bounds) == len(docs) + 1


def test_no_frequent_pair_is_left():
    rnd = np.random.default_rng(1)
    passages = [rnd.integers(0, 60_000, 9) for _ in range(40)]
    ids = np.concatenate([*(passages[i % 40] for i in range(1600)), rnd.integers(0, 60_000, 400_000)])
    symbols, rules, _ = token_shards.compress(ids)
    pairs = (symbols[:-1].astype(np.uint64) << np.uint64(32)) | symbols[1:]
    assert np.unique(pairs, return_counts=True)[1].max() < token_shards.LEAST_COUNT
    assert (token_shards.expand(symbols, rules) == ids).all()


def test_shards_round_trip(spark, make_docs, tmp_path, monkeypatch):
    monkeypatch.setattr(token_shards, "BLOCK_TOKENS", 300)
    rnd = random.Random(3)
    texts = [*ODD, *(" ".join(rnd.choices(["one", "two", "three\n"], k=rnd.randint(0, 200))) for _ in range(40))]
    rows = [(i * 7 - 50, t) for i, t in enumerate(texts)]
    name = tokens.tokenizer_file("byte_bpe_50k.json")
    token_shards.write_token_shards(make_docs([*rows, (None, "no id")]), str(tmp_path / "out"), name)
    got = {r.doc_id: r for r in token_shards.read_token_shards(spark, str(tmp_path / "out")).collect()}
    start = 0
    for (doc_id, _), ids in zip([(None, ""), *rows], plain("byte_bpe_50k.json", ["no id", *texts], 2), strict=True):
        assert np.frombuffer(got[doc_id].ids, "<u4").tolist() == ids and got[doc_id].start == start
        start += len(ids)
    assert len(got) == len(rows) + 1


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 64), min_size=1, max_size=300))
def test_packing_is_valid_and_tight(lengths):
    lengths = np.array(lengths)
    bins, offsets = packing.pack(lengths, 64)
    for b in set(bins.tolist()):
        mine = np.flatnonzero(bins == b)
        mine = mine[np.argsort(offsets[mine])]
        assert offsets[mine].tolist() == (np.cumsum(lengths[mine]) - lengths[mine]).tolist()
        assert lengths[mine].sum() <= 64
    assert sorted(set(bins.tolist())) == list(range(len(set(bins.tolist()))))
    assert len(set(bins.tolist())) <= 1.5 * lengths.sum() / 64 + 1 + (2 * lengths > 64).sum()


def test_packing_near_lower_bound():
    lengths = np.random.default_rng(1).lognormal(6, 1, 20_000).astype(int).clip(1, 2048)
    assert packing.pack(lengths, 2048)[0].max() + 1 <= 1.002 * lengths.sum() / 2048 + 1


def test_pieces_of_documents(make_docs):
    texts = [*ODD, "word " * 5000, "word " * 5000]
    rows = packing.pack_documents(make_docs(list(enumerate(texts))), tokens.tokenizer_file("word_bpe_49k.json")).collect()
    want = plain("word_bpe_49k.json", texts, 0)
    assert {r.doc_id for r in rows} == set(range(len(texts)))
    for r in rows:
        ids = np.array(want[r.doc_id][r.start : r.start + r.length], "<u4")
        assert r.length == len(ids) <= 2048 and r.start == 2048 * r.piece and r.ids_crc32 == zlib.crc32(ids.tobytes())
    assert sum(r.length for r in rows) == sum(map(len, want))
    assert packing.pack_documents(make_docs([]), tokens.tokenizer_file("word_bpe_49k.json")).collect() == []
