"""Quality rules against plain Python counts, planted accuracies and made-up texts."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from txrisk.llm import quality_rules

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_echoes"]


def counted(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), sum(a == b for a, b in zip(words, words[1:])))


def test_counts_equal_plain_python(make_docs):
    draw = random.Random(3)
    texts = [None, "", " \n\t", "one", "a\x85b c\xa0d", "x x x x x x", "a b c d e\na b c d e", "É|ß # <p>\r\n\nÉ|ß # <p>\r\n"]
    texts += ["".join(draw.choice(["a", "b", "c#", " ", " ", "\n", "\t", "𝒳"]) for _ in range(draw.randrange(150))) for _ in range(120)]
    texts += ["word " * 30_000]
    found = quality_rules.measures(make_docs(list(enumerate(texts)))).select("doc_id", *COUNTS).collect()
    expected = {i: counted(t) for i, t in enumerate(texts[:-1])}
    expected[len(texts) - 1] = (30_000, 120_000, 0, 0, 30_000, 29_999)
    assert {r[0]: tuple(r[1:]) for r in found} == expected


def test_planted_accuracies_are_recovered(spark):
    draw = random.Random(5)
    planted = [(0.99, 0.8), (0.97, 0.6), (0.9, 0.7), (0.95, 0.5), (0.99, 0.3)]
    rows = []
    for _ in range(20_000):
        good = draw.random() < 0.75
        rows.append(([0 if draw.random() < 0.2 else (1 if good else -1) * (1 if draw.random() < (g if good else b) else -1)
                      for g, b in planted],))
    patterns = spark.createDataFrame(rows, "votes array<int>").groupBy("votes").agg(F.count("*").alias("n"))
    model = quality_rules.estimate(patterns, len(planted)).first()["model"]
    assert model["good_share"] == pytest.approx(0.75, abs=0.04)
    for rule, (good, bad) in zip(model["rules"], planted, strict=True):
        assert rule["good_seen"] == pytest.approx(good, abs=0.03)
        assert rule["bad_seen"] == pytest.approx(bad, abs=0.08)


def prose(draw: random.Random, n: int) -> list[str]:
    return ["".join(draw.choice("abcdefghijklmnop") for _ in range(draw.randint(3, 10))) for _ in range(n)]


def test_estimates_decide_where_rules_disagree(make_docs):
    """Made-up texts: a refrain alone is outvoted, symbols that also crowd out letters are not."""
    draw = random.Random(7)
    texts = [" ".join(prose(draw, 60)) for _ in range(300)]
    junk = [" ".join(w + draw.choice(["###", "$$$", "&&&"]) for w in prose(draw, 60)) for _ in range(40)]
    refrains = []
    for _ in range(4):
        lines = [" ".join(prose(draw, 12)) for _ in range(8)]
        refrains.append("\n".join([*lines, "la lo li", "la lo li", "la lo li", "la lo li", "la lo li"]))
    rows = list(enumerate(texts + junk + refrains))
    scored = {r["doc_id"]: r for r in quality_rules.score_quality(make_docs(rows)).collect()}
    assert all(scored[i]["quality"] > 0.9 for i in range(300))
    assert all(scored[i]["quality"] < 0.1 for i in range(300, 340))
    assert all(-1 in scored[i]["votes"] and scored[i]["quality"] > 0.5 for i in range(340, 344))


def test_empty_table_and_texts_without_words(make_docs):
    assert quality_rules.score_quality(make_docs([])).collect() == []
    rows = quality_rules.score_quality(make_docs([(1, None), (1, None), (2, " ")])).collect()
    assert len(rows) == 3 and all(set(r["votes"]) == {0} and 0 < r["quality"] < 1 for r in rows)
