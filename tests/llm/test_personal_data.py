"""Personal data: plain patterns against a brute-force search, disguises and masking.

All names, numbers and addresses are made up for these tests.
"""

from __future__ import annotations

import hashlib
import re
import time

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from txrisk.llm import personal_data as pd

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def brute(text):
    checks = {
        "email": lambda m: True,
        "ip": lambda m: all(int(p) <= 255 for p in m.split(".")),
        "card": lambda m: 14 <= len(re.sub(r"\D", "", m)) <= 19 and pd.luhn(re.sub(r"\D", "", m)),
        "phone": lambda m: 10 <= len(re.sub(r"\D", "", m)) <= 15,
    }
    return sorted((*m.span(), k) for k, p in PATTERNS.items() for m in re.finditer(p, text) if checks[k](m[0]))


@settings(max_examples=400, deadline=None)
@given(st.text(st.sampled_from("ab1204@@..+- _()é"), max_size=50))
def test_plain_spans_match_patterns(text):
    assert sorted(pd.plain_spans(text)) == brute(text)


def test_luhn():
    assert pd.luhn("4539578763621486") and not pd.luhn("4539578763621487")


@pytest.mark.parametrize(
    ("text", "kind", "found"),
    [
        ("write to jo.doe (at) mail [dot] example (dot) com today", "email", "jo.doe (at) mail [dot] example (dot) com"),
        ("jo at mail dot example dot com.", "email", "jo at mail dot example dot com"),
        ("jo at example dot se", "email", "jo at example dot se"),
        ("jo at example dot co dot nz, please", "email", "jo at example dot co dot nz"),
        ("jo at example dot online", "email", "jo at example dot online"),
        ("jo[at]example.com", "email", "jo[at]example.com"),
        ("jо@еxample.com", "email", "jо@еxample.com"),
        ("x ｊｏ＠example．com y", "email", "ｊｏ＠example．com"),
        ("jo@exa​mple.com", "email", "jo@exa​mple.com"),
        ("ring +1 five five five 0 one two three four five six now", "phone", "+1 five five five 0 one two three four five six"),
        ("host one nine two dot one six eight dot zero dot one up", "ip", "one nine two dot one six eight dot zero dot one"),
        ("٤539 5787 6362 1486", "card", "٤539 5787 6362 1486"),
        ("look at the dot on the map at noon, one two or three", None, None),
        ("meet at example.com at five", None, None),
    ],
)
def test_disguises_map_back_to_source(text, kind, found):
    assert pc.match_substring_regex(pa.array([text]), pd.SUSPECT)[0].as_py() or not kind
    hidden = [s for s in pd.spans_of(text) if not s["plain"]]
    assert [(s["kind"], text[s["start"] : s["end"]]) for s in hidden] == ([(kind, found)] if kind else [])


@pytest.mark.parametrize("text", ["jоhn@mail.example", "jo (dot) doe@mail.example", "jo@mail.example (dot) com"])
def test_partly_disguised_identifiers_are_masked_whole(text):
    spans = pd.spans_of(f"to {text} now")
    assert (3, 3 + len(text), False) in [(s["start"], s["end"], s["plain"]) for s in spans]
    assert pd.masked(f"to {text} now", spans) == "to <EMAIL> now"


def test_table(make_docs):
    rows = [(1, "a@b.de +1 (555) 010-2000"), (2, None), (3, ""), (4, "a@b.de"), (4, "a@b.de"), (5, "x" * 200_000)]
    docs = make_docs(rows).selectExpr("*", "1 as spans", "'x' as kind")
    got = pd.find_personal_data(docs, mask=True).collect()
    assert sorted((r.doc_id, r.text or "", len(r.spans)) for r in got)[:3] == [(1, "<EMAIL> <PHONE>", 2), (2, "", 0), (3, "", 0)]
    assert [r.text for r in got if r.doc_id == 4] == ["<EMAIL>"] * 2 and all(r.kind == "x" for r in got)
    assert pd.find_personal_data(make_docs([])).collect() == []


def test_document_digest(spark, make_docs, tmp_path):
    text = "10.0.0.1 jo (at) example (dot) com a@b.de"
    make_docs([(1, text), (2, None)]).write.parquet(str(tmp_path / "documents.parquet"))
    one, two = sorted(pd.document_personal_data(spark, str(tmp_path)).collect())
    assert (one.n_email, one.n_ip, one.n_card, one.n_phone) == (1, 1, 0, 0)
    assert one.base_sha256 == hashlib.sha256(b"ip:0:8,email:35:41").hexdigest()
    assert one.spans == "ip:0:8,email:9:34,email:35:41" and two.spans == ""


@pytest.mark.parametrize("text", ["jo [at] example [dot] com" + " " * 300_000, " " * 300_000 + "x", "[ " * 150_000, "one " * 80_000, " at a dot" * 30_000])
def test_long_runs_take_linear_time(text):
    """Made-up texts that repeat the start of a disguise."""
    started = time.monotonic()
    pd.spans_of(text)
    assert time.monotonic() - started < 20
