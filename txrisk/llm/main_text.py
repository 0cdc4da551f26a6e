"""Main text of web pages.

Markup decides first: scripts, forms, menus, page headers and footers, sidebars, notices, adverts
and reader comments go, by element or by the words in their class, id and role.  If the page marks
its article (``article``, ``main`` or a main role), that is the main text, and repeats of it on
other pages of the host do no harm.

Pages without such a mark are compared with the other pages of their host: a run of words that also
occurs on another page is boilerplate, and only the unique runs stay.  Repeated runs are found by
window names over all pages at once, so a host with a third of all pages is no special case.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm import columns

WINDOW = 8
RAW = "script|style|noscript|template|iframe|object|svg|math|title|textarea|select|button|canvas|audio|video"
#: A quote opens a value only after "=".  A tag that never ends takes the rest of the page, as in a browser.
ATTRIBUTES = r"(?:=\s*+\"[^\"]*+\"|=\s*+'[^']*+'|[^>])*+"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})\b{ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][a-z0-9:-]*)({ATTRIBUTES})(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
#: What a page has if it marks its main text.
MARKED = r"(?i)<(article|main)[\s/>]|\brole\s*=\s*[\"']?main\b"
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter nobr q ruby rt rp s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
SELF_CLOSING = frozenset("p li dt dd td th tr option".split())
CHROME = frozenset("nav footer aside form menu dialog head".split())
ATTRIBUTE = re.compile(r"(class|id|role|aria-label|hidden)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.IGNORECASE)
CHROME_WORDS = frozenset(
    "ad ads adbox adslot advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice "
    "alert popup modal overlay newsletter subscribe subscription signup paywall menu nav navbar navigation breadcrumb breadcrumbs pager pagination "
    "masthead topbar toolbar footer sidebar rail widget comment comments disqus replies respond reactions related recommended share sharing "
    "social tags byline search contentinfo complementary".split()
)


def is_chrome(tag: str, attributes: str) -> bool:
    """Whether an element holds something else than the page's main text."""
    if tag in CHROME:
        return True
    for name, *values in ATTRIBUTE.findall(attributes):
        words = re.split(r"[^a-z0-9]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", "".join(values)).lower())
        if name.lower() == "hidden" or (tag not in ("html", "body", "article", "main") or "comment" in words) and CHROME_WORDS.intersection(words):
            return True
    return False


def blocks_of(html: str) -> tuple[list[str], list[str]]:
    """Text blocks inside the page's marked article, and those outside it, in page order."""
    inside, outside, words = [], [], []
    marked: list[str] = []
    dropped, depth, done = "", 0, 0

    def close_block() -> None:
        text = " ".join(unescape("".join(words)).split())
        if text:
            (inside if marked else outside).append(text)
        words.clear()

    for m in TOKEN.finditer(html):
        if not dropped:
            words.append(html[done : m.start()])
        done = m.end()
        if not m[3]:
            continue
        closing, tag, attributes = bool(m[2]), m[3].lower(), m[4]
        if dropped:
            ends = dropped in SELF_CLOSING and tag not in INLINE and (tag != dropped or not closing)
            if tag == dropped and tag not in VOID:
                depth += -1 if closing or ends else 1
            if depth > 0 and not ends:
                continue
            dropped = ""
            if closing and tag not in ("article", "main"):
                continue
        if tag in INLINE:
            if tag == "br":
                words.append(" ")
            if closing or not is_chrome(tag, attributes) or tag in VOID:
                continue
        close_block()
        if closing:
            if tag in marked:
                del marked[len(marked) - 1 - marked[::-1].index(tag) :]
        elif tag not in VOID and is_chrome(tag, attributes) or tag == "header" and not marked:
            dropped, depth = tag, 1
        elif tag in ("article", "main") or re.search(r"\brole\s*=\s*[\"']?main\b", attributes, re.IGNORECASE):
            marked.append(tag)
    if not dropped:
        words.append(html[done:])
    close_block()
    return inside, outside


def _parsed(pages: DataFrame) -> DataFrame:
    """Each page's ``text`` (the marked article, or else all blocks) and its blocks."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in columns.slices(batch, "html"):
                found = [blocks_of(h or "") for h in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("page_id"), part.column("url"), part.column("host"),
                        pa.array(["\n\n".join(inside or outside) for inside, outside in found], pa.string()),
                        pa.array([outside for _, outside in found], pa.list_(pa.string())),
                    ],
                    names=["page_id", "url", "host", "text", "open"],
                )

    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    kept = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), host.alias("host"), "html")
    return kept.mapInArrow(parse, "page_id long, url string, host string, text string, open array<string>")


def window_names(host: str, words: list[str]) -> list[int]:
    """A name for every window of a block; a shorter block is one window."""
    return [
        xxhash.xxh64_intdigest("\0".join([host, *words[i : i + WINDOW]])) - (1 << 63) for i in range(max(1, len(words) - WINDOW + 1))
    ]


def unique_runs(host: str, blocks: list[str], repeated: set[int]) -> str:
    """The words of each block that no repeated window covers."""
    kept = []
    for words in map(str.split, blocks):
        gone = [False] * len(words)
        for i, name in enumerate(window_names(host, words)):
            if name in repeated:
                gone[i : i + WINDOW] = [True] * len(gone[i : i + WINDOW])
        kept.append(" ".join(w for w, g in zip(words, gone, strict=True) if not g))
    return "\n\n".join(filter(None, kept))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    Blocks are in page order, joined by two line breaks; white space inside a block is one blank,
    and character references are decoded.  A null or empty page has an empty text.  Pages without a
    marked article lose the word runs that another page of their host has too; repeats of the same
    ``page_id`` do not count as another page.  Other input columns are ignored.
    """
    marked = F.coalesce(F.col("html").rlike(MARKED), F.lit(True))
    bare = _parsed(pages.where(~marked)).select(F.coalesce("page_id", F.lit(-(2**63))).alias("key"), "page_id", "url", "host", "open")

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                names = sorted({n for block in row["open"] for n in window_names(row["host"], block.split())})
                yield pa.RecordBatch.from_arrays([pa.array([row["key"]] * len(names), pa.int64()), pa.array(names, pa.int64())], names=["key", "name"])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            texts = [unique_runs(r["host"], r["open"], set(r["names"] or ())) for r in rows]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    named = bare.select("key", "host", "open").mapInArrow(name, "key long, name long")
    shared = named.groupBy("name").agg(F.min("key").alias("a"), F.max("key").alias("b")).where("a != b").select("name")
    repeated = named.join(shared, "name").groupBy("key").agg(F.collect_set("name").alias("names"))
    unmarked = bare.join(repeated, "key", "left").select("page_id", "url", "host", "open", "names").mapInArrow(remove, "page_id long, url string, text string")
    texts = _parsed(pages.where(marked)).select("page_id", "url", "text").union(unmarked)
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
