"""Personal data in texts, including disguised forms, with spans in the original text.

Emails, IP addresses, card and phone numbers are first searched in the text as it is.  Disguised
ones are found after normalising: small transducers rewrite lookalike letters and digits, drop
invisible characters, and turn spelled digits and words like "(at)" and "dot" into the characters
they stand for.  Every character of the normalised text remembers the stretch of the source that
it came from, so what is found there is reported, and can be masked, at its place in the source.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm import columns

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Latin letters, each followed by Cyrillic and Greek letters that look like it.
LOOKALIKES = (
    "AАΑ BВΒ CС EЕΕ HНΗ IІΙ JЈ KКΚ MМΜ NΝ OОΟ PРΡ SЅ TТΤ XХΧ YΥ ZΖ "
    "aаα cс dԁ eе hһ iі jј oоο pрρ qԛ sѕ vν wԝ xхχ yу"
).split()
#: Soft hyphen, zero-width space, joiners and word joiner, byte-order mark.
INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
#: Digits from zero to nine in English, German, French and Spanish.
DIGIT_WORDS = (
    "zero one two three four five six seven eight nine "
    "null eins zwei drei vier fünf sechs sieben acht neun "
    "zéro un deux trois quatre cinq six sept huit neuf "
    "cero uno dos tres cuatro cinco seis siete ocho nueve"
).split()
AT, DOT = "at|arroba|arobase", "dot|punkt|point|punto"

TO_LATIN = {ord(c): group[0] for group in LOOKALIKES for c in group[1:]}
TO_LATIN |= {0xFF01 + i: chr(0x21 + i) for i in range(94)}  # full-width forms
TO_LATIN |= {zero + i: str(i) for zero in (0x660, 0x6F0, 0x966, 0x9E6) for i in range(10)}
DIGIT = "(?:" + "|".join(sorted(set(DIGIT_WORDS), key=len, reverse=True)) + r")\b"
#: Blanks before a match are taken from the start of their run only, so a long run is read once.
BLANKS, MAYBE_BLANKS = r"(?<!\s)\s++", r"(?:(?<!\s)\s++)?+"
OPEN, CLOSE = rf"{MAYBE_BLANKS}[\[({{<_-]\s*+", r"\s*+[\])}>_-]\s*+"
DISGUISED_DOT = rf"(?:{OPEN}(?:{DOT}){CLOSE}|{MAYBE_BLANKS}[\[({{]\s*+\.\s*+[\])}}]\s*+|{BLANKS}(?:{DOT})\s++|&#46;|&period;)"
#: Usual longer endings of host names, and all country codes.
TOP_LEVEL = "|".join((
    "com org net edu gov mil int info biz name pro aero coop museum jobs mobi travel tel cat asia "
    "post dev app blog shop store online site website tech cloud xyz top club email live news world "
    "agency company digital group health media network page services solutions space studio systems "
    "today work zone "
    "ac ad ae af ag ai al am ao aq ar as at au aw ax az ba bb bd be bf bg bh bi bj bm bn bo br bs bt "
    "bv bw by bz ca cc cd cf cg ch ci ck cl cm cn co cr cu cv cw cx cy cz de dj dk dm do dz ec ee eg "
    "er es et eu fi fj fk fm fo fr ga gb gd ge gf gg gh gi gl gm gn gp gq gr gs gt gu gw gy hk hm hn "
    "hr ht hu id ie il im in io iq ir is it je jm jo jp ke kg kh ki km kn kp kr kw ky kz la lb lc li "
    "lk lr ls lt lu lv ly ma mc md me mg mh mk ml mm mn mo mp mq mr ms mt mu mv mw mx my mz na nc ne "
    "nf ng ni nl no np nr nu nz om pa pe pf pg ph pk pl pm pn pr ps pt pw py qa re ro rs ru rw sa sb "
    "sc sd se sg sh si sj sk sl sm sn so sr ss st su sv sx sy sz tc td tf tg th tj tk tl tm tn to tr "
    "tt tv tw tz ua ug uk us uy uz va vc ve vg vi vn vu wf ws ye yt za zm zw"
).split())
HOST = rf"(?:[a-z0-9-]+{DISGUISED_DOT})+(?:{TOP_LEVEL})\b"
#: Each rewrites what it matches; a bare "at" counts only before a host with disguised dots that
#: ends in a top-level domain.
TRANSDUCERS = re.compile(
    rf"(?P<at>{OPEN}(?:{AT}){CLOSE}|{MAYBE_BLANKS}[\[({{]\s*+@\s*+[\])}}]\s*+|&#64;|&commat;|{BLANKS}(?:{AT})\s++(?={HOST}))"
    rf"|(?P<dot>{DISGUISED_DOT})"
    rf"|(?P<digits>\b{DIGIT}(?:[\s,-]+(?:{DIGIT}|[0-9]\b))+|\b{DIGIT}(?={DISGUISED_DOT})|(?<=\b(?:dot)\s){DIGIT})"
    rf"|(?P<plus>\bplus\s+(?=[0-9]|{DIGIT}))"
    rf"|(?P<nothing>[{INVISIBLE}])",
    re.IGNORECASE,
)
ONE_DIGIT = re.compile(rf"{DIGIT}|[0-9]", re.IGNORECASE)
#: What a text must have for any of it to matter, as a pattern for Arrow's linear-time search.
SUSPECT = (
    rf"(?i)[\[({{<_-]\s*(?:{AT}|@|{DOT}|\.)\s*[\])}}>_-]|&#64;|&commat;|&#46;|&period;|\s(?:{DOT})\s"
    rf"|\b{DIGIT}[\s,-]+(?:{DIGIT}|[0-9]\b)|\bplus\s+[0-9]|[{''.join(map(chr, TO_LATIN))}{INVISIBLE}]"
)


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of a card number."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def plain_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the identifiers that are written plainly, leftmost first per kind.

    A match that fails its check (parts of an address over 255, 14 to 19 digits with a check digit
    for cards, 10 to 15 digits for phones) is dropped, and the search goes on after it.
    """
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at + 1)
        start = at
        while domain and start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < at:
            done = domain.end()
            found.append((start, done, "email"))
        at = text.find("@", at + 1)
    found += [(*m.span(), "ip") for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := digits_of(m[0])) <= 19 and luhn(digits):
            found.append((*m.span(), "card"))
    if "+" in text:
        found += [(*m.span(), "phone") for m in PHONE.finditer(text) if 10 <= len(digits_of(m[0])) <= 15]
    return found


def normalised(text: str) -> tuple[str, list[int], list[int]]:
    """The text without disguises, and the source start and end of each of its characters."""
    latin, out, starts, ends, done = text.translate(TO_LATIN), [], [], [], 0

    def put(new: str, start: int, end: int) -> None:
        out.append(new)
        starts.append(start)
        ends.append(end)

    for m in [*TRANSDUCERS.finditer(latin), None]:
        start, end = m.span() if m else (len(latin), len(latin))
        out.extend(latin[done:start])
        starts.extend(range(done, start))
        ends.extend(range(done + 1, start + 1))
        done = end
        if m and m.lastgroup == "digits":
            for d in ONE_DIGIT.finditer(m[0]):
                word = d[0].lower()
                put(word if word.isdigit() else str(DIGIT_WORDS.index(word) % 10), start + d.start(), start + d.end())
        elif m and m.lastgroup != "nothing":
            put({"at": "@", "dot": ".", "plus": "+"}[m.lastgroup], start, end)
    return "".join(out), starts, ends


def hidden_spans(text: str, plain: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Spans in ``text`` of identifiers that show only in its normalised form.

    One that lies within a plain identifier of its kind adds nothing and is left out.
    """
    new, starts, ends = normalised(text)
    found = [(starts[s], ends[e - 1], kind) for s, e, kind in plain_spans(new)] if new != text else []
    return [x for x in found if not any(k == x[2] and s <= x[0] and x[1] <= e for s, e, k in plain)]


SPANS = "array<struct<kind:string,start:int,end:int,plain:boolean>>"


def spans_of(text: str | None, suspect: bool = True) -> list[dict]:
    """All identifiers of a text by start, then kind; disguised ones only if it is ``suspect``."""
    if not text:
        return []
    plain = plain_spans(text)
    hidden = hidden_spans(text, plain) if suspect else []
    spans = [(s, KINDS.index(k), e, True) for s, e, k in plain] + [(s, KINDS.index(k), e, False) for s, e, k in hidden]
    return [{"kind": KINDS[k], "start": s, "end": e, "plain": p} for s, k, e, p in sorted(spans)]


def masked(text: str, spans: list[dict]) -> str:
    """The text with each identifier replaced by its kind, as in ``<EMAIL>``; where two overlap,
    the whole stretch is replaced once."""
    parts, done = [], 0
    for span in spans:
        if span["start"] >= done:
            parts += [text[done : span["start"]], f"<{span['kind'].upper()}>"]
        done = max(done, span["end"])
    return "".join([*parts, text[done:]])


def find_personal_data(docs: DataFrame, mask: bool = False) -> DataFrame:
    """``docs`` with ``spans``: kind, start, end (code points, end exclusive) and whether it is
    written plainly.

    Whole texts are searched; a null text has no spans.  With ``mask``, identifiers in ``text`` are
    replaced by their kinds.  An input column named ``spans`` is replaced.
    """
    docs = docs.drop("spans")
    kept = docs.select(F.col("text").alias("__text"), F.struct(*[docs[c] for c in docs.columns if c != "text"]).alias("__row"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("plain", pa.bool_())]))
        for batch in batches:
            for part in columns.slices(batch, "__text"):
                texts = part.column("__text").to_pylist()
                suspect = pc.match_substring_regex(part.column("__text"), SUSPECT).to_pylist()
                spans = [spans_of(t, s) for t, s in zip(texts, suspect, strict=True)]
                if mask:
                    texts = [masked(t, s) if s else t for t, s in zip(texts, spans, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(texts, pa.string()) if mask else part.column("__text"), part.column("__row"), pa.array(spans, kind)],
                    names=["__text", "__row", "spans"],
                )

    row = kept.schema["__row"].dataType.simpleString()
    found = kept.mapInArrow(search, f"__text string, __row {row}, spans {SPANS}")
    return found.select(*[F.col("__text").alias("text") if c == "text" else F.col(f"__row.`{c}`") for c in docs.columns], "spans")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and a digest of what is written plainly, and the
    list of all spans, disguised ones included."""
    docs = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    plain = F.filter("spans", lambda s: s["plain"])
    count = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return docs.select(
        "doc_id",
        *(count(k).alias(f"n_{k}") for k in KINDS),
        F.sha2(listed(plain), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
