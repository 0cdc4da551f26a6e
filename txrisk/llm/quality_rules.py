"""Document quality by weak supervision: rules vote, expectation-maximisation weighs them.

Each rule votes that a text is good (1) or bad (-1), or abstains (0), by its own measure alone.  How
often each rule recognises good and bad texts, and the share of good texts, are estimated from how
the votes agree over the whole table, without labels.  The posterior probability of good quality
then replaces a fixed cut on any single rule: a bad vote that other rules seldom confirm may be
outvoted, and one that they confirm is not.

Everything runs as built-in DataFrame functions.  The estimation works on the counts of distinct
vote patterns (at most 3 to the number of rules), in one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.session import checkpointed

BLANK = r"[ \t\n\x0B\f\r]"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 5
#: The share that each rule looks at, up to which it votes good, and from which it votes bad.  Most
#: kinds of bad text raise several of them, so that the votes can confirm each other.
SHARES = {
    "symbols": ("try_divide(n_symbols, n_words)", 0.05, 0.25),
    "other_characters": ("1 - try_divide(n_readable, word_chars)", 0.06, 0.11),
    "repeated_lines": ("try_divide(n_dup_lines, n_lines)", 0.05, 0.3),
    "repeated_words": ("try_divide(n_repeat_words, n_words)", 0.05, 0.25),
    "echoes": ("try_divide(n_echoes, n_words)", 0.03, 0.15),
    "capitals": ("try_divide(n_capitals, n_letters)", 0.15, 0.35),
    "stacked_marks": ("try_divide(n_stacked_marks, n_words)", 0.02, 0.15),
    "odd_word_length": ("abs(try_divide(word_chars, n_words) - 6.5)", 3.5, 6.0),
}
#: What is believed before the votes are counted: rules seldom blame a good text and see about a third
#: of the bad ones; most texts are good.  Each belief about a rule counts as much as a hundredth of all
#: texts, so the votes soon overrule it.
GOOD_SEEN, BAD_SEEN, GOOD_SHARE = 0.99, 0.3, 0.9
BELIEF = 0.01


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, although ``body`` uses it inside lambdas."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_window_words(words: Column) -> Column:
    """Number of words inside windows of five words that the array holds twice or more."""

    def covered(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def positions(ranked: Column) -> Column:
            hash_at = lambda i: F.get(ranked, i)["h"]
            twice = F.filter(ranked, lambda p, i: (p["h"] == hash_at(i - 1)) | (p["h"] == hash_at(i + 1)))
            return F.sort_array(F.transform(twice, lambda p: p["i"]))

        def words_under(at: Column) -> Column:
            step = F.transform(at, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW))))
            return F.aggregate(step, F.lit(0).cast("long"), lambda a, b: a + b)

        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
            bind(bind(pairs, positions), words_under)
        )

    starts = lambda w: F.sequence(F.lit(1), F.size(w) - WINDOW + 1)
    hashes = lambda w: F.transform(starts(w), lambda i: F.xxhash64(F.slice(w, i, F.lit(WINDOW))))
    return bind(words, lambda w: F.when(F.size(w) <= WINDOW, F.lit(0).cast("long")).otherwise(bind(hashes(w), covered)))


def measures(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts per document over its whole text (null: no words), as bigint:

    ``n_words`` (runs without ASCII white space), ``word_chars`` (code points in words),
    ``n_symbols`` (characters of ``#*$%&|<>``), ``n_lines`` (lines with a word), ``n_dup_lines``
    (such lines equal to an earlier line), ``n_repeat_words`` (words in 5-word windows found twice
    or more), ``n_echoes`` (words equal to the one before), ``n_letters``, ``n_readable`` (letters
    with their marks, and digits), ``n_capitals`` and ``n_stacked_marks`` (runs of ``!`` or ``?``).
    """
    text = F.coalesce(F.col(text_column), F.lit(""))

    def count(words: Column) -> Column:
        lines = F.filter(F.split(F.col("t"), "\n"), lambda line: line.rlike(r"[^ \t\n\x0B\f\r]"))
        return F.struct(
            F.size(words).alias("n_words"),
            F.length(F.array_join(words, "")).alias("word_chars"),
            F.regexp_count("t", F.lit(SYMBOLS)).alias("n_symbols"),
            bind(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup"))).alias("line"),
            repeated_window_words(words).alias("n_repeat_words"),
            F.size(F.filter(words, lambda w, i: w == F.get(words, i - 1))).alias("n_echoes"),
            F.regexp_count("t", F.lit(r"\p{Lu}")).alias("n_capitals"),
            F.regexp_count("t", F.lit(r"\p{L}")).alias("n_letters"),
            F.regexp_count("t", F.lit(r"[\p{L}\p{M}\p{N}]")).alias("n_readable"),
            F.regexp_count("t", F.lit(r"[!?]{2,}")).alias("n_stacked_marks"),
        )

    words = F.array_remove(F.split("t", f"{BLANK}+"), "")
    counted = docs.select(F.col(id_column).alias("doc_id"), text.alias("t")).select("doc_id", bind(words, count).alias("m"))
    names = ("n_words", "word_chars", "n_symbols", "n_repeat_words", "n_echoes", "n_capitals", "n_letters", "n_readable", "n_stacked_marks")
    return counted.select(
        "doc_id",
        *(F.col(f"m.{c}").cast("long").alias(c) for c in names),
        F.col("m.line.n").cast("long").alias("n_lines"),
        F.col("m.line.dup").cast("long").alias("n_dup_lines"),
    )


def votes() -> Column:
    """Array of the rules' votes.  A rule abstains between its two limits and where its share is
    undefined, so a text without words gets no vote."""
    return F.array(*(
        F.when(F.expr(f"{share} <= {good}"), 1).when(F.expr(f"{share} >= {bad}"), -1).otherwise(0)
        for share, good, bad in SHARES.values()))


def posterior(pattern: Column, model: Column) -> Column:
    """Probability of good quality given the votes; abstentions say nothing."""

    def weigh(vote: Column, i: Column) -> Column:
        rule = F.get(model["rules"], i)
        return (F.when(vote == 1, F.log(rule["good_seen"] / (1 - rule["bad_seen"])))
                .when(vote == -1, F.log((1 - rule["good_seen"]) / rule["bad_seen"])).otherwise(0.0))

    odds = F.log(model["good_share"] / (1 - model["good_share"]))
    return 1 / (1 + F.exp(-F.aggregate(F.transform(pattern, weigh), odds, lambda a, b: a + b)))


def estimate(patterns: DataFrame, rules: int = len(SHARES), steps: int = 40) -> DataFrame:
    """One row ``model`` by expectation-maximisation over ``patterns`` (``votes`` and their count
    ``n``): ``good_share``, the share of good texts, and for each of the ``rules`` how often its votes
    are right about good texts (``good_seen``) and about bad ones (``bad_seen``).

    Without any pattern, the model is what is believed beforehand.
    """

    def packed(seen: list[tuple[Column, Column]], share: Column) -> Column:
        rows = [F.struct(good.alias("good_seen"), bad.alias("bad_seen")) for good, bad in seen]
        return F.struct(F.array(*rows).alias("rules"), share.alias("good_share"))

    def step(model: Column, _: Column) -> Column:
        weighed = F.transform("patterns", lambda p: F.struct(
            p["votes"].alias("votes"), p["n"].alias("n"), (p["n"] * posterior(p["votes"], model)).alias("good")))

        def update(rows: Column) -> Column:
            total = lambda value: F.aggregate(F.transform(rows, value), F.lit(0.0), lambda a, b: a + b)
            texts = total(lambda r: r["n"].cast("double"))

            def rate(i: int, right: int, amount, seen: float) -> Column:
                """Share of right votes among those that rule ``i`` gave to texts of one kind."""
                vote = lambda r: F.get(r["votes"], F.lit(i))
                hits = total(lambda r: F.when(vote(r) == right, amount(r)).otherwise(0.0))
                given = total(lambda r: F.when(vote(r) != 0, amount(r)).otherwise(0.0))
                believed = BELIEF * texts + 2
                return (hits + believed * seen) / (given + believed)

            good, bad = lambda r: r["good"], lambda r: r["n"] - r["good"]
            seen = [(rate(i, 1, good, GOOD_SEEN), rate(i, -1, bad, BAD_SEEN)) for i in range(rules)]
            return packed(seen, (total(good) + 2 * GOOD_SHARE) / (texts + 2))

        return bind(weighed, update)

    gathered = patterns.agg(F.array_sort(F.collect_list(F.struct("votes", "n"))).alias("patterns"))
    start = packed([(F.lit(GOOD_SEEN), F.lit(BAD_SEEN))] * rules, F.lit(GOOD_SHARE))
    return gathered.select(F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, step).alias("model"))


def score_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``measures`` of every document with ``votes`` and ``quality``, the posterior probability
    that it is good.

    A null, empty or blank text has no votes, so its quality is the estimated share of good texts.
    Repeated rows and ids are scored one by one.  Other input columns are ignored.  An empty table
    gives an empty result.
    """
    voted = checkpointed(measures(docs, id_column, text_column).withColumn("votes", votes()))
    model = estimate(voted.groupBy("votes").agg(F.count("*").alias("n")))
    return voted.join(F.broadcast(model)).withColumn("quality", posterior(F.col("votes"), F.col("model"))).drop("model")


def document_quality(spark: SparkSession, folder: str, min_quality: float = 0.5) -> DataFrame:
    """Measures and verdict of every document.

    ``base_failed``: fewer than 10 words, or over a fifth of them in repeated windows.  ``kept``:
    the base rules hold and the probability of good quality is ``min_quality`` or more.
    """
    failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    return score_quality(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("quality") >= min_quality)).alias("kept"), "quality",
    )
