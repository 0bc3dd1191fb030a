"""Line-first cleaning of documents: judge every line, drop the bad ones, then judge what is left.

A line fails when it is mostly symbols or exclamation marks (punctuation), a row of
links or table cells (navigation), or a stock phrase of web pages (boilerplate). A document is
rejected when failed lines hold too much of its text, when it is too short, or
when most of its words lie in passages that it repeats.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED = 0.5
MIN_TEXT_LEFT = 0.5

# A line fails when its symbols and marks outnumber these shares of its words.
MAX_SYMBOLS_PER_WORD = 0.5
MAX_SHOUTS_PER_WORD = 0.5
# Between two cells of a navigation bar or table.
NAVIGATION_MARKS = "|»›·•"
MIN_NAVIGATION_MARKS = 3
MIN_NAVIGATION_MARKS_PER_WORD = 0.1
# Stock phrases of web pages, for short lines.
BOILERPLATE = [
    "all rights reserved", "cookie policy", "cookies to", "uses cookies", "privacy policy", "terms of use", "terms of service", "subscribe to our",
    "sign up for our", "click here", "enable javascript", "share this", "share on", "follow us", "skip to content", "skip to main content", "back to top",
]
BOILERPLATE_WORDS = 25


def _count(text: Column, pattern: str) -> Column:
    """Number of characters of ``text`` that the character class ``pattern`` takes."""
    return F.length(F.regexp_replace(text, "[^" + pattern + "]+", "")).cast("long")


def _words(text: Column) -> Column:
    return F.filter(F.split(text, SPACES), lambda w: w != "")


def _marks(line: Column, marks: str) -> Column:
    """Number of characters in ``line`` that are one of ``marks``, by plain replacement, which is quicker than a pattern on short lines."""
    rest = line
    for mark in marks:
        rest = F.replace(rest, F.lit(mark), F.lit(""))
    return F.length(line) - F.length(rest)


def _navigation(line: Column, n_words: Column) -> Column:
    """True for a row of links or cells. Angle quotation marks count only where they come without a partner."""
    angles = [F.greatest(_marks(line, right) - _marks(line, left), F.lit(0)) for left, right in ("«»", "‹›")]
    marks = _marks(line, "|·•") + angles[0] + angles[1]
    enough = (marks >= MIN_NAVIGATION_MARKS) & (marks >= n_words * MIN_NAVIGATION_MARKS_PER_WORD)
    return (_marks(line, NAVIGATION_MARKS) >= MIN_NAVIGATION_MARKS) & enough  # the first test is quick and settles most lines


def line_fails(line: Column) -> Column:
    """True for a line that is markup noise, navigation or boilerplate rather than prose."""
    n_words = _marks(line, " ") + 1
    lowered = F.lower(line)
    stock = reduce(lambda found, phrase: found | F.contains(lowered, F.lit(phrase)), BOILERPLATE, F.lit(False))
    whole_words = lowered.rlike(r"\b(" + "|".join(BOILERPLATE) + r")\b")  # "share one" is no stock phrase
    return (
        (_marks(line, "#*$%&<>") > n_words * MAX_SYMBOLS_PER_WORD)
        | (_marks(line, "!") > n_words * MAX_SHOUTS_PER_WORD)
        | _navigation(line, n_words)
        | ((n_words <= BOILERPLATE_WORDS) & stock & whole_words)
    )


def _repeated_words(words: Column, triples: Column) -> Column:
    """Words in 3-word windows that occur twice or more: sort windows by hash, keep equal neighbours, join their spans."""
    starts = F.sort_array(
        F.transform(
            F.filter(
                triples,
                lambda t, i: F.coalesce(t["hash"] == F.get(triples, i - 1)["hash"], F.lit(False))
                | F.coalesce(t["hash"] == F.get(triples, i + 1)["hash"], F.lit(False)),
            ),
            lambda t: t["at"],
        )
    )
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda s, at: F.struct((s["n"] + F.least(F.lit(3), at - s["last"])).alias("n"), at.alias("last")),
    )
    return covered["n"].cast("long")


def _judged(docs: DataFrame) -> DataFrame:
    """(document, quality) for every row: all its columns as they are, and what :func:`judge_documents` adds."""
    docs = docs.select(F.struct("*").alias("document"), "text")

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words, lines, triples = F.col("_q.words"), F.col("_q.lines"), F.col("_triples")
    n_words = F.size(words)
    windows = F.when(n_words >= 3, F.sequence(F.lit(0), n_words - 3)).otherwise(F.array().cast("array<int>"))
    hashes = F.transform(windows, lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    placed = F.sort_array(F.transform("_hashes", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    all_differ = F.size(F.array_distinct("_hashes")) == F.size("_hashes")
    with_words = F.filter(lines, lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    good = F.filter(lines, lambda line: ~line_fails(line))
    measured = (
        docs.withColumn("_q", F.struct(_words(text).alias("words"), F.split(text, "\n").alias("lines")))
        .withColumn("_hashes", hashes)
        .withColumn("_triples", F.when(~all_differ, placed).otherwise(F.array().cast("array<struct<hash:bigint,at:int>>")))
        .withColumn("_full", with_words)
        .withColumn("_cleaned", F.array_join(good, "\n"))
    )
    n_repeat = _repeated_words(words, triples)
    base = F.struct(
        F.col("_cleaned").alias("cleaned"),
        n_words.cast("long").alias("n_words"),
        F.length(F.regexp_replace(text, SPACES, "")).cast("long").alias("word_chars"),
        _count(text, SYMBOLS).alias("n_symbols"),
        (F.size("_full") - F.size(F.array_distinct("_full"))).cast("long").alias("n_dup_lines"),
        n_repeat.alias("n_repeat_words"),
    )
    b = F.col("_base")
    failed = (b["n_words"] < MIN_WORDS) | (b["n_repeat_words"] > MAX_REPEATED * b["n_words"])
    left = F.length(b["cleaned"]) >= MIN_TEXT_LEFT * F.length(text)
    # The generator keeps a later filter on the verdict from being merged into, and repeated over, these steps.
    return (
        measured.withColumn("_base", base)
        .withColumn("quality", F.explode(F.array(b.withField("base_failed", failed).withField("kept", ~failed & left))))
        .select("document", "quality")
    )


def judge_documents(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with one added struct column ``quality``.

    Its fields: ``cleaned`` (the text without failed lines), ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an
    earlier line), ``n_repeat_words`` (words in repeated 3-word windows), ``base_failed``
    (too short or mostly repeated) and ``kept``. A null text counts as empty and is rejected. An input column
    called ``quality`` is replaced; all others pass through.
    """
    judged = _judged(docs)
    return judged.select(*[F.col("document").getField(c).alias(c) for c in docs.columns if c != "quality"], "quality")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The accepted rows of ``docs``, their texts without the failed lines; the columns stay the same."""
    kept = _judged(docs).filter("quality.kept")
    return kept.select(F.col("document").withField("text", F.col("quality.cleaned")).alias("document")).select("document.*")
