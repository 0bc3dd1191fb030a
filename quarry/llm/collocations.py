"""Finds phrases whose words occur together far more often than apart, for each language.

Words are counted first, then pairs of frequent words, then triples made of frequent pairs, since a phrase is never more frequent
than its parts. Each task counts phrases in a trie that lets sorted runs go when it grows too large, and
the runs of all tasks are added up by phrase. What a score needs is then joined to each candidate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.bit_filter import bit_filter, passes
from quarry.llm.phrase_trie import PhraseTrie
from quarry.llm.words import LOWER, hashes_of, mix, portions, text_bytes, word_bounds
from quarry.session import saved, ship_package

LEAST_SEEN = 10
INSIDE_LONGER = 50  # per cent of a phrase's occurrences
SCALE = 1_000_000

_ENDS_PIECE = np.zeros(256, dtype=bool)
_ENDS_PIECE[[ord(c) for c in ".,;:!?\n\x0b\x0c\r"]] = True
_SEPARATES = _ENDS_PIECE.copy()
_SEPARATES[[ord(" "), ord("\t")]] = True
_WORDS = ["first", "second", "third"]


def word_codes(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(codes, pieces, rows, starts, ends) of all words in a batch of (text, lang_key).

    A code stands for a word of one language. Words of equal ``pieces`` have nothing but blanks between them.
    """
    raw, offsets = text_bytes(part["text"])
    starts, ends, first = word_bounds(raw, offsets, _SEPARATES)
    rows = np.repeat(np.arange(len(part)), np.diff(first))
    codes = mix(hashes_of(raw, starts, ends) ^ part["lang_key"].to_numpy().view(np.uint64)[rows])
    pieces = np.cumsum(_ENDS_PIECE[raw])[starts] + rows  # both only grow, so the sum changes whenever one of them does
    return codes.view(np.int64), pieces, rows, starts, ends


def word_counts(texts: DataFrame) -> DataFrame:
    """(code, lang, word, n) for every word of every language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in portions(batch["text"]):
                part = batch[rows]
                codes, _, row, starts, ends = word_codes(part)
                raw = LOWER[text_bytes(part["text"])[0]]
                distinct, at, n = np.unique(codes, return_index=True, return_counts=True)
                words = [raw[a:b].tobytes() for a, b in zip(starts[at].tolist(), ends[at].tolist())]
                columns = [pa.array(distinct), part["lang"].take(pa.array(row[at])), pa.array(words, pa.binary()).cast(pa.string()), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, ["code", "lang", "word", "n"])

    found = texts.mapInArrow(run, "code long, lang string, word string, n long")
    return found.groupBy("code", "lang", "word").agg(F.sum("n").alias("n"))


def pair_code(first, second):
    """One number for two neighbouring codes, from columns or arrays alike; it serves the filter only."""
    if isinstance(first, Column):
        return first.bitwiseXOR(F.shiftleft(second, 1).bitwiseOR(F.shiftrightunsigned(second, 63)))
    second = second.view(np.uint64)
    return first ^ (second << np.uint64(1) | second >> np.uint64(63)).view(np.int64)


def phrase_counts(texts: DataFrame, words: int, frequent: np.ndarray) -> DataFrame:
    """(first, second[, third], n): how often every phrase of so many words occurs.

    ``frequent`` is a filter that all words of a pair, or both pairs of a triple, must pass.
    """
    shared = texts.sparkSession.sparkContext.broadcast(frequent)
    names = _WORDS[:words]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def written(runs: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
            for found in runs:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in found], [*names, "n"])

        trie = PhraseTrie(words)
        for batch in batches:
            for rows in portions(batch["text"]):
                codes, pieces, *_ = word_codes(batch[rows])
                size = max(len(codes) - words + 1, 0)
                parts = codes if words == 2 else pair_code(codes[:-1], codes[1:])
                hit = passes(shared.value, parts)
                good = (pieces[:size] == pieces[len(pieces) - size :]) & hit[:size] & hit[1 : size + 1]
                yield from written(trie.add(np.stack([codes[i : size + i][good] for i in range(words)])))
        yield from written(trie.finish())

    found = texts.mapInArrow(run, ", ".join(f"{name} long" for name in [*names, "n"]))
    return found.groupBy(*names).agg(F.sum("n").alias("n"))


def _exact_score(together: Column, left: Column, right: Column) -> Column:
    """The whole part of SCALE * together^2 / (left * right), in decimals since the products can pass 64 bits."""
    wide = [c.cast("decimal(19,0)") for c in (together, left, right)]
    return F.call_function("div", wide[0] * wide[0] * F.lit(SCALE), wide[1] * wide[2])


def mine_phrases(docs: DataFrame, least: int = LEAST_SEEN, inside: int = INSIDE_LONGER) -> DataFrame:
    """(lang, phrase, a, l, r, n, score) for the phrases of two or three words in ``docs`` (text, lang).

    A-Z count as lower case. Words are separated by blanks, and no phrase reaches over a line end or one of ``.,;:!?``. A phrase must
    occur ``least`` times (``a``) in its language, which holds ``n`` words. Cut in two, its parts occur ``l`` and ``r``
    times; of a triple's two cuts the one with the lower score counts, the first if equal. A pair is left out if a triple that
    holds it has ``inside`` per cent of its occurrences. Null texts count as empty, a null language as
    'und', repeated rows count again, and other columns are not read.
    """
    ship_package(docs.sparkSession)
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    texts = docs.select(F.col("text").cast("string"), lang.alias("lang")).filter("text <> ''").withColumn("lang_key", F.xxhash64("lang"))
    every = saved(word_counts(texts), "words")
    clash = every.groupBy("code").agg(F.count(F.lit(1)).alias("words"), F.sum("n").alias("n")).filter(f"words > 1 and n >= {least}")
    if clash.head(1):
        raise ValueError("two words have the same 64-bit code, so their counts cannot be told apart")
    totals = every.groupBy("lang").agg(F.sum("n").alias("n"))
    words = saved(every.filter(F.col("n") >= least), "frequent-words")
    pairs = phrase_counts(texts, 2, bit_filter(words.select("code"))).filter(F.col("n") >= least)
    pairs = saved(pairs, "frequent-pairs")
    frequent = pairs.select(pair_code(F.col("first"), F.col("second")).alias("code"))
    triples = saved(phrase_counts(texts, 3, bit_filter(frequent)).filter(F.col("n") >= least), "frequent-triples")

    def known(name: str) -> DataFrame:
        return words.select(F.col("code").alias(name), F.col("word").alias(f"{name}_word"), F.col("n").alias(f"{name}_n"), F.col("lang").alias(f"{name}_lang"))

    holders = triples.select("first", "second", "n").union(triples.select("second", "third", "n"))
    longer = holders.groupBy("first", "second").agg(F.max("n").alias("longer"))
    free = pairs.join(longer, ["first", "second"], "left").filter(F.coalesce(F.col("longer") * 100 < F.col("n") * inside, F.lit(True)))
    two = free.join(known("first"), "first").join(known("second"), "second").select(
        F.col("first_lang").alias("lang"), F.concat_ws(" ", "first_word", "second_word").alias("phrase"), F.col("n").alias("a"),
        F.col("first_n").alias("l"), F.col("second_n").alias("r"), _exact_score(F.col("n"), F.col("first_n"), F.col("second_n")).alias("score"),
    )
    start = pairs.withColumnRenamed("n", "start_n")
    end = pairs.select(F.col("first").alias("second"), F.col("second").alias("third"), F.col("n").alias("end_n"))
    parts = triples.join(start, ["first", "second"]).join(end, ["second", "third"])
    for name in _WORDS:
        parts = parts.join(known(name), name)
    cuts = F.array(*[
        F.struct(_exact_score(F.col("n"), F.col(left), F.col(right)).alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r"))
        for k, (left, right) in enumerate([("first_n", "end_n"), ("start_n", "third_n")], 1)
    ])
    three = parts.withColumn("cut", F.array_min(cuts)).select(
        F.col("first_lang").alias("lang"), F.concat_ws(" ", *[f"{name}_word" for name in _WORDS]).alias("phrase"), F.col("n").alias("a"), "cut.l", "cut.r", "cut.score"
    )
    return two.unionByName(three).join(totals, "lang").select("lang", "phrase", "a", "l", "r", "n", "score")


def top_phrases(phrases: DataFrame, k: int) -> DataFrame:
    """The ``k`` phrases of each language with the highest scores, ties to the more frequent one and then by phrase; adds ``rank`` from 1."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return phrases.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
