"""Phrase mining, the filter audit and the quality classifier against brute force and held-out labels. All rows are made up for the tests."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm import collocations, filter_audit, phrase_trie, quality_classifier


def _phrases(rows, least, k):
    """(lang, rank, phrase, a, l, r, n, score) by plain counting."""
    counts = defaultdict(Counter)
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = [w for w in re.split("[ \t]+", piece) if w]
            for size in (1, 2, 3):
                counts["und" if lang is None else lang].update(zip(*[words[i:] for i in range(size)]))
    found = []
    for lang, c in counts.items():
        candidates = {p for p, a in c.items() if len(p) > 1 and a >= least}
        inside = {q for p in candidates if len(p) == 3 for q in (p[:2], p[1:]) if 100 * c[p] >= 50 * c[q]}
        scored = []
        for p in candidates - inside:
            score, cut = min((1_000_000 * c[p] ** 2 // (c[p[:i]] * c[p[i:]]), i) for i in range(1, len(p)))
            scored.append((" ".join(p), c[p], c[p[:cut]], c[p[cut:]], sum(n for q, n in c.items() if len(q) == 1), score))
        scored.sort(key=lambda x: (-x[5], -x[1], x[0].encode()))
        found += [(lang, i, *x) for i, x in enumerate(scored[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("most_entries", [1_000_000, 40])
def test_phrases_equal_plain_counts(spark, monkeypatch, most_entries):
    monkeypatch.setattr(phrase_trie, "MOST_ENTRIES", most_entries)
    monkeypatch.setattr(phrase_trie, "BURST", 5)
    monkeypatch.setattr(phrase_trie, "WINDOWS_AT_ONCE", 500)
    rng = np.random.default_rng(3)
    words = ["New", "new", "york", "city", "the", "of", "É", "é", "\U0001f600", "a b", "x-1"]
    ends = [" ", "  ", "\t", ". ", "\r\n", ",", " \x0b"]
    rows = [("".join(w + e for w, e in zip(rng.choice(words, 30), rng.choice(ends, 30, p=[0.6, 0.1, 0.1, 0.05, 0.05, 0.05, 0.05]))), ["en", "de", None][i % 3]) for i in range(150)]
    rows += [("New York City " * 200, "en"), ("new york city hall", "en"), (None, "en"), ("", None), ("...", "fr"), ("alone", "fr")]
    docs = spark.createDataFrame(rows, "text string, lang string").withColumn("n", F.lit("clash")).withColumn("code", F.lit(1))
    found = collocations.top_phrases(collocations.mine_phrases(docs), 25).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    assert sorted(map(tuple, found.collect())) == _phrases(rows, 10, 25)
    assert collocations.mine_phrases(docs.limit(0)).count() == 0


def test_phrase_scores_stay_exact_beyond_64_bits(spark):
    row = spark.range(1).select(*[F.lit(x).cast("long").alias(c) for c, x in (("a", 2**42 - 1), ("l", 2**42), ("r", 2**42 + 5))])
    score = row.select(collocations._exact_score(F.col("a"), F.col("l"), F.col("r"))).first()[0]
    assert score == 1_000_000 * (2**42 - 1) ** 2 // (2**42 * (2**42 + 5))


def _failures(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    checks = [
        len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), bool(re.search(r"[#$%&*|]", text)),
    ]
    return {c for c, fails in zip("ABCD", checks) if fails}


def test_audit_equals_running_every_order(spark):
    long = " ".join(f"word{i}" for i in range(200))
    texts = [long, long, long + " #", "A B C", None, "", "a a a", "a a a", "a b\x0bc", "É" * 9, long.upper(), long.upper() + "\n|", "x " * 300, long]
    rows = [(i, t, ["en", None, ""][i % 3] if i % 4 else "de") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("quality", F.lit(1)).withColumn("failed", F.lit("clash"))
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 20, 1) if i != 3] + [(2, None, None), (None, 1, 1)]
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.audit_orders(filter_audit.document_failures(docs, marks)).collect()}
    failed = [_failures(t or "") | ({"E"} if (t or "") in [x or "" for x in texts[:i]] else set()) for i, t in enumerate(texts)]
    quality, toxic = ({i for i, *marks in labels if marks[at] == 1} for at in (0, 1))
    want, shapley = {}, Counter()
    for part in {lang or "" for _, _, lang in rows}:
        own = [i for i, _, lang in rows if (lang or "") == part]
        for order in permutations("ABCDE"):
            alive = own
            for step, c in enumerate(order, 1):
                gone = [i for i in alive if c in failed[i]]
                alive = [i for i in alive if c not in failed[i]]
                shapley[part, c] += len(gone)
                redundant = sum(c in failed[i] for i in own) - len(gone)
                want[part, "".join(order), step] = (len(alive), len(gone), redundant, sum(failed[i] == {c} for i in own), len(quality & {*gone}), len(toxic & {*gone}))
    assert found == {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in want.items()}
    assert filter_audit.audit_orders(filter_audit.document_failures(docs.limit(0), marks)).count() == 0


def test_rows_with_one_id_are_no_copies_of_each_other(spark):
    docs = spark.createDataFrame([(1, "a", "en"), (1, "a", "en"), (2, "a", "en"), (None, "a", "en"), (None, "b", "en")], "doc_id long, text string, lang string")
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    failed = {r.failed: r.docs for r in filter_audit.document_failures(docs, marks).collect()}
    assert failed == {1: 3, 17: 2}


def test_quality_learns_from_text_statistics(spark):
    rng = np.random.default_rng(1)
    words = [f"w{i}" for i in range(500)]

    def text(i):
        good = " ".join(rng.choice(words, rng.integers(30, 90))) + "."
        return good if i % 3 else ["spam " * 40, good.upper().replace(" ", "!! "), good.replace(" ", " | ")][i // 3 % 3]

    rows = [(i, text(i)) for i in range(900)] + [(1000, None), (1001, ""), (None, "one"), (5, "repeated id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("label", F.lit("clash")).withColumn("quality", F.lit("clash"))
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(900)] + [(1000, None), (None, 1)], "doc_id long, quality int")
    trees = quality_classifier.train_quality(docs, labels)
    scored = quality_classifier.score_documents(docs, trees).withColumn("held_out", quality_classifier.held_out(F.col("doc_id"))).collect()
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 for r in scored)
    unseen = [r for r in scored if r.held_out and r.doc_id is not None and r.doc_id < 900 and r.doc_id != 5]
    right = sum((r.score >= quality_classifier.THRESHOLD) == (r.doc_id % 3 > 0) for r in unseen)
    assert len(unseen) > 100 and right > 0.95 * len(unseen)
    untaught = quality_classifier.train_quality(docs, labels.limit(0))
    assert {r.score for r in quality_classifier.score_documents(docs, untaught).collect()} == {0.5}
    assert quality_classifier.score_documents(docs.limit(0), trees).count() == 0


def test_a_tree_walk_equals_a_plain_one():
    rng = np.random.default_rng(2)
    statistics = rng.normal(size=(400, 3)).round(1)
    trees = quality_classifier.learn(statistics, (statistics[:, 0] * statistics[:, 1] > 0).astype(int))
    for row, score in zip(statistics[:50], trees.score(statistics)):
        total = 0.0
        for feature, threshold, leaf in zip(trees.feature, trees.threshold, trees.leaf):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
            total += leaf[node - len(feature)]
        assert score == pytest.approx(1 / (1 + np.exp(-total)))
    assert np.mean((trees.score(statistics) > 0.5) == (statistics[:, 0] * statistics[:, 1] > 0)) > 0.9
    assert quality_classifier.text_statistics(pa.array([], pa.string())).shape[0] == 0
