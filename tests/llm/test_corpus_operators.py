"""Vector search and near-duplicates against brute force. All rows are made up for the tests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from quarry.llm import near_duplicates, search
from quarry.llm.components import connected_components


def test_best_matches_equal_brute_force():
    rng = np.random.default_rng(5)
    for scale in (20, 2**40):  # the second is too large for 64-bit products
        data = rng.integers(-9, 9, (900, 6)) * scale
        data[100:400] = data[0]  # one very common vector
        own = np.arange(0, 900, 20)
        scores, places = search.best_matches(data[own], data, own, 15)
        for i, q in enumerate(own):
            exact = [sum(int(a) * int(b) for a, b in zip(data[q], row)) for row in data]
            want = sorted((j for j in range(900) if j != q), key=lambda j: (-exact[j], j))[:15]
            assert places[i].tolist() == want and [int(s) for s in scores[i]] == [exact[j] for j in want]


def test_search_with_odd_rows(spark):
    rows = [(0, [1, 2]), (20, [3, 4]), (20, [3, 4]), (5, None), (6, [None, 1]), (None, [1, 1]), (7, [1, 0]), (8, [2])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = search.top_matches(vectors, F.col("vec_id") % 20 == 0, 3).collect()
    assert sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == 0) == [(1, 20, 11), (2, 20, 11), (3, 8, 2)]
    assert len(found) == 9
    assert search.top_matches(vectors.limit(0), F.lit(True), 3).count() == 0


def _groups(texts):
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} if w else set())
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return [(i, len(s), label[i]) for i, s in enumerate(sets)]


def test_near_duplicates_equal_brute_force(spark):
    rng = np.random.default_rng(7)
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choice(words, 60))
    texts = [None, "", "  ", "one two", "ONE two", "one two three", "a b c d e"]
    for group in range(12):
        base = list(rng.choice(words, rng.integers(20, 200)))
        for copy in range(12):
            edited = list(base)
            for _ in range(copy // 2):
                edited[rng.integers(len(edited))] = "edit" + str(rng.integers(99))
            texts.append(" ".join(edited) + (" " + passage if group % 3 == 0 else ""))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("component", F.lit("clash"))
    found = near_duplicates.smallest_ids(near_duplicates.near_duplicate_groups(docs))
    want = _groups(texts)
    assert sorted(map(tuple, found.collect())) == want
    kept = near_duplicates.keep_one_of_each_group(docs.union(docs.filter("doc_id = 7")))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted({g for _, _, g in want})


def test_tree_pairs_lose_no_similar_pair():
    rng = np.random.default_rng(9)
    sets = [np.unique(rng.integers(0, 60, 40)).astype(np.uint64) for _ in range(80)]
    sizes, bits = np.array([len(s) for s in sets]), np.stack([near_duplicates.signature(s) for s in sets])
    components = np.arange(80) % 30
    found = {frozenset(p) for p in near_duplicates.tree_candidates(sizes, bits, components)[0].tolist()}
    for i in range(80):
        for j in range(i):
            both = len(np.intersect1d(sets[i], sets[j]))
            if components[i] != components[j] and 100 * both >= 75 * (sizes[i] + sizes[j] - both):
                assert frozenset((i, j)) in found


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100)], "a long, b long")
    found = dict(map(tuple, connected_components(links).collect()))
    assert len(found) == 63 and {found[i] for i in range(61)} == {0} and found[101] == 100
    assert connected_components(links.limit(0)).count() == 0
