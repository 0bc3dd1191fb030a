"""Scores how likely a document is of good quality, from statistics of its text.

Gradient-boosted trees learn from labelled documents. Every statistic is put into a few bins, so a split is found from sums
per bin instead of sorted rows. The trees are then laid out as arrays, one row per tree, in which all documents of a batch walk
down at once. Ids, languages, sources and labels never enter a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import hashes_of, mix, portions, text_bytes, word_bounds
from quarry.session import ship_package

MAX_TRAINING_ROWS = 20_000  # labelled rows; more are thinned out by a hash of their id
BINS = 64
DEPTH = 4
TREES = 80
RATE = 0.15
L2 = 1.0
LEAST_WEIGHT = 2.0  # sum of p * (1 - p) on each side of a split
THRESHOLD = 0.3

# Kinds of bytes whose shares are statistics.
_KINDS = [range(65, 91), range(97, 123), range(48, 58), range(128, 256), b" \t", b"\n", b".,;:", b"!?", b"#*$%&<>@~^=+_\\/", b"|", b"()[]{}\"'`-"]
_KIND_OF = np.full(256, len(_KINDS))
for _i, _bytes in enumerate(_KINDS):
    _KIND_OF[list(_bytes)] = _i


def _distinct(rows: np.ndarray, codes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(distinct, most): per row, how many different codes it has and how often the most frequent one occurs."""
    order = np.lexsort((codes, rows))
    rows, codes = rows[order], codes[order]
    begins = np.flatnonzero(np.concatenate([np.ones(min(len(rows), 1), bool), (rows[1:] != rows[:-1]) | (codes[1:] != codes[:-1])]))
    most = np.zeros(n, dtype=np.int64)
    np.maximum.at(most, rows[begins], np.diff(np.append(begins, len(rows))))
    return np.bincount(rows[begins], minlength=n), most


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text; a null or empty text has zeros."""
    n = len(texts)
    raw, offsets = text_bytes(texts)
    size = np.diff(offsets)
    kinds = np.bincount(np.repeat(np.arange(n) * (len(_KINDS) + 1), size) + _KIND_OF[raw], minlength=n * (len(_KINDS) + 1)).reshape(n, len(_KINDS) + 1)
    starts, ends, first = word_bounds(raw, offsets)
    words = np.diff(first)
    row = np.repeat(np.arange(n), words)
    codes, length = hashes_of(raw, starts, ends), ends - starts
    distinct, most = _distinct(row, codes, n)
    near = row[:-1] == row[1:]
    pairs = mix(codes[:-1] * np.uint64(3) + codes[1:])[near]
    distinct_pairs, _ = _distinct(row[:-1][near], pairs, n)
    newline = np.zeros(256, bool)
    newline[10] = True
    line_starts, line_ends, line_first = word_bounds(raw, offsets, newline)
    lines = np.diff(line_first)
    distinct_lines, _ = _distinct(np.repeat(np.arange(n), lines), hashes_of(raw, line_starts, line_ends), n)
    per_word, per_line = np.maximum(words, 1), np.maximum(lines, 1)
    squares = np.bincount(row, weights=length.astype(float) ** 2, minlength=n) / per_word
    mean = np.bincount(row, weights=length, minlength=n) / per_word
    longest = np.zeros(n)
    np.maximum.at(longest, row, length)
    return np.column_stack([
        kinds / np.maximum(size, 1)[:, None], np.log1p(size), np.log1p(words), mean, np.sqrt(np.maximum(squares - mean**2, 0)), np.log1p(longest),
        distinct / per_word, most / per_word, distinct_pairs / per_word, np.bincount(row[:-1][near], weights=(codes[:-1] == codes[1:])[near], minlength=n) / per_word,
        np.log1p(lines), words / per_line, distinct_lines / per_line,
    ])


@dataclass
class BoostedTrees:
    """Complete trees as arrays: the children of node i are 2i + 1 and 2i + 2; a larger value goes right."""

    feature: np.ndarray  # (trees, inner nodes)
    threshold: np.ndarray
    leaf: np.ndarray  # (trees, leaves)

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """The probability of the label 1 for every row."""
        trees, rows = np.arange(len(self.feature)), np.arange(len(statistics))[:, None]
        node = np.zeros((len(statistics), len(trees)), dtype=np.int64)
        for _ in range(DEPTH):
            node = 2 * node + 1 + (statistics[rows, self.feature[trees, node]] > self.threshold[trees, node])
        total = self.leaf[trees, node - (2**DEPTH - 1)].sum(axis=1)
        return 1.0 / (1.0 + np.exp(-total))


def _grow(binned: np.ndarray, edges: np.ndarray, gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """One tree, level by level: (feature, threshold, leaf) and the leaf of every row."""
    rows, features = binned.shape
    feature, threshold = np.zeros(2**DEPTH - 1, dtype=np.int64), np.full(2**DEPTH - 1, np.inf)
    node = np.zeros(rows, dtype=np.int64)
    for level in range(DEPTH):
        nodes = 2**level
        slot = ((node[:, None] * features + np.arange(features)) * BINS + binned).ravel()
        shape = (nodes, features, BINS)
        g, h = (np.bincount(slot, np.repeat(x, features), nodes * features * BINS).reshape(shape).cumsum(axis=2) for x in (gradient, weight))
        g_all, h_all = g[:, :, -1:], h[:, :, -1:]
        gain = g**2 / (h + L2) + (g_all - g) ** 2 / (h_all - h + L2) - g_all**2 / (h_all + L2)
        gain[(h < LEAST_WEIGHT) | (h_all - h < LEAST_WEIGHT)] = 0
        best = gain.reshape(nodes, -1).argmax(axis=1)
        chosen, cut = best // BINS, best % BINS
        split = gain.reshape(nodes, -1)[np.arange(nodes), best] > 1e-9
        cut = np.where(split, cut, BINS)  # all rows go left
        feature[nodes - 1 : 2 * nodes - 1] = chosen
        threshold[nodes - 1 : 2 * nodes - 1] = np.where(split, edges[chosen, np.minimum(cut, BINS - 1)], np.inf)
        node = 2 * node + (binned[np.arange(rows), chosen[node]] > cut[node])
    leaf = -np.bincount(node, gradient, 2**DEPTH) / (np.bincount(node, weight, 2**DEPTH) + L2)
    return feature, threshold, RATE * leaf, node


def learn(statistics: np.ndarray, labels: np.ndarray) -> BoostedTrees:
    """Boosted trees for labels of 0 and 1; without rows of both kinds, all scores are alike."""
    inner, leaves = 2**DEPTH - 1, 2**DEPTH
    base = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    found = [(np.zeros(inner), np.full(inner, np.inf), np.full(leaves, base))]  # the first tree has the mean for every row
    if 0 < labels.sum() < len(labels):
        edges = np.quantile(statistics, np.arange(1, BINS + 1) / BINS, axis=0, method="lower").T
        binned = np.stack([np.searchsorted(e[:-1], x, side="left") for e, x in zip(edges, statistics.T)], axis=1)
        total = np.full(len(labels), base)
        for _ in range(TREES):
            p = 1.0 / (1.0 + np.exp(-total))
            *tree, leaf = _grow(binned, edges, p - labels, p * (1 - p))
            found.append(tree)
            total += tree[2][leaf]
    feature, threshold, leaf = (np.stack(arrays) for arrays in zip(*found))
    return BoostedTrees(feature.astype(np.int64), threshold, leaf)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the ids whose labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def train_quality(docs: DataFrame, labels: DataFrame) -> BoostedTrees:
    """Fit trees on the labelled rows that are not held out, at most about ``MAX_TRAINING_ROWS``.

    Rows without a label or an id are not used; a null text counts as empty. The statistics are taken where the texts are; one task learns from them.
    """
    ship_package(docs.sparkSession)
    usable = labels.filter(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").cast("int").alias("label"))
    share = MAX_TRAINING_ROWS / max(usable.count(), MAX_TRAINING_ROWS)
    drawn = usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    chosen = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(drawn), "doc_id").select("text", "label")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in portions(batch["text"]):
                part = batch[rows]
                yield pa.RecordBatch.from_arrays([part["label"], pa.array(list(text_statistics(part["text"])), pa.list_(pa.float64()))], ["label", "statistics"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [np.column_stack([b["label"].to_numpy(), np.stack(b["statistics"].to_numpy(zero_copy_only=False))]) for b in batches if len(b)]
        table = np.concatenate(rows) if rows else np.zeros((0, 2))
        table = table[np.lexsort(table.T)]  # the same trees in whatever order the rows arrive
        trees = learn(table[:, 1:], table[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(list(x), pa.list_(pa.float64())) for x in (trees.feature.astype(float), trees.threshold, trees.leaf)], names)

    names = ["feature", "threshold", "leaf"]
    measured = chosen.mapInArrow(measure, "label int, statistics array<double>").repartition(1)
    found = measured.mapInArrow(fit, ", ".join(f"{name} array<double>" for name in names)).toArrow()
    feature, threshold, leaf = (np.array(found[c].to_pylist()).reshape(-1, 2**DEPTH - (c != "leaf")) for c in names)
    return BoostedTrees(feature.astype(np.int64), threshold, leaf)


def score_documents(docs: DataFrame, trees: BoostedTrees) -> DataFrame:
    """(doc_id, score) for every row; null texts score as empty ones do. Other columns are not read."""
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in portions(batch["text"]):
                part = batch[rows]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(shared.value.score(text_statistics(part["text"])))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")
