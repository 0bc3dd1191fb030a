"""Toxicity scores from logistic regression over hashed word n-grams and skip-grams.

Words, neighbouring pairs and pairs with one word between them are hashed
into a fixed number of buckets. The FTRL-proximal rule learns one weight per bucket with a learning
rate of its own, and its L1 term leaves most weights at exactly zero, so the model
is small enough to send to every worker. Ids, languages, sources and labels never enter a score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import IS_SPACE, mix, portions, word_hashes
from quarry.session import ship_package

BUCKETS = 1 << 20
MAX_TRAINING_ROWS = 20_000  # labelled rows; more are thinned out by a hash of their id
PASSES = 3
ALPHA, BETA, L1, L2 = 2.0, 1.0, 3.0, 0.0
THRESHOLD = 0.7

_SEPARATOR = IS_SPACE.copy()  # words of letters only: ASCII digits and punctuation separate them too
_SEPARATOR[:128] = True
_SEPARATOR[65:91] = _SEPARATOR[97:123] = False


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(rows, buckets): each distinct feature of each text once, in row order."""
    words, first = word_hashes(texts, _SEPARATOR)
    row = np.repeat(np.arange(len(texts)), np.diff(first))
    rows, hashes = [row], [words]
    for gap in (1, 2):
        together = row[:-gap] == row[gap:]
        rows.append(row[:-gap][together])
        hashes.append(mix(words[:-gap] * np.uint64(2 * gap + 1) + words[gap:])[together])
    bucket = np.concatenate(hashes) % np.uint64(BUCKETS)
    return np.concatenate(rows), bucket.astype(np.int64)


def _distinct(rows: np.ndarray, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    both = np.unique(rows * BUCKETS + buckets)
    return both // BUCKETS, both % BUCKETS


@dataclass
class ToxicityModel:
    """Non-zero weights by bucket, and the bias."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        dense = np.zeros(BUCKETS, dtype=np.float32)
        dense[self.buckets] = self.weights
        rows, buckets = features(texts)
        live = np.flatnonzero(dense[buckets])
        rows, buckets = _distinct(rows[live], buckets[live])
        total = np.bincount(rows, weights=dense[buckets], minlength=len(texts)) + self.bias
        return 1.0 / (1.0 + np.exp(-np.clip(total, -50, 50)))


def learn(examples: list[tuple[np.ndarray, int]], passes: int = PASSES) -> tuple[np.ndarray, float]:
    """FTRL-proximal over (buckets, label) examples; returns the weights and the bias (in the last place while learning)."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(at):
        zi = z[at]
        l1 = np.where(at == BUCKETS, 0.0, L1)  # the bias is not shrunk to zero
        return np.where(np.abs(zi) <= l1, 0.0, -(zi - np.sign(zi) * l1) / ((BETA + np.sqrt(n[at])) / ALPHA + L2))

    for step in range(passes):
        for k in np.random.default_rng(step).permutation(len(examples)):
            at, label = examples[k]
            w = weights(at)
            g = 1.0 / (1.0 + np.exp(-np.clip(w.sum(), -50, 50))) - label
            squares = n[at]
            z[at] += g - (np.sqrt(squares + g * g) - np.sqrt(squares)) / ALPHA * w
            n[at] = squares + g * g
    every = weights(np.arange(BUCKETS + 1))
    return every[:-1], float(every[-1])


def held_out(doc_id: Column) -> Column:
    """True for the third of the ids whose labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(True))


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a model on the labelled rows that are not held out, at most about ``MAX_TRAINING_ROWS``.

    Equal texts count once, with the label that most of them have, or 0. Rows without a label, an id or a text are not used. One task learns from the features;
    without any usable label every score is one half.
    """
    ship_package(docs.sparkSession)
    usable = labels.filter(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", F.col("toxic").cast("int"))
    share = MAX_TRAINING_ROWS / max(usable.count(), MAX_TRAINING_ROWS)
    drawn = usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    chosen = docs.select("doc_id", F.col("text").cast("string")).filter("text <> ''").join(F.broadcast(drawn), "doc_id")
    chosen = chosen.select("text", "toxic", F.xxhash64("text").alias("same"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch[rows] for batch in batches for rows in portions(batch["text"])):
            rows, buckets = _distinct(*features(part["text"]))
            offsets = np.searchsorted(rows, np.arange(part.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(buckets.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([part["same"], part["toxic"], lists], ["same", "toxic", "buckets"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples, votes = {}, Counter()
        for batch in batches:
            for same, toxic, buckets in zip(batch["same"].to_pylist(), batch["toxic"].to_pylist(), batch["buckets"]):
                examples.setdefault(same, np.append(buckets.values.to_numpy(), BUCKETS).astype(np.int64))
                votes[same] += 1 if toxic else -1
        weights, bias = learn([(examples[k], int(votes[k] > 0)) for k in sorted(examples)])
        live = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(live, BUCKETS)), pa.array(np.append(weights[live], bias))], ["bucket", "weight"]
        )

    found = chosen.mapInArrow(extract, "same long, toxic int, buckets array<int>").repartition(1).mapInArrow(fit, "bucket long, weight double")
    table = found.toArrow()
    buckets, weights = table["bucket"].to_numpy(), table["weight"].to_numpy()
    if not len(buckets):
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 0.0)
    return ToxicityModel(buckets[:-1], weights[:-1], float(weights[-1]))


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for every row; a null or empty text gets the score of no evidence. Other columns are not read."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch[rows] for batch in batches for rows in portions(batch["text"])):
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(shared.value.score(part["text"]))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")


def drop_toxic_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs``, unchanged, whose score stays below the threshold."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch[rows] for batch in batches for rows in portions(batch.column(at))):
            yield part.filter(pa.array(shared.value.score(part.column(at)) < THRESHOLD))

    return docs.mapInArrow(run, docs.schema)
