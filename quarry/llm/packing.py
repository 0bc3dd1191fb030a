"""Packing token streams into fixed-length training sequences, in document order.

Documents follow one another as one token stream. A dynamic programme picks
where to cut it into windows of at most ``max_tokens``: cuts between documents are
free, cuts after a sentence cost a little, cuts inside a long sentence cost more, and so
does every token of padding. The best earlier cut within reach comes from a
monotone queue, so the work is linear in the number of possible cuts.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tokenizer_files import byte_level_encoder, read_tokenizer
from quarry.session import ship_package

SENTENCE_PENALTY = 4  # in tokens of padding
INSIDE_PENALTY = 32
INSIDE_STEP = 64  # longest stretch without a possible cut
ROWS_AT_ONCE = 500
END_ID = 1

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def best_cuts(points: np.ndarray, penalties: np.ndarray, max_tokens: int) -> list[int]:
    """Positions to cut at, from the first point to the last.

    ``points`` are ascending positions at most ``max_tokens`` apart. The cost is the
    padding of every window but for the penalties of its cuts.
    """
    at, extra = points.tolist(), penalties.tolist()
    came = [0] * len(at)
    queue: deque[tuple[int, int]] = deque([(at[0], 0)])  # (cost so far + position, index), ascending
    for j in range(1, len(at)):
        position = at[j]
        while at[queue[0][1]] < position - max_tokens:
            queue.popleft()
        best, came[j] = queue[0]
        value = best + max_tokens + extra[j]  # cost so far + position
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j))
    cuts, j = [at[-1]], len(at) - 1
    while j:
        j = came[j]
        cuts.append(at[j])
    return cuts[::-1]


def possible_cuts(ids: np.ndarray, doc_ends: np.ndarray, ends_sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(points, penalties): document ends, sentence ends, and steps inside longer stretches."""
    sentence = np.flatnonzero(ends_sentence[ids]) + 1
    hard = np.union1d(np.concatenate([[0], doc_ends]), sentence)
    gaps = np.diff(hard)
    inner = (gaps - 1) // INSIDE_STEP
    steps = np.arange(inner.sum()) - np.repeat(np.cumsum(inner) - inner, inner) + 1
    points = np.concatenate([hard, np.repeat(hard[:-1], inner) + steps * INSIDE_STEP])
    penalties = np.full(len(points), INSIDE_PENALTY)
    penalties[: len(hard)] = SENTENCE_PENALTY
    penalties[np.searchsorted(hard, doc_ends)] = 0
    order = np.argsort(points, kind="stable")
    return points[order], penalties[order]


class _Packer:
    """Packs the documents of one partition; the last, unfinished window waits for the next documents."""

    def __init__(self, ends_sentence: np.ndarray, max_tokens: int, first_sequence: int):
        self.ends_sentence, self.max_tokens, self.sequence = ends_sentence, max_tokens, first_sequence
        self.waiting: list[tuple[int | None, int, int, np.ndarray]] = []  # doc_id, start, tokens of the document, ids

    def add(self, docs: list[tuple[int | None, int, int, np.ndarray]], last: bool) -> list[tuple]:
        parts = self.waiting + docs
        if not parts:
            return []
        ids = np.concatenate([p[3] for p in parts])
        ends = np.cumsum([len(p[3]) for p in parts])
        cuts = best_cuts(*possible_cuts(ids, ends, self.ends_sentence), self.max_tokens)
        stop = len(cuts) - (1 if last else 2)
        rows, part, used = [], 0, 0
        for window in range(stop):
            left, offset = cuts[window + 1] - cuts[window], 0
            while left:
                doc_id, start, total, own = parts[part]
                take = min(left, len(own) - used)
                rows.append((doc_id, start + used, take, own[used : used + take].tobytes(), total, self.sequence, offset))
                used, left, offset = used + take, left - take, offset + take
                if used == len(own):
                    part, used = part + 1, 0
            self.sequence += 1
        self.waiting = [(d, s + used * (i == 0), t, own[used * (i == 0) :]) for i, (d, s, t, own) in enumerate(parts[part:])]
        return rows


def pack_documents(docs: DataFrame, tokenizer_path: str, max_tokens: int = 2048) -> DataFrame:
    """One row per piece: doc_id, start, length, ids, doc_tokens, sequence_id, offset.

    ``ids`` are little-endian unsigned 32-bit token ids. A document's tokens are
    its ids and one closing id; a null or empty text has only that. ``start`` counts the
    document's tokens before the piece, ``offset`` those before it in its
    sequence. Each partition of ``docs`` is packed in its own order and leaves at most one short
    sequence. Repeated rows are packed as often as they occur; other columns are not read.
    """
    ship_package(docs.sparkSession)
    spec = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, strings = byte_level_encoder(spec.value)
        ends_sentence = np.array([s.endswith((b".", b"!", b"?", b"\n")) for s in strings])
        packer = _Packer(ends_sentence, max_tokens, TaskContext.get().partitionId() << 40)

        def table(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = [c.split(" ")[0] for c in PIECES.split(", ")]
            columns = zip(*rows) if rows else [[]] * len(kinds)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                found = []
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                    ids = np.append(encode(text or ""), END_ID).astype("<u4")
                    found.append((doc_id, 0, len(ids), ids))
                yield table(packer.add(found, last=False))
        yield table(packer.add([], last=True))

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PIECES)
