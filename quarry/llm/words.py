"""Words of a text column as arrays: split at ASCII white space, ASCII letters lower-cased, hashed to 64 bits.

The text of a whole Arrow batch is handled as one byte buffer, so no Python
object is made per word. Only A-Z are lower-cased and only space and the control
characters 9 to 13 separate words, so every other byte of the UTF-8 text counts as it is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so its powers have inverses modulo 2**64
_BLOCK = 1 << 16

BYTES_AT_ONCE = 1 << 22  # of text; a longer text is taken alone
CODES_AT_ONCE = 4_000_000

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a finaliser of multiply and xor-shift steps)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string array; a null counts as an empty text."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def portions(texts: pa.Array) -> Iterator[slice]:
    """Runs of rows that hold about ``BYTES_AT_ONCE`` of text, so that memory does not grow with the length of a batch's texts."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64))
    at = 0
    while at < len(texts):
        before = int(ends[at - 1]) if at else 0
        end = max(at + 1, int(np.searchsorted(ends, before + BYTES_AT_ONCE, side="right")))
        yield slice(at, end)
        at = end


def word_bounds(raw: np.ndarray, offsets: np.ndarray, separators: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, first): the byte span of each word and, per text, the number of its first word."""
    inside = np.zeros(len(raw) + 1, dtype=bool)
    np.logical_not(separators[raw], out=inside[:-1])
    before = np.zeros(len(raw) + 1, dtype=bool)
    before[1:] = inside[:-1]
    begins, ends = inside & ~before, ~inside & before
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(raw))]
    glued = edges[inside[edges] & before[edges]]  # a text that starts right after the last letter of another
    begins[glued] = True
    ends[glued] = True
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends), np.searchsorted(starts, offsets)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_UP, _DOWN = _powers(_BASE, _BLOCK), _powers(_INVERSE, _BLOCK)


def _power(exponents: np.ndarray, low: np.ndarray, base: np.uint64) -> np.ndarray:
    """base ** exponents from a table of the low 16 bits and one of the high bits."""
    top = int(exponents.max()) // _BLOCK + 1 if len(exponents) else 1
    high = _powers(np.uint64(pow(int(base), _BLOCK, 1 << 64)), top)
    return low[exponents % _BLOCK] * high[exponents // _BLOCK]


def hashes_of(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The 64-bit hash of every word in lower case, given its byte span.

    A word's hash is a polynomial in its bytes, taken for all words at once from running sums.
    """
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    for at in range(0, len(raw), _BLOCK):
        piece = LOWER[raw[at : at + _BLOCK]].astype(np.uint64) + np.uint64(1)
        scale = np.uint64(pow(int(_BASE), at, 1 << 64))
        np.cumsum(piece * _UP[: len(piece)] * scale, out=sums[at + 1 : at + 1 + len(piece)])
        sums[at + 1 : at + 1 + len(piece)] += sums[at]
    value = (sums[ends] - sums[starts]) * _power(starts, _DOWN, _INVERSE)
    return mix(value + (ends - starts).astype(np.uint64))


def words_of(texts: pa.Array, separators: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, last, first): the 64-bit hash and the last byte of every word in order, and per text the number of its first word.

    ``separators`` says for each byte whether it separates words.
    """
    raw, offsets = text_bytes(texts)
    starts, ends, first = word_bounds(raw, offsets, separators)
    return hashes_of(raw, starts, ends), LOWER[raw[ends - 1]], first


def word_hashes(texts: pa.Array, separators: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first) as in :func:`words_of`."""
    hashes, _, first = words_of(texts, separators)
    return hashes, first


def count_codes(pieces: list[np.ndarray]) -> pa.RecordBatch:
    """(code, n) over all arrays in ``pieces``, which is emptied first, so that only one copy of the codes stays in memory."""
    codes = np.concatenate([np.zeros(0, np.int64), *pieces])
    pieces.clear()
    codes.sort()
    differs = np.ones(len(codes) + 1, dtype=bool)
    differs[1:-1] = codes[1:] != codes[:-1]
    edges = np.flatnonzero(differs)
    codes = codes[edges[:-1]]
    return pa.RecordBatch.from_arrays([pa.array(codes), pa.array(edges[1:] - edges[:-1])], ["code", "n"])


def counted_codes(texts: DataFrame, codes_of: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """(code, n) over all codes that ``codes_of`` finds in the texts; each task counts large blocks before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for part in portions(batch.column(0)):
                waiting.append(codes_of(batch.column(0)[part]))
                size += len(waiting[-1])
                if size >= CODES_AT_ONCE:
                    yield count_codes(waiting)
                    size = 0
        yield count_codes(waiting)

    return texts.select("text").mapInArrow(run, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
