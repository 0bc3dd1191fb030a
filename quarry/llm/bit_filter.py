"""A filter of fixed size that tells workers which numbers may be in a large set."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import temporary_tables

FILTER_BITS = 27


def bit_filter(numbers: DataFrame, width: int = 64) -> np.ndarray:
    """A filter of ``2 ** FILTER_BITS`` bits that lets every number in the first column pass, and few others; numbers have ``width`` bits."""
    slot = F.shiftrightunsigned(F.col(numbers.columns[0]), width - FILTER_BITS)
    words = numbers.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("at"))
    with temporary_tables(numbers.sparkSession) as written:
        table = written(words.agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits")), "bit-filter").toArrow()
    out = np.zeros(1 << (FILTER_BITS - 6), dtype=np.uint64)
    out[table["at"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
    return out


def passes(filled: np.ndarray, numbers: np.ndarray, width: int = 64) -> np.ndarray:
    """For each number whether the filter lets it pass."""
    slot = numbers.view(np.uint64) >> np.uint64(width - FILTER_BITS)
    return (filled[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)
