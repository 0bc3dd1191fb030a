"""Exact order statistics without a global sort.

The k-th smallest distinct value is found by narrowing: a fixed number of
equal-width buckets is counted (a bounded histogram reaches the driver), the
bucket holding rank k is kept, and the search repeats inside it until the
range is no wider than the number of buckets. Each pass is one aggregate
over the data, and a 64-bit range needs only a handful of passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1024


def kth_smallest(values: DataFrame, col: str, k: int) -> int | None:
    """The k-th smallest (1-based) value of a column of distinct non-NULL integers."""
    lo, hi, n = values.agg(F.min(col), F.max(col), F.count(F.lit(1))).first()
    if n is None or k < 1 or k > n:
        return None
    while True:
        window = values.filter((F.col(col) >= lo) & (F.col(col) <= hi))
        if hi - lo < BUCKETS:
            row = window.orderBy(col).offset(k - 1).limit(1).first()
            return row[0]
        width = (hi - lo) // BUCKETS + 1
        bucket = F.floor((F.col(col) - F.lit(lo)) / F.lit(width))
        hist = sorted(window.groupBy(bucket.alias("b")).count().collect())
        seen = 0
        for b, count in hist:
            if seen + count >= k:
                k -= seen
                lo, hi, n = lo + int(b) * width, min(hi, lo + (int(b) + 1) * width - 1), count
                break
            seen += count


def lower_median(values: DataFrame, col: str) -> int | None:
    """Lower median of the distinct non-NULL values of ``col``."""
    distinct = values.select(col).filter(F.col(col).isNotNull()).distinct()
    n = distinct.count()
    return kth_smallest(distinct, col, (n + 1) // 2) if n else None
