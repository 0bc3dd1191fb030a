"""Gap-based sessions per key that stay balanced when one key holds a large share of rows.

A plain ``lag`` window over the key sends every row of a hot key to one task.
Instead the timeline is cut into buckets as wide as the gap. All lines of a key in one
bucket belong to one session, so a ``groupBy`` with partial sums reduces them to
one row, and only these rows are stitched across bucket edges with a window.
The result equals sessionizing each key's whole timeline at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def gap_sessions(lines: DataFrame, key: str, time_ms: str, measures: list[str], gap_ms: int = 1_800_000) -> DataFrame:
    """Sessions of ``lines`` per ``key``: a new session starts after a gap of more than ``gap_ms``.

    Returns key, session_start_ms, session_end_ms, lines and the sum of each measure.
    Rows with equal times always share a session.
    """
    pieces = lines.groupBy(key, F.floor(F.col(time_ms) / gap_ms).alias("_bucket")).agg(
        F.min(time_ms).alias("_s"),
        F.max(time_ms).alias("_e"),
        F.count(F.lit(1)).alias("_n"),
        *[F.sum(m).alias(f"_m_{m}") for m in measures],
    )
    in_order = Window.partitionBy(key).orderBy("_bucket")
    before = F.lag("_e").over(in_order)
    starts = pieces.withColumn("_new", F.when(before.isNull() | (F.col("_s") - before > gap_ms), 1).otherwise(0))
    numbered = starts.withColumn("_sid", F.sum("_new").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(key, "_sid").agg(
        F.min("_s").alias("session_start_ms"),
        F.max("_e").alias("session_end_ms"),
        F.sum("_n").alias("lines"),
        *[F.sum(f"_m_{m}").alias(m) for m in measures],
    ).drop("_sid")
