"""Keyed tables kept by ``foreachBatch``, of which each micro-batch writes only its own rows.

A streaming aggregation in update mode emits, per micro-batch, the new absolute
values of the keys it touched. They go to a part of the table named by the
micro-batch, and a key's newest row is its value. Every ``FULL_EVERY`` micro-batches the part holds
all keys instead, so that readers never need more than the last few parts. A micro-batch that
Spark repeats after a failure replaces its own part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FULL_EVERY = 10


def _newest(parts: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Each key's row from its newest part."""
    values = F.max(F.struct("epoch", *[c for c in columns if c not in keys])).alias("newest")
    return parts.groupBy(*keys).agg(values).select(*[F.col(c if c in keys else f"newest.{c}").alias(c) for c in columns])


def keyed_rows(spark: SparkSession, path: str, schema: str, keys: list[str], before: int | None = None) -> DataFrame:
    """The current row of every key, or the rows as they were ``before`` a micro-batch."""
    parts = spark.read.schema(f"{schema}, complete boolean, epoch long").parquet(path)
    if before is not None:
        parts = parts.filter(F.col("epoch") < before)
    last = parts.filter("complete").agg(F.coalesce(F.max("epoch"), F.lit(-1))).first()[0]
    return _newest(parts.filter(F.col("epoch") >= last), keys, [c for c in parts.columns if c not in ("complete", "epoch")])


def upsert_keys(path: str, schema: str, keys: list[str]):
    """A ``foreachBatch`` function that gives the emitted keys their new rows in the table at ``path``."""

    def apply(batch: DataFrame, epoch: int) -> None:
        complete = epoch % FULL_EVERY == 0
        if complete and epoch:
            known = keyed_rows(batch.sparkSession, path, schema, keys, before=epoch)
            batch = known.join(batch.select(*keys), keys, "left_anti").unionByName(batch.select(*known.columns))
        batch.write.mode("overwrite").parquet(f"{path}/complete={str(complete).lower()}/epoch={epoch}")

    return apply
