"""Sharding a table of texts into parts of near-equal size, with equal texts side by side.

Rows are ordered by (hash of the text, id). A sample in which a row's chance
grows with its size gives splitters that cut this order into ranges of about equal size; a range that turns
out overfull is cut again. With the exact size of every range known, each row's
byte position in the whole order follows from its own range alone, and the position
gives the shard. Equal texts share one shard unless they fill a good part of it; a larger group runs on into the next.
"""

from __future__ import annotations

import bisect

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import saved

ROW_BYTES = 16  # counted for every row beside its text
RANGES_PER_SHARD = 4
ROWS_PER_RANGE = 1_000_000
SAMPLES_PER_RANGE = 50
OVERFULL = 2.0  # times the mean range
WHOLE_GROUP = 0.1  # equal texts stay together up to this share of a shard
LOWEST = -(1 << 63)


def _at_or_before(splitters: list[tuple[int, int]]) -> Column:
    """Number of splitters not above the row's (text_hash, id_key), by binary search."""
    if not splitters:
        return F.lit(0)
    hashes, ids = F.lit([s[0] for s in splitters]), F.lit([s[1] for s in splitters])
    steps = [1 << k for k in reversed(range(len(splitters).bit_length()))]

    def step(found: Column, width: Column) -> Column:
        at = found + width - 1
        h, i = F.get(hashes, at), F.get(ids, at)
        below = (h < F.col("text_hash")) | ((h == F.col("text_hash")) & (i <= F.col("id_key")))
        return F.when(F.coalesce(below, F.lit(False)), found + width).otherwise(found)

    return F.aggregate(F.lit(steps), F.lit(0), step)


def _sampled_splitters(keys: DataFrame, total: int, parts: int, whole_groups: bool) -> list[tuple[int, int]]:
    """Keys that cut ``keys`` (``total`` bytes) into about ``parts`` ranges of equal size, between groups if so asked."""
    chance = F.col("size") * F.lit(float(parts * SAMPLES_PER_RANGE)) / F.lit(float(total))
    draw = F.pmod(F.xxhash64("id_key", "text_hash", F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    drawn = keys.filter(draw < chance).select("text_hash", "id_key", (F.col("size") / F.least(chance, F.lit(1.0))).alias("weight"))
    rows = sorted((r[0], r[1], r[2]) for r in drawn.collect())  # about parts * SAMPLES_PER_RANGE rows
    whole, run, splitters = sum(r[2] for r in rows), 0.0, []
    for h, i, weight in rows:
        i = LOWEST if whole_groups else i
        run += weight
        if run >= whole * (len(splitters) + 1) / parts and (not splitters or splitters[-1] != (h, i)):
            splitters.append((h, i))
    return splitters[: parts - 1]


def _range_sizes(keys: DataFrame, splitters: list[tuple[int, int]]) -> dict[int, tuple[int, int]]:
    found = keys.groupBy(_at_or_before(splitters).alias("range")).agg(F.count(F.lit(1)), F.sum("size")).collect()
    return {r[0]: (r[1], r[2]) for r in found}


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """(doc_id, size, text_crc32, text_hash, shard, slot) for every row of ``docs``.

    ``size`` is the UTF-8 length of the text plus 16; a null text counts as
    empty. ``slot`` numbers the rows of a shard from 0 without gaps. Repeated rows are
    placed like any others, a null id sorts first, an empty table gives no rows, and other columns are not read.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keys = saved(
        docs.select(
            F.col("doc_id").cast("long"),
            (F.octet_length(text).cast("long") + ROW_BYTES).alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"),
            F.coalesce(F.col("doc_id").cast("long"), F.lit(LOWEST)).alias("id_key"),
        ),
        "shard-keys",
    )
    rows, total = keys.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    parts = max(RANGES_PER_SHARD * shards, rows // ROWS_PER_RANGE)
    splitters = _sampled_splitters(keys, max(total, 1), parts, whole_groups=True)
    sizes = _range_sizes(keys, splitters)
    overfull = [r for r, (_, size) in sizes.items() if size > OVERFULL * total / parts]
    if overfull:
        within = keys.filter(_at_or_before(splitters).isin(overfull))
        held = sum(sizes[r][1] for r in overfull)
        for key in _sampled_splitters(within, held, 2 * (held * parts // total + 1), whole_groups=False):
            if key not in splitters:
                bisect.insort(splitters, key)
        sizes = _range_sizes(keys, splitters)

    rows_before, bytes_before, at_row, at_byte = [], [], 0, 0
    for r in range(len(splitters) + 1):
        rows_before.append(at_row)
        bytes_before.append(at_byte)
        n, size = sizes.get(r, (0, 0))
        at_row, at_byte = at_row + n, at_byte + size
    own = Window.partitionBy("range").orderBy("text_hash", "id_key")
    so_far = own.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    group = Window.partitionBy("range", "text_hash")
    together = F.col("group_size") <= F.lit(WHOLE_GROUP * total / shards)
    middle = F.when(together, (F.min("start").over(group) + F.max("end").over(group)) / 2).otherwise((F.col("start") + F.col("end")) / 2)
    placed = saved(
        keys.withColumn("range", _at_or_before(splitters))
        .withColumn("end", F.get(F.lit(bytes_before), F.col("range")) + F.sum("size").over(so_far))
        .withColumn("start", F.col("end") - F.col("size"))
        .withColumn("group_size", F.sum("size").over(group))
        .withColumn("row", F.get(F.lit(rows_before), F.col("range")) + F.row_number().over(own) - 1)
        .withColumn("shard", F.least(F.floor(middle * shards / max(total, 1)), F.lit(shards - 1)).cast("int")),
        "shard-rows",
    )
    first = {r[0]: r[1] for r in placed.groupBy("shard").agg(F.min("row")).collect()}
    firsts = F.lit([first.get(s, 0) for s in range(shards)])
    return placed.select(
        "doc_id", "size", "text_crc32", "text_hash", "shard", (F.col("row") - F.get(firsts, F.col("shard"))).cast("long").alias("slot")
    )


def write_shards(docs: DataFrame, path: str, shards: int) -> None:
    """Write every row of ``docs`` with all its columns to ``path``, one folder ``shard=N`` per shard.

    The first key of each shard decides, so no join with the texts is needed;
    rows equal in text and id stay together. A column called ``shard`` is written as ``own_shard``. ``path`` must not exist.
    """
    id_key = F.coalesce(F.col("doc_id"), F.lit(LOWEST))
    starts = assign_shards(docs, shards).filter("shard > 0").groupBy("shard").agg(F.min(F.struct("text_hash", id_key.alias("id_key"))).alias("key"))
    cuts = sorted((r["key"][0], r["key"][1]) for r in starts.collect())
    text_hash = F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")))
    keyed = docs.withColumnRenamed("shard", "own_shard").select(F.struct("*").alias("document"), text_hash.alias("text_hash"), id_key.alias("id_key"))
    out = keyed.withColumn("shard", _at_or_before(cuts)).select("document.*", "shard")
    out.write.mode("errorifexists").partitionBy("shard").parquet(path)
