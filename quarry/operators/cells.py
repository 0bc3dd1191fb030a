"""Wide-column cells kept as a change log.

A change is (seq, batch_id, table_name, row_key, family, qualifier, value, op).
A cell is (table_name, row_key, family, qualifier). Rows with the same seq are
re-delivered copies of one change. A batch is rejected whole when any of its
changes names an undeclared table or family, has an empty row key, an op other
than exactly 'put' or 'delete', or is a put without a value.

Resolution is a keyed reduction: the newest accepted change per cell is a
``max`` over (seq, op, value), which Spark pre-aggregates before the shuffle,
so a cell or row that takes a large share of the changes costs one partial
row per task. Only the history mode, where a delete uncovers the previous
value, needs an ordered pass, which is split into runs of consecutive changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = ["table_name", "row_key", "family", "qualifier"]
CHANGE_COLS = ["seq", "batch_id", "table_name", "row_key", "family", "qualifier", "value", "op"]
REASONS = ["table", "family", "row_key", "op", "value"]
RUN_LENGTH = 1_000_000  # seqs in one run of a cell's history


def unique_changes(log: DataFrame) -> DataFrame:
    """One row per seq (copies are identical, so a hash distinct keeps exactly one)."""
    return log.select(*CHANGE_COLS).distinct()


def checked_changes(log: DataFrame, tables: DataFrame) -> DataFrame:
    """Unique changes with ``reasons``: the failed checks of each change (empty when clean)."""
    return with_reasons(unique_changes(log), tables)


def with_reasons(changes: DataFrame, tables: DataFrame) -> DataFrame:
    """Every row of ``changes`` with its failed checks.

    An unknown table fails only 'table'; the other checks apply to known tables.
    """
    declared = tables.select("table_name", "families", F.lit(True).alias("_known"))
    c = changes.join(declared, "table_name", "left")
    known = F.col("_known").isNotNull()
    checks = F.array(
        F.when(~known, F.lit("table")),
        F.when(known & ~F.array_contains("families", F.col("family")), F.lit("family")),
        F.when(known & (F.col("row_key") == ""), F.lit("row_key")),
        F.when(known & ~F.col("op").isin("put", "delete"), F.lit("op")),
        F.when(known & (F.col("op") == "put") & F.col("value").isNull(), F.lit("value")),
    )
    return c.select(*CHANGE_COLS, F.array_compact(checks).alias("reasons"))


def bad_batches(checked: DataFrame) -> DataFrame:
    return checked.filter(F.size("reasons") > 0).select("batch_id").distinct()


def accepted_changes(checked: DataFrame) -> DataFrame:
    """Changes of batches in which every change passed every check."""
    return checked.join(bad_batches(checked), "batch_id", "left_anti").select(*CHANGE_COLS)


def rejected_rows(checked: DataFrame) -> DataFrame:
    """All changes of rejected batches, with their reasons (the quarantine content)."""
    return checked.join(bad_batches(checked), "batch_id", "left_semi")


def batch_rejects(checked: DataFrame) -> DataFrame:
    """Per rejected batch: changes, bad_changes and the sorted distinct reasons."""
    return rejected_rows(checked).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count(F.when(F.size("reasons") > 0, 1)).alias("bad_changes"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("reasons")))).alias("reasons"),
    )


def newest_change(changes: DataFrame) -> DataFrame:
    """Per cell its newest change: KEY, seq, op, value (value NULL for a delete)."""
    w = F.max(F.struct("seq", "op", "value")).alias("w")
    return changes.groupBy(*KEY).agg(w).select(*KEY, "w.seq", "w.op", F.col("w.value").alias("value"))


def current_cells(changes: DataFrame) -> DataFrame:
    """Cells whose newest change is a put: KEY, value, seq."""
    return newest_change(changes).filter(F.col("op") == "put").select(*KEY, "value", "seq")


def compacted_log(changes: DataFrame) -> DataFrame:
    """The newest change per cell, tombstones kept: KEY, seq, op, value (NULL for deletes)."""
    n = newest_change(changes)
    return n.select(*KEY, "seq", "op", F.when(F.col("op") == "put", F.col("value")).alias("value"))


def cell_versions(changes: DataFrame, n: int, run_length: int = RUN_LENGTH) -> DataFrame:
    """The ``n`` topmost values of each cell when a delete removes only the newest one: KEY, version, value, seq.

    Each cell is a stack of values; a delete on an empty stack does nothing. The history of a cell is cut into runs of
    ``run_length`` consecutive seqs, so that a busy cell spreads over many tasks. Whatever came before, a run pops some values
    from below and leaves some of its own on top. These two numbers per run say how many of its values later runs leave, and how
    many lie above them, which places every value without going through the history in one piece.
    """
    run = [*KEY, "run"]
    step = F.when(F.col("op") == "put", 1).otherwise(-1)
    upto = Window.partitionBy(*run).orderBy("seq")
    after = upto.rowsBetween(1, Window.unboundedFollowing)
    steps = changes.select(*KEY, "seq", "op", "value", F.floor(F.col("seq") / F.lit(run_length)).alias("run"), step.alias("step"))
    height = F.col("sum") - F.least(F.min("sum").over(upto), F.lit(0))
    placed = steps.withColumn("sum", F.sum("step").over(upto)).withColumn("level", height).withColumn("lowest_after", F.min("level").over(after))
    own = placed.filter((F.col("op") == "put") & (F.coalesce("lowest_after", F.col("level")) >= F.col("level")))

    runs = placed.groupBy(*run).agg(F.sum("step").alias("total"), F.least(F.min("sum"), F.lit(0)).alias("popped"))
    order = Window.partitionBy(*KEY).orderBy("run")
    later = order.rowsBetween(1, Window.unboundedFollowing)
    runs = runs.withColumn("end", F.sum("total").over(order)).withColumn("low", F.col("end") - F.col("total") + F.col("popped"))
    taken = F.greatest(F.col("end") - F.min("low").over(later), F.lit(0))
    runs = runs.withColumn("left", F.greatest(F.col("total") - F.col("popped") - F.coalesce(taken, F.lit(0)), F.lit(0)))
    runs = runs.withColumn("above", F.coalesce(F.sum("left").over(later), F.lit(0))).filter((F.col("left") > 0) & (F.col("above") < n))

    version = F.col("above") + F.col("left") - F.col("level") + 1
    found = own.join(runs.select(*run, "left", "above"), run).filter(F.col("level") <= F.col("left"))
    return found.select(*KEY, version.cast("int").alias("version"), "value", "seq").filter(F.col("version") <= n)


def current_cells_with_history(changes: DataFrame, run_length: int = RUN_LENGTH) -> DataFrame:
    """Cells when a delete removes only the newest version, so that an older value shows again: KEY, value, seq."""
    return cell_versions(changes, 1, run_length).select(*KEY, "value", "seq")


def changes_between(changes: DataFrame, from_seq: int, to_seq: int) -> DataFrame:
    """Cells that differ between two points of the log: KEY, change ('added', 'removed' or 'changed'), old_value, new_value.

    Both states come from one aggregation, as the newest change up to either point.
    """

    def value_at(seq: int) -> Column:
        newest = F.max(F.when(F.col("seq") <= seq, F.struct("seq", "op", "value")))
        return F.when(newest["op"] == "put", newest["value"])

    states = changes.filter(F.col("seq") <= max(from_seq, to_seq)).groupBy(*KEY).agg(value_at(from_seq).alias("old_value"), value_at(to_seq).alias("new_value"))
    change = F.when(F.col("old_value").isNull(), "added").when(F.col("new_value").isNull(), "removed").otherwise("changed")
    return states.filter(~F.col("old_value").eqNullSafe(F.col("new_value"))).select(*KEY, change.alias("change"), "old_value", "new_value")


def family_sizes(current: DataFrame) -> DataFrame:
    """Per (table_name, family): cells, distinct rows and UTF-8 value bytes."""
    return current.groupBy("table_name", "family").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_distinct("row_key").alias("rows"),
        F.sum(F.octet_length("value")).cast("long").alias("value_bytes"),
    )


def scan(current: DataFrame, table_name: str) -> DataFrame:
    """One table's cells in row, family, qualifier byte order."""
    return (
        current.filter(F.col("table_name") == table_name)
        .select("row_key", "family", "qualifier", "value")
        .orderBy("row_key", "family", "qualifier")
    )


def lookup(current: DataFrame, table_name: str, family: str, qualifier: str, row_keys: DataFrame) -> DataFrame:
    """Bulk get of one column for many row keys: row_key, qualifier, value (absent keys give no row)."""
    cells = current.filter(
        (F.col("table_name") == table_name) & (F.col("family") == family) & (F.col("qualifier") == qualifier)
    )
    return cells.join(row_keys.select("row_key").distinct(), "row_key", "left_semi").select("row_key", "qualifier", "value")


def pivot_columns(current: DataFrame, table_name: str, columns: dict[str, tuple[str, str]], parse=None) -> DataFrame:
    """One row per row_key of a table with named columns taken from (family, qualifier) cells."""
    cells = current.filter(F.col("table_name") == table_name)
    aggs: list[Column] = []
    for name, (family, qualifier) in columns.items():
        v = F.max(F.when((F.col("family") == family) & (F.col("qualifier") == qualifier), F.col("value")))
        aggs.append((parse(v) if parse else v).alias(name))
    return cells.groupBy("row_key").agg(*aggs)


def records_to_cells(records: DataFrame, key: str, families: dict[str, str], seq_base: Column, order: str) -> DataFrame:
    """Records to put changes, one cell per non-NULL attribute, values as decimal text.

    ``families`` maps attribute to family. Changes are numbered by ``order``
    (unique per record) so that later records win: seq = base + order * n + i.
    The numbering needs no global sort, so it scales with the records.
    """
    attrs = list(families)
    stacked = records.select(
        F.col(key).alias("row_key"),
        F.col(order).alias("_o"),
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("i"),
                        F.lit(families[a]).alias("family"),
                        F.lit(a).alias("qualifier"),
                        F.col(a).cast("string").alias("value"),
                    )
                    for i, a in enumerate(attrs)
                ]
            )
        ).alias("c"),
    )
    return stacked.filter(F.col("c.value").isNotNull()).select(
        (seq_base + F.col("_o") * len(attrs) + F.col("c.i")).alias("seq"),
        "row_key",
        "c.family",
        "c.qualifier",
        "c.value",
        F.lit("put").alias("op"),
    )
