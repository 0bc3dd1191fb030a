"""Cell jobs over a folder holding ``cell_log``, ``cell_tables`` and ``student_records``."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numbers import strict_long
from quarry.operators import cells as C
from quarry.operators.quantiles import lower_median
from quarry.plans.cell_store import CellStore
from quarry.plans.versioned import VersionedTable
from quarry.session import new_run_dir, saved
from quarry.sources.tables import read_table

STUDENTS = "campus:students"
STUDENT_FAMILIES = {"student_id": "info", "class": "info", "understanding": "score", "programming": "score"}


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cell_log").select(*C.CHANGE_COLS)


def _tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cell_tables").select("table_name", "families", "namespace")


def _accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.accepted_changes(C.checked_changes(_log(spark, tables_dir), _tables(spark, tables_dir)))


def fresh_store(spark: SparkSession, label: str) -> CellStore:
    """A store in a new folder with its own database prefix, so runs never see each other."""
    return CellStore(spark, new_run_dir(spark, label), prefix=f"{label.replace('-', '_')}_{uuid.uuid4().hex[:10]}_")


# -- resolution over the whole log -----------------------------------------------------

def cell_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.current_cells(_accepted(spark, tables_dir))


def cell_current_with_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.current_cells_with_history(_accepted(spark, tables_dir))


def cell_versions(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The last ``n`` values of every cell with the seq that wrote them, version 1 being the current one."""
    return C.cell_versions(_accepted(spark, tables_dir), n)


QUARANTINE_SCHEMA = (
    "batch_id long, seq long, table_name string, row_key string, family string, qualifier string, op string, value string, reasons array<string>"
)


def quarantine(spark: SparkSession, checked: DataFrame, root: str) -> DataFrame:
    """Add the changes of rejected batches to the quarantine table at ``root`` and return the table; a change is kept once."""
    table = VersionedTable(spark, root, QUARANTINE_SCHEMA)
    rejected = C.rejected_rows(checked).select(*table.current().columns)
    table.commit(f"quarantine-{len(table.commits())}", table.current().unionByName(rejected).distinct())
    return table.current()


def cell_batch_rejects(spark: SparkSession, tables_dir: str, quarantine_root: str | None = None) -> DataFrame:
    """Report of the quarantine table, after the log's rejected batches went there; a new table unless ``quarantine_root`` names one."""
    checked = C.checked_changes(_log(spark, tables_dir), _tables(spark, tables_dir))
    return C.batch_rejects(quarantine(spark, checked, quarantine_root or new_run_dir(spark, "quarantine")))


def cell_counts_per_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.family_sizes(cell_current_state(spark, tables_dir))


def cell_scan_ordered(spark: SparkSession, tables_dir: str, table_name: str = STUDENTS) -> DataFrame:
    accepted = _accepted(spark, tables_dir).filter(F.col("table_name") == table_name)
    return C.scan(C.current_cells(accepted), table_name)


def cell_get_student_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = read_table(spark, tables_dir, "student_records").select(F.col("name").alias("row_key"))
    accepted = _accepted(spark, tables_dir).filter(F.col("table_name") == STUDENTS)
    return C.lookup(C.current_cells(accepted), STUDENTS, "info", "student_id", names)


def student_scores_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    accepted = _accepted(spark, tables_dir).filter(F.col("table_name") == STUDENTS)
    columns = {q: (f, q) for q, f in STUDENT_FAMILIES.items()}
    view = C.pivot_columns(C.current_cells(accepted), STUDENTS, columns, parse=strict_long)
    return view.select(F.col("row_key").alias("name"), *columns)


def cell_state_as_of(spark: SparkSession, tables_dir: str, as_of_seq: int | None = None) -> DataFrame:
    """Cells as they stood at ``as_of_seq`` (default: lower median of the log's distinct seqs).

    Batches are validated whole, over all their changes, before the cut.
    """
    log = _log(spark, tables_dir)
    if as_of_seq is None:
        as_of_seq = lower_median(log, "seq")
    accepted = C.accepted_changes(C.checked_changes(log, _tables(spark, tables_dir)))
    return C.current_cells(accepted.filter(F.col("seq") <= F.lit(as_of_seq)))


def cell_changes_between(spark: SparkSession, tables_dir: str, from_seq: int | None = None, to_seq: int | None = None) -> DataFrame:
    """What to add, remove and change in a copy of the cells made at ``from_seq`` to bring it to ``to_seq``.

    The defaults are the lower median of the log's distinct seqs and its greatest seq.
    """
    log = _log(spark, tables_dir)
    if from_seq is None:
        from_seq = lower_median(log, "seq")
    if to_seq is None:
        to_seq = log.agg(F.max("seq")).first()[0]
    return C.changes_between(_accepted(spark, tables_dir), from_seq or 0, to_seq or 0)


COMPACTED_SCHEMA = "table_name string, row_key string, family string, qualifier string, seq long, op string, value string"


def compact_log(spark: SparkSession, changes: DataFrame, log_root: str) -> DataFrame:
    """Write the compacted log as a new snapshot and switch readers to it.

    The switch is a commit record written only after the snapshot is complete,
    so a failed compaction leaves the previous log in place; compacting the
    compacted log again yields the same rows.
    """
    table = VersionedTable(spark, log_root, COMPACTED_SCHEMA)
    table.commit(f"compaction-{len(table.commits())}", C.compacted_log(changes))
    return table.current()


def cell_log_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the accepted changes as a log, then replace that log by its compacted form."""
    root = new_run_dir(spark, "cell-compaction")
    log = VersionedTable(spark, root, COMPACTED_SCHEMA)
    log.commit("accepted-changes", _accepted(spark, tables_dir).select(*log.current().columns))
    return compact_log(spark, log.current(), root)


# -- catalog jobs ------------------------------------------------------------------------

def create_namespaces(store: CellStore, tables: DataFrame) -> DataFrame:
    """Create every namespace of the declared tables: (namespace, existed)."""
    spaces = sorted(r[0] for r in tables.select("namespace").distinct().collect())
    rows = [(ns, store.create_namespace(ns)) for ns in spaces]
    return store.spark.createDataFrame(rows, "namespace string, existed boolean")


def create_cell_tables(store: CellStore, tables: DataFrame) -> DataFrame:
    """Create namespaces first, then each missing table with its families: (table_name, created)."""
    declared = tables.select("table_name", "families", "namespace").collect()
    for ns in sorted({r["namespace"] for r in declared}):
        store.create_namespace(ns)
    rows = [(r["table_name"], store.create_table(r["table_name"], list(r["families"]))) for r in declared]
    return store.spark.createDataFrame(rows, "table_name string, created boolean")


def drop_cell_tables(store: CellStore, tables: DataFrame) -> DataFrame:
    """Drop every declared table with its data; fails naming any table that is missing."""
    names = [r[0] for r in tables.select("table_name").collect()]
    dropped = store.drop_tables(names)
    return store.spark.createDataFrame([(t, True) for t in dropped], "table_name string, dropped boolean")


def namespace_create(spark: SparkSession, tables_dir: str, store: CellStore | None = None) -> DataFrame:
    """Create the declared namespaces in ``store``, by default a new one."""
    return create_namespaces(store or fresh_store(spark, "cells"), _tables(spark, tables_dir))


def cell_table_create(spark: SparkSession, tables_dir: str, store: CellStore | None = None) -> DataFrame:
    """Create the declared tables in ``store``, by default a new one."""
    return create_cell_tables(store or fresh_store(spark, "cells"), _tables(spark, tables_dir))


def apply_change_log(store: CellStore, log: DataFrame, tables: DataFrame) -> DataFrame:
    """Validate the log batch by batch, append accepted changes, quarantine rejected batches.

    The checked log and its accepted changes are written once, so validation runs a
    single time and later steps read finished files; one job resolves the cells of all tables. Appends skip seqs already
    in a table, so re-running over the same log leaves the tables unchanged.
    Returns per declared table: good_batches, bad_batches, changes, cells.
    """
    spark = store.spark
    checked = saved(C.checked_changes(log, tables), "checked-changes")
    quarantine(spark, checked, f"{store.root}/quarantine")
    accepted = saved(C.accepted_changes(checked), "accepted-changes")
    logs = []
    for table in tables.select("table_name", "families").collect():
        store.create_table(table["table_name"], list(table["families"]))
        store.append(table["table_name"], accepted.filter(F.col("table_name") == table["table_name"]))
        logs.append(store.log(table["table_name"]).select(*C.CHANGE_COLS))
    current = saved(C.current_cells(reduce(DataFrame.unionByName, logs, accepted.limit(0))), "current-cells")
    bad = C.bad_batches(checked).withColumn("_bad", F.lit(True))
    per_table = (
        checked.join(bad, "batch_id", "left")
        .groupBy("table_name")
        .agg(
            F.count_distinct(F.when(F.col("_bad").isNull(), F.col("batch_id"))).alias("good_batches"),
            F.count_distinct(F.when(F.col("_bad"), F.col("batch_id"))).alias("bad_batches"),
            F.count_distinct(F.when(F.col("_bad").isNull(), F.col("seq"))).alias("changes"),
        )
    )
    cell_counts = current.groupBy("table_name").agg(F.count(F.lit(1)).alias("cells"))
    report = tables.select("table_name").join(per_table, "table_name", "left").join(cell_counts, "table_name", "left")
    return report.select(
        "table_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["good_batches", "bad_batches", "changes", "cells"]],
    )


def cell_batch_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apply_change_log(fresh_store(spark, "cells"), _log(spark, tables_dir), _tables(spark, tables_dir))


def _stored_table(spark: SparkSession, tables_dir: str, table_name: str, changes: DataFrame) -> CellStore:
    """A new store in which the declared table ``table_name`` holds ``changes``."""
    declared = _tables(spark, tables_dir).filter(F.col("table_name") == table_name).first()
    store = fresh_store(spark, "cells")
    store.create_table(table_name, list(declared["families"]) if declared else [])
    store.append(table_name, saved(changes.filter(F.col("table_name") == table_name), "table-changes"))
    return store


def cell_scan_range(spark: SparkSession, tables_dir: str, table_name: str = STUDENTS, start: str | None = "N", stop: str | None = "\u00c9") -> DataFrame:
    """Store the accepted changes of one table and scan its cells from row key ``start`` up to but not including ``stop``."""
    return _stored_table(spark, tables_dir, table_name, _accepted(spark, tables_dir)).scan(table_name, start, stop)


def delete_cells(store: CellStore, table_name: str, cells: DataFrame) -> DataFrame:
    """Delete the listed cells from a stored table, make sure that none is left, and scan the rest."""
    store.delete(table_name, cells)
    if not store.get(table_name, cells).isEmpty():
        raise RuntimeError(f"{table_name} still holds cells that were deleted")
    return store.scan(table_name)


def cell_delete_student_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the students' current cells, delete the student id of everyone in the records, and return what remains in scan order."""
    current = cell_current_state(spark, tables_dir).withColumns({"batch_id": F.lit(None).cast("long"), "op": F.lit("put")})
    store = _stored_table(spark, tables_dir, STUDENTS, current)
    names = read_table(spark, tables_dir, "student_records").select(F.col("name").alias("row_key"))
    return delete_cells(store, STUDENTS, names.withColumns({"family": F.lit("info"), "qualifier": F.lit("student_id")}))


def load_records(store: CellStore, records: DataFrame, table_name: str = STUDENTS) -> None:
    """Write each record as one cell per non-NULL attribute, later student ids winning."""
    store.create_table(table_name, sorted(set(STUDENT_FAMILIES.values())))
    unique = records.select("name", *STUDENT_FAMILIES).distinct()
    base = store.next_seq(table_name)
    first_id = unique.agg(F.min("student_id")).first()[0] or 0
    ordered = unique.withColumn("_order", F.col("student_id") - F.lit(first_id))
    cells = C.records_to_cells(ordered, "name", STUDENT_FAMILIES, F.lit(base), "_order")
    store.append(table_name, cells.withColumn("batch_id", F.lit(None).cast("long")))


def student_load_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = fresh_store(spark, "students")
    load_records(store, read_table(spark, tables_dir, "student_records"))
    return C.scan(C.current_cells(store.log(STUDENTS).select(*C.CHANGE_COLS)), STUDENTS)


def class_score_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = read_table(spark, tables_dir, "student_records")
    return records.groupBy("class").agg(
        F.count(F.lit(1)).alias("students"),
        F.avg("understanding").alias("avg_understanding"),
        F.avg("programming").alias("avg_programming"),
    )
