"""Streaming application of cell changes, with whole-batch validation.

Changes arrive in seq order from a landing folder. A client batch is accepted
or rejected as a whole, but its changes may straddle micro-batches, so the
batch with the greatest id seen so far is held back as *pending* until a later
batch shows up (batches occupy consecutive seq ranges) or the input is
declared finished with :func:`flush`. Decided batch ids are remembered, so a
late re-delivered copy of a change follows its batch's verdict; applying it
again changes nothing because the stored newest change per cell carries its
seq.

An epoch first writes its unique changes with the checks they fail, and all later
steps read those. It then commits the newest change per cell among its own
accepted changes (tombstones included), the pending rows and the batch ids it decided.
The current cells are the newest changes of all epochs since the last one that
committed every cell, which each ``FULL_EVERY``-th does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import cells as C
from quarry.plans.versioned import VersionedTable, read_extras
from quarry.session import temporary_tables
from quarry.streaming.sinks import FULL_EVERY

CHANGE_SCHEMA = (
    "seq long, batch_id long, table_name string, row_key string, family string, qualifier string, value string, op string"
)
STATE_SCHEMA = "kind string, " + CHANGE_SCHEMA
DECISION_SCHEMA = "batch_id long, good boolean"


class CellStreamState:
    """A commit holds an epoch's newest change per cell (kind 'cell') and the
    held-back rows (kind 'pending'); the verdicts decided in an epoch are the
    commit's side folder, so every epoch commits exactly once."""

    def __init__(self, spark: SparkSession, state_dir: str, tables: DataFrame):
        self.spark = spark
        self.tables = tables
        self.table = VersionedTable(spark, f"{state_dir}/state", STATE_SCHEMA)
        self.quarantine = f"{state_dir}/quarantine"

    def _pending(self) -> DataFrame:
        return self.table.current().filter(F.col("kind") == "pending").select(*C.CHANGE_COLS)

    def _newest(self) -> DataFrame:
        """The newest change per cell, from all commits since the last that holds every cell."""
        done = self.table.commits()
        if not done:
            return C.newest_change(self.table.current())
        parts = [c["data"] for c in done[(len(done) - 1) // FULL_EVERY * FULL_EVERY :]]
        return C.newest_change(self.spark.read.schema(STATE_SCHEMA).parquet(*parts).filter(F.col("kind") == "cell"))

    def decided(self) -> DataFrame:
        return read_extras(self.spark, self.table, DECISION_SCHEMA)

    def step(self, arrived: DataFrame, tag: str, final: bool = False) -> None:
        """Fold one micro-batch (or, with ``final``, the end of input) into the state."""
        if self.table.committed(tag):
            return
        with temporary_tables(self.spark) as written:
            rows = C.unique_changes(arrived.select(*C.CHANGE_COLS).unionByName(self._pending()))
            rows = written(C.with_reasons(rows, self.tables).join(self.decided(), "batch_id", "left"), "cell-changes")
            undecided = rows.filter(F.col("good").isNull()).drop("good")
            held = F.lit(False) if final else F.col("batch_id") == F.lit(undecided.agg(F.max("batch_id")).first()[0])
            checked = undecided.filter(~held)
            verdicts = written(checked.groupBy("batch_id").agg((F.max(F.size("reasons")) == 0).alias("good")), "cell-verdicts")
            bad = verdicts.filter(~F.col("good"))
            checked.join(bad, "batch_id", "left_semi").write.mode("overwrite").parquet(f"{self.quarantine}/{tag}")
            accepted = checked.join(bad, "batch_id", "left_anti").unionByName(rows.filter("good").drop("good"))
            newest = C.newest_change(accepted)
            if len(self.table.commits()) % FULL_EVERY == 0:
                newest = C.newest_change(self._newest().unionByName(newest))
            cells = newest.select(F.lit("cell").alias("kind"), "seq", F.lit(None).cast("long").alias("batch_id"), *C.KEY, "value", "op")
            pending = undecided.filter(held).select(F.lit("pending").alias("kind"), *C.CHANGE_COLS)
            self.table.commit(tag, cells.unionByName(pending), extra=verdicts)

    def current_cells(self) -> DataFrame:
        return self._newest().filter(F.col("op") == "put").select(*C.KEY, "value", "seq")


def run_cell_stream(
    spark: SparkSession, landing_dir: str, state_dir: str, tables: DataFrame, files_per_batch: int = 1
) -> CellStreamState:
    """Process every file now in the landing folder; returns the state for reading or flushing."""
    state = CellStreamState(spark, state_dir, tables)
    source = spark.readStream.schema(CHANGE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    query = (
        source.writeStream.foreachBatch(lambda df, epoch: state.step(df, f"epoch-{epoch}"))
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return CellStreamState(spark, state_dir, tables)


def flush(state: CellStreamState) -> DataFrame:
    """Decide the held-back batch once no more input will come; returns the current cells. More input and another flush may follow."""
    empty = state.spark.createDataFrame([], CHANGE_SCHEMA)
    state.step(empty, f"flush-{len(state.table.commits())}", final=True)
    return state.current_cells()
