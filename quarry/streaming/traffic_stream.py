"""Streaming traffic totals from a landing folder of log files.

Log rows (line_id, source, received_at, line) arrive as Parquet files in a
landing folder. Both jobs keep their progress and operator state in a
checkpoint folder and their results in a keyed table, so stopping and
restarting resumes where the last committed micro-batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.timecols import epoch_ms_from_digits
from quarry.operators.traffic import classify
from quarry.streaming.sinks import keyed_rows, upsert_keys

LOG_SCHEMA = "line_id long, source string, received_at timestamp, line string"
TOTALS_SCHEMA = "phone string, lines long, up long, down long, total long"
WINDOWS_SCHEMA = "phone string, window_start timestamp, lines long, up long, down long"


def _source(spark: SparkSession, landing_dir: str, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)


def run_phone_totals(spark: SparkSession, landing_dir: str, state_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Process every file now in the landing folder; return the per-phone totals table.

    A line id counts once however often it arrives: the stream de-duplicates
    on line_id with state kept in the checkpoint (no watermark, so the
    guarantee has no time limit), then keeps running sums per phone.
    """
    valid = classify(_source(spark, landing_dir, files_per_batch)).filter(F.col("status") == "valid")
    unique = valid.select("line_id", "phone", "up", "down").dropDuplicates(["line_id"])
    sums = unique.groupBy("phone").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("up").alias("up"), F.sum("down").alias("down")
    ).withColumn("total", F.col("up") + F.col("down"))
    query = (
        sums.writeStream.outputMode("update")
        .foreachBatch(upsert_keys(f"{state_dir}/table", TOTALS_SCHEMA, ["phone"]))
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return keyed_rows(spark, f"{state_dir}/table", TOTALS_SCHEMA, ["phone"])


def open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The windows that a stopped query has not closed yet, from the state it left in its checkpoint."""
    # Spark numbers stateful operators from the last one, so the aggregation is operator 0.
    state = spark.read.format("statestore").option("operatorId", 0).load(checkpoint)
    sums = F.col("value").cast("struct<lines: bigint, up: bigint, down: bigint>")
    return state.select("key.phone", F.col("key.window.start").alias("window_start"), sums.alias("sums")).select("phone", "window_start", "sums.*")


def run_hourly_windows(
    spark: SparkSession, landing_dir: str, state_dir: str, files_per_batch: int = 1, delay: str = "2 hours 1 millisecond"
) -> DataFrame:
    """Per-phone one-hour event-time windows with a watermark ``delay`` behind the newest event.

    Lines older than the watermark are dropped, so a line exactly two hours behind still counts. Once the watermark passes a window's
    end, its row is written, once and for good, and its state is released. The result also has the windows that are
    still open, as they stand. Copies of a line are removed within the watermark.
    """
    c = classify(_source(spark, landing_dir, files_per_batch), fields={"_t0": 0}).filter(F.col("status") == "valid")
    events = c.withColumn("event_time", F.timestamp_millis(epoch_ms_from_digits(F.col("_t0")))).filter(
        F.col("event_time").isNotNull()
    )
    unique = events.withWatermark("event_time", delay).dropDuplicatesWithinWatermark(["line_id"])
    windows = unique.groupBy("phone", F.window("event_time", "1 hour")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("up").alias("up"), F.sum("down").alias("down")
    ).select("phone", F.col("window.start").alias("window_start"), "lines", "up", "down")
    query = (
        windows.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{state_dir}/closed")
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    closed = spark.read.schema(WINDOWS_SCHEMA).parquet(f"{state_dir}/closed")
    return closed.unionByName(open_windows(spark, f"{state_dir}/checkpoint"))
