"""Streaming per-movie rating counts from a landing folder of rating lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.delimited import parse_ratings
from quarry.streaming.sinks import keyed_rows, upsert_keys

LINES_SCHEMA = "line_id long, file string, line string"
COUNTS_SCHEMA = "movieid int, ratings long, rated long, rate_sum long"


def run_movie_counts(spark: SparkSession, landing_dir: str, state_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Process every file now in the landing folder; return movieid, ratings, rated, rate_sum, avgrate.

    The file source records which files each micro-batch consumed and the
    sink commits per micro-batch, so a restart neither skips nor repeats lines.
    """
    lines = spark.readStream.schema(LINES_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    parsed = parse_ratings(lines.select("line_id", "line")).filter(F.col("movieid").isNotNull())
    counts = parsed.groupBy("movieid").agg(
        F.count(F.lit(1)).alias("ratings"), F.count("rate").alias("rated"), F.sum("rate").cast("long").alias("rate_sum")
    )
    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(upsert_keys(f"{state_dir}/table", COUNTS_SCHEMA, ["movieid"]))
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    result = keyed_rows(spark, f"{state_dir}/table", COUNTS_SCHEMA, ["movieid"])
    return result.withColumn(
        "rate_sum", F.coalesce("rate_sum", F.lit(0)).cast("long")
    ).withColumn("avgrate", F.when(F.col("rated") > 0, F.col("rate_sum") / F.col("rated")))
