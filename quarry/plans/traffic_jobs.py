"""Traffic jobs over a folder holding ``traffic_log.parquet``.

Each function takes the session and the folder and returns a DataFrame; jobs
with outputs (the text report, the upserted daily table) write under a fresh
folder inside the shared work folder and return what they read back.
"""

from __future__ import annotations

from datetime import date
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.timecols import MS_PER_DAY, utc_day_from_ms, utc_day_from_timestamp
from quarry.operators import traffic as T
from quarry.operators.sessions import gap_sessions
from quarry.session import new_run_dir, saved, temporary_tables
from quarry.sources.tables import read_table
from quarry.sources.textsink import write_tab_separated


def _log(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, tables_dir, "traffic_log").select(*cols)


def traffic_valid_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.valid_records(_log(spark, tables_dir, "line_id", "line"))


def traffic_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.rejects(_log(spark, tables_dir, "line_id", "line"))


def traffic_line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.line_quality(_log(spark, tables_dir, "line_id", "source", "line"))


def write_traffic_report(log: DataFrame, out_dir: str, rejects_dir: str | None = None, wrap32: bool = False) -> None:
    """The per-phone report job: totals written as sorted tab-separated lines to a new folder.

    Short lines are dropped silently; rejected lines go to ``rejects_dir`` when
    given. The output folder must not exist. Part files are range partitions of
    the phone order, so reading them in name order yields the sorted report.
    """
    totals = T.wrapped_phone_totals(log) if wrap32 else T.phone_totals(log)
    write_tab_separated(totals.orderBy("phone"), out_dir)
    if rejects_dir is not None:
        T.rejects(log).write.mode("errorifexists").parquet(rejects_dir)


def read_traffic_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read a written report back as typed rows in phone order."""
    parts = spark.read.option("lineSep", "\n").text(out_dir).select(F.split("value", "\t", -1).alias("f"))
    return parts.select(
        F.col("f")[0].alias("phone"),
        F.col("f")[1].cast("long").alias("up"),
        F.col("f")[2].cast("long").alias("down"),
        F.col("f")[3].cast("long").alias("total"),
    ).orderBy("phone")


def traffic_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "traffic-report")
    write_traffic_report(_log(spark, tables_dir, "line_id", "line"), f"{run}/report", f"{run}/rejects")
    return read_traffic_report(spark, f"{run}/report")


def traffic_report_int32(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "traffic-report-int32")
    write_traffic_report(_log(spark, tables_dir, "line_id", "line"), f"{run}/report", wrap32=True)
    return read_traffic_report(spark, f"{run}/report")


def traffic_overflow_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.overflow_phones(T.phone_totals(_log(spark, tables_dir, "line_id", "line")))


def traffic_totals_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.dedup_phone_totals(_log(spark, tables_dir, "line_id", "line"))


def traffic_top_phones(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return T.top_phones(T.dedup_phone_totals(_log(spark, tables_dir, "line_id", "line")), k)


def traffic_totals_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.totals_by_field(_log(spark, tables_dir, "line_id", "line"), "host", T.HOST)


def traffic_totals_by_site_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    by_type = T.totals_by_field(_log(spark, tables_dir, "line_id", "line"), "site_type", T.SITE_TYPE)
    return T.totals_with_share(by_type)


def traffic_hourly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.hourly_volume(_log(spark, tables_dir, "line_id", "line"))


def traffic_daily_phone_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = T.unique_valid_lines(_log(spark, tables_dir, "line_id", "line"), event_time=True)
    return T.daily_phone_totals(lines)


def traffic_late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.late_lines(_log(spark, tables_dir, "line_id", "received_at", "line"))


def traffic_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.status_counts(_log(spark, tables_dir, "line_id", "line"))


def traffic_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    lines = T.unique_valid_lines(_log(spark, tables_dir, "line_id", "line"), event_time=True)
    s = gap_sessions(lines, "phone", "event_ms", ["up", "down"], gap_ms=gap_minutes * 60_000)
    return s.select(
        "phone",
        F.timestamp_millis("session_start_ms").alias("session_start"),
        F.timestamp_millis("session_end_ms").alias("session_end"),
        "lines", "up", "down",
        (F.col("up") + F.col("down")).alias("total"),
    )


def traffic_approx_distinct_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.approx_distinct_phones(_log(spark, tables_dir, "line", "line_id"))


def traffic_approx_line_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.approx_line_quantiles(_log(spark, tables_dir, "line_id", "line"))


def traffic_phone_first_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.first_and_last_seen(T.unique_valid_lines(_log(spark, tables_dir, "line_id", "line"), event_time=True))


def traffic_usage_spikes(spark: SparkSession, tables_dir: str, days: int = 7, factor: int = 3) -> DataFrame:
    return T.usage_spikes(traffic_daily_phone_totals(spark, tables_dir), days, factor)


def traffic_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.retention(traffic_daily_phone_totals(spark, tables_dir))


def traffic_allowance_reached(spark: SparkSession, tables_dir: str, allowance: int = 1_000_000) -> DataFrame:
    return T.allowance_reached(T.unique_valid_lines(_log(spark, tables_dir, "line_id", "line"), event_time=True), allowance)


def traffic_peak_online(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    lines = T.unique_valid_lines(_log(spark, tables_dir, "line_id", "line"), event_time=True)
    return T.peak_online(gap_sessions(lines, "phone", "event_ms", [], gap_ms=gap_minutes * 60_000))


# -- folders of log text files --------------------------------------------------

def read_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """(source, line) for every line of the text files below ``folder``; ``source`` is the file's path inside it.

    Only a newline ends a line, so a carriage return stays in its line.
    """
    root = urlparse(folder).path.rstrip("/") + "/"
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    inside = F.substring(path, F.instr(path, root) + len(root), F.length(path))
    return spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder).select(inside.alias("source"), F.col("value").alias("line"))


def load_log_files(spark: SparkSession, folder: str, table_dir: str) -> DataFrame:
    """Load a folder of log files into the typed table at ``table_dir`` and return the table.

    The table is split by the folder that a file lies in. Each load replaces the parts of the folders that it reads and leaves all
    others, so loading twice changes nothing. Rejected lines go to a table beside it, with the counter at fault; short lines are dropped.
    """
    part = F.regexp_extract("source", "^(.*)/", 1).alias("folder")
    with temporary_tables(spark) as written:
        log = written(read_log_files(spark, folder), "log-lines")  # many small files are slow to open, so they are read once
        typed = T.typed_lines(log)
        for name, rows in (("lines", typed), ("rejects", T.rejects(log, "source"))):
            # Rows of one folder go to few tasks; else every task would write a file for every folder.
            together = rows.select("*", part).hint("rebalance", F.col("folder"))
            replacing = together.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            replacing.partitionBy("folder").parquet(f"{table_dir}/{name}")
    return spark.read.schema(typed.withColumn("folder", F.lit("")).schema).parquet(f"{table_dir}/lines").select(*typed.columns)


# -- daily deliveries merged into a table keyed by phone and day ----------------

MERGED_SCHEMA = "line_id long, phone string, up long, down long, day_number int"
DAILY_SCHEMA = "phone string, lines long, up long, down long, total long, day_number int"


def merge_delivery(spark: SparkSession, state_dir: str, delivery: DataFrame) -> None:
    """Merge one delivery's raw rows (line_id, line) into the daily totals below ``state_dir``.

    Lines not merged before are added to a table of lines that is split by day of event time. Then the totals of the days
    that the delivery touches are summed from it and replace those days' parts; other days keep their files. The
    totals always follow from the stored lines, so merging again, or after a stop half-way, leads to the same table.
    """
    day = F.unix_date(utc_day_from_ms(F.col("event_ms"))).alias("day_number")
    found = saved(T.unique_valid_lines(delivery, event_time=True).select("line_id", "phone", "up", "down", day), "delivery")
    days = [r[0] for r in found.select("day_number").distinct().collect()]
    lines = f"{state_dir}/lines"
    found.limit(0).write.mode("append").partitionBy("day_number").parquet(lines)
    known = spark.read.schema(MERGED_SCHEMA).parquet(lines).filter(F.col("day_number").isin(days)).select("line_id")
    found.join(known, "line_id", "left_anti").write.mode("append").partitionBy("day_number").parquet(lines)
    touched = spark.read.schema(MERGED_SCHEMA).parquet(lines).filter(F.col("day_number").isin(days))
    sums = touched.groupBy("phone", "day_number").agg(F.count(F.lit(1)).alias("lines"), F.sum("up").alias("up"), F.sum("down").alias("down"))
    replacing = sums.withColumn("total", F.col("up") + F.col("down")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    replacing.partitionBy("day_number").parquet(f"{state_dir}/totals")


def _received_on(day: date) -> Column:
    """Rows received on a UTC day, as a range of plain times that the scan can use to skip files."""
    start = (day - date(1970, 1, 1)).days * MS_PER_DAY
    received = F.col("received_at")
    return (received >= F.timestamp_millis(F.lit(start))) & (received < F.timestamp_millis(F.lit(start + MS_PER_DAY)))


def apply_deliveries(spark: SparkSession, log: DataFrame, state_dir: str) -> DataFrame:
    """Merge the log's deliveries (UTC date of received_at) in date order and return phone, day, lines, up, down, total."""
    with_day = log.withColumn("_delivery", utc_day_from_timestamp(F.col("received_at")))
    for day in [r[0] for r in with_day.select("_delivery").distinct().orderBy("_delivery").collect()]:
        merge_delivery(spark, state_dir, log.filter(_received_on(day)))
    totals = spark.read.schema(DAILY_SCHEMA).parquet(f"{state_dir}/totals")
    return totals.select("phone", F.date_from_unix_date("day_number").alias("day"), "lines", "up", "down", "total")


def traffic_daily_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    state = new_run_dir(spark, "traffic-daily")
    return apply_deliveries(spark, _log(spark, tables_dir, "line_id", "received_at", "line"), state)


def phone_usage_clusters(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Usage profiles: KMeans over per-phone volume, line count and hour-of-day activity."""
    from quarry.operators.models import usage_clusters

    lines = T.unique_valid_lines(_log(spark, tables_dir, "line_id", "line"), event_time=True)
    return usage_clusters(lines, k)
