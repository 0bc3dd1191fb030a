"""Named Parquet tables inside a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import table_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; callers select columns so the scan prunes the rest."""
    return spark.read.parquet(table_path(folder, name))
