"""Tab-separated text output: one line per row, fields joined by single tabs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NULL_TEXT = "\\N"


def write_tab_separated(rows: DataFrame, path: str) -> None:
    """Write ``rows`` as tab-separated text lines to a new folder.

    Fails if ``path`` exists. Row order is kept: a globally sorted DataFrame is
    written as range partitions whose part files, read in name order, are in
    that same order. NULLs are written as ``\\N`` because ``concat_ws`` would
    silently skip them.
    """
    fields = [F.coalesce(F.col(c).cast("string"), F.lit(NULL_TEXT)) for c in rows.columns]
    text = rows.select(F.concat_ws("\t", *fields).alias("value"))
    text.write.mode("errorifexists").text(path)
