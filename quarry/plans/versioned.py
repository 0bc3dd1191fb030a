"""Keyed Parquet tables updated by idempotent, restartable merges.

Each merge writes a complete new snapshot folder and then a one-row commit
record naming it. Readers follow the newest commit, so a merge that dies
half-way leaves only an orphan folder and the table is unchanged; callers make merges repeatable,
so re-running one changes nothing. Snapshots
are written, never overwritten, and reading them back cuts the lineage of the
previous merge.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class VersionedTable:
    """A table at ``root``: snapshots under ``root/data``, commits under ``root/_commits``."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType | str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self._commits: list[dict] | None = None

    # -- commit log -------------------------------------------------------
    def commits(self) -> list[dict]:
        """Committed merges in commit order: dicts with tag, number, data, extra."""
        if self._commits is None:
            self._commits = self._read_commits()
        return self._commits

    def _read_commits(self) -> list[dict]:
        try:
            rows = self.spark.read.option("recursiveFileLookup", "true").json(f"{self.root}/_commits").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        found = [r.asDict() for r in rows if r["data"] is not None]
        return sorted(found, key=lambda r: r["number"])

    def committed(self, tag: str) -> bool:
        return any(c["tag"] == tag for c in self.commits())

    def current(self) -> DataFrame:
        """The newest committed snapshot (empty with the declared schema before the first merge)."""
        done = self.commits()
        if not done:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(done[-1]["data"])

    def extras(self) -> list[str]:
        """Side folders recorded with each commit (for example the ids a merge consumed)."""
        return [c["extra"] for c in self.commits() if c.get("extra")]

    # -- writing ----------------------------------------------------------
    def new_folder(self, kind: str) -> str:
        return f"{self.root}/{kind}/{uuid.uuid4().hex}"

    def commit(self, tag: str, snapshot: DataFrame, extra: DataFrame | None = None, extra_path: str | None = None) -> None:
        """Write ``snapshot`` (and ``extra``) to fresh folders, then record the commit.

        ``extra_path`` names a side folder the caller already wrote (from :meth:`new_folder`).
        """
        number = len(self.commits())
        data_path = self.new_folder("data")
        snapshot.write.mode("errorifexists").parquet(data_path)
        if extra is not None:
            extra_path = self.new_folder("extra")
            extra.write.mode("errorifexists").parquet(extra_path)
        record = self.spark.createDataFrame(
            [(tag, number, data_path, extra_path)], "tag string, number long, data string, extra string"
        )
        record.coalesce(1).write.mode("errorifexists").json(f"{self.root}/_commits/{number:010d}-{uuid.uuid4().hex[:8]}")
        self._commits = self.commits() + [{"tag": tag, "number": number, "data": data_path, "extra": extra_path}]


def read_extras(spark: SparkSession, table: VersionedTable, schema: str) -> DataFrame:
    """Union of the side folders of all commits (empty with ``schema`` if there are none)."""
    paths = table.extras()
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
