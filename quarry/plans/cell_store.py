"""Cell tables in the Spark catalog.

A namespace is a database and a cell table ``namespace:table`` is a managed
Parquet table holding the table's change log, partitioned by family so that
family filters prune files. The declared families live in the table
properties. Writes append whole DataFrames of changes as files sorted by row key, so
that gets and scans of a key range skip most files; reads resolve the log
(see :mod:`quarry.operators.cells`). An optional database prefix keeps several
independent stores apart in one catalog (for example one per environment).
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import cells as C
from quarry.session import saved

CELL = ["row_key", "family", "qualifier"]
FAMILIES_PROPERTY = "cells.families"
LOG_COLUMNS = "seq BIGINT, batch_id BIGINT, row_key STRING, qualifier STRING, value STRING, op STRING, family STRING"
LOG_ORDER = ["seq", "batch_id", "row_key", "qualifier", "value", "op", "family"]


def split_name(table_name: str) -> tuple[str, str]:
    namespace, _, name = table_name.partition(":")
    if not namespace or not name:
        raise ValueError(f"cell table names look like 'namespace:table', got {table_name!r}")
    return namespace, name


class CellStore:
    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix

    def database(self, namespace: str) -> str:
        return f"{self.prefix}{namespace}"

    def ident(self, table_name: str) -> str:
        namespace, name = split_name(table_name)
        return f"`{self.database(namespace)}`.`{name}`"

    # -- namespaces and tables ---------------------------------------------------
    def namespace_exists(self, namespace: str) -> bool:
        return self.spark.catalog.databaseExists(self.database(namespace))

    def create_namespace(self, namespace: str) -> bool:
        """Create the namespace unless it exists; returns whether it existed."""
        existed = self.namespace_exists(namespace)
        if not existed:
            db = self.database(namespace)
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{self.root}/{db}.db'")
        return existed

    def exists(self, table_name: str) -> bool:
        return self.spark.catalog.tableExists(self.ident(table_name))

    def create_table(self, table_name: str, families: list[str]) -> bool:
        """Create an empty table with these families; False (and no change) if it exists."""
        if self.exists(table_name):
            return False
        self.create_namespace(split_name(table_name)[0])
        props = json.dumps(list(families)).replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {self.ident(table_name)} ({LOG_COLUMNS}) USING parquet "
            f"PARTITIONED BY (family) TBLPROPERTIES ('{FAMILIES_PROPERTY}' = '{props}')"
        )
        return True

    def families(self, table_name: str) -> list[str]:
        props = self.spark.sql(f"SHOW TBLPROPERTIES {self.ident(table_name)} ('{FAMILIES_PROPERTY}')").first()
        return json.loads(props["value"])

    def drop_tables(self, table_names: list[str]) -> list[str]:
        """Drop tables with their data. Fails before dropping anything if one is missing."""
        missing = [t for t in table_names if not self.exists(t)]
        if missing:
            raise LookupError(f"cell table does not exist: {', '.join(missing)}")
        for t in table_names:
            self.spark.sql(f"DROP TABLE {self.ident(t)}")
        return list(table_names)

    # -- data ----------------------------------------------------------------------
    def log(self, table_name: str) -> DataFrame:
        """The table's change log with a table_name column added."""
        return self.spark.table(self.ident(table_name)).withColumn("table_name", F.lit(table_name))

    def append(self, table_name: str, changes: DataFrame) -> None:
        """Append changes (seq, batch_id, row_key, family, qualifier, value, op) not yet in the log.

        Fails before writing anything if a change names a family that the table does not declare.
        """
        undeclared = changes.filter(~F.coalesce(F.col("family").isin(self.families(table_name)), F.lit(False))).select("family").first()
        if undeclared:
            raise ValueError(f"{table_name} has no family {undeclared[0]!r}")
        fresh = changes.join(self.spark.table(self.ident(table_name)).select("seq"), "seq", "left_anti")
        placed = fresh.select(*LOG_ORDER).repartitionByRange("family", "row_key").sortWithinPartitions("family", "row_key", "qualifier", "seq")
        placed.write.insertInto(self.ident(table_name))

    def next_seq(self, table_name: str) -> int:
        found = self.spark.table(self.ident(table_name)).agg(F.max("seq")).first()[0]
        return 0 if found is None else found + 1

    def scan(self, table_name: str, start: str | None = None, stop: str | None = None) -> DataFrame:
        """The current cells from row key ``start`` up to but not including ``stop``, in row, family and qualifier order.

        Keys compare by their UTF-8 bytes. An empty or missing bound is none. Both bounds reach the files, which are sorted by row key.
        """
        log = self.log(table_name)
        if start:
            log = log.filter(F.col("row_key") >= start)
        if stop:
            log = log.filter(F.col("row_key") < stop)
        return C.scan(C.current_cells(log), table_name)

    def get(self, table_name: str, cells: DataFrame) -> DataFrame:
        """The current values of the listed cells (row_key, family, qualifier); absent cells give no row."""
        listed = self.log(table_name).join(cells.select(*CELL).distinct(), CELL, "left_semi")
        return C.current_cells(listed).select(*CELL, "value", "seq")

    def delete(self, table_name: str, cells: DataFrame) -> None:
        """Delete the listed cells (row_key, family, qualifier); no older value shows again.

        Writes one tombstone per listed cell that has a value, all under one new seq, so deleting twice changes nothing.
        """
        empty = {"batch_id": F.lit(None).cast("long"), "value": F.lit(None).cast("string"), "op": F.lit("delete")}
        gone = self.get(table_name, cells).withColumns({"seq": F.lit(self.next_seq(table_name)).cast("long"), **empty})
        self.append(table_name, saved(gone.select(*LOG_ORDER), "deleted-cells"))
