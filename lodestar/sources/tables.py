"""Stored tables: the warehouse's tables in the session catalog, and folders that streams write batch by batch."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.specs import TableSpec


class Warehouse:
    """Parquet tables of the session catalog, with their data under one shared folder.

    A load writes its rows to a new folder first and then points the table at
    it, so a write stopped half-way is never read and readers that have begun
    keep the folder they read. ``prefix`` is put before the namespaces, for
    several warehouses in one catalog.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix

    def name(self, spec: TableSpec) -> str:
        return f"{self.prefix}{spec.qualified}"

    def new_folder(self, spec: TableSpec) -> str:
        return f"{self.root}/{spec.namespace}/{spec.name}/{uuid.uuid4().hex}"

    def exists(self, spec: TableSpec) -> bool:
        return self.spark.catalog.tableExists(self.name(spec))

    def create(self, spec: TableSpec) -> bool:
        """Create an empty table where absent; True if it was created."""
        namespace = f"{self.prefix}{spec.namespace}"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{self.root}/{spec.namespace}'")
        if self.exists(spec):
            return False
        self.spark.sql(f"CREATE TABLE {self.name(spec)} ({spec.ddl()}) USING parquet LOCATION '{self._empty(spec)}'")
        return True

    def _empty(self, spec: TableSpec) -> str:
        return self.write_aside(spec, self.spark.createDataFrame([], spec.ddl()))

    def read(self, spec: TableSpec) -> DataFrame:
        return self.spark.table(self.name(spec))

    def folder(self, spec: TableSpec) -> str:
        """Where the table's data lie now."""
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(spec)}").where("col_name = 'Location'")
        return rows.first()["data_type"]

    def write_aside(self, spec: TableSpec, df: DataFrame) -> str:
        """Write rows to a new folder that no table reads yet."""
        folder = self.new_folder(spec)
        df.select(*spec.names).write.parquet(folder)
        return folder

    def rows_in(self, spec: TableSpec, folder: str) -> DataFrame:
        return self.spark.read.schema(spec.ddl()).parquet(folder)

    def point_at(self, spec: TableSpec, folder: str) -> None:
        """Make the table consist of what a folder holds."""
        self.spark.sql(f"ALTER TABLE {self.name(spec)} SET LOCATION '{folder}'")
        self.spark.catalog.refreshTable(self.name(spec))

    def replace(self, spec: TableSpec, df: DataFrame) -> None:
        self.point_at(spec, self.write_aside(spec, df))

    def append(self, spec: TableSpec, df: DataFrame) -> None:
        df.select(*spec.names).write.insertInto(self.name(spec))

    def empty(self, spec: TableSpec) -> None:
        """Leave the table without rows; its columns stay."""
        self.point_at(spec, self._empty(spec))


class BatchTables:
    """Tables that streams write: one folder per micro-batch, under a shared root.

    A batch that runs again after a stop overwrites its own folder, so every
    batch counts once. ``feed`` keeps several writers of one table apart.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _folder(self, spec: TableSpec) -> str:
        return f"{self.root}/{spec.namespace}/{spec.name}"

    def write(self, spec: TableSpec, df: DataFrame, batch: int, feed: str = "stream") -> None:
        df.select(*spec.names).write.mode("overwrite").parquet(f"{self._folder(spec)}/feed={feed}/batch={batch}")

    def _all(self, spec: TableSpec) -> DataFrame:
        schema = T.StructType.fromDDL(f"{spec.ddl()}, feed string, batch long")
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._folder(spec))
        if not folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self._folder(spec))

    def read(self, spec: TableSpec, before: int | None = None, but_feed: str | None = None,
             batch: int | None = None) -> DataFrame:
        """All rows, or those of one ``batch``, of earlier batches than ``before`` or of other feeds than ``but_feed``."""
        rows = self._all(spec)
        if batch is not None:
            rows = rows.where(F.col("batch") == batch)
        if before is not None:
            rows = rows.where(F.col("batch") < before)
        if but_feed is not None:
            rows = rows.where(F.col("feed") != but_feed)
        return rows.select(*spec.names)

    def latest(self, spec: TableSpec, before: int | None = None) -> DataFrame:
        """The rows of the last batch (before ``before``) that wrote any."""
        rows = self._all(spec)
        if before is not None:
            rows = rows.where(F.col("batch") < before)
        last = rows.agg(F.max("batch")).first()[0]
        return rows.where(F.col("batch") == F.lit(last)).select(*spec.names)


def fingerprint(df: DataFrame, columns: list[str]) -> tuple[int, int]:
    """Order-independent content fingerprint: (row count, sum of row hashes).

    One aggregation without a shuffle; equal tables give equal fingerprints.
    """
    # Null flags keep rows that differ only in where a null sits apart.
    h = F.xxhash64(*[F.col(c) for c in columns], *[F.col(c).isNull() for c in columns]).cast("decimal(38,0)")
    row = df.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(h), F.lit(0)).alias("h")).first()
    return int(row["n"]), int(row["h"])
