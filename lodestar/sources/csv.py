"""Read the raw extracts from comma-separated files with a header row.

Columns bind by header name, never by position: files are grouped by their
header, and each group is read with a schema in its own order, with each known
column's declared type and text for any extra column (then dropped). Fields
may be quoted, with quotes doubled inside and line breaks allowed; blank
lines are skipped and spaces and leading zeros are kept. A row with the
wrong number of fields stops the read (FAILFAST), and a missing column
raises before anything is read, so a load can check every file first.

Quoted line breaks need ``multiLine``, which reads each file in one task;
large extracts should therefore arrive as many files.
"""

from __future__ import annotations

import csv
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.sources.raw import MissingColumnError
from lodestar.specs import SourceSpec

_TYPES = {"id": T.LongType(), "int": T.IntegerType()}


def _reader(spark: SparkSession):
    return (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
            .option("mode", "FAILFAST").option("encoding", "UTF-8").option("enforceSchema", False))


def files_by_header(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files under ``path``, grouped by the column names in their first line."""
    lines = spark.read.text(path).select("value", "_metadata.file_path", "_metadata.file_block_start")
    placed = lines.where("file_block_start = 0").withColumn("line", F.monotonically_increasing_id())
    first = placed.groupBy("file_path").agg(F.min_by("value", "line").alias("header"))
    groups: dict[tuple[str, ...], list[str]] = {}
    for row in first.orderBy("file_path").collect():
        groups.setdefault(tuple(next(csv.reader([row["header"]]))), []).append(unquote(row["file_path"]))
    return groups


def read_csv_source(spark: SparkSession, path: str, spec: SourceSpec) -> DataFrame:
    """One extract from CSV files, with the columns of ``spec`` in spec order.

    Files may differ in the order of their columns and in further columns. A
    landing time column absent from the files is added as null: the files
    carry no arrival time.
    """
    groups = files_by_header(spark, path)
    for names, files in groups.items():
        missing = [c for c in spec.names if c not in names]
        if missing:
            raise MissingColumnError(f"{files[0]}: missing column(s) {', '.join(missing)}")
    if not groups:
        raise MissingColumnError(f"{path}: no header")
    types = {c.name: _TYPES.get(c.kind, T.StringType()) for c in spec.columns} | {spec.arrival_column: T.TimestampType()}
    parts = []
    for names, files in groups.items():
        schema = T.StructType([T.StructField(n, types.get(n, T.StringType())) for n in names])
        df = _reader(spark).schema(schema).csv(files)
        if spec.arrival_column and spec.arrival_column not in names:
            df = df.withColumn(spec.arrival_column, F.lit(None).cast("timestamp"))
        parts.append(df.select(*spec.raw_names))
    return reduce(DataFrame.unionByName, parts)


def check_csv_source(spark: SparkSession, path: str, spec: SourceSpec) -> int:
    """Read every row once; raises on a row with the wrong field count. Returns the row count."""
    return read_csv_source(spark, path, spec).count()


def read_csv_sources(spark: SparkSession, folder: str, specs: dict[str, SourceSpec]) -> dict[str, DataFrame]:
    """Read and check every extract ``<folder>/<name>`` before returning any of them.

    Each file set is read once in full, so a missing column or a row with the
    wrong field count raises here, before the caller writes anything.
    """
    frames = {name: read_csv_source(spark, f"{folder.rstrip('/')}/{name}", spec) for name, spec in specs.items()}
    for df in frames.values():
        df.count()
    return frames
