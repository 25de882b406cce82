"""Read raw extracts stored as Parquet, binding columns by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestar.specs import SOURCES, SourceSpec


class MissingColumnError(ValueError):
    """A source lacks a column the load needs; nothing may be written."""


def select_source_columns(df: DataFrame, spec: SourceSpec, table: str | None = None) -> DataFrame:
    """Keep the spec's columns by name, in spec order; extra columns are dropped."""
    present = set(df.columns)
    missing = [c for c in spec.raw_names if c not in present]
    if missing:
        raise MissingColumnError(f"{table or spec.name}: missing column(s) {', '.join(missing)}")
    return df.select(*spec.raw_names)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One Parquet table of a source folder, all columns."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def read_source(spark: SparkSession, source_dir: str, name: str, spec: SourceSpec | None = None) -> DataFrame:
    """A raw extract with exactly the columns of its spec.

    ``name`` is the table to read (for example ``students_next``); ``spec`` is
    the source it conforms to and defaults to the source of that name.
    """
    spec = spec or SOURCES[name]
    return select_source_columns(read_table(spark, source_dir, name), spec, name)


def read_sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The four raw extracts of the nightly load."""
    return {n: read_source(spark, source_dir, n) for n in SOURCES}
