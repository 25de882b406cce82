"""Recover quarantined enrolments and payments whose fault can be mended."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.functions import MONEY
from lodestar.operators.quality import BD, NN, annotate_row_rules
from lodestar.plans.ingest import RAW_JSON_OPTIONS
from lodestar.plans.refresh import QUARANTINE, NightlyLoad
from lodestar.plans.upkeep import append_together
from lodestar.sources.tables import Warehouse
from lodestar.specs import ENROLMENTS, OLTP_COURSES, OLTP_STUDENTS, OLTP_TABLES, PAYMENTS, ColumnSpec, SourceSpec

DAY_FIRST = r"^\d{2}/\d{2}/\d{4}\z"
GROUPED_AMOUNT = r"^-?\d{1,3}(,\d{3})+(\.\d+)?\z"


def mended(c: ColumnSpec) -> Column:
    """The raw value, with day-first dates and amounts with grouped digits in their normal form."""
    raw = F.col(c.name)
    if c.kind == "date":
        iso = F.concat_ws("-", F.substring(raw, 7, 4), F.substring(raw, 4, 2), F.substring(raw, 1, 2))
        return F.when(raw.rlike(DAY_FIRST), iso).otherwise(raw)
    if c.kind == "amount":
        return F.when(F.trim(raw).rlike(GROUPED_AMOUNT), F.replace(raw, F.lit(","), F.lit(""))).otherwise(raw)
    return raw


def quarantined_rows(quarantine: DataFrame, spec: SourceSpec) -> DataFrame:
    """The original rows of a source's quarantined records."""
    types = {"id": "bigint", "int": "int"}
    schema = ", ".join([f"{c.name} {types.get(c.kind, 'string')}" for c in spec.columns] + [f"{spec.arrival_column} timestamp"])
    return quarantine.where(F.col("table_name") == spec.name).select(
        F.from_json("raw_row", schema, RAW_JSON_OPTIONS).alias("r")).select("r.*")


def recoverable(raw: DataFrame, spec: SourceSpec) -> DataFrame:
    """One row per record that can be read after mending: its latest valid version, unless two arrived at once."""
    rows = annotate_row_rules(raw.select(*[mended(c).alias(c.name) for c in spec.columns], spec.arrival_column), spec)
    versions = rows.where((F.col(NN) == 0) & (F.col(BD) == 0)).select(
        *[F.col(f"c_{n}").alias(n) for n in spec.names], F.col(spec.arrival_column).alias("_at")).distinct()
    at_once = versions.groupBy(spec.key, "_at").agg(F.count("*").alias("n"), F.first(F.struct(*spec.names)).alias("v"))
    return at_once.groupBy(spec.key).agg(F.max_by(F.struct("n", "v"), "_at").alias("last")).where("last.n = 1").select("last.v.*")


def reprocess_quarantine(store: Warehouse) -> DataFrame:
    """Load quarantined enrolments and payments that can be mended; returns one row per recovered record.

    Stored records stay as they are. The quarantine gives up its rows last, so
    after a stop the next run finishes the dimensions, the fact and the quarantine.
    """
    quarantine, added = store.read(QUARANTINE), {}
    for spec in (ENROLMENTS, PAYMENTS):
        table = OLTP_TABLES[spec.name]
        found = recoverable(quarantined_rows(quarantine, spec), spec).join(store.read(table).select(spec.key), spec.key, "left_anti")
        for parent in (OLTP_STUDENTS, OLTP_COURSES):
            found = found.join(store.read(parent).select(*parent.key), list(parent.key), "left_semi")
        added[table] = found
    done = append_together(store, added)
    loaded = reduce(DataFrame.unionByName, [
        store.read(t).select(F.lit(t.name).alias("table_name"), F.col(t.key[0]).alias("source_key")) for t in added])
    settled = quarantine.join(loaded, ["table_name", "source_key"], "left_semi").select("table_name", "source_key").distinct().checkpoint()
    if not settled.isEmpty():
        load = NightlyLoad(store, {})
        load.dim_date()
        load.dim_student()
        load.dim_course()
        load.fact()
        store.replace(QUARANTINE, quarantine.join(settled, ["table_name", "source_key"], "left_anti"))
    return reduce(DataFrame.unionByName, [rows.select(
        F.lit(t.name).alias("table_name"), F.col(t.key[0]).alias("record_id"), "student_id", "course_id",
        F.col("enrolment_date" if "enrolment_date" in t.names else "payment_date").alias("business_date"),
        (F.col("amount") if "amount" in t.names else F.lit(None)).cast(MONEY).alias("amount")) for t, rows in done.items()])
