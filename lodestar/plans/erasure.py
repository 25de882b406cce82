"""Erase the personal data of students who left the source system."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.operators.joins import sized_broadcast
from lodestar.plans.refresh import QUARANTINE
from lodestar.plans.upkeep import ATTRIBUTES, STUDENT_HISTORY
from lodestar.sources.tables import Warehouse
from lodestar.specs import DIM_STUDENT, OLTP_ENROLMENTS, OLTP_PAYMENTS, OLTP_STUDENTS, TableSpec


def departed_students(extract: DataFrame, next_extract: DataFrame) -> DataFrame:
    """Ids in the first raw extract that no row of the next one holds, valid or not."""
    return extract.select("student_id").distinct().join(next_extract.select("student_id"), "student_id", "left_anti")


def blank_attributes(store: Warehouse, table: TableSpec, gone: DataFrame) -> int:
    """Set name, gender and country of the students to null; returns how many rows held any of them."""
    marked = store.read(table).join(gone.withColumn("_gone", F.lit(True)), "student_id", "left")
    held = F.col("_gone") & F.coalesce(*ATTRIBUTES).isNotNull()
    n = marked.where(held).count()
    if n:
        store.replace(table, marked.select(*[
            F.when(F.col("_gone").isNull(), F.col(c)).alias(c) if c in ATTRIBUTES else F.col(c) for c in table.names]))
    return n


def erase_students(store: Warehouse, students: DataFrame) -> DataFrame:
    """Remove the students' operational and quarantined rows, and blank their attributes in the dimension and its history.

    ``students`` has the column student_id. The fact and the dimension's keys
    stay, so booked revenue does too, and later loads find the students known
    and do not fill them in again. Returns rows removed, blanked and left per
    table. A second run finishes what a stop left over. Folders of earlier loads,
    which no table reads any more, are not deleted here.
    """
    gone = sized_broadcast(students.select("student_id").distinct().checkpoint())
    refused = gone.select(F.lit("students").alias("table_name"), F.col("student_id").alias("source_key"))
    counts = []
    for table, keys in ((OLTP_PAYMENTS, gone), (OLTP_ENROLMENTS, gone), (OLTP_STUDENTS, gone), (QUARANTINE, refused)):
        before = store.read(table)
        n, removed = before.count(), before.join(keys, keys.columns, "left_semi").count()
        if removed:
            store.replace(table, before.join(keys, keys.columns, "left_anti"))
        counts.append((table.name, removed, 0, n - removed))
    counts.append((DIM_STUDENT.name, 0, blank_attributes(store, DIM_STUDENT, gone), store.read(DIM_STUDENT).count()))
    if store.exists(STUDENT_HISTORY):
        blank_attributes(store, STUDENT_HISTORY, gone)
    return store.spark.createDataFrame(counts, "table_name string, rows_removed bigint, rows_blanked bigint, rows_left bigint")
