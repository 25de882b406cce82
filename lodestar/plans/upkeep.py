"""Work on a stored warehouse between nightly loads: emptying, late students, history and published reports."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.operators.joins import sized_broadcast
from lodestar.operators.keys import max_key
from lodestar.operators.quality import KEYS_TO_EVERY_TASK
from lodestar.plans import reports
from lodestar.plans.ingest import ingest
from lodestar.plans.refresh import stored_star
from lodestar.plans.warehouse import student_rows
from lodestar.sources.tables import Warehouse
from lodestar.specs import (
    DIM_COURSE,
    DIM_DATE,
    DIM_STUDENT,
    FACT_ENROLMENTS,
    OLTP_COURSES,
    OLTP_ENROLMENTS,
    OLTP_PAYMENTS,
    OLTP_STUDENTS,
    OLTP_TABLES,
    SOURCES,
    STUDENTS,
    WAREHOUSE_TABLES,
    TableSpec,
)

# Which tables each table's rows refer to.
REFERENCES = {
    OLTP_ENROLMENTS: (OLTP_STUDENTS, OLTP_COURSES),
    OLTP_PAYMENTS: (OLTP_STUDENTS, OLTP_COURSES),
    FACT_ENROLMENTS: (DIM_DATE, DIM_STUDENT, DIM_COURSE),
}
GENERATED_KEYS = {DIM_STUDENT: "student_key", DIM_COURSE: "course_key", FACT_ENROLMENTS: "fact_enrolment_id"}


class BrokenRuleError(ValueError):
    """Rows to append break a rule of their table; nothing was appended."""


def with_dependants(tables: Iterable[TableSpec]) -> set[TableSpec]:
    """The tables and all that refer to them, directly or through others."""
    found = set(tables)
    while more := {t for t, parents in REFERENCES.items() if t not in found and found & set(parents)}:
        found |= more
    return found


def truncate_tables(store: Warehouse, tables: Iterable[TableSpec]) -> DataFrame:
    """Empty tables with all that refer to them; one row per stored table: its rows before and after, and its next key.

    Generated keys follow the largest stored one, so those of an emptied table begin at 1 again.
    """
    gone, rows = with_dependants(tables), []
    before = {t: store.read(t).count() for t in WAREHOUSE_TABLES}
    for t in reversed(WAREHOUSE_TABLES):  # children before their parents
        if t in gone:
            store.empty(t)
    for t in WAREHOUSE_TABLES:
        stored = store.read(t)
        next_key = max_key(stored, GENERATED_KEYS[t]) + 1 if t in GENERATED_KEYS else None
        rows.append((t.namespace, t.name, before[t], stored.count(), next_key))
    return store.spark.createDataFrame(
        rows, "namespace string, table_name string, rows_before bigint, rows_after bigint, next_key bigint")


def check_appendable(store: Warehouse, added: dict[TableSpec, DataFrame]) -> None:
    """Raise unless every row has its required values, a new id and known parents, counting rows added together."""
    for table, rows in added.items():
        key = table.key[0]
        missing = reduce(lambda a, b: a | b, [F.col(n).isNull() for n, _, required in table.columns if required])
        if not rows.where(missing).isEmpty():
            raise BrokenRuleError(f"{table.qualified}: a required value is missing")
        if not rows.groupBy(key).count().where("count > 1").isEmpty() or not rows.join(
                store.read(table).select(key), key, "left_semi").isEmpty():
            raise BrokenRuleError(f"{table.qualified}: an id is there already")
        for parent in REFERENCES.get(table, ()):
            known = store.read(parent).select(*parent.key)
            if parent in added:
                known = known.unionByName(added[parent].select(*parent.key))
            if not rows.join(known, list(parent.key), "left_anti").isEmpty():
                raise BrokenRuleError(f"{table.qualified}: a row refers to no row of {parent.qualified}")


def append_together(store: Warehouse, added: dict[TableSpec, DataFrame]) -> dict[TableSpec, DataFrame]:
    """Append rows to several tables after all of them are written aside and checked; returns what was appended."""
    aside = {t: store.rows_in(t, store.write_aside(t, rows)) for t, rows in added.items()}
    check_appendable(store, aside)
    for table, rows in aside.items():
        store.append(table, rows)
    return aside


def backfill_late_students(store: Warehouse, next_students: DataFrame, raw: dict[str, DataFrame]) -> DataFrame:
    """Append the students that a later extract adds, and the records that waited for them.

    Returns one row per appended record. Stored rows stay as they are, and what
    is stored already is not appended again, so a second run appends nothing.
    """
    def unknown(rows: DataFrame, table: TableSpec) -> DataFrame:
        stored = store.read(table).select(*table.key)
        return rows.join(stored, list(table.key), "left_anti").select(*table.names)

    late = unknown(ingest(next_students, STUDENTS).accepted, OLTP_STUDENTS).checkpoint()
    parents = {"students": store.read(OLTP_STUDENTS).select("student_id").unionByName(late.select("student_id")),
               "courses": store.read(OLTP_COURSES).select("course_id")}
    added = {OLTP_STUDENTS: late}
    for name in ("enrolments", "payments"):
        table, key = OLTP_TABLES[name], SOURCES[name].key
        # Ids are compared first: only rows of records that are not stored are validated again.
        waiting = raw[name].select(key).join(store.read(table).select(key), key, "left_anti").distinct().checkpoint()
        rows = raw[name].join(sized_broadcast(waiting, KEYS_TO_EVERY_TASK), key, "left_semi")
        added[table] = ingest(rows, SOURCES[name], parents).accepted.select(*table.names)
    done = append_together(store, added)
    return reduce(DataFrame.unionByName, [
        rows.select(F.lit(t.name).alias("table_name"), F.col(t.key[0]).alias("record_id"), "student_id") for t, rows in done.items()])


# History of the student dimension -----------------------------------------

ATTRIBUTES = ["full_name", "gender", "country"]
STUDENT_HISTORY = TableSpec("dw", "student_history", (
    ("student_id", "bigint", True), ("version", "int", True), ("full_name", "string", False), ("gender", "string", False),
    ("country", "string", False), ("first_extract", "int", True), ("last_extract", "int", True),
), ("student_id", "version"))


def extend_student_history(store: Warehouse, accepted: DataFrame, extract: int) -> None:
    """Take extract number ``extract`` into the stored history.

    A student whose attributes are those of the extract before stays in the same
    version; any other accepted student begins a new one. The same extract can
    be taken again: its own traces are removed first.
    """
    store.create(STUDENT_HISTORY)
    before = store.read(STUDENT_HISTORY).where(F.col("first_extract") < extract).withColumn(
        "last_extract", F.least("last_extract", F.lit(extract - 1)))
    now = student_rows(accepted).select("student_id", *[F.col(a).alias(f"_{a}") for a in ATTRIBUTES], F.lit(True).alias("_here"))
    same = reduce(lambda a, b: a & b, [F.col(a).eqNullSafe(F.col(f"_{a}")) for a in ATTRIBUTES])
    goes_on = F.coalesce(F.col("_here") & (F.col("last_extract") == extract - 1) & same, F.lit(False))
    held = before.join(now, "student_id", "left").withColumn("_goes_on", goes_on)
    versions = held.groupBy("student_id").agg(F.max("version").alias("version"), F.max("_goes_on").alias("_goes_on"))
    new = now.join(versions, "student_id", "left").where(~F.coalesce("_goes_on", F.lit(False))).select(
        "student_id", (F.coalesce("version", F.lit(0)) + 1).cast("int").alias("version"),
        *[F.col(f"_{a}").alias(a) for a in ATTRIBUTES], F.lit(extract).alias("first_extract"), F.lit(extract).alias("last_extract"))
    kept = held.withColumn("last_extract", F.when(F.col("_goes_on"), F.lit(extract)).otherwise(F.col("last_extract")))
    store.replace(STUDENT_HISTORY, kept.select(*STUDENT_HISTORY.names).unionByName(new))


def student_history(store: Warehouse, latest: int) -> DataFrame:
    """Every version; those of the latest extract are current."""
    return store.read(STUDENT_HISTORY).withColumn("is_current", F.col("last_extract") == latest)


# Reports for readers --------------------------------------------------------

def publish_reports(store: Warehouse) -> DataFrame:
    """Write the standard reports as tables ``reports.<name>``, replacing earlier editions.

    All of them read the warehouse as it is at the start. Returns each report's
    rows and, where it has one, the sum of its revenue column.
    """
    star, rows = stored_star(store), []
    written = {}
    for name, report in reports.STANDARD.items():
        result = report(star)
        table = TableSpec("reports", name, tuple((f.name, f.dataType.simpleString(), False) for f in result.schema))
        written[table] = store.write_aside(table, result)
    for table, folder in written.items():  # no edition changes before all are written
        store.create(table)
        store.point_at(table, folder)
        edition = store.read(table)
        revenue = F.coalesce(F.sum("total_revenue"), F.lit(0)) if "total_revenue" in edition.columns else F.lit(None)
        rows.append(edition.agg(F.count("*").alias("rows_written"), revenue.cast("decimal(22,2)").alias("total_revenue")).select(
            F.lit(table.name).alias("report_name"), "rows_written", "total_revenue"))
    return reduce(DataFrame.unionByName, rows)
