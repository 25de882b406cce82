"""The nightly load: raw extracts to operational tables, dimensions and fact.

Steps, in order:

1. ``validate``: every source has its columns, checked before any write;
2. ``operational``: read and check all four sources, then replace the
   operational tables with the accepted rows (parents first) and the
   quarantine with the rejected ones;
3. ``dim_date``, ``dim_student``, ``dim_course``: append rows for new keys;
4. ``fact``: rebuild the enrolment fact from the stored tables.

Every step reads what earlier steps stored, so the load can stop after any
step (or in the middle of a write, which is never committed) and a second
run finishes it: replaced tables are rewritten, and dimension appends find
their rows already stored. Rerunning on the same input changes no row, and the
load time stamped on students and courses stays that of the first load.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.plans.ingest import IngestResult, ingest
from lodestar.plans.warehouse import fact_rows, new_dim_course_rows, new_dim_date_rows, new_dim_student_rows, number_fact
from lodestar.session import configure, stored, work_root
from lodestar.sources.raw import select_source_columns
from lodestar.sources.tables import Warehouse, fingerprint
from lodestar.specs import (
    DIM_COURSE,
    DIM_DATE,
    DIM_STUDENT,
    FACT_ENROLMENTS,
    LOAD_ORDER,
    OLTP_TABLES,
    SOURCES,
    WAREHOUSE_TABLES,
    TableSpec,
)

STEPS = ("validate", "operational", "dim_date", "dim_student", "dim_course", "fact")

QUARANTINE = TableSpec("audit", "quarantine", (
    ("table_name", "string", True), ("source_key", "bigint", False), ("rule", "string", True),
    ("column_name", "string", False), ("raw_row", "string", True),
))
LOAD_STATS = TableSpec("audit", "load_stats", (
    ("table_name", "string", True), ("rows_read", "bigint", True), ("rows_loaded", "bigint", True),
    ("rows_collapsed", "bigint", True), ("rows_rejected", "bigint", True),
))


def create_warehouse_tables(store: Warehouse) -> list[tuple[str, str, bool]]:
    """Create the namespaces and the eight tables where absent; existing ones are untouched."""
    return [(t.namespace, t.name, store.create(t)) for t in WAREHOUSE_TABLES]


def empty_warehouse(store: Warehouse) -> Warehouse:
    """Create the tables where absent and leave all of them without rows."""
    for spec in WAREHOUSE_TABLES:
        if not store.create(spec):
            store.empty(spec)
    return store


class NightlyLoad:
    """One run of the load over the given raw extracts into ``store``."""

    def __init__(self, store: Warehouse, raw: dict[str, DataFrame], load_time: datetime | None = None):
        self.store = store
        self.spark: SparkSession = store.spark
        self.raw = raw
        self.load_time = load_time or datetime.now(timezone.utc)
        self.ingested: dict[str, IngestResult] | None = None

    def validate(self) -> None:
        """Every source has the needed columns; raises before anything is written."""
        self.raw = {n: select_source_columns(self.raw[n], SOURCES[n]) for n in LOAD_ORDER}

    def operational(self) -> None:
        """Replace the operational tables, the quarantine and the load counts.

        No table changes before all sources are read and written aside, so an
        unreadable source leaves the warehouse as it was. Children check their
        references against the parents' written keys, a narrow scan instead
        of recomputing the parents' validation. Per source, the accepted and the
        rejected rows are written while the per-key summary both
        need is kept in memory (spilling to disk). The counts come from the
        written rows and the raw row count.
        """
        for spec in (QUARANTINE, LOAD_STATS):
            self.store.create(spec)
        written, stats = {}, []
        rejected = self.store.new_folder(QUARANTINE)
        self.ingested = {}
        for name in LOAD_ORDER:
            spec, table = SOURCES[name], OLTP_TABLES[name]
            parents = {p: self.spark.read.parquet(written[p]).select(SOURCES[p].key) for _, p in spec.parents}
            res = ingest(self.raw[name], spec, parents, self.load_time, persist=True)
            self.ingested[name] = res
            try:
                written[name] = self.store.write_aside(table, res.accepted)
                res.quarantine.write.mode("append").parquet(rejected)
            finally:
                res.release()
            stats.append((name, self.raw[name].count(), self.spark.read.parquet(written[name]).count()))
        for name, folder in written.items():
            self._point_if_changed(OLTP_TABLES[name], folder, SOURCES[name].stamp_load_time)
        self.store.point_at(QUARANTINE, rejected)
        n_rejected = self.store.read(QUARANTINE).groupBy("table_name").count()
        counts = self.spark.createDataFrame(stats, "table_name string, rows_read long, rows_loaded long")
        refused = F.coalesce("count", F.lit(0))
        self.store.replace(LOAD_STATS, counts.join(n_rejected, "table_name", "left").select(
            "table_name", "rows_read", "rows_loaded", (F.col("rows_read") - F.col("rows_loaded") - refused).alias("rows_collapsed"),
            refused.alias("rows_rejected")).coalesce(1))

    def _point_if_changed(self, spec: TableSpec, folder: str, stamped: bool) -> None:
        """Take on written rows, unless they differ from the stored ones in the load time alone."""
        if stamped:
            cols = [c for c in spec.names if c != "created_at"]
            if fingerprint(self.store.rows_in(spec, folder), cols) == fingerprint(self.store.read(spec), cols):
                return
        self.store.point_at(spec, folder)

    def _oltp(self, name: str) -> DataFrame:
        return self.store.read(OLTP_TABLES[name])

    def dim_date(self) -> None:
        stored = self.store.read(DIM_DATE)
        new = new_dim_date_rows(self._oltp("enrolments"), self._oltp("payments"), stored)
        self._append_if_any(DIM_DATE, new)

    def dim_student(self) -> None:
        new = new_dim_student_rows(self._oltp("students"), self.store.read(DIM_STUDENT))
        self._append_if_any(DIM_STUDENT, new)

    def dim_course(self) -> None:
        new = new_dim_course_rows(self._oltp("courses"), self.store.read(DIM_COURSE))
        self._append_if_any(DIM_COURSE, new)

    def _append_if_any(self, spec: TableSpec, new: DataFrame) -> None:
        """Add new rows; a rerun finds them stored and adds nothing.

        The dimension is written anew with them, so that a stop never leaves some.
        """
        added = self.store.rows_in(spec, self.store.write_aside(spec, new))
        if not added.isEmpty():
            self.store.replace(spec, self.store.read(spec).unionByName(added))

    def fact(self) -> None:
        rows = fact_rows(self._oltp("enrolments"), self._oltp("payments"),
                         self.store.read(DIM_STUDENT), self.store.read(DIM_COURSE))
        self.store.replace(FACT_ENROLMENTS, number_fact(stored(rows, "fact-rows")))

    def run(self, stop_after: str | None = None) -> DataFrame:
        """Run the steps in order (up to ``stop_after``); returns the stored fact."""
        if stop_after is not None and stop_after not in STEPS:
            raise ValueError(f"unknown step {stop_after!r}; steps are {', '.join(STEPS)}")
        configure(self.spark)
        work_root(self.spark)
        for step in STEPS:
            getattr(self, step)()
            if step == "validate":
                create_warehouse_tables(self.store)
            if step == stop_after:
                break
        return self.store.read(FACT_ENROLMENTS)


def quarantine_table(store: Warehouse) -> DataFrame:
    return store.read(QUARANTINE)


def load_stats_table(store: Warehouse) -> DataFrame:
    return store.read(LOAD_STATS)


def operational_load(store: Warehouse, raw: dict[str, DataFrame], load_time: datetime | None = None) -> DataFrame:
    """Validate the four extracts and replace the operational tables; returns the row counts."""
    work_root(store.spark)
    load = NightlyLoad(store, raw, load_time)
    load.validate()
    create_warehouse_tables(store)
    load.operational()
    return load_stats_table(store).select(
        "table_name", "rows_read", "rows_loaded", "rows_collapsed", "rows_rejected").where(
        F.col("table_name").isin(*LOAD_ORDER))


def stored_star(store: Warehouse) -> dict[str, DataFrame]:
    """The stored fact and dimensions, for reports."""
    return {"fact": store.read(FACT_ENROLMENTS), "dim_date": store.read(DIM_DATE),
            "dim_student": store.read(DIM_STUDENT), "dim_course": store.read(DIM_COURSE)}
