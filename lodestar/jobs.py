"""Job entry points: each takes a SparkSession and the folder of raw extracts.

Each job reads the extracts (Parquet tables named students, courses,
enrolments, payments and, where needed, students_next), builds what it needs
on an empty warehouse and returns a lazy DataFrame. Jobs that store tables
write them under the session's shared work folder.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lodestar.plans import (
    checks,
    closings,
    course_mining,
    enrolment_analytics,
    erasure,
    matching,
    models,
    recovery,
    refresh,
    reports,
    upkeep,
)
from lodestar.plans.ingest import IngestResult, ingest, ingest_all
from lodestar.plans.warehouse import activity_dates as warehouse_activity_dates
from lodestar.plans.warehouse import (
    fact_rows,
    natural_key_dimensions,
    new_dim_course_rows,
    new_dim_date_rows,
    new_dim_student_rows,
    number_fact,
)
from lodestar.session import configure, new_work_path, stored, work_root
from lodestar.sources.raw import read_source, read_sources, read_table
from lodestar.sources.tables import Warehouse
from lodestar.specs import (
    DIM_COURSE,
    DIM_DATE,
    DIM_STUDENT,
    ENROLMENTS,
    FACT_ENROLMENTS,
    OLTP_COURSES,
    OLTP_STUDENTS,
    OLTP_TABLES,
    PAYMENTS,
    STUDENTS,
    WAREHOUSE_TABLES,
    TableSpec,
    spec_for,
)
from lodestar.streaming import change_feeds


@dataclass
class FreshWarehouse:
    """The warehouse built from one set of extracts on an empty store, lazily."""

    spark: SparkSession
    source_dir: str

    @cached_property
    def ingested(self) -> dict[str, IngestResult]:
        configure(self.spark)
        return ingest_all(read_sources(self.spark, self.source_dir))

    def accepted(self, name: str) -> DataFrame:
        return self.ingested[name].accepted

    @cached_property
    def dim_date(self) -> DataFrame:
        return new_dim_date_rows(self.accepted("enrolments"), self.accepted("payments"))

    @cached_property
    def dim_student(self) -> DataFrame:
        return new_dim_student_rows(self.accepted("students"))

    @cached_property
    def dim_course(self) -> DataFrame:
        return new_dim_course_rows(self.accepted("courses"))

    @cached_property
    def fact(self) -> DataFrame:
        """The numbered fact. The rows are stored first, as numbering reads them three times."""
        rows = fact_rows(self.accepted("enrolments"), self.accepted("payments"), self.dim_student, self.dim_course)
        return number_fact(stored(rows, "fact-rows"))

    # Reports read a star whose dimension rows are labelled by natural id: a
    # report depends only on the one-to-one mapping of keys to rows, never on
    # key values, so it needs neither key numbering nor the key lookups.

    @cached_property
    def report_dims(self) -> tuple[DataFrame, DataFrame]:
        return natural_key_dimensions(self.accepted("students"), self.accepted("courses"))

    @property
    def report_student(self) -> DataFrame:
        return self.report_dims[0]

    @property
    def report_course(self) -> DataFrame:
        return self.report_dims[1]

    @cached_property
    def fact_rows(self) -> DataFrame:
        """Fact rows for reports: natural ids as keys, no fact_enrolment_id."""
        return fact_rows(self.accepted("enrolments"), self.accepted("payments"), None, None)


def _wh(spark: SparkSession, source_dir: str) -> FreshWarehouse:
    return FreshWarehouse(spark, source_dir)


def _replaced(spark: SparkSession, table: TableSpec, rows: DataFrame) -> DataFrame:
    """Make the rows the whole content of a catalog table and read it back."""
    store = Warehouse(spark, new_work_path(spark, "warehouse"))
    store.create(table)
    store.replace(table, rows)
    return store.read(table)


# Operational tables -------------------------------------------------------

def _ingest(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Store a source's accepted rows in ``oltp`` and its rejected ones in ``audit.quarantine``."""
    found = _wh(spark, source_dir).ingested[name]
    _replaced(spark, refresh.QUARANTINE, found.quarantine)
    return _replaced(spark, OLTP_TABLES[name], found.accepted)


def ingest_students(spark: SparkSession, source_dir: str) -> DataFrame:
    return _ingest(spark, source_dir, "students")


def ingest_courses(spark: SparkSession, source_dir: str) -> DataFrame:
    return _ingest(spark, source_dir, "courses")


def ingest_enrolments(spark: SparkSession, source_dir: str) -> DataFrame:
    return _ingest(spark, source_dir, "enrolments")


def ingest_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return _ingest(spark, source_dir, "payments")


# Warehouse builds: the dimensions begin empty, so all their keys are new --------

def build_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return _replaced(spark, DIM_DATE, _wh(spark, source_dir).dim_date)


def build_dim_student(spark: SparkSession, source_dir: str) -> DataFrame:
    return _replaced(spark, DIM_STUDENT, _wh(spark, source_dir).dim_student)


def build_dim_course(spark: SparkSession, source_dir: str) -> DataFrame:
    return _replaced(spark, DIM_COURSE, _wh(spark, source_dir).dim_course)


def build_fact_enrolments(spark: SparkSession, source_dir: str) -> DataFrame:
    return _replaced(spark, FACT_ENROLMENTS, _wh(spark, source_dir).fact)


# Reports ----------------------------------------------------------------

def enrolments_per_semester(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.enrolments_per_semester(_wh(spark, source_dir).fact_rows)


def revenue_per_course(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return reports.revenue_per_course(w.fact_rows, w.report_course)


def average_student_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.average_student_load(_wh(spark, source_dir).fact_rows)


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return reports.monthly_revenue(w.fact_rows, w.dim_date)


def top_courses_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return reports.top_courses_by_revenue(w.fact_rows, w.report_course)


def semester_revenue_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return reports.semester_revenue_rank(w.fact_rows, w.report_course)


def revenue_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return reports.revenue_by_department(w.fact_rows, w.report_course)


def revenue_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return reports.revenue_by_country(w.fact_rows, w.report_student)


def revenue_by_level(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return reports.revenue_by_level(w.fact_rows, w.report_course)


def revenue_rollup_year_quarter_month(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return reports.revenue_rollup_year_quarter_month(w.fact_rows, w.dim_date)


def cumulative_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return reports.cumulative_monthly_revenue(w.fact_rows, w.dim_date)


def revenue_growth_month_over_month(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return reports.revenue_growth_month_over_month(w.fact_rows, w.dim_date)


def top_students_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return reports.top_students_by_revenue(w.fact_rows, w.report_student)


def course_share_of_department_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return reports.course_share_of_department_revenue(w.fact_rows, w.report_course)


def top_courses_per_department(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return reports.top_courses_per_department(w.fact_rows, w.report_course)


def student_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.student_demographics(_wh(spark, source_dir).report_student)


# Payment matching -------------------------------------------------------

def _matches(w: FreshWarehouse) -> DataFrame:
    return matching.payment_matches(w.accepted("enrolments"), w.accepted("payments"))


def payment_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    return _matches(_wh(spark, source_dir)).drop("payment_method", "semester")


def activity_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return warehouse_activity_dates(w.accepted("enrolments"), w.accepted("payments"))


def unpaid_enrolments(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return matching.unpaid_enrolments(w.accepted("enrolments"), w.accepted("payments"))


def unmatched_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return matching.unmatched_payments(w.accepted("enrolments"), w.accepted("payments"))


def multiply_counted_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return matching.multiply_counted_payments(_matches(_wh(spark, source_dir)))


def days_to_first_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return matching.days_to_first_payment(_matches(w), w.accepted("enrolments"))


def instalments_per_enrolment(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return matching.instalments_per_enrolment(w.accepted("enrolments"), w.accepted("payments"))


def revenue_by_payment_method(spark: SparkSession, source_dir: str) -> DataFrame:
    return matching.revenue_by_payment_method(_matches(_wh(spark, source_dir)))


def payment_method_mix_by_semester(spark: SparkSession, source_dir: str) -> DataFrame:
    return matching.payment_method_mix_by_semester(_matches(_wh(spark, source_dir)))


def refunds_per_course(spark: SparkSession, source_dir: str) -> DataFrame:
    return matching.refunds_per_course(_wh(spark, source_dir).accepted("payments"))


def payment_revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return matching.payment_revenue_reconciliation(w.accepted("enrolments"), w.accepted("payments"))


def course_fee_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    fees = read_table(spark, source_dir, "course_fees")
    return matching.course_fee_reconciliation(w.accepted("enrolments"), w.accepted("payments"), fees)


def unpaid_fee_ageing(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    work_root(spark)
    fees = read_table(spark, source_dir, "course_fees")
    return matching.unpaid_fee_ageing(w.accepted("enrolments"), w.accepted("payments"), fees)


def semester_revenue_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    students, courses = w.accepted("students"), w.accepted("courses")
    return closings.semester_revenue_restatements(read_sources(spark, source_dir), students, courses)


def student_lifetime_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return matching.student_lifetime_revenue(w.accepted("enrolments"), w.accepted("payments"), w.accepted("students"))


# Enrolment analytics ----------------------------------------------------

def enrolment_status_by_semester(spark: SparkSession, source_dir: str) -> DataFrame:
    return enrolment_analytics.enrolment_status_by_semester(_wh(spark, source_dir).accepted("enrolments"))


def withdrawal_rate_by_course(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return enrolment_analytics.withdrawal_rate_by_course(w.accepted("enrolments"), w.accepted("courses"))


def semester_withdrawal_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return enrolment_analytics.semester_withdrawal_trend(w.accepted("enrolments"), w.accepted("courses"))


def student_credit_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return enrolment_analytics.student_credit_progress(w.accepted("enrolments"), w.accepted("courses"))


def distinct_students_per_course(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return enrolment_analytics.distinct_students_per_course(w.accepted("enrolments"), w.accepted("courses"))


def distinct_students_per_semester(spark: SparkSession, source_dir: str) -> DataFrame:
    return enrolment_analytics.distinct_students_per_semester(_wh(spark, source_dir).accepted("enrolments"))


def repeat_enrolments(spark: SparkSession, source_dir: str) -> DataFrame:
    return enrolment_analytics.repeat_enrolments(_wh(spark, source_dir).accepted("enrolments"))


def semester_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return enrolment_analytics.semester_cohort_retention(_wh(spark, source_dir).accepted("enrolments"))


def co_enrolled_course_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return enrolment_analytics.co_enrolled_course_pairs(_wh(spark, source_dir).accepted("enrolments"))


def enrolment_age_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return enrolment_analytics.enrolment_age_bands(w.accepted("enrolments"), w.accepted("students"))


def students_without_enrolments(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return enrolment_analytics.students_without_enrolments(w.accepted("students"), w.accepted("enrolments"))


def courses_without_enrolments(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return enrolment_analytics.courses_without_enrolments(w.accepted("courses"), w.accepted("enrolments"))


# Source checks ----------------------------------------------------------

def _raw(spark: SparkSession, source_dir: str, names=("students", "courses", "enrolments", "payments")):
    configure(spark)
    return {n: read_source(spark, source_dir, n, spec_for(n)) for n in names}


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_not_null(_raw(spark, source_dir))


def check_value_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_value_bounds(_raw(spark, source_dir))


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_unique(_raw(spark, source_dir))


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return checks.check_foreign_keys(_raw(spark, source_dir), w.ingested)


def validate_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.validate_sources(_wh(spark, source_dir).ingested)


def quarantine_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return _replaced(spark, refresh.QUARANTINE, checks.quarantine_rows(_wh(spark, source_dir).ingested))


def duplicate_source_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.duplicate_source_rows(
        _raw(spark, source_dir, ("students", "students_next", "courses", "enrolments", "payments")))


def source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    configure(spark)
    names = ("students", "students_next", "courses", "enrolments", "payments")
    return checks.source_profile({n: read_table(spark, source_dir, n) for n in names})


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.late_arrivals(_raw(spark, source_dir, ("enrolments", "payments")))


def _next_students(spark: SparkSession, source_dir: str) -> IngestResult:
    raw = read_source(spark, source_dir, "students_next", STUDENTS)
    return ingest(raw, STUDENTS, table="students_next")


def dimension_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return checks.dimension_drift(w.report_student, _next_students(spark, source_dir).accepted)


# Stored warehouse -------------------------------------------------------

def new_warehouse(spark: SparkSession) -> Warehouse:
    """The catalog tables ``oltp.*`` and ``dw.*`` without rows, their data under the session's work folder."""
    configure(spark)
    return refresh.empty_warehouse(Warehouse(spark, new_work_path(spark, "warehouse")))


def loaded_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """The warehouse after one nightly load of the extracts."""
    store = new_warehouse(spark)
    refresh.NightlyLoad(store, read_sources(spark, source_dir)).run()
    return store


def create_warehouse_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the two namespaces and eight tables where absent; one row per table column."""
    configure(spark)
    read_sources(spark, source_dir)  # raises unless the sources offer every column the tables need
    store = Warehouse(spark, new_work_path(spark, "warehouse"))
    refresh.create_warehouse_tables(store)
    rows = []
    for t in WAREHOUSE_TABLES:
        types = {f.name: f.dataType.simpleString() for f in store.read(t).schema.fields}
        rows += [(t.namespace, t.name, n, types[n], i + 1, req) for i, (n, _, req) in enumerate(t.columns)]
    return spark.createDataFrame(
        rows, "namespace string, table_name string, column_name string, data_type string, position int, "
              "required boolean")


def load_operational_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh.operational_load(new_warehouse(spark), read_sources(spark, source_dir))


def warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole nightly load into an empty warehouse; returns the stored fact."""
    return loaded_warehouse(spark, source_dir).read(FACT_ENROLMENTS)


def dim_student_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the student dimension from students, then load students_next into it."""
    store = new_warehouse(spark)
    store.append(DIM_STUDENT, new_dim_student_rows(_wh(spark, source_dir).accepted("students")))
    nxt = _next_students(spark, source_dir).accepted
    store.append(DIM_STUDENT, new_dim_student_rows(nxt, store.read(DIM_STUDENT)))
    return store.read(DIM_STUDENT)


def truncate_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the warehouse, then empty the students, the courses and the fact with all that refers to them."""
    store = loaded_warehouse(spark, source_dir)
    return upkeep.truncate_tables(store, (OLTP_STUDENTS, OLTP_COURSES, FACT_ENROLMENTS))


def backfill_late_students(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the operational tables, then append the next day's new students and the records that waited for them."""
    store, raw = new_warehouse(spark), read_sources(spark, source_dir)
    refresh.operational_load(store, raw)
    return upkeep.backfill_late_students(store, read_source(spark, source_dir, "students_next", STUDENTS), raw)


def student_dimension_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of the students' attributes over the two daily extracts."""
    store = new_warehouse(spark)
    extracts = (_wh(spark, source_dir).accepted("students"), _next_students(spark, source_dir).accepted)
    store.create(upkeep.STUDENT_HISTORY)
    store.empty(upkeep.STUDENT_HISTORY)
    for number, accepted in enumerate(extracts, 1):
        upkeep.extend_student_history(store, accepted, number)
    return upkeep.student_history(store, len(extracts))


def publish_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    return upkeep.publish_reports(loaded_warehouse(spark, source_dir))


def reprocess_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the warehouse, then recover what its quarantine holds and can be mended."""
    return recovery.reprocess_quarantine(loaded_warehouse(spark, source_dir))


def erase_departed_students(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the warehouse, then erase the students that the next day's extract no longer holds."""
    store = loaded_warehouse(spark, source_dir)
    extracts = [read_source(spark, source_dir, n, STUDENTS) for n in ("students", "students_next")]
    return erasure.erase_students(store, erasure.departed_students(*extracts))


def apply_change_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the warehouse, then follow the change feeds of enrolments and payments; returns the updated fact."""
    store = new_warehouse(spark)
    refresh.NightlyLoad(store, read_sources(spark, source_dir)).run(stop_after="dim_course")
    feeds = change_feeds.ChangeFeeds(store, new_work_path(spark, "change-feeds"))
    feeds.build_fact()
    for spec, changes in ((ENROLMENTS, "enrolment_changes"), (PAYMENTS, "payment_changes")):
        feeds.follow(spec, f"{source_dir.rstrip('/')}/{changes}*.parquet")
    return feeds.settle().select("enrolment_id", "payment_id", "student_key", "course_key", "date_key", "payment_amount",
                                 "enrolment_status", "semester")


# Course mining ----------------------------------------------------------

def approx_distinct_students_per_course(spark: SparkSession, source_dir: str) -> DataFrame:
    return course_mining.approx_distinct_students_per_course(_wh(spark, source_dir).accepted("enrolments"))


def approx_payment_quantiles_per_course(spark: SparkSession, source_dir: str) -> DataFrame:
    return course_mining.approx_payment_quantiles_per_course(_wh(spark, source_dir).accepted("payments"))


def approx_heavy_courses(spark: SparkSession, source_dir: str) -> DataFrame:
    return course_mining.approx_heavy_courses(_wh(spark, source_dir).accepted("enrolments"))


def course_similarity(spark: SparkSession, source_dir: str) -> DataFrame:
    return course_mining.course_similarity(_wh(spark, source_dir).accepted("enrolments"))


def frequent_course_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    return course_mining.frequent_course_sets(_wh(spark, source_dir).accepted("enrolments"))


def course_cohort_components(spark: SparkSession, source_dir: str) -> DataFrame:
    return course_mining.course_cohort_components(_wh(spark, source_dir).accepted("enrolments"))


# Models -----------------------------------------------------------------

def withdrawal_prediction(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return models.withdrawal_prediction(w.accepted("enrolments"), w.accepted("payments"), w.accepted("students"))


def student_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return models.student_segments(w.accepted("enrolments"), w.accepted("payments"))


def monthly_revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.monthly_revenue_forecast(_wh(spark, source_dir).accepted("payments"))


def payment_anomaly_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.payment_anomaly_scores(_wh(spark, source_dir).accepted("payments"))
