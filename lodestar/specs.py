"""Table specifications: the raw sources and the eight stored tables.

A source spec lists each column's kind (how its text is conformed), whether a
value is required and its length limit. The stored-table specs give the Spark
type of every column, in table order, and which are required.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    kind: str  # "id" (bigint), "int", "text", "date" or "amount"
    required: bool = False
    limit: int | None = None  # maximum length in characters for text


@dataclass(frozen=True)
class SourceSpec:
    name: str
    columns: tuple[ColumnSpec, ...]
    key: str
    also_unique: tuple[str, ...] = ()  # further columns no two keys may share
    parents: tuple[tuple[str, str], ...] = ()  # (column, parent source name)
    stamp_load_time: bool = False  # add created_at, one value per load
    arrival_column: str | None = None  # landing time, not compared nor carried

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def raw_names(self) -> list[str]:
        extra = [self.arrival_column] if self.arrival_column else []
        return self.names + extra

    def column(self, name: str) -> ColumnSpec:
        return next(c for c in self.columns if c.name == name)


def _c(name: str, kind: str, required: bool = False, limit: int | None = None) -> ColumnSpec:
    return ColumnSpec(name, kind, required, limit)


STUDENTS = SourceSpec(
    name="students",
    columns=(
        _c("student_id", "id", True),
        _c("first_name", "text", True, 100),
        _c("last_name", "text", True, 100),
        _c("date_of_birth", "date"),
        _c("gender", "text", False, 20),
        _c("country", "text", False, 100),
    ),
    key="student_id",
    stamp_load_time=True,
)

COURSES = SourceSpec(
    name="courses",
    columns=(
        _c("course_id", "id", True),
        _c("course_code", "text", True, 20),
        _c("course_name", "text", True, 255),
        _c("department", "text", False, 100),
        _c("credit_points", "int"),
        _c("level", "text", False, 50),
    ),
    key="course_id",
    also_unique=("course_code",),
    stamp_load_time=True,
)

ENROLMENTS = SourceSpec(
    name="enrolments",
    columns=(
        _c("enrolment_id", "id", True),
        _c("student_id", "id", True),
        _c("course_id", "id", True),
        _c("enrolment_date", "date", True),
        _c("semester", "text", True, 20),
        _c("status", "text", True, 20),
    ),
    key="enrolment_id",
    parents=(("student_id", "students"), ("course_id", "courses")),
    arrival_column="ingested_at",
)

PAYMENTS = SourceSpec(
    name="payments",
    columns=(
        _c("payment_id", "id", True),
        _c("student_id", "id", True),
        _c("course_id", "id", True),
        _c("payment_date", "date", True),
        _c("amount", "amount", True),
        _c("payment_method", "text", False, 50),
    ),
    key="payment_id",
    parents=(("student_id", "students"), ("course_id", "courses")),
    arrival_column="ingested_at",
)

SOURCES: dict[str, SourceSpec] = {s.name: s for s in (STUDENTS, COURSES, ENROLMENTS, PAYMENTS)}



def spec_for(table: str) -> SourceSpec:
    """The source spec a table conforms to; a later students extract is a students source."""
    return SOURCES["students"] if table.startswith("students") else SOURCES[table]


# Loading order: parents before children.
LOAD_ORDER = ("students", "courses", "enrolments", "payments")


@dataclass(frozen=True)
class TableSpec:
    namespace: str
    name: str
    columns: tuple[tuple[str, str, bool], ...]  # (name, Spark SQL type, required)
    key: tuple[str, ...] = field(default_factory=tuple)

    @property
    def qualified(self) -> str:
        return f"{self.namespace}.{self.name}"

    @property
    def names(self) -> list[str]:
        return [c[0] for c in self.columns]

    def ddl(self) -> str:
        return ", ".join(f"{n} {t}" for n, t, _ in self.columns)


OLTP_STUDENTS = TableSpec("oltp", "students", (
    ("student_id", "bigint", True), ("first_name", "string", True), ("last_name", "string", True),
    ("date_of_birth", "date", False), ("gender", "string", False), ("country", "string", False),
    ("created_at", "timestamp", False),
), ("student_id",))

OLTP_COURSES = TableSpec("oltp", "courses", (
    ("course_id", "bigint", True), ("course_code", "string", True), ("course_name", "string", True),
    ("department", "string", False), ("credit_points", "int", False), ("level", "string", False),
    ("created_at", "timestamp", False),
), ("course_id",))

OLTP_ENROLMENTS = TableSpec("oltp", "enrolments", (
    ("enrolment_id", "bigint", True), ("student_id", "bigint", True), ("course_id", "bigint", True),
    ("enrolment_date", "date", True), ("semester", "string", True), ("status", "string", True),
), ("enrolment_id",))

OLTP_PAYMENTS = TableSpec("oltp", "payments", (
    ("payment_id", "bigint", True), ("student_id", "bigint", True), ("course_id", "bigint", True),
    ("payment_date", "date", True), ("amount", "decimal(12,2)", True), ("payment_method", "string", False),
), ("payment_id",))

DIM_DATE = TableSpec("dw", "dim_date", (
    ("date_key", "int", True), ("date_actual", "date", True), ("day", "int", False),
    ("month", "int", False), ("year", "int", False), ("month_name", "string", False),
    ("quarter", "int", False),
), ("date_key",))

DIM_STUDENT = TableSpec("dw", "dim_student", (
    ("student_key", "bigint", True), ("student_id", "bigint", True), ("full_name", "string", False),
    ("gender", "string", False), ("country", "string", False),
), ("student_key",))

DIM_COURSE = TableSpec("dw", "dim_course", (
    ("course_key", "bigint", True), ("course_id", "bigint", True), ("course_code", "string", False),
    ("course_name", "string", False), ("department", "string", False), ("credit_points", "int", False),
    ("level", "string", False),
), ("course_key",))

FACT_ENROLMENTS = TableSpec("dw", "fact_enrolments", (
    ("fact_enrolment_id", "bigint", True), ("student_key", "bigint", True), ("course_key", "bigint", True),
    ("date_key", "int", True), ("enrolment_id", "bigint", True), ("payment_amount", "decimal(12,2)", False),
    ("enrolment_status", "string", False), ("semester", "string", False),
), ("fact_enrolment_id",))

OLTP_TABLES = {"students": OLTP_STUDENTS, "courses": OLTP_COURSES,
               "enrolments": OLTP_ENROLMENTS, "payments": OLTP_PAYMENTS}
WAREHOUSE_TABLES = (OLTP_STUDENTS, OLTP_COURSES, OLTP_ENROLMENTS, OLTP_PAYMENTS,
                    DIM_DATE, DIM_STUDENT, DIM_COURSE, FACT_ENROLMENTS)
