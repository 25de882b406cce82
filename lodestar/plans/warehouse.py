"""Star-schema builds: the date, student and course dimensions and the enrolment fact.

Dimensions only gain rows: a natural key already stored keeps its surrogate
key and first attributes, new keys continue after the stored maximum in
natural-key order. The fact is rebuilt on every run and numbered from 1.

The fact grain is one row per enrolment and each payment that counts for it
(same student and course, paid on or after the enrolment date), or one row
with amount 0.00 for an enrolment with none. A payment can therefore count
for several enrolments, and instalments count as several rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.functions import MONEY, date_key, month_abbreviation
from lodestar.operators.joins import range_left_join, sized_broadcast
from lodestar.operators.keys import append_new_keys, dense_sequence
from lodestar.specs import DIM_COURSE, DIM_DATE, DIM_STUDENT, FACT_ENROLMENTS

# Dimensions bounded by the business itself (a course catalogue, calendar days)
# are broadcast after a row-count check; the student dimension grows with the data.
SMALL_DIMENSION_ROWS = 200_000

FACT_ROW_COLUMNS = ["student_key", "course_key", "date_key", "enrolment_id", "payment_id",
                    "payment_amount", "enrolment_status", "semester"]


def activity_dates(enrolments: DataFrame, payments: DataFrame) -> DataFrame:
    """Distinct dates of accepted enrolments and payments, with which kind had them."""
    e = enrolments.select(F.col("enrolment_date").alias("activity_date"), F.lit(1).alias("_e"), F.lit(0).alias("_p"))
    p = payments.select(F.col("payment_date").alias("activity_date"), F.lit(0).alias("_e"), F.lit(1).alias("_p"))
    return (
        e.unionByName(p).groupBy("activity_date")
        .agg((F.max("_e") == 1).alias("in_enrolments"), (F.max("_p") == 1).alias("in_payments"))
    )


def date_rows(dates: DataFrame, col: str = "date_actual") -> DataFrame:
    """Date dimension rows for a frame of distinct dates."""
    d = F.col(col)
    return dates.select(
        date_key(d).cast("int").alias("date_key"),
        d.alias("date_actual"),
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        F.year(d).alias("year"),
        month_abbreviation(d).alias("month_name"),
        F.quarter(d).alias("quarter"),
    )


def new_dim_date_rows(enrolments: DataFrame, payments: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Date rows whose key is not stored yet (all of them for an empty dimension)."""
    rows = date_rows(activity_dates(enrolments, payments).select(F.col("activity_date").alias("date_actual")))
    if stored is not None:
        rows = rows.join(F.broadcast(stored.select("date_key")), "date_key", "left_anti")
    return rows.select(*DIM_DATE.names)


def student_rows(students: DataFrame) -> DataFrame:
    """Student dimension attributes; the name is first and last name as stored."""
    return students.select(
        "student_id",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        "gender",
        "country",
    )


def new_dim_student_rows(students: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Student rows to append, keyed after the stored maximum in student_id order."""
    return append_new_keys(stored, student_rows(students), "student_id", "student_key", DIM_STUDENT.names)


def course_rows(courses: DataFrame) -> DataFrame:
    return courses.select("course_id", "course_code", "course_name", "department", "credit_points", "level")


def new_dim_course_rows(courses: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Course rows to append, keyed after the stored maximum in course_id order."""
    return append_new_keys(stored, course_rows(courses), "course_id", "course_key", DIM_COURSE.names)


def fact_rows(
    enrolments: DataFrame,
    payments: DataFrame,
    dim_student: DataFrame | None,
    dim_course: DataFrame | None,
) -> DataFrame:
    """Unnumbered fact rows, carrying payment_id so they can be numbered.

    Enrolments take their dimension keys first, so only enrolments (not the
    wider fact) are shuffled for the student lookup. The course dimension is
    broadcast when a row count proves it small. The date key is computed from
    the enrolment date: the date dimension holds every accepted enrolment date
    (it is built first), so the lookup join could not drop or change a row.
    The payment join then shuffles on (student_id, course_id); adaptive
    execution splits skewed partitions of that join.

    With ``dim_student`` or ``dim_course`` set to None the natural id stands in
    for the surrogate key. Reports need only a one-to-one labelling of
    dimension rows, and every accepted enrolment has an accepted student and
    course, so this skips the lookups without changing any report.
    """
    e = enrolments.select("enrolment_id", "student_id", "course_id", "enrolment_date", "semester", "status")
    if dim_student is not None:
        e = e.join(dim_student.select("student_id", "student_key"), "student_id")
    else:
        e = e.withColumn("student_key", F.col("student_id"))
    if dim_course is not None:
        e = e.join(sized_broadcast(dim_course.select("course_id", "course_key"), SMALL_DIMENSION_ROWS), "course_id")
    else:
        e = e.withColumn("course_key", F.col("course_id"))
    e = e.withColumn("date_key", date_key("enrolment_date").cast("int"))
    p = payments.select("student_id", "course_id", "payment_id", "payment_date", "amount")
    joined = range_left_join(e, p, ["student_id", "course_id"], "enrolment_date", "payment_date")
    return joined.select(
        "student_key", "course_key", "date_key", "enrolment_id", "payment_id",
        F.coalesce(F.col("amount"), F.lit(0).cast(MONEY)).cast(MONEY).alias("payment_amount"),
        F.col("status").alias("enrolment_status"),
        "semester",
    )


def natural_key_dimensions(students: DataFrame, courses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Student and course dimensions labelled by their natural ids, for reports."""
    ds = student_rows(students).withColumn("student_key", F.col("student_id")).select(*DIM_STUDENT.names)
    dc = course_rows(courses).withColumn("course_key", F.col("course_id")).select(*DIM_COURSE.names)
    return ds, dc


def number_fact(rows: DataFrame) -> DataFrame:
    """fact_enrolment_id = 1, 2, 3, ... in order of enrolment_id, then payment_id."""
    return dense_sequence(rows, ["enrolment_id", "payment_id"], "fact_enrolment_id").select(*FACT_ENROLMENTS.names)
