"""Reports over accepted enrolments: status mix, withdrawals, reach and cohorts.

These count each accepted enrolment once (unlike the fact, where instalments
add rows). Course attributes come from the accepted catalogue, which is small
and bounded, and is joined after aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.operators.joins import sized_broadcast

STATUSES = ("ENROLLED", "COMPLETED", "WITHDRAWN", "DEFERRED")
WITHDRAWN = "WITHDRAWN"
COMPLETED = "COMPLETED"

# Age bands: (label, lowest age included); ages below the first bound are under_18.
AGE_BANDS = (("18_20", 18), ("21_24", 21), ("25_29", 25), ("30_39", 30), ("40_plus", 40))


def _n(cond) -> F.Column:
    return F.count(F.when(cond, 1))


def enrolment_status_by_semester(enrolments: DataFrame) -> DataFrame:
    """One column per known status (exact text), other statuses together, and the total."""
    st = F.col("status")
    return enrolments.groupBy("semester").agg(
        *[_n(st == s).alias(s.lower()) for s in STATUSES],
        _n(~st.isin(*STATUSES)).alias("other"),
        F.count(F.lit(1)).alias("total"),
    )


def withdrawal_rate_by_course(enrolments: DataFrame, courses: DataFrame) -> DataFrame:
    per_course = enrolments.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("enrolments"), _n(F.col("status") == WITHDRAWN).alias("withdrawn"))
    return (
        per_course.join(sized_broadcast(courses.select("course_id", "course_code")), "course_id", "left")
        .select("course_id", "course_code", "enrolments", "withdrawn",
                (F.col("withdrawn") / F.col("enrolments")).cast("double").alias("withdrawal_rate"))
    )


def semester_withdrawal_trend(enrolments: DataFrame, courses: DataFrame) -> DataFrame:
    """Withdrawn share per semester and course level, and its change since the semester before.

    The semester before 2024S2 is 2024S1, and before that 2023S2. A level
    without enrolments then has no change, nor has a label of another form.
    """
    per_course = enrolments.groupBy("course_id", "semester").agg(
        F.count(F.lit(1)).alias("n"), _n(F.col("status") == WITHDRAWN).alias("gone"))
    per_level = per_course.join(courses.select("course_id", "level"), "course_id", "left").groupBy("semester", "level").agg(
        F.sum("n").alias("enrolments"), F.sum("gone").alias("withdrawn"))
    half_year = F.when(F.col("semester").rlike(r"\A[0-9]{4}S[12]\z"),
                       F.substring("semester", 1, 4).cast("int") * 2 + F.substring("semester", 6, 1).cast("int"))
    before = F.max("withdrawal_share").over(Window.partitionBy("level").orderBy("half_year").rangeBetween(-1, -1))
    return (
        per_level.withColumn("withdrawal_share", F.col("withdrawn") / F.col("enrolments")).withColumn("half_year", half_year)
        .withColumn("previous_share", F.when(F.col("half_year").isNotNull(), before))
        .select("semester", "level", "enrolments", "withdrawn", "withdrawal_share", "previous_share",
                (F.col("withdrawal_share") - F.col("previous_share")).alias("share_change"))
    )


def distinct_students_per_course(enrolments: DataFrame, courses: DataFrame) -> DataFrame:
    per_course = enrolments.groupBy("course_id").agg(
        F.countDistinct("student_id").alias("students"), F.count(F.lit(1)).alias("enrolments"))
    return per_course.join(sized_broadcast(courses.select("course_id", "course_code")), "course_id", "left").select(
        "course_id", "course_code", "students", "enrolments")


def distinct_students_per_semester(enrolments: DataFrame) -> DataFrame:
    return enrolments.groupBy("semester").agg(
        F.countDistinct("student_id").alias("students"),
        F.countDistinct("course_id").alias("courses"),
        F.count(F.lit(1)).alias("enrolments"),
    )


def repeat_enrolments(enrolments: DataFrame) -> DataFrame:
    return (
        enrolments.groupBy("student_id", "course_id").agg(
            F.count(F.lit(1)).alias("n_enrolments"),
            F.min("enrolment_date").alias("first_enrolment_date"),
            F.max("enrolment_date").alias("last_enrolment_date"),
            _n(F.col("status") == WITHDRAWN).alias("n_withdrawn"))
        .where(F.col("n_enrolments") >= 2)
    )


def semester_cohort_retention(enrolments: DataFrame) -> DataFrame:
    """Students of each starting semester still enrolling in each later semester.

    Enrolments are first reduced to one row per (student, semester), which is
    bounded by the number of semesters per student, so the per-student window
    that finds the cohort never holds an unbounded group.
    """
    per_sem = enrolments.groupBy("student_id", "semester").agg(F.min("enrolment_date").alias("_first"))
    by_student = Window.partitionBy("student_id")
    with_cohort = per_sem.withColumn(
        "cohort_semester", F.min(F.struct("_first", "semester")).over(by_student)["semester"])
    active = (
        with_cohort.where(F.col("semester") >= F.col("cohort_semester"))
        .groupBy("cohort_semester", "semester").agg(F.count(F.lit(1)).alias("active_students"))
    )
    sizes = (
        with_cohort.where(F.col("semester") == F.col("cohort_semester"))
        .groupBy("cohort_semester").agg(F.count(F.lit(1)).alias("cohort_size"))
    )
    return active.join(sizes, "cohort_semester").select(
        "cohort_semester", "semester", "active_students", "cohort_size")


def co_enrolled_course_pairs(enrolments: DataFrame, k: int = 1000) -> DataFrame:
    """The k course pairs taken together by the most students in one semester.

    Baskets are first reduced to distinct (student, semester, course), so a
    basket yields at most c*(c-1)/2 pairs for its c distinct courses; c is
    bounded by the course catalogue, not by the number of enrolments.
    """
    basket = enrolments.select("student_id", "semester", "course_id").distinct()
    a = basket.select("student_id", "semester", F.col("course_id").alias("course_a"))
    b = basket.select("student_id", "semester", F.col("course_id").alias("course_b"))
    pairs = (
        a.join(b, ["student_id", "semester"]).where(F.col("course_a") < F.col("course_b"))
        .select("course_a", "course_b", "student_id").distinct()
        .groupBy("course_a", "course_b").agg(F.count(F.lit(1)).alias("students"))
    )
    return pairs.orderBy(F.col("students").desc(), "course_a", "course_b").limit(k)


def whole_years(start: F.Column, end: F.Column) -> F.Column:
    """Whole years from start to end; a 29 February start counts from 1 March in other years."""
    before_anniversary = (F.month(end) < F.month(start)) | (
        (F.month(end) == F.month(start)) & (F.dayofmonth(end) < F.dayofmonth(start)))
    return F.year(end) - F.year(start) - F.when(before_anniversary, 1).otherwise(0)


def age_band(age: F.Column) -> F.Column:
    band = F.when(age.isNull(), F.lit("unknown"))
    for label, low in reversed(AGE_BANDS):
        band = band.when(age >= low, F.lit(label))
    return band.otherwise(F.lit("under_18"))


def enrolment_age_bands(enrolments: DataFrame, students: DataFrame) -> DataFrame:
    e = enrolments.select("student_id", "enrolment_date", "status").join(
        students.select("student_id", "date_of_birth"), "student_id")
    return (
        e.withColumn("age_band", age_band(whole_years(F.col("date_of_birth"), F.col("enrolment_date"))))
        .groupBy("age_band").agg(
            F.count(F.lit(1)).alias("enrolments"),
            _n(F.col("status") == WITHDRAWN).alias("withdrawn"),
            F.countDistinct("student_id").alias("students"))
    )


def students_without_enrolments(students: DataFrame, enrolments: DataFrame) -> DataFrame:
    return students.join(enrolments.select("student_id"), "student_id", "left_anti").select(
        "student_id", "first_name", "last_name", "country")


def courses_without_enrolments(courses: DataFrame, enrolments: DataFrame) -> DataFrame:
    return courses.join(enrolments.select("course_id"), "course_id", "left_anti").select(
        "course_id", "course_code", "course_name", "department")


def student_credit_progress(enrolments: DataFrame, courses: DataFrame) -> DataFrame:
    """Credit points attempted and earned per student and semester, with the running total earned.

    A course counts once a semester when attempted, and earns its points once,
    in the first semester (in text order) in which the student completed it.
    """
    taken = enrolments.groupBy("student_id", "course_id", "semester").agg(F.max(F.col("status") == COMPLETED).alias("done"))
    first = F.min(F.when(F.col("done"), F.col("semester"))).over(Window.partitionBy("student_id", "course_id"))
    points = F.coalesce("credit_points", F.lit(0)).cast("long")
    per_semester = (
        taken.withColumn("first", first)
        .join(sized_broadcast(courses.select("course_id", "credit_points")), "course_id", "left")
        .groupBy("student_id", "semester").agg(
            F.sum(points).alias("attempted_points"),
            F.sum(F.when(F.col("semester") == F.col("first"), points).otherwise(0)).alias("earned_points"))
    )
    so_far = Window.partitionBy("student_id").orderBy("semester").rowsBetween(Window.unboundedPreceding, 0)
    return per_semester.withColumn("total_earned", F.sum("earned_points").over(so_far))
