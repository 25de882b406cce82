"""Reports over the enrolment fact and its dimensions.

Every report first aggregates the fact on the dimension key it needs, so the
large fact is reduced map-side to one row per key before any join; only the
small aggregate meets the dimension, and adaptive execution broadcasts
whichever side its runtime statistics show to be small. Sort orders keep the warehouse
convention: nulls last when ascending, first when descending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions import MONEY_SUM
from lodestar.session import work_root


def _revenue(col: str = "payment_amount") -> F.Column:
    return F.sum(col).cast(MONEY_SUM)


def _rank_desc(col: str, partition: list[str] | None = None) -> F.Column:
    w = Window.partitionBy(*partition) if partition else Window
    return F.rank().over(w.orderBy(F.col(col).desc_nulls_first())).cast("bigint")


def enrolments_per_semester(fact: DataFrame) -> DataFrame:
    """Fact rows per semester; instalments count as extra rows, status never filters."""
    return (
        fact.groupBy("semester").agg(F.count(F.lit(1)).alias("total_enrolments"))
        .orderBy(F.col("semester").asc_nulls_last())
    )


def _course_totals(fact: DataFrame, dim_course: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Revenue per course key (and extra fact keys), joined to the course attributes."""
    keys = ["course_key"] + (extra or [])
    per_key = fact.groupBy(*keys).agg(_revenue().alias("total_revenue"))
    return per_key.join(dim_course, "course_key")


def revenue_per_course(fact: DataFrame, dim_course: DataFrame) -> DataFrame:
    """Revenue per course code and name; two dimension rows sharing both merge."""
    return (
        _course_totals(fact, dim_course)
        .groupBy("course_code", "course_name").agg(_revenue("total_revenue").alias("total_revenue"))
        .orderBy(F.col("total_revenue").desc_nulls_first(), F.col("course_code").asc_nulls_last(),
                 F.col("course_name").asc_nulls_last())
    )


def average_student_load(fact: DataFrame) -> DataFrame:
    """Mean fact rows per student present in each semester."""
    return (
        fact.groupBy("semester", "student_key").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("semester").agg(F.avg("n").cast("double").alias("avg_courses_per_student"))
        .orderBy(F.col("semester").asc_nulls_last())
    )


def _month_totals(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    per_day = fact.groupBy("date_key").agg(_revenue().alias("r"), F.count(F.lit(1)).alias("n"))
    return per_day.join(dim_date, "date_key")


def monthly_revenue(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue by calendar month of the enrolment date (not the payment date)."""
    return (
        _month_totals(fact, dim_date)
        .groupBy("year", "month", "month_name").agg(_revenue("r").alias("total_revenue"))
        .orderBy("year", "month")
    )


def top_courses_by_revenue(fact: DataFrame, dim_course: DataFrame, k: int = 5) -> DataFrame:
    """The k highest-earning (code, name) groups with their revenue rank.

    The limit is taken first: a group's rank depends only on groups with a
    larger total, which all sort before it, so ranking the k kept rows gives
    the global rank without sending every group through one task.
    """
    top = revenue_per_course(fact, dim_course).limit(k)
    return top.withColumn("revenue_rank", _rank_desc("total_revenue")).orderBy(
        F.col("total_revenue").desc_nulls_first(), "course_code", "course_name")


def semester_revenue_rank(fact: DataFrame, dim_course: DataFrame) -> DataFrame:
    """Course revenue ranked within each semester (ties share a rank, gaps follow)."""
    totals = (
        _course_totals(fact, dim_course, ["semester"])
        .groupBy("semester", "course_code", "course_name").agg(_revenue("total_revenue").alias("total_revenue"))
    )
    return totals.withColumn("revenue_rank_in_semester", _rank_desc("total_revenue", ["semester"])).orderBy(
        F.col("semester").asc_nulls_last(), "revenue_rank_in_semester", "course_code", "course_name")


def _course_rollup(fact: DataFrame) -> DataFrame:
    """Per course key: revenue, distinct enrolments and fact rows (an enrolment has one course)."""
    return fact.groupBy("course_key").agg(
        _revenue().alias("total_revenue"),
        F.countDistinct("enrolment_id").alias("enrolments"),
        F.count(F.lit(1)).alias("fact_rows"),
    )


def revenue_by_department(fact: DataFrame, dim_course: DataFrame) -> DataFrame:
    return (
        _course_rollup(fact).join(dim_course, "course_key")
        .groupBy("department").agg(
            _revenue("total_revenue").alias("total_revenue"),
            F.sum("enrolments").cast("bigint").alias("enrolments"),
            F.sum("fact_rows").cast("bigint").alias("fact_rows"))
    )


def revenue_by_level(fact: DataFrame, dim_course: DataFrame) -> DataFrame:
    return (
        _course_rollup(fact).join(dim_course, "course_key")
        .groupBy("level").agg(
            _revenue("total_revenue").alias("total_revenue"),
            F.sum("enrolments").cast("bigint").alias("enrolments"))
        .withColumn("revenue_per_enrolment", (F.col("total_revenue") / F.col("enrolments")).cast("double"))
    )


def revenue_by_country(fact: DataFrame, dim_student: DataFrame) -> DataFrame:
    """Revenue, paying students and enrolments per stored country.

    The fact is first reduced to one row per student; that aggregate then
    joins the student dimension, which grows with the data and is not forced
    into a broadcast.
    """
    per_student = fact.groupBy("student_key").agg(
        _revenue().alias("total_revenue"), F.countDistinct("enrolment_id").alias("enrolments"))
    return (
        per_student.join(dim_student.select("student_key", "country"), "student_key")
        .groupBy("country").agg(
            _revenue("total_revenue").alias("total_revenue"),
            F.count(F.lit(1)).alias("students"),
            F.sum("enrolments").cast("bigint").alias("enrolments"))
    )


def revenue_rollup_year_quarter_month(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue at month, quarter, year and overall grain in one result."""
    g = (
        _month_totals(fact, dim_date)
        .rollup("year", "quarter", "month")
        .agg(_revenue("r").alias("total_revenue"), F.sum("n").cast("bigint").alias("fact_rows"),
             F.grouping_id().alias("_g"))
    )
    grain = (F.when(F.col("_g") == 0, "month").when(F.col("_g") == 1, "quarter")
             .when(F.col("_g") == 3, "year").otherwise("total"))
    return g.select(grain.alias("grain"), "year", "quarter", "month", "total_revenue", "fact_rows").orderBy(
        F.col("year").asc_nulls_last(), F.col("quarter").asc_nulls_last(), F.col("month").asc_nulls_last())


def cumulative_monthly_revenue(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Monthly revenue with its running total; one row per month, so a single ordered window is small."""
    m = monthly_revenue(fact, dim_date).select("year", "month", "total_revenue")
    w = Window.orderBy("year", "month").rowsBetween(Window.unboundedPreceding, 0)
    return m.withColumn("cumulative_revenue", F.sum("total_revenue").over(w).cast(MONEY_SUM)).orderBy("year", "month")


def revenue_growth_month_over_month(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue change against the immediately preceding calendar month (null if it had no rows)."""
    m = monthly_revenue(fact, dim_date).select("year", "month", "total_revenue")
    m = m.withColumn("_m", F.col("year") * 12 + F.col("month") - 1)
    prev = m.select((F.col("_m") + 1).alias("_m"), F.col("total_revenue").alias("previous_revenue"))
    out = m.join(prev, "_m", "left")
    growth = F.when(F.col("previous_revenue") != 0,
                    ((F.col("total_revenue") - F.col("previous_revenue")) / F.col("previous_revenue")).cast("double"))
    return out.select("year", "month", "total_revenue", "previous_revenue", growth.alias("growth")).orderBy(
        "year", "month")


def top_students_by_revenue(fact: DataFrame, dim_student: DataFrame, k: int = 100) -> DataFrame:
    """The k students with the largest booked revenue, ties broken by student_id.

    Only students whose total reaches the k-th largest total can be in the
    result (ties at that total included), so they are found first with a
    top-k over the per-student totals; that small set then meets the student
    dimension, which is scanned but not shuffled. The per-student totals are
    checkpointed, as both steps read them.
    """
    work_root(fact.sparkSession)
    per_student = fact.groupBy("student_key").agg(_revenue().alias("total_revenue")).checkpoint()
    kth = per_student.orderBy(F.col("total_revenue").desc_nulls_first()).limit(k).agg(
        F.min("total_revenue").alias("_kth")).first()["_kth"]
    candidates = per_student if kth is None else per_student.where(F.col("total_revenue") >= F.lit(kth))
    top = (
        candidates.join(dim_student.select("student_key", "student_id", "full_name"), "student_key")
        .orderBy(F.col("total_revenue").desc_nulls_first(), "student_id").limit(k)
    )
    return top.select("student_id", "full_name", "total_revenue",
                      _rank_desc("total_revenue").alias("revenue_rank")).orderBy("revenue_rank", "student_id")


def _per_course_id(fact: DataFrame, dim_course: DataFrame) -> DataFrame:
    per_key = fact.groupBy("course_key").agg(_revenue().alias("total_revenue"))
    return (
        per_key.join(dim_course, "course_key")
        .groupBy("course_id", "department", "course_code").agg(_revenue("total_revenue").alias("total_revenue"))
    )


def course_share_of_department_revenue(fact: DataFrame, dim_course: DataFrame) -> DataFrame:
    """Each course's share of its department's revenue; the window runs over per-course rows only."""
    c = _per_course_id(fact, dim_course)
    dept = Window.partitionBy("department")
    c = c.withColumn("department_revenue", F.sum("total_revenue").over(dept).cast(MONEY_SUM))
    share = F.when(F.col("department_revenue") != 0,
                   (F.col("total_revenue") / F.col("department_revenue")).cast("double"))
    return c.select("course_id", "department", "course_code", "total_revenue", "department_revenue",
                    share.alias("share"))


def top_courses_per_department(fact: DataFrame, dim_course: DataFrame, k: int = 3) -> DataFrame:
    """The k highest-earning courses of each department, ties broken by course_id."""
    c = _per_course_id(fact, dim_course)
    order = Window.partitionBy("department").orderBy(F.col("total_revenue").desc_nulls_first(), "course_id")
    return (
        c.withColumn("_n", F.row_number().over(order))
        .withColumn("rank_in_department", _rank_desc("total_revenue", ["department"]))
        .where(F.col("_n") <= k)
        .select("department", "course_id", "course_code", "total_revenue", "rank_in_department")
        .orderBy(F.col("department").asc_nulls_last(), "rank_in_department", "course_id")
    )


def student_demographics(dim_student: DataFrame) -> DataFrame:
    """Students in the dimension per stored (country, gender); labels are not merged."""
    return dim_student.groupBy("country", "gender").agg(F.count(F.lit(1)).alias("students"))


# The six standard reports, keyed by name, as functions of the stored star.
STANDARD = {
    "enrolments_per_semester": lambda s: enrolments_per_semester(s["fact"]),
    "revenue_per_course": lambda s: revenue_per_course(s["fact"], s["dim_course"]),
    "average_student_load": lambda s: average_student_load(s["fact"]),
    "monthly_revenue": lambda s: monthly_revenue(s["fact"], s["dim_date"]),
    "top_courses_by_revenue": lambda s: top_courses_by_revenue(s["fact"], s["dim_course"]),
    "semester_revenue_rank": lambda s: semester_revenue_rank(s["fact"], s["dim_course"]),
}
