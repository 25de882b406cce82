"""Course-level mining over accepted enrolments: reach, heavy courses, overlap and co-occurrence.

Shared-student counts come from joining each student's distinct courses with
themselves and aggregating per course pair. A student's distinct courses are
bounded by the catalogue (not by the data), so the pairs one student yields
are bounded too, and the aggregation combines them map-side before any
shuffle; the result has at most one row per pair of catalogue courses.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.operators.graph import connected_components
from lodestar.session import stored

ROWS_PER_PART = 100_000  # a part's course pairs are counted in memory, and are many times its rows


def approx_distinct_students_per_course(enrolments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct students per course (relative standard deviation ``rsd``)."""
    return enrolments.groupBy("course_id").agg(
        F.approx_count_distinct("student_id", rsd).cast("bigint").alias("approx_students"))


def approx_payment_quantiles_per_course(payments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile amount per course, each an amount that occurs in the course.

    ``percentile_approx`` keeps a compact quantile summary per course; its
    rank error is at most n / accuracy.
    """
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9], accuracy)
    return payments.groupBy("course_id").agg(F.count(F.lit(1)).alias("n_payments"), q.alias("_q")).select(
        "course_id", "n_payments", F.col("_q")[0].alias("median_amount"), F.col("_q")[1].alias("p90_amount"))


def approx_heavy_courses(enrolments: DataFrame, share: float = 0.01) -> DataFrame:
    """Courses with at least ``share`` of all enrolments, found in one pass over them.

    The counts are exact: there are no more of them than courses in the catalogue.
    """
    counts = enrolments.groupBy("course_id").agg(F.count(F.lit(1)).alias("approx_enrolments"))
    total = F.sum("approx_enrolments").over(Window.partitionBy())
    return counts.withColumn("_total", total).where(F.col("approx_enrolments") >= share * F.col("_total")).drop("_total")


def student_courses(enrolments: DataFrame) -> DataFrame:
    """Each student's distinct courses, all in one part; there are more parts, not larger ones, for more rows."""
    sets = stored(enrolments.select("student_id", "course_id").distinct(), "student-courses")
    return sets.repartition(1 + sets.count() // ROWS_PER_PART, "student_id")


def shared_students(enrolments: DataFrame, min_students: int = 1) -> DataFrame:
    """Per course pair (course_a < course_b): distinct students enrolled in both, in any semesters."""
    sets = student_courses(enrolments)
    a = sets.select("student_id", F.col("course_id").alias("course_a"))
    b = sets.select("student_id", F.col("course_id").alias("course_b"))
    pairs = (
        a.join(b, "student_id").where(F.col("course_a") < F.col("course_b"))
        .groupBy("course_a", "course_b").agg(F.count(F.lit(1)).alias("shared"))
    )
    return pairs.where(F.col("shared") >= min_students)


def course_similarity(enrolments: DataFrame, min_students: int = 20, threshold: float = 0.5) -> DataFrame:
    """Course pairs whose student sets have Jaccard similarity of at least ``threshold``.

    Intersections are counted exactly, so each reported similarity is exact.
    """
    sizes = enrolments.groupBy("course_id").agg(F.countDistinct("student_id").alias("n"))
    big = sizes.where(F.col("n") >= min_students)
    inter = shared_students(enrolments)
    j = (
        inter.join(big.select(F.col("course_id").alias("course_a"), F.col("n").alias("na")), "course_a")
        .join(big.select(F.col("course_id").alias("course_b"), F.col("n").alias("nb")), "course_b")
        .withColumn("jaccard", (F.col("shared") / (F.col("na") + F.col("nb") - F.col("shared"))).cast("double"))
    )
    return j.where(F.col("jaccard") >= threshold).select("course_a", "course_b", "jaccard")


def frequent_course_sets(enrolments: DataFrame, min_count: int = 5, min_share: float = 0.002) -> DataFrame:
    """Every course set found in at least max(min_count, ceil(min_share * baskets)) baskets.

    A basket is one student's distinct courses in one semester, so its size
    is bounded by the catalogue. Mining runs on Spark's parallel FP-growth.
    """
    baskets = enrolments.groupBy("student_id", "semester").agg(F.array_sort(F.collect_set("course_id")).alias("items"))
    n = baskets.count()
    if n == 0:
        return enrolments.sparkSession.createDataFrame([], "courses array<bigint>, set_size int, support bigint")
    need = max(min_count, math.ceil(min_share * n))
    model = FPGrowth(itemsCol="items", minSupport=(need - 0.5) / n, minConfidence=1.0).fit(baskets)
    return model.freqItemsets.where(F.col("freq") >= need).select(
        F.array_sort("items").alias("courses"), F.size("items").alias("set_size"),
        F.col("freq").cast("bigint").alias("support"))


def course_cohort_components(enrolments: DataFrame, min_shared: int = 20) -> DataFrame:
    """Clusters of courses linked by at least ``min_shared`` common students."""
    nodes = enrolments.select(F.col("course_id").alias("id")).distinct()
    edges = shared_students(enrolments, min_shared).select(F.col("course_a").alias("src"),
                                                           F.col("course_b").alias("dst"))
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("id").alias("course_id"), F.col("component").alias("component_id"), "component_size")


