"""Models over the accepted rows: withdrawal risk, student segments, revenue forecast, payment anomalies.

Features are built with DataFrame aggregations and joins (per pair, per
course, per student), so they scale with the data; the models are Spark ML
estimators trained on the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.plans.enrolment_analytics import whole_years
from lodestar.plans.matching import PAIR, payment_matches
from lodestar.session import stored, work_root

WITHDRAWN = "WITHDRAWN"


# Withdrawal risk ----------------------------------------------------------

def is_test_enrolment(col: str = "enrolment_id") -> F.Column:
    """Held-out enrolments: ids divisible by five."""
    return F.pmod(F.col(col), F.lit(5)) == 0


def withdrawal_features(enrolments: DataFrame, payments: DataFrame, students: DataFrame) -> DataFrame:
    """One row per accepted enrolment with numeric features and the label (status never a feature)."""
    pair_pay = payments.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("pair_payments"),
        F.count(F.when(F.col("amount") < 0, 1)).alias("pair_refunds"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("pair_paid"))
    counted = payment_matches(enrolments, payments).groupBy("enrolment_id").agg(
        F.count(F.lit(1)).alias("n_counting"),
        F.sum("amount").cast("double").alias("counted_paid"),
        F.count(F.when(F.col("amount") < 0, 1)).alias("counted_refunds"),
        F.min("days_after").alias("first_pay_days"))
    order = Window.partitionBy(*PAIR).orderBy("enrolment_date", "enrolment_id")
    e = (
        enrolments.select("enrolment_id", *PAIR, "enrolment_date", "semester", "status")
        .withColumn("pair_seq", F.row_number().over(order))
        .withColumn("pair_total", F.count(F.lit(1)).over(Window.partitionBy(*PAIR)))
        .withColumn("later_in_pair", (F.col("pair_total") - F.col("pair_seq")).cast("double"))
    )
    s = students.select("student_id", "date_of_birth", F.coalesce("gender", F.lit("unknown")).alias("gender"))
    return (
        e.join(pair_pay, PAIR, "left").join(counted, "enrolment_id", "left").join(s, "student_id", "left")
        .select(
            "enrolment_id", "course_id", "gender",
            (F.col("status") == WITHDRAWN).cast("double").alias("label"),
            F.coalesce("pair_payments", F.lit(0)).cast("double").alias("pair_payments"),
            F.coalesce("pair_refunds", F.lit(0)).cast("double").alias("pair_refunds"),
            F.coalesce("pair_paid", F.lit(0.0)).alias("pair_paid"),
            F.coalesce("n_counting", F.lit(0)).cast("double").alias("n_counting"),
            F.coalesce("counted_paid", F.lit(0.0)).alias("counted_paid"),
            F.coalesce("counted_refunds", F.lit(0)).cast("double").alias("counted_refunds"),
            F.coalesce("first_pay_days", F.lit(-1)).cast("double").alias("first_pay_days"),
            "later_in_pair",
            (F.col("pair_seq") - 1).cast("double").alias("earlier_in_pair"),
            F.coalesce(whole_years(F.col("date_of_birth"), F.col("enrolment_date")), F.lit(-1)).cast("double")
            .alias("age"),
            F.col("semester").endswith("S2").cast("double").alias("second_half"),
        )
    )


NUMERIC = ["pair_payments", "pair_refunds", "pair_paid", "n_counting", "counted_paid", "counted_refunds",
           "first_pay_days", "later_in_pair", "earlier_in_pair", "age", "second_half"]


def withdrawal_prediction(enrolments: DataFrame, payments: DataFrame, students: DataFrame) -> DataFrame:
    """Probability of withdrawal for every accepted enrolment; trained on non-held-out enrolments.

    The features are stored once: fitting and scoring both read them.
    """
    feats = stored(withdrawal_features(enrolments, payments, students), "withdrawal-features")
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="gender", outputCol="gender_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["gender_ix"], outputCols=["gender_oh"], handleInvalid="keep"),
        VectorAssembler(inputCols=NUMERIC + ["gender_oh"], outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001),
    ])
    model = pipeline.fit(feats.where(~is_test_enrolment()))
    return model.transform(feats).select(
        "enrolment_id", vector_to_array("probability")[1].alias("withdraw_probability"))


# Student segments ---------------------------------------------------------

def student_profiles(enrolments: DataFrame, payments: DataFrame) -> DataFrame:
    e = enrolments.groupBy("student_id").agg(
        F.count(F.lit(1)).alias("enrolments"),
        F.countDistinct("course_id").alias("courses"),
        F.countDistinct("semester").alias("semesters"),
        F.avg((F.col("status") == WITHDRAWN).cast("double")).alias("withdrawn_share"))
    p = payments.groupBy("student_id").agg(
        F.sum("amount").cast("double").alias("paid"),
        F.count(F.when(F.col("amount") < 0, 1)).alias("refunds"))
    return e.join(p, "student_id", "left").fillna({"paid": 0.0, "refunds": 0})


def student_segments(enrolments: DataFrame, payments: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means segments of students by enrolment and payment behaviour (standardised features)."""
    work_root(enrolments.sparkSession)
    prof = student_profiles(enrolments, payments).checkpoint()
    cols = ["enrolments", "courses", "semesters", "withdrawn_share", "paid", "refunds"]
    model = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
    ]).fit(prof)
    return model.transform(prof).select("student_id", "segment", *cols)


# Revenue forecast -----------------------------------------------------------

def monthly_payment_revenue(payments: DataFrame) -> DataFrame:
    return payments.groupBy(F.year("payment_date").alias("year"), F.month("payment_date").alias("month")).agg(
        F.sum("amount").cast("double").alias("revenue"))


def monthly_revenue_forecast(payments: DataFrame, horizon: int = 12) -> DataFrame:
    """Revenue forecast for the ``horizon`` months after the last month with payments.

    A linear trend plus month-of-year effects, fitted on the monthly series of
    payment revenue (one row per month, so the model input is small).
    """
    # Stored, as the model and the last month each read it; a row per month.
    m = stored(monthly_payment_revenue(payments), "monthly-revenue").withColumn("t", (F.col("year") * 12 + F.col("month") - 1).cast("double"))
    last = m.agg(F.max("t").alias("last"))
    future = last.select(F.explode(F.sequence(F.col("last").cast("int") + 1, F.col("last").cast("int") + horizon))
                         .alias("t")).select(F.col("t").cast("double"))
    future = future.select(
        (F.floor(F.col("t") / 12)).cast("int").alias("year"), (F.pmod(F.col("t"), 12) + 1).cast("int").alias("month"),
        "t")

    def design(df: DataFrame) -> DataFrame:
        seasonal = [(F.col("month") == i).cast("double").alias(f"m{i}") for i in range(2, 13)]
        return df.select("*", *seasonal)

    cols = ["t"] + [f"m{i}" for i in range(2, 13)]
    model = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="revenue", regParam=0.0),
    ]).fit(design(m))
    return model.transform(design(future)).select(
        "year", "month", F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast_revenue")).orderBy("year", "month")


# Payment anomalies ----------------------------------------------------------

def payment_anomaly_scores(payments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Robust distance of each payment from its course's typical amount and from the student's own payments.

    course_score = |amount - course median| / (1.4826 * course MAD + 1);
    student_score does the same against the student's median in that course
    when the student has three or more payments there. score is the larger.
    """
    def robust(group: list[str], prefix: str) -> DataFrame:
        med = payments.groupBy(*group).agg(
            F.percentile_approx(F.col("amount").cast("double"), 0.5, accuracy).alias(f"{prefix}_median"),
            F.count(F.lit(1)).alias(f"{prefix}_n"))
        dev = payments.join(med, group).groupBy(*group).agg(
            F.percentile_approx(F.abs(F.col("amount").cast("double") - F.col(f"{prefix}_median")), 0.5, accuracy)
            .alias(f"{prefix}_mad"))
        return med.join(dev, group)

    course = robust(["course_id"], "course")
    pair = robust(PAIR, "pair")
    amt = F.col("amount").cast("double")
    s = (
        payments.join(course, "course_id").join(pair, PAIR)
        .withColumn("course_score", F.abs(amt - F.col("course_median")) / (1.4826 * F.col("course_mad") + 1))
        .withColumn("student_score", F.when(F.col("pair_n") >= 3,
                                            F.abs(amt - F.col("pair_median")) / (1.4826 * F.col("pair_mad") + 1))
                    .otherwise(F.lit(0.0)))
    )
    return s.select("payment_id", "student_id", "course_id", "amount", "course_median", "course_mad",
                    "course_score", "student_score",
                    F.greatest("course_score", "student_score").alias("score"))
