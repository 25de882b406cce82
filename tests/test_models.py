"""Models: withdrawal probabilities are ranked and calibrated on held-out enrolments."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from lodestar import jobs
from lodestar.plans import models


def test_withdrawal_prediction_quality(spark, sf_small):
    pred = jobs.withdrawal_prediction(spark, sf_small)
    labels = jobs.ingest_enrolments(spark, sf_small).select(
        "enrolment_id", (F.col("status") == "WITHDRAWN").cast("double").alias("label"))
    assert pred.count() == labels.count()
    test = pred.join(labels, "enrolment_id").where(F.pmod("enrolment_id", F.lit(5)) == 0)
    auc = BinaryClassificationEvaluator(rawPredictionCol="withdraw_probability", labelCol="label").evaluate(test)
    mean_p, share = test.agg(F.avg("withdraw_probability"), F.avg("label")).first()
    assert auc >= 0.70
    assert abs(mean_p - share) <= 0.03


def test_segments_forecast_and_anomalies(spark, sf_small):
    seg = jobs.student_segments(spark, sf_small)
    assert seg.select("student_id").distinct().count() == seg.count()
    assert seg.agg(F.countDistinct("segment")).first()[0] <= 4
    fc = jobs.monthly_revenue_forecast(spark, sf_small).collect()
    assert len(fc) == 12 and all(r.forecast_revenue >= 0 for r in fc)
    last = jobs.ingest_payments(spark, sf_small).agg(F.max("payment_date")).first()[0]
    assert (fc[0].year, fc[0].month) == ((last.year, last.month + 1) if last.month < 12 else (last.year + 1, 1))
    scores = jobs.payment_anomaly_scores(spark, sf_small)
    assert scores.count() == jobs.ingest_payments(spark, sf_small).count()
    assert scores.where(F.col("score") < 0).count() == 0


def test_the_forecast_computes_the_payments_once(spark):
    # Made-up payments, one a month over three years.
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    payments = spark.range(36).selectExpr("add_months(date'2020-01-15', cast(id as int)) AS payment_date",
                                          "cast(100 + id as decimal(12,2)) AS amount")
    rows = models.monthly_revenue_forecast(payments.mapInArrow(counted, payments.schema)).collect()
    assert [(r.year, r.month) for r in rows] == [(2023, m) for m in range(1, 13)]
    assert seen.value == 36
