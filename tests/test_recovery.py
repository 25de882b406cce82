"""Recovery from the quarantine, erasure, month-end closings and dues, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import edge_fixture
from lodestar.plans import erasure, matching, recovery
from lodestar.plans.enrolment_analytics import student_credit_progress
from lodestar.plans.refresh import QUARANTINE, NightlyLoad
from lodestar.sources.raw import read_sources
from lodestar.sources.tables import Warehouse
from lodestar.specs import DIM_STUDENT, FACT_ENROLMENTS, OLTP_ENROLMENTS, OLTP_STUDENTS


def day(month: int, number: int = 1) -> dt.date:
    return dt.date(2024, month, number)


def at(month: int) -> dt.datetime:
    return dt.datetime(2024, month, 15)


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """A warehouse whose extracts also hold faulty records of student 4 in course 70, made up for these tests."""
    raw = read_sources(spark, edge_fixture.write(spark, str(tmp_path_factory.mktemp("src"))))
    enrolments = [(901, 4, 70, "03/02/2024", "2024S1", "ACTIVE", at(2)),  # day first
                  (902, 4, 70, "31/02/2024", "2024S1", "ACTIVE", at(2)),  # no such day
                  (903, 4, 70, "2024-02-03", "2024S1", "ACTIVE", at(2)), (903, 4, 70, "2024-02-04", "2024S1", "ACTIVE", at(3)),
                  (904, 4, 70, "2024-02-03", "2024S1", "ACTIVE", at(2)), (904, 4, 70, "2024-02-04", "2024S1", "ACTIVE", at(2)),
                  (905, 4, 70, "2024-02-03", "2024S1", "ACTIVE", at(2)), (905, 4, 70, "TBA", "2024S1", "ACTIVE", at(3)),
                  (906, 77, 70, "03/02/2024", "2024S1", "ACTIVE", at(2))]  # unknown student
    payments = [(951, 4, 70, "05/02/2024", " 1,500.005", None, at(3)), (952, 4, 70, "2024-02-05", "15,00", None, at(3))]
    raw["enrolments"] = raw["enrolments"].unionByName(spark.createDataFrame(enrolments, raw["enrolments"].schema))
    raw["payments"] = raw["payments"].unionByName(spark.createDataFrame(payments, raw["payments"].schema))
    store = Warehouse(spark, str(tmp_path_factory.mktemp("wh")), prefix=f"r{uuid.uuid4().hex}_")
    NightlyLoad(store, raw).run()
    return store, raw


def test_recovers_what_can_be_mended_once(loaded):
    store, _ = loaded
    found = sorted(map(tuple, recovery.reprocess_quarantine(store).collect()))
    assert found == [("enrolments", 901, 4, 70, day(2, 3), None), ("enrolments", 903, 4, 70, day(2, 4), None),
                     ("enrolments", 905, 4, 70, day(2, 3), None), ("payments", 951, 4, 70, day(2, 5), Decimal("1500.01"))]
    assert {r.source_key for r in store.read(QUARANTINE).collect()} >= {902, 904, 906, 952}
    assert not {r.source_key for r in store.read(QUARANTINE).collect()} & {901, 903, 905, 951}
    booked = store.read(FACT_ENROLMENTS).where("enrolment_id > 900").collect()
    amounts = (Decimal("1500.01"), Decimal("999.99"))  # the student's earlier payment finds enrolments too
    assert {(r.enrolment_id, r.payment_amount) for r in booked} == {(e, a) for e in (901, 903, 905) for a in amounts}
    assert recovery.reprocess_quarantine(store).count() == 0


def test_erased_students_stay_erased_and_booked(loaded):
    store, raw = loaded
    total = store.read(FACT_ENROLMENTS).agg(F.sum("payment_amount")).first()[0]
    gone = erasure.departed_students(raw["students"], raw["students"].where("student_id != 2"))
    before = store.read(OLTP_ENROLMENTS).where("student_id = 2").count()
    first = {r.table_name: r for r in erasure.erase_students(store, gone).collect()}
    assert first["students"].rows_removed == 1 and first["enrolments"].rows_removed == before > 0
    assert first["dim_student"].rows_blanked == 1
    again = erasure.erase_students(store, gone).collect()
    assert all(r.rows_removed == r.rows_blanked == 0 and r.rows_left == first[r.table_name].rows_left for r in again)
    fact = store.read(FACT_ENROLMENTS)
    assert fact.agg(F.sum("payment_amount")).first()[0] == total
    assert fact.join(store.read(DIM_STUDENT), "student_key", "left_anti").isEmpty()
    store.append(OLTP_STUDENTS, raw["students"].where("student_id = 2").select(
        "*", F.lit(None).cast("timestamp").alias("created_at")).withColumn("date_of_birth", F.lit(None).cast("date")))
    NightlyLoad(store, raw).dim_student()  # a later load that still holds the student
    row = store.read(DIM_STUDENT).where("student_id = 2").collect()
    assert [(r.full_name, r.gender, r.country) for r in row] == [(None, None, None)]


def test_payments_settle_the_oldest_dues_first(spark):
    enrolments = spark.createDataFrame(
        [(1, 7, 10, day(1), "S", "ENROLLED"), (2, 7, 10, day(3), "S", "COMPLETED"), (3, 8, 10, day(1), "S", "WITHDRAWN")], OLTP_ENROLMENTS.ddl())
    payments = spark.createDataFrame([(7, 10, dt.date(2023, 12, 1), Decimal(120)), (7, 10, day(4, 20), Decimal(-30))],
                                     "student_id long, course_id long, payment_date date, amount decimal(12,2)")
    fees = spark.createDataFrame([(10, "100.0")], "course_id long, fee string")

    def due(statement):
        return [(r.student_id, *map(int, r[2:7]), r.oldest_due_date)
                for r in matching.unpaid_fee_ageing(enrolments, payments, fees, statement).collect()]

    assert due(day(5)) == [(7, 110, 30, 0, 80, 0, day(3))]
    assert due(None) == [(7, 110, 30, 80, 0, 0, day(3))]
    assert due(day(3)) == [(7, 80, 80, 0, 0, 0, day(3))]
    assert due(day(2)) == []


def test_a_course_earns_its_points_once(spark):
    rows = [(1, 10, "2023S1", "WITHDRAWN"), (1, 10, "2023S2", "COMPLETED"), (1, 10, "2024S1", "COMPLETED"),
            (1, 20, "2024S1", "COMPLETED"), (1, 20, "2024S1", "ENROLLED"), (1, 30, "2024S2", "COMPLETED")]
    enrolments = spark.createDataFrame(rows, "student_id long, course_id long, semester string, status string")
    courses = spark.createDataFrame([(10, 6), (20, 12), (30, None)], "course_id long, credit_points int")
    found = student_credit_progress(enrolments, courses).orderBy("semester").collect()
    assert [tuple(r)[1:] for r in found] == [("2023S1", 6, 0, 0), ("2023S2", 6, 6, 6), ("2024S1", 18, 12, 18), ("2024S2", 0, 0, 18)]
