"""Upkeep of a stored warehouse: change feeds, backfill, student history and published reports, on the small made-up extracts."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import edge_fixture
from lodestar.plans import reports, upkeep
from lodestar.plans.refresh import NightlyLoad, stored_star
from lodestar.sources.raw import read_sources
from lodestar.sources.tables import Warehouse
from lodestar.specs import ENROLMENTS, OLTP_ENROLMENTS, OLTP_STUDENTS, PAYMENTS
from lodestar.streaming.change_feeds import ChangeFeeds, change_schema


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    raw = read_sources(spark, edge_fixture.write(spark, str(tmp_path_factory.mktemp("src"))))
    store = Warehouse(spark, str(tmp_path_factory.mktemp("wh")), prefix=f"u{uuid.uuid4().hex}_")
    NightlyLoad(store, raw).run()
    return store, raw


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_published_reports_describe_one_warehouse(spark, loaded):
    store, _ = loaded
    for _ in range(2):  # a second edition replaces the first
        found = {r.report_name: r for r in upkeep.publish_reports(store).collect()}
        revenue = {found[n].total_revenue for n in ("revenue_per_course", "monthly_revenue", "semester_revenue_rank")}
        assert revenue == {stored_star(store)["fact"].agg(F.sum("payment_amount")).first()[0]}
        for name, report in reports.STANDARD.items():
            written = spark.table(f"{store.prefix}reports.{name}")
            assert rows(written) == rows(report(stored_star(store)))
            assert found[name].rows_written == written.count()


def test_changes_in_any_order_and_again_give_one_fact(spark, loaded, tmp_path):
    store, _ = loaded
    at = dt.datetime(2026, 7, 1)
    first = store.read(OLTP_ENROLMENTS).orderBy("enrolment_id").first()
    student, course = first.student_id, first.course_id
    # Made up: the last change of a record decides, also when it arrives first; bad rows are set aside.
    enrolments = [(1, "update", first.enrolment_id, student, course, "2020-01-01", "2020S1", "ENROLLED", at),
                  (5, "delete", first.enrolment_id, None, None, None, None, None, at),
                  (3, "insert", 9001, student, course, "2020-02-03", "2020S1", "ENROLLED", at),
                  (4, "update", 9001, student, course, "TBA", "2020S1", "WITHDRAWN", at),
                  (6, "replace", 9002, student, course, "2020-02-03", "2020S1", "ENROLLED", at),
                  (7, "insert", 9003, 424242, course, "2020-02-03", "2020S1", "ENROLLED", at)]
    payments = [(2, "insert", 9100, student, course, "2020-02-03", "12.50", "CARD", at)]

    feeds = ChangeFeeds(store, str(tmp_path / "feeds"))
    feeds.build_fact()
    results = []
    for delivery, part in enumerate((enrolments[1::2], enrolments[::2], enrolments[::-1])):
        for spec, changes in ((ENROLMENTS, part), (PAYMENTS, payments if delivery else [])):
            landing = str(tmp_path / spec.name)
            spark.createDataFrame(changes, change_schema(spec)).coalesce(1).write.mode("append").parquet(landing)
            feeds.follow(spec, landing)
        results.append(rows(feeds.settle()))
    assert results[1] == results[2]
    fact = {(r.enrolment_id, r.payment_id): r.payment_amount for r in feeds.settle().where("enrolment_id > 9000").collect()}
    assert fact[9001, 9100] == Decimal("12.50") and {e for e, _ in fact} == {9001}
    assert store.read(OLTP_ENROLMENTS).where(F.col("enrolment_id") == first.enrolment_id).count() == 0
    assert {r.change_id for r in feeds.set_aside(ENROLMENTS).collect()} == {4, 6, 7}


def test_backfill_appends_all_or_nothing(spark, loaded):
    store, raw = loaded
    late = spark.createDataFrame([(8001, "Late", "Comer", None, None, None)], raw["students"].schema)
    waiting = spark.createDataFrame([(8101, 8001, raw["courses"].first().course_id, "2024-03-01", "2024S1", "ENROLLED", None)],
                                    raw["enrolments"].schema)
    raw = raw | {"enrolments": raw["enrolments"].unionByName(waiting)}
    before = rows(store.read(OLTP_STUDENTS))
    clash = store.read(OLTP_STUDENTS).limit(1).select(*OLTP_STUDENTS.names)
    orphan = spark.createDataFrame([(1, 999999, 999999, dt.date(2024, 1, 1), "2024S1", "ENROLLED")], OLTP_ENROLMENTS.ddl())
    new = clash.withColumn("student_id", F.lit(8002).cast("long"))
    for bad in ({OLTP_STUDENTS: clash}, {OLTP_STUDENTS: new, OLTP_ENROLMENTS: orphan},
                {OLTP_STUDENTS: new.withColumn("last_name", F.lit(None).cast("string"))}):
        with pytest.raises(upkeep.BrokenRuleError):
            upkeep.append_together(store, bad)
    assert rows(store.read(OLTP_STUDENTS)) == before
    assert ("students", 8001, 8001) in rows(upkeep.backfill_late_students(store, late, raw))
    assert upkeep.backfill_late_students(store, late, raw).count() == 0


def test_history_keeps_versions_and_gaps(spark, tmp_path):
    store = Warehouse(spark, str(tmp_path), prefix=f"h{uuid.uuid4().hex}_")
    shape = "student_id long, first_name string, last_name string, gender string, country string"
    # Made up: student 2 moves and moves back, 3 is missing once, 4 has no country at first.
    extracts = [[(1, "A", "B", None, "X"), (2, "C", "D", "F", "X"), (3, "E", "F", "M", "X"), (4, "G", "H", "M", None)],
                [(1, "A", "B", None, "X"), (2, "C", "D", "F", "Y"), (4, "G", "H", "M", "X")],
                [(1, "A", "B", None, "X"), (2, "C", "D", "F", "X"), (3, "E", "F", "M", "X"), (4, "G", "H", "M", "X")]]
    for number in (1, 2, 2, 3):  # an extract taken twice counts once
        upkeep.extend_student_history(store, spark.createDataFrame(extracts[number - 1], shape), number)
    found = [(r.student_id, r.version, r.country, r.first_extract, r.last_extract, r.is_current)
             for r in upkeep.student_history(store, 3).orderBy("student_id", "version").collect()]
    assert found == [(1, 1, "X", 1, 3, True), (2, 1, "X", 1, 1, False), (2, 2, "Y", 2, 2, False), (2, 3, "X", 3, 3, True),
                     (3, 1, "X", 1, 1, False), (3, 2, "X", 3, 3, True), (4, 1, None, 1, 1, False), (4, 2, "X", 2, 3, True)]
