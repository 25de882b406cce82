"""The nightly load on stored tables: reloads, reruns and rejected loads."""

from __future__ import annotations

import uuid
from decimal import Decimal

import pytest

import edge_fixture
from lodestar.operators import quality
from lodestar.plans.ingest import ingest
from lodestar.plans.refresh import STEPS, NightlyLoad
from lodestar.sources.raw import MissingColumnError, read_sources
from lodestar.sources.tables import Warehouse
from lodestar.specs import DIM_COURSE, DIM_DATE, DIM_STUDENT, FACT_ENROLMENTS, OLTP_STUDENTS, PAYMENTS, WAREHOUSE_TABLES


def new_warehouse(spark, tmp_path):
    """A warehouse of its own in the shared catalog."""
    name = uuid.uuid4().hex
    return Warehouse(spark, str(tmp_path / name), prefix=f"t{name}_")


def load(spark, store, data, folder):
    src = edge_fixture.write(spark, folder, data)
    return NightlyLoad(store, read_sources(spark, src)).run()


def snapshot(store, spec):
    cols = [c for c in spec.names if c != "created_at"]
    return sorted(tuple(r) for r in store.read(spec).select(*cols).collect())


def test_rerun_changes_nothing(spark, tmp_path):
    store = new_warehouse(spark, tmp_path)
    load(spark, store, edge_fixture.tables(), str(tmp_path / "in1"))
    before = {s.name: snapshot(store, s) for s in (DIM_DATE, DIM_STUDENT, DIM_COURSE, FACT_ENROLMENTS)}
    created = store.read(OLTP_STUDENTS).select("created_at").distinct().collect()
    folders = {s.name: store.folder(s) for s in (DIM_DATE, DIM_STUDENT, DIM_COURSE, OLTP_STUDENTS)}
    load(spark, store, edge_fixture.tables(), str(tmp_path / "in2"))
    assert {s.name: snapshot(store, s) for s in (DIM_DATE, DIM_STUDENT, DIM_COURSE, FACT_ENROLMENTS)} == before
    assert store.read(OLTP_STUDENTS).select("created_at").distinct().collect() == created
    assert {s.name: store.folder(s) for s in (DIM_DATE, DIM_STUDENT, DIM_COURSE, OLTP_STUDENTS)} == folders


def test_dimensions_keep_first_values_and_keys(spark, tmp_path):
    store = new_warehouse(spark, tmp_path)
    load(spark, store, edge_fixture.tables(), str(tmp_path / "in1"))
    students = [s for s in edge_fixture.STUDENTS if s[0] != 4]
    students[0] = (1, "Ada", "Okoro", "2001-04-09", "F", "Ghana")
    students.append((0, "Zed", "Quill", None, None, "Chile"))
    payments = [p + (edge_fixture.ARRIVED,) for p in edge_fixture.PAYMENTS if p[0] != 8]
    load(spark, store, edge_fixture.tables(students=students, payments=payments), str(tmp_path / "in2"))
    dim = {r.student_id: (r.student_key, r.country) for r in store.read(DIM_STUDENT).collect()}
    assert dim == {1: (1, "Kenya"), 2: (2, "Sweden"), 3: (3, "India"), 4: (4, "Peru"), 0: (5, "Chile")}
    assert 20241001 in {r.date_key for r in store.read(DIM_DATE).collect()}


def test_fact_renumbered_after_removal(spark, tmp_path):
    store = new_warehouse(spark, tmp_path)
    load(spark, store, edge_fixture.tables(), str(tmp_path / "in1"))
    enrol = [e + (edge_fixture.ARRIVED,) for e in edge_fixture.ENROLMENTS if e[0] != 1]
    fact = load(spark, store, edge_fixture.tables(enrolments=enrol), str(tmp_path / "in2")).collect()
    assert sorted(r.fact_enrolment_id for r in fact) == list(range(1, 9))
    assert sum(r.payment_amount for r in fact) == Decimal("1500.30")


def test_missing_column_changes_nothing(spark, tmp_path):
    store = new_warehouse(spark, tmp_path)
    load(spark, store, edge_fixture.tables(), str(tmp_path / "in1"))
    before = {s.name: store.folder(s) for s in (OLTP_STUDENTS, DIM_STUDENT, FACT_ENROLMENTS)}
    src = edge_fixture.write(spark, str(tmp_path / "in2"))
    raw = read_sources(spark, src)
    raw["payments"] = raw["payments"].drop("amount")
    with pytest.raises(MissingColumnError):
        NightlyLoad(store, raw).run()
    assert {s.name: store.folder(s) for s in (OLTP_STUDENTS, DIM_STUDENT, FACT_ENROLMENTS)} == before


@pytest.mark.parametrize("stop_after", STEPS[1:-1])
def test_restart_after_any_step_equals_one_run(spark, tmp_path, stop_after):
    src = edge_fixture.write(spark, str(tmp_path / "in"))
    once = new_warehouse(spark, tmp_path)
    NightlyLoad(once, read_sources(spark, src)).run()
    twice = new_warehouse(spark, tmp_path)
    NightlyLoad(twice, read_sources(spark, src)).run(stop_after=stop_after)
    # A write stopped half-way leaves a folder that no table points at; it must never be read.
    half = twice.write_aside(DIM_STUDENT, spark.createDataFrame([(77, 77, "made up", None, None)], DIM_STUDENT.ddl()))
    assert twice.rows_in(DIM_STUDENT, half).count() == 1
    NightlyLoad(twice, read_sources(spark, src)).run()
    for spec in (DIM_DATE, DIM_STUDENT, DIM_COURSE, FACT_ENROLMENTS):
        assert snapshot(twice, spec) == snapshot(once, spec)


def test_an_unreadable_source_changes_no_table(spark, tmp_path):
    store = new_warehouse(spark, tmp_path)
    load(spark, store, edge_fixture.tables(), str(tmp_path / "in1"))
    before = {s.name: store.folder(s) for s in WAREHOUSE_TABLES}
    src = edge_fixture.write(spark, str(tmp_path / "in2"), edge_fixture.tables())
    raw = read_sources(spark, src)
    for part in (tmp_path / "in2").glob("**/payments.parquet/*.parquet"):
        part.write_bytes(b"damaged on purpose by this test")
    with pytest.raises(Exception):
        NightlyLoad(store, raw).run()
    assert {s.name: store.folder(s) for s in WAREHOUSE_TABLES} == before


def test_tables_are_catalog_tables_that_users_can_write(spark, tmp_path):
    store = new_warehouse(spark, tmp_path)
    assert store.create(DIM_DATE) and not store.create(DIM_DATE)
    assert {t.name: t.tableType for t in spark.catalog.listTables(f"{store.prefix}dw")} == {"dim_date": "EXTERNAL"}
    spark.sql(f"INSERT INTO {store.name(DIM_DATE)} VALUES (20240101, DATE '2024-01-01', 1, 1, 2024, 'Jan', 1)")
    held = store.read(DIM_DATE)
    store.empty(DIM_DATE)
    assert store.read(DIM_DATE).count() == 0 and store.read(DIM_DATE).columns == DIM_DATE.names
    assert held.count() == 1  # a reader that has begun keeps the rows it read


def test_rejected_rows_are_found_without_shuffling_the_raw_rows(spark, tmp_path):
    raw = read_sources(spark, edge_fixture.write(spark, str(tmp_path / "in"), edge_fixture.tables()))
    parents = {"students": raw["students"].select("student_id"), "courses": raw["courses"].select("course_id")}
    found = ingest(raw["payments"], PAYMENTS, parents, persist=True)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = found.quarantine._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
        found.release()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    lazy = ingest(raw["payments"], PAYMENTS, parents)
    for a, b in ((found.accepted, lazy.accepted), (found.quarantine, lazy.quarantine)):
        assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))


def test_only_rows_of_repeated_keys_meet_by_key(spark):
    def row(key, day="2024-01-05", amount="10.00"):
        return (key, 1, 2, day, amount, "CARD", None)

    rows = [row(i) for i in range(50)] + [row(1), row(2, amount="11.00"), row(60, day="no date"), row(None), row(None, amount="x")]
    raw = spark.createDataFrame(rows, "payment_id long, student_id long, course_id long, payment_date string, amount string, "
                                "payment_method string, ingested_at timestamp").checkpoint()
    ann = quality.annotate_row_rules(raw, PAYMENTS)
    split, whole = quality.split_key_summary(ann, PAYMENTS), quality.key_summary(ann, PAYMENTS)

    def keyed(summary):
        return {r.payment_id: r for r in summary.where("payment_id is not null").collect()}

    assert keyed(split) == keyed(whole)
    assert split.where("payment_id is null").count() == 2
    copies = split.where("_rows > 1").select("payment_id", "_conflict").collect()
    assert sorted(map(tuple, copies)) == [(1, False), (2, True)]
    plan = split.where("_rows = 1 and not _conflict")._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan
