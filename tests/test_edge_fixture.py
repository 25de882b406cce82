"""Golden results on the hand-made edge fixture."""

from __future__ import annotations

from decimal import Decimal

import pytest

import edge_fixture
from lodestar import jobs


@pytest.fixture(scope="module")
def edge_dir(spark, tmp_path_factory):
    return edge_fixture.write(spark, str(tmp_path_factory.mktemp("edge")))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_warehouse_sizes(spark, edge_dir):
    assert jobs.build_dim_date(spark, edge_dir).count() == 12
    assert jobs.build_dim_student(spark, edge_dir).count() == 4
    assert jobs.build_dim_course(spark, edge_dir).count() == 7
    fact = jobs.build_fact_enrolments(spark, edge_dir)
    assert fact.count() == 10
    assert sum(r.payment_amount for r in fact.collect()) == Decimal("1800.60")
    assert sorted(r.fact_enrolment_id for r in fact.collect()) == list(range(1, 11))


def test_fact_amounts_per_enrolment(spark, edge_dir):
    fact = jobs.build_fact_enrolments(spark, edge_dir).orderBy("fact_enrolment_id")
    got = [(r.enrolment_id, str(r.payment_amount)) for r in fact.collect()]
    assert got == [(1, "100.10"), (1, "200.20"), (2, "0.00"), (3, "400.00"), (4, "400.00"),
                   (5, "500.00"), (5, "-100.00"), (6, "300.30"), (7, "0.00"), (8, "0.00")]


def test_enrolments_per_semester(spark, edge_dir):
    assert rows(jobs.enrolments_per_semester(spark, edge_dir)) == [("2023S2", 2), ("2024S1", 7), ("2024S2", 1)]


def test_revenue_per_course_in_order(spark, edge_dir):
    got = [(c, str(t)) for c, _, t in rows(jobs.revenue_per_course(spark, edge_dir))]
    assert got == [("BIO1", "800.00"), ("CHE1", "400.00"), ("ALG1", "300.30"), ("DRA1", "300.30"),
                   ("ECO1", "0.00"), ("FRE1", "0.00")]


def test_average_student_load(spark, edge_dir):
    got = {s: round(v, 6) for s, v in rows(jobs.average_student_load(spark, edge_dir))}
    assert got == {"2023S2": 2.0, "2024S1": round(7 / 3, 6), "2024S2": 1.0}


def test_monthly_revenue(spark, edge_dir):
    got = [(y, m, n, str(t)) for y, m, n, t in rows(jobs.monthly_revenue(spark, edge_dir))]
    assert got == [(2023, 12, "Dec", "300.30"), (2024, 2, "Feb", "400.00"), (2024, 3, "Mar", "700.30"),
                   (2024, 7, "Jul", "400.00")]


def test_top_courses_cut_tie_by_code(spark, edge_dir):
    got = [(c, r) for c, _, _, r in rows(jobs.top_courses_by_revenue(spark, edge_dir))]
    assert got == [("BIO1", 1), ("CHE1", 2), ("ALG1", 3), ("DRA1", 3), ("ECO1", 5)]


def test_semester_revenue_rank(spark, edge_dir):
    got = [(s, c, str(t), r) for s, c, _, t, r in rows(jobs.semester_revenue_rank(spark, edge_dir))]
    assert got == [
        ("2023S2", "ALG1", "300.30", 1),
        ("2024S1", "BIO1", "400.00", 1), ("2024S1", "CHE1", "400.00", 1), ("2024S1", "DRA1", "300.30", 3),
        ("2024S1", "ALG1", "0.00", 4), ("2024S1", "ECO1", "0.00", 4), ("2024S1", "FRE1", "0.00", 4),
        ("2024S2", "BIO1", "400.00", 1),
    ]


def test_matching_views(spark, edge_dir):
    unpaid = {r.enrolment_id: r.paid_early for r in jobs.unpaid_enrolments(spark, edge_dir).collect()}
    assert unpaid == {2: True, 7: False, 8: False}
    unmatched = {r.payment_id: r.reason for r in jobs.unmatched_payments(spark, edge_dir).collect()}
    assert unmatched == {3: "early", 8: "no_enrolment"}
    multi = {r.payment_id: (r.n_enrolments, str(r.booked_amount))
             for r in jobs.multiply_counted_payments(spark, edge_dir).collect()}
    assert multi == {4: (2, "800.00")}
    inst = {r.n_payments: (r.enrolments, str(r.amount)) for r in jobs.instalments_per_enrolment(spark, edge_dir).collect()}
    assert inst == {0: (3, "0.00"), 1: (3, "1100.30"), 2: (2, "700.30")}
