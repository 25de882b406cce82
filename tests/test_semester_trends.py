"""Semester trends against results worked out by hand, on made-up rows."""

from __future__ import annotations

from decimal import Decimal

from lodestar.functions import MONEY
from lodestar.plans import enrolment_analytics, matching


def test_withdrawal_trend_compares_with_the_semester_before(spark):
    courses = spark.createDataFrame([(1, "UG"), (2, None)], "course_id long, level string")
    rows = [(1, "2023S2", "WITHDRAWN"), (1, "2023S2", "ENROLLED"), (1, "2024S1", "withdrawn"), (1, "2025S1", "WITHDRAWN"),
            (2, "2024S1", "WITHDRAWN"), (2, "2024S2", None), (1, "summer", "WITHDRAWN"), (1, "2024S2\n", "ENROLLED")]
    enrolments = spark.createDataFrame(rows, "course_id long, semester string, status string")
    got = {(r.semester, r.level): tuple(r)[2:] for r in enrolment_analytics.semester_withdrawal_trend(enrolments, courses).collect()}
    assert got == {
        ("2023S2", "UG"): (2, 1, 0.5, None, None), ("2024S1", "UG"): (1, 0, 0.0, 0.5, -0.5),
        ("2025S1", "UG"): (1, 1, 1.0, None, None), ("2024S1", None): (1, 1, 1.0, None, None),
        ("2024S2", None): (1, 0, 0.0, 1.0, -1.0), ("summer", "UG"): (1, 1, 1.0, None, None),
        ("2024S2\n", "UG"): (1, 0, 0.0, None, None)}


def test_payment_method_mix_keeps_methods_apart(spark):
    rows = [("2024S1", "CARD", "30"), ("2024S1", "card", "50"), ("2024S1", None, "20"), ("2024S2", "CARD", "5"), ("2024S2", "CASH", "-5")]
    matches = spark.createDataFrame([(s, m, Decimal(a)) for s, m, a in rows], f"semester string, payment_method string, amount {MONEY.simpleString()}")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in matching.payment_method_mix_by_semester(matches).collect()}
    assert got == {
        ("2024S1", "CARD"): (30, 100, 0.3), ("2024S1", "card"): (50, 100, 0.5), ("2024S1", None): (20, 100, 0.2),
        ("2024S2", "CARD"): (5, 0, None), ("2024S2", "CASH"): (-5, 0, None)}
