"""Conforming exported text: missing tokens, strict dates and exact amounts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from lodestar.functions import is_missing, missing_to_null, strict_date, to_money


def test_missing_tokens(spark):
    vals = ["", "  ", "NA", "n/a", "Null", "nan", "None", "x", " y ", None]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [tuple(r) for r in df.select(is_missing("v"), missing_to_null("v")).collect()]
    assert [g[0] for g in got] == [True] * 7 + [False, False, True]
    assert [g[1] for g in got] == [None] * 7 + ["x", " y ", None]


def test_strict_dates(spark):
    vals = ["2024-03-05", "2024-03-05 10:00:00", "2001-02-30", "05/03/2024", "TBA", "", None,
            "2024-13-01", "2000-02-29", "2024-03-05 24:00:00", "2024-03-05T10:00:00"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(strict_date("v")).collect()]
    assert got == [dt.date(2024, 3, 5), dt.date(2024, 3, 5), None, None, None, None, None,
                   None, dt.date(2000, 2, 29), None, None]


def test_amounts_round_half_away_from_zero(spark):
    vals = ["1450.00", "1500.0", "1.005", "-1.005", " 7 ", "10000000000.00", "9999999999.994",
            "1,500.00", "n/a", "", None, "-0.004", "12.3456789012345678901"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(to_money("v")).collect()]
    assert got == [Decimal("1450.00"), Decimal("1500.00"), Decimal("1.01"), Decimal("-1.01"), Decimal("7.00"),
                   None, Decimal("9999999999.99"), None, None, None, None, Decimal("0.00"), Decimal("12.35")]


def test_expressions_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("1.5",)], "v string").select(to_money("v"), strict_date(F.col("v")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_text_after_a_date_or_amount_spoils_it(spark):
    df = spark.createDataFrame([("2024-02-03", "1.5"), ("2024-02-03\n", "1.5\n")], "d string, a string")
    got = df.select(strict_date("d").isNotNull(), to_money("a").isNotNull()).collect()
    assert [tuple(r) for r in got] == [(True, True), (False, False)]


def test_amounts_are_rounded_once(spark):
    texts = ["0.00499999999999999999", "0.005", "-0.005", "-2.4949999999999999999999", "12"]
    df = spark.createDataFrame([(t,) for t in texts], "a string")
    assert [str(r[0]) for r in df.select(to_money("a")).collect()] == ["0.00", "0.01", "-0.01", "-2.49", "12.00"]
