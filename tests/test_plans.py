"""Physical plans: no Python in the hot path, the range join stays an equi-join, filters reach the scan."""

from __future__ import annotations

from lodestar import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_has_no_python_and_no_nested_loop(spark, sf_small):
    p = plan(jobs.build_fact_enrolments(spark, sf_small))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
    assert "BroadcastNestedLoopJoin" not in p and "CartesianProduct" not in p


def test_reports_aggregate_before_joining(spark, sf_small):
    p = plan(jobs.revenue_per_course(spark, sf_small))
    assert "BroadcastNestedLoopJoin" not in p
    assert p.count("HashAggregate") >= 4  # partial and final, before and after the join


def test_scan_reads_only_needed_columns(spark, sf_small):
    df = jobs.late_arrivals(spark, sf_small)
    p = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<enrolment_id:bigint,enrolment_date:string,ingested_at:timestamp>" in p
