"""Approximate and mining jobs against brute force on the small tables."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from lodestar import jobs
from lodestar.plans.course_mining import ROWS_PER_PART, student_courses


@pytest.fixture(scope="module")
def accepted(spark, sf_small):
    return [tuple(r) for r in jobs.ingest_enrolments(spark, sf_small).collect()]


def test_approx_distinct_students(spark, sf_small, accepted):
    exact = {}
    for _, s, c, *_ in accepted:
        exact.setdefault(c, set()).add(s)
    got = {r.course_id: r.approx_students for r in jobs.approx_distinct_students_per_course(spark, sf_small).collect()}
    assert set(got) == set(exact)
    errs = [abs(got[c] - len(v)) / len(v) for c, v in exact.items()]
    assert max(errs) <= 0.10 and sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_payment_quantiles_are_occurring_amounts_near_their_rank(spark, sf_small):
    amounts = {}
    for r in jobs.ingest_payments(spark, sf_small).collect():
        amounts.setdefault(r.course_id, []).append(float(r.amount))
    for r in jobs.approx_payment_quantiles_per_course(spark, sf_small).collect():
        xs = sorted(amounts[r.course_id])
        n = len(xs)
        assert r.n_payments == n
        for q, v in ((0.5, r.median_amount), (0.9, r.p90_amount)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_heavy_courses(spark, sf_small, accepted):
    cnt = Counter(c for _, _, c, *_ in accepted)
    n = len(accepted)
    got = {r.course_id: r.approx_enrolments for r in jobs.approx_heavy_courses(spark, sf_small).collect()}
    assert all(c in got for c, v in cnt.items() if v >= 0.01 * n)
    assert all(cnt[c] >= 0.009 * n and abs(got[c] - cnt[c]) <= 0.001 * n for c in got)


def test_course_similarity_is_exact_jaccard(spark, sf_small, accepted):
    sets = {}
    for _, s, c, *_ in accepted:
        sets.setdefault(c, set()).add(s)
    big = {c: v for c, v in sets.items() if len(v) >= 20}
    exact = {(a, b): len(big[a] & big[b]) / len(big[a] | big[b]) for a, b in combinations(sorted(big), 2)}
    got = {(r.course_a, r.course_b): r.jaccard for r in jobs.course_similarity(spark, sf_small).collect()}
    assert all(k in got for k, j in exact.items() if j >= 0.6)
    assert all(exact[k] >= 0.4 and abs(exact[k] - j) <= 0.05 for k, j in got.items())


def test_frequent_course_sets_by_brute_force(spark, sf_small, accepted):
    baskets = {}
    for _, s, c, _, sem, _ in accepted:
        baskets.setdefault((s, sem), set()).add(c)
    need = max(5, math.ceil(0.002 * len(baskets)))
    exact, frequent = {}, {(c,) for items in baskets.values() for c in items}
    while frequent:  # every part of a frequent set is frequent
        support = {s: sum(items.issuperset(s) for items in baskets.values()) for s in frequent}
        found = {s: n for s, n in support.items() if n >= need}
        exact |= found
        frequent = {(*a, b[-1]) for a in found for b in found if a[:-1] == b[:-1] and a[-1] < b[-1]}
    got = {tuple(r.courses): (r.set_size, r.support) for r in jobs.frequent_course_sets(spark, sf_small).collect()}
    assert got == {k: (len(k), v) for k, v in exact.items()}


def test_course_clusters_follow_shared_students(spark, sf_small, accepted):
    sets = {}
    for _, s, c, *_ in accepted:
        sets.setdefault(c, set()).add(s)
    edges = [(a, b) for a, b in combinations(sorted(sets), 2) if len(sets[a] & sets[b]) >= 20]
    comp = {c: c for c in sets}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            m = min(comp[a], comp[b])
            if comp[a] != m or comp[b] != m:
                comp[a] = comp[b] = m
                changed = True
    size = Counter(comp.values())
    got = {r.course_id: (r.component_id, r.component_size) for r in jobs.course_cohort_components(spark, sf_small).collect()}
    assert got == {c: (comp[c], size[comp[c]]) for c in sets}


def test_students_are_spread_over_more_parts_as_they_grow_in_number(spark):
    enrolments = spark.range(900_000).selectExpr("id % 300000 as student_id", "id div 300000 as course_id")
    parts = [r["count"] for r in student_courses(enrolments).groupBy(F.spark_partition_id().alias("part")).count().collect()]
    assert sum(parts) == 900_000 and max(parts) < 1.5 * ROWS_PER_PART
