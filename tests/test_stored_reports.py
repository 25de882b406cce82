"""Reports over the stored warehouse equal the same reports built in memory; table creation is safe to repeat."""

from __future__ import annotations

import pytest

import edge_fixture
from compare import normalise
from lodestar import jobs
from lodestar.plans import reports
from lodestar.plans.refresh import NightlyLoad, create_warehouse_tables, stored_star
from lodestar.sources.raw import read_sources
from lodestar.sources.tables import Warehouse
from lodestar.specs import DIM_STUDENT, WAREHOUSE_TABLES


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    src = edge_fixture.write(spark, str(tmp_path_factory.mktemp("src")))
    store = Warehouse(spark, str(tmp_path_factory.mktemp("wh")), prefix="reports_")
    NightlyLoad(store, read_sources(spark, src)).run()
    return src, store


@pytest.mark.parametrize("name", sorted(reports.STANDARD))
def test_stored_report_equals_in_memory_report(spark, loaded, name):
    src, store = loaded
    stored = [tuple(r) for r in reports.STANDARD[name](stored_star(store)).collect()]
    fresh = [tuple(r) for r in getattr(jobs, name)(spark, src).collect()]
    assert stored == fresh
    assert normalise(stored) == normalise(fresh)


def test_create_tables_twice_keeps_data(spark, loaded):
    _, store = loaded
    before = sorted(tuple(r) for r in store.read(DIM_STUDENT).collect())
    created = create_warehouse_tables(store)
    assert [c for _, _, c in created] == [False] * len(WAREHOUSE_TABLES)
    assert sorted(tuple(r) for r in store.read(DIM_STUDENT).collect()) == before
    assert spark.table("reports_dw.dim_student").count() == len(before)
