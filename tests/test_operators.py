"""Heavy hitters and connected components against brute force on made-up inputs."""

from __future__ import annotations

import random
from collections import Counter



from lodestar.operators.graph import connected_components


def test_a_long_chain_is_one_component(spark):
    order = list(range(300))
    random.Random(1).shuffle(order)
    nodes = spark.createDataFrame([(i,) for i in range(301)], "id long")
    edges = spark.createDataFrame(list(zip(order, order[1:])), "src long, dst long")
    got = dict(connected_components(nodes, edges).collect())
    assert got == {i: 0 if i < 300 else i for i in range(301)}


def _union_find(nodes, edges):
    parent = {v: v for v in nodes}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {v: find(v) for v in nodes}
    smallest = {}
    for v, r in comp.items():
        smallest[r] = min(smallest.get(r, v), v)
    return {v: smallest[comp[v]] for v in nodes}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(11)
    nodes = list(range(1, 300))
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(220)] + [(i, i + 1) for i in range(250, 290)]
    nd = spark.createDataFrame([(v,) for v in nodes], "id long")
    ed = spark.createDataFrame(edges, "src long, dst long")
    got = {r.id: r.component for r in connected_components(nd, ed).collect()}
    assert got == _union_find(nodes, edges)


def test_connected_components_without_edges(spark):
    nd = spark.createDataFrame([(5,), (3,)], "id long")
    ed = spark.createDataFrame([], "src long, dst long")
    assert {r.id: r.component for r in connected_components(nd, ed).collect()} == {5: 5, 3: 3}
