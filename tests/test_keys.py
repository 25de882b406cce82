"""Surrogate keys: consecutive, in natural-key order, independent of partitioning."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from lodestar.operators.keys import append_new_keys, dense_sequence


def test_dense_sequence_equals_global_row_number(spark):
    rnd = random.Random(7)
    ids = rnd.sample(range(1, 10_000_000), 5000)
    df = spark.createDataFrame([(i, rnd.randint(0, 3)) for i in ids], "id long, payload int")
    expected = {r.id: r.k for r in df.select("id", F.row_number().over(Window.orderBy("id")).alias("k")).collect()}
    for parts, buckets in ((1, 1), (7, 5), (13, 40)):
        got = dense_sequence(df.repartition(parts), ["id"], "k", buckets=buckets)
        assert {r.id: r.k for r in got.collect()} == expected


def test_dense_sequence_with_ties_in_leading_column(spark):
    rows = [(e, p) for e in range(50) for p in ([None] if e % 3 else [1, 2, 3])]
    df = spark.createDataFrame(rows, "e long, p long")
    got = dense_sequence(df.repartition(5), ["e", "p"], "k", start_after=100, buckets=6).orderBy("k").collect()
    assert [r.k for r in got] == list(range(101, 101 + len(rows)))
    assert [(r.e, r.p) for r in got] == sorted(rows, key=lambda t: (t[0], -1 if t[1] is None else t[1]))


def test_append_new_keys_continues_after_stored_maximum(spark):
    stored = spark.createDataFrame([(1, 10, "a"), (2, 30, "b")], "k long, id long, v string")
    candidates = spark.createDataFrame([(5, "new5"), (10, "changed"), (40, "new40"), (30, "b")], "id long, v string")
    new = append_new_keys(stored, candidates, "id", "k", ["k", "id", "v"]).orderBy("k")
    assert [tuple(r) for r in new.collect()] == [(3, 5, "new5"), (4, 40, "new40")]


def test_empty_input(spark):
    df = spark.createDataFrame([], "id long")
    assert dense_sequence(df, ["id"], "k").count() == 0
