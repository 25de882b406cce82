"""Nearest vectors by cosine: inverted lists scanned with adaptive dimension sampling.

Vectors are dealt to the list of their nearest centre. A query probes the lists
nearest to it, and further ones while these hold too few vectors; within a list, vectors lie rotated in blocks of columns. After
each block a hypothesis test compares the partial distance, scaled to all
columns, with the distance still worth having, and most candidates are given
up after the first columns. What survives is scored exactly in double precision
on the original vectors. Large lists and large sets of queries are cut into
blocks, so no task holds more than a fixed number of either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.session import new_work_path

SAMPLE_ROWS = 20_000  # vectors that the centres are fitted to; every vector is indexed
_BLOCK_ROWS = 20_000
_BLOCK_QUERIES = 2_000
_COLUMNS = 16
_DOUBT = 2.1  # how far, in standard deviations, a partial distance must lie beyond the bound


def fit_centres(sample: np.ndarray, n: int, rounds: int = 10, seed: int = 0) -> np.ndarray:
    """Unit centres of ``n`` groups of unit vectors, by spherical k-means."""
    rng = np.random.default_rng(seed)
    sample = np.unique(sample, axis=0)
    centres = sample[rng.permutation(len(sample))[:n]]
    for _ in range(rounds):
        own = (sample @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.where(length > 0, length, 1), centres)
    return centres


def probes_needed(sample: np.ndarray, centres: np.ndarray, k: int, recall: float) -> int:
    """How many of the nearest lists hold that share of the k nearest neighbours within the sample."""
    asked = sample[:256]
    near = asked @ sample.T
    np.fill_diagonal(near, -np.inf)
    found = np.argsort(-near, axis=1)[:, :min(k, len(sample) - 1)]
    place = np.argsort(np.argsort(-(asked @ centres.T), axis=1), axis=1)
    own = (sample @ centres.T).argmax(1)
    places = np.take_along_axis(place, own[found], 1)
    return int(np.quantile(places, recall, method="higher")) + 1 if places.size else 1


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def _nearest_in_block(rows: np.ndarray, keys: np.ndarray, queries: np.ndarray, own: np.ndarray, rotation: np.ndarray,
                      k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query: its place, and keys and exact cosines of its k nearest rows but itself."""
    order = np.argsort(keys, kind="stable")
    rows, keys = rows[order], keys[order]
    units, wanted = _unit(rows), _unit(queries)
    turned, aim = units @ rotation, wanted @ rotation
    width = rows.shape[1]
    for q in range(len(queries)):
        best, bound = np.zeros(0, np.int64), np.inf
        for start in range(0, len(rows), 2048):
            alive = np.arange(start, min(start + 2048, len(rows)))
            alive = alive[keys[alive] != own[q]]
            part, seen = np.zeros(len(alive)), 0
            while seen < width and len(alive):
                upto = min(seen + _COLUMNS, width)
                part = part + ((turned[alive, seen:upto] - aim[q, seen:upto]) ** 2).sum(1)
                seen = upto
                limit = bound * (1 if seen == width else seen / width * (1 + _DOUBT / np.sqrt(seen)) ** 2)
                near = part <= limit + 1e-9
                alive, part = alive[near], part[near]
            best = np.concatenate([best, alive])
            score = (units[best] * wanted[q]).sum(1)
            first = np.lexsort((keys[best], -score))[:k]
            best, score = best[first], score[first]
            if len(best) == k:
                bound = max(0.0, 2 - 2 * score[-1])
        yield q, keys[best], score


def nearest(vectors: DataFrame, is_query: str, k: int = 5, recall: float = 0.98, id_col: str = "vec_id",
            vector_col: str = "embedding", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """(query_id, rank, id, score): the k nearest found of each row that meets ``is_query``.

    Candidates are all rows but the query's own; ties go to the smaller id.
    Vectors that are null, zero, or hold a null or non-finite component take no
    part, nor do rows without an id and vectors of another length than most.
    As many lists are probed as reach ``recall`` within the sample, and more
    where these hold fewer than k others.
    """
    spark = vectors.sparkSession
    source = vectors.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"),
        F.coalesce(F.expr(is_query), F.lit(False)).alias("asks")).where(
        F.exists("v", lambda x: x != 0) & F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    lengths = source.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").take(1)
    result = "query_id long, rank int, id long, score double"
    if not lengths:
        return spark.createDataFrame([], result).withColumnRenamed("id", id_col)
    width, total = lengths[0]
    source = source.where(F.size("v") == width)
    sample = _unit(np.stack(source.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("v").toPandas()["v"]))
    centres = fit_centres(sample, max(1, min(int(total ** 0.5) // 2, len(sample) // 20)))
    probes = probes_needed(sample, centres, k, recall)
    rotation = np.linalg.qr(np.random.default_rng(1).normal(size=(width, width)))[0]
    shared = spark.sparkContext.broadcast((centres, rotation))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The list of each row."""
        for batch in batches:
            if not len(batch):
                continue
            rows = batch.column("v").flatten().to_numpy().reshape(-1, width)
            own = (_unit(rows) @ shared.value[0].T).argmax(1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own, pa.int32())], ["id", "v", "asks", "list"])

    path = new_work_path(spark, "lists")
    source.mapInArrow(place, "id long, v array<double>, asks boolean, list int").write.parquet(path)
    placed = spark.read.parquet(path)
    sizes = np.zeros(len(centres), np.int64)
    for r in placed.groupBy("list").agg(F.count("*").alias("n")).collect():
        sizes[r["list"]] = r["n"]

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The lists that each query looks into."""
        for batch in batches:
            if not len(batch):
                continue
            rows = batch.column("v").flatten().to_numpy().reshape(-1, width)
            order = np.argsort(-(_unit(rows) @ shared.value[0].T), axis=1, kind="stable").astype(np.int32)
            # The query itself may be among the vectors held, so k of them are not enough.
            short = (np.cumsum(sizes[order], axis=1) <= k).sum(1)
            lists = [o[:max(probes, n + 1)] for o, n in zip(order, short)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lists, pa.list_(pa.int32()))], ["id", "v", "lists"])

    asked_path = new_work_path(spark, "probes")
    placed.where("asks").select("id", "v").mapInArrow(probe, "id long, v array<double>, lists array<int>").write.parquet(asked_path)
    rows = placed.select("list", "id", "v")
    queries = spark.read.parquet(asked_path).select(F.explode("lists").alias("list"), "id", "v")

    # Each block of a list's rows meets each block of its queries.
    blocks = rows.groupBy("list").agg(F.ceil(F.count("*") / _BLOCK_ROWS).cast("int").alias("rows")).join(
        queries.groupBy("list").agg(F.ceil(F.count("*") / _BLOCK_QUERIES).cast("int").alias("queries")), "list")

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        every = F.sequence(F.lit(0), F.col(other) - 1)
        return side.join(F.broadcast(blocks), "list").select(
            "list", F.pmod(F.xxhash64("id"), F.col(own)).cast("int").alias(own), F.explode(every).alias(other), "id", "v")

    def scan(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(left) and len(right):
            asked = right["id"].to_numpy()
            for q, keys, score in _nearest_in_block(np.stack(left["v"]), left["id"].to_numpy(), np.stack(right["v"]), asked,
                                                    shared.value[1], k):
                out.append(pd.DataFrame({"query_id": asked[q], "id": keys, "score": score}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "id": [], "score": []})

    keys = ["list", "rows", "queries"]
    found = dealt(rows, "rows", "queries").groupBy(*keys).cogroup(dealt(queries, "queries", "rows").groupBy(*keys)).applyInPandas(
        scan, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
