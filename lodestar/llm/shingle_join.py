"""Documents linked by the Jaccard similarity of their word shingles.

Two similar sets must share tokens among the first few of every global order
of the tokens. Three orders filter the candidates before any pair is verified:

* by rising hash: the smallest hashes of a set, three in ten, hold at least so
  many common tokens. Most shingles of ordinary text occur in one set only, so
  counting just these leaves few documents as possible partners;
* rarest first, over the whole sets of those that are left: this order's first
  tokens are the index that candidates are looked up in, and a pair can have no
  more in common than what follows its first common token;
* by falling hash: checked on each pair before its sets are compared.

Equal sets are joined to one representative first. Groups of many similar sets
are not compared pair by pair: every set is verified against one of those that
share an index token, what is linked becomes one component, and only pairs between
different components remain. No link between two components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.llm.words import blocks, gram_hashes, mix, word_hashes
from lodestar.operators.graph import connected_components
from lodestar.operators.joins import sized_broadcast
from lodestar.session import new_work_path

_IDS_TO_EVERY_TASK = 2_000_000  # beyond so many possible partners the texts are shuffled to find them


def shingle_set(words: np.ndarray, shingles: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct shingles; fewer words than ``size`` are one shingle of their own."""
    if len(words) >= size or len(words) == 0:
        return np.unique(shingles[:max(0, len(words) - size + 1)].view(np.int64))
    return mix(gram_hashes(words, len(words)) + np.uint64(len(words))).view(np.int64)


def _sets(texts: list[str | None], size: int) -> Iterator[np.ndarray]:
    for _, raw in blocks(texts):
        words, at = word_hashes(raw, lower=True)
        grams = gram_hashes(words, size)
        for a, b in zip(at[:-1], at[1:]):
            yield shingle_set(words[a:b], grams[a:b], size)


def _needed(n: Column | int, percent: int) -> Column | int:
    """The least overlap of a set of n tokens with any similar one: n * percent / 100, rounded up."""
    return (n * percent + 99) // 100 if isinstance(n, int) else F.floor((n * percent + 99) / F.lit(100))


def _spare(n: Column | int) -> Column | int:
    """Common tokens that the smallest hashes of a set of n tokens are sure to hold."""
    return 1 + n // 10 if isinstance(n, int) else 1 + F.floor(n / F.lit(10))


def _summaries(docs: DataFrame, size: int) -> DataFrame:
    """(id, n, a, b): the size of each document's set and two hashes of the whole set."""
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [own.view(np.uint64) for own in _sets(batch.column("text").to_pylist(), size)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(map(len, sets), pa.int64()),
                 *(pa.array([f(x).sum(dtype=np.uint64).view(np.int64) for x in sets], pa.int64()) for f in (np.asarray, mix))],
                ["id", "n", "a", "b"])

    return docs.mapInArrow(summarise, f"id {docs.schema['id'].dataType.simpleString()}, n long, a long, b long")


def _low_tokens(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(token, a, last): the smallest tokens of the sets, each with the least and the greatest first hash of sets that hold it.

    Owners of a token are reduced batch by batch, so a token that many texts share leaves
    few rows, and Spark keeps no table of all tokens of a task.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, low = [], [np.zeros(0, np.int64)]
            for own in _sets(batch.column("text").to_pylist(), size):
                owners.append(own.view(np.uint64).sum(dtype=np.uint64).view(np.int64))
                low.append(own[:len(own) - _needed(len(own), percent) + _spare(len(own))].copy())
            token, owner = np.concatenate(low), np.repeat(np.array(owners, np.int64), [len(x) for x in low[1:]])
            order = np.lexsort((owner, token))
            token, owner = token[order], owner[order]
            ends = np.flatnonzero(np.diff(token)) + 1
            first, last = np.concatenate([[0], ends])[:len(token)], np.concatenate([ends, [len(token)]])[:len(token)] - 1
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (token[first], owner[first], owner[last])],
                                             ["token", "a", "last"])

    return docs.mapInArrow(cut, "token long, a long, last long")


def _own_tokens(tokens: DataFrame) -> DataFrame:
    """(a, own): how many of the tokens occur with the owner ``a`` and no other."""
    ends = tokens.repartition("token").groupBy("token").agg(F.min("a").alias("a"), F.max("last").alias("last"))
    return ends.where("a = last").groupBy("a").agg(F.count("*").alias("own"))


def _whole_sets(docs: DataFrame, size: int) -> DataFrame:
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 512):
                part = batch.slice(start, 512)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(list(_sets(part.column("text").to_pylist(), size)), pa.list_(pa.int64()))],
                    ["id", "tokens"])

    return docs.mapInArrow(collect, f"id {docs.schema['id'].dataType.simpleString()}, tokens array<bigint>")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (x, y) that share one of their largest hashes and are similar indeed."""
    both = (pairs.join(sets.select(F.col("id").alias("x"), F.col("tokens").alias("s")), "x")
            .join(sets.select(F.col("id").alias("y"), F.col("tokens").alias("t")), "y"))

    def last(tokens: str) -> Column:
        size = F.size(tokens)
        length = (size - _needed(size, percent) + 1).cast("int")
        return F.slice(tokens, size - length + 1, length)

    common = F.size(F.array_intersect("s", "t"))
    return both.where(F.arrays_overlap(last("s"), last("t"))).where(common * 100 >= (F.size("s") + F.size("t") - common) * percent).select(
        F.col("x").alias("src"), F.col("y").alias("dst"))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      size: int = 5, percent: int = 80) -> DataFrame:
    """(id, n_shingles, component_id) of every document.

    Words are compared with A-Z as a-z. Documents link when their sets of
    distinct ``size``-word shingles overlap by ``percent`` of their union or
    more; a text with fewer words is one shingle, a text without words (or
    null) links with nothing. ``component_id`` is the smallest id that links
    lead to. Rows without an id take no part.
    """
    spark = docs.sparkSession

    def stored(df: DataFrame, label: str) -> DataFrame:
        path = new_work_path(spark, label)
        df.write.parquet(path)
        return spark.read.parquet(path)

    source = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sets = stored(_summaries(source, size), "shingles")
    same = sets.where("n > 0").groupBy("a", "b", "n").agg(F.min("id").alias("first"), F.count("*").alias("copies"))

    # Rising hash: sets with too many tokens of their own among the smallest have no partner.
    lonely = _own_tokens(_low_tokens(source, size, percent))
    least = _needed(F.col("n"), percent)
    bound = F.col("n") - least + _spare(F.col("n")) - _spare(least) + 1
    members = same.join(lonely, "a", "left").where(F.coalesce("own", F.lit(0)) < bound).select(F.col("first").alias("id"))
    members = sized_broadcast(members.checkpoint(), _IDS_TO_EVERY_TASK)
    whole = stored(_whole_sets(source.join(members, "id", "left_semi"), size), "sets")

    # Rarest first, over whole sets: tokens of one set alone lead the order and need no index entry.
    n = F.size("tokens")
    tokens = whole.select("id", F.explode("tokens").alias("token"))
    shared = tokens.groupBy("token").agg(F.count("*").alias("df")).where("df > 1")
    rarest = tokens.join(shared, "token").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("df", "token"))).alias("shared"))
    first = (F.size("shared") - _needed(n, percent) + 1).cast("int")
    index = stored(
        rarest.join(whole, "id").where(first > 0).select(
            "id", n.alias("n"), F.size("shared").alias("known"), F.posexplode(F.slice("shared", F.lit(1), first)).alias("at", "t"))
        .select("id", "n", "t.token", (F.col("known") - F.col("at")).alias("left")), "index")
    members = index.select("id").distinct()
    # The first token that two sets share leaves no more common tokens than either set has from there on.
    near = F.least("left", "remain") * (100 + percent) >= (F.col("n") + F.col("m")) * percent

    links, groups = None, members.select("id", F.col("id").alias("component"))
    for rest in (False, True):
        placed = index.join(groups, "id").checkpoint()
        if rest:  # what lies outside a token's largest component, against all others of the token
            parts = placed.groupBy("token", "component").count().groupBy("token").agg(
                F.count("*").alias("parts"), F.max_by("component", "count").alias("largest")).where("parts > 1")
            open_ = placed.join(parts.select("token", "largest"), "token")
            some = open_.where("component != largest")
        else:  # the sets of each token against one of them
            open_ = placed
            some = open_.groupBy("token").agg(F.min(F.struct("id", "n", "left", "component")).alias("c")).select("token", "c.*")
        some = some.select("token", F.col("id").alias("y"), F.col("n").alias("m"), F.col("left").alias("remain"),
                           F.col("component").alias("other"))
        pairs = open_.join(some, "token").where(near & (F.col("component") != F.col("other"))).select(
            F.least("id", "y").alias("x"), F.greatest("id", "y").alias("y")).distinct()
        found = _verified(pairs, whole, percent).checkpoint()
        links = links.unionByName(found) if rest else found
        groups = connected_components(members, links).checkpoint()
    # Only sets that occur twice or link to others are looked up; the rest stand for themselves.
    ends = same.join(groups.withColumnRenamed("id", "first"), "first", "left").withColumn(
        "component", F.coalesce("component", "first")).where("copies > 1 or component != first").select("a", "b", "n", "component")
    return sets.join(sized_broadcast(ends.checkpoint()), ["a", "b", "n"], "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
