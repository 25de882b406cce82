"""Mixing overlapping sources to target weights by a minimum-cost flow.

Documents are summed by membership pattern (the set of sources they belong
to), so the flow network has a node per pattern and per source, whatever the
number of documents. Words flow from patterns to source quotas; a pattern's
second and later passes cost more than its first, so text is repeated only
where a quota cannot be met otherwise. Each pattern's flow is then turned into
whole passes plus a seeded choice of documents for the rest.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_PASSES = 3
_SLICES = 4096  # seeded slices of a pattern; only one of them is ordered by document


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def weighted_targets(sizes: dict[str | None, int], weights: dict[str | None, float],
                     max_passes: int = MAX_PASSES) -> dict[str | None, float]:
    """Shares of the total size by weight, none above ``max_passes`` times its source.

    What a capped source cannot take is shared among the others by weight
    until no source is above its cap.
    """
    left, open_, out = float(sum(sizes.values())), dict(weights), {}
    while open_:
        unit = left / sum(open_.values())
        full = [s for s, w in open_.items() if w * unit > max_passes * sizes[s]]
        if not full:
            return out | {s: w * unit for s, w in open_.items()}
        for s in full:
            out[s] = float(max_passes * sizes[s])
            left -= out[s]
            del open_[s]
    return out


def route(capacity: dict[int, int], members: dict[int, Iterable[str | None]], quota: dict[str | None, int],
          max_passes: int = MAX_PASSES) -> dict[int, int]:
    """Words each pattern gives so that the quotas are met at the least repetition.

    Successive shortest paths over supply -> pattern -> source -> demand. A
    pattern has one arc per pass, each as wide as its words and dearer than
    the one before. Quotas that cannot be met are met as far as possible.
    """
    sources = {s: i for i, s in enumerate(quota)}
    patterns = list(capacity)
    start, end = 0, 1 + len(patterns) + len(sources)
    arcs: list[list[int]] = []  # to, room, cost; an arc's reverse is beside it
    out: list[list[int]] = [[] for _ in range(end + 1)]

    def arc(a: int, b: int, room: int, cost: int) -> int:
        for x, y, r, c in ((a, b, room, cost), (b, a, 0, -cost)):
            out[x].append(len(arcs))
            arcs.append([y, r, c])
        return len(arcs) - 2

    passes = {}
    for i, p in enumerate(patterns, 1):
        passes[p] = [arc(start, i, capacity[p], k * k) for k in range(max_passes)]
        for s in members[p]:
            arc(i, 1 + len(patterns) + sources[s], max_passes * capacity[p], 0)
    for s, i in sources.items():
        arc(1 + len(patterns) + i, end, quota[s], 0)

    height = [0] * (end + 1)
    while True:
        best, via, queue = {start: 0}, {}, [(0, start)]
        while queue:
            d, a = heapq.heappop(queue)
            if d > best[a]:
                continue
            for k in out[a]:
                b, room, cost = arcs[k]
                if room > 0 and (to := d + cost + height[a] - height[b]) < best.get(b, float("inf")):
                    best[b], via[b] = to, k
                    heapq.heappush(queue, (to, b))
        if end not in best:
            return {p: sum(arcs[k + 1][1] for k in own) for p, own in passes.items()}
        far = max(best.values())
        height = [h + best.get(i, far) for i, h in enumerate(height)]
        path, at = [], end
        while at != start:
            path.append(via[at])
            at = arcs[via[at] ^ 1][0]
        width = min(arcs[k][1] for k in path)
        for k in path:
            arcs[k][1] -= width
            arcs[k ^ 1][1] += width


def mix(docs: DataFrame, sources: Column, size: Column,
        targets: Callable[[dict[str | None, int]], dict[str | None, float]],
        id_col: str = "doc_id", seed: int = 0, max_passes: int = MAX_PASSES) -> DataFrame:
    """One row per document: its id, size, sources and passes (0 to ``max_passes``).

    ``sources`` is the array of sources a document belongs to (null or empty:
    none, so it is never taken; a null element is a source like any other), ``size``
    its words, and ``targets`` turns the words of each source into the words
    wanted of it. Whole documents are taken. The choice depends on the seed
    and the ids alone, so reruns agree; rows that repeat an id share its fate.
    The driver holds one number per membership pattern.
    """
    pattern = F.array_sort(F.array_distinct(sources))
    rows = docs.select(F.col(id_col).alias("id"), size.cast("long").alias("size"), pattern.alias("sources"),
                       F.xxhash64(F.lit(seed), F.col(id_col)).alias("draw")).checkpoint()
    rows = rows.withColumn("slice", F.pmod("draw", F.lit(_SLICES)))
    sums = rows.where("size(sources) > 0").groupBy("sources").agg(F.sum("size").alias("n")).collect()
    members = {i: list(r["sources"]) for i, r in enumerate(sums)}
    capacity = {i: int(r["n"] or 0) for i, r in enumerate(sums)}
    totals: dict[str | None, int] = {}
    for i, own in members.items():
        for s in own:
            totals[s] = totals.get(s, 0) + capacity[i]
    flow = route(capacity, members, {s: round(t) for s, t in targets(totals).items()}, max_passes) if totals else {}

    plan = docs.sparkSession.createDataFrame(
        [(i, members[i], *divmod(f, capacity[i] or 1)) for i, f in flow.items()],
        "pattern int, sources array<string>, passes int, rest long")
    planned = rows.join(F.broadcast(plan), "sources", "left")
    partly = planned.where("rest > 0")

    # The rest of a pattern: whole slices up to the one where it runs out, and that one document by document.
    sums = partly.groupBy("pattern", "rest", "slice").agg(F.sum("size").alias("n"))
    before = F.sum("n").over(Window.partitionBy("pattern").orderBy("slice")) - F.col("n")
    slices = sums.withColumn("before", before).where("before < rest").select(
        "pattern", "slice", "before", (F.col("before") + F.col("n") <= F.col("rest")).alias("whole"))
    drawn = partly.join(F.broadcast(slices), ["pattern", "slice"], "left")
    upto = F.sum("size").over(Window.partitionBy("pattern", "slice").orderBy("draw", "id", "size")
                              .rowsBetween(Window.unboundedPreceding, 0))
    border = drawn.where("not whole").withColumn("taken", F.col("before") + upto <= F.col("rest"))
    inside = border.where("taken")

    # One more document, the one that brings the pattern nearest to its rest.
    reached = (drawn.where("whole").select("pattern", "size").unionByName(inside.select("pattern", "size"))
               .groupBy("pattern").agg(F.sum("size").alias("reached")))
    gap = plan.where("rest > 0").join(reached, "pattern", "left").select(
        "pattern", (F.col("rest") - F.coalesce("reached", F.lit(0))).alias("gap"))
    spare = drawn.where("whole is null").select("pattern", "id", "size").unionByName(
        border.where("not taken").select("pattern", "id", "size"))
    error = F.abs(F.col("size") - F.col("gap"))
    last = (spare.join(F.broadcast(gap), "pattern").where(error < F.col("gap")).groupBy("pattern")
            .agg(F.min(F.struct(error.alias("error"), "id")).alias("best")).select("best.id"))

    single = inside.select("id").unionByName(last).distinct().withColumn("single", F.lit(1))
    whole = slices.where("whole").select("pattern", "slice", F.lit(1).alias("all"))
    return planned.join(F.broadcast(whole), ["pattern", "slice"], "left").join(single, "id", "left").select(
        F.col("id").alias(id_col), "size", "sources",
        (F.coalesce("passes", F.lit(0)) + F.coalesce("all", "single", F.lit(0))).alias("passes"))
