"""Join helpers: size-checked broadcast and the inclusive date-bounded left join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A side is broadcast only when counting proves it has at most this many rows.
BROADCAST_MAX_ROWS = 200_000


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the frame
    is returned unchanged, so Spark plans a shuffle join (and adaptive
    execution may still broadcast it if its runtime size turns out small).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def range_left_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    left_bound: str,
    right_value: str,
) -> DataFrame:
    """Left outer join on equal ``keys`` where ``right_value >= left_bound``.

    Every qualifying right row is kept (this is not an as-of join); left rows
    with none get nulls. The bound is part of the join condition, so unmatched
    left rows survive. Spark plans it as a sort-merge (or hash) join on the
    keys with the bound as a residual condition, never a nested loop.
    """
    r = right
    for k in keys:
        r = r.withColumnRenamed(k, f"_r_{k}")
    cond: Column = F.lit(True)
    for k in keys:
        cond = cond & (left[k] == r[f"_r_{k}"])
    cond = cond & (r[right_value] >= left[left_bound])
    out = left.join(r, cond, "left")
    return out.drop(*[f"_r_{k}" for k in keys])
