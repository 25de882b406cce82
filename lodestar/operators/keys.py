"""Surrogate keys: consecutive integers in natural-key order, without one big partition.

A global ``row_number()`` would send every row through one task, and
``monotonically_increasing_id`` changes with the input partitioning. Instead
rows are cut into ordered ranges of the leading order column (boundaries from
an approximate quantile sketch), each range is counted, the running totals of
those few counts give each range its offset, and ``row_number()`` runs inside
each range in parallel. The keys equal a plain global ``row_number`` over the
same order, whatever the boundaries or the input partitioning.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_seq_bucket"
_OFFSET = "_seq_offset"


def _bucket_count(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def dense_sequence(
    df: DataFrame,
    order_cols: list[str],
    name: str,
    start_after: int = 0,
    buckets: int | None = None,
) -> DataFrame:
    """Add ``name`` = start_after + 1, 2, 3, ... following ``order_cols`` ascending.

    ``order_cols`` must order the rows totally (no ties) for the keys to be
    reproducible. The leading column must be numeric; rows equal in it always
    fall in the same range. ``df`` is read three times (sketch, counts, rows),
    so pass a stored or checkpointed frame when it is expensive to compute.
    """
    lead = order_cols[0]
    n = buckets or _bucket_count(df)
    probs = [i / n for i in range(1, n)]
    cuts = df.approxQuantile(lead, probs, 1.0 / (4 * n)) if probs else []
    inner = sorted({float(c) for c in cuts})
    if inner:
        bucketed = Bucketizer(
            splits=[float("-inf")] + inner + [float("inf")], inputCol="_seq_lead", outputCol=_BUCKET,
            handleInvalid="keep",
        ).transform(df.withColumn("_seq_lead", F.col(lead).cast("double"))).drop("_seq_lead")
    else:
        bucketed = df.withColumn(_BUCKET, F.lit(0.0))

    # One row per range: the number of rows before it. Bounded by the range count.
    offsets = (
        bucketed.groupBy(_BUCKET).count()
        .withColumn(_OFFSET, F.coalesce(
            F.sum("count").over(Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)))
        .drop("count")
    )
    within = Window.partitionBy(_BUCKET).orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    return (
        bucketed.join(F.broadcast(offsets), _BUCKET)
        .withColumn(name, (F.lit(start_after) + F.col(_OFFSET) + F.row_number().over(within)).cast("bigint"))
        .drop(_BUCKET, _OFFSET)
    )


def max_key(df: DataFrame, key: str) -> int:
    """Largest stored surrogate key, 0 for an empty table."""
    v = df.agg(F.max(key)).first()[0]
    return int(v) if v is not None else 0


def append_new_keys(
    stored: DataFrame | None,
    candidates: DataFrame,
    natural_key: str,
    surrogate_key: str,
    columns: list[str],
) -> DataFrame:
    """Rows to append: candidates whose natural key is not stored, with new keys.

    Stored rows are never changed. New keys continue after the stored maximum
    in ascending natural-key order, without gaps. ``candidates`` must hold one
    row per natural key. Returns only the new rows, in ``columns`` order.
    """
    if stored is None:
        new, start = candidates, 0
    else:
        new = candidates.join(stored.select(natural_key), natural_key, "left_anti")
        start = max_key(stored, surrogate_key)
    return dense_sequence(new, [natural_key], surrogate_key, start).select(*columns)
