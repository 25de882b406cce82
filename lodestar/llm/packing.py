"""Packing documents into training sequences by length patterns.

Only the histogram of piece lengths decides the packing, so it is planned on
at most ``capacity`` numbers whatever the corpus size: patterns of two or three
lengths that fill a sequence exactly are enumerated, non-negative least squares
finds how often each should be used, the counts are rounded down to what the
histogram holds, and what is left is packed best-fit, many equal sequences at a
time. Spark then hands every piece its place: pieces of a length are numbered,
and the numbers of each length are dealt to the patterns in order.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.llm.tokens import encode
from lodestar.session import new_work_path

_STEPS = 300
_ROWS_PER_SHARE = 200_000


def exact_patterns(present: np.ndarray, capacity: int, shortest: int = 128) -> np.ndarray:
    """Rows of three lengths (0: none) in falling order that add up to ``capacity``.

    Only lengths that occur are used. The least of the three is one of about
    ``shortest`` lengths spread evenly over those that can be it; this bounds the
    patterns to fit, not the pieces to pack, as what no pattern takes is packed best-fit.
    """
    has = np.zeros(capacity + 1, bool)
    has[present] = True
    found = []
    smallest = np.concatenate([[0], present[present <= capacity // 3]])
    for c in smallest[:: max(1, len(smallest) // shortest)]:
        b = np.arange(max(c, 1), (capacity - c) // 2 + 1)
        b = b[has[b] & has[capacity - c - b]]
        found.append(np.stack([capacity - c - b, b, np.full_like(b, c)], 1))
    return np.concatenate(found)


def fit_counts(patterns: np.ndarray, histogram: np.ndarray, steps: int = _STEPS) -> np.ndarray:
    """Non-negative least squares: how often to use each pattern to make up the histogram.

    Accelerated projected gradient; lengths weigh alike relative to how often they occur.
    """
    weight = 1 / np.sqrt(np.maximum(histogram, 1.0))
    weight[0] = 0
    target = histogram * weight

    def made(x: np.ndarray) -> np.ndarray:
        return sum(np.bincount(patterns[:, k], x, len(histogram)) for k in range(3)) * weight

    def back(r: np.ndarray) -> np.ndarray:
        return (r * weight)[patterns].sum(1)

    v = np.ones(len(patterns))
    for _ in range(20):  # the largest eigenvalue bounds the step
        v = back(made(v))
        norm = np.linalg.norm(v)
        v /= norm or 1
    x = y = np.zeros(len(patterns))
    t = 1.0
    for _ in range(steps):
        new = np.maximum(0, y - back(made(y) - target) / (1.05 * norm or 1))
        t_new = (1 + np.sqrt(1 + 4 * t * t)) / 2
        x, y, t = new, new + (t - 1) / t_new * (new - x), t_new
    return x


def plan(histogram: np.ndarray) -> list[tuple[list[int], int]]:
    """(lengths of a sequence, number of such sequences), using each piece exactly once.

    ``histogram[n]`` is the number of pieces of length n; the last index is the capacity.
    """
    left = histogram.astype(np.int64).copy()
    left[0] = 0
    capacity = len(left) - 1
    out = [([capacity], int(left[capacity]))] if left[capacity] else []
    left[capacity] = 0
    if left.any():
        patterns = exact_patterns(np.flatnonzero(left), capacity)
        counts = fit_counts(patterns, left.astype(float)) if len(patterns) else np.zeros(0)
        for k in np.argsort(-counts, kind="stable")[: int((counts >= 0.5).sum())]:
            lengths = [int(n) for n in patterns[k] if n]
            n = min(round(counts[k]), *(int(left[m]) // lengths.count(m) for m in lengths))
            if n > 0:
                out.append((lengths, n))
                for m in lengths:
                    left[m] -= n
    while left.any():  # best fit: the longest piece, then always the longest that still fits
        room, lengths = capacity, []
        free = left.copy()
        while (fits := np.flatnonzero(free[:room + 1])).size:
            n = int(fits[-1])
            take = min(int(free[n]), room // n)
            lengths += [n] * take
            free[n] -= take
            room -= take * n
        used = np.bincount(lengths, minlength=capacity + 1)
        n = int((left[used > 0] // used[used > 0]).min())
        out.append((lengths, n))
        left -= n * used
    return out


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, piece, start, length, ids_crc32): each text's ids and the end id, in pieces of ``capacity``.

    The first piece of a longer text takes what is left over, so every later one
    fills a sequence. A null or empty text has the end id alone. ``ids_crc32`` is
    the checksum of the piece's ids as little-endian unsigned 32-bit integers.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, ids in zip(batch.column(0).to_pylist(), encode(tokenizer, batch.column(1).to_pylist())):
                data = np.append(ids, np.uint32(end_id)).astype("<u4")
                ends = range((len(data) - 1) % capacity + 1, len(data) + 1, capacity)
                for i, (start, end) in enumerate(zip([0, *ends], ends)):
                    piece = data[start:end]
                    rows.append((key, i, start, len(piece), zlib.crc32(piece)))
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (batch.schema.types[0], pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                ["id", "piece", "start", "length", "ids_crc32"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids_crc32 long")


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with columns ``id``, ``piece`` and ``length``.

    Every piece gets one place, also rows that repeat another; lengths lie
    between 1 and ``capacity``. ``pieces`` should be a stored table: it is read twice.
    """
    spark = pieces.sparkSession
    counts = pieces.groupBy("length").count().collect()
    histogram = np.zeros(capacity + 1, np.int64)
    for r in counts:
        histogram[r["length"]] = r["count"]

    # For each length: from which number on its pieces go to which pattern, and where in it.
    slots: dict[int, list[tuple[int, int, int, int, int]]] = {}
    dealt, sequence = np.zeros(capacity + 1, np.int64), 0
    for lengths, n in plan(histogram):
        offset = 0
        for m in dict.fromkeys(lengths):
            k = lengths.count(m)
            slots.setdefault(m, []).append((int(dealt[m]), k, sequence, offset, n))
            dealt[m] += k * n
            offset += k * m
        sequence += n
    table = {m: np.array(rows).T for m, rows in slots.items()}
    shared = spark.sparkContext.broadcast(table)

    # Number the pieces of each length without one task per length: shares are counted first.
    shares = max(1, int(histogram.max()) // _ROWS_PER_SHARE)
    drawn = pieces.withColumn("share", F.pmod(F.xxhash64("id", "piece"), F.lit(shares)).cast("int"))
    sizes = drawn.groupBy("length", "share").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("share")) - F.col("count")
    number = F.row_number().over(Window.partitionBy("length", "share").orderBy("id", "piece")) - 1
    numbered = drawn.withColumn("number", number).join(
        sizes.select("length", "share", before.alias("before")), ["length", "share"]).select(
        *pieces.columns, (F.col("number") + F.col("before")).alias("number"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            number = batch.column("number").to_numpy()
            at, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
            for m in np.unique(length):
                own = length == m
                first, k, sequence, start, _ = shared.value[m]
                slot = np.searchsorted(first, number[own], "right") - 1
                nth = number[own] - first[slot]
                at[own] = sequence[slot] + nth // k[slot]
                offset[own] = start[slot] + nth % k[slot] * m
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(at), pa.array(offset)],
                                             [*batch.schema.names[:-1], "sequence_id", "offset"])

    return numbered.mapInArrow(place, pieces.schema.add("sequence_id", "long").add("offset", "long"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise, cut and pack whole documents; one row per piece. Rows that repeat an id are packed too."""
    stored = new_work_path(docs.sparkSession, "pieces")
    token_pieces(docs, tokenizer, capacity, end_id, id_col, text_col).write.parquet(stored)
    return pack(docs.sparkSession.read.parquet(stored), capacity).withColumnRenamed("id", id_col)
