"""Token ids in files of frequency-ranked, byte-aligned variable-length numbers.

Documents are written in ascending order, in blocks of some million ids. A
block renumbers its ids by how often they occur in it, so common ones take one
byte. Its data bytes lie apart from its control bytes, which hold two bits per
id: the number of data bytes less one, four ids to a byte. A reader looks up
all control bytes in a table and decodes a block with a few numpy steps. Blocks
are rows of Parquet files and carry their own table of ranks, so any store that
Spark reaches can hold them and any block can be read alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from lodestar.llm.tokens import encode

_BLOCK_IDS = 1 << 21

# For every control byte, the number of data bytes of its four ids.
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def pack_numbers(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """(control bytes, data bytes) of unsigned 32-bit numbers."""
    numbers = numbers.astype("<u4")
    length = 1 + (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    codes = np.zeros(-(-len(numbers) // 4) * 4, np.uint8)
    codes[:len(numbers)] = length - 1
    control = codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)
    used = np.arange(4) < length[:, None]
    return control.sum(1, dtype=np.uint8).tobytes(), numbers.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack_numbers(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The numbers again, as uint32."""
    length = _LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    out = np.zeros((count, 4), np.uint8)
    out[np.arange(4) < length[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").ravel()


def _block(part: int, number: int, ids: list, texts: list[np.ndarray]) -> dict:
    found = np.concatenate(texts)
    n = np.bincount(found)
    tokens = np.argsort(-n, kind="stable")[:np.count_nonzero(n)]
    rank = np.zeros(len(n), np.uint32)
    rank[tokens] = np.arange(len(tokens))
    control, data = pack_numbers(rank[found])
    return {"part": part, "block": number, "ids": ids, "counts": [len(t) for t in texts],
            "tokens": tokens.astype("<u4").tobytes(), "control": control, "data": data}


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end_id: int, id_col: str = "doc_id",
                 text_col: str = "text", block_ids: int = _BLOCK_IDS) -> None:
    """Encode every text, add the end id, and write the blocks in ascending id order.

    A null text is empty and has the end id alone. Rows without an id are left
    out; rows that repeat an id are all written, next to each other.
    """
    source = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    schema = f"part int, block int, ids array<{kind}>, counts array<bigint>, tokens binary, control binary, data binary"

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, ids, texts, size = 0, 0, [], [], 0
        fields = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("ids", pa.list_(id_type)), ("counts", pa.list_(pa.int64())),
                            ("tokens", pa.binary()), ("control", pa.binary()), ("data", pa.binary())])
        for batch in batches:
            part = batch.column("part")[0].as_py() if len(batch) else part
            for key, found in zip(batch.column("id").to_pylist(), encode(tokenizer, batch.column("text").to_pylist())):
                ids.append(key)
                texts.append(np.append(found, np.uint32(end_id)))
                size += len(texts[-1])
                if size >= block_ids:
                    yield pa.RecordBatch.from_pylist([_block(part, number, ids, texts)], fields)
                    number, ids, texts, size = number + 1, [], [], 0
        if ids:
            yield pa.RecordBatch.from_pylist([_block(part, number, ids, texts)], fields)

    id_type = to_arrow_type(source.schema["id"].dataType)
    ordered = source.repartitionByRange("id").sortWithinPartitions("id").withColumn("part", F.spark_partition_id())
    ordered.mapInArrow(blocks, schema).write.option("compression", "zstd").parquet(path)


def read_tokens(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """(id, start, n_tokens, ids_crc32) of each document, decoded from the files.

    ``start`` counts the ids of all documents before it. ``ids_crc32`` is the
    checksum of its ids as little-endian unsigned 32-bit integers.
    """
    stored = spark.read.parquet(path)
    kind = stored.schema["ids"].dataType.elementType

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in (row for i in range(len(batch)) for row in batch.slice(i, 1).to_pylist()):
                ends = np.cumsum(block["counts"])
                ids = np.frombuffer(block["tokens"], "<u4")[unpack_numbers(block["control"], block["data"], int(ends[-1]))]
                n = len(ends)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block["part"]] * n, pa.int32()), pa.array([block["block"]] * n, pa.int32()),
                     pa.array(range(n), pa.int32()), pa.array(block["ids"], batch.schema.field("ids").type.value_type),
                     pa.array(block["counts"], pa.int64()), pa.array([zlib.crc32(x) for x in np.split(ids, ends[:-1])], pa.int64())],
                    ["part", "block", "nth", "id", "n_tokens", "ids_crc32"])

    decoded = stored.mapInArrow(
        decode, f"part int, block int, nth int, id {kind.simpleString()}, n_tokens long, ids_crc32 long")
    # One row per part, not per document, meets in one task.
    parts = stored.groupBy("part").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    inside = F.sum("n_tokens").over(
        Window.partitionBy("part").orderBy("block", "nth").rowsBetween(Window.unboundedPreceding, 0))
    return decoded.withColumn("inside", inside).join(F.broadcast(before), "part").select(
        F.col("id").alias(id_col), (F.col("before") + F.col("inside") - F.col("n_tokens")).alias("start"), "n_tokens", "ids_crc32")
