"""Exact duplicates found by a streaming keyed state on disk, checked on full bytes.

Every document is reduced to a row of digest, identifier and content locator
(the file that holds it). A streaming aggregation keyed by digest keeps, in a
RocksDB state store and without expiry, the smallest identifier seen, its
locator and the number of documents. Documents whose digest was hit more than
once are then compared on their full text, so two texts that merely share a
digest stay apart. All of it is DataFrame code.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lodestar.operators.joins import sized_broadcast
from lodestar.session import new_work_path

_ROCKSDB = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    # Many small stores would otherwise reserve megabytes of disk each.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def first_seen(spark: SparkSession, arrivals: str, schema: StructType, state: str) -> DataFrame:
    """Follow the rows (digest, id, file) landed under ``arrivals``; the state after the last of them.

    Called again with the same ``state`` folder it reads only what landed
    since, and a document of an earlier run still stays before a later copy.
    """
    before = {k: spark.conf.get(k, None) for k in _ROCKSDB}
    try:
        for k, v in _ROCKSDB.items():
            spark.conf.set(k, v)
        rows = spark.readStream.schema(schema).parquet(arrivals)
        kept = rows.groupBy("digest").agg(F.min(F.struct("id", "file")).alias("first"), F.count("*").alias("n"))
        kept.writeStream.outputMode("update").format("noop").option("checkpointLocation", state).trigger(
            availableNow=True).start().awaitTermination()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    stored = spark.read.format("statestore").load(state)
    first, count = (F.col("value")[name] for name in stored.schema["value"].dataType.names)
    return stored.select(F.col("key.digest").alias("digest"), first["id"].alias("keep_id"),
                         first["file"].alias("keep_file"), count.alias("n"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per document: its id, keep_id, group_size, kept, digest and keep_file.

    Of documents with equal normalised text the smallest id stays; null text
    counts as empty. Of rows that repeat both id and text one stays; different
    texts under one id are different documents. Rows without an id take no part.
    Other columns are ignored. ``keep_file`` is empty for documents that came from no file.
    """
    spark = docs.sparkSession
    docs = docs.where(F.col(id_col).isNotNull())
    landed = new_work_path(spark, "arrivals")
    text = normalised(F.col(text_col))
    (docs.select(digest(text).alias("digest"), F.col(id_col).alias("id"), F.input_file_name().alias("file"))
     .write.parquet(landed))
    arrived = spark.read.parquet(landed)
    hits = first_seen(spark, landed, arrived.schema, new_work_path(spark, "first-seen")).where("n > 1")

    # Full texts are compared as grouping keys: copies meet inside each task first.
    suspects = arrived.join(hits.select("digest"), "digest", "left_semi").select("id", "digest")
    texts = (docs.select(F.col(id_col).alias("id"), text.alias("text"), digest(text).alias("digest"))
             .join(suspects, ["id", "digest"], "left_semi")
             .groupBy("digest", "text").agg(F.min("id").alias("keep_id"), F.count("*").alias("n")))
    groups = (texts.select("digest", "keep_id", "n", F.sha2(F.col("text").cast("binary"), 512).alias("check"))
              .join(hits.select("digest", "keep_file"), "digest").checkpoint())
    shared = groups.groupBy("digest").count().where("count > 1").select("digest").checkpoint()

    # Numbered before the groups are looked up: that join then has no window above it, so a large group can be split.
    def numbered(rows: DataFrame, *key: str) -> DataFrame:
        return rows.withColumn("again", F.row_number().over(Window.partitionBy("id", *key).orderBy("file")))

    result, alone = numbered(arrived, "digest"), groups.drop("check")
    if shared.isEmpty():
        result = result.join(sized_broadcast(alone), "digest", "left")
    else:
        clashing = docs.select(F.col(id_col).alias("id"), digest(text).alias("digest"), F.input_file_name().alias("file"),
                               F.sha2(text.cast("binary"), 512).alias("check")).join(shared, "digest", "left_semi")
        result = result.join(shared, "digest", "left_anti").join(alone, "digest", "left").unionByName(
            numbered(clashing, "digest", "check").join(groups, ["digest", "check"]).drop("check"))
    keep = F.coalesce("keep_id", "id")
    return result.select(
        F.col("id").alias(id_col), keep.alias("keep_id"), F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        ((keep == F.col("id")) & (F.col("again") == 1)).alias("kept"), "digest", F.coalesce("keep_file", "file").alias("keep_file"))
