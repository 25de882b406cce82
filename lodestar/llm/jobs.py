"""Jobs over the document and embedding tables; each takes (spark, folder of the tables)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm import (
    exact_dedup, language_id, license_scan, mixing, neighbours, packing, shingle_join, source_audit, substring_dedup,
    token_counts, token_files,
)
from lodestar.llm.tokens import tokenizer_json
from lodestar.session import new_work_path, send_texts_in_small_batches, work_root


def documents(spark: SparkSession, folder: str) -> DataFrame:
    work_root(spark)
    send_texts_in_small_batches(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts, white space aside."""
    found = exact_dedup.exact_duplicates(documents(spark, folder))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"), "keep_file")


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by a checksum of their id, that no model learns from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a model that never saw the held-out fifth."""
    docs = documents(spark, folder)
    model = language_id.fit(docs.where(~held_out(F.col("doc_id"))))
    scored = language_id.predict(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens placed in training sequences of at most 2048."""
    return packing.pack_documents(documents(spark, folder).select("doc_id", "text"), tokenizer_json())


def source_weights(sources: dict[str | None, int]) -> dict[str | None, float]:
    """Weights 1, 2, 3, repeating, over the sources in code point order, null last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: 1.0 + i % 3 for i, s in enumerate(ordered)}


def source_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    return mixing.weighted_targets(sizes, source_weights(sizes))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from each document so that every source comes near its weighted target."""
    docs = documents(spark, folder)
    chosen = mixing.mix(docs, F.array("source"), mixing.word_count(F.col("text")), source_targets).withColumn(
        "source", F.col("sources")[0]).checkpoint()
    sizes = {r["source"]: r["n"] for r in chosen.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    targets = source_targets(sizes)
    totals = spark.createDataFrame([(s, n, targets[s]) for s, n in sizes.items()],
                                   "_source string, source_size long, target double")
    return chosen.join(F.broadcast(totals), F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("passes")).alias("taken"))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids, read the files back, and report what they hold."""
    docs = documents(spark, folder)
    path = new_work_path(spark, "token-files")
    token_files.write_tokens(docs, tokenizer_json(), path, end_id=2)
    return token_files.read_tokens(spark, path)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.8 or more of their five-word shingles."""
    return shingle_join.similar_documents(documents(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every text without the passages of 35 words or more that occur again."""
    return substring_dedup.remove_repeats(documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, by cosine."""
    work_root(spark)
    return neighbours.nearest(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"), "vec_id % 50 = 0")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every license notice in the documents, with its place and how much of its wording is there."""
    return license_scan.scan_licenses(documents(spark, folder))


def piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and greedy word pieces of every document, by the vocabulary of the byte-level tokenizer."""
    return token_counts.count_pieces(documents(spark, folder), *token_counts.byte_level_pieces(tokenizer_json()))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far every source's use of words is from the other sources of its language, and its most typical terms."""
    return source_audit.audit_sources(documents(spark, folder))
