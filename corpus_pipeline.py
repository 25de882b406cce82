"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder of the tables) and returns a DataFrame.
All but the last return the columns of ``documents`` for what they keep; every
result is written as Parquet and read again as the next stage's documents.
A stage that hands texts to Python does so in small batches, also when run by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm import exact_dedup, language_id, mixing, packing, shingle_join
from lodestar.llm.jobs import documents, source_targets
from lodestar.llm.tokens import tokenizer_json
from lodestar.operators.joins import sized_broadcast
from lodestar.session import new_work_path, send_texts_in_small_batches, work_root

MIN_LANGUAGE_SCORE = 0.5
BROADCAST_IDS = 2_000_000  # up to so many ids go to every task; more are joined by shuffling the texts


def without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` but for the rows whose values in the columns of ``gone`` are in it."""
    return docs.join(sized_broadcast(gone.checkpoint(), BROADCAST_IDS), gone.columns, "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is told with a score of at least a half; texts without letters go.

    ``lang`` stays as delivered, also where the text says otherwise.
    """
    send_texts_in_small_batches(spark)
    scored = language_id.predict(docs.select("doc_id", "text"), language_id.fit(docs))
    known = (F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    return without(docs, scored.where(~known).select("doc_id")).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts, once if it was delivered several times."""
    key = ["doc_id", "_digest"]
    copies = exact_dedup.exact_duplicates(docs).groupBy("doc_id", F.col("digest").alias("_digest")).agg(
        F.max("kept").alias("stays"), F.count("*").alias("n")).where("n > 1 or not stays").checkpoint()
    keyed = docs.withColumn("_digest", exact_dedup.sha256(exact_dedup.normalised(F.col("text"))))
    kept = without(keyed, copies.select(key))
    repeated = copies.where("stays")
    if not repeated.isEmpty():
        kept = kept.unionByName(keyed.join(repeated, key, "left_semi").dropDuplicates(key))
    return kept.select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group linked by similar shingles."""
    send_texts_in_small_batches(spark)
    copies = shingle_join.similar_documents(docs).where("component_id != doc_id").select("doc_id")
    return without(docs, copies).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the weighted mix of their sources takes them: none to three rows each."""
    chosen = mixing.mix(docs, F.array("source"), mixing.word_count(F.col("text")), source_targets)
    passes = chosen.where("passes > 0").select("doc_id", F.explode(F.sequence(F.lit(1), "passes")).alias("_pass"))
    return docs.join(passes, "doc_id").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every token of every row placed in sequences of at most 2048."""
    send_texts_in_small_batches(spark)
    return packing.pack_documents(docs, tokenizer_json())


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents`` in the folder ``sf_dir``; the last one's result."""
    work_root(spark)
    docs = documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES, 1):
        path = new_work_path(spark, f"stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
