"""Session helpers: a local session for tests and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "lodestar") -> SparkSession:
    """A local session with the settings the library assumes (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def configure(spark: SparkSession) -> None:
    """Pin the settings every job relies on: UTC dates and adaptive execution.

    Writes split by a column (accepted and rejected rows in one pass) keep a
    few files open per task instead of sorting each task's rows first. Tasks
    read small parts, as rows take many times their stored size when sorted or
    grouped. Stored rows are packed with zstd, which takes a quarter less disk than
    Spark's default. What the session names itself stays.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", "4")
    for name, value in (("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16m"), ("spark.sql.files.maxPartitionBytes", "32m"),
                        ("spark.sql.parquet.compression.codec", "zstd")):
        if not spark.conf.get(name, None):
            spark.conf.set(name, value)


def send_texts_in_small_batches(spark: SparkSession) -> None:
    """Hand rows with whole texts to Python a thousand at a time.

    Every running task holds its batch several times over: in Spark, as received
    and as Python strings. A size that the session names itself stays.
    """
    if not spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch", None):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def work_root(spark: SparkSession) -> str:
    """The shared folder for written intermediate tables and checkpoints.

    This is the cluster's ``spark.checkpoint.dir``. When the session names
    none, the folder is placed under ``spark.sql.warehouse.dir`` and set as
    the checkpoint folder, so ``DataFrame.checkpoint()`` works too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_lodestar_work"
        spark.sparkContext.setCheckpointDir(root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_path(spark: SparkSession, label: str) -> str:
    """A fresh, never reused path under the work root for one run's output."""
    return f"{work_root(spark)}/lodestar/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write rows as Parquet under the work root and read them back: a checkpoint that takes a fraction of the disk."""
    path = new_work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
