"""Streaming jobs over enrolment and payment records landing as files.

Each ``start_*`` function starts a Structured Streaming query over a landing
folder and returns it; results go to tables of a ``BatchTables`` (or to a
Parquet folder for the event-time aggregate) and are read with the matching
``*_result`` function. The checkpoint folder records progress; restarting a
query with the same folders resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lodestar.operators.quality import BD, NN, annotate_row_rules
from lodestar.sources.tables import BatchTables
from lodestar.specs import ENROLMENTS, PAYMENTS, SourceSpec, TableSpec
from lodestar.streaming.first_arrival import STREAM_QUARANTINE, FirstArrival, kept_table, merge_counts

ARRIVAL_DAYS = TableSpec("stream", "revenue_by_arrival_day", (
    ("window_start", "timestamp", True), ("window_end", "timestamp", True),
    ("payments", "bigint", True), ("amount", "decimal(22,2)", True),
))
SEMESTER_COUNTS = TableSpec("stream", "enrolments_by_semester", (
    ("semester", "string", True), ("enrolments", "bigint", True), ("withdrawn", "bigint", True),
))


def raw_schema(spec: SourceSpec) -> T.StructType:
    """Schema of a raw extract as it lands: ids as bigint, exported text as string."""
    kinds = {"id": T.LongType(), "int": T.IntegerType()}
    fields = [T.StructField(c.name, kinds.get(c.kind, T.StringType())) for c in spec.columns]
    if spec.arrival_column:
        fields.append(T.StructField(spec.arrival_column, T.TimestampType()))
    return T.StructType(fields)


def arrival_stream(spark: SparkSession, landing: str, spec: SourceSpec, files_per_trigger: int = 1000) -> DataFrame:
    """Parquet files landing under ``landing`` (one folder per delivery) as a stream.

    A batch takes at most ``files_per_trigger`` files, also after a long pause.
    """
    reader = spark.readStream.schema(raw_schema(spec)).option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{landing.rstrip('/')}/*/*.parquet")


def _start(stream: DataFrame, fn, checkpoint: str, name: str, trigger: dict | None) -> StreamingQuery:
    w = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).queryName(name)
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


# Payments ---------------------------------------------------------------

def payment_ingest(store: BatchTables) -> FirstArrival:
    """First passing row per payment_id; ties in arrival go to the smaller amount, then method."""
    return FirstArrival(
        store, PAYMENTS,
        tie_break=[F.col("amount").asc_nulls_last(), F.col("payment_method").asc_nulls_first()],
        on_new_rows=[lambda new, batch_id: _arrival_days(store, new, batch_id)],
    )


def _arrival_days(store: BatchTables, new: DataFrame, batch_id: int) -> None:
    """Payments and amount per UTC arrival day, added batch by batch."""
    day = F.window("ingested_at", "1 day")
    delta = new.groupBy(day.alias("w")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(22,2)").alias("amount")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "payments", "amount")
    merge_counts(store, ARRIVAL_DAYS, delta, ["window_start", "window_end"], batch_id)


def start_payment_ingest(spark: SparkSession, landing: str, store: BatchTables, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    return _start(arrival_stream(spark, landing, PAYMENTS), payment_ingest(store), checkpoint,
                  "payment_ingest", trigger)


def payments_result(store: BatchTables) -> DataFrame:
    return store.read(kept_table(PAYMENTS)).drop("_raw_hash")


def arrival_days_result(store: BatchTables) -> DataFrame:
    return store.latest(ARRIVAL_DAYS)


# Enrolments -------------------------------------------------------------

def enrolment_ingest(store: BatchTables) -> FirstArrival:
    """First passing row per enrolment_id; ties go to the smaller semester text."""
    return FirstArrival(store, ENROLMENTS, tie_break=[F.col("semester").asc_nulls_last()],
                        on_new_rows=[lambda new, batch_id: _semester_counts(store, new, batch_id)])


def _semester_counts(store: BatchTables, new: DataFrame, batch_id: int) -> None:
    delta = new.groupBy("semester").agg(
        F.count(F.lit(1)).alias("enrolments"), F.count(F.when(F.col("status") == "WITHDRAWN", 1)).alias("withdrawn"))
    merge_counts(store, SEMESTER_COUNTS, delta, ["semester"], batch_id)


def start_enrolment_ingest(spark: SparkSession, landing: str, store: BatchTables, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    return _start(arrival_stream(spark, landing, ENROLMENTS), enrolment_ingest(store), checkpoint,
                  "enrolment_ingest", trigger)


def enrolments_result(store: BatchTables) -> DataFrame:
    return store.read(kept_table(ENROLMENTS)).drop("_raw_hash")


def semester_counts_result(store: BatchTables) -> DataFrame:
    return store.latest(SEMESTER_COUNTS)


def quarantine_result(store: BatchTables) -> DataFrame:
    return store.read(STREAM_QUARANTINE)


# Event time -------------------------------------------------------------

def start_daily_revenue_event_time(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                                   max_lateness: str = "30 days", trigger: dict | None = None) -> StreamingQuery:
    """Payments and amount per payment date, finalised once the watermark passes the day.

    Passing rows carry their payment date as event time. A day's totals are
    written once, when the watermark (latest payment date seen minus
    ``max_lateness``) passes its end; rows for a day already finalised are
    dropped, which keeps the state bounded. Repeated payment ids within the
    lateness bound count once. The Parquet sink is exactly-once.
    """
    ann = annotate_row_rules(arrival_stream(spark, landing, PAYMENTS), PAYMENTS)
    passing = ann.where((F.col(NN) == 0) & (F.col(BD) == 0)).select(
        F.col("payment_id"), F.col("c_amount").alias("amount"),
        F.col("c_payment_date").cast("timestamp").alias("event_time"))
    daily = (
        passing.withWatermark("event_time", max_lateness)
        .dropDuplicatesWithinWatermark(["payment_id"])
        .groupBy(F.window("event_time", "1 day").alias("w"))
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(22,2)").alias("amount"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "payments", "amount")
    )
    w = daily.writeStream.outputMode("append").format("parquet").option("path", sink) \
        .option("checkpointLocation", checkpoint).queryName("daily_revenue_event_time")
    if trigger:
        w = w.trigger(**trigger)
    return w.start()
