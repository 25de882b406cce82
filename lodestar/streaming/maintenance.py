"""Incremental warehouse upkeep on streams: held enrolments and the live enrolment fact.

``ParentResolver`` keeps enrolments whose student is not yet accepted in a
held table (its state) and releases them when a later students extract
accepts the student, recording which extract resolved them.

``FactMaintenance`` keeps the enrolment fact current without rebuilding it.
Enrolments and payments arrive on one stream, so each micro-batch sees a
consistent "before" state. The batch appends its new kept rows and the new
(enrolment, payment) matches only:

    new matches = (old + new enrolments) x new payments  +  new enrolments x old payments

joined on student and course with the payment dated on or after the
enrolment. The fact is then enrolments left-joined to their matches, with
0.00 for an enrolment without one. Every batch writes folders of its own, so one
that runs again writes nothing twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions import MONEY, date_key
from lodestar.operators.joins import sized_broadcast
from lodestar.plans.matching import PAIR, payment_matches
from lodestar.sources.tables import BatchTables
from lodestar.specs import ENROLMENTS, PAYMENTS, TableSpec
from lodestar.streaming.first_arrival import FirstArrival, kept_table
from lodestar.streaming.jobs import arrival_stream

RESOLVED = TableSpec("stream", "resolved_enrolments", (
    ("enrolment_id", "bigint", True), ("student_id", "bigint", True), ("course_id", "bigint", True),
    ("resolved_by", "string", True),
))
HELD = TableSpec("stream", "held_enrolments", (
    ("enrolment_id", "bigint", True), ("student_id", "bigint", True), ("course_id", "bigint", True),
))
MATCHES = TableSpec("stream", "fact_matches", (
    ("enrolment_id", "bigint", True), ("payment_id", "bigint", True), ("amount", "decimal(12,2)", True),
))


class ParentResolver:
    """Release enrolments once their student and course are accepted.

    Newly kept enrolments whose student is not known are held. An extract that
    comes later releases those of its students; what it released is written
    once under its name, and held are the rows that nothing has released.
    """

    def __init__(self, store: BatchTables, courses: DataFrame):
        self.store = store
        self.courses = courses.select("course_id")
        self.known: dict[str, DataFrame] = {}  # extract name -> accepted student ids, in arrival order

    def _resolvable(self, rows: DataFrame) -> DataFrame:
        """The rows whose parents are known, with the first extract that accepts the student."""
        left = rows.select("enrolment_id", "student_id", "course_id").join(
            sized_broadcast(self.courses), "course_id", "left_semi")
        done = []
        for name, students in self.known.items():
            done.append(left.join(students, "student_id", "left_semi").withColumn("resolved_by", F.lit(name)))
            left = left.join(students, "student_id", "left_anti")
        return reduce(DataFrame.unionByName, done, left.withColumn("resolved_by", F.lit("")).where("false"))

    def on_new_enrolments(self, new: DataFrame, batch_id: int) -> None:
        """Listener for the enrolment ingest: resolve or hold each newly kept enrolment."""
        done = self._resolvable(new)
        self.store.write(RESOLVED, done, batch_id)
        self.store.write(HELD, new.join(done.select("enrolment_id"), "enrolment_id", "left_anti"), batch_id)

    def students_arrived(self, name: str, accepted_students: DataFrame) -> None:
        """A students extract was accepted: release the held enrolments it resolves."""
        self.known[name] = accepted_students.select("student_id").checkpoint()
        released = self.store.read(RESOLVED, but_feed=name)
        held = self.store.read(HELD).join(released, "enrolment_id", "left_anti")
        self.store.write(RESOLVED, self._resolvable(held).checkpoint(), 0, feed=name)


def resolved_result(store: BatchTables) -> DataFrame:
    return store.read(RESOLVED)


def _combined_stream(spark: SparkSession, enrolment_landing: str, payment_landing: str) -> DataFrame:
    """Enrolment and payment records as one stream of (kind, raw columns)."""
    e = arrival_stream(spark, enrolment_landing, ENROLMENTS).select(
        F.lit("e").alias("kind"), F.col("enrolment_id").alias("id"), *PAIR,
        F.col("enrolment_date").alias("d"), F.col("semester").alias("a"), F.col("status").alias("b"), "ingested_at")
    p = arrival_stream(spark, payment_landing, PAYMENTS).select(
        F.lit("p").alias("kind"), F.col("payment_id").alias("id"), *PAIR,
        F.col("payment_date").alias("d"), F.col("amount").alias("a"), F.col("payment_method").alias("b"),
        "ingested_at")
    return e.unionByName(p)


class FactMaintenance:
    """``foreachBatch`` function keeping kept rows and fact matches current."""

    def __init__(self, store: BatchTables, students: DataFrame, courses: DataFrame):
        self.store = store
        self.students = students.select("student_id").checkpoint()  # read by every batch
        self.courses = sized_broadcast(courses.select("course_id").checkpoint())
        self.enrol = FirstArrival(store, ENROLMENTS, tie_break=[F.col("semester").asc_nulls_last()])
        self.pay = FirstArrival(store, PAYMENTS, tie_break=[F.col("amount").asc_nulls_last(),
                                                             F.col("payment_method").asc_nulls_first()])

    def _with_parents(self, df: DataFrame) -> DataFrame:
        return df.join(self.students, "student_id", "left_semi").join(self.courses, "course_id", "left_semi")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        e_kept, p_kept = kept_table(ENROLMENTS), kept_table(PAYMENTS)
        batch.persist()
        try:
            eb = batch.where("kind = 'e'").select(
                F.col("id").alias("enrolment_id"), *PAIR, F.col("d").alias("enrolment_date"),
                F.col("a").alias("semester"), F.col("b").alias("status"), "ingested_at")
            pb = batch.where("kind = 'p'").select(
                F.col("id").alias("payment_id"), *PAIR, F.col("d").alias("payment_date"),
                F.col("a").alias("amount"), F.col("b").alias("payment_method"), "ingested_at")
            self.enrol(eb, batch_id)
            self.pay(pb, batch_id)
        finally:
            batch.unpersist()
        # A match is of one student and course, so it is enough that the parents of its new side are known.
        e_new = self._with_parents(self.store.read(e_kept, batch=batch_id))
        p_new = self._with_parents(self.store.read(p_kept, batch=batch_id))
        e_all = self.store.read(e_kept, before=batch_id + 1)
        p_old = self.store.read(p_kept, before=batch_id)
        delta = payment_matches(e_all, p_new).unionByName(payment_matches(e_new, p_old))
        self.store.write(MATCHES, delta, batch_id)


def start_fact_maintenance(spark: SparkSession, enrolment_landing: str, payment_landing: str, store: BatchTables,
                           students: DataFrame, courses: DataFrame, checkpoint: str):
    fn = FactMaintenance(store, students, courses)
    return (_combined_stream(spark, enrolment_landing, payment_landing).writeStream.foreachBatch(fn)
            .option("checkpointLocation", checkpoint).queryName("fact_maintenance").start())


def maintained_fact(store: BatchTables, students: DataFrame, courses: DataFrame) -> DataFrame:
    """The live fact: one row per enrolment and counting payment, or one 0.00 row."""
    e = (store.read(kept_table(ENROLMENTS))
         .join(students.select("student_id"), "student_id", "left_semi")
         .join(sized_broadcast(courses.select("course_id")), "course_id", "left_semi"))
    m = store.read(MATCHES)
    return e.join(m, "enrolment_id", "left").select(
        "enrolment_id", "payment_id", *PAIR, date_key("enrolment_date").cast("int").alias("date_key"),
        F.coalesce("amount", F.lit(0).cast(MONEY)).cast(MONEY).alias("payment_amount"),
        F.col("status").alias("enrolment_status"), "semester")
