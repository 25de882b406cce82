"""Follow the change feeds of enrolments and payments and keep the stored warehouse up to date.

Changes are read as streams. Each micro-batch keeps, per record, the change that
decides among those that pass, and sets the others aside; a batch that runs again
overwrites its own folders. Settling then takes the deciding change of each record
over all batches, whatever order they came in, puts its row in place of the stored
one or removes it, and recomputes the fact only for the students and courses whose
records changed. Changes delivered again decide nothing anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.operators.joins import sized_broadcast
from lodestar.operators.quality import BD, FK, NN, annotate_references, annotate_row_rules
from lodestar.plans.warehouse import FACT_ROW_COLUMNS, fact_rows
from lodestar.sources.tables import BatchTables, Warehouse
from lodestar.specs import DIM_COURSE, DIM_STUDENT, ENROLMENTS, OLTP_TABLES, PAYMENTS, SourceSpec, TableSpec
from lodestar.streaming.jobs import raw_schema

PUTS, DELETE = ("insert", "update"), "delete"
PAIR = ["student_id", "course_id"]

# The fact before it is numbered: it names the payment of each row, so single rows can be told apart.
LIVE_FACT = TableSpec("dw", "live_fact_enrolments", tuple(zip(FACT_ROW_COLUMNS, (
    "bigint", "bigint", "int", "bigint", "bigint", "decimal(12,2)", "string", "string"), (True,) * 4 + (False,) * 4)))


def change_schema(spec: SourceSpec) -> T.StructType:
    return T.StructType([T.StructField("change_id", T.LongType()), T.StructField("op", T.StringType()), *raw_schema(spec).fields])


def change_table(spec: SourceSpec, name: str) -> TableSpec:
    return TableSpec("feed", f"{spec.name}_{name}", tuple((f.name, f.dataType.simpleString(), False) for f in change_schema(spec)))


def deciding(changes: DataFrame, spec: SourceSpec) -> DataFrame:
    """Per record the change with the largest change_id; of equal ones the later arrival, then the larger values."""
    rest = [n for n in spec.raw_names if n not in (spec.key, "ingested_at")]
    last = F.max(F.struct("change_id", "ingested_at", "op", *rest)).alias("last")
    return changes.groupBy(spec.key).agg(last).select(spec.key, "last.*")


def judged(changes: DataFrame, spec: SourceSpec, parents: dict[str, DataFrame]) -> DataFrame:
    """Changes with ``passes``: a known operation on a named record and, but for deletes, a row that breaks no rule."""
    ruled = annotate_references(annotate_row_rules(changes, spec, also=("change_id", "op")), spec, parents)
    sound = (F.col(NN) == 0) & (F.col(BD) == 0) & (F.col(FK) == 0)
    passes = F.col(spec.key).isNotNull() & ((F.col("op").isin(*PUTS) & sound) | (F.col("op") == DELETE))
    return ruled.withColumn("passes", F.coalesce(passes, F.lit(False)))


class ChangeFeeds:
    """Keeps ``oltp.enrolments``, ``oltp.payments`` and the live fact of a loaded warehouse current."""

    def __init__(self, store: Warehouse, root: str):
        """``root`` keeps the changes and how far each feed was followed."""
        self.store, self.root = store, root.rstrip("/")
        self.batches = BatchTables(store.spark, f"{self.root}/changes")
        self.parents = {name: store.read(OLTP_TABLES[name]).select(key)
                        for name, key in (("students", "student_id"), ("courses", "course_id"))}

    def build_fact(self) -> None:
        """Make the live fact from the stored tables, once before the first changes."""
        self.store.create(LIVE_FACT)
        self.store.replace(LIVE_FACT, self._fact(*(self.store.read(OLTP_TABLES[s.name]) for s in (ENROLMENTS, PAYMENTS))))

    def _fact(self, enrolments: DataFrame, payments: DataFrame) -> DataFrame:
        return fact_rows(enrolments, payments, self.store.read(DIM_STUDENT), self.store.read(DIM_COURSE))

    def follow(self, spec: SourceSpec, landing: str) -> None:
        """Take in every change of a source that landed under ``landing`` since the last call."""
        def take(batch: DataFrame, batch_id: int) -> None:
            changes = judged(batch, spec, self.parents).persist()
            self.batches.write(change_table(spec, "changes"), deciding(changes.where("passes"), spec), batch_id)
            self.batches.write(change_table(spec, "set_aside"), changes.where("not passes"), batch_id)
            changes.unpersist()

        stream = self.store.spark.readStream.schema(change_schema(spec)).option("maxFilesPerTrigger", 1000).parquet(landing)
        stream.writeStream.foreachBatch(take).option("checkpointLocation", f"{self.root}/progress/{spec.name}").trigger(
            availableNow=True).start().awaitTermination()

    def set_aside(self, spec: SourceSpec) -> DataFrame:
        """The changes that did not pass, as they came."""
        return self.batches.read(change_table(spec, "set_aside"))

    def _settled(self, spec: SourceSpec) -> tuple[str, DataFrame]:
        """(folder with the table as the changes leave it, students and courses that they concern)."""
        table = OLTP_TABLES[spec.name]
        last = deciding(self.batches.read(change_table(spec, "changes")), spec)
        rows = annotate_row_rules(last, spec, also=("op",)).select(
            "op", *[F.col(f"c_{n}").alias(n) for n in spec.names]).checkpoint()
        stored, ids = self.store.read(table), sized_broadcast(rows.select(spec.key))
        put = rows.where(F.col("op") != DELETE).select(*table.names)
        pairs = put.select(*PAIR).unionByName(stored.join(ids, spec.key, "left_semi").select(*PAIR)).distinct()
        kept = stored.join(ids, spec.key, "left_anti").select(*table.names)
        return self.store.write_aside(table, kept.unionByName(put)), pairs

    def settle(self) -> DataFrame:
        """Bring the two tables and the fact up to date; returns the fact."""
        (enrolments, some), (payments, more) = self._settled(ENROLMENTS), self._settled(PAYMENTS)
        touched = some.unionByName(more).distinct().checkpoint()
        near = sized_broadcast(touched)
        fresh = self._fact(*(self.store.rows_in(OLTP_TABLES[s.name], folder).join(near, PAIR, "left_semi")
                             for s, folder in ((ENROLMENTS, enrolments), (PAYMENTS, payments))))
        keys = touched.join(self.store.read(DIM_STUDENT), "student_id").join(
            sized_broadcast(self.store.read(DIM_COURSE).select("course_id", "course_key")), "course_id").select(
            "student_key", "course_key").checkpoint()
        rest = self.store.read(LIVE_FACT).join(sized_broadcast(keys), ["student_key", "course_key"], "left_anti")
        fact = self.store.write_aside(LIVE_FACT, rest.select(*LIVE_FACT.names).unionByName(fresh))
        # The fact comes first: a run that stops between these steps is finished by the next one.
        self.store.point_at(LIVE_FACT, fact)
        self.store.point_at(OLTP_TABLES["enrolments"], enrolments)
        self.store.point_at(OLTP_TABLES["payments"], payments)
        return self.store.read(LIVE_FACT)
