"""Streaming ingest that keeps the first valid row of every key.

Records land as files and are read with Structured Streaming. Each
micro-batch goes through ``foreachBatch``:

* row rules (missing values, dates, amounts, lengths) are checked; rows
  breaking one are quarantined with their first rule;
* among a key's passing rows in the batch the first by arrival time wins
  (ties broken by the given columns). A window over the batch and the keys kept
  so far decides this and the next rule, so each row is shuffled once;
* a key already kept by an earlier batch is not written again; a later
  row that differs from the kept one in a compared column is quarantined as
  a ``conflict``, an exact resend is dropped silently.

Every batch writes folders of its own and reads the kept rows of earlier
batches only. So a batch replayed after a stop (for example after its output
was written but before Spark recorded its progress) produces the same rows and
overwrites what it wrote.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.operators.quality import BD, NN, annotate_row_rules
from lodestar.sources.tables import BatchTables
from lodestar.specs import SourceSpec, TableSpec

RAW_HASH = "_raw_hash"

STREAM_QUARANTINE = TableSpec("stream", "quarantine", (
    ("table_name", "string", True), ("source_key", "bigint", False), ("rule", "string", True),
    ("ingested_at", "timestamp", False),
))


def kept_table(spec: SourceSpec, name: str | None = None) -> TableSpec:
    """Stored spec for the kept rows of a source: conformed columns, arrival time, raw-row hash."""
    types = {"id": "bigint", "int": "int", "text": "string", "date": "date", "amount": "decimal(12,2)"}
    cols = tuple((c.name, types[c.kind], c.required) for c in spec.columns)
    return TableSpec("stream", name or spec.name,
                     cols + (("ingested_at", "timestamp", True), (RAW_HASH, "bigint", True)))


@dataclass
class FirstArrival:
    """The ``foreachBatch`` function of a first-arrival ingest."""

    store: BatchTables
    spec: SourceSpec
    tie_break: list[Column] = field(default_factory=list)
    table_name: str | None = None
    # Called with (new kept rows, batch id) after they are stored; a batch may come again.
    on_new_rows: list[Callable[[DataFrame, int], None]] = field(default_factory=list)

    @property
    def kept(self) -> TableSpec:
        return kept_table(self.spec)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spec, key = self.spec, self.spec.key
        ann = annotate_row_rules(batch, spec)
        rule = F.when(F.col(NN) != 0, "not_null").when(F.col(BD) != 0, "bounds")
        # Null flags keep rows differing only in where a null sits apart.
        nulls = F.array(*[F.col(n).isNull() for n in spec.names])
        raw = F.struct(*[F.col(n) for n in spec.names])
        arrived = ann.select(
            *[F.col(f"c_{c.name}").alias(c.name) for c in spec.columns], "ingested_at",
            F.xxhash64(raw, nulls).alias(RAW_HASH), rule.alias("_rule"), F.lit(False).alias("_earlier"))
        earlier = self.store.read(self.kept, before=batch_id).select(key, RAW_HASH, F.lit(True).alias("_earlier"))
        # Rows breaking a rule meet no others: they are spread by their content, as many may lack a key.
        apart = F.when(F.col("_rule").isNotNull(), F.xxhash64(RAW_HASH, "ingested_at"))
        rows = arrived.unionByName(earlier, allowMissingColumns=True).withColumn("_apart", apart)
        order = Window.partitionBy(key, "_apart").orderBy(
            F.col("_earlier").desc(), F.col("ingested_at").asc_nulls_last(), *self.tie_break)
        judged = rows.withColumn("_n", F.row_number().over(order)).withColumn(
            "_kept_hash", F.first(RAW_HASH).over(order)).where(~F.col("_earlier"))
        judged.persist()
        try:
            new = judged.where(F.col("_rule").isNull() & (F.col("_n") == 1)).select(*self.kept.names)
            conflict = F.when(F.col(RAW_HASH) != F.col("_kept_hash"), "conflict")
            quarantine = judged.select(
                F.lit(self.table_name or spec.name).alias("table_name"), F.col(key).alias("source_key"),
                F.coalesce("_rule", conflict).alias("rule"), "ingested_at").where("rule is not null")
            self.store.write(self.kept, new, batch_id)
            self.store.write(STREAM_QUARANTINE, quarantine, batch_id, feed=self.table_name or spec.name)
            for listener in self.on_new_rows:
                listener(new, batch_id)
        finally:
            judged.unpersist()


def merge_counts(store: BatchTables, table: TableSpec, delta: DataFrame, keys: list[str], batch_id: int) -> None:
    """Write the running totals after a batch: those before it plus the batch's counts.

    The totals are small, one row per group.
    """
    measures = {m: t for m, t, _ in table.columns if m not in keys}
    both = store.latest(table, before=batch_id).unionByName(delta.select(*table.names))
    store.write(table, both.groupBy(*keys).agg(*[F.sum(m).cast(t).alias(m) for m, t in measures.items()]), batch_id)
