"""Conform and validate the raw extracts into operational tables.

Accepted keys keep one row (exact copies collapse into it) and come from
per-key aggregations. For the quarantine, every raw row gets the first rule
it breaks; rejected rows keep their table, rule, column and original values.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.operators.joins import sized_broadcast
from lodestar.operators.quality import KEYS_TO_EVERY_TASK, annotate_key_rules, annotate_row_rules, decide, key_outcomes
from lodestar.specs import LOAD_ORDER, SOURCES, SourceSpec

QUARANTINE_COLUMNS = ["table_name", "source_key", "rule", "column_name", "raw_row"]
LOAD_STATS_COLUMNS = ["table_name", "rows_read", "rows_loaded", "rows_collapsed", "rows_rejected"]


@dataclass
class IngestResult:
    """One source after validation. All frames are lazy unless the ingest persists."""

    spec: SourceSpec
    table: str  # the table name reported, e.g. "students" or "students_next"
    rows: DataFrame  # every raw row with conformed values and row-rule masks
    accepted_rows: DataFrame  # one row per accepted key: c_<column> values and its raw row count
    bad_keys: DataFrame  # keys rejected by a key-level rule
    summary: DataFrame  # per-key versions and rows
    load_time: datetime

    def release(self) -> None:
        """Free what a persisting ingest kept."""
        self.summary.unpersist()

    @property
    def accepted(self) -> DataFrame:
        """One conformed row per accepted key, in table column order."""
        cols = [F.col(f"c_{c.name}").alias(c.name) for c in self.spec.columns]
        if self.spec.stamp_load_time:
            cols.append(F.lit(self.load_time).cast("timestamp").alias("created_at"))
        return self.accepted_rows.select(*cols)

    @property
    def accepted_keys(self) -> DataFrame:
        return self.accepted_rows.select(F.col(f"c_{self.spec.key}").alias(self.spec.key))

    @cached_property
    def annotated(self) -> DataFrame:
        """Every raw row with its first broken rule (``_rule``, ``_rule_column``), or nulls."""
        return decide(annotate_key_rules(self.rows, self.spec, self.bad_keys), self.spec)

    @property
    def quarantine(self) -> DataFrame:
        """Every rejected raw row, exact copies included."""
        return self.annotated.where(F.col("_rule").isNotNull()).select(
            F.lit(self.table).alias("table_name"),
            F.col(self.spec.key).cast("bigint").alias("source_key"),
            F.col("_rule").alias("rule"),
            F.col("_rule_column").alias("column_name"),
            F.to_json(F.struct(*[F.col(n) for n in self.spec.raw_names]), RAW_JSON_OPTIONS).alias("raw_row"),
        )

    @property
    def load_stats(self) -> DataFrame:
        """Raw rows split into loaded, collapsed copies and rejected."""
        read = self.rows.agg(F.count(F.lit(1)).alias("read")).select(
            "read", F.lit(0).cast("bigint").alias("loaded"), F.lit(0).cast("bigint").alias("kept_rows"))
        kept = self.accepted_rows.agg(F.count(F.lit(1)).alias("loaded"), F.sum("_rows").alias("kept_rows")).select(
            F.lit(0).cast("bigint").alias("read"), "loaded", F.coalesce("kept_rows", F.lit(0)).cast("bigint")
            .alias("kept_rows"))
        t = read.unionByName(kept).agg(*[F.sum(c).cast("bigint").alias(c) for c in ("read", "loaded", "kept_rows")])
        return t.select(
            F.lit(self.table).alias("table_name"), F.col("read").alias("rows_read"), F.col("loaded").alias("rows_loaded"),
            (F.col("kept_rows") - F.col("loaded")).alias("rows_collapsed"),
            (F.col("read") - F.col("kept_rows")).alias("rows_rejected"))


RAW_JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def ingest(
    raw: DataFrame,
    spec: SourceSpec,
    parents: dict[str, DataFrame] | None = None,
    load_time: datetime | None = None,
    table: str | None = None,
    persist: bool = False,
) -> IngestResult:
    """Validate one raw extract. ``parents`` maps parent source names to accepted keys.

    ``persist`` keeps the summary in memory (spilling to disk) until ``release`` is called.
    """
    rows = annotate_row_rules(raw, spec)
    accepted, bad, summary = key_outcomes(rows, spec, parents or {}, persist)
    if persist:
        bad = sized_broadcast(bad.checkpoint(), KEYS_TO_EVERY_TASK)
    return IngestResult(spec, table or spec.name, rows, accepted, bad, summary,
                        load_time or datetime.now(timezone.utc))


def ingest_all(raw: dict[str, DataFrame], load_time: datetime | None = None) -> dict[str, IngestResult]:
    """Validate the four extracts, parents first; children check the accepted parents."""
    load_time = load_time or datetime.now(timezone.utc)
    out: dict[str, IngestResult] = {}
    for name in LOAD_ORDER:
        spec = SOURCES[name]
        parents = {p: out[p].accepted_keys for _, p in spec.parents}
        out[name] = ingest(raw[name], spec, parents, load_time)
    return out
