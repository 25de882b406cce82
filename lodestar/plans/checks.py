"""Data-quality reports on the raw extracts.

They reuse the rule columns of ``operators.quality``: row rules are narrow
(no shuffle), key rules shuffle each table once by its key, and reference
rules join against the accepted parent keys. Every count is over raw rows,
exact copies included.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.functions import is_missing, strict_date
from lodestar.operators.quality import (
    BD,
    FK,
    NN,
    annotate_references,
    annotate_row_rules,
    bounded_columns,
    explode_mask,
    has_bit,
    reference_columns,
    required_columns,
)
from lodestar.plans.ingest import IngestResult
from lodestar.specs import SOURCES, SourceSpec, spec_for


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_not_null(raw: dict[str, DataFrame]) -> DataFrame:
    """Missing values per required column, zero counts included (one scan per table)."""
    out = []
    for name, df in raw.items():
        spec = SOURCES[name]
        req = [c for c in spec.columns if c.required]
        ann = annotate_row_rules(df, spec)
        counts = explode_mask(ann, NN, required_columns(spec)).groupBy("column_name").count()
        zero = df.sparkSession.createDataFrame([(c.name, i) for i, c in enumerate(req)], "column_name string, pos int")
        out.append(
            zero.join(counts, "column_name", "left")
            .select(F.lit(name).alias("table_name"), "column_name",
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("n_missing")))
    return _union(out)


def check_value_bounds(raw: dict[str, DataFrame]) -> DataFrame:
    """Text over its length limit and amounts that are not numbers or too large."""
    out = []
    for name, df in raw.items():
        spec = SOURCES[name]
        ann = annotate_row_rules(df, spec)
        out.append(explode_mask(ann, BD, bounded_columns(spec)).groupBy("column_name", "bad_value").count()
                   .select(F.lit(name).alias("table_name"), "column_name", "bad_value",
                           F.col("count").alias("n_rows")))
    return _union(out)


def _versions(df: DataFrame, spec: SourceSpec, key: str) -> DataFrame:
    """Per value of ``key``: raw rows and different rows among them (nulls compare equal)."""
    cmp = F.struct(*[F.col(n) for n in spec.names])
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct(cmp).alias("n_versions"))


def check_unique(raw: dict[str, DataFrame]) -> DataFrame:
    """Keys (and course codes) carrying two or more different raw rows."""
    out = []
    for name, df in raw.items():
        spec = SOURCES[name]
        for key in (spec.key, *spec.also_unique):
            out.append(
                _versions(df, spec, key).where(F.col("n_versions") >= 2)
                .select(F.lit(name).alias("table_name"), F.lit(key).alias("column_name"),
                        F.col(key).cast("string").alias("key_value"), "n_rows", "n_versions"))
    return _union(out)


def duplicate_source_rows(raw: dict[str, DataFrame]) -> DataFrame:
    """Keys arriving more than once: plain resends or conflicting versions."""
    out = []
    for name, df in raw.items():
        spec = spec_for(name)
        out.append(
            _versions(df, spec, spec.key).where(F.col("n_rows") >= 2)
            .select(F.lit(name).alias("table_name"), F.col(spec.key).cast("bigint").alias("source_key"),
                    "n_rows", "n_versions", (F.col("n_versions") > 1).alias("conflict")))
    return _union(out)


def check_foreign_keys(raw: dict[str, DataFrame], ingested: dict[str, IngestResult]) -> DataFrame:
    """Raw child rows whose student or course is not accepted, whatever else is wrong."""
    out = []
    for name in ("enrolments", "payments"):
        spec = SOURCES[name]
        parents = {p: ingested[p].accepted_keys for _, p in spec.parents}
        refs = annotate_references(raw[name].select(*[c for c, _ in spec.parents]), spec, parents)
        out.append(explode_mask(refs, FK, reference_columns(spec)).groupBy("column_name", "bad_value").count().select(
            F.lit(name).alias("child_table"), "column_name",
            F.col("bad_value").cast("bigint").alias("missing_id"), F.col("count").alias("n_rows")))
    return _union(out)


def validate_sources(ingested: dict[str, IngestResult]) -> DataFrame:
    """Every violation per table, rule, column and raw value.

    A row counts under each of not_null, bounds and unique it breaks; the
    foreign-key rule is judged only on rows breaking none of those.
    """
    out = []
    for name, res in ingested.items():
        spec = res.spec
        broken = [(has_bit(NN, i), "not_null", c) for i, c in enumerate(required_columns(spec))]
        broken += [(has_bit(BD, i), "bounds", c) for i, c in enumerate(bounded_columns(spec))]
        broken += [(F.col("_conflict"), "unique", spec.key)] + [(F.col(f"_shared_{c}"), "unique", c) for c in spec.also_unique]
        broken += [((F.col("_rule") == "foreign_key") & has_bit(FK, i), "foreign_key", c)
                   for i, c in enumerate(reference_columns(spec))]
        found = F.array_compact(F.array(*[F.when(is_broken, F.struct(
            F.lit(rule).alias("rule"), F.lit(c).alias("column_name"), F.col(c).cast("string").alias("bad_value")))
            for is_broken, rule, c in broken]))
        out.append(res.annotated.select(F.inline(found)).groupBy("rule", "column_name", "bad_value").count().select(
            F.lit(name).alias("table_name"), "rule", "column_name", "bad_value", F.col("count").alias("n_rows")))
    return _union(out)


def quarantine_rows(ingested: dict[str, IngestResult]) -> DataFrame:
    return _union([r.quarantine for r in ingested.values()])


def source_profile(raw: dict[str, DataFrame]) -> DataFrame:
    """Per column: rows, nulls, missing tokens, exact distinct values and longest text.

    Each table is reshaped to (column, value) pairs so one aggregation serves
    every column; distinct values are counted exactly.
    """
    out = []
    for name, df in raw.items():
        text_cols = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
        cells = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                     F.lit(c in text_cols).alias("is_text"), F.lit(i).alias("pos"))
            for i, c in enumerate(df.columns)]))
        long = df.select(cells.alias("c")).select("c.*")
        missing = F.when(F.col("is_text"), is_missing("value")).otherwise(F.col("value").isNull())
        out.append(long.groupBy("column_name", "is_text").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(F.col("value").isNull(), 1)).alias("n_null"),
            F.count(F.when(missing, 1)).alias("n_missing"),
            F.countDistinct("value").alias("n_distinct"),
            F.max(F.when(F.col("is_text"), F.length("value"))).cast("int").alias("max_length"),
        ).select(F.lit(name).alias("table_name"), "column_name", "n_rows", "n_null", "n_missing",
                 "n_distinct", "max_length"))
    return _union(out)


def late_arrivals(raw: dict[str, DataFrame], threshold_days: int = 14) -> DataFrame:
    """Raw rows landing more than ``threshold_days`` after their business date."""
    out = []
    for name, date_col in (("enrolments", "enrolment_date"), ("payments", "payment_date")):
        spec = SOURCES[name]
        df = raw[name].select(
            F.col(spec.key).alias("source_key"), strict_date(date_col).alias("business_date"), "ingested_at")
        df = df.withColumn("delay_days", F.datediff(F.to_date("ingested_at"), "business_date"))
        out.append(df.where(F.col("business_date").isNotNull() & (F.col("delay_days") > threshold_days))
                   .select(F.lit(name).alias("table_name"), "source_key", "business_date", "ingested_at",
                           "delay_days"))
    return _union(out)


def dimension_drift(dim_student: DataFrame, next_students: DataFrame) -> DataFrame:
    """Attributes of students in both that differ between the dimension and the next extract."""
    nxt = next_students.select(
        "student_id", F.concat("first_name", F.lit(" "), "last_name").alias("full_name"), "gender", "country")
    d = dim_student.select("student_id", "full_name", "gender", "country")
    cols = ["full_name", "gender", "country"]
    j = d.alias("d").join(nxt.alias("n"), "student_id")
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"d.{c}").alias("dim_value"),
                 F.col(f"n.{c}").alias("source_value")) for c in cols]))
    return (j.select("student_id", pairs.alias("p")).select("student_id", "p.*")
            .where(~F.col("dim_value").eqNullSafe(F.col("source_value"))))


def load_stats(ingested: dict[str, IngestResult]) -> DataFrame:
    return _union([r.load_stats for r in ingested.values()])

