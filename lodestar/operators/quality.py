"""Rule checks on raw rows, as DataFrame columns rather than database constraints.

Parquet tables accept nulls in required columns and have no primary keys, so
each rule is evaluated as a column over the raw rows:

* ``not_null``: a required value is missing (or a required date is not a date);
* ``bounds``: text longer than its limit, or an amount that is not a number or
  does not fit NUMERIC(12,2);
* ``unique``: a key (or another unique column) carrying two or more different
  raw rows; every row of such a key is rejected;
* ``foreign_key``: a reference to a parent that was not accepted.

A row's rule is the first it breaks in that order. Row rules are recorded
as integer bit masks (bit i set when the rule's i-th column fails), which
stay inside generated code. Key rules come from aggregations per key, which
combine map-side, so a hot key or a large group of copies is never gathered
into one task; references are checked once per key against the accepted
parent keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.functions import amount_in_range, amount_value, is_amount_text, is_missing, strict_date, to_money
from lodestar.operators.joins import sized_broadcast
from lodestar.specs import ColumnSpec, SourceSpec

RULE_ORDER = ("not_null", "bounds", "unique", "foreign_key")

NN, BD, FK = "_nn_mask", "_bd_mask", "_fk_mask"

KEYS_TO_EVERY_TASK = 2_000_000  # up to so many rejected keys are broadcast; for more the rows are shuffled


def conformed_value(c: ColumnSpec) -> Column:
    raw = F.col(c.name)
    if c.kind == "text":
        return F.when(~is_missing(raw), raw)
    if c.kind == "date":
        return F.when(~is_missing(raw), strict_date(raw))
    if c.kind == "amount":
        return F.when(~is_missing(raw), to_money(raw))
    return raw


def missing_flag(c: ColumnSpec) -> Column:
    """True when a required column has no usable value."""
    raw = F.col(c.name)
    if c.kind in ("id", "int"):
        return raw.isNull()
    if c.kind == "date":
        return is_missing(raw) | strict_date(raw).isNull()
    return is_missing(raw)


def bounds_flag(c: ColumnSpec) -> Column | None:
    raw = F.col(c.name)
    if c.kind == "text" and c.limit:
        return ~is_missing(raw) & (F.length(raw) > c.limit)
    if c.kind == "amount":
        return ~is_missing(raw) & (~is_amount_text(raw) | ~amount_in_range(amount_value(raw)))
    return None


def required_columns(spec: SourceSpec) -> list[str]:
    return [c.name for c in spec.columns if c.required]


def bounded_columns(spec: SourceSpec) -> list[str]:
    return [c.name for c in spec.columns if bounds_flag(c) is not None]


def reference_columns(spec: SourceSpec) -> list[str]:
    return [c for c, _ in spec.parents]


def mask(flags: list[Column]) -> Column:
    """Integer with bit i set when flags[i] is true."""
    m = F.lit(0)
    for i, f in enumerate(flags):
        m = m + F.when(f, F.lit(1 << i)).otherwise(F.lit(0))
    return m


def has_bit(m: str | Column, i: int) -> Column:
    m = F.col(m) if isinstance(m, str) else m
    return F.shiftright(m, i).bitwiseAND(F.lit(1)) == 1


def first_set(m: str, names: list[str]) -> Column:
    """Name of the lowest set bit's column, or null for an empty mask."""
    out = F.lit(None).cast("string")
    for i in reversed(range(len(names))):
        out = F.when(has_bit(m, i), F.lit(names[i])).otherwise(out)
    return out


def explode_mask(df: DataFrame, m: str, names: list[str]) -> DataFrame:
    """One row per set bit: (column_name, bad_value) with the raw value as text."""
    items = F.array(*[
        F.when(has_bit(m, i), F.struct(F.lit(n).alias("column_name"), F.col(n).cast("string").alias("bad_value")))
        for i, n in enumerate(names)])
    return df.select(F.explode(items).alias("v")).where(F.col("v").isNotNull()).select("v.*")


def _flags_from_conformed(c: ColumnSpec) -> tuple[Column | None, Column | None]:
    """(missing, out of bounds) for a column, read off its conformed value ``c_<name>``.

    A conformed value is null exactly when the raw value is missing or cannot
    be conformed, so the expensive parsing runs once per value.
    """
    raw, val = F.col(c.name), F.col(f"c_{c.name}")
    missing = bounds = None
    if c.kind in ("id", "int"):
        missing = raw.isNull()
    elif c.kind == "date":
        missing = val.isNull()
    elif c.kind == "amount":
        missing = is_missing(raw)
        bounds = ~missing & val.isNull()
    elif c.kind == "text":
        missing = val.isNull()
        if c.limit:
            bounds = val.isNotNull() & (F.length(val) > c.limit)
    return (missing if c.required else None), bounds


def annotate_row_rules(raw: DataFrame, spec: SourceSpec, also: tuple[str, ...] = ()) -> DataFrame:
    """Add one ``c_<column>`` conformed value per source column and the row-rule masks.

    Further columns named in ``also`` are kept.

    ``_nn_mask`` has a bit per required column (in table order) that is
    missing; ``_bd_mask`` a bit per bounded column that breaks its bound.
    """
    conformed = raw.select(*[F.col(n) for n in (*also, *spec.raw_names)],
                           *[conformed_value(c).alias(f"c_{c.name}") for c in spec.columns])
    flags = {c.name: _flags_from_conformed(c) for c in spec.columns}
    nn = mask([flags[n][0] for n in required_columns(spec)])
    bd = mask([flags[n][1] for n in bounded_columns(spec)])
    return conformed.select("*", nn.alias(NN), bd.alias(BD))


def key_summary(ann: DataFrame, spec: SourceSpec) -> DataFrame:
    """Per key: raw rows, whether its rows differ, and one row's values.

    A key has two or more versions exactly when the smallest and the largest of
    its rows differ (null counting as a value). Spark combines both map-side
    before shuffling: a key or a group of copies holding a large share of the
    rows is reduced inside each task and never lands whole in one task. Rows are
    shuffled with their raw values, masks and parsed dates and amounts; text is
    conformed again afterwards. ``_rep`` is made from one row of each key and has
    its raw unique columns, conformed values and row-rule masks. When the key has
    one version, all its rows share them.
    """
    key = spec.key
    parsed = [f"c_{c.name}" for c in spec.columns if c.kind in ("date", "amount")]
    row = F.struct(*[n for n in spec.names if n != key], *parsed, NN, BD)
    ends = ann.select(key, row.alias("_row")).groupBy(key).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_row").alias("_lo"), F.max("_row").alias("_hi"))
    one = ends.select(key, "_rows", (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("_conflict"), "_lo.*")
    values = [F.col(f"c_{c.name}") if f"c_{c.name}" in parsed else conformed_value(c).alias(f"c_{c.name}") for c in spec.columns]
    return one.select(key, "_rows", "_conflict", F.struct(*spec.also_unique, *values, NN, BD).alias("_rep"))


def split_key_summary(ann: DataFrame, spec: SourceSpec) -> DataFrame:
    """The same summary, shuffling the keys of all rows but whole rows only where a key repeats.

    A row whose key occurs once is its key's summary as it stands, and so is each row
    without a key. Repeated keys are looked up at once. They go to every task; where they are too many
    for that, all rows meet by key.
    """
    key = spec.key
    repeated = ann.groupBy(key).count().where(F.col(key).isNotNull() & (F.col("count") > 1)).select(key).checkpoint()
    if not repeated.offset(KEYS_TO_EVERY_TASK).isEmpty():
        return key_summary(ann, spec)
    values = F.struct(*spec.also_unique, *[f"c_{n}" for n in spec.names], NN, BD)
    once = ann.join(F.broadcast(repeated), key, "left_anti").select(
        key, F.lit(1).cast("bigint").alias("_rows"), F.lit(False).alias("_conflict"), values.alias("_rep"))
    return once.unionByName(key_summary(ann.join(F.broadcast(repeated), key, "left_semi"), spec))


def shared_values(ann: DataFrame, spec: SourceSpec, col: str) -> DataFrame:
    """Values of ``col`` (as stored) carried by two or more different keys."""
    key = spec.key
    return (ann.where(F.col(col).isNotNull()).groupBy(col)
            .agg((F.min(key) != F.max(key)).alias("_s")).where("_s").select(col))


def missing_parents(summary: DataFrame, spec: SourceSpec, parents: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Per referencing column the values without an accepted parent, which are few, so that rows need no shuffle to meet them."""
    found = {}
    for col, parent in spec.parents:
        known = parents[parent]
        used = summary.select(F.col(f"_rep.c_{col}").alias(col)).distinct()
        found[col] = sized_broadcast(used.join(known.select(F.col(known.columns[0]).alias(col)), col, "left_anti"), KEYS_TO_EVERY_TASK)
    return found


def key_outcomes(ann: DataFrame, spec: SourceSpec, parents: dict[str, DataFrame] | None = None, persist: bool = False):
    """Accepted rows (one per key) and the keys rejected by a key-level rule.

    With ``persist`` the summary is kept, for several outputs, and repeated keys and
    parents are looked up at once; without it everything stays lazy.

    Returns ``(accepted, bad_keys, summary)``. ``accepted`` holds the
    ``c_<column>`` values of keys with one version that break no row rule,
    share no unique value and reference accepted parents. ``bad_keys`` has
    one row per key rejected as a whole: ``_conflict`` (two or more
    versions), ``_shared`` (a unique value shared with another key) or a
    non-zero ``_fk_mask``; such keys are few, and rows join them by key.
    """
    key = spec.key
    summary = split_key_summary(ann, spec) if persist else key_summary(ann, spec)
    missing = missing_parents(summary.persist(), spec, parents or {}) if persist else None
    one = summary.where(~F.col("_conflict") & (F.col(f"_rep.{NN}") == 0) & (F.col(f"_rep.{BD}") == 0))
    cand = one.select(key, "_rows", "_rep")
    shared = F.lit(False)
    for col in spec.also_unique:
        vals = shared_values(ann, spec, col).withColumn(f"_shared_{col}", F.lit(True))
        cand = cand.join(vals.withColumnRenamed(col, f"_v_{col}"),
                         F.col(f"_rep.{col}") == F.col(f"_v_{col}"), "left").drop(f"_v_{col}")
        shared = shared | F.coalesce(F.col(f"_shared_{col}"), F.lit(False))
    cand = cand.withColumn("_shared", shared)
    flags: list[Column] = []
    for col, parent in spec.parents:
        ids = missing[col] if missing else parents[parent]
        found = ids.select(F.col(ids.columns[0]).alias(f"_p_{col}"), F.lit(True).alias(f"_found_{col}"))
        cand = cand.join(found, F.col(f"_rep.c_{col}") == F.col(f"_p_{col}"), "left").drop(f"_p_{col}")
        flags.append(F.col(f"_found_{col}").isNotNull() if missing else F.col(f"_found_{col}").isNull())
    cand = cand.withColumn(FK, mask(flags)).drop(*[f"_found_{c}" for c, _ in spec.parents])
    accepted = cand.where(~F.col("_shared") & (F.col(FK) == 0)).select(
        *[F.col(f"_rep.c_{n}").alias(f"c_{n}") for n in spec.names], "_rows")
    bad = (
        summary.where(F.col("_conflict")).select(key, F.lit(True).alias("_conflict"), F.lit(0).alias(FK))
        .unionByName(cand.where(F.col("_shared") | (F.col(FK) != 0)).select(
            key, F.lit(False).alias("_conflict"), F.col(FK)))
    )
    return accepted, bad, summary


def annotate_key_rules(ann: DataFrame, spec: SourceSpec, bad_keys: DataFrame) -> DataFrame:
    """Carry the key-level rules onto every raw row of a rejected key.

    Adds ``_conflict``, ``_fk_mask`` and, per column of ``also_unique``,
    ``_shared_<col>`` (the row's own value is shared with another key).
    """
    key = spec.key
    out = ann.join(bad_keys, key, "left").select(
        *ann.columns, F.coalesce("_conflict", F.lit(False)).alias("_conflict"),
        F.coalesce(FK, F.lit(0)).alias(FK))
    for col in spec.also_unique:
        vals = shared_values(ann, spec, col).withColumn(f"_shared_{col}", F.lit(True))
        out = out.join(vals, col, "left").withColumn(
            f"_shared_{col}", F.coalesce(f"_shared_{col}", F.lit(False)))
    return out


def annotate_references(df: DataFrame, spec: SourceSpec, parents: dict[str, DataFrame]) -> DataFrame:
    """Flag references to parents that were not accepted.

    ``parents`` maps a parent source name to a frame of its accepted keys (one
    column, the key). ``_fk_mask`` has a bit per referencing column whose
    non-null value has no accepted parent.
    """
    out = df
    flags: list[Column] = []
    for col, parent in spec.parents:
        pk = parents[parent]
        known = pk.select(F.col(pk.columns[0]).alias(col)).withColumn(f"_known_{col}", F.lit(True))
        out = out.join(known, col, "left")
        flags.append(F.col(col).isNotNull() & F.col(f"_known_{col}").isNull())
    out = out.withColumn(FK, mask(flags))
    return out.drop(*[f"_known_{c}" for c, _ in spec.parents])


def decide(df: DataFrame, spec: SourceSpec) -> DataFrame:
    """Add ``_rule`` and ``_rule_column``: the first broken rule, or nulls."""
    unique_col = F.lit(None).cast("string")
    for col in reversed(spec.also_unique):
        unique_col = F.when(F.col(f"_shared_{col}"), F.lit(col)).otherwise(unique_col)
    unique_col = F.when(F.col("_conflict"), F.lit(spec.key)).otherwise(unique_col)
    first_nn = first_set(NN, required_columns(spec))
    first_bd = first_set(BD, bounded_columns(spec))
    first_fk = first_set(FK, reference_columns(spec)) if FK in df.columns else F.lit(None).cast("string")
    rule = (
        F.when(first_nn.isNotNull(), F.lit("not_null"))
        .when(first_bd.isNotNull(), F.lit("bounds"))
        .when(unique_col.isNotNull(), F.lit("unique"))
        .when(first_fk.isNotNull(), F.lit("foreign_key"))
    )
    column = F.coalesce(first_nn, first_bd, unique_col, first_fk)
    return df.withColumn("_rule", rule).withColumn("_rule_column", F.when(rule.isNotNull(), column))
