"""How far the sources of a language differ in their use of words.

Every source of a language and the language as a whole give each kept term a
share of a thousand million. Two shares p and q differ by (p - q)^2 / (p + q),
rounded down, and two sources by the sum over all terms. All numbers are whole.

Most terms occur in few sources and equally often, so the vocabulary is put in
the order of its counts. In that order each source's counts are a column of few
runs of equal numbers. Two columns are compared run by run: the runs' boundaries
are put together, and each stretch between two of them counts as many times as
it has terms. Tasks compare stretches of the vocabulary; their sums add up.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.session import new_work_path

SHARE = 1_000_000_000
_HELD_TERMS = 100_000  # counts that a task gathers before it hands them on

# Letters A-Z are lowered, other bytes below 0x80 but a-z separate terms.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def term_counts(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """(lang, source, term, n, docs): occurrences, and documents with the term; nulls are empty.

    Each task gathers counts before it passes them on, so one term or source
    may come in several rows. Every (lang, source) that occurs has a row with a null term.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, source), terms in held.items():
                n = len(terms)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, n), pa.repeat(source, n), pa.array(terms, pa.binary()).cast(pa.string()),
                     pa.array(terms.values(), pa.int64()), pa.array(map(in_docs[lang, source].__getitem__, terms), pa.int64())],
                    ["lang", "source", "term", "n", "docs"])

        held: dict[tuple, Counter] = defaultdict(Counter)
        in_docs: dict[tuple, Counter] = defaultdict(Counter)
        for batch in batches:
            for lang, source, text in zip(*(batch.column(k) for k in range(3))):
                group = lang.as_py(), source.as_py()
                found = Counter(text.as_py().encode().translate(_TERM_BYTES).split(b" "))
                del found[b""]
                held[group].update(found)
                held[group][None] += 1
                in_docs[group].update(found.keys())
            if sum(map(len, held.values())) > _HELD_TERMS:
                yield from rows()
                held.clear()
                in_docs.clear()
        yield from rows()

    source = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in (
        (lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    return source.mapInArrow(count, "lang string, source string, term string, n long, docs long")


def shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """1 + floor(SHARE * (count + 2) / (total + 2 * terms)), exact, three digits of the share at a time."""
    whole, rest = np.divmod(counts + 2, total + 2 * terms)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total + 2 * terms)
        whole = whole * 1000 + digits
    return 1 + whole


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def run_starts(column: np.ndarray) -> np.ndarray:
    """Where a new number begins."""
    return np.concatenate([[0], np.flatnonzero(column[1:] != column[:-1]) + 1])


def compare_columns(p: dict[str, np.ndarray], terms: np.ndarray) -> Iterator[tuple[str, str, int]]:
    """(a, b, sum of the divergence) for every two of the columns, by the stretches that both keep equal.

    ``terms`` is the number of terms that each row of the columns stands for.
    """
    starts = {name: run_starts(column) for name, column in p.items()}
    names = sorted(p)
    for k, a in enumerate(names):
        for b in names[k + 1:]:
            at = np.union1d(starts[a], starts[b])
            yield a, b, int((divergence(p[a][at], p[b][at]) * np.add.reduceat(terms, at)).sum())


def audit_sources(docs: DataFrame, min_docs: int = 10, top: int = 10, lang_col: str = "lang", source_col: str = "source",
                  text_col: str = "text") -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    Terms are runs of letters and of characters beyond ASCII, with A-Z lowered;
    a language keeps those in at least ``min_docs`` of its documents. Part
    ``pair`` has each other source of the language by falling divergence, part
    ``term`` the ``top`` terms that the source uses more than its language does.
    Null languages, sources and texts are empty; equal rows count each time.
    """
    spark = docs.sparkSession
    path = new_work_path(spark, "terms")
    counted = term_counts(docs, lang_col, source_col, text_col).repartition("lang", "term").groupBy(
        "lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    counted.groupBy("lang", "term").agg(
        F.sort_array(F.collect_list(F.struct("source", "n"))).alias("counts"), F.sum("docs").alias("docs")).where(
        F.col("term").isNull() | (F.col("docs") >= min_docs)).drop("docs").write.parquet(path)
    stored = spark.read.parquet(path)
    terms = stored.where("term is not null")

    # One number for each source of each language, however many documents there are.
    groups = {(r["lang"], s["source"]): 0 for r in stored.where("term is null").collect() for s in r["counts"]}
    sums = terms.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    groups.update({(r["lang"], r["source"]): r["n"] for r in sums.collect()})
    kept = {r["lang"]: r["count"] for r in terms.groupBy("lang").count().collect()}
    sources: dict[str, dict[str, int]] = defaultdict(dict)
    for (lang, name), n in groups.items():
        sources[lang][name] = n
    shared = spark.sparkContext.broadcast((dict(sources), kept))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, vocabulary = shared.value
        out: Counter = Counter()
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            counts, alike = batch.column("counts"), batch.column("alike").to_numpy()
            row = np.repeat(np.arange(len(batch)), counts.value_lengths().to_numpy(zero_copy_only=False))
            name, n = (np.array(x.to_pylist(), object if k == 0 else np.int64) for k, x in enumerate(counts.flatten().flatten()))
            for lang in dict.fromkeys(langs):
                own = np.flatnonzero(langs == lang)
                place = np.full(len(batch), -1)
                place[own] = np.arange(len(own))
                columns = {}
                for source, total in sizes[lang].items():
                    column = np.zeros(len(own), np.int64)
                    here = (name == source) & (place[row] >= 0)
                    column[place[row[here]]] = n[here]
                    columns[source] = shares(column, total, vocabulary[lang])
                for a, b, value in compare_columns(columns, alike[own]):
                    out[lang, a, b] += value
        keys = [*zip(*out)] or [[]] * 3
        yield pa.RecordBatch.from_arrays([*(pa.array(k, pa.string()) for k in keys), pa.array(list(out.values()), pa.int64())],
                                         ["lang", "a", "b", "value"])

    # Terms with the same counts everywhere are one row before they are put in order.
    ordered = terms.groupBy("lang", "counts").agg(F.count("*").alias("alike")).sortWithinPartitions("lang", "counts")
    found = ordered.mapInArrow(compare, "lang string, a string, b string, value long")
    # Languages without kept terms have their pairs too.
    names = spark.createDataFrame([(lang, s) for lang, s in groups], "lang string, name string")
    every = names.withColumnRenamed("name", "a").join(names.withColumnRenamed("name", "b"), "lang").where("a < b")
    values = found.unionByName(every.withColumn("value", F.lit(0).cast("long"))).groupBy("lang", "a", "b").agg(
        F.sum("value").alias("value"))
    both = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
                             F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    pairs = values.select("lang", both.alias("x"), "value").select("lang", "x.*", F.lit("pair").alias("part"), "value")

    # A term's share for its language and for the sources that use it, in whole numbers of 38 digits.
    known = spark.createDataFrame(
        [(lang, s, n, sum(sources[lang].values()), kept[lang]) for (lang, s), n in groups.items() if lang in kept],
        "lang string, source string, of_source long, of_lang long, terms long")
    used = terms.withColumn("all", F.aggregate("counts", F.lit(0).cast("long"), lambda s, c: s + c["n"])).select(
        "lang", "term", "all", F.inline("counts")).join(F.broadcast(known), ["lang", "source"])

    def share(count: str, total: str) -> str:
        return f"1 + (cast({SHARE} as decimal(20)) * ({count} + 2)) div ({total} + 2 * terms)"

    judged = used.withColumn("p", F.expr(share("n", "of_source"))).withColumn("q", F.expr(share("all", "of_lang"))).where("p > q")
    best = judged.select("lang", "source", F.col("term").alias("item"), F.lit("term").alias("part"),
                         F.expr("((p - q) * (p - q)) div (p + q)").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("rank", F.row_number().over(order)).select(columns).unionByName(ranked.select(columns))
