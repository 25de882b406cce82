"""Passages that occur more than once, found by sorting suffixes in groups.

Every place of a text starts a suffix, and a run of ``length`` words that
occurs twice starts two suffixes that agree on as many words. The suffixes are
never sorted all at once:

* The first ``length`` words of a suffix hold one least short gram. Equal runs
  have equal least grams, so only suffixes with the same one are compared.
* Only grams that occur twice can lead to a repeat; the others, most of the
  text, are dropped by counting them.
* Neighbouring suffixes with one gram travel together, each group as one short
  stretch of words. Equal stretches are counted before anything is gathered.
* A task sorts the suffixes of as many groups as fit a fixed size, and splits
  a larger group by its suffixes' first words. In sorted order, equal runs of
  ``length`` words are neighbours.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from lodestar.llm.words import blocks, gram_hashes, mix, word_hashes

_GRAM = 8
_SUFFIXES_AT_ONCE = 100_000


def _slide(x: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """The best of every ``width`` neighbours."""
    have = 1
    while have < width:
        step = min(have, width - have)
        x = best(x[:-step], x[step:])
        have += step
    return x


def suffix_groups(words: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring suffixes whose first ``length`` words share their least gram.

    Returns each run's gram, first suffix and number of suffixes; of equal
    grams the first counts.
    """
    if len(words) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams = gram_hashes(words, gram)
    width = length - gram + 1
    least = _slide(grams, width, np.minimum)
    # The place of the least gram: the next place, from the suffix on, at which the gram is that small.
    order = np.lexsort((np.arange(len(grams)), grams))
    rank = np.searchsorted(grams[order], least)  # first of that value in the text
    same = order[rank]
    late = same < np.arange(len(least))  # it lies before the suffix: look for the next one of the same value
    for i in np.flatnonzero(late):
        same[i] = i + int(np.argmin(grams[i:i + width]))
    first = np.flatnonzero(np.concatenate([[True], same[1:] != same[:-1]]))
    return least[first], first, np.diff([*first, len(least)])


def repeated_suffixes(codes: list[np.ndarray], counts: np.ndarray, length: int) -> list[np.ndarray]:
    """For each stretch of word codes, which of its suffixes start a run of words found elsewhere too.

    The stretches are complete groups; ``counts`` tells how often each occurs.
    """
    size = np.array([len(c) - length + 1 for c in codes])
    begin = np.cumsum(size) - size
    text = np.concatenate(codes)
    start = np.repeat(np.cumsum([0, *map(len, codes[:-1])]) - begin, size) + np.arange(size.sum())
    found = np.repeat(counts > 1, size)
    parts = -(-len(start) // _SUFFIXES_AT_ONCE)
    part = mix(text[start].astype(np.uint64) + (text[start + 1].astype(np.uint64) << np.uint64(32))) % np.uint64(parts)
    for p in range(parts):
        own = np.flatnonzero(part == p)
        suffixes = np.lib.stride_tricks.sliding_window_view(text, length)[start[own]]
        leaves = np.ascontiguousarray(suffixes).view(f"V{length * 4}").ravel()
        order = np.argsort(leaves, kind="stable")
        deep = leaves[order[1:]] == leaves[order[:-1]]
        found[own[order[1:][deep]]] = True
        found[own[order[:-1][deep]]] = True
    return np.split(found, begin[1:])


def _spans(found: np.ndarray, length: int) -> list[int]:
    """Covered words as start, end, start, end, ..."""
    edge = np.flatnonzero(np.diff(np.concatenate([[False], found, [False]]).astype(np.int8)))
    out: list[int] = []
    for a, b in zip(edge[0::2].tolist(), edge[1::2].tolist()):
        if out and a <= out[-1]:
            out[-1] = b + length - 1
        else:
            out += [a, b + length - 1]
    return out


def remove_repeats(docs: DataFrame, length: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, n_removed, kept): each text without the words of any run of ``length`` that occurs again.

    Every occurrence goes, the first one too, also within one text. ``kept``
    has the other words joined by single spaces. Null and empty texts have no
    words. Rows without an id take no part; ids must be unique.
    """
    source = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind, id_type = source.schema["id"].dataType.simpleString(), to_arrow_type(source.schema["id"].dataType)

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        """Rows of one block of texts: id, words, and the third column if there is one."""
        for batch in batches:
            others = [c.to_pylist() for i, c in enumerate(batch.columns) if i != 1]
            for first, raw in blocks(batch.column("text").to_pylist()):
                words, at = word_hashes(raw)
                yield [(others[0][i], words[a:b], *(c[i] for c in others[1:])) for i, (a, b) in enumerate(zip(at[:-1], at[1:]), first)]

    def list_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in texts(batches):
            grams = [suffix_groups(words, length, _GRAM)[0].view(np.int64) for _, words in rows]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], id_type), pa.array(grams, pa.list_(pa.int64()))], ["id", "grams"])

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in texts(batches):
            out = []
            for key, words, wanted in rows:
                grams, first, n = suffix_groups(words, length, _GRAM)
                for i in np.flatnonzero(np.isin(grams.view(np.int64), np.array(wanted, np.int64))):
                    part = words[first[i]:first[i] + n[i] + length - 1]
                    out.append((key, first[i], grams.view(np.int64)[i], hashlib.blake2b(part.tobytes(), digest_size=16).digest(),
                                (part >> np.uint64(32)).astype("<u4").tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 5, (id_type, pa.int32(), pa.int64(), pa.binary(), pa.binary()))],
                ["id", "first", "gram", "stretch", "codes"])

    def sort_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def solve() -> pa.RecordBatch:
            codes = [np.frombuffer(r[2], "<u4") for r in held]
            found = repeated_suffixes(codes, np.array([r[3] for r in held]), length)
            rows = [(r[1], s) for r, f in zip(held, found) if (s := _spans(f, length))]
            return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.list_(pa.int32()))],
                                              ["stretch", "spans"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= _SUFFIXES_AT_ONCE and row[0] != held[-1][0]:
                    yield solve()
                    held, size = [], 0
                held.append(row)
                size += len(row[2]) // 4 - length + 1
        if held:
            yield solve()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist()):
                words = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
                stays = np.ones(len(words), bool)
                for own in spans or ():
                    for a, b in zip(own[0::2], own[1::2]):
                        stays[a:b] = False
                total.append(len(words))
                removed.append(int(len(words) - stays.sum()))
                kept.append(b" ".join(w for w, s in zip(words, stays) if s).decode("utf-8", "surrogatepass"))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept)],
                                             ["id", "n_words", "n_removed", "kept"])

    grams = source.mapInArrow(list_grams, f"id {kind}, grams array<bigint>").select("id", F.explode("grams").alias("gram"))
    twice = grams.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1")
    wanted = grams.join(twice, "gram", "left_semi").groupBy("id").agg(F.collect_set("gram").alias("grams"))
    found = source.join(wanted, "id").mapInArrow(stretches, f"id {kind}, first int, gram long, stretch binary, codes binary")
    distinct = found.groupBy("gram", "stretch", "codes").agg(F.count("*").alias("n"))
    repeats = distinct.repartition("gram").sortWithinPartitions("gram").mapInArrow(sort_groups, "stretch binary, spans array<int>")
    covered = found.select("id", "first", "stretch").join(repeats, "stretch").groupBy("id").agg(
        F.collect_list(F.transform("spans", lambda x: x + F.col("first"))).alias("spans"))
    return source.join(covered, "id", "left").mapInArrow(
        cut, f"id {kind}, n_words long, n_removed long, kept string").withColumnRenamed("id", id_col)
