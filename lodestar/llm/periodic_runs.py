"""Stretches of a text that repeat themselves: runs of words with a short period.

A run is a stretch whose words equal those a period earlier, at least twice the
period long, that no neighbouring word extends. All runs of a text come from
its repeated word sequences: suffixes are sorted by prefix doubling, and those
that share a beginning are united by decreasing length of what they share, as
Kruskal's algorithm unites the edges of a tree. Each class keeps its positions
in order. Two positions that become neighbours in a class, no further apart
than the words they share, lie in a run whose period is their distance and
which ends where the shared words of the later one end; the earliest such
position is its start.

Texts that repeat no sequence of half the shortest run are told by a checksum
and skipped. Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.words import blocks, gram_hashes, mix, word_hashes

RUNS = "array<struct<start: long, length: long, period: long>>"
_RUN = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def repeating_texts(words: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """Numbers of the texts that hold some sequence of ``n`` words twice."""
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))
    grams = gram_hashes(words, n)
    inside = np.flatnonzero(text[:len(grams)] == text[n - 1:])
    keys = mix(grams[inside] + text[inside].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    twice = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
    return np.unique(text[inside[order[twice]]])


def shared_beginnings(words: np.ndarray, text: np.ndarray, at_least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(i, j, shared): neighbours among the sorted suffixes with ``at_least`` words in common.

    ``text`` numbers the text of each word, ascending; a suffix ends with its text.
    """
    n = len(words)
    end = np.searchsorted(text, text, "right")
    order = np.lexsort((words, text))
    fresh = np.ones(n, bool)
    fresh[1:] = (words[order[1:]] != words[order[:-1]]) | (text[order[1:]] != text[order[:-1]])
    rank = np.empty(n, np.int32)
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    levels, size = [], 1  # levels[k]: equal where 2 ** k words are
    while True:
        levels.append(rank)
        # Only suffixes that still tie are sorted again, by the class of what follows.
        tied = np.flatnonzero(np.bincount(rank, minlength=n)[rank] > 1)
        if not len(tied):
            break
        after = tied + size
        follows = np.where(after < end[tied], rank[np.minimum(after, n - 1)], -1)
        sort = np.lexsort((follows, rank[tied]))
        tied, follows = tied[sort], follows[sort]
        old = rank[tied]
        place = np.arange(len(tied))
        opens = np.ones(len(tied), bool)
        opens[1:] = old[1:] != old[:-1]
        splits = opens.copy()
        splits[1:] |= follows[1:] != follows[:-1]
        rank = rank.copy()
        rank[tied] = old + np.maximum.accumulate(np.where(splits, place, 0)) - np.maximum.accumulate(np.where(opens, place, 0))
        size *= 2
    suffixes = np.argsort(rank)
    i, j = suffixes[:-1], suffixes[1:]
    sure = (at_least.bit_length() - 1) if at_least > 0 else 0
    near = levels[min(sure, len(levels) - 1)]
    likely = near[i] == near[j]
    i, j = i[likely], j[likely]
    shared = np.zeros(len(i), np.int64)
    for k in reversed(range(len(levels))):
        a, b = i + shared, j + shared
        same = (a < end[i]) & (b < end[j])
        same &= levels[k][np.minimum(a, n - 1)] == levels[k][np.minimum(b, n - 1)]
        shared += same << k
    enough = shared >= at_least
    return i[enough], j[enough], shared[enough]


def runs_from_beginnings(i: np.ndarray, j: np.ndarray, shared: np.ndarray) -> dict[tuple[int, int], int]:
    """{(end, period): start} of the runs, uniting suffix classes by decreasing shared length."""
    order = np.argsort(-shared, kind="stable")
    root: dict[int, int] = {}
    members: dict[int, list[int]] = {}
    found: dict[tuple[int, int], int] = {}

    def top(x: int) -> int:
        while (up := root.setdefault(x, x)) != x:
            root[x] = x = root[up]
        return x

    def seed(first: int, second: int, length: int) -> None:
        if second - first <= length:
            key = (second + length, second - first)
            if found.get(key, first) >= first:
                found[key] = first

    for a, b, length in zip(i[order].tolist(), j[order].tolist(), shared[order].tolist()):
        a, b = top(a), top(b)
        large, small = members.pop(a, None) or [a], members.pop(b, None) or [b]
        if len(large) < len(small):
            a, b, large, small = b, a, small, large
        before = -1
        for nth, x in enumerate(small):  # neighbours are told before the classes mix
            after = small[nth + 1] if nth + 1 < len(small) else None
            k = bisect(large, x)
            if k and large[k - 1] > before:
                seed(large[k - 1], x, length)
            if k < len(large) and (after is None or large[k] < after):
                seed(x, large[k], length)
            before = x
        if len(small) < 8:
            for x in small:
                insort(large, x)
        else:
            large = sorted(large + small)
        root[b] = a
        members[a] = large
    return found


def text_runs(words: np.ndarray, at: np.ndarray, shortest: int) -> dict[int, list[tuple[int, int, int]]]:
    """{text: [(start, length, period)]} in order of start and period, for texts with runs."""
    half = (shortest + 1) // 2
    some = repeating_texts(words, at, half)
    if not len(some):
        return {}
    sizes = at[some + 1] - at[some]
    begins = np.cumsum([0, *sizes[:-1]])
    text = np.repeat(np.arange(len(some)), sizes)
    place = np.arange(len(text)) - begins[text] + at[some][text]
    out: dict[int, list[tuple[int, int, int]]] = {}
    for (end, period), start in runs_from_beginnings(*shared_beginnings(words[place], text, half)).items():
        if end - start >= shortest:
            of = text[start]
            out.setdefault(int(some[of]), []).append((start - int(begins[of]), end - start, period))
    return {number: sorted(runs, key=lambda r: (r[0], r[2])) for number, runs in out.items()}


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that any run covers after its first period."""
    depth = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        depth[start + period] += 1
        depth[start + length] -= 1
    return [words[k] for k in np.flatnonzero(np.cumsum(depth[:-1]) == 0).tolist()]


def find_runs(docs: DataFrame, shortest: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, runs, collapsed) of every row: its runs of ``shortest`` words or more, and the text without their repetitions.

    Words are what lies between spaces, tabs and line ends; runs count them from
    0. ``collapsed`` joins the words kept by one space. A null, empty or blank
    text has no runs and an empty ``collapsed``; rows that repeat an id are each
    answered. Every text is looked at alone, so no row is shuffled. Memory
    follows the largest text, at some 100 bytes a word that lies in a repeating one.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, raw in blocks(batch.column(1).to_pylist()):
                runs = text_runs(*word_hashes(raw), shortest)
                kept = [x.split() for x in raw]
                for number, own in runs.items():
                    kept[number] = collapse(kept[number], own)
                listed = [[dict(zip(("start", "length", "period"), r)) for r in runs.get(k, ())] for k in range(len(raw))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(raw)), pa.array(listed, _RUN),
                     pa.array([b" ".join(k) for k in kept], pa.binary()).cast(pa.string())], ["id", "runs", "collapsed"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(scan, f"id {kind}, runs {RUNS}, collapsed string").withColumnRenamed("id", id_col)
