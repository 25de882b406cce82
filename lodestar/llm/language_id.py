"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased, everything but letters becomes a word boundary, and the
letter runs of one to three characters are hashed into a fixed number of
buckets. Spark sums the bucket counts of each language over all labelled
documents; the matrix of log-probabilities (languages x buckets, whatever the
corpus size) is broadcast, and numpy scores whole blocks of texts at once from
the buckets that occur in them.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
BUCKET_BITS = 16
_SKIP = 1 << BUCKET_BITS  # bucket of positions that start no n-gram
_BLOCK_CHARS = 1 << 19
_LAST_LETTER = 0x40000  # no letters are assigned in later planes


@functools.cache
def _letters() -> np.ndarray:
    """Lower-case code of each letter, 0 for every other character."""
    table = np.zeros(0x110000, np.uint32)
    for c in range(_LAST_LETTER):
        if (ch := chr(c)).isalpha():
            table[c] = ord(ch.lower()[0])
    return table


def _blocks(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, its letters with boundaries around each text, where each text starts)."""
    first, held, size = 0, [], 0
    for i, text in enumerate([*texts, None]):
        text = text or ""
        if held and (i == len(texts) or size + len(text) > _BLOCK_CHARS):
            codes = np.frombuffer("".join(f"\n{x}\n" for x in held).encode("utf-32-le", "surrogatepass"), np.uint32)
            yield first, _letters()[codes], np.cumsum([0, *(len(x) + 2 for x in held[:-1])])
            first, held, size = i, [], 0
        held.append(text)
        size += len(text) + 2


def _buckets(c: np.ndarray) -> Iterator[np.ndarray]:
    """For one, two and three letters: the bucket of the n-gram at each position."""
    one = np.concatenate([c, np.zeros(2, np.uint32)])
    a, b, d = one[:-2], one[1:-1], one[2:]
    shift = np.uint32(32 - BUCKET_BITS)

    def spread(x: np.ndarray) -> np.ndarray:
        x = (x ^ (x >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        return ((x ^ (x >> np.uint32(12))) * np.uint32(0x297A2D39)) >> shift

    pair = a * np.uint32(0x9E3779B1) + b * np.uint32(0x85EBCA77)
    yield np.where(a > 0, spread(a + np.uint32(0x51ED270B)), _SKIP)
    yield np.where((a > 0) | (b > 0), spread(pair), _SKIP)
    yield np.where(b > 0, spread(pair * np.uint32(5) + d * np.uint32(0xC2B2AE3D) + np.uint32(1)), _SKIP)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_prior: np.ndarray  # by language
    log_prob: np.ndarray  # languages x (buckets and one that counts for nothing)

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        names, scores = [], []
        for _, letters, starts in _blocks(texts):
            known = np.maximum.reduceat(letters, starts) > 0
            total = np.tile(self.log_prior[:, None], len(starts))
            for bucket in _buckets(letters):
                for k, table in enumerate(self.log_prob):
                    total[k] += np.add.reduceat(table[bucket], starts)
            if len(self.languages):
                best = total.argmax(0)
                share = 1 / np.exp(total - total.max(0)).sum(0)
            for i, has_letters in enumerate(known):
                sure = has_letters and len(self.languages) > 0
                names.append(self.languages[best[i]] if sure else UNDETERMINED)
                scores.append(float(share[i]) if sure else 0.0)
        return names, scores


def fit(docs: DataFrame, text: str = "text", label: str = "lang", smoothing: float = 0.5) -> LanguageModel:
    """Learn from every row with a label; null and empty texts only count in the prior.

    The driver receives one number per language and bucket. Without labelled
    rows the model knows no language and answers ``und``.
    """
    labelled = docs.where(F.col(label).isNotNull()).select(F.col(text).alias("text"), F.col(label).alias("label"))
    prior = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    languages = sorted(prior)
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros((0, _SKIP + 1)))
    number = {name: i for i, name in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(number) * (_SKIP + 1), np.int64)
        for batch in batches:
            labels = np.array([number[x] for x in batch.column("label").to_pylist()], np.int64)
            for first, letters, starts in _blocks(batch.column("text").to_pylist()):
                own = np.repeat(labels[first:first + len(starts)] * (_SKIP + 1), np.diff([*starts, len(letters)]))
                for bucket in _buckets(letters):
                    seen += np.bincount(own + bucket, minlength=len(seen))
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[at])], ["at", "n"])

    counts = np.zeros(len(languages) * (_SKIP + 1))
    sums = labelled.mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
    counts[sums["at"].to_numpy(np.int64)] = sums["n"].to_numpy()
    counts = counts.reshape(len(languages), -1)[:, :_SKIP] + smoothing
    log_prob = np.log(counts / counts.sum(1, keepdims=True))
    weight = np.array([prior[x] for x in languages], float)
    return LanguageModel(languages, np.log(weight / weight.sum()), np.pad(log_prob, ((0, 0), (0, 1))))


def predict(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` without its text, with ``lang_pred`` and ``score`` (0 to 1, the posterior).

    A text that is null or has no letter gets ``und`` and 0. Columns of these
    two names in the input are replaced.
    """
    kept = docs.select(*[c for c in docs.columns if c not in (text, "lang_pred", "score")], F.col(text).alias("__text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = shared.value.predict(batch.column(batch.num_columns - 1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=[*batch.schema.names[:-1], "lang_pred", "score"])

    schema = kept.drop("__text").schema.add("lang_pred", "string").add("score", "double")
    return kept.mapInArrow(score, schema)
