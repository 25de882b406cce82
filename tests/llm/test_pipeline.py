"""The corpus pipeline on a small made-up corpus: every stage on what the one before it kept."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline as pipeline


def test_stages_and_whole_run(spark, tmp_path):
    draw = random.Random(4)
    sounds = {"xx": ["ka", "to", "mi", "ru"], "yy": ["sch", "ein", "ung", "ach"]}  # made-up languages

    def text(lang, n=60):
        return " ".join("".join(draw.choices(sounds[lang], k=4)) for _ in range(n))

    rows = [(i, text(lang), lang, "web" if i % 3 else "books", 0) for i, lang in enumerate(["xx", "yy"] * 30)]
    first = rows[0][1]
    rows += [(100, f" {first.replace(' ', '  ', 3)}".lstrip(), "xx", "web", 0), (101, first + " tomi", "xx", None, 0),
             (102, "12 34 !?", "xx", "web", 0), (103, None, None, None, 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet"))
    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for _, stage in pipeline.STAGES[:-1]:
        done = stage(spark, docs, str(tmp_path)).checkpoint()
        assert done.columns == docs.columns
        kept.append(Counter(r.doc_id for r in done.collect()))
        docs = done
    everything = set(range(60))
    assert set(kept[0]) == everything | {100, 101}  # no letters, no language
    assert set(kept[1]) == everything | {101}  # white space aside, 100 repeats 0
    assert set(kept[2]) == everything  # one word more is a near copy
    assert set(kept[3]) <= everything and max(kept[3].values()) <= 3
    packed = pipeline.run(spark, str(tmp_path)).collect()
    assert Counter(r.doc_id for r in packed if r.piece == 0) == kept[3]
    filled = Counter()
    for r in packed:
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 2048


def test_texts_reach_python_in_small_batches(spark, tmp_path):
    spark.range(2500).selectExpr("id as doc_id", "'a text' as text").coalesce(1).write.parquet(str(tmp_path / "documents.parquet"))

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.num_rows]})

    found = [r.n for r in pipeline.documents(spark, str(tmp_path)).mapInArrow(sizes, "n long").collect()]
    assert sum(found) == 2500 and max(found) <= 1000


@pytest.mark.parametrize("stage", [pipeline.keep_known_languages, pipeline.drop_near_copies, pipeline.pack_sequences])
def test_each_stage_alone_sends_small_batches(spark, stage):
    docs = spark.createDataFrame([(1, "ein text", "xx")], "doc_id long, text string, lang string")
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    stage(spark, docs, "")
    assert int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) <= 1000
