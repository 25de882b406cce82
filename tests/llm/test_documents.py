"""Document operators against brute force, exact round trips and held-out labels, on made-up rows."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from lodestar.llm import (
    exact_dedup, language_id, license_scan, license_texts, mixing, neighbours, packing, shingle_join, substring_dedup, token_counts,
    token_files,
)
from lodestar.llm.tokens import encode, tokenizer_json

WORDS = [f"w{i}" for i in range(400)]
LONG = " ".join(WORDS)
# Made-up texts with nulls, empty and very long ones, white space of all kinds, copies and near copies.
TEXTS = {1: None, 2: "", 3: " \t\n", 4: "One  two\nthree", 5: "One two three", 6: LONG, 7: LONG.replace("w200 ", "other "),
         8: LONG + " w0" * 20000, 9: "one two three four five six", 10: "ONE two three four five six", 11: "é ß 1/2 <|endoftext|>",
         12: " ".join(WORDS[100:140]), 13: "a " * 90, 14: LONG, 15: "Released now under the MIT License."}


@pytest.fixture(scope="module")
def docs(spark):
    """The texts, with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, i, None, "x") for i, t in TEXTS.items()],
                                 "doc_id long, text string, id long, n long, token string").repartition(3).checkpoint()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false").checkpoint()


def library_ids(texts):
    """Ids as the tokenizers library itself gives them."""
    found = Tokenizer.from_str(tokenizer_json()).encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [np.array(x.ids, np.uint32) for x in found]


def by_id(df):
    return {r[0]: tuple(r[1:]) for r in df.collect()}


def test_exact_duplicates(docs, empty):
    norm = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in TEXTS.items()}
    want = {i: (min(j for j in norm if norm[j] == t), sum(u == t for u in norm.values())) for i, t in norm.items()}
    assert {k: v[:2] for k, v in by_id(exact_dedup.exact_duplicates(docs)).items()} == want
    # A digest of one character clashes all the time; full texts still tell the documents apart.
    weak = exact_dedup.exact_duplicates(docs, digest=lambda t: F.substring(exact_dedup.sha256(t), 1, 1))
    assert {k: v[:2] for k, v in by_id(weak).items()} == want
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_rows_delivered_again(spark):
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (1, "a  b"), (1, "c"), (2, "a b"), (3, "d"), (4, "c"), (None, "d")],
                                 "doc_id long, text string").checkpoint()
    for digest in (exact_dedup.sha256, lambda t: F.lit("same")):
        found = Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(rows, digest=digest).collect())
        assert found == {(1, 1, 4, True): 1, (1, 1, 4, False): 2, (2, 1, 4, False): 1, (1, 1, 2, True): 1, (4, 1, 2, False): 1,
                         (3, 3, 1, True): 1}
    left = Counter((r.doc_id, " ".join(r.text.split())) for r in corpus_pipeline.drop_exact_copies(spark, rows, "").collect())
    assert left == {(1, "a b"): 1, (1, "c"): 1, (3, "d"): 1, (None, "d"): 1}


def test_similar_documents(docs, empty):
    sets = {}
    for i, t in TEXTS.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                    group[a] = group[b] = min(group[a], group[b])
    assert by_id(shingle_join.similar_documents(docs)) == {i: (len(sets[i]), group[i]) for i in sets}
    assert shingle_join.similar_documents(empty).count() == 0


def test_a_shared_shingle_leaves_one_row_for_many_texts(spark):
    texts = ["one two three four five six"] * 300 + ["seven eight nine ten eleven"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string").coalesce(1)
    low = shingle_join._low_tokens(rows, 5, 80)
    assert low.count() == 2  # the smallest shingle of each of the two sets
    assert [r.own for r in shingle_join._own_tokens(low).collect()] == [1, 1]
    assert shingle_join._low_tokens(rows.where("false"), 5, 80).count() == 0


def test_repeated_passages(docs, empty):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in TEXTS.items()}
    seen = Counter(tuple(w[k:k + 35]) for w in words.values() for k in range(len(w) - 34))
    want = {}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - 34) if seen[tuple(w[k:k + 35])] > 1 for j in range(35)}
        want[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    assert by_id(substring_dedup.remove_repeats(docs)) == want
    assert substring_dedup.remove_repeats(empty).count() == 0


def test_token_files_round_trip(spark, docs, empty, tmp_path):
    content = tokenizer_json()
    token_files.write_tokens(docs, content, str(tmp_path / "a"), end_id=2, block_ids=500)
    start, want = 0, {}
    for i, ids in zip(TEXTS, library_ids(TEXTS.values())):
        want[i] = (start, len(ids) + 1, zlib.crc32(np.append(ids, np.uint32(2)).astype("<u4")))
        start += len(ids) + 1
    assert by_id(token_files.read_tokens(spark, str(tmp_path / "a"))) == want
    token_files.write_tokens(empty, content, str(tmp_path / "b"), end_id=2)
    assert token_files.read_tokens(spark, str(tmp_path / "b")).count() == 0
    numbers = np.array([0, 255, 256, 65535, 65536, 2**24, 2**32 - 1], np.uint32)
    assert (token_files.unpack_numbers(*token_files.pack_numbers(numbers), len(numbers)) == numbers).all()


def test_ids_are_those_of_the_library():
    draw = random.Random(7)
    letters = ["a", "B", "é", "中", "\u3000", "\xa0", "\x85", "\x1c", " ", " ", "\n", "\t", "'s", "'", ".", "!?", "12", "<|endoftext|>",
               "_", "«", "\U0001F600", "\u0301", "the"]
    for _ in range(3):
        texts = ["".join(draw.choices(letters, k=draw.randrange(25))) for _ in range(2000)] + [None, "", "the end " * 3000]
        assert all(a.tolist() == b.tolist() for a, b in zip(encode(tokenizer_json(), texts), library_ids(texts)))


def test_pieces_of_long_texts_begin_with_the_remainder(docs):
    want = {}
    for i, ids in zip(TEXTS, library_ids(TEXTS.values())):
        data = np.append(ids, np.uint32(0)).astype("<u4")
        cuts = sorted({0, *range(len(data), 0, -64)})
        want |= {(i, k): (a, b - a, zlib.crc32(data[a:b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))}
    found = packing.token_pieces(docs, tokenizer_json(), capacity=64).collect()
    assert {(r.id, r.piece): (r.start, r.length, r.ids_crc32) for r in found} == want and len(found) == len(want)


def test_packing_places_every_token_once(docs, empty):
    content = tokenizer_json()
    rows = packing.pack_documents(docs.unionByName(docs), content, capacity=64).collect()
    tokens = sum(len(ids) + 1 for ids in encode(content, list(TEXTS.values())))
    assert sum(r.length for r in rows) == 2 * tokens
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 64 and len(filled) <= -(-2 * tokens // 64) + 2
    assert packing.pack_documents(empty, content).count() == 0


def test_mixing_overlapping_sources(spark, docs, empty):
    rows = spark.range(3000).select(
        F.col("id").alias("doc_id"), (F.col("id") % 17).alias("size"),
        F.expr("case when id % 3 = 0 then array('a') when id % 3 = 1 then array('a', 'b') when id % 7 = 0 then null else array(null) end").alias("s"))
    want = {"a": 9000.0, "b": 6000.0, None: 12000.0}
    got = mixing.mix(rows, F.col("s"), F.col("size"), lambda sizes: want).collect()
    assert len(got) == 3000 and max(r.passes for r in got) <= 3
    assert all(r.passes == 0 for r in got if r.sources is None)
    taken = sum(r.size * r.passes for r in got if r.sources and None not in r.sources)
    assert abs(taken - 15000) <= 40 and abs(sum(r.size * r.passes for r in got if r.sources == [None]) - 12000) <= 40
    assert mixing.mix(empty, F.array("token"), F.lit(1), lambda sizes: {}).count() == 0
    assert mixing.weighted_targets({"a": 10, "b": 90}, {"a": 1, "b": 1}) == {"a": 30.0, "b": 70.0}


def test_languages_on_held_out_rows(spark, docs, empty):
    sounds = {"xx": ["ka", "to", "mi", "ru"], "yy": ["sch", "ein", "ung", "ach"]}  # made-up languages
    rng = np.random.default_rng(5)
    rows = [(i, " ".join("".join(rng.choice(sounds[x], 3)) for _ in range(12)), x) for i in range(200) for x in sounds]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(known.where("doc_id < 100"))
    assert language_id.predict(known.where("doc_id >= 100"), model).where("lang != lang_pred").count() == 0
    odd = {r.doc_id: (r.lang_pred, r.score) for r in language_id.predict(docs, model).collect()}
    assert odd[1] == odd[2] == odd[3] == ("und", 0.0) and len(odd) == len(TEXTS)
    blank = language_id.fit(empty.withColumn("lang", F.lit(None).cast("string")))
    assert {r.lang_pred for r in language_id.predict(docs, blank).collect()} == {"und"}


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.normal(size=24)]) for i in range(400)]
    rows += [(400 + i, rows[0][1]) for i in range(20)]
    rows += [(900, None), (901, [0.0] * 24), (902, [float("nan")] + [1.0] * 23), (903, [None] + [1.0] * 23), (904, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    unit = np.array([np.float32(v) for _, v in rows[:420]], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    got = {}
    for r in neighbours.nearest(table, "vec_id % 10 = 0").collect():
        got.setdefault(r.query_id, {})[r["rank"]] = r.vec_id
    assert [got[0][k] for k in range(1, 6)] == [400, 401, 402, 403, 404]
    hits = 0
    for q, found in got.items():
        score = np.round(unit @ unit[q], 12)
        score[q] = -2
        hits += len(set(np.lexsort((np.arange(420), -score))[:5]) & set(found.values()))
    assert len(got) == 42 and hits >= 0.9 * 5 * 42
    assert neighbours.nearest(table.where("vec_id >= 900 and vec_id < 904"), "true").count() == 0


def test_lone_vectors_find_neighbours_too(spark):
    rng = np.random.default_rng(4)
    tight, lone = rng.normal(size=(8, 24)), rng.normal(size=(10, 24))
    rows = [(i, tight[i % 8].tolist()) for i in range(800)] + [(800 + i, v.tolist()) for i, v in enumerate(lone)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = Counter(r.query_id for r in neighbours.nearest(table, "vec_id >= 790").collect())
    assert found == {i: 5 for i in range(790, 810)}


def test_piece_counts_follow_greedy_matching(docs):
    rng = np.random.default_rng(3)

    def pieces():
        return {bytes(rng.choice(list(b"abc"), rng.integers(1, 5)).tolist()) for _ in range(10)}

    for _ in range(60):
        first, later = pieces(), pieces()
        counter = token_counts.PieceCounter(first, later)
        for _ in range(60):
            word, at, n = bytes(rng.choice(list(b"abc"), rng.integers(1, 9)).tolist()), 0, 0
            while at < len(word):
                end = next((e for e in range(len(word), at, -1) if word[at:e] in (later if at else first)), None)
                if end is None:
                    n = 1
                    break
                at, n = end, n + 1
            assert counter[word] == n
    counts = by_id(token_counts.count_pieces(docs, {b"o"}, {b"n", b"ne"}))
    assert counts[1] == (0, 0) and counts[9] == (6, 7) and len(counts) == len(TEXTS)


def test_license_notices(docs, empty):
    found = license_scan.scan_licenses(docs).collect()
    assert [(r.doc_id, r.license, r.coverage) for r in found] == [(15, "MIT", 1.0)]
    assert TEXTS[15][found[0].start:found[0].end] == "Released now under the MIT License"
    assert license_scan.align("a x b c".split(), "a b y c".split()) == [(0, 0), (2, 1), (3, 3)]
    assert license_scan.scan_licenses(empty).count() == 0


def licenses(text, templates=None):
    """(license, words of the notice) in the order of the text."""
    wanted = [license_scan.parse_template(k, v) for k, all_of in (templates or license_texts.common_templates()).items() for v in all_of]
    found = sorted(license_scan.find_notices(text, wanted, 0.8), key=lambda f: f[1])
    return [(name, text[start:end]) for name, start, end, _ in found]


def test_license_names_are_told_apart():
    names = {"MIT": ["Released under the {MIT} License"], "CC-BY-NC": ["Licensed under {CC BY-NC} 4.0"],
             "CC-BY": ["Licensed under {CC BY} 4.0"], "Apache-2.0": ["Released under the {Apache} License, Version {2}.0"]}
    assert licenses("Released under the BSD License", names) == []
    assert licenses("Licensed under CC BY 4.0", names) == [("CC-BY", "Licensed under CC BY 4.0")]
    assert licenses("Licensed under CC BY-NC 4.0", names) == [("CC-BY-NC", "Licensed under CC BY-NC 4.0")]
    both = licenses("Released under the MIT License or the Apache License, Version 2.0", names)
    assert {name for name, _ in both} == {"MIT", "Apache-2.0"}


def test_common_licenses_are_known():
    notices = {
        "Released under the BSD License": "BSD", "Distributed under the BSD 3-Clause License": "BSD-3-Clause",
        "Licensed under the Mozilla Public License 2.0": "MPL", "licensed under the GNU LGPL": "LGPL",
        "released under the GNU Lesser General Public License, version 2.1": "LGPL", "Released under the ISC license": "ISC",
        "licensed under the GNU Affero General Public License": "AGPL", "Released under the Unlicense": "Unlicense",
        "Licensed under CC BY-SA 4.0": "CC-BY-SA", "Licensed under CC BY-NC-ND 3.0": "CC-BY-NC-ND",
        "licensed under a Creative Commons Attribution-Non-Commercial 4.0 International License": "CC-BY-NC",
        "SPDX-License-Identifier: Apache-2.0": "Apache-2.0", "SPDX-License-Identifier: GPL-2.0-or-later": "GPL",
    }
    for notice, name in notices.items():
        assert [found for found, _ in licenses(f"Some words before. {notice}. And others after.")] == [name], notice
    header = """
    # Licensed under the Apache License, Version 2.0 (the "License");
    # you may not use this file except in compliance with the License.
    # You may obtain a copy of the License at
    #     https://www.apache.org/licenses/LICENSE-2.0
    # Unless required by applicable law or agreed to in writing, software
    # distributed under the License is distributed on an "AS IS" BASIS,
    # WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
    # See the License for the specific language governing permissions and
    # limitations under the License."""
    (name, words), = licenses(header)
    assert name == "Apache-2.0" and words.endswith("limitations under the License")
    # Every wording is found whole, under its own license only.
    for name, wordings in license_texts.common_templates().items():
        for wording in wordings:
            plain = wording.replace("{", "").replace("}", "")
            found = licenses(f"Some words before. {plain} And others after.")
            assert [f for f, _ in found] == [name] and len(found[0][1]) >= len(plain) - 3, (name, wording, found)


def test_notices_without_their_longest_words():
    grant = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
             "files, to deal in the Software without")
    assert licenses(f"Some words before. {grant} end.") == [("MIT", grant)]
    gnu = {"GPL": ["This work is licensed under the {GNU} General Public License, version 3"]}
    notice = "This work is under the GNU Public License, version 3"
    assert licenses(f"Some words before. {notice}.", gnu) == [("GPL", notice)]
