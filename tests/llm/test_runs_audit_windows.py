"""Periodic runs, source divergence and chat windows against brute force and exact round trips, on made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lodestar.llm import chat_windows, periodic_runs, source_audit


def every_run(words, shortest):
    found = []
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            length = i + q - start
            if length >= max(shortest, 2 * q) and not any(
                    words[start:start + length - d] == words[start + d:start + length] for d in range(1, q)):
                found.append((start, length, q))
            i += i == start
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("shortest", [5, 12])
def test_periodic_runs(spark, shortest):
    draw = random.Random(shortest)
    texts = [None, "", " \t\n", "a " * 3000, "a\x0bb\x0ca b a b a b a b a b", "one two three"]
    for _ in range(400):
        words = [str(draw.randrange(draw.choice([1, 2, 3, 30]))) for _ in range(draw.randrange(60))]
        cut, period = draw.randrange(60), draw.randrange(1, 12)
        texts.append("\n ".join([*words[:cut], *(words[cut:cut + period] * 5)]))
    rows = spark.createDataFrame([(i // 2, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, runs int").repartition(3)
    found = Counter((r.doc_id, tuple(map(tuple, r.runs)), r.collapsed) for r in periodic_runs.find_runs(rows, shortest).collect())
    want = Counter()
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [(0, 3000, 1)] if len(words) == 3000 else every_run(words, shortest)
        gone = {k for start, length, q in runs for k in range(start + q, start + length)}
        want[i // 2, tuple(runs), " ".join(w for k, w in enumerate(words) if k not in gone)] += 1
    assert found == want
    assert periodic_runs.find_runs(rows.where("false")).count() == 0


def test_source_divergence(spark):
    draw = random.Random(1)
    rows = [(draw.choice(["en", "de", None]), draw.choice(["web", "Web", "", None, "books"]),
             " ".join(draw.choices(["The", "the", "cat", "Ünd", "x1y", "漢字", "z" * 300, "rare%d" % draw.randrange(99)], k=draw.randrange(30))))
            for _ in range(200)] + [("en", "silent", None), ("fr", "a", "only once"), ("fr", "b", "")]
    terms = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in terms.findall(text or "")]
        docs[lang or ""].update(set(words))
        counts[lang or "", source or ""].update(words)
    want = set()
    for lang in {a for a, _ in counts}:
        kept = [w for w, n in docs[lang].items() if n >= 10]
        sources = sorted(s for a, s in counts if a == lang)

        def shares(names):
            n = {w: sum(counts[lang, s][w] for s in names) for w in kept}
            return {w: 1 + 10**9 * (n[w] + 2) // (sum(n.values()) + 2 * len(kept)) for w in kept}

        of, p = shares(sources), {s: shares([s]) for s in sources}
        for a in sources:
            pairs = sorted((-sum((p[a][w] - p[b][w]) ** 2 // (p[a][w] + p[b][w]) for w in kept), b.encode(), b) for b in sources if b != a)
            typical = sorted((-((p[a][w] - of[w]) ** 2 // (p[a][w] + of[w])), w.encode(), w) for w in kept
                             if counts[lang, a][w] and p[a][w] > of[w])[:3]
            want |= {(lang, a, "pair", b, -v, k) for k, (v, _, b) in enumerate(pairs, 1)}
            want |= {(lang, a, "term", w, -v, k) for k, (v, _, w) in enumerate(typical, 1)}
    frame = spark.createDataFrame(rows, "lang string, source string, text string").withColumn("term", F.lit("x")).repartition(3)
    found = [tuple(r) for r in source_audit.audit_sources(frame, top=3).collect()]
    assert len(found) == len(want) and set(found) == want
    assert source_audit.audit_sources(frame.where("false")).count() == 0


def test_chat_windows_round_trip(spark):
    draw = random.Random(2)
    # Made-up chats of marks that the template uses itself, with missing roles and texts, tied turns and repeated rows.
    marks = ["</turn>\n", "\\", "###", "#", "### user: ", ":", " word", "\n", "é", "</turn", ">", "assistant"]
    rows = [(c, draw.choice([t, t, t, None]) if t else 0, "system" if t == 0 and c % 3 == 0 else draw.choice(["user", "assistant", "a: b", None]),
             draw.choice([None, "", *("".join(draw.choices(marks, k=draw.randrange(60))) for _ in range(8))]))
            for c in range(25) for t in range(draw.choice([1, 3, 40]))]
    rows += rows[:30] + [(None, 0, "user", "no conversation")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("window", F.lit(1)).repartition(3)
    windows = chat_windows.format_conversations(frame, budget=200, history=40).checkpoint()
    turns, learned, repeats = defaultdict(list), defaultdict(str), 0
    for r in chat_windows.read_windows(windows).orderBy("conv_id", "window").collect():
        turns[r.conv_id] += [(t.role, t.text) for t in r.turns]
        learned[r.conv_id] += r.learned
    for conversation in range(25):
        own = sorted((t if t is not None else 10**9, r or "", x or "") for c, t, r, x in rows if c == conversation)
        assert sorted(turns[conversation]) == sorted((r, x) for _, r, x in own)
        assert [r for r, _ in turns[conversation]] == [r for _, r, _ in own]
        assert Counter(learned[conversation]) == Counter("".join(x for _, r, x in own if r == "assistant"))
    assert set(turns) == set(range(25))
    for r in windows.collect():
        repeats += r.n_repeated
        assert r.text.count(chat_windows.END) > r.n_repeated  # every window has something new
        written = r.text.split(chat_windows.END)[:-1]
        if r.window > 1 and r.conv_id % 3 == 0 and r.n_repeated:
            assert written[0].startswith("### system: ")
    assert repeats > 0
    assert chat_windows.format_conversations(frame.where("false")).count() == 0
