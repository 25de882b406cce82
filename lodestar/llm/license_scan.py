"""License notices in whole texts, found by patience alignment with templates.

A text and a template are anchored on the words that occur exactly once in
both, the longest increasing run of anchors is kept, and the gaps between them
are aligned in the same way. The share of the template's words that find their
place is the coverage, so a notice with words changed, added or left out is
still found. The words that name the license must all be there, and a place
that fits several licenses goes to the one with the most words aligned.

Places to align are those around a few seed words, the rarest in the text of
which every notice with enough coverage holds at least one.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from lodestar.llm.license_texts import common_templates

_WORD = re.compile(r"[^\W_]+")


class Template(NamedTuple):
    license: str
    words: list[str]
    names: frozenset[int]  # places of the words that no notice lacks
    naming: frozenset[str]  # those words
    places: dict[str, list[int]]


def word_places(words: list[str]) -> dict[str, list[int]]:
    places: dict[str, list[int]] = {}
    for i, w in enumerate(words):
        places.setdefault(w, []).append(i)
    return places


def parse_template(license: str, wording: str) -> Template:
    words, names = [], set()
    for k, part in enumerate(re.split("[{}]", wording.lower())):
        found = _WORD.findall(part)
        if k % 2:
            names.update(range(len(words), len(words) + len(found)))
        words += found
    return Template(license, words, frozenset(names), frozenset(words[j] for j in names), word_places(words))


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Pairs (place in text, place in template) of aligned words, rising in both."""
    out, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        here, there = Counter(text[a:b]), Counter(template[c:d])
        place = {w: i for i, w in enumerate(text[a:b], a) if here[w] == 1}
        anchors = [(place[w], j) for j, w in enumerate(template[c:d], c) if there[w] == 1 and w in place]
        if not anchors:
            # Repeated words only: those next to an aligned word find their place by it.
            ends = ((b - 1, d - 1, -1), (a, c, 1)) if c == 0 else ((a, c, 1), (b - 1, d - 1, -1))
            for i, j, step in ends:
                while a < b and c < d and text[i] == template[j]:
                    out.append((i, j))
                    i, j = i + step, j + step
                    a, b, c, d = (i, b, j, d) if step > 0 else (a, i + 1, c, j + 1)
            continue
        # Longest run of anchors that also rises in the text: the least end of each length, and who came before.
        ends, at, before = [], [], {}
        for k, (i, _) in enumerate(anchors):
            n = bisect_left(ends, i)
            ends[n:n + 1], at[n:n + 1] = [i], [k]
            before[k] = at[n - 1] if n else None
        run, k = [], at[-1]
        while k is not None:
            run.append(anchors[k])
            k = before[k]
        run.reverse()
        out += run
        edges = [(a - 1, c - 1), *run, (b, d)]
        gaps += [(i + 1, m, j + 1, n) for (i, j), (m, n) in zip(edges, edges[1:]) if m > i + 1 and n > j + 1]
    return sorted(out)


def seed_words(template: Template, count: dict[str, int], min_coverage: float) -> list[str]:
    """Words of which every notice in the text holds one, with as few places in the text as possible."""
    if not template.naming <= count.keys():
        return []
    # A notice may lack this many words, so it holds one of any words that have more places in the template.
    spare = int((1 - min_coverage) * len(template.words) + 1e-9)
    spare -= sum(len(places) for w, places in template.places.items() if w not in count)
    if spare < 0:
        return []
    rare = []
    for w in sorted(template.places.keys() & count.keys(), key=lambda w: (count[w], w)):
        rare.append(w)
        spare -= len(template.places[w])
        if spare < 0:
            break
    return min([rare, *([w] for w in sorted(template.naming))], key=lambda seeds: sum(count[w] for w in seeds))


def find_notices(text: str, templates: list[Template], min_coverage: float) -> Iterator[tuple[str, int, int, float]]:
    """(license, first character, end character, coverage); no word names the license of two notices."""
    lower = text.lower()
    words = _WORD.findall(lower)
    count, places, found = Counter(words), None, []
    for template in templates:
        seeds = seed_words(template, count, min_coverage)
        if not seeds:
            continue
        places = places or word_places(words)
        size = len(template.words)
        slack = 2 + size // 4
        for start in sorted({i - j for w in seeds for i in places[w] for j in template.places[w]}):
            lo = max(0, start - slack)
            pairs = align(words[lo:max(0, start + size + slack)], template.words)
            if pairs and len(pairs) >= min_coverage * size - 1e-9 and template.names <= {j for _, j in pairs}:
                found.append((-len(pairs), -len(pairs) / size, template.license, [lo + i for i, _ in pairs],
                              [lo + i for i, j in pairs if j in template.names or not template.names]))
    spans = [m.span() for m in _WORD.finditer(lower)] if found else []
    taken: set[int] = set()
    for _, coverage, license, aligned, naming in sorted(found):
        if taken.isdisjoint(naming):
            taken.update(aligned)
            yield license, spans[aligned[0]][0], spans[aligned[-1]][1], -coverage


def scan_licenses(docs: DataFrame, templates: dict[str, list[str]] | None = None, min_coverage: float = 0.8,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per notice: (id, license, start, end, coverage), places counted in characters.

    ``templates`` has the wordings of each license, with the words in braces
    that no notice of it lacks; without it, common licenses are looked for.
    Words are runs of letters and digits, in lower case. Texts that are null,
    empty or without a notice have no row.
    """
    wanted = [parse_template(k, v) for k, all_of in (common_templates() if templates is None else templates).items() for v in all_of]
    wanted = [t for t in wanted if t.words]
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = to_arrow_type(source.schema["id"].dataType)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(key.as_py(), *found) for key, text in zip(batch.column("id"), batch.column("text"))
                    for found in find_notices(text.as_py() or "", wanted, min_coverage)]
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (id_type, pa.string(), pa.int64(), pa.int64(), pa.float64()))],
                ["id", "license", "start", "end", "coverage"])

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(scan, f"id {kind}, license string, start long, end long, coverage double").withColumnRenamed("id", id_col)
