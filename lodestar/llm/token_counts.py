"""Word-piece counts of whole texts by a linear longest-match automaton.

The greedy longest-match rule takes the longest vocabulary entry at each place
of a word. A trie of the vocabulary, with a failure link per node and the
number of pieces that following the link completes, counts them in one pass
over the word's bytes: no byte is read twice and no piece is built.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from lodestar.llm.tokens import byte_letters

_KEPT_WORDS = 500_000


def byte_level_pieces(tokenizer: str) -> tuple[set[bytes], set[bytes]]:
    """(pieces that begin a word, pieces that continue one) of a byte-level tokenizer file.

    Entries written with the space mark begin words, the others continue them;
    every single byte does both.
    """
    byte = {c: b for b, c in enumerate(byte_letters())}
    space = byte_letters()[0x20]
    first, later = ({bytes([b]) for b in range(256)} for _ in range(2))
    for token in json.loads(tokenizer)["model"]["vocab"]:
        if all(c in byte for c in token):
            (first if token[0] == space else later).add(bytes(byte[c] for c in token.removeprefix(space)))
    return first - {b""}, later - {b""}


class PieceCounter(dict):
    """Maps a word to its number of pieces; a word that cannot be cut into pieces counts as one.

    Counts of words met before are kept, up to a bound.
    """

    def __init__(self, first: Iterable[bytes], later: Iterable[bytes]) -> None:
        super().__init__()
        # Node 0 begins a word, node 1 continues one. A child is found under node * 256 + byte.
        self._child: dict[int, int] = {}
        whole = [False, False]
        for root, pieces in ((0, first), (1, later)):
            for piece in pieces:
                node = root
                for b in piece:
                    node = self._child.setdefault(node * 256 + b, len(whole))
                    if node == len(whole):
                        whole.append(False)
                whole[node] = True
        below: list[list[tuple[int, int]]] = [[] for _ in whole]
        for key, node in self._child.items():
            below[key >> 8].append((key & 255, node))
        self._fail, self._done = [-1] * len(whole), [0] * len(whole)
        queue = deque([0, 1])
        while queue:
            parent = queue.popleft()
            for b, node in below[parent]:
                queue.append(node)
                if whole[node]:
                    self._fail[node], self._done[node] = 1, 1
                    continue
                link, done = self._fail[parent], self._done[parent]
                while link >= 0 and (to := self._child.get(link * 256 + b)) is None:
                    done += self._done[link]
                    link = self._fail[link]
                if link >= 0:
                    self._fail[node], self._done[node] = to, done

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _KEPT_WORDS:
            self.clear()
        self[word] = n = self._count(word)
        return n

    def _count(self, word: bytes) -> int:
        node, n, child, fail, done = 0, 0, self._child, self._fail, self._done
        for b in word:
            while (to := child.get(node * 256 + b)) is None:
                n += done[node]
                node = fail[node]
                if node < 0:
                    return 1
            node = to
        while node > 1:
            n += done[node]
            node = fail[node]
        return n if node == 1 else 1


def count_pieces(docs: DataFrame, first: set[bytes], later: set[bytes],
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, n_pieces) of every row; words lie between ASCII white space, a null text has none."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = to_arrow_type(source.schema["id"].dataType)
    shared = docs.sparkSession.sparkContext.broadcast(PieceCounter(first, later))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = shared.value
        for batch in batches:
            words, pieces = [], []
            for text in batch.column("text"):
                own = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
                words.append(len(own))
                pieces.append(sum(map(counter.__getitem__, own)))
            yield pa.RecordBatch.from_arrays([batch.column("id").cast(id_type), pa.array(words, pa.int64()), pa.array(pieces, pa.int64())],
                                             ["id", "n_words", "n_pieces"])

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(count, f"id {kind}, n_words long, n_pieces long").withColumnRenamed("id", id_col)
