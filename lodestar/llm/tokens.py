"""Token ids of whole texts with a tokenizer file of the tokenizers library."""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from lodestar.llm.words import blocks, stretch_hashes

_KEPT_IDS = 1 << 21  # ids of chunks met before that a task keeps, at most

_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
_MARK = np.zeros(256, bool)
_MARK[0x21:0x7F] = True
_MARK &= ~_LETTER
_MARK[ord("0"):ord("9") + 1] = False
_BREAK = np.zeros(256, bool)
_BREAK[[0x20, 0x0A]] = True
# What may follow a break at a word's start: no ASCII control and no first byte of a wider white space.
_VISIBLE = np.ones(256, bool)
_VISIBLE[[*range(0x21), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3]] = False


def tokenizer_json(path: str | None = None) -> str:
    """The content of a tokenizer file, to be sent to the tasks.

    ``path`` defaults to the byte-level BPE file in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_text(encoding="utf-8")


def byte_letters() -> list[str]:
    """The character that byte-level vocabularies write for each byte."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in plain)
    return [chr(b) for _, b in sorted([*((b, b) for b in plain), *((b, 256 + i) for i, b in enumerate(others))])]


class _Chunks:
    """Ids of the chunks of text met lately: sorted hashes, and where in ``ids`` each chunk's ids lie."""

    def __init__(self, content: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self.tokenizer = Tokenizer.from_str(content)
        parts = json.loads(content)
        words = parts["pre_tokenizer"] or {}
        self.splits = (parts["normalizer"] is None and words.get("type") == "ByteLevel" and words.get("use_regex", True)
                       and not words["add_prefix_space"] and all(t["special"] for t in parts["added_tokens"]))
        self.special = [t["content"].encode() for t in parts["added_tokens"]]
        vocabulary = self.tokenizer.get_vocab()
        self.width = np.zeros(max(vocabulary.values()) + 1, np.int64)  # bytes of each token
        self.width[list(vocabulary.values())] = [len(t) for t in vocabulary]
        self.keys, self.counts, self.at = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def whole(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, np.uint32) for x in found]

    def encode(self, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(numbers of ids, ids) of the chunks. Those that begin a word are joined and encoded in one go."""
        if not chunks:
            return np.zeros(0, np.int64), np.zeros(0, np.uint32)
        joins = np.array([len(c) > 1 and _BREAK[c[0]] and _VISIBLE[c[1]] for c in chunks])
        words = [c for c, j in zip(chunks, joins) if j]
        ids = self.whole([b"".join(words).decode(), *(c.decode() for c, j in zip(chunks, joins) if not j)])
        ends = np.searchsorted(np.cumsum(self.width[ids[0]]), np.cumsum([len(w) for w in words])) + 1 if words else []
        counts = np.zeros(len(chunks), np.int64)
        counts[joins] = np.diff(ends, prepend=0)
        counts[~joins] = [len(x) for x in ids[1:]]
        parts = np.zeros(int(counts.sum()), np.uint32)
        joined = np.repeat(joins, counts)
        parts[joined] = ids[0]
        parts[~joined] = np.concatenate([np.zeros(0, np.uint32), *ids[1:]])
        return counts, parts

    def texts(self, raw: list[bytes]) -> list[np.ndarray]:
        """The ids of each text; equal chunks are encoded once.

        A byte-level tokenizer never joins what lies on both sides of a word's
        start, or of a mark that follows a letter, so texts are cut there.
        """
        joined = b"".join(raw)
        if not joined:
            return [np.zeros(0, np.uint32) for _ in raw]
        data = np.frombuffer(joined, np.uint8)
        bounds = np.cumsum([0, *map(len, raw)])
        starts = np.zeros(len(data) + 1, bool)
        starts[:-2] = _BREAK[data[:-1]] & _VISIBLE[data[1:]]
        starts[bounds[1:] - 1] = False  # the next text does not follow
        starts[1:-1] |= _MARK[data[1:]] & _LETTER[data[:-1]]
        starts[bounds] = True
        start = np.flatnonzero(starts)
        start, end = start[:-1], start[1:]
        keys, first, which = np.unique(stretch_hashes(data, start, end), return_index=True, return_inverse=True)
        place = np.searchsorted(self.keys, keys)
        known = place < len(self.keys)
        known[known] = self.keys[place[known]] == keys[known]
        new = np.flatnonzero(~known)
        counts, ids = self.encode([joined[a:b] for a, b in zip(start[first[new]].tolist(), end[first[new]].tolist())])
        n, at = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        n[known], at[known] = self.counts[place[known]], self.at[place[known]]
        n[new], at[new] = counts, len(self.ids) + np.cumsum(counts) - counts
        held = np.concatenate([self.ids, ids])
        out = held[_spans(at[which], n[which])]
        if len(held) <= _KEPT_IDS:
            self.keys, self.counts, self.at = (
                np.insert(old, place[new], own[new]) for old, own in ((self.keys, keys), (self.counts, n), (self.at, at)))
            self.ids = held
        else:  # go on with what this block used, unless that is much itself
            used = slice(None) if n.sum() <= _KEPT_IDS // 2 else slice(0)
            self.keys, self.counts = keys[used], n[used]
            self.ids = held[_spans(at[used], n[used])]
            self.at = np.cumsum(n[used]) - n[used]
        ends = np.concatenate([[0], np.cumsum(n[which])])[np.searchsorted(start, bounds)]
        return [out[a:b] for a, b in zip(ends[:-1], ends[1:])]


def _spans(at: np.ndarray, n: np.ndarray) -> np.ndarray:
    """at[0], at[0] + 1, ... n[0] numbers, then the same from at[1], and so on."""
    return np.repeat(at - (np.cumsum(n) - n), n) + np.arange(int(n.sum()))


@functools.lru_cache(maxsize=1)
def _chunks(content: str) -> _Chunks:
    return _Chunks(content)


def encode(content: str, texts: list[str | None]) -> Iterator[np.ndarray]:
    """The uint32 ids of each text in turn, as the library gives them without adding special tokens; null is empty.

    With a byte-level tokenizer, chunks of text are told apart by 64-bit hashes
    and frequent ones encoded once. Texts that hold a special token, and all
    texts of other tokenizers, are encoded whole.
    """
    chunks = _chunks(content)
    for _, raw in blocks(texts):
        if not chunks.splits:
            yield from chunks.whole([x.decode() for x in raw])
            continue
        special = [any(s in x for s in chunks.special) for x in raw]
        plain = iter(chunks.texts([x for x, s in zip(raw, special) if not s]))
        for x, s in zip(raw, special):
            yield chunks.whole([x.decode()])[0] if s else next(plain)
