"""Words of whole texts as 64-bit hashes, many texts at a time, in numpy.

A word is a longest run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return. The texts of a block are joined
and hashed together: a running sum over the bytes gives every word its
polynomial hash without a Python step per word. Blocks are bounded by their
bytes (a longer single text is a block of its own), so memory does not follow
the size of an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLOCK_BYTES = 1 << 19

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True

_U64 = (1 << 64) - 1
_STEP = 0x9E3779B97F4A7C15 | 1
_STEP_BACK = pow(_STEP, -1, 1 << 64)
_BYTE = np.random.default_rng(20240229).integers(1, _U64, 256, np.uint64, endpoint=True)
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]

_powers: dict[int, np.ndarray] = {}


def _power_table(step: int, n: int) -> np.ndarray:
    """step ** 0 .. step ** (n - 1) modulo 2 ** 64; kept for blocks of the usual size."""
    have = _powers.get(step)
    if have is None or len(have) < n:
        size = max(n, BLOCK_BYTES + 1)
        have = np.full(size, step, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if size <= 2 * BLOCK_BYTES:
            _powers[step] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def blocks(texts: list[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts in UTF-8 with the position of the first; null is empty."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        raw = b"" if text is None else text.encode("utf-8", "surrogatepass")
        if held and size + len(raw) > BLOCK_BYTES:
            yield first, held
            first, held, size = i, [], 0
        held.append(raw)
        size += len(raw) + 1
    if held:
        yield first, held


def stretch_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """Hash of the bytes of each stretch ``data[start:end]``."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_BYTE_LOWER if lower else _BYTE)[data] * _power_table(_STEP, len(data)), out=total[1:])
    return mix((total[end] - total[start]) * _power_table(_STEP_BACK, len(data))[start])


def word_hashes(raw: list[bytes], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the texts, and where each text's words begin and end.

    The second array has one entry more than there are texts: words of text i
    are ``hashes[at[i]:at[i + 1]]``. ``lower`` treats A-Z as a-z.
    """
    data = np.frombuffer(b"\n".join([*raw, b""]), np.uint8)
    gap = _SEPARATOR[data]
    edge = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    if len(data) and not gap[0]:
        edge = np.concatenate([[0], edge])
    start, end = edge[0::2], edge[1::2]
    hashes = stretch_hashes(data, start, end, lower)
    bounds = np.cumsum([0, *(len(x) + 1 for x in raw)])
    return hashes, np.searchsorted(start, bounds)


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive words, by its first word."""
    count = max(0, len(words) - n + 1)
    out = np.zeros(count, np.uint64)
    for k in range(n):
        out *= np.uint64(0xD6E8FEB86659FD93)
        out += words[k:k + count]
    return mix(out)
