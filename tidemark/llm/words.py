"""Words of whole Arrow batches and their hashes, computed with numpy.

A word is a run of bytes without ASCII white space (``[^\\x20\\x09-\\x0D]+``).
Working on the UTF-8 bytes of many documents at once avoids one Python object
per word.  Hashes are polynomials modulo 2**64, mixed afterwards; the same
bytes give the same hash on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD6E8FEB86659FD93
CHUNK = 1 << 18
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Bytes that part words if only letters, or only letters and digits, make them; bytes over 127 are letters.
NOT_LETTERS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
NOT_ALNUM = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}


class Words(NamedTuple):
    """Words of consecutive documents; document d has words first[d] to first[d + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    bounds: np.ndarray

    def documents(self) -> np.ndarray:
        """The document of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    if base not in _tables or len(_tables[base][0]) < n:
        size = max(n, 2 * CHUNK)
        made = []
        for x in (base, pow(base, -1, 1 << 64)):
            table = np.full(size, x, np.uint64)
            table[0] = 1
            made.append(np.cumprod(table, dtype=np.uint64))
        if size > 2 * CHUNK:  # a single huge word: not worth keeping
            return made[0], made[1]
        _tables[base] = (made[0], made[1])
    return _tables[base]


def blocks(texts: pa.Array, size: int = 1 << 21) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Slices of a text column of about ``size`` bytes: rows from and to, bytes, row bounds.

    A missing text has no bytes.  A longer text makes a slice of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, to, data[offsets[row] : offsets[to]], offsets[row : to + 1] - offsets[row]
        row = to


def split(data: np.ndarray, bounds: np.ndarray, lower: bool = False, apart: np.ndarray = SPACE) -> Words:
    """The words of documents that lie one after another in ``data``; ``apart`` tells which bytes part them."""
    if lower:
        data = LOWER[data]
    inside = ~apart[data]
    new = np.zeros(len(data) + 1, bool)
    new[bounds] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | new[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | new[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(data, starts, ends, np.searchsorted(starts, bounds), bounds)


def hashes(words: Words) -> np.ndarray:
    """A hash of each word."""
    return prefix_hashes(words, [None])[0]


def prefix_hashes(words: Words, lengths: list[int | None]) -> np.ndarray:
    """A row for each length: hashes of the first so many bytes of each word, 0 for shorter words.

    ``None`` stands for the whole word.
    """
    out = np.zeros((len(lengths), len(words.starts)), np.uint64)
    at, n = 0, len(words.starts)
    while at < n:
        low = words.starts[at]
        to = max(at + 1, int(np.searchsorted(words.ends, low + CHUNK, "right")))
        size = int(words.ends[to - 1] - low)
        up, down = _powers(BYTE_BASE, size + 1)
        total = np.zeros(size + 1, np.uint64)
        np.cumsum((words.data[low : low + size].astype(np.uint64) + np.uint64(1)) * up[:size], out=total[1:])
        s, e = words.starts[at:to] - low, words.ends[at:to] - low
        from_here, scale = total[s], down[s]
        for row, length in zip(out, lengths, strict=True):
            if length is None:
                row[at:to] = mix((total[e] - from_here) * scale + (e - s).astype(np.uint64))
            else:
                h = mix((total[np.minimum(s + length, e)] - from_here) * scale + np.uint64(length))
                row[at:to] = np.where(e - s >= length, h, np.uint64(0))
        at = to
    return out


def grams(h: np.ndarray, k: int) -> np.ndarray:
    """A hash of every ``k`` consecutive items of ``h``; empty if there are fewer."""
    n = len(h) - k + 1
    out = np.zeros(max(n, 0), np.uint64)
    up, down = _powers(WORD_BASE, CHUNK + k)
    for at in range(0, n, CHUNK):
        part = h[at : min(at + CHUNK, n) + k - 1]
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * up[: len(part)], out=total[1:])
        m = len(part) - k + 1
        out[at : at + m] = mix((total[k:] - total[:-k]) * down[:m])
    return out


def whole(first: np.ndarray, k: int, n: int) -> np.ndarray:
    """Which of the windows of ``k`` words lie in one document, of ``n`` words in all."""
    left = np.repeat(first[1:], np.diff(first)) - np.arange(n)
    return left[: max(n - k + 1, 0)] >= k


def pack(values: np.ndarray) -> bytes:
    """Numbers of 48 bits in six bytes each."""
    return (values >> np.uint64(16)).astype("<u4").tobytes() + (values & np.uint64(0xFFFF)).astype("<u2").tobytes()


def unpack(packed: bytes) -> np.ndarray:
    n = len(packed) // 6
    return np.frombuffer(packed, "<u4", n).astype(np.uint64) << np.uint64(16) | np.frombuffer(packed, "<u2", n, 4 * n)
