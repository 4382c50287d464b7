"""Words of many texts at once, found and hashed as numpy arrays over their UTF-8 bytes.

Arrow hands a task its texts end to end in one buffer. Cutting that buffer into
words with array operations costs a few nanoseconds a byte and makes no Python
object per word, so whole texts can be read in full on every pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at a time; a longer text is handled alone, whole.
PIECE_BYTES = 1 << 19

_BYTES = np.arange(256)
#: Everything but the space and the controls tab to carriage return.
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: ASCII letters and digits, and every byte of a character beyond ASCII.
ALPHANUMERIC = ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES | 0x20) >= 0x61) & ((_BYTES | 0x20) <= 0x7A) | (_BYTES >= 0x80)
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES | 0x20, _BYTES).astype(np.uint8)

_R = np.uint64(0x9E3779B97F4A7C15)
_R_INVERSE = np.uint64(pow(int(_R), -1, 1 << 64))


class Words(NamedTuple):
    """Words in text order: byte range, index of the text, and a 64-bit hash."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x2545F4914F6CDD1D))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _R), np.full(n, _R_INVERSE)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def prefix_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(p, down): the hash of bytes [i, j) is ``(p[j] - p[i]) * down[i]``, whatever i is."""
    size = max(PIECE_BYTES, 1 << int(len(data)).bit_length()) + 1
    up, down = _powers(size)
    p = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * up[: len(data)], out=p[1:])
    return p, down


def pieces(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in runs of at most ``limit`` bytes of text (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, first = np.cumsum(sizes, dtype=np.int64), 0
        while first < len(ends):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(first, last - first)
            first = last


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each begins, with the end of the last. Null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def find_words(data: np.ndarray, at: np.ndarray, member: np.ndarray, lower: bool = True) -> Words:
    """Maximal runs of ``member`` bytes; a word never crosses from one text to the next."""
    if lower:
        data = LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = member[data]
    here, before, after = inside[1:-1], inside[:-2].copy(), inside[2:].copy()
    cuts = at[:-1][at[:-1] < len(data)]
    before[cuts] = False
    after[cuts[cuts > 0] - 1] = False
    start, end = np.flatnonzero(here & ~before), np.flatnonzero(here & ~after) + 1
    counts = np.diff(np.searchsorted(start, at))
    p, down = prefix_hashes(data)
    return Words(start, end, np.repeat(np.arange(len(at) - 1), counts), mix((p[end] - p[start]) * down[start] + (end - start).astype(np.uint64)))


def word_hashes(rows: pa.RecordBatch, member: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every word of ``rows``, which may hold more text than is cut at a time."""
    found, first = [], 0
    for part in pieces([rows]):
        words = find_words(*utf8(part.column("text")), member)
        found.append((words.text + first, words.hash))
        first += part.num_rows
    return np.concatenate([t for t, _ in found]), np.concatenate([h for _, h in found])


def windows(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(first word, hash) of each run of ``n`` words that lies inside one text."""
    if len(words.start) < n:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    size = len(words.start) - n + 1
    h = np.zeros(size, np.uint64)
    for k in range(n):
        h = h * _R + words.hash[k : k + size]
    first = np.flatnonzero(words.text[:size] == words.text[n - 1 :])
    return first, mix(h[first])
