"""Hashes of the words and word shingles of whole Arrow text columns, computed with numpy.

Words are runs of bytes above the space character, after lower-casing. All functions take
whole columns and cut them into slices of bounded size, so memory does not follow the length
of a batch, and no text is looked at word by word in Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
BASE = np.uint64(0x9E3779B97F4A7C15)
SHINGLE_BASE = np.uint64(0xD6E8FEB86659FD93)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(29)
    return h


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * BASE)


class _Powers:
    """Powers of BASE and of its inverse modulo 2**64, grown to the longest slice seen."""

    up = down = np.ones(1, dtype=np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, SLICE_BYTES + 1)
            inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
            for name, factor in (("up", BASE), ("down", inverse)):
                row = np.full(size, factor, dtype=np.uint64)
                row[0] = 1
                setattr(cls, name, np.cumprod(row, dtype=np.uint64))
        return cls.up, cls.down


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offset of each text in them; null counts as empty."""
    texts = pc.fill_null(texts, "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """The column in runs of whole texts of about ``size`` bytes, each with its first row."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(lengths, dtype=np.int64) // size
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    for first, end in zip(starts, [*starts[1:], len(texts)]):
        yield int(first), texts.slice(first, end - first)


def word_hashes(texts: pa.Array, stems: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word, offset of each text's first word) of one slice.

    With ``stems``, each word is followed by the hashes of its first so many bytes.
    """
    data, offsets = utf8_bytes(pc.utf8_lower(texts))
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = data > 32
    edge = np.ones(len(data) + 1, dtype=bool)
    edge[1:-1] = ~inside[:-1]
    edge[offsets] = True
    starts = np.flatnonzero(inside & edge[:-1])
    edge[1:-1] = ~inside[1:]
    edge[offsets] = True
    ends = np.flatnonzero(inside & edge[1:]) + 1
    up, down = _Powers.of(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_CODES[data] * up[: len(data)], out=sums[1:])
    words = [mix((sums[ends] - sums[starts]) * down[starts])]
    for length in stems:
        cut = np.minimum(starts + length, ends)
        words.append(mix((sums[cut] - sums[starts]) * down[starts] + np.uint64(length)))
    return np.stack(words, axis=1).ravel(), np.searchsorted(starts, offsets) * len(words)


def shingle_hashes(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every run of ``words`` words, offset of each text's first one) of one slice.

    A text of fewer words has one shingle, made of all of them; a text without words has none.
    """
    hashes, first = word_hashes(texts)
    n = np.diff(first)
    count = np.where(n > 0, np.maximum(n - words + 1, 1), 0)
    offsets = np.concatenate([[0], np.cumsum(count)])
    at = np.arange(offsets[-1]) + np.repeat(first[:-1] - offsets[:-1], count)
    last = np.repeat(first[1:], count)
    out = np.zeros(len(at), dtype=np.uint64)
    for k in range(words):
        there = at + k < last
        word = hashes[np.minimum(at + k, len(hashes) - 1)] if len(at) else out
        out = out * SHINGLE_BASE + np.where(there, word, np.uint64(0))
    return mix(out), offsets
