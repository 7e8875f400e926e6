"""Counting quotient filters of word-id phrases: exact counts in sorted, compact shards.

The ids of a phrase are packed into one key of one or more 64-bit lanes and the key is permuted by
a function that can be inverted. Its first bits, the quotient, are then even over all keys and say
where a counter lies; only the remainder is stored. Nothing is lost, so counts are exact and the
phrase can be read back from its counter.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from signalgrid.llm.text_hashes import mix

ONE = np.uint64(1)
ODD = 0x9E3779B97F4A7C15
# Quotients within one stored part of a filter.
PART_BITS = 8
ROUNDS = 2


class Layout(NamedTuple):
    """How phrases of ``words`` ids are packed: ``bits`` of each id, up to ``per_lane`` ids in a lane."""

    words: int
    bits: int
    per_lane: int

    @property
    def widths(self) -> list[int]:
        """Bits of every lane."""
        return [self.bits * min(self.per_lane, self.words - at) for at in range(0, self.words, self.per_lane)]


def layout(largest_id: int, words: int) -> Layout:
    """The layout for phrases of ``words`` ids, none above ``largest_id``."""
    bits = max(-(-40 // words), int(largest_id).bit_length())
    lanes = -(-words // (64 // bits))
    return Layout(words, bits, -(-words // lanes))


def pack(ids: list[np.ndarray], shape: Layout) -> np.ndarray:
    """(phrases, lanes) keys from the first, second, ... id of every phrase."""
    keys = np.zeros((len(ids[0]), len(shape.widths)), dtype=np.uint64)
    for i, part in enumerate(ids):
        lane, place = divmod(i, shape.per_lane)
        keys[:, lane] |= part.astype(np.uint64) << np.uint64(place * shape.bits)
    return keys


def unpack(keys: np.ndarray, shape: Layout) -> np.ndarray:
    """(phrases, words) ids."""
    mask = (ONE << np.uint64(shape.bits)) - ONE
    places = [divmod(i, shape.per_lane) for i in range(shape.words)]
    return np.stack([keys[:, lane] >> np.uint64(place * shape.bits) & mask for lane, place in places], axis=1).astype(np.int64)


def permute(keys: np.ndarray, shape: Layout, back: bool = False) -> np.ndarray:
    """Spreads keys evenly over all values of their lanes, or takes that ``back``.

    Each step adds a hash of the neighbouring lane, then multiplies by an odd number and folds the
    upper half onto the lower; every one of these can be undone.
    """
    keys, lanes = keys.copy(), len(shape.widths)
    odd = pow(ODD, -1, 1 << 64) if back else ODD
    steps = [(turn, lane) for turn in range(ROUNDS) for lane in range(lanes)]
    for turn, lane in reversed(steps) if back else steps:
        width = shape.widths[lane]
        half, mask = np.uint64((width + 1) // 2), np.uint64((1 << width) - 1)
        factor = np.uint64(odd & int(mask))
        x = keys[:, lane]
        other = mix(keys[:, lane - 1] + np.uint64(turn + 1)) if lanes > 1 else np.uint64(turn + 1)
        if back:
            x = (x ^ (x >> half)) * factor & mask
            keys[:, lane] = (x - other) & mask
        else:
            x = (x + other) * factor & mask
            keys[:, lane] = x ^ (x >> half)
    return keys


def count_keys(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with the sum of their counts (1 each by default)."""
    order = np.lexsort(keys.T[::-1])
    keys = keys[order]
    first = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1))) if len(keys) else np.zeros(0, np.int64)
    if counts is None:
        return keys[first], np.diff(np.append(first, len(keys))).astype(np.uint64)
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


def _narrow(values: np.ndarray, bits: int) -> bytes:
    """The values in as few whole bytes each as ``bits`` need."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : -(-bits // 8)].tobytes()


def _wide(data: bytes, bits: int) -> np.ndarray:
    size = -(-bits // 8)
    out = np.zeros((len(data) // size, 8), dtype=np.uint8)
    out[:, :size] = np.frombuffer(data, dtype=np.uint8).reshape(-1, size)
    return out.view("<u8").ravel().astype(np.uint64)


def encode(keys: np.ndarray, counts: np.ndarray, shape: Layout, part_bits: int) -> list[tuple[int, bytes, bytes, bytes, int]]:
    """A sorted filter in 2 ** ``part_bits`` parts: (part, keys of each quotient, remainders, counts, bits of a count).

    Parts without keys are left out.
    """
    rest_bits = shape.widths[0] - part_bits - PART_BITS
    quotient = (keys[:, 0] >> np.uint64(rest_bits)).astype(np.int64)
    ends = np.searchsorted(quotient, np.arange(0, (1 << part_bits) + 1) << PART_BITS)
    rest = keys[:, 0] & np.uint64((1 << rest_bits) - 1)
    parts = []
    for part in np.flatnonzero(np.diff(ends)):
        here = slice(ends[part], ends[part + 1])
        filled = np.bincount(quotient[here] - (part << PART_BITS), minlength=1 << PART_BITS).astype("<u4")
        lanes = [_narrow(rest[here], rest_bits), *[_narrow(keys[here, lane], width) for lane, width in enumerate(shape.widths[1:], 1)]]
        bits = int(counts[here].max()).bit_length()
        parts.append((int(part), filled.tobytes(), b"".join(lanes), _narrow(counts[here], bits), bits))
    return parts


def decode(part: int, filled: bytes, remainders: bytes, counts: bytes, bits: int, shape: Layout, part_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys and counts of one part."""
    rest_bits = shape.widths[0] - part_bits - PART_BITS
    in_quotient = np.frombuffer(filled, dtype="<u4")
    quotient = np.repeat(np.arange(len(in_quotient), dtype=np.uint64) + np.uint64(part << PART_BITS), in_quotient)
    keys = np.empty((len(quotient), len(shape.widths)), dtype=np.uint64)
    at = 0
    for lane, width in enumerate([rest_bits, *shape.widths[1:]]):
        size = -(-width // 8) * len(quotient)
        keys[:, lane] = _wide(remainders[at : at + size], width)
        at += size
    keys[:, 0] |= quotient << np.uint64(rest_bits)
    return keys, _wide(counts, bits)
