"""Hashes of all words of many texts at once, in NumPy."""

from __future__ import annotations

import numpy as np

PIECE_BYTES = 1 << 20
_GAP = np.zeros(256, bool)
_GAP[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUES = np.random.default_rng(2024).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE, _INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)
_powers = {b: np.ones(1, np.uint64) for b in (_BASE, _INVERSE)}


def _power_table(base: int, size: int) -> np.ndarray:
    if len(_powers[base]) < size:
        _powers[base] = np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, base, np.uint64)]), dtype=np.uint64)
    return _powers[base][:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _hash_piece(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word: a polynomial over its bytes, taken from running sums."""
    letters = np.frombuffer(data, np.uint8)
    gap = np.concatenate([[True], _GAP[letters], [True]])
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE_VALUES[letters] * _power_table(_BASE, len(letters)))])
    return starts, mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(letters))[starts])


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of every word of all texts in order, and the index of its text."""
    hashes, owners, at = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
    while at < len(texts):
        end, size = at, 0
        while end < len(texts) and (end == at or size + len(texts[end]) <= PIECE_BYTES):
            size += len(texts[end]) + 1
            end += 1
        begins = np.cumsum([0] + [len(t) + 1 for t in texts[at:end - 1]])
        starts, found = _hash_piece(b"\n".join(texts[at:end]))
        hashes.append(found)
        owners.append(at + np.searchsorted(begins, starts, side="right") - 1)
        at = end
    return np.concatenate(hashes), np.concatenate(owners)


def phrase_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` consecutive words."""
    total = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for i in range(length):
        total = total * np.uint64(_BASE) + words[i:len(words) - length + 1 + i]
    return mix(total)
