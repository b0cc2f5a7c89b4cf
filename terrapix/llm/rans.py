"""Range asymmetric numeral system over token ids, with interleaved states.

Symbol i of a block belongs to state ``i % lanes``, so one NumPy step codes a
whole row of symbols.  All blocks share one static frequency table.  Every few
rows the states are stored as a checkpoint with a checksum of the ids up to
the next one; decoding can begin at any checkpoint.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

LOWEST = np.uint64(1 << 32)
WORD = np.uint64(32)
LANES = 512
ROWS_PER_CHECKPOINT = 256
MIN_SCALE_BITS = 20


@dataclass
class FrequencyTable:
    """Symbol frequencies that add up to ``2 ** bits``."""

    bits: int
    frequency: np.ndarray
    first: np.ndarray

    @staticmethod
    def from_counts(counts: np.ndarray) -> "FrequencyTable":
        """Scale counts so that every symbol that occurs keeps a frequency of at least one."""
        counts = np.asarray(counts, np.uint64)
        present = counts > 0
        bits = max(MIN_SCALE_BITS, int(present.sum()).bit_length() + 2)
        total, room = float(counts.sum()), (1 << bits) - int(present.sum())
        frequency = np.where(present, 1 + np.floor(counts * (room / max(total, 1.0)) * (1 - 1e-12)), 0).astype(np.uint64)
        if present.any():
            frequency[int(counts.argmax())] += np.uint64((1 << bits) - int(frequency.sum()))
        return FrequencyTable(bits, frequency, np.cumsum(frequency) - frequency)

    @property
    def symbols(self) -> np.ndarray:
        """The symbol of each of the ``2 ** bits`` slots."""
        return np.repeat(np.arange(len(self.frequency), dtype=np.uint32), self.frequency.astype(np.int64))


@dataclass
class CodedBlock:
    """Coded ids: per checkpoint the word offset, checksum and states; then the words of all rows."""

    n_ids: int
    offsets: np.ndarray
    checksums: np.ndarray
    states: np.ndarray
    words: np.ndarray


def encode_block(ids: np.ndarray, table: FrequencyTable, lanes: int = LANES,
                 rows_per_checkpoint: int = ROWS_PER_CHECKPOINT) -> CodedBlock:
    """Code the ids from the last row to the first, as the decoder will read them forwards."""
    rows = -(-len(ids) // lanes)
    states = np.full(lanes, LOWEST, np.uint64)
    bits, limit = np.uint64(table.bits), np.uint64(64 - table.bits)
    frequency, first = table.frequency[ids], table.first[ids]
    chunks, saved, written, n_words = [], [], [], 0
    for row in range(rows - 1, -1, -1):
        part = slice(row * lanes, min((row + 1) * lanes, len(ids)))
        f = frequency[part]
        x = states[:len(f)]
        full = (x >> limit) >= f
        if full.any():
            chunks.append(x[full].astype(np.uint32))  # the low 32 bits
            n_words += len(chunks[-1])
            x[full] >>= WORD
        quotient, rest = np.divmod(x, f)
        x[:] = (quotient << bits) + rest + first[part]
        if row % rows_per_checkpoint == 0:
            saved.append(states.copy())
            written.append(n_words)
    words = np.concatenate(chunks[::-1]) if chunks else np.empty(0, np.uint32)
    step = lanes * rows_per_checkpoint
    checksums = [zlib.crc32(ids[i:i + step].astype("<u4").tobytes()) for i in range(0, len(ids), step)]
    return CodedBlock(len(ids), n_words - np.array(written[::-1], np.int64), np.array(checksums, np.uint32),
                      np.array(saved[::-1], np.uint64).reshape(-1, lanes), words)


def decode_from(block: CodedBlock, checkpoint: int, table: FrequencyTable, symbols: np.ndarray,
                rows_per_checkpoint: int = ROWS_PER_CHECKPOINT) -> np.ndarray:
    """The ids between one checkpoint and the next; an error if their checksum is wrong."""
    lanes = block.states.shape[1]
    start = checkpoint * rows_per_checkpoint * lanes
    ids = np.empty(min(block.n_ids - start, rows_per_checkpoint * lanes), np.uint32)
    states, at = block.states[checkpoint].copy(), int(block.offsets[checkpoint])
    bits, mask = np.uint64(table.bits), np.uint64((1 << table.bits) - 1)
    for i in range(0, len(ids), lanes):
        out = ids[i:i + lanes]
        x = states[:len(out)]
        slot = x & mask
        out[:] = symbols[slot]
        x[:] = table.frequency[out] * (x >> bits) + slot - table.first[out]
        low = x < LOWEST
        n = int(np.count_nonzero(low))
        if n:
            x[low] = (x[low] << WORD) | block.words[at:at + n]
            at += n
    if zlib.crc32(ids.astype("<u4").tobytes()) != block.checksums[checkpoint]:
        raise ValueError(f"token ids after checkpoint {checkpoint} do not match their checksum")
    return ids


def decode_block(block: CodedBlock, table: FrequencyTable, symbols: np.ndarray,
                 rows_per_checkpoint: int = ROWS_PER_CHECKPOINT) -> np.ndarray:
    parts = [decode_from(block, k, table, symbols, rows_per_checkpoint) for k in range(len(block.offsets))]
    return np.concatenate(parts) if parts else np.empty(0, np.uint32)
