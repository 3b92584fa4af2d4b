"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for unsigned 32-bit integers.

Each value is split into chunks, least significant bits first. Level 0 holds the first chunk of
every value, and each later level holds the next chunk of the values that need one. A per-level
bitmap marks the values that continue. A value's *rank*, the number of set bits before it, is its
index in the next level. A rank directory makes this lookup constant-time, so random access takes
a few small reads and does not decode neighbouring values.

Binary layout (little-endian)::

    uint32 level count
    per level: uint32 bits per chunk, uint32 chunk count
    per level: the packed chunks, followed (except in the last level) by the bitmap
               and one uint32 rank per 512 bitmap bits
"""

import struct
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

# Suited to vocabularies of tens of thousands of tokens, where frequent tokens have small IDs.
CHUNK_BITS = (8, 4, 4, 4, 4, 8)

_BITS_PER_RANK = 512


def encode(values: np.ndarray, chunk_bits: Sequence[int] = CHUNK_BITS) -> bytes:
    """Encode fewer than 2**32 values, writing only as many levels as needed."""
    if not set(chunk_bits) <= {1, 2, 4, 8} or sum(chunk_bits) < 32:
        raise ValueError(
            "chunks must have 1, 2, 4 or 8 bits each, and at least 32 together"
        )
    level_headers, sections = [], []
    for bits in chunk_bits:
        level_headers += [bits, len(values)]
        sections.append(_pack(values.astype(np.uint8) & ((1 << bits) - 1), bits))
        values = values >> bits
        has_next_chunk = values != 0
        if not has_next_chunk.any():
            break
        bitmap = np.packbits(has_next_chunk, bitorder="little")
        block_offsets = np.arange(0, len(bitmap), _BITS_PER_RANK // 8)
        popcounts = np.add.reduceat(
            np.bitwise_count(bitmap), block_offsets, dtype=np.uint32
        )
        sections += [bitmap, (np.cumsum(popcounts) - popcounts).astype("<u4")]
        values = values[has_next_chunk]
    return b"".join(
        [np.array([len(level_headers) // 2, *level_headers], "<u4"), *sections]
    )


def _pack(chunks: np.ndarray, bits: int) -> np.ndarray:
    chunks_per_byte = 8 // bits
    packed = chunks[::chunks_per_byte].copy()
    for slot in range(1, chunks_per_byte):
        slot_chunks = chunks[slot::chunks_per_byte]
        packed[: len(slot_chunks)] |= slot_chunks << (slot * bits)
    return packed


@dataclass(frozen=True)
class _Level:
    bits: int
    chunks_at: int
    bitmap_at: int
    ranks_at: int


class AddressableCodes:
    """Random-access reader for encoded values, backed by a ``read_at(size, offset)`` function."""

    def __init__(self, read_at: Callable[[int, int], bytes]) -> None:
        self._read_at = read_at
        (num_levels,) = struct.unpack("<I", read_at(4, 0))
        level_headers = list(struct.iter_unpack("<II", read_at(8 * num_levels, 4)))
        self._length = level_headers[0][1]
        self._levels, offset = [], 4 + 8 * num_levels
        for bits, length in level_headers:
            bitmap_offset = offset + -(-length * bits // 8)
            ranks_offset = bitmap_offset + -(-length // 8)
            self._levels.append(_Level(bits, offset, bitmap_offset, ranks_offset))
            offset = ranks_offset + 4 * -(-length // _BITS_PER_RANK)

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, index: int) -> int:
        return int(self.slice(index, index + 1)[0])

    def slice(self, start: int, stop: int) -> np.ndarray:
        """Decode the values in ``[start, stop)``. Their chunks are contiguous in every level."""
        if not 0 <= start <= stop <= self._length:
            raise IndexError(f"{start} to {stop} is not within {self._length} values")
        return self._decode(0, int(start), int(stop))

    def _decode(self, depth: int, start: int, stop: int) -> np.ndarray:
        level = self._levels[depth]
        values = self._unpack(level.chunks_at, level.bits, start, stop).astype(
            np.uint32
        )
        if start < stop and depth + 1 < len(self._levels):
            block, bit_offset = divmod(start, _BITS_PER_RANK)
            bitmap = self._unpack(level.bitmap_at, 1, start - bit_offset, stop).view(
                bool
            )
            (rank,) = struct.unpack("<I", self._read_at(4, level.ranks_at + 4 * block))
            rank += int(np.count_nonzero(bitmap[:bit_offset]))
            continuation_indices = np.flatnonzero(bitmap[bit_offset:])
            high_bits = self._decode(depth + 1, rank, rank + len(continuation_indices))
            values[continuation_indices] |= high_bits << level.bits
        return values

    def _unpack(self, offset: int, bits: int, start: int, stop: int) -> np.ndarray:
        chunks_per_byte = 8 // bits
        first_byte, first_slot = divmod(start, chunks_per_byte)
        packed = np.frombuffer(
            self._read_at(
                -(-stop // chunks_per_byte) - first_byte, offset + first_byte
            ),
            np.uint8,
        )
        if bits == 1:
            chunks = np.unpackbits(packed, bitorder="little")
        else:
            chunks_by_slot = [
                packed >> shift & ((1 << bits) - 1) for shift in range(0, 8, bits)
            ]
            chunks = np.stack(chunks_by_slot, axis=1).ravel()
        return chunks[first_slot : first_slot + stop - start]
