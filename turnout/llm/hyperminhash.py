"""HyperMinHash sketches of shingle sets (Yu and Weber, "MinHash in LogLog space", 2017).

A set's hashes are partitioned into 256 buckets by their first byte. Each bucket's minimum hash is
stored in floating-point form: a 6-bit leading-zero count followed by a 10-bit mantissa. A register
of 0 marks an empty bucket. A sketch takes 512 bytes, a quarter of a MinHash of equal precision.
"""

import math

import numpy as np

from turnout.llm.batches import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_starts,
)
from turnout.llm.words import Words, splitmix64

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
SKETCH_BYTES = 2 * BUCKETS

# Maximum probability that every LSH band misses a pair exactly at the similarity threshold.
MAX_FALSE_NEGATIVE_RATE = 1e-6

# Standard errors an estimate may fall below the threshold; gives a similar false negative rate.
_TOLERANCE = 5.5

_FLOAT_BITS = 53


def shingle_sets(words: Words, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, and the per-text offsets.

    A text shorter than ``shingle_size`` words has one shingle, and a text without words has none.
    """
    lengths = words.lengths()
    # Zero-pad each text so short texts fill a shingle and no shingle spans two texts.
    starts = lengths_to_offsets(lengths + shingle_size)
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = words.hashes()[words.codes]
    rolling_hashes = padded[: starts[-1]].copy()
    for shift in range(1, shingle_size):
        rolling_hashes *= np.uint64(0x9E3779B97F4A7C15)
        rolling_hashes += padded[shift : starts[-1] + shift]
    counts = np.maximum(lengths - shingle_size + 1, lengths > 0)
    hashes = splitmix64(rolling_hashes[concat_ranges(starts[:-1], counts)])
    offsets = lengths_to_offsets(counts)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    is_distinct = run_starts(hashes)
    is_distinct[offsets[:-1][counts > 0]] = True
    return hashes[is_distinct], lengths_to_offsets(is_distinct)[offsets]


def compute_sketches(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one row of registers for each set of sorted hashes."""
    cells = lengths_to_parent_indices(np.diff(offsets)) * BUCKETS + (
        hashes >> (64 - BUCKET_BITS)
    ).astype(np.int64)
    min_indices = np.flatnonzero(run_starts(cells))
    remainder = (hashes[min_indices] << BUCKET_BITS) >> (64 - _FLOAT_BITS) | 1
    fraction, exponent = np.frexp(remainder.astype(np.float64))
    leading_zeros = _FLOAT_BITS - exponent
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros((len(offsets) - 1) * BUCKETS, np.uint16)
    registers[cells[min_indices]] = (leading_zeros + 1) << MANTISSA_BITS | mantissa
    return registers.reshape(-1, BUCKETS)


def choose_lsh_params(threshold: float) -> tuple[int, int]:
    """Return the most selective (bands, rows per band) within ``MAX_FALSE_NEGATIVE_RATE``."""
    for rows_per_band in range(BUCKETS, 0, -1):
        for n_bands in range(1, BUCKETS // rows_per_band + 1):
            if (
                0 < threshold <= 1
                and (1 - threshold**rows_per_band) ** n_bands <= MAX_FALSE_NEGATIVE_RATE
            ):
                return n_bands, rows_per_band
    raise ValueError(
        f"no banding of {BUCKETS} registers finds a similarity of {threshold}"
    )


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty one in its fixed random probe sequence.

    Otherwise all short texts would match on their empty buckets (Shrivastava, 2017). Values are
    tagged with their source bucket, so only registers from the same bucket can match.
    """
    indices = np.arange(BUCKETS * BUCKETS, dtype=np.uint64).reshape(BUCKETS, BUCKETS)
    tagged = registers | indices[0] << 16
    rows, buckets = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for probes in np.argsort(splitmix64(indices + 1), axis=0):
        if not len(rows):
            break
        found = registers[rows, probes[buckets]] != 0
        tagged[rows[found], buckets[found]] = tagged[
            rows[found], probes[buckets[found]]
        ]
        rows, buckets = rows[~found], buckets[~found]
    return tagged


def band_keys(registers: np.ndarray, n_bands: int, rows_per_band: int) -> np.ndarray:
    """Return one 64-bit LSH key per band of ``rows_per_band`` registers for each sketch."""
    position_tags = np.arange(n_bands * rows_per_band, dtype=np.uint64) << 32
    hashes = splitmix64(
        _densify(registers)[:, : n_bands * rows_per_band] | position_tags
    )
    return hashes.reshape(-1, n_bands, rows_per_band).sum(axis=2).view(np.int64)


def expected_collisions(
    size: np.ndarray | int, other_sizes: np.ndarray | int
) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of the given sizes.

    A bucket's minimum hash is approximately exponentially distributed, and hashes near ``x`` share
    a register within a width of ``x / (2 ln 2)`` mantissa steps on average. The result is the
    integral of that width over both densities.
    """
    load = size / BUCKETS
    other_loads = other_sizes / BUCKETS
    total_load = load + other_loads
    integral = (
        load
        * other_loads
        * (1 - (1 + total_load) * np.exp(-total_load))
        / total_load**2
    )
    return integral * BUCKETS / (2 * math.log(2) * (1 << MANTISSA_BITS))


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Estimate the collision-corrected Jaccard similarity of a non-empty set to each other set."""
    is_nonempty = registers != 0
    n_matches = ((other_registers == registers) & is_nonempty).sum(
        axis=1, dtype=np.uint16
    )
    n_union = ((other_registers != 0) | is_nonempty).sum(axis=1, dtype=np.uint16)
    return (n_matches - expected_collisions(size, other_sizes)) / n_union


def min_candidate_similarity(threshold: float) -> float:
    """Return the lowest estimate at which a pair's true similarity may still reach the threshold."""
    standard_error = math.sqrt(threshold * (1 - threshold) / BUCKETS)
    return threshold - _TOLERANCE * standard_error - 1 / BUCKETS
