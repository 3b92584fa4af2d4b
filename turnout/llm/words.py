"""Vectorized word tokenization and hashing of text batches, without a Python object per token."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from turnout.llm.batches import (
    to_binary_array,
    to_values_and_offsets,
    lengths_to_parent_indices,
)

# All non-alphanumeric ASCII characters.
PUNCTUATION = bytes(byte for byte in range(128) if not chr(byte).isalnum())


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit mixer with full avalanche."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def find(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in a sorted array, or -1 if it is absent."""
    if not len(sorted_array):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_array, values), len(sorted_array) - 1)
    return np.where(sorted_array[indices] == values, indices, -1)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a text batch. Text ``i`` is ``codes[offsets[i]:offsets[i + 1]]``.

    Codes index into ``vocabulary``, so per-word operations run once per distinct word.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = b"") -> "Words":
        """Lowercase ASCII letters and split on ASCII whitespace and any ASCII ``separators``."""
        table = bytes.maketrans(separators, b" " * len(separators)).lower()
        data, byte_offsets = to_values_and_offsets(texts)
        normalized = to_binary_array(
            np.frombuffer(data.tobytes().translate(table), np.uint8), byte_offsets
        )
        tokens = pc.ascii_split_whitespace(normalized.view(pa.large_string()))
        # Leading or trailing whitespace produces an empty token.
        non_empty = pc.binary_length(tokens.values).to_numpy() > 0
        offsets = tokens.offsets.to_numpy()
        encoded = tokens.values.filter(non_empty).dictionary_encode()
        num_empty_before = np.searchsorted(np.flatnonzero(~non_empty), offsets)
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), offsets - num_empty_before
        )

    def lengths(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the parent text index of each word."""
        return lengths_to_parent_indices(self.lengths())

    def counts(self) -> np.ndarray:
        """Return the occurrence count of each vocabulary word."""
        return np.bincount(self.codes, minlength=len(self.vocabulary))

    def sizes(self) -> np.ndarray:
        """Return the byte length of each vocabulary word."""
        return pc.binary_length(self.vocabulary).to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary word."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def affixes(self, size: int, from_end: bool = False) -> np.ndarray:
        """Pack each vocabulary word's prefix, or suffix if ``from_end``, into a uint64.

        Holds up to eight bytes. The word's first byte (last for a suffix) is least significant.
        """
        data, offsets = to_values_and_offsets(self.vocabulary)
        lengths = np.diff(offsets)
        affixes = np.zeros(len(lengths), np.uint64)
        for i in range(size):
            indices = offsets[1:] - 1 - i if from_end else offsets[:-1] + i
            byte_values = data.take(indices, mode="clip") * (lengths > i)
            affixes |= byte_values.astype(np.uint64) << (8 * i)
        return affixes
