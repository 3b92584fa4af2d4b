"""Batch text encoding with the ``tokenizers`` library, caching the token ids of each distinct word.

A byte-level BPE tokenizer never merges a non-whitespace character with the whitespace after it, so
texts can be split at those boundaries and the ids of each piece cached. The result is identical to
encoding the full text, at a fraction of the cost. Other tokenizer types encode full texts instead.
"""

import json
import os
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from turnout.llm.batches import (
    to_binary_array,
    to_values_and_offsets,
    lengths_to_offsets,
    concat_ranges,
)

# Approximate size limit, in bytes, for the text pieces cached by an encoder.
MEMORY_BYTES = 24 << 20

# Concatenate up to this many uncached pieces per string to reduce tokenizer calls.
_PIECES_PER_STRING = 256

_ASCII_SPACES = b" \t\n\v\f\r"
# The last byte of every Unicode whitespace character, of which U+3000 is the highest.
_WHITESPACE_LAST_BYTES = {
    chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
}
_PIECE_START_TABLE = bytes(byte in _ASCII_SPACES for byte in range(256))
_PIECE_END_TABLE = bytes(byte not in _WHITESPACE_LAST_BYTES for byte in range(256))


def read_tokenizer(name: str, tokenizer_dir: str | None = None) -> str:
    """Read a tokenizer's JSON definition from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )


def _is_byte_level_bpe(definition: dict) -> bool:
    """Check whether a tokenizer is plain byte-level BPE, with every byte in exactly one token."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        definition["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in unsupported_options)
        and set(pre_tokenizers.ByteLevel.alphabet()) <= model["vocab"].keys()
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or any(map(str.isspace, token["content"]))
            for token in definition["added_tokens"]
        )
    )


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Mark the byte offsets, including the end, where splitting leaves the token ids unchanged."""
    raw = data.tobytes()
    is_safe = np.ones(len(raw) + 1, bool)
    is_safe[1:-1] = np.frombuffer(raw.translate(_PIECE_START_TABLE), bool)[1:]
    is_safe[1:-1] &= np.frombuffer(raw.translate(_PIECE_END_TABLE), bool)[:-1]
    return is_safe


class TextEncoder:
    """Encodes texts as token ids, without special tokens, padding or truncation."""

    def __init__(self, definition: str, memory_bytes: int = MEMORY_BYTES) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        config = json.loads(definition)
        self._token_bytes = None
        if _is_byte_level_bpe(config):
            # In the byte-level alphabet, each character represents one byte.
            token_sizes = {
                token_id: len(token)
                for token, token_id in config["model"]["vocab"].items()
            }
            for token in config["added_tokens"]:
                token_sizes[token["id"]] = len(token["content"].encode())
            self._token_bytes = np.bincount(
                list(token_sizes), list(token_sizes.values())
            ).astype(np.int32)
        self._memory_bytes = memory_bytes
        self._pieces = pa.array([], pa.large_binary())
        self._ids = np.zeros(0, np.uint32)
        self._offsets = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._token_bytes is None:
            return self._encode_whole(texts.fill_null("").to_pylist())
        data, text_offsets = to_values_and_offsets(texts)
        is_boundary = _safe_split_mask(data)
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        pieces = to_binary_array(data, piece_offsets).dictionary_encode()
        cache_indices = self._entries(pieces.dictionary)[pieces.indices.to_numpy()]
        starts = self._offsets[cache_indices]
        lengths = self._offsets[cache_indices + 1] - starts
        first_piece_indices = np.searchsorted(piece_offsets, text_offsets)
        return (
            self._ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[first_piece_indices],
        )

    def _make_room(self) -> None:
        """Evict the newest pieces until the cache fits. Frequent pieces tend to be cached early."""
        while self._pieces.nbytes > self._memory_bytes:
            self._pieces = self._pieces[: len(self._pieces) // 2]
            self._offsets = self._offsets[: len(self._pieces) + 1]
            self._ids = self._ids[: self._offsets[-1]]

    def _entries(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``pieces``, caching any that are missing."""
        self._make_room()
        input_indices = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[input_indices[cache_hits]] = cache_hits
        is_miss = cache_indices < 0
        cache_indices[is_miss] = len(self._pieces) + np.arange(
            np.count_nonzero(is_miss)
        )
        self._learn(pieces.filter(is_miss))
        return cache_indices

    def _learn(self, pieces: pa.Array) -> None:
        data, piece_offsets = to_values_and_offsets(pieces)
        is_boundary = ~_safe_split_mask(data)[piece_offsets]
        is_boundary[::_PIECES_PER_STRING] = is_boundary[-1] = True
        strings = [
            data[start:stop].tobytes().decode()
            for start, stop in pairwise(piece_offsets[is_boundary])
        ]
        ids, _ = self._encode_whole(strings)
        end_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), piece_offsets[1:], side="right"
        )
        self._offsets = np.append(self._offsets, len(self._ids) + end_offsets)
        self._ids = np.append(self._ids, ids)
        self._pieces = pa.concat_arrays([self._pieces, pieces])

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Encode one text per call so the tokenizer uses only the core allocated to the task.
        encode = self._tokenizer.encode_batch_fast
        ids = [encode([text], add_special_tokens=False)[0].ids for text in texts]
        offsets = lengths_to_offsets(np.fromiter(map(len, ids), np.int64))
        return np.fromiter(chain.from_iterable(ids), np.uint32, offsets[-1]), offsets
