"""Round-trip tests for token files, using the tokenizer's own output as the reference."""

import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    read_table_rows,
    with_conflicting_columns,
)
from turnout.errors import StorageError
from turnout.llm import queries
from turnout.llm.addressable_codes import CHUNK_BITS, AddressableCodes, encode
from turnout.llm.storage import open_file
from turnout.llm.token_files import TokenFile, write_tokens
from turnout.llm.tokenizing import TextEncoder, read_tokenizer

FRAGMENTS = [
    *" \n\t\r\v\f\x1c\x85\xa0\u1680\u180e\u2003\u2028\u3000",
    *(
        "  ",
        "the",
        "'s",
        "'",
        "é",
        "à",
        "日本",
        "\U0001f600",
        "12",
        ".",
        "<|endoftext|>",
        "\x00",
    ),
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join)


@pytest.fixture(scope="module")
def definition() -> str:
    return read_tokenizer("byte_bpe_50k.json")


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = read_tokenizer(request.param)
    return TextEncoder(tokenizer_json, memory_bytes=5000), Tokenizer.from_str(
        tokenizer_json
    )


def open_codes(encoded: bytes, read_sizes: list | None = None) -> AddressableCodes:
    def read_at(size, offset):
        if read_sizes is not None:
            read_sizes.append(size)
        return encoded[offset : offset + size]

    return AddressableCodes(read_at)


@pytest.mark.parametrize("chunk_bits", [CHUNK_BITS, (8,) * 4, (1, 2, 4, 8, 1, 8, 8)])
@pytest.mark.parametrize("count", [0, 1, 511, 512, 513, 3000])
def test_values_round_trip_by_index_and_slice(chunk_bits, count):
    rng = np.random.default_rng(count)
    values = rng.integers(0, 2**32, count, np.uint32) >> rng.integers(0, 33, count)
    codes = open_codes(encode(values.astype(np.uint32), chunk_bits))
    assert [codes[index] for index in range(len(codes))] == values.tolist()
    for start, stop in [(0, count), *np.sort(rng.integers(0, count + 1, (20, 2)))]:
        assert codes.slice(start, stop).tolist() == values[start:stop].tolist()
    with pytest.raises(IndexError):
        codes[count]


def test_random_access_reads_few_bytes_and_small_values_compress():
    values = np.minimum(np.random.default_rng(0).zipf(1.2, 500_000), 50_000)
    read_sizes = []
    encoded = encode(values.astype(np.uint16))
    assert len(encoded) < 1.5 * len(values)
    index = np.flatnonzero(values == 50_000)[-1]
    assert open_codes(encoded, read_sizes)[index] == 50_000
    assert sum(read_sizes) < 200


@settings(deadline=None, max_examples=300, database=None, derandomize=True)
@given(st.lists(st.none() | TEXTS))
def test_cached_encoding_matches_full_text_tokenization(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])] == [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_edge_case_documents_round_trip_in_order_with_random_access(
    crowded, definition, tmp_path
):
    store_dir = str(tmp_path / "a store é")
    store = write_tokens(
        with_conflicting_columns(documents(crowded, EDGE_CASE_DOCUMENTS)),
        store_dir,
        definition,
        end_id=70_000,
    )
    tokenizer = Tokenizer.from_str(definition)
    sorted_docs = sorted(
        EDGE_CASE_DOCUMENTS, key=lambda row: (row[0] is not None, row[0])
    )
    ids_per_doc = [
        [*tokenizer.encode(text or "").ids, 70_000] for _, text in sorted_docs
    ]
    offsets = [0, *accumulate(map(len, ids_per_doc))]
    assert store.documents().orderBy("start").collect() == [
        (doc_id, start, len(ids), struct.pack(f"<{len(ids)}I", *ids))
        for (doc_id, _), start, ids in zip(sorted_docs, offsets, ids_per_doc)
    ]

    tokens = [token for ids in ids_per_doc for token in ids]
    positions_df = crowded.range(-97, len(tokens) + 200, 97).toDF("position")
    assert dict(store.tokens_at(positions_df).collect()) == dict(
        [*enumerate(tokens)][::97]
    )
    first_entry, *_, last_entry = store.manifest().orderBy("start").collect()
    with open_file(last_entry.file) as file:
        assert TokenFile(file).tokens[0] == tokens[last_entry.start]
    assert first_entry.start == 0
    with pytest.raises(StorageError, match="not empty"):
        write_tokens(
            documents(crowded, EDGE_CASE_DOCUMENTS), store_dir, definition, end_id=0
        )


def test_replaces_invalid_utf8_bytes(spark, definition, tmp_path):
    # The malformed text is synthetic.
    invalid_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF') AS text")
    (row,) = (
        write_tokens(invalid_df, str(tmp_path), definition, end_id=0)
        .documents()
        .collect()
    )
    decoded = Tokenizer.from_str(definition).decode(
        np.frombuffer(row.ids, "<u4")[:-1].tolist()
    )
    assert decoded == "a\ufffd"


def test_empty_input_creates_empty_store(spark, definition, tmp_path):
    store = write_tokens(documents(spark, []), str(tmp_path), definition, end_id=0)
    assert store.manifest().collect() == store.documents().collect() == []


def test_query_matches_reference_tokenizer(spark, definition, small_dir):
    tokenizer = Tokenizer.from_str(definition)
    expected = []
    start = 0
    for doc_id, text in sorted(
        read_table_rows(small_dir, "documents", "doc_id", "text")
    ):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    assert sorted(queries.build_token_files(spark, small_dir).collect()) == expected
