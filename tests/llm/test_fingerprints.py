"""Test Order MinHash against a reference implementation and check its sensitivity to edits."""

import random
import struct
from collections import Counter

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import plan_of
from turnout.llm.fingerprints import fingerprint_similarity, order_minhash
from turnout.operators.frames import create_local_frame


def spark_hash(*parts: bytes) -> int:
    hash_value = 42
    for part in parts:
        hash_value = xxh64_intdigest(part, hash_value)
    return hash_value


def reference_fingerprint(
    text: str, k: int, sample_size: int, num_hashes: int, num_orders: int
) -> str:
    def pack_long(value):
        return struct.pack("<Q", value)

    def pack_int(value):
        return struct.pack("<I", value)

    words = text.encode().split()
    kmer_counts = Counter()
    unique_kmers = []
    parts = []
    for position in range(max(1, len(words) - k + 1)):
        kmer = spark_hash(*words[position : position + k]) >> 28
        unique_kmers.append(
            spark_hash(pack_long(kmer), pack_int(kmer_counts[kmer])) >> 28
            if kmer_counts[kmer]
            else kmer
        )
        kmer_counts[kmer] += 1
    for hash_index in range(num_hashes):
        salt = pack_long(spark_hash(pack_int(0), pack_int(hash_index)))
        hashes = [
            spark_hash(pack_long(kmer), salt) >> 28 << 28 for kmer in unique_kmers
        ]
        for order in range(num_orders):
            offset = order * 2**64 // num_orders + 2**63
            ranked_positions = sorted(
                range(len(hashes)), key=lambda i: (hashes[i] - offset) % 2**64
            )
            sampled_positions = sorted((ranked_positions * sample_size)[:sample_size])
            parts.append(
                f"{spark_hash(*(pack_long(hashes[i]) for i in sampled_positions)) >> 32:08X}"
            )
    return "-".join(parts)


def compute_similarities(spark, pairs) -> list[float]:
    pairs_df = create_local_frame(spark, pairs, "one string, other string")
    similarity = fingerprint_similarity(
        order_minhash(F.col("one")), order_minhash(F.col("other"))
    )
    return [row[0] for row in pairs_df.select(similarity).collect()]


@pytest.mark.parametrize("shape", [(2, 2, 2, 32), (1, 3, 3, 4), (4, 1, 1, 1)])
def test_fingerprints_match_reference(spark, shape):
    texts = [
        "",
        "one",
        "one two",
        "a b " * 40,
        *(random_text(n, 30 * n, 6) for n in range(1, 8)),
    ]
    result = documents(spark, enumerate(texts)).select(
        order_minhash(F.col("text"), *shape)
    )
    assert [row[0] for row in result.collect()] == [
        reference_fingerprint(t, *shape) for t in texts
    ]


def test_similarity_decreases_with_edit_rate(spark):
    def make_edited_text(seed, edit_rate):
        rng = random.Random(seed)
        words = random_text(seed, 300).split()
        return " ".join(
            "changed" if rng.random() < edit_rate else word for word in words
        )

    edit_rates = (0, 0.02, 0.1, 0.3, 1)
    scores = compute_similarities(
        spark,
        [
            (random_text(s, 300), make_edited_text(s, p))
            for p in edit_rates
            for s in range(10)
        ],
    )
    means = [sum(scores[i : i + 10]) / 10 for i in range(0, 50, 10)]
    assert means[0] == 1 > means[1] > means[2] > means[3] > means[4] == 0


def test_reordered_and_repeated_passages_reduce_similarity(spark):
    first = random_text(1, 500)
    second = random_text(2, 500)
    swapped_similarity, repeated_similarity = compute_similarities(
        spark, [(f"{first} {second}", f"{second} {first}"), (first, f"{first} " * 4)]
    )
    # Swapping reverses half of all k-mer pairs; with four copies, 1/16 fall within the first.
    assert swapped_similarity == pytest.approx(1 / 2, abs=0.2)
    assert repeated_similarity == pytest.approx(1 / 16, abs=0.1)


def test_text_without_spaces_is_compared_by_character(spark):
    text = "".join(chr(0x4E00 + i) for i in range(400))
    assert 0.9 < compute_similarities(spark, [(text, text[1:])])[0] <= 1


def test_edge_cases_are_fingerprinted_without_python_udf_or_shuffle(spark):
    input_df = with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    fingerprints_df = input_df.select(
        "doc_id", order_minhash(F.col("text")).alias("fingerprint")
    )
    assert "Python" not in plan_of(fingerprints_df) and "Exchange" not in plan_of(
        fingerprints_df
    )
    rows = fingerprints_df.collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS) and {
        len(row.fingerprint) for row in rows
    } == {64 * 9 - 1}
    assert len({row.fingerprint for row in rows if row.doc_id in (1, 2, 3)}) == 1
    assert len({row.fingerprint for row in rows}) == len(EDGE_CASE_DOCUMENTS) - 3
    assert (
        input_df.select(
            fingerprint_similarity(F.lit(None).cast("string"), F.lit("A-B"))
        ).first()[0]
        is None
    )
    assert documents(spark, []).select(order_minhash(F.col("text"))).collect() == []
