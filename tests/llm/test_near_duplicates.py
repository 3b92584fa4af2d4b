"""Test HyperMinHash sketches, and check near-duplicate groups against an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    random_text,
    with_conflicting_columns,
    tokenize,
)
from tests.support import assert_same_rows, run_sql_definition
from turnout.llm import hyperminhash, queries
from turnout.llm.batches import lengths_to_offsets
from turnout.llm.components import connected_components
from turnout.llm.linking import link_groups
from turnout.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from turnout.operators.frames import create_local_frame


def reference_connected_components(edges) -> dict:
    labels = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def reference_near_duplicate_groups(rows, threshold_pct):
    def build_shingles(words):
        return {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, len(words) > 0))
        }

    shingle_sets = [(doc_id, build_shingles(tokenize(text))) for doc_id, text in rows]
    components = reference_connected_components(
        [
            (left_id, right_id)
            for (left_id, a), (right_id, b) in combinations(shingle_sets, 2)
            if None not in (left_id, right_id)
            and a & b
            and 100 * len(a & b) >= threshold_pct * len(a | b)
        ]
    )
    for doc_id, shingles in shingle_sets:
        yield doc_id, len(shingles), components.get(doc_id, doc_id), components.get(
            doc_id, doc_id
        ) == doc_id


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def build_sketches(hash_sets):
    return hyperminhash.compute_sketches(
        np.concatenate([*map(np.sort, hash_sets)]),
        lengths_to_offsets([*map(len, hash_sets)]),
    )


def make_overlapping_sets(
    seed: int, num_shared: int, num_exclusive: int
) -> list[np.ndarray]:
    hashes = np.random.default_rng(seed).integers(
        0, 2**64, num_shared + 2 * num_exclusive, np.uint64
    )
    return [hashes[: num_shared + num_exclusive], hashes[num_exclusive:]]


def test_register_encodes_leading_zeros_and_mantissa_of_min_hash():
    min_hash = 7 << 56 | 0b0001_1000000001 << 42
    registers = build_sketches([np.array([min_hash, min_hash + (1 << 55)], np.uint64)])[
        0
    ]
    assert np.flatnonzero(registers).tolist() == [7]
    assert divmod(registers[7], 1024) == (3 + 1, 0b1000000001)


@pytest.mark.parametrize("size", [100, 5000])
def test_expected_collisions_match_observed_for_disjoint_sets(size):
    registers = build_sketches(
        [make_overlapping_sets(seed, 0, size)[0] for seed in range(500)]
    )
    collision_counts = [
        ((registers[row + 1 :] == sketch) & (sketch > 0)).sum(axis=1)
        for row, sketch in enumerate(registers)
    ]
    expected = hyperminhash.expected_collisions(size, size)
    assert np.concatenate(collision_counts).mean() == pytest.approx(expected, rel=0.15)


@pytest.mark.parametrize("scale", [1, 8, 100])
def test_pairs_at_threshold_share_lsh_band_and_pass_candidate_filter(scale):
    size, estimates = 37 * scale, []
    pairs = (make_overlapping_sets(seed, 34 * scale, 3 * scale) for seed in range(1000))
    registers = build_sketches([hashes for pair in pairs for hashes in pair])
    keys = hyperminhash.band_keys(registers, *hyperminhash.choose_lsh_params(0.85))
    assert (keys[::2] == keys[1::2]).any(axis=1).all()
    assert not (keys[:-2] == keys[2:]).any()
    for left, right in zip(registers[::2], registers[1::2]):
        estimates.append(
            hyperminhash.estimate_jaccard(left, size, right[None], np.array([size]))[0]
        )
    assert np.mean(estimates) == pytest.approx(0.85, abs=0.005)
    assert min(estimates) >= hyperminhash.min_candidate_similarity(0.85)


@pytest.mark.parametrize("threshold", [0, 0.01, 1.5])
def test_rejects_threshold_with_no_valid_lsh_params(threshold):
    with pytest.raises(ValueError, match="no banding"):
        hyperminhash.choose_lsh_params(threshold)


def test_connected_components_of_long_chain_and_star_with_max_id_hub(spark):
    chain = random.Random(2).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 130)),
        (50, 51),
        (51, 50),
    ]
    result = connected_components(
        create_local_frame(spark, [*edges, (60, 60)], "a long, b long")
    )
    assert dict(result.collect()) == reference_connected_components(edges)


def test_plan_size_estimates_do_not_compound_across_iterations(spark):
    result = connected_components(spark.range(64).selectExpr("id", "id + 1"))
    estimated_bytes = result._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    assert int(str(estimated_bytes)) < 1 << 20


def test_finds_all_sparse_edges_in_multi_block_group(crowded):
    def build_matcher(tile):
        assert len(tile) < 60
        ids = tile["doc_id"].to_numpy()
        return lambda row, candidates: candidates[ids[candidates] + ids[row] == 119]

    members_df = crowded.range(120).selectExpr(
        "id AS doc_id", "1L AS group", "500 AS bytes"
    )
    result = link_groups(members_df, members_df.select("doc_id"), build_matcher)
    assert dict(result.collect()) == {
        doc_id: min(doc_id, 119 - doc_id) for doc_id in range(120)
    }


@pytest.mark.parametrize("session", ["spark", "crowded"])
def test_groups_match_all_pairs_reference(request, session):
    base_text = random_text(1, 150)
    sliding_words = random_text(2, 200).split()
    boundary_words = random_text(3, 24).split()
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (10, None),
        (11, " ONE\n"),
        (12, "one one"),
        (13, "same " * 7),
        (14, "a row without an id"),
        # Sharing 17 of 20 shingles is exactly at the threshold; 16 of 20 is below it.
        (20, " ".join(boundary_words)),
        (21, " ".join(boundary_words[:21])),
        (22, " ".join(boundary_words[4:])),
        *((30 + step, " ".join(sliding_words[7 * step :][:110])) for step in range(10)),
        *(
            (100 + seed, apply_random_edits(base_text, seed, seed % 5))
            for seed in range(60)
        ),
        *(
            (200 + seed, f"{base_text} {random_text(seed + 10, 80)}")
            for seed in range(10)
        ),
    ]
    result = near_duplicate_groups(
        documents(request.getfixturevalue(session), rows), 0.85
    )
    expected = sort_rows(reference_near_duplicate_groups(rows, 85))
    assert {(21, 17, 20, False), (22, 16, 22, True), (39, 106, 30, False)} <= set(
        expected
    )
    assert sort_rows(result) == expected


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = random_text(4, 100)
    expected_rows = [(1, text), (3, ""), (4, ""), (5, "second"), (None, text)]
    input_df = with_conflicting_columns(
        documents(spark, [*expected_rows, (1, text), (2, f"{text} more"), (5, "first")])
    )
    result = drop_near_duplicates(input_df)
    assert result.columns == input_df.columns
    assert sort_rows(result) == sort_rows(
        (*row, *CONFLICTING_COLUMNS) for row in expected_rows
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_sql_definition(spark, medium_dir):
    result = queries.near_duplicates(spark, medium_dir)
    assert_same_rows(result, run_sql_definition("near_duplicates", medium_dir))
