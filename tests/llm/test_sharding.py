"""Tests for shuffling into shards: exact shard sizes, row preservation and uniformity."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import plan_of
from turnout.llm import queries
from turnout.llm.sharding import communication_matrix, shuffle_into_shards, write_shards


def assert_balanced_shards(rows, num_shards: int) -> None:
    sizes = Counter(row.shard for row in rows)
    assert all(
        sizes[shard] - len(rows) // num_shards in (0, 1) for shard in range(num_shards)
    )
    assert sorted((row.shard, row.slot) for row in rows) == [
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    ]


def test_matrix_distribution_matches_uniform_permutation():
    sent = np.array([2, 0, 3, 1])
    received = np.array([3, 2, 1])
    num_samples = 6000
    matrices = (
        [*communication_matrix(sent, received, seed)] for seed in range(num_samples)
    )
    counts = Counter(tuple(np.concatenate(matrix)) for matrix in matrices)
    margin_factor = math.prod(map(math.factorial, [*sent, *received])) / math.factorial(
        6
    )
    probs = {
        cells: margin_factor / math.prod(map(math.factorial, cells)) for cells in counts
    }
    assert sum(probs.values()) == pytest.approx(1)
    for cells, prob in probs.items():
        assert abs(counts[cells] - num_samples * prob) < 4 * math.sqrt(
            num_samples * prob
        )


def test_matrix_sums_are_exact_for_trillions_of_rows():
    sent = np.array([5, 1, 2]) * 10**12
    received = np.full(8, 10**12)
    matrix = np.array([*communication_matrix(sent, received, 0)])
    assert (matrix.sum(axis=1) == sent).all() and (matrix.sum(axis=0) == received).all()


@pytest.mark.parametrize("session", ["spark", "crowded"])
def test_shuffle_randomizes_order_and_spreads_duplicates(request, session):
    spark = request.getfixturevalue(session)
    input_df = spark.range(9000).select(
        F.when(F.col("id") < 6000, F.col("id")).alias("id")
    )
    sharded_df = shuffle_into_shards(input_df, 7)
    assert not any(
        node in plan_of(sharded_df) for node in ("Python", "Arrow", "SinglePartition")
    )
    rows = sharded_df.orderBy("shard", "slot").collect()
    assert_balanced_shards(rows, 7)
    ids = [row.id for row in rows if row.id is not None]
    assert sorted(ids) == list(range(6000))
    assert abs(np.corrcoef(ids, range(6000))[0, 1]) < 0.05
    assert abs(np.corrcoef(ids[1:], ids[:-1])[0, 1]) < 0.05
    is_duplicate = np.array([row.id is None for row in rows])
    assert np.abs(is_duplicate.reshape(18, -1).mean(axis=1) - 1 / 3).max() < 0.08
    assert (is_duplicate[1:] & is_duplicate[:-1]).mean() == pytest.approx(
        1 / 9, abs=0.015
    )


def test_duplicate_rows_do_not_skew_source_blocks(crowded, monkeypatch):
    block_sizes = []

    def record_block_sizes(sent, *args):
        block_sizes.extend(sent)
        return communication_matrix(sent, *args)

    monkeypatch.setattr("turnout.llm.sharding.communication_matrix", record_block_sizes)
    shuffle_into_shards(crowded.range(3000).selectExpr("least(id, 2000)"), 4)
    assert sum(block_sizes) == 3000 and max(block_sizes) < 200


def test_shuffle_depends_on_seed_but_not_partitioning(spark, crowded):
    baseline = sort_rows(shuffle_into_shards(spark.range(300), 4))
    assert (
        sort_rows(shuffle_into_shards(crowded.range(300).repartition(7), 4)) == baseline
    )
    assert sort_rows(shuffle_into_shards(spark.range(300), 4, seed=1)) != baseline


@pytest.mark.parametrize("shards, max_blocks", [(1, 4096), (5, 3), (40, 1)])
def test_preserves_all_columns_of_edge_case_rows(spark, shards, max_blocks):
    df = with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS)).withColumn(
        "tags", F.create_map(F.lit(1), F.lit(2))
    )
    sharded_df = shuffle_into_shards(
        df.withColumn("Shard", F.lit("old")), shards, 0, max_blocks
    )
    assert sharded_df.columns == [*df.columns, "shard", "slot"]
    rows = sharded_df.collect()
    assert_balanced_shards(rows, shards)
    assert sort_rows(row[:-2] for row in rows) == sort_rows(
        (*row, *CONFLICTING_COLUMNS, {1: 2}) for row in EDGE_CASE_DOCUMENTS
    )


def test_empty_input_returns_no_rows(spark):
    assert shuffle_into_shards(documents(spark, []), 3).collect() == []


def test_shards_round_trip_through_parquet(spark, tmp_path):
    sharded_df = shuffle_into_shards(spark.range(50), 3)
    path = str(tmp_path / "shards")
    write_shards(sharded_df, path)
    assert sort_rows(spark.read.parquet(path).select(*sharded_df.columns)) == sort_rows(
        sharded_df
    )


def test_query_assigns_every_document_to_a_shard(spark, medium_dir):
    rows = queries.assign_shards(spark, medium_dir).collect()
    assert_balanced_shards(rows, 16)
    assert sorted(row[:3] for row in rows) == sorted(
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in read_table_rows(medium_dir, "documents", "doc_id", "text")
    )
