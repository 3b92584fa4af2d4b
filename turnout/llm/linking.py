"""Find connected components within groups under a match predicate, without enumerating all pairs.

Members are compared in *tiles*, which are subsets of bounded size. A task compares only members of
a tile that are not already in the same component, and emits at most one edge per member.

A small group is a single tile. A large group is hash-partitioned into blocks twice, with different
seeds, which connects a large cluster of near-duplicates in linear time. Members still outside the
group's largest component are then compared with all other members, block by block, so no
connection is missed regardless of group size.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout import settings
from turnout.llm.batches import rebatch_by_key
from turnout.llm.components import connected_components
from turnout.operators.joins import broadcast_if_small, lookup_join
from turnout.session import materialize

# Groups with more members than this are split, as long as splitting improves parallelism.
BLOCK_MEMBERS = settings.Limit("spark.turnout.llm.blockMembers", 128)

# Approximate maximum block size in bytes. Larger groups are always split.
BLOCK_BYTES = settings.Limit("spark.turnout.llm.blockBytes", 8 * settings.MEBIBYTE)

# Takes a tile and returns a function that filters candidate rows to those matching a given row.
Relation = Callable[[pa.RecordBatch], Callable[[int, np.ndarray], np.ndarray]]


def link_groups(
    members: DataFrame, payloads: DataFrame, relation: Relation
) -> DataFrame:
    """Compute the connected components formed by matching document pairs within each group.

    ``members`` contains ``group``, ``doc_id`` and the payload size in ``bytes``. ``payloads``
    contains ``doc_id`` and the columns that ``relation`` reads. Both are scanned several times.
    Returns ``doc_id`` and ``component`` for documents with at least one match.
    """
    num_blocks = _num_blocks(members.sparkSession, F.count("*"), F.sum("bytes")).alias(
        "blocks"
    )
    large_groups = materialize(
        members.groupBy("group").agg(num_blocks).filter(F.col("blocks") > 1)
    )
    block_keys = [
        F.xxhash64("group", F.lit(seed), _block_id(seed, "blocks")) for seed in range(2)
    ]
    tiles = F.when(F.col("blocks").isNull(), F.array("group")).otherwise(
        F.array(*block_keys)
    )
    assignments = lookup_join(members, large_groups, "group").select(
        "doc_id", F.col("doc_id").alias("component"), F.explode(tiles).alias("tile")
    )
    components = connected_components(
        _link_within_tiles(assignments, payloads, relation)
    )
    if large_groups.isEmpty():
        return components
    large_group_members = lookup_join(
        members, large_groups.select("group"), "group", "left_semi"
    )
    remaining_edges = _link_within_tiles(
        _assign_unlinked_to_tiles(large_group_members, components), payloads, relation
    )
    return connected_components(components.union(remaining_edges))


def _num_blocks(
    spark: SparkSession, num_members: Column, total_bytes: Column
) -> Column:
    """Return the number of blocks needed for a given member count and total payload size."""
    # This many blocks yield roughly one block pair per shuffle partition.
    parallelism_cap = math.isqrt(2 * settings.shuffle_partitions(spark)) + 1
    by_count = F.least(
        F.ceil(num_members / BLOCK_MEMBERS.of(spark)), F.lit(parallelism_cap)
    )
    return F.greatest(by_count, F.ceil(total_bytes / BLOCK_BYTES.of(spark)))


def _block_id(seed: int, num_blocks: Column | str) -> Column:
    return F.pmod(F.xxhash64("doc_id", "group", F.lit(seed)), num_blocks)


def _assign_unlinked_to_tiles(members: DataFrame, components: DataFrame) -> DataFrame:
    """Assign tiles that pair members outside a group's largest component with all other members."""
    component = F.coalesce("component", "doc_id")
    with_components = members.join(broadcast_if_small(components), "doc_id", "left")
    labelled = materialize(with_components.withColumn("component", component))
    spark = members.sparkSession
    size_cols = ("members", "bytes")
    largest = F.max(F.struct(*size_cols, "component"))
    block_counts = materialize(
        labelled.groupBy("group", "component")
        .agg(F.count("*").alias("members"), F.sum("bytes").alias("bytes"))
        .groupBy("group")
        .agg(
            largest.component.alias("largest"),
            _num_blocks(spark, *(largest[name] for name in size_cols)).alias("inner"),
            _num_blocks(
                spark, *(F.sum(name) - largest[name] for name in size_cols)
            ).alias("outer"),
        )
    )
    is_outer = F.col("component") != F.col("largest")
    # Outer blocks are numbered first and pair with all other blocks; inner ones only with outer.
    outer, inner = F.col("outer"), F.col("inner")
    block = F.when(is_outer, _block_id(0, outer)).otherwise(outer + _block_id(0, inner))
    paired_blocks = F.sequence(
        F.lit(0), F.when(is_outer, outer + inner).otherwise(outer) - 1
    )
    tile = F.xxhash64(
        "group", F.least("block", "partner"), F.greatest("block", "partner")
    )
    return (
        lookup_join(labelled, block_counts.filter(outer > 0), "group", "inner")
        .withColumn("block", block)
        .withColumn("partner", F.explode(paired_blocks))
        .filter(F.col("partner") != F.col("block"))
        .select("doc_id", "component", tile.alias("tile"))
    )


def _link_within_tiles(
    assignments: DataFrame, payloads: DataFrame, relation: Relation
) -> DataFrame:
    """Repartition by tile and emit edges between components that have matching members."""

    def link_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = set()
        for tile in rebatch_by_key(batches, "tile"):
            old_labels = tile["component"].to_numpy()
            new_labels = _merge_components(old_labels, relation(tile))
            changed = old_labels != new_labels
            edges.update(
                zip(old_labels[changed].tolist(), new_labels[changed].tolist())
            )
            if len(edges) >= 100_000:
                yield _links_to_batch(edges)
                edges = set()
        yield _links_to_batch(edges)

    return (
        payloads.join(broadcast_if_small(assignments), "doc_id")
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(link_tiles, "doc_id long, component long")
    )


def _merge_components(
    components: np.ndarray, find_matches: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Merge the components of matching tile members and return each member's new label."""
    components = components.copy()
    for row in range(len(components) - 1):
        candidates = row + 1 + np.flatnonzero(components[row + 1 :] != components[row])
        if not len(candidates):
            break
        if len(matches := find_matches(row, candidates)):
            labels_to_merge = components[np.append(matches, row)]
            components[np.isin(components, labels_to_merge, kind="sort")] = (
                labels_to_merge.min()
            )
    return components


def _links_to_batch(edges: set[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(list(edges), np.int64).reshape(-1, 2)
    return pa.record_batch({"doc_id": pairs[:, 0], "component": pairs[:, 1]})
