"""Detect near-duplicate documents with HyperMinHash and verify them against full shingle sets.

1. Sketch every text in one pass, keeping one representative per distinct shingle set.
2. Assign sketches that match on a whole band of registers to the same LSH bucket.
3. Within buckets, link documents into candidate groups using collision-corrected estimates.
4. Recompute, shuffle and compare full shingle sets only for documents in a candidate group.

Every reported match is verified exactly. The false negative rate is about one in a million for
pairs at the threshold, and far lower for more similar pairs. Shingles are compared by 64-bit hash.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.llm.batches import (
    to_binary_array,
    rebatch_by_size,
    to_values_and_offsets,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from turnout.llm.columns import select_id_and_text
from turnout.llm.hyperminhash import (
    BUCKETS,
    SKETCH_BYTES,
    band_keys,
    choose_lsh_params,
    min_candidate_similarity,
    estimate_jaccard,
    shingle_sets,
    compute_sketches,
)
from turnout.llm.linking import link_groups
from turnout.llm.words import Words, find
from turnout.operators.joins import broadcast_if_small, lookup_join
from turnout.session import materialize

_SKETCH_SCHEMA = "n_shingles long, registers binary"


def near_duplicate_groups(
    documents: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id
    in its connected component) and ``kept`` (whether the two ids match). Other columns are ignored.

    Words are split on ASCII whitespace, with A to Z lowercased. Text shorter than ``shingle_words``
    forms one shingle. Text that is null or has no words never matches. Rows with a null id never
    match either; they are kept and have a null component. Duplicate rows get identical results.
    Different texts with the same id are grouped independently, and groups with the same minimum id
    are merged. Empty input produces no rows.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    texts = select_id_and_text(documents)
    sketches = materialize(
        _build_sketches(texts, shingle_words, *choose_lsh_params(threshold))
    )
    is_linkable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    representatives = materialize(
        sketches.filter(is_linkable)
        .groupBy("digest", "n_shingles", "registers", "buckets")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )

    candidate_groups = link_groups(
        _bucket_members(representatives),
        representatives.select("doc_id", "n_shingles", "registers"),
        partial(_estimated_jaccard_matcher, threshold),
    )
    candidates = lookup_join(
        texts, candidate_groups.toDF("doc_id", "group"), "doc_id", "inner"
    )
    candidate_shingles = materialize(
        _build_shingle_sets(candidates, shingle_words).distinct()
    )
    payload_bytes = SKETCH_BYTES + 8 * F.col("n_shingles")
    components = link_groups(
        candidate_shingles.select("doc_id", "group", payload_bytes.alias("bytes")),
        candidate_shingles.drop("group"),
        partial(_exact_jaccard_matcher, threshold),
    )

    components_by_digest = materialize(
        representatives.join(broadcast_if_small(components), "doc_id", "left")
        .filter((F.col("copies") > 1) | F.col("component").isNotNull())
        .select("digest", F.coalesce("component", "doc_id").alias("component"))
    )
    component = F.coalesce(F.when(is_linkable, F.col("component")), "doc_id")
    return lookup_join(
        sketches.drop("registers"), components_by_digest, "digest"
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Deduplicate to one row per group from ``near_duplicate_groups``, preserving all columns.

    Keeps the row with the minimum id, breaking ties by the lexicographically greatest text.
    """
    affected_ids = materialize(
        near_duplicate_groups(documents, threshold, shingle_words)
        .filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows"))
        .filter(~F.col("kept") | (F.col("rows") > 1))
    )
    keyed = documents.select("doc_id", F.struct("*").alias("document"))
    deduplicated = lookup_join(
        keyed, affected_ids.select("doc_id"), "doc_id", "left_anti"
    )
    duplicate_ids = affected_ids.filter("kept").select("doc_id")
    if not duplicate_ids.isEmpty():
        grouped_by_id = lookup_join(
            keyed, duplicate_ids, "doc_id", "left_semi"
        ).groupBy("doc_id")
        deduplicated = deduplicated.union(
            grouped_by_id.agg(F.max_by("document", F.struct("document.text")))
        )
    return deduplicated.select("document.*")


def _build_sketches(
    texts: DataFrame, shingle_words: int, num_bands: int, rows_per_band: int
) -> DataFrame:
    """Compute the size, sketch, 128-bit digest and LSH band keys of each text's shingle set."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns, hashes, offsets in _shingle_batches(batches, shingle_words):
            digests = [
                xxhash.xxh3_128_digest(row_hashes)
                for row_hashes in np.split(hashes, offsets[1:-1])
            ]
            keys = band_keys(
                _decode_registers(columns["registers"]), num_bands, rows_per_band
            )
            buckets = to_list_array(keys.ravel(), np.arange(len(keys) + 1) * num_bands)
            yield pa.record_batch({**columns, "digest": digests, "buckets": buckets})

    schema = f"doc_id long, {_SKETCH_SCHEMA}, digest binary, buckets array<long>"
    return texts.mapInArrow(sketch_batches, schema)


def _build_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each text's shingle set with its size and sketch, preserving ``group``."""

    def serialize_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns, hashes, offsets in _shingle_batches(batches, shingle_words):
            shingles = to_binary_array(hashes, offsets).cast(pa.binary())
            yield pa.record_batch({**columns, "shingles": shingles})

    return texts.mapInArrow(
        serialize_shingles,
        f"doc_id long, group long, {_SKETCH_SCHEMA}, shingles binary",
    )


def _shingle_batches(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    for batch in rebatch_by_size(batches):
        hashes, offsets = shingle_sets(Words.of(batch["text"]), shingle_words)
        registers = pa.array(
            sketch.tobytes() for sketch in compute_sketches(hashes, offsets)
        )
        passthrough = {
            name: batch[name] for name in batch.column_names if name != "text"
        }
        yield {
            **passthrough,
            "n_shingles": np.diff(offsets),
            "registers": registers,
        }, hashes, offsets


def _decode_registers(column: pa.Array) -> np.ndarray:
    return to_values_and_offsets(column, np.uint16)[0].reshape(-1, BUCKETS)


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """Return the members of LSH buckets that contain more than one document."""
    banded = sketches.select("doc_id", F.explode("buckets").alias("group"))
    # Similar documents collide in most bands, so deduplicate buckets with identical members.
    candidate_buckets = materialize(
        banded.groupBy("group")
        .agg(
            F.count("*").alias("size"), F.bit_xor(F.xxhash64("doc_id")).alias("roster")
        )
        .filter(F.col("size") > 1)
        .groupBy("size", "roster")
        .agg(F.min("group").alias("group"))
        .select("group")
    )
    members = lookup_join(banded, candidate_buckets, "group", "left_semi")
    return materialize(members).withColumn("bytes", F.lit(SKETCH_BYTES))


def _estimated_jaccard_matcher(
    threshold: float, tile: pa.RecordBatch
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Build a matcher for rows whose estimated similarity does not rule out the threshold."""
    registers = _decode_registers(tile["registers"])
    sizes = tile["n_shingles"].to_numpy()
    min_similarity = min_candidate_similarity(threshold)

    def find_matches(row: int, candidates: np.ndarray) -> np.ndarray:
        sketch = registers[row], sizes[row]
        return candidates[
            estimate_jaccard(*sketch, registers[candidates], sizes[candidates])
            >= min_similarity
        ]

    return find_matches


def _exact_jaccard_matcher(
    threshold: float, tile: pa.RecordBatch
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Build a matcher that checks the threshold on full shingle sets, using integer arithmetic."""
    prefilter = _estimated_jaccard_matcher(threshold, tile)
    hashes, offsets = to_values_and_offsets(tile["shingles"], np.uint64)
    sizes = np.diff(offsets)
    min_jaccard = Fraction(threshold).limit_denominator()

    def find_matches(row: int, candidates: np.ndarray) -> np.ndarray:
        if not len(candidates := prefilter(row, candidates)):
            return candidates
        row_hashes = hashes[offsets[row] : offsets[row + 1]]
        is_shared = (
            find(
                row_hashes,
                hashes[concat_ranges(offsets[candidates], sizes[candidates])],
            )
            >= 0
        )
        intersection = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        union = sizes[row] + sizes[candidates] - intersection
        return candidates[
            intersection * min_jaccard.denominator >= union * min_jaccard.numerator
        ]

    return find_matches
