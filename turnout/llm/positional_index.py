"""A positional inverted index of a corpus, stored as Parquet, with phrase and proximity search.

The index is partitioned by document. A *segment* is a few megabytes of text with word positions
numbered consecutively across documents. The table stores one posting list per segment and term, so
the index is built without a shuffle and even the most frequent term has bounded posting lists.

A search looks up term frequencies and routes each phrase only to the segments that contain its
rarest term. Within a segment, posting lists are shifted by each term's offset in the phrase and
intersected in order of increasing frequency.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from turnout.llm.batches import (
    rebatch_by_size,
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    split_by_weight,
)
from turnout.llm.columns import select_id_and_text
from turnout.llm.words import PUNCTUATION, Words
from turnout.operators.joins import broadcast_if_small, lookup_join
from turnout.session import materialize
from turnout.settings import MEBIBYTE, Limit

SEGMENT_BYTES = Limit("spark.turnout.llm.segmentBytes", 8 * MEBIBYTE)

# Number of phrases per search block, which bounds how many a task holds in memory.
BLOCK_PHRASES = Limit("spark.turnout.llm.blockPhrases", 200_000)

# A term is a run of ASCII letters, ASCII digits and non-ASCII characters, with A to Z lowercased.
_TERM = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Sentinel term that matches no word. Its positions are the document boundaries in a segment.
_BOUNDARY_TERM = ""

_POSTINGS_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "term": pa.string(),
        "frequency": pa.int32(),
        "positions": pa.list_(pa.int32()),
        "doc_ids": pa.list_(pa.int64()),
    }
)
_MATCHES_SCHEMA = pa.schema(
    dict.fromkeys(
        ["item_id", "segment", "ordinal", "doc_id", "start", "stop", "gaps"], pa.int64()
    )
)


def extract_terms(text: Column) -> Column:
    """Tokenize text into index terms, returning an empty array for null."""
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(F.coalesce(lowercased, F.lit("")), F.lit(_TERM), 0)


def build_index(documents: DataFrame, folder: str) -> "PositionalIndex":
    """Index every word in the ``text`` column and write to ``folder``, which must not exist."""
    segment_bytes = SEGMENT_BYTES.of(documents.sparkSession)

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_index, batch in enumerate(rebatch_by_size(batches, segment_bytes)):
            yield from _build_segment(
                TaskContext.get().partitionId() << 32 | batch_index, batch
            )

    postings = select_id_and_text(documents).mapInArrow(
        build_postings, from_arrow_schema(_POSTINGS_SCHEMA)
    )
    # Parquet v2 pages store ascending positions with bit-packed delta encoding.
    options = {"parquet.writer.version": "v2", "parquet.enable.dictionary": "false"}
    postings.write.options(**options).parquet(folder)
    return PositionalIndex(documents.sparkSession, folder)


@dataclass(frozen=True)
class PositionalIndex:
    """A stored index. ``segment`` and ``ordinal`` identify a row even if its id is not unique."""

    spark: SparkSession
    folder: str

    def postings(self) -> DataFrame:
        """Read the postings table."""
        return self.spark.read.schema(from_arrow_schema(_POSTINGS_SCHEMA)).parquet(
            self.folder
        )

    def documents(self) -> DataFrame:
        """Return ``segment``, ``ordinal``, ``doc_id`` and ``n_words`` for every indexed row."""

        def to_document_struct(doc_id: Column, ordinal: Column) -> Column:
            word_count = F.get("positions", ordinal + 1) - F.get("positions", ordinal)
            return F.struct(
                ordinal.cast("long").alias("ordinal"),
                doc_id.alias("doc_id"),
                word_count.cast("long").alias("n_words"),
            )

        boundaries = self.postings().where(F.col("term") == _BOUNDARY_TERM)
        return boundaries.select(
            "segment", F.inline(F.transform("doc_ids", to_document_struct))
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of each phrase, given as an ``item_id`` and an array of ``terms``.

        The terms must occur in order within one document, with at most ``slop`` intervening words.
        Returns ``item_id``, ``segment``, ``ordinal``, ``doc_id``, the word offsets ``start`` and
        ``stop`` (exclusive), and ``gaps``, the number of intervening words (0 for an exact match).
        Only the shortest match is returned for each start position. Empty phrases match nothing.
        """
        if slop < 0:
            raise ValueError("slop must not be negative")
        phrases = materialize(
            phrases.select(F.col("item_id").cast("long"), "terms")
            .where(
                (F.array_size("terms") > 0)
                & F.forall("terms", lambda term: term != _BOUNDARY_TERM)
            )
            .distinct()
            .withColumn("phrase", F.monotonically_increasing_id())
        )
        num_blocks = max(1, math.ceil(phrases.count() / BLOCK_PHRASES.of(self.spark)))
        phrases = phrases.withColumn(
            "block", F.pmod(F.xxhash64("phrase"), F.lit(num_blocks))
        )
        term_col = F.explode(F.array_append("terms", _BOUNDARY_TERM)).alias("term")
        query_terms = broadcast_if_small(
            materialize(phrases.select("block", term_col).distinct())
        )

        def search_segment(postings: pa.Table, probes: pa.Table) -> pa.Table:
            matches = _search_segment(postings, probes, slop) if len(probes) else []
            return pa.Table.from_batches(matches, _MATCHES_SCHEMA)

        query_postings = self.postings().join(query_terms, "term")
        probes = _route_phrases(
            phrases, materialize(query_postings.drop("positions", "doc_ids"))
        )
        return (
            query_postings.groupBy("segment", "block")
            .cogroup(probes.groupBy("to_segment", "to_block"))
            .applyInArrow(search_segment, from_arrow_schema(_MATCHES_SCHEMA))
        )


def _build_segment(segment_id: int, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    words = Words.of(batch["text"], PUNCTUATION)
    boundary_columns = [
        [segment_id],
        [_BOUNDARY_TERM],
        [len(batch)],
        [words.offsets],
        [batch["doc_id"].to_pylist()],
    ]
    yield pa.record_batch(
        dict(zip(_POSTINGS_SCHEMA.names, boundary_columns)), schema=_POSTINGS_SCHEMA
    )
    sorted_keys = np.sort(
        words.codes.astype(np.int64) << 32 | np.arange(len(words.codes))
    )
    frequencies = words.counts()
    columns = [
        np.full(len(frequencies), segment_id),
        words.vocabulary,
        frequencies,
        to_list_array(sorted_keys.astype(np.int32), lengths_to_offsets(frequencies)),
        pa.nulls(len(frequencies), _POSTINGS_SCHEMA.field("doc_ids").type),
    ]
    yield pa.record_batch(
        dict(zip(_POSTINGS_SCHEMA.names, columns)), schema=_POSTINGS_SCHEMA
    )


def _route_phrases(phrases: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Pair each phrase with the segments, if any, that contain its rarest term."""
    corpus_frequencies = materialize(
        frequencies.groupBy("term", "block")
        .agg(F.sum("frequency").alias("total"))
        .groupBy("term")
        .agg(F.max("total").alias("total"))
    )
    rarest_terms = (
        lookup_join(
            phrases.select("phrase", F.explode("terms").alias("term")),
            corpus_frequencies,
            "term",
        )
        .groupBy("phrase")
        .agg(F.min_by("term", F.zeroifnull("total")).alias("term"))
    )
    with_rarest_term = materialize(phrases.join(rarest_terms, "phrase"))
    probes = frequencies.join(broadcast_if_small(with_rarest_term), ["block", "term"])
    return probes.selectExpr(
        "segment AS to_segment", "block AS to_block", "item_id", "terms"
    )


class _PostingLists:
    """A segment's posting lists, packed into sorted (term, position) keys for vectorized lookup."""

    def __init__(self, positions: pa.ListArray) -> None:
        self.lengths = positions.value_lengths().to_numpy().astype(np.int64)
        self._offsets = lengths_to_offsets(self.lengths)
        self._positions = positions.flatten().to_numpy()
        self._keys = np.append(
            lengths_to_parent_indices(self.lengths) << 32 | self._positions, 1 << 62
        )

    def positions(self, term_ids: np.ndarray) -> np.ndarray:
        """Return the concatenated posting lists of the given terms."""
        return self._positions[
            concat_ranges(self._offsets[term_ids], self.lengths[term_ids])
        ].astype(np.int64)

    def next_at(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after a position, or ``1 << 31`` if none."""
        next_positions = self._keys[
            np.searchsorted(self._keys, (term_ids << 32) + positions)
        ] - (term_ids << 32)
        return np.minimum(next_positions, 1 << 31)


def _search_segment(
    postings: pa.Table, probes: pa.Table, slop: int
) -> Iterator[pa.RecordBatch]:
    """Yield the matches of the given phrases within one segment."""
    posting_lists = _PostingLists(postings["positions"].combine_chunks())
    (boundary_row,) = postings.filter(
        pc.equal(postings["term"], _BOUNDARY_TERM)
    ).to_pylist()
    doc_offsets = np.array(boundary_row["positions"])
    doc_ids = pa.array(boundary_row["doc_ids"], pa.int64())
    phrase_terms = probes["terms"].combine_chunks()
    item_ids = probes["item_id"].combine_chunks()
    term_ids = (
        pc.index_in(phrase_terms.flatten(), postings["term"])
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    phrase_lengths = phrase_terms.value_lengths().to_numpy()
    for length in np.unique(phrase_lengths):
        rows = np.flatnonzero(phrase_lengths == length)
        phrases = term_ids[
            lengths_to_offsets(phrase_lengths)[rows, None] + np.arange(length)
        ]
        has_all_terms = (phrases >= 0).all(axis=1)
        rows = rows[has_all_terms]
        phrases = phrases[has_all_terms]
        candidate_counts = posting_lists.lengths[phrases].min(axis=1) * (slop + 1)
        for batch_start, batch_stop in split_by_weight(candidate_counts, 1 << 20):
            phrase_indices, starts, ends = _find_occurrences(
                posting_lists, phrases[batch_start:batch_stop], slop
            )
            ordinals = np.searchsorted(doc_offsets, starts, side="right") - 1
            columns = [
                item_ids.take(rows[batch_start + phrase_indices]),
                np.full(len(starts), boundary_row["segment"]),
                ordinals,
                doc_ids.take(ordinals),
                starts - doc_offsets[ordinals],
                ends + 1 - doc_offsets[ordinals],
                ends + 1 - starts - length,
            ]
            yield pa.record_batch(columns, schema=_MATCHES_SCHEMA).filter(
                ends < doc_offsets[ordinals + 1]
            )


def _find_occurrences(
    posting_lists: _PostingLists, phrases: np.ndarray, slop: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Match equal-length phrases and return each match's row index, start and inclusive end."""
    frequency_order = np.argsort(posting_lists.lengths[phrases], axis=1)
    rarest_terms = np.take_along_axis(phrases, frequency_order[:, :1], axis=1).ravel()
    rows = lengths_to_parent_indices(posting_lists.lengths[rarest_terms])
    starts = posting_lists.positions(rarest_terms) - frequency_order[rows, 0]
    # Slop allows earlier starts. Deduplicate them, since two occurrences can yield the same start.
    candidate_starts = starts[:, None] - np.arange(slop + 1)
    rows, starts = np.divmod(
        np.unique((rows[:, None] << 32 | candidate_starts)[candidate_starts >= 0]),
        1 << 32,
    )

    for offsets in frequency_order.T[1:]:
        min_positions = starts + offsets[rows]
        within_slop = (
            posting_lists.next_at(phrases[rows, offsets[rows]], min_positions)
            <= min_positions + slop
        )
        rows = rows[within_slop]
        starts = starts[within_slop]

    # All terms are within slop. Verify their order by greedily taking each earliest occurrence.
    ends = posting_lists.next_at(phrases[rows, 0], starts)
    first_term_matches = ends == starts
    for term_ids in phrases.T[1:]:
        ends = posting_lists.next_at(term_ids[rows], ends + 1)
    is_match = first_term_matches & (ends - starts < phrases.shape[1] + slop)
    return rows[is_match], starts[is_match], ends[is_match]
