"""A class-based bigram language model (Brown et al., 1992) for scoring text fluency.

``P(word | previous word) = P(class | previous class) * P(word | class)``. Text is tokenized by
splitting on ASCII whitespace, lowercasing ASCII letters and appending one end token.

Every training word has its own count and emission probability. Frequent words are assigned to
classes individually. Rare words have too little context for that, so they are grouped by suffix and
assigned together, which also gives out-of-vocabulary words a class. Words are identified by
64-bit hashes.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.llm.batches import rebatch_by_size, to_list_array, lengths_to_offsets
from turnout.llm.columns import select_id_and_text
from turnout.llm.exchange import (
    BOUNDARY,
    SHARD_SCHEMA,
    Clustering,
    NeighbourLayout,
    cluster,
)
from turnout.llm.words import Words, find, splitmix64
from turnout.session import materialize
from turnout.settings import Limit

# How many of the most frequent words have their counts broadcast; the rest are looked up by join.
CACHED_WORDS = Limit("spark.turnout.llm.cachedWords", 1 << 18)

_PSEUDO_COUNT = 0.5
_ENDING_BYTES = 3
_MIN_COUNT_TO_MOVE_ALONE = 10
_COUNTING_CHUNK_BYTES = 8 << 20
_PARTIAL_SCORES_SCHEMA = "doc_id long, n_tokens long, known long, emitted double, stepped double, rare array<long>"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _Lexicon:
    """Maps words to clustering units using a broadcast of cached word hashes, counts and units."""

    cached: Broadcast
    endings: int

    def look_up(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hash, cached count (0 on a cache miss) and unit of each vocabulary word."""
        cached_hashes, counts, units = self.cached.value
        hashes = words.hashes().view(np.int64)
        # A cache miss returns index -1, which selects the sentinel 0 at the end of both arrays.
        indices = find(cached_hashes, hashes)
        word_units = units[indices]
        return (
            hashes,
            counts[indices],
            np.where(word_units, word_units, _suffix_units(words, self.endings)),
        )


@dataclass(frozen=True)
class ClassBigramModel:
    """A trained class bigram model. ``vocabulary`` holds the hash and count of every word."""

    vocabulary: DataFrame
    clustering: Clustering
    class_types: np.ndarray
    _lexicon: _Lexicon

    def classes_of(self, text: str) -> list[int]:
        """Return the class of each word in the text."""
        words = Words.of(pa.array([text]))
        return self.clustering.class_of[
            self._lexicon.look_up(words)[2][words.codes]
        ].tolist()

    def score(self, documents: DataFrame) -> DataFrame:
        """Score the full text of every row.

        Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
        ``base_score`` (unigram log10 probability with add-0.5 smoothing), ``score`` (log10
        probability under this model) and ``perplexity``. Other columns are ignored. Null or empty
        text is scored as a single end token. Rows with null or duplicate ids are scored normally.
        Empty input produces no rows.
        """
        lexicon = self._lexicon
        class_of = self.clustering.class_of
        transition_scores = self._steps()
        class_sizes = self.clustering.transitions.sum(axis=1)
        n_end_tokens = int(class_sizes[BOUNDARY])
        train_tokens = int(class_sizes.sum())

        def score_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in rebatch_by_size(batches):
                yield _partial_scores(
                    chunk, lexicon, class_of, transition_scores, n_end_tokens
                )

        partial_scores = materialize(
            select_id_and_text(documents)
            .mapInArrow(score_chunks, _PARTIAL_SCORES_SCHEMA)
            .withColumn("row", F.monotonically_increasing_id())
        )
        # Uncached words were scored as out-of-vocabulary. Correct those that occurred in training.
        corrections = (
            partial_scores.select("row", F.explode("rare").alias("word"))
            .join(self.vocabulary.select("word", "count"), "word")
            .groupBy("row")
            .agg(
                F.count("*").alias("also_known"),
                F.sum(F.log10(1 + F.col("count") / _PSEUDO_COUNT)).alias(
                    "also_emitted"
                ),
            )
        )
        emission_score = F.col("emitted") + F.zeroifnull("also_emitted")
        log_unigram_total = np.log10(
            train_tokens
            + _PSEUDO_COUNT * (self.class_types.sum() + bool(n_end_tokens) + 1)
        )
        score = emission_score + F.col("stepped")
        return (
            partial_scores.drop("rare")
            .join(corrections, "row", "left")
            .select(
                "doc_id",
                "n_tokens",
                (F.col("known") + F.zeroifnull("also_known")).alias("n_known"),
                F.lit(train_tokens).cast("long").alias("train_tokens"),
                (emission_score - F.col("n_tokens") * float(log_unigram_total)).alias(
                    "base_score"
                ),
                score.alias("score"),
                F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
            )
        )

    def _steps(self) -> np.ndarray:
        """Return log10(transition probability / next class's emission total) for each class pair.

        Transitions are smoothed towards the class unigram distribution. Each class reserves one
        pseudo-count for an unseen word; the boundary class assigns it to the end token instead.
        """
        counts = self.clustering.transitions
        class_sizes = counts.sum(axis=1)
        n_classes = len(counts)
        prior = (class_sizes + 1) / (class_sizes.sum() + n_classes)
        transition_probs = (counts + n_classes * prior) / (
            class_sizes[:, None] + n_classes
        )
        return np.log10(
            transition_probs / (class_sizes + _PSEUDO_COUNT * (self.class_types + 1))
        )


def train_language_model(
    documents: DataFrame,
    classes: int = 64,
    free_words: int = 16_384,
    endings: int = 4096,
    max_sweeps: int = 12,
) -> ClassBigramModel:
    """Train a model by counting words and bigrams, then clustering the words into classes.

    ``classes``, ``free_words`` (the maximum number of individually clustered words) and ``endings``
    (the number of suffix buckets for the rest) control model size; all tokens are counted regardless.
    Rows are not deduplicated. Empty input gives an empty vocabulary and uniform class probabilities.
    Reaching ``max_sweeps`` without converging gives a coarser model and logs a warning.
    """
    if classes < 2 or endings < 1:
        raise ValueError("a model needs at least two classes and one group of endings")
    texts = select_id_and_text(documents).select("text")
    vocabulary = materialize(_count_words(texts, endings))
    lexicon, unit_types = _build_lexicon(vocabulary, free_words, endings)
    layout = NeighbourLayout(len(unit_types))

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_size(batches, _COUNTING_CHUNK_BYTES):
            words = Words.of(chunk["text"])
            units = _with_end_tokens(lexicon.look_up(words)[2], words, BOUNDARY)
            yield layout.count(np.roll(units, 1), units)

    counts = layout.add_up(texts.mapInArrow(count_bigrams, SHARD_SCHEMA))
    clustering = cluster(counts, layout, classes, max_sweeps)
    if not clustering.converged:
        log.warning(
            "word classes were not seen to converge within %d sweeps", max_sweeps
        )
    class_types = np.bincount(clustering.class_of, unit_types, classes)
    return ClassBigramModel(vocabulary, clustering, class_types, lexicon)


def _suffix_units(words: Words, n_buckets: int) -> np.ndarray:
    """Hash each vocabulary word's suffix to a unit id from 1 to ``n_buckets``."""
    return 1 + (
        splitmix64(words.affixes(_ENDING_BYTES, from_end=True)) % n_buckets
    ).astype(np.int32)


def _with_end_tokens(values: np.ndarray, words: Words, end_value: int) -> np.ndarray:
    """Map each token to its vocabulary word's value, appending ``end_value`` after each text."""
    return np.insert(values[words.codes], words.offsets[1:], end_value)


def _count_words(texts: DataFrame, endings: int) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_size(batches, _COUNTING_CHUNK_BYTES):
            words = Words.of(chunk["text"])
            columns = [
                words.hashes().view(np.int64),
                _suffix_units(words, endings),
                words.counts(),
            ]
            yield pa.record_batch(columns, ["word", "ending", "count"])

    partial_counts = texts.mapInArrow(
        count_partition, "word long, ending int, count long"
    )
    return partial_counts.groupBy("word", "ending").agg(F.sum("count").alias("count"))


def _build_lexicon(
    vocabulary: DataFrame, free_words: int, endings: int
) -> tuple[_Lexicon, np.ndarray]:
    """Return the lexicon and the number of word types (distinct words) in each unit."""
    spark = vocabulary.sparkSession
    cache_limit = max(free_words, CACHED_WORDS.of(spark))
    # Safe to collect: N tokens have at most sqrt(2 N) distinct counts. Cutoffs never split ties.
    histogram = vocabulary.groupBy("count").agg(F.count("*").alias("words")).toArrow()
    histogram = histogram.sort_by([("count", "descending")])
    distinct_counts = histogram["count"].to_numpy()
    cumulative_words = np.cumsum(histogram["words"].to_numpy())

    def get_count_cutoff(top_n: int) -> int:
        return int(distinct_counts[cumulative_words > top_n].max(initial=0))

    frequent_words = vocabulary.filter(F.col("count") > get_count_cutoff(cache_limit))
    cached = frequent_words.toArrow().sort_by("word")
    counts = cached["count"].to_numpy()
    max_grouped_count = max(get_count_cutoff(free_words), _MIN_COUNT_TO_MOVE_ALONE - 1)
    ungrouped_indices = np.argsort(-counts, kind="stable")[
        : np.count_nonzero(counts > max_grouped_count)
    ]
    units = np.zeros(len(counts) + 1, np.int32)
    units[ungrouped_indices] = 1 + endings + np.arange(len(ungrouped_indices))

    unit_types = np.append(np.zeros(1 + endings), np.ones(len(ungrouped_indices)))
    suffix_counts = (
        vocabulary.filter(F.col("count") <= max_grouped_count)
        .groupBy("ending")
        .count()
        .toArrow()
    )
    unit_types[suffix_counts["ending"].to_numpy()] = suffix_counts["count"].to_numpy()
    broadcast_cache = spark.sparkContext.broadcast(
        (cached["word"].to_numpy(), np.append(counts, 0), units)
    )
    return _Lexicon(broadcast_cache, endings), unit_types


def _partial_scores(
    chunk: pa.RecordBatch,
    lexicon: _Lexicon,
    class_of: np.ndarray,
    transition_scores: np.ndarray,
    n_end_tokens: int,
) -> pa.RecordBatch:
    """Return each text's partial scores from cached counts, and the hashes of its uncached words."""
    words = Words.of(chunk["text"])
    hashes, cached_counts, units = lexicon.look_up(words)
    classes = _with_end_tokens(class_of[units], words, BOUNDARY)
    counts = _with_end_tokens(cached_counts, words, n_end_tokens)
    n_tokens = words.lengths().astype(np.int64) + 1
    starts = lengths_to_offsets(n_tokens)[:-1]
    is_rare = (cached_counts == 0)[words.codes]
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "n_tokens": n_tokens,
            "known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
            "emitted": np.add.reduceat(np.log10(counts + _PSEUDO_COUNT), starts),
            # Each text ends with the boundary class, which is also the next text's start context.
            "stepped": np.add.reduceat(
                transition_scores[np.roll(classes, 1), classes], starts
            ),
            "rare": to_list_array(
                hashes[words.codes[is_rare]], lengths_to_offsets(is_rare)[words.offsets]
            ),
        }
    )
