"""Toxicity scoring with a factorization machine over hashed term features.

An insult or a group's name may be harmless alone but abusive in combination. A linear model cannot
express that; the factorization machine's pairwise interactions can.

The terms of a text are its words and their stems, so variants of a slur share parameters. A term's
feature value grows with the number of distinct words that contain it. Values are normalized by only
the fourth root of the text length, which keeps spurious matches from accumulating in a long text
without masking a short toxic passage. Each term is hashed to a feature with a weight and factors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.llm.batches import (
    CHUNK_BYTES,
    rebatch_by_size,
    run_bounds,
    lengths_to_offsets,
    release_memory,
    run_starts,
    split_by_weight,
    estimate_text_bytes,
)
from turnout.llm.columns import select_id_and_text
from turnout.llm.factorization import FactorizationMachine, SparseRows, TrainingConfig
from turnout.llm.words import PUNCTUATION, Words, splitmix64
from turnout.operators.joins import lookup_join
from turnout.session import materialize

TOXICITY_THRESHOLD = 0.7

_HASH_BITS = 20
_NUM_FEATURES = 1 << _HASH_BITS
_FEATURES_PER_BLOCK = 1 << 12
_FETCH_PARTITIONS = 16
_STEM_BYTES = (4, 5, 6)

# Length normalization: a smoothing term added to the distinct word count, and a typical count.
_FEW_WORDS, _USUAL_WORDS = 10, 200

# The minimum prior scale of a weight, and the G statistic (p of about 1e-6) at which a feature
# receives half of the additional scale implied by its class association.
_LEAST_SPREAD, _HALF_TRUSTED = 0.03, 24.0
# Prior scale of the factors when pairwise interactions outperform the linear model.
_WIDE_FACTOR_PRIOR_SCALE = 0.2
# A training partition with fewer texts has too little signal, regardless of their length.
_MIN_TEXTS = 256

_SPARSE_BLOCK_SCHEMA = "block long, places binary, lines binary"


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier backed by a factorization machine over hashed term features."""

    machine: FactorizationMachine

    def score(self, text: Column) -> Column:
        """Return the probability, from 0 to 1, that the text as a whole is toxic.

        The score depends only on the text. Null and empty texts score like any text without words.
        """
        # Broadcast arrays are written directly to a file; capturing them in the UDF would copy them.
        parameters = self.machine.bias, self.machine.weights, self.machine.factors
        parameters_broadcast = SparkContext.getOrCreate().broadcast(parameters)

        def predict(texts: pa.Array) -> pa.Array:
            model = FactorizationMachine(*parameters_broadcast.value)
            scores = np.zeros(len(texts))
            for start, stop in split_by_weight(estimate_text_bytes(texts), CHUNK_BYTES):
                scores[start:stop] = model.predict(_extract_features(texts[start:stop]))
            release_memory()
            return pa.array(scores)

        return F.arrow_udf(predict, "double")(text.cast("string"))


def train_toxicity(
    documents_df: DataFrame,
    labels_df: DataFrame,
    max_entries: int = 4_000_000,
    config: TrainingConfig = TrainingConfig(
        steps=200, batch_rows=32, factor_spread=0.02, epochs=2
    ),
) -> ToxicityModel:
    """Train on all terms of all texts whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Texts are hashed into partitions of about ``max_entries`` non-zero feature values. One model is
    fitted per partition, and the models are averaged.

    Null ids and null labels are ignored. An id with conflicting labels counts as toxic. Identical
    texts are deduplicated and labeled toxic if at least half of them are. Other columns are ignored.
    With no labels every score is 0.5, and with a single class it is the smoothed toxic rate.
    """
    doc_labels_df = materialize(
        labels_df.filter(F.col("toxic").isNotNull())
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.bool_or(F.col("toxic").cast("boolean")).alias("toxic"))
    )
    examples_df = materialize(
        lookup_join(select_id_and_text(documents_df), doc_labels_df, "doc_id", "inner")
        .groupBy("text")
        .agg((2 * F.count_if("toxic") >= F.count("*")).alias("toxic"))
    )
    num_texts, num_toxic = examples_df.agg(F.count("*"), F.count_if("toxic")).first()
    if num_toxic in (0, num_texts):
        bias = np.log([(num_toxic + 1) / (num_texts - num_toxic + 1)])
        weights = np.zeros(_NUM_FEATURES, np.float32)
        return ToxicityModel(
            FactorizationMachine(bias, weights, np.zeros((0, _NUM_FEATURES)))
        )
    term_counts = _count_terms(examples_df)
    prior_scales = _compute_prior_scales(term_counts)
    num_partitions = max(
        1, min(math.ceil(term_counts.sum() / max_entries), num_texts // _MIN_TEXTS)
    )
    text_hash = F.xxhash64(F.lit(config.seed), "text")
    train_df = examples_df.withColumns(
        {"lot": text_hash, "share": F.pmod(text_hash, num_partitions).cast("int")}
    )
    initial_factors = _fit_factors_if_better(
        train_df.filter(F.col("share") == 0), prior_scales, config
    )
    if initial_factors is not None:
        config = _widen_factor_prior(config)
    return ToxicityModel(
        _fit_averaged_model(
            train_df, num_partitions, prior_scales, config, initial_factors
        )
    )


def drop_toxic(
    documents_df: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the rows whose ``text`` scores below the threshold, preserving all columns."""
    return documents_df.filter(model.score(F.col("text")) < threshold)


def _hash_terms(words: Words) -> np.ndarray:
    """Return the feature ids of each vocabulary word, with -1 for a stem longer than the word."""
    longest_stems = words.affixes(max(_STEM_BYTES))
    stem_hashes = (
        splitmix64(longest_stems & np.uint64(256**size - 1)) for size in _STEM_BYTES
    )
    feature_ids = (
        np.stack([words.hashes(), *stem_hashes], axis=1) >> (64 - _HASH_BITS)
    ).astype(np.int64)
    return np.where(words.sizes()[:, None] >= (0, *_STEM_BYTES), feature_ids, -1)


def _distinct_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and vocabulary code of each word, deduplicated within each text."""
    pairs = np.sort(words.owners() << 32 | words.codes)
    pairs = pairs[run_starts(pairs)]
    return pairs >> 32, pairs.astype(np.int32)


def _extract_features(texts: pa.Array) -> SparseRows:
    words = Words.of(texts, PUNCTUATION)
    text_indices, codes = _distinct_words(words)
    feature_ids = _hash_terms(words)[codes]
    packed_keys, counts = np.unique(
        (text_indices[:, None] << 32 | feature_ids)[feature_ids >= 0],
        return_counts=True,
    )
    relative_lengths = (
        np.bincount(text_indices, minlength=len(texts)) + _FEW_WORDS
    ) / _USUAL_WORDS
    values = np.log2(1 + counts) / relative_lengths[packed_keys >> 32] ** 0.25
    offsets = np.searchsorted(packed_keys >> 32, np.arange(len(texts) + 1))
    return SparseRows(packed_keys.astype(np.int32), values.astype(np.float32), offsets)


def _pieces(feature_ids: np.ndarray, vectors: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Serialize one vector per feature into sparse blocks. ``feature_ids`` must be ascending."""
    block_ids, local_indices = np.divmod(feature_ids, _FEATURES_PER_BLOCK)
    rows = [
        {
            "block": int(block_ids[start]),
            "places": local_indices[start:stop].astype(np.int16).tobytes(),
            "lines": vectors[start:stop].astype(np.float32).tobytes(),
        }
        for start, stop in run_bounds(block_ids)
    ]
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _unpack_block(
    block_id: int, index_bytes: bytes, vector_bytes: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a sparse block into its feature ids and their vectors."""
    feature_ids = block_id * _FEATURES_PER_BLOCK + np.frombuffer(
        index_bytes, np.int16
    ).astype(np.int64)
    return feature_ids, np.frombuffer(vector_bytes, np.float32).reshape(
        len(feature_ids), -1
    )


def _sum_blocks(blocks_df: DataFrame, vector_size: int) -> DataFrame:
    """Sum the vectors of each feature into one row per block, omitting all-zero sums."""

    def sum_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((_FEATURES_PER_BLOCK, vector_size))
        for row in (row for batch in batches for row in batch.to_pylist()):
            vectors = np.frombuffer(row["lines"], np.float32).reshape(-1, vector_size)
            sums[np.frombuffer(row["places"], np.int16)] += vectors
        nonzero_indices = np.flatnonzero(sums.any(axis=1))
        yield from _pieces(
            row["block"] * _FEATURES_PER_BLOCK + nonzero_indices, sums[nonzero_indices]
        )

    return blocks_df.groupBy("block").applyInArrow(sum_vectors, _SPARSE_BLOCK_SCHEMA)


def _fetch_blocks(blocks_df: DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Stream each block's feature ids and vectors to the driver by partition to limit memory use.

    The shuffle lets all blocks be computed in parallel, though partitions are fetched sequentially.
    """
    return (
        _unpack_block(*row)
        for row in blocks_df.repartition(_FETCH_PARTITIONS).toLocalIterator()
    )


def _count_terms(examples_df: DataFrame) -> np.ndarray:
    """Count each feature's occurrences among the distinct words of toxic and of non-toxic texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, _NUM_FEATURES))
        for chunk in rebatch_by_size(batches):
            words = Words.of(chunk["text"], PUNCTUATION)
            text_indices, codes = _distinct_words(words)
            is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)[text_indices]
            hashes = _hash_terms(words)
            word_indices, _ = np.nonzero(hashes >= 0)
            for class_index, class_codes in enumerate(
                (codes[is_toxic], codes[~is_toxic])
            ):
                doc_freqs = np.bincount(class_codes, minlength=len(hashes))
                counts[class_index] += np.bincount(
                    hashes[hashes >= 0], doc_freqs[word_indices], _NUM_FEATURES
                )
        active_features = np.flatnonzero(counts.any(axis=0))
        yield from _pieces(active_features, counts[:, active_features].T)

    parallelism = examples_df.sparkSession.sparkContext.defaultParallelism
    partial_counts_df = examples_df.coalesce(parallelism).mapInArrow(
        count_partition, _SPARSE_BLOCK_SCHEMA
    )
    totals = np.zeros((_NUM_FEATURES, 2), np.float32)
    for feature_ids, sums in _fetch_blocks(_sum_blocks(partial_counts_df, 2)):
        totals[feature_ids] = sums
    return totals


def _compute_prior_scales(term_counts: np.ndarray) -> np.ndarray:
    """Scale each weight's prior by the strength and significance of its class association."""
    class_totals = term_counts.sum(axis=0, dtype=np.float64)[:, None]
    class_priors = (class_totals + 1) / (class_totals.sum() + 2)

    def compute_block_scales(block: np.ndarray) -> np.ndarray:
        observed = block.T.astype(np.float64, order="C")
        expected = np.maximum(observed.sum(axis=0), 1) * class_priors
        g_statistic = 2 * (observed * np.log(np.maximum(observed, 1) / expected)).sum(
            axis=0
        )
        toxic_freq, clean_freq = 1 + observed / class_priors
        confidence = g_statistic**2 / (g_statistic**2 + _HALF_TRUSTED**2)
        return (
            _LEAST_SPREAD + confidence * np.log(toxic_freq / clean_freq) ** 2 / 3
        ).astype(np.float32)

    return np.concatenate(
        [
            *map(
                compute_block_scales,
                np.split(term_counts, _NUM_FEATURES // _FEATURES_PER_BLOCK),
            )
        ]
    )


def _build_training_set(examples: pa.Table) -> tuple[SparseRows, np.ndarray]:
    """Return the features and labels in an order that does not depend on input partitioning."""
    examples = examples.sort_by("lot")
    feature_batches = [
        _extract_features(chunk["text"])
        for chunk in rebatch_by_size(examples.to_batches())
    ]
    features = SparseRows(
        np.concatenate([batch.columns for batch in feature_batches]),
        np.concatenate([batch.values for batch in feature_batches]),
        lengths_to_offsets(
            np.concatenate([np.diff(batch.offsets) for batch in feature_batches])
        ),
    )
    return features, examples["toxic"].to_numpy()


def _widen_factor_prior(config: TrainingConfig) -> TrainingConfig:
    return replace(
        config, factor_spread=max(config.factor_spread, _WIDE_FACTOR_PRIOR_SCALE)
    )


def _fit_factors_if_better(
    sample_df: DataFrame, prior_scales: np.ndarray, config: TrainingConfig
) -> Broadcast | None:
    """Fit and broadcast wide-prior factors if they outperform a linear model on a 20% holdout.

    Otherwise return ``None``, since a wide prior would only overfit to spurious interactions.
    """

    def compare_models(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, labels = _build_training_set(pa.Table.from_batches(batches))
        holdout_indices, train_indices = np.split(
            np.arange(len(features)), [len(features) // 5]
        )

        def compute_log_loss(model: FactorizationMachine) -> float:
            likelihoods = np.abs(
                ~labels[holdout_indices] - model.predict(features.take(holdout_indices))
            )
            return -np.log(np.maximum(likelihoods, 1e-9)).sum()

        linear_model, pairwise_model = (
            FactorizationMachine.fit(
                features.take(train_indices),
                labels[train_indices],
                prior_scales,
                trial_config,
            )
            for trial_config in (replace(config, rank=0), _widen_factor_prior(config))
        )
        if compute_log_loss(pairwise_model) < compute_log_loss(linear_model):
            active_features = np.flatnonzero(pairwise_model.factors.any(axis=0))
            yield from _pieces(
                active_features, pairwise_model.factors[:, active_features].T
            )

    factors = np.zeros((config.rank, _NUM_FEATURES), np.float32)
    for feature_ids, vectors in _fetch_blocks(
        sample_df.groupBy("share").applyInArrow(compare_models, _SPARSE_BLOCK_SCHEMA)
    ):
        factors[:, feature_ids] = vectors.T
    return (
        sample_df.sparkSession.sparkContext.broadcast(factors)
        if factors.any()
        else None
    )


def _fit_averaged_model(
    train_df: DataFrame,
    num_partitions: int,
    prior_scales: np.ndarray,
    config: TrainingConfig,
    initial_factors: Broadcast | None,
) -> FactorizationMachine:
    """Fit one model per partition and average them, weighting each feature by document frequency.

    Scores are invariant to factor rotation, so all models share an initialization to stay aligned.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, labels = _build_training_set(pa.Table.from_batches(batches))
        warm_start = None if initial_factors is None else initial_factors.value
        model = FactorizationMachine.fit(
            features, labels, prior_scales, config, warm_start
        )
        active_features, doc_freqs = np.unique(features.columns, return_counts=True)
        # Encode the bias as the weight of one extra feature that is present in every text.
        vectors = np.zeros((len(active_features) + 1, 2 + config.rank), np.float32)
        vectors[:, 0], vectors[:, 1] = 1, np.append(
            model.weights[active_features], model.bias
        )
        vectors[:-1, 2:] = model.factors[:, active_features].T
        yield from _pieces(
            np.append(active_features, _NUM_FEATURES),
            vectors * np.append(doc_freqs, len(features))[:, None],
        )

    by_partition = train_df.repartitionById(num_partitions, "share").groupBy("share")
    weighted_sums_df = _sum_blocks(
        by_partition.applyInArrow(fit_partition, _SPARSE_BLOCK_SCHEMA), 2 + config.rank
    )
    bias = np.zeros(1, np.float32)
    parameters = np.zeros((1 + config.rank, _NUM_FEATURES), np.float32)
    for feature_ids, sums in _fetch_blocks(weighted_sums_df):
        means = sums[:, 1:] / sums[:, :1]
        if feature_ids[0] == _NUM_FEATURES:
            bias[0] = means[0, 0]
        else:
            parameters[:, feature_ids] = means.T
    return FactorizationMachine(bias, parameters[0], parameters[1:])
