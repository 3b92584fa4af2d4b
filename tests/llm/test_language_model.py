"""Test the class-based bigram model against reference counts and on held-out text."""

import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    read_table_rows,
    with_conflicting_columns,
    tokenize,
)
from turnout.llm import queries
from turnout.llm.exchange import (
    SHARD_SCHEMA,
    NeighbourLayout,
    class_likelihood,
    move_gains,
)
from turnout.llm.language_model import train_language_model

END_TOKEN = " "
PARTS_OF_SPEECH = [
    ["the", "a", "this", "every"],
    ["cat", "dog", "nurse", "child", "robot"],
    ["sleeps", "runs", "waits", "sings"],
]


def random_sentences(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        rng.choice(words) for _ in range(count) for words in PARTS_OF_SPEECH
    )


def reference_unigram_stats(train_counts, text):
    tokens = [*tokenize(text), END_TOKEN]
    smoothed_total = train_counts.total() + 0.5 * (len(train_counts) + 1)
    score = math.fsum(
        math.log10((train_counts[token] + 0.5) / smoothed_total) for token in tokens
    )
    return (
        len(tokens),
        sum(token in train_counts for token in tokens),
        train_counts.total(),
        score,
    )


def count_tokens(texts) -> Counter:
    return Counter(token for text in texts for token in (*tokenize(text), END_TOKEN))


@pytest.fixture(scope="module")
def grammar(spark):
    texts = [random_sentences(seed, 5) for seed in range(60)]
    return texts, train_language_model(
        documents(spark, enumerate(texts)), classes=8, endings=16
    )


def test_move_gains_match_recomputed_likelihood():
    rng = np.random.default_rng(0)
    tokens = rng.integers(0, 9, 300)
    class_of = np.array([0, 1, 1, 2, 2, 2, 3, 3, 1])
    layout = NeighbourLayout(9)

    def count_transitions(classes):
        counts = np.zeros((4, 4))
        np.add.at(counts, (classes[np.roll(tokens, 1)], classes[tokens]), 1)
        return counts

    bigram_counts = layout.count(np.roll(tokens, 1), tokens)
    ((units, profiles, repeats),) = layout.profiles([bigram_counts], class_of, 4)
    for unit in units:
        gains = move_gains(
            count_transitions(class_of), class_of[unit], profiles[unit], repeats[unit]
        )
        for target, gain in enumerate(gains):
            new_classes = np.where(units == unit, target, class_of)
            expected = class_likelihood(
                count_transitions(new_classes)
            ) - class_likelihood(count_transitions(class_of))
            assert gain == pytest.approx(expected, abs=1e-8)


def test_partial_counts_aggregate_across_shards(spark):
    layout = NeighbourLayout(2500)
    tokens = np.random.default_rng(1).integers(0, 2500, (2, 3, 4000))
    partial_counts = pa.Table.from_batches(
        [layout.count(*pair) for pair in zip(*tokens)]
    )
    total_counts = layout.add_up(
        spark.createDataFrame(partial_counts, SHARD_SCHEMA)
    ).toArrow()
    assert len(total_counts) == layout.shards > 1
    for units, profiles, _ in layout.profiles(
        total_counts.to_batches(), np.zeros(2500, int), 1
    ):
        for side, side_tokens in enumerate(tokens):
            assert (
                profiles[:, side, 0]
                == np.bincount(side_tokens.ravel(), minlength=2500)[units]
            ).all()


def test_no_class_mixes_parts_of_speech(grammar):
    _, model = grammar
    classes = [set(model.classes_of(" ".join(words))) for words in PARTS_OF_SPEECH]
    assert sum(map(len, classes)) == len(set.union(*classes))
    assert model.clustering.converged
    assert np.count_nonzero(model.clustering.class_of == 0) == 1


def test_scores_match_formula_and_prefer_grammatical_order(spark, grammar):
    texts, model = grammar
    counts = count_tokens(texts)
    class_of = {END_TOKEN: 0} | {
        word: model.classes_of(word)[0] for word in {*counts, "new"} - {END_TOKEN}
    }
    transition_counts = Counter(
        pair
        for text in texts
        for pair in pairwise(map(class_of.get, [END_TOKEN, *text.split(), END_TOKEN]))
    )
    class_counts = Counter(map(class_of.get, counts.elements()))
    vocab_sizes = Counter(map(class_of.get, counts))

    def compute_probability(prev_token, token):
        prev_class = class_of[prev_token]
        cur_class = class_of[token]
        prior = (class_counts[cur_class] + 1) / (counts.total() + 8)
        emission = (
            (counts[token] + 0.5)
            / (class_counts[cur_class] + 0.5 * (vocab_sizes[cur_class] + 1))
            if cur_class
            else 1
        )
        return (
            (transition_counts[prev_class, cur_class] + 8 * prior)
            / (class_counts[prev_class] + 8)
            * emission
        )

    assert 0.99 < sum(compute_probability("the", token) for token in counts) <= 1
    eval_texts = ["The cat sleeps", "sleeps cat the", "a new waits", ""]
    scored = sorted(model.score(documents(spark, enumerate(eval_texts))).collect())
    for row, text in zip(scored, eval_texts, strict=True):
        bigrams = pairwise([END_TOKEN, *tokenize(text), END_TOKEN])
        assert row.score == pytest.approx(
            sum(math.log10(compute_probability(*bigram)) for bigram in bigrams)
        )
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))
    assert scored[0].score > scored[0].base_score > scored[1].score


def test_edge_case_counts_are_exact_with_small_word_cache(crowded):
    train_rows = [*EDGE_CASE_DOCUMENTS[::2], (10, "same same one")]
    model = train_language_model(
        with_conflicting_columns(documents(crowded, train_rows)),
        classes=3,
        free_words=2,
        endings=4,
        max_sweeps=1,
    )
    counts = count_tokens(text for _, text in train_rows)
    scored = model.score(
        with_conflicting_columns(documents(crowded, EDGE_CASE_DOCUMENTS))
    ).collect()
    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_DOCUMENTS
    )
    for row in scored:
        assert row[1:5] == pytest.approx(
            reference_unigram_stats(counts, dict(EDGE_CASE_DOCUMENTS)[row.doc_id]),
            rel=1e-10,
        )
        assert -math.inf < row.score < 0


def test_model_trained_on_empty_corpus_can_score(spark):
    model = train_language_model(documents(spark, []), classes=4, endings=3)
    assert model.score(documents(spark, [])).collect() == []
    (row,) = model.score(documents(spark, [(1, "two words")])).collect()
    assert tuple(row) == pytest.approx((1, 3, 0, 0, 0.0, 3 * math.log10(1 / 4), 4.0))


def test_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_text(
    spark, medium_dir
):
    texts = dict(read_table_rows(medium_dir, "documents", "doc_id", "text"))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    counts = count_tokens(
        text for doc_id, text in texts.items() if doc_id not in held_out_ids
    )
    rows = queries.fluency_scores(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert row.held_out == (row.doc_id in held_out_ids)
        assert row[2:6] == pytest.approx(
            reference_unigram_stats(counts, texts[row.doc_id]), rel=1e-10
        )
    assert sum(row.score > row.base_score for row in rows if row.held_out) > 0.9 * len(
        held_out_ids
    )


@pytest.mark.parametrize("max_sweeps, reported", [(1, True), (12, False)])
def test_logs_non_convergence_at_max_sweeps(spark, caplog, max_sweeps, reported):
    train_df = documents(
        spark, [(seed, random_sentences(seed, 5)) for seed in range(60)]
    )
    train_language_model(train_df, classes=8, endings=16, max_sweeps=max_sweeps)
    assert ("converge" in caplog.text) == reported
