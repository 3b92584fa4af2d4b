"""Tests for the toxicity model's numerics and held-out accuracy. The insults are synthetic."""

import tracemalloc
import zlib
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)
from turnout.llm import queries
from turnout.llm.factorization import FactorizationMachine, SparseRows, TrainingConfig
from turnout.llm.toxicity import drop_toxic, train_toxicity
from turnout.operators.frames import create_local_frame


def to_sparse_rows(dense: np.ndarray) -> SparseRows:
    rows, columns = np.nonzero(dense)
    return SparseRows(
        columns, dense[rows, columns], np.searchsorted(rows, range(len(dense) + 1))
    )


def labels(spark, rows):
    return create_local_frame(spark, rows, "doc_id long, toxic int")


def score_texts(spark, model, texts) -> list[float]:
    scored_df = documents(spark, enumerate(texts)).select(
        "doc_id", model.score(F.col("text"))
    )
    return [score for _, score in sorted(scored_df.collect())]


def test_predictions_match_pairwise_sum_and_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    dense = rng.random((6, 5)) * (rng.random((6, 5)) < 0.6) * np.arange(6)[:, None] / 5
    model = FactorizationMachine(*(rng.normal(size=shape) for shape in (1, 5, (3, 5))))
    y_true = np.arange(6) % 2
    weights = model.factors.T @ model.factors
    pairwise = sum(
        weights[i, j] * dense[:, i] * dense[:, j] for i, j in combinations(range(5), 2)
    )
    logits = model.bias + dense @ model.weights + pairwise
    assert model.predict(to_sparse_rows(dense)) == pytest.approx(
        1 / (1 + np.exp(-logits))
    )

    def log_loss():
        return -np.log(np.abs(1 - y_true - model.predict(to_sparse_rows(dense)))).mean()

    parameters = model.bias, model.weights, model.factors
    for values, gradient in zip(
        parameters, model.gradients(to_sparse_rows(dense), y_true), strict=True
    ):
        for index in np.ndindex(values.shape):
            loss_before = log_loss()
            values[index] += 1e-7
            assert (log_loss() - loss_before) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


@pytest.mark.parametrize("rank, learnt", [(4, True), (0, False)])
def test_learning_feature_interactions_requires_latent_factors(rank, learnt):
    # XOR pattern: each of two words is toxic with one of two groups and benign with the other.
    dense = np.array(
        [[a, 1 - a, b, 1 - b] for a, b in product([0.0, 1.0], repeat=2)] * 50
    )
    is_toxic = dense[:, 0] == dense[:, 2]
    model = FactorizationMachine.fit(
        to_sparse_rows(dense), is_toxic, np.ones(4), TrainingConfig(rank=rank)
    )
    assert ((model.predict(to_sparse_rows(dense)) >= 0.7) == is_toxic).all() == learnt


@pytest.mark.parametrize("session, max_entries", [("spark", 10**6), ("crowded", 1000)])
def test_insult_is_toxic_only_when_paired_with_a_group(request, session, max_entries):
    spark = request.getfixturevalue(session)
    phrases = ["", "grubnoses", "Martians", "Martians are grubnoses!"]
    doc_rows = [(i, f"{random_text(i, 40)} {phrases[i % 4]}") for i in range(400)]
    label_rows = [(i, int(i % 4 == 3)) for i in range(400)]
    labels_df = labels(spark, [*label_rows, (None, 1), (0, None), (3, 0), (999, 1)])
    model = train_toxicity(
        with_conflicting_columns(documents(spark, doc_rows)),
        labels_df,
        max_entries=max_entries,
    )
    *benign_scores, toxic_score = score_texts(
        spark, model, [f"{random_text(500, 40)} {phrase}" for phrase in phrases]
    )
    assert max(benign_scores) < 0.3 and toxic_score >= 0.7


def test_keeps_edge_case_rows_and_drops_long_text_with_toxic_suffix(spark):
    insults = ["grubnose", "slimetoe", "mudbrain", "dustwit"]
    suffixes = insults * 20 + [""] * 320
    doc_rows = [
        (i, f"{random_text(i, 150)} {suffix}") for i, suffix in enumerate(suffixes)
    ]
    labels_df = labels(spark, [(i, int(i < 80)) for i in range(400)])
    model = train_toxicity(documents(spark, doc_rows), labels_df)
    toxic_rows = [
        (20, "GRUBNOSES, again"),
        (None, f"{random_text(1, 20_000)} {' '.join(insults)}"),
    ]
    filtered_df = drop_toxic(
        with_conflicting_columns(documents(spark, [*EDGE_CASE_DOCUMENTS, *toxic_rows])),
        model,
    )
    assert sort_rows(filtered_df) == sort_rows(
        (*row, *CONFLICTING_COLUMNS) for row in EDGE_CASE_DOCUMENTS
    )
    null_score, empty_score = score_texts(spark, model, [None, ""])
    assert 0 < null_score == empty_score < 0.1
    assert drop_toxic(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("marks, expected", [([], 1 / 2), ([(1, 0), (2, 0)], 1 / 4)])
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, marks, expected
):
    model = train_toxicity(
        documents(spark, [(1, "a"), (2, None)]), labels(spark, marks)
    )
    assert score_texts(spark, model, ["a", None]) == pytest.approx([expected] * 2)


def test_query_precision_and_recall_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    y_true = dict(read_table_rows(data_dir, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, data_dir).collect()
    assert len(rows) == len(read_table_rows(data_dir, "documents", "doc_id"))
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    outcomes = [
        (y_true[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in y_true
    ]
    tp, fn, fp = map(outcomes.count, [(1, 1), (1, 0), (0, 1)])
    assert tp / (tp + fn) > 0.85 and tp / (tp + fp) > 0.97


def test_held_out_labels_do_not_affect_scores(spark, small_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{small_dir}/documents.parquet")
    flip_expr = "if(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic) AS toxic"
    labels_df = spark.read.parquet(f"{small_dir}/labels.parquet")
    labels_df.selectExpr("doc_id", flip_expr).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert sort_rows(queries.toxicity_scores(spark, str(tmp_path))) == sort_rows(
        queries.toxicity_scores(spark, small_dir)
    )


@pytest.mark.parametrize("count, max_entries", [(400, 10**6), (1600, 1000)])
def test_learns_word_pair_interactions_from_text(spark, count, max_entries):
    phrases = [
        "grubnose Martians",
        "slimetoe Venusians",
        "grubnose Venusians",
        "slimetoe Martians",
    ]
    doc_rows = [(i, f"{random_text(i, 40)} {phrases[i % 4]}") for i in range(count)]
    labels_df = labels(spark, [(i, int(i % 4 < 2)) for i in range(count)])
    model = train_toxicity(
        documents(spark, doc_rows), labels_df, max_entries=max_entries
    )
    scores = score_texts(
        spark, model, [f"{random_text(5000, 40)} {phrase}" for phrase in phrases]
    )
    assert min(scores[:2]) >= 0.7 and max(scores[2:]) < 0.3


def test_training_is_robust_to_duplicates_of_a_long_toxic_document(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    texts = dict(read_table_rows(data_dir, "documents", "doc_id", "text"))
    y_true = dict(read_table_rows(data_dir, "labels", "doc_id", "toxic"))
    test_ids = sorted(
        doc_id for doc_id in y_true if zlib.crc32(str(doc_id).encode()) % 3 == 1
    )
    train_ids = sorted(y_true.keys() - test_ids)
    longest_id = max(
        (doc_id for doc_id in train_ids if y_true[doc_id]), key=lambda i: len(texts[i])
    )
    train_ids += [longest_id] * (len(train_ids) // 2)
    train_df = documents(spark, enumerate(map(texts.get, train_ids)))
    model = train_toxicity(
        train_df, labels(spark, enumerate(map(y_true.get, train_ids)))
    )
    is_flagged = np.array(score_texts(spark, model, map(texts.get, test_ids))) >= 0.7
    is_toxic = np.array([y_true[doc_id] == 1 for doc_id in test_ids])
    assert is_flagged[is_toxic].mean() > 0.85 and is_toxic[is_flagged].mean() > 0.97


@pytest.mark.parametrize(
    "toxic_remarks", [(0, 1), (0, 2)], ids=["pairs", "single words"]
)
def test_driver_keeps_a_single_model_copy_in_memory(spark, toxic_remarks):
    # The phrases are synthetic.
    phrases = [
        "grubnose Martians",
        "slimetoe Venusians",
        "grubnose Venusians",
        "slimetoe Martians",
    ]
    doc_rows = [(i, f"{random_text(i, 40)} {phrases[i % 4]}") for i in range(400)]
    train_df = documents(spark, doc_rows)
    labels_df = labels(spark, [(i, int(i % 4 in toxic_remarks)) for i in range(400)])
    tracemalloc.start()
    try:
        model = train_toxicity(train_df, labels_df)
        scores = score_texts(
            spark, model, [f"{random_text(5000, 40)} {phrase}" for phrase in phrases]
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert [score >= 0.7 for score in scores] == [i in toxic_remarks for i in range(4)]
    assert peak_bytes < 1.75 * (
        model.machine.weights.nbytes + model.machine.factors.nbytes
    )
