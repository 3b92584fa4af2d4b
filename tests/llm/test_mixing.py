"""Test source mixing by weighted fair queueing against reference scheduling and water-filling."""

import random
from collections import Counter
from itertools import accumulate, cycle

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    read_table_rows,
    with_conflicting_columns,
    tokenize,
)
from turnout import settings
from turnout.llm import queries, recipe, tables
from turnout.llm.columns import with_prefix_sums
from turnout.llm.mixing import cycled_weights, plan_mix
from turnout.operators.frames import create_local_frame
from turnout.operators.joins import fits_broadcast


def make_documents_with_source(spark, rows):
    return documents(spark, rows, "source string")


def make_weights_df(spark, weights: dict):
    return create_local_frame(spark, weights.items(), "source string, weight double")


def reference_source_targets(
    sizes: dict, weights: dict, budget: float, epochs: int
) -> dict:
    targets, remaining = {}, budget * sum(sizes.values())
    caps = {name: epochs * size for name, size in sizes.items()}
    while active_weights := {
        name: weights[name] for name in sizes if name not in targets
    }:
        shares = {
            name: remaining * w / sum(active_weights.values())
            for name, w in active_weights.items()
        }
        capped = {name: caps[name] for name in shares if shares[name] > caps[name]}
        targets |= capped or shares
        remaining -= sum(capped.values())
    return targets


def test_prefix_sums_match_exclusive_running_total(strained):
    result = with_prefix_sums(
        strained.range(500).repartition(4), [F.desc("id")], before="id"
    )
    assert [row.before for row in result.orderBy(F.desc("id")).collect()] == [
        0,
        *accumulate(range(499, 0, -1)),
    ]


def test_weights_cycle_by_code_point_with_null_last(spark):
    names = ["", "B", "a", "src10", "src2", "\uffee", "\U0001f600", None]
    weights_df = cycled_weights(
        make_documents_with_source(spark, [(1, "x", name) for name in names[::-1]]),
        (5, 2, 1),
    )
    assert dict(weights_df.collect()) == dict(zip(names, cycle([5, 2, 1])))


def test_schedules_by_finish_time_until_budget_is_exhausted(crowded):
    rng = random.Random(3)
    weights = {"hot": 1.0, "small": 5.0, None: 2.0}
    rows = [
        (i, "w " * rng.randint(1, 9), rng.choices([*weights], [6, 1, 4])[0])
        for i in range(200)
    ]
    mix = plan_mix(
        make_documents_with_source(crowded, rows),
        make_weights_df(crowded, weights),
        budget=1.0,
        epochs=2,
    )
    schedule = mix.schedule().orderBy("start").collect()
    scheduled_words = Counter()
    finish_times = []
    for entry in schedule:
        assert entry.start == scheduled_words.total()
        scheduled_words[entry.source] += entry.words
        finish_times.append(scheduled_words[entry.source] / weights[entry.source])
    assert finish_times == sorted(finish_times)
    assert (
        0
        <= sum(len(tokenize(text)) for _, text, _ in rows) - scheduled_words.total()
        < 9
    )
    for source in weights:
        source_entries = [entry for entry in schedule if entry.source == source]
        assert [entry.epoch for entry in source_entries] == sorted(
            entry.epoch for entry in source_entries
        )
        first_epoch_ids = [entry.doc_id for entry in source_entries if entry.epoch == 0]
        assert first_epoch_ids != sorted(first_epoch_ids)

    reordered_df = make_documents_with_source(crowded, rows[::-1]).repartition(5)
    reordered_mix = plan_mix(
        reordered_df, make_weights_df(crowded, weights), budget=1.0, epochs=2
    )
    assert reordered_mix.schedule().orderBy("start").collect() == schedule


def test_edge_case_rows_are_reported_once_and_repeated_as_planned(spark):
    rows = [
        *((*row, "odd") for row in EDGE_CASE_DOCUMENTS),
        (20, "left out", "unweighted"),
        (21, None, "empty"),
    ]
    input_df = with_conflicting_columns(make_documents_with_source(spark, rows))
    mix = plan_mix(
        input_df,
        make_weights_df(spark, {"odd": 1, "empty": 1, "absent": 9}),
        budget=3,
        epochs=2,
    )
    sizes = [(doc_id, len(tokenize(text))) for doc_id, text in EDGE_CASE_DOCUMENTS]
    total_words = sum(size for _, size in sizes)
    assert sort_rows(mix.report().drop("source", "copies")) == sort_rows(
        [
            *(
                (doc_id, size, total_words, 2.0 * total_words, 2 * size)
                for doc_id, size in sizes
            ),
            (20, 2, 2, 0.0, 0),
            (21, 0, 0, 0.0, 0),
        ]
    )
    selected_rows = [
        (*row, "odd", *CONFLICTING_COLUMNS)
        for row in EDGE_CASE_DOCUMENTS
        if tokenize(row[1])
    ]
    assert sort_rows(mix.apply(input_df)) == sort_rows(selected_rows * 2)


def test_document_copy_counts_match_schedule(crowded):
    weights = {"hot": 1.0, "small": 9.0, None: 2.0, "never served": 1e-9}
    sources = ["hot"] * 6 + [None] * 3 + ["small", "never served"]
    rows = [(i or None, "w " * (1 + i % 7), sources[i % 11]) for i in range(150)]
    input_df = make_documents_with_source(crowded, rows)
    mix = plan_mix(
        input_df, make_weights_df(crowded, weights), budget=1.2, epochs=3, seed=7
    )
    scheduled_counts = Counter(entry.doc_id for entry in mix.schedule().collect())
    copies = dict(mix.report().select("doc_id", "copies").collect())
    assert copies == {doc_id: scheduled_counts[doc_id] for doc_id, _, _ in rows}
    assert set(copies.values()) == {0, 1, 2, 3}
    assert (
        Counter(row.doc_id for row in mix.apply(input_df).collect()) == scheduled_counts
    )


def test_avoids_shuffling_text_when_ids_exceed_broadcast_threshold(spark, medium_dir):
    session = spark.newSession()
    session.conf.set(settings.BROADCAST_BYTES.key, 10_000)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    input_df = tables.documents(session, medium_dir)
    assert not fits_broadcast(input_df.select("doc_id"))
    mixed_df = recipe.build_source_mix(input_df).apply(input_df)
    assert (
        "Exchange hashpartitioning"
        not in mixed_df._jdf.queryExecution().executedPlan().toString()
    )


def test_finish_time_ties_are_broken_by_source(spark):
    input_df = make_documents_with_source(spark, [(1, "x", "b"), (2, "x", "a")])
    mix = plan_mix(input_df, make_weights_df(spark, {"a": 1, "b": 1}), budget=0.5)
    assert mix.apply(input_df).collect() == [(2, "x", "a")]


def test_empty_input_returns_empty_mix(spark):
    empty_df = make_documents_with_source(spark, [])
    assert plan_mix(empty_df, cycled_weights(empty_df, [1])).report().collect() == []


def test_query_samples_each_source_close_to_target(spark, medium_dir):
    sizes = Counter()
    max_doc_sizes = Counter()
    sampled_words = Counter()
    for source, text in read_table_rows(medium_dir, "documents", "source", "text"):
        sizes[source] += len(tokenize(text))
        max_doc_sizes[source] = max(max_doc_sizes[source], len(tokenize(text)))
    targets = reference_source_targets(
        sizes, dict(zip(sorted(sizes), cycle([5, 2, 1]))), 1.5, 2
    )
    for row in queries.source_mix(spark, medium_dir).collect():
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - targets[source]) <= max_doc_sizes[source]
        for source in sizes
    )


@pytest.mark.parametrize("session, doc_id", [("spark", 1), ("crowded", None)])
def test_budget_cutoff_can_fall_between_duplicate_rows(request, session, doc_id):
    spark = request.getfixturevalue(session)
    rows = [(doc_id, "w w", "repeated")] * 60 + [
        (i, "w w", "varied") for i in range(60)
    ]
    input_df = make_documents_with_source(spark, rows)
    weights_df = make_weights_df(spark, {"repeated": 1, "varied": 1})
    mix = plan_mix(input_df, weights_df, budget=1.5, epochs=2)
    copies = Counter((row.source, row.copies) for row in mix.report().collect())
    assert copies == {
        (source, num_copies): 30
        for source in ("repeated", "varied")
        for num_copies in (1, 2)
    }
    rows_per_source = Counter(row.source for row in mix.apply(input_df).collect())
    assert rows_per_source == {"repeated": 90, "varied": 90}
