"""Test the generic operators against reference implementations and under data skew."""

import math
import random
import statistics
from collections import Counter
from datetime import timedelta
from fractions import Fraction
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.samples import at, make_df
from tests.support import assert_same_rows, collect_as_map, plan_of, collect_records
from turnout.functions.exact import sortable_fraction
from turnout.operators.frames import subtotals
from turnout.operators.histograms import fraction_histogram, histogram
from turnout.operators.joins import fits_broadcast, find_hot_keys, lookup_join
from turnout.operators.quantiles import QUARTILES, describe
from turnout.operators.ranking import number_rows, rank_descending
from turnout.operators.timelines import TimeSlices, build_versions, join_as_of


def largest_partition_share(df) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = Counter(row[0] for row in df.select(F.spark_partition_id()).collect())
    return max(sizes.values()) / sizes.total()


@pytest.fixture
def wide(strained):
    """Yield the ``strained`` session with enough shuffle partitions to measure skew."""
    original_partitions = strained.conf.get("spark.sql.shuffle.partitions")
    strained.conf.set("spark.sql.shuffle.partitions", 16)
    yield strained
    strained.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.mark.parametrize("cells", [4, 65_536])
def test_quartiles_are_exact_regardless_of_pass_count(spark, cells):
    rng = random.Random(1)
    columns = {
        "spread": [10 ** rng.uniform(-3, 6) for _ in range(502)],
        "crowded": [rng.choice([7.0, rng.gauss(7, 1)]) for _ in range(502)],
        "adjacent": [1 + i * 2.0**-52 for i in range(502)],
        "endless": [-math.inf, math.inf, *(rng.uniform(-9, 9) for _ in range(500))],
        "gappy": [rng.choice([None, math.nan, rng.random()]) for _ in range(502)],
    }
    rows = [
        dict(zip(columns, values, strict=True)) for values in zip(*columns.values())
    ]
    for stats in collect_records(
        describe(make_df(spark, rows, dict.fromkeys(columns, "double")), cells)
    ):
        values = np.array(columns[stats["column_name"]], dtype=float)
        assert stats["value_count"] == np.count_nonzero(~np.isnan(values))
        for name, fraction in QUARTILES.items():
            assert stats[name] == pytest.approx(
                np.nanquantile(values, fraction), rel=3e-16, abs=0
            )


@pytest.mark.parametrize("first, stop", [(0, 20_000), (-5000, 20_000), (0, 25_000)])
def test_stddev_is_numerically_stable_for_large_values_with_nulls(spark, first, stop):
    value_expr = (
        "if(id BETWEEN 0 AND 19999, 1000000000000000 + id * id % 1009, NULL) AS id"
    )
    df = spark.range(first, stop).selectExpr(value_expr)
    expected = statistics.stdev(i * i % 1009 for i in range(20_000))
    assert describe(df).first().stddev == pytest.approx(expected, rel=1e-12)


def test_histogram_matches_numpy(spark):
    series = {
        "spread": [random.Random(n).randrange(-40, 89) for n in range(300)],
        "flat": [5] * 3,
    }
    rows = [
        {"series": name, "value": value} for name in series for value in series[name]
    ]
    df = make_df(spark, rows, {"series": "string", "value": "bigint"})
    num_bins = {"spread": 16, "flat": 4, "absent": 3}
    bins = collect_records(histogram(df, num_bins).orderBy("series", "bin"))
    assert {row["series"] for row in bins} == set(series)
    for name, series_bins in groupby(bins, lambda row: row["series"]):
        series_bins = list(series_bins)
        counts, edges = np.histogram(series[name], len(series_bins))
        assert [row["count"] for row in series_bins] == counts.tolist()
        assert [row["lo"] for row in series_bins] + [
            series_bins[-1]["hi"]
        ] == pytest.approx(edges)


def test_fraction_on_bin_edge_falls_in_upper_bin(spark):
    rows = [
        {"series": "rate", "part": numerator, "whole": 10} for numerator in range(1, 9)
    ]
    df = make_df(spark, rows, {"series": "string", "part": "bigint", "whole": "bigint"})
    counts = collect_as_map(fraction_histogram(df, {"rate": 7}), "bin", "count")
    assert counts == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 1, 7: 2}


def test_rank_counts_strictly_higher_scores_within_group(strained):
    rng = random.Random(2)
    totals = [rng.choice([2, 4, 6, 50_000 + i]) for i in range(300)]
    rows = [
        {"id": i, "team": i % 3, "part": rng.choice([0, 1, total // 2]), "whole": total}
        for i, total in enumerate(totals)
    ]
    scores = {row["id"]: Fraction(row["part"], row["whole"]) for row in rows}
    df = make_df(strained, rows, dict.fromkeys(rows[0], "bigint"))
    ranked_df = rank_descending(
        df, sortable_fraction("part", "whole"), "rank", ["team"]
    )
    assert collect_as_map(ranked_df, "id", "rank") == {
        key: 1 + sum(other % 3 == key % 3 and scores[other] > score for other in scores)
        for key, score in scores.items()
    }


def test_number_rows_follows_sort_order_without_skew_from_duplicates(wide):
    df = wide.range(0, 3000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 1500, id) AS value"
    )
    numbered_df = number_rows(df, [F.desc("value")], "number")
    values_by_row_number = collect_as_map(numbered_df, "number", "value")
    expected = sorted((row.value for row in df.collect()), reverse=True)
    assert [values_by_row_number[i] for i in range(1, 3001)] == expected
    assert largest_partition_share(numbered_df) < 0.15


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join_for_both_strategies(spark, strained, how):
    for session, strategy in (
        (spark, "BroadcastHashJoin"),
        (strained, "SortMergeJoin"),
    ):
        df = session.range(600).selectExpr(
            "if(id % 3 = 0, 7, nullif(id % 50, 3)) AS key", "id"
        )
        lookup_df = session.range(30).selectExpr("id AS key", "id * 2 AS value")
        joined_df = lookup_join(df, lookup_df, "key", how)
        assert strategy in plan_of(joined_df)
        assert_same_rows(joined_df, df.join(lookup_df, "key", how))


@pytest.mark.parametrize("hot", ["7", "NULL"])
def test_lookup_join_avoids_hot_key_skew(wide, hot):
    df = wide.range(0, 4000, numPartitions=32).selectExpr(
        f"if(id % 2 = 0, {hot}, id) AS key"
    )
    lookup_df = wide.range(4000).selectExpr("id AS key", "-id AS value")
    assert largest_partition_share(df.join(lookup_df, "key", "left")) > 0.5
    assert largest_partition_share(lookup_join(df, lookup_df, "key")) < 0.15


def test_find_hot_keys_returns_every_key_that_could_cause_a_straggler(wide):
    df = wide.range(1500 * 30).selectExpr("id % 1500 AS key")
    assert find_hot_keys(df, "key").count() == 1500
    dominant_key_df = wide.range(100_000).selectExpr("-1L AS key")
    assert find_hot_keys(df.union(dominant_key_df), "key").collect() == [(-1, 100_000)]


def test_broadcast_size_includes_string_bytes(spark):
    small_df = spark.range(40)
    assert fits_broadcast(small_df.withColumn("name", F.lit("short")))
    assert not fits_broadcast(
        small_df.withColumn("name", F.expr("repeat(string(id), 1000000)"))
    )


UPDATE_SCHEMA = {
    "key": "bigint",
    "at": "timestamp",
    "sequence": "bigint",
    "state": "int",
}


def random_updates(seed: int, keep_probability: float) -> list[dict]:
    """Generate updates, about half on one key, carrying state forward with ``keep_probability``."""
    rng, state, updates = random.Random(seed), 0, []
    for sequence in range(600):
        state = state if rng.random() < keep_probability else rng.choice([0, 1, None])
        timestamp = at("2024-01-01") + timedelta(hours=rng.choice([sequence // 2, 100]))
        key = rng.choice([1, rng.randrange(40)])
        updates.append(
            {"key": key, "at": timestamp, "sequence": sequence, "state": state}
        )
    return updates


def reference_versions(updates: list[dict]) -> list[tuple]:
    versions = []
    for key in sorted({update["key"] for update in updates}):
        by_time = {
            update["at"]: update["state"] for update in updates if update["key"] == key
        }
        runs = [
            (next(times), state)
            for state, times in groupby(sorted(by_time), by_time.get)
        ]
        ends = [start for start, _ in runs[1:]] + [None]
        for version, ((start, state), end) in enumerate(
            zip(runs, ends, strict=True), start=1
        ):
            versions.append((key, version, start, end, end is None, state))
    return versions


@pytest.mark.parametrize("stickiness", [0.3, 0.99])
def test_build_versions_matches_reference_with_time_slicing(strained, stickiness):
    updates = random_updates(3, stickiness)
    df = make_df(strained, updates, UPDATE_SCHEMA)
    assert (1, True) in TimeSlices.of(df, "key", "at").hot.collect()
    versions_df = build_versions(df, "key", "at", "sequence", ["state"]).orderBy(
        "key", "version"
    )
    assert [
        tuple(row.values()) for row in collect_records(versions_df)
    ] == reference_versions(updates)


def test_as_of_join_matches_range_join_with_version_gaps(strained):
    updates_df = make_df(strained, random_updates(4, 0.8), UPDATE_SCHEMA)
    versions_df = build_versions(updates_df, "key", "at", "sequence", ["state"]).filter(
        "version % 5 > 0"
    )
    unmatched = [{"key": None, "at": at("2024-01-05")}, {"key": 1, "at": None}]
    events_df = make_df(strained, random_updates(5, 0) + unmatched, UPDATE_SCHEMA).drop(
        "state"
    )
    in_range = F.expr(
        "e.key = v.key AND valid_from <= at AND (valid_to IS NULL OR at < valid_to)"
    )
    assert_same_rows(
        join_as_of(events_df, versions_df, "key", "at", "then").select(
            *events_df.columns, "then.version"
        ),
        events_df.alias("e")
        .join(versions_df.alias("v"), in_range, "left")
        .select("e.*", "version"),
    )


@pytest.mark.parametrize("seconds", ["id", "1000"])
def test_as_of_join_avoids_hot_key_skew_even_with_identical_timestamps(wide, seconds):
    events_df = wide.range(0, 4000, numPartitions=32).selectExpr(
        "if(id % 2 = 0, 7, id) AS key", f"timestamp_seconds({seconds}) AS at"
    )
    versions_df = wide.range(40).selectExpr(
        "7L AS key",
        "timestamp_seconds(id * 100) AS valid_from",
        "timestamp_seconds(id * 100 + 100) AS valid_to",
    )
    joined_df = join_as_of(events_df, versions_df, "key", "at", "then")
    assert (
        joined_df.filter("then.valid_from <= at AND at < then.valid_to").count() == 2001
    )
    assert largest_partition_share(joined_df) < 0.15


def test_subtotals_distinguish_null_value_from_rolled_up_dimension(spark):
    rows = [{"clinic": None, "n": 1}, {"clinic": "North", "n": 2}]
    df = make_df(spark, rows, {"clinic": "string", "n": "bigint"})
    result_df = subtotals(df, {"total": (), "clinic": ("clinic",)}, n=F.sum("n"))
    assert set(result_df.collect()) == {
        ("total", None, 3),
        ("clinic", None, 1),
        ("clinic", "North", 2),
    }
