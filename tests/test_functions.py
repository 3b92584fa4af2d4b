"""Check column expressions against Python's exact arithmetic and literal expected values."""

import math
import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.samples import at, make_df
from tests.support import collect_records
from turnout.functions.buckets import Buckets, clip
from turnout.functions.exact import half_even, half_up, percent, sortable_fraction
from turnout.functions.identifiers import repaired_id
from turnout.functions.parsing import parse_text
from turnout.functions.times import elapsed_days, utc_date


def evaluate(spark, column_fn, data_type: str, values) -> list:
    df = make_df(spark, ({"x": value} for value in values), {"x": data_type})
    return [
        row["y"] for row in collect_records(df.select(column_fn(F.col("x")).alias("y")))
    ]


def test_rounding_matches_exact_fractions(spark):
    pairs = [{"n": n, "d": d} for n in range(-40, 41) for d in range(1, 13)]
    df = make_df(spark, pairs, {"n": "bigint", "d": "bigint"})
    for n, d, up, even in df.select(
        "n", "d", half_up("n", "d"), half_even("n", "d")
    ).collect():
        assert even == round(Fraction(n, d))
        assert up == math.copysign(math.floor(abs(Fraction(n, d)) + Fraction(1, 2)), n)


def test_percent_breaks_ties_by_rounding_mode(spark):
    assert evaluate(spark, lambda x: percent(1, x, half_up), "bigint", [16, 0]) == [
        6.3,
        None,
    ]
    assert evaluate(spark, lambda x: percent(1, x), "bigint", [16, 0]) == [6.2, None]


def test_sortable_fraction_preserves_order_beyond_double_precision(spark):
    n = 10**11
    assert (n - 1) / n == n / (n + 1)
    lower, higher = evaluate(
        spark, lambda x: sortable_fraction(x - 1, x), "bigint", [n, n + 1]
    )
    assert lower < higher


def test_repairs_patient_ids(spark):
    cases = {
        12345678.5: 123456785,
        4321.125: 4321125,
        -4.25: -425,
        0.00005: 5,
        991365347118553.0: 991365347118553,
        -(2.0**63): -(2**63),
        2.0**63: None,
        math.inf: None,
        math.nan: None,
        None: None,
    }
    assert evaluate(spark, repaired_id, "double", cases) == list(cases.values())


def test_id_repair_uses_shortest_decimal_representation(spark):
    rng = random.Random(0)
    raw_ids = [rng.randrange(10 ** rng.randint(6, 16)) / 10**5 for _ in range(5000)]
    raw_ids += [sign * 2.0**-power for power in range(1, 60) for sign in (1, -3)]
    expected = [
        int(f"{Decimal(repr(x)).normalize():f}".replace(".", "")) for x in raw_ids
    ]
    assert evaluate(spark, repaired_id, "double", raw_ids) == expected


def test_utc_date_ignores_session_time_zone(strained):
    timestamps = [
        "2024-06-10 23:59:59.999999",
        "1969-12-31 12:00",
        "9999-12-30 23:59:59.999999",
    ]
    assert evaluate(strained, utc_date, "timestamp", map(at, timestamps)) == [
        date(2024, 6, 10),
        date(1969, 12, 31),
        date(9999, 12, 30),
    ]


def test_elapsed_days_counts_full_24_hour_periods(spark):
    start = F.lit(at("2024-06-10 23:00"))
    ends = map(at, ["2024-06-11 01:00", "2024-06-11 23:00"])
    assert evaluate(spark, lambda end: elapsed_days(start, end), "timestamp", ends) == [
        0,
        1,
    ]


def test_bucket_upper_bounds_are_inclusive(spark):
    buckets = Buckets((0, 7), ("none", "week", "more")).numbered()
    labels = evaluate(spark, buckets.label, "double", [0.0, 0.01, 7.0, 7.01, None])
    assert labels == ["1. none", "2. week", "2. week", "3. more", None]


@pytest.mark.parametrize(
    "edges, labels", [((1, 2), ("a", "b")), ((2, 1), ("a", "b", "c"))]
)
def test_rejects_invalid_bucket_definitions(edges, labels):
    with pytest.raises(ValueError):
        Buckets(edges, labels)


def test_clip_preserves_nulls(spark):
    clipped = evaluate(spark, lambda x: clip(x, -5, 120), "int", [-9, 40, 131, None])
    assert clipped == [-5, 40, 120, None]


@pytest.mark.parametrize(
    "data_type, cases",
    [
        (
            "int",
            {
                "-7": -7,
                "007": 7,
                " 7": None,
                "7\n": None,
                "7.0": None,
                "2147483648": None,
            },
        ),
        ("double", {"125E-1": 12.5, ".5": 0.5, "NaN": None, "1d": None, "0x1p3": None}),
        (
            "timestamp",
            {
                "2024-06-10T08:00:00Z": at("2024-06-10 08:00"),
                "2024-06-10T08:00:00.25-05:00": at("2024-06-10 13:00:00.25"),
                "2024-06-10T08:00+0530": at("2024-06-10 02:30"),
                "20240610T080000Z": at("2024-06-10 08:00"),
                "20240610T080000,5-05": at("2024-06-10 13:00:00.5"),
                "20240610T0800Z": at("2024-06-10 08:00"),
                "2024-0610T08:00:00Z": None,
                "2024-06-10T08:00:00": None,
                "2024-06-10": None,
                "2024-02-30T08:00:00Z": None,
            },
        ),
    ],
)
def test_text_is_parsed_strictly(strained, data_type, cases):
    parsed = evaluate(
        strained, lambda text: parse_text(text, data_type), "string", cases
    )
    assert parsed == list(cases.values())
