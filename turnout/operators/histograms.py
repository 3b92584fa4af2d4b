"""Equal-width histograms that assign values to bins using exact arithmetic.

Bins span a series' minimum to its maximum, or half a unit on either side if the two are equal.
Each bin includes its lower edge, and the last also includes its upper edge. Empty bins are kept.
The caller lists the series, so the broadcast per-series bounds are only a few rows.
"""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.functions.exact import integer_divide, sortable_fraction, to_wide_decimal
from turnout.operators.frames import alias_columns


def histogram(
    df: DataFrame,
    bins: Mapping[str, int],
    units: Mapping[str, int] | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Bin the integer ``value`` column of ``df`` for each ``series``, ignoring nulls.

    ``bins`` maps each series to its number of bins. A series in ``units`` is measured in fractions
    of a unit, such as hundredths of a day, and its edges are reported in whole units. Returns
    ``series``, ``bin``, ``lo``, ``hi`` and ``count``.
    """
    df = df.filter(F.isnotnull("value"))
    unit = _lookup_by_series({series: (units or {}).get(series, 1) for series in bins})
    min_value = F.min("value")
    max_value = F.max("value")
    bounds_df = df.groupBy("series").agg(
        *alias_columns(
            least=min_value,
            span=max_value - min_value,
            start=min_value.cast("double"),
            stop=max_value.cast("double"),
            unit=unit,
            bins=_lookup_by_series(bins),
        )
    )
    with_bounds_df = df.join(F.broadcast(bounds_df), "series")
    count_expr = F.sum(weight) if weight else F.count("*")
    return _count_bins(
        with_bounds_df, F.col("value") - F.col("least"), F.col("span"), count_expr
    )


def fraction_histogram(df: DataFrame, bins: Mapping[str, int]) -> DataFrame:
    """Bin the fraction ``part`` / ``whole`` for each ``series``, as in :func:`histogram`."""
    df = df.filter("whole > 0")
    fraction = F.struct("part", "whole")
    sort_key = sortable_fraction("part", "whole")
    min_fraction = F.min_by(fraction, sort_key)
    max_fraction = F.max_by(fraction, sort_key)
    bounds_df = df.groupBy("series").agg(
        *alias_columns(
            least=min_fraction,
            greatest=max_fraction,
            start=min_fraction.part / min_fraction.whole,
            stop=max_fraction.part / max_fraction.whole,
            unit=1,
            bins=_lookup_by_series(bins),
        )
    )

    def scaled_offset_from_min(numerator: str, denominator: str) -> Column:
        return to_wide_decimal(numerator) * F.col("least.whole") - to_wide_decimal(
            denominator
        ) * F.col("least.part")

    # Express both offsets from the minimum fraction over a common denominator.
    offset = scaled_offset_from_min("part", "whole") * F.col("greatest.whole")
    span = scaled_offset_from_min("greatest.part", "greatest.whole") * F.col("whole")
    return _count_bins(
        df.join(F.broadcast(bounds_df), "series"), offset, span, F.count("*")
    )


def _lookup_by_series(mapping: Mapping[str, int]) -> Column:
    return F.create_map(*map(F.lit, chain.from_iterable(mapping.items())))[
        F.col("series")
    ]


def _count_bins(
    df: DataFrame, offset: Column, span: Column, count_expr: Column
) -> DataFrame:
    num_bins = F.col("bins")
    # 64-bit arithmetic nearly always suffices; fall back to decimals on overflow.
    raw_index = F.coalesce(
        integer_divide(F.try_multiply(offset, num_bins), span),
        integer_divide(to_wide_decimal(offset) * num_bins, span),
    )
    bin_index = F.when(span == 0, integer_divide(num_bins, 2)).otherwise(
        F.least(raw_index, num_bins - 1)
    )
    series_cols = ("series", "start", "stop", "unit", "bins")
    counts_df = (
        df.groupBy(*series_cols, (bin_index + 1).cast("int").alias("bin"))
        .agg(count_expr.alias("count"))
        .groupBy(*series_cols)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("counts")
        )
        .withColumn("bin", F.explode(F.sequence(F.lit(1), num_bins)))
    )
    unit = F.col("unit").cast("double")
    padding = F.when(F.col("start") == F.col("stop"), unit / 2).otherwise(0.0)
    start = F.col("start") - padding
    stop = F.col("stop") + padding

    def bin_edge(index: Column) -> Column:
        inner_edge = (start * (num_bins - index) + stop * index) / (num_bins * unit)
        return (
            F.when(index == 0, start / unit)
            .when(index == num_bins, stop / unit)
            .otherwise(inner_edge)
        )

    return counts_df.select(
        "series",
        "bin",
        *alias_columns(
            lo=bin_edge(F.col("bin") - 1),
            hi=bin_edge(F.col("bin")),
            count=F.zeroifnull(F.try_element_at("counts", "bin")),
        ),
    )
