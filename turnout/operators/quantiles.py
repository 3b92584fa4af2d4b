"""Exact summary statistics for columns of any cardinality.

Spark's exact ``percentile`` collects all of a column's distinct values in one task. This module
instead finds the value at a given position by iterative histogram refinement: split the candidate
range into equal-width bins, keep the bin where the cumulative count passes the position, and repeat.
Each pass is one scan that shuffles only bin counts and shrinks the range by a factor of tens of
thousands.
"""

import math
import sys
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnout.functions.identifiers import nan_to_null
from turnout.operators.frames import (
    WEIGHT_COLUMN,
    CountFunction,
    aggregate_rows,
    make_count_function,
    create_local_frame,
    alias_columns,
)
from turnout.session import materialize

QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}
SEARCH_BINS = 65_536

_SEARCH_SCHEMA = (
    "column_name string, position bigint, low double, high double, below bigint, inside bigint, "
    "mean double, squares double"
)


class _QuantileSearch(NamedTuple):
    """Search state for the value at ``position`` in a sorted column, bounded by ``[low, high]``.

    ``inside`` counts the values in that range and ``below`` counts those before it. ``squares`` is
    the whole column's sum of squared deviations from ``mean``, or None until a pass computes it.
    """

    column_name: str
    position: int
    low: float
    high: float
    below: int
    inside: int
    mean: float
    squares: float | None

    @property
    def found(self) -> bool:
        return self.low == self.high

    def cells_per_unit(self, num_bins: int) -> float | None:
        """Return the scale factor that maps a value to its bin, or None for one bin per value.

        Multiplying by a power of two is exact, so the two bounds always fall in different bins.
        """
        float_max = sys.float_info.max
        half_width = min(self.high, float_max) / 2 - max(self.low, -float_max) / 2
        if self.inside <= num_bins or half_width < num_bins / float_max:
            return None
        return 2.0 ** math.floor(math.log2(num_bins / 2 / half_width))


def describe(df: DataFrame, num_bins: int = SEARCH_BINS) -> DataFrame:
    """Compute each column's count, mean, sample stddev, min, max and interpolated quartiles.

    Nulls and NaN are ignored, and timestamps are treated as Unix epoch seconds. Rows are weighted
    by ``WEIGHT_COLUMN`` if present. ``df`` is scanned several times, so it should be stored or
    materialized.

    The standard deviation is computed in the first refinement pass, using the full column's mean.
    This avoids the precision loss of a running mean on large, closely spaced values such as IDs.
    """
    value_cols = df.drop(WEIGHT_COLUMN).columns
    count_fn = make_count_function(df)
    numeric_df = df.select(
        *(nan_to_null(F.col(name).cast("double")).alias(name) for name in value_cols),
        (F.col(WEIGHT_COLUMN) if WEIGHT_COLUMN in df.columns else F.lit(1)).alias(
            WEIGHT_COLUMN
        ),
    )
    stats_df = materialize(
        aggregate_rows(
            numeric_df, (_summary_aggregates(name, count_fn) for name in value_cols)
        )
    )
    searches = [
        _QuantileSearch(
            row.column_name,
            position,
            row.min_value,
            row.max_value,
            0,
            value_count,
            row.mean,
            None,
        )
        for row in stats_df.collect()
        if (value_count := row.value_count)
        for position in _neighbouring_positions(value_count)
    ]
    value_by_position = F.map_from_entries(F.collect_list(F.struct("position", "low")))
    resolved_df = (
        _resolve_searches(numeric_df, searches, num_bins)
        .groupBy("column_name")
        .agg(*alias_columns(value_at=value_by_position, squares=F.max("squares")))
    )
    # A constant column needs no refinement pass. Its sum of squares is 0, or NaN if its value is infinite.
    sum_of_squares = F.greatest(
        F.coalesce("squares", F.col("max_value") - F.col("min_value")), F.lit(0)
    )
    degrees_of_freedom = F.col("value_count") - 1
    return stats_df.join(resolved_df, "column_name", "left").select(
        "column_name",
        "value_count",
        "mean",
        F.when(
            degrees_of_freedom > 0, F.sqrt(sum_of_squares / degrees_of_freedom)
        ).alias("stddev"),
        "min_value",
        *(
            _interpolate_quantile(quantile).alias(name)
            for name, quantile in QUARTILES.items()
        ),
        "max_value",
        "row_count",
    )


def _summary_aggregates(col_name: str, count_fn: CountFunction) -> dict[str, object]:
    value_count = count_fn(F.isnotnull(col_name))
    return {
        "column_name": col_name,
        "row_count": count_fn(),
        "value_count": value_count,
        "mean": F.try_divide(
            F.sum(F.col(col_name) * F.col(WEIGHT_COLUMN)), value_count
        ),
        "min_value": F.min(col_name),
        "max_value": F.max(col_name),
    }


def _neighbouring_positions(value_count: int) -> set[int]:
    positions = [quantile * (value_count - 1) for quantile in QUARTILES.values()]
    return {*map(math.floor, positions), *map(math.ceil, positions)}


def _interpolate_quantile(quantile: float) -> Column:
    position = (F.col("value_count") - 1) * quantile
    lower = F.try_element_at("value_at", F.floor(position))
    upper = F.try_element_at("value_at", F.ceil(position))
    return F.when(lower == upper, lower).otherwise(
        lower + (upper - lower) * (position % 1)
    )


def _resolve_searches(
    numeric_df: DataFrame, searches: Sequence[_QuantileSearch], num_bins: int
) -> DataFrame:
    """Refine each search to a single value, collecting at most six rows per column to the driver."""
    resolved = [search for search in searches if search.found]
    pending = [search for search in searches if not search.found]
    resolved_df = create_local_frame(numeric_df.sparkSession, resolved, _SEARCH_SCHEMA)
    if not pending:
        return resolved_df
    narrowed_df = _narrow_searches(numeric_df, pending, num_bins)
    if all(search.cells_per_unit(num_bins) is None for search in pending):
        return resolved_df.unionByName(narrowed_df)
    return _resolve_searches(
        numeric_df,
        resolved + [_QuantileSearch(*row) for row in narrowed_df.collect()],
        num_bins,
    )


def _narrow_searches(
    numeric_df: DataFrame, searches: Sequence[_QuantileSearch], num_bins: int
) -> DataFrame:
    """Run one refinement pass for the pending searches. Those with the same range share bin counts."""
    positions_by_range: dict[tuple, list[int]] = {}
    for search in searches:
        range_key = (
            search.column_name,
            search.low,
            search.high,
            search.cells_per_unit(num_bins),
        )
        positions_by_range.setdefault((*range_key, search.below), []).append(
            search.position
        )
    moments_by_col = {
        search.column_name: (search.mean, search.squares) for search in searches
    }
    ranges_df = F.broadcast(
        create_local_frame(
            numeric_df.sparkSession,
            [
                (range_id, *key, positions_by_range[key], *moments_by_col[key[0]])
                for range_id, key in enumerate(positions_by_range)
            ],
            "range int, column_name string, start double, stop double, scale double, "
            "skipped bigint, positions array<bigint>, mean double, squares double",
        )
    )
    value = F.col("value")
    weight = F.col(WEIGHT_COLUMN)
    deviation = value - F.col("mean")
    deviation_aggs = alias_columns(
        linear=F.sum(weight * deviation), square=F.sum(weight * deviation * deviation)
    )
    bin_counts_df = (
        numeric_df.unpivot(
            WEIGHT_COLUMN, sorted(moments_by_col), "column_name", "value"
        )
        .join(ranges_df, "column_name")
        .filter(value.between(F.col("start"), F.col("stop")))
        .groupBy(
            "range", F.coalesce(F.rint(value * F.col("scale")), value).alias("cell")
        )
        .agg(
            *alias_columns(low=F.min(value), high=F.max(value), inside=F.sum(weight)),
            *deviation_aggs,
        )
    )
    cumulative_window = Window.partitionBy("range").orderBy("cell")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    value_count, deviation_sum, sum_of_squares = (
        F.sum(name).over(full_window) for name in ("inside", "linear", "square")
    )
    preceding_count = F.sum("inside").over(cumulative_window) - F.col("inside")
    return (
        bin_counts_df.withColumns(
            {
                "before": preceding_count,
                "measured": sum_of_squares
                - deviation_sum * deviation_sum / value_count,
            }
        )
        .join(ranges_df, "range")
        .withColumn("squares", F.coalesce("squares", "measured"))
        .withColumn("below", F.col("skipped") + F.col("before"))
        .withColumn("position", F.explode("positions"))
        .filter("below <= position AND position < below + inside")
        .select(*_QuantileSearch._fields)
    )
