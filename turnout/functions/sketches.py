"""Fixed-size sketches for fast estimates. They are mergeable, allowing multi-stage aggregation."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers give a 0.8% standard error. Small groups use sparse storage and are nearly exact.
_LOG2_REGISTERS = 14

# The typical rank error is 0.1%. Results are exact for groups up to this size.
_QUANTILE_SKETCH_SIZE = 1000

_TASKS_PER_SHARD = 512


def shard() -> Column:
    """Return an extra first-stage grouping key so that no task has to merge all partial sketches."""
    return F.floor(F.spark_partition_id() / _TASKS_PER_SHARD).alias("shard")


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate non-null integers or strings into a HyperLogLog sketch."""
    return F.hll_sketch_agg(value, _LOG2_REGISTERS)


def estimate_distinct(sketch_column: str) -> Column:
    """Merge HyperLogLog sketches and estimate their combined distinct count.

    An unmerged sketch's estimate depends on insertion order. Merging the sketch with itself makes
    the estimate depend only on the set of values.
    """
    merged = F.hll_union_agg(sketch_column)
    return F.hll_sketch_estimate(F.hll_union(merged, merged))


def quantile_sketch(value: Column | str) -> Column:
    """Aggregate non-null doubles into a KLL sketch, which retains a random subset of the values."""
    return F.kll_sketch_agg_double(value, _QUANTILE_SKETCH_SIZE)


def estimate_quantiles(
    sketch_column: str, probabilities: Mapping[str, float]
) -> dict[str, Column]:
    """Merge KLL sketches into named quantiles. Each is an observed value, or null if none exist."""
    merged = F.kll_merge_agg_double(sketch_column, _QUANTILE_SKETCH_SIZE)
    quantiles = F.kll_sketch_get_quantile_double(
        merged, F.lit(list(probabilities.values()))
    )
    quantiles = F.when(F.kll_sketch_get_n_double(merged) > 0, quantiles)
    return {name: quantiles[index] for index, name in enumerate(probabilities)}
