"""Operators that deduplicate a DataFrame to one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key; nulls sort lowest.

    Uses an aggregate rather than a window, so each task reduces a hot key to a single row
    before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_row = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_latest")
    return (
        df.groupBy(*keys).agg(latest_row).select(*keys, "_latest.*").select(*df.columns)
    )


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one arbitrary row per key. Aggregating a struct is cheaper than ``dropDuplicates``."""
    any_row = F.any_value(F.struct(*df.drop(key).columns)).alias("_copy")
    return df.groupBy(key).agg(any_row).select(key, "_copy.*").select(*df.columns)
