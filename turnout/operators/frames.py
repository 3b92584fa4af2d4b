"""Helpers for building reports from aggregates: fixed rows, missing categories and grand totals."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from turnout.session import materialize

# Optional frequency weight: the number of source rows that each row represents.
WEIGHT_COLUMN = "row_weight"

CountFunction = Callable[..., Column]


def make_count_function(df: DataFrame) -> CountFunction:
    """Return a count function with an optional condition, weighted by ``WEIGHT_COLUMN`` if present."""
    if WEIGHT_COLUMN not in df.columns:
        return lambda condition=True: F.count_if(F.lit(condition))
    return lambda condition=True: F.zeroifnull(
        F.sum(F.when(F.lit(condition), F.col(WEIGHT_COLUMN)))
    )


def alias_columns(**columns: object) -> list[Column]:
    """Alias each column or literal with its keyword argument name."""
    return [F.lit(column).alias(name) for name, column in columns.items()]


def create_local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which needs no Python worker to scan."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def aggregate_rows(
    df: DataFrame, row_specs: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Return one row per spec, where a spec maps column names to aggregates or literals.

    All rows are computed in one pass without shuffling the input, so their aggregates may cover
    overlapping rows. Every row is returned even when the input is empty.
    """
    structs = [F.struct(*alias_columns(**spec)) for spec in row_specs]
    return df.agg(F.array(*structs).alias("outputs")).select(F.inline("outputs"))


def fill_categories(
    summary_df: DataFrame, categories_df: DataFrame, count_cols: Sequence[str]
) -> DataFrame:
    """Return one row per category. Missing categories get 0 in ``count_cols`` and null elsewhere."""
    join_keys = [name for name in categories_df.columns if name in summary_df.columns]
    return categories_df.join(summary_df, join_keys, "left").fillna(0, list(count_cols))


def attach_scalars(df: DataFrame, *scalar_dfs: DataFrame) -> DataFrame:
    """Add the columns of single-row DataFrames to every row using scalar subqueries."""
    for scalar_df in scalar_dfs:
        with_struct_df = df.withColumn(
            "_attached", scalar_df.select(F.struct("*")).scalar()
        )
        df = with_struct_df.select(*df.columns, "_attached.*")
    return df


def with_totals(summary_df: DataFrame, **totals: Column) -> DataFrame:
    """Add grand totals to each row of a summary, computing the summary only once."""
    summary_df = materialize(summary_df)
    return attach_scalars(summary_df, summary_df.agg(*alias_columns(**totals)))


def subtotals(
    cells: DataFrame, grains: Mapping[str, Sequence[str]], **aggregates: Column
) -> DataFrame:
    """Roll up pre-aggregated ``cells`` to several named grains, each given as a grouping set.

    Dimensions excluded from a ``grain`` are null in its rows. Starting from pre-aggregated data
    keeps Spark from replicating every raw row once per grain.
    """
    dimensions = list(dict.fromkeys(chain.from_iterable(grains.values())))
    if len({frozenset(group_cols) for group_cols in grains.values()}) < len(grains):
        raise ValueError("every grain needs its own set of dimensions")
    grain_label = F.lit(None)
    for name, group_cols in grains.items():
        grouping_id = sum(
            2**bit
            for bit, column in enumerate(dimensions[::-1])
            if column not in group_cols
        )
        grain_label = F.when(F.grouping_id() == grouping_id, name).otherwise(
            grain_label
        )
    return (
        cells.groupingSets(
            [list(group_cols) for group_cols in grains.values()], *dimensions
        )
        .agg(*alias_columns(grain=grain_label, **aggregates))
        .select("grain", *dimensions, *aggregates)
    )
