"""Column-level profiling for any table."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField, TimestampType

from turnout.functions.identifiers import nan_to_null
from turnout.functions.sketches import (
    distinct_sketch,
    estimate_distinct,
    estimate_quantiles,
    quantile_sketch,
    shard,
)
from turnout.operators.frames import (
    WEIGHT_COLUMN,
    aggregate_rows,
    fill_categories,
    create_local_frame,
    alias_columns,
    union_by_name,
)
from turnout.operators.quantiles import QUARTILES, describe
from turnout.session import run_concurrently, materialize

_PROFILE_SCHEMA = (
    "column_name string, kind string, row_count bigint, null_count bigint, distinct_count bigint, "
    "top_value string, top_count bigint, mean double, stddev double, min_value double, "
    "q25 double, median double, q75 double, max_value double"
)


def table_shape(df: DataFrame) -> DataFrame:
    """Return each column's position, name and data type, along with the table's row count."""
    row_count = F.count("*")
    return aggregate_rows(
        df,
        (
            {
                "position": position,
                "column_name": name,
                "data_type": data_type,
                "row_count": row_count,
            }
            for position, (name, data_type) in enumerate(df.dtypes, start=1)
        ),
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per column and value (cast to string) in one pass, including nulls."""
    strings_df = df.select(*(F.col(name).cast("string") for name in columns))
    return (
        strings_df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("row_count"))
    )


def value_frequencies(
    df: DataFrame, columns: Sequence[str], allowed_values: Mapping[str, Collection[str]]
) -> DataFrame:
    """Return value counts, flagging values outside a column's allowed values as ``unexpected``.

    Nulls are flagged for columns in ``allowed_values`` and omitted for all other columns.
    """
    is_unexpected = F.lit(False)
    for name, values in allowed_values.items():
        is_allowed = F.col("value").isin(*values).eqNullSafe(True)
        is_unexpected |= (F.col("column_name") == name) & ~is_allowed
    counts_df = value_counts(df, columns).withColumn("unexpected", is_unexpected)
    return counts_df.filter("value IS NOT NULL OR unexpected")


def _column_kind(field: StructField) -> str:
    if isinstance(field.dataType, NumericType):
        return "number"
    return "time" if isinstance(field.dataType, TimestampType) else "text"


def table_profile(df: DataFrame) -> DataFrame:
    """Return null counts per column, with frequencies for text and exact statistics for the rest.

    Text and small-integer columns, such as flags and ages, share one value-count aggregation. Only
    wider numeric types and timestamps need separate scans.
    """
    column_kinds = {field.name: _column_kind(field) for field in df.schema}
    text_columns = [name for name, kind in column_kinds.items() if kind == "text"]
    timestamp_columns = [name for name, kind in column_kinds.items() if kind == "time"]
    code_columns = [
        name for name, kind in df.dtypes if kind in ("tinyint", "smallint", "int")
    ]
    remaining_df = df.drop(*text_columns, *code_columns)

    def profile_from_counts() -> list[DataFrame]:
        if not text_columns and not code_columns:
            return []
        counts_df = materialize(value_counts(df, [*text_columns, *code_columns]))
        return [
            _profile_text_columns(counts_df, text_columns),
            *([_profile_code_columns(counts_df, code_columns)] if code_columns else []),
        ]

    def profile_from_rows() -> list[DataFrame]:
        return (
            [_profile_numeric_columns(describe(remaining_df), timestamp_columns)]
            if remaining_df.columns
            else []
        )

    count_profiles, scan_profiles = run_concurrently(
        df.sparkSession, profile_from_counts, profile_from_rows
    )
    return union_by_name(
        [
            create_local_frame(df.sparkSession, [], _PROFILE_SCHEMA),
            *count_profiles,
            *scan_profiles,
        ]
    )


def _profile_code_columns(counts_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    column_name = F.col("column_name")
    value = F.col("value")
    weighted_df = counts_df.filter(column_name.isin(list(columns))).select(
        *(F.when(column_name == column, value).alias(column) for column in columns),
        F.col("row_count").alias(WEIGHT_COLUMN),
    )
    # The weights count each row once per column, so divide by the number of columns.
    row_count = F.expr(f"row_count div {len(columns)}")
    return _profile_numeric_columns(
        describe(weighted_df).withColumn("row_count", row_count)
    )


def _profile_text_columns(counts_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    row_count = F.col("row_count")
    is_not_null = F.isnotnull("value")
    most_frequent = F.min(
        F.when(is_not_null, F.struct((-row_count).alias("rarity"), "value"))
    )
    profile_df = counts_df.groupBy("column_name").agg(
        *alias_columns(
            row_count=F.sum(row_count),
            null_count=F.sum(F.when(~is_not_null, row_count)),
            distinct_count=F.count("value"),
            top_value=most_frequent.value,
            top_count=-most_frequent.rarity,
        )
    )
    column_kinds = [(name, "text") for name in columns]
    columns_df = create_local_frame(
        counts_df.sparkSession, column_kinds, "column_name string, kind string"
    )
    return fill_categories(
        profile_df, columns_df, ["row_count", "null_count", "distinct_count"]
    )


def _profile_numeric_columns(
    stats_df: DataFrame, timestamp_columns: Sequence[str] = ()
) -> DataFrame:
    is_timestamp = F.col("column_name").isin(list(timestamp_columns))
    return stats_df.withColumns(
        {
            "kind": F.when(is_timestamp, "time").otherwise("number"),
            "null_count": F.col("row_count") - F.col("value_count"),
            "stddev": F.when(~is_timestamp, F.col("stddev")),
        }
    ).drop("value_count")


def approximate_profile(df: DataFrame) -> DataFrame:
    """Estimate distinct counts and quartiles of numeric and timestamp columns in one pass."""
    sketches, output_rows = {}, []
    for name, data_type in df.dtypes:
        numeric_value = nan_to_null(F.col(name).cast("double"))
        # Hash the original value, since distinct 64-bit IDs can collide when cast to double.
        value_hash = F.when(numeric_value.isNotNull(), F.xxhash64(name))
        sketches |= {
            f"{name}_count": F.count(numeric_value),
            f"{name}_distinct": distinct_sketch(value_hash),
            f"{name}_values": quantile_sketch(numeric_value),
        }
        output_rows.append(
            {
                "column_name": name,
                "value_count": F.zeroifnull(F.sum(f"{name}_count")),
                "approx_distinct": estimate_distinct(f"{name}_distinct"),
                **estimate_quantiles(f"{name}_values", QUARTILES),
            }
        )
    return aggregate_rows(
        df.groupBy(shard()).agg(*alias_columns(**sketches)), output_rows
    )
