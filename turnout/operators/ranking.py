"""Global row numbering and ranking without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnout.session import materialize

_SCORE_BUCKETS_PER_UNIT = 4096
_TIE_SALTS = 256

# monotonically_increasing_id() uses this many low bits for the row counter and the rest for the partition ID.
_COUNTER_BITS = 33


def top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``, with a 1-based ``position``.

    Each task keeps only its local top rows, so the window processes at most ``n`` rows.
    """
    position = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(position.alias("position"), "*")


def salted_sort(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort all rows, breaking ties by input partition ID to spread duplicates across tasks."""
    salted_df = df.withColumn("_origin", F.spark_partition_id())
    return salted_df.orderBy(*order_by, "_origin").drop("_origin")


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number sorted by ``order_by``; ties get consecutive numbers.

    Rows are range-partitioned and numbered within each partition, then offset by the total row
    count of the preceding partitions.
    """
    sorted_df = salted_sort(df, order_by).withColumn(
        "_place", F.monotonically_increasing_id()
    )
    indexed_df = materialize(sorted_df).withColumn(
        "_range", F.shiftright("_place", _COUNTER_BITS)
    )
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        indexed_df.groupBy("_range")
        .count()
        .select(
            "_range",
            F.zeroifnull(F.sum("count").over(preceding_window)).alias("_start"),
        )
    )
    row_number = F.col("_start") + F.col("_place") % 2**_COUNTER_BITS + 1
    # Safe to broadcast: there is one offset per shuffle partition, regardless of the row count.
    return indexed_df.join(F.broadcast(offsets_df), "_range").select(
        row_number.alias(output_col), *df.columns
    )


def rank_descending(
    df: DataFrame, score: Column, output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Rank rows ``within`` each group as 1 plus the number of rows with a strictly higher score.

    The score must be non-null and have a small range, such as a rate. That range is split into
    narrow buckets. A rank combines the row count of all higher buckets with the count of higher
    scores in the row's own bucket, so windows run over aggregated counts rather than raw rows. Ties
    are salted to avoid skew in the join back, because many rows may share a score such as 0.
    """
    scored_df = materialize(
        df.withColumns(
            {
                "_score": score,
                "_band": F.floor(score.cast("double") * _SCORE_BUCKETS_PER_UNIT),
                "_salt": F.pmod(F.hash(*df.columns), _TIE_SALTS),
            }
        )
    )
    bucket_keys = [*within, "_band"]
    salted_keys = [*bucket_keys, "_score", "_salt"]

    def count_higher_rows(
        keys: list[str], partition_cols: Sequence[str], order_col: str, alias: str
    ) -> DataFrame:
        cumulative_window = Window.partitionBy(*partition_cols).orderBy(
            F.desc(order_col)
        )
        ties_window = cumulative_window.rangeBetween(
            Window.currentRow, Window.currentRow
        )
        higher_count = F.sum("count").over(cumulative_window) - F.sum("count").over(
            ties_window
        )
        return scored_df.groupBy(*keys).count().select(*keys, higher_count.alias(alias))

    ranks_df = count_higher_rows(salted_keys, bucket_keys, "_score", "_in_band").join(
        count_higher_rows(bucket_keys, within, "_band", "_in_higher_bands"), bucket_keys
    )
    rank = (F.col("_in_higher_bands") + F.col("_in_band") + 1).cast("int")
    return scored_df.join(ranks_df, salted_keys).select(
        *df.columns, rank.alias(output_col)
    )
