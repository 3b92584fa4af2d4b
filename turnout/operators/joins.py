"""Many-to-one joins that broadcast the lookup table if it fits, and otherwise salt hot keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from turnout import settings
from turnout.session import materialize

_BYTES_PER_FIELD = 8
_MIN_HOT_KEY_FRACTION = 0.01


def fits_broadcast(df: DataFrame, num_copies: int = 1) -> bool:
    """Check in one scan whether ``num_copies`` copies of ``df`` fit within the broadcast threshold."""
    row_bytes = F.lit(_BYTES_PER_FIELD * (len(df.columns) + 1))
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += F.zeroifnull(F.octet_length(field.name))
        elif not isinstance(field.dataType, AtomicType):
            row_bytes += F.zeroifnull(F.octet_length(F.to_json(field.name)))
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return total_bytes * num_copies <= settings.BROADCAST_BYTES.of(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored or materialized DataFrame if it fits within the threshold."""
    return F.broadcast(df) if fits_broadcast(df) else df


def find_hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the keys with too many rows for one task, each with its ``count``.

    Keys that make up only a tiny fraction of an average task's rows are excluded, whatever their
    count. This bounds the number of hot keys by the number of tasks, so they are safe to broadcast.
    """
    spark = df.sparkSession
    key_counts_df = df.groupBy(key).count()
    frequent_keys_df = materialize(
        key_counts_df.filter(F.col("count") > settings.HOT_KEY_ROWS.of(spark))
    )
    rows_per_task = frequent_keys_df.agg(
        F.sum("count") / settings.shuffle_partitions(spark)
    ).scalar()
    return frequent_keys_df.filter(
        F.col("count") > rows_per_task * _MIN_HOT_KEY_FRACTION
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "left"
) -> DataFrame:
    """Join ``df`` to a stored or materialized ``lookup_df`` that has at most one row per key.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. Null keys never match.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), join_key, how)
    return salted_join(df, lookup_df, join_key, how)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str
) -> DataFrame:
    """Run a shuffle join, salting each hot key (including null) across several tasks.

    The salt comes from the row's input partition ID. Unlike a random salt it is stable across task
    retries, and unlike a row hash it also spreads out duplicate rows.
    """
    spark = df.sparkSession
    tasks_needed = F.ceil(F.col("count") / settings.HOT_KEY_ROWS.of(spark))
    hot_keys_df = find_hot_keys(df, join_key).select(
        F.col(join_key).alias("_hot_key"),
        F.least(tasks_needed, F.lit(4 * settings.shuffle_partitions(spark))).alias(
            "_ways"
        ),
    )
    num_salts = F.coalesce("_ways", F.lit(1))

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = input_df.join(
            F.broadcast(hot_keys_df),
            F.col(join_key).eqNullSafe(F.col("_hot_key")),
            "left",
        )
        return joined_df.select(*input_df.columns, salt.alias("_salt"))

    salted_df = add_salt(df, F.spark_partition_id() % num_salts)
    replicated_lookup_df = add_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_lookup_df, [join_key, "_salt"], how).drop("_salt")
