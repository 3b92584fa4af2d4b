"""Uniform shuffling into exactly sized shards, using a hypergeometric communication matrix.

Implements Gustedt, "Randomized permutations in a coarse grained parallel environment" (2003).
Rows are hashed into source blocks, and the concatenated shards are split into as many target
ranges. The number of rows each block sends to each range is sampled from the exact distribution
of a uniform permutation. Each block is permuted and distributed by those counts, then each range is
permuted again. This avoids a global sort, and no shard has to fit into a single task.

Rows pass only through native Spark operators. Only the count matrix is sampled on the driver.
"""

import json
import math
import uuid
from collections.abc import Iterator
from itertools import islice

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnout import settings
from turnout.llm.columns import count_below, integer_divide
from turnout.session import materialize, get_shared_folder
from turnout.sources.files import Location

_BLOCKS_PER_FILE = 256


def shuffle_into_shards(
    df: DataFrame, num_shards: int, seed: int = 0, max_blocks: int = 4096
) -> DataFrame:
    """Assign each row a random ``shard`` and a contiguous, zero-based ``slot`` within it.

    Shard sizes differ by at most one row. All rows and columns are preserved, except that existing
    ``shard`` and ``slot`` columns are replaced. Nulls and empty strings get no special handling,
    and duplicate rows are placed independently. With fewer rows than shards, some shards are empty.
    Empty input returns an empty DataFrame.

    The result depends only on the rows and the arguments, unless a row has so many duplicates that
    they must be spread across source blocks. In that case it also depends on input partitioning.

    ``df`` is scanned twice and must not change between scans. The work is spread over up to
    ``max_blocks`` tasks, and the matrix never has more cells than there are rows.
    """
    if num_shards < 1 or max_blocks < 1:
        raise ValueError("there must be at least one shard and one block")
    bucketed_df, bucket_counts = _assign_random_buckets(
        df.drop("shard", "slot"), seed, max_blocks
    )
    block_sizes = _compute_block_sizes(bucket_counts, max_blocks)
    num_blocks = len(block_sizes)
    num_rows = int(block_sizes.sum())
    matrix_df = _materialize_allocation_matrix(df.sparkSession, block_sizes, seed)

    duplicate_index = F.row_number().over(
        Window.partitionBy("block", "key").orderBy("key")
    )
    block_sort_key = F.xxhash64("block", "key", "copy")
    rank = F.row_number().over(Window.partitionBy("block").orderBy(block_sort_key))
    assigned_df = (
        bucketed_df.withColumn("block", F.col("origin") % num_blocks)
        .repartition("block")
        .withColumn("copy", duplicate_index)
        .withColumn("rank", rank)
        .join(matrix_df, "block")
        .select(
            "row",
            "block",
            "rank",
            count_below(F.col("sent"), F.col("rank")).alias("stretch"),
        )
    )
    range_sort_key = F.xxhash64(F.lit(seed), "block", "rank")
    offset = (
        F.row_number().over(
            Window.partitionBy("stretch").orderBy(range_sort_key, "block", "rank")
        )
        - 1
    )
    position = F.col("position")
    shard = integer_divide(position * num_shards, max(num_rows, 1))
    return assigned_df.withColumn(
        "position", _partition_start(F.col("stretch"), num_blocks, num_rows) + offset
    ).select(
        "row.*",
        shard.cast("int").alias("shard"),
        (position - _partition_start(shard, num_shards, num_rows)).alias("slot"),
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write Parquet partitioned by shard, with each file sorted by slot, without another shuffle."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def communication_matrix(
    row_sums: np.ndarray, column_sums: np.ndarray, seed: int
) -> Iterator[np.ndarray]:
    """Yield the rows of a count matrix with the given sums, sampled as under a uniform permutation."""
    rng = np.random.default_rng(seed % 2**64)
    for row_sum in row_sums:
        counts = _sample_hypergeometric(rng, column_sums, row_sum)
        column_sums = column_sums - counts
        yield counts


def _sample_hypergeometric(
    rng: np.random.Generator, capacities: np.ndarray, sample_size: int
) -> np.ndarray:
    """Sample ``sample_size`` positions without replacement and return the count per target range.

    Positions are selected by independent Bernoulli trials, and any surplus or shortfall is corrected
    the same way. All positions are treated symmetrically, so the distribution is exact. NumPy's
    built-in sampler is limited to a population of one billion.
    """
    counts = np.zeros_like(capacities)
    while shortfall := sample_size - counts.sum():
        pool = capacities - counts if shortfall > 0 else counts
        counts = counts + np.sign(shortfall) * rng.binomial(
            pool, abs(shortfall) / pool.sum()
        )
    return counts


def _assign_random_buckets(
    df: DataFrame, seed: int, num_buckets: int
) -> tuple[DataFrame, dict[int, int]]:
    """Return each ``row`` with a hash ``key`` and bucket (``origin``), plus row counts per bucket."""
    row_string = F.col("row").cast("string")
    bucket = F.col("origin")
    bucketed_df = df.select(F.struct("*").alias("row")).withColumns(
        {
            "key": F.xxhash64(F.lit(seed), row_string),
            "origin": F.pmod(F.xxhash64(row_string, F.lit(seed)), F.lit(num_buckets)),
        }
    )
    counts = dict(bucketed_df.groupBy(bucket).count().collect())
    skew_threshold = (
        settings.HOT_KEY_ROWS.of(df.sparkSession)
        + 2 * sum(counts.values()) / num_buckets
    )
    if skewed_buckets := [
        bucket_id for bucket_id, count in counts.items() if count > skew_threshold
    ]:
        # Duplicates differ only by physical position, so checkpoint to keep their buckets stable.
        salted_bucket = F.pmod(
            F.xxhash64(F.monotonically_increasing_id()), F.lit(num_buckets)
        )
        rebalanced_bucket = F.when(
            bucket.isin(skewed_buckets), salted_bucket
        ).otherwise(bucket)
        bucketed_df = materialize(bucketed_df.withColumn("origin", rebalanced_bucket))
        counts = dict(bucketed_df.groupBy(bucket).count().collect())
    return bucketed_df, counts


def _compute_block_sizes(bucket_counts: dict[int, int], max_blocks: int) -> np.ndarray:
    """Merge the row counts of ``max_blocks`` buckets into roughly ``sqrt(total rows)`` blocks."""
    num_blocks = max_blocks
    while num_blocks > max(1, math.isqrt(sum(bucket_counts.values()))):
        num_blocks //= 2
    block_sizes = np.zeros(num_blocks, np.int64)
    for bucket_id, count in bucket_counts.items():
        block_sizes[bucket_id % num_blocks] += count
    return block_sizes


def _partition_start(index: Column, num_partitions: int, num_rows: int) -> Column:
    """Return a partition's start in an even split: ``ceil(index * num_rows / num_partitions)``."""
    return integer_divide(
        index.cast("long") * num_rows + num_partitions - 1, num_partitions
    )


def _materialize_allocation_matrix(
    spark: SparkSession, block_sizes: np.ndarray, seed: int
) -> DataFrame:
    """Write and load the matrix: each ``block`` with cumulative row counts by range in ``sent``."""
    num_blocks = len(block_sizes)
    range_sizes = np.diff(
        (np.arange(num_blocks + 1) * block_sizes.sum() + num_blocks - 1) // num_blocks
    )
    json_lines = (
        json.dumps({"block": block, "sent": np.cumsum(counts).tolist()})
        for block, counts in enumerate(
            communication_matrix(block_sizes, range_sizes, seed)
        )
    )
    matrix_dir = (
        Location(spark, get_shared_folder(spark)) / f"matrix-{uuid.uuid4().hex}"
    )
    for first_block in range(0, num_blocks, _BLOCKS_PER_FILE):
        (matrix_dir / f"{first_block}.json").write_text(
            "\n".join(islice(json_lines, _BLOCKS_PER_FILE))
        )
    return spark.read.schema("block long, sent array<long>").json(matrix_dir.path)
