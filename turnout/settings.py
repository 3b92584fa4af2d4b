"""Tuning limits, read from the Spark session so that ``--conf`` can override them per job."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

MEBIBYTE = 1024 * 1024


@dataclass(frozen=True)
class Limit:
    """An integer session setting that affects the execution plan but never the result."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# A join side is broadcast only if its measured size is within this threshold.
BROADCAST_BYTES = Limit("spark.turnout.broadcastBytes", 32 * MEBIBYTE)

# Keys with more rows than this are treated as skewed and split across multiple tasks.
HOT_KEY_ROWS = Limit("spark.turnout.hotKeyRows", 50_000)

# Stored parts below this size are periodically compacted to limit the number of small files.
SMALL_FILE_BYTES = Limit("spark.turnout.smallFileBytes", 8 * MEBIBYTE)

# Approximate maximum rows per bucket, used to choose the bucket count of a merge target.
# A task sorts a bucket's rows and hashes the same number of keys, so both must fit in its memory.
BUCKET_ROWS = Limit("spark.turnout.bucketRows", 1_000_000)

# Maximum bytes of input files per streaming micro-batch, regardless of the backlog.
BATCH_BYTES = Limit("spark.turnout.batchBytes", 4096 * MEBIBYTE)

# Jobs without an explicit output directory write to a new subdirectory of this root.
OUTPUT_ROOT = "spark.turnout.outputRoot"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, which caps the useful number of splits for a hot key."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
