"""Utilities for running a handler on each micro-batch of a stream.

Spark delivers each batch at least once. The handlers used here are idempotent: they compare the
batch with stored data and publish their tables atomically in one release. A redelivered batch is
therefore a no-op, which gives exactly-once results.
"""

import math
import re
import uuid
from collections.abc import Callable, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from turnout import schemas, settings
from turnout.sources.files import Location
from turnout.sources.warehouse import Warehouse

BatchFunction = Callable[[Warehouse, DataFrame], None]

# Split a backfill into roughly this many batches, even if it would fit in one.
REPLAY_BATCHES = 3

_SOURCE_FILE_COLUMN = "_inbox_file"


def read_inbox(
    spark: SparkSession,
    folder: str,
    columns: Mapping[str, str],
    batch_bytes: int | None = None,
    glob_pattern: str = "*",
) -> DataFrame:
    """Stream the Parquet files arriving in ``folder`` whose names match ``glob_pattern``.

    Each batch reads up to ``batch_bytes`` (default ``spark.turnout.batchBytes``), but always at
    least one file. Files are never skipped because of their age.
    """
    return (
        spark.readStream.schema(schemas.to_ddl(columns))
        .option("maxBytesPerTrigger", batch_bytes or settings.BATCH_BYTES.of(spark))
        .option("maxFileAge", "100000d")
        .option("pathGlobFilter", glob_pattern)
        .parquet(folder)
    )


def with_column_check(stream_df: DataFrame) -> DataFrame:
    """Make :func:`consume` fail on a file with a missing column, which Spark would read as nulls.

    None of the failed batch is applied. Once the file is corrected, a restart retries the batch.
    """
    return stream_df.withColumn(_SOURCE_FILE_COLUMN, F.col("_metadata.file_path"))


def _validate_batch_columns(batch_df: DataFrame) -> DataFrame:
    """Check source files for missing columns. Only files with an all-null column need opening."""
    if _SOURCE_FILE_COLUMN not in batch_df.columns:
        return batch_df
    df = batch_df.drop(_SOURCE_FILE_COLUMN)
    file_stats = batch_df.groupBy(_SOURCE_FILE_COLUMN).agg(
        F.least(*map(F.count, df.columns)).alias("fewest_values")
    )
    for row in file_stats.filter("fewest_values = 0").collect():
        path = unquote(row[_SOURCE_FILE_COLUMN])
        schemas.require_columns(
            batch_df.sparkSession.read.parquet(path), df.columns, path
        )
    return df


def consume(
    stream_df: DataFrame,
    warehouse: Warehouse,
    apply_batch: BatchFunction,
    trigger_interval: str | None = None,
    progress: str | None = None,
) -> StreamingQuery:
    """Start a query that applies each micro-batch to a warehouse, resuming from its checkpoint.

    With a ``trigger_interval`` such as ``"15 minutes"``, the query keeps running. Otherwise it
    stops after processing the available data. ``progress`` is the checkpoint location, which
    defaults to a directory in the warehouse.
    """
    progress = progress or (_job_folder(warehouse, apply_batch) / "progress").path
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(
            lambda batch_df, _: apply_batch(
                warehouse, _validate_batch_columns(batch_df)
            )
        )
        .outputMode("update")
        .option("checkpointLocation", progress)
        .trigger(**trigger)
        .start()
    )


def replay(
    path: str,
    columns: Mapping[str, str],
    warehouse: Warehouse,
    apply_batch: BatchFunction,
) -> None:
    """Backfill from a stored table by streaming all of it in size-limited batches.

    The consumer stops after one file and restarts from its checkpoint for the rest, so every
    backfill also exercises recovery.
    """
    spark = warehouse.spark
    folder = _job_folder(warehouse, apply_batch) / f"replay-{uuid.uuid4().hex}"
    inbox = _prepare_stream_source(Location(spark, path), columns, folder / "inbox")
    total_bytes = inbox.total_size()
    batch_bytes = min(
        settings.BATCH_BYTES.of(spark), math.ceil(total_bytes / (REPLAY_BATCHES - 1))
    )
    first_file = spark.read.parquet(inbox.path).select("_metadata.file_name").first()
    for glob_pattern in (
        [re.sub(r"(\W)", r"\\\1", first_file.file_name), "*"] if first_file else ["*"]
    ):
        stream_df = read_inbox(
            spark, inbox.path, columns, batch_bytes, glob_pattern
        ).select(*columns)
        query = consume(
            stream_df, warehouse, apply_batch, progress=(folder / "progress").path
        )
        query.awaitTermination()


def _prepare_stream_source(
    source: Location, columns: Mapping[str, str], staging_dir: Location
) -> Location:
    """Return the location to stream: ``source`` itself if it has several files and matching types.

    A file stream cannot split a file or cast its types, so any other table is rewritten once to
    ``staging_dir`` as batch-sized files.
    """
    spark = source.spark
    source_df = spark.read.parquet(source.path)
    conformed_df = schemas.conform_to_schema(source_df, columns, source.path)
    if (
        source.count_files(".parquet") > 1
        and columns.items() <= dict(source_df.dtypes).items()
    ):
        return source
    num_batches = max(
        REPLAY_BATCHES, math.ceil(source.total_size() / settings.BATCH_BYTES.of(spark))
    )
    conformed_df.write.option(
        "maxRecordsPerFile", math.ceil(conformed_df.count() / num_batches)
    ).parquet(staging_dir.path)
    return staging_dir


def _job_folder(warehouse: Warehouse, apply_batch: BatchFunction) -> Location:
    return warehouse.root / f"_streams/{apply_batch.__name__}"
