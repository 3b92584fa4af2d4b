"""Helpers for Spark session setup, checkpointing and concurrent job submission."""

import atexit
import logging
import shutil
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from turnout import settings
from turnout.errors import StorageError

T = TypeVar("T")

CONCURRENT_JOBS = 6

log = logging.getLogger(__name__)


def session_builder(app_name: str = "turnout") -> SparkSession.Builder:
    """Return a session builder with the project's default settings, which don't affect results."""
    return SparkSession.builder.appName(app_name).config(
        map={
            "spark.ui.enabled": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            "spark.sql.codegen.cache.maxEntries": "1000",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
        }
    )


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave it unset; it then gets a folder until it ends.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise StorageError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="turnout-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def resolve_output_folder(spark: SparkSession, requested_dir: str | None = None) -> str:
    """Return the requested output directory, or generate and log a unique path.

    Generated paths are under ``spark.turnout.outputRoot``, or the checkpoint directory if unset.
    """
    if requested_dir:
        return requested_dir
    root = spark.conf.get(settings.OUTPUT_ROOT, None) or get_shared_folder(spark)
    output_dir = f"{root.rstrip('/')}/turnout-{uuid.uuid4().hex}"
    log.info("publishing under %s", output_dir)
    return output_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Repartition a scan with too few splits so that expensive per-row work uses all cores.

    Large tables already have enough partitions and are not shuffled.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores) if 2 * rows.rdd.getNumPartitions() <= cores else rows


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so one can start while another finishes."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def built_once(build: Callable[..., T]) -> Callable[..., T]:
    """Memoize a function that builds column expressions, scoped to the active SparkContext.

    Every column operation is a JVM call, so rebuilding expressions for each batch adds overhead.
    """
    cached = lru_cache(lambda _sc, *args: build(*args))
    return wraps(build)(lambda *args: cached(SparkContext.getOrCreate(), *args))
