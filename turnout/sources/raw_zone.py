"""Raw zone storage for the unmodified change feed, as Parquet partitioned by load date.

Marts can always be rebuilt from it without re-extracting from the source. Each load is written to
a staging directory and renamed into place, so it is committed atomically and then never modified.
Like Spark's streaming checkpoints, this requires a file system with atomic renames.
"""

import uuid
from collections.abc import Collection, Iterable
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout import schemas
from turnout.operators.frames import create_local_frame
from turnout.session import resolve_output_folder
from turnout.sources.files import Journal, Location

_PARTITION_PREFIX = "load_date="
_CHANGES_PER_RUN = 50_000


class Load(NamedTuple):
    """Statistics recorded in the ledger for an ingested load."""

    row_count: int
    newest_update_micros: int


class RawZone:
    """An append-only store of loads under ``path``, which defaults to a new output directory."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.root = Location(spark, resolve_output_folder(spark, path))
        self._ledger = Journal(self.root / "_ledger")

    def land(self, changes_df: DataFrame) -> list[date]:
        """Ingest the loads that are not already stored and return their dates.

        Each load in ``changes_df`` must be complete. Ingestion is idempotent: a retry, even after
        a partial failure, adds only the missing partitions.
        """
        conformed_df = schemas.conform_to_schema(
            changes_df, schemas.CHANGES, "the change feed"
        )
        existing_dates = _list_partition_dates(self.root)
        staging_dir = self.root / f"_incoming/{uuid.uuid4().hex}"
        new_df = conformed_df.filter(_not_loaded_on(existing_dates))
        # Rebalance by change_id range so a small load writes one file and a large one many tasks.
        id_bucket = F.floor(F.col("change_id") / _CHANGES_PER_RUN)
        rebalanced_df = (
            new_df.withColumn("run", id_bucket)
            .hint("rebalance", "load_date", "run")
            .drop("run")
        )
        rebalanced_df.write.partitionBy("load_date").parquet(staging_dir.path)
        new_dates = _list_partition_dates(staging_dir)
        for day in new_dates:
            partition_dir = f"{_PARTITION_PREFIX}{day}"
            (staging_dir / partition_dir).move_to(self.root / partition_dir)
        self._record([*existing_dates, *new_dates])
        return new_dates

    def loads(self) -> dict[date, Load]:
        """Return each load's row count and latest update timestamp from the ledger."""
        ledger = self._ledger.latest()[1]
        return {date.fromisoformat(day): Load(**ledger[day]) for day in sorted(ledger)}

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read the given load dates (all by default), listing files only in those partitions."""
        dates = _list_partition_dates(self.root) if dates is None else sorted(dates)
        schema = schemas.to_ddl(schemas.CHANGES)
        if not dates:
            return create_local_frame(self.spark, [], schema)
        paths = [f"{self.root.path}/{_PARTITION_PREFIX}{day}" for day in dates]
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.root.path)
            .parquet(*paths)
        )

    def _record(self, dates: Iterable[date]) -> None:
        """Record loads missing from the ledger, including any left by an interrupted ingestion."""
        version, ledger = self._ledger.latest()
        unrecorded_dates = [day for day in dates if str(day) not in ledger]
        if not unrecorded_dates:
            return
        stats_df = (
            self.read(unrecorded_dates)
            .groupBy("load_date")
            .agg(F.count("*"), F.unix_micros(F.max("updated_at")))
        )
        entries = {
            str(day): Load(*stats)._asdict() for day, *stats in stats_df.collect()
        }
        self._ledger.write(version + 1, {**ledger, **entries})


def _not_loaded_on(dates: Collection[date]) -> Column:
    """Build a filter that excludes these load dates and supports Parquet predicate pushdown.

    ``NOT IN`` cannot skip files, so use the date range and its gaps unless the dates are sparse.
    """
    load_date = F.col("load_date")
    if not dates or (max(dates) - min(dates)).days >= 2 * len(dates):
        return ~load_date.isin(sorted(dates))
    start, end = min(dates), max(dates)
    gaps = {
        start + timedelta(days=offset) for offset in range((end - start).days)
    } - set(dates)
    return ~load_date.between(start, end) | load_date.isin(sorted(gaps))


def _list_partition_dates(base_dir: Location) -> list[date]:
    return [
        date.fromisoformat(name.removeprefix(_PARTITION_PREFIX))
        for name in base_dir.names()
        if name.startswith(_PARTITION_PREFIX)
    ]
