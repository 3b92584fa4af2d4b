"""A directory of Parquet tables with atomic multi-table commits.

Overwriting a Parquet directory leaves partial data if the job fails. Every write therefore goes to
a new directory, and a job commits by publishing a release: a small manifest that lists the
directories of every table. Readers see the latest release and never uncommitted writes.

Keyed tables support merges. Updates are spread across all of a table's files, so a merge writes
only a patch, which is applied on read. The base table and its patches are bucketed by key, which
allows bucketed joins: a batch lookup shuffles only the batch's keys, and applying patches needs no
shuffle. Only a batch too large for the table's buckets shuffles both sides and rewrites the table.
"""

import math
import threading
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from turnout import settings
from turnout.errors import StorageError
from turnout.operators.frames import union_by_name
from turnout.session import run_concurrently, resolve_output_folder
from turnout.sources.files import Journal, Location

# A table's patches, or its small appended parts, are compacted once there are this many.
MAX_PIECES = 48

# A table is rewritten once its patches exceed this fraction of its base size in bytes.
MAX_PATCH_SHARE = 0.2

# Spark's bucket limit, and the bucket size below which more buckets are not worth the extra files.
_MAX_BUCKETS = 100_000
_MIN_BUCKET_ROWS = 100_000

# With fewer rows than this per task, a shuffle costs less than the small files it avoids.
_MIN_TASK_ROWS = 20_000

# Directories use Hive-style partition names so that Spark can read several as one table.
_PART_COLUMN = "stored_part"

_catalog_lock = threading.Lock()

Sizes = dict[str, int]


@dataclass
class _Table:
    """Table metadata: the layout, plus the base and patch directories with their sizes in bytes.

    ``rows_written`` counts the rows of a keyed table, including those superseded by patches.
    Tables written by earlier versions lack it, and may have unbucketed patches.
    """

    schema: dict
    partitions: list[str]
    key: str | None = None
    buckets: int = 0
    parts: Sizes = field(default_factory=dict)
    patches: Sizes = field(default_factory=dict)
    bucketed_patches: bool = False
    rows_written: int | None = None

    def struct(self) -> StructType:
        return StructType.fromJson(self.schema).toNullable()

    def bytes_per_row(self) -> float:
        return sum(self.parts.values()) / self.rows_written if self.rows_written else 0


class Release:
    """A snapshot of a warehouse's tables, plus metadata in ``notes`` such as a high-water mark.

    Different tables may be modified from different threads.
    """

    def __init__(self, root: Location, manifest: dict) -> None:
        manifest = deepcopy(manifest)
        self.spark = root.spark
        self.notes: dict = manifest.get("notes", {})
        self._root = root
        self._tables = {
            name: _Table(**entry) for name, entry in manifest.get("tables", {}).items()
        }

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._tables))

    def document(self) -> dict:
        """Return the manifest to publish for this release."""
        tables = {name: asdict(table) for name, table in self._tables.items()}
        return {"tables": tables, "notes": deepcopy(self.notes)}

    def columns(self, name: str) -> list[str]:
        """Return the column names of a table."""
        return self._entry(name).struct().names

    def buckets(self, name: str) -> int:
        """Return the bucket count of a keyed table."""
        return self._entry(name).buckets

    def most_rows(self, name: str) -> int | None:
        """Return an upper bound on a keyed table's row count from metadata, or None if unknown."""
        return self._entry(name).rows_written

    def table(
        self, name: str, keys: DataFrame | None = None, key_count: int | None = None
    ) -> DataFrame:
        """Read a table, optionally filtered to the rows whose key is in ``keys``.

        Pass ``key_count``, an upper bound on the number of keys, to avoid counting them.
        """
        table = self._entry(name)
        if table.key is None:
            return self._plain(table, table.parts)
        if keys is not None:
            key_count = keys.count() if key_count is None else key_count
            if choose_bucket_count(self.spark, key_count) > table.buckets:
                return self._join_large(name, keys, key_count, among=True)

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return (
                df
                if keys is None
                else df.join(keys.hint("shuffle_hash"), table.key, "semi")
            )

        df = filter_by_keys(self._bucketed(table))
        if table.patches:
            added_df, changed_keys = self._patches(table, table.patches)
            unchanged_df = df.join(changed_keys.hint("shuffle_hash"), table.key, "anti")
            df = unchanged_df.unionByName(filter_by_keys(added_df))
        return df.selectExpr(*self.columns(name))

    def replace(
        self,
        name: str,
        df: DataFrame,
        partitions: Sequence[str] = (),
        key: str | None = None,
        clustered: bool = False,
        at_most: int | None = None,
    ) -> None:
        """Overwrite a table with ``df``. A ``key`` is required to support later merges.

        Set ``clustered`` if ``df`` is already shuffled or bucketed by that key, so that it needs
        no further shuffle. Pass ``at_most``, an upper bound on the row count, to avoid counting.
        Both affect only the number of output files.
        """
        table = _Table(df.schema.jsonValue(), list(partitions), key)
        if key is None:
            table.parts = self._write(name, df, partitions)
        else:
            row_count = df.count() if at_most is None else at_most
            table.buckets, table.bucketed_patches = (
                choose_bucket_count(self.spark, row_count),
                True,
            )
            num_partitions = settings.shuffle_partitions(self.spark)
            would_write_small_files = (
                table.buckets < num_partitions
                and row_count < num_partitions * _MIN_TASK_ROWS
            )
            if would_write_small_files or not clustered:
                df = df.repartition(table.buckets, key)
            table.parts, table.rows_written = self._write_bucketed(
                name, df, table, partitions
            )
        self._tables[name] = table

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several independent tables concurrently."""
        run_concurrently(
            self.spark, *(partial(self.replace, *table) for table in tables.items())
        )

    def withdraw(self, *names: str) -> None:
        """Drop tables from this release, keeping their files for readers of earlier releases."""
        for name in names:
            self._tables.pop(name, None)

    def append(self, name: str, df: DataFrame, partitions: Sequence[str] = ()) -> None:
        """Append ``df`` to an unkeyed table, creating the table if it does not exist."""
        if name not in self:
            self.replace(name, df, partitions)
            return
        table = self._taking(name, df, key=None)
        table.parts |= self._write(name, df, table.partitions)
        small_file_bytes = settings.SMALL_FILE_BYTES.of(self.spark)
        large_parts = {
            part: size for part, size in table.parts.items() if size >= small_file_bytes
        }
        if len(small_parts := table.parts.keys() - large_parts.keys()) >= MAX_PIECES:
            compacted_df = self._plain(table, small_parts).hint("rebalance")
            table.parts = large_parts | self._write(
                name, compacted_df, table.partitions
            )

    def merge(
        self,
        name: str,
        df: DataFrame,
        changed_keys: DataFrame,
        partitions: Sequence[str] = (),
        clustered: bool = False,
        key_count: int | None = None,
        at_most: int | None = None,
    ) -> DataFrame:
        """Delete all rows whose key is in the single-column ``changed_keys``, and insert ``df``.

        A key may have any number of rows, but must not be null. The table is created if missing.
        Set ``clustered`` (see :meth:`replace`) if it holds for both inputs, to skip shuffling them.
        ``key_count``, an upper bound on the changed keys, avoids counting them. ``at_most``, an upper
        bound on the rows in ``df``, avoids writing a first patch that would be compacted immediately.

        Returns the stored rows for the changed keys. If they are in a patch, only that patch is read.
        """
        (key,) = changed_keys.columns
        if name not in self:
            self.replace(name, df, partitions, key, clustered)
            return self.table(name)
        table = self._taking(name, df, key)
        non_null_key = F.coalesce(
            key, F.raise_error(f"a change to {name} has a null {key}")
        )
        keys = changed_keys
        changed_keys = changed_keys.select(non_null_key.alias(key))
        key_count = changed_keys.count() if key_count is None else key_count
        if choose_bucket_count(self.spark, key_count) > table.buckets:
            merged_df = self._join_large(
                name, changed_keys, key_count, among=False
            ).unionByName(df)
            self.replace(name, merged_df, table.partitions, key)
            return self.table(name, keys, key_count)
        buckets_aligned = _aligns_with_shuffle_partitions(self.spark, table.buckets)
        max_patch_bytes = max(
            MAX_PATCH_SHARE * sum(table.parts.values()),
            settings.SMALL_FILE_BYTES.of(self.spark),
        )
        oversized = (
            at_most is not None and at_most * table.bytes_per_row() > max_patch_bytes
        )
        if oversized and clustered and buckets_aligned and not table.patches:
            unchanged_df = self.table(name).join(
                changed_keys.hint("shuffle_hash"), key, "anti"
            )
            merged_df = unchanged_df.selectExpr(*self.columns(name)).unionByName(df)
            max_rows = table.rows_written + at_most
            self.replace(
                name, merged_df, table.partitions, key, clustered=True, at_most=max_rows
            )
            return self.table(name, keys, key_count)
        patch, added_count = self._write_patch(
            name, df, changed_keys, len(table.patches) + 1, clustered
        )
        stored_df, _ = self._patches(table, patch)
        table.patches |= patch
        if table.rows_written is not None:
            table.rows_written += added_count
        if sum(table.patches.values()) > max_patch_bytes:
            merged_df = self.table(name)
            self.replace(
                name,
                merged_df,
                table.partitions,
                key,
                buckets_aligned,
                table.rows_written,
            )
        elif len(table.patches) >= MAX_PIECES:
            table.patches, _ = self._write_patch(
                name, *self._patches(table, table.patches), 1
            )
        return stored_df.join(keys.hint("shuffle_hash"), key, "semi").selectExpr(
            *self.columns(name)
        )

    def _join_large(
        self, name: str, keys: DataFrame, key_count: int, among: bool
    ) -> DataFrame:
        """Semi-join (if ``among``) or anti-join a table with a key set too large to hash per bucket.

        Uses a sort-merge join, which can spill to disk. It is written as an outer join plus a
        filter, because Spark would push any other join type down to the buckets.
        """
        key = self._entry(name).key
        num_partitions = max(
            choose_bucket_count(self.spark, key_count),
            settings.shuffle_partitions(self.spark),
        )
        flagged_keys = keys.distinct().withColumn("_found", F.lit(True)).hint("merge")
        joined_df = (
            self.table(name)
            .repartition(num_partitions, key)
            .join(flagged_keys, key, "left")
        )
        return joined_df.filter(F.isnotnull("_found") == among).selectExpr(
            *self.columns(name)
        )

    def _entry(self, name: str) -> _Table:
        if name not in self:
            raise StorageError(f"{self._root.path} holds no table {name}")
        return self._tables[name]

    def _taking(self, name: str, df: DataFrame, key: str | None) -> _Table:
        table = self._entry(name)
        if (expected_schema := table.struct().simpleString()) != (
            actual_schema := df.schema.simpleString()
        ):
            raise StorageError(
                f"{name} holds {expected_schema} and cannot take {actual_schema}"
            )
        if table.key != key:
            raise StorageError(
                f"{name} has the key {table.key} and cannot take rows by {key}"
            )
        return table

    def _paths(self, parts: Iterable[str]) -> list[str]:
        return [f"{self._root.path}/{part}" for part in sorted(parts)]

    def _write(self, name: str, df: DataFrame, partitions: Sequence[str] = ()) -> Sizes:
        folder = self._root / (part := _new_part_path(name))
        # Rebalancing writes a small partition as one file and splits a large one across tasks.
        balanced_df = df.hint("rebalance", *partitions) if partitions else df
        balanced_df.write.partitionBy(*partitions).parquet(folder.path)
        return {part: folder.total_size()}

    def _write_bucketed(
        self, name: str, df: DataFrame, table: _Table, partitions: Sequence[str] = ()
    ) -> tuple[Sizes, int]:
        """Write a bucketed part and count its rows in the same pass (only added rows for a patch)."""
        folder, observation = self._root / (part := _new_part_path(name)), Observation()
        row_count = F.count("_added" if "_added" in df.columns else "*")
        df = df.observe(observation, row_count.alias("rows"))
        writer = df.write.partitionBy(*partitions).bucketBy(table.buckets, table.key)
        writer.sortBy(table.key).saveAsTable(
            _catalog_name(folder), "parquet", path=folder.qualified, compression="zstd"
        )
        return {part: folder.total_size()}, observation.get["rows"]

    def _write_patch(
        self,
        name: str,
        df: DataFrame,
        changed_keys: DataFrame,
        patch_number: int,
        clustered: bool = False,
    ) -> tuple[Sizes, int]:
        table = self._entry(name)
        added_df = df.withColumn("_added", F.lit(patch_number))
        patch_df = union_by_name(
            [added_df, changed_keys.withColumn("_changed", F.lit(patch_number))]
        )
        if not (
            clustered and _aligns_with_shuffle_partitions(self.spark, table.buckets)
        ):
            patch_df = patch_df.repartition(table.buckets, table.key)
        (part,), _ = write_result = self._write_bucketed(name, patch_df, table)
        # The catalog entry is only needed for the bucketed write. It is external, so its files remain.
        self.spark.sql(f"DROP TABLE {_catalog_name(self._root / part)}")
        return write_result

    def _plain(self, table: _Table, parts: Iterable[str]) -> DataFrame:
        if not table.partitions:
            return self.spark.read.schema(table.struct()).parquet(*self._paths(parts))
        paths = self._paths(parts)
        reader = self.spark.read.option("basePath", paths[0].rpartition("/")[0])
        df = reader.schema(table.struct().add(_PART_COLUMN, "string")).parquet(*paths)
        return df.selectExpr(*table.struct().names)

    def _bucketed(self, table: _Table) -> DataFrame:
        (part,) = table.parts
        name = _catalog_name(folder := self._root / part)
        with _catalog_lock:
            if not self.spark.catalog.tableExists(name):
                self._declare(name, folder, table, table.struct(), table.partitions)
                if table.partitions:
                    self.spark.catalog.recoverPartitions(name)
        return self.spark.table(name)

    def _declare(
        self,
        name: str,
        folder: Location,
        table: _Table,
        schema: StructType,
        partitions: list[str],
    ) -> None:
        """Register a bucketed table. New sessions need this, as bucket specs come from the catalog."""
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partitions)})" if partitions else ""
        )
        location = folder.qualified.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet {partition_clause} "
            f"CLUSTERED BY ({table.key}) INTO {table.buckets} BUCKETS LOCATION '{location}'"
        )

    def _patch_rows(self, table: _Table, patches: Sizes) -> DataFrame:
        """Read a table's patches as partitions of a single bucketed table."""
        schema = table.struct().add("_added", "integer").add("_changed", "integer")
        if not table.bucketed_patches:
            return self.spark.read.schema(schema).parquet(*self._paths(patches))
        (part,) = table.parts
        name = f"{_catalog_name(self._root / part)}_patches"
        patch_ids = [patch.rpartition("=")[2] for patch in patches]
        partition_specs = " ".join(
            f"PARTITION ({_PART_COLUMN} = '{patch_id}')" for patch_id in patch_ids
        )
        with _catalog_lock:
            if not self.spark.catalog.tableExists(name):
                folder = self._root / part.rpartition("/")[0]
                self._declare(
                    name,
                    folder,
                    table,
                    schema.add(_PART_COLUMN, "string"),
                    [_PART_COLUMN],
                )
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partition_specs}")
        return (
            self.spark.table(name)
            .filter(F.col(_PART_COLUMN).isin(patch_ids))
            .drop(_PART_COLUMN)
        )

    def _patches(self, table: _Table, patches: Sizes) -> tuple[DataFrame, DataFrame]:
        """Return the added rows not superseded by a later patch, and the changed keys."""
        patch_df = self._patch_rows(table, patches)
        added_df = patch_df.filter("_added > 0").drop("_changed")
        changed_keys = patch_df.filter("_changed > 0").select(table.key, "_changed")
        if len(patches) > 1:
            is_superseded = F.expr(f"{table.key} = _key AND _changed > _added")
            key_versions = changed_keys.toDF("_key", "_changed").hint("shuffle_hash")
            added_df = added_df.join(key_versions, is_superseded, "anti")
        return added_df.drop("_added"), changed_keys.drop("_changed")


def _new_part_path(table_name: str) -> str:
    return f"{table_name}/{_PART_COLUMN}={uuid.uuid4().hex}"


def _catalog_name(folder: Location) -> str:
    return f"turnout_part_{uuid.uuid5(uuid.NAMESPACE_URL, folder.uri).hex}"


def choose_bucket_count(spark: SparkSession, row_count: int) -> int:
    """Return a bucket count that keeps buckets small and, given enough rows, uses all cores."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / _MIN_BUCKET_ROWS)
    )
    min_buckets = max(
        1, parallelism, math.ceil(row_count / settings.BUCKET_ROWS.of(spark))
    )
    num_partitions = settings.shuffle_partitions(spark)
    if min_buckets > num_partitions:
        return min(
            num_partitions * 2 ** math.ceil(math.log2(min_buckets / num_partitions)),
            _MAX_BUCKETS,
        )
    return next(
        num_buckets
        for num_buckets in range(min_buckets, num_partitions + 1)
        if _aligns_with_shuffle_partitions(spark, num_buckets)
    )


def _aligns_with_shuffle_partitions(spark: SparkSession, num_buckets: int) -> bool:
    """Return whether shuffling by key gives each partition whole buckets or part of a single one."""
    num_partitions = settings.shuffle_partitions(spark)
    return num_partitions % num_buckets == 0 or num_buckets % num_partitions == 0


class Warehouse:
    """Releases stored under one directory (a new one by default). Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.root = Location(spark, resolve_output_folder(spark, path))
        self._journal = Journal(self.root / "_releases")

    def current(self) -> Release:
        """Return the latest published release."""
        return Release(self.root, self._journal.latest()[1])

    def table(self, name: str) -> DataFrame:
        """Read a table from the latest published release."""
        return self.current().table(name)

    @contextmanager
    def release(self) -> Iterator[Release]:
        """Yield a draft release, and publish its changes atomically if the block succeeds."""
        version, manifest = self._journal.latest()
        draft = Release(self.root, manifest)
        initial_manifest = draft.document()
        yield draft
        if draft.document() != initial_manifest:
            self._journal.write(version + 1, draft.document())

    def replace(
        self, name: str, df: DataFrame, partitions: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite one table with ``df`` in a new release, and return the stored table."""
        with self.release() as release:
            release.replace(name, df, partitions)
        return release.table(name)

    def create_views(self) -> None:
        """Register each published table as a temporary view with the same name."""
        release = self.current()
        for name in release:
            release.table(name).createOrReplaceTempView(name)
