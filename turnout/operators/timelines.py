"""SCD Type 2 histories and point-in-time joins.

Both process each key's rows in time order. To handle skew, the timeline of a hot key is split into
time slices of roughly equal size, which are processed in parallel. Other keys use a single slice.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnout import settings
from turnout.operators.frames import alias_columns, union_by_name
from turnout.operators.joins import find_hot_keys
from turnout.operators.latest import latest_per_key
from turnout.session import materialize

_MAX_SLICES = 8192
_SAMPLES_PER_SLICE = 100


@dataclass(frozen=True)
class TimeSlices:
    """The hot keys and the sorted slice boundaries for their timelines, in epoch microseconds.

    A timestamp shared by many rows appears as repeated boundaries, so it spans several slices.
    """

    hot: DataFrame | None = None
    cuts: tuple[int, ...] = ()

    @classmethod
    def of(cls, events: DataFrame, key: str, time_col: str) -> "TimeSlices":
        """Compute slices for events. Hot keys stay in a DataFrame; the slice count is capped."""
        spark = events.sparkSession
        hot_key_counts = find_hot_keys(events.dropna(subset=[key, time_col]), key)
        if not (hot_row_count := hot_key_counts.agg(F.sum("count")).first()[0]):
            return cls()
        required_slices = math.ceil(hot_row_count / settings.HOT_KEY_ROWS.of(spark))
        num_slices = min(
            required_slices, 4 * settings.shuffle_partitions(spark), _MAX_SLICES
        )
        hot_keys = F.broadcast(
            materialize(hot_key_counts.select(key, F.lit(True).alias("_hot")))
        )
        # Sample the boundaries, as Spark's range partitioning does. They don't affect correctness.
        sample_fraction = min(1.0, _SAMPLES_PER_SLICE * num_slices / hot_row_count)
        sample_df = events.join(hot_keys, key, "left_semi").sample(
            sample_fraction, seed=0
        )
        quantiles = ", ".join(f"{i} / {num_slices}" for i in range(1, num_slices))
        boundaries = F.expr(f"percentile(unix_micros({time_col}), array({quantiles}))")
        return cls(
            hot_keys, tuple(sorted(map(int, sample_df.agg(boundaries).first()[0])))
        )

    def mark(self, df: DataFrame) -> DataFrame:
        """Add a ``_hot`` flag for rows with a hot key. Required by ``first`` and ``last``."""
        if self.hot is None:
            return df.withColumn("_hot", F.lit(False))
        return df.join(self.hot, self.hot.columns[0], "left").fillna(False, "_hot")

    def first(self, time_col: str) -> Column:
        """Return the index of the first slice containing the timestamp; nulls sort first."""
        return self._count_cuts(lambda bound: bound < F.unix_micros(time_col))

    def last(self, time_col: str) -> Column:
        """Return the index of the last slice containing the timestamp; nulls sort last."""
        return self._count_cuts(
            lambda bound: bound <= F.coalesce(F.unix_micros(time_col), bound)
        )

    def _count_cuts(self, predicate: Callable[[Column], Column]) -> Column:
        if not self.cuts:
            return F.lit(0)
        boundaries = F.expr(f"array({', '.join(map(str, self.cuts))})")
        strides = [2**power for power in reversed(range(len(self.cuts).bit_length()))]

        def bisect(count: Column, stride: Column) -> Column:
            index = count + stride
            return F.when(
                predicate(F.try_element_at(boundaries, index)), index
            ).otherwise(count)

        return F.when(
            F.col("_hot"), F.aggregate(F.lit(strides), F.lit(0), bisect)
        ).otherwise(0)


def build_versions(
    records: DataFrame,
    key: str,
    time_col: str,
    sequence_col: str,
    attributes: Sequence[str],
) -> DataFrame:
    """Build SCD Type 2 versions by collapsing consecutive records with equal attributes.

    Records with the same key and timestamp are deduplicated, keeping the highest ``sequence_col``.
    Records with a null key are dropped. Returns the key, a 1-based ``version``, ``valid_from``,
    ``valid_to`` (null for the latest version), ``is_current`` and the attributes.
    """
    updates = records.filter(F.isnotnull(key)).select(
        key,
        sequence_col,
        *alias_columns(valid_from=F.col(time_col), state=F.struct(*attributes)),
    )
    slices = TimeSlices.of(updates, key, "valid_from")
    updates = slices.mark(updates)

    def deduplicate(df: DataFrame) -> DataFrame:
        return latest_per_key(df, [key, "valid_from"], [sequence_col])

    # Partitioning by key first lets the aggregate and the windows share one shuffle.
    non_hot_df = deduplicate(updates.filter("NOT _hot").repartition(key))
    versions = _number_runs(non_hot_df, [key])
    if slices.cuts:
        hot_df = deduplicate(updates.filter("_hot"))
        sliced_df = hot_df.withColumn("slice", slices.first("valid_from"))
        runs = materialize(_number_runs(sliced_df, [key, "slice"]))
        versions = versions.unionByName(_merge_slices(runs, key))
    is_current = F.isnull("valid_to").alias("is_current")
    return versions.select(
        key, "version", "valid_from", "valid_to", is_current, "state.*"
    )


def _number_runs(updates: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy("valid_from")
    return (
        updates.withColumn(
            "unchanged", F.lag("state").over(window).eqNullSafe(F.col("state"))
        )
        .filter("NOT unchanged")
        .select(
            *partition_cols,
            "valid_from",
            "state",
            F.row_number().over(window).alias("version"),
            F.lead("valid_from").over(window).alias("valid_to"),
        )
    )


def _merge_slices(runs: DataFrame, key: str) -> DataFrame:
    """Merge runs numbered per slice into a single version sequence per key.

    A slice's first run continues the previous slice's last run if their states match. Detecting
    this and propagating version numbers and end times needs only one summary row per slice.
    """
    slice_window = Window.partitionBy(key).orderBy("slice")
    earlier_slices = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    later_slices = Window.partitionBy(key).orderBy(F.desc("slice"))
    later_slices = later_slices.rowsBetween(Window.unboundedPreceding, -1)
    is_continuation = F.col("continues")
    new_run_count = F.col("runs") - is_continuation.cast("int")
    new_run_start = F.when(is_continuation, F.col("first_end")).otherwise(
        F.col("first_start")
    )
    slice_adjustments = (
        runs.groupBy(key, "slice")
        .agg(
            *alias_columns(
                runs=F.count("*"),
                first_state=F.min_by("state", "version"),
                last_state=F.max_by("state", "version"),
                first_start=F.min("valid_from"),
                first_end=F.min("valid_to"),
            )
        )
        .withColumn(
            "continues",
            F.equal_null("first_state", F.lag("last_state").over(slice_window)),
        )
        .select(
            key,
            "slice",
            "continues",
            (
                F.zeroifnull(F.sum(new_run_count).over(earlier_slices))
                - is_continuation.cast("int")
            ).alias("shift"),
            F.min(new_run_start).over(later_slices).alias("next_start"),
        )
    )
    return (
        runs.join(slice_adjustments, [key, "slice"])
        .filter("version > 1 OR NOT continues")
        .select(
            key,
            "valid_from",
            "state",
            (F.col("version") + F.col("shift")).cast("int").alias("version"),
            F.coalesce("valid_to", "next_start").alias("valid_to"),
        )
    )


def join_as_of(
    df: DataFrame, versions: DataFrame, key: str, time_col: str, output_col: str
) -> DataFrame:
    """Add a struct ``output_col`` with the version of each row's key at ``time_col``, or null.

    ``versions`` must have non-overlapping ``valid_from``/``valid_to`` ranges. A range join would
    compare each row with every version of its key. Sorting the union of both sides and
    forward-filling the latest version takes one shuffle and linear work instead.
    """
    probes = df.select(
        key, *alias_columns(_at=F.col(time_col), _row=F.struct(*df.drop(key).columns))
    )
    version_starts = versions.withColumn("_at", F.col("valid_from"))
    slices = TimeSlices.of(
        probes.select(key, "_at").union(version_starts.select(key, "_at")), key, "_at"
    )

    # To avoid skew, salt rows that cannot match or share a hot timestamp by input partition ID.
    first_slice = slices.first("_at")
    last_slice = slices.last("_at")
    partition_id = F.spark_partition_id()
    probe_slice = F.when(F.isnull(key) | F.isnull("_at"), partition_id).otherwise(
        first_slice + partition_id % (last_slice - first_slice + 1)
    )
    covered_slices = F.explode(F.sequence(first_slice, slices.last("valid_to")))
    events = union_by_name(
        [
            slices.mark(probes).withColumn("_slice", probe_slice),
            slices.mark(version_starts).select(
                key,
                "_at",
                *alias_columns(
                    _slice=covered_slices,
                    _version=F.struct(*versions.drop(key).columns),
                ),
            ),
        ]
    )
    fill_window = (
        Window.partitionBy(key, "_slice")
        .orderBy("_at", F.isnull("_version"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    still_valid = F.expr("_version.valid_to IS NULL OR _at < _version.valid_to")
    return (
        events.withColumn(
            "_version", F.last("_version", ignorenulls=True).over(fill_window)
        )
        .filter(F.isnotnull("_row"))
        .select(key, "_row.*", F.when(still_valid, F.col("_version")).alias(output_col))
        .select(*df.columns, output_col)
    )
