"""Incremental loading by high-water mark, and detection of the changes it misses.

Filtering to rows newer than the high-water mark needs no lookup in the target, which makes it the
cheapest merge strategy. The trade-off is that late-arriving changes are skipped permanently.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnout.errors import StorageError
from turnout.functions.times import utc_date
from turnout.marts import names
from turnout.marts.calendar import DEFAULT_CALENDAR, Calendar
from turnout.operators.frames import alias_columns
from turnout.plans.versions import (
    VERSION_ORDER,
    VERSIONS,
    current_versions,
    versions_to_mart,
)
from turnout.session import materialize
from turnout.sources.warehouse import Warehouse

HIGH_WATER_MARK_KEY = "high_water_mark_micros"


def merge_above_high_water_mark(
    warehouse: Warehouse, changes: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> None:
    """Merge changes above the high-water mark into the mart and advance the mark in one release."""
    with warehouse.release() as release:
        if VERSIONS in release:
            raise StorageError(
                "the mart follows stored versions, which this merge would bypass"
            )
        if (high_water_mark := release.notes.get(HIGH_WATER_MARK_KEY)) is not None:
            changes = changes.filter(
                F.col("updated_at") > F.timestamp_micros(F.lit(high_water_mark))
            )
        latest_df = materialize(current_versions(changes))
        new_high_water_mark = latest_df.agg(F.unix_micros(F.max("updated_at"))).first()[
            0
        ]
        if new_high_water_mark is None and names.MART in release:
            return
        upserts = versions_to_mart(latest_df, calendar)
        release.merge(
            names.MART,
            upserts,
            latest_df.select("appointment_id"),
            names.MART_PARTITIONS,
        )
        release.notes[HIGH_WATER_MARK_KEY] = new_high_water_mark


def find_missed_changes(changes: DataFrame) -> DataFrame:
    """Return the changes one merge per load would skip; ``is_current`` flags latest versions."""
    earlier_loads = Window.orderBy("load_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    daily_high_water_marks = (
        changes.groupBy("load_date")
        .agg(F.max("updated_at").alias("newest"))
        .select(
            "load_date", F.max("newest").over(earlier_loads).alias("high_water_mark")
        )
    )
    output_columns = (
        "change_id",
        "appointment_id",
        "load_date",
        "updated_at",
        "is_deleted",
    )
    missed_df = (
        changes.join(F.broadcast(daily_high_water_marks), "load_date")
        .filter("updated_at <= high_water_mark")
        .select(*output_columns, "high_water_mark")
        .distinct()
    )
    # Join on change_id rather than appointment_id so the join key is unique on both sides.
    current_df = changes.groupBy("appointment_id").agg(
        *alias_columns(
            change_id=F.max(F.struct(*VERSION_ORDER)).change_id, is_current=True
        )
    )
    return missed_df.join(
        current_df.drop("appointment_id"), "change_id", "left"
    ).fillna(False, "is_current")


def classify_changes(changes: DataFrame) -> DataFrame:
    """Count creates, updates and cancellations per load, and how many were at least a day late."""
    change_type = F.when(F.col("is_deleted"), "cancel").when(
        F.expr("created_at = updated_at"), "create"
    )
    is_late = utc_date("updated_at") < F.col("load_date")
    classification_columns = alias_columns(
        kind=change_type.otherwise("update"), late=is_late
    )
    return (
        changes.select(
            "change_id", "appointment_id", "load_date", *classification_columns
        )
        .distinct()
        .groupBy("load_date", "kind")
        .agg(
            *alias_columns(
                changes=F.count("*"),
                appointments=F.count_distinct("appointment_id"),
                late_changes=F.count_if("late"),
            )
        )
    )
