"""Appointment lifecycle metrics from change feed history, which the flat mart does not retain."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnout.functions.times import utc_date
from turnout.marts import layers
from turnout.operators.frames import alias_columns, union_by_name
from turnout.operators.joins import lookup_join
from turnout.operators.timelines import TimeSlices
from turnout.plans.versions import VERSION_ORDER
from turnout.session import materialize

_KEY = "appointment_id"


def appointment_lifecycle(raw: DataFrame, changes: DataFrame) -> DataFrame:
    """Summarize each changed appointment's reschedules, cancellations, reinstatements and reminder.

    An appointment's history is its extract row, if any, followed by its deduplicated changes in
    order. Hot keys are aggregated per time slice, and the partial aggregates are then combined.
    """
    versions = materialize(_build_version_history(raw, changes))
    slices = TimeSlices.of(versions, _KEY, "updated_at")
    sort_key = F.struct(*VERSION_ORDER)
    state = F.col("state")
    slice_window = Window.partitionBy(_KEY, "slice").orderBy(*VERSION_ORDER)
    transitions = _steps(F.col("previous"), state)
    slice_summaries = (
        slices.mark(versions)
        .withColumn("slice", slices.first("updated_at"))
        .withColumn("previous", F.lag(state).over(slice_window))
        .groupBy(_KEY, "slice")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in transitions.items()
            ),
            *alias_columns(
                changes=F.count("change_id"),
                first=F.min_by(state, sort_key),
                last=F.max_by(state, sort_key),
                reminder=F.min(
                    F.when(F.col("sms_sent"), F.struct(*VERSION_ORDER, "state.visit"))
                ),
            ),
        )
    )

    previous_state = F.lag("last").over(Window.partitionBy(_KEY).orderBy("slice"))
    boundary_transitions = _steps(previous_state, F.col("first"))
    boundary_transitions["cancellations"] |= previous_state.isNull() & F.col(
        "first.is_deleted"
    )
    adjusted_counts = {
        name: F.col(name) + F.when(condition, 1).otherwise(0)
        for name, condition in boundary_transitions.items()
    }
    first_reminder = F.min("reminder")
    last_state = F.max_by("last", "slice")
    return (
        slice_summaries.withColumns(adjusted_counts)
        .groupBy(_KEY)
        .agg(
            *(F.sum(name).alias(name) for name in ("changes", *transitions)),
            *alias_columns(
                reminded_at=first_reminder.updated_at,
                reminder_notice_days=F.date_diff(
                    first_reminder.visit, utc_date(first_reminder.updated_at)
                ),
                is_deleted=last_state.is_deleted,
                no_show=last_state.no_show,
            ),
        )
    )


def _build_version_history(raw: DataFrame, changes: DataFrame) -> DataFrame:
    state = F.struct(utc_date("appointment_at").alias("visit"), "is_deleted", "no_show")
    columns = (_KEY, "sms_sent", state.alias("state"))
    feed_df = layers.stage(changes, [*VERSION_ORDER, "is_deleted"]).select(
        *columns, *VERSION_ORDER
    )
    extract_df = (
        layers.stage(raw).withColumn("is_deleted", F.lit(False)).select(*columns)
    )
    changed_keys = materialize(changes.select(_KEY).distinct())
    return union_by_name(
        [feed_df, lookup_join(extract_df, changed_keys, _KEY, "left_semi")]
    ).distinct()


def _steps(before: Column, after: Column) -> dict[str, Column]:
    """Return a condition for each type of state transition between consecutive versions."""
    return {
        "reschedules": before.visit != after.visit,
        "cancellations": ~before.is_deleted & after.is_deleted,
        "reinstatements": before.is_deleted & ~after.is_deleted,
    }
