"""SCD Type 2 history of patient attributes and point-in-time joins to appointments."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.functions.times import timestamp_literal
from turnout.operators.frames import alias_columns
from turnout.operators.joins import lookup_join
from turnout.operators.latest import latest_per_key
from turnout.operators.timelines import build_versions, join_as_of
from turnout.schemas import CONDITIONS

TRACKED_COLUMNS = ("gender", *CONDITIONS)


def build_patient_history(registry_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history, with one row per patient and period of unchanged attributes."""
    return build_versions(
        registry_df, "patient_no", "updated_at", "record_id", TRACKED_COLUMNS
    )


def _key_by_patient_id(history_df: DataFrame) -> DataFrame:
    """Convert ``patient_no`` to the mart's join key, dropping non-canonical IDs such as ``007``."""
    patient_id = F.col("patient_no").try_cast("bigint")
    return history_df.filter(patient_id.cast("string") == F.col("patient_no")).select(
        patient_id.alias("patient_id"), *history_df.drop("patient_no").columns
    )


def join_attributes_at_booking(mart_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Join each appointment to the registry version valid at booking time, or nulls if none."""
    bookings_df = mart_df.select("appointment_id", "patient_id", "scheduled_at")
    joined_df = join_as_of(
        bookings_df,
        _key_by_patient_id(history_df),
        "patient_id",
        "scheduled_at",
        "then",
    )
    return joined_df.select(
        *bookings_df.columns,
        *(f"then.{name}" for name in ("version", "valid_from", *TRACKED_COLUMNS)),
    )


def get_patient_state_as_of(mart_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return each patient's attributes from their latest booking at or before ``as_of``."""
    bookings_df = mart_df.filter(
        F.isnotnull("patient_id") & (F.col("scheduled_at") <= timestamp_literal(as_of))
    )
    states_df = bookings_df.select(
        "patient_id", "appointment_id", "scheduled_at", "gender", "age", *CONDITIONS
    )
    return latest_per_key(states_df, ["patient_id"], ["scheduled_at", "appointment_id"])


def audit_backfill(mart_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Count, per clinic, the appointments that hold booking-time versus current patient conditions.

    The denormalized mart is only accurate if rows hold booking-time values. A row distinguishes the
    two cases, and counts as ``informative``, if the patient's conditions have changed since booking.
    """
    conditions = F.struct(*CONDITIONS)
    versions_df = _key_by_patient_id(history_df)
    # Patients with a single version have never changed, so skip looking up their current conditions.
    changed_df = versions_df.filter("is_current AND version > 1")
    current_df = changed_df.select("patient_id", conditions.alias("now"))
    periods_df = versions_df.select(
        "patient_id", "valid_from", "valid_to", conditions.alias("then")
    )
    bookings_df = mart_df.select(
        "clinic_name", "patient_id", "scheduled_at", conditions.alias("own")
    )
    joined_df = join_as_of(
        bookings_df,
        lookup_join(periods_df, current_df, "patient_id"),
        "patient_id",
        "scheduled_at",
        "registry",
    )
    recorded = F.col("own")
    at_booking = F.col("registry.then")
    current = F.col("registry.now")

    def count_informative(predicate: Column | bool = True) -> Column:
        return F.count_if((at_booking != current) & predicate)

    return joined_df.groupBy("clinic_name").agg(
        *alias_columns(
            appointments=F.count("*"),
            matched=F.count("registry"),
            informative=count_informative(),
            as_booked=count_informative(recorded == at_booking),
            as_current=count_informative(recorded == current),
            neither=count_informative((recorded != at_booking) & (recorded != current)),
            backfilled_share=F.try_divide(
                count_informative(recorded == current), count_informative()
            ),
        )
    )
