"""Transform raw rows into the mart in three steps: stage, flag and filter.

Invalid rows are flagged and retained in the intermediate layer for auditing, and are dropped only
in the mart. All three steps are narrow transformations that run in one scan with no shuffle.
Columns listed in ``keep``, such as ``updated_at``, pass through unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout import schemas
from turnout.functions.exact import half_up
from turnout.functions.identifiers import repaired_id
from turnout.functions.times import elapsed_micros, hundredths_of_day, utc_date, utc_day
from turnout.marts.calendar import DEFAULT_CALENDAR, Calendar, calendar_attributes
from turnout.operators.frames import alias_columns
from turnout.session import built_once


def stage(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rename and cast the 14 source columns, producing one row per input row.

    This is the only model that references source columns, so an upstream rename fails here first.
    An outcome other than yes or no becomes null, which the schema tests report.
    """
    schema = {**schemas.APPOINTMENTS, **{name: dict(raw.dtypes)[name] for name in keep}}
    return schemas.conform_to_schema(raw, schema, "the raw table").select(
        *_staged_columns(), *keep
    )


def flag_appointments(staged: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Repair patient IDs, derive lead time and flag invalid rows without dropping them.

    Visits are timestamped at midnight while bookings include a time of day, so a walk-in has a
    negative lead time but is valid. Only a visit dated before its booking date is an error.
    """
    return staged.select(*_flagged_columns(), *keep)


def build_clean_mart(
    flagged: DataFrame, calendar: Calendar = DEFAULT_CALENDAR, keep: Sequence[str] = ()
) -> DataFrame:
    """Filter to valid appointments within the calendar range and add calendar attributes.

    The attributes are derived from the visit date rather than joined from the date spine, so
    column pruning removes their cost from reports that do not use them.
    """
    valid = flagged.filter("NOT age_invalid AND NOT lead_time_genuinely_negative")
    return valid.filter(calendar.covers("appointment_at")).select(
        *_mart_columns(), *keep
    )


def raw_to_mart(
    raw: DataFrame, calendar: Calendar = DEFAULT_CALENDAR, keep: Sequence[str] = ()
) -> DataFrame:
    """Stage, flag and filter raw appointments to build the mart."""
    return build_clean_mart(flag_appointments(stage(raw, keep), keep), calendar, keep)


def _to_columns(*columns: Column | str) -> tuple[Column, ...]:
    return tuple(
        F.col(column) if isinstance(column, str) else column for column in columns
    )


@built_once
def _staged_columns() -> tuple[Column, ...]:
    outcome = F.lower("no_show")
    return _to_columns(
        "appointment_id",
        "patient_id",
        F.col("clinic").alias("clinic_name"),
        "gender",
        "age",
        *schemas.CONDITIONS,
        (F.col("sms_reminder") != 0).alias("sms_sent"),
        F.col("scheduled_day").alias("scheduled_at"),
        F.col("appointment_day").alias("appointment_at"),
        F.when(outcome == "no", False).when(outcome == "yes", True).alias("no_show"),
    )


@built_once
def _flagged_columns() -> tuple[Column, ...]:
    lead_hundredths = hundredths_of_day(
        elapsed_micros("scheduled_at", "appointment_at"), half_up
    )
    booking_day = utc_day("scheduled_at")
    visit_day = utc_day("appointment_at")
    return _to_columns(
        "appointment_id",
        repaired_id(F.col("patient_id")).alias("patient_id"),
        "clinic_name",
        "gender",
        "age",
        (F.col("age") < 0).alias("age_invalid"),
        *schemas.CONDITIONS,
        "sms_sent",
        "scheduled_at",
        "appointment_at",
        "no_show",
        (lead_hundredths / 100).alias("lead_time_days"),
        (visit_day == booking_day).alias("same_day_appointment"),
        (visit_day < booking_day).alias("lead_time_genuinely_negative"),
    )


@built_once
def _mart_columns() -> tuple[Column, ...]:
    return _to_columns(
        "appointment_id",
        "no_show",
        (~F.col("no_show")).alias("is_utilized"),
        "sms_sent",
        "lead_time_days",
        "same_day_appointment",
        "scheduled_at",
        "appointment_at",
        "clinic_name",
        *alias_columns(**calendar_attributes(utc_date("appointment_at"))),
        "patient_id",
        "age",
        "gender",
        *schemas.CONDITIONS,
    )
