"""Column expressions for profiles and studies of the raw extract, before cleaning or repair."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from turnout.functions.exact import half_even
from turnout.functions.times import (
    MICROS_PER_HOUR,
    elapsed_micros,
    hundredths_of_day,
    utc_day,
)


def has_patient() -> Column:
    """Return whether the patient ID is neither null nor NaN."""
    return F.isnotnull("patient_id") & ~F.isnan("patient_id")


def is_no_show() -> Column:
    """Return whether the appointment is recorded as a no-show."""
    return F.col("no_show") == "Yes"


def has_outcome() -> Column:
    """Return whether ``no_show`` has a valid value (``Yes`` or ``No``)."""
    return F.col("no_show").isin("Yes", "No")


def lead_micros() -> Column:
    """Return the signed lead time from booking to appointment in microseconds."""
    return elapsed_micros("scheduled_day", "appointment_day")


def lead_hours() -> Column:
    """Return the signed, unrounded lead time in hours."""
    return lead_micros() / MICROS_PER_HOUR


def lead_hundredths() -> Column:
    """Return the signed lead time in hundredths of a day, rounding ties to even."""
    return hundredths_of_day(lead_micros(), half_even)


def has_negative_lead() -> Column:
    """Return whether the appointment timestamp precedes the booking, as for most walk-ins."""
    return F.col("appointment_day") < F.col("scheduled_day")


def is_dated_before_booking() -> Column:
    """Return whether the appointment's UTC date precedes the booking's, which is a data error."""
    return utc_day("appointment_day") < utc_day("scheduled_day")


def reminder_label() -> Column:
    """Map the reminder code to a label. Unknown codes are cast to strings."""
    code = F.col("sms_reminder")
    return (
        F.when(code == 0, "No SMS")
        .when(code == 1, "SMS sent")
        .otherwise(code.cast("string"))
    )
