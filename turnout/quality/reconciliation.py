"""Row count reconciliation between the raw extract and the mart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.errors import ReconciliationError
from turnout.functions import extract
from turnout.marts.calendar import DEFAULT_CALENDAR, Calendar
from turnout.operators.frames import aggregate_rows, attach_scalars, make_count_function
from turnout.session import materialize


def count_by_exclusion_reason(
    raw_df: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Count raw rows by their first reason for exclusion from the mart, or as ``kept`` if none."""
    reasons = {
        "missing_time": F.isnull("scheduled_day") | F.isnull("appointment_day"),
        "visit_before_booking": extract.is_dated_before_booking(),
        "missing_age": F.isnull("age"),
        "negative_age": F.col("age") < 0,
        "outside_calendar": ~calendar.covers("appointment_day"),
        "kept": F.lit(True),
    }
    first_reason = F.coalesce(
        *(F.when(condition, name) for name, condition in reasons.items())
    )

    def summarize_reason(name: str) -> dict[str, object]:
        row_count = F.count_if(F.col("fate") == name)
        return {
            "fate": name,
            "row_count": row_count,
            "share": F.try_divide(row_count, F.count("*")),
        }

    return aggregate_rows(
        raw_df.select(first_reason.alias("fate")), map(summarize_reason, reasons)
    )


def reconcile(
    raw_df: DataFrame,
    mart_df: DataFrame,
    flagged_df: DataFrame | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Return raw row counts by exclusion reason, after checking them against downstream layers.

    A layer may be passed pre-aggregated, with each group's row count in ``WEIGHT_COLUMN``.
    """
    layers = (
        {"mart": mart_df}
        if flagged_df is None
        else {"flagged": flagged_df, "mart": mart_df}
    )
    layer_counts = (
        df.agg(make_count_function(df)().alias(name)) for name, df in layers.items()
    )
    report_df = materialize(
        attach_scalars(count_by_exclusion_reason(raw_df, calendar), *layer_counts)
    )
    rows_by_reason = {row.fate: row for row in report_df.collect()}
    kept_row = rows_by_reason["kept"]
    expected_counts = {
        "flagged": sum(row.row_count for row in rows_by_reason.values()),
        "mart": kept_row.row_count,
    }
    for name in layers:
        if kept_row[name] != expected_counts[name]:
            raise ReconciliationError(
                f"expected {expected_counts[name]} {name} rows, found {kept_row[name]}"
            )
    return report_df.drop(*layers)
