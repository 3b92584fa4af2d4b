"""Time-series monitors for source freshness, load volume and no-show rate drift.

Each monitor first aggregates its input to one row per day or week, so the size of the
unpartitioned windows depends on the date range rather than the input row count.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnout.functions.exact import to_wide_decimal
from turnout.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    elapsed_micros,
    utc_date,
)
from turnout.operators.frames import alias_columns
from turnout.quality.gates import evaluate_loads, flag_violations
from turnout.session import materialize

# A day's load is checked at 06:00 UTC the next morning.
CHECK_DELAY = timedelta(days=1, hours=6)
WARN_AFTER_HOURS = 12
ERROR_AFTER_HOURS = 25


def summarize_daily_loads(changes_df: DataFrame) -> DataFrame:
    """Return each day's ``row_count`` and latest update to date, from the first load to the last."""
    load_aggs = alias_columns(loaded=F.count("*"), newest=F.max("updated_at"))
    return fill_missing_days(
        changes_df.groupBy(F.col("load_date").alias("loaded_on")).agg(*load_aggs)
    )


def fill_missing_days(loads_df: DataFrame) -> DataFrame:
    """Expand load summaries (``loaded_on``, ``loaded`` count, ``newest`` update) to one row per day."""
    date_window = Window.orderBy("loaded_on")
    fill_end_date = F.coalesce(
        F.date_sub(F.lead("loaded_on").over(date_window), 1), "loaded_on"
    )
    return (
        loads_df.withColumns(
            {
                "until": fill_end_date,
                "newest_updated_at": F.max("newest").over(date_window),
            }
        )
        .withColumn("load_date", F.explode(F.sequence("loaded_on", "until")))
        .selectExpr(
            "load_date",
            "if(load_date = loaded_on, loaded, 0) AS row_count",
            "newest_updated_at",
        )
    )


def check_source_freshness(daily_loads_df: DataFrame) -> DataFrame:
    """Return the latest update's age and freshness status on the morning after each load date."""
    midnight = F.timestamp_micros(
        F.unix_date("load_date").cast("bigint") * MICROS_PER_DAY
    )
    checked_at = F.timestamp_micros(
        F.unix_micros(midnight) + CHECK_DELAY // timedelta.resolution
    )
    age_hours = elapsed_micros("newest_updated_at", checked_at) / MICROS_PER_HOUR
    status = F.when(age_hours > ERROR_AFTER_HOURS, "error").when(
        age_hours > WARN_AFTER_HOURS, "warn"
    )
    return daily_loads_df.select(
        "load_date",
        checked_at.alias("checked_at"),
        "newest_updated_at",
        *alias_columns(age_hours=age_hours, status=status.otherwise("pass")),
    )


def flag_load_volume_anomalies(
    daily_loads_df: DataFrame, trailing_days: int = 7, min_ratio: float = 0.5
) -> DataFrame:
    """Flag daily loads whose row count is below ``min_ratio`` times the trailing average."""
    trailing_avg = F.avg("row_count").over(
        Window.orderBy("load_date").rowsBetween(-trailing_days, -1)
    )
    is_anomalous = (F.col("row_count") < trailing_avg * min_ratio).eqNullSafe(True)
    return daily_loads_df.select(
        "load_date",
        "row_count",
        *alias_columns(trailing_avg=trailing_avg, anomalous=is_anomalous),
    )


def build_health_report(changes_df: DataFrame) -> DataFrame:
    """Report each day's freshness, volume and quality gate results, and whether all three passed."""
    daily_loads_df = materialize(summarize_daily_loads(changes_df))
    freshness_df = check_source_freshness(daily_loads_df).selectExpr(
        "load_date", "status AS freshness"
    )
    gate_results_df = evaluate_loads(flag_violations(changes_df)).selectExpr(
        "load_date", "status AS gate"
    )
    return (
        flag_load_volume_anomalies(daily_loads_df)
        .join(freshness_df, "load_date")
        .join(gate_results_df, "load_date", "left")
        .fillna("no load", "gate")
        .selectExpr(
            "load_date",
            "row_count",
            "freshness",
            "anomalous AS low_volume",
            "gate",
            "freshness = 'pass' AND NOT anomalous AND gate = 'passed' AS healthy",
        )
    )


def weekly_rate_drift(mart_df: DataFrame, max_points: int = 3) -> DataFrame:
    """Flag week-over-week no-show rate changes of more than ``max_points`` percentage points."""
    visit_date = utc_date("appointment_at")
    week_start = F.date_sub(visit_date, F.weekday(visit_date)).alias("week_start")
    prev_week_window = Window.orderBy(F.unix_date("week_start")).rangeBetween(-7, -7)
    appointments = F.col("appointments")
    no_shows = F.col("no_shows")
    prev_appointments = F.sum(appointments).over(prev_week_window)
    prev_no_shows = F.sum(no_shows).over(prev_week_window)
    # Cross-multiply so that rounding error cannot affect a change exactly at the threshold.
    scaled_diff = (
        F.abs(
            to_wide_decimal(no_shows) * prev_appointments
            - to_wide_decimal(prev_no_shows) * appointments
        )
        * 100
    )
    return (
        mart_df.groupBy(week_start)
        .agg(*alias_columns(appointments=F.count("*"), no_shows=F.count_if("no_show")))
        .withColumns(
            {
                "no_show_rate_pct": no_shows * 100 / appointments,
                "previous_rate_pct": prev_no_shows * 100 / prev_appointments,
                "drifted": (
                    scaled_diff
                    > to_wide_decimal(appointments) * prev_appointments * max_points
                ).eqNullSafe(True),
            }
        )
    )
