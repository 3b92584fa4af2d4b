"""Distributions of lead time, age and visits per patient."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.functions import extract
from turnout.functions.buckets import clip
from turnout.functions.times import MICROS_PER_HOUR
from turnout.operators.frames import alias_columns, union_by_name
from turnout.operators.histograms import histogram
from turnout.operators.quantiles import describe
from turnout.profiling.columns import value_frequencies
from turnout.session import run_concurrently

BINS = {"lead_days": 90, "lead_hours": 60, "age": 50, "age_clipped": 61}

# Display ranges of the zoomed histograms, in days and years respectively.
LEAD_DAYS_DISPLAY_RANGE = (-5, 180)
AGE_DISPLAY_RANGE = (-5, 120)


def numeric_profile(raw_df: DataFrame, visits_df: DataFrame) -> DataFrame:
    """Compute exact summary statistics for visits per patient, lead days, lead hours and age."""
    measures_df = raw_df.select(
        *alias_columns(
            lead_days=extract.lead_hundredths() / 100, lead_hours=extract.lead_hours()
        ),
        "age"
    )
    stats_dfs = run_concurrently(
        raw_df.sparkSession,
        lambda: describe(visits_df.select("visits")),
        lambda: describe(measures_df),
    )
    return (
        union_by_name(stats_dfs)
        .drop("row_count")
        .withColumnRenamed("column_name", "measure")
        .replace("visits", "visits_per_patient", "measure")
    )


def distribution_histograms(raw_df: DataFrame) -> DataFrame:
    """Build histograms of lead time and age over both their full and display ranges."""
    lead_hundredths = extract.lead_hundredths()
    min_days, max_days = LEAD_DAYS_DISPLAY_RANGE
    age = F.col("age").cast("bigint")
    values_df = raw_df.select(
        *alias_columns(
            lead_days=F.when(
                lead_hundredths.between(min_days * 100, max_days * 100), lead_hundredths
            ),
            lead_hours=extract.lead_micros(),
            age=age,
            age_clipped=clip(age, *AGE_DISPLAY_RANGE),
        )
    ).unpivot([], list(BINS), "series", "value")
    bins_df = histogram(
        values_df, BINS, units={"lead_days": 100, "lead_hours": MICROS_PER_HOUR}
    )
    return bins_df.withColumnsRenamed({"series": "measure", "count": "row_count"})


def category_frequencies(raw_df: DataFrame) -> DataFrame:
    """Count gender, clinic and disability values, flagging genders other than F and M."""
    return value_frequencies(
        raw_df, ("gender", "clinic", "disability"), {"gender": ("F", "M")}
    )
