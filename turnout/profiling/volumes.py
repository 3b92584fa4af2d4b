"""Appointment volumes by patient and clinic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.functions import extract
from turnout.functions.exact import rounded_ratio, sortable_fraction
from turnout.operators.frames import (
    make_count_function,
    fill_categories,
    alias_columns,
    union_by_name,
)
from turnout.operators.histograms import fraction_histogram
from turnout.operators.ranking import top_n

CLINIC_BINS = {"volume": 30, "no_show_rate": 20}


def visits_per_patient(raw_df: DataFrame) -> DataFrame:
    """Count rows per raw patient ID as ``visits``."""
    return (
        raw_df.filter(extract.has_patient())
        .groupBy("patient_id")
        .agg(F.count("*").alias("visits"))
    )


def get_clinic_volumes(raw_df: DataFrame) -> DataFrame:
    """Count ``appointments``, known ``outcomes`` and ``no_shows`` for each non-null clinic."""
    count_rows = make_count_function(raw_df)
    return (
        raw_df.filter(F.isnotnull("clinic"))
        .groupBy("clinic")
        .agg(
            *alias_columns(
                appointments=count_rows(),
                outcomes=count_rows(extract.has_outcome()),
                no_shows=count_rows(extract.is_no_show()),
            )
        )
    )


def grain(df: DataFrame, key: str = "appointment_id") -> DataFrame:
    """Check the uniqueness of ``key``, returning one row of total, distinct and duplicate counts."""
    row_count = F.count("*")
    distinct_count = F.count_distinct(key)
    return df.agg(
        *alias_columns(
            total_rows=row_count,
            distinct_appointments=distinct_count,
            duplicate_ids=row_count - distinct_count,
        )
    )


def repeat_patients(visits_df: DataFrame) -> DataFrame:
    """Return one row with counts of all patients and of those with more than one visit."""
    patient_count = F.count("*")
    repeat_count = F.count_if(F.col("visits") > 1)
    return visits_df.agg(
        *alias_columns(
            patients=patient_count,
            repeat_patients=repeat_count,
            repeat_share=F.try_divide(repeat_count, patient_count),
            max_visits=F.max("visits"),
        )
    )


def compute_volume_dispersion(clinics_df: DataFrame) -> DataFrame:
    """Return one row with the clinic count and the coefficient of variation of clinic volume."""
    volume_cv = F.try_divide(F.stddev_samp("appointments"), F.avg("appointments"))
    return clinics_df.agg(
        *alias_columns(clinics=F.count("*"), clinic_volume_cv=volume_cv)
    )


def build_visits_histogram(visits_df: DataFrame, last_bin: int = 20) -> DataFrame:
    """Count patients by number of visits, grouping ``last_bin`` or more into one bin."""
    visit_bin = F.least("visits", F.lit(last_bin)).cast("int").alias("visits")
    counts_df = visits_df.groupBy(visit_bin).agg(F.count("*").alias("patients"))
    bins_df = visits_df.sparkSession.range(1, last_bin + 1, numPartitions=1)
    return fill_categories(
        counts_df, bins_df.selectExpr("int(id) AS visits"), ["patients"]
    )


def build_clinic_histograms(clinics_df: DataFrame) -> DataFrame:
    """Build histograms of appointment volume and no-show rate across clinics."""
    fractions_df = clinics_df.select(
        F.inline(
            F.array(
                F.struct(
                    *alias_columns(series="volume", part=F.col("appointments"), whole=1)
                ),
                F.struct(
                    *alias_columns(
                        series="no_show_rate",
                        part=F.col("no_shows"),
                        whole=F.col("outcomes"),
                    )
                ),
            )
        )
    )
    return fraction_histogram(fractions_df, CLINIC_BINS).withColumnsRenamed(
        {"series": "measure", "count": "clinics"}
    )


def clinic_extremes(
    clinics_df: DataFrame, busiest_limit: int = 30, other_limit: int = 10
) -> DataFrame:
    """Return the top and bottom clinics by appointment volume and by no-show rate.

    No minimum volume is applied, to show how very small clinics dominate both rate rankings.
    """
    with_outcomes_df = clinics_df.filter("outcomes > 0")
    no_show_rate = sortable_fraction("no_shows", "outcomes")
    rankings = {
        "busiest": top_n(clinics_df, [F.desc("appointments"), "clinic"], busiest_limit),
        "quietest": top_n(clinics_df, ["appointments", "clinic"], other_limit),
        "highest_rate": top_n(
            with_outcomes_df, [no_show_rate.desc(), "clinic"], other_limit
        ),
        "lowest_rate": top_n(with_outcomes_df, [no_show_rate, "clinic"], other_limit),
    }
    return union_by_name(
        df.withColumn("ranking", F.lit(name)) for name, df in rankings.items()
    ).select(
        "ranking",
        "position",
        "clinic",
        "appointments",
        rounded_ratio("no_shows", "outcomes", 3).alias("no_show_rate"),
    )
