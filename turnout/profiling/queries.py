"""Profiling queries over the raw extract in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from turnout.profiling import anomalies, columns, distributions, volumes
from turnout.session import materialize
from turnout.sources import tables


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table's row count and stored schema, as a first check after a load."""
    return columns.table_shape(
        spark.read.parquet(tables.path(data_dir, tables.APPOINTMENTS))
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw column's null count, with text frequencies or exact numeric statistics."""
    return columns.table_profile(tables.appointments(spark, data_dir))


def approx_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts and quartiles of the ID, timestamp and age columns in one pass."""
    raw_df = tables.appointments(spark, data_dir)
    return columns.approximate_profile(
        raw_df.select(
            "appointment_id", "patient_id", "scheduled_day", "appointment_day", "age"
        )
    )


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count gender, clinic and disability values, flagging genders other than F and M."""
    return distributions.category_frequencies(tables.appointments(spark, data_dir))


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for visits per patient, lead time and age."""
    raw_df = tables.appointments(spark, data_dir)
    visits_df = materialize(volumes.visits_per_patient(raw_df).select("visits"))
    return distributions.numeric_profile(raw_df, visits_df)


def distribution_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build equal-width histograms of lead time and age."""
    return distributions.distribution_histograms(tables.appointments(spark, data_dir))


def visits_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients by number of appointments, grouping 20 or more into one bin."""
    visits_df = volumes.visits_per_patient(tables.appointments(spark, data_dir))
    return volumes.build_visits_histogram(visits_df)


def clinic_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build histograms of appointment volume and no-show rate across clinics."""
    clinics_df = volumes.get_clinic_volumes(tables.appointments(spark, data_dir))
    return volumes.build_clinic_histograms(materialize(clinics_df))


def clinic_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top and bottom clinics by appointment volume and by raw no-show rate."""
    clinics_df = volumes.get_clinic_volumes(tables.appointments(spark, data_dir))
    return volumes.clinic_extremes(materialize(clinics_df))


def patient_id_integrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether patient IDs can be stored as integers, and count fractional or missing IDs."""
    raw_df = tables.appointments(spark, data_dir)
    return anomalies.id_integrality(raw_df, volumes.visits_per_patient(raw_df))


def id_repair_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows with a fractional patient ID and the rows the repaired ID would collide with."""
    return anomalies.id_repair_collisions(tables.appointments(spark, data_dir))


def lead_sign_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down lead times by sign, splitting negative ones into walk-ins and data errors."""
    return anomalies.lead_sign_breakdown(tables.appointments(spark, data_dir))


def negative_lead_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return appointments with a negative lead time not caused by a walk-in's midnight timestamp."""
    return anomalies.negative_lead_rows(tables.appointments(spark, data_dir))


def age_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return appointments with an age below 0 or above 100."""
    return anomalies.age_outlier_rows(tables.appointments(spark, data_dir))


def disability_segment_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 appointments with disability level 2 and the segment's total count."""
    return anomalies.disability_preview(tables.appointments(spark, data_dir))
