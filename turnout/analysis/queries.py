"""Analysis queries over the raw extract in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from turnout.analysis import cohorts, drift, patients, rates, sequences
from turnout.profiling.volumes import get_clinic_volumes, visits_per_patient
from turnout.sources import tables


def _patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return patients.patient_records(tables.appointments(spark, data_dir))


def rate_by_clinic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clinic's unadjusted no-show rate and share of volume."""
    return rates.rate_by_clinic(tables.appointments(spark, data_dir))


def rate_by_sms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unadjusted no-show rate with and without a reminder."""
    return rates.rate_by_sms(tables.appointments(spark, data_dir))


def segment_vs_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare negative-lead and low-income newborn no-show rates with the overall rate."""
    return rates.segment_vs_overall(tables.appointments(spark, data_dir))


def negative_lead_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate reminder status and outcome for appointments with a negative lead time."""
    return rates.negative_lead_crosstab(tables.appointments(spark, data_dir))


def rate_by_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the no-show rate with and without each of the five conditions and the reminder."""
    return rates.rate_by_flag(tables.appointments(spark, data_dir))


def flag_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the no-show rate difference for each condition flag, in percentage points."""
    return rates.flag_lift(tables.appointments(spark, data_dir))


def rate_by_lead_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unadjusted no-show rate for eight lead-time buckets."""
    return rates.rate_by_lead_bucket(tables.appointments(spark, data_dir))


def rate_by_lead_bucket_sms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare no-show rates with and without a reminder across seven lead-time buckets."""
    return rates.rate_by_lead_bucket_sms(tables.appointments(spark, data_dir))


def long_lead_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count appointments booked more than 90 days ahead."""
    return rates.long_lead_tail(tables.appointments(spark, data_dir))


def negative_lead_by_clinic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clinic's share of negative lead times, to check if a few sites cause them."""
    return rates.negative_lead_by_clinic(tables.appointments(spark, data_dir))


def patient_first_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per patient with their first recorded clinic, conditions and flag count."""
    return _patients(spark, data_dir).select(*patients.FIRST_RECORD_COLUMNS)


def flag_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients with each condition flag."""
    return patients.flag_prevalence(_patients(spark, data_dir))


def flag_prevalence_by_clinic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of patients with each flag, grouped by their first clinic."""
    raw = tables.appointments(spark, data_dir)
    return patients.flag_prevalence_by_clinic(
        patients.patient_records(raw), get_clinic_volumes(raw)
    )


def flag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations of the four condition flags across patients."""
    return patients.flag_correlation(_patients(spark, data_dir))


def burden_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients by their number of condition flags, from zero to four."""
    return patients.burden_distribution(_patients(spark, data_dir))


def rate_by_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the appointment no-show rate by the patient's number of condition flags."""
    return patients.rate_by_burden(_patients(spark, data_dir))


def disability_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patient counts and hypertension and diabetes prevalence by disability level."""
    return patients.disability_profile(_patients(spark, data_dir))


def newborn_cohort_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare conditions of patients ever recorded at age 0 with the rest, to validate that age."""
    return cohorts.cohort_comparison(
        tables.appointments(spark, data_dir), cohorts.is_newborn()
    )


def newborn_cohort_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all appointments, at any age, of patients ever recorded at age 0."""
    return cohorts.cohort_visits(
        tables.appointments(spark, data_dir), cohorts.is_newborn()
    )


def visits_outside_newborn_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return appointments, excluding those of patients ever recorded at age 0."""
    return cohorts.non_cohort_visits(
        tables.appointments(spark, data_dir), cohorts.is_newborn()
    )


def visits_with_patient_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich appointments with the patient's flag and visit counts for filtering or grouping."""
    raw = tables.appointments(spark, data_dir)
    return cohorts.visits_with_burden(raw, patients.patient_records(raw))


def mean_visit_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's mean number of days between consecutive visits."""
    return sequences.mean_visit_interval(tables.appointments(spark, data_dir))


def visit_count_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of patients and their average visit interval for each visit count."""
    return sequences.visit_count_intervals(tables.appointments(spark, data_dir))


def busiest_patient_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full, numbered visit history of the patient with the most appointments."""
    raw = tables.appointments(spark, data_dir)
    return sequences.busiest_patient_history(raw, visits_per_patient(raw))


def two_visit_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attribute changes for patients with exactly two visits."""
    return sequences.two_visit_changes(tables.appointments(spark, data_dir))


def visit_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changes between frequent patients' consecutive visits more than 20 days apart."""
    return sequences.visit_transitions(tables.appointments(spark, data_dir))


def attribute_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how often patient attributes change between visits."""
    raw = tables.appointments(spark, data_dir)
    return drift.attribute_change_summary(
        sequences.two_visit_changes(raw), sequences.visit_transitions(raw)
    )


def change_by_gap_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how often attributes change, bucketed by the gap between visits."""
    return drift.change_by_gap_bucket(visit_transitions(spark, data_dir))


def transition_gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of days until the next visit after missed and attended visits."""
    return drift.gap_histogram(visit_transitions(spark, data_dir))
