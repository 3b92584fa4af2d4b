"""Condition statistics at patient grain rather than appointment grain.

All analyses build on :func:`patient_records`, a single aggregation with one row per patient. It
includes each patient's appointment counts, which avoids joining patients back to their visits.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.functions import extract
from turnout.functions.exact import percent, to_wide_decimal
from turnout.operators.frames import (
    aggregate_rows,
    fill_categories,
    create_local_frame,
    alias_columns,
    with_totals,
)
from turnout.schemas import CONDITIONS, FLAGS

FIRST_RECORD_COLUMNS = ("patient_id", "clinic", *CONDITIONS, "burden")


def patient_records(raw: DataFrame, order_col: str = "appointment_id") -> DataFrame:
    """Return each patient's first non-null clinic and conditions, burden and appointment counts.

    Tables are unordered, so ``order_col`` determines which value is first. ``burden`` is the
    number of flags that are set, excluding disability.
    """
    first_non_null = (
        F.min_by(name, F.when(F.isnotnull(name), F.col(order_col))).alias(name)
        for name in ("clinic", *CONDITIONS)
    )
    counts = alias_columns(
        appointments=F.count("*"), no_shows=F.count_if(extract.is_no_show())
    )
    burden = reduce(add, (F.col(flag).eqNullSafe(1).cast("int") for flag in FLAGS))
    records = (
        raw.filter(extract.has_patient())
        .groupBy("patient_id")
        .agg(*first_non_null, *counts)
    )
    return records.withColumn("burden", burden)


def _prevalence(flag: str) -> Column:
    return percent(F.count_if(F.col(flag) == 1), F.count(flag)).alias(f"{flag}_pct")


def flag_prevalence(patients: DataFrame) -> DataFrame:
    """Compute each flag's prevalence among patients with a non-null value for it."""
    counts = aggregate_rows(
        patients,
        (
            {
                "flag": flag,
                "patients_known": F.count(flag),
                "patients_with_flag": F.count_if(F.col(flag) == 1),
            }
            for flag in FLAGS
        ),
    )
    return counts.withColumn(
        "pct_of_patients", percent("patients_with_flag", "patients_known")
    )


def flag_prevalence_by_clinic(patients: DataFrame, clinics: DataFrame) -> DataFrame:
    """Compute flag prevalence for each of ``clinics``, assigning patients to their first clinic."""
    by_first_clinic = patients.groupBy("clinic").agg(
        F.count("*").alias("patients"), *map(_prevalence, FLAGS)
    )
    return fill_categories(
        by_first_clinic, clinics.select("clinic", "appointments"), ["patients"]
    )


def flag_correlation(patients: DataFrame) -> DataFrame:
    """Compute the Pearson correlation for each ordered pair of flags, excluding nulls pairwise.

    Exact sums ensure that a constant flag yields null and the diagonal is otherwise exactly 1.
    """

    def unpivot_flags(name_col: str, value_col: str) -> Column:
        entries = (
            F.struct(F.lit(flag).alias(name_col), F.col(flag).alias(value_col))
            for flag in FLAGS
        )
        return F.inline(F.array(*entries))

    def co_moment(x_col: str, y_col: str) -> Column:
        x = F.col(x_col)
        y = F.col(y_col)
        weight = to_wide_decimal("count")
        exact_moment = F.sum(weight) * F.sum(weight * x * y) - F.sum(
            weight * x
        ) * F.sum(weight * y)
        return exact_moment.cast("double")

    observed = (
        patients.groupBy(*FLAGS)
        .count()
        .select("*", unpivot_flags("flag_a", "a"))
        .select("*", unpivot_flags("flag_b", "b"))
        .dropna(subset=["a", "b"])
        .groupBy("flag_a", "flag_b")
        .agg(
            *alias_columns(
                patients=F.sum("count"),
                correlation=F.try_divide(
                    co_moment("a", "b"),
                    F.sqrt(co_moment("a", "a") * co_moment("b", "b")),
                ),
            )
        )
    )
    flag_pairs = [(flag_a, flag_b) for flag_a in FLAGS for flag_b in FLAGS]
    categories = create_local_frame(
        patients.sparkSession, flag_pairs, "flag_a string, flag_b string"
    )
    return fill_categories(observed, categories, ["patients"])


def _count_patients_by(patients: DataFrame, group_col: str, *flags: str) -> DataFrame:
    counts = patients.groupBy(group_col).agg(
        F.count("*").alias("patients"), *map(_prevalence, flags)
    )
    patient_pct = percent("patients", "everyone").alias("pct_of_patients")
    return with_totals(counts, everyone=F.sum("patients")).select(
        group_col, "patients", patient_pct, *(f"{flag}_pct" for flag in flags)
    )


def burden_distribution(patients: DataFrame) -> DataFrame:
    """Count patients by burden (the number of flags set)."""
    return _count_patients_by(patients, "burden")


def disability_profile(patients: DataFrame) -> DataFrame:
    """Count patients by disability level, with hypertension and diabetes prevalence for each."""
    non_null_df = patients.filter(F.isnotnull("disability"))
    return _count_patients_by(non_null_df, "disability", "hypertension", "diabetes")


def rate_by_burden(patients: DataFrame) -> DataFrame:
    """Compute the appointment-level no-show rate, grouped by patient burden."""
    return (
        patients.groupBy("burden")
        .agg(
            *alias_columns(
                appointments=F.sum("appointments"), no_shows=F.sum("no_shows")
            )
        )
        .withColumn("no_show_rate_pct", percent("no_shows", "appointments"))
    )
