"""Cohort analysis. A cohort includes all rows of patients with any row matching a predicate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.functions import extract
from turnout.functions.exact import half_even, to_wide_decimal
from turnout.functions.identifiers import nan_to_null
from turnout.operators.frames import aggregate_rows, alias_columns
from turnout.operators.joins import lookup_join
from turnout.schemas import CONDITIONS
from turnout.session import materialize


def is_newborn() -> Column:
    """Match rows with age 0, which may be an infant or a placeholder for an unknown age."""
    return F.col("age") == 0


def _cohort_patient_ids(raw: DataFrame, predicate: Column) -> DataFrame:
    return materialize(
        raw.filter(predicate & extract.has_patient()).select("patient_id").distinct()
    )


def cohort_visits(raw: DataFrame, predicate: Column) -> DataFrame:
    """Return all rows for patients with at least one row matching ``predicate``."""
    return lookup_join(
        raw, _cohort_patient_ids(raw, predicate), "patient_id", "left_semi"
    ).select(*raw.columns)


def non_cohort_visits(raw: DataFrame, predicate: Column) -> DataFrame:
    """Return all rows outside the cohort, including those without a patient ID."""
    return lookup_join(
        raw, _cohort_patient_ids(raw, predicate), "patient_id", "left_anti"
    ).select(*raw.columns)


def visits_with_burden(raw: DataFrame, patients: DataFrame) -> DataFrame:
    """Join each patient's ``burden`` and ``visits`` count to their rows, dropping unmatched rows."""
    patient_stats = materialize(
        patients.selectExpr("patient_id", "burden", "appointments AS visits")
    )
    return lookup_join(raw, patient_stats, "patient_id", "inner").select(
        *raw.columns, "burden", "visits"
    )


def cohort_comparison(raw: DataFrame, predicate: Column) -> DataFrame:
    """Compare each condition's per-appointment mean (times 100) for cohort and non-cohort rows.

    Sums and cohort membership are computed in the same per-patient aggregation to avoid a join.
    Disability is averaged as a numeric level rather than a flag.
    """
    per_patient = raw.groupBy(nan_to_null("patient_id").alias("patient")).agg(
        F.bool_or(predicate & extract.has_patient()).eqNullSafe(True).alias("member"),
        F.count("*").alias("appointments"),
        *(F.sum(name).alias(f"{name}_total") for name in CONDITIONS),
        *(F.count(name).alias(f"{name}_known") for name in CONDITIONS),
    )
    is_member = F.col("member")
    groups = {"cohort": is_member, "rest": ~is_member}
    size_aggs = {
        "cohort_patients": F.count_if(is_member),
        "cohort_appointments": F.zeroifnull(
            F.sum(F.when(is_member, F.col("appointments")))
        ),
        "cohort_share": F.try_divide(F.count_if(is_member), F.count("patient")),
    }

    def sum_by_group(name: str) -> dict[str, Column]:
        return {
            f"{group}_{metric}": F.sum(F.when(in_group, F.col(f"{name}_{metric}")))
            for group, in_group in groups.items()
            for metric in ("total", "known")
        }

    cohort, rest = (
        half_even(to_wide_decimal(f"{group}_total") * 1000, f"{group}_known")
        for group in groups
    )
    attribute_stats = aggregate_rows(
        per_patient,
        ({"attribute": name, **sum_by_group(name), **size_aggs} for name in CONDITIONS),
    )
    return attribute_stats.select(
        "attribute",
        *alias_columns(
            cohort_pct=cohort / 10, rest_pct=rest / 10, diff_pp=(cohort - rest) / 10
        ),
        *size_aggs,
    )
