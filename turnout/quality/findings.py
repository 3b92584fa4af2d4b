"""Data quality warnings about the raw extract. They inform analysts and never fail a job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.functions import extract
from turnout.operators.frames import attach_scalars, alias_columns
from turnout.profiling.volumes import repeat_patients, compute_volume_dispersion

# Maps each scorecard check to the metric column that holds its row count.
_CHECKS = {
    "negative_lead": "negative_leads",
    "age_zero": "age_zero",
    "age_negative": "age_negative",
    "age_over_110": "age_over_110",
    "disability_over_1": "disability_over_1",
    "duplicate_ids": "duplicate_ids",
}

# Above these, patients are not independent observations and clinics are not comparable in size.
REPEAT_SHARE_LIMIT = 0.3
VOLUME_VARIATION_LIMIT = 1.0


def build_scorecard(metrics_df: DataFrame) -> DataFrame:
    """Unpivot one row of anomaly and duplicate counts into six checks, flagging non-zero counts."""
    counts_df = metrics_df.select(
        *(F.col(metric).alias(check) for check, metric in _CHECKS.items())
    )
    status = F.when(F.col("row_count") > 0, "FLAG").otherwise("OK")
    return counts_df.unpivot([], list(_CHECKS), "check_name", "row_count").withColumn(
        "status", status
    )


def build_advisories(
    raw_df: DataFrame, visits_df: DataFrame, clinics_df: DataFrame
) -> DataFrame:
    """Return four advisories for analysts, each with an observed value, threshold and ``fired`` flag."""

    def compute_no_show_rate(reminder_code: int) -> Column:
        in_group = F.col("sms_reminder") == reminder_code
        return F.try_divide(
            F.count_if(in_group & extract.is_no_show()),
            F.count_if(in_group & extract.has_outcome()),
        )

    metrics_df = raw_df.agg(
        *alias_columns(
            top_disability=F.max("disability"),
            reminded_rate=compute_no_show_rate(1),
            unreminded_rate=compute_no_show_rate(0),
        )
    )
    rules = {
        "repeat_patients": ("repeat_share", REPEAT_SHARE_LIMIT),
        "clinic_volume_cv": ("clinic_volume_cv", VOLUME_VARIATION_LIMIT),
        "disability_not_boolean": ("top_disability", 1.0),
        "reminder_paradox": ("reminded_rate", F.col("unreminded_rate")),
    }
    advisory_structs = (
        F.struct(
            *alias_columns(
                advisory=name,
                observed=F.col(metric).cast("double"),
                threshold=threshold,
            )
        )
        for name, (metric, threshold) in rules.items()
    )
    return (
        attach_scalars(
            metrics_df,
            repeat_patients(visits_df),
            compute_volume_dispersion(clinics_df),
        )
        .select(F.inline(F.array(*advisory_structs)))
        .selectExpr("*", "(observed > threshold) IS TRUE AS fired")
    )
