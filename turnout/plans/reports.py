"""Profiling and deep-dive analyses of the raw extract, each written as one table per report.

Intermediate results shared by several reports, such as the per-patient records, are computed once.
"""

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.analysis import cohorts, drift, patients, rates, sequences
from turnout.operators.frames import attach_scalars, alias_columns, union_by_name
from turnout.profiling import anomalies, columns, distributions, volumes
from turnout.quality import findings
from turnout.session import run_concurrently, materialize
from turnout.sources.warehouse import Release, Warehouse

HEADLINE_METRICS = "profile_headlines"

log = logging.getLogger(__name__)


def _materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


def _publish(
    warehouse: Warehouse, reports: Mapping[str, Callable[[], DataFrame]]
) -> Release:
    with warehouse.release() as release:

        def write_report(name: str) -> None:
            release.replace(name, reports[name]())

        run_concurrently(
            warehouse.spark, *(partial(write_report, name) for name in reports)
        )
    return release


def run_profile(raw: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write all profiling reports and return a single row of headline metrics.

    Data quality issues are logged as warnings and do not fail the run.
    """
    visits, clinics, metrics = _materialize_all(
        volumes.visits_per_patient(raw).select("visits"),
        volumes.get_clinic_volumes(raw),
        attach_scalars(anomalies.anomaly_counts(raw), volumes.grain(raw)),
    )
    reports = {
        "numeric_profile": lambda: distributions.numeric_profile(raw, visits),
        "value_frequencies": lambda: distributions.category_frequencies(raw),
        "visits_histogram": lambda: volumes.build_visits_histogram(visits),
        "distribution_histograms": lambda: distributions.distribution_histograms(raw),
        "clinic_histograms": lambda: volumes.build_clinic_histograms(clinics),
        "clinic_extremes": lambda: volumes.clinic_extremes(clinics),
        "rate_by_flag": lambda: rates.rate_by_flag(raw),
        "rate_by_lead_bucket": lambda: rates.rate_by_lead_bucket(raw),
        "quality_scorecard": lambda: findings.build_scorecard(metrics),
        "quality_advisories": lambda: findings.build_advisories(raw, visits, clinics),
        HEADLINE_METRICS: lambda: _headline_metrics(metrics, visits, clinics),
    }
    release = _publish(warehouse, reports)
    for check in release.table("quality_scorecard").filter("status = 'FLAG'").collect():
        log.warning("%s: %d rows", check.check_name, check.row_count)
    for rule in release.table("quality_advisories").filter("fired").collect():
        log.warning("%s: %g is above %g", rule.advisory, rule.observed, rule.threshold)
    return release.table(HEADLINE_METRICS)


def _headline_metrics(
    metrics: DataFrame, visits: DataFrame, clinics: DataFrame
) -> DataFrame:
    repeat_counts = volumes.repeat_patients(visits)
    dispersion = volumes.compute_volume_dispersion(clinics)
    return attach_scalars(metrics, repeat_counts, dispersion).select(
        *("total_rows", "distinct_appointments", "duplicate_ids"),
        *repeat_counts.columns,
        *(
            "negative_leads",
            "leads_under_one_day",
            "leads_over_180",
            "negative_lead_share",
        ),
        *("age_negative", "age_zero", "age_over_110"),
        *dispersion.columns,
        "no_show_rate",
    )


def run_deep_dive(raw: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write all 27 deep-dive reports and return each table's row and column counts.

    All rates share one pre-aggregation, and all row-level reports share one scan.
    """
    records, transitions, aggregates = _materialize_all(
        patients.patient_records(raw),
        sequences.visit_transitions(raw),
        rates.preaggregate_appointments(raw),
    )
    visits = records.selectExpr("patient_id", "appointments AS visits")
    detail_rows = materialize(
        raw.filter(
            anomalies.is_reported_anomaly() | sequences.is_busiest_patient(visits)
        )
    )
    two_visits = sequences.two_visit_changes(raw)
    clinics = volumes.get_clinic_volumes(aggregates)
    reports = {
        "table_profile": lambda: columns.table_profile(raw),
        "patient_id_integrality": lambda: anomalies.id_integrality(aggregates, visits),
        "id_repair_collisions": lambda: anomalies.id_repair_collisions(
            raw, detail_rows
        ),
        "visit_count_intervals": lambda: sequences.visit_count_intervals(raw),
        "busiest_patient_history": lambda: sequences.busiest_patient_history(
            detail_rows, visits
        ),
        "attribute_change_summary": lambda: drift.attribute_change_summary(
            two_visits, transitions
        ),
        "change_by_gap_bucket": lambda: drift.change_by_gap_bucket(transitions),
        "transition_gap_histogram": lambda: drift.gap_histogram(transitions),
        "lead_sign_breakdown": lambda: anomalies.lead_sign_breakdown(aggregates),
        "negative_lead_rows": lambda: anomalies.negative_lead_rows(detail_rows),
        "segment_vs_overall": lambda: rates.segment_vs_overall(aggregates),
        "negative_lead_crosstab": lambda: rates.negative_lead_crosstab(aggregates),
        "age_outlier_rows": lambda: anomalies.age_outlier_rows(detail_rows),
        "newborn_cohort_comparison": lambda: cohorts.cohort_comparison(
            raw, cohorts.is_newborn()
        ),
        "rate_by_clinic": lambda: rates.rate_by_clinic(aggregates),
        "negative_lead_by_clinic": lambda: rates.negative_lead_by_clinic(aggregates),
        "flag_prevalence_by_clinic": lambda: patients.flag_prevalence_by_clinic(
            records, clinics
        ),
        "flag_correlation": lambda: patients.flag_correlation(records),
        "flag_prevalence": lambda: patients.flag_prevalence(records),
        "burden_distribution": lambda: patients.burden_distribution(records),
        "disability_segment_preview": lambda: anomalies.disability_preview(detail_rows),
        "rate_by_burden": lambda: patients.rate_by_burden(records),
        "flag_lift": lambda: rates.flag_lift(aggregates),
        "disability_profile": lambda: patients.disability_profile(records),
        "rate_by_sms": lambda: rates.rate_by_sms(aggregates),
        "rate_by_lead_bucket_sms": lambda: rates.rate_by_lead_bucket_sms(aggregates),
        "long_lead_tail": lambda: rates.long_lead_tail(aggregates),
    }
    release = _publish(warehouse, reports)
    report_tables = {name: release.table(name) for name in reports}
    return union_by_name(
        df.agg(
            *alias_columns(
                report=name, row_count=F.count("*"), column_count=len(df.columns)
            )
        )
        for name, df in report_tables.items()
    )
