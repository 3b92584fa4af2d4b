"""Test analyses, dashboards and monitors on handwritten rows against hand-calculated results."""

from datetime import date, timedelta
from itertools import accumulate, count

import pytest

from tests.samples import appointment, at, change, make_df
from tests.support import collect_as_map, collect_records
from turnout import schemas
from turnout.analysis import cohorts, drift, patients, rates, sequences
from turnout.dashboards import bookings, capacity, clinics, evidence, measures
from turnout.marts.layers import raw_to_mart
from turnout.profiling import anomalies
from turnout.quality import clinic_names, monitors
from turnout.registry import history

WALK_IN = {"scheduled_day": at("2024-06-10 09:00")}


def make_raw_df(spark, *rows: dict):
    """Build a raw appointments DataFrame with sequential IDs and the given column overrides."""
    return make_df(spark, (appointment(i, **row) for i, row in enumerate(rows)))


def make_outcome_rows(no_shows: int, total: int, **values) -> list[dict]:
    return [
        {"no_show": "Yes" if i < no_shows else "No", **values} for i in range(total)
    ]


def test_repaired_patient_id_can_collide_with_existing_id(spark):
    raw_df = make_raw_df(
        spark, *({"patient_id": value} for value in (12.5, 1.25, 125.0, 125.0, 7.5))
    )
    collisions_df = anomalies.id_repair_collisions(raw_df)
    assert collect_as_map(collisions_df, "patient_id", "matches") == {
        12.5: 2,
        1.25: 2,
        7.5: 0,
    }


def test_first_non_null_values_may_come_from_different_rows(spark):
    raw_df = make_raw_df(
        spark,
        {"clinic": None, "diabetes": None, "low_income": 2, "disability": 3},
        {"clinic": "", "diabetes": 1, "low_income": 1, "hypertension": 1},
    )
    first_record_df = patients.patient_records(raw_df).select(
        *patients.FIRST_RECORD_COLUMNS
    )
    assert first_record_df.collect() == [(100.0, "", 2, 0, 1, 0, 3, 1)]


def test_constant_flag_has_null_correlation(spark):
    rows = (
        {"patient_id": float(n), "diabetes": n % 2, "low_income": 1 - n % 2}
        for n in range(4)
    )
    matrix_df = patients.flag_correlation(
        patients.patient_records(make_raw_df(spark, *rows))
    )
    assert collect_as_map(
        matrix_df.filter("flag_a = 'diabetes'"), "flag_b", "correlation"
    ) == {
        "diabetes": 1.0,
        "low_income": -1.0,
        "hypertension": None,
        "substance_use_disorder": None,
    }


def test_lift_subtracts_unrounded_rates_and_cohorts_subtract_rounded_rates(spark):
    raw_df = make_raw_df(
        spark, *make_outcome_rows(2, 3, diabetes=1), *make_outcome_rows(1, 3)
    )
    assert rates.flag_lift(raw_df).first() == ("diabetes", 66.7, 33.3, 33.3, 3)

    infant_rows = [{"age": 0, "diabetes": 1}, {"age": 1, "diabetes": 1}, {"age": 1}]
    other_rows = [
        {"patient_id": 7.0, "diabetes": 1},
        *[{"patient_id": None, "age": 0}] * 2,
    ]
    result_df = cohorts.cohort_comparison(
        make_raw_df(spark, *infant_rows, *other_rows), cohorts.is_newborn()
    )
    assert ("diabetes", 66.7, 33.3, 33.4, 1, 3, 0.5) in result_df.collect()


def test_gaps_of_21_to_30_days_are_transitions_but_not_bucketed(spark):
    days = accumulate([0, 20, 21, 30, 31])
    raw_df = make_raw_df(
        spark, *({"appointment_day": at("2024-06-10") + timedelta(day)} for day in days)
    )
    transitions_df = sequences.visit_transitions(raw_df)
    assert collect_as_map(transitions_df, "appointment_id", "gap_days") == {
        2: 21,
        3: 30,
        4: 31,
    }
    assert drift.change_by_gap_bucket(transitions_df).collect() == [
        ("show_show", "31–32d", 1, 0, 0.0)
    ]


def test_mean_visit_interval_floors_each_gap(spark):
    times = ("10 23:00", "11 01:00", "11 01:00", "13 00:00", "16 00:00")
    raw_df = make_raw_df(
        spark, *({"appointment_day": at(f"2024-06-{time}")} for time in times)
    )
    assert sequences.mean_visit_interval(raw_df).collect() == [
        (100.0, 5, (0 + 0 + 1 + 3) / 4)
    ]


def test_stratifying_by_lead_time_reverses_reminder_effect(spark):
    short_lead = {"scheduled_day": at("2024-06-08")}
    long_lead = {"scheduled_day": at("2024-01-01")}
    raw_df = make_raw_df(
        spark,
        *make_outcome_rows(2, 10, **short_lead),
        *make_outcome_rows(0, 2, **short_lead, sms_reminder=1),
        *make_outcome_rows(2, 2, **long_lead),
        *make_outcome_rows(7, 10, **long_lead, sms_reminder=1),
    )
    overall_rates = collect_as_map(rates.rate_by_sms(raw_df), "sms", "no_show_rate_pct")
    assert overall_rates == {"No SMS": 33.3, "SMS sent": 58.3}
    strata_df = bookings.stratified_sms_effect(raw_to_mart(raw_df)).filter(
        "stratifier = 'lead_time'"
    )
    expected = {"1–7 days": -0.2, "60+ days": -0.3}
    assert collect_as_map(strata_df, "stratum", "rate_difference") == pytest.approx(
        expected
    )


def test_clinics_differing_only_in_case_mix_have_same_adjusted_rate(spark):
    raw_df = make_raw_df(
        spark,
        *make_outcome_rows(1, 2, clinic="Drop-in"),
        *make_outcome_rows(0, 8, clinic="Drop-in", **WALK_IN),
        *make_outcome_rows(5, 10, clinic="Booked"),
    )
    adjusted = collect_as_map(
        clinics.adjusted_rates(raw_to_mart(raw_df)), "clinic_name", "adjusted_rate"
    )
    assert adjusted == pytest.approx({"Drop-in": 0.3, "Booked": 0.3})


def test_ranking_ties_equal_rates_and_excludes_low_volume_clinics(spark):
    clinic_counts = {"A": (1, 3), "B": (2, 6), "C": (0, 3), "Van": (2, 2)}
    rows = (
        row
        for name, counts in clinic_counts.items()
        for row in make_outcome_rows(*counts, clinic=name)
    )
    ranking_df = clinics.clinic_ranking(
        raw_to_mart(make_raw_df(spark, *rows)), min_volume=3
    )
    assert collect_as_map(ranking_df, "clinic_name", "rate_rank") == {
        "A": 1,
        "B": 1,
        "C": 3,
    }


def test_serve_returns_requested_measures_and_dimensions(spark):
    mart_df = raw_to_mart(
        make_raw_df(
            spark, *make_outcome_rows(1, 2), *make_outcome_rows(0, 2, **WALK_IN)
        )
    )
    measure_names = ["finance_no_show_rate", "operations_no_show_rate"]
    result_df = measures.serve(mart_df, measure_names, {"weekday": ["day_name"]})
    assert result_df.collect() == [("weekday", "Monday", 0.25, 0.5)]
    assert measures.serve(mart_df, measure_names, {"total": []}).collect() == [
        ("total", 0.25, 0.5)
    ]
    with pytest.raises(ValueError, match="unknown measures"):
        measures.serve(mart_df, ["my_own_rate"])


def test_capacity_excludes_session_when_latest_report_is_invalid(spark):
    def make_report(session_id: int, day: int, slots: int) -> dict:
        session_fields = {
            "clinic": "North",
            "session_date": date(2024, 6, 10),
            "slots": slots,
        }
        return {
            "session_id": session_id,
            "reported_at": at(f"2024-06-0{day}"),
            **session_fields,
        }

    reports = [
        make_report(1, 1, 9),
        make_report(1, 2, 4),
        make_report(1, 2, 4),
        make_report(2, 1, 9),
        make_report(2, 2, -1),
    ]
    utilization_df = capacity.capacity_utilization(
        raw_to_mart(make_raw_df(spark, *make_outcome_rows(1, 3))),
        make_df(spark, reports, schemas.CAPACITY),
        make_df(spark, [], schemas.SITES),
    )
    assert utilization_df.collect() == [
        ("North", date(2024, 6, 1), None, 4, 3, 2, 0.75, 0.5)
    ]


def test_backfill_audit_distinguishes_backfilled_from_point_in_time_values(spark):
    def make_update(record_id: int, updated_at: str, diabetes: int) -> dict:
        metadata = {
            "record_id": record_id,
            "patient_no": "100",
            "updated_at": at(updated_at),
        }
        return appointment(0, diabetes=diabetes, **metadata)

    updates = [
        make_update(1, "2024-05-31", 0),
        make_update(2, "2024-05-31 00:00:01", 1),
    ]
    versions_df = history.build_patient_history(
        make_df(spark, updates, schemas.REGISTRY)
    )
    raw_df = make_raw_df(
        spark,
        {"clinic": "Honest"},
        {"clinic": "Backfilled", "diabetes": 1},
        {"clinic": "Too early", "scheduled_day": at("2024-05-30")},
    )
    audit_df = history.audit_backfill(raw_to_mart(raw_df), versions_df)
    expected = {"Honest": 0.0, "Backfilled": 1.0, "Too early": None}
    assert collect_as_map(audit_df, "clinic_name", "backfilled_share") == expected


def test_freshness_thresholds_are_exclusive(spark):
    times = ("01 18:00:00", "02 17:59:59", "03 05:00:00", "04 04:59:59", "06 20:00:00")
    changes_df = make_df(
        spark, (change(0, 0, f"2026-01-{time}") for time in times), schemas.CHANGES
    )
    checks = collect_records(
        monitors.check_source_freshness(
            monitors.summarize_daily_loads(changes_df)
        ).orderBy("load_date")
    )
    assert [row["status"] for row in checks] == [
        "pass",
        "warn",
        "warn",
        "error",
        "error",
        "pass",
    ]


def test_missing_load_is_anomalous_but_exactly_half_baseline_volume_is_not(spark):
    sizes, ids = {1: 4, 2: 2, 4: 1}, count()
    rows = [
        change(next(ids), 0, f"2026-01-0{day}")
        for day in sizes
        for _ in range(sizes[day])
    ]
    volume_df = monitors.flag_load_volume_anomalies(
        monitors.summarize_daily_loads(make_df(spark, rows, schemas.CHANGES))
    )
    assert [row[1:] for row in volume_df.orderBy("load_date").collect()] == [
        (4, None, False),
        (2, 4.0, False),
        (0, 3.0, True),
        (1, 2.0, False),
    ]


def test_drift_requires_over_three_percentage_points_between_consecutive_weeks(spark):
    no_shows = {"2024-12-23": 4, "2025-01-05": 7, "2025-01-06": 11, "2025-01-20": 90}
    rows = (
        row
        for day in no_shows
        for row in make_outcome_rows(no_shows[day], 100, appointment_day=at(day))
    )
    drift_df = monitors.weekly_rate_drift(raw_to_mart(make_raw_df(spark, *rows)))
    assert collect_as_map(drift_df, "week_start", "drifted") == {
        date(2024, 12, 23): False,
        date(2024, 12, 30): False,
        date(2025, 1, 6): True,
        date(2025, 1, 20): False,
    }


def test_same_rate_is_significant_only_for_large_clinic(spark):
    clinic_counts = {"Large": (50, 100), "Van": (1, 2), "Steady": (0, 100)}
    rows = (
        row
        for name, counts in clinic_counts.items()
        for row in make_outcome_rows(*counts, clinic=name)
    )
    intervals_df = evidence.rate_intervals(
        raw_to_mart(make_raw_df(spark, *rows, WALK_IN, {"no_show": None}))
    )
    standings = {"Large": "above", "Van": "unclear", "Steady": "below"}
    assert collect_as_map(intervals_df, "clinic_name", "standing") == standings
    lower_bounds = {"Large": 0.4038, "Van": 0.0945, "Steady": 0.0}
    assert collect_as_map(intervals_df, "clinic_name", "rate_low") == pytest.approx(
        lower_bounds, abs=1e-4
    )


def test_adjusting_for_lead_time_reverses_pooled_reminder_effect(spark):
    long_lead = {"scheduled_day": at("2024-01-01")}
    raw_df = make_raw_df(
        spark,
        *make_outcome_rows(1, 10, sms_reminder=1),
        *make_outcome_rows(8, 40),
        *make_outcome_rows(20, 40, sms_reminder=1, **long_lead),
        *make_outcome_rows(6, 10, **long_lead),
        {"sms_reminder": None},
    )
    pooled_df = evidence.pooled_reminder_effect(raw_to_mart(raw_df))
    expected = {"nothing": 0.14, "lead_time": -0.1, "lead_time_and_clinic": -0.1}
    assert collect_as_map(
        pooled_df, "adjusted_for", "rate_difference"
    ) == pytest.approx(expected)


def test_prior_no_shows_exclude_duplicates_and_same_day_no_shows(spark):
    no_show = appointment(1, no_show="Yes")
    later = appointment(3, appointment_day=at("2024-07-01"))
    raw_df = make_df(
        spark,
        [no_show, no_show, appointment(2), later, appointment(4, patient_id=None)],
    )
    result_df = evidence.rate_by_prior_no_shows(raw_to_mart(raw_df))
    assert sorted(result_df.collect()) == [(0, 2, 1, 0.5), (1, 1, 0, 0.0)]


def test_prior_no_shows_are_uncapped_and_placeholder_ids_are_grouped_separately(spark):
    no_shows = [
        {"appointment_day": at(f"2024-07-0{day}"), "no_show": "Yes"}
        for day in range(1, 9)
    ]
    raw_df = make_raw_df(
        spark, *no_shows, *({**row, "patient_id": 999999999.0} for row in no_shows)
    )
    result_df = evidence.rate_by_prior_no_shows(raw_to_mart(raw_df))
    assert collect_as_map(result_df, "prior_no_shows", "appointments") == {
        **dict.fromkeys(range(8), 1),
        None: 8,
    }


def test_site_matching_accepts_decomposed_accent_but_not_missing_accent(spark):
    sites_df = make_df(spark, [{"clinic": "V\u00e9lo"}], schemas.SITES)
    raw_df = make_raw_df(spark, {"clinic": "ve\u0301lo"}, {"clinic": "Velo"})
    unlisted_df = clinic_names.unlisted_clinics(raw_df, sites_df)
    assert collect_as_map(unlisted_df, "clinic", "likely_site") == {
        "ve\u0301lo": "V\u00e9lo",
        "Velo": None,
    }


def test_site_is_suggested_only_for_unique_match(spark):
    sites_df = make_df(
        spark, ({"clinic": name} for name in ("North", "East", "EAST")), schemas.SITES
    )
    raw_df = make_raw_df(
        spark, *({"clinic": name} for name in ("North", "NORTH ", "east", "Van", None))
    )
    unlisted_df = clinic_names.unlisted_clinics(raw_df, sites_df)
    suggestions = {"NORTH ": "North", "east": None, "Van": None}
    assert collect_as_map(unlisted_df, "clinic", "likely_site") == suggestions
