"""Tests for reports on small datasets with hand-calculated expected values."""

from datetime import date, timedelta

import pytest

from tests.samples import HEADER, appointment, at, change, line, write_data_dir
from tests.support import collect_as_map, collect_records
from turnout.catalog import QUERIES

VISIT = at("2024-06-10")


def booking_with_lead(**lead) -> dict:
    return {"scheduled_day": VISIT - timedelta(**lead)}


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on appointments, each given as overrides of the default row."""

    def run_query(name: str, *overrides: dict, **tables):
        raw = [appointment(i, **values) for i, values in enumerate(overrides)]
        return QUERIES[name](
            spark, write_data_dir(tmp_path, **{"appointments_raw": raw, **tables})
        )

    return run_query


def test_scorecard_rounds_lead_times_and_counts_duplicates(run):
    rows = [
        *[appointment(1, age=0)] * 3,
        # 432 seconds is 0.005 days, which rounds to 0 with half-even rounding.
        appointment(2, age=110, disability=1, **booking_with_lead(seconds=-432)),
        appointment(3, age=111, disability=2, **booking_with_lead(seconds=-433)),
        appointment(4, age=None, disability=None, scheduled_day=None),
    ]
    assert set(run("quality_scorecard", appointments_raw=rows).collect()) == {
        ("negative_lead", 1, "FLAG"),
        ("age_zero", 3, "FLAG"),
        ("age_negative", 0, "OK"),
        ("age_over_110", 1, "FLAG"),
        ("disability_over_1", 1, "FLAG"),
        ("duplicate_ids", 2, "FLAG"),
    }


def test_advisories_trigger_only_above_thresholds(run):
    result_df = run(
        "quality_advisories",
        {"sms_reminder": 1, "no_show": "Yes", "disability": 1},
        {"sms_reminder": 1, "no_show": "Unknown"},
        {"patient_id": 7.0, "no_show": "Yes"},
        {"patient_id": None, "clinic": "South"},
    )
    # Clinic row counts are 3 and 1, so the standard deviation is sqrt(2) and the mean is 2.
    assert sorted(result_df.collect()) == [
        ("clinic_volume_cv", pytest.approx(2**0.5 / 2), 1, False),
        ("disability_not_boolean", 1, 1, False),
        ("reminder_paradox", 1, 0.5, True),
        ("repeat_patients", 0.5, 0.3, True),
    ]


def test_null_clinic_rows_count_only_in_overall_rate(run):
    south = [{"clinic": "South", "no_show": "yes"}] * 3
    no_shows = [{"no_show": "Yes"}, {"clinic": None, "no_show": "Yes"}]
    assert sorted(run("rate_by_clinic", *[{}] * 15, *south, *no_shows).collect()) == [
        ("North", 16, 1, 6.2, 84.2, 10),
        ("South", 3, 0, 0, 15.8, 10),
    ]


def test_rate_by_flag_excludes_unknown_codes(run):
    result_df = run(
        "rate_by_flag",
        {"diabetes": 1, "disability": 3, "no_show": "Yes"},
        {"diabetes": 2, "disability": 1},
        {"disability": None},
        {"diabetes": 1, "no_show": None},
    )
    assert {
        ("diabetes", 1, 1, 0, 1),
        ("disability", 0, 2, None, 0.5),
        ("low_income", 3, 0, 1 / 3, None),
    } <= set(result_df.collect())


def test_lead_buckets_include_upper_bound_and_skip_out_of_range_leads(run):
    result_df = run(
        "rate_by_lead_bucket",
        booking_with_lead(seconds=-400),
        booking_with_lead(hours=-5),
        {**booking_with_lead(days=7, seconds=400), "no_show": "Yes"},
        booking_with_lead(days=1),
        booking_with_lead(days=2),
        booking_with_lead(days=7, hours=1),
        booking_with_lead(days=9999),
        booking_with_lead(days=10_000),
    )
    assert result_df.orderBy("bucket_order").collect() == [
        ("Same-day", 1, 1, 0),
        ("1–7d", 2, 3, 0.333),
        ("8–14d", 3, 1, 0),
        ("180d+", 8, 1, 0),
    ]


def test_every_lead_bucket_reports_sms_and_no_sms_groups(run):
    result_df = run(
        "rate_by_lead_bucket_sms",
        {**booking_with_lead(days=1), "no_show": "Yes"},
        {**booking_with_lead(days=3), "no_show": "Yes"},
        booking_with_lead(days=1, seconds=1),
        {**booking_with_lead(days=3, seconds=1), "sms_reminder": 1},
        {**booking_with_lead(days=91), "sms_reminder": None},
    )
    first, second, *empty_buckets = result_df.orderBy("bucket_order").collect()
    assert first == ("1–3d", 1, 2, 1, 50, 0, 0, None, 25)
    assert second == ("3–7d", 2, 0, 0, None, 1, 0, 0, 25)
    assert [row[2:] for row in empty_buckets] == [(0, 0, None, 0, 0, None, 25)] * 5


def test_crosstab_total_is_computed_from_counts(run):
    walk_in = booking_with_lead(hours=-9)
    reminded = {**walk_in, "sms_reminder": 1, "no_show": "Yes"}
    excluded = [{**walk_in, "sms_reminder": 2}, {}]
    assert sorted(
        run("negative_lead_crosstab", *[walk_in] * 3, reminded, *excluded).collect()
    ) == [
        ("No SMS", 3, 100, 0),
        ("SMS sent", 1, 0, 100),
        ("Total", 4, 75, 25),
    ]


def test_clinic_rankings_break_ties_by_name_and_exclude_null_rates(run):
    result_df = run(
        "clinic_extremes",
        {"no_show": "Yes"},
        {},
        {"no_show": None},
        {"clinic": "a"},
        {"clinic": "B", "no_show": None},
    )
    rankings = {}
    for row in result_df.orderBy("position").collect():
        rankings.setdefault(row.ranking, []).append(row[2:])
    north = ("North", 3, 0.5)
    clinic_a = ("a", 1, 0)
    clinic_b = ("B", 1, None)
    assert rankings == {
        "busiest": [north, clinic_b, clinic_a],
        "quietest": [clinic_b, clinic_a, north],
        "highest_rate": [north, clinic_a],
        "lowest_rate": [clinic_a, north],
    }


def test_two_visit_changes_includes_only_patients_who_attended_first_visit(run):
    result_df = run(
        "two_visit_changes",
        {"appointment_day": at("2024-07-01"), "age": 41, "no_show": "Yes"},
        {"diabetes": 1},
        *({"patient_id": 2.0, "age": age} for age in (40, None)),
        *({"patient_id": 3.0, "no_show": outcome} for outcome in ("Yes", "No")),
        *[{"patient_id": 4.0}] * 3,
    )
    assert sorted(result_df.collect()) == [
        (2, "show_show", None, 0, 0, 0, 0, 0, False),
        (100, "show_noshow", 1, 0, 0, -1, 0, 0, True),
    ]


def test_quarterly_ranks_exclude_low_volume_clinics(run):
    def make_visits(clinic: str, day: str, no_shows: int, total: int) -> list[dict]:
        outcomes = ["Yes"] * no_shows + ["No"] * (total - no_shows)
        return [
            {"clinic": clinic, "appointment_day": at(day), "no_show": outcome}
            for outcome in outcomes
        ]

    result_df = run(
        "clinic_rank_stability",
        *make_visits("North", "2024-06-10", 4, 40),
        *make_visits("North", "2024-07-10", 5, 10),
        *make_visits("South", "2024-06-10", 10, 50),
        *make_visits("Van", "2024-06-10", 49, 49),
    )
    north, south = sorted(result_df.collect())
    assert north[1:] == pytest.approx((2, 0.1, 0.5, 0.3, 0.08**0.5, 1, 2, 2))
    assert south == ("South", 1, 0.2, 0.2, 0.2, None, 1, 1, 1)


def test_risk_profile_counts_each_patient_once_per_clinic(run):
    result_df = run(
        "clinic_risk_profile",
        {"diabetes": 1},
        {"diabetes": 1, "low_income": 1},
        {"patient_id": 7.0, "hypertension": 2},
        {"clinic": "South", "hypertension": 1},
        {"clinic": "West"},
        {"clinic": "West", "patient_id": None, "diabetes": 1},
    )
    assert sorted(result_df.collect()) == [
        ("North", 2, 0.5, 0, 0.5, 0, 1, 1),
        ("South", 1, 0, 1, 0, 0, 1, 1),
        ("West", 1, 0, 0, 0, 0, 0, 3),
    ]


def test_patient_state_as_of_uses_latest_booking_at_or_before_cutoff(run):
    visit = {"appointment_day": at("2025-08-01")}
    result_df = run(
        "patient_state_as_of",
        {"diabetes": 1},
        {**visit, "scheduled_day": at("2025-07-01"), "age": 41},
        {**visit, "scheduled_day": at("2025-07-01"), "age": 42, "diabetes": None},
        {**visit, "scheduled_day": at("2025-07-01 00:00:01"), "age": 43},
        {**visit, "scheduled_day": at("2025-07-02"), "patient_id": 7.0},
    )
    state_df = result_df.select("patient_id", "appointment_id", "age", "diabetes")
    assert state_df.collect() == [(100, 2, 42, None)]


def test_change_at_high_water_mark_is_missed_and_current_unless_superseded(run):
    second_load = {"load_date": date(2026, 1, 3)}
    feed = [
        change(1, 1, "2026-01-02 10:00"),
        *[change(2, 2, "2026-01-02 10:00", **second_load)] * 2,
        change(3, 1, "2026-01-01", **second_load),
        change(4, 3, "2026-01-02 10:00:01", **second_load),
    ]
    missed_df = run("high_water_missed_changes", appointment_changes=feed).orderBy(
        "change_id"
    )
    assert missed_df.select("change_id", "is_current").collect() == [
        (2, True),
        (3, False),
    ]
    assert {row["high_water_mark"] for row in collect_records(missed_df)} == {
        at("2026-01-02 10:00")
    }


def test_changes_are_classified_individually(run):
    day = date(2026, 1, 2)
    feed = [
        *[change(1, 1, "2026-01-01", load_date=day)] * 2,
        change(2, 1, "2026-01-02 08:00"),
        change(3, 1, "2026-01-02 09:00"),
        change(4, 2, "2026-01-01", load_date=day, is_deleted=True),
    ]
    assert sorted(run("classify_changes", appointment_changes=feed).collect()) == [
        (day, "cancel", 1, 1, 1),
        (day, "create", 1, 1, 1),
        (day, "update", 2, 1, 0),
    ]


def test_health_board_reports_missing_day_and_blocked_load(run):
    feed = [
        change(1, 1, "2026-01-01 20:00"),
        change(2, 2, "2026-01-03 10:00", clinic=None),
    ]
    assert sorted(run("load_health_board", appointment_changes=feed).collect()) == [
        (date(2026, 1, 1), 1, "pass", False, "passed", True),
        (date(2026, 1, 2), 0, "error", True, "no load", False),
        (date(2026, 1, 3), 1, "warn", False, "blocked", False),
    ]


def test_lifecycle_uses_extract_row_as_initial_state(run):
    rescheduled = {"appointment_day": at("2026-01-09")}
    feed = [
        *[change(1, 0, "2026-01-01", **rescheduled)] * 2,
        change(2, 0, "2026-01-02", is_deleted=True, **rescheduled),
        change(3, 0, "2026-01-02", is_deleted=True, appointment_day=None),
        change(4, 0, "2026-01-06 23:00", sms_reminder=1, no_show="YES", **rescheduled),
        change(5, 1, "2026-01-01", sms_reminder=1),
        change(6, 2, "2026-01-01", is_deleted=True),
    ]
    result_df = run(
        "appointment_lifecycle", {}, {"sms_reminder": 1}, appointment_changes=feed
    )
    assert [
        tuple(row.values())
        for row in collect_records(result_df.orderBy("appointment_id"))
    ] == [
        (0, 4, 1, 1, 1, at("2026-01-06 23:00"), 3, False, True),
        (1, 1, 0, 0, 0, None, None, False, False),
        (2, 1, 0, 1, 0, None, None, True, False),
    ]


def test_type_check_reports_narrowest_type_and_first_mismatch(run):
    # The type changes and the malformed line are synthetic test data.
    texts = [
        HEADER,
        line(1, "7"),
        HEADER,
        line(2**31, "", "5.0"),
        line(3, "8", "1e2"),
        "1,x",
    ]
    lines = [
        {"file_id": 1, "line_no": n, "line_text": text}
        for n, text in enumerate(texts, 1)
    ]
    rows = run("extract_type_check", extract_lines=lines).drop("file_id").collect()
    assert len(rows) == 14
    assert {
        ("appointment_id", "bigint", "bigint", 3, 0, None, True),
        ("age", "int", "double", 3, 2, 4, False),
        ("clinic", "string", "int", 2, 0, None, True),
        ("scheduled_day", "timestamp", "timestamp", 3, 0, None, True),
    } <= set(rows)


def test_ordered_reports_return_sorted_rows(run):
    clinics = ({"clinic": name} for name in "CBBACCD")
    assert list(
        collect_as_map(run("clinic_summary", *clinics), "clinic_name", "clinic_name")
    ) == [*"CBAD"]

    leads = [
        {**booking_with_lead(days=days), "sms_reminder": sms}
        for days in (70, 2)
        for sms in (None, 1, 0)
    ]
    assert [row[:2] for row in run("no_show_by_lead_time", *leads).collect()] == [
        (bucket, sent)
        for bucket in ("2. 1–7 days", "5. 60+ days")
        for sent in (False, True, None)
    ]

    negative_leads = (booking_with_lead(days=days) for days in (-1, -3, -2, -3))
    rows = run("negative_lead_rows", *negative_leads).collect()
    assert [row.appointment_id for row in rows] == [1, 3, 2, 0]
