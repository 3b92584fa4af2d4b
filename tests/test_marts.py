"""Test the mart models on hand-written rows with manually computed expected values."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.samples import appointment, at, make_df, write_table
from tests.support import assert_same_rows, collect_as_map, collect_records
from turnout import schemas
from turnout.errors import SourceSchemaError
from turnout.marts import layers, summaries
from turnout.marts.calendar import Calendar
from turnout.profiling.queries import table_shape


def make_mart_df(spark, *rows):
    return layers.raw_to_mart(make_df(spark, rows))


def test_staging_rejects_renamed_source_column(spark):
    renamed = make_df(spark, [appointment(1)]).withColumnRenamed("no_show", "missed")
    with pytest.raises(SourceSchemaError, match="lacks no_show.*missed"):
        layers.stage(renamed)


@pytest.mark.parametrize(
    "stored, age", [("double", -0.5), ("string", "40"), ("bigint", 2**31)]
)
def test_staging_rejects_lossy_type_change(spark, stored, age):
    raw = make_df(
        spark, [appointment(1, age=age)], {**schemas.APPOINTMENTS, "age": stored}
    )
    with pytest.raises(SourceSchemaError, match=f"age from {stored} to int"):
        layers.stage(raw)


def test_staging_casts_compatible_types_in_utc(strained):
    raw = make_df(strained, [appointment(1)])
    timestamp_ntz = F.expr("TIMESTAMP_NTZ '2024-05-31 00:00:00'")
    overrides = {
        "age": F.lit(40).cast("bigint"),
        "appointment_day": F.lit(date(2024, 6, 10)),
    }
    retyped = raw.withColumns({**overrides, "scheduled_day": timestamp_ntz})
    assert_same_rows(layers.stage(retyped), layers.stage(raw))


def test_table_shape_reports_stored_schema(spark, tmp_path):
    schema = {**schemas.APPOINTMENTS, "age": "double", "room": "string"}
    write_table(tmp_path / "appointments_raw.parquet", [appointment(1)], schema)
    assert (
        collect_as_map(table_shape(spark, str(tmp_path)), "column_name", "data_type")
        == schema
    )


def test_outcome_parsing_ignores_case_but_not_whitespace(spark):
    outcomes = ["Yes", "yES", "no", "No ", "Unknown", "ye\u017f", None]
    raw = make_df(
        spark, (appointment(n, no_show=text) for n, text in enumerate(outcomes))
    )
    staged = collect_as_map(layers.stage(raw), "appointment_id", "no_show")
    assert [staged[n] for n in range(7)] == [True, True, False, None, None, None, None]


def test_computes_lead_times_and_flags(strained):
    # Booking time -> (lead days, same-day flag, error flag) for a visit at 00:00 on 10 June.
    cases = {
        "2024-06-10 12:00": (-0.5, True, False),
        "2024-06-10 00:00": (0.0, True, False),
        "2024-06-10 00:07:12": (-0.01, True, False),
        "2024-06-09 23:58": (0.0, False, False),
        "2024-06-09 23:52:48": (0.01, False, False),
        "2024-06-02 23:45": (7.01, False, False),
        "2024-06-11 06:00": (-1.25, False, True),
    }
    raw = make_df(
        strained, (appointment(n, scheduled_day=at(t)) for n, t in enumerate(cases))
    )
    flagged = layers.flag_appointments(layers.stage(raw)).orderBy("appointment_id")
    actual = flagged.select(
        "lead_time_days", "same_day_appointment", "lead_time_genuinely_negative"
    )
    assert actual.collect() == list(cases.values())


def test_mart_drops_only_invalid_rows(spark):
    valid = [
        {"age": 0},
        {"age": 115},
        {"scheduled_day": at("2024-06-10 12:00")},
        {"appointment_day": at("2030-01-01 23:59")},
        {"patient_id": None, "clinic": None, "no_show": None},
    ]
    invalid = [
        {"age": -1},
        {"age": None},
        {"scheduled_day": None},
        {"scheduled_day": at("2024-06-11")},
        {"appointment_day": at("2030-01-02")},
    ]
    mart = make_mart_df(
        spark, *(appointment(n, **row) for n, row in enumerate(valid + invalid))
    )
    assert sorted(row["appointment_id"] for row in collect_records(mart)) == list(
        range(len(valid))
    )


def test_date_spine_uses_calendar_year_with_iso_week(spark):
    spine = Calendar(date(2021, 1, 3), date(2021, 1, 4)).spine(spark)
    assert spine.collect() == [
        (date(2021, 1, 3), 2021, 1, 1, "January", 53, 7, "Sunday"),
        (date(2021, 1, 4), 2021, 1, 1, "January", 1, 1, "Monday"),
    ]


def test_patient_summary_merges_repaired_ids_and_breaks_ties_by_appointment_id(spark):
    mart = make_mart_df(
        spark,
        appointment(
            3, patient_id=125.0, appointment_day=at("2024-06-01"), no_show="Yes"
        ),
        appointment(1, patient_id=12.5, age=41, clinic="South", sms_reminder=1),
        appointment(2, patient_id=125.0, age=42, gender=None, clinic=None),
        appointment(4, patient_id=None),
    )
    assert summaries.patient_summary(mart).collect() == [
        (
            125,
            None,
            42,
            0,
            0,
            0,
            0,
            0,
            3,
            1,
            33.3,
            1,
            2,
            date(2024, 6, 1),
            date(2024, 6, 10),
        )
    ]


def test_clinic_summary_includes_unknown_outcomes_in_denominator(spark):
    outcomes = ["Yes", None, *["No"] * 14]
    mart = make_mart_df(
        spark,
        *(appointment(n, no_show=outcome) for n, outcome in enumerate(outcomes)),
        appointment(
            20, clinic="Van", scheduled_day=at("2024-06-10 09:00"), no_show="Unknown"
        ),
    )
    assert set(summaries.clinic_summary(mart).collect()) == {
        ("North", 16, 1, 1, 6.3, 87.5, 10.0),
        ("Van", 1, 1, None, None, None, None),
    }


def test_lead_time_report_excludes_same_day_appointments(spark):
    bookings = [
        "06-10 12:00",
        "06-09 23:58",
        "06-03 00:00",
        "06-02 23:45",
        "04-11 00:00",
    ]
    mart = make_mart_df(
        spark,
        *(
            appointment(n, scheduled_day=at(f"2024-{t}"))
            for n, t in enumerate(bookings)
        ),
    )
    report = summaries.no_show_by_lead_time(mart)
    assert collect_as_map(report, "lead_time_bucket", "avg_lead_time_days") == {
        "1. Same day": 0.0,
        "2. 1–7 days": 7.0,
        "3. 8–30 days": 7.0,
        "4. 31–60 days": 60.0,
    }
