"""Test batch job outputs, idempotency and failure recovery."""

from datetime import date

import pytest

from tests.samples import (
    HEADER,
    appointment,
    at,
    change,
    make_df,
    line,
    message,
    payload,
    write_data_dir,
    write_table,
)
from tests.support import assert_same_rows, run_sql_definition, collect_as_map
from turnout import schemas, settings
from turnout.dashboards.panels import PANELS, refresh_dashboard
from turnout.errors import ReconciliationError, SourceSchemaError, StorageError
from turnout.marts import layers, names
from turnout.marts.calendar import Calendar
from turnout.marts.relations import define_relations, define_summaries
from turnout.plans import (
    full_refresh,
    high_water,
    maintenance,
    nightly,
    queries,
    reports,
    versions,
)
from turnout.plans.maintenance import MaintenanceConfig
from turnout.quality import gates, reconciliation, schema_tests
from turnout.quality import queries as quality
from turnout.sources import tables
from turnout.sources.raw_zone import RawZone
from turnout.sources.warehouse import Warehouse


def make_changes_df(spark, *rows):
    return make_df(spark, rows, schemas.CHANGES)


def test_rebuilt_marts_match_sql_definitions(spark, small_dir, warehouse):
    for _ in range(2):
        queries.build_marts(spark, small_dir, warehouse.root.path)
    for name in names.TABLES:
        assert_same_rows(warehouse.table(name), run_sql_definition(name, small_dir))
    for name in names.VIEWS:
        assert_same_rows(spark.table(name), run_sql_definition(name, small_dir))


def test_schema_tests_validate_stored_tables(spark, empty_dir, warehouse):
    warehouse.replace(
        names.MART, layers.raw_to_mart(make_df(spark, [appointment(1)] * 3))
    )
    results = quality.schema_tests(spark, empty_dir, warehouse.root.path)
    assert results.filter("NOT passed").count() == 1
    violations = warehouse.table(schema_tests.VIOLATIONS)
    assert violations.collect() == [(names.MART, "appointment_id", "unique", "1", 3)]


@pytest.mark.parametrize(
    "job, size", [(queries.profile_report, 10), (queries.deep_dive_report, 27)]
)
def test_stored_report_tables_match_sql_definitions(
    spark, awkward_dir, warehouse, job, size
):
    job(spark, awkward_dir, warehouse.root.path)
    report_tables = set(warehouse.current()) - {reports.HEADLINE_METRICS}
    assert len(report_tables) == size
    for name in report_tables:
        assert_same_rows(warehouse.table(name), run_sql_definition(name, awkward_dir))


def test_reconciliation_detects_missing_row(spark):
    raw = make_df(spark, [appointment(1), appointment(2), appointment(3, age=-1)])
    flagged = layers.flag_appointments(layers.stage(raw))
    mart = layers.raw_to_mart(raw)
    with pytest.raises(ReconciliationError, match="expected 2 mart rows, found 1"):
        reconciliation.reconcile(raw, mart.limit(1), flagged)
    with pytest.raises(ReconciliationError, match="expected 3 flagged rows, found 2"):
        reconciliation.reconcile(raw, mart, flagged.limit(2))


def test_invalid_row_blocks_entire_load(spark, warehouse):
    feed = make_changes_df(
        spark,
        change(1, 1, "2026-01-01", disability=4, diabetes=None),
        change(2, 2, "2026-01-02"),
        change(3, 3, "2026-01-02", disability=5),
    )
    assert collect_as_map(
        gates.validate_and_publish_loads(feed, warehouse), "status", "written_rows"
    ) == {
        "passed": 1,
        "blocked": 0,
    }
    assert collect_as_map(
        warehouse.table(gates.VIOLATIONS), "change_id", "out_of_range"
    ) == {3: True}


def test_merge_skips_rows_at_or_below_high_water_mark(spark, warehouse):
    first_batch = [
        change(1, 1, "2026-01-01"),
        change(2, 2, "2026-01-02", is_deleted=True),
    ]
    second_batch = [
        change(3, 3, "2026-01-02"),
        change(4, 4, "2026-01-02 00:00:00.000001"),
        change(5, 1, "2026-01-03", age=-1),
    ]
    high_water.merge_above_high_water_mark(
        warehouse, make_changes_df(spark, *first_batch)
    )
    high_water.merge_above_high_water_mark(
        warehouse, make_changes_df(spark, *first_batch, *second_batch)
    )
    assert [row.appointment_id for row in warehouse.table(names.MART).collect()] == [4]
    before = warehouse.current().document()
    high_water.merge_above_high_water_mark(
        warehouse, make_changes_df(spark, *first_batch, *second_batch)
    )
    assert warehouse.current().document() == before


def test_only_newer_change_restores_soft_deleted_row(spark, warehouse):
    def apply_and_get_deleted_flags(*rows):
        maintenance.apply_changes(warehouse, make_changes_df(spark, *rows))
        return collect_as_map(
            warehouse.table(versions.VERSIONS), "appointment_id", "is_deleted"
        )

    maintenance.bootstrap_from_extract(warehouse, make_df(spark, [appointment(1)] * 2))
    assert apply_and_get_deleted_flags(change(5, 1, "2026-01-05", is_deleted=True)) == {
        1: True
    }
    assert apply_and_get_deleted_flags(
        change(9, 1, "2026-01-04"), change(4, 1, "2026-01-05")
    ) == {1: True}
    assert apply_and_get_deleted_flags(change(6, 1, "2026-01-05")) == {1: False}


def test_change_requires_timestamp_or_id_to_supersede_extract_row(spark, warehouse):
    maintenance.bootstrap_from_extract(
        warehouse, make_df(spark, map(appointment, (1, 2, 3)))
    )
    feed = make_changes_df(
        spark,
        change(None, 1, "2026-01-01", age=41),
        *[change(2, 2, "2026-01-01", age=42, updated_at=None)] * 2,
        change(None, 3, "2026-01-01", age=43, updated_at=None),
    )
    for batch in (feed.limit(0), feed):
        maintenance.apply_changes(warehouse, batch)
    stored = warehouse.table(versions.VERSIONS)
    assert collect_as_map(stored, "appointment_id", "age") == {1: 41, 2: 42, 3: 40}


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_incremental_tables_match_full_refresh_with_out_of_order_batches(
    request, session, awkward_dir, tmp_path
):
    spark = request.getfixturevalue(session)
    warehouse = Warehouse(spark, str(tmp_path))
    feed = tables.changes(spark, awkward_dir)
    raw = tables.appointments(spark, awkward_dir)
    maintenance.bootstrap_from_extract(
        warehouse, raw, MaintenanceConfig(names.SUMMARIES)
    )
    later_batch = feed.filter("load_date >= '2026-01-25'")
    maintenance.apply_changes(
        warehouse,
        later_batch,
        MaintenanceConfig([names.MART], [maintenance.UPDATED_AT]),
    )
    maintenance.apply_changes(warehouse, feed.filter("load_date < '2026-02-05'"))
    published = warehouse.current()
    maintenance.apply_changes(warehouse, feed)
    assert warehouse.current().document() == published.document()

    mart = versions.versions_to_mart(
        spark.createDataFrame(run_sql_definition("upsert_changes", awkward_dir))
    )
    for name, rebuilt in {names.MART: mart, **define_summaries(mart)}.items():
        assert_same_rows(published.table(name), rebuilt)


def test_new_hot_keys_move_out_of_bucket_and_keep_exact_counts(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(settings.HOT_KEY_ROWS.key, 2)
    warehouse = Warehouse(session, str(tmp_path))
    history = [appointment(1), appointment(2)]
    config = MaintenanceConfig([names.PATIENT_SUMMARY])
    maintenance.bootstrap_from_extract(warehouse, make_df(session, history), config)

    def apply_and_get_visit_counts(*rows):
        maintenance.apply_changes(warehouse, make_changes_df(session, *rows))
        return collect_as_map(
            warehouse.table(names.PATIENT_SUMMARY), "patient_id", "total_appointments"
        )

    hot_key_changes = [change(n, n, "2026-01-01", patient_id=7.0) for n in (4, 5, 6)]
    assert apply_and_get_visit_counts(change(3, 3, "2026-01-01"), *hot_key_changes) == {
        100: 3,
        7: 3,
    }
    assert apply_and_get_visit_counts(change(7, 1, "2026-01-02", patient_id=8.0)) == {
        100: 2,
        7: 3,
        8: 1,
    }
    visits = warehouse.table(maintenance.PATIENT_VISITS)
    assert collect_as_map(visits, "appointment_id", "patient_id") == {1: 8}


def test_refreshes_only_affected_patients_with_nulls_and_duplicates(
    spark, warehouse, tmp_path
):
    data_dir = write_data_dir(
        tmp_path,
        appointments_raw=[
            *[appointment(1)] * 2,
            appointment(2, patient_id=None),
            appointment(3, patient_id=7.0),
            appointment(4, patient_id=8.0),
        ],
        appointment_changes=[
            *[change(1, 2, "2026-01-01", clinic=None, no_show=None)] * 2,
            change(2, 3, "2026-01-01", patient_id=None),
        ],
    )
    for _ in range(2):
        summary = queries.refresh_affected_patients(
            spark, data_dir, warehouse.root.path
        )
        actual = summary.select(
            "patient_id", "total_appointments", "clinics_visited", "refreshed"
        )
        assert sorted(actual.collect()) == [(8, 1, 1, False), (100, 2, 1, True)]


def test_raw_zone_ingests_out_of_order_loads(spark, tmp_path):
    zone = RawZone(spark, str(tmp_path))
    feed_rows = []
    for batch in ((2, 3, 5), (1, 4, 6), (30,), (20,), ()):
        feed_rows += [change(day, day, f"2026-01-{day:02}") for day in batch] * 2
        assert zone.land(make_changes_df(spark, *feed_rows)) == [
            date(2026, 1, day) for day in batch
        ]
        feed_rows.append(change(99, 99, "2026-01-01", load_date=None))
    assert zone.read().count() == 16


def test_nightly_recovers_after_blocked_stale_and_failed_runs(
    spark, warehouse, tmp_path, monkeypatch
):
    feed = make_changes_df(
        spark,
        change(1, 1, "2026-01-01 05:00", no_show="Yes"),
        change(2, 2, "2026-01-02 20:00", clinic=None),
        change(3, 3, "2026-01-03 04:59:59", patient_id=7.0),
        change(4, 2, "2026-01-04 20:00", clinic="South"),
    )
    zone = RawZone(spark, str(tmp_path / "zone"))

    def run_job(day: int) -> tuple:
        return nightly.run_nightly(date(2026, 1, day), feed, zone, warehouse)[1:]

    def fail_reconciliation(*_, **__):
        raise ReconciliationError("stopped")

    assert run_job(1) == ("published", 0, 1, 1, 1, 1)
    assert run_job(2) == ("blocked", 1, 1, 1, 1, 1)
    blocking = warehouse.table(nightly.BLOCKING_ROWS)
    assert collect_as_map(blocking, "appointment_id", "clinic") == {2: None}
    assert run_job(3) == ("stale", None, 1, 1, 1, 1)
    with monkeypatch.context() as patched, pytest.raises(ReconciliationError):
        patched.setattr(nightly, "reconcile", fail_reconciliation)
        run_job(4)
    assert warehouse.table(names.MART).count() == 1
    assert run_job(4) == ("published", 0, 3, 1, 2, 2)

    published = warehouse.current().document()
    assert run_job(2) == ("blocked", 1, 1, 1, 1, 1)
    assert warehouse.current().document() == published


def test_nightly_requires_bootstrap_after_full_refresh(spark, tmp_path):
    history = [appointment(1), appointment(2, patient_id=7.0)]
    update = change(1, 2, "2026-01-01 20:00", clinic="South")
    warehouse = Warehouse(spark, f"{tmp_path}/marts")
    zone = RawZone(spark, f"{tmp_path}/zone")

    def run_job() -> nightly.RunRecord:
        return nightly.run_nightly(
            date(2026, 1, 1), make_changes_df(spark, update), zone, warehouse
        )

    full_refresh.rebuild_marts(make_df(spark, history), warehouse)
    with pytest.raises(StorageError, match="start it from the full extract"):
        run_job()
    maintenance.bootstrap_from_extract(warehouse, make_df(spark, history))
    assert run_job().status == "published"
    rebuilt = define_relations(make_df(spark, [history[0], update]))
    for name in names.TABLES:
        assert_same_rows(warehouse.table(name), rebuilt[name])

    full_refresh.rebuild_marts(make_df(spark, history), warehouse)
    with pytest.raises(StorageError, match="start it from the full extract"):
        run_job()
    assert warehouse.table(names.MART).count() == 2


@pytest.mark.parametrize("blocks, status", [(False, "published"), (True, "blocked")])
def test_range_failure_is_recorded_and_optionally_blocks(
    spark, warehouse, tmp_path, blocks, status
):
    day = date(2026, 1, 1)
    zone = RawZone(spark, f"{tmp_path}/zone")
    feed = make_changes_df(spark, change(1, 1, "2026-01-01 20:00", disability=9))
    assert (
        nightly.run_nightly(day, feed, zone, warehouse, block_on_range=blocks).status
        == status
    )
    flagged = warehouse.table(nightly.CHECKS).filter("flagged")
    assert flagged.collect() == [(day, "range_failures", day, 1.0, True)]
    if not blocks:
        assert_same_rows(warehouse.table(names.MART), layers.raw_to_mart(feed))


def test_gated_run_quarantines_invalid_load_and_merges_valid_loads(
    spark, warehouse, tmp_path
):
    next_week = {"appointment_day": at("2024-06-17"), "no_show": "Yes"}
    feed = make_changes_df(
        spark,
        change(1, 1, "2026-01-01", is_deleted=True),
        change(2, 4, "2026-01-01", diabetes=2),
        change(3, 2, "2026-01-03 20:00", clinic="South", **next_week),
        change(4, 5, "2026-01-03 20:00", appointment_day=at("2025-01-01")),
    )
    zone = RawZone(spark, f"{tmp_path}/zone")
    calendar_2024 = Calendar(date(2024, 1, 1), date(2024, 12, 31))
    history = make_df(spark, [appointment(1), appointment(1), appointment(2)])
    maintenance.bootstrap_from_extract(
        warehouse, history, MaintenanceConfig(names.TABLES, calendar=calendar_2024)
    )

    def run_job(day: int, calendar: Calendar | None = None) -> tuple:
        return nightly.run_gated(
            date(2026, 1, day), feed, zone, warehouse, calendar=calendar
        )[1:]

    assert run_job(2) == ("stale", None, None, None, 2, 0, 1, 1)
    with pytest.raises(StorageError, match="rebuild them first"):
        run_job(3, Calendar())
    assert run_job(3) == run_job(3) == ("published", 1, 1, 1, 2, 1, 1, 2)
    assert collect_as_map(
        warehouse.table(nightly.BLOCKED_CHANGES), "change_id", "out_of_range"
    ) == {
        1: False,
        2: True,
    }
    checks = warehouse.table(nightly.CHECKS).filter(
        "flagged AND run_date = '2026-01-03'"
    )
    assert collect_as_map(checks, "check_name", "subject") == {
        "range_failures": date(2026, 1, 1),
        "volume": date(2026, 1, 2),
        "drift": date(2024, 6, 17),
    }
    assert warehouse.table(names.DATE_SPINE).count() == 366


def test_gated_run_counts_handle_nulls_duplicates_and_empty_mart(
    spark, warehouse, tmp_path
):
    row_with_nulls = appointment(1, patient_id=None, clinic=None, no_show=None)
    history = [
        row_with_nulls,
        row_with_nulls,
        appointment(2),
        appointment(3, appointment_day=None),
    ]
    feed = make_changes_df(
        spark,
        *[change(1, 2, "2026-01-01 20:00", no_show="Yes")] * 2,
        change(2, 1, "2026-01-02 20:00", is_deleted=True),
        change(3, 2, "2026-01-02 20:00", age=None),
    )
    zone = RawZone(spark, f"{tmp_path}/zone")
    maintenance.bootstrap_from_extract(
        warehouse, make_df(spark, history), MaintenanceConfig(names.TABLES)
    )
    runs = [
        nightly.run_gated(date(2026, 1, day), feed, zone, warehouse) for day in (1, 2)
    ]
    assert [run[-4:] for run in runs] == [(2, 1, 1, 2), (0, 0, 0, 0)]


def test_gated_run_fails_when_stored_mart_is_missing_a_row(spark, warehouse, tmp_path):
    history = make_df(spark, [appointment(1), appointment(2)])
    maintenance.bootstrap_from_extract(
        warehouse, history, MaintenanceConfig([names.MART])
    )
    with warehouse.release() as release:
        to_delete = release.table(names.MART).filter("appointment_id = 1")
        release.merge(
            names.MART, to_delete.limit(0), to_delete.select("appointment_id")
        )
    feed = make_changes_df(spark, change(1, 3, "2026-01-01 20:00"))
    zone = RawZone(spark, f"{tmp_path}/zone")
    with pytest.raises(ReconciliationError, match="expected 3 mart rows, found 2"):
        nightly.run_gated(date(2026, 1, 1), feed, zone, warehouse)


def test_every_source_row_has_exactly_one_disposition(spark, warehouse, tmp_path):
    # The last line and the last payload are intentionally malformed.
    lines = [HEADER, line(2), line(2, age="-1"), line(3), line(4, age="old")]
    payloads = [payload(change(0, 3, "2026-01-02", no_show="yes"))] * 2 + ["{"]
    data_dir = write_data_dir(
        tmp_path,
        appointments_raw=[
            *[
                appointment(
                    1, scheduled_day=at("2014-01-01"), appointment_day=at("2014-01-01")
                )
            ]
            * 2,
            appointment(2),
            appointment(6, appointment_day=at("2027-01-01")),
        ],
        extract_lines=[
            {"file_id": 1, "line_no": line_no, "line_text": text}
            for line_no, text in enumerate(lines, start=1)
        ],
        appointment_changes=[
            change(9, 3, "2026-01-02"),
            change(8, 5, "2026-01-02", is_deleted=True, age=None),
        ],
        appointment_messages=map(message, (1, 1, 2), payloads),
    )
    disposition_counts = queries.all_sources_to_marts(
        spark, data_dir, warehouse.root.path
    )
    assert disposition_counts.count() == 24
    assert set(disposition_counts.filter("row_count > 0").collect()) == {
        ("extract", "superseded", 2, 0),
        ("extract", "outside_calendar", 1, 0),
        ("extract", "kept", 1, 0),
        ("export", "rejected", 1, 0),
        ("export", "superseded", 2, 0),
        ("export", "unclean", 1, 0),
        ("feed", "superseded", 1, 0),
        ("feed", "cancelled", 1, 0),
        ("bus", "rejected", 1, 0),
        ("bus", "superseded", 1, 0),
        ("bus", "kept", 1, 1),
    }
    assert collect_as_map(warehouse.table(names.MART), "appointment_id", "year") == {
        1: 2014,
        3: 2024,
    }
    assert warehouse.table("invalid_messages").first().payload == "{"

    drifted_schema = {**schemas.CHANGES, "age": "double"}
    write_table(
        tmp_path / "appointment_changes.parquet",
        [change(1, 1, "2026-01-01")],
        drifted_schema,
    )
    with pytest.raises(SourceSchemaError, match="age from double to int"):
        queries.all_sources_to_marts(spark, data_dir, warehouse.root.path)


def test_dashboard_refresh_reflects_merge_and_is_idempotent(spark, warehouse, tmp_path):
    data_dir = write_data_dir(
        tmp_path,
        appointments_raw=[appointment(1, no_show="Yes")] * 2,
        appointment_changes=[change(1, 1, "2026-01-01", clinic="South")],
    )
    for _ in range(2):
        metrics = queries.dashboard_refresh(spark, data_dir, warehouse.root.path)
    assert sorted(
        metrics.filter("panel = 'clinic_quarterly_trend'").drop("panel").collect()
    ) == [
        ("extract", "North", "2024/2", 1.0, 1),
        ("merged", "South", "2024/2", 0.0, 1),
    ]
    assert metrics.filter("item = 'clinic_month/2024-06-01'").count() == 2
    assert warehouse.table("merged_clinic_risk_profile").first().clinic_name == "South"


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_stored_panels_match_reports_computed_from_mart(
    request, spark, warehouse, folder
):
    raw = tables.appointments(spark, request.getfixturevalue(folder))
    mart = warehouse.replace(names.MART, layers.raw_to_mart(raw))
    refresh_dashboard(warehouse)
    for name, panel in PANELS.items():
        assert_same_rows(warehouse.table(f"current_{name}"), panel.report(mart))


def test_live_view_excludes_soft_deleted_rows(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path,
        appointments_raw=[appointment(1), appointment(2)],
        appointment_changes=[change(1, 2, "2026-01-01", is_deleted=True)],
    )
    assert queries.upsert_changes(spark, data_dir).count() == 2
    assert collect_as_map(
        spark.table("live_appointments"), "appointment_id", "is_deleted"
    ) == {1: False}
