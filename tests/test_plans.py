"""Test the physical plan properties that queries need in order to scale."""

import re
from datetime import date
from itertools import takewhile

import pytest

from tests.samples import appointment, change, make_df
from tests.support import assert_native_and_without_cross_joins, executed_plans, plan_of
from turnout import schemas, settings
from turnout.catalog import QUERIES
from turnout.dashboards.panels import refresh_dashboard
from turnout.definitions import has_sql
from turnout.marts import names
from turnout.plans import maintenance, nightly
from turnout.plans.versions import VERSIONS
from turnout.session import materialize
from turnout.sources import exports, messages, tables
from turnout.sources.raw_zone import RawZone
from turnout.sources.warehouse import Warehouse


def find_ancestor_nodes(plan: str, leaf: str) -> list[list[str]]:
    """Return the ancestors, nearest first, of each plan node whose text contains ``leaf``."""
    nodes = [
        (len(re.match("[ :+-]*", line)[0]), line.lstrip(" :+-"))
        for line in plan.splitlines()
    ]
    paths = []
    for index, (depth, node) in enumerate(nodes):
        if leaf in node:
            paths.append([])
            for candidate_depth, candidate in reversed(nodes[:index]):
                if candidate_depth < depth:
                    depth = candidate_depth
                    paths[-1].append(candidate)
    return paths


def find_table_scans(table: str, plans: list[str]) -> list[str]:
    """Return a table's FileScan nodes, excluding scans of its patches."""
    scans = re.findall(rf"FileScan.*Location: [^\]]*/{table}\b.*", "\n".join(plans))
    return [scan for scan in scans if "_patches[" not in scan]


@pytest.fixture
def verbose(spark):
    """Return a session whose plans show paths and filters without truncation."""
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    return session


@pytest.mark.parametrize("name", [name for name in QUERIES if not has_sql(name)])
def test_models_and_estimates_avoid_cross_joins_and_python_udfs(spark, small_dir, name):
    """Queries with a SQL definition get the same plan checks in ``test_sql_definitions``."""
    with executed_plans() as plans:
        QUERIES[name](spark, small_dir).collect()
    assert_native_and_without_cross_joins(plans)


@pytest.mark.parametrize(
    "name, scans", [("schema_tests", 3), ("table_profile", 4), ("deep_dive_report", 12)]
)
def test_long_jobs_share_raw_table_scans(spark, small_dir, name, scans):
    with executed_plans() as plans:
        QUERIES[name](spark, small_dir).collect()
    assert 0 < len(re.findall("FileScan.*appointments_raw", "\n".join(plans))) <= scans


def test_nightly_run_validates_and_counts_mart_in_one_scan(verbose, tmp_path):
    warehouse = Warehouse(verbose, f"{tmp_path}/marts")
    zone = RawZone(verbose, f"{tmp_path}/zone")
    extract_df = make_df(verbose, [appointment(1, no_show="Yes")])
    maintenance.bootstrap_from_extract(
        warehouse, extract_df, maintenance.MaintenanceConfig(names.TABLES)
    )
    changes_df = make_df(verbose, [change(1, 2, "2026-01-01 20:00")], schemas.CHANGES)
    with executed_plans() as plans:
        run = nightly.run_gated(date(2026, 1, 1), changes_df, zone, warehouse)
    assert (run.mart_rows, run.no_shows) == (2, 1)
    assert len(find_table_scans(names.MART, plans)) == 1


def test_landed_loads_are_skipped_by_predicate_pushdown(verbose, small_dir, tmp_path):
    zone = RawZone(verbose, str(tmp_path))
    changes_df = tables.changes(verbose, small_dir)
    last_load_date = max(zone.land(changes_df.filter("load_date < '2026-01-15'")))
    with executed_plans(only="parquet") as write_plans:
        zone.land(changes_df)
    (scan,) = find_table_scans(tables.CHANGES, write_plans)
    assert f"GreaterThan(load_date,{last_load_date})" in scan


def test_tables_are_built_and_rewritten_without_count_scans(verbose, tmp_path):
    verbose.conf.set(settings.SMALL_FILE_BYTES.key, 0)
    warehouse = Warehouse(verbose, str(tmp_path))
    extract_df = make_df(verbose, [appointment(1)])
    changes_df = make_df(
        verbose, [change(1, 1, "2026-01-01", patient_id=7.0)], schemas.CHANGES
    )
    with executed_plans(only="count") as count_plans:
        maintenance.bootstrap_from_extract(
            warehouse, extract_df, maintenance.MaintenanceConfig(names.TABLES)
        )
        maintenance.apply_changes(warehouse, changes_df)
    assert not any(
        table["patches"] for table in warehouse.current().document()["tables"].values()
    )
    assert not any("FileScan" in plan for plan in count_plans)
    # One count each for the extract and the batch's appointments, new versions, patients, bookings.
    assert len(count_plans) == 5


def test_dashboard_panels_share_two_mart_scans(verbose, tmp_path):
    warehouse = Warehouse(verbose, str(tmp_path))
    extract_df = make_df(verbose, [appointment(1)])
    maintenance.bootstrap_from_extract(
        warehouse, extract_df, maintenance.MaintenanceConfig([names.MART])
    )
    with executed_plans() as plans:
        refresh_dashboard(warehouse)
    assert len(find_table_scans(names.MART, plans)) == 2


def test_first_mart_merge_scans_change_feed_once_and_skips_versions(
    verbose, small_dir, tmp_path
):
    warehouse = Warehouse(verbose, str(tmp_path))
    raw_df = tables.appointments(verbose, small_dir)
    maintenance.bootstrap_from_extract(
        warehouse, raw_df, maintenance.MaintenanceConfig([names.MART])
    )
    with executed_plans() as plans:
        maintenance.apply_changes(warehouse, tables.changes(verbose, small_dir))
    assert len(find_table_scans(tables.CHANGES, plans)) == 1
    assert not find_table_scans(VERSIONS, plans)


def test_merges_and_reads_never_shuffle_or_sort_stored_tables(
    spark, small_dir, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(settings.BROADCAST_BYTES.key, 0)
    session.conf.set(settings.BUCKET_ROWS.key, 1000)
    warehouse = Warehouse(session, str(tmp_path))
    raw_df = tables.appointments(session, small_dir)
    maintenance.bootstrap_from_extract(
        warehouse, raw_df, maintenance.MaintenanceConfig(names.TABLES)
    )
    updates = [change(i, raw_df.first().appointment_id, "2026-01-01") for i in (1, 2)]
    with executed_plans() as plans:
        for update in updates:
            maintenance.apply_changes(
                warehouse, make_df(session, [update], schemas.CHANGES)
            )
        for name in warehouse.current():
            warehouse.table(name).collect()
    paths = [
        path for plan in plans for path in find_ancestor_nodes(plan, "turnout_part_")
    ]
    assert len(paths) >= 11
    for path in paths:
        below_join = takewhile(lambda node: "Join" not in node, path)
        assert not any(re.match("Exchange|Sort|Broadcast", node) for node in below_join)


def capture_merge_plans(
    spark, data_dir: str, warehouse_dir, derived_tables: list[str]
) -> list[str]:
    """Merge the full change feed into multi-bucket ``derived_tables`` and return the plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(settings.BUCKET_ROWS.key, 1000)
    warehouse = Warehouse(session, str(warehouse_dir))
    raw_df = tables.appointments(session, data_dir)
    maintenance.bootstrap_from_extract(
        warehouse, raw_df, maintenance.MaintenanceConfig(derived_tables)
    )
    with executed_plans() as plans:
        maintenance.apply_changes(warehouse, tables.changes(session, data_dir))
    return plans


def test_visit_deltas_are_applied_without_shuffling_stored_visits(
    spark, small_dir, tmp_path
):
    plans = capture_merge_plans(spark, small_dir, tmp_path, [names.PATIENT_SUMMARY])
    (plan,) = (plan for plan in plans if "step#" in plan)
    paths = find_ancestor_nodes(plan, "turnout_part_")
    assert paths
    assert not any(node.startswith("Exchange") for path in paths for node in path)


def test_patients_are_recomputed_from_new_patch_only_without_shuffle(
    spark, small_dir, tmp_path
):
    plans = capture_merge_plans(spark, small_dir, tmp_path, [names.PATIENT_SUMMARY])
    (plan,) = (plan for plan in plans if "AS clinics_visited" in plan)
    (path,) = find_ancestor_nodes(plan, "turnout_part_")
    assert "_patches[" in plan
    assert not any(node.startswith("Exchange") for node in path)


def test_mart_and_clinic_patches_are_bucketed_without_shuffle(
    spark, small_dir, tmp_path
):
    plans = capture_merge_plans(
        spark, small_dir, tmp_path, [names.MART, names.CLINIC_SUMMARY]
    )
    patch_plans = [
        plan for plan in plans if "has a null" in plan and "AS _added" in plan
    ]
    assert len(patch_plans) == 3
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    stored_dfs = map(
        Warehouse(session, str(tmp_path)).table,
        [names.MART, maintenance.CLINIC_PATIENTS],
    )
    assert not any(
        "Exchange" in plan for plan in [*patch_plans, *map(plan_of, stored_dfs)]
    )


@pytest.mark.parametrize("job", ["build_marts", "incremental_mart_merge"])
def test_month_filter_prunes_partitions(spark, small_dir, warehouse, job):
    QUERIES[job](spark, small_dir, warehouse.root.path)
    plan = plan_of(warehouse.table(names.MART).filter("year = 2026 AND month = 2"))
    assert re.search(r"PartitionFilters: \[.*year#\d+ = 2026.*month#\d+ = 2", plan)


def test_report_prunes_columns_and_pushes_down_mart_filter(spark, small_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    plan = plan_of(QUERIES["dashboard_lead_buckets"](session, small_dir))
    read_columns = re.findall(
        r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]
    )
    assert read_columns == ["scheduled_day", "appointment_day", "age", "no_show"]
    assert "GreaterThanOrEqual(age,0)" in plan
    assert "LessThan(appointment_day,2030-01-0" in plan


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("flagged_appointments", 0),
        ("rate_by_flag", 0),
        ("lead_sign_breakdown", 0),
        ("patient_first_record", 1),
        ("two_visit_changes", 1),
        ("newborn_cohort_comparison", 1),
        ("mean_visit_interval", 2),
        ("visit_transitions", 2),
        ("named_measures", 2),
    ],
)
def test_query_scans_once_without_extra_shuffles(spark, small_dir, name, shuffles):
    plan = plan_of(QUERIES[name](spark, small_dir))
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert "Join" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "mean_visit_interval",
        "visit_transitions",
        "weekly_rate_drift",
        "rate_by_prior_no_shows",
    ],
)
def test_window_functions_run_on_preaggregated_rows(spark, small_dir, name):
    below_windows = plan_of(QUERIES[name](spark, small_dir)).rpartition("Window")[2]
    assert "partial_" in below_windows


def test_parsers_run_once_per_row_and_fit_jit_method_size_limit(
    spark, small_dir, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    lines_df = tables.export_lines(session, small_dir)
    for parsed_df in (
        exports.parse_lines(lines_df, materialize(exports.inspect_headers(lines_df))),
        messages.parse_messages(tables.messages(session, small_dir)),
    ):
        assert len(re.findall("from_csv|from_json", plan_of(parsed_df))) == 1
        parsed_df.explain("codegen")
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
        assert max(map(int, method_sizes)) < 8000


def test_clinic_names_are_aggregated_before_joining_sites(strained, small_dir):
    plan = plan_of(QUERIES["unlisted_clinics"](strained, small_dir))
    above_raw_scan = plan.partition("FileScan")[0]
    assert "partial_count" in above_raw_scan.rpartition("Exchange")[2]
