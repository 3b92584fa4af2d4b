"""End-to-end CLI tests using files on disk."""

from tests.samples import HEADER, appointment, change, line, write_data_dir, write_table
from turnout import schemas
from turnout.catalog import QUERIES
from turnout.cli import main


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        entry.split(maxsplit=1) for entry in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(QUERIES)


def test_run_saves_query_result(spark, small_dir, tmp_path):
    output_path = str(tmp_path / "saved")
    assert (
        main(["run", "rate_by_population", "--data", small_dir, "--save", output_path])
        == 0
    )
    assert spark.read.parquet(output_path).count() == 3
    assert (
        main(
            ["run", "rate_by_population", "--data", small_dir, "--output", output_path]
        )
        == 1
    )


def test_load_csv_builds_marts_queryable_with_sql(spark, tmp_path, capsys):
    exports_dir = tmp_path / "exports"
    warehouse_dir = str(tmp_path / "warehouse")
    exports_dir.mkdir()
    (exports_dir / "a.csv").write_text("\n".join([HEADER, line(1), line(2, age="-1")]))
    reversed_column_lines = (
        ",".join(reversed(text.split(","))) for text in (HEADER, line(3))
    )
    (exports_dir / "b.csv").write_text("\n".join(reversed_column_lines))
    assert main(["check-csv", "--exports", str(exports_dir)]) == 0
    assert "b.csv" in capsys.readouterr().out
    assert (
        main(["load-csv", "--exports", str(exports_dir), "--warehouse", warehouse_dir])
        == 0
    )
    statement = "SELECT clinic_name || '=' || total_appointments FROM clinic_summary"
    assert main(["sql", "--warehouse", warehouse_dir, statement]) == 0
    assert "North=2" in capsys.readouterr().out


def test_stale_nightly_run_fails_but_writes_to_landing_zone(
    warehouse, tmp_path, capsys
):
    data_dir = write_data_dir(
        tmp_path, appointment_changes=[change(1, 1, "2026-01-01")]
    )
    path_args = [
        "--data",
        data_dir,
        "--zone",
        f"{data_dir}/zone",
        "--warehouse",
        f"{data_dir}/warehouse",
    ]
    assert main(["nightly", "2026-01-09", *path_args]) == 1
    assert "status=stale" in capsys.readouterr().out
    assert (
        main(
            [
                "rebuild",
                "--zone",
                f"{data_dir}/zone",
                "--warehouse",
                warehouse.root.path,
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "rebuild",
                "--zone",
                f"{data_dir}/typo",
                "--warehouse",
                warehouse.root.path,
            ]
        )
        == 1
    )
    assert warehouse.table("appointments_mart").count() == 1
    write_data_dir(tmp_path, appointments_raw=map(appointment, (1, 2)))
    assert main(["rebuild", *path_args[2:], "--start-from", data_dir]) == 0
    assert warehouse.table("appointments_mart").count() == 2


def test_stream_bootstraps_from_extract_and_applies_changes(warehouse, tmp_path):
    (inbox := tmp_path / "inbox").mkdir()
    write_table(inbox / "0.parquet", [change(1, 1, "2026-01-01")], schemas.CHANGES)
    path_args = ["--inbox", str(inbox), "--warehouse", warehouse.root.path]
    data_dir = write_data_dir(
        tmp_path, appointments_raw=[appointment(1, clinic="South"), appointment(2)]
    )
    assert main(["stream", "clinics", *path_args, "--start-from", data_dir]) == 0
    assert [row[:2] for row in warehouse.table("clinic_summary").collect()] == [
        ("North", 2)
    ]


def test_nightly_load_into_existing_marts_propagates_to_dashboard(
    warehouse, tmp_path, capsys
):
    data_dir = write_data_dir(
        tmp_path,
        appointments_raw=[appointment(1)],
        appointment_changes=[change(1, 2, "2026-01-01 20:00", clinic="South")],
    )
    warehouse_args = ["--warehouse", warehouse.root.path]
    calendar_args = ["--calendar", "2024-01-01..2024-12-31"]
    assert (
        main(
            [
                "run",
                "build_marts",
                "--data",
                data_dir,
                "--output",
                warehouse_args[1],
                *calendar_args,
            ]
        )
        == 0
    )
    nightly_command = [
        "nightly",
        "2026-01-01",
        "--data",
        data_dir,
        "--zone",
        f"{data_dir}/zone",
        *warehouse_args,
    ]
    assert main(nightly_command) == 1
    assert main([*nightly_command, "--start-from", data_dir, "--block", "load"]) == 0
    assert "mart_rows=2" in capsys.readouterr().out
    assert warehouse.table("date_spine").count() == 366
    assert (
        main(["run", "clinic_quarterly_trend", "--data", data_dir, *warehouse_args])
        == 0
    )
    assert "South" in capsys.readouterr().out
    assert main(["dashboard", *warehouse_args]) == 0
    assert warehouse.table("current_clinic_risk_profile").count() == 2


def test_load_csv_fails_on_renamed_column(warehouse, tmp_path, caplog):
    (exports_dir := tmp_path / "exports").mkdir()
    (exports_dir / "good.csv").write_text("\n".join([HEADER, line(1)]))
    # Simulate schema drift with a synthetic column rename.
    (exports_dir / "renamed.csv").write_text(
        "\n".join([HEADER.replace("Age", "Years"), line(2)])
    )
    command = [
        "load-csv",
        "--exports",
        str(exports_dir),
        "--warehouse",
        warehouse.root.path,
    ]
    assert main(command) == 1
    assert "renamed.csv (missing columns: age)" in caplog.text
    assert not list(warehouse.current())
    assert main([*command, "--skip-refused"]) == 0
    assert warehouse.table("appointments_mart").count() == 1
    assert warehouse.table("refused_files").count() == 1


def test_stream_fails_on_renamed_column_until_file_is_corrected(
    warehouse, tmp_path, caplog
):
    (inbox := tmp_path / "inbox").mkdir()
    input_path = inbox / "first load.parquet"
    rows = [change(1, 1, "2026-01-01", gender=None)]
    drifted_schema = {
        name.replace("clinic", "site"): data_type
        for name, data_type in schemas.CHANGES.items()
    }
    write_table(input_path, rows, drifted_schema)
    command = [
        "stream",
        "clinics",
        "--inbox",
        str(inbox),
        "--warehouse",
        warehouse.root.path,
    ]
    assert main(command) == 1
    assert "first load.parquet lacks clinic" in caplog.text
    assert not list(warehouse.current())
    write_table(input_path, rows, schemas.CHANGES)
    assert main(command) == 0
    assert [row[:2] for row in warehouse.table("clinic_summary").collect()] == [
        ("North", 1)
    ]
