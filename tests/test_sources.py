"""Test CSV exports, bus messages and the raw zone. All malformed input is synthetic."""

import gzip
from datetime import date

import pytest

from tests.samples import HEADER, appointment, change, make_df, line, message, payload
from tests.support import assert_same_rows, collect_as_map, collect_records
from turnout import schemas
from turnout.plans import full_refresh
from turnout.session import materialize
from turnout.sources import exports
from turnout.sources.files import Location
from turnout.sources.messages import parse_messages
from turnout.sources.raw_zone import RawZone


def make_export_lines_df(spark, *files: list[str]):
    rows = (
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, lines in enumerate(files)
        for line_no, text in enumerate(lines, start=1)
    )
    return make_df(spark, rows, schemas.EXPORT_LINES)


def test_text_fields_load_exactly(spark, warehouse):
    cases = {
        '"East, ""Old"" Wing"': 'East, "Old" Wing',
        " North ": " North ",
        '" "': " ",
        '""""': '"',
        r"back\slash": r"back\slash",
        '"back\\"': "back\\",
        "#1 Café": "#1 Café",
        "null": "null",
        '"' + 'x""' * 5000 + '"': 'x"' * 5000,
        '""': None,
        "": None,
    }
    lines_df = make_export_lines_df(
        spark, [HEADER, *(line(n, text) for n, text in enumerate(cases))]
    )
    expected = (appointment(n, clinic=text) for n, text in enumerate(cases.values()))
    assert_same_rows(
        full_refresh.load_exports(lines_df, warehouse), make_df(spark, expected)
    )


def test_rejected_lines_and_files_are_quarantined_with_reasons(spark, warehouse):
    rejected = {
        "": "blank line",
        HEADER: "repeated header",
        line() + ",": "wrong number of fields",
        "," * 30_000: "wrong number of fields",
        line(clinic='"open'): "malformed quoting",
        line(clinic='"closed"early'): "malformed quoting",
        line(age="forty"): "invalid Age",
        line().replace("06-10", "06-31"): "invalid AppointmentDay",
    }
    lines_df = make_export_lines_df(
        spark,
        [HEADER, line(), line(), *rejected],
        [HEADER.replace("NoShow", "Missed"), line()],
        [HEADER + ",age", line() + ",40"],
        ["", line()],
    )
    assert full_refresh.load_exports(lines_df, warehouse).count() == 2
    assert (
        collect_as_map(
            warehouse.table(full_refresh.REJECTED_LINES), "line_text", "reason"
        )
        == rejected
    )
    assert collect_as_map(
        warehouse.table(full_refresh.REFUSED_FILES), "file_id", "reason"
    ) == {
        1: "missing columns: noshow",
        2: "repeated column",
        3: "no header",
    }
    schema_df = warehouse.table(full_refresh.RAW_SHAPE)
    assert collect_as_map(schema_df, "column_name", "data_type") == schemas.APPOINTMENTS


def test_headers_may_be_quoted_but_are_not_trimmed(spark):
    quoted = ",".join(f'"{name}"' for name in HEADER.split(","))
    lines_df = make_export_lines_df(
        spark, [quoted + ',"A, ""b""",""'], [HEADER.replace(",Age", ", Age")]
    )
    assert sorted(
        exports.inspect_headers(lines_df).drop("positions", "header").collect()
    ) == [
        (0, 16, "", ',a, "b"', True, 0),
        (1, 14, "age", " age", False, 0),
    ]


def test_reloading_exports_overwrites_raw_table(spark, warehouse):
    for appointment_id in (1, 2):
        full_refresh.load_exports(
            make_export_lines_df(spark, [HEADER, line(appointment_id)]), warehouse
        )
    assert collect_records(warehouse.table(full_refresh.RAW)) == [appointment(2)]


def test_line_numbers_are_sequential_across_file_splits(spark, tmp_path):
    lines = [HEADER, *map(line, range(200)), "", line(200)]
    (tmp_path / "split.csv").write_bytes(("\ufeff" + "\r\n".join(lines)).encode())
    (tmp_path / "whole.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    result_df = exports.read_export_files(session, str(tmp_path)).orderBy(
        "file_id", "line_no"
    )
    assert [tuple(row[1:]) for row in result_df.collect()] == list(
        enumerate(lines, start=1)
    ) * 2


def test_messages_are_validated_strictly(strained):
    record = change(1, 1, "2026-03-01")
    valid_json = payload(record)
    malformed_reason = "not a complete JSON object"
    cases = {
        valid_json: None,
        f" {valid_json}\n": None,
        payload(
            record, Note={"Age": "nested"}, age="other case", Clinic="", Gender=None
        ): None,
        '{"updated_at": "2026-03-01T00:00:00-05:00", "AppointmentID": 1}': None,
        None: malformed_reason,
        "": malformed_reason,
        "null": malformed_reason,
        valid_json[:-1]: malformed_reason,
        valid_json + "x": malformed_reason,
        valid_json + ",{}]} junk": malformed_reason,
        valid_json + ',null],"x":[1': malformed_reason,
        valid_json + f'],"pair":[{valid_json}': malformed_reason,
        f"[{valid_json}]": malformed_reason,
        f"{valid_json},{valid_json}": malformed_reason,
        valid_json.replace('"', "'"): malformed_reason,
        payload(record, Age="40"): "invalid integer or boolean",
        payload(record, Age=""): "invalid integer or boolean",
        payload(record, Age=40.5): "invalid integer or boolean",
        payload(record, Age=[40]): "invalid integer or boolean",
        payload(record, Age=2**31): "invalid integer or boolean",
        payload(record, is_deleted=0): "invalid integer or boolean",
        payload(record, PatientId="NaN"): "invalid PatientId",
        payload(record, PatientId=True): "invalid PatientId",
        payload(record, Clinic=7): "invalid Clinic",
        payload(record, Clinic={}): "invalid Clinic",
        payload(record, ScheduledDay="2026-03-01T00:00:00"): "invalid ScheduledDay",
        payload(record, created_at=1772323200): "invalid created_at",
        payload(record, AppointmentID=None): "missing AppointmentID",
        "{}": "missing AppointmentID",
        payload(record, updated_at=None): "missing updated_at",
    }
    messages_df = make_df(
        strained, (message(*case) for case in enumerate(cases)), schemas.MESSAGES
    )
    assert collect_as_map(parse_messages(messages_df), "payload", "reason") == cases


def feed(spark, *days: int):
    rows = [change(day, day, f"2026-01-{day:02}") for day in days]
    return make_df(spark, rows * 2, schemas.CHANGES)


def test_landed_loads_are_immutable_and_not_reingested(spark, tmp_path):
    zone = RawZone(spark, str(tmp_path))
    assert zone.land(feed(spark, 1, 2)) == [date(2026, 1, 1), date(2026, 1, 2)]
    landed_files = {
        path: path.read_bytes() for path in tmp_path.glob("load_date=*/*.parquet")
    }
    assert zone.land(feed(spark, 2, 2, 3)) == [date(2026, 1, 3)]
    assert all(path.read_bytes() == content for path, content in landed_files.items())
    assert_same_rows(spark.read.parquet(str(tmp_path)), feed(spark, 1, 2, 3))
    assert [load.row_count for load in zone.loads().values()] == [2, 2, 2]


def test_load_of_duplicate_rows_is_written_by_multiple_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1000)
    duplicates_df = materialize(feed(session, *[1] * 2000).repartition(8))
    RawZone(session, str(tmp_path)).land(duplicates_df)
    assert len(list(tmp_path.glob("load_date=2026-01-01/*.parquet"))) > 1


def test_retry_lands_remaining_loads_after_partial_failure(
    spark, tmp_path, monkeypatch
):
    zone = RawZone(spark, str(tmp_path))
    original_move_to = Location.move_to

    def fail_on_second_load(source, target):
        if target.path.endswith("02"):
            raise OSError("stopped")
        original_move_to(source, target)

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(Location, "move_to", fail_on_second_load)
        zone.land(feed(spark, 1, 2))
    assert zone.land(feed(spark, 1, 2)) == [date(2026, 1, 2)]
    assert_same_rows(zone.read(zone.loads()), feed(spark, 1, 2))
