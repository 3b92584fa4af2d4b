"""Test data builders. All patients, clinics and malformed records are synthetic."""

import csv
import io
import json
import random
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from turnout import schemas

TABLES = {
    "appointments_raw": schemas.APPOINTMENTS,
    "appointment_changes": schemas.CHANGES,
    "appointment_messages": schemas.MESSAGES,
    "extract_lines": schemas.EXPORT_LINES,
    "patient_registry": schemas.REGISTRY,
    "clinic_capacity": schemas.CAPACITY,
    "clinic_sites": schemas.SITES,
}
HEADER = ",".join(schemas.EXPORT_NAMES.values())

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def appointment(appointment_id: int, **values) -> dict:
    """Build a valid, attended appointment booked ten days ahead, with optional field overrides."""
    return {
        "appointment_id": appointment_id,
        "patient_id": 100.0,
        "gender": "F",
        "scheduled_day": at("2024-05-31"),
        "appointment_day": at("2024-06-10"),
        "age": 40,
        "clinic": "North",
        **dict.fromkeys(schemas.CONDITIONS, 0),
        "sms_reminder": 0,
        "no_show": "No",
        **values,
    }


def change(change_id: int, appointment_id: int, updated: str, **values) -> dict:
    """Build an appointment change record whose load date defaults to its update date."""
    metadata = {
        "created_at": at("2026-01-01"),
        "updated_at": at(updated),
        "is_deleted": False,
    }
    defaults = {"change_id": change_id, **metadata, "load_date": at(updated).date()}
    return appointment(appointment_id, **{**defaults, **values})


def line(appointment_id: int = 1, clinic: str = "North", age: str = "40") -> str:
    """Format the default appointment as a CSV export line, inserting the arguments verbatim."""
    timestamps = "2024-05-30T19:00:00-05:00,2024-06-10T00:00:00Z"
    return f"{appointment_id},1E2,F,{timestamps},{age},{clinic},0,0,0,0,0,0,No"


def payload(change_record: Mapping, **overrides) -> str:
    """Serialize a change record as a message bus payload, with optional JSON field overrides."""
    columns = (*schemas.APPOINTMENTS, *schemas.CHANGE_STAMPS)
    body = {
        schemas.EXPORT_NAMES.get(name, name): change_record[name] for name in columns
    }
    return json.dumps({**body, **overrides}, default=datetime.isoformat)


def message(
    message_id: int, body: str | None, published: str = "2026-03-01", **values
) -> dict:
    """Build a message bus record with the given payload."""
    envelope = {
        "message_id": message_id,
        "published_at": at(published),
        "event_type": "update",
    }
    return {**envelope, "payload": body, **values}


def _to_arrow_table(rows: Iterable[Mapping], columns: Mapping[str, str]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(
    spark: SparkSession,
    rows: Iterable[Mapping],
    columns: Mapping[str, str] = schemas.APPOINTMENTS,
) -> DataFrame:
    """Create a DataFrame from rows using the given column names and types."""
    return spark.createDataFrame(_to_arrow_table(rows, columns))


def write_table(
    path: Path, rows: Iterable[Mapping], columns: Mapping[str, str]
) -> None:
    """Write rows to a single Parquet file."""
    pq.write_table(_to_arrow_table(rows, columns), path)


def write_data_dir(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all source tables to a directory and return its path. Omitted tables are empty."""
    for name, columns in TABLES.items():
        write_table(data_dir / f"{name}.parquet", tables.get(name, ()), columns)
    return str(data_dir)


class _EdgeCaseGenerator:
    """Generates rows with boundary values, nulls, duplicates and a hot key in a third of rows."""

    PATIENTS = (12.5, 125.0, 12345678.5, -4.25, 0.00005, 1e19, float("nan"), None)
    # NFC and NFD forms of one name, and two names whose code point and UTF-16 sort orders differ.
    UNICODE_NAMES = ("Café", "Cafe\u0301", "\U0001f600", "\uffee")
    CLINICS = ("South", "South ", "south", "", 'A, "B"', *UNICODE_NAMES, None)
    FAR_VISITS = (
        "2014-12-31 23:59:59",
        "2015-01-01",
        "2030-01-01 23:59:59",
        "2030-01-02",
    )
    LEAD_DAYS = (0, 0, 1, 3, 7, 14, 30, 60, 90, 180, -5)
    # 432 and 1296 seconds are exactly 0.005 and 0.015 of a day.
    LEAD_SECONDS = (0, 0, 1, -1, 432, -432, 1296, -43200)

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def mostly(self, default, *alternatives, chance: float = 0.1):
        return (
            self.random.choice(alternatives)
            if self.random.random() < chance
            else default
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        duplicates = self.random.choices(rows, k=len(rows) // 20) + rows[:1] * (
            len(rows) // 10
        )
        return self.random.sample(rows + duplicates, len(rows) + len(duplicates))

    def conditions(self) -> dict:
        flags = {
            flag: self.mostly(0, 1, 1, 1, 2, None, chance=0.2) for flag in schemas.FLAGS
        }
        return {
            **flags,
            "disability": self.mostly(0, 1, 2, 2, 4, 9, -1, None, chance=0.2),
        }

    def moment(self) -> datetime:
        day = at("2024-10-01") + timedelta(days=self.random.randrange(400))
        return day + timedelta(hours=self.mostly(0, 1, 12, 23, chance=0.3))

    def appointment(self, appointment_id: int, complete: bool = False) -> dict:
        choice = self.random.choice
        visit_at = self.mostly(self.moment(), *map(at, self.FAR_VISITS), chance=0.02)
        lead_days = self.mostly(
            choice(self.LEAD_DAYS), self.random.randrange(200), chance=0.3
        )
        scheduled_at = visit_at - timedelta(
            days=lead_days, seconds=choice(self.LEAD_SECONDS)
        )
        patient_id = self.mostly(float(self.random.randrange(1, 400)), 7.0, chance=0.35)
        row = {
            "appointment_id": appointment_id,
            "patient_id": patient_id,
            "gender": self.mostly(choice("FM"), "f", "", None),
            "scheduled_day": self.mostly(
                scheduled_at, None, at("1969-12-31 12:00"), chance=0.02
            ),
            "appointment_day": self.mostly(
                visit_at, None, at("9999-12-30"), chance=0.02
            ),
            "age": self.mostly(
                40, -9, -1, 0, 0, 17, 100, 101, 111, 131, None, chance=0.3
            ),
            "clinic": choice(("North", "North", "East", "West")),
            **self.conditions(),
            "sms_reminder": choice((0, 1)),
            "no_show": choice(("No", "No", "Yes")),
        }
        if not complete:
            row["patient_id"] = self.mostly(patient_id, *self.PATIENTS)
            row["clinic"] = self.mostly(row["clinic"], *self.CLINICS, chance=0.3)
            row["clinic"] = self.mostly(
                row["clinic"], f"Van {appointment_id % 25}", chance=0.04
            )
            row["sms_reminder"] = self.mostly(row["sms_reminder"], 2, -1, None)
            row["no_show"] = self.mostly(
                row["no_show"], "yes", "NO", "No ", "Unknown", None
            )
        return row

    def change(self, change_id: int) -> dict:
        day_offset = self.mostly(self.random.randrange(62), 13, chance=0.3)
        loaded_at = at("2026-01-01") + timedelta(
            days=day_offset + 3 * (day_offset in (17, 18, 19))
        )
        updated_at = loaded_at + timedelta(
            hours=self.mostly(20, 0, 8, -4, -100, chance=0.4)
        )
        appointment_id = self.mostly(
            self.random.randrange(1100, 1400), 1100, chance=0.3
        )
        return {
            "change_id": change_id,
            **self.appointment(appointment_id, complete=day_offset < 40),
            "created_at": self.mostly(at("2025-12-01"), updated_at, chance=0.3),
            "updated_at": updated_at,
            "is_deleted": self.mostly(False, True),
            "load_date": loaded_at.date(),
        }

    def message(self, message_id: int) -> dict:
        record = self.change(message_id)
        tz = timezone(timedelta(hours=self.mostly(0, -5, 9)))
        record["updated_at"] = record["updated_at"].astimezone(tz)
        if record["patient_id"] != record["patient_id"]:
            record["patient_id"] = "NaN"
        invalid_fields = (
            {"Age": "old"},
            {"Gender": 1},
            {"updated_at": None},
            {"is_deleted": None},
        )
        body = payload(record, **self.mostly({}, {"Note": "x" * 500}, *invalid_fields))
        return {
            "message_id": message_id,
            "published_at": at("2026-03-01")
            + timedelta(minutes=5 * self.random.randrange(40)),
            "event_type": self.mostly(
                "update", "create", "cancel", "UPDATE", None, chance=0.5
            ),
            "payload": self.mostly(body, body[:-9], body + "}", f"[{body}]", "", None),
        }

    def export(self, file_id: int, header: list[str], num_rows: int) -> list[dict]:
        column_map = {
            export.lower(): name for name, export in schemas.EXPORT_NAMES.items()
        }
        lines = [",".join(header)]
        for index in range(num_rows):
            row, buffer = self.appointment(file_id * 1000 + index), io.StringIO()
            values = [row.get(column_map.get(name.lower()), "extra") for name in header]
            csv.writer(buffer, lineterminator="").writerow(
                value.isoformat() if isinstance(value, datetime) else value
                for value in values
            )
            line = buffer.getvalue()
            bad_lines = (
                "",
                lines[0],
                lines[-1],
                line + ",",
                line[:30],
                line.replace(",40,", ",x,"),
            )
            lines.append(self.mostly(line, *bad_lines))
        return [
            {"file_id": file_id, "line_no": line_no, "line_text": line}
            for line_no, line in enumerate(lines, start=1)
        ]

    def registration(self, record_id: int) -> dict:
        patient_no = self.mostly(str(self.random.randrange(1, 300)), "7", chance=0.35)
        return {
            "record_id": record_id,
            "patient_no": self.mostly(patient_no, "007", "7 ", "125", None),
            "updated_at": self.moment() - timedelta(days=30),
            "gender": self.mostly("F", "M", None),
            **self.mostly(
                dict.fromkeys(schemas.CONDITIONS, 0), self.conditions(), chance=0.5
            ),
        }

    def session_report(self, hour_offset: int) -> dict:
        return {
            "session_id": self.mostly(self.random.randrange(100), 1, chance=0.3),
            "clinic": self.mostly("North", "Nowhere", *self.CLINICS, chance=0.6),
            "session_date": self.mostly(self.moment().date(), None),
            "slots": self.mostly(12, 0, 0, -1, None, chance=0.4),
            "reported_at": at("2024-01-01") + timedelta(hours=hour_offset),
        }


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate small versions of all seven source tables, covering the edge cases each allows."""
    gen = _EdgeCaseGenerator(seed)
    header = list(schemas.EXPORT_NAMES.values())
    return {
        "appointments_raw": gen.with_copies([gen.appointment(n) for n in range(1200)]),
        "appointment_changes": gen.with_copies([gen.change(n) for n in range(600)]),
        "appointment_messages": gen.with_copies([gen.message(n) for n in range(400)]),
        "extract_lines": [
            *gen.export(1, header, 200),
            *gen.export(2, ["Room", *(name.lower() for name in reversed(header))], 60),
            *gen.export(3, [*header[:-1], "Missed"], 5),
            *gen.export(4, [*header, "AGE"], 5),
            *gen.export(5, header, 5)[1:],
            *gen.export(6, header, 0),
        ],
        "patient_registry": gen.with_copies([gen.registration(n) for n in range(900)]),
        "clinic_capacity": gen.with_copies([gen.session_report(n) for n in range(250)]),
        "clinic_sites": [
            {"clinic": "North", "district": "Hills", "opened_on": date(2010, 1, 1)},
            {"clinic": "South", "district": None, "opened_on": None},
            {"clinic": "Closed", "district": "Coast", "opened_on": None},
        ],
    }
