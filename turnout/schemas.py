"""Schema definitions and validation for all data sources."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.errors import SourceSchemaError

# The 14 source columns: stored name, name in the scheduling system's exports, and type.
_SOURCE_COLUMNS = (
    ("appointment_id", "AppointmentID", "bigint"),
    ("patient_id", "PatientId", "double"),
    ("gender", "Gender", "string"),
    ("scheduled_day", "ScheduledDay", "timestamp"),
    ("appointment_day", "AppointmentDay", "timestamp"),
    ("age", "Age", "int"),
    ("clinic", "Clinic", "string"),
    ("low_income", "LowIncome", "int"),
    ("hypertension", "Hypertension", "int"),
    ("diabetes", "Diabetes", "int"),
    ("substance_use_disorder", "SubstanceUseDisorder", "int"),
    ("disability", "Disability", "int"),
    ("sms_reminder", "SMSReminder", "int"),
    ("no_show", "NoShow", "string"),
)

EXPORT_NAMES = {name: export_name for name, export_name, _ in _SOURCE_COLUMNS}

# Binary condition flags. Disability is excluded because it is a severity from 0 to 4.
FLAGS = ("low_income", "hypertension", "diabetes", "substance_use_disorder")
CONDITIONS = (*FLAGS, "disability")

APPOINTMENTS = {name: data_type for name, _, data_type in _SOURCE_COLUMNS}
CHANGE_STAMPS = {
    "created_at": "timestamp",
    "updated_at": "timestamp",
    "is_deleted": "boolean",
}
CHANGES = {"change_id": "bigint", **APPOINTMENTS, **CHANGE_STAMPS, "load_date": "date"}
MESSAGES = {
    "message_id": "bigint",
    "published_at": "timestamp",
    "event_type": "string",
    "payload": "string",
}
EXPORT_LINES = {"file_id": "bigint", "line_no": "bigint", "line_text": "string"}
REGISTRY = {
    "record_id": "bigint",
    "patient_no": "string",
    "updated_at": "timestamp",
    "gender": "string",
    **dict.fromkeys(CONDITIONS, "int"),
}
CAPACITY = {
    "session_id": "bigint",
    "clinic": "string",
    "session_date": "date",
    "slots": "int",
    "reported_at": "timestamp",
}
SITES = {"clinic": "string", "district": "string", "opened_on": "date"}

# Maps each target type to the source types that can be upcast to it without loss.
_SAFE_UPCAST_SOURCES = {
    "int": ("tinyint", "smallint"),
    "bigint": ("tinyint", "smallint", "int"),
    "double": ("tinyint", "smallint", "int", "float"),
    "timestamp": ("date", "timestamp_ntz"),
}


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


def require_columns(df: DataFrame, expected: Iterable[str], source: str) -> None:
    """Fail fast with a ``SourceSchemaError`` that lists any missing columns."""
    expected, actual = list(expected), df.columns
    missing = [name for name in expected if name not in actual]
    if missing:
        unexpected = [name for name in actual if name not in expected]
        hint = (
            f"; its unrecognised columns are {', '.join(unexpected)}"
            if unexpected
            else ""
        )
        raise SourceSchemaError(f"{source} lacks {', '.join(missing)}{hint}")


def conform_to_schema(
    df: DataFrame, schema: Mapping[str, str], source: str
) -> DataFrame:
    """Select the schema's columns in order and cast them to the declared types.

    Raises ``SourceSchemaError`` listing any columns that are missing or would lose data in the
    cast. Only casts from bigint to int or double require scanning the data.
    """
    if df.dtypes == list(schema.items()):
        return df
    require_columns(df, schema, source)
    actual = dict(df.dtypes)
    casts = {
        name: (actual[name], dtype)
        for name, dtype in schema.items()
        if actual[name] != dtype
    }
    lossy_casts = [
        f"{name} from {source_type} to {target_type}"
        for name, (source_type, target_type) in casts.items()
        if not _is_lossless_cast(df, name, source_type, target_type)
    ]
    if lossy_casts:
        raise SourceSchemaError(
            f"{source} would lose data by converting {', '.join(lossy_casts)}"
        )
    return df.select(
        *(_cast_column(name, actual[name], dtype) for name, dtype in schema.items())
    )


def _is_lossless_cast(
    df: DataFrame, name: str, source_type: str, target_type: str
) -> bool:
    if source_type == "bigint" and target_type in ("int", "double"):
        round_tripped = F.col(name).try_cast(target_type).try_cast(source_type)
        return df.filter(~round_tripped.eqNullSafe(F.col(name))).isEmpty()
    return source_type == "void" or source_type in _SAFE_UPCAST_SOURCES.get(
        target_type, ()
    )


def _cast_column(name: str, source_type: str, target_type: str) -> Column:
    if target_type == "timestamp" and source_type in _SAFE_UPCAST_SOURCES[target_type]:
        # A plain cast would interpret timezone-naive values in the session time zone, not UTC.
        return F.expr(f"timestamp(concat(CAST({name} AS TIMESTAMP_NTZ), 'Z'))").alias(
            name
        )
    return F.col(name).cast(target_type)
