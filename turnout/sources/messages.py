"""Parse message bus events, each with a JSON payload holding an appointment's full state."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout import schemas
from turnout.functions.parsing import first_validation_error, parse_text
from turnout.session import built_once

INVALID_MESSAGES = "invalid_messages"

PAYLOAD_COLUMNS = {**schemas.APPOINTMENTS, **schemas.CHANGE_STAMPS}
REQUIRED_COLUMNS = ("appointment_id", "updated_at")

_FIELDS = {name: schemas.EXPORT_NAMES.get(name, name) for name in PAYLOAD_COLUMNS}

# Spark's JSON parser is strict about integers and booleans, but accepts numbers as strings, "NaN"
# as a number and timezone-naive timestamps. Parse those into intermediate types for validation.
_PARSE_TYPES = {"string": "variant", "double": "variant", "timestamp": "string"}
_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}

# The name is random so that a payload cannot escape or spoof its JSON wrapper.
_SENTINEL_FIELD = f"seal_{uuid.uuid4().hex}"


def parse_messages(messages_df: DataFrame) -> DataFrame:
    """Add the 17 typed payload columns and a rejection ``reason`` (null for valid messages)."""
    fields = {
        _FIELDS[name]: _PARSE_TYPES.get(dtype, dtype)
        for name, dtype in PAYLOAD_COLUMNS.items()
    }
    # Spark stops after the first JSON value and ignores trailing text. Wrap the payload in a
    # two-element array, and treat it as complete only if the second element is the sentinel.
    wrapped = F.from_json(
        F.concat(
            F.lit(f'{{"{_SENTINEL_FIELD}":['),
            "payload",
            F.lit(f',{{"{_SENTINEL_FIELD}":true}}]}}'),
        ),
        f"{_SENTINEL_FIELD} array<struct<{schemas.to_ddl(fields)}, {_SENTINEL_FIELD} boolean>>, unparsed string",
        _OPTIONS,
    )
    array_path = f"_wrapped.{_SENTINEL_FIELD}"
    return (
        messages_df.withColumn("_wrapped", wrapped)
        .selectExpr(
            *messages_df.columns,
            f"if(get({array_path}, 1).{_SENTINEL_FIELD}, {array_path}[0], NULL) AS _object",
            "_wrapped.unparsed IS NOT NULL AS _mistyped",
        )
        .withColumns({name: _cast_payload_field(name) for name in PAYLOAD_COLUMNS})
        .select(*messages_df.columns, *PAYLOAD_COLUMNS, _rejection_reason())
    )


@built_once
def _cast_payload_field(name: str) -> Column:
    """Cast a payload field to its declared type, returning null for invalid values."""
    data_type = PAYLOAD_COLUMNS[name]
    value = F.col(f"_object.{_FIELDS[name]}")
    if data_type == "timestamp":
        return parse_text(value, data_type)
    if data_type == "string":
        return F.when(F.schema_of_variant(value) == "STRING", value.cast(data_type))
    if data_type == "double":
        is_castable_non_numeric = F.schema_of_variant(value).isin("STRING", "BOOLEAN")
        return F.when(~is_castable_non_numeric, value.try_cast(data_type))
    return value


@built_once
def _rejection_reason() -> Column:
    checks = {
        "not a complete JSON object": F.isnull("_object"),
        "invalid integer or boolean": F.col("_mistyped"),
    }
    for name, data_type in PAYLOAD_COLUMNS.items():
        if data_type in _PARSE_TYPES:
            is_present = f"string(_object.{_FIELDS[name]}) IS NOT NULL"
            checks[f"invalid {_FIELDS[name]}"] = F.expr(
                f"{name} IS NULL AND {is_present}"
            )
    checks |= {f"missing {_FIELDS[name]}": F.isnull(name) for name in REQUIRED_COLUMNS}
    return first_validation_error(checks).alias("reason")
