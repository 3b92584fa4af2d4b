"""Strict parsing of strings into typed values.

Spark's casts are too lenient for ingestion: they trim whitespace, accept ``NaN`` and ``1d``, and
read naive timestamps in the session time zone. Each conversion here validates the format first.
"""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"^[+-]?\d+\z"
_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
# An ISO 8601 calendar date and time, with or without separators. Week dates are not supported.
_ISO_TIMESTAMP = r"^(\d{4})(-?)(\d\d)\2(\d\d)T(\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?(Z|[+-]\d\d(?::?\d\d)?)\z"

_TYPE_PATTERNS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "double": _DECIMAL,
    "timestamp": _ISO_TIMESTAMP,
}


def parse_text(text: Column, data_type: str) -> Column:
    """Parse the text as ``data_type``, returning null if it is invalid."""
    if data_type == "string":
        return text
    parsed = text.try_cast(data_type)
    if data_type == "timestamp":
        normalized = F.regexp_replace(text, _ISO_TIMESTAMP, "$1-$3-$4T$5:$6:$7.$8$9")
        with_seconds = F.replace(normalized, F.lit(":."), F.lit(":00"))
        parsed = F.coalesce(parsed, with_seconds.try_cast(data_type))
    return F.when(text.rlike(_TYPE_PATTERNS[data_type]), parsed)


def first_validation_error(error_conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first error condition that a row matches, or null.

    Using an array function also forces a codegen boundary. A ``when`` chain would be fused with
    the preceding conversions into a single method too large for the JVM to compile.
    """
    errors = F.array(
        *(F.when(condition, name) for name, condition in error_conditions.items())
    )
    return F.when(reduce(or_, error_conditions.values()), F.array_compact(errors)[0])
