"""Parse the scheduling system's CSV exports, mapping each file to the schema by its own header.

``spark.read.csv`` applies one column order to all files, so a reordered export would load into
the wrong columns. Exports are therefore read as lines (``file_id``, ``line_no``,
``line_text``): Spark's CSV parser splits each line, and the file's header maps the fields to
columns. Large files are processed in parallel across tasks.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnout import schemas
from turnout.functions.parsing import first_validation_error, parse_text
from turnout.operators.frames import alias_columns
from turnout.operators.joins import broadcast_if_small, lookup_join
from turnout.session import materialize, ensure_min_partitions

EXPECTED_NAMES = [name.lower() for name in schemas.EXPORT_NAMES.values()]

# Maps each type to the types it can represent, ordered from narrowest to widest.
_COMPATIBLE_TYPES = {
    "int": ["int"],
    "bigint": ["int", "bigint"],
    "double": ["int", "bigint", "double"],
    "timestamp": ["timestamp"],
    "string": ["int", "bigint", "double", "timestamp", "string"],
}

_CSV_OPTIONS = {"quote": '"', "escape": '"'}
_QUOTED = '(?:"[^"]*+")++'
_FIELD = f'(?:{_QUOTED}|[^",]*+)'
_RECORD = rf"^{_FIELD}(?:,{_FIELD})*+\z"


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV files at a path or glob as numbered lines, with the file path as ``file_id``.

    The line number is the position within the file split plus the line count of earlier splits.
    """
    split_keys = ["file_id", "split_start"]
    lines_df = materialize(
        spark.read.text(path).select(
            *alias_columns(
                file_id=F.col("_metadata.file_path"),
                split_start=F.col("_metadata.file_block_start"),
                place=F.monotonically_increasing_id(),
                line_text=F.col("value"),
            )
        )
    )
    running_total = F.sum("lines").over(
        Window.partitionBy("file_id").orderBy("split_start")
    )
    offsets_df = materialize(
        lines_df.groupBy(*split_keys)
        .agg(*alias_columns(lines=F.count("*"), last_place=F.max("place")))
        .select(*split_keys, (running_total - F.col("last_place")).alias("shift"))
    )
    return lines_df.join(broadcast_if_small(offsets_df), split_keys).select(
        "file_id", (F.col("place") + F.col("shift")).alias("line_no"), "line_text"
    )


def inspect_headers(lines_df: DataFrame) -> DataFrame:
    """Validate headers against the 14 expected names, ignoring case, and return one row per file.

    A file is ``accepted`` if it has each expected name exactly once. ``positions`` then holds
    the 1-based index of each schema column in its ``header``.
    """
    counts_df = lines_df.groupBy("file_id").agg(
        F.count_if(F.col("line_no") > 1).alias("data_lines")
    )
    headers_df = lines_df.filter("line_no = 1 AND line_text != ''").select(
        "file_id", "line_text"
    )
    actual = F.col("names")
    expected = F.lit(EXPECTED_NAMES)

    def format_difference(left: Column, right: Column) -> Column:
        return F.array_join(F.sort_array(F.array_except(left, right)), ",")

    def occurs_once(name: Column) -> Column:
        return F.size(actual) - F.size(F.array_remove(actual, name)) == 1

    return (
        counts_df.join(headers_df, "file_id", "left")
        .withColumn(
            "names", F.coalesce(_parse_header_names(F.lower("line_text")), F.array())
        )
        .select(
            "file_id",
            F.size(actual).alias("header_columns"),
            format_difference(expected, actual).alias("missing_columns"),
            format_difference(actual, expected).alias("unexpected_columns"),
            F.forall(expected, occurs_once).alias("accepted"),
            "data_lines",
            F.transform(expected, lambda name: F.array_position(actual, name)).alias(
                "positions"
            ),
            F.col("line_text").alias("header"),
        )
    )


def _parse_header_names(header: Column) -> Column:
    """Split a header with a regex, since Spark's CSV parser needs the field count in advance."""
    fields = F.regexp_extract_all(
        F.concat(header, F.lit(",")), F.lit(f"({_QUOTED}|[^,]*),"), 1
    )
    return F.transform(
        fields, lambda field: F.regexp_replace(field, '^"|"(")|"$', "$1")
    )


def refused_files(headers_df: DataFrame) -> DataFrame:
    """Return the files that failed header validation, with their rejection reasons."""
    missing = F.col("missing_columns")
    reason = F.when(F.col("header_columns") == 0, "no header")
    reason = reason.when(missing != "", F.concat(F.lit("missing columns: "), missing))
    return headers_df.filter("NOT accepted").select(
        "file_id",
        reason.otherwise("repeated column").alias("reason"),
        "unexpected_columns",
        "data_lines",
    )


def parse_lines(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Parse accepted files' data lines into the 14 typed columns, with a ``reason`` if rejected.

    ``headers_df`` is the materialized result of :func:`inspect_headers`.
    """
    parsed = {
        name: parse_text(F.col(f"{name}_text"), data_type)
        for name, data_type in schemas.APPOINTMENTS.items()
    }
    reason = F.coalesce("damage", _value_rejection_reason()).alias("reason")
    return (
        _split_lines(lines_df, headers_df)
        .withColumns(parsed)
        .select(*lines_df.columns, *parsed, reason)
    )


def check_types(lines_df: DataFrame) -> DataFrame:
    """Compare the inferred and declared type of each schema column in each accepted file.

    ``observed_type`` is the narrowest type compatible with all values in well-formed lines, and
    ``misfit_values`` counts the values that are incompatible with ``expected_type``.
    """
    headers_df = materialize(inspect_headers(lines_df))
    records_df = _split_lines(
        lines_df, headers_df, F.col("line_text") != F.col("header")
    )
    unpivoted_df = records_df.select(
        "file_id",
        "line_no",
        *(F.col(f"{name}_text").alias(name) for name in schemas.APPOINTMENTS),
    ).unpivot(["file_id", "line_no"], None, "column_name", "text")
    inferred_type = F.coalesce(
        *(
            F.when(parse_text(F.col("text"), dtype).isNotNull(), dtype)
            for dtype in _COMPATIBLE_TYPES
        )
    )
    type_counts_df = (
        unpivoted_df.dropna(subset="text")
        .groupBy("file_id", "column_name", inferred_type.alias("narrowest"))
        .agg(*alias_columns(values=F.count("*"), first_line=F.min("line_no")))
    )

    def is_incompatible(dtype: Column | str) -> Column:
        type_map = F.create_map(
            *(F.lit(part) for entry in _COMPATIBLE_TYPES.items() for part in entry)
        )
        return ~F.array_contains(type_map[dtype], F.col("narrowest"))

    expected_fields = (
        alias_columns(column_name=name, expected_type=dtype)
        for name, dtype in schemas.APPOINTMENTS.items()
    )
    non_null_count = F.sum("values")
    is_mismatch = is_incompatible(F.col("expected_type"))
    candidate_types = (
        F.when((non_null_count > 0) & ~F.bool_or(is_incompatible(dtype)), dtype)
        for dtype in _COMPATIBLE_TYPES
    )
    return (
        headers_df.filter("accepted")
        .select("file_id", F.inline(F.array(*map(F.struct, expected_fields))))
        .join(type_counts_df, ["file_id", "column_name"], "left")
        .groupBy("file_id", "column_name", "expected_type")
        .agg(
            *alias_columns(
                observed_type=F.coalesce(*candidate_types),
                filled_values=F.zeroifnull(non_null_count),
                misfit_values=F.sum(F.when(is_mismatch, F.col("values")).otherwise(0)),
                first_misfit_line=F.min(F.when(is_mismatch, F.col("first_line"))),
            )
        )
        .withColumn("compatible", F.col("misfit_values") == 0)
    )


def _split_lines(
    lines_df: DataFrame, headers_df: DataFrame, predicate: Column | str = "true"
) -> DataFrame:
    """Split accepted files' data lines into string columns, setting ``damage`` if malformed."""
    layouts_df = headers_df.filter("accepted").select(
        "file_id", "header", "header_columns", "positions"
    )
    max_columns = layouts_df.agg(F.max("header_columns")).first()[0] or 1
    record = F.from_csv(
        F.when(F.isnull("damage"), F.col("line_text")),
        ", ".join(f"field_{index} string" for index in range(max_columns)),
        _CSV_OPTIONS,
    )
    field_exprs = (
        f"get(fields, int(positions[{index}]) - 1) AS {name}_text"
        for index, name in enumerate(schemas.APPOINTMENTS)
    )
    return (
        lookup_join(
            ensure_min_partitions(lines_df.filter("line_no > 1")),
            layouts_df,
            "file_id",
            "inner",
        )
        .filter(predicate)
        .withColumn("damage", _line_rejection_reason())
        .withColumn("record", record)
        .select(
            *lines_df.columns,
            "damage",
            "positions",
            F.array("record.*").alias("fields"),
        )
        .selectExpr(*lines_df.columns, "damage", *field_exprs)
    )


def _line_rejection_reason() -> Column:
    line = F.col("line_text")
    has_quotes = line.contains('"')
    unquoted = F.when(has_quotes, F.regexp_replace(line, _QUOTED, "")).otherwise(line)
    comma_count = F.octet_length(unquoted) - F.octet_length(
        F.replace(unquoted, F.lit(","))
    )
    return first_validation_error(
        {
            "blank line": line == "",
            "malformed quoting": has_quotes & ~line.rlike(_RECORD),
            "wrong number of fields": comma_count + 1 != F.col("header_columns"),
        }
    )


def _value_rejection_reason() -> Column:
    checks = {"repeated header": F.lower("appointment_id_text") == EXPECTED_NAMES[0]}
    for name, export_name in schemas.EXPORT_NAMES.items():
        checks[f"invalid {export_name}"] = F.expr(
            f"{name} IS NULL AND {name}_text IS NOT NULL"
        )
    return first_validation_error(checks)
