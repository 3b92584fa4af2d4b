"""Load CSV exports and rebuild every model from the raw table."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout import schemas
from turnout.errors import SourceSchemaError
from turnout.marts import layers, names, summaries
from turnout.marts.calendar import DEFAULT_CALENDAR, Calendar
from turnout.marts.relations import define_summaries, define_views
from turnout.operators.frames import fill_categories, alias_columns, union_by_name
from turnout.plans.maintenance import drop_history
from turnout.profiling.columns import table_shape
from turnout.quality.schema_tests import run_tests
from turnout.session import materialize
from turnout.sources import exports
from turnout.sources.warehouse import Release, Warehouse

RAW = "appointments_raw"
RAW_SHAPE = "raw_table_shape"
REJECTED_LINES = "rejected_lines"
REFUSED_FILES = "refused_files"

log = logging.getLogger(__name__)


def preview_load(lines: DataFrame) -> DataFrame:
    """Count the lines that would be loaded or dropped per export, without publishing anything."""
    headers = materialize(exports.inspect_headers(lines))
    loadable_count = F.count_if(F.isnull("reason")).alias("loadable_lines")
    counts_by_file = (
        exports.parse_lines(lines, headers).groupBy("file_id").agg(loadable_count)
    )
    files = headers.select("file_id", "accepted", "data_lines")
    return fill_categories(counts_by_file, files, ["loadable_lines"]).selectExpr(
        "*", "data_lines - loadable_lines AS lost_lines"
    )


def load_exports(
    lines: DataFrame, warehouse: Warehouse, strict: bool = False
) -> DataFrame:
    """Overwrite the raw table with the valid records from CSV exports, and return it.

    Also publishes the rejected lines and files with their rejection reasons, and the new table's
    shape. A ``strict`` load fails without publishing if any file is rejected or the input is empty,
    so that an upstream change cannot empty the table.
    """
    headers = materialize(exports.inspect_headers(lines))
    if strict:
        _require_loadable(headers)
    valid_df, quarantine_tables = split_valid_and_rejected(lines, headers)
    with warehouse.release() as release:
        release.replace_all(
            {RAW: valid_df.select(*schemas.APPOINTMENTS), **quarantine_tables}
        )
        release.replace(RAW_SHAPE, table_shape(release.table(RAW)))
    return release.table(RAW)


def split_valid_and_rejected(
    lines: DataFrame, headers: DataFrame
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return the valid CSV records and the quarantine tables of rejected lines and files."""
    is_rejected = F.isnotnull("reason")
    # Parse once for both outputs; only rejected lines need to retain their raw text.
    records = materialize(
        exports.parse_lines(lines, headers).withColumn(
            "line_text", F.when(is_rejected, F.col("line_text"))
        )
    )
    quarantine_tables = {
        REJECTED_LINES: records.filter(is_rejected).select(*lines.columns, "reason"),
        REFUSED_FILES: exports.refused_files(headers),
    }
    return records.filter(~is_rejected), quarantine_tables


def _require_loadable(headers: DataFrame) -> None:
    if headers.isEmpty():
        raise SourceSchemaError("the exports hold no lines")
    first_rejection = F.min(F.struct("file_id", "reason"))
    rejected_count, example = (
        exports.refused_files(headers).agg(F.count("*"), first_rejection).first()
    )
    if rejected_count:
        raise SourceSchemaError(
            f"{rejected_count} of the exports cannot be loaded, first {example.file_id} ({example.reason})"
        )


def rebuild_marts(
    raw: DataFrame, warehouse: Warehouse, calendar: Calendar = DEFAULT_CALENDAR
) -> dict[str, DataFrame]:
    """Register the two temp views, overwrite the five tables, and return all seven relations."""
    views = define_views(raw)
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    with warehouse.release() as release:
        replace_marts(
            release, layers.build_clean_mart(views[names.FLAGGED], calendar), calendar
        )
    return {**views, **{name: release.table(name) for name in names.TABLES}}


def replace_marts(release: Release, mart: DataFrame, calendar: Calendar) -> None:
    """Overwrite the five tables and drop the now-stale versions stored for incremental merges."""
    drop_history(release, calendar)
    release.replace(names.MART, mart, names.MART_PARTITIONS)
    spine = {names.DATE_SPINE: calendar.spine(release.spark)}
    release.replace_all(define_summaries(release.table(names.MART)) | spine)


def describe_relations(relations: dict[str, DataFrame]) -> DataFrame:
    """Return each relation's row and column counts, with appointment and no-show control totals."""

    def describe(name: str, df: DataFrame) -> DataFrame:
        control_totals = {}
        if name in names.SUMMARIES:
            control_totals["appointments"] = F.zeroifnull(F.sum("total_appointments"))
            control_totals["no_shows"] = F.zeroifnull(F.sum("no_show_count"))
        elif name != names.DATE_SPINE:
            control_totals = {
                "appointments": F.count("*"),
                "no_shows": F.count_if("no_show"),
            }
        kind = "view" if name in names.VIEWS else "table"
        shape = {"row_count": F.count("*"), "column_count": len(df.columns)}
        return df.agg(
            *alias_columns(relation=name, kind=kind, **shape, **control_totals)
        )

    return union_by_name(describe(name, df) for name, df in relations.items())


def run_export_pipeline(
    lines: DataFrame,
    warehouse: Warehouse,
    strict: bool = False,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Load, build and test, then return the lead-time report. Test failures only log warnings."""
    relations = rebuild_marts(
        load_exports(lines, warehouse, strict), warehouse, calendar
    )
    with warehouse.release() as release:
        test_results = run_tests(release, relations)
    for result in test_results.filter("NOT passed").collect():
        log.warning(
            "%s.%s fails %s %d times",
            result.relation,
            result.column_name,
            result.test,
            result.failures,
        )
    return summaries.sort_lead_time_report(relations[names.LEAD_TIME_REPORT])
