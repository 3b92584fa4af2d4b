"""Build the warehouse from all four sources: extract, CSV exports, change feed and message bus."""

from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout import schemas
from turnout.errors import ReconciliationError
from turnout.functions import extract
from turnout.marts import layers, names
from turnout.marts.calendar import DEFAULT_CALENDAR, Calendar
from turnout.operators.frames import (
    fill_categories,
    create_local_frame,
    alias_columns,
    union_by_name,
)
from turnout.operators.latest import latest_per_key
from turnout.plans.full_refresh import replace_marts, split_valid_and_rejected
from turnout.session import run_concurrently, materialize, ensure_min_partitions
from turnout.sources import exports
from turnout.sources.messages import INVALID_MESSAGES, parse_messages
from turnout.sources.warehouse import Warehouse

ROW_DISPOSITIONS = (
    "rejected",
    "superseded",
    "cancelled",
    "unclean",
    "outside_calendar",
    "kept",
)

# Rows with an updated_at take precedence over rows without. Ties go to the source listed later.
_PRECEDENCE_COLUMNS = ("updated_at", "source_rank", "sequence", "file_id", "line_no")


class Sources(NamedTuple):
    """The raw extract, CSV export lines, change feed and bus messages."""

    extract: DataFrame
    export: DataFrame
    feed: DataFrame
    bus: DataFrame


def build_from_all_sources(
    sources: Sources, warehouse: Warehouse, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Rebuild the five tables from the latest row for each appointment across all sources.

    Rejected lines and invalid messages are published to quarantine tables. Returns row counts by
    source and disposition (see ``ROW_DISPOSITIONS``). Nothing is published unless the ``kept``
    count matches the mart's row count.
    """
    bus = schemas.conform_to_schema(sources.bus, schemas.MESSAGES, "the message bus")
    (export_records, quarantine_tables), messages = run_concurrently(
        warehouse.spark,
        lambda: split_valid_and_rejected(
            sources.export, materialize(exports.inspect_headers(sources.export))
        ),
        lambda: materialize(_parse_bus_messages(bus)),
    )
    quarantine_tables[INVALID_MESSAGES] = messages.dropna(subset="reason").select(
        *bus.columns, "reason"
    )
    valid_sources = Sources(
        schemas.conform_to_schema(sources.extract, schemas.APPOINTMENTS, "the extract"),
        export_records,
        schemas.conform_to_schema(sources.feed, schemas.CHANGES, "the change feed"),
        messages.filter("reason IS NULL"),
    )
    current_df = materialize(
        _select_current_rows(valid_sources).withColumn(
            "fate", _row_disposition(calendar)
        )
    )
    with warehouse.release() as release:
        reconciliation, *_ = run_concurrently(
            warehouse.spark,
            lambda: materialize(
                _reconcile_row_counts(sources, valid_sources, current_df)
            ),
            lambda: release.replace_all(quarantine_tables),
            lambda: replace_marts(
                release,
                layers.raw_to_mart(current_df.filter("fate != 'cancelled'"), calendar),
                calendar,
            ),
        )
        expected_count = (
            reconciliation.filter("fate = 'kept'").agg(F.sum("row_count")).first()[0]
        )
        if expected_count != (actual_count := release.table(names.MART).count()):
            raise ReconciliationError(
                f"expected {expected_count} mart rows, found {actual_count}"
            )
    return reconciliation


def _parse_bus_messages(bus: DataFrame) -> DataFrame:
    """Parse bus messages, retaining the payload only for invalid ones."""
    payload = F.when(F.isnotnull("reason"), F.col("payload"))
    return parse_messages(ensure_min_partitions(bus)).withColumn("payload", payload)


def _select_current_rows(valid_sources: Sources) -> DataFrame:
    cdc_columns = ("updated_at", "is_deleted")
    extra_columns = {
        "extract": (),
        "export": ("file_id", "line_no"),
        "feed": (*cdc_columns, F.col("change_id").alias("sequence")),
        "bus": (*cdc_columns, F.col("message_id").alias("sequence")),
    }
    candidates = union_by_name(
        df.select(
            *schemas.APPOINTMENTS,
            *extra_columns[name],
            *alias_columns(source=name, source_rank=rank),
        )
        for rank, (name, df) in enumerate(valid_sources._asdict().items())
    )
    return latest_per_key(candidates, ["appointment_id"], _PRECEDENCE_COLUMNS).drop(
        *_PRECEDENCE_COLUMNS
    )


def _row_disposition(calendar: Calendar) -> Column:
    is_clean = (F.col("age") >= 0) & ~extract.is_dated_before_booking()
    return (
        F.when(F.col("is_deleted"), "cancelled")
        .when(~is_clean.eqNullSafe(True), "unclean")
        .when(~calendar.covers("appointment_day"), "outside_calendar")
        .otherwise("kept")
    )


def _reconcile_row_counts(
    raw_sources: Sources, valid_sources: Sources, current_df: DataFrame
) -> DataFrame:
    """Count rows by source and disposition: rejected = raw - valid, superseded = valid - current."""

    def to_signed_counts(counts: DataFrame, disposition: str, sign: int) -> DataFrame:
        return counts.select(
            "source",
            *alias_columns(fate=disposition, row_count=sign * F.col("row_count")),
        )

    def count_by_source(sources: Sources) -> DataFrame:
        return union_by_name(
            df.agg(*alias_columns(source=name, row_count=F.count("*")))
            for name, df in sources._asdict().items()
        )

    no_show_count = F.count_if((F.col("fate") == "kept") & F.col("no_show"))
    current_counts = (
        layers.stage(current_df, keep=["source", "fate"])
        .groupBy("source", "fate")
        .agg(*alias_columns(row_count=F.count("*"), no_shows=no_show_count))
    )
    signed_counts = union_by_name(
        [
            to_signed_counts(
                count_by_source(
                    raw_sources._replace(
                        export=raw_sources.export.filter("line_no > 1")
                    )
                ),
                "rejected",
                1,
            ),
            to_signed_counts(count_by_source(valid_sources), "rejected", -1),
            to_signed_counts(count_by_source(valid_sources), "superseded", 1),
            to_signed_counts(current_counts, "superseded", -1),
            current_counts,
        ]
    )
    count_columns = ["row_count", "no_shows"]
    totals = signed_counts.groupBy("source", "fate").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
    pairs = product(Sources._fields, ROW_DISPOSITIONS)
    categories = create_local_frame(
        current_df.sparkSession, pairs, "source string, fate string"
    )
    return fill_categories(totals, categories, count_columns)
