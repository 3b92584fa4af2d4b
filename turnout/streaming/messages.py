"""Micro-batch handlers for the message bus, which may deliver late and duplicate messages.

Allowed lateness is unbounded, so no watermark can expire the ids already seen. They are stored in a
table instead of Spark's state store, where they would grow on the executors without limit.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.marts import names
from turnout.operators.frames import alias_columns
from turnout.operators.latest import deduplicate_by_key
from turnout.plans import maintenance
from turnout.session import run_concurrently, materialize, ensure_min_partitions
from turnout.sources.messages import INVALID_MESSAGES, PAYLOAD_COLUMNS, parse_messages
from turnout.sources.warehouse import Release, Warehouse
from turnout.streaming.windows import WINDOW_COUNTS, WINDOW_KEY, count_per_window

ARCHIVE = "message_archive"
RAW_MESSAGES = "raw_messages"
ARCHIVED_IDS = "archived_ids"
COUNTED_IDS = "counted_ids"

# Message ids are sequence numbers. Seen ids are partitioned into blocks of consecutive values.
ID_BLOCK_BITS = 24


def _id_block() -> Column:
    return F.shiftright("message_id", ID_BLOCK_BITS).alias("id_block")


def deduplicate_messages(
    release: Release, seen_ids_table: str, deliveries: DataFrame
) -> DataFrame:
    """Deduplicate messages by id and drop those already recorded in ``seen_ids_table``.

    Only the ``id_block`` partitions present in the batch are read, however wide its id range is.
    """
    deduplicated_df = deduplicate_by_key(deliveries, "message_id")
    if seen_ids_table not in release:
        return deduplicated_df
    id_blocks = [
        row.id_block for row in deliveries.select(_id_block()).distinct().collect()
    ]
    seen_ids = release.table(seen_ids_table).filter(F.col("id_block").isin(id_blocks))
    return deduplicated_df.join(seen_ids, "message_id", "left_anti")


def _record_seen_ids(
    release: Release, seen_ids_table: str, messages: DataFrame
) -> None:
    release.append(
        seen_ids_table,
        messages.select("message_id", _id_block()),
        partitions=["id_block"],
    )


def ingest(warehouse: Warehouse, deliveries: DataFrame) -> None:
    """Archive new messages unchanged, and route each to the typed raw table or the invalid table."""
    with warehouse.release() as release:
        parsed_df = materialize(
            parse_messages(deduplicate_messages(release, ARCHIVED_IDS, deliveries))
        )
        if ARCHIVE in release and parsed_df.isEmpty():
            return
        valid_df = parsed_df.filter("reason IS NULL").select(
            "message_id", "event_type", *PAYLOAD_COLUMNS
        )
        invalid_df = parsed_df.filter("reason IS NOT NULL").select(
            *deliveries.columns, "reason"
        )
        run_concurrently(
            warehouse.spark,
            lambda: release.append(ARCHIVE, parsed_df.select(*deliveries.columns)),
            lambda: release.append(RAW_MESSAGES, valid_df),
            lambda: release.append(INVALID_MESSAGES, invalid_df),
            lambda: _record_seen_ids(release, ARCHIVED_IDS, parsed_df),
        )


def count_windows(warehouse: Warehouse, deliveries: DataFrame) -> None:
    """Add new messages to the counts per window and event type, however late they arrive."""
    with warehouse.release() as release:
        messages = materialize(
            deduplicate_messages(release, COUNTED_IDS, deliveries.drop("payload"))
        )
        counts = materialize(count_per_window(messages))
        affected_windows = counts.select("window_start")
        if WINDOW_COUNTS in release:
            if counts.isEmpty():
                return
            aggregations = alias_columns(
                messages=F.sum("messages"), last_published_at=F.max("last_published_at")
            )
            existing_counts = release.table(WINDOW_COUNTS, keys=affected_windows)
            counts = (
                existing_counts.unionByName(counts)
                .groupBy(*WINDOW_KEY)
                .agg(*aggregations)
            )
        run_concurrently(
            warehouse.spark,
            lambda: _record_seen_ids(release, COUNTED_IDS, messages),
            lambda: release.merge(WINDOW_COUNTS, counts, affected_windows),
        )


def report_lead_times(warehouse: Warehouse, deliveries: DataFrame) -> None:
    """Update the lead time report from valid messages, breaking timestamp ties by highest id."""
    parsed_df = parse_messages(
        ensure_min_partitions(
            deliveries.selectExpr("message_id AS change_id", "payload")
        )
    )
    # Materialize to prevent predicate pushdown, which would parse each payload again.
    changes = materialize(parsed_df.drop("payload")).filter("reason IS NULL")
    maintenance.apply_changes(
        warehouse, changes, maintenance.MaintenanceConfig([names.LEAD_TIME_REPORT])
    )
