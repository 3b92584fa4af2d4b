"""Tests for streaming jobs: redelivery, late data, failure and restart."""

import os
import re

import pytest
from pyspark.errors import StreamingQueryException

from tests.samples import at, change, make_df, message, payload, write_table
from tests.support import (
    assert_same_rows,
    executed_plans,
    collect_as_map,
    plan_of,
    collect_records,
)
from turnout import schemas, settings
from turnout.dashboards.queries import named_measures
from turnout.marts import names
from turnout.marts.relations import define_relations, define_summaries
from turnout.quality.schema_tests import RESULTS
from turnout.sources.warehouse import Warehouse
from turnout.streaming import changes, messages, queries, windows
from turnout.streaming.consumers import consume, read_inbox, replay


class Inbox:
    """A file stream source for tests, where each delivered file becomes one micro-batch."""

    def __init__(self, spark, folder, columns):
        folder.mkdir()
        self.folder, self.columns = folder, columns
        self.stream = read_inbox(spark, str(folder), columns, batch_bytes=1)

    def deliver(self, *rows):
        write_table(
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
            rows,
            self.columns,
        )


@pytest.fixture
def bus(spark, tmp_path):
    return Inbox(spark, tmp_path / "bus", schemas.MESSAGES)


def event(message_id: int, published: str = "2026-03-01") -> dict:
    return message(message_id, payload(change(0, message_id, published)), published)


def replay_batches(source, warehouse) -> list[list[int]]:
    batches = []

    def record_batch(_, batch_df):
        batches.append([row.message_id for row in batch_df.collect()])

    replay(str(source), schemas.MESSAGES, warehouse, record_batch)
    return batches


def test_replay_streams_each_row_once_across_batches(warehouse, tmp_path):
    write_table(tmp_path / "one.parquet", map(event, range(30)), schemas.MESSAGES)
    batches = replay_batches(tmp_path / "one.parquet", warehouse)
    assert len(batches) == 3
    assert sorted(sum(batches, [])) == list(range(30))


def test_replay_limits_batch_size_and_reads_files_in_place(spark, bus, tmp_path):
    warehouse = Warehouse(spark.newSession(), str(tmp_path / "warehouse"))
    for num_files in (3, 30):
        for i in range(len(list(bus.folder.iterdir())), num_files):
            bus.deliver(event(100 + i))
        os.utime(bus.folder / "1.parquet", (1, 1))
        file_sizes = {file: file.stat().st_size for file in bus.folder.iterdir()}
        warehouse.spark.conf.set(settings.BATCH_BYTES.key, 3 * max(file_sizes.values()))
        batches = replay_batches(bus.folder, warehouse)
        assert sorted(sum(batches, [])) == list(range(100, 100 + num_files))
        assert max(map(len, batches)) <= 3
        assert set(bus.folder.iterdir()) == set(file_sizes)
    assert not list((tmp_path / "warehouse").rglob("*.parquet"))


def test_deduplication_prunes_partitions_by_id_block(spark, warehouse):
    def make_messages(*blocks):
        ids = (block << messages.ID_BLOCK_BITS for block in blocks)
        return make_df(spark, map(event, ids), schemas.MESSAGES)

    messages.count_windows(warehouse, make_messages(0, 1))
    messages.count_windows(warehouse, make_messages(2, 3))
    new_df = messages.deduplicate_messages(
        warehouse.current(), messages.COUNTED_IDS, make_messages(0, 4)
    )
    assert re.search(
        r"PartitionFilters: \[id_block#\d+L IN \([04],[04]\)\]", plan_of(new_df)
    )
    assert_same_rows(new_df, make_messages(4))


def test_ingest_is_idempotent_when_batch_fails_after_commit(bus, warehouse, tmp_path):
    def ingest_then_fail(target, batch_df):
        messages.ingest(target, batch_df)
        raise OSError("stopped")

    checkpoint_dir = str(tmp_path / "progress")
    # The truncated payload is synthetic test data.
    bus.deliver(event(1), event(1), message(2, '{"cut'))
    with pytest.raises(StreamingQueryException):
        consume(
            bus.stream, warehouse, ingest_then_fail, progress=checkpoint_dir
        ).awaitTermination()
    bus.deliver(event(3), event(1))
    consume(
        bus.stream, warehouse, messages.ingest, progress=checkpoint_dir
    ).awaitTermination()

    def read_records(table: str) -> list[dict]:
        return collect_records(warehouse.table(table).orderBy("message_id"))

    assert read_records(messages.ARCHIVE) == [event(1), message(2, '{"cut'), event(3)]
    assert [row["message_id"] for row in read_records(messages.RAW_MESSAGES)] == [1, 3]
    assert [row["message_id"] for row in read_records(messages.INVALID_MESSAGES)] == [2]


def test_very_late_messages_are_counted_once(bus, warehouse):
    redelivered = event(2, "2026-03-09 10:15")
    batches = [
        [event(1, "2026-03-01 10:00"), redelivered],
        [redelivered, event(3, "2026-03-01 10:14:59"), event(4, "2026-03-09 10:16")],
    ]
    for batch in batches:
        bus.deliver(*batch)
        consume(bus.stream, warehouse, messages.count_windows).awaitTermination()
    counts = collect_as_map(
        warehouse.table(windows.WINDOW_COUNTS), "window_start", "messages"
    )
    assert counts == {at("2026-03-01 10:00"): 2, at("2026-03-09 10:15"): 2}


def test_updates_and_deletes_retract_patients_and_clinics(spark, warehouse, tmp_path):
    feed = Inbox(spark, tmp_path / "feed", schemas.CHANGES)

    def ingest_and_count_patients(*rows) -> dict:
        feed.deliver(*rows)
        consume(
            feed.stream, warehouse, changes.refresh_clinic_summary
        ).awaitTermination()
        return collect_as_map(
            warehouse.table(names.CLINIC_SUMMARY), "clinic_name", "total_patients"
        )

    assert ingest_and_count_patients(
        change(1, 1, "2026-01-01"),
        change(2, 2, "2026-01-01"),
        change(3, 3, "2026-01-01", patient_id=7.0),
    ) == {"North": 2}
    assert ingest_and_count_patients(
        change(4, 1, "2026-01-02", clinic=None),
        change(5, 3, "2026-01-02", patient_id=None),
    ) == {"North": 1, None: 1}
    assert ingest_and_count_patients(
        change(6, 1, "2026-01-03", is_deleted=True), change(7, 2, "2026-01-03", age=-1)
    ) == {"North": 0}


def test_streamed_summaries_match_rebuild_from_mart(spark, awkward_dir, warehouse):
    mart = queries.stream_mart_refresh(spark, awkward_dir, warehouse.root.path)
    for name, expected_df in define_summaries(mart).items():
        assert_same_rows(warehouse.table(name), expected_df)


def test_streamed_change_updates_dashboard_and_records_invalid_code(
    warehouse, tmp_path
):
    feed = Inbox(warehouse.spark, tmp_path / "feed", schemas.CHANGES)

    def ingest_and_get_rate(*rows) -> float:
        feed.deliver(*rows)
        consume(feed.stream, warehouse, changes.refresh_marts).awaitTermination()
        measures = named_measures(
            warehouse.spark, "no data folder", warehouse.root.path
        )
        return measures.filter("grain = 'total'").first().finance_no_show_rate

    assert (
        ingest_and_get_rate(change(1, 1, "2026-01-01"), change(2, 2, "2026-01-01")) == 0
    )
    assert (
        ingest_and_get_rate(change(3, 1, "2026-01-02", no_show="Yes", diabetes=7))
        == 0.5
    )
    failing_df = warehouse.table(changes.FAILING_CHANGES)
    assert collect_as_map(failing_df, "change_id", "fails_range_test") == {3: True}


def test_quarantine_keeps_last_valid_version_in_marts(spark, warehouse):
    valid = change(1, 1, "2026-01-01")
    invalid = change(2, 1, "2026-01-02", no_show="Unknown", disability=5)
    cancelled = change(3, 2, "2026-01-02", clinic=None, is_deleted=True)
    for batch in ([invalid] * 2, [valid, invalid, cancelled]):
        changes.refresh_tested_marts(warehouse, make_df(spark, batch, schemas.CHANGES))
    assert sorted(changes.build_quarantine_report(warehouse.current()).collect()) == [
        (1, 1, 1, 1, True, True),
        (2, 3, 0, 0, False, False),
    ]
    expected_tables = define_relations(make_df(spark, [valid]))
    for name in names.TABLES:
        assert_same_rows(warehouse.table(name), expected_tables[name])
    assert [test.passed for test in warehouse.table(RESULTS).collect()] == [True] * 6


def test_backlog_after_small_batch_is_validated_without_hash_join(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(settings.BUCKET_ROWS.key, 20)
    warehouse = Warehouse(session, str(tmp_path))
    feed = [change(i, i, "2026-01-01", diabetes=i % 2 * 7) for i in range(80)]
    changes.refresh_tested_marts(warehouse, make_df(session, feed[:2], schemas.CHANGES))
    with executed_plans() as plans:
        changes.refresh_tested_marts(warehouse, make_df(session, feed, schemas.CHANGES))
    assert not any("HashJoin [change_id" in plan for plan in plans)
    assert sorted(changes.build_quarantine_report(warehouse.current()).collect()) == [
        (i, None, 0, 1, True, False) if i % 2 else (i, i, 0, 0, False, True)
        for i in range(80)
    ]
