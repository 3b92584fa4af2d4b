"""Tests for warehouse releases, merges and shared storage."""

import random
import shutil
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.samples import make_df
from tests.support import executed_plans, collect_as_map, plan_of
from turnout import settings
from turnout.errors import StorageError
from turnout.session import get_shared_folder
from turnout.sources.files import Journal, Location, scratch_folder
from turnout.sources.warehouse import Warehouse


def pairs(spark, values: dict):
    rows = ({"key": key, "value": value} for key, value in values.items())
    return make_df(spark, rows, {"key": "bigint", "value": "bigint"}).coalesce(1)


def merge(warehouse, changes: dict):
    """Upsert key-value pairs, deleting any key whose value is None."""
    changes_df = pairs(warehouse.spark, changes)
    with warehouse.release() as release:
        return release.merge(
            "table", changes_df.dropna(subset="value"), changes_df.select("key")
        )


def test_failed_release_leaves_all_tables_unchanged(spark, warehouse):
    warehouse.replace("first", pairs(spark, {1: 1}))
    with pytest.raises(Exception, match="stopped"), warehouse.release() as release:
        release.replace("first", pairs(spark, {2: 2}))
        release.notes["mark"] = 2
        release.replace(
            "second", spark.range(1).select(F.raise_error("stopped").cast("int"))
        )
    assert list(warehouse.current()) == ["first"]
    assert warehouse.current().notes == {}
    assert warehouse.table("first").collect() == [(1, 1)]


def test_reader_keeps_snapshot_when_table_is_replaced(spark, warehouse):
    snapshot_df = warehouse.replace("table", pairs(spark, {1: 1}))
    warehouse.replace("table", pairs(spark, {2: 2}))
    assert snapshot_df.collect() == [(1, 1)]
    assert warehouse.table("table").collect() == [(2, 2)]


def test_write_conflict_rejects_later_commit(spark, warehouse):
    with pytest.raises(
        StorageError, match="another job"
    ), warehouse.release() as stale_release:
        stale_release.replace("table", pairs(spark, {1: 1}))
        warehouse.replace("table", pairs(spark, {2: 2}))
    assert warehouse.table("table").collect() == [(2, 2)]


def test_missing_table_error_includes_table_name(warehouse):
    with pytest.raises(StorageError, match="no table absent"):
        warehouse.table("absent")


def test_merge_rejects_schema_mismatch(spark, warehouse):
    warehouse.replace("table", spark.range(1).toDF("key"))
    with pytest.raises(StorageError, match="cannot take"):
        merge(warehouse, {1: 1})


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_merges_match_dict_reference_model(request, session, tmp_path):
    warehouse = Warehouse(request.getfixturevalue(session), str(tmp_path))
    rng, expected = random.Random(6), {}
    for step in range(5):
        keys = rng.sample(range(8), 5)
        changes = {key: rng.choice([step, step, None]) for key in keys}
        merge(warehouse, changes)
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert warehouse.table("table").count() == len(expected)
        assert collect_as_map(warehouse.table("table"), "key", "value") == expected


@pytest.mark.parametrize("small_file_bytes", [0, settings.SMALL_FILE_BYTES.default])
def test_merge_returns_only_upserted_rows(spark, tmp_path, small_file_bytes):
    session = spark.newSession()
    session.conf.set(settings.BUCKET_ROWS.key, 10)
    session.conf.set(settings.SMALL_FILE_BYTES.key, small_file_bytes)
    warehouse = Warehouse(session, str(tmp_path))
    for changes in (
        {1: 1, 2: 2, 3: 3},
        {1: -1, 2: None},
        {},
        dict.fromkeys(range(3, 30), 0),
    ):
        upserts = [(key, value) for key, value in changes.items() if value is not None]
        assert sorted(merge(warehouse, changes).collect()) == upserts


def test_merge_rejects_null_key(warehouse):
    merge(warehouse, {1: 1})
    with pytest.raises(Exception, match="has a null key"):
        merge(warehouse, {None: 2})


def test_table_is_rewritten_only_after_patches_reach_threshold(
    strained, tmp_path, monkeypatch
):
    monkeypatch.setattr("turnout.sources.warehouse.MAX_PIECES", 3)
    warehouse = Warehouse(strained, str(tmp_path))
    expected = {key: key for key in range(20_000)}
    merge(warehouse, expected)
    base_files = set(warehouse.table("table").inputFiles())
    for changes in ({5: -5, 6: None}, {5: None, -1: 1}, {6: -6, 7: None}, {-1: 2}):
        merge(warehouse, changes)
        expected |= changes
    assert base_files < set(warehouse.table("table").inputFiles())
    assert len(warehouse.current().document()["tables"]["table"]["patches"]) == 2
    assert (
        collect_as_map(warehouse.table("table"), "key", "value") | {5: None, 7: None}
        == expected
    )
    assert warehouse.table("table").count() == len(expected) - 2

    merge(warehouse, {key: -key for key in range(10, 10_000)})
    assert not base_files & set(warehouse.table("table").inputFiles())
    assert warehouse.table("table").count() == len(expected) - 2


def test_batch_known_to_trigger_rewrite_is_written_once(strained, tmp_path):
    warehouse = Warehouse(strained, str(tmp_path))
    expected = {key: key for key in range(10)}
    merge(warehouse, expected)

    def merge_with_size_hint(changes: dict):
        changes_df = pairs(strained, changes)
        upserts_df = changes_df.dropna(subset="value")
        keys_df = changes_df.select("key")
        with warehouse.release() as release:
            return release.merge(
                "table", upserts_df, keys_df, clustered=True, at_most=len(changes)
            )

    with executed_plans(only="saveAsTable") as writes:
        stored_df = merge_with_size_hint({1: -1, 2: None, 10: 10})
    assert len(writes) == 1
    assert sorted(stored_df.collect()) == [(1, -1), (10, 10)]
    del expected[2]
    assert sorted(warehouse.table("table").collect()) == [
        *(expected | {1: -1, 10: 10}).items()
    ]
    with pytest.raises(Exception, match="has a null key"):
        merge_with_size_hint({None: 1, 3: 1, 4: 1})


@pytest.mark.parametrize("recorded", [True, False])
def test_bucket_count_scales_with_rows_not_updates(spark, tmp_path, recorded):
    session = spark.newSession()
    session.conf.set(settings.BUCKET_ROWS.key, 10)
    session.conf.set(settings.SMALL_FILE_BYTES.key, 0)
    warehouse = Warehouse(session, str(tmp_path))
    merge(warehouse, {})
    assert warehouse.current().most_rows("table") == 0
    if not recorded:
        manifest = warehouse.current().document()
        del manifest["tables"]["table"]["rows_written"]
        Journal(warehouse.root / "_releases").write(2, manifest)
    for value in range(3):
        merge(warehouse, dict.fromkeys(range(5), value))
    assert (
        warehouse.current().most_rows("table"),
        warehouse.current().buckets("table"),
    ) == (5, 1)
    merge(warehouse, dict.fromkeys(range(5, 14), 0))
    assert (
        warehouse.current().most_rows("table"),
        warehouse.current().buckets("table"),
    ) == (14, 2)


def test_oversized_batch_avoids_hash_join_and_bucketed_scan(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(settings.BUCKET_ROWS.key, 100)
    warehouse = Warehouse(session, str(tmp_path))
    batch = {key: -key for key in range(2, 500)}
    merge(warehouse, {0: 0, 1: 1, 2: 2})
    with executed_plans() as plans:
        matched_df = warehouse.current().table(
            "table", keys=pairs(session, batch).select("key")
        )
        assert matched_df.collect() == [(2, 2)]
        merge(warehouse, batch | {1: None})
    assert not any("HashJoin" in plan or "Bucketed: true" in plan for plan in plans)
    assert sorted(warehouse.table("table").collect()) == [(0, 0), *batch.items()]
    assert warehouse.current().document()["tables"]["table"]["buckets"] >= 5
    with pytest.raises(Exception, match="has a null key"):
        merge(warehouse, dict.fromkeys([None, *range(2000)], 1))


def test_reopened_warehouse_recovers_buckets_and_partitions(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "it's a folder"))
    with warehouse.release() as release:
        release.replace(
            "table", pairs(spark, {1: 7, 2: 8}), partitions=["value"], key="key"
        )
    shutil.copytree(warehouse.root.path, tmp_path / "it's a copy")
    snapshot = Warehouse(spark, str(tmp_path / "it's a copy")).current()
    matched_df = snapshot.table("table", keys=spark.range(2, 9).toDF("key"))
    assert "Bucketed: true" in plan_of(matched_df)
    assert matched_df.collect() == [(2, 8)]


def test_journal_returns_latest_entry_for_any_entry_count(warehouse):
    journal = Journal(warehouse.root)
    for version in range(18):
        assert journal.latest() == (version, {"number": version} if version else {})
        journal.write(version + 1, {"number": version + 1})


def test_default_output_folder_is_under_output_root_and_logged(spark, tmp_path, caplog):
    session = spark.newSession()
    session.conf.set(settings.OUTPUT_ROOT, str(tmp_path))
    with caplog.at_level("INFO", "turnout"):
        folder = Warehouse(session).root.path
    assert folder.startswith(str(tmp_path)) and folder in caplog.text


def test_scratch_folder_is_removed_on_exit(spark):
    with scratch_folder(spark) as folder:
        spark.range(1).write.parquet(f"{folder}/rows")
    assert not Location(spark, folder).exists()


def test_small_appends_are_compacted(spark, warehouse, monkeypatch):
    monkeypatch.setattr("turnout.sources.warehouse.MAX_PIECES", 3)
    for key in range(4):
        with warehouse.release() as release:
            release.append("table", pairs(spark, {key: key}))
    assert sorted(warehouse.table("table").collect()) == [
        (key, key) for key in range(4)
    ]
    assert len(warehouse.table("table").inputFiles()) == 2


def test_table_rejects_mixing_merges_and_appends(spark, warehouse):
    merge(warehouse, {1: 1})
    with pytest.raises(
        StorageError, match="has the key key"
    ), warehouse.release() as release:
        release.append("table", pairs(spark, {1: 2}))
    warehouse.replace("table", pairs(spark, {1: 1}))
    with pytest.raises(StorageError, match="has the key None"):
        merge(warehouse, {1: 2})


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(StorageError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_checkpoint_dir_is_set_from_session_config():
    checkpoint_dirs = []
    context = SimpleNamespace(
        getCheckpointDir=lambda: None, setCheckpointDir=checkpoint_dirs.append
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert [get_shared_folder(session)] == checkpoint_dirs == ["hdfs:///shared"]
