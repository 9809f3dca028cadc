"""Test tables, snapshots and scratch folders, focusing on write atomicity and idempotency."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark import SparkContext

from beatbook.errors import DataError, LayoutError
from beatbook.parallel import run_in_parallel
from beatbook.sources.deliveries import RoundRobinBatches
from beatbook.sources.files import VersionLog
from beatbook.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    create_scratch_folder,
)
from beatbook.sources.snapshots import Run, get_latest_snapshot
from beatbook.sources.tables import KeyedTable, AppendLog, Table
from tests.compare import collect_sorted_rows
from tests.rows import create_df_from_tuples


def refuse(_rows):
    raise DataError("refused")


def never():
    raise AssertionError("a finished stage was built again")


def test_read_fails_until_table_is_created(spark, tmp_path):
    table = Table(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.create_if_absent("k int").read().dtypes == [("k", "int")]


def test_previous_version_remains_readable_after_replace(spark, tmp_path):
    table = Table(spark, tmp_path)
    previous_df = table.replace(spark.range(2))
    previous_folders = table.folders()
    table.replace(previous_df.selectExpr("id + 10 AS id"))
    assert collect_sorted_rows(previous_df) == [(0,), (1,)]
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.read.parquet(*table.folders()))
        == [(10,), (11,)]
    )
    assert table.superseded_folders() == previous_folders


def test_failed_write_or_validation_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.replace(spark.range(1))
    with pytest.raises(Exception, match="lost task"):
        table.append(
            spark.range(8).selectExpr("if(id = 7, raise_error('lost task'), id) AS id")
        )
    with pytest.raises(DataError):
        table.replace(spark.range(5), check=refuse)
    assert collect_sorted_rows(table.read()) == [(0,)]


def test_append_stays_idempotent_after_compaction(spark, tmp_path):
    table = Table(spark, tmp_path)
    assert table.append(spark.range(1), load="january")
    assert table.append(spark.range(1), load="february")
    table.compact()
    assert not Table(spark, tmp_path).append(spark.range(1), load="january")
    assert (collect_sorted_rows(table.read()), len(table.folders())) == (
        [(0,), (0,)],
        1,
    )


def test_append_rejects_schema_mismatch(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.replace(spark.range(1))
    with pytest.raises(LayoutError):
        table.append(spark.range(1).selectExpr("int(id) AS id"))


def test_partition_columns_keep_position_and_type(spark, tmp_path):
    df = create_df_from_tuples(spark, "code string, n int", [("01", 1), (None, 2)])
    table = Table(spark, tmp_path)
    table.replace(df, partition_by=["code"])
    table.append(df)
    assert collect_sorted_rows(table.read()) == [
        (None, 2),
        (None, 2),
        ("01", 1),
        ("01", 1),
    ]


def test_upsert_replaces_all_rows_with_matching_key(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["k"], merge_after=3)
    table.replace(
        create_df_from_tuples(
            spark, "k int, v int", [(1, 0), (1, 0), (9, 0), (9, 0), (None, 0)]
        )
    )
    for step in range(1, 6):
        table.upsert(
            create_df_from_tuples(spark, "k int, v int", [(1, step), (None, step)])
        )
        assert collect_sorted_rows(table.read()) == [
            (None, step),
            (1, step),
            (9, 0),
            (9, 0),
        ]
        assert len(table.folders()) <= 3


def test_append_log_compaction_keeps_metadata_small(spark, tmp_path):
    log = AppendLog(spark, tmp_path, sorted_by="id", merge_after=2)
    for batch_id in range(15):
        assert log.append(
            spark.range(batch_id, batch_id + 1, 1, 1), f"batch-{batch_id}"
        )
        assert not log.append(spark.range(1), f"batch-{batch_id}")
    assert collect_sorted_rows(log.read()) == [(batch_id,) for batch_id in range(15)]
    assert collect_sorted_rows(log.read_near(log.read_load("batch-13"), margin=1)) == [
        (12,),
        (13,),
        (14,),
    ]
    version = VersionLog(spark, tmp_path / "_versions").latest()
    assert (len(version["folders"]), len(version["loads"])) == (4, 3)


def test_uncommitted_or_referenced_folders_are_not_superseded(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.append(spark.range(1), load="january")
    table.compact()
    superseded_during_write = []
    table.replace(
        spark.range(1),
        check=lambda _: superseded_during_write.extend(table.superseded_folders()),
    )
    assert (superseded_during_write, len(table.superseded_folders())) == ([], 2)


def test_version_log_rejects_conflicting_commit(spark, tmp_path):
    version_log = VersionLog(spark, tmp_path)
    version_log.add({"writer": "first"}, after=None)
    with pytest.raises(FileExistsError):
        version_log.add({"writer": "second"}, after=None)
    assert version_log.latest()["writer"] == "first"


def test_resumed_run_retries_only_unfinished_stage(spark, tmp_path):
    failed_run = Run(spark, tmp_path, "may")
    failed_run.stage("a", lambda: spark.range(1))
    with pytest.raises(DataError):
        failed_run.stage("b", lambda: spark.range(100), refuse)
    assert get_latest_snapshot(spark, tmp_path) is None

    resumed_run = Run(spark, tmp_path, "may")
    resumed_run.stage("a", never)
    resumed_run.stage("b", lambda: spark.range(2))
    resumed_run.publish("ab")
    assert collect_sorted_rows(get_latest_snapshot(spark, tmp_path).read("b")) == [
        (0,),
        (1,),
    ]
    assert collect_sorted_rows(
        resumed_run.history().filter("stage = 'b'"), "attempt", "event"
    ) == [
        (1, "started"),
        (2, "finished"),
        (2, "started"),
    ]


def test_published_snapshot_is_immutable(spark, tmp_path):
    may_run = Run(spark, tmp_path, "may")
    june_run = Run(spark, tmp_path, "june")
    may_run.stage("a", lambda: spark.range(1))
    may_snapshot = may_run.publish("a")
    june_run.stage("a", lambda: spark.range(2))
    assert get_latest_snapshot(spark, tmp_path).run == "may"
    june_run.publish("a")
    assert (
        may_snapshot.read("a").count(),
        get_latest_snapshot(spark, tmp_path).read("a").count(),
    ) == (1, 2)


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get(CHECKPOINT_DIR_KEY)).as_uri()
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(file_uri.startswith(checkpoint_uri) for file_uri in files)


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda _conf, _key, default: default)
    monkeypatch.setattr(SparkContext, "getCheckpointDir", lambda _context: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        create_scratch_folder(spark, "step")


@pytest.mark.parametrize("size", [0, 1, 100])
def test_round_robin_batches_contain_every_row_exactly_once(spark, size):
    batches = [
        collect_sorted_rows(batch)
        for batch in RoundRobinBatches(spark.range(0, size, 1, 2), 3).batches()
    ]
    assert sorted(sum(batches, [])) == [(n,) for n in range(size)]
    assert len(batches) == min(size, 3)


def test_run_in_parallel_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(DataError):
        run_in_parallel(
            spark, lambda: refuse(None), lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
