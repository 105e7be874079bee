"""Tests for versioned folders, incremental tables and the shared scratch directory."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import SparkSession

from starshelf import files, scratch
from starshelf.session import local_frame, clone_session_without_aqe
from starshelf.sources import growing_tables
from starshelf.sources.growing_tables import (
    AppendTable,
    AggregatingTable,
    UpsertTable,
    sum_aggregates,
)
from starshelf.sources.line_formats import parse_ratings
from starshelf.sources.outputs import Outputs
from starshelf.sources.versions import VersionedFolder
from tests.support import collect_rows, settings, stopping_at

SCHEMA = "name STRING, n BIGINT"


@pytest.fixture
def folder(spark, tmp_path):
    return VersionedFolder(spark, str(tmp_path / "table"))


def test_readers_see_only_committed_versions(spark, folder):
    assert folder.latest() is None
    folder.publish({"rows": spark.range(1)}, author="first")
    with stopping_at("table"):
        folder.publish({"rows": spark.range(2)}, author="second")
    assert (folder.current().notes, folder.current().table("rows").count()) == (
        {"author": "first"},
        1,
    )
    folder.publish({"rows": spark.range(3)})
    assert [
        (version.number, version.table("rows").count())
        for version in folder.newest_first()
    ] == [(3, 3), (1, 1)]


def test_replayed_batch_is_skipped(spark, folder):
    table = AppendTable(folder, SCHEMA)
    assert collect_rows(table.read()) == []
    for batch_id in (0, 1, 1, 0, 2):
        table.add(local_frame(spark, [("a", batch_id)], SCHEMA), batch_id)
    assert collect_rows(table.read()) == [("a", 0), ("a", 1), ("a", 2)]


@pytest.mark.parametrize(
    "first_size", [1, 5000], ids=["small first part", "large first part"]
)
def test_compaction_preserves_rows(spark, tmp_path, monkeypatch, first_size):
    monkeypatch.setattr(growing_tables, "MAX_PARTS", 2)
    folders = [
        VersionedFolder(spark, str(tmp_path / name)) for name in ("sums", "latest")
    ]
    agg_table = AggregatingTable(folders[0], SCHEMA, ["name"], sum_aggregates("n"))
    upsert_table = UpsertTable(folders[1], SCHEMA, ["name"])
    unchanged_rows = [(f"z{n:04d}", n) for n in range(first_size)]
    batches = [
        [("a", 9), *unchanged_rows],
        [("a", 7), (None, 1)],
        [("a", 5)],
        [("a", 3)],
        [(None, 2)],
    ]
    for batch_id, batch in enumerate(batches):
        for table in (agg_table, upsert_table):
            table.add(local_frame(spark, batch, SCHEMA), batch_id)
            table.add(local_frame(spark, [("repeated", 1)], SCHEMA), batch_id)
    assert collect_rows(agg_table.read()) == [("a", 24), *unchanged_rows, (None, 3)]
    assert collect_rows(upsert_table.read()) == [("a", 3), *unchanged_rows, (None, 2)]
    for compacted_folder in folders:
        assert (compacted_folder.current().notes["earlier_parts"] == [1]) == (
            first_size > 1
        )


def test_append_table_compaction_keeps_all_rows_and_limits_part_count(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(growing_tables, "MAX_PARTS", 3)
    table = AppendTable(folder, SCHEMA)
    for batch_id in range(8):
        table.add(local_frame(spark, [("a", batch_id // 2)], SCHEMA), batch_id)
    assert collect_rows(table.read()) == [("a", n // 2) for n in range(8)]
    assert len(folder.current().notes["earlier_parts"]) < 3
    active_paths = {
        str(Path(uri.removeprefix("file://")).parents[1])
        for uri in table.read().inputFiles()
    }
    assert sorted([*table.expired_paths(), *active_paths]) == sorted(
        version.path for version in folder.newest_first()
    )


def test_add_does_not_relist_versions(spark, folder):
    table = AppendTable(folder, SCHEMA)
    reader = VersionedFolder(spark, folder.path)
    table.add(local_frame(spark, [("a", 0)], SCHEMA))
    assert (folder.current().number, reader.current().number) == (1, 1)
    with mock.patch.object(files, "list_names", side_effect=AssertionError("listed")):
        for n in (1, 2):
            table.add(local_frame(spark, [("a", n)], SCHEMA))
        assert (table.read().count(), reader.current().number) == (3, 3)


def test_materialize_writes_to_session_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            materialized_df = scratch.materialize(spark.range(3))
    assert all(
        Path(uri.removeprefix("file://")).is_relative_to(tmp_path)
        for uri in materialized_df.inputFiles()
    )


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(cluster_session)


def test_quarantine_parses_lines_once_across_multiple_actions(spark, output_dir):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    lines_df = local_frame(
        spark,
        [(1, "amy,7,5"), (2, "amy,x,5"), (3, "bob,8,1")],
        "line_id BIGINT, line_text STRING",
    )
    outputs = Outputs(spark, output_dir)
    valid_df = outputs.quarantine(
        "rating_lines", parse_ratings(lines_df.mapInArrow(count_rows, lines_df.schema))
    )
    assert (
        sorted(valid_df.collect()) == [(1, "amy", 7, 5), (3, "bob", 8, 1)]
        and valid_df.count() == 2
    )
    assert outputs.read("quarantine/rating_lines").collect() == [
        (2, "amy,x,5", "bad_item")
    ]
    assert rows_read.value == 3


def test_session_clone_without_aqe_inherits_conf_and_leaves_parent_unchanged(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "5"}):
        numbers_df = scratch.materialize(
            spark.range(9), clone_session_without_aqe(spark)
        )
    assert numbers_df.distinct().rdd.getNumPartitions() == 5
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert SparkSession.active().conf.get("spark.sql.adaptive.enabled") == "true"
