"""Tests for table storage and scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from raincheck.session import concurrently
from raincheck.sources import scratch, tables
from tests.builders import create_df
from tests.support import assert_rows, get_executed_plan, settings

SCHEMA = "key int, text string"


@pytest.fixture
def table(spark, tmp_path):
    return tables.Table(spark, str(tmp_path / "odd [name] *"), SCHEMA, key=("key",))


def test_new_table_is_empty(table):
    assert table.read().columns == ["key", "text"] and table.read().isEmpty()


def test_reads_have_snapshot_isolation(spark, table):
    table.replace(create_df(spark, SCHEMA, [(1, "old")]))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("key + 1 AS key", "'new' AS text"))
    table.append(create_df(spark, SCHEMA, [(3, "more")]))
    assert_rows(snapshot_df, [(1, "old")])
    assert_rows(table.read(), [(2, "new"), (3, "more")])


def test_tagged_writes_are_idempotent(spark, table):
    table.append(create_df(spark, SCHEMA, [(1, "first")]), "run.1")
    retried_commit = table.append(create_df(spark, SCHEMA, [(2, "second")]), "run.1")
    table.seed(create_df(spark, SCHEMA, [(3, "seed")]))
    assert_rows(table.written_by(retried_commit), [(1, "first")])
    assert_rows(table.read(), [(1, "first")])


def test_failed_write_is_not_visible_and_can_be_retried(spark, table):
    table.seed(create_df(spark, SCHEMA, [(1, "kept")]))
    failing_df = spark.range(0, 4, 1, 4).selectExpr(
        "int(id) AS key", "if(id = 3, raise_error('stop'), 'half') AS text"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df, "run")
    assert_rows(table.read(), [(1, "kept")])
    table.replace(create_df(spark, SCHEMA, [(2, "whole")]), "run")
    assert_rows(table.read(), [(2, "whole")])


def test_read_returns_latest_upsert_before_and_after_rewrite(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "UPSERTS_BEFORE_REWRITE", 2)
    expected = {0: "seed", 1: "seed"}
    table.seed(create_df(spark, SCHEMA, expected.items()))
    for step in range(4):
        changes = {1: None if step % 2 else f"step {step}", 10 + step: "new"}
        table.upsert(create_df(spark, SCHEMA, changes.items()))
        expected |= changes
        assert_rows(table.read(), expected.items())
    assert len(list(Path(table.path).glob("commit=*.replace.*"))) == 2


def test_latest_rows_for_hot_key_span_multiple_partitions(spark, table):
    hot_key_df = spark.range(0, 400, 1, 4).selectExpr("1 AS key", "string(id) AS text")
    table.upsert(create_df(spark, SCHEMA, [(1, "old"), (2, "kept"), (None, "old")]))
    table.upsert(hot_key_df.union(create_df(spark, SCHEMA, [(None, "new")])))
    assert_rows(table.read(), [*hot_key_df.collect(), (2, "kept"), (None, "new")])
    key_partitions = (
        table.read().selectExpr("key", "spark_partition_id() AS task").collect()
    )
    assert len({partition_id for key, partition_id in key_partitions if key == 1}) > 1
    assert "Window" not in get_executed_plan(table.read())


def test_append_compaction_preserves_commit_tags(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "APPENDS_BEFORE_MERGE", 2)
    for batch_id in (0, 1, 2, 3, 4, 0, 3):
        table.append(create_df(spark, SCHEMA, [(batch_id, "new")]), f"batch-{batch_id}")
        if batch_id == 1:
            table.upsert(create_df(spark, SCHEMA, [(1, "changed")]))
    assert len(table.superseded_folders()) == 4
    assert not any("batch-3" in file for file in table.read().inputFiles())
    assert_rows(
        table.read(),
        [(batch_id, "changed" if batch_id == 1 else "new") for batch_id in range(5)],
    )


def test_last_added_skips_upserts_and_empty_appends(spark, table):
    assert table.last_added().isEmpty()
    table.seed(create_df(spark, SCHEMA, [(1, "seed")]))
    table.append(create_df(spark, SCHEMA, [(2, "added")]))
    table.upsert(create_df(spark, SCHEMA, [(1, "changed")]))
    table.append(create_df(spark, SCHEMA, []))
    assert_rows(table.last_added(), [(2, "added")])


def test_rejects_path_traversal_in_tag(spark, table):
    with pytest.raises(ValueError, match="tag"):
        table.append(create_df(spark, SCHEMA, []), "../elsewhere")


def test_scratch_space_uses_configured_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {scratch.CHECKPOINT_DIR_SETTING: str(tmp_path)}):
            assert all(
                str(tmp_path) in file
                for file in scratch.stage_as_parquet(spark.range(3)).inputFiles()
            )


def test_concurrent_steps_share_caller_scratch_space_and_propagate_errors(spark):
    with scratch.releasing_scratch(spark):
        scratch_path, row_count = concurrently(
            spark, lambda: scratch.new_scratch_path(spark, "step"), spark.range(3).count
        )
        assert (
            row_count == 3
            and Path(scratch_path).parent
            == Path(scratch.new_scratch_path(spark, "caller")).parent
        )
    with pytest.raises(ZeroDivisionError):
        concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_SETTING):
        scratch.get_checkpoint_dir(cluster_session)
