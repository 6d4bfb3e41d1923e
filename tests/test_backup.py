"""Tests for warehouse backup and restore."""

from contextlib import suppress

import pytest

from raincheck import schemas
from raincheck.plans import backup, jobs
from raincheck.plans.dataset import Dataset
from raincheck.plans.warehouse import Warehouse
from raincheck.queries import upkeep
from raincheck.sources.event_files import stream_lines
from raincheck.streaming import events
from raincheck.streaming.sinks import catch_up
from tests import builders as b
from tests.support import (
    Stopped,
    assert_rows,
    collect_sorted_rows,
    run_sql,
    crash_after_each_commit,
)


@pytest.fixture
def saved(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "backup"))


@pytest.fixture
def restored(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "restored"))


def users(spark, *locations: str):
    return b.create_df(
        spark,
        schemas.USERS,
        [b.user(i, location) for i, location in enumerate(locations)],
    )


def test_restore_preserves_rows_and_file_load_history(
    spark, odd, warehouse, saved, restored
):
    dataset = Dataset(spark, odd, warehouse.folder)
    archive = dataset.unpack_archive()
    jobs.import_events(dataset.warehouse_with("gh_events"), archive)
    jobs.upsert_users(dataset.warehouse_with("users"), dataset.profile_results())
    jobs.import_catalog(warehouse, dataset.input_records())

    backup.back_up(warehouse, saved)
    backup.restore(saved, restored)
    assert jobs.import_events(restored, archive).isEmpty()
    for name, table in warehouse.tables.items():
        assert_rows(restored.tables[name].read(), table.read())


def test_file_from_interrupted_import_is_not_reloaded_after_restore(
    warehouse, saved, restored, tmp_path
):
    archive = tmp_path / "archive"
    archive.mkdir()
    (archive / "parsed_events.tsv").write_text(f"{b.event_line()}\n")
    warehouse.events.seed(
        b.create_df(warehouse.spark, warehouse.events.schema, [b.event(1, "0", None)])
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
        crash_after_each_commit(patch, only="gh_events")
        jobs.import_events(warehouse, str(archive))
    backup.back_up(warehouse, saved)
    backup.restore(saved, restored)
    assert (
        jobs.import_events(restored, str(archive)).isEmpty()
        and restored.events.read().count() == 2
    )


def test_manifest_records_row_count_per_table(spark, odd):
    table_names = ["gh_events", "users", "location_weather"]
    counts_sql = " UNION ALL ".join(
        f"SELECT '{name}', count(*) FROM {name}" for name in table_names
    )
    assert_rows(
        upkeep.warehouse_backup(spark, odd).select("name", "n_rows"),
        run_sql(odd, counts_sql),
    )


def test_interrupted_backup_cannot_be_restored_until_resumed(
    spark, warehouse, saved, restored, monkeypatch
):
    warehouse.users.seed(users(spark, "Aldby"))
    with monkeypatch.context() as patch, suppress(Stopped):
        crash_after_each_commit(patch)
        backup.back_up(warehouse, saved)
    with pytest.raises(backup.BackupError, match="no finished backup"):
        backup.restore(saved, restored)
    backup.back_up(warehouse, saved)
    backup.restore(saved, restored)
    assert collect_sorted_rows(restored.users.read().select("location")) == [("Aldby",)]


def test_restore_rejects_modified_backup(spark, warehouse, saved, restored):
    warehouse.users.seed(users(spark, "Aldby", "Port Ash"))
    backup.back_up(warehouse, saved)
    saved.users.upsert(users(spark, "aldby"))
    with pytest.raises(backup.BackupError, match="differ from its manifest: users"):
        backup.restore(saved, restored)
    assert not restored.users.exists()


def test_backup_and_restore_reject_target_in_use(spark, warehouse, saved):
    warehouse.users.seed(users(spark, "Aldby"))
    backup.back_up(warehouse, saved)
    with pytest.raises(backup.BackupError, match="already holds a backup"):
        backup.back_up(warehouse, saved)
    with pytest.raises(backup.BackupError, match="in use"):
        backup.restore(saved, warehouse)


def test_restore_rejects_target_restored_from_another_backup(
    spark, warehouse, saved, restored, tmp_path
):
    warehouse.users.seed(users(spark, "Aldby"))
    second_backup = Warehouse(spark, str(tmp_path / "newer"))
    backup.back_up(warehouse, saved)
    backup.back_up(warehouse, second_backup)
    backup.restore(saved, restored)
    with pytest.raises(backup.BackupError, match="in use"):
        backup.restore(second_backup, restored)


def test_verify_detects_value_moved_between_nullable_columns(spark, warehouse, saved):
    warehouse.users.seed(users(spark, "Aldby"))
    backup.back_up(warehouse, saved)
    saved.users.upsert(b.create_df(spark, schemas.USERS, [b.user(0, bio="Aldby")]))
    with pytest.raises(backup.BackupError, match="differ"):
        backup.verify(saved)


def test_restored_stream_keeps_rows_and_resumes_from_checkpoint(
    spark, warehouse, saved, restored, tmp_path
):
    def write_and_ingest(userid: str, target: Warehouse) -> None:
        (tmp_path / "archive" / userid).mkdir(parents=True)
        (tmp_path / "archive" / userid / "parsed_events.tsv").write_text(
            f"{b.event_line(userid)}\nbad {userid}\n"
        )
        catch_up(events.ingest(stream_lines(spark, str(tmp_path / "archive")), target))

    write_and_ingest("1", warehouse)
    backup.back_up(warehouse, saved)
    backup.restore(saved, restored)
    write_and_ingest("2", restored)
    assert_rows(restored.events.read().select("userid"), [("1",), ("2",)])
    assert_rows(
        events.quarantine_table(restored).read().select("line"),
        [("bad 1",), ("bad 2",)],
    )
    assert restored.events.tags()[-1] == "batch-1"
