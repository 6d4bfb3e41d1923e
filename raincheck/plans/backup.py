"""Back up and restore warehouse tables.

A backup is a separate warehouse with one write per table, so it has no superseded rows or small files. Its manifest
records each source table's row count and checksum. Streaming progress is preserved. Published results are excluded
because they can be recomputed. The loaded-files log is also excluded: it may lag behind the events table, and the
next import rebuilds it from that table.
"""

from collections.abc import Mapping
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincheck.plans.warehouse import Warehouse
from raincheck.primitives.rows import checksum, union_all
from raincheck.sources.folders import Folder
from raincheck.sources.tables import PROGRESS_FOLDER, Table


class BackupError(Exception):
    """Raised when a backup cannot be created, fails verification or would be restored over other data."""


def back_up(warehouse: Warehouse, backup: Warehouse) -> DataFrame:
    """Copy the tables to an unused folder, verify the copy and return its manifest. Resumes an interrupted backup."""
    if _get_manifest_table(backup).exists():
        raise BackupError(f"{backup.folder} already holds a backup")
    tables = _read_tables(warehouse)
    _copy_tables(tables, warehouse, backup)
    _get_manifest_table(backup).replace(_compute_checksums(tables))
    verify(backup)
    return _get_manifest_table(backup).read()


def restore(backup: Warehouse, warehouse: Warehouse) -> None:
    """Verify a backup and copy it to an unused warehouse. Resumes an interrupted restore."""
    verify(backup)
    _copy_tables(_read_tables(backup), backup, warehouse)


def verify(backup: Warehouse) -> None:
    """Raise ``BackupError`` unless the backup is complete and every table matches the manifest."""
    if not _get_manifest_table(backup).exists():
        raise BackupError(f"{backup.folder} holds no finished backup")
    expected = set(_get_manifest_table(backup).read().collect())
    actual = set(_compute_checksums(_read_tables(backup)).collect())
    if mismatched := sorted({row.name for row in expected ^ actual}):
        raise BackupError(
            f"these tables in {backup.folder} differ from its manifest: {', '.join(mismatched)}"
        )


def _get_manifest_table(backup: Warehouse) -> Table:
    return backup.table(
        "manifest", "name string, n_rows bigint, checksum decimal(38,0)"
    )


def _read_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    included_tables = {
        name: table
        for name, table in warehouse.tables.items()
        if table is not warehouse.loaded_files
    }
    table_dfs = {
        name: table.read() for name, table in included_tables.items() if table.exists()
    }
    if not table_dfs:
        raise BackupError(f"{warehouse.folder} holds no tables")
    return table_dfs


def _copy_tables(
    tables: Mapping[str, DataFrame], source: Warehouse, target: Warehouse
) -> None:
    """Copy tables and streaming progress. Writes are tagged by source, so a copy only resumes from the same source."""
    tag = f"copy-{sha256(source.folder.encode()).hexdigest()[:16]}"
    if any(
        existing_tag != tag
        for table in target.tables.values()
        for existing_tag in table.tags()
    ):
        raise BackupError(f"{target.folder} is in use; choose a new folder")
    for name, df in tables.items():
        target.tables[name].replace(df, tag)
        source_folder, target_folder = (
            Folder(warehouse.spark, warehouse.tables[name].path)
            for warehouse in (source, target)
        )
        source_folder.copy_entry(PROGRESS_FOLDER, target_folder)


def _compute_checksums(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count and checksum, a sum of row hashes independent of row order and file layout."""
    return union_all(
        df.agg(
            F.lit(name).alias("name"),
            F.count("*").alias("n_rows"),
            checksum(df.columns).alias("checksum"),
        )
        for name, df in tables.items()
    )
