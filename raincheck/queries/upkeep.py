"""Warehouse-wide maintenance jobs."""

from pyspark.sql import DataFrame, SparkSession

from raincheck.plans.backup import back_up
from raincheck.plans.dataset import Dataset
from raincheck.plans.refresh import Refresh
from raincheck.plans.warehouse import Warehouse
from raincheck.sources.scratch import new_scratch_path


def full_refresh(
    spark: SparkSession, folder: str, warehouse: str | None = None, **settings
) -> DataFrame:
    """Run the full pipeline on pending files and received responses; return the precipitation report.

    Events, profiles, catalog, mapping and weather are refreshed in order, each from the stored output of upstream
    jobs. ``settings`` are the fields of ``Refresh``, such as the date range or the ``run_id`` of an interrupted run.
    """
    refresh = Refresh(Dataset(spark, folder, warehouse), **settings)
    refresh.run()
    return refresh.report()


def warehouse_backup(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    *,
    target: str | None = None
) -> DataFrame:
    """Copy the stored tables to a new ``target`` folder and verify the copy; return each table's size and checksum.

    Any events, users or weather table missing from the warehouse is first seeded from the inputs, so that the backup
    can replace both the warehouse and those inputs.
    """
    data = Dataset(spark, folder, warehouse)
    for table_name in ("gh_events", "users", "location_weather"):
        data.warehouse_with(table_name)
    return back_up(
        data.warehouse, Warehouse(spark, target or new_scratch_path(spark, "backup"))
    )
