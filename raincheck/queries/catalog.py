"""Queries for the weather service's country and city catalog and its paginated downloads."""

from pyspark.sql import DataFrame, SparkSession

from raincheck.operators import catalog, pages, readings
from raincheck.plans import jobs
from raincheck.plans.dataset import Dataset


def import_catalogs(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Write the input catalog records as JSON Lines files and return them as typed rows with match keys.

    Overwrites any existing catalog. Duplicates are kept, lines that are not JSON objects produce no row, and
    unparseable dates become null.
    """
    data = Dataset(spark, folder, warehouse)
    return catalog.with_match_key(
        jobs.import_catalog(data.warehouse, data.input_records())
    )


def refresh_catalog(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Overwrite the catalog files with the downloaded catalog and return it as typed rows.

    Uses the first parseable response for each page and writes malformed ones to ``rejects/catalog``. Missing pages do
    not fail the job, so check ``page_requests`` and ``catalog_changes`` first.
    """
    data = Dataset(spark, folder, warehouse)
    return jobs.refresh_catalog(data.warehouse, data.catalog_pages())


def catalog_changes(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Diff the stored and downloaded catalogs: one row per place added, removed, renamed or with a new date range."""
    data = Dataset(spark, folder, warehouse)
    return catalog.diff_catalogs(data.catalog(), data.downloaded_catalog())


def page_requests(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Return the catalog and weather pages that still need to be fetched.

    Expected pages are derived from the maximum total count and page size reported by a download's parseable pages.
    If a download has no parseable page, its first page is requested again.
    """
    data = Dataset(spark, folder, warehouse)
    catalog_pages = data.catalog_pages().selectExpr(
        "'catalog' AS source",
        "category AS request_key",
        "date(NULL) AS day",
        "page_offset",
        "body",
    )
    weather_pages = readings.with_page_day(data.weather_pages()).selectExpr(
        "'weather' AS source",
        "location_id AS request_key",
        "day",
        "page_offset",
        "body",
    )
    return pages.find_missing_pages(
        pages.decode_pages(catalog_pages.union(weather_pages)),
        ["source", "request_key", "day"],
    )
