"""Queries that request, store, correct and report on weather data.

The weather table has a precipitation row and a temperature row per location and day, each with that day's event count.
If a response had no reading of that datatype, the row is a *placeholder* with a null value.
"""

from pyspark.sql import DataFrame, SparkSession

from raincheck.analysis import coverage, sketches, stations
from raincheck.functions.dates import DayRange
from raincheck.operators import pages, readings, report, weather
from raincheck.plans import jobs
from raincheck.plans.dataset import Dataset
from raincheck.plans.jobs import WEATHER_DAYS
from raincheck.session import concurrently
from raincheck.sources.scratch import checkpoint


def _read_weather_pages(data: Dataset) -> DataFrame:
    """Read the raw pages without repartitioning, since ``readings.apply_per_download`` partitions them itself."""
    return data.inputs.table("measurement_pages")


def measurement_pages_flatten(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Flatten the raw pages into station readings and flag the usable ones. Malformed pages are stored as rejects.

    ``pos`` is a reading's position across all pages of its response. A reading is usable if it is complete, fits the
    stored decimal type, matches the requested day, and is the first such reading for its station and datatype.
    """
    data = Dataset(spark, folder, warehouse)
    data.warehouse.publish(
        "rejects/weather_pages",
        pages.find_unreadable_pages(pages.decode_pages(data.weather_pages())),
    )
    return readings.flag_usable_readings(_read_weather_pages(data))


def weather_requests(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    *,
    days: DayRange = WEATHER_DAYS
) -> DataFrame:
    """Return pending weather lookups for active days and locations; store those without a response as requests.

    A location is no longer pending once it has any stored row for the day, even a placeholder. ``count`` lets a
    fetcher prioritize the most active.
    """
    data = Dataset(spark, folder, warehouse)
    pending_lookups = checkpoint(
        weather.build_lookup_requests(data.pending_activity(days), data.answers(days))
    )
    data.warehouse.publish(
        "requests/weather", pending_lookups.filter("NOT landed").drop("landed")
    )
    return pending_lookups


def enrich_weather(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    *,
    days: DayRange = WEATHER_DAYS
) -> DataFrame:
    """Store activity enriched with precipitation and temperature per day and location; return the weather table.

    Each value is the first of its datatype on the response's first page. Existing rows are never updated, days without
    a response stay pending, and malformed pages and overflowing values are written to ``rejects/weather``.
    """
    data = Dataset(spark, folder, warehouse)
    seeded_warehouse, activity = concurrently(
        spark,
        lambda: data.warehouse_with("location_weather"),
        lambda: checkpoint(data.activity(days)),
    )
    jobs.enrich_weather(seeded_warehouse, activity, data.weather_pages(), days)
    return data.weather()


def weather_count_restate(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Restate the event counts in the weather table after late events or profile updates; return the changes.

    Days with no available events keep their counts, so history is preserved when old events are archived.
    """
    data = Dataset(spark, folder, warehouse)
    restated = jobs.restate_counts(
        data.warehouse_with("location_weather"), data.activity()
    )
    return restated.selectExpr(
        "id", *readings.SERIES_KEYS, "old_count", "count AS new_count"
    )


def weather_backfill(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Backfill placeholders from readings that arrived late or after the first page; return the updated rows.

    Each gets the first usable reading for its location, day and datatype. Non-null values are never overwritten.
    """
    data = Dataset(spark, folder, warehouse)
    backfilled = jobs.backfill_weather(
        data.warehouse_with("location_weather"), data.weather_pages()
    )
    return backfilled.select("id", *readings.SERIES_KEYS, "value", "station", "pos")


def precipitation_report(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Return daily precipitation with the event count, weekday and location sample size, in report order.

    Rows are sorted by stored row count per location name (descending), then by name (English collation), then by
    precipitation (ascending). Tied rows share a ``report_rank``.
    """
    return report.sort_report(
        report.build_ranked_report(Dataset(spark, folder, warehouse).weather())
    )


def place_day_weather(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Publish one pivoted row per location and day, with precipitation, temperature and activity columns."""
    data = Dataset(spark, folder, warehouse)
    return data.warehouse.publish(
        "place_days", weather.pivot_by_datatype(data.weather())
    )


def weather_calendar_gaps(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Return each location's date ranges with no stored weather, between the first and last day of the whole table."""
    return coverage.find_date_gaps(Dataset(spark, folder, warehouse).weather())


def placeholder_coverage(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Count missing weather values per location and datatype, and how many fall outside the coverage period.

    ``n_outside`` counts the placeholders outside the location's date range in the catalog, which cannot be backfilled.
    """
    data = Dataset(spark, folder, warehouse)
    return coverage.compute_placeholder_stats(data.weather(), data.catalog())


def first_page_loss(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Count how often reading only the first page misses a location's precipitation or temperature.

    Each day with a response counts as seen (on the first page), hidden (on a later page) or absent (on no page yet).
    """
    return stations.first_page_loss(Dataset(spark, folder, warehouse).readings())


def station_daily_summary(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Summarize station readings per location and day, alongside the first reading, which is the one stored."""
    return stations.summarize_daily_readings(
        _read_weather_pages(Dataset(spark, folder, warehouse))
    )


def station_outliers(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Find temperatures more than 15 degrees from their location's daily median, where at least five stations report.

    ``is_first`` flags outliers that come first in their response, which the weather job would therefore store.
    """
    return stations.find_temperature_outliers(
        _read_weather_pages(Dataset(spark, folder, warehouse))
    )


def approx_reading_quantiles(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Estimate reading quantiles per country and datatype, to set local thresholds for heavy rain or heat.

    The percentiles are actual readings with a rank error of at most 0.05%. Counts, minimums and maximums are exact.
    """
    raw_pages = _read_weather_pages(Dataset(spark, folder, warehouse))
    return sketches.estimate_reading_quantiles(
        readings.apply_per_download(
            raw_pages, readings.usable_readings, readings.usable_readings
        )
    )
