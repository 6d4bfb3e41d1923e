"""Queries that expose each job step's intermediate result, for debugging missing rows and incorrect values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raincheck.functions import dates, documents, numbers, places
from raincheck.functions.dates import DayRange
from raincheck.operators import (
    activity,
    catalog,
    events,
    mappings,
    pages,
    profiles,
    readings,
    report,
    weather,
)
from raincheck.operators.catalog import CITIES, COUNTRIES
from raincheck.operators.readings import PLACE_DAY_KEYS, SERIES_KEYS
from raincheck.plans.dataset import Dataset
from raincheck.plans.jobs import PROFILE_DAYS
from raincheck.primitives.rows import first_per_group, get_max_id, with_new_ids
from raincheck.sources.event_files import is_pending_file, read_lines
from raincheck.sources.scratch import checkpoint, stage_as_parquet

SHORT_NAME_PATH = "$[0].address_components[0].short_name"


def events_tsv_scan(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Parse the archive's pending files into typed events, writing invalid lines to ``rejects/scanned_lines``."""
    dataset = Dataset(spark, folder, warehouse)
    parsed = stage_as_parquet(
        events.parse_lines(read_lines(spark, dataset.unpack_archive()))
    )
    dataset.warehouse.publish(
        "rejects/scanned_lines",
        parsed.filter("reason IS NOT NULL").select("path", "reason", "line"),
    )
    return parsed.filter("reason IS NULL").drop("line", "reason")


def surrogate_ids(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Write each line of the pending files with a unique surrogate id greater than any loaded event id."""
    dataset = Dataset(spark, folder, warehouse)
    lines = with_new_ids(
        dataset.inputs.table("event_lines").filter(is_pending_file("path")),
        get_max_id(dataset.events()),
    )
    return dataset.warehouse.publish("numbered_lines", lines)


def events_in_range(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    *,
    days: DayRange = PROFILE_DAYS
) -> DataFrame:
    """Filter events to a range of whole days."""
    return events.filter_by_day_range(Dataset(spark, folder, warehouse).events(), days)


def events_with_users(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Inner join events to stored users, adding the author's profile location."""
    dataset = Dataset(spark, folder, warehouse)
    joined = activity.join_by_author(
        dataset.events(), activity.authors(dataset.users())
    )
    return joined.select("id", "userid", "createdat", "location")


def events_left_users(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Left join events to their authors' stored profiles."""
    dataset = Dataset(spark, folder, warehouse)
    joined = activity.join_by_author(
        dataset.events(), activity.authors(dataset.users()), "left"
    )
    return joined.select(
        "id", "username", "userid", "login", "user_id", "location", "statuscode"
    )


def incomplete_profiles(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Return events whose author has no location and a non-terminal status."""
    dataset = Dataset(spark, folder, warehouse)
    joined = activity.join_by_author(
        dataset.events(), profiles.find_incomplete_authors(dataset.users())
    )
    return joined.select("id", "createdat", "username", "userid", "login", "statuscode")


def distinct_on_username(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    *,
    days: DayRange = PROFILE_DAYS
) -> DataFrame:
    """Return daily profile lookup candidates, keeping the earliest event per day and username."""
    candidate_events = profiles.get_events_with_username(
        incomplete_profiles(spark, folder, warehouse), days
    )
    earliest = first_per_group(
        candidate_events, ["day", "username"], ["createdat", "userid"]
    )
    return earliest.select("day", "username", "userid", "login")


def profile_status(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    *,
    days: DayRange = PROFILE_DAYS
) -> DataFrame:
    """Return the id, location and status code from each candidate's first valid lookup."""
    dataset = Dataset(spark, folder, warehouse)
    candidates = profiles.find_lookup_candidates(
        dataset.events(), dataset.users(), days
    )
    results = profiles.get_candidate_results(candidates, dataset.profile_responses())
    return results.filter("reject_reason IS NULL").select(
        "seq", "id", "login", "location", "code"
    )


def catalog_pages_flatten(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Flatten the downloaded catalog pages into records."""
    return Dataset(spark, folder, warehouse).downloaded_catalog()


def catalog_ndjson_sink(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Overwrite the warehouse's catalog files with the downloaded catalog as NDJSON and return the lines."""
    dataset = Dataset(spark, folder, warehouse)
    dataset.warehouse.catalog.replace(catalog.to_records(dataset.downloaded_catalog()))
    return dataset.warehouse.catalog.read()


def catalog_ndjson_scan(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Read the raw lines of the warehouse's catalog files, seeding them from the input records if needed."""
    dataset = Dataset(spark, folder, warehouse)
    dataset.warehouse.catalog.seed(catalog.replace_line_breaks(dataset.input_records()))
    return dataset.warehouse.catalog.read()


def catalog_typed(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Return the stored catalog records as typed rows."""
    return Dataset(spark, folder, warehouse).catalog()


def country_code(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Extract the country code from each catalog record's id."""
    records = Dataset(spark, folder, warehouse).catalog()
    return records.select("category", "id", places.country_code("id").alias("code"))


def city_name(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Return each catalog city's name with its suffix stripped."""
    cities = Dataset(spark, folder, warehouse).catalog(CITIES)
    return cities.select(
        "id", "name", places.strip_city_suffix("name").alias("bare_name")
    )


def page_metadata(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Return the pagination metadata of each downloaded weather page, using defaults where it is missing."""
    return pages.decode_pages(Dataset(spark, folder, warehouse).weather_pages()).drop(
        "body"
    )


def json_path_text(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    *,
    path: str = SHORT_NAME_PATH
) -> DataFrame:
    """Extract the text at a JSON path from each geocoder response, including fields not in the typed table."""
    responses = Dataset(spark, folder, warehouse).locations()
    return responses.select(
        "location", documents.extract_json_text("data", path).alias("text")
    )


def geocode_components(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Explode each location's first geocoder result into one row per address component."""
    geocoded = Dataset(spark, folder, warehouse).geocodes()
    components = geocoded.selectExpr(
        "location", "shortname", "posexplode(components) AS (i, part)"
    )
    return components.selectExpr(
        "location",
        "shortname",
        "i + 1 AS position",
        "part.short_name",
        "array_join(part.types, ' ') AS types",
    )


def component_count(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Return the number of address components for each location."""
    return (
        Dataset(spark, folder, warehouse).geocodes().select("location", "n_components")
    )


def has_component_type(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Flag whether each location has the address component types used for matching."""
    types = {
        "has_country": places.COUNTRY,
        "has_state": places.STATE,
        "has_minor_division": places.MINOR_DIVISION,
    }
    flags = (
        places.has_component_type("components", type_).alias(name)
        for name, type_ in types.items()
    )
    return Dataset(spark, folder, warehouse).geocodes().select("location", *flags)


def country_geocodes(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Return the locations eligible for country matching."""
    return (
        Dataset(spark, folder, warehouse)
        .geocodes()
        .filter("country_like")
        .select("location", "shortname")
    )


def city_geocodes(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Return the locations eligible for city matching."""
    return (
        Dataset(spark, folder, warehouse)
        .geocodes()
        .filter("city_like")
        .select("location", "shortname")
    )


def _match_locations(data: Dataset, category: str) -> DataFrame:
    return mappings.all_spellings_mapping(data.own_geocodes(), data.catalog(category))


def country_matches(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Return all matches between profile locations and catalog countries."""
    return _match_locations(Dataset(spark, folder, warehouse), COUNTRIES).drop(
        "kind", "components"
    )


def city_matches(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Return all matches between profile locations and catalog cities."""
    return _match_locations(Dataset(spark, folder, warehouse), CITIES).drop(
        "kind", "components"
    )


def distinct_on_country(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Return the matches deduplicated to one per country."""
    return (
        Dataset(spark, folder, warehouse).mapping(COUNTRIES).drop("kind", "components")
    )


def distinct_on_city(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Return the matches deduplicated to one per city."""
    return Dataset(spark, folder, warehouse).mapping(CITIES).drop("kind", "components")


def location_resolve(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Resolve each mapped location to the ids and names of its cities, falling back to its country."""
    return Dataset(spark, folder, warehouse).places()


def geolocated_events(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Return individual events joined to their places, before daily aggregation."""
    dataset = Dataset(spark, folder, warehouse)
    joined = activity.join_events_to_places(
        dataset.events(), dataset.users(), dataset.places()
    )
    return joined.select("id", "day", *activity.PLACE_COLUMNS)


def activity_counts(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Count events and authors by day, profile location and place. Unmatched locations have null place columns."""
    dataset = Dataset(spark, folder, warehouse)
    counts = activity.count_events_per_text(
        events.filter_by_day_range(dataset.events(), dates.ALL_DAYS),
        dataset.users(),
        "day",
    )
    joined = counts.join(
        dataset.places().withColumnRenamed("profile_location", "location"),
        "location",
        "left",
    )
    return joined.select(
        "location",
        "day",
        "country",
        "country_nid",
        "city",
        "city_nid",
        "n_events",
        "n_users",
    )


def null_to_empty(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Return daily activity with empty strings for a missing city or country, for consumers without null support."""
    return Dataset(spark, folder, warehouse).activity().fillna("")


def weather_presence_counts(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Count stored weather rows per place and day. The weather lookup is skipped if any row exists."""
    daily_weather = weather.select_daily_weather(
        Dataset(spark, folder, warehouse).weather()
    )
    return daily_weather.groupBy(*PLACE_DAY_KEYS).agg(F.count("*").alias("n_rows"))


def pending_weather(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    *,
    days: DayRange = dates.ALL_DAYS
) -> DataFrame:
    """Return the daily activity that has no stored weather yet."""
    return Dataset(spark, folder, warehouse).pending_activity(days)


def first_page_limit(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    *,
    page_size: int = readings.PAGE_SIZE
) -> DataFrame:
    """Return the readings that fit on the first page of each response."""
    return (
        Dataset(spark, folder, warehouse).readings().filter(F.col("pos") <= page_size)
    )


def first_measurement(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Return the first reading per place, day and datatype, whether or not it is valid."""
    return readings.get_first_readings(Dataset(spark, folder, warehouse).readings())


def measurement_decimal(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Return each reading with its value converted to the storage type and an overflow flag."""
    columns = [
        numbers.to_stored_value("value").alias("stored"),
        numbers.overflows("value").alias("overflows"),
    ]
    return (
        Dataset(spark, folder, warehouse)
        .readings()
        .select(*PLACE_DAY_KEYS, "page_offset", "pos", "value", *columns)
    )


def activity_with_readings(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Inner join daily activity to weather responses, adding the first raw precipitation and temperature values."""
    dataset = Dataset(spark, folder, warehouse)
    joined = dataset.activity().join(dataset.answers(), PLACE_DAY_KEYS)
    return joined.selectExpr(
        *PLACE_DAY_KEYS, "count", "seq", "PRCP.value AS prcp", "TAVG.value AS tavg"
    )


def measurements_densify(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Build a precipitation and a temperature row for each place and day with a response, including placeholders."""
    dataset = Dataset(spark, folder, warehouse)
    return weather.build_candidate_rows(dataset.activity(), dataset.answers())


def weather_insert_ignore(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Return the candidate weather rows whose key is not already stored, deduplicated by key."""
    dataset = Dataset(spark, folder, warehouse)
    new_rows = weather.find_rows_to_insert(
        checkpoint(weather.build_candidate_rows(dataset.activity(), dataset.answers())),
        dataset.weather(),
    )
    return new_rows.select(*SERIES_KEYS, "value", "location_name", "count")


def day_spine(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Build a date spine from each place's first to last stored weather day, with half-open timestamp bounds."""
    date_ranges = weather.select_daily_weather(
        Dataset(spark, folder, warehouse).weather()
    ).groupBy("location_id")
    date_ranges = date_ranges.agg(
        F.min("day").alias("first"), F.max("day").alias("last")
    )
    days = date_ranges.select(
        "location_id", F.explode(dates.date_sequence("first", "last")).alias("day")
    )
    return days.selectExpr(
        "*",
        "cast(day AS timestamp_ntz) AS begins",
        "cast(day + 1 AS timestamp_ntz) AS ends",
    )


def day_format(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Format each event's timestamp as the day- and second-precision strings used in lookups."""
    columns = [
        dates.day_text("createdat").alias("day_text"),
        dates.second_text("createdat").alias("second_text"),
    ]
    return Dataset(spark, folder, warehouse).events().select("id", *columns)


def weekday(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Return the day of the week for each stored weather row (Sunday = 0)."""
    return (
        Dataset(spark, folder, warehouse)
        .weather()
        .select("id", "day", dates.weekday("day").alias("weekday"))
    )


def weather_by_datatype(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    *,
    datatype: str = readings.RAIN
) -> DataFrame:
    """Return the stored weather rows for one datatype, using the report's column names."""
    return report.select_measurements(
        Dataset(spark, folder, warehouse).weather(), datatype
    )


def location_row_counts(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Count stored weather rows per place name."""
    return report.count_rows_per_name(Dataset(spark, folder, warehouse).weather())


def weather_with_location_count(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Return each stored weather row with the row count for its place name."""
    weather_df = Dataset(spark, folder, warehouse).weather()
    return report.with_location_count(weather_df, weather_df, spread_by="id")


def report_order(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Return the precipitation report's distinct rows in report order, each with its rank and occurrence count."""
    return report.rank_distinct_measurements(
        Dataset(spark, folder, warehouse).weather()
    ).orderBy("report_rank")
