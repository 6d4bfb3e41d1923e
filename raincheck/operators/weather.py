"""The weather table: find missing rows and build inserts and updates from API responses.

The table has one row per place, day and datatype, so a place's row count is bounded by the number of days.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincheck import schemas
from raincheck.functions.dates import (
    ALL_DAYS,
    DayRange,
    day_text,
    parse_iso_timestamp,
    weekday,
)
from raincheck.functions.numbers import overflows, to_stored_value
from raincheck.operators.pages import deduplicate_pages, find_unreadable_pages
from raincheck.operators.readings import (
    PAGE_SIZE,
    PLACE_DAY_KEYS,
    SERIES_KEYS,
    STORED_DATATYPES,
    decode_weather_pages,
    get_first_readings,
    flatten_readings,
    filter_valid_readings,
    with_page_day,
)
from raincheck.primitives.pruning import prune_by_day, prune_by_key
from raincheck.primitives.rows import first_per_group, with_new_ids
from raincheck.primitives.skew import salted_join

# Parameters for every weather API request: daily summaries in metric units.
DATASET = "GHCND"
UNITS = "metric"

WEATHER_COLUMNS = schemas.column_names(schemas.LOCATION_WEATHER)


def select_daily_weather(weather: DataFrame, datatype: str | None = None) -> DataFrame:
    """Return the weather rows with ``day`` cast to a date, optionally filtered to one datatype."""
    rows = (
        weather if datatype is None else weather.filter(F.col("datatype") == datatype)
    )
    return rows.withColumn("day", F.col("day").cast("date"))


def _cast_day_to_timestamp(df: DataFrame) -> DataFrame:
    return df.withColumn("day", F.col("day").cast("timestamp_ntz"))


def pending_activity(
    activity: DataFrame, weather: DataFrame, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Return the daily activity with no stored weather that day for either its city or its country.

    Two equi-joins replace a single OR join, which could only use the day as its join key. Rows without a country
    fall back to their own id to avoid skew on null keys.
    """
    existing_keys = (
        select_daily_weather(weather).filter(days.covers("day")).select(PLACE_DAY_KEYS)
    )
    return (
        activity.filter(days.covers("day"))
        .join(existing_keys, PLACE_DAY_KEYS, "left_anti")
        .withColumn("wider_id", F.coalesce("country_nid", "location_id"))
        .join(
            existing_keys.withColumnRenamed("location_id", "wider_id"),
            ["wider_id", "day"],
            "left_anti",
        )
        .select(activity.columns)
    )


def build_lookup_requests(pending: DataFrame, responses: DataFrame) -> DataFrame:
    """Build a request for each pending place and day. ``landed`` flags those that already have a response."""
    return pending.join(
        responses.select(*PLACE_DAY_KEYS, "seq"), PLACE_DAY_KEYS, "left"
    ).select(
        "location_id",
        day_text("day").alias("startdate"),
        day_text("day").alias("enddate"),
        F.lit(DATASET).alias("datasetid"),
        F.lit(UNITS).alias("units"),
        F.lit(PAGE_SIZE).alias("page_limit"),
        "count",
        F.col("seq").isNotNull().alias("landed"),
    )


def decode_weather_responses(
    pages: DataFrame, days: DayRange = ALL_DAYS, all_pages: bool = False
) -> DataFrame:
    """Parse the first pages, or all pages, keeping the first result of each stored datatype as a column."""
    selected_pages = with_page_day(
        pages if all_pages else pages.filter("page_offset = 1")
    ).filter(days.covers("day"))
    first_result_exprs = (
        f"get(filter(results, r -> r.datatype = '{datatype}'), 0) AS {datatype}"
        for datatype in STORED_DATATYPES
    )
    return decode_weather_pages(selected_pages).selectExpr(
        "seq", *PLACE_DAY_KEYS, "page_offset", "readable", "body", *first_result_exprs
    )


def get_first_responses(decoded: DataFrame, all_pages: bool = False) -> DataFrame:
    """Return one response for each place and day that has a readable first page.

    A datatype absent from the first page is treated as missing, unless ``all_pages`` allows a later page to supply it.
    """
    unique_pages = deduplicate_pages(decoded, PLACE_DAY_KEYS)
    if not all_pages:
        return unique_pages.filter("page_offset = 1").select(
            *PLACE_DAY_KEYS, "seq", *STORED_DATATYPES
        )
    first_result_exprs = (
        F.expr(
            f"min_by({datatype}, page_offset) FILTER (WHERE {datatype} IS NOT NULL) AS {datatype}"
        )
        for datatype in STORED_DATATYPES
    )
    responses = unique_pages.groupBy(*PLACE_DAY_KEYS).agg(
        F.expr("min(seq) FILTER (WHERE page_offset = 1) AS seq"), *first_result_exprs
    )
    return responses.filter("seq IS NOT NULL")


def build_candidate_rows(activity: DataFrame, responses: DataFrame) -> DataFrame:
    """Build one row per stored datatype for each activity row with a response. Missing results become placeholders.

    Activity without a response is skipped, because a placeholder would prevent the lookup from ever being made.
    """
    stack_args = ", ".join(f"'{datatype}', {datatype}" for datatype in STORED_DATATYPES)
    unpivoted = activity.join(responses, PLACE_DAY_KEYS).selectExpr(
        "*", f"stack({len(STORED_DATATYPES)}, {stack_args}) AS (datatype, result)"
    )
    return unpivoted.select(
        "seq",
        F.col("day").alias("activity_day"),
        F.col("result.value").alias("reading"),
        "datatype",
        F.coalesce(parse_iso_timestamp("result.date").cast("date"), "day")
        .cast("timestamp_ntz")
        .alias("day"),
        to_stored_value("result.value").alias("value"),
        "location_name",
        "location_id",
        F.col("count").cast("int"),
    )


def rejects(decoded: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return rejects for unreadable pages and for candidate readings that overflowed and became placeholders."""
    detail_expr = (
        "concat_ws(' ', location_id, activity_day, datatype, reading) AS detail"
    )
    overflow_rejects = candidates.filter(overflows("reading")).selectExpr(
        "seq", "'overflow' AS reason", detail_expr
    )
    return find_unreadable_pages(decoded).unionByName(overflow_rejects)


def find_rows_to_insert(
    candidates: DataFrame, weather: DataFrame, priority: str = "activity_day"
) -> DataFrame:
    """Deduplicate candidates by key, keeping the lowest ``priority`` value, and exclude keys already stored."""
    existing_keys = prune_by_key(weather.select(SERIES_KEYS), candidates, SERIES_KEYS)
    return first_per_group(candidates, SERIES_KEYS, [priority]).join(
        existing_keys, SERIES_KEYS, "left_anti"
    )


def build_insert_rows(
    candidates: DataFrame,
    weather: DataFrame,
    last_id: int,
    priority: str = "activity_day",
) -> DataFrame:
    """Assign ids above ``last_id`` to the rows from ``find_rows_to_insert``. Only reads weather for candidate days."""
    new_rows = find_rows_to_insert(
        candidates, prune_by_day(weather, candidates), priority
    )
    return with_new_ids(new_rows, last_id).select(WEATHER_COLUMNS)


def find_changed_counts(weather: DataFrame, activity: DataFrame) -> DataFrame:
    """Return stored rows whose count differs from the activity count, with the new ``count`` and the ``old_count``."""
    new_counts = _cast_day_to_timestamp(activity).select(
        *PLACE_DAY_KEYS, F.col("count").cast("int")
    )
    return (
        weather.withColumnRenamed("count", "old_count")
        .join(new_counts, PLACE_DAY_KEYS)
        .filter("count != old_count")
    )


def fill_placeholders(weather: DataFrame, pages: DataFrame) -> DataFrame:
    """Return placeholders that have a usable reading in the raw pages, with its ``value``, ``station`` and ``pos``.

    Only pages that match a placeholder's place and day are parsed.
    """
    placeholders = weather.filter("value IS NULL").drop("value")
    matched_pages = salted_join(
        with_page_day(pages),
        select_daily_weather(placeholders).select(PLACE_DAY_KEYS),
        PLACE_DAY_KEYS,
        "left_semi",
        spread_by=["seq"],
    )
    first_readings = get_first_readings(
        filter_valid_readings(flatten_readings(decode_weather_pages(matched_pages)))
    )
    values = _cast_day_to_timestamp(first_readings).select(
        *SERIES_KEYS, to_stored_value("value").alias("value"), "station", "pos"
    )
    return placeholders.join(values, SERIES_KEYS)


def pivot_by_datatype(weather: DataFrame) -> DataFrame:
    """Pivot to one row per place and day, with a single activity count and a column for each datatype."""
    agg_exprs = (
        F.expr(f"max(if(datatype = '{datatype}', value, NULL)) AS {datatype.lower()}")
        for datatype in STORED_DATATYPES
    )
    return (
        select_daily_weather(weather)
        .groupBy(*PLACE_DAY_KEYS)
        .agg(
            F.min("location_name").alias("location_name"),
            weekday("day").alias("weekday"),
            F.max("count").alias("count"),
            *agg_exprs,
        )
    )
