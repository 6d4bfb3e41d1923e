"""Extract station readings from raw weather pages.

A download is all pages for one place and day. A reading is *valid* if it is complete, within the storable range and
dated that day. It is *usable* if it is its station's first valid reading of that datatype in the download.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raincheck import schemas
from raincheck.functions.dates import parse_iso_timestamp
from raincheck.functions.numbers import MAX_STORED_VALUE
from raincheck.operators.pages import decode_pages, deduplicate_pages
from raincheck.primitives.rows import first_per_group, disable_broadcast
from raincheck.primitives.skew import Step, apply_per_key, salted_join

# Weather API datatypes for precipitation and for mean, maximum and minimum temperature.
RAIN = "PRCP"
TEMPERATURE = "TAVG"
TEMPERATURES = (TEMPERATURE, "TMAX", "TMIN")
STORED_DATATYPES = (RAIN, TEMPERATURE)

PAGE_SIZE = 25
PLACE_DAY_KEYS = ["location_id", "day"]
SERIES_KEYS = [*PLACE_DAY_KEYS, "datatype"]
STATION_SERIES_KEYS = [*SERIES_KEYS, "station"]

_IS_VALID_READING = (
    f"(datatype IS NOT NULL AND station IS NOT NULL AND abs(value) <= {MAX_STORED_VALUE}D"
    " AND date(reading_date) <=> day) IS TRUE"
)

# Pack position and page offset into one sort key so the first reading can be found with a hash aggregate.
RESPONSE_ORDER = "shiftleft(bigint(pos), 32) + page_offset"


def with_page_day(pages: DataFrame) -> DataFrame:
    """Cast the requested ``day`` of each raw page to a date."""
    return pages.withColumn("day", F.col("day").cast("date"))


def decode_weather_pages(pages: DataFrame) -> DataFrame:
    """Parse raw weather pages."""
    return decode_pages(with_page_day(pages), schemas.READING)


def flatten_readings(decoded: DataFrame) -> DataFrame:
    """Explode the first readable copy of each page into one row per result, with its response position ``pos``."""
    results = deduplicate_pages(decoded, PLACE_DAY_KEYS).selectExpr(
        *PLACE_DAY_KEYS,
        "page_offset",
        "day || 'T00:00:00' AS midnight",
        "posexplode(results) AS (i, result)",
    )
    # Fast path: nearly all results are dated midnight of the page's day, and comparing is much cheaper than parsing.
    midnight_timestamp = F.when(
        F.col("result.date") == F.col("midnight"), F.col("day").cast("timestamp_ntz")
    )
    return results.select(
        *PLACE_DAY_KEYS,
        "page_offset",
        F.expr("page_offset + i AS pos"),
        midnight_timestamp.otherwise(parse_iso_timestamp("result.date")).alias(
            "reading_date"
        ),
        "result.datatype",
        "result.station",
        "result.value",
    )


def apply_per_download(
    pages: DataFrame, single_task_step: Step, distributed_step: Step
) -> DataFrame:
    """Apply a step to the readings of each download. See ``skew.apply_per_key`` for the two step variants.

    A non-skewed download is shuffled once, as pages. Its far more numerous readings are never shuffled.
    """

    def with_decoding(step: Step) -> Step:
        return lambda raw_pages: step(
            flatten_readings(decode_pages(raw_pages, schemas.READING))
        )

    return apply_per_key(
        with_page_day(pages),
        PLACE_DAY_KEYS,
        with_decoding(single_task_step),
        with_decoding(distributed_step),
        PAGE_SIZE,
    )


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Return the valid readings. The first in a series is always usable, so finding it needs no deduplication."""
    return readings.filter(_IS_VALID_READING)


def usable_readings(readings: DataFrame) -> DataFrame:
    """Return the first valid reading for each place, day, datatype and station."""
    return first_per_group(
        filter_valid_readings(readings), STATION_SERIES_KEYS, ["pos", "page_offset"]
    ).drop("reading_date")


def flag_usable_readings(pages: DataFrame) -> DataFrame:
    """Return all readings in the raw pages with a boolean ``usable`` column."""

    def flag_with_window(readings: DataFrame) -> DataFrame:
        valid_first_window = Window.partitionBy(*STATION_SERIES_KEYS).orderBy(
            F.desc("usable"), "pos", "page_offset"
        )
        validated = readings.withColumn("usable", F.expr(_IS_VALID_READING))
        return validated.withColumn(
            "usable", F.col("usable") & (F.row_number().over(valid_first_window) == 1)
        )

    def flag_with_join(readings: DataFrame) -> DataFrame:
        # The join key is unique, so there is no skew even if one station accounts for the whole download.
        join_keys = [*PLACE_DAY_KEYS, "page_offset", "pos"]
        usable = disable_broadcast(
            usable_readings(readings).selectExpr(*join_keys, "true AS usable")
        )
        return readings.join(usable, join_keys, "left").fillna(False, ["usable"])

    return apply_per_download(pages, flag_with_window, flag_with_join)


def get_first_readings(readings: DataFrame) -> DataFrame:
    """Return the first reading for each place, day and datatype, without averaging across stations."""
    return first_per_group(readings, SERIES_KEYS, ["pos", "page_offset"])


def pivot_first_values(
    readings: DataFrame, datatypes: Sequence[str] = STORED_DATATYPES
) -> DataFrame:
    """Pivot to one row per place and day, with the first value of each datatype in a column such as ``prcp``."""
    agg_exprs = (
        F.expr(
            f"min_by(value, {RESPONSE_ORDER}) FILTER (WHERE datatype = '{datatype}') AS {datatype.lower()}"
        )
        for datatype in datatypes
    )
    return (
        readings.filter(F.col("datatype").isin(*datatypes))
        .groupBy(*PLACE_DAY_KEYS)
        .agg(*agg_exprs)
    )


def with_first_values(events: DataFrame, readings: DataFrame) -> DataFrame:
    """Left join individual events to ``pivot_first_values`` on place and day. Unmatched events get nulls."""
    return salted_join(
        events,
        pivot_first_values(readings),
        PLACE_DAY_KEYS,
        "left",
        spread_by=["id"],
        costly=True,
    )
