"""Aggregate event counts by author, profile location and place.

Events are pre-aggregated by author before the join with users, and by profile location before the join with places.
This avoids skew: a bot or a very common location contributes one row per day to each join, regardless of its event
count. Each author has one profile location, so distinct author counts are additive across locations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincheck.functions.dates import ALL_DAYS, DayRange
from raincheck.operators.events import filter_by_day_range
from raincheck.operators.mappings import build_catalog_keys, with_match_flags
from raincheck.primitives.skew import salted_join
from raincheck.sources.scratch import stage_as_parquet

PLACE_COLUMNS = [
    "location_id",
    "location_name",
    "profile_location",
    "country",
    "country_nid",
    "city",
    "city_nid",
]


def authors(users: DataFrame) -> DataFrame:
    """Return users keyed by the events' ``userid``. IDs are compared as strings, so ``007`` does not match user 7."""
    return users.selectExpr(
        "string(id) AS userid", "id AS user_id", "login", "location", "statuscode"
    )


def count_users_per_text(users: DataFrame) -> DataFrame:
    """Count users (``n_users``) per non-null profile ``location``."""
    return (
        users.filter("location IS NOT NULL")
        .groupBy("location")
        .agg(F.count("*").alias("n_users"))
    )


def count_events_per_author(
    events: DataFrame, users: DataFrame, *group_cols: str, how: str = "inner"
) -> DataFrame:
    """Count events (``n_events``) by author and ``group_cols``, then join the author's profile."""
    return (
        events.groupBy("userid", *group_cols)
        .agg(F.count("*").alias("n_events"))
        .join(authors(users), "userid", how)
    )


def count_events_per_text(
    events: DataFrame, users: DataFrame, *group_cols: str
) -> DataFrame:
    """Count events (``n_events``) and distinct authors (``n_users``) by profile ``location`` and ``group_cols``."""
    author_counts = count_events_per_author(
        events, users.filter("location IS NOT NULL"), *group_cols
    )
    return author_counts.groupBy("location", *group_cols).agg(
        F.sum("n_events").alias("n_events"), F.count("*").alias("n_users")
    )


def join_places(location_aggregates: DataFrame, places: DataFrame) -> DataFrame:
    """Join aggregates by profile location to places, producing one row per matching place."""
    return location_aggregates.withColumnRenamed("location", "profile_location").join(
        places, "profile_location"
    )


def daily_activity(
    events: DataFrame,
    users: DataFrame,
    places: DataFrame,
    day_range: DayRange = ALL_DAYS,
) -> DataFrame:
    """Return the daily event ``count`` for each row of ``mappings.places_by_text``.

    Users are filtered to those with a place before the join with events. Each location's places are collected into
    one array, so places that share a name fan out only after aggregation.
    """
    places_by_location = places.groupBy("profile_location").agg(
        F.sort_array(F.collect_list(F.struct("*"))).alias("places")
    )
    author_counts = (
        filter_by_day_range(events, day_range)
        .groupBy("userid", "day")
        .count()
        .join(join_users_by_text(users, places_by_location), "userid")
    )
    daily_counts = author_counts.groupBy("day", "places").agg(
        F.sum("count").alias("count")
    )
    return daily_counts.select("day", F.inline("places"), "count").select(
        "day", *PLACE_COLUMNS, "count"
    )


def merge_spellings(activity: DataFrame) -> DataFrame:
    """Roll up ``daily_activity`` by day and place, for mappings with several profile locations per place."""
    attribute_aggs = (
        F.min(column).alias(column)
        for column in PLACE_COLUMNS
        if column != "location_id"
    )
    return activity.groupBy("day", "location_id").agg(
        *attribute_aggs, F.sum("count").alias("count")
    )


def aggregate_activity_all_spellings(
    events: DataFrame,
    users: DataFrame,
    geocodes: DataFrame,
    catalog: DataFrame,
    day_range: DayRange = ALL_DAYS,
) -> DataFrame:
    """Count events, authors and spellings by day and place, across all matching profile locations.

    Counts are aggregated by name before the catalog join to avoid a many-to-many join between spellings and places
    that share a name.
    """
    matched_names = with_match_flags(geocodes, catalog).filter("matched")
    matched_names = matched_names.selectExpr(
        "location", "shortname", "if(city_matched, 'city', 'country') AS kind"
    )
    sum_aggs = [
        F.sum(column).alias(column) for column in ("count", "n_users", "n_spellings")
    ]
    return (
        count_events_per_text(filter_by_day_range(events, day_range), users, "day")
        .selectExpr(
            "location", "day", "n_events AS count", "n_users", "1L AS n_spellings"
        )
        .join(matched_names, "location")
        .groupBy("kind", "shortname", "day")
        .agg(*sum_aggs)
        .join(build_catalog_keys(catalog), ["kind", "shortname"])
        .groupBy("day", F.col("n_id").alias("location_id"))
        .agg(*sum_aggs)
    )


def join_users_by_text(
    users: DataFrame, location_lookup: DataFrame, join_key: str = "profile_location"
) -> DataFrame:
    """Join each ``userid`` to its matching rows in a table keyed by profile location."""
    user_locations = (
        authors(users)
        .filter("location IS NOT NULL")
        .selectExpr("userid", f"location AS {join_key}")
    )
    return salted_join(
        user_locations, location_lookup, [join_key], spread_by=["userid"]
    )


def join_by_author(
    events: DataFrame,
    author_lookup: DataFrame,
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join individual events to a table keyed by ``userid``, salting the most active accounts to mitigate skew."""
    return salted_join(
        events, author_lookup, ["userid"], how, spread_by=["id"], like=like
    )


def join_events_to_places(
    events: DataFrame, users: DataFrame, places: DataFrame
) -> DataFrame:
    """Return one row per dated event and place, using the same attribution as ``daily_activity``."""
    return join_by_author(
        filter_by_day_range(events, ALL_DAYS),
        stage_as_parquet(join_users_by_text(users, places)),
    )
