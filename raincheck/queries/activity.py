"""Activity metrics by day, place and account.

Events are joined to users by an exact string match of ``userid`` to the user id, and are geolocated solely from the
author's profile location. Events are not deduplicated.
"""

from pyspark.sql import DataFrame, SparkSession

from raincheck.analysis import accounts, coverage, regions, sessions, sketches
from raincheck.functions.dates import ALL_DAYS, DayRange
from raincheck.operators import activity, mappings, matching, profiles, readings
from raincheck.operators.events import filter_by_day_range
from raincheck.operators.geocodes import countries_by_text
from raincheck.plans.dataset import Dataset
from raincheck.primitives.skew import salted_join
from raincheck.sources.scratch import stage_as_parquet


def _get_author_countries(data: Dataset) -> DataFrame:
    """Return each geolocated author's country, staged as Parquet so that join planning uses its actual size."""
    return stage_as_parquet(
        activity.join_users_by_text(
            data.users(), countries_by_text(data.geocodes()), "location"
        ).drop("location")
    )


def daily_geo_activity(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    *,
    days: DayRange = ALL_DAYS
) -> DataFrame:
    """Count events per day and catalog place, for comparison with the weather.

    An event counts for a place if its author's profile location exactly matches the one mapped to that place. Cities
    take precedence over countries, and cities with the same name each get the full count. Undated events are excluded.
    """
    return Dataset(spark, folder, warehouse).activity(days)


def daily_activity_all_spellings(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    *,
    days: DayRange = ALL_DAYS
) -> DataFrame:
    """Count events per day and catalog place across all profile locations that match the place.

    Compare with ``daily_geo_activity`` to see how many events are dropped by mapping only one spelling. Each row also
    includes distinct author and spelling counts.
    """
    data = Dataset(spark, folder, warehouse)
    return activity.aggregate_activity_all_spellings(
        data.events(), data.users(), data.geocodes(), data.catalog(), days
    )


def daily_activity_best_places(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    *,
    days: DayRange = ALL_DAYS
) -> DataFrame:
    """Count events per day and place, mapping each profile location to one place with ``best_place_match``.

    Events are not double-counted across places with the same name, and small towns fall back to a nearby city or to
    their country. A refresh with ``--matching best-place`` writes these counts.
    """
    data = Dataset(spark, folder, warehouse)
    places = mappings.places_by_text(
        matching.best_place_mapping(data.geocodes(), data.catalog(), data.crosswalk())
    )
    counts = activity.merge_spellings(
        activity.daily_activity(data.events(), data.users(), places, days)
    )
    return counts.select("day", "location_id", "count")


def event_geolocation_funnel(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Count the events dropped at each geolocation stage, per day.

    Every event has exactly one outcome, from ``unknown_author`` to ``counted``, so each day's shares sum to 1.
    Undated events are grouped under a null day.
    """
    data = Dataset(spark, folder, warehouse)
    match_status = mappings.get_match_status(data.own_geocodes(), data.catalog())
    return coverage.compute_event_funnel(data.events(), data.users(), match_status)


def events_with_weather(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Publish geolocated events enriched with their place and that day's precipitation and temperature.

    The output has one row per event and place. Weather values are the first valid readings from any landed page.
    Events without readings are kept with null values.
    """
    data = Dataset(spark, folder, warehouse)
    geolocated_events = activity.join_events_to_places(
        data.events(), data.users(), data.places()
    )
    columns = ["id", "location_id", "userid", "type", "createdat"]
    enriched = readings.with_first_values(
        geolocated_events.select(*columns, "day"),
        readings.filter_valid_readings(data.readings()),
    )
    return data.warehouse.publish(
        "events_with_weather", enriched.select(*columns, "prcp", "tavg")
    )


def activity_by_location_asof(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Count daily events per country, using each author's location as of the event time.

    Uses the latest profile lookup at or before the event, falling back to the stored profile if there is none.
    ``n_reassigned`` counts the events for which the stored profile alone would give a different or null country.
    """
    data = Dataset(spark, folder, warehouse)
    observations = profiles.get_location_observations(data.profile_results())
    return regions.compute_activity_as_of(
        data.events(), data.users(), data.geocodes(), observations
    )


def top_places_per_day(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Return the ten most active cities per day, with their share of all city events and previous day's count."""
    return regions.get_top_cities(Dataset(spark, folder, warehouse).activity())


def monthly_place_rollup(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Roll up monthly event and author counts by locality, state, country and world, without using the catalog.

    Includes every event with a geocoded country. ``level`` distinguishes subtotal rows from rows with an unknown
    state or locality, since both use null.
    """
    data = Dataset(spark, folder, warehouse)
    return regions.compute_monthly_rollup(data.events(), data.users(), data.geocodes())


def language_mix_by_country(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Compare each country's programming language shares with the global shares, based on push events.

    Shares use distinct authors rather than pushes, so that a bot counts only once. A ``lift`` above 1 means the
    language is overrepresented in that country.
    """
    data = Dataset(spark, folder, warehouse)
    return regions.compute_language_shares(data.events(), data.users(), data.geocodes())


def local_hour_activity(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Aggregate activity by country, local weekday and hour, since events are in UTC and weather days are local.

    The UTC offset is estimated as one hour per 15 degrees of longitude. ``n_other_day`` counts the events whose local
    and UTC dates differ, which risk being joined to the wrong day's weather.
    """
    data = Dataset(spark, folder, warehouse)
    return regions.compute_activity_by_local_hour(
        data.events(), data.users(), data.geocodes()
    )


def dominant_accounts(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Find the days and places where one account has the majority of events, with the count excluding that account.

    Such days say little about weather effects. Days with fewer than five events are excluded.
    """
    data = Dataset(spark, folder, warehouse)
    return accounts.dominant_accounts(data.events(), data.users(), data.places())


def user_rain_sensitivity(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Compute each user's ratio of wet-day to dry-day event rates, including days with no events.

    Days come from the landed readings, because the stored weather only covers days with activity. Requires both wet
    and dry days per place, and at least one event per user on those days.
    """
    data = Dataset(spark, folder, warehouse)
    valid_readings = readings.filter_valid_readings(data.readings())
    return accounts.rain_sensitivity(
        data.events(), data.users(), data.mapping_in_use(), valid_readings
    )


def approx_active_users(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Estimate distinct authors and repositories per country and week, along with the exact event count.

    Weeks start on Monday. Small counts are exact and large ones have a standard error of about 1%.
    """
    data = Dataset(spark, folder, warehouse)
    geolocated_events = activity.join_by_author(
        filter_by_day_range(data.events(), ALL_DAYS), _get_author_countries(data)
    )
    return sketches.estimate_weekly_distinct_counts(geolocated_events)


def approx_rolling_active_users(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Publish author sketches per country and day, and estimate rolling 7-day and 28-day distinct authors.

    Sketches are mergeable, so any other date range can be estimated from the stored table without rescanning events.
    """
    data = Dataset(spark, folder, warehouse)
    user_days = (
        filter_by_day_range(data.events(), ALL_DAYS)
        .groupBy("userid", "day")
        .count()
        .join(_get_author_countries(data), "userid")
    )
    return sketches.estimate_rolling_users(
        data.warehouse.publish(
            "daily_author_sketches", sketches.build_daily_sketches(user_days)
        )
    )


def work_sessions(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Sessionize each author's events, splitting on gaps over 30 minutes, to measure time rather than event counts.

    Each session includes the author's best-matching place and its first valid precipitation reading on the session's
    start date, or nulls where unavailable.
    """
    data = Dataset(spark, folder, warehouse)
    best_matches = matching.match_best_places(
        stage_as_parquet(data.geocodes()), data.catalog(), data.crosswalk()
    )
    places = stage_as_parquet(
        best_matches.selectExpr("location", "n_id AS location_id")
    )
    author_places = salted_join(
        activity.authors(data.users()),
        places,
        ["location"],
        "left",
        spread_by=["userid"],
    )
    sessions_with_place = sessions.sessionize_events(data.events()).join(
        author_places.select("userid", "user_id", "location_id"), "userid"
    )
    sessions_with_day = sessions_with_place.selectExpr(
        "*", "date(session_start) AS day"
    )
    daily_rain = readings.pivot_first_values(
        readings.filter_valid_readings(data.readings()), [readings.RAIN]
    )
    joined = salted_join(
        sessions_with_day,
        daily_rain,
        readings.PLACE_DAY_KEYS,
        "left",
        spread_by=["userid"],
        costly=True,
    )
    return joined.select(
        "user_id", "session_start", "session_end", "n_events", "location_id", "prcp"
    )
