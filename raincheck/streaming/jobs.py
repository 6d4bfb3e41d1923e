"""Entry points that connect the streaming jobs to their sources.

Each job gets its static tables and warehouse from a ``Dataset`` and monitors a ``landing`` directory. For
``ingest_events``, this is the event archive. For the others, it has a ``<table>.parquet`` subdirectory per input stream.
"""

from pyspark.sql.streaming import DataStreamWriter

from raincheck.functions.dates import DayRange
from raincheck.plans.dataset import Dataset
from raincheck.plans.jobs import PROFILE_DAYS, WEATHER_DAYS
from raincheck.sources.event_files import stream_lines
from raincheck.sources.inputs import Inputs
from raincheck.streaming import activity, events, profiles, weather


def _build_locator(data: Dataset, job_name: str) -> activity.Locator:
    return activity.Locator(
        data.users(), data.places(), data.events(), data.warehouse, job_name
    )


def ingest_events(data: Dataset, landing: Inputs) -> DataStreamWriter:
    """Ingest event files into the events table as they arrive."""
    return events.ingest(
        stream_lines(data.spark, landing.folder), data.warehouse_with("gh_events")
    )


def deduplicate_events(data: Dataset, landing: Inputs) -> DataStreamWriter:
    """Deduplicate and store incoming events."""
    return events.deduplicate(landing.stream("gh_events"), data.warehouse)


def count_activity(data: Dataset, landing: Inputs) -> DataStreamWriter:
    """Maintain running event counts per day and place."""
    return activity.update_live_counts(
        landing.stream("gh_events"),
        _build_locator(data, "count_activity"),
        data.warehouse,
    )


def count_closed_days(data: Dataset, landing: Inputs) -> DataStreamWriter:
    """Emit each day's final counts when its window closes."""
    return activity.count_closed_days(
        landing.stream("gh_events"),
        _build_locator(data, "count_closed_days"),
        data.warehouse,
    )


def pair_with_rain(data: Dataset, landing: Inputs) -> DataStreamWriter:
    """Maintain event counts per day and place, enriched with that day's precipitation."""
    event_stream = landing.stream("gh_events")
    page_stream = landing.stream("measurement_pages")
    return activity.pair_with_rain(
        event_stream,
        page_stream,
        _build_locator(data, "pair_with_rain"),
        data.warehouse,
    )


def request_profiles(
    data: Dataset, landing: Inputs, days: DayRange = PROFILE_DAYS
) -> DataStreamWriter:
    """Request lookups for authors with incomplete profiles as they become active."""
    return profiles.request_profiles(
        landing.stream("gh_events"), data.users(), data.events(), data.warehouse, days
    )


def apply_profiles(data: Dataset, landing: Inputs) -> DataStreamWriter:
    """Upsert profile responses into the users table."""
    return profiles.upsert_profile_responses(
        landing.stream("profile_responses"), data.warehouse_with("users")
    )


def enrich_weather(
    data: Dataset, landing: Inputs, days: DayRange = WEATHER_DAYS
) -> DataStreamWriter:
    """Store weather data for pending days and places."""
    warehouse = data.warehouse_with("location_weather")
    return weather.enrich(
        landing.stream("measurement_pages"), data.pending_activity(days), warehouse
    )


def track_downloads(data: Dataset, landing: Inputs) -> DataStreamWriter:
    """Track the status of each weather download."""
    return weather.track_downloads(landing.stream("measurement_pages"), data.warehouse)


JOBS = {
    job.__name__: job
    for job in (
        ingest_events,
        deduplicate_events,
        count_activity,
        count_closed_days,
        pair_with_rain,
        request_profiles,
        apply_profiles,
        enrich_weather,
        track_downloads,
    )
}
