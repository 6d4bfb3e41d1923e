"""Run the streaming jobs on historical inputs, replayed in batches with a restart after each batch.

A replay always writes to a new scratch warehouse, so it cannot double-count rows in a live one.
``python -m raincheck stream`` runs the same jobs on live incoming files.
"""

from pyspark.sql import DataFrame, SparkSession

from raincheck.operators.activity import daily_activity
from raincheck.operators.events import distinct_events
from raincheck.plans.dataset import Dataset
from raincheck.plans.jobs import import_events
from raincheck.sources.event_files import stream_lines
from raincheck.sources.scratch import stage_as_parquet
from raincheck.streaming import activity, events, jobs, profiles, weather
from raincheck.streaming.replay import Replay
from raincheck.streaming.sinks import catch_up

# The only event columns that the counting jobs read, so their replays copy just these.
_COUNTED = ("id", "userid", "createdat")


def stream_events_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each event file exactly once as it arrives.

    Unlike the batch import, this does not reject a whole file for an invalid line. The line is written to
    ``rejects/event_lines`` and the rest of the file is loaded.
    """
    data = Dataset(spark, folder)
    replay = Replay(spark)
    replay.add_event_files(data.inputs.table("event_lines"))
    replay.play(
        events.ingest(stream_lines(spark, replay.landing.folder), data.warehouse)
    )
    return data.warehouse.events.read().drop("id", "day")


def stream_archive_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Alternate streaming and batch ingestion of events; return the counts per day and location.

    Both share one manifest of loaded files, so each archived event is counted once regardless of which loads it.
    ``unique_count`` additionally deduplicates events that differ only in their id.
    """
    data = Dataset(spark, folder)
    replay = Replay(spark)
    replay.add_event_files(data.inputs.table("event_lines"))
    ingest_job = jobs.ingest_events(data, replay.landing)
    replay.deliver(0)
    catch_up(ingest_job)
    replay.deliver(1)
    import_events(data.warehouse, replay.landing.folder)
    replay.play(ingest_job)

    places = stage_as_parquet(data.places())
    counts, unique_counts = (
        daily_activity(df, data.users(), places)
        for df in (data.events(), distinct_events(data.events()))
    )
    return counts.select("day", "location_id", "location_name", "count").join(
        unique_counts.selectExpr("day", "location_id", "count AS unique_count"),
        ["day", "location_id"],
    )


def stream_event_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate redelivered events, however late they arrive, so that reloaded files do not inflate counts."""
    data = Dataset(spark, folder)
    replay = Replay(spark)
    replay.add_table("gh_events", data.events(), order_by="id")
    replay.play(jobs.deduplicate_events(data, replay.landing))
    return events.unique_events(data.warehouse).read().drop("day")


def stream_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain running counts per day and location, updating them when late events arrive.

    Late events are never dropped, so the final counts match ``daily_geo_activity``.
    """
    data = Dataset(spark, folder)
    replay = Replay(spark)
    replay.add_table("gh_events", data.events().select(*_COUNTED), order_by="id")
    replay.play(jobs.count_activity(data, replay.landing))
    return activity.live_counts_table(data.warehouse).read()


def stream_closed_day_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each day's final counts once, after a watermark delay of one day.

    The watermark follows the latest event time seen, so the most recent days stay unpublished. Events that arrive
    after their daily window has closed are dropped; ``late_events`` reports how many.
    """
    data = Dataset(spark, folder)
    replay = Replay(spark)
    replay.add_table("gh_events", data.events().select(*_COUNTED), order_by="id")
    replay.play(jobs.count_closed_days(data, replay.landing))
    return activity.closed_counts_table(data.warehouse).read()


def stream_activity_weather_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join running counts from the event stream with precipitation from the weather response stream.

    A day and location appears once it has both an event and a parseable first page, regardless of arrival order.
    """
    data = Dataset(spark, folder)
    replay = Replay(spark)
    replay.add_table("gh_events", data.events().select(*_COUNTED), order_by="id")
    replay.add_table("measurement_pages", data.weather_pages(), order_by="seq")
    replay.play(jobs.pair_with_rain(data, replay.landing))
    return activity.counts_with_rain_table(data.warehouse).read()


def stream_profile_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Request a profile lookup once, as soon as an author with an incomplete profile becomes active.

    The usernames match ``profile_candidates``, but each keeps its first event by arrival order rather than event time.
    """
    data = Dataset(spark, folder)
    replay = Replay(spark)
    replay.add_table(
        "gh_events", data.events().select(*_COUNTED, "username"), order_by="id"
    )
    replay.play(jobs.request_profiles(data, replay.landing))
    return profiles.profile_requests_table(data.warehouse).read()


def stream_users_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert profile responses into the users table as they arrive; return the table.

    Redelivered responses are deduplicated, so the final table matches that of ``users_upsert``.
    """
    data = Dataset(spark, folder)
    replay = Replay(spark)
    replay.add_table(
        "profile_responses", data.inputs.table("profile_responses"), order_by="seq"
    )
    replay.play(jobs.apply_profiles(data, replay.landing))
    return data.users()


def stream_enrich_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Store weather for pending days and locations as their responses arrive; return the appended rows.

    The pending set is fixed when the job starts. If two responses yield the same row key, the earlier one is kept.
    """
    data = Dataset(spark, folder)
    replay = Replay(spark)
    replay.add_table("measurement_pages", data.weather_pages(), order_by="seq")
    replay.play(jobs.enrich_weather(data, replay.landing))
    return weather.read_enriched_rows(data.warehouse)


def stream_page_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Track which weather downloads are complete as their pages arrive.

    For each location and day, report the number of expected pages, received pages and malformed deliveries.
    """
    data = Dataset(spark, folder)
    replay = Replay(spark)
    replay.add_table("measurement_pages", data.weather_pages(), order_by="seq")
    replay.play(jobs.track_downloads(data, replay.landing))
    return weather.download_status_table(data.warehouse).read()
