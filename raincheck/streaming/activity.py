"""Streaming event counts per day and place. State holds one row per day and place, never individual events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from raincheck.functions.dates import ALL_DAYS, to_utc_date, to_utc_instant
from raincheck.operators.activity import join_users_by_text, join_by_author
from raincheck.operators.events import filter_by_day_range
from raincheck.operators.readings import PLACE_DAY_KEYS, RAIN
from raincheck.operators.weather import decode_weather_responses
from raincheck.plans.warehouse import Warehouse
from raincheck.sources.scratch import checkpoint
from raincheck.sources.tables import Table
from raincheck.streaming.sinks import foreach_batch, read_batch_days


class Locator:
    """Enriches streaming events with places, using a snapshot of user locations stored in the warehouse.

    Each ``job`` has its own snapshot so that jobs can start concurrently. A stream cannot be sampled for skewed
    user ids, so they are detected from the static ``event_history``.
    """

    def __init__(
        self,
        users: DataFrame,
        places: DataFrame,
        event_history: DataFrame,
        warehouse: Warehouse,
        job: str,
    ):
        user_locations = join_users_by_text(users, places).select(
            "userid", "location_id", "location_name"
        )
        self._homes = warehouse.publish(f"live/homes/{job}", user_locations)
        self._history = event_history.fillna("", ["userid"])

    def __call__(self, events: DataFrame) -> DataFrame:
        # With a nullable join key, the inferred null filter would be pushed below a watermark and hide events from it.
        return join_by_author(
            events.fillna("", ["userid"]), self._homes, like=self._history
        )

    def count(self, batch_df: DataFrame) -> DataFrame:
        """Count a batch's events per day and place. Pre-aggregating by author avoids skew, even from new bots."""
        author_counts = (
            batch_df.groupBy("userid", "day").count().join(self._homes, "userid")
        )
        return author_counts.groupBy("day", "location_id", "location_name").agg(
            F.sum("count").alias("count")
        )


def live_counts_table(warehouse: Warehouse) -> Table:
    """Return the table of counts maintained by ``update_live_counts``."""
    return warehouse.tables["live/daily_activity"]


def update_live_counts(
    events: DataFrame, locator: Locator, warehouse: Warehouse
) -> DataStreamWriter:
    """Incrementally update the daily counts, including arbitrarily late events.

    A state store could never evict a day, so the target table serves as the state: each batch is added exactly once
    to the counts for the days it covers.
    """
    target = live_counts_table(warehouse)

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        batch_counts = checkpoint(locator.count(batch_df))
        existing_counts = read_batch_days(batch_counts, target).selectExpr(
            *target.key, "count AS earlier"
        )
        joined_df = batch_counts.join(existing_counts, list(target.key), "left")
        target.upsert(
            joined_df.withColumn("count", F.expr("count + coalesce(earlier, 0)")).drop(
                "earlier"
            ),
            tag,
        )

    return foreach_batch(
        filter_by_day_range(events, ALL_DAYS).select("userid", "day"),
        target,
        write_batch,
    )


def closed_counts_table(warehouse: Warehouse) -> Table:
    """Return the table of final counts written by ``count_closed_days``."""
    return warehouse.tables["live/closed_day_activity"]


def count_closed_days(
    events: DataFrame,
    locator: Locator,
    warehouse: Warehouse,
    watermark_delay: str = "24 hours",
) -> DataStreamWriter:
    """Emit each day's counts once the watermark passes the end of that day, then evict its state."""
    watermarked_events = (
        events.filter("createdat IS NOT NULL")
        .withColumn("time", to_utc_instant("createdat"))
        .withWatermark("time", watermark_delay)
    )
    counts = (
        locator(watermarked_events)
        .groupBy(F.window("time", "1 day"), "location_id", "location_name")
        .count()
    )
    daily_counts = counts.select(
        to_utc_date("window.start").alias("day"),
        "location_id",
        "location_name",
        "count",
    )
    target = closed_counts_table(warehouse)
    return foreach_batch(daily_counts, target, target.append)


def counts_with_rain_table(warehouse: Warehouse) -> Table:
    """Return the table of counts and precipitation maintained by ``pair_with_rain``."""
    return warehouse.tables["live/activity_with_rain"]


def pair_with_rain(
    events: DataFrame, pages: DataFrame, locator: Locator, warehouse: Warehouse
) -> DataStreamWriter:
    """Combine event counts with precipitation from the earliest response, regardless of arrival order or lateness.

    A stream-stream join would keep every event in state. Aggregating the union of both streams keeps one row per key.
    """
    located_events = locator(filter_by_day_range(events, ALL_DAYS)).selectExpr(
        *PLACE_DAY_KEYS, "true AS is_event"
    )
    responses = (
        decode_weather_responses(pages)
        .filter("readable")
        .selectExpr(*PLACE_DAY_KEYS, "seq", f"{RAIN}.value AS prcp")
    )
    counts_with_rain = (
        located_events.unionByName(responses, allowMissingColumns=True)
        .groupBy("day", "location_id")
        .agg(
            F.count("is_event").alias("count"),
            F.min("seq").alias("answer_seq"),
            F.min_by("prcp", "seq").alias("prcp"),
        )
    )
    target = counts_with_rain_table(warehouse)
    return foreach_batch(
        counts_with_rain.filter("count > 0 AND answer_seq IS NOT NULL"),
        target,
        target.upsert,
        "update",
    )
