"""Streaming weather enrichment and download tracking."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from raincheck.operators import pages, weather
from raincheck.operators.readings import PLACE_DAY_KEYS, with_page_day
from raincheck.plans.warehouse import Warehouse
from raincheck.primitives.rows import get_max_id
from raincheck.primitives.skew import salted_join
from raincheck.sources.scratch import checkpoint
from raincheck.sources.tables import BATCH_TAG, Table
from raincheck.streaming.sinks import (
    foreach_batch,
    read_batch_seq_range,
    read_batch_days,
)


def enrich(
    page_stream: DataFrame, pending: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Append to the weather table as the first response for each pending place and day arrives.

    On startup, newly pending keys are added to an append-only table. This prevents the job's own output, such as
    country-level rows, from marking another place as complete just because the job restarted.
    """
    pending_table = warehouse.tables["live/weather_pending"]
    pending_table.append(
        pending.select(*PLACE_DAY_KEYS, "location_name", "count").join(
            pending_table.read(), PLACE_DAY_KEYS, "left_anti"
        )
    )
    candidates_table = warehouse.tables["live/weather_offers"]

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        responses = checkpoint(batch_df)
        processed_keys = read_batch_days(
            responses, candidates_table, "activity_day"
        ).selectExpr("location_id", "activity_day AS day")
        still_pending = read_batch_days(responses, pending_table).join(
            processed_keys, PLACE_DAY_KEYS, "left_anti"
        )
        candidates_table.append(
            weather.build_candidate_rows(
                still_pending, weather.get_first_responses(responses)
            ),
            tag,
        )
        candidates = candidates_table.written_by(tag)
        existing_rejects = read_batch_seq_range(responses, warehouse.weather_rejects)
        warehouse.weather_rejects.append(
            weather.rejects(responses, candidates).subtract(existing_rejects), tag
        )
        max_id = get_max_id(warehouse.weather.last_added())
        warehouse.weather.append(
            weather.build_insert_rows(
                candidates, warehouse.weather.read(), max_id, priority="seq"
            ),
            tag,
        )

    return foreach_batch(
        weather.decode_weather_responses(page_stream), warehouse.weather, write_batch
    )


def read_enriched_rows(warehouse: Warehouse) -> DataFrame:
    """Read the rows that ``enrich`` appended to the weather table."""
    return warehouse.weather.written_by(
        *(tag for tag in warehouse.weather.tags() if tag.startswith(BATCH_TAG))
    )


def download_status_table(warehouse: Warehouse) -> Table:
    """Return the table of statuses per place and day maintained by ``track_downloads``."""
    return warehouse.tables["live/download_status"]


def track_downloads(page_stream: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain the status of each download from a log of received pages, stored without their bodies.

    A late page can change the page size, and thus which earlier pages count, so affected downloads are recomputed.
    """
    page_log = warehouse.tables["live/page_landings"]
    target = download_status_table(warehouse)

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        page_log.append(batch_df.distinct(), tag)
        affected_keys = page_log.written_by(tag).select(PLACE_DAY_KEYS)
        logged_pages = read_batch_days(affected_keys, page_log)
        affected_pages = salted_join(
            logged_pages, affected_keys.distinct(), PLACE_DAY_KEYS, spread_by=["seq"]
        ).distinct()
        target.upsert(pages.download_status(affected_pages, PLACE_DAY_KEYS), tag)

    return foreach_batch(
        pages.decode_pages(with_page_day(page_stream)).drop("body", "first_record"),
        target,
        write_batch,
    )
