"""Batch jobs that each update part of a warehouse.

A job writes its rejects first and its main table last. Rerunning it with the same ``tag`` skips completed writes,
so a resumed job produces the same tables as an uninterrupted one.
"""

import logging
from datetime import date
from itertools import islice, takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincheck.functions.dates import DayRange
from raincheck.operators import catalog, events, pages, profiles, weather
from raincheck.plans.warehouse import Warehouse
from raincheck.primitives.pruning import prune_by_day
from raincheck.primitives.rows import checksum, get_max_id, with_new_ids
from raincheck.primitives.skew import salted_join
from raincheck.sources import event_files
from raincheck.sources.scratch import checkpoint, releasing_scratch, stage_as_parquet
from raincheck.sources.tables import BATCH_TAG

# Default date ranges for the study; each job can override them.
PROFILE_DAYS = DayRange(date(2020, 1, 1), date(2020, 3, 31))
WEATHER_DAYS = DayRange(date(2020, 1, 6), date(2020, 1, 31))

FILES_PER_COMMIT = 10_000

log = logging.getLogger(__name__)


def import_events(
    warehouse: Warehouse,
    archive_path: str,
    files_per_commit: int = FILES_PER_COMMIT,
    reload: bool = False,
) -> DataFrame:
    """Load each new archive file atomically and return the events written.

    Files are selected by path, so previously loaded files are not reopened. A file with an invalid line is quarantined
    in ``held_files`` and retried on the next run. An interruption loses progress on at most ``files_per_commit`` files.

    With ``reload``, all files are read, and any file whose events have changed replaces its previous load.
    """
    spark = warehouse.spark
    record_loaded_files(warehouse)
    pending_files = event_files.list_pending_files(spark, archive_path)
    files_to_load = (
        pending_files
        if reload
        else pending_files.join(warehouse.loaded_files.read(), "path", "left_anti")
    )
    file_iter = files_to_load.orderBy("path").toLocalIterator()
    write = warehouse.events.upsert if reload else warehouse.events.append
    tags = []
    while sources := [file.source for file in islice(file_iter, files_per_commit)]:
        with releasing_scratch(spark):
            valid_events = _parse_and_validate_files(
                warehouse, event_files.read_lines(spark, archive_path, sources)
            )
            if reload:
                valid_events = stage_as_parquet(
                    _filter_changed_files(warehouse, valid_events)
                )
            if not valid_events.isEmpty():
                tags.append(write(assign_event_ids(warehouse, valid_events)))
                record_loaded_files(warehouse)
    return warehouse.events.written_by(*tags).drop("day")


def import_unique_events(warehouse: Warehouse) -> None:
    """Append the events emitted by the deduplication stream since the last call, assigning new ids.

    Events that are already stored are skipped to avoid double counting. Only the days of the new events are scanned.
    """
    unique_events_table = warehouse.tables["live/unique_events"]
    imported_tags = set(warehouse.events.tags())
    pending_tags = list(
        takewhile(
            lambda tag: f"unique-{tag}" not in imported_tags,
            reversed(unique_events_table.tags()),
        )
    )
    if pending_tags:
        record_loaded_files(warehouse)
        incoming_events = unique_events_table.written_by(*pending_tags)
        new_events = events.get_new_events(
            incoming_events, prune_by_day(warehouse.events.read(), incoming_events)
        )
        rows = assign_event_ids(
            warehouse, new_events.selectExpr("*", "string(NULL) AS path")
        )
        warehouse.events.append(rows, f"unique-{pending_tags[0]}")


def _parse_and_validate_files(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Parse one commit's files, quarantine those with errors and return the events from the valid files."""
    parsed = events.parse_and_stage_lines(lines)
    file_errors = events.count_errors_per_file(parsed)
    warehouse.held_files.append_missing(file_errors)
    quarantined_paths = {row.path for row in file_errors.select("path").collect()}
    log.info("holding back %d event files", len(quarantined_paths))
    return parsed.filter(~F.col("path").isin(quarantined_paths))


def _filter_changed_files(warehouse: Warehouse, parsed: DataFrame) -> DataFrame:
    stored_checksums = (
        warehouse.loaded_files.read()
        .groupBy("path")
        .agg(F.max_by("content", "last_id").alias("content"))
    )
    incoming_checksums = parsed.groupBy("path").agg(
        checksum(events.EVENT_FIELDS).alias("content")
    )
    changed_files = stage_as_parquet(
        incoming_checksums.join(stored_checksums, ["path", "content"], "left_anti")
    )
    return salted_join(
        parsed, changed_files, ["path"], "left_semi", spread_by=events.EVENT_FIELDS
    )


def assign_event_ids(warehouse: Warehouse, parsed: DataFrame) -> DataFrame:
    """Convert parsed lines to event rows, assigning ids above the maximum recorded in ``loaded_files``."""
    max_id = get_max_id(warehouse.loaded_files.read(), "last_id")
    return events.with_day(
        with_new_ids(parsed.select(*events.EVENT_FIELDS, "path"), max_id)
    )


def record_loaded_files(warehouse: Warehouse) -> None:
    """Derive ``loaded_files`` from the events table's commits, so a failure between the two writes is recoverable."""
    recorded_tags = set(warehouse.loaded_files.tags())
    for tag in warehouse.events.tags():
        if tag not in recorded_tags:
            committed_events = warehouse.events.written_by(tag)
            # Events with no source file, such as the table's seed data, do not need their fields checksummed.
            ids_without_path = committed_events.filter("path IS NULL").select("id")
            events_by_file = (
                committed_events.filter("path IS NOT NULL")
                .unionByName(ids_without_path, allowMissingColumns=True)
                .groupBy("path")
            )
            file_stats = events_by_file.agg(
                F.count("*").alias("n_events"),
                F.max("id").alias("last_id"),
                checksum(events.EVENT_FIELDS).alias("content"),
                F.lit(tag.startswith(BATCH_TAG)).alias("streamed"),
            )
            warehouse.loaded_files.append(file_stats, tag)


def tag_for_responses(job_name: str, responses: DataFrame) -> str:
    """Build a tag that only changes when new responses arrive, making job reruns idempotent."""
    n_responses, seq_checksum = responses.agg(F.count("*"), checksum(["seq"])).first()
    return f"{job_name}-{n_responses}-{seq_checksum}"


def upsert_users(
    warehouse: Warehouse,
    results: DataFrame,
    tag: str | None = None,
    status_on_insert: bool = False,
) -> None:
    """Upsert profile lookup results into the users table."""
    changes = profiles.apply_results(
        warehouse.users.read(), results, status_on_insert=status_on_insert
    )
    warehouse.profile_rejects.append_missing(changes.rejects, tag)
    warehouse.users.upsert(changes.rows, tag)


def refresh_profiles(
    warehouse: Warehouse,
    all_events: DataFrame,
    responses: DataFrame,
    days: DayRange = PROFILE_DAYS,
    tag: str | None = None,
    include_unknown: bool = False,
) -> None:
    """Update incomplete profiles from the lookup responses, for authors active in the date range.

    With ``include_unknown``, authors without a profile are also inserted, with a status so that they are not
    looked up again.
    """
    candidates = profiles.find_lookup_candidates(
        all_events, warehouse.users.read(), days, include_unknown
    )
    upsert_users(
        warehouse,
        profiles.get_candidate_results(candidates, responses),
        tag,
        status_on_insert=include_unknown,
    )


def import_catalog(
    warehouse: Warehouse, records: DataFrame, tag: str | None = None
) -> DataFrame:
    """Overwrite both catalog files with ``(category, jsonrecord)`` rows and return the parsed catalog."""
    warehouse.catalog.replace(catalog.replace_line_breaks(records), tag)
    return catalog.from_records(warehouse.catalog.read())


def refresh_catalog(
    warehouse: Warehouse, catalog_pages: DataFrame, tag: str | None = None
) -> DataFrame:
    """Overwrite both catalog files from downloaded pages and return the parsed catalog."""
    decoded = catalog.decode_catalog_pages(catalog_pages)
    warehouse.catalog_rejects.replace(pages.find_unreadable_pages(decoded), tag)
    return import_catalog(
        warehouse, catalog.to_records(catalog.from_pages(decoded)), tag
    )


def refresh_mapping(
    warehouse: Warehouse, mapping: DataFrame, tag: str | None = None
) -> DataFrame:
    """Overwrite the country and city mappings in a single write and return the rows it stored."""
    return warehouse.mapping.written_by(warehouse.mapping.replace(mapping, tag))


def enrich_weather(
    warehouse: Warehouse,
    activity: DataFrame,
    weather_pages: DataFrame,
    days: DayRange = WEATHER_DAYS,
    tag: str | None = None,
    all_pages: bool = False,
) -> None:
    """Append rain and temperature rows for each active place and day that has a response but no stored weather."""
    existing_weather = warehouse.weather.read()
    decoded = checkpoint(
        weather.decode_weather_responses(weather_pages, days, all_pages)
    )
    pending = weather.pending_activity(activity, existing_weather, days)
    candidates = checkpoint(
        weather.build_candidate_rows(
            pending, weather.get_first_responses(decoded, all_pages)
        )
    )
    warehouse.weather_rejects.append_missing(weather.rejects(decoded, candidates), tag)
    warehouse.weather.append(
        weather.build_insert_rows(
            candidates, existing_weather, get_max_id(warehouse.weather.last_added())
        ),
        tag,
    )


def restate_counts(warehouse: Warehouse, activity: DataFrame) -> DataFrame:
    """Update the weather table's counts from the activity and return the changed rows with their ``old_count``."""
    return _update_weather(
        warehouse, weather.find_changed_counts(warehouse.weather.read(), activity)
    )


def backfill_weather(warehouse: Warehouse, weather_pages: DataFrame) -> DataFrame:
    """Backfill stored placeholders from usable readings on any page and return the updated rows."""
    return _update_weather(
        warehouse, weather.fill_placeholders(warehouse.weather.read(), weather_pages)
    )


def _update_weather(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    changes = checkpoint(changes)
    warehouse.weather.upsert(changes.select(weather.WEATHER_COLUMNS))
    return changes
