"""Streaming event ingestion and deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from raincheck.operators.events import parse_and_stage_lines, get_new_events, with_day
from raincheck.plans.jobs import assign_event_ids, record_loaded_files
from raincheck.plans.warehouse import Warehouse
from raincheck.primitives.skew import salted_join
from raincheck.sources.tables import Table
from raincheck.streaming.sinks import foreach_batch, read_batch_days


def quarantine_table(warehouse: Warehouse) -> Table:
    """Return the table of invalid lines quarantined by ``ingest``."""
    return warehouse.tables["rejects/event_lines"]


def ingest(lines: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append a stream of ``(path, line)`` rows to the events table, skipping files already loaded by a batch import.

    Invalid lines are quarantined; the rest of the file is still loaded.
    """

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        record_loaded_files(warehouse)
        imported_files = (
            warehouse.loaded_files.read().filter("NOT streamed").select("path")
        )
        parsed_df = parse_and_stage_lines(
            salted_join(
                batch_df, imported_files, ["path"], "left_anti", spread_by=["line"]
            )
        )
        quarantine_table(warehouse).append(
            parsed_df.filter("reason IS NOT NULL").select("path", "reason", "line"), tag
        )
        warehouse.events.append(
            assign_event_ids(warehouse, parsed_df.filter("reason IS NULL")), tag
        )

    return foreach_batch(lines, warehouse.events, write_batch)


def unique_events(warehouse: Warehouse) -> Table:
    """Return the output table of ``deduplicate``, partitioned by day."""
    return warehouse.tables["live/unique_events"]


def deduplicate(events: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append each distinct event once, regardless of how late its duplicates arrive.

    Unbounded lateness rules out a watermark, so a state store would retain every event. The target table serves as the
    state instead. Duplicates share a day, so each batch is checked only against the partitions for its own days.
    """
    target = unique_events(warehouse)

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        # Skip pruning for the first batch: listing its days takes an extra scan, and it is often a full backlog.
        existing_events = (
            read_batch_days(with_day(batch_df), target)
            if target.exists()
            else target.read()
        )
        target.append(with_day(get_new_events(batch_df, existing_events)), tag)

    return foreach_batch(events, target, write_batch)
