"""Parse and validate event files, filter events by day, and deduplicate them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincheck import schemas
from raincheck.functions.dates import DayRange, parse_iso_timestamp
from raincheck.functions.delimited import has_unclosed_quote, split_fields, unquote
from raincheck.primitives.pruning import prune_by_key
from raincheck.primitives.rows import with_computed
from raincheck.primitives.skew import salted_join
from raincheck.sources.scratch import stage_as_parquet

EVENT_FIELDS = schemas.column_names(schemas.EVENT_FIELDS)


def with_day(events: DataFrame) -> DataFrame:
    """Add the calendar ``day`` if missing. Stored events already have this column, used for partition pruning."""
    return (
        events
        if "day" in events.columns
        else events.selectExpr("*", "date(createdat) AS day")
    )


def filter_by_day_range(events: DataFrame, day_range: DayRange) -> DataFrame:
    """Return the events within ``day_range``, including their ``day`` column."""
    return with_day(events).filter(day_range.covers("day"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into event fields and set ``reason`` to its first validation failure, if any."""
    field_names = schemas.column_names(schemas.EVENT_FILE)
    split_lines = with_computed(lines, "_fields", split_fields("line"))
    raw_events = split_lines.select(
        "*",
        *(
            unquote(f"get(_fields, {i})").alias(name)
            for i, name in enumerate(field_names)
        ),
    )
    parsed = with_computed(
        raw_events, "_time", parse_iso_timestamp("createdat", time_required=True)
    )
    too_long = " OR ".join(
        f"(octet_length({name}) > {limit} AND length({name}) > {limit})"
        for name, limit in schemas.TEXT_LIMITS["gh_events"].items()
    )
    reject_reason = (
        F.when(has_unclosed_quote("line"), "quote")
        .when(F.size("_fields") != len(field_names), "field_count")
        .when(F.expr("createdat IS NOT NULL AND _time IS NULL"), "timestamp")
        .when(F.expr(too_long), "too_long")
    )
    validated = parsed.withColumns(
        {"reason": reject_reason, "createdat": F.col("_time")}
    )
    return validated.select(*lines.columns, *EVENT_FIELDS, "reason")


def parse_and_stage_lines(lines: DataFrame) -> DataFrame:
    """Stage the output of ``parse_lines`` as Parquet for reuse, keeping the raw text only for invalid lines."""
    return stage_as_parquet(
        parse_lines(lines).withColumn("line", F.expr("if(reason IS NULL, NULL, line)"))
    )


def find_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return invalid ``(path, line_no, line)`` rows with the rejection reason and their file's line count."""
    invalid_lines = (
        parse_lines(lines)
        .filter("reason IS NOT NULL")
        .select("path", "line_no", "reason", "line")
    )
    line_counts = lines.groupBy("path").agg(F.count("*").alias("file_lines"))
    return salted_join(
        invalid_lines, line_counts, ["path"], spread_by=["line_no"], like=lines
    )


def count_errors_per_file(parsed_lines: DataFrame) -> DataFrame:
    """Count invalid lines by file and rejection reason, with one example line per group."""
    invalid_lines = parsed_lines.filter("reason IS NOT NULL")
    return invalid_lines.groupBy("path", "reason").agg(
        F.count("*").alias("n_lines"), F.min("line").alias("example")
    )


def distinct_events(events: DataFrame) -> DataFrame:
    """Deduplicate events, keeping the minimum ``id`` and counting occurrences in ``n_copies``."""
    deduplicated = events.groupBy(*EVENT_FIELDS).agg(
        F.min("id").alias("id"), F.count("*").alias("n_copies")
    )
    return deduplicated.select("id", *EVENT_FIELDS, "n_copies")


def _with_content_key(events: DataFrame) -> DataFrame:
    """Combine the event fields into one struct join key. Struct field comparison is null-safe."""
    return events.withColumn("content", F.struct(*EVENT_FIELDS))


def find_duplicate_ids(events: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Return the IDs dropped by ``distinct_events``, each with the ID that was retained instead."""
    # Duplicates are usually rare. Staging gives Spark their actual size, so it can avoid shuffling all events.
    duplicate_groups = stage_as_parquet(
        _with_content_key(deduplicated.filter("n_copies > 1")).selectExpr(
            "content", "id AS kept_id", "n_copies"
        )
    )
    duplicates = salted_join(
        _with_content_key(events).select("content", "id"),
        duplicate_groups,
        ["content"],
        spread_by=["id"],
    )
    return duplicates.filter("id != kept_id").select("id", "kept_id", "n_copies")


def get_new_events(events: DataFrame, existing_events: DataFrame) -> DataFrame:
    """Return the distinct events not already in ``existing_events``, each with its minimum ``id``."""
    pruned_existing = prune_by_key(
        existing_events.select(EVENT_FIELDS), events, EVENT_FIELDS, exact=False
    )
    return (
        events.unionByName(
            pruned_existing.withColumn("seen", F.lit(True)), allowMissingColumns=True
        )
        .groupBy(*EVENT_FIELDS)
        .agg(F.min("id").alias("id"), F.count("seen").alias("n_seen"))
        .filter("n_seen = 0")
        .select("id", *EVENT_FIELDS)
    )
