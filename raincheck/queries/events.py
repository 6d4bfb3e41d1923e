"""Event ingestion and data quality checks on the archive."""

from pyspark.sql import DataFrame, SparkSession

from raincheck.analysis import accounts, archive, sketches
from raincheck.operators import constraints, events
from raincheck.plans import jobs
from raincheck.plans.dataset import Dataset
from raincheck.primitives.rows import union_all
from raincheck.session import concurrently
from raincheck.sources.event_files import is_pending_file


def import_events(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Append each pending event file to the events table atomically and exactly once; return the new events.

    Files named ``parsed_events.tsv`` are pending. One invalid line rejects the whole file, with the reason written to
    ``rejects/event_files``. New events get ids above the stored maximum and keep their source file ``path``.
    """
    data = Dataset(spark, folder, warehouse)
    target_warehouse, files = concurrently(
        spark, lambda: data.warehouse_with("gh_events"), data.unpack_archive
    )
    return jobs.import_events(target_warehouse, files)


def event_line_rejects(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Return the invalid lines in pending event files, with the rejection reason.

    The ``reason`` is an unclosed ``quote``, a wrong ``field_count``, an invalid ``timestamp`` or a field that is
    ``too_long``, checked in that order. ``file_lines`` is the line count of the file that would be rejected.
    """
    lines = Dataset(spark, folder, warehouse).inputs.table_on_all_cores("event_lines")
    return events.find_invalid_lines(lines.filter(is_pending_file("path")))


def duplicate_events(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Publish the deduplicated events and return each duplicate id with the id retained for it.

    Duplicates match on every column except id, and the smallest id is retained. The published ``distinct_events``
    table also records the number of copies of each event.
    """
    data = Dataset(spark, folder, warehouse)
    all_events = data.events()
    return events.find_duplicate_ids(
        all_events,
        data.warehouse.publish("distinct_events", events.distinct_events(all_events)),
    )


def late_events(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Compute event lateness per day, to show how long a day must accept late-arriving data.

    Ids reflect ingestion order. Lateness is how far an event's timestamp lags the maximum one ingested before it.
    """
    return archive.compute_daily_lateness(Dataset(spark, folder, warehouse).events())


def archive_hour_gaps(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Find runs of missing hours in the archive, which could otherwise be mistaken for inactivity.

    High event counts on both sides of a gap suggest a missing file rather than low activity.
    """
    return archive.find_hourly_gaps(Dataset(spark, folder, warehouse).events())


def constraint_violations(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Find stored and incoming rows that violate a length, not-null, unique or range constraint.

    Files do not enforce these constraints, so run this before loading the tables into a database. ``rule`` has the
    form ``users.login.unique``, and ``row_key`` is the offending id, sequence number, login or place.
    """
    data = Dataset(spark, folder, warehouse)
    incoming_profiles = constraints.extract_incoming_profiles(data.profile_responses())
    logins = (
        data.users()
        .select("id", "login")
        .union(incoming_profiles.select("id", "login"))
    )
    return union_all(
        [
            constraints.too_long(data.events(), "gh_events"),
            constraints.too_long(data.users(), "users"),
            constraints.too_long(data.weather(), "location_weather"),
            constraints.find_not_null_violations(
                incoming_profiles, "users", ["id", "login"], key="seq"
            ),
            constraints.find_unique_violations(logins, "users", "login"),
            constraints.count_overflowing_readings(data.readings()),
        ]
    )


def approx_heavy_accounts(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Find heavy-hitter accounts, mostly bots, that generate about 0.5% or more of all events.

    Uses a single-pass sketch instead of counting every account. The error is below 0.05% of the total event count.
    """
    return sketches.find_heavy_hitters(Dataset(spark, folder, warehouse).events())


def account_identity_groups(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Group account ids linked by renames and reused usernames, which make lookups by name unreliable.

    Groups are connected components of ids that ever shared a username (case-insensitive), labelled by their smallest
    id. Ids with a single, unshared username are excluded.
    """
    return accounts.identity_groups(Dataset(spark, folder, warehouse).events())


def fork_roots(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Resolve each fork to its root repository, so that fork activity can be attributed to the root.

    ``depth`` is the number of hops to the root, 1 for a direct fork. Depth and root are null if the chain has a cycle.
    """
    return accounts.fork_origins(Dataset(spark, folder, warehouse).events())
