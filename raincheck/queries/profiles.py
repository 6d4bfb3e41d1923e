"""Queries for refreshing user profiles. Profiles are looked up by username and keyed by id."""

from pyspark.sql import DataFrame, SparkSession

from raincheck.analysis import lookups
from raincheck.functions.dates import DayRange
from raincheck.operators import profiles
from raincheck.plans import jobs
from raincheck.plans.dataset import Dataset
from raincheck.plans.jobs import PROFILE_DAYS
from raincheck.sources.scratch import checkpoint


def profile_candidates(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    *,
    days: DayRange = PROFILE_DAYS,
) -> DataFrame:
    """Write the usernames to look up: active authors whose profile has no location and a non-terminal status.

    Each username appears once, with the day of its earliest qualifying event. Authors with no stored profile or a null
    status are excluded; ``profile_fetch_queue`` includes them.
    """
    dataset = Dataset(spark, folder, warehouse)
    return dataset.warehouse.publish(
        "requests/profiles",
        profiles.find_lookup_candidates(dataset.events(), dataset.users(), days),
    )


def profile_fetch_queue(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    *,
    days: DayRange = PROFILE_DAYS,
) -> DataFrame:
    """Write a fetch queue of authors without a location, most active first, to make the best use of the lookup quota.

    ``reason`` is ``unknown`` if no profile is stored, ``no_status`` if it was never looked up, and ``retry`` otherwise.
    """
    dataset = Dataset(spark, folder, warehouse)
    return dataset.warehouse.publish(
        "requests/profile_queue",
        profiles.build_fetch_queue(dataset.events(), dataset.users(), days),
    )


def profile_retry_queue(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Write the usernames whose lookups have all failed, with the earliest retry time for each.

    Uses exponential backoff: the delay starts at one minute and doubles with each failure, capped at one day.
    """
    dataset = Dataset(spark, folder, warehouse)
    queue = lookups.build_retry_queue(
        profiles.parse_responses(dataset.profile_responses())
    )
    return dataset.warehouse.publish("requests/profile_retries", queue)


def lookup_throughput(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Count profile lookups by hour and outcome, to show when the quota ran out and how many found a location."""
    return lookups.compute_hourly_throughput(
        profiles.parse_responses(Dataset(spark, folder, warehouse).profile_responses())
    )


def profile_responses_decode(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Classify each lookup response as found (200), no location (204), not found (404) or rejected.

    The reject reason is ``status`` for an unexpected HTTP status, ``body`` if the body lacks a valid id or login, or
    ``userid`` if the result would be keyed by a malformed user id.
    """
    return (
        Dataset(spark, folder, warehouse).profile_results().drop("username", "fetched")
    )


def refresh_profiles(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    *,
    days: DayRange = PROFILE_DAYS,
) -> DataFrame:
    """Update each candidate's stored profile from their first valid lookup and return the users table.

    Results are applied as in ``users_upsert``. Candidates without a valid lookup are left for a later run. Reruns for
    the same date range are idempotent until new responses arrive.
    """
    dataset = Dataset(spark, folder, warehouse)
    tag = jobs.tag_for_responses(
        f"refresh-{days.first}-{days.last}", dataset.inputs.table("profile_responses")
    )
    jobs.refresh_profiles(
        dataset.warehouse_with("users"),
        dataset.events(),
        dataset.profile_responses(),
        days,
        tag,
    )
    return dataset.users()


def users_upsert(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert all lookup results into the users table, keeping logins unique, and return the table.

    Existing users get the location and status of their latest result. New users are inserted unless their login is
    taken. Failed lookups and rejected users are written to ``rejects/profiles``.
    """
    dataset = Dataset(spark, folder, warehouse)
    tag = jobs.tag_for_responses("replay", dataset.inputs.table("profile_responses"))
    jobs.upsert_users(
        dataset.warehouse_with("users"), checkpoint(dataset.profile_results()), tag
    )
    return dataset.users()


def profile_location_history(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Write each account's location history (SCD Type 2), since the users table keeps only the current value.

    A new ``version`` starts whenever a lookup returns a different location from the previous fetch, and is valid
    until the next version starts.
    """
    dataset = Dataset(spark, folder, warehouse)
    history = profiles.location_history(
        profiles.get_location_observations(dataset.profile_results())
    )
    return dataset.warehouse.publish("location_history", history)
