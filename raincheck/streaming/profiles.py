"""Streaming jobs that request profile lookups and apply the responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from raincheck.functions.dates import DayRange
from raincheck.operators.activity import join_by_author
from raincheck.operators.profiles import (
    apply_results,
    decode_responses,
    find_incomplete_authors,
    get_events_with_username,
)
from raincheck.plans.jobs import PROFILE_DAYS
from raincheck.plans.warehouse import Warehouse
from raincheck.primitives.pruning import prune_by_key
from raincheck.sources.tables import Table
from raincheck.streaming.sinks import foreach_batch, read_batch_seq_range


def profile_requests_table(warehouse: Warehouse) -> Table:
    """Return the table of lookup requests written by ``request_profiles``."""
    return warehouse.tables["live/profile_requests"]


def request_profiles(
    events: DataFrame,
    users: DataFrame,
    event_history: DataFrame,
    warehouse: Warehouse,
    days: DayRange = PROFILE_DAYS,
) -> DataStreamWriter:
    """Emit one lookup request per username, on the first event from an author with an incomplete profile.

    The state store tracks usernames, so batches never read earlier requests. A username is new if all its events have
    the same batch timestamp, which also holds on retries. Skewed user ids are detected from ``event_history``.
    """
    incomplete_users = warehouse.publish(
        "live/incomplete_users", find_incomplete_authors(users).select("userid")
    )
    first_events = (
        join_by_author(
            get_events_with_username(events, days),
            incomplete_users,
            "left_semi",
            like=event_history,
        )
        .selectExpr(
            "username",
            "struct(id AS event_id, userid, createdat) AS event",
            "now() AS batch_time",
        )
        .groupBy("username")
        .agg(
            F.expr("min(event) AS first"),
            F.expr("min(batch_time) = max(batch_time) AS is_new"),
        )
    )
    target = profile_requests_table(warehouse)
    return foreach_batch(
        first_events.filter("is_new").select("username", "first.*"),
        target,
        target.append,
        "update",
    )


def upsert_profile_responses(
    responses: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Upsert each batch of profile responses into the users table.

    A results log deduplicates redelivered responses, and the rejects table tracks ids rejected for login conflicts.
    """
    results_log = warehouse.tables["live/profile_results"]

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        processed_seqs = prune_by_key(
            read_batch_seq_range(batch_df, results_log).select("seq"), batch_df, ["seq"]
        )
        results_log.append(
            decode_responses(batch_df).join(processed_seqs, "seq", "left_anti"), tag
        )
        rejected_ids = (
            warehouse.profile_rejects.read()
            .filter("reason = 'login_taken'")
            .select("id")
        )
        changes = apply_results(
            warehouse.users.read(), results_log.written_by(tag), barred=rejected_ids
        )
        warehouse.profile_rejects.append(changes.rejects, tag)
        warehouse.users.upsert(changes.rows, tag)

    return foreach_batch(responses, warehouse.users, write_batch)
