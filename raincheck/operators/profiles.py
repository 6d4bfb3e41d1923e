"""User profiles: select lookup candidates, parse lookup responses and compute changes to the users table."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raincheck import schemas
from raincheck.functions.dates import DayRange
from raincheck.functions.documents import parse_strict_json
from raincheck.operators.activity import authors
from raincheck.operators.events import filter_by_day_range
from raincheck.primitives.ordering import with_rank, with_run_number
from raincheck.primitives.pruning import prune_by_key
from raincheck.primitives.rows import first_per_group, with_computed
from raincheck.primitives.skew import salted_join
from raincheck.sources.scratch import checkpoint, stage_as_parquet

# Status codes stored with a profile. The last two are terminal, so those lookups are not retried.
FOUND = 200
NO_LOCATION = 204
GONE = 404


def lookup_reason() -> Column:
    """Return the reason an author needs a lookup, or null if none is needed. Uses ``activity.authors`` columns."""
    return F.expr(
        f"""CASE WHEN user_id IS NULL THEN 'unknown' WHEN location IS NOT NULL THEN NULL
                 WHEN statuscode IS NULL THEN 'no_status'
                 WHEN statuscode NOT IN ({NO_LOCATION}, {GONE}) THEN 'retry' END"""
    )


def find_incomplete_authors(users: DataFrame) -> DataFrame:
    """Return authors with no location and a non-terminal status. Authors never looked up are excluded."""
    return authors(users).filter(
        f"location IS NULL AND statuscode NOT IN ({NO_LOCATION}, {GONE})"
    )


def get_events_with_username(events: DataFrame, days: DayRange) -> DataFrame:
    """Return the events in the date range that have a non-empty username."""
    return filter_by_day_range(events, days).filter("username != ''")


def _join_profiles(
    accounts: DataFrame, profiles: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``(userid, username)`` rows to profiles, salting because null or placeholder ids can be hot keys."""
    return salted_join(
        accounts, profiles, ["userid"], how, spread_by=["username"], costly=True
    )


def find_lookup_candidates(
    events: DataFrame, users: DataFrame, days: DayRange, include_unknown: bool = False
) -> DataFrame:
    """Return the usernames to look up, each taken from its earliest event by an author with an incomplete profile.

    ``include_unknown`` adds authors with no row or no status, which bootstraps an empty users table.
    """
    accounts = (
        get_events_with_username(events, days)
        .groupBy("userid", "username")
        .agg(F.min("createdat").alias("createdat"))
    )
    if include_unknown:
        candidates = _join_profiles(accounts, authors(users), "left").filter(
            lookup_reason().isNotNull()
        )
    else:
        candidates = _join_profiles(accounts, find_incomplete_authors(users))
    earliest = first_per_group(
        candidates, ["username"], ["createdat", F.asc_nulls_last("userid")]
    )
    return earliest.selectExpr(
        "username", "userid", "login AS stored_login", "date(createdat) AS day"
    )


def build_fetch_queue(events: DataFrame, users: DataFrame, days: DayRange) -> DataFrame:
    """Rank all usernames that need a lookup, including unknown authors, by descending event count."""
    accounts = get_events_with_username(events, days).groupBy("userid", "username")
    accounts = accounts.agg(
        F.expr("min(struct(createdat, id)) AS event"), F.count("*").alias("n_events")
    )
    usernames = (
        _join_profiles(accounts, authors(users), "left")
        .withColumn("reason", lookup_reason())
        .filter("reason IS NOT NULL")
        .groupBy("username")
        .agg(
            F.expr("min(struct(event, userid, reason)) AS first"),
            F.sum("n_events").alias("n_events"),
        )
        .selectExpr(
            "username",
            "first.userid",
            "first.reason",
            "first.event.createdat AS first_seen",
            "n_events",
        )
    )
    return with_rank(usernames, [F.desc("n_events"), "username"], "queue_rank")


def parse_responses(responses: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse and deduplicate responses, extracting ``login``, ``location``, status ``code`` and any ``reject_reason``.

    ``passthrough_cols`` are included unchanged.
    """
    parsed = with_computed(
        responses, "profile", parse_strict_json("body", schemas.PROFILE_BODY)
    )
    max_login_length = schemas.TEXT_LIMITS["users"]["login"]
    return parsed.selectExpr(
        *passthrough_cols,
        "seq",
        "username",
        "userid",
        "fetched",
        "http_status",
        "profile.id AS profile_id",
        f"if(http_status = {GONE}, username, profile.login) AS login",
        f"if(http_status = {GONE}, NULL, profile.location) AS location",
        f"""CASE WHEN http_status = {GONE} THEN {GONE} WHEN profile.location != '' THEN {FOUND}
                 ELSE {NO_LOCATION} END AS code""",
        f"""CASE WHEN http_status = {GONE} THEN NULL
                 WHEN (http_status BETWEEN 200 AND 299) IS NOT TRUE THEN 'status'
                 WHEN profile.id IS NULL OR (length(profile.login) BETWEEN 1 AND {max_login_length}) IS NOT TRUE
                 THEN 'body'
            END AS reject_reason""",
    ).distinct()


def assign_ids(responses: DataFrame, requested_id: Column) -> DataFrame:
    """Convert parsed responses to results, using the profile's id for ``FOUND`` and ``requested_id`` otherwise."""
    with_ids = responses.withColumn(
        "id",
        F.when(F.col("code") == FOUND, F.col("profile_id")).otherwise(requested_id),
    )
    validated = with_ids.withColumn(
        "reject_reason",
        F.expr("coalesce(reject_reason, if(id IS NULL, 'userid', NULL))"),
    )
    null_if_rejected_exprs = (
        f"if(reject_reason IS NULL, {name}, NULL) AS {name}"
        for name in ("id", "login", "location", "code")
    )
    return validated.selectExpr(
        "seq", *null_if_rejected_exprs, "reject_reason", "username", "fetched"
    )


def _parse_digits(col_name: str) -> Column:
    return F.regexp_extract(col_name, r"\A[0-9]{1,18}\z", 0).try_cast("bigint")


def decode_responses(responses: DataFrame) -> DataFrame:
    """Decode raw profile responses into one result per lookup."""
    return assign_ids(parse_responses(responses), _parse_digits("userid"))


def get_candidate_results(candidates: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each candidate's first valid result, plus all its invalid responses as rejected results.

    Only responses that match a candidate's username are parsed.
    """
    requests = candidates.selectExpr("username", "userid AS asked", "stored_login")
    matched = salted_join(responses, requests, ["username"], spread_by=["seq"])
    parsed = checkpoint(parse_responses(matched, "asked", "stored_login"))
    first_valid = first_per_group(
        parsed.filter("reject_reason IS NULL"), ["username"], ["seq"]
    )
    stored_id = F.when(
        F.col("stored_login").isNotNull(), F.col("asked").try_cast("bigint")
    )
    selected = first_valid.unionByName(parsed.filter("reject_reason IS NOT NULL"))
    return assign_ids(selected, F.coalesce(stored_id, _parse_digits("asked")))


class UserChanges(NamedTuple):
    """The rows to upsert into the users table and the rejected lookup results."""

    rows: DataFrame
    rejects: DataFrame


def apply_results(
    users: DataFrame,
    results: DataFrame,
    barred: DataFrame | None = None,
    status_on_insert: bool = False,
) -> UserChanges:
    """Compute the user upserts and rejects produced by applying lookup results in ``seq`` order.

    Sequential replay is equivalent to keeping each id's first login and last location, so this is implemented as
    an aggregation. A new id is permanently rejected if its login is already taken; ``barred`` lists previously
    rejected ids. A row is inserted with a null status unless ``status_on_insert`` is set.
    """
    valid_results = results.filter("reject_reason IS NULL")
    updates = valid_results.groupBy("id").agg(
        F.min("seq").alias("seq"),
        F.min_by("login", "seq").alias("new_login"),
        F.max_by("location", "seq").alias("new_location"),
        F.max_by("code", "seq").alias("code"),
        F.count("*").alias("n_results"),
    )
    existing_users = prune_by_key(users, valid_results, ["id"]).withColumn(
        "known", F.lit(True)
    )
    # Staging runs the id join only once and gives Spark size statistics to decide whether to broadcast new logins.
    joined = stage_as_parquet(updates.join(existing_users, "id", "left"))
    new_users = joined.filter("known IS NULL").selectExpr(
        "id", "seq", "new_login AS login"
    )
    eligible_users = (
        new_users
        if barred is None
        else new_users.join(barred.toDF("id"), "id", "left_anti")
    )
    insert_ids = (
        eligible_users.groupBy("login")
        .agg(F.min_by("id", "seq").alias("id"))
        .join(
            prune_by_key(users.select("login"), new_users, ["login"]),
            "login",
            "left_anti",
        )
        .selectExpr("id", "true AS granted")
    )
    resolved = checkpoint(joined.join(insert_ids, "id", "left"))
    has_conflict = F.expr("login IS NULL AND granted IS NULL")
    has_status = F.lit(status_on_insert) | F.expr("login IS NOT NULL OR n_results > 1")
    upserts = resolved.filter(~has_conflict).withColumns(
        {
            "login": F.coalesce("login", "new_login"),
            "location": F.col("new_location"),
            "statuscode": F.when(has_status, F.col("code")),
        }
    )
    conflicts = resolved.filter(has_conflict).selectExpr(
        "seq", "'login_taken' AS reason", "id", "new_login AS name", "n_results"
    )
    invalid_results = results.filter("reject_reason IS NOT NULL").selectExpr(
        "seq", "reject_reason AS reason", "id", "username AS name", "1L AS n_results"
    )
    return UserChanges(
        upserts.select(users.columns), invalid_results.unionByName(conflicts)
    )


def get_location_observations(results: DataFrame) -> DataFrame:
    """Return the location of each ``id`` at each valid lookup, converting empty strings to null."""
    return results.filter("reject_reason IS NULL").selectExpr(
        "id", "fetched", "seq", "nullif(location, '') AS location"
    )


def location_history(observations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per id and run of equal locations, valid until the next run starts."""
    versioned = with_run_number(
        observations, "id", ["fetched", "seq"], "location", "version"
    )
    # Emit each lookup for its own version and as an end bound for the previous one to avoid a second pass for valid_to.
    exploded = versioned.selectExpr(
        "id",
        "location",
        "fetched",
        "posexplode(array(version, version - 1)) AS (ends, version)",
    )
    return (
        exploded.filter("version > 0")
        .groupBy("id", F.col("version").cast("int").alias("version"))
        .agg(
            F.expr("min(location) FILTER (WHERE ends = 0)").alias("location"),
            F.expr("min(fetched) FILTER (WHERE ends = 0)").alias("valid_from"),
            F.expr("min(fetched) FILTER (WHERE ends = 1)").alias("valid_to"),
            F.expr("count_if(ends = 0)").alias("n_responses"),
        )
    )
