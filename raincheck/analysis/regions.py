"""Activity by city, state and country."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raincheck.functions.dates import ALL_DAYS, weekday
from raincheck.functions.geo import solar_offset_hours
from raincheck.operators.activity import count_events_per_text, join_users_by_text
from raincheck.operators.events import filter_by_day_range
from raincheck.operators.geocodes import HAS_COORDINATES, countries_by_text
from raincheck.primitives.ordering import fill_forward
from raincheck.primitives.skew import salted_join
from raincheck.sources.scratch import checkpoint

PUSH_EVENT_TYPE = "PushEvent"


def get_top_cities(activity: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` most active cities per day, with their share of all city events and previous-day count."""
    cities = checkpoint(
        activity.filter("city_nid IS NOT NULL").select(
            "day", "location_id", "location_name", "count"
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("day").orderBy(F.desc("count"), "location_id")
    )
    daily_totals = cities.groupBy("day").agg(F.sum("count").alias("total"))
    previous_counts = cities.selectExpr(
        "day + 1 AS day", "location_id", "count AS previous"
    )
    return (
        cities.withColumn("place_rank", rank)
        .filter(f"place_rank <= {top_n}")
        .join(daily_totals, "day")
        .join(previous_counts, ["day", "location_id"], "left")
        .selectExpr(
            "day",
            "place_rank",
            "location_id",
            "location_name",
            "count",
            "count / total AS share",
            "coalesce(previous, 0) AS previous_count",
        )
    )


def compute_monthly_rollup(
    events: DataFrame, users: DataFrame, geocodes: DataFrame
) -> DataFrame:
    """Roll up monthly event counts and exact distinct author counts at locality, state, country and world level."""
    with_month = filter_by_day_range(events, ALL_DAYS).withColumn(
        "month", F.trunc("day", "month")
    )
    level = """CASE WHEN grouping(country) = 1 THEN 'world' WHEN grouping(state) = 1 THEN 'country'
                    WHEN grouping(locality) = 1 THEN 'state' ELSE 'locality' END AS level"""
    rollup_cols = ["month", "country", "state", "locality"]
    return (
        count_events_per_text(with_month, users, "month")
        .join(countries_by_text(geocodes, "state", "locality"), "location")
        .groupingSets(
            [rollup_cols[:depth] for depth in range(1, len(rollup_cols) + 1)],
            *rollup_cols,
        )
        .agg(
            F.expr(level),
            F.sum("n_events").alias("n_events"),
            F.sum("n_users").alias("n_users"),
        )
        .select("month", "level", "country", "state", "locality", "n_events", "n_users")
    )


def compute_language_shares(
    events: DataFrame, users: DataFrame, geocodes: DataFrame
) -> DataFrame:
    """Compute the share of each country's authors who push in each language, and its lift over the global share.

    Each push is also counted under a null language (all languages), which yields the denominators in the same pass.
    """
    pushes = events.filter(f"type = '{PUSH_EVENT_TYPE}' AND repolanguage != ''")
    pushes = pushes.selectExpr(
        "userid", "explode(array(repolanguage, NULL)) AS repolanguage"
    )
    country_window = "OVER (PARTITION BY country)"
    return (
        count_events_per_text(pushes, users, "repolanguage")
        .join(countries_by_text(geocodes), "location")
        .groupBy("country", "repolanguage")
        .agg(F.sum("n_events").alias("n_events"), F.sum("n_users").alias("n_users"))
        .selectExpr("*", "sum(n_users) OVER (PARTITION BY repolanguage) AS world_users")
        .selectExpr(
            "*",
            f"n_users / max(if(repolanguage IS NULL, n_users, NULL)) {country_window} AS user_share",
            f"world_users / max(if(repolanguage IS NULL, world_users, NULL)) {country_window} AS world_share",
        )
        .filter("repolanguage IS NOT NULL")
        .selectExpr(
            "country",
            "repolanguage",
            "n_events",
            "n_users",
            "user_share",
            "user_share / world_share AS lift",
        )
    )


def compute_activity_by_local_hour(
    events: DataFrame, users: DataFrame, geocodes: DataFrame
) -> DataFrame:
    """Aggregate activity by country, local weekday and hour, deriving each author's UTC offset from longitude.

    Each author has a single offset, so events can be pre-aggregated by UTC hour of the week before it is applied.
    """
    with_utc_hour = filter_by_day_range(events, ALL_DAYS).withColumn(
        "utc", weekday("day") * 24 + F.hour("createdat")
    )
    offsets = countries_by_text(
        geocodes.filter(HAS_COORDINATES).withColumn("shift", solar_offset_hours("lng")),
        "shift",
    )
    return (
        count_events_per_text(with_utc_hour, users, "utc")
        .join(offsets, "location")
        .withColumn("local", F.expr("int(pmod(utc + shift, 7 * 24))"))
        .groupBy(
            "country",
            F.expr("int(local div 24) AS weekday"),
            F.expr("local % 24 AS local_hour"),
        )
        .agg(
            F.sum("n_events").alias("n_events"),
            F.sum("n_users").alias("n_users"),
            F.expr("sum(if(utc % 24 + shift BETWEEN 0 AND 23, 0, n_events))").alias(
                "n_other_day"
            ),
        )
        .selectExpr(
            "*", "n_events / sum(n_events) OVER (PARTITION BY country) AS share"
        )
    )


def compute_activity_as_of(
    events: DataFrame, users: DataFrame, geocodes: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Count daily events per country using the author's latest lookup as of each event, or else the stored profile.

    The as-of join unions lookups and events into a per-author timeline and forward-fills it, avoiding a range join.
    Events keep their exact timestamp only on days when their author was looked up; the rest are pre-aggregated by day.
    """
    countries = checkpoint(countries_by_text(geocodes))
    lookups = checkpoint(
        lookups.selectExpr("string(id) AS userid", "fetched", "seq", "location")
    )
    country_history = salted_join(
        lookups, countries, ["location"], "left", spread_by=["seq"]
    ).selectExpr(
        "userid",
        "fetched AS time",
        "false AS is_event",
        "seq",
        "struct(country) AS seen",
    )

    lookup_days = lookups.selectExpr(
        "userid", "date(fetched) AS day", "true AS looked_up"
    ).distinct()
    event_counts = (
        salted_join(
            filter_by_day_range(events, ALL_DAYS),
            lookup_days,
            ["userid", "day"],
            "left",
            spread_by=["id"],
        )
        .groupBy(
            "userid",
            F.expr("if(looked_up, createdat, cast(day AS timestamp_ntz)) AS time"),
        )
        .agg(F.count("*").alias("n_events"), F.lit(True).alias("is_event"))
        .filter("userid IS NOT NULL")
    )
    timeline = country_history.unionByName(event_counts, allowMissingColumns=True)
    counts_per_author = (
        fill_forward(timeline, "userid", ["time", "is_event", "seq"], "seen")
        .filter("is_event")
        .groupBy("userid", F.expr("date(time) AS day"), "seen")
        .agg(F.sum("n_events").alias("n_events"))
    )
    profile_countries = join_users_by_text(users, countries, "location").selectExpr(
        "userid", "country AS home"
    )
    return (
        counts_per_author.join(profile_countries, "userid", "left")
        .withColumn("country", F.expr("if(seen IS NULL, home, seen.country)"))
        .filter("country IS NOT NULL")
        .groupBy("day", "country")
        .agg(
            F.sum("n_events").alias("n_events"),
            F.expr("sum(if(country <=> home, 0, n_events)) AS n_reassigned"),
        )
    )
