"""Approximate aggregations using fixed-size sketches, built per task and merged without the underlying rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raincheck.functions.places import country_code

# A theta sketch is exact up to 2 ** SKETCH_LG_NOM_ENTRIES distinct values, with about 1% standard error above that.
SKETCH_LG_NOM_ENTRIES = 13
QUANTILE_ACCURACY = 2000
MAX_TRACKED_ACCOUNTS = 8000
_MERGE_TASKS = 256


def _theta_sketch(column: Column | str) -> Column:
    return F.theta_sketch_agg(column, SKETCH_LG_NOM_ENTRIES)


def estimate_weekly_distinct_counts(events: DataFrame) -> DataFrame:
    """Count events and estimate distinct authors and repositories per country and week.

    ``events`` must include ``country`` and ``day`` columns.
    """
    # Sketches ignore empty strings, so prefix the ids to ensure an empty id is counted.
    prefixed_repo_id = F.concat(F.lit("#"), "repoid")
    return events.groupBy("country", F.trunc("day", "week").alias("week_start")).agg(
        F.count("*").alias("n_events"),
        F.theta_sketch_estimate(_theta_sketch("userid")).alias("users_estimate"),
        F.theta_sketch_estimate(_theta_sketch(prefixed_repo_id)).alias(
            "repos_estimate"
        ),
    )


def build_daily_sketches(daily_user_counts: DataFrame) -> DataFrame:
    """Aggregate daily per-user counts into ``n_events`` and a mergeable ``authors`` sketch per country and day."""
    return daily_user_counts.groupBy("country", "day").agg(
        F.sum("count").alias("n_events"), _theta_sketch("userid").alias("authors")
    )


def estimate_rolling_users(
    daily_sketches: DataFrame, windows: Sequence[int] = (7, 28)
) -> DataFrame:
    """Estimate distinct authors per country over rolling ``windows`` (in days) ending on each day in the input."""
    exploded = daily_sketches.selectExpr(
        "*", f"explode(sequence(0, {max(windows) - 1})) AS age"
    )
    merged = (
        F.theta_union_agg(
            F.expr(f"if(age < {days}, authors, NULL)"), SKETCH_LG_NOM_ENTRIES
        )
        for days in windows
    )
    estimates = (
        F.theta_sketch_estimate(sketch).alias(f"users_{days}d")
        for days, sketch in zip(windows, merged)
    )
    return (
        exploded.groupBy("country", F.expr("day + age AS day"))
        .agg(F.expr("max(n_events) FILTER (WHERE age = 0) AS n_events"), *estimates)
        .filter("n_events IS NOT NULL")
    )


def estimate_reading_quantiles(valid_readings: DataFrame) -> DataFrame:
    """Compute the exact min and max and the approximate p50, p90 and p99 of readings per country and datatype."""
    stats = valid_readings.groupBy(
        country_code("location_id").alias("country_code"), "datatype"
    ).agg(
        F.count("*").alias("n_readings"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.percentile_approx("value", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("at"),
    )
    return stats.selectExpr("*", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99").drop(
        "at"
    )


def find_heavy_hitters(events: DataFrame, share_threshold: float = 0.0045) -> DataFrame:
    """Find user ids whose estimated share of all events exceeds ``share_threshold``.

    The count error is less than 0.05% of the total. Per-task sketches are merged in two stages so that no single
    task receives all of them.
    """
    top_k = int(1 / share_threshold) * 2
    partial_sketches = (
        events.filter("userid != ''")
        .select("userid", (F.spark_partition_id() % _MERGE_TASKS).alias("merger"))
        .groupBy("merger")
        .agg(
            F.expr(
                f"approx_top_k_accumulate(userid, {MAX_TRACKED_ACCOUNTS}) AS sketch"
            ),
            F.count("*").alias("n_events"),
        )
    )
    merged = partial_sketches.groupBy(F.expr("n_events > 0")).agg(
        F.expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_ACCOUNTS}) AS sketch"),
        F.sum("n_events").alias("total_events"),
    )
    return merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (userid, events_estimate)",
        "total_events",
    ).filter(f"events_estimate > {share_threshold} * total_events")
