"""Profile fetcher monitoring: lookup throughput by outcome, and the retry queue."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincheck.functions.dates import to_epoch_hour, from_epoch_hour
from raincheck.operators.profiles import FOUND, GONE, NO_LOCATION

# HTTP status codes the profile service returns when a caller exceeds its rate limit.
THROTTLED_STATUS_CODES = (403, 429)


def compute_hourly_throughput(lookups: DataFrame) -> DataFrame:
    """Count rows from ``profiles.parse_responses`` per hour and outcome. The outcome counts sum to ``n_lookups``."""
    is_valid = F.col("reject_reason").isNull()
    is_throttled = F.coalesce(
        F.col("http_status").isin(*THROTTLED_STATUS_CODES), F.lit(False)
    )
    hourly_counts = lookups.groupBy(to_epoch_hour("fetched").alias("hour")).agg(
        F.count("*").alias("n_lookups"),
        F.count_if(is_valid & (F.col("code") == FOUND)).alias("n_located"),
        F.count_if(is_valid & (F.col("code") == NO_LOCATION)).alias("n_unlocated"),
        F.count_if(is_valid & (F.col("code") == GONE)).alias("n_gone"),
        F.count_if(is_throttled).alias("n_throttled"),
        F.count_if(~is_valid & ~is_throttled).alias("n_failed"),
    )
    return hourly_counts.withColumn("hour", from_epoch_hour("hour"))


def build_retry_queue(
    lookups: DataFrame,
    initial_backoff: timedelta = timedelta(minutes=1),
    max_backoff: timedelta = timedelta(days=1),
) -> DataFrame:
    """Return usernames whose lookups all failed, with the next retry time based on capped exponential backoff."""
    attempts = lookups.groupBy("username").agg(
        F.count("*").alias("n_attempts"),
        F.count("reject_reason").alias("n_failed"),
        F.max_by("http_status", "seq").alias("last_status"),
        F.max("fetched").alias("last_attempt"),
    )
    multiplier = F.least(
        F.pow(2, F.col("n_attempts") - 1), F.lit(max_backoff / initial_backoff)
    )
    failed_users = attempts.filter("n_failed = n_attempts").drop("n_failed")
    return failed_users.withColumn(
        "retry_at", F.col("last_attempt") + F.lit(initial_backoff) * multiplier
    )
