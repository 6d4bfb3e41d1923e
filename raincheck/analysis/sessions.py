"""Sessionization of user events based on an inactivity timeout."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raincheck.functions.dates import to_epoch_hour


def sessionize_events(events: DataFrame, timeout_minutes: int = 30) -> DataFrame:
    """Return one row per ``userid`` and session. A gap longer than ``timeout_minutes`` starts a new session.

    A user's events within a time bucket of that length always share a session, so they are pre-aggregated by bucket.
    This bounds each window partition by the number of buckets, regardless of the user's event volume.
    """
    time_bucket = F.floor(
        (to_epoch_hour("createdat") * 60 + F.minute("createdat")) / timeout_minutes
    )
    user_window = Window.partitionBy("userid").orderBy("first")
    gap = F.col("first") - F.lag("last").over(user_window)
    return (
        events.filter("createdat IS NOT NULL AND userid IS NOT NULL")
        .groupBy("userid", time_bucket)
        .agg(
            F.min("createdat").alias("first"),
            F.max("createdat").alias("last"),
            F.count("*").alias("n"),
        )
        .withColumn("resumes", gap > F.expr(f"INTERVAL {timeout_minutes} MINUTES"))
        .withColumn("session", F.count_if("resumes").over(user_window))
        .groupBy("userid", "session")
        .agg(
            F.min("first").alias("session_start"),
            F.max("last").alias("session_end"),
            F.sum("n").alias("n_events"),
        )
        .drop("session")
    )
