"""Completeness and lateness metrics for the event archive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raincheck.functions.dates import to_epoch_hour, from_epoch_hour
from raincheck.primitives.ordering import with_running_max


def compute_daily_lateness(events: DataFrame) -> DataFrame:
    """Compute daily event lateness relative to the high watermark (the latest event time loaded so far)."""
    timestamped = events.filter("createdat IS NOT NULL").select("id", "createdat")
    with_watermark = with_running_max(timestamped, "id", "createdat", "mark")
    return with_watermark.groupBy(F.expr("date(createdat) AS day")).agg(
        F.count("*").alias("n_events"),
        F.expr("count_if(date(mark) > date(createdat))").alias("n_after_day"),
        F.expr("count_if(mark - createdat > INTERVAL 24 HOURS)").alias("n_over_24h"),
        F.expr("bigint(max(mark - createdat))").alias("max_lag_seconds"),
    )


def find_hourly_gaps(events: DataFrame) -> DataFrame:
    """Find ranges of consecutive hours with no events, with the event counts of the hours before and after.

    Only gap boundaries are sorted, so the single unpartitioned window processes just two rows per gap.
    """
    hourly_counts = (
        events.filter("createdat IS NOT NULL")
        .groupBy(to_epoch_hour("createdat").alias("hour"))
        .count()
    )
    neighbors = hourly_counts.selectExpr(
        "count", "posexplode(sequence(hour - 1, hour + 1)) AS (side, hour)"
    )
    count_aggs = (
        F.expr(f"max(count) FILTER (WHERE side = {i}) AS {name}")
        for i, name in enumerate(["after", "n_events", "before"])
    )
    boundaries = (
        neighbors.groupBy("hour")
        .agg(*count_aggs)
        .filter("n_events IS NOT NULL AND (before IS NULL OR after IS NULL)")
    )
    next_boundary = F.lead(F.struct("hour", "n_events")).over(Window.orderBy("hour"))
    return (
        boundaries.withColumn("next", next_boundary)
        .filter("after IS NULL AND next IS NOT NULL")
        .select(
            from_epoch_hour("hour + 1").alias("gap_start"),
            from_epoch_hour("next.hour").alias("gap_end"),
            F.expr("int(next.hour - hour - 1) AS n_hours"),
            F.expr("n_events AS events_before"),
            F.expr("next.n_events AS events_after"),
        )
    )
