"""Statistics on the relationship between activity and weather, computed from the stored weather table.

The table has one row per place, day and datatype, so the size of a per-place window partition is bounded by the
date range, regardless of event volume.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from raincheck.functions.dates import weekday
from raincheck.functions.numbers import (
    correlation,
    is_wet,
    median_of_sorted,
    rain_band,
    has_multiple_values,
)
from raincheck.functions.places import country_code
from raincheck.operators.readings import RAIN, STORED_DATATYPES
from raincheck.operators.weather import select_daily_weather
from raincheck.primitives.ordering import with_rank
from raincheck.primitives.rows import disable_broadcast
from raincheck.sources.scratch import checkpoint

_MAX_BROADCAST_PLACES = 500_000


def _day_range_window(start_offset: int, end_offset: int) -> WindowSpec:
    """Return a per-place range window between two day offsets. Missing days do not extend the frame."""
    return (
        Window.partitionBy("location_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(start_offset, end_offset)
    )


def compute_pearson_correlation(weather: DataFrame, min_days: int = 10) -> DataFrame:
    """Compute the Pearson correlation and least-squares slope of count on value, per place and datatype."""
    measurements = weather.filter("value IS NOT NULL").withColumn(
        "value", F.col("value").cast("double")
    )
    return (
        measurements.groupBy("location_id", "datatype")
        .agg(
            F.count("*").alias("n_days"),
            F.avg("value").alias("mean_value"),
            F.avg("count").alias("mean_count"),
            correlation("value", "count").alias("correlation"),
            F.when(
                has_multiple_values("value"),
                F.covar_pop("value", "count") / F.var_pop("value"),
            ).alias("slope"),
        )
        .filter(f"n_days >= {min_days}")
    )


def compute_spearman_correlation(weather: DataFrame, min_days: int = 10) -> DataFrame:
    """Compute the Spearman correlation between rainfall and event count per place, using average ranks for ties."""
    ranked = select_daily_weather(weather, RAIN).filter("value IS NOT NULL")
    for column in ("value", "count"):
        rank_window = Window.partitionBy("location_id").orderBy(column)
        n_ties = F.count("*").over(
            rank_window.rangeBetween(Window.currentRow, Window.currentRow)
        )
        ranked = ranked.withColumn(
            f"{column}_rank", F.rank().over(rank_window) + (n_ties - 1) / 2
        )
    return (
        ranked.groupBy("location_id")
        .agg(
            F.count("*").alias("n_days"),
            F.expr("count_if(value = 0)").alias("n_zero"),
            correlation("value_rank", "count_rank").alias("rho"),
        )
        .filter(f"n_days >= {min_days}")
    )


def compute_lagged_correlation(
    weather: DataFrame, max_lag: int = 3, min_pairs: int = 10
) -> DataFrame:
    """Correlate daily rainfall with the event count up to ``max_lag`` days earlier or later, per place and lag."""
    lagged_counts = F.collect_list(F.struct("day", "count")).over(
        _day_range_window(-max_lag, max_lag)
    )
    return (
        select_daily_weather(weather, RAIN)
        .withColumn("nearby", lagged_counts)
        .filter("value IS NOT NULL")
        .selectExpr(
            "location_id",
            "day",
            "double(value) AS rain",
            "inline(nearby) AS (other_day, other_count)",
        )
        .groupBy("location_id", F.datediff("other_day", "day").alias("lag_days"))
        .agg(
            F.count("*").alias("n_pairs"),
            correlation("rain", "other_count").alias("correlation"),
        )
        .filter(f"n_pairs >= {min_pairs}")
    )


def compare_wet_and_dry_days(weather: DataFrame, min_days: int = 5) -> DataFrame:
    """Compute each place's mean event count on wet and dry days, the relative ``uplift`` and Welch's t-statistic."""
    counts_by_group = {
        "wet": F.when(is_wet("value"), F.col("count")),
        "dry": F.when(~is_wet("value"), F.col("count")),
    }
    aggs = []
    for group, count in counts_by_group.items():
        variance = F.when(has_multiple_values(count), F.var_samp(count)).otherwise(0)
        aggs += [
            F.count(count).alias(f"{group}_days"),
            F.avg(count).alias(f"{group}_mean"),
            variance.alias(f"{group}_var"),
        ]
    return (
        select_daily_weather(weather, RAIN)
        .groupBy("location_id")
        .agg(*aggs)
        .filter(f"least(wet_days, dry_days) >= {min_days}")
        .selectExpr(
            "location_id",
            "wet_days",
            "dry_days",
            "wet_mean",
            "dry_mean",
            "try_divide(wet_mean, dry_mean) - 1 AS uplift",
            "try_divide(wet_mean - dry_mean, sqrt(wet_var / wet_days + dry_var / dry_days)) AS t_value",
        )
    )


def bootstrap_mean_uplift(
    places: DataFrame, n_resamples: int = 1000, seed: int = 0
) -> DataFrame:
    """Compute the mean ``uplift`` with a 95% bootstrap confidence interval, resampling places with replacement.

    Places are indexed, and each draw selects an index by hashing its position and resample number. Sampling is
    therefore parallel, uniform across places, and deterministic regardless of partitioning.
    """
    uplifts = places.filter("uplift IS NOT NULL").select("location_id", "uplift")
    indexed = checkpoint(
        with_rank(uplifts, ["location_id"], "number").drop("location_id")
    )
    summary = indexed.selectExpr(
        "count(*)", "avg(uplift)", "min(uplift)", "max(uplift)"
    )
    n_places, mean_uplift, min_uplift, max_uplift = summary.first()
    draws = (
        indexed.repartition(
            places.sparkSession.sparkContext.defaultParallelism, "number"
        )
        .selectExpr(
            "number AS slot", f"explode(sequence(1, {n_resamples})) AS resample"
        )
        .selectExpr(
            "resample",
            f"pmod(xxhash64({seed}, resample, slot), {max(n_places, 1)}) + 1 AS number",
        )
    )
    samples = draws.join(
        (
            F.broadcast(indexed)
            if n_places <= _MAX_BROADCAST_PLACES
            else disable_broadcast(indexed)
        ),
        "number",
    )
    # Use fixed-point sums so the result is order-independent. Clamp each mean to the observed range, since rounding
    # could push it outside.
    scale = (
        max(abs(min_uplift or 0), abs(max_uplift or 0), 1) * max(n_places, 1) / 2**62
    )
    sample_mean = F.sum((F.col("uplift") / scale).cast("bigint")) * scale / F.count("*")
    means = samples.groupBy("resample").agg(
        F.least(F.greatest(sample_mean, F.lit(min_uplift)), F.lit(max_uplift)).alias(
            "mean"
        )
    )
    return means.select(
        F.lit(n_places).cast("bigint").alias("n_places"),
        F.lit(mean_uplift).cast("double").alias("mean_uplift"),
        F.percentile("mean", 0.025).alias("ci_low"),
        F.percentile("mean", 0.975).alias("ci_high"),
    ).filter("n_places > 0")


def compute_activity_by_band(weather: DataFrame) -> DataFrame:
    """Compare observed activity with the mean for the place and weekday, per rainfall and temperature band."""
    measurements = weather.filter(
        F.col("datatype").isin(*STORED_DATATYPES) & F.col("value").isNotNull()
    )
    band = F.when(F.col("datatype") == RAIN, rain_band("value")).otherwise(
        F.expr("int(floor(double(value) / 5) * 5)")
    )
    return (
        measurements.groupBy(
            "location_id",
            "datatype",
            weekday("day").alias("weekday"),
            band.alias("band_start"),
        )
        .agg(*_day_count_and_total_aggs())
        .withColumn("usual", _mean_daily_count("location_id", "datatype", "weekday"))
        .groupBy("datatype", "band_start")
        .agg(
            F.sum("n_days").alias("n_days"),
            F.count_distinct("location_id").alias("n_places"),
            F.sum("total").alias("observed"),
            F.sum(F.col("n_days") * F.col("usual")).alias("expected"),
        )
        .selectExpr("*", "try_divide(observed, expected) AS activity_index")
    )


def compute_weekday_profile(weather: DataFrame) -> DataFrame:
    """Compute activity relative to each place's mean, per country, weekday and rain category (wet, dry or unknown)."""
    rain_category = (
        F.when(is_wet("value"), "wet")
        .when(~is_wet("value"), "dry")
        .otherwise("unknown")
    )
    return (
        select_daily_weather(weather, RAIN)
        .filter("count > 0")
        .groupBy(
            "location_id", weekday("day").alias("weekday"), rain_category.alias("sky")
        )
        .agg(*_day_count_and_total_aggs())
        .withColumn("relative", F.col("total") / _mean_daily_count("location_id"))
        .groupBy(country_code("location_id").alias("country_code"), "weekday", "sky")
        .agg(
            F.sum("n_days").alias("n_days"),
            F.sum("total").alias("total_count"),
            (F.sum("relative") / F.sum("n_days")).alias("mean_relative"),
        )
    )


def _day_count_and_total_aggs() -> list[Column]:
    return [F.count("*").alias("n_days"), F.sum("count").alias("total")]


def _mean_daily_count(*keys: str) -> Column:
    """Return the mean daily count per key, using the ``_day_count_and_total_aggs`` columns to keep the window small."""
    key_window = Window.partitionBy(*keys)
    return F.sum("total").over(key_window) / F.sum("n_days").over(key_window)


def wet_spells(weather: DataFrame, min_days: int = 3) -> DataFrame:
    """Find runs of consecutive wet days, with their mean activity and the place's dry-day mean.

    Uses gaps and islands: the date minus the running count of wet days is constant within a run and identifies it.
    """
    place_window = Window.partitionBy("location_id")
    is_wet_day = is_wet("value")
    with_spell_id = select_daily_weather(weather, RAIN).withColumns(
        {
            "spell": F.unix_date("day")
            - F.count_if(is_wet_day).over(place_window.orderBy("day")),
            "dry_mean": F.avg(F.when(~is_wet_day, F.col("count"))).over(place_window),
        }
    )
    return (
        with_spell_id.filter(is_wet_day)
        .groupBy("location_id", "spell")
        .agg(
            F.min("day").alias("spell_start"),
            F.max("day").alias("spell_end"),
            F.count("*").cast("int").alias("n_days"),
            F.sum("value").alias("total_prcp"),
            F.avg("count").alias("mean_count"),
            F.max("dry_mean").alias("dry_mean_count"),
        )
        .filter(f"n_days >= {min_days}")
        .drop("spell")
    )


def detect_anomalies(
    weather: DataFrame, lookback_days: int = 28, factor: int = 3, min_baseline: int = 5
) -> DataFrame:
    """Find days whose event count is at least ``factor`` times higher or lower than the trailing median.

    At least half the days in the lookback window must have data, and the median must be at least ``min_baseline``.
    """
    trailing_counts = F.sort_array(
        F.collect_list("count").over(_day_range_window(-lookback_days, -1))
    )
    direction = f"CASE WHEN count >= {factor} * baseline THEN 'high' WHEN {factor}D * count <= baseline THEN 'low' END"
    return (
        select_daily_weather(weather, RAIN)
        .withColumn("history", trailing_counts)
        .withColumns(
            {"baseline": median_of_sorted("history"), "n_history": F.size("history")}
        )
        .selectExpr(
            "location_id",
            "day",
            "count",
            "baseline",
            "n_history",
            f"{direction} AS direction",
            "value AS prcp",
        )
        .filter(
            f"2 * n_history >= {lookback_days} AND baseline >= {min_baseline} AND direction IS NOT NULL"
        )
    )
