"""Reports on how well the single reading stored by the weather job represents all of a place's stations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raincheck.functions.numbers import median_of_sorted
from raincheck.operators.readings import (
    PAGE_SIZE,
    PLACE_DAY_KEYS,
    RESPONSE_ORDER,
    SERIES_KEYS,
    STORED_DATATYPES,
    TEMPERATURES,
    apply_per_download,
    usable_readings,
)
from raincheck.primitives.ordering import compute_exact_medians
from raincheck.sources.scratch import stage_as_parquet


def first_page_loss(readings: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Count the days per place on which each stored datatype is on the first page, only on later pages, or absent."""
    min_position_aggs = (
        F.expr(f"min(pos) FILTER (WHERE datatype = '{name}') AS {name}")
        for name in STORED_DATATYPES
    )
    daily_positions = (
        readings.groupBy(*PLACE_DAY_KEYS)
        .agg(F.min("pos").alias("start"), *min_position_aggs)
        .filter(f"start <= {page_size}")
    )
    return (
        daily_positions.unpivot(
            "location_id", list(STORED_DATATYPES), "datatype", "pos"
        )
        .groupBy("location_id", "datatype")
        .agg(
            F.count("*").alias("n_days"),
            F.expr(f"count_if(pos <= {page_size})").alias("n_seen"),
            F.expr(f"count_if(pos > {page_size})").alias("n_hidden"),
            F.expr("count_if(pos IS NULL)").alias("n_absent"),
        )
    )


def summarize_daily_readings(pages: DataFrame) -> DataFrame:
    """Return the first reading and the min, max, mean and median across stations, per place, day and datatype."""

    def aggregate_series(valid_readings: DataFrame, *extra_aggs: Column) -> DataFrame:
        return valid_readings.groupBy(*SERIES_KEYS).agg(
            F.count("*").alias("n_stations"),
            F.expr(f"min_by(value, {RESPONSE_ORDER})").alias("first_reading"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("mean_value"),
            *extra_aggs,
        )

    def summarize_regular_keys(readings: DataFrame) -> DataFrame:
        stats = aggregate_series(
            usable_readings(readings),
            F.sort_array(F.collect_list("value")).alias("sorted"),
        )
        return stats.withColumn("median_value", median_of_sorted("sorted")).drop(
            "sorted"
        )

    def summarize_hot_keys(readings: DataFrame) -> DataFrame:
        staged = stage_as_parquet(usable_readings(readings).drop("station"))
        return aggregate_series(staged).join(
            compute_exact_medians(staged, SERIES_KEYS, "value", "median_value"),
            SERIES_KEYS,
        )

    return apply_per_download(pages, summarize_regular_keys, summarize_hot_keys)


def find_temperature_outliers(
    pages: DataFrame, max_deviation: float = 15, min_stations: int = 5
) -> DataFrame:
    """Find temperatures more than ``max_deviation`` degrees from the median for their place, day and datatype.

    Groups with fewer than ``min_stations`` reporting stations are excluded.
    """
    series_aggs = {"n_stations": F.count("*"), "first": F.min(F.expr(RESPONSE_ORDER))}

    def filter_temperatures(readings: DataFrame) -> DataFrame:
        return usable_readings(readings.filter(F.col("datatype").isin(*TEMPERATURES)))

    def add_regular_key_stats(readings: DataFrame) -> DataFrame:
        series_window = Window.partitionBy(*SERIES_KEYS)
        aggs = {**series_aggs, "median_value": F.median("value")}
        return filter_temperatures(readings).withColumns(
            {name: agg.over(series_window) for name, agg in aggs.items()}
        )

    def add_hot_key_stats(readings: DataFrame) -> DataFrame:
        staged = stage_as_parquet(filter_temperatures(readings))
        stats = staged.groupBy(*SERIES_KEYS).agg(
            *(agg.alias(name) for name, agg in series_aggs.items())
        )
        stats = stats.join(
            compute_exact_medians(staged, SERIES_KEYS, "value", "median_value"),
            SERIES_KEYS,
        )
        # Safe to broadcast: three rows per download, for at most skew.MAX_HOT_KEYS downloads.
        return staged.join(F.broadcast(stats), SERIES_KEYS)

    return (
        apply_per_download(pages, add_regular_key_stats, add_hot_key_stats)
        .filter(
            f"n_stations >= {min_stations} AND abs(value - median_value) > {max_deviation}"
        )
        .selectExpr(
            *SERIES_KEYS,
            "station",
            "value",
            "median_value",
            "n_stations",
            f"{RESPONSE_ORDER} = first AS is_first",
        )
    )
