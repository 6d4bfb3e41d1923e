"""Imputation of missing daily temperatures.

Each estimate is the sum of three components: the place's seasonal mean around that day, that day's temperature
anomaly across the other places in the same country, and the place's residual anomaly interpolated from the nearest
observed days.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raincheck.functions.places import country_code
from raincheck.operators.readings import TEMPERATURE
from raincheck.operators.weather import select_daily_weather
from raincheck.primitives.skew import salted_join
from raincheck.sources.scratch import checkpoint

MIN_KNOWN_DAYS = 10
SEASONAL_HALF_WINDOW_DAYS = 12
PERSISTENCE_PER_DAY = 0.5

# Readings beyond this magnitude are implausible. They are included in the baseline but excluded from training.
_MAX_PLAUSIBLE_DEGREES = 100


def is_holdout_day() -> Column:
    """Return whether the day is held out for evaluation: the 5th, 10th and so on of each month."""
    return F.dayofmonth("day") % 5 == 0


def estimate_temperatures(
    weather: DataFrame, held_out: Column | None = None
) -> DataFrame:
    """Impute an ``estimate`` for each placeholder row and ``held_out`` day, masking held-out values from the model."""
    is_masked = F.lit(False) if held_out is None else held_out
    temperatures = select_daily_weather(weather, TEMPERATURE).select(
        "location_id",
        "day",
        country_code("location_id").alias("country"),
        F.col("value").alias("actual"),
        F.when(~is_masked, F.col("value").cast("double")).alias("known"),
    )
    with_season = checkpoint(_with_seasonal_mean(temperatures))
    country_anomalies = with_season.groupBy("country", "day").agg(
        F.expr("sum(departure) / (count(departure) + 1) AS swing")
    )
    with_country_anomaly = salted_join(
        with_season, country_anomalies, ["country", "day"], spread_by=["location_id"]
    ).fillna(0.0, ["swing"])
    return (
        _with_interpolated_anomaly(with_country_anomaly)
        .filter(f"known IS NULL AND n_known >= {MIN_KNOWN_DAYS}")
        .selectExpr(
            "location_id",
            "day",
            "actual",
            "baseline",
            "season + swing + lingering AS estimate",
        )
    )


def _nearest_non_null(column: str) -> dict[str, Column]:
    """Return ``before`` and ``after`` columns holding the place's previous and next non-null ``(day, value)``."""
    observation = F.expr(f"if({column} IS NULL, NULL, struct(day, {column} AS value))")
    place_window = Window.partitionBy("location_id")
    return {
        side: F.last(observation, ignorenulls=True).over(
            place_window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        )
        for side, order in (("before", F.asc("day")), ("after", F.desc("day")))
    }


def _with_seasonal_mean(df: DataFrame) -> DataFrame:
    """Add a centred rolling mean, linearly interpolated across longer gaps, and each day's deviation from it."""
    place_window = Window.partitionBy("location_id")
    rolling_window = place_window.orderBy(F.unix_date("day")).rangeBetween(
        -SEASONAL_HALF_WINDOW_DAYS, SEASONAL_HALF_WINDOW_DAYS
    )
    gap_fraction_sql = "datediff(day, before.day) / datediff(after.day, before.day)"
    interpolation_sql = (
        f"before.value + (after.value - before.value) * {gap_fraction_sql}"
    )
    return (
        df.selectExpr(
            "*", f"if(abs(known) <= {_MAX_PLAUSIBLE_DEGREES}, known, NULL) AS trusted"
        )
        .withColumns(
            {
                "n_known": F.count("known").over(place_window),
                "baseline": F.avg("known").over(place_window),
                "nearby": F.avg("trusted").over(rolling_window),
                **_nearest_non_null("trusted"),
            }
        )
        .withColumn(
            "season",
            F.expr(
                f"coalesce(nearby, {interpolation_sql}, before.value, after.value, baseline)"
            ),
        )
        .selectExpr(
            *df.columns,
            "n_known",
            "baseline",
            "season",
            "trusted - season AS departure",
        )
    )


def _with_interpolated_anomaly(df: DataFrame) -> DataFrame:
    """Add the best linear predictor of the residual anomaly between two observed days, assuming AR(1) decay."""
    weight_exprs = (
        f"coalesce(pow({PERSISTENCE_PER_DAY}, abs(datediff(day, {side}.day))), 0) AS {side}_weight"
        for side in ("before", "after")
    )
    interpolation_sql = """(before_weight * (1 - pow(after_weight, 2)) * coalesce(before.value, 0)
                    + after_weight * (1 - pow(before_weight, 2)) * coalesce(after.value, 0))
                   / (1 - pow(before_weight * after_weight, 2)) AS lingering"""
    with_residuals = df.selectExpr("*", "departure - swing AS own").withColumns(
        _nearest_non_null("own")
    )
    return with_residuals.selectExpr("*", *weight_exprs).selectExpr(
        *df.columns, interpolation_sql
    )


def compute_imputation_errors(estimates: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the model and the baseline on the held-out days."""
    return estimates.selectExpr(
        "count(actual) AS n_rows",
        "avg(abs(estimate - actual)) AS model_error",
        "avg(abs(baseline - actual)) AS baseline_error",
    )
