"""Multiplicative forecast of daily activity: per-place level * weekday factor * rain factor."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincheck.functions.dates import weekday
from raincheck.functions.numbers import rain_band
from raincheck.operators.readings import RAIN
from raincheck.operators.weather import select_daily_weather

HORIZON_DAYS = 14
MIN_TRAINING_DAYS = 28
HALF_LIFE_DAYS = 56

# Pseudo-count of days with no effect, which shrinks the factors of rare conditions towards 1.
_PRIOR_DAYS = 20
# Cap daily activity at this multiple of the place's mean so that spikes do not distort the model.
_OUTLIER_RATIO = 2.5


def split_history(
    weather: DataFrame, horizon: int = HORIZON_DAYS
) -> tuple[DataFrame, DataFrame]:
    """Split the rain rows into a training set and a holdout set covering the last ``horizon`` calendar days."""
    daily_rain = select_daily_weather(weather, RAIN).select(
        "location_id", "day", "value", "count"
    )
    with_age = daily_rain.withColumn(
        "age",
        F.datediff(F.lit(daily_rain.agg(F.max("day")).first()[0]), "day") - horizon,
    )
    return with_age.filter("age >= 0"), with_age.filter("age < 0")


def _with_conditions(df: DataFrame) -> DataFrame:
    band = F.coalesce(rain_band("value").cast("string"), F.lit("unknown"))
    return df.withColumns(
        {
            "weekday": F.concat(F.lit("weekday "), weekday("day")),
            "rain": F.concat(F.lit("rain "), band),
        }
    )


def _with_factor(df: DataFrame, factors: DataFrame) -> DataFrame:
    """Add each row's combined ``factor``. There are at most twelve factors, so they are broadcast."""
    joined = _with_conditions(df)
    for condition in ("weekday", "rain"):
        joined = joined.join(
            F.broadcast(factors.toDF(condition, f"by_{condition}")), condition, "left"
        )
    return joined.selectExpr(
        *df.columns, "coalesce(by_weekday, 1) * coalesce(by_rain, 1) AS factor"
    )


def fit_factors(training: DataFrame) -> DataFrame:
    """Estimate the ``factor`` for each ``condition`` (a weekday or rain band), pooled over all places."""
    relative_count_sql = "try_divide(greatest(count, 0), avg(greatest(count, 0)) OVER (PARTITION BY location_id)) AS relative"
    return (
        _with_conditions(training)
        .selectExpr("*", relative_count_sql)
        .filter("relative IS NOT NULL")
        .selectExpr(
            "explode(array(weekday, rain)) AS condition",
            f"least(relative, {_OUTLIER_RATIO}) AS relative",
        )
        .groupBy("condition")
        .agg(
            F.expr(
                f"(sum(relative) + {_PRIOR_DAYS}) / (count(*) + {_PRIOR_DAYS}) AS factor"
            )
        )
    )


def fit_levels(training: DataFrame, factors: DataFrame) -> DataFrame:
    """Estimate each place's ``level``, with its unweighted mean count as a ``baseline``.

    The level is the recency-weighted median of the counts divided by their factors. The median is used because it
    minimises absolute error.
    """
    recency_weight_sql = f"bigint(ceil(1000 * pow(0.5, age / {HALF_LIFE_DAYS})))"
    return (
        _with_factor(training, factors)
        .groupBy("location_id")
        .agg(
            F.count("*").alias("n_days"),
            F.avg("count").alias("baseline"),
            F.expr(
                f"greatest(percentile(count / factor, 0.5, {recency_weight_sql}), 0) AS level"
            ),
        )
        .filter(f"n_days >= {MIN_TRAINING_DAYS}")
    )


def predict(days: DataFrame, factors: DataFrame, levels: DataFrame) -> DataFrame:
    """Return the daily ``predicted``, ``actual`` and ``baseline`` counts for places with a fitted level."""
    joined = _with_factor(days, factors).join(levels, "location_id")
    return joined.selectExpr(
        "location_id",
        "day",
        "count AS actual",
        "baseline",
        "level * factor AS predicted",
    )


def compute_forecast_errors(predictions: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the model and the baseline, scaling each row by its place's mean count."""
    return predictions.selectExpr(
        "count(*) AS n_rows",
        "avg(abs(predicted - actual) / greatest(baseline, 1)) AS model_error",
        "avg(abs(baseline - actual) / greatest(baseline, 1)) AS baseline_error",
    )
