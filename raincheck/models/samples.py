"""Training data shared by the regression models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincheck.functions.dates import is_weekend
from raincheck.operators.readings import PLACE_DAY_KEYS, RAIN, TEMPERATURE
from raincheck.operators.weather import select_daily_weather


def get_complete_days(weather: DataFrame) -> DataFrame:
    """Return ``rain``, ``temp``, ``weekend`` and the rain row's ``count`` for each place and day with both readings.

    The rows are partitioned by place, so aggregating them per place needs no further shuffle.
    """
    return (
        select_daily_weather(weather)
        .filter(F.col("datatype").isin(RAIN, TEMPERATURE) & F.col("value").isNotNull())
        .repartition("location_id")
        .groupBy(*PLACE_DAY_KEYS)
        .agg(
            F.expr(f"max(double(value)) FILTER (WHERE datatype = '{RAIN}')").alias(
                "rain"
            ),
            F.expr(
                f"max(double(value)) FILTER (WHERE datatype = '{TEMPERATURE}')"
            ).alias("temp"),
            is_weekend("day").cast("double").alias("weekend"),
            F.expr(f"max(double(count)) FILTER (WHERE datatype = '{RAIN}')").alias(
                "count"
            ),
        )
        .filter("rain IS NOT NULL AND temp IS NOT NULL")
    )
