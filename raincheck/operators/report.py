"""The precipitation report: daily rainfall and activity, listing the places with the most weather rows first."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raincheck.functions.dates import weekday
from raincheck.operators.readings import RAIN
from raincheck.primitives.ordering import with_rank
from raincheck.primitives.skew import salted_join
from raincheck.sources.scratch import checkpoint

NAME_COLLATION = "en"


def select_measurements(weather: DataFrame, datatype: str | None = RAIN) -> DataFrame:
    """Select the report columns from the stored weather for one datatype, or for all if ``datatype`` is ``None``."""
    rows = (
        weather if datatype is None else weather.filter(F.col("datatype") == datatype)
    )
    return rows.select(
        "day",
        weekday("day").alias("weekday"),
        "datatype",
        F.col("value").alias("measurement"),
        "location_id",
        "location_name",
        F.col("count").alias("commit_count"),
    )


def count_rows_per_name(weather: DataFrame, weight: str | None = None) -> DataFrame:
    """Count rows of all datatypes per place name as ``location_count``. Places with the same name share a count.

    For pre-aggregated input, pass the name of the count column as ``weight``.
    """
    count_expr = F.sum(weight) if weight else F.count("*")
    return (
        weather.filter("location_name IS NOT NULL")
        .groupBy("location_name")
        .agg(count_expr.alias("location_count"))
    )


def with_location_count(
    df: DataFrame, weather: DataFrame, spread_by: str, weight: str | None = None
) -> DataFrame:
    """Add the ``location_count`` for each row's place name, or null if the name is null."""
    counts = count_rows_per_name(weather, weight)
    return salted_join(
        df, counts, ["location_name"], "left", spread_by=[spread_by], like=weather
    )


def _report_order() -> list[Column]:
    collated_name = F.collate("location_name", NAME_COLLATION)
    return [
        F.desc_nulls_first("location_count"),
        collated_name.asc_nulls_last(),
        F.asc_nulls_last("measurement"),
    ]


def rank_distinct_measurements(weather: DataFrame, datatype: str = RAIN) -> DataFrame:
    """Return each distinct place name and measurement pair with its ``n_rows`` and ``report_rank``.

    Ranking distinct pairs keeps large groups of ties, such as a place's dry days, out of the sort. Rows of other
    datatypes are counted by name in the same aggregation, so the per-name totals need no second scan.
    """
    is_reported = F.col("datatype") == datatype
    group_keys = [
        "location_name",
        is_reported.alias("reported"),
        F.when(is_reported, F.col("measurement")).alias("measurement"),
    ]
    counts = checkpoint(
        select_measurements(weather, None)
        .groupBy(*group_keys)
        .agg(F.count("*").alias("n_rows"))
    )
    measurements = counts.filter("reported").drop("reported")
    with_totals = with_location_count(
        measurements, counts, spread_by="measurement", weight="n_rows"
    )
    return with_rank(with_totals, _report_order(), "report_rank", weight="n_rows")


def sort_report(report: DataFrame) -> DataFrame:
    """Sort the report for output. The tiebreakers let Spark split a large group of equal ranks across tasks."""
    return report.orderBy("report_rank", "location_id", "day")


def build_ranked_report(weather: DataFrame, datatype: str = RAIN) -> DataFrame:
    """Build the report rows for one datatype, each with its ``report_rank``."""
    join_key = F.struct("location_name", "measurement").alias("line")
    rows = select_measurements(weather, datatype).select("*", join_key)
    ranks = rank_distinct_measurements(weather, datatype).select(
        join_key, "location_count", "report_rank"
    )
    return salted_join(rows, ranks, ["line"], spread_by=["location_id", "day"]).drop(
        "line"
    )
