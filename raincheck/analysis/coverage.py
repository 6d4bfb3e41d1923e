"""Coverage reports: location-matching funnels for texts and events, and gaps in the stored weather data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raincheck.operators.activity import count_events_per_author, count_events_per_text
from raincheck.operators.catalog import deduplicate_places
from raincheck.operators.events import with_day
from raincheck.operators.weather import select_daily_weather

_FUNNEL_STAGES = {
    "total": "true",
    "geocoded": "n_results > 0",
    "country_like": "country_like",
    "city_like": "city_like",
    "classed": "country_like OR city_like",
    "country_matched": "country_matched",
    "city_matched": "city_matched",
    "matched": "matched",
    "country_kept": "country_kept",
    "city_kept": "city_kept",
}


def compute_text_funnel(match_status: DataFrame) -> DataFrame:
    """Compute the count and percentage of location texts from ``mappings.get_match_status`` at each funnel stage."""
    counts = match_status.agg(
        *(
            F.expr(f"count_if({condition}) AS n_{stage}")
            for stage, condition in _FUNNEL_STAGES.items()
        )
    )
    stack_args = ", ".join(f"'{stage}', n_{stage}" for stage in _FUNNEL_STAGES)
    unpivoted = counts.selectExpr(
        f"stack({len(_FUNNEL_STAGES)}, {stack_args}) AS (stage, n)", "n_total"
    )
    return unpivoted.selectExpr("stage", "n", "try_divide(100D * n, n_total) AS pct")


def compute_event_funnel(
    events: DataFrame, users: DataFrame, match_status: DataFrame
) -> DataFrame:
    """Count daily events by outcome: the first location-matching step they fail, or ``counted`` if none."""
    counts_per_text = (
        count_events_per_author(with_day(events), users, "day", how="left")
        .groupBy("day", "location", F.expr("user_id IS NOT NULL AS known"))
        .agg(F.sum("n_events").alias("n_events"))
    )
    outcome = """CASE WHEN NOT known THEN 'unknown_author'
                      WHEN location IS NULL OR location = '' THEN 'no_location'
                      WHEN n_results IS NULL THEN 'not_geocoded'
                      WHEN n_results = 0 THEN 'no_result'
                      WHEN NOT matched THEN 'not_in_catalog'
                      WHEN NOT (country_kept OR city_kept) THEN 'other_spelling'
                      ELSE 'counted' END AS outcome"""
    return (
        counts_per_text.join(match_status, "location", "left")
        .groupBy("day", F.expr(outcome))
        .agg(F.sum("n_events").alias("n_events"))
        .selectExpr("*", "n_events / sum(n_events) OVER (PARTITION BY day) AS share")
    )


def get_top_unmatched_places(
    events: DataFrame, users: DataFrame, match_flags: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return the ``top_n`` geocoded places with no catalog match, ranked by event count.

    ``match_flags`` is the output of ``mappings.with_match_flags``.
    """
    place_cols = ["shortname", "state", "country"]
    unmatched = match_flags.filter("shortname IS NOT NULL AND NOT matched").select(
        "location", *place_cols
    )
    totals = (
        count_events_per_text(events, users)
        .join(unmatched, "location")
        .groupBy(*place_cols)
        .agg(
            F.sum("n_events").alias("n_events"),
            F.sum("n_users").alias("n_users"),
            F.count("*").alias("n_spellings"),
        )
    )
    sort_order = [F.desc("n_events"), *map(F.asc_nulls_last, place_cols)]
    return (
        totals.orderBy(*sort_order)
        .limit(top_n)
        .select(
            F.row_number().over(Window.orderBy(*sort_order)).alias("place_rank"), "*"
        )
    )


def find_date_gaps(weather: DataFrame) -> DataFrame:
    """Find ranges of missing dates for each place, within the overall date range of the table."""
    dates = select_daily_weather(weather).select("location_id", "day")
    min_day, max_day = dates.agg(F.min("day"), F.max("day")).first()
    place_window = Window.partitionBy("location_id").orderBy("day")
    with_bounds = dates.distinct().select(
        "*",
        F.coalesce(F.lag("day").over(place_window) + 1, F.lit(min_day)).alias("since"),
        F.when(
            F.lead("day").over(place_window).isNull(), F.lit(max_day).cast("date")
        ).alias("until"),
    )
    return (
        with_bounds.selectExpr(
            "location_id",
            "stack(2, since, day - 1, day + 1, until) AS (gap_start, gap_end)",
        )
        .filter("gap_start <= gap_end")
        .selectExpr("*", "datediff(gap_end, gap_start) + 1 AS n_days")
    )


def compute_placeholder_stats(weather: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count placeholder (null-value) rows per place and datatype, in total and outside the place's coverage period."""
    coverage_periods = deduplicate_places(catalog, "id").selectExpr(
        "id AS location_id", "mindate", "maxdate", "true AS listed"
    )
    return (
        select_daily_weather(weather)
        .join(coverage_periods, "location_id", "left")
        .groupBy("location_id", "datatype")
        .agg(
            F.count("*").alias("n_rows"),
            F.expr("count_if(value IS NULL)").alias("n_placeholders"),
            F.expr("count(value) / count(*)").alias("filled_share"),
            F.expr("count(listed) > 0").alias("in_catalog"),
            F.expr(
                "count_if(value IS NULL AND (day < mindate OR day > maxdate))"
            ).alias("n_outside"),
        )
    )
