"""Check that every query with a SQL equivalent matches DuckDB's columns, types and rows."""

import pytest

from raincheck import queries
from raincheck.primitives.skew import HOT_KEY_SETTING
from raincheck.queries import (
    events,
    events_sql,
    steps,
    streams,
    streams_sql,
    weather,
    weather_sql,
)
from tests.support import (
    assert_matches_sql,
    get_queries_with_sql,
    collect_sorted_rows,
    run_sql,
    settings,
)

WITH_SQL = get_queries_with_sql()
WITH_NEW_IDS = [
    (events.import_events, events_sql.IMPORTED_EVENTS_WITHOUT_IDS, "gh_events"),
    (
        steps.surrogate_ids,
        f"SELECT path, line_no, line FROM ({events_sql.PARSED_LINES})",
        "gh_events",
    ),
    (
        streams.stream_enrich_weather,
        streams_sql.STREAMED_WEATHER_WITHOUT_IDS,
        "location_weather",
    ),
]


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_sample_data(spark, sample, name):
    query, sql = WITH_SQL[name]
    assert assert_matches_sql(query(spark, sample), sample, sql) > 0


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_edge_cases_with_large_scale_plans(spark, odd, at_scale, name):
    query, sql = WITH_SQL[name]
    assert assert_matches_sql(query(spark, odd), odd, sql) > 0


@pytest.mark.parametrize(
    "hot_from", ["100", "1000000"], ids=["some downloads hot", "no download hot"]
)
@pytest.mark.parametrize(
    "name", ["measurement_pages_flatten", "station_daily_summary", "station_outliers"]
)
def test_matches_sql_on_edge_cases_across_hot_key_thresholds(
    spark, odd, name, hot_from
):
    query, sql = WITH_SQL[name]
    with settings(spark, {HOT_KEY_SETTING: hot_from}):
        assert assert_matches_sql(query(spark, odd), odd, sql) > 0


@pytest.mark.parametrize("dataset", ["sample", "odd"])
@pytest.mark.parametrize(
    ("query", "sql", "table"),
    WITH_NEW_IDS,
    ids=[case[0].__name__ for case in WITH_NEW_IDS],
)
def test_new_rows_match_sql_and_have_unused_ids(
    spark, request, dataset, query, sql, table
):
    data_dir = request.getfixturevalue(dataset)
    result_df = query(spark, data_dir)
    row_count = assert_matches_sql(result_df.drop("id"), data_dir, sql)
    ids = set(collect_sorted_rows(result_df.select("id")))
    assert len(ids) == row_count > 0
    assert (
        min(ids)
        > collect_sorted_rows(run_sql(data_dir, f"SELECT max(id) FROM {table}"))[0]
    )


@pytest.mark.parametrize("dataset", ["sample", "odd"])
def test_enriched_weather_matches_sql_and_preserves_existing_rows(
    spark, request, dataset
):
    data_dir = request.getfixturevalue(dataset)
    result_df = weather.enrich_weather(spark, data_dir)
    row_count = assert_matches_sql(
        result_df.drop("id"), data_dir, weather_sql.ENRICHED_WEATHER_WITHOUT_IDS
    )
    assert len(set(collect_sorted_rows(result_df.select("id")))) == row_count
    assert set(collect_sorted_rows(run_sql(data_dir, "FROM location_weather"))) < set(
        collect_sorted_rows(result_df)
    )


@pytest.mark.parametrize("name", sorted(queries.by_name().keys() - WITH_SQL.keys()))
def test_queries_without_sql_accept_empty_tables(spark, empty, name):
    expected_row_counts = {
        "rain_effect_fixed_effects": 1,
        "activity_count_model": 3,
        "warehouse_backup": 3,
    }
    assert len(
        queries.by_name()[name](spark, empty).collect()
    ) == expected_row_counts.get(name, 0)


@pytest.mark.parametrize(
    "name",
    [
        "match_coverage",
        "import_catalogs",
        "weather_calendar_gaps",
        "fork_roots",
        "metro_areas",
    ],
)
def test_matches_sql_on_empty_tables(spark, empty, name):
    query, sql = WITH_SQL[name]
    assert_matches_sql(query(spark, empty), empty, sql)
