"""DuckDB SQL equivalents of the queries in ``queries.weather``."""

from raincheck.queries.common_sql import (
    ACTIVITY,
    FIRST_USABLE_READINGS,
    READINGS,
    STORED_CATALOG,
    WEATHER_PAGES,
    parse_timestamp_ntz_sql,
)


def to_stored_decimal_sql(expr: str) -> str:
    """Build SQL that casts a double to a decimal via a string, so that 1.005 rounds to 1.01; null on overflow."""
    return (
        f"if(abs({expr}) < 99999.995, try_cast({expr}::VARCHAR AS DECIMAL(7, 2)), NULL)"
    )


MEASUREMENT_PAGES_FLATTEN = READINGS

ANSWERS = f"SELECT location_id, day, seq, page.results FROM ({WEATHER_PAGES}) WHERE page_offset = 1"

ACTIVITY_WITHOUT_WEATHER = f"""
SELECT * FROM ({ACTIVITY}) a
WHERE NOT EXISTS (FROM location_weather w WHERE w.day = a.day AND w.location_id IN (city_nid, country_nid))
"""

PENDING_ACTIVITY = f"SELECT * FROM ({ACTIVITY_WITHOUT_WEATHER}) WHERE day BETWEEN '2020-01-06' AND '2020-01-31'"

WEATHER_REQUESTS = f"""
SELECT location_id, day::VARCHAR AS startdate, day::VARCHAR AS enddate, 'GHCND' AS datasetid, 'metric' AS units,
       25 AS page_limit, count, seq IS NOT NULL AS landed
FROM ({PENDING_ACTIVITY}) LEFT JOIN ({ANSWERS}) USING (location_id, day)
"""


def build_weather_candidates_sql(activity_sql: str) -> str:
    """Build SQL that yields a precipitation row and a temperature row for each activity row with a response."""
    return f"""
WITH answered AS (
    SELECT *, list_filter(results, lambda r: r.datatype = wanted)[1] AS result
    FROM ({activity_sql}) JOIN ({ANSWERS}) USING (location_id, day), (VALUES ('PRCP'), ('TAVG')) AS t(wanted)
)
SELECT seq, day AS activity_day, result.value AS reading, wanted AS datatype,
       coalesce({parse_timestamp_ntz_sql("result.date")}::DATE, day)::TIMESTAMP AS day, {to_stored_decimal_sql("result.value")} AS value,
       location_name, location_id, count::INT AS count
FROM answered
"""


def build_new_weather_rows_sql(activity_sql: str, order_by: str) -> str:
    """Build SQL for the deduplicated candidate rows that are not yet in the weather table, without ids."""
    return f"""
SELECT datatype, day, value, location_name, location_id, count
FROM ({build_weather_candidates_sql(activity_sql)}) ANTI JOIN location_weather USING (day, location_id, datatype)
QUALIFY row_number() OVER (PARTITION BY day, location_id, datatype ORDER BY {order_by}) = 1
"""


ENRICHED_WEATHER_WITHOUT_IDS = f"""
SELECT * EXCLUDE (id) FROM location_weather UNION ALL ({build_new_weather_rows_sql(PENDING_ACTIVITY, "activity_day")})
"""

WEATHER_COUNT_RESTATE = f"""
SELECT id, w.location_id, w.day, datatype, w.count AS old_count, a.count::INT AS new_count
FROM location_weather w JOIN ({ACTIVITY}) a ON a.location_id = w.location_id AND a.day = w.day WHERE a.count != w.count
"""

WEATHER_BACKFILL = f"""
SELECT id, w.location_id, w.day, w.datatype, {to_stored_decimal_sql("r.value")} AS value, station, pos
FROM location_weather w JOIN ({FIRST_USABLE_READINGS}) r USING (location_id, day, datatype) WHERE w.value IS NULL
"""

PRECIPITATION_REPORT = """
WITH sized AS (
    SELECT *, nullif(count(location_name) OVER (PARTITION BY location_name), 0) AS location_count FROM location_weather
)
SELECT day, dayofweek(day)::INT AS weekday, datatype, value AS measurement, location_id, location_name,
       count AS commit_count, location_count,
       rank() OVER (ORDER BY location_count DESC NULLS FIRST, location_name COLLATE en, value NULLS LAST) AS report_rank
FROM sized WHERE datatype = 'PRCP' ORDER BY report_rank
"""

PLACE_DAY_WEATHER = """
SELECT location_id, day::DATE AS day, min(location_name) AS location_name, dayofweek(day)::INT AS weekday,
       max(count) AS count, max(value) FILTER (datatype = 'PRCP') AS prcp, max(value) FILTER (datatype = 'TAVG') AS tavg
FROM location_weather GROUP BY ALL
"""

WEATHER_CALENDAR_GAPS = """
WITH calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM location_weather
),
missing AS (
    SELECT location_id, day FROM (SELECT DISTINCT location_id FROM location_weather), calendar
    EXCEPT SELECT location_id, day::DATE FROM location_weather
),
runs AS (SELECT *, day - row_number() OVER (PARTITION BY location_id ORDER BY day)::INT AS run FROM missing)
SELECT location_id, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS n_days
FROM runs GROUP BY location_id, run
"""

PLACEHOLDER_COVERAGE = f"""
WITH periods AS (
    SELECT id, min(mindate)::DATE AS since, max(maxdate)::DATE AS until FROM ({STORED_CATALOG}) GROUP BY id
)
SELECT location_id, datatype, count(*) AS n_rows, count(*) - count(value) AS n_placeholders,
       count(value) / count(*) AS filled_share, bool_or(p.id IS NOT NULL) AS in_catalog,
       count(*) FILTER (value IS NULL AND (day < since OR day > until)) AS n_outside
FROM location_weather LEFT JOIN periods p ON p.id = location_id GROUP BY ALL
"""

FIRST_PAGE_LOSS = f"""
WITH days AS (
    SELECT location_id, day, wanted, min(pos) FILTER (datatype = wanted) AS lowest
    FROM ({READINGS}), (VALUES ('PRCP'), ('TAVG')) AS t(wanted) GROUP BY ALL HAVING min(pos) <= 25
)
SELECT location_id, wanted AS datatype, count(*) AS n_days, count(*) FILTER (lowest <= 25) AS n_seen,
       count(*) FILTER (lowest > 25) AS n_hidden, count(*) FILTER (lowest IS NULL) AS n_absent
FROM days GROUP BY ALL
"""

STATION_DAILY_SUMMARY = f"""
SELECT location_id, day, datatype, count(*) AS n_stations, first(value ORDER BY pos, page_offset) AS first_reading,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
       (quantile_disc(value, 0.5) - quantile_disc(-value, 0.5)) / 2 AS median_value
FROM ({READINGS}) WHERE usable GROUP BY ALL
"""

STATION_OUTLIERS = f"""
SELECT location_id, day, datatype, station, value,
       (quantile_disc(value, 0.5) OVER peers - quantile_disc(-value, 0.5) OVER peers) / 2 AS median_value,
       count(*) OVER peers AS n_stations, row_number() OVER (peers ORDER BY pos, page_offset) = 1 AS is_first
FROM ({READINGS}) WHERE usable AND datatype IN ('TAVG', 'TMAX', 'TMIN')
WINDOW peers AS (PARTITION BY location_id, day, datatype) QUALIFY n_stations >= 5 AND abs(value - median_value) > 15
"""
