"""DuckDB SQL equivalents of the queries in ``queries.steps``."""

from raincheck.queries.catalog_sql import REFRESH_CATALOG
from raincheck.queries.common_sql import (
    ACTIVITY,
    EVENTS_WITH_AUTHOR,
    CATALOG_RECORDS,
    GEOCODES,
    MAPPING,
    MATCHES,
    EVENTS_WITH_PLACE,
    PLACES,
    READINGS,
    STORED_CATALOG,
    WEATHER_LANDINGS,
)
from raincheck.queries.events_sql import EVENT_FIELDS, PARSED_LINES
from raincheck.queries.profiles_sql import CANDIDATE_EVENTS, CANDIDATE_RESULTS
from raincheck.queries.weather_sql import (
    ACTIVITY_WITHOUT_WEATHER,
    ANSWERS,
    PRECIPITATION_REPORT,
    to_stored_decimal_sql,
    build_weather_candidates_sql,
    build_new_weather_rows_sql,
)

_MATCH = "n_id, shortname AS n_name, profile_location, shortname"

EVENTS_TSV_SCAN = (
    f"SELECT path, {EVENT_FIELDS} FROM ({PARSED_LINES}) WHERE reason IS NULL"
)

EVENTS_IN_RANGE = """
SELECT *, createdat::DATE AS day FROM gh_events WHERE createdat >= '2020-01-01' AND createdat < '2020-04-01'
"""

EVENTS_WITH_USERS = f"SELECT id, userid, createdat, location FROM ({EVENTS_WITH_AUTHOR}) WHERE user_id IS NOT NULL"

EVENTS_LEFT_USERS = f"SELECT id, username, userid, login, user_id, location, statuscode FROM ({EVENTS_WITH_AUTHOR})"

INCOMPLETE_PROFILES = f"""
SELECT id, createdat, username, userid, login, statuscode FROM ({EVENTS_WITH_AUTHOR})
WHERE location IS NULL AND statuscode NOT IN (204, 404)
"""

DISTINCT_ON_USERNAME = f"""
SELECT DISTINCT ON (day, username) day, username, userid, login FROM ({CANDIDATE_EVENTS}) ORDER BY createdat, userid
"""

PROFILE_STATUS = CANDIDATE_RESULTS

CATALOG_PAGES_FLATTEN = REFRESH_CATALOG

CATALOG_NDJSON_SINK = f"""
SELECT json_object('mindate', strftime(mindate, '%Y-%m-%dT%H:%M:%S.%g+00:00'),
                   'maxdate', strftime(maxdate, '%Y-%m-%dT%H:%M:%S.%g+00:00'),
                   'name', name, 'id', id)::VARCHAR AS jsonrecord, category
FROM ({REFRESH_CATALOG})
"""

CATALOG_NDJSON_SCAN = f"""
SELECT translate(jsonrecord, chr(10) || chr(13), repeat(chr(9), 2)) AS jsonrecord, category FROM ({CATALOG_RECORDS})
"""

CATALOG_TYPED = f"SELECT * EXCLUDE (match_key) FROM ({STORED_CATALOG})"

COUNTRY_CODE = f"SELECT category, id, id[6:7] AS code FROM ({STORED_CATALOG})"

CITY_NAME = f"SELECT id, name, match_key AS bare_name FROM ({STORED_CATALOG}) WHERE category = 'CITY'"

PAGE_METADATA = f"""
SELECT seq, location_id, day::TIMESTAMP AS day, page_offset, page IS NOT NULL AS readable,
       if(readable, coalesce(page.metadata.resultset.count, 0), NULL) AS total,
       if(readable, coalesce(page.metadata.resultset."limit", 0), NULL) AS page_size,
       if(readable, coalesce(page.metadata.resultset."offset", 1), NULL) AS first_record
FROM ({WEATHER_LANDINGS})
"""

JSON_PATH_TEXT = f"SELECT location, shortname AS text FROM ({GEOCODES})"

GEOCODE_COMPONENTS = f"""
SELECT location, shortname, i::INT AS position, part.short_name, array_to_string(part.types, ' ') AS types
FROM (SELECT *, unnest(components) AS part, generate_subscripts(components, 1) AS i FROM ({GEOCODES}))
"""

COMPONENT_COUNT = f"SELECT location, n_components FROM ({GEOCODES})"

HAS_COMPONENT_TYPE = (
    f"SELECT location, has_country, has_state, has_minor_division FROM ({GEOCODES})"
)

COUNTRY_GEOCODES = f"SELECT location, shortname FROM ({GEOCODES}) WHERE country_like"

CITY_GEOCODES = f"SELECT location, shortname FROM ({GEOCODES}) WHERE city_like"

COUNTRY_MATCHES = f"SELECT {_MATCH} FROM ({MATCHES}) WHERE kind = 'country'"

CITY_MATCHES = f"SELECT {_MATCH} FROM ({MATCHES}) WHERE kind = 'city'"

DISTINCT_ON_COUNTRY = f"SELECT {_MATCH} FROM ({MAPPING}) WHERE kind = 'country'"

DISTINCT_ON_CITY = f"SELECT {_MATCH} FROM ({MAPPING}) WHERE kind = 'city'"

LOCATION_RESOLVE = PLACES

GEOLOCATED_EVENTS = f"""
SELECT id, day, location_id, location_name, profile_location, country, country_nid, city, city_nid
FROM ({EVENTS_WITH_PLACE})
"""

ACTIVITY_COUNTS = f"""
SELECT location, day, country, country_nid, city, city_nid, count(*) AS n_events, count(DISTINCT user_id) AS n_users
FROM ({EVENTS_WITH_AUTHOR}) LEFT JOIN ({PLACES}) ON location = profile_location
WHERE location IS NOT NULL AND day IS NOT NULL GROUP BY ALL
"""

NULL_TO_EMPTY = f"""
SELECT * REPLACE (concat(country) AS country, concat(country_nid) AS country_nid, concat(city) AS city,
                  concat(city_nid) AS city_nid)
FROM ({ACTIVITY})
"""

WEATHER_PRESENCE_COUNTS = "SELECT location_id, day::DATE AS day, count(*) AS n_rows FROM location_weather GROUP BY ALL"

PENDING_WEATHER = ACTIVITY_WITHOUT_WEATHER

FIRST_PAGE_LIMIT = f"SELECT * EXCLUDE (usable) FROM ({READINGS}) WHERE pos <= 25"

FIRST_MEASUREMENT = f"""
SELECT DISTINCT ON (location_id, day, datatype) * EXCLUDE (usable) FROM ({READINGS}) ORDER BY pos, page_offset
"""

MEASUREMENT_DECIMAL = f"""
SELECT location_id, day, page_offset, pos, value, {to_stored_decimal_sql("value")} AS stored,
       coalesce(abs(value) >= 99999.995, false) AS overflows
FROM ({READINGS})
"""

ACTIVITY_WITH_READINGS = f"""
SELECT location_id, day, count, seq, list_filter(results, lambda r: r.datatype = 'PRCP')[1].value AS prcp,
       list_filter(results, lambda r: r.datatype = 'TAVG')[1].value AS tavg
FROM ({ACTIVITY}) JOIN ({ANSWERS}) USING (location_id, day)
"""

MEASUREMENTS_DENSIFY = build_weather_candidates_sql(ACTIVITY)

WEATHER_INSERT_IGNORE = f"""
SELECT location_id, day, datatype, value, location_name, count FROM ({build_new_weather_rows_sql(ACTIVITY, "activity_day")})
"""

DAY_SPINE = """
SELECT location_id, begins::DATE AS day, begins, begins + INTERVAL 1 DAY AS ends
FROM (SELECT location_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS begins
      FROM location_weather GROUP BY location_id)
"""

DAY_FORMAT = """
SELECT id, strftime(createdat, '%Y-%m-%d') AS day_text, strftime(createdat, '%Y-%m-%d %H:%M:%S') AS second_text
FROM gh_events
"""

WEEKDAY = "SELECT id, day, dayofweek(day)::INT AS weekday FROM location_weather"

WEATHER_BY_DATATYPE = (
    f"SELECT * EXCLUDE (location_count, report_rank) FROM ({PRECIPITATION_REPORT})"
)

LOCATION_ROW_COUNTS = """
SELECT location_name, count(*) AS location_count FROM location_weather WHERE location_name IS NOT NULL GROUP BY ALL
"""

WEATHER_WITH_LOCATION_COUNT = f"""
SELECT location_name, * EXCLUDE (location_name)
FROM location_weather LEFT JOIN ({LOCATION_ROW_COUNTS}) USING (location_name)
"""

REPORT_ORDER = f"""
SELECT location_name, measurement, count(*) AS n_rows, location_count, report_rank FROM ({PRECIPITATION_REPORT})
GROUP BY ALL ORDER BY report_rank
"""
