"""DuckDB reference SQL for derived tables shared by several queries.

All SQL here and in the sibling modules reads the input tables as views. It favours simplicity, using pairwise joins
and whole-table windows, to provide an independent check of the Spark implementation.
"""

import json

_GEOCODER_RESPONSE_SCHEMA = [
    {
        "address_components": [{"short_name": "VARCHAR", "types": ["VARCHAR"]}],
        "geometry": {"location": {"lat": "DOUBLE", "lng": "DOUBLE"}},
    }
]
_CATALOG_RECORD_SCHEMA = {
    "id": "VARCHAR",
    "name": "VARCHAR",
    "mindate": "VARCHAR",
    "maxdate": "VARCHAR",
}
_READING_SCHEMA = {
    "date": "VARCHAR",
    "datatype": "VARCHAR",
    "station": "VARCHAR",
    "value": "DOUBLE",
}
_METADATA_SCHEMA = {
    "resultset": {"offset": "INTEGER", "count": "INTEGER", "limit": "INTEGER"}
}


def json_type_sql(expr: str) -> str:
    """Build SQL that returns a JSON string's type, such as ``OBJECT``, or an empty string for invalid JSON."""
    return f"coalesce(CASE WHEN json_valid({expr}) THEN json_type({expr}) END, '')"


def parse_json_sql(expr: str, schema: dict | list) -> str:
    """Build SQL that parses JSON with ``schema``, returning null if it is malformed or the top-level type differs."""
    expected_type = "ARRAY" if isinstance(schema, list) else "OBJECT"
    return f"CASE WHEN {json_type_sql(expr)} = '{expected_type}' THEN from_json({expr}, '{json.dumps(schema)}') END"


def parse_timestamp_ntz_sql(expr: str) -> str:
    """Build SQL that parses an ISO 8601 string as a timestamp, discarding any time zone."""
    pattern = r"^(\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:[0-5]\d(\.\d+)?)?)?)(Z|[+-]\d\d(:?\d\d)?)?$"
    return f"try_cast(regexp_extract({expr}, '{pattern}', 1) AS TIMESTAMP)"


def _components_of_type_sql(component_type: str) -> str:
    return (
        f"list_filter(components, lambda c: list_contains(c.types, '{component_type}'))"
    )


GEOCODES = f"""
WITH answers AS (SELECT location, {parse_json_sql("data", _GEOCODER_RESPONSE_SCHEMA)} AS results FROM locations),
firsts AS (SELECT *, results[1].address_components AS components FROM answers)
SELECT location, components, results IS NOT NULL AS answered,
       coalesce(len(results), 0)::INT AS n_results, len(components)::INT AS n_components,
       components[1].short_name AS shortname,
       {_components_of_type_sql("locality")}[1].short_name AS locality,
       {_components_of_type_sql("administrative_area_level_1")}[1].short_name AS state,
       {_components_of_type_sql("country")}[1].short_name AS country,
       results[1].geometry.location.lat AS lat, results[1].geometry.location.lng AS lng,
       coalesce(len({_components_of_type_sql("country")}) > 0, false) AS has_country,
       coalesce(len({_components_of_type_sql("administrative_area_level_1")}) > 0, false) AS has_state,
       coalesce(len({_components_of_type_sql("administrative_area_level_5")}) > 0, false) AS has_minor_division,
       has_country AND n_components = 1 AS country_like,
       has_state AND NOT has_minor_division AS city_like
FROM firsts
"""

_TYPED_RECORD = f"""category, r.id, r.name, {parse_timestamp_ntz_sql("r.mindate")} AS mindate, {parse_timestamp_ntz_sql("r.maxdate")} AS maxdate,
       CASE WHEN category = 'CNTRY' THEN substr(r.id, 6, 2)
            WHEN contains(r.name, ', ') THEN split_part(r.name, ', ', 1)
            WHEN r.name IS NOT NULL THEN '' END AS match_key"""

CATALOG_RECORDS = """
SELECT jsonrecord, 'CNTRY' AS category FROM country_records UNION ALL SELECT jsonrecord, 'CITY' FROM city_records
"""

STORED_CATALOG = f"""
SELECT {_TYPED_RECORD}
FROM (SELECT category, {parse_json_sql("jsonrecord", _CATALOG_RECORD_SCHEMA)} AS r FROM ({CATALOG_RECORDS}))
WHERE r IS NOT NULL
"""

CATALOG_LANDINGS = f"""
SELECT *, {parse_json_sql("body", {"metadata": _METADATA_SCHEMA, "results": [_CATALOG_RECORD_SCHEMA]})} AS page FROM catalog_pages
"""

DOWNLOADED_CATALOG = f"""
WITH firsts AS (
    SELECT * FROM ({CATALOG_LANDINGS}) WHERE page IS NOT NULL AND category IN ('CNTRY', 'CITY')
    QUALIFY row_number() OVER (PARTITION BY category, page_offset ORDER BY seq) = 1
)
SELECT {_TYPED_RECORD} FROM (SELECT category, unnest(page.results) AS r FROM firsts)
"""


def catalog_matches_sql(catalog_sql: str) -> str:
    """Build SQL that returns all matching (profile location, place) pairs for the given catalog."""
    return f"""
WITH g AS ({GEOCODES}), c AS (SELECT * FROM ({catalog_sql}) WHERE id IS NOT NULL)
SELECT 'country' AS kind, min(id) AS n_id, location AS profile_location, shortname, n_components
FROM g JOIN c ON category = 'CNTRY' AND country_like AND shortname = match_key GROUP BY ALL
UNION
SELECT 'city', id, location, shortname, n_components
FROM g JOIN c ON category = 'CITY' AND city_like AND shortname = match_key
"""


def catalog_mapping_sql(catalog_sql: str) -> str:
    """Build SQL that selects the lexicographically first matching profile location for each catalog place."""
    return f"""
SELECT * FROM ({catalog_matches_sql(catalog_sql)}) QUALIFY row_number() OVER (PARTITION BY kind, n_id ORDER BY profile_location) = 1
"""


MATCHES = catalog_matches_sql(STORED_CATALOG)
MAPPING = catalog_mapping_sql(STORED_CATALOG)

PLACES = f"""
WITH m AS ({MAPPING})
SELECT profile_location, coalesce(ci.n_id, co.n_id) AS location_id,
       coalesce(ci.shortname, co.shortname) AS location_name,
       co.shortname AS country, co.n_id AS country_nid, ci.shortname AS city, ci.n_id AS city_nid
FROM (FROM m WHERE kind = 'country') co FULL JOIN (FROM m WHERE kind = 'city') ci USING (profile_location)
"""

EVENTS_WITH_AUTHOR = """
SELECT e.*, e.createdat::DATE AS day, u.id AS user_id, u.login, u.location, u.statuscode
FROM gh_events e LEFT JOIN users u ON u.id::VARCHAR = e.userid
"""

EVENTS_WITH_PLACE = f"""
SELECT * FROM ({EVENTS_WITH_AUTHOR}) JOIN ({PLACES}) ON location = profile_location WHERE day IS NOT NULL
"""

EVENTS_WITH_COUNTRY = f"SELECT * FROM ({EVENTS_WITH_AUTHOR}) JOIN ({GEOCODES}) USING (location) WHERE country IS NOT NULL"

ACTIVITY = f"""
SELECT day, location_id, location_name, profile_location, country, country_nid, city, city_nid, count(*) AS count
FROM ({EVENTS_WITH_PLACE}) GROUP BY ALL
"""

WEATHER_LANDINGS = f"""
SELECT seq, location_id, day::DATE AS day, page_offset,
       {parse_json_sql("body", {"metadata": _METADATA_SCHEMA, "results": [_READING_SCHEMA]})} AS page
FROM measurement_pages
"""

WEATHER_PAGES = f"""
SELECT * FROM ({WEATHER_LANDINGS}) WHERE page IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location_id, day, page_offset ORDER BY seq) = 1
"""

READINGS = f"""
WITH results AS (
    SELECT location_id, day, page_offset, unnest(page.results) AS r, generate_subscripts(page.results, 1) AS i
    FROM ({WEATHER_PAGES})
),
typed AS (
    SELECT location_id, day, page_offset, (page_offset + i - 1)::INT AS pos, {parse_timestamp_ntz_sql("r.date")} AS reading_date,
           r.datatype, r.station, r.value,
           coalesce(r.datatype IS NOT NULL AND r.station IS NOT NULL AND reading_date::DATE = day
                    AND r.value BETWEEN -99999.99 AND 99999.99, false) AS sound
    FROM results
)
SELECT * EXCLUDE (sound), sound AND row_number() OVER (
           PARTITION BY location_id, day, datatype, station, sound ORDER BY pos, page_offset) = 1 AS usable
FROM typed
"""

FIRST_USABLE_READINGS = f"""
SELECT * FROM ({READINGS}) WHERE usable
QUALIFY row_number() OVER (PARTITION BY location_id, day, datatype ORDER BY pos, page_offset) = 1
"""

PROFILE_BODIES = f"""
SELECT *, {parse_json_sql("body", {"id": "BIGINT", "login": "VARCHAR", "location": "VARCHAR"})} AS profile
FROM (SELECT DISTINCT * FROM profile_responses)
"""
