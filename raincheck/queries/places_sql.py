"""DuckDB SQL equivalents of the queries in ``queries.places``."""

from raincheck.queries.common_sql import (
    EVENTS_WITH_AUTHOR,
    DOWNLOADED_CATALOG,
    GEOCODES,
    MAPPING,
    MATCHES,
    STORED_CATALOG,
    catalog_mapping_sql,
)

_DISTANCE_KM = """2 * 6371 * asin(least(1, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
    + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2))))"""
_NORMAL_FORM = (
    r"trim(regexp_replace(lower(nfc_normalize(location)), '[ \t\r\n]+', ' ', 'g'), ' ')"
)
_USERS_PER_TEXT = "SELECT location, count(*) AS n_users FROM users WHERE location IS NOT NULL GROUP BY location"
_UNKNOWN_TEXTS = (
    f"SELECT * FROM ({_USERS_PER_TEXT}) ANTI JOIN locations USING (location)"
)
_DONORS = f"SELECT location FROM ({GEOCODES}) WHERE n_results > 0"
_COUNTRY_IDS = f"SELECT match_key AS code, min(id) AS id FROM ({STORED_CATALOG}) WHERE category = 'CNTRY' GROUP BY code"

STRUCTURED_LOCATIONS = f"""
SELECT location, n_results, n_components, shortname, locality, state, country, lat, lng FROM ({GEOCODES})
"""

GEOCODE_REQUESTS = rf"""
SELECT location, if(g.location IS NULL, 'new', 'failed') AS reason, n_users,
       (SELECT count(*) FROM ({EVENTS_WITH_AUTHOR}) e WHERE e.location = t.location) AS n_events
FROM ({_USERS_PER_TEXT}) t LEFT JOIN ({GEOCODES}) g USING (location)
WHERE regexp_matches(location, '[^ \t\r\n]') AND answered IS NOT TRUE
"""

GEOCODE_REUSE = f"""
SELECT t.location, normal_form, min(d.location) AS donor, count(*) AS n_donors, n_users
FROM (SELECT *, {_NORMAL_FORM} AS normal_form FROM ({_UNKNOWN_TEXTS})) t
JOIN (SELECT *, {_NORMAL_FORM} AS normal_form FROM ({_DONORS})) d USING (normal_form)
WHERE normal_form != '' GROUP BY ALL
"""

# DuckDB's levenshtein counts bytes, so it is only a prefilter; the final predicate checks for a one-character edit.
FUZZY_LOCATION_MATCH = f"""
WITH pairs AS MATERIALIZED (
    SELECT t.location, d.location AS donor, lower(t.location) AS a, lower(d.location) AS b
    FROM ({_UNKNOWN_TEXTS}) t JOIN ({_DONORS}) d ON abs(length(lower(t.location)) - length(lower(d.location))) <= 1
    WHERE length(t.location) >= 5 AND levenshtein(a, b) <= 4
)
SELECT location, first(donor ORDER BY a != b, donor) AS donor, min(a != b)::INT AS distance, count(*) AS n_donors
FROM pairs
WHERE list_bool_or(list_transform(range(length(a) + 1), lambda i: left(a, i) = left(b, i) AND (
    substr(a, i + 2) IN (substr(b, i + 2), substr(b, i + 1)) OR substr(a, i + 1) = substr(b, i + 2))))
GROUP BY location
"""

COUNTRIES_IN_PROFILES = f"""
SELECT shortname, profile_location, shortname AS n_shortname, n_id FROM ({MAPPING}) WHERE kind = 'country'
"""

CITIES_IN_PROFILES = f"""
SELECT n_id, profile_location, shortname, shortname AS n_name, n_components FROM ({MAPPING}) WHERE kind = 'city'
"""

MAPPING_REFRESH = f"""
SELECT kind, n_id, o.profile_location AS old_location, n.profile_location AS new_location,
       CASE WHEN o.n_id IS NULL THEN 'added' WHEN n.n_id IS NULL THEN 'removed'
            WHEN old_location = new_location THEN 'same' ELSE 'changed' END AS change
FROM ({MAPPING}) o FULL JOIN ({catalog_mapping_sql(DOWNLOADED_CATALOG)}) n USING (kind, n_id)
"""

MATCH_COVERAGE = f"""
WITH g AS ({GEOCODES}), matches AS ({MATCHES}), kept AS ({MAPPING}),
stages AS (
    SELECT 'total' AS stage, count(*) AS n FROM g
    UNION ALL SELECT 'geocoded', count(*) FROM g WHERE n_results > 0
    UNION ALL SELECT 'country_like', count(*) FROM g WHERE country_like
    UNION ALL SELECT 'city_like', count(*) FROM g WHERE city_like
    UNION ALL SELECT 'classed', count(*) FROM g WHERE country_like OR city_like
    UNION ALL SELECT 'country_matched', count(DISTINCT profile_location) FROM matches WHERE kind = 'country'
    UNION ALL SELECT 'city_matched', count(DISTINCT profile_location) FROM matches WHERE kind = 'city'
    UNION ALL SELECT 'matched', count(DISTINCT profile_location) FROM matches
    UNION ALL SELECT 'country_kept', count(DISTINCT profile_location) FROM kept WHERE kind = 'country'
    UNION ALL SELECT 'city_kept', count(DISTINCT profile_location) FROM kept WHERE kind = 'city'
)
SELECT stage, n, 100 * n / nullif((SELECT count(*) FROM g), 0) AS pct FROM stages
"""

UNMATCHED_PLACES_RANKED = f"""
WITH lost AS (
    SELECT shortname, state, country, count(*) AS n_events, count(DISTINCT user_id) AS n_users,
           count(DISTINCT location) AS n_spellings
    FROM ({EVENTS_WITH_AUTHOR}) JOIN ({GEOCODES}) USING (location)
    WHERE shortname IS NOT NULL AND location NOT IN (SELECT profile_location FROM ({MATCHES}))
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY n_events DESC, shortname, state NULLS LAST, country NULLS LAST)::INT AS place_rank, *
FROM lost QUALIFY place_rank <= 100
"""

COUNTRIES_BY_CROSSWALK = f"""
WITH ids AS ({_COUNTRY_IDS})
SELECT location, shortname AS iso, literal.id AS literal_id, translated.id AS n_id,
       CASE WHEN literal_id IS NULL AND n_id IS NULL THEN 'none' WHEN n_id IS NULL THEN 'lost'
            WHEN literal_id IS NULL THEN 'gained' WHEN literal_id = n_id THEN 'same' ELSE 'corrected' END AS verdict
FROM ({GEOCODES}) LEFT JOIN ids literal ON literal.code = shortname
LEFT JOIN country_codes c ON c.iso = shortname LEFT JOIN ids translated ON translated.code = c.fips
WHERE country_like AND shortname IS NOT NULL
"""

CITY_HOMONYM_RESOLVE = f"""
WITH candidates AS (
    SELECT location, id, substr(id, 6, 2) = fips AS in_country, contains(name, ', ' || state || ' ') AS in_state
    FROM ({GEOCODES}) JOIN ({STORED_CATALOG}) ON category = 'CITY' AND match_key = shortname
    LEFT JOIN country_codes ON iso = country
    WHERE city_like AND id IS NOT NULL
)
SELECT location, coalesce(min(id) FILTER (in_country AND in_state), min(id) FILTER (in_country)) AS n_id,
       CASE WHEN bool_or(in_country AND in_state) THEN 'state' WHEN bool_or(in_country) THEN 'country'
            ELSE 'none' END AS basis,
       count(DISTINCT id)::INT AS n_candidates
FROM candidates GROUP BY location
"""

NEAREST_CITY_MATCH = f"""
WITH points AS (SELECT * FROM ({GEOCODES}) WHERE lat IS NOT NULL AND lng IS NOT NULL),
cities AS (
    SELECT n_id, lat, lng FROM points JOIN ({CITY_HOMONYM_RESOLVE}) USING (location) WHERE n_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY n_id ORDER BY location) = 1
),
near AS (SELECT location, n_id, {_DISTANCE_KM} AS km FROM points a, cities b WHERE has_state AND km <= 50)
SELECT location, first(n_id ORDER BY km, n_id) AS n_id, min(km) AS distance_km, count(*)::INT AS n_within
FROM near GROUP BY location
"""

BEST_PLACE_MATCH = f"""
WITH g AS ({GEOCODES}), named AS (SELECT location, n_id FROM ({CITY_HOMONYM_RESOLVE}) WHERE n_id IS NOT NULL),
favourites AS (
    SELECT country, state, n_id FROM g JOIN named USING (location) GROUP BY country, state, n_id
    QUALIFY row_number() OVER (PARTITION BY country, state ORDER BY count(*) DESC, n_id) = 1
),
offers AS (
    SELECT location, n_id, 'name' AS method, 1 AS preference FROM named
    UNION ALL SELECT location, n_id, 'radius', 2 FROM ({NEAREST_CITY_MATCH})
    UNION ALL SELECT location, n_id, 'state', 3 FROM g JOIN favourites USING (country, state)
    UNION ALL
    SELECT location, id, 'country', 4 FROM g JOIN country_codes ON iso = country JOIN ({_COUNTRY_IDS}) ON code = fips
    UNION ALL SELECT location, NULL, 'none', 5 FROM g
)
SELECT location, n_id, method, coalesce(n_users, 0) AS n_users
FROM offers LEFT JOIN ({_USERS_PER_TEXT}) USING (location)
QUALIFY row_number() OVER (PARTITION BY location ORDER BY preference) = 1
"""

METRO_AREAS = f"""
WITH RECURSIVE points AS (
    SELECT location, lat, lng FROM ({GEOCODES}) WHERE lat IS NOT NULL AND lng IS NOT NULL AND locality IS NOT NULL
),
links AS MATERIALIZED (
    SELECT a.location AS here, b.location AS there FROM points a, points b WHERE {_DISTANCE_KM} <= 10
),
reach(location, other) AS (
    SELECT location, location FROM points UNION SELECT location, there FROM reach JOIN links ON here = other
)
SELECT reach.location, min(other) AS area, count(*) AS n_locations, coalesce(sum(n_users), 0)::BIGINT AS n_users
FROM reach LEFT JOIN ({_USERS_PER_TEXT}) u ON u.location = other GROUP BY ALL
"""
