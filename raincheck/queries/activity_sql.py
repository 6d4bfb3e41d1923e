"""DuckDB reference SQL for ``queries.activity``."""

from raincheck.queries.common_sql import (
    ACTIVITY,
    EVENTS_WITH_AUTHOR,
    EVENTS_WITH_COUNTRY,
    FIRST_USABLE_READINGS,
    GEOCODES,
    MAPPING,
    MATCHES,
    EVENTS_WITH_PLACE,
)
from raincheck.queries.places_sql import BEST_PLACE_MATCH
from raincheck.queries.profiles_sql import PROFILE_LOCATION_HISTORY

DAILY_GEO_ACTIVITY = ACTIVITY

DAILY_ACTIVITY_ALL_SPELLINGS = f"""
WITH places AS (
    SELECT * FROM ({MATCHES}) QUALIFY kind = 'city' OR NOT bool_or(kind = 'city') OVER (PARTITION BY profile_location)
)
SELECT day, n_id AS location_id, count(*) AS count, count(DISTINCT user_id) AS n_users,
       count(DISTINCT location) AS n_spellings
FROM ({EVENTS_WITH_AUTHOR}) JOIN places ON profile_location = location WHERE day IS NOT NULL GROUP BY ALL
"""

DAILY_ACTIVITY_BEST_PLACES = f"""
SELECT day, n_id AS location_id, count(*) AS count
FROM ({EVENTS_WITH_AUTHOR}) JOIN ({BEST_PLACE_MATCH}) USING (location)
WHERE day IS NOT NULL AND n_id IS NOT NULL GROUP BY ALL
"""

EVENT_GEOLOCATION_FUNNEL = f"""
WITH judged AS (
    SELECT day,
           CASE WHEN user_id IS NULL THEN 'unknown_author' WHEN coalesce(location, '') = '' THEN 'no_location'
                WHEN g.location IS NULL THEN 'not_geocoded' WHEN n_results = 0 THEN 'no_result'
                WHEN location NOT IN (SELECT profile_location FROM ({MATCHES})) THEN 'not_in_catalog'
                WHEN location NOT IN (SELECT profile_location FROM ({MAPPING})) THEN 'other_spelling'
                ELSE 'counted' END AS outcome
    FROM ({EVENTS_WITH_AUTHOR}) LEFT JOIN ({GEOCODES}) g USING (location)
)
SELECT day, outcome, count(*) AS n_events, count(*) / sum(count(*)) OVER (PARTITION BY day) AS share
FROM judged GROUP BY day, outcome
"""

EVENTS_WITH_WEATHER = f"""
WITH firsts AS ({FIRST_USABLE_READINGS})
SELECT id, location_id, userid, type, createdat, rain.value AS prcp, warmth.value AS tavg
FROM ({EVENTS_WITH_PLACE})
LEFT JOIN (FROM firsts WHERE datatype = 'PRCP') rain USING (location_id, day)
LEFT JOIN (FROM firsts WHERE datatype = 'TAVG') warmth USING (location_id, day)
"""

ACTIVITY_BY_LOCATION_ASOF = f"""
WITH g AS ({GEOCODES})
SELECT day, back_then.country, count(*) AS n_events,
       count(*) FILTER (back_then.country IS DISTINCT FROM today.country) AS n_reassigned
FROM ({EVENTS_WITH_AUTHOR}) e
LEFT JOIN ({PROFILE_LOCATION_HISTORY}) v
    ON v.id::VARCHAR = userid AND valid_from <= createdat AND createdat < coalesce(valid_to, 'infinity')
JOIN g back_then ON back_then.location = if(v.id IS NULL, e.location, v.location)
LEFT JOIN g today ON today.location = e.location
WHERE day IS NOT NULL AND back_then.country IS NOT NULL GROUP BY ALL
"""

TOP_PLACES_PER_DAY = f"""
WITH cities AS (SELECT * FROM ({ACTIVITY}) WHERE city_nid IS NOT NULL)
SELECT c.day, row_number() OVER (PARTITION BY c.day ORDER BY c.count DESC, c.location_id)::INT AS place_rank,
       c.location_id, c.location_name, c.count, c.count / sum(c.count) OVER (PARTITION BY c.day) AS share,
       coalesce(p.count, 0) AS previous_count
FROM cities c LEFT JOIN cities p ON p.location_id = c.location_id AND p.day = c.day - 1
QUALIFY place_rank <= 10
"""

MONTHLY_PLACE_ROLLUP = f"""
SELECT date_trunc('month', day)::DATE AS month,
       ['locality', 'state', 'country', 'world'][bit_count(grouping(country, state, locality)) + 1] AS level,
       country, state, locality, count(*) AS n_events, count(DISTINCT user_id) AS n_users
FROM ({EVENTS_WITH_COUNTRY}) WHERE day IS NOT NULL GROUP BY month, ROLLUP (country, state, locality)
"""

LANGUAGE_MIX_BY_COUNTRY = f"""
WITH pushes AS (SELECT * FROM ({EVENTS_WITH_COUNTRY}) WHERE type = 'PushEvent' AND repolanguage != ''),
countries AS (SELECT country, count(DISTINCT user_id) AS authors FROM pushes GROUP BY country),
world AS (
    SELECT repolanguage, count(DISTINCT user_id) / (SELECT count(DISTINCT user_id) FROM pushes) AS world_share
    FROM pushes GROUP BY repolanguage
)
SELECT country, repolanguage, count(*) AS n_events, count(DISTINCT user_id) AS n_users,
       n_users / authors AS user_share, user_share / world_share AS lift
FROM pushes JOIN countries USING (country) JOIN world USING (repolanguage)
GROUP BY country, repolanguage, authors, world_share
"""

LOCAL_HOUR_ACTIVITY = f"""
WITH shifted AS (
    SELECT *, createdat + to_hours(round(lng / 15)::BIGINT) AS clock FROM ({EVENTS_WITH_COUNTRY})
    WHERE lat IS NOT NULL AND clock IS NOT NULL
)
SELECT country, dayofweek(clock)::INT AS weekday, hour(clock)::INT AS local_hour, count(*) AS n_events,
       count(DISTINCT user_id) AS n_users, count(*) FILTER (clock::DATE != day) AS n_other_day,
       count(*) / sum(count(*)) OVER (PARTITION BY country) AS share
FROM shifted GROUP BY country, weekday, local_hour
"""

DOMINANT_ACCOUNTS = f"""
SELECT day, location_id, user_id, login, (sum(count(*)) OVER place)::BIGINT AS count, count(*) AS user_events,
       count - user_events AS count_without, count(*) OVER place AS n_users
FROM ({EVENTS_WITH_PLACE}) GROUP BY day, location_id, user_id, login
WINDOW place AS (PARTITION BY day, location_id) QUALIFY count >= 5 AND user_events > count / 2
"""

USER_RAIN_SENSITIVITY = f"""
WITH observed AS (SELECT location_id, day, value >= 1 AS wet FROM ({FIRST_USABLE_READINGS}) WHERE datatype = 'PRCP'),
days AS (
    SELECT location_id, count(*) FILTER (wet) AS wet_days, count(*) FILTER (NOT wet) AS dry_days
    FROM observed GROUP BY 1
)
SELECT user_id, location_id, wet_days, dry_days, count(*) FILTER (wet) AS wet_events,
       count(*) FILTER (NOT wet) AS dry_events,
       (wet_events / wet_days) / (nullif(dry_events, 0) / dry_days) AS rate_ratio
FROM ({EVENTS_WITH_AUTHOR})
JOIN (SELECT profile_location AS location, n_id AS location_id FROM ({MAPPING})) USING (location)
JOIN observed USING (location_id, day) JOIN days USING (location_id)
WHERE wet_days > 0 AND dry_days > 0 GROUP BY user_id, location_id, wet_days, dry_days
"""

EXACT_ACTIVE_USERS = f"""
SELECT country, date_trunc('week', day)::DATE AS week_start, count(*) AS n_events,
       count(DISTINCT user_id) AS users_estimate, count(DISTINCT repoid) AS repos_estimate
FROM ({EVENTS_WITH_COUNTRY}) WHERE day IS NOT NULL GROUP BY ALL
"""

EXACT_ROLLING_ACTIVE_USERS = f"""
WITH active AS (SELECT country, day, user_id, count(*) AS n FROM ({EVENTS_WITH_COUNTRY}) WHERE day IS NOT NULL GROUP BY ALL)
SELECT d.country, d.day, n_events, count(DISTINCT user_id) FILTER (a.day > d.day - 7) AS users_7d,
       count(DISTINCT user_id) AS users_28d
FROM (SELECT country, day, sum(n)::BIGINT AS n_events FROM active GROUP BY ALL) d
JOIN active a ON a.country = d.country AND a.day BETWEEN d.day - 27 AND d.day GROUP BY ALL
"""

WORK_SESSIONS = f"""
WITH pauses AS (
    SELECT user_id, location, createdat,
           createdat - lag(createdat) OVER (PARTITION BY user_id ORDER BY createdat) > INTERVAL 30 MINUTE AS resumes
    FROM ({EVENTS_WITH_AUTHOR}) WHERE user_id IS NOT NULL AND createdat IS NOT NULL
),
numbered AS (SELECT *, sum(if(resumes, 1, 0)) OVER (PARTITION BY user_id ORDER BY createdat) AS number FROM pauses),
spans AS (
    SELECT user_id, location, min(createdat) AS session_start, max(createdat) AS session_end, count(*) AS n_events
    FROM numbered GROUP BY user_id, location, number
)
SELECT user_id, session_start, session_end, n_events, n_id AS location_id, rain.value AS prcp
FROM spans LEFT JOIN ({BEST_PLACE_MATCH}) USING (location)
LEFT JOIN ({FIRST_USABLE_READINGS}) rain ON datatype = 'PRCP' AND rain.location_id = n_id AND day = session_start::DATE
"""
