"""DuckDB SQL for the final tables of ``queries.streams``."""

from raincheck.queries.common_sql import (
    ACTIVITY,
    EVENTS_WITH_PLACE,
    PLACES,
    WEATHER_LANDINGS,
)
from raincheck.queries.events_sql import EVENT_FIELDS, PARSED_LINES
from raincheck.queries.profiles_sql import CANDIDATE_EVENTS, USERS_UPSERT
from raincheck.queries.weather_sql import (
    ANSWERS,
    PENDING_ACTIVITY,
    build_new_weather_rows_sql,
)

STREAM_EVENTS_INGEST = (
    f"SELECT {EVENT_FIELDS}, path FROM ({PARSED_LINES}) WHERE reason IS NULL"
)

STREAM_ARCHIVE_ACTIVITY = f"""
WITH loaded AS (SELECT {EVENT_FIELDS} FROM gh_events UNION ALL SELECT {EVENT_FIELDS} FROM ({STREAM_EVENTS_INGEST}))
SELECT createdat::DATE AS day, location_id, location_name, sum(copies)::BIGINT AS count, count(*) AS unique_count
FROM (SELECT {EVENT_FIELDS}, count(*) AS copies FROM loaded GROUP BY ALL)
JOIN users ON users.id::VARCHAR = userid JOIN ({PLACES}) ON location = profile_location
WHERE createdat IS NOT NULL GROUP BY ALL
"""

STREAM_EVENT_DEDUP = f"SELECT min(id) AS id, {EVENT_FIELDS} FROM gh_events GROUP BY ALL"

STREAM_DAILY_ACTIVITY = (
    f"SELECT day, location_id, location_name, count FROM ({ACTIVITY})"
)

CLOSED_DAY_COUNT_BOUNDS = f"""
WITH marks AS (SELECT id, max(createdat) OVER (ORDER BY id) AS mark FROM gh_events)
SELECT day, location_id, location_name, count(*) FILTER (mark < day + 2) AS on_time, count(*) AS in_all
FROM ({EVENTS_WITH_PLACE}) JOIN marks USING (id) WHERE day + 2 <= (SELECT max(createdat) FROM gh_events) GROUP BY ALL
"""

STREAM_ACTIVITY_WEATHER_JOIN = f"""
SELECT day, location_id, count, seq AS answer_seq, list_filter(results, lambda r: r.datatype = 'PRCP')[1].value AS prcp
FROM ({ACTIVITY}) JOIN ({ANSWERS}) USING (location_id, day)
"""

STREAM_PROFILE_CANDIDATES = f"""
SELECT username, id AS event_id, userid, createdat FROM ({CANDIDATE_EVENTS})
QUALIFY id = min(id) OVER (PARTITION BY username)
"""

STREAM_USERS_UPSERT = USERS_UPSERT

STREAMED_WEATHER_WITHOUT_IDS = build_new_weather_rows_sql(PENDING_ACTIVITY, "seq")

STREAM_PAGE_COMPLETION = f"""
WITH downloads AS (
    SELECT location_id, day, count(DISTINCT seq) AS n_landings,
           count(DISTINCT seq) FILTER (page IS NULL) AS n_unreadable,
           coalesce(list(page_offset) FILTER (page IS NOT NULL), []) AS landed,
           max(page.metadata.resultset.count) AS total, max(page.metadata.resultset."limit") AS page_size,
           if(total >= 1 AND page_size >= 1, generate_series(1, total, page_size), [1]) AS needed
    FROM ({WEATHER_LANDINGS}) GROUP BY location_id, day
)
SELECT location_id, day, n_landings, n_unreadable, len(needed)::INT AS pages_needed,
       len(list_intersect(needed, landed))::INT AS pages_landed, pages_needed = pages_landed AS complete
FROM downloads
"""
