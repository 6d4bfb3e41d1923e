"""DuckDB reference SQL for ``queries.events``."""

from raincheck.queries.common_sql import (
    PROFILE_BODIES,
    READINGS,
    parse_timestamp_ntz_sql,
)

EVENT_FIELDS = "type, repoid, reponame, userid, username, repolanguage, forkid, forkname, createdat"

# Splitting on quotes puts quoted segments at even indexes; their tabs are masked as newlines before the field split.
PARSED_LINES = f"""
WITH masked AS (
    SELECT *, string_split(line, '"') AS stretches, count(*) OVER (PARTITION BY path) AS file_lines,
           string_split(array_to_string(list_transform(
               stretches, lambda s, i: if(i % 2 = 0, replace(s, chr(9), chr(10)), s)), '"'), chr(9)) AS raw
    FROM event_lines WHERE string_split(path, '/')[-1] = 'parsed_events.tsv'
),
fields AS (
    SELECT *, list_transform(raw, lambda s: if(
               starts_with(s, '"'), replace(replace(s[2:-2], '""', '"'), chr(10), chr(9)), nullif(s, ''))) AS f
    FROM masked
)
SELECT path, line_no, line, file_lines, f[1] AS type, f[3] AS repoid, f[4] AS reponame, f[5] AS userid,
       f[6] AS username, f[7] AS repolanguage, f[8] AS forkid, f[9] AS forkname,
       if(f[2][11] IN ('T', ' '), {parse_timestamp_ntz_sql("f[2]")}, NULL) AS createdat,
       CASE WHEN len(stretches) % 2 = 0 THEN 'quote'
            WHEN len(f) != 9 THEN 'field_count'
            WHEN f[2] IS NOT NULL AND createdat IS NULL THEN 'timestamp'
            WHEN greatest(length(f[1]), length(f[7])) > 50 OR greatest(length(f[3]), length(f[5]), length(f[8])) > 100
                 OR greatest(length(f[4]), length(f[6]), length(f[9])) > 250 THEN 'too_long' END AS reason
FROM fields
"""

IMPORTED_EVENTS_WITHOUT_IDS = f"""
SELECT {EVENT_FIELDS}, path FROM ({PARSED_LINES}) QUALIFY count(reason) OVER (PARTITION BY path) = 0
"""

EVENT_LINE_REJECTS = f"SELECT path, line_no, reason, line, file_lines FROM ({PARSED_LINES}) WHERE reason IS NOT NULL"

DUPLICATE_EVENTS = f"""
SELECT id, min(id) OVER copies AS kept_id, count(*) OVER copies AS n_copies
FROM gh_events WINDOW copies AS (PARTITION BY {EVENT_FIELDS}) QUALIFY id != kept_id
"""

LATE_EVENTS = """
WITH marked AS (
    SELECT createdat, max(createdat) OVER (ORDER BY id) AS mark, epoch_us(mark) - epoch_us(createdat) AS micros
    FROM gh_events WHERE createdat IS NOT NULL
)
SELECT createdat::DATE AS day, count(*) AS n_events, count(*) FILTER (mark::DATE > createdat::DATE) AS n_after_day,
       count(*) FILTER (micros > 86400000000) AS n_over_24h, max(micros) // 1000000 AS max_lag_seconds
FROM marked GROUP BY ALL
"""

ARCHIVE_HOUR_GAPS = """
WITH hours AS (SELECT date_trunc('hour', createdat) AS h, count(*) AS n FROM gh_events WHERE h IS NOT NULL GROUP BY h)
SELECT h + INTERVAL 1 HOUR AS gap_start, lead(h) OVER (ORDER BY h) AS gap_end,
       date_diff('hour', gap_start, gap_end)::INT AS n_hours,
       n AS events_before, lead(n) OVER (ORDER BY h) AS events_after
FROM hours QUALIFY n_hours > 0
"""

CONSTRAINT_VIOLATIONS = f"""
WITH texts AS (
    SELECT 'gh_events.' || name AS name, id, text,
           CASE WHEN name IN ('type', 'repolanguage') THEN 50 WHEN name LIKE '%id' THEN 100 ELSE 250 END AS most
    FROM (UNPIVOT gh_events ON COLUMNS(* EXCLUDE (id, createdat)) INTO NAME name VALUE text)
    UNION ALL SELECT 'users.login', id, login, 200 FROM users
    UNION ALL SELECT 'location_weather.datatype', id, datatype, 10 FROM location_weather
    UNION ALL SELECT 'location_weather.location_name', id, location_name, 100 FROM location_weather
    UNION ALL SELECT 'location_weather.location_id', id, location_id, 20 FROM location_weather
),
incoming AS (
    SELECT seq, profile.id, profile.login FROM ({PROFILE_BODIES})
    WHERE http_status BETWEEN 200 AND 299 AND profile IS NOT NULL
)
SELECT name || '.length' AS rule, id::VARCHAR AS row_key, 1::BIGINT AS n FROM texts WHERE length(text) > most
UNION ALL SELECT 'users.id.not_null', seq::VARCHAR, 1 FROM incoming WHERE id IS NULL
UNION ALL SELECT 'users.login.not_null', seq::VARCHAR, 1 FROM incoming WHERE login IS NULL
UNION ALL
SELECT 'users.login.unique', login, count(DISTINCT id)
FROM (SELECT id, login FROM users UNION ALL SELECT id, login FROM incoming)
WHERE login IS NOT NULL GROUP BY login HAVING count(DISTINCT id) > 1
UNION ALL
SELECT 'location_weather.value.range', location_id, count(*) FROM ({READINGS})
WHERE datatype IN ('PRCP', 'TAVG') AND abs(value) >= 99999.995 GROUP BY location_id
"""

ACCOUNT_IDENTITY_GROUPS = """
WITH RECURSIVE links AS (
    SELECT DISTINCT try_cast(userid AS BIGINT) AS user_id, lower(username) AS name FROM gh_events
    WHERE regexp_full_match(userid, '[1-9][0-9]{0,17}') AND username != ''
),
reach(user_id, other) AS (
    SELECT DISTINCT user_id, user_id FROM links
    UNION
    SELECT reach.user_id, b.user_id FROM reach JOIN links a ON a.user_id = other JOIN links b ON b.name = a.name
)
SELECT reach.user_id, min(other) AS group_id, count(DISTINCT other) AS n_ids, count(DISTINCT name) AS n_names
FROM reach JOIN links ON links.user_id = other GROUP BY ALL HAVING n_ids > 1 OR n_names > 1
"""

FORK_ROOTS = """
WITH RECURSIVE parents AS (
    SELECT forkid, arg_min(repoid, id) AS parent_id FROM gh_events
    WHERE repoid != '' AND forkid != '' AND repoid != forkid GROUP BY forkid
),
rooted(forkid, root_id, depth) AS (
    SELECT forkid, parent_id, 1 FROM parents WHERE parent_id NOT IN (SELECT forkid FROM parents)
    UNION ALL
    SELECT parents.forkid, root_id, depth + 1 FROM rooted JOIN parents ON parent_id = rooted.forkid
)
SELECT p.forkid, parent_id, root_id, depth, (SELECT count(*) FROM gh_events e WHERE e.repoid = p.forkid) AS n_events
FROM parents p LEFT JOIN rooted USING (forkid)
"""
