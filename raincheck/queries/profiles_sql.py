"""DuckDB SQL equivalents of the queries in ``queries.profiles``."""

from raincheck.queries.common_sql import EVENTS_WITH_AUTHOR, PROFILE_BODIES

EVENTS_WITH_USERNAME = f"SELECT * FROM ({EVENTS_WITH_AUTHOR}) WHERE day BETWEEN '2020-01-01' AND '2020-03-31' AND username != ''"

CANDIDATE_EVENTS = f"SELECT * FROM ({EVENTS_WITH_USERNAME}) WHERE location IS NULL AND statuscode NOT IN (204, 404)"

PROFILE_CANDIDATES = f"""
SELECT username, userid, login AS stored_login, day FROM ({CANDIDATE_EVENTS})
QUALIFY row_number() OVER (PARTITION BY username ORDER BY createdat, userid) = 1
"""

PROFILE_FETCH_QUEUE = f"""
WITH names AS (
    SELECT username, userid,
           CASE WHEN user_id IS NULL THEN 'unknown' WHEN statuscode IS NULL THEN 'no_status' ELSE 'retry' END AS reason,
           createdat AS first_seen, count(*) OVER (PARTITION BY username) AS n_events
    FROM ({EVENTS_WITH_USERNAME}) WHERE location IS NULL AND coalesce(statuscode, 0) NOT IN (204, 404)
    QUALIFY row_number() OVER (PARTITION BY username ORDER BY createdat, id) = 1
)
SELECT *, row_number() OVER (ORDER BY n_events DESC, username) AS queue_rank FROM names
"""

_CLASSIFIED_RESPONSES = f"""
SELECT seq, username, userid, fetched, http_status, profile.id AS profile_id,
       if(http_status = 404, username, profile.login) AS login,
       if(http_status = 404, NULL, profile.location) AS location,
       CASE WHEN http_status = 404 THEN 404
            WHEN http_status // 100 = 2 AND profile.id IS NOT NULL AND length(profile.login) BETWEEN 1 AND 200
            THEN if(coalesce(profile.location, '') = '', 204, 200) END AS code
FROM ({PROFILE_BODIES})
"""

ACCEPTED_RESULTS = f"""
SELECT seq, if(code = 200, profile_id, try_cast(userid AS BIGINT)) AS id, login, location, code, fetched
FROM ({_CLASSIFIED_RESPONSES}) WHERE code = 200 OR code IS NOT NULL AND regexp_full_match(userid, '[0-9]{{1,18}}')
"""

PROFILE_RESPONSES_DECODE = f"""
SELECT seq, a.id, a.login, a.location, a.code,
       CASE WHEN a.seq IS NOT NULL THEN NULL WHEN r.code IS NOT NULL THEN 'userid'
            WHEN http_status // 100 = 2 THEN 'body' ELSE 'status' END AS reject_reason
FROM ({_CLASSIFIED_RESPONSES}) r LEFT JOIN ({ACCEPTED_RESULTS}) a USING (seq)
"""

CANDIDATE_RESULTS = f"""
SELECT seq, if(code = 200, profile_id, c.userid::BIGINT) AS id, login, location, code
FROM ({PROFILE_CANDIDATES}) c JOIN ({_CLASSIFIED_RESPONSES}) USING (username) WHERE code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY username ORDER BY seq) = 1
"""


def _build_users_upsert_sql(results_sql: str) -> str:
    return f"""
WITH results AS ({results_sql}),
latest AS (SELECT * FROM results QUALIFY seq = max(seq) OVER (PARTITION BY id)),
newcomers AS (SELECT * FROM results ANTI JOIN users USING (id) QUALIFY seq = min(seq) OVER (PARTITION BY id))
SELECT u.* REPLACE (if(l.id IS NULL, u.location, l.location) AS location, coalesce(l.code, u.statuscode) AS statuscode)
FROM users u LEFT JOIN latest l ON l.id = u.id
UNION ALL BY NAME
SELECT n.id, n.login, l.location, if(l.seq > n.seq, l.code, NULL) AS statuscode
FROM newcomers n JOIN latest l ON l.id = n.id
WHERE n.login NOT IN (SELECT login FROM users)
  AND NOT EXISTS (FROM newcomers earlier WHERE earlier.login = n.login AND earlier.seq < n.seq)
"""


REFRESH_PROFILES = _build_users_upsert_sql(CANDIDATE_RESULTS)

USERS_UPSERT = _build_users_upsert_sql(ACCEPTED_RESULTS)

PROFILE_LOCATION_HISTORY = f"""
WITH marked AS (
    SELECT id, seq, fetched, coalesce(location, '') AS text,
           text IS DISTINCT FROM lag(text) OVER (PARTITION BY id ORDER BY fetched, seq) AS starts
    FROM ({ACCEPTED_RESULTS})
),
numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY id ORDER BY fetched, seq)::INT AS version FROM marked)
SELECT id, version, nullif(text, '') AS location, min(fetched) AS valid_from,
       lead(min(fetched)) OVER (PARTITION BY id ORDER BY version) AS valid_to, count(*) AS n_responses
FROM numbered GROUP BY id, version, text
"""

PROFILE_RETRY_QUEUE = f"""
SELECT username, count(*) AS n_attempts, last(http_status ORDER BY seq) AS last_status, max(fetched) AS last_attempt,
       last_attempt + to_minutes(least(2 ** least(n_attempts - 1, 20), 24 * 60)::INT) AS retry_at
FROM ({_CLASSIFIED_RESPONSES}) GROUP BY username HAVING count(code) = 0
"""

LOOKUP_THROUGHPUT = f"""
SELECT date_trunc('hour', fetched) AS hour, count(*) AS n_lookups,
       count(*) FILTER (code = 200) AS n_located, count(*) FILTER (code = 204) AS n_unlocated,
       count(*) FILTER (code = 404) AS n_gone, count(*) FILTER (http_status IN (403, 429)) AS n_throttled,
       n_lookups - count(code) - n_throttled AS n_failed
FROM ({_CLASSIFIED_RESPONSES}) GROUP BY 1
"""
