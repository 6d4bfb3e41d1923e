"""DuckDB reference SQL for ``queries.catalog``."""

from raincheck.queries.common_sql import (
    CATALOG_LANDINGS,
    DOWNLOADED_CATALOG,
    STORED_CATALOG,
    WEATHER_LANDINGS,
)

IMPORT_CATALOGS = STORED_CATALOG

REFRESH_CATALOG = f"SELECT * EXCLUDE (match_key) FROM ({DOWNLOADED_CATALOG})"

_PLACE_AGGREGATES = "category, id, min(name) AS name, min(mindate)::DATE AS mindate, max(maxdate)::DATE AS maxdate"

CATALOG_CHANGES = f"""
WITH o AS (SELECT {_PLACE_AGGREGATES} FROM ({STORED_CATALOG}) WHERE id IS NOT NULL GROUP BY ALL),
n AS (SELECT {_PLACE_AGGREGATES} FROM ({DOWNLOADED_CATALOG}) WHERE id IS NOT NULL GROUP BY ALL)
SELECT category, id,
       CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed'
            WHEN o.name IS DISTINCT FROM n.name THEN 'renamed'
            WHEN o.mindate IS DISTINCT FROM n.mindate OR o.maxdate IS DISTINCT FROM n.maxdate THEN 'period'
       END AS change,
       o.name AS old_name, n.name AS new_name, o.mindate AS old_mindate, n.mindate AS new_mindate,
       o.maxdate AS old_maxdate, n.maxdate AS new_maxdate
FROM o FULL JOIN n USING (category, id) WHERE change IS NOT NULL
"""

PAGE_REQUESTS = f"""
WITH landings AS (
    SELECT 'catalog' AS source, category AS request_key, NULL::DATE AS day, page_offset,
           page IS NOT NULL AS landed, page.metadata.resultset AS r
    FROM ({CATALOG_LANDINGS})
    UNION ALL
    SELECT 'weather', location_id, day, page_offset, page IS NOT NULL, page.metadata.resultset FROM ({WEATHER_LANDINGS})
),
requests AS (
    SELECT source, request_key, day, max(coalesce(r.count, 0)) FILTER (landed) AS total,
           max(coalesce(r."limit", 0)) FILTER (landed) AS page_size, list(page_offset) FILTER (landed) AS offsets
    FROM landings GROUP BY ALL
),
needed AS (
    SELECT *, unnest(generate_series(1, total, page_size)) AS page_offset FROM requests
    WHERE total >= 1 AND page_size >= 1
)
SELECT source, request_key, day, page_offset::INT AS page_offset, total, page_size FROM needed
WHERE NOT list_contains(offsets, page_offset)
UNION ALL SELECT source, request_key, day, 1, NULL, NULL FROM requests WHERE total IS NULL
"""
