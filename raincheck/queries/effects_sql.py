"""DuckDB reference SQL for ``queries.effects``."""

_RAIN = "SELECT location_id, day::DATE AS day, value, count FROM location_weather WHERE datatype = 'PRCP'"


def _pearson_sql(x: str, y: str) -> str:
    return (
        f"if(count(DISTINCT {x}) > 1 AND count(DISTINCT {y}) > 1, corr({x}, {y}), NULL)"
    )


WEATHER_ACTIVITY_CORRELATION = f"""
SELECT location_id, datatype, count(*) AS n_days, avg(value) AS mean_value, avg(count) AS mean_count,
       {_pearson_sql("value", "count")} AS correlation,
       if(count(DISTINCT value) > 1, regr_slope(count, value), NULL) AS slope
FROM location_weather WHERE value IS NOT NULL GROUP BY ALL HAVING n_days >= 10
"""

RAIN_RANK_CORRELATION = f"""
WITH ranked AS (
    SELECT location_id, a.value, (sum(sign(a.value - b.value)) + count(*) + 1) / 2 AS x,
           (sum(sign(a.count::BIGINT - b.count)) + count(*) + 1) / 2 AS y
    FROM ({_RAIN}) a JOIN ({_RAIN}) b USING (location_id) WHERE a.value IS NOT NULL AND b.value IS NOT NULL
    GROUP BY location_id, a.day, a.value
)
SELECT location_id, count(*) AS n_days, count(*) FILTER (value = 0) AS n_zero, {_pearson_sql("x", "y")} AS rho
FROM ranked GROUP BY ALL HAVING n_days >= 10
"""

RAIN_LAG_CORRELATION = f"""
SELECT location_id, (b.day - a.day)::INT AS lag_days, count(*) AS n_pairs,
       {_pearson_sql("a.value", "b.count")} AS correlation
FROM ({_RAIN}) a JOIN ({_RAIN}) b USING (location_id)
WHERE a.value IS NOT NULL AND lag_days BETWEEN -3 AND 3 GROUP BY ALL HAVING n_pairs >= 10
"""

WET_DRY_ACTIVITY = f"""
WITH sides AS (
    SELECT location_id, value >= 1 AS is_wet, count(*) AS n, avg(count) AS mean, var_samp(count) AS variance
    FROM ({_RAIN}) GROUP BY ALL HAVING n >= 5
)
SELECT location_id, wet.n AS wet_days, dry.n AS dry_days, wet.mean AS wet_mean, dry.mean AS dry_mean,
       wet.mean / nullif(dry.mean, 0) - 1 AS uplift,
       (wet.mean - dry.mean) / nullif(sqrt(wet.variance / wet.n + dry.variance / dry.n), 0) AS t_value
FROM sides wet JOIN sides dry USING (location_id) WHERE wet.is_wet AND NOT dry.is_wet
"""

WEATHER_BAND_ACTIVITY = """
WITH banded AS (
    SELECT *, avg(count) OVER (PARTITION BY location_id, datatype, dayofweek(day)) AS usual,
           CASE WHEN datatype = 'TAVG' THEN floor(value / 5) * 5
                WHEN value < 1 THEN 0 WHEN value < 5 THEN 1 WHEN value < 20 THEN 5 ELSE 20 END::INT AS band_start
    FROM location_weather WHERE datatype IN ('PRCP', 'TAVG') AND value IS NOT NULL
)
SELECT datatype, band_start, count(*) AS n_days, count(DISTINCT location_id) AS n_places,
       sum(count)::BIGINT AS observed,
       sum(usual) AS expected, observed / nullif(expected, 0) AS activity_index
FROM banded GROUP BY datatype, band_start
"""

WEEKDAY_RAIN_PROFILE = f"""
WITH scaled AS (SELECT *, count / avg(count) OVER (PARTITION BY location_id) AS ratio FROM ({_RAIN}) WHERE count > 0)
SELECT substr(location_id, 6, 2) AS country_code, dayofweek(day)::INT AS weekday,
       CASE WHEN value IS NULL THEN 'unknown' WHEN value >= 1 THEN 'wet' ELSE 'dry' END AS sky,
       count(*) AS n_days, sum(count)::BIGINT AS total_count, avg(ratio) AS mean_relative
FROM scaled GROUP BY ALL
"""

WET_SPELLS = f"""
WITH wet AS (
    SELECT *, day - row_number() OVER (PARTITION BY location_id ORDER BY day)::INT AS run
    FROM ({_RAIN}) WHERE value >= 1
)
SELECT location_id, min(day) AS spell_start, max(day) AS spell_end, count(*)::INT AS n_days,
       sum(value)::DECIMAL(17, 2) AS total_prcp, avg(count) AS mean_count,
       (SELECT avg(count) FROM ({_RAIN}) dry WHERE dry.location_id = wet.location_id AND value < 1) AS dry_mean_count
FROM wet GROUP BY location_id, run HAVING n_days >= 3
"""

ACTIVITY_ANOMALIES = f"""
SELECT location_id, a.day, a.count, median(h.count)::DOUBLE AS baseline, count(*)::INT AS n_history,
       CASE WHEN a.count >= 3 * baseline THEN 'high' WHEN a.count <= baseline / 3 THEN 'low' END AS direction,
       a.value AS prcp
FROM ({_RAIN}) a JOIN ({_RAIN}) h USING (location_id) WHERE a.day - h.day BETWEEN 1 AND 28
GROUP BY location_id, a.day, a.count, a.value HAVING n_history >= 14 AND baseline >= 5 AND direction IS NOT NULL
"""
