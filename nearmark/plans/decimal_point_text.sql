-- Brute-force DuckDB statement of what decimal_point_text returns.
WITH f AS (SELECT line, string_split(line, '|') AS s FROM (SELECT DISTINCT line FROM unit_lines)),
p AS (SELECT line, trim(coalesce(s[29], '')) AS lat_t, trim(coalesce(s[30], '')) AS lon_t FROM f),
q AS (SELECT line, CASE WHEN regexp_full_match(lat_t, '([+-]?[0-9]+):([0-9]+)\.([0-9]+)/([0-9]+(\.[0-9]+)?)') THEN ((CAST(regexp_extract(lat_t, '^([+-]?[0-9]+):', 1) AS DOUBLE) + CAST(regexp_extract(lat_t, ':([0-9]+)\.', 1) AS DOUBLE) / 60) + CAST(regexp_extract(lat_t, '\.([0-9]+)/', 1) AS DOUBLE) / 3600) + CAST(regexp_extract(lat_t, '/(.*)$', 1) AS DOUBLE) / 3600 / 1000 END AS lat, CASE WHEN regexp_full_match(lon_t, '([+-]?[0-9]+):([0-9]+)\.([0-9]+)/([0-9]+(\.[0-9]+)?)') THEN ((CAST(regexp_extract(lon_t, '^([+-]?[0-9]+):', 1) AS DOUBLE) + CAST(regexp_extract(lon_t, ':([0-9]+)\.', 1) AS DOUBLE) / 60) + CAST(regexp_extract(lon_t, '\.([0-9]+)/', 1) AS DOUBLE) / 3600) + CAST(regexp_extract(lon_t, '/(.*)$', 1) AS DOUBLE) / 3600 / 1000 END AS lon FROM p)
SELECT line, CAST(lat AS VARCHAR) || '|' || CAST(lon AS VARCHAR) AS point_text FROM q WHERE lat IS NOT NULL AND lon IS NOT NULL
