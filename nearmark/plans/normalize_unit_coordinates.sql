-- Brute-force DuckDB statement of what normalize_unit_coordinates returns.
WITH f AS (SELECT line, string_split(line, '|') AS s FROM (SELECT DISTINCT line FROM unit_lines)),
p AS (SELECT line, trim(coalesce(s[29], '')) AS lat_dms, trim(coalesce(s[30], '')) AS lon_dms FROM f)
SELECT line, lat_dms, lon_dms, CASE WHEN regexp_full_match(lat_dms, '([+-]?[0-9]+):([0-9]+)\.([0-9]+)/([0-9]+(\.[0-9]+)?)') THEN ((CAST(regexp_extract(lat_dms, '^([+-]?[0-9]+):', 1) AS DOUBLE) + CAST(regexp_extract(lat_dms, ':([0-9]+)\.', 1) AS DOUBLE) / 60) + CAST(regexp_extract(lat_dms, '\.([0-9]+)/', 1) AS DOUBLE) / 3600) + CAST(regexp_extract(lat_dms, '/(.*)$', 1) AS DOUBLE) / 3600 / 1000 END AS lat, CASE WHEN regexp_full_match(lon_dms, '([+-]?[0-9]+):([0-9]+)\.([0-9]+)/([0-9]+(\.[0-9]+)?)') THEN ((CAST(regexp_extract(lon_dms, '^([+-]?[0-9]+):', 1) AS DOUBLE) + CAST(regexp_extract(lon_dms, ':([0-9]+)\.', 1) AS DOUBLE) / 60) + CAST(regexp_extract(lon_dms, '\.([0-9]+)/', 1) AS DOUBLE) / 3600) + CAST(regexp_extract(lon_dms, '/(.*)$', 1) AS DOUBLE) / 3600 / 1000 END AS lon FROM p
