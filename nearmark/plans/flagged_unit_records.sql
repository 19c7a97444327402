-- Brute-force DuckDB statement of what flagged_unit_records returns.
WITH f AS (SELECT line, string_split(line, '|') AS s FROM (SELECT DISTINCT line FROM unit_lines)),
p AS (SELECT line, coalesce(s[9], '') AS unit_id, coalesce(s[3], '') AS facility_code, coalesce(s[5], '') AS sector, coalesce(s[7], '') AS sequence_id, coalesce(s[14], '') AS branch_id, coalesce(s[37], '') AS module_id, coalesce(s[1], '') AS record_no, trim(coalesce(s[29], '')) AS lat_t, trim(coalesce(s[30], '')) AS lon_t FROM f),
g AS (SELECT *, CASE WHEN regexp_full_match(lat_t, '([+-]?[0-9]+):([0-9]+)\.([0-9]+)/([0-9]+(\.[0-9]+)?)') THEN ((CAST(regexp_extract(lat_t, '^([+-]?[0-9]+):', 1) AS DOUBLE) + CAST(regexp_extract(lat_t, ':([0-9]+)\.', 1) AS DOUBLE) / 60) + CAST(regexp_extract(lat_t, '\.([0-9]+)/', 1) AS DOUBLE) / 3600) + CAST(regexp_extract(lat_t, '/(.*)$', 1) AS DOUBLE) / 3600 / 1000 END AS lat, CASE WHEN regexp_full_match(lon_t, '([+-]?[0-9]+):([0-9]+)\.([0-9]+)/([0-9]+(\.[0-9]+)?)') THEN ((CAST(regexp_extract(lon_t, '^([+-]?[0-9]+):', 1) AS DOUBLE) + CAST(regexp_extract(lon_t, ':([0-9]+)\.', 1) AS DOUBLE) / 60) + CAST(regexp_extract(lon_t, '\.([0-9]+)/', 1) AS DOUBLE) / 3600) + CAST(regexp_extract(lon_t, '/(.*)$', 1) AS DOUBLE) / 3600 / 1000 END AS lon FROM p),
hits AS (SELECT a.line AS line, a.record_no AS site_record_no, b.record_no AS anchor_record_no, (2 * 6372800.0 * asin(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_m FROM g a, g b WHERE a.lat IS NOT NULL AND a.lon IS NOT NULL AND b.lat IS NOT NULL AND b.lon IS NOT NULL AND (2 * 6372800.0 * asin(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) > 0 AND (2 * 6372800.0 * asin(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) < 200),
per_line AS (SELECT line, count(*) AS n FROM hits GROUP BY line),
counts AS (SELECT a.unit_id, a.facility_code, a.sector, a.sequence_id, a.branch_id, a.module_id, CAST(coalesce(sum(coalesce(h.n, 0)), 0) AS BIGINT) AS n_hits FROM g a LEFT JOIN per_line h ON a.line = h.line GROUP BY a.unit_id, a.facility_code, a.sector, a.sequence_id, a.branch_id, a.module_id)
SELECT g.line, g.record_no FROM g JOIN counts c USING (unit_id, facility_code, sector, sequence_id, branch_id, module_id) WHERE c.n_hits > 0
