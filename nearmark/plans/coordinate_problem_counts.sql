-- Brute-force DuckDB statement of what coordinate_problem_counts returns.
WITH l AS (SELECT 'unit_lines' AS source, line, CASE WHEN NOT regexp_full_match(lat_t, '([+-]?[0-9]+):([0-9]+)\.([0-9]+)/([0-9]+(\.[0-9]+)?)') THEN CASE WHEN lat_t = '' THEN 'lat_blank' ELSE 'lat_malformed' END WHEN NOT regexp_full_match(lon_t, '([+-]?[0-9]+):([0-9]+)\.([0-9]+)/([0-9]+(\.[0-9]+)?)') THEN CASE WHEN lon_t = '' THEN 'lon_blank' ELSE 'lon_malformed' END ELSE 'ok' END AS problem FROM (SELECT line, trim(coalesce(s[29], '')) AS lat_t, trim(coalesce(s[30], '')) AS lon_t FROM (SELECT line, string_split(line, '|') AS s FROM (SELECT DISTINCT line FROM unit_lines))) UNION ALL SELECT 'anchor_lines' AS source, line, CASE WHEN NOT regexp_full_match(lat_t, '([+-]?[0-9]+):([0-9]+)\.([0-9]+)/([0-9]+(\.[0-9]+)?)') THEN CASE WHEN lat_t = '' THEN 'lat_blank' ELSE 'lat_malformed' END WHEN NOT regexp_full_match(lon_t, '([+-]?[0-9]+):([0-9]+)\.([0-9]+)/([0-9]+(\.[0-9]+)?)') THEN CASE WHEN lon_t = '' THEN 'lon_blank' ELSE 'lon_malformed' END ELSE 'ok' END AS problem FROM (SELECT line, trim(coalesce(s[29], '')) AS lat_t, trim(coalesce(s[30], '')) AS lon_t FROM (SELECT line, string_split(line, '|') AS s FROM (SELECT DISTINCT line FROM anchor_lines))))
SELECT source, problem, CAST(count(*) AS BIGINT) AS n_lines FROM l GROUP BY source, problem
