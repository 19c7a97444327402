-- Every pair of distinct lines in the band, summed up by the first line's key.
WITH f AS (SELECT DISTINCT line, string_split(line, '|') AS s FROM unit_lines),
k AS (SELECT coalesce(s[9], '') AS unit_id, coalesce(s[3], '') AS facility_code, coalesce(s[5], '') AS sector, coalesce(s[7], '') AS sequence_id, coalesce(s[14], '') AS branch_id, coalesce(s[37], '') AS module_id,
  list_transform([s[29], s[30]], lambda x: CASE WHEN regexp_full_match(trim(x), '([+-]?[0-9]+):([0-9]+)\.([0-9]+)/([0-9]+(\.[0-9]+)?)')
    THEN ((regexp_extract(trim(x), '^([^:]+):', 1)::DOUBLE + regexp_extract(trim(x), ':([0-9]+)', 1)::DOUBLE / 60)
      + regexp_extract(trim(x), '\.([0-9]+)/', 1)::DOUBLE / 3600) + regexp_extract(trim(x), '/(.*)$', 1)::DOUBLE / 3600 / 1000 END) AS deg FROM f),
g AS (SELECT * EXCLUDE (deg), (unit_id, facility_code, sector, sequence_id, branch_id, module_id) AS key, deg[1] AS lat, deg[2] AS lon FROM k WHERE deg[1] IS NOT NULL AND deg[2] IS NOT NULL),
hits AS (SELECT x.*, y.key AS other, y.facility_code AS other_code, 2 * 6372800.0 * asin(sqrt(pow(sin(radians(y.lat - x.lat) / 2), 2) + cos(radians(x.lat)) * cos(radians(y.lat)) * pow(sin(radians(y.lon - x.lon) / 2), 2))) AS d FROM g x, g y WHERE 2 * 6372800.0 * asin(sqrt(pow(sin(radians(y.lat - x.lat) / 2), 2) + cos(radians(x.lat)) * cos(radians(y.lat)) * pow(sin(radians(y.lon - x.lon) / 2), 2))) > 0 AND 2 * 6372800.0 * asin(sqrt(pow(sin(radians(y.lat - x.lat) / 2), 2) + cos(radians(x.lat)) * cos(radians(y.lat)) * pow(sin(radians(y.lon - x.lon) / 2), 2))) < 200)
SELECT unit_id, facility_code, sector, sequence_id, branch_id, module_id, bool_or(key = other) AS same_key,
  bool_or(key <> other AND facility_code = other_code) AS same_facility, bool_or(facility_code <> other_code) AS other_facility, min(d) AS nearest_m
FROM hits GROUP BY ALL
