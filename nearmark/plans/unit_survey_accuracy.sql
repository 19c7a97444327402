-- Each survey point's distance to the nearest line of its unit, summed up by unit.
WITH f AS (SELECT list_transform(regexp_extract_all(line, '("[^"]*"|[^|]*)(\||$)', 1), lambda x: CASE WHEN x LIKE '"%"' AND length(x) >= 2 THEN substr(x, 2, length(x) - 2) ELSE x END) AS t FROM unit_lines WHERE line <> ''),
g AS (SELECT t[9] AS unit_id, list_transform([t[29], t[30]], lambda x: CASE WHEN regexp_full_match(trim(x), '([+-]?[0-9]+):([0-9]+)\.([0-9]+)/([0-9]+(\.[0-9]+)?)')
    THEN ((regexp_extract(trim(x), '^([^:]+):', 1)::DOUBLE + regexp_extract(trim(x), ':([0-9]+)', 1)::DOUBLE / 60)
      + regexp_extract(trim(x), '\.([0-9]+)/', 1)::DOUBLE / 3600) + regexp_extract(trim(x), '/(.*)$', 1)::DOUBLE / 3600 / 1000 END) AS deg FROM f),
u AS (SELECT unit_id, deg[1] AS lat, deg[2] AS lon FROM g WHERE deg[1] IS NOT NULL AND deg[2] IS NOT NULL),
p AS (SELECT * FROM survey_points JOIN survey_targets USING (point_id) WHERE lat IS NOT NULL AND lon IS NOT NULL AND unit_id <> ''),
e AS (SELECT p.unit_id, p.point_id, min(2 * 6372800.0 * asin(sqrt(pow(sin(radians(u.lat - p.lat) / 2), 2) + cos(radians(p.lat)) * cos(radians(u.lat)) * pow(sin(radians(u.lon - p.lon) / 2), 2)))) AS d FROM p LEFT JOIN u USING (unit_id) GROUP BY ALL)
SELECT unit_id, count(*) AS n_points, min(d) AS nearest_m, avg(d) AS mean_m, max(d) AS farthest_m FROM e GROUP BY unit_id
