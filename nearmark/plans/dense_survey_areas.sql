-- Brute-force DuckDB statement of what dense_survey_areas returns.
WITH RECURSIVE p AS (SELECT point_id, lat, lon FROM survey_points WHERE lat IS NOT NULL AND lon IS NOT NULL),
pairs AS (SELECT a.point_id AS a, b.point_id AS b, 2 * 6372800.0 * asin(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))) AS d FROM p a, p b),
near AS (SELECT * FROM pairs WHERE d < 200),
cores AS (SELECT a AS id FROM near GROUP BY a HAVING count(*) >= 3),
links AS (SELECT a, b FROM near WHERE a IN (SELECT id FROM cores) AND b IN (SELECT id FROM cores)),
reached AS (SELECT id, id AS root FROM cores UNION SELECT l.b, r.root FROM reached r JOIN links l ON l.a = r.id),
areas AS (SELECT id, min(root) AS area_id FROM reached GROUP BY id),
beside AS (SELECT a AS id, b AS core, row_number() OVER (PARTITION BY a ORDER BY d, b) AS place FROM near WHERE a NOT IN (SELECT id FROM cores) AND b IN (SELECT id FROM cores))
SELECT id AS point_id, area_id, TRUE AS is_core FROM areas
UNION ALL SELECT b.id, a.area_id, FALSE FROM beside b JOIN areas a ON a.id = b.core WHERE b.place = 1
