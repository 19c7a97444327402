-- Sites as the transitive closure of all pairs of positions less than 200 m apart.
WITH RECURSIVE lines AS (SELECT line, max(u) AS u, max(a) AS a FROM (SELECT line, 1 AS u, 0 AS a FROM unit_lines UNION ALL SELECT line, 0, 1 FROM anchor_lines) GROUP BY line),
f AS (SELECT *, list_transform(regexp_extract_all(line, '("[^"]*"|[^|]*)(\||$)', 1), lambda x: CASE WHEN x LIKE '"%"' AND length(x) >= 2 THEN substr(x, 2, length(x) - 2) ELSE x END) AS t FROM lines WHERE line <> ''),
g AS (SELECT line, u, a, list_transform([t[29], t[30]], lambda x: CASE WHEN regexp_full_match(trim(x), '([+-]?[0-9]+):([0-9]+)\.([0-9]+)/([0-9]+(\.[0-9]+)?)')
    THEN ((regexp_extract(trim(x), '^([^:]+):', 1)::DOUBLE + regexp_extract(trim(x), ':([0-9]+)', 1)::DOUBLE / 60)
      + regexp_extract(trim(x), '\.([0-9]+)/', 1)::DOUBLE / 3600) + regexp_extract(trim(x), '/(.*)$', 1)::DOUBLE / 3600 / 1000 END) AS deg FROM f),
located AS (SELECT line, u, a, deg[1] AS lat, deg[2] AS lon FROM g WHERE deg[1] IS NOT NULL AND deg[2] IS NOT NULL),
p AS MATERIALIZED (SELECT row_number() OVER (ORDER BY lat, lon) AS id, lat, lon FROM (SELECT DISTINCT lat, lon FROM located)),
links AS MATERIALIZED (SELECT x.id AS a, y.id AS b FROM p x, p y WHERE 2 * 6372800.0 * asin(sqrt(pow(sin(radians(y.lat - x.lat) / 2), 2) + cos(radians(x.lat)) * cos(radians(y.lat)) * pow(sin(radians(y.lon - x.lon) / 2), 2))) < 200),
reach AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a),
site AS (SELECT a AS id, min(b) AS site FROM reach GROUP BY a),
named AS (SELECT l.line, l.u, l.a, s.site FROM located l JOIN p USING (lat, lon) JOIN site s USING (id))
SELECT line, p.lat AS site_lat, p.lon AS site_lon, CAST(sum(u) OVER (PARTITION BY site) AS BIGINT) AS n_unit_lines, CAST(sum(a) OVER (PARTITION BY site) AS BIGINT) AS n_anchor_lines
FROM named JOIN p ON p.id = site
