-- Every pair of distinct positions less than 200 m apart.
WITH u AS (WITH f AS (SELECT line, list_transform(regexp_extract_all(line, '("[^"]*"|[^|]*)(\||$)', 1), lambda x: CASE WHEN x LIKE '"%"' AND length(x) >= 2 THEN substr(x, 2, length(x) - 2) ELSE x END) AS t FROM unit_lines WHERE line <> '') SELECT t[1] AS record_no, list_transform(range(1, 38), lambda i: coalesce(t[i], '')) AS record, list_transform([t[29], t[30]], lambda x: CASE WHEN regexp_full_match(trim(x), '([+-]?[0-9]+):([0-9]+)\.([0-9]+)/([0-9]+(\.[0-9]+)?)')
    THEN ((regexp_extract(trim(x), '^([^:]+):', 1)::DOUBLE + regexp_extract(trim(x), ':([0-9]+)', 1)::DOUBLE / 60)
      + regexp_extract(trim(x), '\.([0-9]+)/', 1)::DOUBLE / 3600) + regexp_extract(trim(x), '/(.*)$', 1)::DOUBLE / 3600 / 1000 END) AS deg FROM f),
a AS (WITH f AS (SELECT line, list_transform(regexp_extract_all(line, '("[^"]*"|[^|]*)(\||$)', 1), lambda x: CASE WHEN x LIKE '"%"' AND length(x) >= 2 THEN substr(x, 2, length(x) - 2) ELSE x END) AS t FROM anchor_lines WHERE line <> '') SELECT t[1] AS record_no, list_transform(range(1, 38), lambda i: coalesce(t[i], '')) AS record, list_transform([t[29], t[30]], lambda x: CASE WHEN regexp_full_match(trim(x), '([+-]?[0-9]+):([0-9]+)\.([0-9]+)/([0-9]+(\.[0-9]+)?)')
    THEN ((regexp_extract(trim(x), '^([^:]+):', 1)::DOUBLE + regexp_extract(trim(x), ':([0-9]+)', 1)::DOUBLE / 60)
      + regexp_extract(trim(x), '\.([0-9]+)/', 1)::DOUBLE / 3600) + regexp_extract(trim(x), '/(.*)$', 1)::DOUBLE / 3600 / 1000 END) AS deg FROM f),
s AS (SELECT deg[1] AS lat, deg[2] AS lon, count(DISTINCT record) AS n FROM u WHERE deg[1] IS NOT NULL AND deg[2] IS NOT NULL GROUP BY ALL),
p AS (SELECT deg[1] AS alat, deg[2] AS alon, count(DISTINCT record) AS m FROM a WHERE deg[1] IS NOT NULL AND deg[2] IS NOT NULL GROUP BY ALL),
d AS (SELECT *, 2 * 6372800.0 * asin(sqrt(pow(sin(radians(alat - lat) / 2), 2) + cos(radians(lat)) * cos(radians(alat)) * pow(sin(radians(alon - lon) / 2), 2))) AS distance_m FROM s, p)
SELECT lat AS site_lat, lon AS site_lon, alat AS anchor_lat, alon AS anchor_lon, n AS n_site_records, m AS n_anchor_records, distance_m, CAST(distance_m > 0 AS INTEGER) AS hit FROM d WHERE distance_m < 200
