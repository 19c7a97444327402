-- Every line of the point's unit that was written by the time of the survey, of which the last counts.
WITH f AS (SELECT line, list_transform(regexp_extract_all(line, '("[^"]*"|[^|]*)(\||$)', 1), lambda x: CASE WHEN x LIKE '"%"' AND length(x) >= 2 THEN substr(x, 2, length(x) - 2) ELSE x END) AS t FROM unit_lines WHERE line <> ''),
u AS (SELECT line, t[9] AS unit_id, t[1] AS record_no, t[28] AS modified_at, CASE WHEN regexp_full_match(t[28], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(t[28] AS TIMESTAMP) END AS since, list_transform([t[29], t[30]], lambda x: CASE WHEN regexp_full_match(trim(x), '([+-]?[0-9]+):([0-9]+)\.([0-9]+)/([0-9]+(\.[0-9]+)?)')
    THEN ((regexp_extract(trim(x), '^([^:]+):', 1)::DOUBLE + regexp_extract(trim(x), ':([0-9]+)', 1)::DOUBLE / 60)
      + regexp_extract(trim(x), '\.([0-9]+)/', 1)::DOUBLE / 3600) + regexp_extract(trim(x), '/(.*)$', 1)::DOUBLE / 3600 / 1000 END) AS deg FROM f),
p AS (SELECT p.*, s.unit_id FROM survey_points p LEFT JOIN survey_targets s USING (point_id)),
m AS (SELECT p.point_id, p.unit_id, p.lat, p.lon, u.record_no, u.modified_at, u.deg[1] AS ulat, u.deg[2] AS ulon,
    row_number() OVER (PARTITION BY p.point_id ORDER BY u.since DESC NULLS LAST, u.line DESC) AS place
  FROM p LEFT JOIN u ON u.unit_id = p.unit_id AND p.unit_id <> '' AND u.since <= p.observed_at)
SELECT point_id, unit_id, nullif(record_no, '') AS record_no, modified_at, 2 * 6372800.0 * asin(sqrt(pow(sin(radians(ulat - lat) / 2), 2) + cos(radians(lat)) * cos(radians(ulat)) * pow(sin(radians(ulon - lon) / 2), 2))) AS distance_m FROM m WHERE place = 1
