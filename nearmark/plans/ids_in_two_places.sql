-- The facilities in service with an id, looked up anew for every stretch of time between two of its changes.
WITH f AS (SELECT line, list_transform(regexp_extract_all(line, '("[^"]*"|[^|]*)(\||$)', 1), lambda x: CASE WHEN x LIKE '"%"' AND length(x) >= 2 THEN substr(x, 2, length(x) - 2) ELSE x END) AS t FROM unit_lines WHERE line <> ''),
v AS (SELECT t[1] AS record_no, CASE WHEN regexp_full_match(t[28], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(t[28] AS TIMESTAMP) END AS since, max(line) AS line FROM f WHERE t[1] <> '' GROUP BY ALL HAVING since IS NOT NULL),
h AS (SELECT v.since, lead(v.since) OVER (PARTITION BY record_no ORDER BY v.since) AS until, f.t FROM v JOIN (SELECT DISTINCT line, t FROM f) f USING (line)),
s AS (SELECT since, until, t[3] AS facility, unnest([{'id_type': 'serial_no', 'id': t[12]}, {'id_type': 'cell_id', 'id': t[23]}], recursive := true) FROM h WHERE t[13] = 'ACTIVE' AND t[3] <> ''),
k AS (SELECT * FROM s WHERE id <> ''),
b AS (SELECT DISTINCT id_type, id, unnest([since, until]) AS time FROM k),
e AS (SELECT *, lead(time) OVER (PARTITION BY id_type, id ORDER BY time) AS stop FROM b WHERE time IS NOT NULL),
n AS (SELECT e.id_type, e.id, e.time, e.stop, list(DISTINCT k.facility) AS facilities FROM e JOIN k ON k.id_type = e.id_type AND k.id = e.id AND k.since <= e.time AND (k.until IS NULL OR k.until > e.time) GROUP BY ALL HAVING count(DISTINCT k.facility) > 1),
g AS (SELECT *, CASE WHEN lag(stop) OVER w = time THEN 0 ELSE 1 END AS fresh FROM n WINDOW w AS (PARTITION BY id_type, id ORDER BY time)),
i AS (SELECT *, sum(fresh) OVER (PARTITION BY id_type, id ORDER BY time) AS stretch FROM g)
SELECT id_type, id, min(time) AS from_time, CASE WHEN bool_or(stop IS NULL) THEN NULL ELSE max(stop) END AS to_time, CAST(len(list_distinct(flatten(list(facilities)))) AS BIGINT) AS n_facilities
FROM i GROUP BY id_type, id, stretch
