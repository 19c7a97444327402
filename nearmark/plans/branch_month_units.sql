-- Exact counts; the sketches give the same while a branch has few units a month.
WITH f AS (SELECT list_transform(regexp_extract_all(line, '("[^"]*"|[^|]*)(\||$)', 1), lambda x: CASE WHEN x LIKE '"%"' AND length(x) >= 2 THEN substr(x, 2, length(x) - 2) ELSE x END) AS t FROM unit_lines WHERE line <> '')
SELECT coalesce(t[14], '') AS branch_id, substr(t[28], 1, 7) AS month, count(DISTINCT t[9]) AS n_units FROM f
WHERE t[9] <> '' AND regexp_full_match(t[28], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(t[28] AS TIMESTAMP) IS NOT NULL GROUP BY ALL
