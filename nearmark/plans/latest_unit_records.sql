-- The current line of each record: the greatest modified_at, then the greatest text.
WITH f AS (SELECT line, list_transform(regexp_extract_all(line, '("[^"]*"|[^|]*)(\||$)', 1), lambda x: CASE WHEN x LIKE '"%"' AND length(x) >= 2 THEN substr(x, 2, length(x) - 2) ELSE x END) AS t FROM (SELECT DISTINCT line FROM unit_lines WHERE line <> '')),
r AS (SELECT t[1] AS record_no, coalesce(t[28], '') AS modified_at, line FROM f WHERE regexp_full_match(t[1], 'R[0-9]{13}'))
SELECT record_no, modified_at, count(*) OVER (PARTITION BY record_no) AS n_versions, line
FROM r QUALIFY row_number() OVER (PARTITION BY record_no ORDER BY modified_at DESC, line DESC) = 1
