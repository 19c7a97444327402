-- Brute-force DuckDB statement of what distinct_key_count returns.
WITH f AS (SELECT DISTINCT line FROM unit_lines), k AS (SELECT DISTINCT coalesce(s[9], '') AS unit_id, coalesce(s[3], '') AS facility_code, coalesce(s[5], '') AS sector, coalesce(s[7], '') AS sequence_id, coalesce(s[14], '') AS branch_id, coalesce(s[37], '') AS module_id FROM (SELECT string_split(line, '|') AS s FROM f))
SELECT CAST(count(*) AS BIGINT) AS n_keys FROM k
