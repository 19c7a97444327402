-- Brute-force DuckDB statement of what project_unit_fields returns.
WITH f AS (SELECT string_split(line, '|') AS s FROM unit_lines)
SELECT coalesce(s[3], '') AS facility_code, coalesce(s[5], '') AS sector, coalesce(s[6], '') AS attr5, coalesce(s[7], '') AS sequence_id, coalesce(s[9], '') AS unit_id, coalesce(s[14], '') AS branch_id, coalesce(s[29], '') AS lat_dms, coalesce(s[30], '') AS lon_dms, coalesce(s[37], '') AS module_id FROM f
