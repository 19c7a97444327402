-- Brute-force DuckDB statement of what project_legacy_fields returns.
WITH f AS (SELECT string_split(line, '|') AS s FROM legacy_unit_lines)
SELECT coalesce(s[4], '') AS unit_id, coalesce(s[6], '') AS facility_code, coalesce(s[7], '') AS sector, coalesce(s[8], '') AS sequence_id, coalesce(s[10], '') AS branch_id, coalesce(s[29], '') AS lat_dms, coalesce(s[30], '') AS lon_dms, coalesce(s[38], '') AS module_id FROM f
