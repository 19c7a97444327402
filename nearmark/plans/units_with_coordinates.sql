-- Brute-force DuckDB statement of what units_with_coordinates returns.
WITH f AS (SELECT line, string_split(line, '|') AS s FROM (SELECT DISTINCT line FROM unit_lines))
SELECT line FROM f WHERE coalesce(s[29], '') <> '' AND coalesce(s[30], '') <> ''
