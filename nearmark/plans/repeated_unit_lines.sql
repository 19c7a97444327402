-- Brute-force DuckDB statement of what repeated_unit_lines returns.
SELECT line, CAST(count(*) AS BIGINT) AS n_copies, coalesce(string_split(line, '|')[1], '') AS record_no FROM unit_lines GROUP BY line HAVING count(*) >= 2
