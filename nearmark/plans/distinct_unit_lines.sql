-- Brute-force DuckDB statement of what distinct_unit_lines returns.
SELECT DISTINCT line FROM unit_lines
