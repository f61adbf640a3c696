-- Columns with missing values, count and percent (DuckDB).
SELECT column_name, (row_count - non_null)::BIGINT AS missing,
       round_even(100.0 * (row_count - non_null) / row_count, 2)::DOUBLE AS percent
FROM ({table_overview})
WHERE row_count > non_null
