-- Customer aggregates with the most common category values attached (DuckDB).
SELECT a.*, m.* EXCLUDE (CustomerId)
FROM ({customer_aggregates}) a
LEFT JOIN ({customer_modes}) m USING (CustomerId)
