-- Summary statistics of customer RFM and total amount (DuckDB).
WITH v AS (
  SELECT 'recency' AS measure, recency::DOUBLE AS value FROM (SELECT * FROM ({rfm}) JOIN ({customer_aggregates}) USING (CustomerId)) WHERE recency IS NOT NULL AND NOT isnan(recency::DOUBLE)
  UNION ALL
  SELECT 'frequency' AS measure, frequency::DOUBLE AS value FROM (SELECT * FROM ({rfm}) JOIN ({customer_aggregates}) USING (CustomerId)) WHERE frequency IS NOT NULL AND NOT isnan(frequency::DOUBLE)
  UNION ALL
  SELECT 'monetary' AS measure, monetary::DOUBLE AS value FROM (SELECT * FROM ({rfm}) JOIN ({customer_aggregates}) USING (CustomerId)) WHERE monetary IS NOT NULL AND NOT isnan(monetary::DOUBLE)
  UNION ALL
  SELECT 'total_amount' AS measure, total_amount::DOUBLE AS value FROM (SELECT * FROM ({rfm}) JOIN ({customer_aggregates}) USING (CustomerId)) WHERE total_amount IS NOT NULL AND NOT isnan(total_amount::DOUBLE)
)
SELECT measure, count(*)::BIGINT AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       max(value) AS max
FROM v GROUP BY 1
