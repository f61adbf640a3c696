-- Box-plot statistics of each numeric transaction column (DuckDB).
WITH v AS (
  SELECT 'CountryCode' AS column_name, CountryCode::DOUBLE AS value FROM transaction_log WHERE CountryCode IS NOT NULL AND NOT isnan(CountryCode::DOUBLE)
  UNION ALL
  SELECT 'Amount' AS column_name, Amount::DOUBLE AS value FROM transaction_log WHERE Amount IS NOT NULL AND NOT isnan(Amount::DOUBLE)
  UNION ALL
  SELECT 'Value' AS column_name, Value::DOUBLE AS value FROM transaction_log WHERE Value IS NOT NULL AND NOT isnan(Value::DOUBLE)
  UNION ALL
  SELECT 'PricingStrategy' AS column_name, PricingStrategy::DOUBLE AS value FROM transaction_log WHERE PricingStrategy IS NOT NULL AND NOT isnan(PricingStrategy::DOUBLE)
  UNION ALL
  SELECT 'FraudResult' AS column_name, FraudResult::DOUBLE AS value FROM transaction_log WHERE FraudResult IS NOT NULL AND NOT isnan(FraudResult::DOUBLE)
), q AS (
  SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3, min(value) AS mn, max(value) AS mx
  FROM v GROUP BY 1
)
SELECT q.column_name, q1, median, q3, q3 - q1 AS iqr,
       min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1))::BIGINT AS n_low,
       count(*) FILTER (WHERE value > q3 + 1.5 * (q3 - q1))::BIGINT AS n_high,
       mn AS min, mx AS max
FROM v JOIN q USING (column_name)
GROUP BY q.column_name, q1, median, q3, mn, mx
