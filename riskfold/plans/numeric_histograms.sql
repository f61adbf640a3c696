-- Fifty equal-width bins of each numeric transaction column, empty bins kept (DuckDB).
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
), rng AS (
  SELECT column_name,
         CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
         CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
  FROM v GROUP BY 1
), edges AS (
  SELECT column_name, lo, hi, b AS bin,
         CASE WHEN b = 50 THEN hi ELSE lo + b * ((hi - lo) / 50) END AS e
  FROM rng, range(0, 51) t(b)
), bins AS (
  SELECT a.column_name, a.bin, a.e AS lower, n.e AS upper
  FROM edges a JOIN edges n ON a.column_name = n.column_name AND n.bin = a.bin + 1
), placed AS (
  SELECT v.column_name, b.bin
  FROM v JOIN bins b ON v.column_name = b.column_name
   AND v.value >= b.lower AND (v.value < b.upper OR (b.bin = 49 AND v.value <= b.upper))
)
SELECT b.column_name, b.bin::INT AS bin, b.lower, b.upper,
       (SELECT count(*) FROM placed p WHERE p.column_name = b.column_name AND p.bin = b.bin)::BIGINT AS count
FROM bins b
