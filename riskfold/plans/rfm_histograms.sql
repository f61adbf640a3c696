-- Fifty equal-width bins of customer recency, frequency and monetary value, empty bins kept (DuckDB).
WITH v AS (
  SELECT 'recency' AS measure, recency::DOUBLE AS value FROM ({rfm}) WHERE recency IS NOT NULL AND NOT isnan(recency::DOUBLE)
  UNION ALL
  SELECT 'frequency' AS measure, frequency::DOUBLE AS value FROM ({rfm}) WHERE frequency IS NOT NULL AND NOT isnan(frequency::DOUBLE)
  UNION ALL
  SELECT 'monetary' AS measure, monetary::DOUBLE AS value FROM ({rfm}) WHERE monetary IS NOT NULL AND NOT isnan(monetary::DOUBLE)
), rng AS (
  SELECT measure,
         CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
         CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
  FROM v GROUP BY 1
), edges AS (
  SELECT measure, lo, hi, b AS bin,
         CASE WHEN b = 50 THEN hi ELSE lo + b * ((hi - lo) / 50) END AS e
  FROM rng, range(0, 51) t(b)
), bins AS (
  SELECT a.measure, a.bin, a.e AS lower, n.e AS upper
  FROM edges a JOIN edges n ON a.measure = n.measure AND n.bin = a.bin + 1
), placed AS (
  SELECT v.measure, b.bin
  FROM v JOIN bins b ON v.measure = b.measure
   AND v.value >= b.lower AND (v.value < b.upper OR (b.bin = 49 AND v.value <= b.upper))
)
SELECT b.measure, b.bin::INT AS bin, b.lower, b.upper,
       (SELECT count(*) FROM placed p WHERE p.measure = b.measure AND p.bin = b.bin)::BIGINT AS count
FROM bins b
