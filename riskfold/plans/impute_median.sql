-- Numeric customer features with missing values filled by the feature's median (DuckDB).
WITH f AS (SELECT * FROM ({customer_aggregates}) JOIN ({rfm}) USING (CustomerId) JOIN ({customer_modes}) USING (CustomerId)),
v AS (
  SELECT CustomerId, 'total_amount' AS feature, total_amount::DOUBLE AS x FROM f
  UNION ALL
  SELECT CustomerId, 'avg_amount' AS feature, avg_amount::DOUBLE AS x FROM f
  UNION ALL
  SELECT CustomerId, 'transaction_count' AS feature, transaction_count::DOUBLE AS x FROM f
  UNION ALL
  SELECT CustomerId, 'std_amount' AS feature, std_amount::DOUBLE AS x FROM f
  UNION ALL
  SELECT CustomerId, 'total_value' AS feature, total_value::DOUBLE AS x FROM f
  UNION ALL
  SELECT CustomerId, 'avg_value' AS feature, avg_value::DOUBLE AS x FROM f
  UNION ALL
  SELECT CustomerId, 'frequency' AS feature, frequency::DOUBLE AS x FROM f
  UNION ALL
  SELECT CustomerId, 'monetary' AS feature, monetary::DOUBLE AS x FROM f
  UNION ALL
  SELECT CustomerId, 'recency' AS feature, recency::DOUBLE AS x FROM f
  UNION ALL
  SELECT CustomerId, 'most_common_CountryCode' AS feature, most_common_CountryCode::DOUBLE AS x FROM f
  UNION ALL
  SELECT CustomerId, 'most_common_PricingStrategy' AS feature, most_common_PricingStrategy::DOUBLE AS x FROM f
), m AS (
  SELECT feature, quantile_cont(x, 0.5) AS med FROM v WHERE x IS NOT NULL GROUP BY 1
)
SELECT CustomerId, feature, coalesce(x, med) AS value FROM v JOIN m USING (feature)
