-- Categorical customer features with missing values filled by the most frequent value (DuckDB).
WITH f AS (SELECT * FROM ({customer_aggregates}) JOIN ({rfm}) USING (CustomerId) JOIN ({customer_modes}) USING (CustomerId)),
v AS (
  SELECT CustomerId, 'most_common_CurrencyCode' AS feature, most_common_CurrencyCode::VARCHAR AS x FROM f
  UNION ALL
  SELECT CustomerId, 'most_common_ProviderId' AS feature, most_common_ProviderId::VARCHAR AS x FROM f
  UNION ALL
  SELECT CustomerId, 'most_common_ProductId' AS feature, most_common_ProductId::VARCHAR AS x FROM f
  UNION ALL
  SELECT CustomerId, 'most_common_ProductCategory' AS feature, most_common_ProductCategory::VARCHAR AS x FROM f
  UNION ALL
  SELECT CustomerId, 'most_common_ChannelId' AS feature, most_common_ChannelId::VARCHAR AS x FROM f
), c AS (
  SELECT feature, x, count(*) AS n FROM v WHERE x IS NOT NULL GROUP BY 1, 2
), m AS (
  SELECT feature, arg_min(x, (-n, x)) AS fill FROM c GROUP BY 1
)
SELECT CustomerId, feature, coalesce(x, fill) AS value FROM v JOIN m USING (feature)
