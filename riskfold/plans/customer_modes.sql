-- Most common value of each category column per customer (DuckDB); ties to the smallest.
WITH c AS (SELECT DISTINCT CustomerId FROM transaction_log WHERE CustomerId IS NOT NULL),
  m_CurrencyCode AS (
    SELECT CustomerId, CurrencyCode AS v FROM (
      SELECT CustomerId, CurrencyCode, row_number() OVER (PARTITION BY CustomerId ORDER BY count(*) DESC, CurrencyCode ASC) AS r
      FROM transaction_log WHERE CustomerId IS NOT NULL AND CurrencyCode IS NOT NULL
      GROUP BY CustomerId, CurrencyCode) WHERE r = 1),
  m_CountryCode AS (
    SELECT CustomerId, CountryCode AS v FROM (
      SELECT CustomerId, CountryCode, row_number() OVER (PARTITION BY CustomerId ORDER BY count(*) DESC, CountryCode ASC) AS r
      FROM transaction_log WHERE CustomerId IS NOT NULL AND CountryCode IS NOT NULL
      GROUP BY CustomerId, CountryCode) WHERE r = 1),
  m_ProviderId AS (
    SELECT CustomerId, ProviderId AS v FROM (
      SELECT CustomerId, ProviderId, row_number() OVER (PARTITION BY CustomerId ORDER BY count(*) DESC, ProviderId ASC) AS r
      FROM transaction_log WHERE CustomerId IS NOT NULL AND ProviderId IS NOT NULL
      GROUP BY CustomerId, ProviderId) WHERE r = 1),
  m_ProductId AS (
    SELECT CustomerId, ProductId AS v FROM (
      SELECT CustomerId, ProductId, row_number() OVER (PARTITION BY CustomerId ORDER BY count(*) DESC, ProductId ASC) AS r
      FROM transaction_log WHERE CustomerId IS NOT NULL AND ProductId IS NOT NULL
      GROUP BY CustomerId, ProductId) WHERE r = 1),
  m_ProductCategory AS (
    SELECT CustomerId, ProductCategory AS v FROM (
      SELECT CustomerId, ProductCategory, row_number() OVER (PARTITION BY CustomerId ORDER BY count(*) DESC, ProductCategory ASC) AS r
      FROM transaction_log WHERE CustomerId IS NOT NULL AND ProductCategory IS NOT NULL
      GROUP BY CustomerId, ProductCategory) WHERE r = 1),
  m_ChannelId AS (
    SELECT CustomerId, ChannelId AS v FROM (
      SELECT CustomerId, ChannelId, row_number() OVER (PARTITION BY CustomerId ORDER BY count(*) DESC, ChannelId ASC) AS r
      FROM transaction_log WHERE CustomerId IS NOT NULL AND ChannelId IS NOT NULL
      GROUP BY CustomerId, ChannelId) WHERE r = 1),
  m_PricingStrategy AS (
    SELECT CustomerId, PricingStrategy AS v FROM (
      SELECT CustomerId, PricingStrategy, row_number() OVER (PARTITION BY CustomerId ORDER BY count(*) DESC, PricingStrategy ASC) AS r
      FROM transaction_log WHERE CustomerId IS NOT NULL AND PricingStrategy IS NOT NULL
      GROUP BY CustomerId, PricingStrategy) WHERE r = 1)
SELECT c.CustomerId,
       m_CurrencyCode.v AS most_common_CurrencyCode,
       m_CountryCode.v AS most_common_CountryCode,
       m_ProviderId.v AS most_common_ProviderId,
       m_ProductId.v AS most_common_ProductId,
       m_ProductCategory.v AS most_common_ProductCategory,
       m_ChannelId.v AS most_common_ChannelId,
       m_PricingStrategy.v AS most_common_PricingStrategy
FROM c
LEFT JOIN m_CurrencyCode ON m_CurrencyCode.CustomerId = c.CustomerId
LEFT JOIN m_CountryCode ON m_CountryCode.CustomerId = c.CustomerId
LEFT JOIN m_ProviderId ON m_ProviderId.CustomerId = c.CustomerId
LEFT JOIN m_ProductId ON m_ProductId.CustomerId = c.CustomerId
LEFT JOIN m_ProductCategory ON m_ProductCategory.CustomerId = c.CustomerId
LEFT JOIN m_ChannelId ON m_ChannelId.CustomerId = c.CustomerId
LEFT JOIN m_PricingStrategy ON m_PricingStrategy.CustomerId = c.CustomerId
