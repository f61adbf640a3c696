-- One cleaned record per transaction (DuckDB).
WITH latest AS (
  SELECT * FROM transaction_log
  QUALIFY row_number() OVER (PARTITION BY TransactionId ORDER BY
    BatchId DESC NULLS LAST, AccountId DESC NULLS LAST, SubscriptionId DESC NULLS LAST, CustomerId DESC NULLS LAST,
    CurrencyCode DESC NULLS LAST, CountryCode DESC NULLS LAST, ProviderId DESC NULLS LAST, ProductId DESC NULLS LAST,
    ProductCategory DESC NULLS LAST, ChannelId DESC NULLS LAST, Amount DESC NULLS LAST, Value DESC NULLS LAST,
    TransactionStartTime DESC NULLS LAST, PricingStrategy DESC NULLS LAST, FraudResult DESC NULLS LAST) = 1),
unified AS (
  SELECT * REPLACE (
    nullif(upper(trim(CustomerId, ' ')), '') AS CustomerId,
    nullif(upper(trim(CurrencyCode, ' ')), '') AS CurrencyCode,
    nullif(lower(trim(ProductCategory, ' ')), '') AS ProductCategory,
    CASE WHEN NOT isnan(Amount) THEN Amount END AS Amount)
  FROM latest),
owners AS (
  SELECT AccountId, min(CustomerId) AS owner FROM unified
  GROUP BY AccountId HAVING count(DISTINCT CustomerId) = 1)
SELECT u.* REPLACE (coalesce(u.CustomerId, o.owner) AS CustomerId)
FROM unified u LEFT JOIN owners o USING (AccountId)
