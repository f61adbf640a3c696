-- Summary of every transaction column: numeric moments and quartiles or top value (DuckDB).
WITH num AS (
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
)
SELECT column_name, count(*)::BIGINT AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       max(value) AS max
FROM v GROUP BY 1
), cv AS (
  SELECT 'TransactionId' AS column_name, TransactionId AS value FROM transaction_log WHERE TransactionId IS NOT NULL
  UNION ALL
  SELECT 'BatchId' AS column_name, BatchId AS value FROM transaction_log WHERE BatchId IS NOT NULL
  UNION ALL
  SELECT 'AccountId' AS column_name, AccountId AS value FROM transaction_log WHERE AccountId IS NOT NULL
  UNION ALL
  SELECT 'SubscriptionId' AS column_name, SubscriptionId AS value FROM transaction_log WHERE SubscriptionId IS NOT NULL
  UNION ALL
  SELECT 'CustomerId' AS column_name, CustomerId AS value FROM transaction_log WHERE CustomerId IS NOT NULL
  UNION ALL
  SELECT 'CurrencyCode' AS column_name, CurrencyCode AS value FROM transaction_log WHERE CurrencyCode IS NOT NULL
  UNION ALL
  SELECT 'ProviderId' AS column_name, ProviderId AS value FROM transaction_log WHERE ProviderId IS NOT NULL
  UNION ALL
  SELECT 'ProductId' AS column_name, ProductId AS value FROM transaction_log WHERE ProductId IS NOT NULL
  UNION ALL
  SELECT 'ProductCategory' AS column_name, ProductCategory AS value FROM transaction_log WHERE ProductCategory IS NOT NULL
  UNION ALL
  SELECT 'ChannelId' AS column_name, ChannelId AS value FROM transaction_log WHERE ChannelId IS NOT NULL
  UNION ALL
  SELECT 'TransactionStartTime' AS column_name, TransactionStartTime AS value FROM transaction_log WHERE TransactionStartTime IS NOT NULL
), cc AS (
  SELECT column_name, value, count(*) AS n FROM cv GROUP BY 1, 2
), cat AS (
  SELECT column_name, sum(n) AS count, count(*) AS uniq, arg_min(value, (-n, value)) AS top, max(n) AS freq
  FROM cc GROUP BY 1
), catnames AS (
  SELECT unnest(['TransactionId', 'BatchId', 'AccountId', 'SubscriptionId', 'CustomerId', 'CurrencyCode', 'ProviderId', 'ProductId', 'ProductCategory', 'ChannelId', 'TransactionStartTime']) AS column_name
)
SELECT column_name, 'numeric' AS kind, count, NULL::BIGINT AS unique, NULL::VARCHAR AS top, NULL::BIGINT AS freq,
       mean, std, min, q25, q50, q75, max
FROM num
UNION ALL
SELECT n.column_name, 'categorical', coalesce(count, 0)::BIGINT, uniq::BIGINT, top, freq::BIGINT,
       NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE
FROM catnames n LEFT JOIN cat USING (column_name)
