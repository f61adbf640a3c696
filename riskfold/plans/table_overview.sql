-- Type and non-missing count of each transaction column, with the table shape (DuckDB).
WITH c AS (
  SELECT 1 AS position, 'TransactionId' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE TransactionId IS NOT NULL) AS non_null FROM transaction_log
  UNION ALL
  SELECT 2 AS position, 'BatchId' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE BatchId IS NOT NULL) AS non_null FROM transaction_log
  UNION ALL
  SELECT 3 AS position, 'AccountId' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE AccountId IS NOT NULL) AS non_null FROM transaction_log
  UNION ALL
  SELECT 4 AS position, 'SubscriptionId' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE SubscriptionId IS NOT NULL) AS non_null FROM transaction_log
  UNION ALL
  SELECT 5 AS position, 'CustomerId' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE CustomerId IS NOT NULL) AS non_null FROM transaction_log
  UNION ALL
  SELECT 6 AS position, 'CurrencyCode' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE CurrencyCode IS NOT NULL) AS non_null FROM transaction_log
  UNION ALL
  SELECT 7 AS position, 'CountryCode' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE CountryCode IS NOT NULL) AS non_null FROM transaction_log
  UNION ALL
  SELECT 8 AS position, 'ProviderId' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE ProviderId IS NOT NULL) AS non_null FROM transaction_log
  UNION ALL
  SELECT 9 AS position, 'ProductId' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE ProductId IS NOT NULL) AS non_null FROM transaction_log
  UNION ALL
  SELECT 10 AS position, 'ProductCategory' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE ProductCategory IS NOT NULL) AS non_null FROM transaction_log
  UNION ALL
  SELECT 11 AS position, 'ChannelId' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE ChannelId IS NOT NULL) AS non_null FROM transaction_log
  UNION ALL
  SELECT 12 AS position, 'Amount' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE Amount IS NOT NULL AND NOT isnan(Amount)) AS non_null FROM transaction_log
  UNION ALL
  SELECT 13 AS position, 'Value' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE Value IS NOT NULL) AS non_null FROM transaction_log
  UNION ALL
  SELECT 14 AS position, 'TransactionStartTime' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE TransactionStartTime IS NOT NULL) AS non_null FROM transaction_log
  UNION ALL
  SELECT 15 AS position, 'PricingStrategy' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE PricingStrategy IS NOT NULL) AS non_null FROM transaction_log
  UNION ALL
  SELECT 16 AS position, 'FraudResult' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE FraudResult IS NOT NULL) AS non_null FROM transaction_log
)
SELECT position::INT AS position, column_name, data_type, non_null::BIGINT AS non_null,
       (SELECT count(*) FROM transaction_log)::BIGINT AS row_count, 16::INT AS column_count
FROM c
