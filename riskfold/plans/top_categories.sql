-- Fifteen most frequent values of each non-id text column (DuckDB).
WITH v AS (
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
), c AS (
  SELECT column_name, value, count(*) AS n FROM v GROUP BY 1, 2
), r AS (
  SELECT column_name, value, n, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC) AS rank FROM c
)
SELECT column_name, rank::INT AS rank, value, n::BIGINT AS count FROM r WHERE rank <= 15
