-- Per-customer amount and value aggregates (DuckDB); NaN amounts are missing.
WITH t AS (
  SELECT CustomerId, TransactionId, Value,
         CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS Amount
  FROM transaction_log
  WHERE CustomerId IS NOT NULL
)
SELECT CustomerId,
       coalesce(sum(Amount), 0)::DOUBLE AS total_amount,
       avg(Amount) AS avg_amount,
       count(TransactionId)::BIGINT AS transaction_count,
       coalesce(stddev_samp(Amount), 0)::DOUBLE AS std_amount,
       coalesce(sum(Value), 0)::BIGINT AS total_value,
       avg(Value) AS avg_value
FROM t
GROUP BY CustomerId
