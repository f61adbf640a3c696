-- Recency / frequency / monetary per customer against the latest time plus one day (DuckDB).
WITH t AS (
  SELECT s.*,
  CASE WHEN regexp_full_match(s, '(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2})(?:\.(\d+))?(Z|[+-]\d{2}:\d{2})?)?')
  THEN try_strptime(
    regexp_extract(s, '^(\d{4}-\d{2}-\d{2})', 1) || 'T'
    || coalesce(nullif(regexp_extract(s, '^\d{4}-\d{2}-\d{2}[T ](\d{2}:\d{2}:\d{2})', 1), ''), '00:00:00')
    || '.' || rpad(left(regexp_extract(s, ':\d{2}\.(\d+)', 1), 6), 6, '0')
    || coalesce(nullif(replace(regexp_extract(s, '[\d](Z|[+-]\d{2}:\d{2})$', 1), 'Z', '+00:00'), ''), '+00:00'),
    '%Y-%m-%dT%H:%M:%S.%f%z')
  END AS event_time
  FROM (SELECT *, TransactionStartTime AS s FROM transaction_log) s
), snap AS (
  SELECT max(event_time) + INTERVAL 24 HOURS AS snapshot FROM t
)
SELECT CustomerId,
       floor((epoch_us(snapshot) - epoch_us(max(event_time))) / 86400000000)::BIGINT AS recency,
       count(TransactionId)::BIGINT AS frequency,
       coalesce(sum(Value), 0)::BIGINT AS monetary
FROM t, snap
WHERE CustomerId IS NOT NULL
GROUP BY CustomerId, snapshot
