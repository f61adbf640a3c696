-- UTC hour, day, month and year of each transaction (DuckDB).
WITH t AS (
  SELECT TransactionId, CustomerId, s,
  CASE WHEN regexp_full_match(s, '(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2})(?:\.(\d+))?(Z|[+-]\d{2}:\d{2})?)?')
  THEN try_strptime(
    regexp_extract(s, '^(\d{4}-\d{2}-\d{2})', 1) || 'T'
    || coalesce(nullif(regexp_extract(s, '^\d{4}-\d{2}-\d{2}[T ](\d{2}:\d{2}:\d{2})', 1), ''), '00:00:00')
    || '.' || rpad(left(regexp_extract(s, ':\d{2}\.(\d+)', 1), 6), 6, '0')
    || coalesce(nullif(replace(regexp_extract(s, '[\d](Z|[+-]\d{2}:\d{2})$', 1), 'Z', '+00:00'), ''), '+00:00'),
    '%Y-%m-%dT%H:%M:%S.%f%z')
  END AS event_time
  FROM (SELECT *, TransactionStartTime AS s FROM transaction_log)
)
SELECT TransactionId, CustomerId, event_time,
       hour(event_time AT TIME ZONE 'UTC')::INT AS transaction_hour,
       day(event_time AT TIME ZONE 'UTC')::INT AS transaction_day,
       month(event_time AT TIME ZONE 'UTC')::INT AS transaction_month,
       year(event_time AT TIME ZONE 'UTC')::INT AS transaction_year
FROM t
