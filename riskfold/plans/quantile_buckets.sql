-- Equal-frequency buckets of total_amount: exact quantile edges, right-closed (DuckDB).
WITH a AS ({customer_aggregates}),
e AS (
  SELECT list_sort(list_distinct([
           quantile_cont(total_amount, 0.0), quantile_cont(total_amount, 0.2), quantile_cont(total_amount, 0.4),
           quantile_cont(total_amount, 0.6000000000000001), quantile_cont(total_amount, 0.8), quantile_cont(total_amount, 1.0)])) AS edges
  FROM a
), b AS (
  SELECT a.CustomerId, a.total_amount,
         CASE WHEN a.total_amount IS NULL THEN NULL
              ELSE len(list_filter(edges[2:len(edges) - 1], lambda x: x < a.total_amount)) END AS bucket,
         edges
  FROM a, e
)
SELECT CustomerId, total_amount, bucket::INT AS bucket, edges[bucket + 1] AS lower, edges[bucket + 2] AS upper
FROM b
