-- Category buckets of the most common channel; missing values in 'Missing' (DuckDB).
SELECT CustomerId, most_common_ChannelId, coalesce(most_common_ChannelId, 'Missing') AS bucket
FROM ({customer_modes})
