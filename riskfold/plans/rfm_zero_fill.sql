-- Clustering input: RFM with missing values as zero (DuckDB).
SELECT CustomerId,
       coalesce(recency, 0)::DOUBLE AS recency,
       coalesce(frequency, 0)::DOUBLE AS frequency,
       coalesce(monetary, 0)::DOUBLE AS monetary
FROM ({rfm})
