-- Pearson correlation of every ordered pair of numeric columns (DuckDB).
SELECT col_a, col_b, n_pairs::BIGINT AS n_pairs, correlation::DOUBLE AS correlation FROM (
  SELECT 'CountryCode' AS col_a, 'CountryCode' AS col_b,
         count(*) FILTER (WHERE ok) AS n_pairs,
         CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND var_pop(x) FILTER (WHERE ok) > 0 AND var_pop(y) FILTER (WHERE ok) > 0
              THEN 1.0 END AS correlation
  FROM (SELECT CountryCode::DOUBLE AS x, CountryCode::DOUBLE AS y,
               (CountryCode IS NOT NULL AND NOT isnan(CountryCode::DOUBLE) AND CountryCode IS NOT NULL AND NOT isnan(CountryCode::DOUBLE)) AS ok
        FROM transaction_log)
  UNION ALL
  SELECT 'CountryCode' AS col_a, 'Amount' AS col_b,
         count(*) FILTER (WHERE ok) AS n_pairs,
         CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND var_pop(x) FILTER (WHERE ok) > 0 AND var_pop(y) FILTER (WHERE ok) > 0
              THEN corr(x, y) FILTER (WHERE ok) END AS correlation
  FROM (SELECT CountryCode::DOUBLE AS x, Amount::DOUBLE AS y,
               (CountryCode IS NOT NULL AND NOT isnan(CountryCode::DOUBLE) AND Amount IS NOT NULL AND NOT isnan(Amount::DOUBLE)) AS ok
        FROM transaction_log)
  UNION ALL
  SELECT 'CountryCode' AS col_a, 'Value' AS col_b,
         count(*) FILTER (WHERE ok) AS n_pairs,
         CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND var_pop(x) FILTER (WHERE ok) > 0 AND var_pop(y) FILTER (WHERE ok) > 0
              THEN corr(x, y) FILTER (WHERE ok) END AS correlation
  FROM (SELECT CountryCode::DOUBLE AS x, Value::DOUBLE AS y,
               (CountryCode IS NOT NULL AND NOT isnan(CountryCode::DOUBLE) AND Value IS NOT NULL AND NOT isnan(Value::DOUBLE)) AS ok
        FROM transaction_log)
  UNION ALL
  SELECT 'CountryCode' AS col_a, 'PricingStrategy' AS col_b,
         count(*) FILTER (WHERE ok) AS n_pairs,
         CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND var_pop(x) FILTER (WHERE ok) > 0 AND var_pop(y) FILTER (WHERE ok) > 0
              THEN corr(x, y) FILTER (WHERE ok) END AS correlation
  FROM (SELECT CountryCode::DOUBLE AS x, PricingStrategy::DOUBLE AS y,
               (CountryCode IS NOT NULL AND NOT isnan(CountryCode::DOUBLE) AND PricingStrategy IS NOT NULL AND NOT isnan(PricingStrategy::DOUBLE)) AS ok
        FROM transaction_log)
  UNION ALL
  SELECT 'CountryCode' AS col_a, 'FraudResult' AS col_b,
         count(*) FILTER (WHERE ok) AS n_pairs,
         CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND var_pop(x) FILTER (WHERE ok) > 0 AND var_pop(y) FILTER (WHERE ok) > 0
              THEN corr(x, y) FILTER (WHERE ok) END AS correlation
  FROM (SELECT CountryCode::DOUBLE AS x, FraudResult::DOUBLE AS y,
               (CountryCode IS NOT NULL AND NOT isnan(CountryCode::DOUBLE) AND FraudResult IS NOT NULL AND NOT isnan(FraudResult::DOUBLE)) AS ok
        FROM transaction_log)
  UNION ALL
  SELECT 'Amount' AS col_a, 'CountryCode' AS col_b,
         count(*) FILTER (WHERE ok) AS n_pairs,
         CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND var_pop(x) FILTER (WHERE ok) > 0 AND var_pop(y) FILTER (WHERE ok) > 0
              THEN corr(x, y) FILTER (WHERE ok) END AS correlation
  FROM (SELECT Amount::DOUBLE AS x, CountryCode::DOUBLE AS y,
               (Amount IS NOT NULL AND NOT isnan(Amount::DOUBLE) AND CountryCode IS NOT NULL AND NOT isnan(CountryCode::DOUBLE)) AS ok
        FROM transaction_log)
  UNION ALL
  SELECT 'Amount' AS col_a, 'Amount' AS col_b,
         count(*) FILTER (WHERE ok) AS n_pairs,
         CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND var_pop(x) FILTER (WHERE ok) > 0 AND var_pop(y) FILTER (WHERE ok) > 0
              THEN 1.0 END AS correlation
  FROM (SELECT Amount::DOUBLE AS x, Amount::DOUBLE AS y,
               (Amount IS NOT NULL AND NOT isnan(Amount::DOUBLE) AND Amount IS NOT NULL AND NOT isnan(Amount::DOUBLE)) AS ok
        FROM transaction_log)
  UNION ALL
  SELECT 'Amount' AS col_a, 'Value' AS col_b,
         count(*) FILTER (WHERE ok) AS n_pairs,
         CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND var_pop(x) FILTER (WHERE ok) > 0 AND var_pop(y) FILTER (WHERE ok) > 0
              THEN corr(x, y) FILTER (WHERE ok) END AS correlation
  FROM (SELECT Amount::DOUBLE AS x, Value::DOUBLE AS y,
               (Amount IS NOT NULL AND NOT isnan(Amount::DOUBLE) AND Value IS NOT NULL AND NOT isnan(Value::DOUBLE)) AS ok
        FROM transaction_log)
  UNION ALL
  SELECT 'Amount' AS col_a, 'PricingStrategy' AS col_b,
         count(*) FILTER (WHERE ok) AS n_pairs,
         CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND var_pop(x) FILTER (WHERE ok) > 0 AND var_pop(y) FILTER (WHERE ok) > 0
              THEN corr(x, y) FILTER (WHERE ok) END AS correlation
  FROM (SELECT Amount::DOUBLE AS x, PricingStrategy::DOUBLE AS y,
               (Amount IS NOT NULL AND NOT isnan(Amount::DOUBLE) AND PricingStrategy IS NOT NULL AND NOT isnan(PricingStrategy::DOUBLE)) AS ok
        FROM transaction_log)
  UNION ALL
  SELECT 'Amount' AS col_a, 'FraudResult' AS col_b,
         count(*) FILTER (WHERE ok) AS n_pairs,
         CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND var_pop(x) FILTER (WHERE ok) > 0 AND var_pop(y) FILTER (WHERE ok) > 0
              THEN corr(x, y) FILTER (WHERE ok) END AS correlation
  FROM (SELECT Amount::DOUBLE AS x, FraudResult::DOUBLE AS y,
               (Amount IS NOT NULL AND NOT isnan(Amount::DOUBLE) AND FraudResult IS NOT NULL AND NOT isnan(FraudResult::DOUBLE)) AS ok
        FROM transaction_log)
  UNION ALL
  SELECT 'Value' AS col_a, 'CountryCode' AS col_b,
         count(*) FILTER (WHERE ok) AS n_pairs,
         CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND var_pop(x) FILTER (WHERE ok) > 0 AND var_pop(y) FILTER (WHERE ok) > 0
              THEN corr(x, y) FILTER (WHERE ok) END AS correlation
  FROM (SELECT Value::DOUBLE AS x, CountryCode::DOUBLE AS y,
               (Value IS NOT NULL AND NOT isnan(Value::DOUBLE) AND CountryCode IS NOT NULL AND NOT isnan(CountryCode::DOUBLE)) AS ok
        FROM transaction_log)
  UNION ALL
  SELECT 'Value' AS col_a, 'Amount' AS col_b,
         count(*) FILTER (WHERE ok) AS n_pairs,
         CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND var_pop(x) FILTER (WHERE ok) > 0 AND var_pop(y) FILTER (WHERE ok) > 0
              THEN corr(x, y) FILTER (WHERE ok) END AS correlation
  FROM (SELECT Value::DOUBLE AS x, Amount::DOUBLE AS y,
               (Value IS NOT NULL AND NOT isnan(Value::DOUBLE) AND Amount IS NOT NULL AND NOT isnan(Amount::DOUBLE)) AS ok
        FROM transaction_log)
  UNION ALL
  SELECT 'Value' AS col_a, 'Value' AS col_b,
         count(*) FILTER (WHERE ok) AS n_pairs,
         CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND var_pop(x) FILTER (WHERE ok) > 0 AND var_pop(y) FILTER (WHERE ok) > 0
              THEN 1.0 END AS correlation
  FROM (SELECT Value::DOUBLE AS x, Value::DOUBLE AS y,
               (Value IS NOT NULL AND NOT isnan(Value::DOUBLE) AND Value IS NOT NULL AND NOT isnan(Value::DOUBLE)) AS ok
        FROM transaction_log)
  UNION ALL
  SELECT 'Value' AS col_a, 'PricingStrategy' AS col_b,
         count(*) FILTER (WHERE ok) AS n_pairs,
         CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND var_pop(x) FILTER (WHERE ok) > 0 AND var_pop(y) FILTER (WHERE ok) > 0
              THEN corr(x, y) FILTER (WHERE ok) END AS correlation
  FROM (SELECT Value::DOUBLE AS x, PricingStrategy::DOUBLE AS y,
               (Value IS NOT NULL AND NOT isnan(Value::DOUBLE) AND PricingStrategy IS NOT NULL AND NOT isnan(PricingStrategy::DOUBLE)) AS ok
        FROM transaction_log)
  UNION ALL
  SELECT 'Value' AS col_a, 'FraudResult' AS col_b,
         count(*) FILTER (WHERE ok) AS n_pairs,
         CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND var_pop(x) FILTER (WHERE ok) > 0 AND var_pop(y) FILTER (WHERE ok) > 0
              THEN corr(x, y) FILTER (WHERE ok) END AS correlation
  FROM (SELECT Value::DOUBLE AS x, FraudResult::DOUBLE AS y,
               (Value IS NOT NULL AND NOT isnan(Value::DOUBLE) AND FraudResult IS NOT NULL AND NOT isnan(FraudResult::DOUBLE)) AS ok
        FROM transaction_log)
  UNION ALL
  SELECT 'PricingStrategy' AS col_a, 'CountryCode' AS col_b,
         count(*) FILTER (WHERE ok) AS n_pairs,
         CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND var_pop(x) FILTER (WHERE ok) > 0 AND var_pop(y) FILTER (WHERE ok) > 0
              THEN corr(x, y) FILTER (WHERE ok) END AS correlation
  FROM (SELECT PricingStrategy::DOUBLE AS x, CountryCode::DOUBLE AS y,
               (PricingStrategy IS NOT NULL AND NOT isnan(PricingStrategy::DOUBLE) AND CountryCode IS NOT NULL AND NOT isnan(CountryCode::DOUBLE)) AS ok
        FROM transaction_log)
  UNION ALL
  SELECT 'PricingStrategy' AS col_a, 'Amount' AS col_b,
         count(*) FILTER (WHERE ok) AS n_pairs,
         CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND var_pop(x) FILTER (WHERE ok) > 0 AND var_pop(y) FILTER (WHERE ok) > 0
              THEN corr(x, y) FILTER (WHERE ok) END AS correlation
  FROM (SELECT PricingStrategy::DOUBLE AS x, Amount::DOUBLE AS y,
               (PricingStrategy IS NOT NULL AND NOT isnan(PricingStrategy::DOUBLE) AND Amount IS NOT NULL AND NOT isnan(Amount::DOUBLE)) AS ok
        FROM transaction_log)
  UNION ALL
  SELECT 'PricingStrategy' AS col_a, 'Value' AS col_b,
         count(*) FILTER (WHERE ok) AS n_pairs,
         CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND var_pop(x) FILTER (WHERE ok) > 0 AND var_pop(y) FILTER (WHERE ok) > 0
              THEN corr(x, y) FILTER (WHERE ok) END AS correlation
  FROM (SELECT PricingStrategy::DOUBLE AS x, Value::DOUBLE AS y,
               (PricingStrategy IS NOT NULL AND NOT isnan(PricingStrategy::DOUBLE) AND Value IS NOT NULL AND NOT isnan(Value::DOUBLE)) AS ok
        FROM transaction_log)
  UNION ALL
  SELECT 'PricingStrategy' AS col_a, 'PricingStrategy' AS col_b,
         count(*) FILTER (WHERE ok) AS n_pairs,
         CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND var_pop(x) FILTER (WHERE ok) > 0 AND var_pop(y) FILTER (WHERE ok) > 0
              THEN 1.0 END AS correlation
  FROM (SELECT PricingStrategy::DOUBLE AS x, PricingStrategy::DOUBLE AS y,
               (PricingStrategy IS NOT NULL AND NOT isnan(PricingStrategy::DOUBLE) AND PricingStrategy IS NOT NULL AND NOT isnan(PricingStrategy::DOUBLE)) AS ok
        FROM transaction_log)
  UNION ALL
  SELECT 'PricingStrategy' AS col_a, 'FraudResult' AS col_b,
         count(*) FILTER (WHERE ok) AS n_pairs,
         CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND var_pop(x) FILTER (WHERE ok) > 0 AND var_pop(y) FILTER (WHERE ok) > 0
              THEN corr(x, y) FILTER (WHERE ok) END AS correlation
  FROM (SELECT PricingStrategy::DOUBLE AS x, FraudResult::DOUBLE AS y,
               (PricingStrategy IS NOT NULL AND NOT isnan(PricingStrategy::DOUBLE) AND FraudResult IS NOT NULL AND NOT isnan(FraudResult::DOUBLE)) AS ok
        FROM transaction_log)
  UNION ALL
  SELECT 'FraudResult' AS col_a, 'CountryCode' AS col_b,
         count(*) FILTER (WHERE ok) AS n_pairs,
         CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND var_pop(x) FILTER (WHERE ok) > 0 AND var_pop(y) FILTER (WHERE ok) > 0
              THEN corr(x, y) FILTER (WHERE ok) END AS correlation
  FROM (SELECT FraudResult::DOUBLE AS x, CountryCode::DOUBLE AS y,
               (FraudResult IS NOT NULL AND NOT isnan(FraudResult::DOUBLE) AND CountryCode IS NOT NULL AND NOT isnan(CountryCode::DOUBLE)) AS ok
        FROM transaction_log)
  UNION ALL
  SELECT 'FraudResult' AS col_a, 'Amount' AS col_b,
         count(*) FILTER (WHERE ok) AS n_pairs,
         CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND var_pop(x) FILTER (WHERE ok) > 0 AND var_pop(y) FILTER (WHERE ok) > 0
              THEN corr(x, y) FILTER (WHERE ok) END AS correlation
  FROM (SELECT FraudResult::DOUBLE AS x, Amount::DOUBLE AS y,
               (FraudResult IS NOT NULL AND NOT isnan(FraudResult::DOUBLE) AND Amount IS NOT NULL AND NOT isnan(Amount::DOUBLE)) AS ok
        FROM transaction_log)
  UNION ALL
  SELECT 'FraudResult' AS col_a, 'Value' AS col_b,
         count(*) FILTER (WHERE ok) AS n_pairs,
         CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND var_pop(x) FILTER (WHERE ok) > 0 AND var_pop(y) FILTER (WHERE ok) > 0
              THEN corr(x, y) FILTER (WHERE ok) END AS correlation
  FROM (SELECT FraudResult::DOUBLE AS x, Value::DOUBLE AS y,
               (FraudResult IS NOT NULL AND NOT isnan(FraudResult::DOUBLE) AND Value IS NOT NULL AND NOT isnan(Value::DOUBLE)) AS ok
        FROM transaction_log)
  UNION ALL
  SELECT 'FraudResult' AS col_a, 'PricingStrategy' AS col_b,
         count(*) FILTER (WHERE ok) AS n_pairs,
         CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND var_pop(x) FILTER (WHERE ok) > 0 AND var_pop(y) FILTER (WHERE ok) > 0
              THEN corr(x, y) FILTER (WHERE ok) END AS correlation
  FROM (SELECT FraudResult::DOUBLE AS x, PricingStrategy::DOUBLE AS y,
               (FraudResult IS NOT NULL AND NOT isnan(FraudResult::DOUBLE) AND PricingStrategy IS NOT NULL AND NOT isnan(PricingStrategy::DOUBLE)) AS ok
        FROM transaction_log)
  UNION ALL
  SELECT 'FraudResult' AS col_a, 'FraudResult' AS col_b,
         count(*) FILTER (WHERE ok) AS n_pairs,
         CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND var_pop(x) FILTER (WHERE ok) > 0 AND var_pop(y) FILTER (WHERE ok) > 0
              THEN 1.0 END AS correlation
  FROM (SELECT FraudResult::DOUBLE AS x, FraudResult::DOUBLE AS y,
               (FraudResult IS NOT NULL AND NOT isnan(FraudResult::DOUBLE) AND FraudResult IS NOT NULL AND NOT isnan(FraudResult::DOUBLE)) AS ok
        FROM transaction_log)
)
