-- Id and required columns of every transaction, untouched (DuckDB).
SELECT TransactionId, CustomerId, Amount, Value, TransactionStartTime FROM transaction_log
