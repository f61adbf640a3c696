"""Jobs: each reads a folder of tables, runs operators and returns a DataFrame.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds
``transaction_log.parquet``, ``upload_lines.parquet`` and
``scoring_requests.parquet``.  Jobs that write results put them in a fresh
folder under the session's shared ``spark.checkpoint.dir``.
"""
