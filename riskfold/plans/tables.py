"""Reading the workload's input tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskfold.session import use_utc
from riskfold.sources.transactions import read_transactions


def transaction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction table, read with its declared schema, in a UTC session."""
    use_utc(spark)
    return read_transactions(spark, f"{data_dir.rstrip('/')}/transaction_log.parquet")


def upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/upload_lines.parquet")


def scoring_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/scoring_requests.parquet")
