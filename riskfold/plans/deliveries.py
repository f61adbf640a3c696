"""Clean transactions from records that were delivered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.operators.cleaning import changed_values, clean_values, recover_customers
from riskfold.plans.tables import transaction_log
from riskfold.session import output_path


def latest_records(tx: DataFrame) -> DataFrame:
    """One whole record per TransactionId, the one with the latest BatchId.

    Records that share that batch too are compared column by column, and the
    greatest stays (NULL below every value, NaN above every number), so the
    order of arrival doesn't matter.
    """
    others = [c for c in tx.columns if c not in ("TransactionId", "BatchId")]
    latest = tx.groupBy("TransactionId").agg(F.max(F.struct("BatchId", *others)).alias("record"))
    return latest.select("TransactionId", "record.*").select(*tx.columns)


def run_deduplicated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction log with one record per transaction."""
    return latest_records(transaction_log(spark, data_dir))


def write_clean_transactions(tx: DataFrame, folder: str) -> DataFrame:
    """Deduplicated and cleaned ``tx``, written to ``folder`` and read from there.

    ``transactions`` has the rows and columns that any job on the log can take,
    and ``changes`` lists every value that cleaning changed.  ``unified`` holds
    the rows before lost customers were recovered, so that the log is read once.
    """
    spark = tx.sparkSession
    clean = clean_values()
    latest = latest_records(tx)
    unified = latest.select(*[clean.get(c, F.col(c)).alias(c) for c in tx.columns], F.struct(*clean).alias("before"))
    unified.write.parquet(f"{folder}/unified")
    cleaned = recover_customers(spark.read.schema(unified.schema).parquet(f"{folder}/unified"))
    cleaned.select(tx.columns).write.parquet(f"{folder}/transactions")
    changed_values(cleaned, "before").write.parquet(f"{folder}/changes")
    return spark.read.schema(tx.schema).parquet(f"{folder}/transactions")


def run_clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per transaction, with one spelling per value and lost customers recovered.

    Customer jobs that run on the result lose no rows and split no customer.
    """
    return write_clean_transactions(transaction_log(spark, data_dir), output_path(spark, "clean_transactions"))
