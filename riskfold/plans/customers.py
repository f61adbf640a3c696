"""Customer feature jobs over the transaction table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskfold.functions.columns import column_type_split
from riskfold.operators import customers as cust
from riskfold.plans.tables import transaction_log
from riskfold.sources.transactions import (
    datetime_features,
    validated_transactions,
    with_event_time,
)

# Snapshot of the fixed-snapshot RFM job.
FIXED_SNAPSHOT = "2024-04-01T00:00:00"


def run_validated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail on missing required columns, else pass id and required columns on."""
    return validated_transactions(transaction_log(spark, data_dir))


def run_column_type_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric / categorical / other role of each transaction column."""
    return column_type_split(transaction_log(spark, data_dir))


def run_parse_transaction_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw time text next to its parsed UTC instant."""
    tx = with_event_time(transaction_log(spark, data_dir))
    return tx.select("TransactionId", "CustomerId", "TransactionStartTime", "event_time")


def run_datetime_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC hour, day, month and year of every transaction."""
    tx = datetime_features(transaction_log(spark, data_dir))
    return tx.select(
        "TransactionId",
        "CustomerId",
        "event_time",
        "transaction_hour",
        "transaction_day",
        "transaction_month",
        "transaction_year",
    )


def run_customer_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.customer_aggregates(transaction_log(spark, data_dir))


def run_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.rfm(transaction_log(spark, data_dir))


def run_rfm_at_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.rfm(transaction_log(spark, data_dir), snapshot=FIXED_SNAPSHOT)


def run_customer_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.customer_modes(transaction_log(spark, data_dir))


def run_rfm_zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.rfm_zero_fill(cust.rfm(transaction_log(spark, data_dir)))


def run_join_customer_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregates with the mode columns attached.

    The left join of two one-row-per-customer tables is fused into a single
    aggregation, so the transactions are scanned and shuffled once.
    """
    return cust.customer_table(transaction_log(spark, data_dir), rfm=False)


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlabelled modeling features of every customer (one aggregation)."""
    return cust.customer_features(transaction_log(spark, data_dir))
