"""Stored customer aggregates that grow by deliveries, and their history.

Each delivery adds one row for each customer that it touches, with counts and
sums that merge.  The aggregates as of any delivery are these rows added up, so
a delivery never rewrites other customers and no earlier state is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.operators.customers import AGGREGATE_COLUMNS
from riskfold.plans.tables import transaction_log
from riskfold.session import output_path
from riskfold.sources.delivery_store import DeliveryStore, in_delivery_order, moments, running_moments
from riskfold.sources.transactions import clean_amount, count_source, validate_columns


def delivery_statistics(tx: DataFrame) -> DataFrame:
    """Mergeable statistics of every customer in each delivery."""
    validate_columns(tx, {"BatchId", "CustomerId", "Amount", "Value"})
    amount, value = clean_amount(tx), clean_amount(tx, "Value")
    counted = amount if count_source(tx) == "Amount" else F.col(count_source(tx))
    return (
        tx.where(F.col("CustomerId").isNotNull())
        .groupBy("BatchId", "CustomerId")
        .agg(
            *moments(amount, "amount"),
            F.count(value).alias("n_value"),
            F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias("sum_value"),
            F.count(counted).alias("n_tx"),
        )
    )


def aggregates_history(statistics: DataFrame) -> DataFrame:
    """Aggregates of each customer as of each delivery that touched it, with that BatchId."""
    so_far = in_delivery_order("CustomerId")
    added = running_moments(statistics, "amount", so_far).withColumns(
        {c: F.sum(c).over(so_far) for c in ("n_value", "sum_value", "n_tx")}
    )
    n, total = F.col("n_amount"), F.col("sum_amount")
    return added.select(
        "BatchId",
        "CustomerId",
        total.alias("total_amount"),
        F.when(n > 0, total / n).alias("avg_amount"),
        F.col("n_tx").alias("transaction_count"),
        F.when(n > 1, F.sqrt(F.col("m2_amount") / (n - 1))).otherwise(0.0).alias("std_amount"),
        F.col("sum_value").alias("total_value"),
        F.when(F.col("n_value") > 0, F.col("sum_value") / F.col("n_value")).alias("avg_value"),
    )


def aggregates_as_of(store: DeliveryStore, delivery: str | None = None) -> DataFrame:
    """One row per customer: the aggregates after ``delivery``, by default after all of them."""
    statistics = store.summaries()
    if delivery is not None:
        statistics = statistics.where(F.col("BatchId") <= delivery)
    last = F.lead("BatchId").over(in_delivery_order("CustomerId").rowsBetween(1, 1)).isNull()
    history = aggregates_history(statistics).withColumn("_last", last)
    return history.where("_last").select("CustomerId", *AGGREGATE_COLUMNS)


def run_customer_aggregates_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add every delivery of the transaction table to a fresh store; return the stored aggregates."""
    store = DeliveryStore(spark, output_path(spark, "aggregates_store"))
    store.add(transaction_log(spark, data_dir), delivery_statistics)
    return aggregates_as_of(store)


def run_customer_aggregates_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add every delivery of the transaction table to a fresh store; return every state it can be read at."""
    store = DeliveryStore(spark, output_path(spark, "aggregates_store"))
    store.add(transaction_log(spark, data_dir), delivery_statistics)
    return aggregates_history(store.summaries())
