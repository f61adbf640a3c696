"""The feature job: raw transactions to the labelled modeling table.

One aggregation builds every customer feature; k-means on standardised RFM
gives ``risk_cluster``; the stalest, least engaged cluster becomes
``is_high_risk = 1``.  The table is written as a headed CSV folder and the
returned rows are read back from it, so returned rows and file agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.operators.customers import AGGREGATE_COLUMNS, customer_table
from riskfold.operators.segments import (
    N_CLUSTERS,
    N_STARTS,
    RANDOM_STATE,
    high_risk_label,
    rfm_kmeans,
)
from riskfold.plans.tables import transaction_log
from riskfold.session import cut_lineage, output_path
from riskfold.sources.csv_table import write_and_reload
from riskfold.sources.transactions import MODE_COLUMNS, validate_columns

LABEL_COLUMNS = ("risk_cluster", "is_high_risk")


def modeling_columns(df: DataFrame) -> list[str]:
    modes = [f"most_common_{c}" for c in MODE_COLUMNS if f"most_common_{c}" in df.columns]
    return ["CustomerId", *AGGREGATE_COLUMNS, "frequency", "monetary", "recency", *LABEL_COLUMNS, *modes]


def label_customers(
    features: DataFrame,
    *,
    k: int = N_CLUSTERS,
    seed: int = RANDOM_STATE,
    n_starts: int = N_STARTS,
) -> DataFrame:
    """Append ``risk_cluster`` (k-means on RFM) and ``is_high_risk``."""
    clustered = rfm_kmeans(features, k=k, seed=seed, n_starts=n_starts)
    return high_risk_label(clustered)


def build_modeling_table(
    tx: DataFrame,
    *,
    k: int = N_CLUSTERS,
    seed: int = RANDOM_STATE,
    n_starts: int = N_STARTS,
) -> DataFrame:
    """Labelled one-row-per-customer table in the modeling column order."""
    validate_columns(tx)
    # Saved once: clustering reads the customer table in several passes.
    customers = cut_lineage(customer_table(tx))
    labelled = label_customers(customers, k=k, seed=seed, n_starts=n_starts)
    return labelled.select(*modeling_columns(labelled))


def feature_target_split(modeling: DataFrame, target: str = "is_high_risk") -> DataFrame:
    """``CustomerId``, integer ``label`` and every feature column (labels dropped).

    The customer key stays on the row but is not a feature; ``risk_cluster``
    is dropped with the target.
    """
    features = [c for c in modeling.columns if c not in ("CustomerId", *LABEL_COLUMNS, target)]
    return modeling.select("CustomerId", F.col(target).cast("int").alias("label"), *features)


def run_build_modeling_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the modeling table, write it as CSV, and return it as written."""
    table = build_modeling_table(transaction_log(spark, data_dir))
    return write_and_reload(table, output_path(spark, "modeling_table"), replace=True)


def run_customer_table_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write aggregates with mode columns as CSV and return the rows read back."""
    table = customer_table(transaction_log(spark, data_dir), rfm=False)
    return write_and_reload(table, output_path(spark, "customer_table"), replace=True)


def run_rfm_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means segment of every customer with its unfilled RFM values."""
    from riskfold.operators.customers import rfm

    return rfm_kmeans(rfm(transaction_log(spark, data_dir)))


def fraud_by_segment(tx: DataFrame, labelled: DataFrame) -> DataFrame:
    """Confirmed fraud per risk segment: does the proxy label track real fraud?

    ``labelled`` has one row per customer with ``risk_cluster`` and
    ``is_high_risk``.  Per segment: customers, transactions (non-null id),
    transactions flagged ``FraudResult = 1`` and their share.
    """
    per_customer = (
        tx.where(F.col("CustomerId").isNotNull())
        .groupBy("CustomerId")
        .agg(
            F.count("TransactionId").alias("_tx"),
            F.count_if(F.col("FraudResult") == 1).alias("_fraud"),
        )
    )
    joined = labelled.select("CustomerId", "risk_cluster", "is_high_risk").join(
        per_customer, "CustomerId", "left"
    )
    return (
        joined.groupBy("risk_cluster", "is_high_risk")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.coalesce(F.sum("_tx"), F.lit(0)).cast("bigint").alias("transactions"),
            F.coalesce(F.sum("_fraud"), F.lit(0)).cast("bigint").alias("fraud_transactions"),
        )
        .withColumn(
            "fraud_rate",
            F.when(F.col("transactions") > 0, F.col("fraud_transactions") / F.col("transactions")),
        )
        .orderBy("risk_cluster")
    )


def run_fraud_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud share of each k-means risk segment of the modeling table."""
    tx = transaction_log(spark, data_dir)
    return fraud_by_segment(tx, build_modeling_table(tx))
