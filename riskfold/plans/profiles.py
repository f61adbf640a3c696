"""Profiling jobs over the transaction table and the customer RFM table."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from riskfold.functions.columns import profiled_categorical_columns, profiled_numeric_columns
from riskfold.operators import profiling as prof
from riskfold.operators.customers import customer_table
from riskfold.plans.tables import transaction_log
from riskfold.session import output_path

RFM_MEASURES = ("recency", "frequency", "monetary")


def run_table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.table_overview(transaction_log(spark, data_dir))


def run_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.missing_report(transaction_log(spark, data_dir))


def run_describe_all(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = transaction_log(spark, data_dir)
    return prof.describe_all(tx, profiled_numeric_columns(tx))


def run_approx_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric summary whose quartiles come from a one-pass sketch."""
    tx = transaction_log(spark, data_dir)
    return prof.numeric_summary(tx, profiled_numeric_columns(tx), exact=False)


def run_numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = transaction_log(spark, data_dir)
    return prof.histograms(tx, profiled_numeric_columns(tx))


def run_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = transaction_log(spark, data_dir)
    return prof.top_values(tx, profiled_categorical_columns(tx))


def run_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = transaction_log(spark, data_dir)
    return prof.correlation_matrix(tx, profiled_numeric_columns(tx))


def run_boxplot_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = transaction_log(spark, data_dir)
    return prof.boxplot_stats(tx, profiled_numeric_columns(tx))


def _customer_rfm(tx: DataFrame) -> DataFrame:
    return customer_table(tx, modes=False).select("CustomerId", *RFM_MEASURES, "total_amount")


def run_rfm_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of recency, frequency, monetary and total amount."""
    customers = _customer_rfm(transaction_log(spark, data_dir))
    return prof.numeric_summary(customers, [*RFM_MEASURES, "total_amount"], key="measure")


def run_rfm_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    customers = _customer_rfm(transaction_log(spark, data_dir))
    return prof.histograms(customers, list(RFM_MEASURES), key="measure")


def eda_profile_report(tx: DataFrame, out_dir: str) -> DataFrame:
    """Write every profile of ``tx`` under ``out_dir`` (one Parquet folder each).

    Returns an index of the written sections with their row counts, read back
    from the written folders.
    """
    num = profiled_numeric_columns(tx)
    cat = profiled_categorical_columns(tx)
    customers = _customer_rfm(tx)
    sections = {
        "overview": prof.table_overview(tx),
        "describe": prof.describe_all(tx, num),
        "missing": prof.missing_report(tx),
        "histograms": prof.histograms(tx, num),
        "top_categories": prof.top_values(tx, cat),
        "correlations": prof.correlation_matrix(tx, num),
        "outliers": prof.boxplot_stats(tx, num),
        "rfm_profile": prof.numeric_summary(customers, [*RFM_MEASURES, "total_amount"], key="measure"),
        "rfm_histograms": prof.histograms(customers, list(RFM_MEASURES), key="measure"),
    }
    spark = tx.sparkSession

    def write(item):
        name, frame = item
        # Every section is a small summary table: one file each.
        frame.coalesce(1).write.mode("errorifexists").parquet(f"{out_dir}/{name}")

    # Sections are independent jobs; submitting them together lets Spark
    # share the cluster between them.
    with ThreadPoolExecutor(max_workers=len(sections)) as pool:
        list(pool.map(write, sections.items()))
    index = None
    for name in sections:
        part = spark.read.parquet(f"{out_dir}/{name}").groupBy().count()
        part = part.selectExpr(f"'{name}' AS section", f"'{out_dir}/{name}' AS path", "count AS rows")
        index = part if index is None else index.unionByName(part)
    return index


def run_eda_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole profiling job: all profiles written to a fresh shared folder."""
    return eda_profile_report(transaction_log(spark, data_dir), output_path(spark, "eda_profile"))
