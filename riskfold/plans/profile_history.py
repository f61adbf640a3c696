"""Column profiles that add up: each delivery is profiled once and never read again.

A profile holds counts, sums, extremes and a quantile sketch of each numeric
column.  Merging the profiles gives the summary of all data up to a delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.plans.tables import transaction_log
from riskfold.session import output_path
from riskfold.sources.delivery_store import DeliveryStore, in_delivery_order, moments, running_moments
from riskfold.sources.transactions import clean_amount

PROFILED = ("CountryCode", "Amount", "Value", "PricingStrategy", "FraudResult")
#: Size of the sketches.  Ranks are off by 0.04 % of all values or less in 99 of 100 cases.
SKETCH_SIZE = 16_384
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def delivery_profiles(tx: DataFrame) -> DataFrame:
    """One mergeable profile per delivery and numeric column; NaN counts as missing."""
    columns = [c for c in PROFILED if c in tx.columns]
    cells = [F.struct(F.lit(c).alias("column_name"), clean_amount(tx, c).cast("double").alias("value")) for c in columns]
    values = tx.select("BatchId", F.explode(F.array(*cells)).alias("cell")).select("BatchId", "cell.*")
    return values.groupBy("BatchId", "column_name").agg(
        *moments(F.col("value"), "value"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch"),
    )


def profile_history(profiles: DataFrame) -> DataFrame:
    """Summary of each column over all deliveries up to each one, from stored profiles alone."""
    so_far = in_delivery_order("column_name")
    added = running_moments(profiles, "value", so_far).withColumns(
        {
            "min": F.min("min").over(so_far),
            "max": F.max("max").over(so_far),
            "sketch": F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).over(so_far),
        }
    )
    n = F.col("n_value")

    def known(value: Column, least: int = 1) -> Column:
        return F.when(n >= least, value)

    return added.select(
        "BatchId",
        "column_name",
        n.alias("count"),
        known(F.col("sum_value") / n).alias("mean"),
        known(F.sqrt(F.col("m2_value") / (n - 1)), 2).alias("std"),
        "min",
        *[known(F.kll_sketch_get_quantile_double("sketch", F.lit(q))).alias(name) for name, q in QUARTILES.items()],
        "max",
    )


def run_column_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every delivery of the transaction table into a fresh store; return the summaries."""
    store = DeliveryStore(spark, output_path(spark, "column_profiles"))
    store.add(transaction_log(spark, data_dir), delivery_profiles)
    return profile_history(store.summaries())
