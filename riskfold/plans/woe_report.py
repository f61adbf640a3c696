"""Scorecard diagnostic job: WoE tables of all features and IV per feature."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.operators.woe import BINS, woe_report


def write_woe_report(
    labelled: DataFrame,
    features: Sequence[str],
    out_dir: str,
    target: str = "is_high_risk",
    bins: int = BINS,
) -> DataFrame:
    """Write ``buckets`` (one row per feature and bucket) and ``iv`` (one row per
    feature) under ``out_dir``; return the bucket table as written."""
    report = woe_report(labelled, features, target, bins)
    report.write.mode("errorifexists").parquet(f"{out_dir}/buckets")
    spark = labelled.sparkSession
    buckets = spark.read.parquet(f"{out_dir}/buckets")
    buckets.groupBy("feature").agg(
        F.first("feature_iv").alias("iv"), F.count(F.lit(1)).alias("n_buckets")
    ).write.mode("errorifexists").parquet(f"{out_dir}/iv")
    return buckets
