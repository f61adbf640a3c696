"""Drift of customer features between two periods, as a population stability index.

Buckets are fitted on the first period alone and then applied to both, so a
later run against the same baseline measures on the same scale.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskfold.operators.woe import BINS, MISSING, SMOOTHING, bucket_columns, fit_binnings


def feature_drift(baseline: DataFrame, current: DataFrame, features: Sequence[str], *, bins: int = BINS) -> DataFrame:
    """One row per feature and bucket: how many customers of each period fall into it.

    Numbers beyond the baseline's extremes join the outer buckets, a category
    that only one period has is a bucket too, and NULL is ``Missing``.  Shares
    are smoothed, so an empty bucket has a finite ``psi``; ``feature_psi`` is
    their sum.
    """
    binnings = fit_binnings(baseline, features, bins)
    cells = []
    for b in binnings:
        bucket, lower, upper = bucket_columns(b)
        named = F.coalesce(bucket, F.lit(MISSING)).alias("bucket")
        bounds = [F.when(bucket.isNotNull(), bound).alias(name) for bound, name in ((lower, "lower"), (upper, "upper"))]
        cells.append(F.struct(F.lit(b.feature).alias("feature"), named, *bounds))

    def counted(customers: DataFrame, name: str) -> DataFrame:
        placed = customers.select(F.explode(F.array(*cells)).alias("cell")).select("cell.*")
        return placed.groupBy("feature", "bucket", "lower", "upper").agg(F.count("*").alias(name))

    # Every quantile bucket is listed, so that one without customers has a row as well.
    listed = [
        (b.feature, str(i), low, high, 0)
        for b in binnings
        for i, (low, high) in enumerate(zip(b.edges or (), (b.edges or ())[1:]))
    ]
    empty = baseline.sparkSession.createDataFrame(
        listed, "feature string, bucket string, lower double, upper double, baseline_customers long"
    )
    both = (
        counted(baseline, "baseline_customers")
        .unionByName(counted(current, "current_customers"), allowMissingColumns=True)
        .unionByName(empty, allowMissingColumns=True)
        .groupBy("feature", "bucket", "lower", "upper")
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("baseline_customers", "current_customers")])
    )
    whole = Window.partitionBy("feature")
    k = F.count("*").over(whole)

    def share(name: str):
        # A customer is in one bucket of each feature, so these add up to the period's customers.
        return (F.col(name) + SMOOTHING) / (F.sum(name).over(whole) + SMOOTHING * k)

    shares = both.withColumns({"baseline_share": share("baseline_customers"), "current_share": share("current_customers")})
    psi = (F.col("current_share") - F.col("baseline_share")) * F.log(F.col("current_share") / F.col("baseline_share"))
    return shares.withColumn("psi", psi).withColumn("feature_psi", F.sum("psi").over(whole))
