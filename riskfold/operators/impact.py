"""How credit decisions fall on groups of customers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def segment_impact(scored: DataFrame, features: Sequence[str]) -> DataFrame:
    """Approval and score per value of each feature, compared with all customers.

    ``scored`` has is_high_risk, credit_score and the ``features`` of every
    customer; those without a score don't count.  approval_ratio is the group's
    share of approved customers (is_high_risk = 0) divided by that of all
    customers: below 1, the group is approved less often.  It is NULL if nobody
    is approved.  Customers without a value form the group 'Missing'.
    """
    values = [
        F.struct(F.lit(name).alias("feature"), F.coalesce(F.col(name).cast("string"), F.lit("Missing")).alias("segment"))
        for name in features
    ]
    rows = scored.where("credit_score is not null").select("is_high_risk", "credit_score", F.inline(F.array(*values)))
    groups = rows.groupBy("feature", "segment").agg(
        F.count("*").alias("customers"),
        F.count_if(F.col("is_high_risk") == 0).alias("approved"),
        F.avg("credit_score").alias("mean_score"),
    )
    # Every feature divides the same customers, so its groups add up to all of them.
    everyone = Window.partitionBy("feature")
    overall = F.sum("approved").over(everyone) / F.sum("customers").over(everyone)
    rate = F.col("approved") / F.col("customers")
    return groups.withColumn("overall", overall).select(
        "feature",
        "segment",
        "customers",
        rate.alias("approval_rate"),
        "mean_score",
        F.try_divide(rate, "overall").alias("approval_ratio"),
    )
