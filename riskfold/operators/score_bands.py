"""Validation of credit scores against what customers did afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskfold.functions.scores import MAX_SCORE, MIN_SCORE

BAND_POINTS = 50


def score_bands(outcomes: DataFrame) -> DataFrame:
    """Predicted and actual risk per band of 50 points, lowest scores first.

    ``outcomes`` has credit_score, risk_probability and the boolean lapsed of
    every customer; those without a score don't count.  The cumulative shares say
    which part of all lapsed, and of all other customers, scored in the band or
    below it; ``ks`` is their largest distance: 0 if the score tells nothing, 1 if
    it separates both groups.  They are NULL if one of the groups is empty.  The
    highest band includes the maximum score.
    """
    place = F.floor((F.col("credit_score") - MIN_SCORE) / BAND_POINTS) * BAND_POINTS + MIN_SCORE
    bands = (
        outcomes.where("credit_score is not null")
        .groupBy(F.least(place, F.lit(MAX_SCORE - BAND_POINTS)).cast("int").alias("score_from"))
        .agg(
            F.count("*").alias("customers"),
            F.count_if("lapsed").alias("lapsed"),
            F.avg("risk_probability").alias("mean_probability"),
        )
    )
    # The windows below see one row per band, eleven at most.
    every = Window.partitionBy()
    up_to = every.orderBy("score_from")

    def reached(count):
        return F.try_divide(F.sum(count).over(up_to), F.sum(count).over(every))

    shares = bands.withColumns(
        {
            "lapsed_rate": F.col("lapsed") / F.col("customers"),
            "cum_lapsed_share": reached(F.col("lapsed")),
            "cum_active_share": reached(F.col("customers") - F.col("lapsed")),
        }
    )
    distance = F.abs(F.col("cum_lapsed_share") - F.col("cum_active_share"))
    return shares.withColumn("ks", F.max(distance).over(every)).select(
        "score_from",
        "customers",
        "lapsed",
        "lapsed_rate",
        "mean_probability",
        "cum_lapsed_share",
        "cum_active_share",
        "ks",
    )
