"""Monitoring jobs: do the features and the proxy label still mean what they did?"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.operators.customers import AGGREGATE_COLUMNS, RFM_COLUMNS, customer_features, rfm, snapshot_literal
from riskfold.operators.drift import feature_drift
from riskfold.operators.score_bands import score_bands
from riskfold.plans.modeling import label_customers
from riskfold.plans.scoring import score_customers
from riskfold.plans.tables import transaction_log
from riskfold.session import cut_lineage, output_path
from riskfold.sources.transactions import MODE_COLUMNS, with_event_time

#: Start and end (excluded) of the periods compared, in UTC.
BASELINE = ("2023-07-01", "2024-01-01")
CURRENT = ("2024-01-01", "2024-07-01")
CUTOFF = "2024-04-01"
OUTCOMES_END = "2024-07-01"


def between(tx: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Transactions with a readable time from ``start`` on and before ``end``, in UTC."""
    dated = tx if "event_time" in tx.columns else with_event_time(tx)
    inside = F.col("event_time").isNotNull()
    if start:
        inside &= F.col("event_time") >= snapshot_literal(start)
    if end:
        inside &= F.col("event_time") < snapshot_literal(end)
    return dated.where(inside)


def drift_report(tx: DataFrame, baseline: tuple[str, str] = BASELINE, current: tuple[str, str] = CURRENT) -> DataFrame:
    """Drift of every model feature between two periods, each computed from its own rows alone."""
    modes = [f"most_common_{c}" for c in MODE_COLUMNS if c in tx.columns]
    periods = [cut_lineage(customer_features(between(tx, *period))) for period in (baseline, current)]
    return feature_drift(*periods, [*AGGREGATE_COLUMNS, *RFM_COLUMNS, *modes])


def run_feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature drift between the two half-years, as written."""
    path = output_path(spark, "feature_drift")
    drift_report(transaction_log(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def backtest_label(tx: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Customers labelled as of ``cutoff``, with what they did from then on.

    Recency, frequency, monetary, risk_cluster and is_high_risk see earlier
    rows only; later_transactions and later_value count the later ones.
    """
    # In a fixed order, so that clustering doesn't depend on how later rows were laid out.
    past = cut_lineage(rfm(between(tx, None, cutoff), snapshot=cutoff))
    labelled = label_customers(past.repartition("CustomerId").sortWithinPartitions("CustomerId"))
    later = (
        between(tx, cutoff, None)
        .where(F.col("CustomerId").isNotNull())
        .groupBy("CustomerId")
        .agg(F.count("*").alias("later_transactions"), F.sum("Value").alias("later_value"))
    )
    return labelled.join(later, "CustomerId", "left").select(
        "CustomerId",
        *RFM_COLUMNS,
        "risk_cluster",
        "is_high_risk",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("later_transactions", "later_value")],
    )


def run_proxy_label_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest rows as written, beside a ``summary`` per label value.

    The summary has the customers, the share that came back and their mean later value.
    """
    out_dir = output_path(spark, "label_backtest")
    backtest_label(transaction_log(spark, data_dir)).write.parquet(f"{out_dir}/customers")
    rows = spark.read.parquet(f"{out_dir}/customers")
    rows.groupBy("is_high_risk").agg(
        F.count("*").alias("customers"),
        F.avg((F.col("later_transactions") > 0).cast("int")).alias("share_returned"),
        F.avg("later_value").alias("mean_later_value"),
    ).write.parquet(f"{out_dir}/summary")
    return rows


def validate_scores(model: PipelineModel, tx: DataFrame, cutoff: str = CUTOFF, end: str = OUTCOMES_END) -> DataFrame:
    """Score bands of customers as of ``cutoff`` beside the share that lapsed.

    The model sees earlier rows only.  A customer lapsed if no row follows from the
    cut-off on and before ``end``.
    """
    scores = score_customers(model, rfm(between(tx, None, cutoff), snapshot=cutoff))
    active = between(tx, cutoff, end).select("CustomerId", F.lit(False).alias("lapsed")).distinct()
    outcomes = scores.join(active, "CustomerId", "left").withColumn("lapsed", F.coalesce("lapsed", F.lit(True)))
    return score_bands(outcomes)
