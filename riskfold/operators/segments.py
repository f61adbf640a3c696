"""Proxy risk label: k-means segments of RFM and the high-risk cluster.

Customers are clustered on standardised recency / frequency / monetary.  The
cluster whose mean profile is stalest and least engaged (rank of mean recency
ascending + ranks of mean frequency and monetary descending, ties averaged)
is flagged high risk.  Cluster profiles have k rows, so everything after the
assignment works on a k-row table that is broadcast back.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark import StorageLevel

from riskfold.operators.customers import RFM_COLUMNS
from riskfold.session import cut_lineage

N_CLUSTERS = 3
RANDOM_STATE = 42
N_STARTS = 10
MAX_ITER = 300


def rfm_kmeans(
    customers: DataFrame,
    *,
    k: int = N_CLUSTERS,
    seed: int = RANDOM_STATE,
    n_starts: int = N_STARTS,
    max_iter: int = MAX_ITER,
) -> DataFrame:
    """Append ``risk_cluster`` to every customer row (all columns kept).

    ``customers`` needs ``CustomerId, recency, frequency, monetary``; NULLs
    are taken as 0 for clustering only.  Best of ``n_starts`` k-means|| starts
    (seeds ``seed .. seed+n_starts-1``) by total within-cluster squared
    distance.  Cluster ids are renumbered by mean unfilled recency descending,
    then mean frequency and monetary ascending, so they do not depend on the
    seed.  The assignment is a map over the persisted points (no join), and
    the result is saved to the shared checkpoint folder so a lost executor
    never re-runs the fits.
    """
    filled = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in RFM_COLUMNS}
    stats = customers.agg(
        *[F.avg(filled[c]).alias(f"_m_{c}") for c in RFM_COLUMNS],
        *[F.stddev_pop(filled[c]).alias(f"_s_{c}") for c in RFM_COLUMNS],
    )
    scaled = customers.crossJoin(F.broadcast(stats)).withColumns(
        {
            f"_z_{c}": F.when(
                F.col(f"_s_{c}") > 0, (filled[c] - F.col(f"_m_{c}")) / F.col(f"_s_{c}")
            ).otherwise(F.lit(0.0))
            for c in RFM_COLUMNS
        }
    )
    points = VectorAssembler(
        inputCols=[f"_z_{c}" for c in RFM_COLUMNS], outputCol="_rfm_vec"
    ).transform(scaled).select(*customers.columns, "_rfm_vec")
    points = points.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = points.count()
        if n < k:
            raise ValueError(f"k-means needs at least {k} customers, got {n}")

        def fit(start: int):
            model = KMeans(
                k=k,
                seed=seed + start,
                maxIter=max_iter,
                tol=1e-6,
                initMode="k-means||",
                featuresCol="_rfm_vec",
                predictionCol="_cluster",
            ).fit(points)
            return model.summary.trainingCost, start, model

        # Starts are independent: submit them together so Spark interleaves
        # their jobs; the lowest cost wins, ties to the earlier seed.
        with ThreadPoolExecutor(max_workers=n_starts) as pool:
            fits = list(pool.map(fit, range(n_starts)))
        best_model = min(fits, key=lambda f: (f[0], f[1]))[2]
        assigned = best_model.transform(points).drop("_rfm_vec")
        # k-row profile of unfilled values decides the stable numbering.
        profile = assigned.groupBy("_cluster").agg(*[F.avg(c).alias(c) for c in RFM_COLUMNS])
        order = Window.orderBy(
            F.desc_nulls_last("recency"),
            F.asc_nulls_last("frequency"),
            F.asc_nulls_last("monetary"),
            F.asc("_cluster"),
        )
        renumber = profile.select(
            "_cluster", (F.row_number().over(order) - 1).cast("int").alias("risk_cluster")
        )
        out = assigned.join(F.broadcast(renumber), "_cluster").select(
            *customers.columns, "risk_cluster"
        )
        return cut_lineage(out)
    finally:
        points.unpersist()


def cluster_profile(labelled: DataFrame, cluster_col: str = "risk_cluster") -> DataFrame:
    """Mean unfilled recency, frequency, monetary per cluster (NULLs skipped)."""
    return (
        labelled.groupBy(cluster_col)
        .agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in RFM_COLUMNS])
        .orderBy(cluster_col)
    )


def _average_rank(value: str, ascending: bool) -> F.Column:
    """Rank among non-null values with ties sharing the mean of their positions."""
    present = F.col(value).isNotNull()
    ordered = F.col(value).asc() if ascending else F.col(value).desc()
    w = Window.partitionBy(present).orderBy(ordered)
    ties = Window.partitionBy(present, F.col(value))
    avg_rank = F.rank().over(w) + (F.count(F.lit(1)).over(ties) - 1) / 2.0
    return F.when(present, avg_rank.cast("double"))


def cluster_risk_rank(profile: DataFrame, cluster_col: str = "risk_cluster") -> DataFrame:
    """Risk score per cluster: rank of mean recency ascending + ranks of mean
    frequency and monetary descending.  ``profile`` has one row per cluster."""
    ranked = profile.select(
        cluster_col,
        _average_rank("recency", True).alias("recency_rank"),
        _average_rank("frequency", False).alias("frequency_rank"),
        _average_rank("monetary", False).alias("monetary_rank"),
    )
    return ranked.select(
        "*",
        (F.col("recency_rank") + F.col("frequency_rank") + F.col("monetary_rank")).alias("risk_score"),
    ).orderBy(cluster_col)


def high_risk_cluster(ranks: DataFrame, cluster_col: str = "risk_cluster") -> DataFrame:
    """One-row frame holding the cluster with the top score (ties: lowest id)."""
    return (
        ranks.where(F.col("risk_score").isNotNull())
        .orderBy(F.desc("risk_score"), F.asc(cluster_col))
        .limit(1)
        .select(F.col(cluster_col).alias("_high_cluster"))
    )


def high_risk_label(labelled: DataFrame, cluster_col: str = "risk_cluster") -> DataFrame:
    """Append ``is_high_risk``: 1 for every member of the top-scoring cluster."""
    top = high_risk_cluster(cluster_risk_rank(cluster_profile(labelled, cluster_col), cluster_col), cluster_col)
    flagged = labelled.join(F.broadcast(top), F.col(cluster_col) == F.col("_high_cluster"), "left")
    return flagged.select(
        *labelled.columns,
        F.col("_high_cluster").isNotNull().cast("int").alias("is_high_risk"),
    )


def join_customer_labels(aggregates: DataFrame, labelled: DataFrame) -> DataFrame:
    """Every row of ``aggregates`` with its customer's frequency, monetary, recency, risk_cluster and is_high_risk.

    Customers without a label keep NULL there; ids match by their exact text.
    """
    labels = labelled.select("CustomerId", "frequency", "monetary", "recency", "risk_cluster", "is_high_risk")
    return aggregates.join(labels, "CustomerId", "left")


def class_balance(labelled: DataFrame, label_col: str = "is_high_risk") -> DataFrame:
    """Customers per label value, number of classes, and whether stratifying is possible."""
    counts = labelled.groupBy(label_col).agg(F.count(F.lit(1)).alias("customers"))
    summary = counts.agg(
        F.count(F.lit(1)).alias("n_classes"),
        F.min("customers").alias("_smallest"),
    )
    return counts.crossJoin(F.broadcast(summary)).select(
        F.col(label_col).cast("int").alias(label_col),
        "customers",
        "n_classes",
        ((F.col("n_classes") >= 2) & (F.col("_smallest") >= 2)).alias("stratifiable"),
    ).orderBy(label_col)
