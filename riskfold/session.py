"""Session conventions shared by the jobs.

Jobs compute wall-clock fields (hour, day, month) in UTC, so they pin the
session time zone.  Durable outputs and lineage cuts go to the shared folder
that the cluster names in ``spark.checkpoint.dir``; a job never falls back to
a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (hour/day/month are taken in UTC)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for "
            "their outputs and lineage cuts"
        )
    return root.rstrip("/")


def output_path(spark: SparkSession, job: str, *, run_id: str | None = None) -> str:
    """A fresh folder under the shared root for one run of ``job``."""
    run = run_id or uuid.uuid4().hex
    return f"{shared_root(spark)}/riskfold/{job}/{run}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.checkpoint`` at the shared root when not yet set."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/riskfold/_lineage")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared folder and drop its lineage.

    Used after non-deterministic steps (k-means, model fits) so that a lost
    executor recomputes from the saved rows instead of re-running the step.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
