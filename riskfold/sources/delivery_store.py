"""Stored summaries of deliveries: each delivery is summarised once, then only appended.

A store is a folder.  Every addition writes the summaries of the deliveries
that are new to it, and names its files in a log as the last step, so a job that
stops halfway leaves nothing that a reader sees.  Work follows the size of what
is added.  When many additions have gathered, their files are merged; the rows
stay as they are.  One job at a time may write to a store.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

#: Additions whose files are read side by side before they are merged.
MOST_ADDITIONS = 20
LOG = "seq long, addition string, merged boolean"


class DeliveryStore:
    """Summaries keyed by ``BatchId``, the delivery that they describe."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path.rstrip("/")

    def _additions(self) -> list[tuple[int, str]]:
        """Number and folder of the additions to read: the last merged one and all after it."""
        try:
            rows = self.spark.read.schema(LOG).parquet(f"{self.path}/log").orderBy("seq").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        start = max((row["seq"] for row in rows if row["merged"]), default=0)
        return [(row["seq"], f"{self.path}/{row['addition']}") for row in rows if row["seq"] >= start]

    def _read(self, table: str) -> DataFrame | None:
        folders = [f"{folder}/{table}" for _, folder in self._additions()]
        return self.spark.read.parquet(*folders) if folders else None

    def _log(self, folder: str, merged: bool) -> None:
        seq = max((number for number, _ in self._additions()), default=0) + 1
        self.spark.createDataFrame([(seq, folder, merged)], LOG).coalesce(1).write.mode("append").parquet(f"{self.path}/log")

    def summaries(self) -> DataFrame:
        """All stored summaries."""
        stored = self._read("summaries")
        if stored is None:
            raise LookupError(f"nothing has been added to {self.path}")
        return stored

    def add(self, rows: DataFrame, summarise: Callable[[DataFrame], DataFrame]) -> bool:
        """Store ``summarise`` of the rows of new deliveries; False when there are none.

        A delivery counts as known once it was added, whatever its rows are then.
        """
        known = self._read("deliveries")
        new = rows if known is None else rows.join(known, "BatchId", "left_anti")
        addition = uuid.uuid4().hex
        new.select("BatchId").distinct().write.parquet(f"{self.path}/{addition}/deliveries")
        if known is not None and self.spark.read.parquet(f"{self.path}/{addition}/deliveries").isEmpty():
            return False
        summarise(new).write.parquet(f"{self.path}/{addition}/summaries")
        self._log(addition, merged=False)
        if len(self._additions()) > MOST_ADDITIONS:
            self.merge_files()
        return True

    def merge_files(self) -> None:
        """Write the rows of all additions into few files, which readers then use instead."""
        addition = uuid.uuid4().hex
        for table in ("deliveries", "summaries"):
            merged = self._read(table)
            # Adaptive execution sizes the files by the rows they get.
            merged.repartition("BatchId").write.parquet(f"{self.path}/{addition}/{table}")
        self._log(addition, merged=True)


def moments(value: Column, name: str) -> list[Column]:
    """Aggregates of ``value`` that ``running_moments`` can add up: count, sum and squared deviations."""
    return [
        F.count(value).alias(f"n_{name}"),
        F.coalesce(F.sum(value.cast("double")), F.lit(0.0)).alias(f"sum_{name}"),
        F.coalesce(F.var_pop(value) * F.count(value), F.lit(0.0)).alias(f"m2_{name}"),
    ]


def running_moments(rows: DataFrame, name: str, so_far: WindowSpec) -> DataFrame:
    """``rows`` with the moments ``name`` added up over ``so_far``, a window in order.

    Deviations are taken from the first mean of the window, which keeps equal
    values at a spread of exactly 0 and large ones precise.
    """
    n, total, m2 = (F.col(f"{part}_{name}") for part in ("n", "sum", "m2"))
    mean = F.when(n > 0, total / n)
    off = F.coalesce(mean - F.first(mean, ignorenulls=True).over(so_far), F.lit(0.0))
    shifted = rows.withColumn("_off", off)
    apart, square = F.sum(n * F.col("_off")).over(so_far), F.sum(n * F.col("_off") * F.col("_off")).over(so_far)
    count = F.sum(n).over(so_far)
    spread = F.sum(m2).over(so_far) + F.when(count > 0, square - apart * apart / count).otherwise(0.0)
    return shifted.withColumns(
        {f"n_{name}": count, f"sum_{name}": F.sum(total).over(so_far), f"m2_{name}": F.greatest(spread, F.lit(0.0))}
    ).drop("_off")


def in_delivery_order(key: str) -> WindowSpec:
    """The rows of ``key`` up to each delivery, in the order of the deliveries' ids."""
    return Window.partitionBy(key).orderBy("BatchId").rowsBetween(Window.unboundedPreceding, Window.currentRow)
