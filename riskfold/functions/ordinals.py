"""Global ranks and exact quantiles without a single-partition window.

A plain ``Window.orderBy`` (no partition) or the exact ``percentile`` aggregate
funnels a whole column through one task.  Here the ordering key is cut into
range buckets at approximate quantiles (a mergeable sketch, bounded memory),
each bucket is ranked locally in its own task, and bucket totals -- a table of
at most ``groups x buckets`` rows -- are turned into offsets that are
broadcast back.  The result is exact; only the bucket boundaries are
approximate, and they affect load balance, not answers.

Group columns passed to these helpers must have few values (column names,
class labels): the boundary and offset tables are broadcast and their size is
``groups x n_buckets``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskfold.session import cut_lineage

DEFAULT_BUCKETS = 128
SKETCH_ACCURACY = 10_000


def _group_keys(group_cols: Sequence[str]) -> tuple[list[Column], list[str]]:
    if group_cols:
        return [F.col(c) for c in group_cols], list(group_cols)
    return [F.lit(0).alias("_grp")], ["_grp"]


def prefix_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    weight_cols: Sequence[str],
    *,
    n_buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Append ``<w>_before`` and ``<w>_total`` for each weight column ``w``.

    ``<w>_before`` sums ``w`` over the rows of the same group that sort
    strictly before the row by ``order_cols``; ``<w>_total`` sums the group.
    ``order_cols[0]`` must be numeric; ``order_cols`` together must be unique
    within a group.
    """
    keys, key_names = _group_keys(group_cols)
    base = df if group_cols else df.withColumn("_grp", F.lit(0))
    # Bounds, bucket totals and local ranks each read the input: save it once.
    base = cut_lineage(base)
    lead = order_cols[0]
    probs = [i / n_buckets for i in range(1, n_buckets)]
    bounds = base.groupBy(*key_names).agg(
        F.percentile_approx(F.col(lead).cast("double"), probs, SKETCH_ACCURACY).alias("_bounds")
    )
    # One row per group (few groups): a bounded broadcast.
    bucketed = base.join(F.broadcast(bounds), key_names).withColumn(
        "_bucket",
        F.size(F.filter("_bounds", lambda b: b < F.col(lead).cast("double"))),
    ).drop("_bounds")

    totals = bucketed.groupBy(*key_names, "_bucket").agg(
        *[F.sum(w).alias(w) for w in weight_cols]
    )
    before_bucket = Window.partitionBy(*key_names).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    whole_group = Window.partitionBy(*key_names)
    offsets = totals.select(
        *key_names,
        "_bucket",
        *[F.coalesce(F.sum(w).over(before_bucket), F.lit(0)).alias(f"_{w}_offset") for w in weight_cols],
        *[F.sum(w).over(whole_group).alias(f"{w}_total") for w in weight_cols],
    )

    in_bucket = Window.partitionBy(*key_names, "_bucket").orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = bucketed.select(
        "*",
        *[F.coalesce(F.sum(w).over(in_bucket), F.lit(0)).alias(f"_{w}_local") for w in weight_cols],
    )
    # groups x buckets rows: a bounded broadcast.
    joined = local.join(F.broadcast(offsets), [*key_names, "_bucket"])
    out = joined.select(
        *df.columns,
        *[(F.col(f"_{w}_offset") + F.col(f"_{w}_local")).alias(f"{w}_before") for w in weight_cols],
        *[F.col(f"{w}_total") for w in weight_cols],
    )
    return out


def lerp(lo: Column, hi: Column, t: Column) -> Column:
    """Linear interpolation in the same arithmetic as NumPy's quantiles."""
    diff = hi - lo
    return F.when(t >= 0.5, hi - diff * (F.lit(1.0) - t)).otherwise(lo + diff * t)


def exact_quantiles(
    long_df: DataFrame,
    group_col: str,
    value_col: str,
    probs: Sequence[float],
    *,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Exact linearly interpolated quantiles of ``value_col`` per ``group_col``.

    The quantile at ``q`` sits at position ``q * (n - 1)`` of the sorted
    non-null values.  Returns one row per group with ``n`` and one double
    column per probability (named by ``names`` or ``q_<i>``).
    """
    names = list(names or [f"q_{i}" for i in range(len(probs))])
    counts = (
        long_df.where(F.col(value_col).isNotNull())
        .groupBy(group_col, value_col)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    ranked = prefix_sums(counts, [group_col], [value_col], ["_n"])
    n = F.col("_n_total")
    first = F.col("_n_before")
    last = F.col("_n_before") + F.col("_n")  # exclusive
    aggs = [F.first("_n_total").alias("n")]
    for name, q in zip(names, probs):
        pos = F.lit(float(q)) * (n - F.lit(1)).cast("double")
        lo = F.floor(pos)
        hi = F.ceil(pos)
        aggs += [
            F.max(F.when((first <= lo) & (lo < last), F.col(value_col))).alias(f"_{name}_lo"),
            F.max(F.when((first <= hi) & (hi < last), F.col(value_col))).alias(f"_{name}_hi"),
            F.first(pos - lo).alias(f"_{name}_t"),
        ]
    per_group = ranked.groupBy(group_col).agg(*aggs)
    return per_group.select(
        group_col,
        "n",
        *[
            lerp(F.col(f"_{nm}_lo"), F.col(f"_{nm}_hi"), F.col(f"_{nm}_t")).alias(nm)
            for nm in names
        ],
    )


def approx_quantiles(
    long_df: DataFrame,
    group_col: str,
    value_col: str,
    probs: Sequence[float],
    *,
    names: Sequence[str] | None = None,
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Quantiles from a mergeable sketch: each is an actual value whose rank is
    within ``n / accuracy`` of the exact position.  One pass, bounded memory."""
    names = list(names or [f"q_{i}" for i in range(len(probs))])
    per_group = (
        long_df.where(F.col(value_col).isNotNull())
        .groupBy(group_col)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx(value_col, list(probs), accuracy).alias("_qs"),
        )
    )
    return per_group.select(
        group_col, "n", *[F.col("_qs")[i].alias(nm) for i, nm in enumerate(names)]
    )
