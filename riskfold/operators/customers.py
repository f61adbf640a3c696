"""Per-customer features: aggregates, recency / frequency / monetary, modes.

All customer features come out of ONE ``groupBy(CustomerId)``: Spark runs a
map-side partial aggregate, so even a customer holding a third of all rows
sends only one partial row per map task through the shuffle.  ``mode`` keeps a
value->count map per customer whose size is bounded by the column's
cardinality, and it merges the same way.

Missing values follow the pandas conventions the scores were designed with:
NaN amounts count as missing, a sum over nothing is 0, a spread over fewer
than two values is 0, a mean over nothing is NULL, and rows without a
customer are dropped (but still move the default snapshot).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfold.session import cut_lineage
from riskfold.sources.transactions import (
    MODE_COLUMNS,
    REQUIRED_COLUMNS,
    clean_amount,
    count_source,
    validate_columns,
    with_event_time,
)

AGGREGATE_COLUMNS = (
    "total_amount",
    "avg_amount",
    "transaction_count",
    "std_amount",
    "total_value",
    "avg_value",
)
RFM_COLUMNS = ("recency", "frequency", "monetary")
DAY_MICROS = 86_400_000_000


def _aggregate_exprs(df: DataFrame) -> list[Column]:
    amount = clean_amount(df)
    value = clean_amount(df, "Value")
    return [
        F.coalesce(F.sum(amount).cast("double"), F.lit(0.0)).alias("total_amount"),
        F.avg(amount).alias("avg_amount"),
        F.count(count_source(df) if count_source(df) != "Amount" else amount).alias(
            "transaction_count"
        ),
        F.coalesce(F.stddev_samp(amount), F.lit(0.0)).alias("std_amount"),
        F.coalesce(F.sum(value), F.lit(0).cast(df.schema["Value"].dataType)).alias(
            "total_value"
        ),
        F.avg(value).alias("avg_value"),
    ]


def _rfm_exprs(df: DataFrame) -> list[Column]:
    value = clean_amount(df, "Value")
    src = count_source(df)
    counted = clean_amount(df) if src == "Amount" else F.col(src)
    return [
        F.max("event_time").alias("_last_time"),
        F.count(counted).alias("frequency"),
        F.coalesce(F.sum(value), F.lit(0).cast(df.schema["Value"].dataType)).alias("monetary"),
    ]


def _mode_exprs(df: DataFrame, columns) -> list[Column]:
    return [F.mode(c, deterministic=True).alias(f"most_common_{c}") for c in columns]


def mode_columns_present(df: DataFrame) -> list[str]:
    return [c for c in MODE_COLUMNS if c in df.columns]


def snapshot_literal(snapshot) -> Column:
    """A snapshot given as text, date or datetime; naive values mean UTC."""
    if isinstance(snapshot, str):
        parsed = dt.datetime.fromisoformat(snapshot.replace("Z", "+00:00"))
    elif isinstance(snapshot, dt.datetime):
        parsed = snapshot
    elif isinstance(snapshot, dt.date):
        parsed = dt.datetime(snapshot.year, snapshot.month, snapshot.day)
    else:
        raise TypeError(f"unsupported snapshot {snapshot!r}")
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=dt.timezone.utc)
    micros = int(parsed.timestamp()) * 1_000_000 + parsed.microsecond
    return F.timestamp_micros(F.lit(micros))


def recency_days(snapshot: Column, last: Column) -> Column:
    """Whole days from ``last`` to ``snapshot``, rounded down (may be negative)."""
    diff = F.unix_micros(snapshot) - F.unix_micros(last)
    return F.floor(diff / F.lit(DAY_MICROS)).cast("bigint")


def default_snapshot(df: DataFrame) -> DataFrame:
    """One-row frame: latest readable time over all rows plus 24 hours."""
    work = df if "event_time" in df.columns else with_event_time(df)
    return work.agg((F.max("event_time") + F.expr("INTERVAL 24 HOURS")).alias("_snapshot"))


def customer_table(
    df: DataFrame,
    *,
    aggregates: bool = True,
    rfm: bool = True,
    modes: bool = True,
    snapshot=None,
) -> DataFrame:
    """One row per non-null ``CustomerId`` with the requested feature groups.

    Column order: ``CustomerId``, aggregates, ``frequency, monetary, recency``,
    then ``most_common_<col>`` for each mode column present in ``df``.
    ``snapshot=None`` uses the latest readable time over all rows (including
    rows without a customer) plus 24 hours.
    """
    validate_columns(df, {"CustomerId"} | (set(REQUIRED_COLUMNS) if rfm else set()))
    work = with_event_time(df) if rfm and "event_time" not in df.columns else df
    exprs: list[Column] = []
    if aggregates:
        exprs += _aggregate_exprs(work)
    if rfm:
        exprs += _rfm_exprs(work)
    mode_cols = mode_columns_present(work) if modes else []
    exprs += _mode_exprs(work, mode_cols)
    grouped = work.groupBy("CustomerId").agg(*exprs)

    out_cols: list[Column | str] = ["CustomerId"]
    if aggregates:
        out_cols += list(AGGREGATE_COLUMNS)
    if rfm:
        if snapshot is None:
            # The latest time over all rows is the max of the per-customer
            # latest times (the NULL-customer group included).  The grouped
            # table (one row per customer) is saved once so the raw time text
            # is parsed in a single pass, not again for the snapshot.
            grouped = cut_lineage(grouped)
            snap = grouped.agg(
                (F.max("_last_time") + F.expr("INTERVAL 24 HOURS")).alias("_snapshot")
            )
            grouped = grouped.crossJoin(F.broadcast(snap))  # one row
            snap_col = F.col("_snapshot")
        else:
            snap_col = snapshot_literal(snapshot)
        out_cols += ["frequency", "monetary", recency_days(snap_col, F.col("_last_time")).alias("recency")]
    out_cols += [f"most_common_{c}" for c in mode_cols]
    return grouped.where(F.col("CustomerId").isNotNull()).select(*out_cols)


def customer_aggregates(df: DataFrame) -> DataFrame:
    """Sum, mean and sample std of Amount, transaction count, sum and mean of Value."""
    validate_columns(df, {"CustomerId", "Amount", "Value"})
    return customer_table(df, rfm=False, modes=False)


def rfm(df: DataFrame, snapshot=None) -> DataFrame:
    """Recency (whole days), frequency and monetary value per customer."""
    validate_columns(df)
    return customer_table(df, aggregates=False, modes=False, snapshot=snapshot).select(
        "CustomerId", "recency", "frequency", "monetary"
    )


def customer_modes(df: DataFrame) -> DataFrame:
    """Most common value per customer of each mode column present (ties: smallest)."""
    return customer_table(df, aggregates=False, rfm=False, modes=True)


def rfm_zero_fill(rfm_df: DataFrame) -> DataFrame:
    """Clustering input: recency, frequency, monetary as doubles, NULL -> 0."""
    return rfm_df.select(
        "CustomerId",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in RFM_COLUMNS],
    )


def join_customer_modes(aggregates_df: DataFrame, modes_df: DataFrame) -> DataFrame:
    """Left join of the mode columns onto the aggregates, one row per customer."""
    return aggregates_df.join(modes_df, "CustomerId", "left")


def customer_features(df: DataFrame, snapshot=None) -> DataFrame:
    """All unlabelled modeling features in one aggregation (no k-means)."""
    validate_columns(df)
    return customer_table(df, snapshot=snapshot)
