"""Profiling tables of the transaction and customer tables.

Each profile returns the table behind a chart or printout: overview, describe,
missing values, histograms, top values, correlations and box-plot statistics.
Wide statistics are computed in one aggregate pass; per-value statistics work
on a long ``(column, value)`` layout that Spark pre-aggregates map-side.
Missing means NULL, or NaN in floating columns; empty text is a value.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskfold.functions.ordinals import approx_quantiles, exact_quantiles

QUARTILES = (0.25, 0.5, 0.75)
HIST_BINS = 50
TOP_K = 15


def _present(df: DataFrame, name: str) -> Column:
    """True when the cell holds a value (not NULL, not floating NaN)."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def _as_double(df: DataFrame, name: str) -> Column:
    return F.when(_present(df, name), F.col(name).cast("double"))


def long_values(df: DataFrame, cols: Sequence[str], key: str, *, numeric: bool) -> DataFrame:
    """``(key, value)`` rows for the given columns, missing values dropped."""
    if numeric:
        cells = [F.struct(F.lit(c).alias(key), _as_double(df, c).alias("value")) for c in cols]
    else:
        cells = [
            F.struct(F.lit(c).alias(key), F.col(c).cast("string").alias("value")) for c in cols
        ]
    return (
        df.select(F.explode(F.array(*cells)).alias("_cell"))
        .select("_cell.*")
        .where(F.col("value").isNotNull())
    )


def _schema_table(df: DataFrame, key: str = "column_name") -> DataFrame:
    rows = [
        (i, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields, start=1)
    ]
    return df.sparkSession.createDataFrame(
        rows, f"position int, {key} string, data_type string"
    )


def non_missing_counts(df: DataFrame) -> DataFrame:
    """One pass: ``(column_name, non_null, row_count)`` for every column."""
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(_present(df, c)).alias(f"_nn_{i}") for i, c in enumerate(df.columns)],
    )
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"_nn_{i}").alias("non_null"))
             for i, c in enumerate(df.columns)]
    return counts.select(F.col("_rows").alias("row_count"), F.explode(F.array(*pairs)).alias("_p")).select(
        "_p.column_name", "_p.non_null", "row_count"
    )


def table_overview(df: DataFrame) -> DataFrame:
    """Position, type and non-missing count of each column, with the table shape."""
    counts = non_missing_counts(df)
    return (
        _schema_table(df)
        .join(F.broadcast(counts), "column_name")
        .select(
            "position",
            "column_name",
            "data_type",
            "non_null",
            "row_count",
            F.lit(len(df.columns)).cast("int").alias("column_count"),
        )
        .orderBy("position")
    )


def missing_report(df: DataFrame) -> DataFrame:
    """Columns with missing values: count and percent (2 decimals), most first."""
    counts = non_missing_counts(df)
    missing = F.col("row_count") - F.col("non_null")
    return (
        counts.select("column_name", missing.alias("missing"), "row_count")
        .where(F.col("missing") > 0)
        .select(
            "column_name",
            "missing",
            F.bround(F.col("missing") * F.lit(100.0) / F.col("row_count"), 2).alias("percent"),
        )
        .orderBy(F.desc("missing"), "column_name")
    )


def numeric_summary(
    df: DataFrame,
    cols: Sequence[str],
    key: str = "column_name",
    *,
    exact: bool = True,
) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of numeric columns.

    Quartiles interpolate linearly at ``q * (n - 1)``; with ``exact=False``
    they come from a one-pass sketch (rank error at most n / 10000).
    """
    longv = long_values(df, cols, key, numeric=True)
    moments = longv.groupBy(key).agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quant = exact_quantiles if exact else approx_quantiles
    quarts = quant(longv, key, "value", QUARTILES, names=["q25", "q50", "q75"]).drop("n")
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], f"{key} string, _ord int")
    return (
        names.join(moments, key, "left")
        .join(quarts, key, "left")
        .select(
            key,
            F.coalesce(F.col("count"), F.lit(0)).alias("count"),
            "mean",
            "std",
            "min",
            "q25",
            "q50",
            "q75",
            "max",
            "_ord",
        )
        .orderBy("_ord")
        .drop("_ord")
    )


def value_counts(df: DataFrame, cols: Sequence[str], key: str) -> DataFrame:
    """``(key, value, _n)``: how often each value of each column occurs.

    Columns are counted apart, so that a task holds the values of one column
    only, however many columns have a value of their own in every row.
    """
    counts = [
        long_values(df, [c], key, numeric=False).groupBy(key, "value").agg(F.count(F.lit(1)).alias("_n")) for c in cols
    ]
    return reduce(DataFrame.union, counts)


def categorical_summary(df: DataFrame, cols: Sequence[str], key: str = "column_name") -> DataFrame:
    """count, distinct count, most frequent value (ties: smallest) and its count."""
    per_value = value_counts(df, cols, key)
    best = F.min(F.struct((-F.col("_n")).alias("neg"), F.col("value").alias("v")))
    per_col = per_value.groupBy(key).agg(
        F.sum("_n").alias("count"),
        F.count(F.lit(1)).alias("unique"),
        best.alias("_best"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in cols], f"{key} string")
    return names.join(per_col, key, "left").select(
        key,
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        F.col("unique").cast("bigint").alias("unique"),
        F.col("_best.v").alias("top"),
        (-F.col("_best.neg")).cast("bigint").alias("freq"),
    )


def describe_all(df: DataFrame, numeric_cols: Sequence[str]) -> DataFrame:
    """One row per column: numeric moments and quartiles, or categorical top value."""
    cat_cols = [c for c in df.columns if c not in numeric_cols]
    num = numeric_summary(df, numeric_cols).select(
        "column_name",
        F.lit("numeric").alias("kind"),
        "count",
        F.lit(None).cast("bigint").alias("unique"),
        F.lit(None).cast("string").alias("top"),
        F.lit(None).cast("bigint").alias("freq"),
        "mean",
        "std",
        "min",
        "q25",
        "q50",
        "q75",
        "max",
    )
    cat = categorical_summary(df, cat_cols).select(
        "column_name",
        F.lit("categorical").alias("kind"),
        "count",
        "unique",
        "top",
        "freq",
        *[F.lit(None).cast("double").alias(c) for c in ("mean", "std", "min", "q25", "q50", "q75", "max")],
    )
    return num.unionByName(cat)


def _edge(low: Column, step: Column, i: Column, high: Column, bins: int) -> Column:
    return F.when(i >= bins, high).otherwise(low + i.cast("double") * step)


def histograms(
    df: DataFrame, cols: Sequence[str], key: str = "column_name", *, bins: int = HIST_BINS
) -> DataFrame:
    """Equal-width bin counts per column, empty bins kept.

    Range is [min, max] of the non-missing values, or value +- 0.5 for a
    constant column.  Bins are left-closed and the last one also holds the
    maximum.  The per-column range table (one row per column) is broadcast.
    """
    longv = long_values(df, cols, key, numeric=True)
    ranges = longv.groupBy(key).agg(F.min("value").alias("_min"), F.max("value").alias("_max"))
    ranges = ranges.select(
        key,
        F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")).alias("_low"),
        F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max")).alias("_high"),
    ).withColumn("_step", (F.col("_high") - F.col("_low")) / F.lit(float(bins)))

    low, high, step, x = F.col("_low"), F.col("_high"), F.col("_step"), F.col("value")
    guess = F.least(
        F.greatest(F.floor((x - low) * (F.lit(float(bins)) / (high - low))), F.lit(0)),
        F.lit(bins - 1),
    )
    # Correct the arithmetic guess against the actual edges.
    down = F.when((guess > 0) & (x < _edge(low, step, guess, high, bins)), guess - 1).otherwise(guess)
    up = F.when(
        (down < bins - 1) & (x >= _edge(low, step, down + 1, high, bins)), down + 1
    ).otherwise(down)
    counted = (
        longv.join(F.broadcast(ranges), key)
        .select(key, up.cast("int").alias("bin"))
        .groupBy(key, "bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    grid = ranges.select(
        key, "_low", "_high", "_step", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin")
    )
    b = F.col("bin")
    return (
        grid.join(counted, [key, "bin"], "left")
        .select(
            key,
            b.alias("bin"),
            _edge(low, step, b, high, bins).alias("lower"),
            _edge(low, step, b + 1, high, bins).alias("upper"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        )
    )


def top_values(
    df: DataFrame, cols: Sequence[str], key: str = "column_name", *, k: int = TOP_K, spread: int = 64
) -> DataFrame:
    """The ``k`` most frequent values per column (ties: smallest value first).

    A column with very many distinct values (raw text, ids) must not land in
    one task, so values are first ranked inside ``spread`` hash buckets per
    column and only each bucket's local top ``k`` competes globally; the
    global top ``k`` is always among them, so the answer is exact.
    """
    longv = long_values(df, cols, key, numeric=False)
    counts = longv.groupBy(key, "value").agg(F.count(F.lit(1)).alias("count"))
    order = [F.desc("count"), F.asc("value")]
    local = (
        counts.withColumn("_b", F.pmod(F.xxhash64("value"), F.lit(spread)))
        .withColumn("_r", F.row_number().over(Window.partitionBy(key, "_b").orderBy(*order)))
        .where(F.col("_r") <= k)
    )
    return (
        local.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy(*order)))
        .where(F.col("rank") <= k)
        .select(key, F.col("rank").cast("int"), "value", "count")
    )


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered column pair over pairwise-complete rows.

    NULL (never an error or NaN) for fewer than two rows or a constant column.
    All pairs come out of one aggregate pass.
    """
    # Clean each column once (NaN -> NULL, as double) below the single aggregate.
    clean = df.select(*[_as_double(df, c).alias(f"_v{i}") for i, c in enumerate(cols)])
    vals = {c: F.col(f"_v{i}") for i, c in enumerate(cols)}
    aggs = []
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    for i, j in pairs:
        a, b = vals[cols[i]], vals[cols[j]]
        both = a.isNotNull() & b.isNotNull()
        aggs += [
            F.count_if(both).alias(f"n_{i}_{j}"),
            F.regr_sxy(a, b).alias(f"sxy_{i}_{j}"),
            F.regr_sxx(a, b).alias(f"sxx_{i}_{j}"),
            F.regr_syy(a, b).alias(f"syy_{i}_{j}"),
        ]
    wide = clean.agg(*aggs)
    cells = []
    for i, j in pairs:
        n, sxy, sxx, syy = (F.col(f"{p}_{i}_{j}") for p in ("n", "sxy", "sxx", "syy"))
        valid = (n >= 2) & (sxx > 0) & (syy > 0)
        corr = F.when(valid, F.lit(1.0) if i == j else sxy / F.sqrt(sxx * syy))
        for x, y in {(i, j), (j, i)}:
            cells.append(
                F.struct(
                    F.lit(cols[x]).alias("col_a"),
                    F.lit(cols[y]).alias("col_b"),
                    n.cast("bigint").alias("n_pairs"),
                    corr.alias("correlation"),
                )
            )
    return wide.select(F.explode(F.array(*cells)).alias("_c")).select("_c.*")


def boxplot_stats(df: DataFrame, cols: Sequence[str], key: str = "column_name") -> DataFrame:
    """Quartiles, 1.5 IQR whiskers, outlier counts, min and max per column."""
    longv = long_values(df, cols, key, numeric=True)
    quarts = exact_quantiles(longv, key, "value", QUARTILES, names=["q1", "median", "q3"])
    fences = quarts.select(
        key,
        "q1",
        "median",
        "q3",
        (F.col("q3") - F.col("q1")).alias("iqr"),
    ).select(
        "*",
        (F.col("q1") - 1.5 * F.col("iqr")).alias("_lo_fence"),
        (F.col("q3") + 1.5 * F.col("iqr")).alias("_hi_fence"),
    )
    x = F.col("value")
    # Values below the lower whisker are exactly those below the lower fence
    # (and likewise above), so one pass gives whiskers and outlier counts.
    per_col = (
        longv.join(F.broadcast(fences.select(key, "_lo_fence", "_hi_fence")), key)
        .groupBy(key)
        .agg(
            F.min(F.when(x >= F.col("_lo_fence"), x)).alias("lower_whisker"),
            F.max(F.when(x <= F.col("_hi_fence"), x)).alias("upper_whisker"),
            F.count_if(x < F.col("_lo_fence")).alias("n_low"),
            F.count_if(x > F.col("_hi_fence")).alias("n_high"),
            F.min(x).alias("min"),
            F.max(x).alias("max"),
        )
    )
    return fences.join(per_col, key).select(
        key,
        "q1",
        "median",
        "q3",
        "iqr",
        "lower_whisker",
        "upper_whisker",
        F.col("n_low").cast("bigint"),
        F.col("n_high").cast("bigint"),
        "min",
        "max",
    )
