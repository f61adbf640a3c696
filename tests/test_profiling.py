import math

import numpy as np
import pandas as pd
import pytest

from riskfold.operators import profiling as prof

SCHEMA = "Id string, Cat string, A double, B long, K long"


def _frame(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(300):
        a = float(np.round(rng.normal() * 10, 2))
        if i % 17 == 0:
            a = float("nan")
        if i % 23 == 0:
            a = None
        b = None if i % 31 == 0 else int(rng.integers(0, 9))
        cat = [" x", "y", "Y", "z", None, ""][i % 6]
        rows.append((f"id{i}", cat, a, b, 4))
    return spark.createDataFrame(rows, SCHEMA), pd.DataFrame(rows, columns=["Id", "Cat", "A", "B", "K"])


def test_overview_and_missing(spark):
    df, pdf = _frame(spark)
    ov = {r.column_name: r for r in prof.table_overview(df).collect()}
    assert ov["A"].non_null == int(pdf["A"].notna().sum())
    assert ov["Cat"].non_null == int(pdf["Cat"].notna().sum())
    assert ov["Id"].row_count == 300 and ov["Id"].column_count == 5 and ov["B"].data_type == "bigint"
    miss = prof.missing_report(df).collect()
    want = pdf.isna().sum()
    want = want[want > 0].sort_values(ascending=False)
    assert [(r.column_name, r.missing) for r in miss] == list(want.items())
    assert miss[0].percent == round(100 * want.iloc[0] / 300, 2)


def test_numeric_summary_matches_pandas(spark):
    df, pdf = _frame(spark)
    got = {r.column_name: r for r in prof.numeric_summary(df, ["A", "B", "K"]).collect()}
    for c in ["A", "B", "K"]:
        s = pdf[c].dropna().astype(float)
        r = got[c]
        assert r["count"] == len(s)
        assert r.mean == pytest.approx(s.mean())
        assert r.std == pytest.approx(s.std(), abs=1e-9)
        for name, q in [("q25", 0.25), ("q50", 0.5), ("q75", 0.75)]:
            assert r[name] == pytest.approx(s.quantile(q), rel=1e-12)


def test_categorical_summary(spark):
    df, pdf = _frame(spark)
    r = {x.column_name: x for x in prof.categorical_summary(df, ["Cat"]).collect()}["Cat"]
    vc = pdf["Cat"].dropna().value_counts()
    top = sorted(vc[vc == vc.max()].index)[0]
    assert (r["count"], r.unique, r.top, r.freq) == (vc.sum(), len(vc), top, vc.max())


def test_histograms_match_numpy(spark):
    df, pdf = _frame(spark)
    got = prof.histograms(df, ["A", "K"]).collect()
    for c in ["A", "K"]:
        s = pdf[c].dropna().astype(float).to_numpy()
        lo, hi = s.min(), s.max()
        rng = (lo - 0.5, hi + 0.5) if lo == hi else (lo, hi)
        counts, edges = np.histogram(s, bins=50, range=rng)
        mine = sorted((r.bin, r["count"], r.lower) for r in got if r.column_name == c)
        assert [m[1] for m in mine] == counts.tolist()
        assert [m[2] for m in mine] == pytest.approx(edges[:-1].tolist())


def test_top_values_order(spark):
    df, pdf = _frame(spark)
    rows = prof.top_values(df, ["Cat"], k=3).collect()
    vc = pdf["Cat"].dropna().value_counts()
    want = sorted(vc.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
    assert [(r.value, r["count"]) for r in sorted(rows, key=lambda r: r.rank)] == want


def test_correlations_pairwise_and_constant(spark):
    df, pdf = _frame(spark)
    got = {(r.col_a, r.col_b): r for r in prof.correlation_matrix(df, ["A", "B", "K"]).collect()}
    assert len(got) == 9
    pair = pdf[["A", "B"]].dropna()
    assert got[("A", "B")].correlation == pytest.approx(pair["A"].corr(pair["B"]), rel=1e-9)
    assert got[("A", "B")].n_pairs == len(pair) == got[("B", "A")].n_pairs
    assert got[("A", "A")].correlation == 1.0
    assert got[("K", "A")].correlation is None and got[("K", "K")].correlation is None


def test_boxplot(spark):
    df, pdf = _frame(spark)
    r = {x.column_name: x for x in prof.boxplot_stats(df, ["A"]).collect()}["A"]
    s = pdf["A"].dropna()
    q1, q3 = s.quantile(0.25), s.quantile(0.75)
    iqr = q3 - q1
    inside = s[(s >= q1 - 1.5 * iqr) & (s <= q3 + 1.5 * iqr)]
    assert r.lower_whisker == inside.min() and r.upper_whisker == inside.max()
    assert r.n_low == int((s < inside.min()).sum()) and r.n_high == int((s > inside.max()).sum())
    assert not math.isnan(r.iqr)


def test_values_of_each_column_are_counted_apart(spark):
    rows = spark.createDataFrame([("a", "x"), ("a", None), ("b", "x")], "one string, other string")
    counts = prof.value_counts(rows, ["one", "other"], "column_name")
    assert sorted(map(tuple, counts.collect())) == [("one", "a", 2), ("one", "b", 1), ("other", "x", 2)]
    # One aggregate for each column, so none holds the values of all of them.
    summary = prof.categorical_summary(rows, ["one", "other"])
    assert summary._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [") == 3
