import numpy as np
import pytest
from pyspark.sql import functions as F

from riskfold.functions.ordinals import exact_quantiles, prefix_sums


def test_prefix_sums_match_sorted_counts(spark):
    rng = np.random.default_rng(1)
    vals = rng.integers(0, 50, size=2000)
    grp = rng.integers(0, 3, size=2000)
    df = spark.createDataFrame([(int(g), int(v)) for g, v in zip(grp, vals)], "g int, v long")
    counts = df.groupBy("g", "v").agg(F.count(F.lit(1)).alias("n"))
    out = prefix_sums(counts, ["g"], ["v"], ["n"], n_buckets=8).collect()
    for r in out:
        members = vals[grp == r.g]
        assert r.n_before == int((members < r.v).sum())
        assert r.n_total == len(members)


@pytest.mark.parametrize("n", [1, 2, 7, 1000])
def test_exact_quantiles_match_numpy(spark, n):
    rng = np.random.default_rng(n)
    vals = np.round(rng.normal(size=n) * 100, 1)
    probs = [0.0, 0.2, 0.25, 0.5, 0.6000000000000001, 0.75, 1.0]
    df = spark.createDataFrame([("a", float(v)) for v in vals] + [("a", None)], "k string, x double")
    got = exact_quantiles(df.repartition(4), "k", "x", probs).first()
    want = np.quantile(vals, probs)
    assert got.n == n
    for i, w in enumerate(want):
        assert got[f"q_{i}"] == pytest.approx(w, rel=1e-12, abs=1e-12)
