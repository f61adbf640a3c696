import numpy as np
import pandas as pd
import pytest

from riskfold.operators.drift import feature_drift
from riskfold.plans.monitoring import backtest_label, drift_report

TX = "TransactionId string, CustomerId string, Amount double, Value long, TransactionStartTime string, ChannelId string"


def customers(seed, n, shift, channels):
    draw = np.random.default_rng(seed)
    spend = np.round(draw.normal(100 + shift, 30, n), 1)
    spend[::17] = np.nan
    return pd.DataFrame({"spend": spend, "visits": draw.integers(1, 5, n), "channel": draw.choice(channels, n)})


def frame(spark, table):
    rows = [(None if np.isnan(s) else float(s), int(v), c) for s, v, c in table.itertuples(index=False)]
    return spark.createDataFrame(rows, "spend double, visits long, channel string")


def expected_drift(old, new):
    edges = np.unique(np.nanquantile(old.spend, [0, 0.2, 0.4, 0.6, 0.8, 1]))
    out = {}
    for feature in old:
        named = []
        for table in (old, new):
            if feature == "spend":
                place = np.searchsorted(edges[1:-1], table.spend, side="left").astype(str)
                named.append(np.where(table.spend.isna(), "Missing", place))
            else:
                named.append([str(v) if v is not None else "Missing" for v in table[feature]])
        counts = [pd.Series(n).value_counts() for n in named]
        keys = set(counts[0].index) | set(counts[1].index) | ({str(i) for i in range(5)} if feature == "spend" else set())
        shares = {k: [(c.get(k, 0) + 0.5) / (c.sum() + 0.5 * len(keys)) for c in counts] for k in keys}
        psi = {k: (b - a) * np.log(b / a) for k, (a, b) in shares.items()}
        out |= {(feature, k): (counts[0].get(k, 0), counts[1].get(k, 0), psi[k], sum(psi.values())) for k in keys}
    return out


def test_drift_matches_pandas(spark):
    old = customers(1, 300, 0, ["web", "pos", None])
    new = customers(2, 200, 500, ["web", "kiosk"])
    got = feature_drift(frame(spark, old), frame(spark, new), list(old)).collect()
    want = expected_drift(old, new)
    assert {(r.feature, r.bucket) for r in got} == set(want)
    for r in got:
        assert (r.baseline_customers, r.current_customers) == want[r.feature, r.bucket][:2]
        assert (r.psi, r.feature_psi) == pytest.approx(want[r.feature, r.bucket][2:])
        assert (r.lower is None) == (r.feature != "spend" or r.bucket == "Missing")


def transactions(later_value=5):
    """Made-up payments of 30 customers from January on; every third one comes back in May."""
    rows = [
        (f"T{i}-{k}", f"C{i}", 10.0 * i, 10 * i, f"2024-0{1 + (i + k) % 3}-1{k}T00:00:00Z", "web")
        for i in range(30)
        for k in range(1 + i % 4)
    ]
    rows += [(f"L{i}", f"C{i}", 1.0, later_value * i, "2024-05-01T00:00:00Z", "web") for i in range(0, 30, 3)]
    return rows + [("N", "C0", 1.0, 7, "no time", "web"), ("X", "new", 1.0, 7, "2024-04-01", "web")]


def test_later_rows_move_only_the_outcome(spark):
    def run(later_value):
        rows = backtest_label(spark.createDataFrame(transactions(later_value), TX)).collect()
        return {r.CustomerId: tuple(r)[1:] for r in rows}

    one, other = run(5), run(900)
    assert set(one) == {f"C{i}" for i in range(30)}
    assert {k: v[:5] for k, v in one.items()} == {k: v[:5] for k, v in other.items()}
    assert (one["C3"][5:], other["C3"][5:], one["C4"][5:]) == ((1, 15), (1, 2700), (0, 0))
    assert one["C3"][:3] == (pytest.approx(19, abs=60), 4, 120)


def test_periods_are_computed_from_their_own_rows(spark):
    tx = spark.createDataFrame(transactions(), TX)
    rows = drift_report(tx, ("2024-01-01", "2024-04-01"), ("2024-04-01", "2024-07-01")).collect()
    recency = {r.bucket: (r.baseline_customers, r.current_customers) for r in rows if r.feature == "recency"}
    assert sum(b for b, _ in recency.values()) == 30 and sum(c for _, c in recency.values()) == 11
    assert {r.feature for r in rows} >= {"total_amount", "recency", "most_common_ChannelId"}
