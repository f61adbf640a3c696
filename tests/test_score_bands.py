import pytest

from riskfold.operators.score_bands import score_bands

SCHEMA = "credit_score int, risk_probability double, lapsed boolean"


def bands(spark, rows):
    return {r["score_from"]: tuple(r)[1:] for r in score_bands(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_bands_compare_predicted_and_actual_risk(spark):
    rows = [(300, 1.0, True), (349, 0.9, True), (350, 0.9, False), (800, 0.1, False), (850, 0.0, True), (None, None, True)]
    found = bands(spark, rows)
    assert sorted(found) == [300, 350, 800]
    assert found[300] == pytest.approx((2, 2, 1.0, 0.95, 2 / 3, 0.0, 2 / 3))
    assert found[350] == pytest.approx((1, 0, 0.0, 0.9, 2 / 3, 0.5, 2 / 3))
    assert found[800] == pytest.approx((2, 1, 0.5, 0.05, 1.0, 1.0, 2 / 3))


def test_no_separation_without_both_groups(spark):
    assert bands(spark, [(500, 0.5, False), (700, 0.25, False)]) == {
        500: (1, 0, 0.0, 0.5, None, 0.5, None),
        700: (1, 0, 0.0, 0.25, None, 1.0, None),
    }
    assert bands(spark, []) == {}
