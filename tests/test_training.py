import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from riskfold.plans import training as T


def _vectors(spark, n=300, seed=11):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 4))
    y = (x[:, 0] - x[:, 1] + 0.3 * rng.normal(size=n) > 0).astype(int)
    rows = [(f"c{i}", Vectors.dense(x[i]), int(y[i]), 1.0) for i in range(n)]
    return spark.createDataFrame(rows, ["CustomerId", "features", "label", "weight"]).coalesce(1)


def test_grid_point_names():
    assert T.grid_point_text({"C": 1.0}) == "model__C=1.0"
    assert T.grid_point_text({"n_estimators": 100, "max_depth": None}) == "model__max_depth=None,model__n_estimators=100"
    assert len([p for fam in T.FAMILIES for p in T.GRIDS[fam]]) == 13


def test_logistic_regparam_scaling(spark):
    clf = T.make_classifier("logistic_regression", {"C": 10.0}, 250.0)
    assert clf.getRegParam() == pytest.approx(1 / 2500) and clf.getStandardization() is False
