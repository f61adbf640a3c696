import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from riskfold.plans.training import make_classifier


def optimum(x, y, w, C):
    """Weighted L2 logistic regression by Newton's method: coefficients, then the intercept."""
    x = np.column_stack([x, np.ones(len(x))])
    penalty = np.append(np.full(x.shape[1] - 1, 1 / C), 0)
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        gradient = x.T @ (w * (p - y)) + penalty * beta
        beta -= np.linalg.solve((x * (w * p * (1 - p))[:, None]).T @ x + np.diag(penalty), gradient)
    return beta


def test_fit_reaches_the_optimum(spark):
    rng = np.random.default_rng(3)
    n, C = 400, 0.5
    x = rng.normal(size=(n, 5))
    x[:, 4] = x[:, 3]  # an exactly collinear pair, as in the customer features
    y = (x @ np.array([1.0, -2.0, 0.5, 0.3, 0.3]) + rng.normal(size=n) > 0).astype(float)
    w = np.where(y == 1, n / (2 * y.sum()), n / (2 * (n - y.sum())))
    rows = [(Vectors.dense(x[i]), float(y[i]), float(w[i])) for i in range(n)]
    df = spark.createDataFrame(rows, ["features", "label", "weight"]).repartition(3)
    model = make_classifier("logistic_regression", {"C": C}, float(w.sum())).fit(df)
    assert [*model.coefficients, model.intercept] == pytest.approx(optimum(x, y, w, C), abs=1e-5)
