import numpy as np
import pytest
from riskfold.llm.vector_dedup import similar_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, links string"


def near(base, cosine, draw):
    """A vector at exactly this cosine from ``base``."""
    base = base / np.linalg.norm(base)
    side = draw.standard_normal(len(base))
    side -= side @ base * base
    return cosine * base + np.sqrt(1 - cosine**2) * side / np.linalg.norm(side)


def vectors():
    draw = np.random.default_rng(3)
    rows = list(draw.standard_normal((300, 64)))
    rows += [near(rows[i % 40], draw.uniform(0.8, 1), draw) for i in range(400)]
    rows += [near(rows[0], 0.995, draw) for _ in range(200)] + [rows[1] * 3] * 50
    return np.array(rows, np.float32)


def brute_force(rows):
    unit = rows.astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    return linked


def result(spark, rows):
    return {r[0]: tuple(r)[1:] for r in similar_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_far_copies_link_at_once(spark):
    draw = np.random.default_rng(8)
    base = draw.standard_normal(64)
    rows = [(i, (base * (i + 1)).tolist(), 0, "") for i in range(30)]
    assert result(spark, rows) == {i: (29, 0, i == 0) for i in range(30)}


def test_odd_vectors_link_with_nothing(spark):
    good = [1.0, 2.0, 3.0, 4.0]
    odd = [None, [0.0] * 4, [1.0, None, 3.0, 4.0], [float("nan"), 2.0, 3.0, 4.0], [float("inf"), 2.0, 3.0, 4.0], [], [1.0, 2.0]]
    rows = [(i, v, 0, "") for i, v in enumerate(odd)] + [(i, good, 0, "") for i in (20, 21, 22, 22)] + [(None, good, 0, "")]
    got = result(spark, rows)
    assert {got[i] for i in range(len(odd))} == {(0, i, True) for i in range(len(odd))}
    assert (got[20], got[21], got[22], got[None]) == ((2, 20, True), (2, 20, False), (2, 20, False), (0, None, True))
    assert result(spark, rows[:7])[3] == (0, 3, True)
    assert result(spark, []) == {}
