"""Small hand-worked cases for the operators, and the behaviours chosen where simpler code goes wrong."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fathom.functions.hashing import portable_hash
from fathom.operators.regression import collect_moments, gradient_descent, ols_from_moments, standardized_system, unscale
from fathom.operators.split import balance_groups, kfold_assign, minibatch_assign


def test_least_squares_and_descent_cases(spark):
    df = spark.createDataFrame([(1.0, 3.0), (2.0, 5.0), (3.0, 7.0)], "x double, y double")
    m = collect_moments(df, {"x": F.col("x"), "y": F.col("y")})
    intercept, (slope,) = ols_from_moments(m, ["x"], "y")
    assert intercept == pytest.approx(1.0) and slope == pytest.approx(2.0)
    G, c, _, mx, sx, my, sy = standardized_system(m, ["x"], "y")
    start = np.array([0.3, -0.7])
    assert np.allclose(gradient_descent(G, c, start, 1.0, 10), start)
    beta = gradient_descent(G, c, start, 0.1, 2000)
    a, w = unscale(beta, mx, sx, my, sy)
    assert a == pytest.approx(1.0) and w[0] == pytest.approx(2.0)


def test_fold_sizes_and_group_balance(spark):
    df = spark.range(12).select(F.col("id"))
    sizes = sorted((r.fold, r["count"]) for r in kfold_assign(df, ["id"], 5, 1).groupBy("fold").count().collect())
    assert [c for _, c in sizes] == [3, 3, 2, 2, 2]
    rows = [("g1", i % 2, i) for i in range(4)] + [("g2", i % 2, 10 + i) for i in range(6)] + [("g3", i % 2, 100 + i) for i in range(20)]
    g = spark.createDataFrame(rows, "grp string, label int, id long")
    kept = {r.grp: r["count"] for r in balance_groups(g, "grp", "label", ["id"], 3).groupBy("grp").count().collect()}
    assert kept == {"g1": 4, "g2": 4, "g3": 4}


def test_epochs_reshuffle_and_repeats_differ(spark):
    df = spark.range(40).select("id")
    a = {(r.epoch, r.id): (r.batch, r.slot) for r in minibatch_assign(df, ["id"], 2, 16, 5).collect()}
    assert [a[(1, i)] for i in range(40)] != [a[(2, i)] for i in range(40)]
    h1 = [r[0] for r in df.select(portable_hash(5, F.lit(0), "id")).collect()]
    h2 = [r[0] for r in df.select(portable_hash(5, F.lit(1), "id")).collect()]
    assert h1 != h2
