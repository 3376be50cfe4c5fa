"""Accuracy of the merged sums: many rows, large offsets, missing values, constant columns."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fathom.operators.moments import summarise
from fathom.operators.profile import correlation_pairs
from fathom.operators.regression import collect_moments, ols_from_moments


def test_constant_column_among_many_rows_has_no_fit(spark):
    df = spark.range(50_000_000).select(F.lit(0.3).alias("x"), (F.col("id") % 7).cast("double").alias("y"))
    moments = collect_moments(df, {"x": F.col("x"), "y": F.col("y")})
    assert moments.cov[0, 0] == 0 and moments.mean[0] == 0.3
    assert ols_from_moments(moments, ["x"], "y") is None


def test_slope_of_a_column_with_a_large_offset(spark):
    df = spark.range(200_000).select((1.7e9 + F.col("id") % 100).alias("x"), (2.0 * (F.col("id") % 100) + 5).alias("y"))
    intercept, (slope,) = ols_from_moments(collect_moments(df, {"x": F.col("x"), "y": F.col("y")}), ["x"], "y")
    assert slope == pytest.approx(2, rel=1e-9) and intercept + slope * 1.7e9 == pytest.approx(5, abs=1e-4)


def test_merged_summaries_equal_one_over_all_rows():
    rng = np.random.default_rng(4)
    values = rng.normal(size=(900, 4)) * [1, 1e-3, 1e6, 0] + [0, 1e6, -1e7, 0.1]
    present = rng.random((900, 4)) < 0.8
    parts = summarise(values[:7], present[:7]) + summarise(values[7:500], present[7:500]) + summarise(values[500:], present[500:])
    for i in range(4):
        for j in range(4):
            both = present[:, i] & present[:, j]
            a, b = values[both, i], values[both, j]
            assert parts.n[i, j] == both.sum() and parts.mean[i, j] == pytest.approx(a.mean(), rel=1e-13)
            assert parts.square[i, j] == pytest.approx(((a - a.mean()) ** 2).sum() if i != 3 else 0, rel=1e-8, abs=0)
            assert parts.cross[i, j] == pytest.approx(((a - a.mean()) * (b - b.mean())).sum() if 3 not in (i, j) else 0, rel=1e-6, abs=1e-6)


def test_correlation_over_complete_pairs_only(spark):
    rows = [(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, None, 7.0), (None, 1.0, 5.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    found = {(r.a, r.b): (r.n, r.r) for r in correlation_pairs(df, ["a", "b", "c"]).collect()}
    assert found["a", "b"] == (2, pytest.approx(1.0)) and found["b", "a"] == found["a", "b"]
    assert found["b", "c"] == (3, None) and found["a", "a"] == (3, 1.0)
    assert {r.n for r in correlation_pairs(df.where("false"), ["a", "b"]).collect()} == {0}
