import math

import numpy as np
import pytest

from fathom.plans import shells as S
from tests.oracle import assert_matches, duck_rows

SQL_JOBS = [
    ("shell_column_stats", S.SHELL_COLUMN_STATS_SQL),
    ("shell_quartiles", S.SHELL_QUARTILES_SQL),
    ("shell_correlation_matrix", S.SHELL_CORRELATION_MATRIX_SQL),
    ("shell_histograms", S.SHELL_HISTOGRAMS_SQL),
    ("shell_rings_profile", S.SHELL_RINGS_PROFILE_SQL),
    ("shell_standardize", S.SHELL_STANDARDIZE_SQL),
    ("shell_power_features", S.SHELL_POWER_FEATURES_SQL),
    ("shell_kfold_assign", S.SHELL_KFOLD_ASSIGN_SQL),
    ("iqr_outlier_filter", S.IQR_OUTLIER_FILTER_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,sql", SQL_JOBS)
def test_matches_sql(spark, request, folder, name, sql):
    d = request.getfixturevalue(folder)
    assert_matches(getattr(S, name)(spark, d), d, sql)


def _complete(d):
    cols = ", ".join(S.SHELL_COLUMNS)
    _, rows = duck_rows(d, f"SELECT {cols} FROM abalone_shells WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in S.SHELL_COLUMNS))
    return np.array(rows, dtype=float)


def test_ols_matches_numpy(spark, sf001):
    a = _complete(sf001)
    X = np.column_stack([np.ones(len(a)), a[:, :7]])
    beta, *_ = np.linalg.lstsq(X, a[:, 7], rcond=None)
    got = {r.term: r.coefficient for r in S.shell_ols_fit(spark, sf001).collect()}
    assert list(got) == ["intercept"] + S.SHELL_MEASURES
    assert np.allclose([got[t] for t in got], beta, rtol=1e-6, atol=1e-6)
    err = S.shell_regression_error(spark, sf001).first()
    resid = a[:, 7] - X @ beta
    assert err.n == len(a)
    assert err.mse == pytest.approx(np.mean(resid**2), rel=1e-6)
    assert err.r_squared == pytest.approx(1 - np.sum(resid**2) / np.sum((a[:, 7] - a[:, 7].mean()) ** 2), rel=1e-6)
    preds = S.shell_ring_predictions(spark, sf001)
    assert preds.count() == len(a)
    assert abs(sum(r.residual for r in preds.collect())) < 1e-6 * len(a)


def test_quartiles_approx_within_rank_error(spark, sf001):
    exact = {r.column: r for r in S.shell_quartiles(spark, sf001).collect()}
    for r in S.shell_quartiles_approx(spark, sf001).collect():
        _, vals = duck_rows(sf001, f"SELECT {r.column} FROM abalone_shells WHERE {r.column} IS NOT NULL ORDER BY 1")
        v = [x[0] for x in vals]
        n = len(v)
        assert r.n == n == exact[r.column].n
        for q, got in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1
        assert r.q1 <= r.median <= r.q3


def test_kfold_sizes_and_partition_independence(spark, sf001):
    a = S.shell_kfold_assign(spark, sf001, k=5, seed=7)
    sizes = sorted(r["count"] for r in a.groupBy("fold").count().collect())
    n = sum(sizes)
    assert max(sizes) - min(sizes) <= 1 and n == a.select("shell_id").distinct().count()
    b = S.shell_kfold_assign(spark, sf001, k=5, seed=7)
    assert sorted(a.collect()) == sorted(b.repartition(3).collect())
    c = S.shell_kfold_assign(spark, sf001, k=5, seed=8)
    assert sorted(a.collect()) != sorted(c.collect())


def test_correlated_pruning_drops_diameter_or_length(spark, sf001):
    rows = {r.measure: r for r in S.correlated_column_pruning(spark, sf001).collect()}
    assert len(rows) == 7
    dropped = [m for m, r in rows.items() if not r.kept]
    assert dropped and all(rows[m].dropped_for in rows for m in dropped)


def test_cv_regression_shape(spark, sf001):
    rows = S.shell_age_cv_regression(spark, sf001).collect()
    assert len(rows) == 35
    assert sum(1 for r in rows if r.is_best) == 5
    n_total = sum(r.n_valid for r in rows if r.setting == 1)
    sizes = sorted(r.n_valid for r in rows if r.setting == 1)
    assert sizes[-1] - sizes[0] <= 1 and n_total > 0
    best = [r for r in rows if r.is_best][0]
    assert best.mean_rmse < 3.5


def test_cv_coefficients_predict_rings(spark, sf001):
    coefs = {r.term: r.coefficient for r in S.shell_cv_coefficients(spark, sf001).collect()}
    assert "intercept" in coefs and len(coefs) == 13
    rows = S._cv_table(spark, sf001, 5, 42).select(*S.POLY_MEASURES, "rings").collect()
    a = np.array([tuple(r) for r in rows], dtype=float)
    X = np.column_stack([a[:, :6], a[:, :6] ** 2])
    pred = coefs["intercept"] + X @ np.array([coefs[n] for n in list(coefs)[1:]])
    best = [r for r in S.shell_age_cv_regression(spark, sf001).collect() if r.is_best][0]
    assert np.sqrt(np.mean((pred - a[:, 6]) ** 2)) < best.mean_rmse * 1.2
