"""Linear regression from distributed sufficient statistics.

A least-squares fit and every full-batch gradient step depend on the data only
through n, the column means and the centred cross-product sums. One aggregate therefore
serves every step, every learning-rate setting and every fold: the driver only
ever sees (d + 1) x (d + 1) numbers, and a 100,000-step descent is a matrix
power, not 100,000 Spark jobs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fathom.operators.moments import pair_moments


@dataclass
class Moments:
    """Row count, means and centred cross-product sums of columns."""

    names: list[str]
    n: float
    mean: np.ndarray
    centred: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        """The moments over the rows of both."""
        n = self.n + other.n
        gap = other.mean - self.mean
        centred = self.centred + other.centred + np.outer(gap, gap) * self.n * other.n / max(n, 1)
        return Moments(self.names, n, self.mean + gap * other.n / max(n, 1), centred)

    @property
    def cov(self) -> np.ndarray:
        """Population covariances; a constant column has exactly none."""
        return self.centred / max(self.n, 1)

    def index(self, name: str) -> int:
        return self.names.index(name)


def collect_group_moments(df: DataFrame, group_col: str | None, cols: dict[str, Column]) -> dict[str, Moments]:
    """Moments per value (as text) of a low-cardinality group column such as a fold. The columns must hold no nulls."""
    found = pair_moments(df, list(cols.values()), group_col)
    return {g: Moments(list(cols), float(m.n[0, 0]), np.diag(m.mean), m.cross) for g, m in found.items()}


def collect_moments(df: DataFrame, cols: dict[str, Column]) -> Moments:
    """Moments over all rows (a single row reaches the driver)."""
    empty = Moments(list(cols), 0.0, np.zeros(len(cols)), np.zeros((len(cols), len(cols))))
    return collect_group_moments(df, None, cols).get("", empty)


def ols_from_moments(m: Moments, features: list[str], target: str, rcond: float = 1e-10):
    """Least squares with an intercept from centred moments.

    Returns (intercept, coefficients) or None when there are fewer rows than
    terms or the centred design is singular.
    """
    if m.n < len(features) + 1:
        return None
    idx = [m.index(f) for f in features]
    t = m.index(target)
    C = m.cov
    Cxx = C[np.ix_(idx, idx)]
    cxy = C[idx, t]
    scale = np.sqrt(np.clip(np.diag(Cxx), 0, None))
    if np.any(scale <= 0):
        return None
    R = Cxx / np.outer(scale, scale)
    if np.linalg.matrix_rank(R, tol=rcond) < len(features) or np.linalg.cond(R) > 1.0 / rcond:
        return None
    beta = np.linalg.solve(Cxx, cxy)
    intercept = m.mean[t] - float(beta @ m.mean[idx])
    return float(intercept), [float(b) for b in beta]


def linear_predictor(intercept: float, coefs: dict[str, float]) -> Column:
    """intercept + sum(coef * column) as a JVM expression (no UDF)."""
    expr = F.lit(float(intercept))
    for name, b in coefs.items():
        expr = expr + F.lit(float(b)) * F.col(f"`{name}`").cast("double")
    return expr


def standardized_system(m: Moments, features: list[str], target: str):
    """Gram matrix G = X'X/n and c = X'y/n of [1, standardised features] and the standardised target.

    Standardisation uses the moments' own mean and population sd; a constant
    column becomes 0. Returns (G, c, yy) with yy = y'y/n, and the statistics used.
    """
    idx = [m.index(f) for f in features]
    t = m.index(target)
    mean = m.mean
    cov = m.cov
    sd = np.sqrt(np.clip(np.diag(cov), 0, None))
    inv = np.where(sd[idx] > 0, 1.0 / np.where(sd[idx] > 0, sd[idx], 1.0), 0.0)
    sy = sd[t]
    invy = 1.0 / sy if sy > 0 else 0.0
    d = len(idx)
    G = np.zeros((d + 1, d + 1))
    G[0, 0] = 1.0
    Czz = cov[np.ix_(idx, idx)] * np.outer(inv, inv)
    G[1:, 1:] = Czz
    c = np.zeros(d + 1)
    c[1:] = cov[idx, t] * inv * invy
    yy = cov[t, t] * invy * invy
    return G, c, yy, mean[idx], sd[idx], mean[t], sy


def gradient_descent(G: np.ndarray, c: np.ndarray, start: np.ndarray, rate: float, steps: int) -> np.ndarray:
    """``steps`` full-batch steps b <- b - rate * 2 (G b - c) of mean squared error.

    The update is affine, so the result is a power of one (d+2)x(d+2) matrix,
    taken by repeated squaring.
    """
    d = len(c)
    A = np.zeros((d + 1, d + 1))
    A[:d, :d] = np.eye(d) - 2.0 * rate * G
    A[:d, d] = 2.0 * rate * c
    A[d, d] = 1.0
    with np.errstate(all="ignore"):
        P = np.linalg.matrix_power(A, int(steps))
        out = P @ np.append(start, 1.0)
    return out[:d]


def unscale(beta: np.ndarray, mx: np.ndarray, sx: np.ndarray, my: float, sy: float):
    """Standardised coefficients back to raw units.

    b_j = beta_j * sy / sx_j (0 for a constant feature) and
    b_0 = my + sy * beta_0 - sum(b_j * mx_j).
    """
    w = np.where(sx > 0, beta[1:] * sy / np.where(sx > 0, sx, 1.0), 0.0)
    a = my + sy * beta[0] - float(w @ mx)
    return float(a), w


def sse_from_moments(m: Moments, features: list[str], target: str, a: float, w: np.ndarray) -> float:
    """Sum of (y - a - w.x)^2 over the rows that ``m`` summarises."""
    idx = [m.index(f) for f in features]
    t = m.index(target)
    C = m.centred
    with np.errstate(all="ignore"):
        bias = m.mean[t] - a - float(w @ m.mean[idx])
        return float(C[t, t] - 2 * float(w @ C[idx, t]) + float(w @ C[np.ix_(idx, idx)] @ w) + m.n * bias * bias)
