import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fathom.operators.calibration import calibrated, fit_calibration, rising_means


def test_rising_means_are_the_nearest_ones():
    means, weights = np.array([0.5, 0.25, 1.0, 0.0, 0.75]), np.array([1.0, 3.0, 2.0, 2.0, 1.0])
    found = rising_means(means, weights)
    grid = np.arange(0, 1.0625, 0.0625)
    best = min((weights @ (np.array(v) - means) ** 2) for v in itertools.combinations_with_replacement(grid, 5))
    assert (np.diff(found) >= 0).all() and weights @ (found - means) ** 2 <= best + 1e-12
    assert weights @ found == pytest.approx(weights @ means)


def test_calibration_recovers_known_probabilities(spark):
    rng = np.random.default_rng(1)
    margin = rng.normal(0, 2, 20_000)
    label = (rng.random(20_000) < 1 / (1 + np.exp(-margin))).astype(int)
    rows = spark.createDataFrame([("m", float(a), int(b)) for a, b in zip(margin, label)] + [("m", None, 1), ("one", 0.5, 1)], "model string, margin double, label int")
    steps = fit_calibration(rows)
    asked = spark.createDataFrame([(v,) for v in (-99.0, -2.0, -1.0, 0.0, 1.0, 2.0, 99.0)], "v double").crossJoin(steps)
    found = {(r.model, r.v): r.p for r in asked.select("model", "v", calibrated(F.col("v"), F.col("steps")).alias("p")).collect()}
    line = [found["m", v] for v in (-99.0, -2.0, -1.0, 0.0, 1.0, 2.0, 99.0)]
    assert line == sorted(line) and line[0] < 0.05 and line[-1] > 0.95
    assert line[1:-1] == pytest.approx([1 / (1 + math.exp(-v)) for v in (-2, -1, 0, 1, 2)], abs=0.06)
    assert {p for (m, _), p in found.items() if m == "one"} == {1.0}
