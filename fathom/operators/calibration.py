"""Probabilities from the decision values of a classifier.

A calibration is a non-decreasing step function for each model. Decision values are
first averaged in bins of about equal size, whose number is fixed, so fitting the
steps takes a small table however many rows there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fathom.session import ship_package

#: Bins of decision values per model.
BINS = 200


def rising_means(means: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing values nearest to ``means`` by weighted squares: neighbours that fall are pooled."""
    pools: list[tuple[float, float, int]] = []
    for mean, weight in zip(means, weights, strict=True):
        pool = (float(mean), float(weight), 1)
        while pools and pools[-1][0] >= pool[0]:
            m, w, n = pools.pop()
            total = w + pool[1]
            pool = ((m * w + pool[0] * pool[1]) / total, total, n + pool[2])
        pools.append(pool)
    return np.repeat([m for m, _, _ in pools], [n for _, _, n in pools])


def fit_calibration(scored: DataFrame, bins: int = BINS) -> DataFrame:
    """One row per model of ``scored`` (model, margin, label 0 or 1): the array ``steps`` of (margin, probability).

    A step holds from its margin on. Rows without a margin are left out.
    """
    ship_package(scored.sparkSession)
    scored = scored.where("margin is not null")
    cuts = scored.groupBy("model").agg(F.array_distinct(F.percentile_approx("margin", [k / bins for k in range(1, bins)], 100 * bins)).alias("cuts"))
    place = F.size(F.filter("cuts", lambda cut: cut < F.col("margin")))
    binned = scored.join(F.broadcast(cuts), "model").groupBy("model", place.alias("bin")).agg(
        F.min("margin").alias("margin"), F.avg("label").alias("share"), F.count("*").cast("double").alias("n")
    )

    def rise(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("margin")
        return part.assign(probability=rising_means(part["share"].to_numpy(), part["n"].to_numpy()))[["model", "margin", "probability"]]

    steps = binned.groupBy("model").applyInPandas(rise, "model string, margin double, probability double")
    return steps.groupBy("model").agg(F.array_sort(F.collect_list(F.struct("margin", "probability"))).alias("steps"))


def calibrated(margin: Column, steps: Column) -> Column:
    """The probability of the last step at or below ``margin``; below all steps, that of the first."""
    below = F.filter(steps, lambda step: step["margin"] <= margin)
    return F.coalesce(F.array_max(below)["probability"], F.get(steps, F.lit(0))["probability"])
