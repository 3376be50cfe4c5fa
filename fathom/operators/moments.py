"""Means and centred sums of products of many columns at once.

Each task turns a batch of rows into one matrix product, taken around the
batch's own means, and merges the result into what it already has. Two summaries
merge exactly as one over all their rows would be, so neither a large offset of
a column nor the number of rows costs accuracy, and a constant column has a
variance of exactly zero. Tasks pass on one row per group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fathom.session import ship_package

#: A centred sum of squares below this share of the plain one may be rounding only, and is computed anew.
DOUBTFUL = 1e-9


@dataclass
class PairMoments:
    """Sums over the rows in which both columns of a pair are present, as matrices over all pairs.

    ``mean[i, j]`` and ``square[i, j]`` are the mean and the centred sum of
    squares of column i over the rows that also have column j.
    """

    n: np.ndarray
    mean: np.ndarray
    square: np.ndarray
    cross: np.ndarray

    def __add__(self, other: PairMoments) -> PairMoments:
        n = self.n + other.n
        gap = other.mean - self.mean
        both = self.n * other.n / np.maximum(n, 1)
        return PairMoments(
            n, self.mean + gap * other.n / np.maximum(n, 1), self.square + other.square + gap * gap * both, self.cross + other.cross + gap * gap.T * both
        )


def _centred(x: np.ndarray) -> tuple[float, np.ndarray]:
    """The mean and what is left of each value; equal values leave exactly zero."""
    rest = x - x[0]
    mean = rest.mean()
    return x[0] + mean, rest - mean


def summarise(values: np.ndarray, present: np.ndarray) -> PairMoments:
    """Moments of the columns of a matrix, where ``present`` (0 or 1) marks the values that count."""
    columns = range(values.shape[1])
    first = values[present.argmax(axis=0), columns]
    x = np.where(present, values - first, 0.0)
    middle = x.sum(axis=0) / np.maximum(1, present.sum(axis=0))
    x = np.where(present, x - middle, 0.0)
    here = present.astype(float)
    n, total, plain = here.T @ here, x.T @ here, (x * x).T @ here
    k = np.maximum(n, 1)
    out = PairMoments(n, (first + middle)[:, None] + total / k, plain - total * total / k, x.T @ x - total * total.T / k)
    for i, j in np.argwhere((out.square <= DOUBTFUL * plain) & (plain > 0)):
        rows = present[:, i] & present[:, j]
        out.mean[i, j], left = _centred(values[rows, i])
        out.mean[j, i], right = _centred(values[rows, j])
        out.square[i, j], out.square[j, i] = left @ left, right @ right
        out.cross[i, j] = out.cross[j, i] = left @ right
    return out


def _packed(group: object, m: PairMoments) -> tuple:
    return (group, *(a.ravel() for a in (m.n, m.mean, m.square, m.cross)))


def _unpacked(row, width: int) -> PairMoments:
    return PairMoments(*(np.array(row[c]).reshape(width, width) for c in ("n", "mean", "square", "cross")))


def pair_moments(df: DataFrame, columns: list[Column], group: str | None = None) -> dict:
    """The moments of all pairs of columns for each value of ``group``, as text (one entry, "", without it).

    Values count as doubles; nulls are left out pair by pair. Groups should be
    few, such as folds: the driver receives one row for each. No rows give no entry.
    """
    ship_package(df.sparkSession)
    key = F.col(group).cast("string") if group else F.lit("")
    rows = df.select(key.alias("group"), *[c.cast("double").alias(f"c{k}") for k, c in enumerate(columns)])
    width = len(columns)
    names = ["group", "n", "mean", "square", "cross"]
    layout = "group string, n array<double>, mean array<double>, square array<double>, cross array<double>"

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            present = np.column_stack([c.is_valid().to_numpy(zero_copy_only=False) for c in batch.columns[1:]])
            values = np.column_stack([c.fill_null(0.0).to_numpy(zero_copy_only=False) for c in batch.columns[1:]])
            codes = batch.column(0).dictionary_encode(null_encoding="encode")
            place = codes.indices.to_numpy(zero_copy_only=False)
            for code, value in enumerate(codes.dictionary.to_pylist()):
                part = summarise(values[place == code], present[place == code])
                found[value] = found[value] + part if value in found else part
        table = list(zip(*[_packed(g, m) for g, m in found.items()], strict=True)) or [()] * 5
        kinds = [pa.string(), *[pa.list_(pa.float64())] * 4]
        yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(table, kinds, strict=True)], names=names)

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        total = reduce(add, (_unpacked(r, width) for _, r in parts.iterrows()))
        return pd.DataFrame([_packed(parts["group"].iloc[0], total)], columns=names)

    merged = rows.mapInArrow(collect, layout).groupBy("group").applyInPandas(merge, layout)
    return {r["group"]: _unpacked(r, width) for r in merged.collect()}
