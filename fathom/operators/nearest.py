"""Exact nearest neighbours of many byte vectors, such as images, by blocks.

Queries and candidates are dealt into blocks of bounded size. Every task compares
one block of queries with one block of candidates by a matrix product, and a
query's best finds are merged by an aggregate. A task's memory depends on the
block size only, and work spreads over as many tasks as there are pairs of blocks.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathom.session import ship_package

#: Rows of a block on average, and candidates compared at a time.
BLOCK_ROWS, STRIP_ROWS = 8192, 1024


def _matrix(raw: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(raw), dtype=np.uint8).reshape(len(raw), -1).astype(float)


def closest(queries: np.ndarray, candidates: np.ndarray, strip: int = STRIP_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """The first nearest candidate of each query, and its squared distance. Whole numbers below 2^53 stay exact."""
    best, at = np.full(len(queries), np.inf), np.zeros(len(queries), dtype=np.int64)
    squares = (queries * queries).sum(axis=1)
    for first in range(0, len(candidates), strip):
        part = candidates[first : first + strip]
        distance = squares[:, None] + (part * part).sum(axis=1) - 2 * (queries @ part.T)
        found = distance.argmin(axis=1)
        value = distance[np.arange(len(queries)), found]
        closer = value < best
        best[closer], at[closer] = value[closer], found[closer] + first
    return at, best


def nearest_bytes(queries: DataFrame, candidates: DataFrame, keys: list[str], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For each query, the candidate with the smallest squared distance of its bytes ``raw``, ties to the smaller keys.

    Both tables have the whole-number columns ``keys``, unique together, and ``raw``, as long in every row.
    Returns the query's keys, the struct ``near`` of the candidate's keys, and ``distance``; no candidates give no rows.
    """
    ship_package(queries.sparkSession)
    blocks = [max(1, math.ceil(df.count() / block_rows)) for df in (queries, candidates)]

    def dealt(df: DataFrame, own: str, other: str, n_own: int, n_other: int) -> DataFrame:
        block = F.pmod(F.xxhash64(*keys), F.lit(n_own)).alias(own)
        copies = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long"))).alias(other)
        return df.select(*[F.col(k).cast("long").alias(k) for k in keys], F.col("raw").alias("raw"), block, copies)

    names = [*keys, *[f"near_{k}" for k in keys], "distance"]

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({name: pd.Series(dtype="int64") for name in names})
        right = right.sort_values(keys)
        at, distance = closest(_matrix(left["raw"]), _matrix(right["raw"]))
        found = [left[k].to_numpy() for k in keys] + [right[k].to_numpy()[at] for k in keys] + [distance.astype("int64")]
        return pd.DataFrame(dict(zip(names, found, strict=True)))

    cell = ["query_block", "candidate_block"]
    pairs = dealt(queries, *cell, *blocks).groupBy(*cell).cogroup(dealt(candidates, *cell[::-1], *blocks[::-1]).groupBy(*cell))
    finds = pairs.applyInPandas(compare, ", ".join(f"{name} long" for name in names))
    place = F.struct("distance", *[F.col(f"near_{k}").alias(k) for k in keys])
    best = finds.groupBy(*keys).agg(F.min(place).alias("best"))
    return best.select(*keys, F.struct(*[F.col(f"best.{k}") for k in keys]).alias("near"), "best.distance")
