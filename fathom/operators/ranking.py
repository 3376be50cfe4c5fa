"""Exact row positions without funnelling a group through one task.

``row_number()`` over a window partitioned by a class label puts a whole class
(possibly a third of the table) into one task. Instead every row gets a bucket
that is monotone in the sort order (a prefix of its seeded hash, or a quantile
range of an order column). Rows are numbered within ``(group, bucket)`` and the
bucket's offset, from a small table of bucket counts, is added. The counts table
has at most groups x buckets rows, so the exchange of real rows is the only
large shuffle, and it is spread over all buckets.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fathom.functions.hashing import hash_bucket

# Above this many rows a lookup table is joined by a shuffle instead of broadcast.
BROADCAST_ROW_LIMIT = 2_000_000
# Target rows per (group, bucket) window partition.
ROWS_PER_BUCKET = 1_000_000
# The same in ``order_rank``, whose rows carry whole feature arrays.
WIDE_ROWS_PER_BUCKET = 50_000
MAX_BUCKETS = 1 << 20


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast hint only when the table is proven small by counting it."""
    df = df.cache()
    return F.broadcast(df) if df.count() <= max_rows else df


def buckets_for(n_rows: int, rows_per_bucket: int | None = None) -> int:
    """Buckets so that a (group, bucket) window partition holds about ``rows_per_bucket`` rows."""
    per = rows_per_bucket or ROWS_PER_BUCKET
    return int(min(MAX_BUCKETS, max(1, math.ceil(n_rows / per))))


def null_safe_join(left: DataFrame, right: DataFrame, cols: list[str], how: str = "inner") -> DataFrame:
    """Join on equal columns, treating nulls as equal, keeping one copy of each key."""
    if not cols:
        return left.crossJoin(right) if how == "inner" else left.join(right, how=how)
    renamed = right
    for c in cols:
        renamed = renamed.withColumnRenamed(c, f"__r_{c}")
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(renamed[f"__r_{c}"])
        cond = e if cond is None else cond & e
    out = left.join(renamed, cond, how)
    return out.drop(*[f"__r_{c}" for c in cols])


def positional_rank(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column | str],
    bucket: Column,
    rank_col: str = "pos",
    size_col: str | None = None,
) -> DataFrame:
    """Add the 1-based position of each row within its group in ``order_cols`` order.

    ``bucket`` must be non-decreasing in that order. Optionally adds the group's
    row count as ``size_col``.
    """
    b = df.withColumn("__bkt", bucket)
    counts = b.groupBy(*group_cols, "__bkt").agg(F.count(F.lit(1)).alias("__cnt"))
    w_cum = Window.partitionBy(*group_cols).orderBy("__bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *group_cols,
        "__bkt",
        F.coalesce(F.sum("__cnt").over(w_cum), F.lit(0)).alias("__off"),
        F.sum("__cnt").over(Window.partitionBy(*group_cols)).alias("__gn"),
    )
    joined = null_safe_join(b, checked_broadcast(offsets), group_cols + ["__bkt"])
    w_row = Window.partitionBy(*group_cols, "__bkt").orderBy(*order_cols)
    out = joined.withColumn(rank_col, (F.col("__off") + F.row_number().over(w_row)).cast("long"))
    if size_col:
        out = out.withColumn(size_col, F.col("__gn").cast("long"))
    return out.drop("__bkt", "__off", "__gn", "__cnt")


def hash_rank(
    df: DataFrame,
    group_cols: list[str],
    hash_col: str,
    key_cols: list[str],
    rank_col: str = "pos",
    size_col: str | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Position within the group in the order of a seeded hex hash, ties by key."""
    if n_rows is None:
        n_rows = df.count()
    nb = buckets_for(n_rows)
    return positional_rank(
        df, group_cols, [F.col(hash_col)] + [F.col(k) for k in key_cols], hash_bucket(F.col(hash_col), nb), rank_col, size_col
    )


def order_rank(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    key_cols: list[str],
    rank_col: str = "pos",
    size_col: str | None = None,
) -> DataFrame:
    """Position within the group in the order of a numeric column, ties by key.

    Buckets are ranges between approximate quantiles of the order column, so
    a skewed order column still gives buckets of similar size.
    """
    n_rows = df.count()
    nb = buckets_for(n_rows, min(ROWS_PER_BUCKET, WIDE_ROWS_PER_BUCKET))
    order = [F.col(order_col)] + [F.col(k) for k in key_cols]
    if nb == 1:
        return positional_rank(df, group_cols, order, F.lit(0), rank_col, size_col)
    probs = [i / nb for i in range(1, nb)]
    cuts = df.stat.approxQuantile(order_col, probs, 1.0 / (4 * nb))
    splits = [float("-inf")] + sorted(set(float(c) for c in cuts)) + [float("inf")]
    tmp = df.withColumn("__ord_d", F.col(order_col).cast("double"))
    bucketed = Bucketizer(splits=splits, inputCol="__ord_d", outputCol="__ordb", handleInvalid="keep").transform(tmp)
    out = positional_rank(bucketed, group_cols, order, F.col("__ordb").cast("int"), rank_col, size_col)
    return out.drop("__ord_d", "__ordb")
