"""Reproducible splits, folds, mini-batches and samples.

All membership decisions come from a seeded portable hash of the row key, so a
rerun on differently partitioned data gives the same answer. Exact sizes come
from positions computed by :mod:`fathom.operators.ranking`.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fathom.functions.hashing import portable_hash
from fathom.operators.ranking import hash_rank, order_rank


def ceil_fraction(n: int, fraction: float) -> int:
    """ceil(fraction * n) without binary floating-point error (0.2 * 5 is 1)."""
    return int(math.ceil(Fraction(str(fraction)) * n))


def largest_remainder_quotas(class_counts: dict, take: int) -> dict:
    """Share ``take`` rows among classes in proportion to their counts.

    Each class gets floor(take * n_c / n); leftover rows go to the classes with
    the largest remainders, ties to the lower class value.
    """
    n = sum(class_counts.values())
    if n == 0:
        return {c: 0 for c in class_counts}
    base = {c: take * m // n for c, m in class_counts.items()}
    rem = {c: take * m % n for c, m in class_counts.items()}
    left = take - sum(base.values())
    for c in sorted(class_counts, key=lambda c: (-rem[c], c))[:left]:
        base[c] += 1
    return base


def _map_lookup(mapping: dict, key: Column, value_type: str = "long") -> Column:
    """Look a small driver-side dict up by a column (a literal map, no join)."""
    if not mapping:
        return F.lit(None).cast(value_type)
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), key).cast(value_type)


def class_counts(df: DataFrame, label_col: str) -> dict:
    """Rows per class, as a driver-side dict (one row per class)."""
    return {r[0]: r[1] for r in df.groupBy(label_col).count().collect()}


def stratified_split(
    df: DataFrame,
    label_col: str,
    key_cols: list[str],
    seed,
    holdouts: list[tuple[str, float]],
    rest: str = "train",
    split_col: str = "split",
) -> DataFrame:
    """Exact-size stratified split.

    ``holdouts`` lists (name, fraction) in order; each takes ceil(fraction * m)
    of the m rows still unassigned, shared among the classes by largest
    remainders. The remaining rows get ``rest``. Within a class, rows are taken
    in seeded hash order.
    """
    counts = class_counts(df, label_col)
    left = dict(counts)
    cum = {c: 0 for c in counts}
    bounds = []
    for name, frac in holdouts:
        take = ceil_fraction(sum(left.values()), frac)
        q = largest_remainder_quotas(left, take)
        for c in counts:
            left[c] -= q[c]
            cum[c] += q[c]
        bounds.append((name, dict(cum)))
    hashed = df.withColumn("__h", portable_hash(seed, *key_cols))
    ranked = hash_rank(hashed, [label_col], "__h", key_cols, rank_col="__pos", n_rows=sum(counts.values()))
    expr = None
    for name, upper in bounds:
        cond = F.col("__pos") <= _map_lookup(upper, F.col(label_col))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    expr = F.lit(rest) if expr is None else expr.otherwise(F.lit(rest))
    return ranked.withColumn(split_col, expr).drop("__h", "__pos")


def fold_of(pos: Column, n: Column, k: int) -> Column:
    """Fold 1..k of the row at 1-based position ``pos`` among ``n`` rows.

    Folds 1..(n mod k) hold ceil(n/k) rows, the rest floor(n/k), in order.
    """
    q = F.floor(n / k)
    r = n - q * k
    big = r * (q + 1)
    return F.when(pos <= big, F.ceil(pos / (q + 1))).otherwise(r + F.ceil((pos - big) / q)).cast("int")


def kfold_assign(df: DataFrame, key_cols: list[str], k: int = 5, seed=0, group_cols: list[str] | None = None) -> DataFrame:
    """Shuffle by a seeded hash, then cut each group into k near-equal folds."""
    group_cols = group_cols or []
    hashed = df.withColumn("__h", portable_hash(seed, *key_cols))
    ranked = hash_rank(hashed, group_cols, "__h", key_cols, rank_col="__pos", size_col="__n")
    return ranked.withColumn("fold", fold_of(F.col("__pos"), F.col("__n"), k)).drop("__h", "__pos", "__n")


def ordered_kfold_assign(df: DataFrame, group_cols: list[str], order_col: str, key_cols: list[str], k: int = 5) -> DataFrame:
    """Unshuffled folds: rows of each group in stored order cut into k consecutive runs."""
    ranked = order_rank(df, group_cols, order_col, key_cols, rank_col="__pos", size_col="__n")
    return ranked.withColumn("fold", fold_of(F.col("__pos"), F.col("__n"), k)).drop("__pos", "__n")


def ordered_split(
    df: DataFrame, group_cols: list[str], order_col: str, key_cols: list[str], test_fraction: float = 0.2
) -> DataFrame:
    """The last ceil(f n) rows of each group in stored order are 'test', the rest 'train'.

    Adds ``order_rank`` (1-based) and ``split``.
    """
    ranked = order_rank(df, group_cols, order_col, key_cols, rank_col="order_rank", size_col="__n")
    frac = Fraction(str(test_fraction))
    n_test = F.ceil(F.col("__n") * F.lit(frac.numerator) / F.lit(frac.denominator))
    split = F.when(F.col("order_rank") > F.col("__n") - n_test, F.lit("test")).otherwise(F.lit("train"))
    return ranked.withColumn("split", split).drop("__n")


def minibatch_assign(df: DataFrame, key_cols: list[str], epochs: int = 2, batch_size: int = 16, seed=0) -> DataFrame:
    """Per epoch, a fresh seeded shuffle cut into batches of ``batch_size`` (the last one short).

    Adds ``epoch``, ``batch`` (1-based) and ``slot`` (1-based place in the batch).
    """
    n = df.count()
    ep = df.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs))))
    hashed = ep.withColumn("__h", portable_hash(seed, F.col("epoch"), *key_cols))
    ranked = hash_rank(hashed, ["epoch"], "__h", key_cols, rank_col="__pos", n_rows=n * epochs)
    batch = (F.floor((F.col("__pos") - 1) / batch_size) + 1).cast("int")
    return (
        ranked.withColumn("batch", batch)
        .withColumn("slot", (F.col("__pos") - F.lit(batch_size) * (F.col("batch") - 1)).cast("int"))
        .drop("__h", "__pos")
    )


def balance_groups(df: DataFrame, group_col: str, label_col: str, key_cols: list[str], seed=0) -> DataFrame:
    """Keep exactly m rows of every group, m the smallest group's size, keeping label shares.

    Within a group of size s, label c keeps floor(m * s_c / s) rows plus one more
    for the labels with the largest remainders (ties to the lower label); rows
    are chosen in seeded hash order.
    """
    rows = df.groupBy(group_col, label_col).count().collect()
    groups: dict = {}
    for g, c, n in rows:
        groups.setdefault(g, {})[c] = n
    if not groups:
        return df.limit(0)
    m = min(sum(v.values()) for v in groups.values())
    quota = {}
    for g, counts in groups.items():
        for c, q in largest_remainder_quotas(counts, m).items():
            quota[(g, c)] = q
    qdf = df.sparkSession.createDataFrame(
        [(g, c, q) for (g, c), q in quota.items()], f"{group_col} string, {label_col} int, __quota long"
    )
    hashed = df.withColumn("__h", portable_hash(seed, *key_cols))
    ranked = hash_rank(hashed, [group_col, label_col], "__h", key_cols, rank_col="__pos")
    joined = ranked.join(F.broadcast(qdf), [group_col, label_col])
    return joined.filter(F.col("__pos") <= F.col("__quota")).drop("__h", "__pos", "__quota")


def sample_rows(df: DataFrame, group_cols: list[str], key_cols: list[str], n: int = 8, seed=0) -> DataFrame:
    """Draw min(n, group size) distinct rows per group, uniformly, fixed by the seed."""
    hashed = df.withColumn("__h", portable_hash(seed, *key_cols))
    ranked = hash_rank(hashed, group_cols, "__h", key_cols, rank_col="__pos")
    return ranked.filter(F.col("__pos") <= n).drop("__h", "__pos")


def union_labelled(negatives: DataFrame, positives: DataFrame, label_col: str = "label") -> DataFrame:
    """Stack negative rows (label 0) and positive rows (label 1) by column name."""
    return negatives.withColumn(label_col, F.lit(0)).unionByName(positives.withColumn(label_col, F.lit(1)))


def append_rows(target: DataFrame, pool: DataFrame, picked_keys: DataFrame, key_cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """Move the pool rows named by ``picked_keys`` into ``target``; returns (new target, new pool)."""
    moved = pool.join(picked_keys.select(*key_cols), key_cols, "left_semi")
    return target.unionByName(moved), pool.join(picked_keys.select(*key_cols), key_cols, "left_anti")
