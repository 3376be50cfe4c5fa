"""Column profiles: moments, quantiles, nulls, correlations, histograms.

Every profile is one aggregate over the table with per-column expressions, so
a profile of d columns is one scan and a map-side partial aggregate, never a
pass per column.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fathom.functions.numeric import finite_or_null
from fathom.operators.moments import pair_moments


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def column_stats(df: DataFrame, cols: list[str]) -> DataFrame:
    """n, mean, population sd, min and max of each column over its own non-null values."""
    structs = []
    for c in cols:
        x = _q(c).cast("double")
        structs.append(
            F.struct(
                F.lit(c).alias("column"),
                F.count(x).alias("n"),
                F.avg(x).alias("mean"),
                F.stddev_pop(x).alias("sd"),
                F.min(x).alias("min"),
                F.max(x).alias("max"),
            )
        )
    return df.agg(F.array(*structs).alias("s")).select(F.inline("s"))


def exact_quantiles(df: DataFrame, cols: list[str], probs: list[float], accuracy: int = 100_000) -> dict:
    """Exact quantiles by linear interpolation (position (n - 1) q), without one task holding a column.

    Spark's exact ``percentile`` merges a column's whole value-count map in one
    task. Instead, an approximate sketch brackets the order statistics around
    each position between two values whose ranks are provably below and above
    them. Values under a bracket are only counted; those inside it (about
    4 n / accuracy) are counted per distinct value, and running counts give the
    exact order statistics, however often a value repeats. Returns
    {column: {q: value}} (None for an empty column).
    """
    eps = 2.0 / accuracy
    counts = df.agg(*[F.count(_q(c)).alias(c) for c in cols]).first()
    brackets = [(c, q, (int(counts[c]) - 1) * q) for c in cols if counts[c] for q in probs]
    if not brackets:
        return {c: {q: None for q in probs} for c in cols}
    ends: dict[str, list[float]] = {}
    for c, _, pos in brackets:
        n = int(counts[c])
        ends.setdefault(c, []).extend([max(math.floor(pos) / n - eps, 0.0), min((math.ceil(pos) + 1) / n + eps, 1.0)])
    aggs = [F.percentile_approx(_q(c).cast("double"), F.array(*map(F.lit, shares)), accuracy) for c, shares in ends.items()]
    found_ends = [v for values in df.agg(*aggs).first() for v in values]
    bounds = list(zip(found_ends[::2], found_ends[1::2]))
    found = _order_statistics(df, [(c, pos, *bounds[i]) for i, (c, _, pos) in enumerate(brackets)])
    out: dict = {c: {q: None for q in probs} for c in cols}
    for (c, q, pos), (low, high) in zip(brackets, found):
        out[c][q] = low + (pos - math.floor(pos)) * (high - low)
    return out


def _order_statistics(df: DataFrame, brackets: list[tuple[str, float, float, float]]) -> list[tuple[float, float]]:
    """For each (column, position, lo, hi), the values at the positions below and above, which lie in [lo, hi]."""
    values = [_q(c).cast("double") for c, _, _, _ in brackets]
    below = df.agg(*[F.count_if(x < lo).alias(f"b{i}") for i, (x, (_, _, lo, _)) in enumerate(zip(values, brackets))]).first()
    hits = [
        F.when(x.between(lo, hi), F.struct(F.lit(i).alias("bracket"), x.alias("value")))
        for i, (x, (_, _, lo, hi)) in enumerate(zip(values, brackets))
    ]
    inside = df.select(F.inline(F.filter(F.array(*hits), lambda h: h.isNotNull())))
    repeats = inside.groupBy("bracket", "value").agg(F.count(F.lit(1)).alias("repeats"))
    ranks = [(i, int(f(pos)) - below[i]) for i, (_, pos, _, _) in enumerate(brackets) for f in (math.floor, math.ceil)]
    wanted = df.sparkSession.createDataFrame(ranks, "bracket int, rank long").distinct()
    running = F.sum("repeats").over(Window.partitionBy("bracket").orderBy("value"))
    placed = repeats.withColumn("upto", running).join(F.broadcast(wanted), "bracket")
    rows = placed.where((F.col("rank") < F.col("upto")) & (F.col("rank") >= F.col("upto") - F.col("repeats"))).collect()
    found = {(r["bracket"], r["rank"]): r["value"] for r in rows}
    return [(found[ranks[2 * i]], found[ranks[2 * i + 1]]) for i in range(len(brackets))]


def quartiles(df: DataFrame, cols: list[str], exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """q1, median, q3 of each column, with IQR fences.

    ``exact`` interpolates between order statistics at position (n - 1) q
    (see :func:`exact_quantiles`); otherwise ``percentile_approx`` with the
    given accuracy.
    """
    if exact:
        counts = df.agg(*[F.count(_q(c)).alias(c) for c in cols]).first()
        qs = exact_quantiles(df, cols, [0.25, 0.5, 0.75])
        rows = [(c, int(counts[c]), qs[c][0.25], qs[c][0.5], qs[c][0.75]) for c in cols]
        out = df.sparkSession.createDataFrame(rows, "column string, n bigint, q1 double, median double, q3 double")
        q1, med, q3 = F.col("q1"), F.col("median"), F.col("q3")
    else:
        structs = []
        for c in cols:
            x = _q(c).cast("double")
            qs = F.percentile_approx(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy)
            structs.append(F.struct(F.lit(c).alias("column"), F.count(x).alias("n"), qs.alias("qs")))
        out = df.agg(F.array(*structs).alias("s")).select(F.inline("s"))
        q1, med, q3 = F.col("qs")[0], F.col("qs")[1], F.col("qs")[2]
    iqr = q3 - q1
    return out.select(
        "column",
        "n",
        q1.alias("q1"),
        med.alias("median"),
        q3.alias("q3"),
        iqr.alias("iqr"),
        (q1 - 1.5 * iqr).alias("lower_fence"),
        (q3 + 1.5 * iqr).alias("upper_fence"),
    )


def null_profile(df: DataFrame, cols: list[str] | None = None, threshold: float = 0.1) -> DataFrame:
    """Null count and share per column, flagging columns strictly above ``threshold``."""
    cols = cols or df.columns
    total = F.count(F.lit(1))
    structs = [
        F.struct(F.lit(c).alias("column"), F.count_if(_q(c).isNull()).alias("nulls"), total.alias("rows"))
        for c in cols
    ]
    out = df.agg(F.array(*structs).alias("s")).select(F.inline("s"))
    share = F.try_divide(F.col("nulls").cast("double"), F.col("rows").cast("double"))
    return out.select("column", "nulls", F.coalesce(share, F.lit(0.0)).alias("share")).withColumn(
        "dropped", F.col("share") > F.lit(threshold)
    )


def distinct_profile(
    df: DataFrame, cols: list[str] | None = None, identifier_ratio: float = 0.95, approximate: bool = False
) -> DataFrame:
    """Non-null and distinct counts per column, with a verdict.

    'constant' when at most one distinct value, 'identifier' when the distinct
    count reaches ``identifier_ratio`` of the non-null rows, else 'keep'.
    Exact distinct counts shuffle every column's distinct values once;
    ``approximate`` uses HyperLogLog sketches (about 1% error) whose size does
    not grow with the data.
    """
    cols = cols or df.columns

    def distinct(c):
        return F.approx_count_distinct(_q(c), 0.01) if approximate else F.count_distinct(_q(c))

    structs = [
        F.struct(F.lit(c).alias("column"), F.count(_q(c)).alias("non_null"), distinct(c).alias("distinct_values"))
        for c in cols
    ]
    out = df.agg(F.array(*structs).alias("s")).select(F.inline("s"))
    verdict = (
        F.when(F.col("distinct_values") <= 1, F.lit("constant"))
        .when(F.col("distinct_values") >= F.lit(identifier_ratio) * F.col("non_null"), F.lit("identifier"))
        .otherwise(F.lit("keep"))
    )
    return out.withColumn("verdict", verdict)


def correlation_pairs(df: DataFrame, cols: list[str], ordered: bool = True) -> DataFrame:
    """Pearson r and pair count of column pairs over rows where both are non-null.

    ``ordered`` returns every ordered pair including the diagonal; otherwise
    only pairs (a, b) with a before b. r is null when n < 2 or either column is
    constant over the pair's rows. One scan sums all pairs by matrix products.
    """
    found = pair_moments(df, [_q(c) for c in cols])
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if i >= j and not ordered:
                continue
            n, r = 0, None
            for m in found.values():
                n, spread = int(m.n[i, j]), m.square[i, j] * m.square[j, i]
                r = None if n < 2 or spread == 0 else 1.0 if i == j else float(m.cross[i, j] / np.sqrt(spread))
            rows.append((a, b, n, r))
    return df.sparkSession.createDataFrame(rows, "a string, b string, n long, r double")


def unpivot_values(df: DataFrame, cols: list[str], keep: list[str] | None = None, name: str = "column") -> DataFrame:
    """Long (column, value) rows of the given numeric columns; nulls dropped."""
    keep = keep or []
    arr = F.array(*[F.struct(F.lit(c).alias(name), _q(c).cast("double").alias("value")) for c in cols])
    return df.select(*keep, F.inline(arr)).filter(F.col("value").isNotNull())


def _bin_ranges(stats_rows, bins: int):
    ranges = {}
    for c, lo, hi in stats_rows:
        if lo is None:
            continue
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        ranges[c] = (lo, hi, (hi - lo) / bins)
    return ranges


def _bin_expr(ranges: dict, col_name: str, value: Column, bins: int) -> Column:
    lo_map = F.create_map(*[x for c, (lo, _, _) in ranges.items() for x in (F.lit(c), F.lit(lo))])
    w_map = F.create_map(*[x for c, (_, _, w) in ranges.items() for x in (F.lit(c), F.lit(w))])
    lo = F.element_at(lo_map, F.col(col_name))
    w = F.element_at(w_map, F.col(col_name))
    return F.least(F.floor((value - lo) / w) + 1, F.lit(bins)).cast("int")


def _bin_grid(df: DataFrame, ranges: dict, name: str, bins: int) -> DataFrame:
    rows = [(c, k, lo + (k - 1) * w, lo + k * w) for c, (lo, _, w) in ranges.items() for k in range(1, bins + 1)]
    return df.sparkSession.createDataFrame(rows, f"{name} string, bin int, bin_low double, bin_high double")


def histogram(df: DataFrame, cols: list[str], bins: int = 30) -> DataFrame:
    """Equal-width bins between each column's min and max (the last bin closed), empty bins included."""
    mm = df.agg(*[F.struct(F.min(_q(c).cast("double")), F.max(_q(c).cast("double"))).alias(c) for c in cols]).first()
    ranges = _bin_ranges([(c, mm[c][0], mm[c][1]) for c in cols], bins)
    if not ranges:
        return df.sparkSession.createDataFrame([], "column string, bin int, bin_low double, bin_high double, count bigint")
    long = unpivot_values(df, list(ranges))
    counts = long.groupBy("column", _bin_expr(ranges, "column", F.col("value"), bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("count")
    )
    grid = _bin_grid(df, ranges, "column", bins)
    return grid.join(F.broadcast(counts), ["column", "bin"], "left").select(
        "column", "bin", "bin_low", "bin_high", F.coalesce("count", F.lit(0)).cast("long").alias("count")
    )


def binned_target_profile(df: DataFrame, measures: list[str], target: str, bins: int = 30) -> DataFrame:
    """Count, mean and population sd of the target in equal-width bins of each measure."""
    aggs = []
    for c in measures:
        both = _q(c).isNotNull() & _q(target).isNotNull()
        aggs.append(F.struct(F.min(F.when(both, _q(c).cast("double"))), F.max(F.when(both, _q(c).cast("double")))).alias(c))
    mm = df.agg(*aggs).first()
    ranges = _bin_ranges([(c, mm[c][0], mm[c][1]) for c in measures], bins)
    schema = "measure string, bin int, bin_low double, bin_high double, rows bigint, mean_rings double, sd_rings double"
    if not ranges:
        return df.sparkSession.createDataFrame([], schema)
    arr = F.array(
        *[F.struct(F.lit(c).alias("measure"), _q(c).cast("double").alias("value")) for c in ranges]
    )
    long = df.select(_q(target).cast("double").alias("y"), F.inline(arr)).filter(
        F.col("value").isNotNull() & F.col("y").isNotNull()
    )
    stats = long.groupBy("measure", _bin_expr(ranges, "measure", F.col("value"), bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("y").alias("mean_rings"), F.stddev_pop("y").alias("sd_rings")
    )
    grid = _bin_grid(df, ranges, "measure", bins)
    return grid.join(F.broadcast(stats), ["measure", "bin"], "left").select(
        "measure",
        "bin",
        "bin_low",
        "bin_high",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        "mean_rings",
        "sd_rings",
    )


def target_mean_by_category(df: DataFrame, cols: list[str], label: str) -> DataFrame:
    """Rows and mean label for each non-null value of each categorical column.

    One pass: the rows are unpivoted map-side and partially aggregated before
    the shuffle, so the exchange holds one row per (column, value) per task.
    """
    arr = F.array(*[F.struct(F.lit(c).alias("column"), _q(c).cast("string").alias("value")) for c in cols])
    long = df.select(F.col(label).alias("__y"), F.inline(arr)).filter(F.col("value").isNotNull())
    return long.groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.col("__y").cast("double")).alias("mean_score")
    )


def finite_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace NaN and infinities by null in the given columns."""
    return df.select(*[finite_or_null(_q(c)).alias(c) if c in cols else _q(c) for c in df.columns])
