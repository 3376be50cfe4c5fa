"""Shell measurements and ring counts: profiling, cleaning and ring regression.

Rings give a shell's age. The jobs profile the measures, remove outliers by
interquartile fences, prune near-duplicate measures, and fit ring models by
least squares and by cross-validated gradient descent on polynomial features.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.operators import clean, features, profile
from fathom.operators.regression import (
    collect_group_moments,
    collect_moments,
    gradient_descent,
    linear_predictor,
    ols_from_moments,
    sse_from_moments,
    standardized_system,
    unscale,
)
from fathom.operators.split import kfold_assign
from fathom.sources.tables import SHELL_COLUMNS, SHELL_MEASURES, read_table

# Measures used by the polynomial ring model (diameter tracks length and is left out).
POLY_MEASURES = ["length", "height", "whole_weight", "shucked_weight", "viscera_weight", "shell_weight"]
# (learning rate, steps) of the cross-validated descent, numbered 1 to 7.
CV_SETTINGS = [(0.1, 10), (0.01, 5), (0.01, 10), (0.01, 100), (0.0001, 10), (0.0001, 1000), (0.001, 10000)]


def shells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "abalone_shells")


def complete_shells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with all seven measures and rings present."""
    return clean.drop_null_rows(shells(spark, data_dir), SHELL_COLUMNS)


def _union_sql(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def shell_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, mean, population sd, min and max of each numeric shell column."""
    return profile.column_stats(shells(spark, data_dir), SHELL_COLUMNS)


SHELL_COLUMN_STATS_SQL = _union_sql(
    [
        f"SELECT '{c}' AS \"column\", count({c}) AS n, avg({c}) AS mean, stddev_pop({c}) AS sd, "
        f"CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM abalone_shells"
        for c in SHELL_COLUMNS
    ]
)


def shell_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles (linear interpolation), IQR and outlier fences of each column."""
    return profile.quartiles(shells(spark, data_dir), SHELL_COLUMNS, exact=True)


SHELL_QUARTILES_SQL = _union_sql(
    [
        f"""SELECT '{c}' AS "column", count({c}) AS n, quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median,
  quantile_cont({c}, 0.75) AS q3, quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25) AS iqr,
  quantile_cont({c}, 0.25) - 1.5 * (quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)) AS lower_fence,
  quantile_cont({c}, 0.75) + 1.5 * (quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)) AS upper_fence
FROM abalone_shells"""
        for c in SHELL_COLUMNS
    ]
)


def shell_quartiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles (rank error about 1/accuracy) for tables too large for exact ones."""
    q = profile.quartiles(shells(spark, data_dir), SHELL_COLUMNS, exact=False, accuracy=accuracy)
    return q.select("column", "n", "q1", "median", "q3")


def shell_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of every ordered pair of shell columns over rows where both are present."""
    return profile.correlation_pairs(shells(spark, data_dir), SHELL_COLUMNS, ordered=True)


SHELL_CORRELATION_MATRIX_SQL = _union_sql(
    [
        f"""SELECT '{a}' AS a, '{b}' AS b, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n,
  CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2
   AND var_pop(CASE WHEN {b} IS NOT NULL THEN {a} END) > 0 AND var_pop(CASE WHEN {a} IS NOT NULL THEN {b} END) > 0
  THEN {"1.0" if a == b else f"corr({a}, {b})"} END AS r
FROM abalone_shells"""
        for a in SHELL_COLUMNS
        for b in SHELL_COLUMNS
    ]
)


def shell_histograms(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Thirty equal-width bins of each shell column, empty bins included."""
    return profile.histogram(shells(spark, data_dir), SHELL_COLUMNS, bins)


SHELL_HISTOGRAMS_SQL = f"""
WITH v AS ({_union_sql([f"SELECT '{c}' AS col, CAST({c} AS DOUBLE) AS v FROM abalone_shells WHERE {c} IS NOT NULL" for c in SHELL_COLUMNS])}),
r AS (
  SELECT col, CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
    CASE WHEN min(v) = max(v) THEN 1.0 / 30 ELSE (max(v) - min(v)) / 30 END AS w
  FROM v GROUP BY col
), b AS (
  SELECT v.col, CAST(least(floor((v.v - r.lo) / r.w) + 1, 30) AS INTEGER) AS bin, count(*) AS cnt
  FROM v JOIN r USING (col) GROUP BY ALL
)
SELECT r.col AS "column", CAST(k AS INTEGER) AS bin, r.lo + (k - 1) * r.w AS bin_low, r.lo + k * r.w AS bin_high,
  coalesce(b.cnt, 0) AS count
FROM r CROSS JOIN range(1, 31) t(k) LEFT JOIN b ON b.col = r.col AND b.bin = k
"""


def shell_rings_profile(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Count, mean and population sd of rings in thirty equal-width bins of each measure."""
    return profile.binned_target_profile(shells(spark, data_dir), SHELL_MEASURES, "rings", bins)


SHELL_RINGS_PROFILE_SQL = f"""
WITH v AS ({_union_sql([f"SELECT '{c}' AS col, CAST({c} AS DOUBLE) AS v, CAST(rings AS DOUBLE) AS y FROM abalone_shells WHERE {c} IS NOT NULL AND rings IS NOT NULL" for c in SHELL_MEASURES])}),
r AS (
  SELECT col, CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
    CASE WHEN min(v) = max(v) THEN 1.0 / 30 ELSE (max(v) - min(v)) / 30 END AS w
  FROM v GROUP BY col
), b AS (
  SELECT v.col, CAST(least(floor((v.v - r.lo) / r.w) + 1, 30) AS INTEGER) AS bin, count(*) AS cnt,
    avg(y) AS m, stddev_pop(y) AS s
  FROM v JOIN r USING (col) GROUP BY ALL
)
SELECT r.col AS measure, CAST(k AS INTEGER) AS bin, r.lo + (k - 1) * r.w AS bin_low, r.lo + k * r.w AS bin_high,
  coalesce(b.cnt, 0) AS rows, b.m AS mean_rings, b.s AS sd_rings
FROM r CROSS JOIN range(1, 31) t(k) LEFT JOIN b ON b.col = r.col AND b.bin = k
"""


def shell_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every numeric column standardised by its own mean and population sd over the table."""
    df = shells(spark, data_dir)
    stats = features.fit_standardizer(df, SHELL_COLUMNS)
    return df.select("shell_id", *[features.standardize_expr(F.col(c), *stats[c]).alias(c) for c in SHELL_COLUMNS])


SHELL_STANDARDIZE_SQL = (
    "SELECT shell_id, "
    + ", ".join(
        f"CASE WHEN (SELECT stddev_pop({c}) FROM abalone_shells) = 0 THEN CASE WHEN {c} IS NOT NULL THEN 0.0 END "
        f"ELSE ({c} - (SELECT avg({c}) FROM abalone_shells)) / (SELECT stddev_pop({c}) FROM abalone_shells) END AS {c}"
        for c in SHELL_COLUMNS
    )
    + " FROM abalone_shells"
)


def shell_power_features(spark: SparkSession, data_dir: str, degree: int = 2) -> DataFrame:
    """Polynomial design vector: the six measures, then their squares, no cross terms."""
    df = clean.drop_null_rows(shells(spark, data_dir), POLY_MEASURES)
    return df.select("shell_id", "rings", features.power_features(POLY_MEASURES, degree).alias("features"))


SHELL_POWER_FEATURES_SQL = (
    "SELECT shell_id, rings, ["
    + ", ".join(POLY_MEASURES + [f"pow({c}, 2)" for c in POLY_MEASURES])
    + "] AS features FROM abalone_shells WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in POLY_MEASURES)
)


def shell_kfold_assign(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Every shell row in one of k near-equal folds after a seeded shuffle."""
    return kfold_assign(shells(spark, data_dir).select("shell_id"), ["shell_id"], k=k, seed=seed)


SHELL_KFOLD_ASSIGN_SQL = """
WITH r AS (
  SELECT shell_id, row_number() OVER (ORDER BY md5(concat_ws(':', '42', CAST(shell_id AS VARCHAR))), shell_id) AS p,
    count(*) OVER () AS n FROM abalone_shells
), q AS (SELECT *, n // 5 AS q, n % 5 AS rem FROM r)
SELECT shell_id, CAST(CASE WHEN p <= rem * (q + 1) THEN ceil(p / (q + 1)) ELSE rem + ceil((p - rem * (q + 1)) / q) END AS INTEGER) AS fold
FROM q
"""


def _ols(df: DataFrame):
    cols = {c: F.col(c).cast("double") for c in SHELL_COLUMNS}
    m = collect_moments(df, cols)
    return ols_from_moments(m, SHELL_MEASURES, "rings")


def shell_ols_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares coefficients of rings on the seven measures plus an intercept.

    One aggregate of the cross-product sums; the 8 x 8 system is solved on the driver.
    """
    fit = _ols(complete_shells(spark, data_dir))
    rows = [] if fit is None else [("intercept", fit[0])] + list(zip(SHELL_MEASURES, fit[1]))
    return spark.createDataFrame(rows, "term string, coefficient double")


def shell_ring_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted rings and residual for every complete shell row."""
    df = complete_shells(spark, data_dir)
    fit = _ols(df)
    if fit is None:
        return df.select("shell_id", "rings", F.lit(None).cast("double").alias("predicted"), F.lit(None).cast("double").alias("residual")).limit(0)
    pred = linear_predictor(fit[0], dict(zip(SHELL_MEASURES, fit[1])))
    return df.select("shell_id", "rings", pred.alias("predicted")).withColumn("residual", F.col("rings") - F.col("predicted"))


def shell_regression_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE, RMSE and R-squared of the least-squares ring model on its own rows."""
    df = complete_shells(spark, data_dir)
    fit = _ols(df)
    if fit is None:
        n = df.count()
        return spark.createDataFrame([(n, None, None, None)], "n bigint, mse double, rmse double, r_squared double")
    pred = linear_predictor(fit[0], dict(zip(SHELL_MEASURES, fit[1])))
    y = F.col("rings").cast("double")
    st = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.pow(pred - y, 2)).alias("mse"),
        F.var_pop(y).alias("vy"),
    )
    return st.select(
        F.col("n").cast("long").alias("n"),
        "mse",
        F.sqrt("mse").alias("rmse"),
        F.when(F.col("vy") > 0, 1 - F.col("mse") / F.col("vy")).alias("r_squared"),
    )


def iqr_outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete shell rows with every value, rings included, inside its column's IQR fences."""
    return clean.iqr_filter(complete_shells(spark, data_dir), SHELL_COLUMNS, exact=True)


IQR_OUTLIER_FILTER_SQL = f"""
WITH c AS (SELECT * FROM abalone_shells WHERE {" AND ".join(f"{c} IS NOT NULL" for c in SHELL_COLUMNS)}),
q AS (SELECT {", ".join(f"quantile_cont({c}, 0.25) AS {c}_q1, quantile_cont({c}, 0.75) AS {c}_q3" for c in SHELL_COLUMNS)} FROM c)
SELECT c.* FROM c, q WHERE {" AND ".join(f"c.{c} BETWEEN q.{c}_q1 - 1.5 * (q.{c}_q3 - q.{c}_q1) AND q.{c}_q3 + 1.5 * (q.{c}_q3 - q.{c}_q1)" for c in SHELL_COLUMNS)}
"""


def correlated_column_pruning(spark: SparkSession, data_dir: str, threshold: float = 0.95) -> DataFrame:
    """Of each highly correlated pair of measures, drop the one less correlated with rings."""
    rows = clean.correlated_column_pruning(shells(spark, data_dir), SHELL_MEASURES, "rings", threshold)
    return spark.createDataFrame(
        [(r["measure"], r["corr_with_rings"], r["kept"], r["dropped_for"]) for r in rows],
        "measure string, corr_with_rings double, kept boolean, dropped_for string",
    )


def _cv_table(spark: SparkSession, data_dir: str, k: int, seed: int) -> DataFrame:
    cols = ["shell_id"] + POLY_MEASURES + ["rings"]
    df = clean.drop_null_rows(shells(spark, data_dir).select(*cols), POLY_MEASURES + ["rings"])
    df = clean.iqr_filter(df, POLY_MEASURES + ["rings"], exact=True)
    return kfold_assign(df, ["shell_id"], k=k, seed=seed)


def cross_validate_shell_regression(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42, degree: int = 2):
    """Per (setting, fold) validation RMSE in rings and raw coefficients of each fit; also the total moments.

    One grouped aggregate gives the moments of every fold; a fold's training
    moments are those of all other folds together. Standardisation, descent, unscaling
    and validation error all follow from those moments, so the whole
    7 x k grid costs one scan of the table.
    """
    folded = _cv_table(spark, data_dir, k, seed)
    names = [f"{c}^{p}" if p > 1 else c for p in range(1, degree + 1) for c in POLY_MEASURES]
    cols = {}
    for p in range(1, degree + 1):
        for c in POLY_MEASURES:
            cols[f"{c}^{p}" if p > 1 else c] = F.pow(F.col(c).cast("double"), F.lit(float(p))) if p > 1 else F.col(c).cast("double")
    cols["rings"] = F.col("rings").cast("double")
    per_fold = collect_group_moments(folded, "fold", cols)
    total = reduce(add, per_fold.values()) if per_fold else None
    rng = np.random.default_rng(seed)
    results = []
    for si, (rate, steps) in enumerate(CV_SETTINGS, start=1):
        for fold in range(1, k + 1):
            valid = per_fold.get(str(fold))
            others = [m for f, m in per_fold.items() if f != str(fold)]
            if valid is None or not others:
                continue
            train = reduce(add, others)
            G, c, yy, mx, sx, my, sy = standardized_system(train, names, "rings")
            start = rng.standard_normal(len(names) + 1)
            beta = gradient_descent(G, c, start, rate, steps)
            a, w = unscale(beta, mx, sx, my, sy)
            sse = sse_from_moments(valid, names, "rings", a, w)
            rmse = float(np.sqrt(max(sse, 0.0) / valid.n)) if np.isfinite(sse) and valid.n > 0 else float("nan")
            results.append((si, rate, steps, fold, int(valid.n), rmse, a, w))
    return results, names, total


def _setting_means(results: list) -> tuple[dict[int, float], int | None]:
    """Mean RMSE of each setting over its folds, and the setting with the lowest (ties to the lower number)."""
    means: dict = {}
    for si, _, _, _, _, rmse, _, _ in results:
        means.setdefault(si, []).append(rmse)
    mean_rmse = {s: float(np.mean(v)) for s, v in means.items()}
    return mean_rmse, min(((v, s) for s, v in mean_rmse.items() if np.isfinite(v)), default=(None, None))[1]


def shell_age_cv_regression(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Five-fold cross-validated polynomial ring regression over seven descent settings.

    Rows are (setting, fold) with the validation RMSE in rings; mean_rmse is the
    setting's mean over folds and is_best marks the lowest (ties to the lower setting).
    """
    results, _, _ = cross_validate_shell_regression(spark, data_dir, k, seed)
    mean_rmse, best = _setting_means(results)
    rows = []
    for si, rate, steps, fold, n_valid, rmse, _, _ in results:
        mr = mean_rmse[si]
        rows.append(
            (si, rate, steps, fold, n_valid, rmse if np.isfinite(rmse) else None, mr if np.isfinite(mr) else None, si == best)
        )
    return spark.createDataFrame(
        rows,
        "setting int, learning_rate double, steps int, fold int, n_valid bigint, rmse double, mean_rmse double, is_best boolean",
    )


def shell_cv_coefficients(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Raw-unit coefficients of the chosen descent setting, refitted on all cleaned rows.

    The refit reuses the moments of the cross-validation scan (their total), so
    it costs no further pass over the data.
    """
    results, names, total = cross_validate_shell_regression(spark, data_dir, k, seed)
    best = _setting_means(results)[1]
    if best is None or total is None:
        return spark.createDataFrame([], "term string, coefficient double")
    G, c, _, mx, sx, my, sy = standardized_system(total, names, "rings")
    start = np.random.default_rng((seed, best)).standard_normal(len(names) + 1)
    beta = gradient_descent(G, c, start, *CV_SETTINGS[best - 1])
    a, w = unscale(beta, mx, sx, my, sy)
    rows = [("intercept", float(a))] + [(n, float(v)) for n, v in zip(names, w)]
    return spark.createDataFrame(rows, "term string, coefficient double")


def shell_ring_curves(spark: SparkSession, data_dir: str, points: int = 50, k: int = 5, seed: int = 42) -> DataFrame:
    """Rings that the chosen polynomial model predicts along each measure, from zero to the measure's maximum.

    A curve holds the intercept and its own measure's terms; other measures add
    nothing. The maximum covers all complete rows, outliers included.
    """
    fitted = {r["term"]: r["coefficient"] for r in shell_cv_coefficients(spark, data_dir, k, seed).collect()}
    complete = clean.drop_null_rows(shells(spark, data_dir), POLY_MEASURES + ["rings"])
    top = complete.agg(*[F.max(F.col(c).cast("double")).alias(c) for c in POLY_MEASURES]).first()
    rows = []
    for c in POLY_MEASURES if fitted else []:
        for point in range(points):
            value = point * top[c] / (points - 1)
            rows.append((c, point, value, fitted["intercept"] + fitted[c] * value + fitted[f"{c}^2"] * value**2))
    return spark.createDataFrame(rows, "measure string, point int, value double, predicted_rings double")


def write_shell_cv_results(spark: SparkSession, data_dir: str, out_dir: str, k: int = 5, seed: int = 42) -> None:
    """Write per-fold scores and the chosen setting's coefficients in raw units."""
    shell_age_cv_regression(spark, data_dir, k, seed).write.mode("overwrite").parquet(f"{out_dir}/fold_scores")
    shell_cv_coefficients(spark, data_dir, k, seed).write.mode("overwrite").parquet(f"{out_dir}/coefficients")
