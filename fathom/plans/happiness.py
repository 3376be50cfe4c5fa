"""Life evaluation and income per head: the country-panel regressions.

The panel has one row per country (or aggregate) and year. Delivered rows may
repeat an (entity, year) pair under a new ``row_id``; the latest delivery
(largest ``row_id``) wins.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.functions.numeric import is_finite, safe_corr
from fathom.operators.regression import gradient_descent
from fathom.sources.tables import read_table

SCORE = "cantril_ladder_score"
INCOME = "gdp_per_capita_ppp"

# (learning rate, steps) of the descent sweep, numbered 1 to 7.
GD_SETTINGS = [(0.1, 10), (0.01, 5), (0.01, 10), (0.01, 100), (0.0001, 10), (0.0001, 100000), (1.0, 100)]


def latest_per_entity_year(df: DataFrame, value_cols: list[str]) -> DataFrame:
    """Collapse repeated (entity, year) rows to the one with the largest row_id.

    ``max_by`` is partially aggregated on the map side, so a pair repeated many
    times costs one row per task in the shuffle.
    """
    packed = F.struct(*[F.col(c) for c in value_cols + ["row_id"]])
    return (
        df.groupBy("entity", "year")
        .agg(F.max_by(packed, F.col("row_id")).alias("__w"), F.count(F.lit(1)).alias("copies"))
        .select("entity", "year", "__w.*", "copies")
    )


def score_income_pairs(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """(entity, year, score, income) with both present, one row per (entity, year)."""
    df = read_table(spark, data_dir, "country_indicators")
    df = df.filter(F.col(SCORE).isNotNull() & F.col(INCOME).isNotNull())
    if year is not None:
        df = df.filter(F.col("year") == year)
    return latest_per_entity_year(df, [SCORE, INCOME])


def happiness_income_ols(spark: SparkSession, data_dir: str, year: int = 2018, min_score: float = 4.5) -> DataFrame:
    """Closed-form regression of income on life evaluation for one year's rows above a score.

    Reports the standardised fit (intercept 0, slope = Pearson r) and the same
    line in raw units.
    """
    pairs = score_income_pairs(spark, data_dir, year).filter(F.col(SCORE) > min_score)
    x, y = F.col(SCORE), F.col(INCOME)
    st = pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(x).alias("mx"),
        F.avg(y).alias("my"),
        F.stddev_pop(x).alias("sx"),
        F.stddev_pop(y).alias("sy"),
        safe_corr(x, y).alias("r"),
    )
    ok = (F.col("n") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0)
    slope = F.col("r") * F.col("sy") / F.col("sx")
    intercept = F.col("my") - slope * F.col("mx")
    return st.select(
        F.col("n").cast("long").alias("n"),
        F.when(ok, (F.col("my") - intercept - slope * F.col("mx")) / F.col("sy")).alias("b0_std"),
        F.when(ok, F.col("r")).alias("b1_std"),
        F.when(ok, slope).alias("slope"),
        F.when(ok, intercept).alias("intercept"),
    )


HAPPINESS_INCOME_OLS_SQL = """
WITH f AS (
  SELECT * FROM country_indicators
  WHERE year = 2018 AND cantril_ladder_score IS NOT NULL AND gdp_per_capita_ppp IS NOT NULL
), d AS (
  SELECT arg_max(cantril_ladder_score, row_id) AS x, arg_max(gdp_per_capita_ppp, row_id) AS y
  FROM f GROUP BY entity, year
), k AS (SELECT * FROM d WHERE x > 4.5),
s AS (
  SELECT count(*) AS n, avg(x) AS mx, avg(y) AS my, stddev_pop(x) AS sx, stddev_pop(y) AS sy, corr(x, y) AS r FROM k
)
SELECT n,
  CASE WHEN n >= 2 AND sx > 0 AND sy > 0 THEN 0.0 END AS b0_std,
  CASE WHEN n >= 2 AND sx > 0 AND sy > 0 THEN r END AS b1_std,
  CASE WHEN n >= 2 AND sx > 0 AND sy > 0 THEN r * sy / sx END AS slope,
  CASE WHEN n >= 2 AND sx > 0 AND sy > 0 THEN my - r * sy / sx * mx END AS intercept
FROM s
"""


def happiness_income_slope_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of life evaluation on income for each year, with r and n."""
    pairs = score_income_pairs(spark, data_dir)
    x, y = F.col(INCOME), F.col(SCORE)
    st = pairs.groupBy("year").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(x).alias("mx"),
        F.avg(y).alias("my"),
        F.var_pop(x).alias("vx"),
        F.var_pop(y).alias("vy"),
        F.covar_pop(x, y).alias("cxy"),
    )
    ok = (F.col("n") >= 2) & (F.col("vx") > 0)
    slope = F.col("cxy") / F.col("vx")
    return st.select(
        "year",
        F.col("n").cast("long").alias("n"),
        F.when(ok, slope).alias("slope"),
        F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(ok & (F.col("vy") > 0), F.col("cxy") / F.sqrt(F.col("vx") * F.col("vy"))).alias("r"),
    )


HAPPINESS_INCOME_SLOPE_BY_YEAR_SQL = """
WITH f AS (
  SELECT * FROM country_indicators WHERE cantril_ladder_score IS NOT NULL AND gdp_per_capita_ppp IS NOT NULL
), d AS (
  SELECT year, arg_max(gdp_per_capita_ppp, row_id) AS x, arg_max(cantril_ladder_score, row_id) AS y
  FROM f GROUP BY entity, year
), s AS (
  SELECT year, count(*) AS n, avg(x) AS mx, avg(y) AS my, var_pop(x) AS vx, var_pop(y) AS vy, covar_pop(x, y) AS cxy
  FROM d GROUP BY year
)
SELECT year, n,
  CASE WHEN n >= 2 AND vx > 0 THEN cxy / vx END AS slope,
  CASE WHEN n >= 2 AND vx > 0 THEN my - cxy / vx * mx END AS intercept,
  CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN cxy / sqrt(vx * vy) END AS r
FROM s
"""


def happiness_within_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does life evaluation rise as a country grows richer, or only differ between rich and poor countries?

    ``within_slope`` compares the years of each entity with that entity's own means, ``between_slope`` the
    entities' means with each other. Each is null where incomes do not differ in that way. Moments are
    gathered per entity first, so both slopes come from one small row for each.
    """
    df = read_table(spark, data_dir, "country_indicators")
    pairs = latest_per_entity_year(df.filter(is_finite(F.col(SCORE)) & is_finite(F.col(INCOME))), [SCORE, INCOME])
    x, y = F.col(INCOME), F.col(SCORE)
    each = pairs.groupBy("entity").agg(
        F.count("*").alias("n"), F.avg(x).alias("mx"), F.avg(y).alias("my"),
        F.when(F.max(x) > F.min(x), F.var_pop(x)).alias("vx"), F.covar_pop(x, y).alias("cxy"),
    )
    moving = F.col("vx").isNotNull()
    # Means of the same incomes may differ in their last digits.
    apart = F.max("mx") - F.min("mx") > 1e-12 * F.max(F.abs("mx"))
    return each.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n"),
        F.count("*").alias("entities"),
        F.try_divide(F.sum(F.when(moving, F.col("n") * F.col("cxy"))), F.sum(F.col("n") * F.col("vx"))).alias("within_slope"),
        F.when(apart, F.try_divide(F.covar_pop("mx", "my"), F.var_pop("mx"))).alias("between_slope"),
    )


HAPPINESS_WITHIN_ENTITIES_SQL = """
WITH f AS (
  SELECT * FROM country_indicators WHERE isfinite(cantril_ladder_score) AND isfinite(gdp_per_capita_ppp)
), d AS (
  SELECT entity, arg_max(gdp_per_capita_ppp, row_id) AS x, arg_max(cantril_ladder_score, row_id) AS y
  FROM f GROUP BY entity, year
), c AS (
  SELECT *, x - avg(x) OVER (PARTITION BY entity) AS dx, y - avg(y) OVER (PARTITION BY entity) AS dy FROM d
), m AS (SELECT avg(x) AS mx, avg(y) AS my FROM d GROUP BY entity)
SELECT count(*) AS n, count(DISTINCT entity) AS entities,
  CASE WHEN sum(dx * dx) > 0 THEN sum(dx * dy) / sum(dx * dx) END AS within_slope,
  (SELECT CASE WHEN var_pop(mx) > 0 THEN covar_pop(mx, my) / var_pop(mx) END FROM m) AS between_slope
FROM c
"""


def happiness_response_curve(spark: SparkSession, data_dir: str, points: int = 50) -> DataFrame:
    """Fitted life evaluation at evenly spaced income levels from 0 to the largest income."""
    pairs = score_income_pairs(spark, data_dir)
    x, y = F.col(INCOME), F.col(SCORE)
    st = pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.max(x).alias("xmax"),
        F.avg(x).alias("mx"),
        F.avg(y).alias("my"),
        F.var_pop(x).alias("vx"),
        F.covar_pop(x, y).alias("cxy"),
    ).first()
    n, xmax = st["n"], st["xmax"]
    ok = n is not None and n >= 2 and st["vx"] is not None and st["vx"] > 0
    slope = st["cxy"] / st["vx"] if ok else None
    intercept = st["my"] - slope * st["mx"] if ok else None
    grid = spark.range(points).select(F.col("id").cast("int").alias("point"))
    gdp = F.col("point") * F.lit(xmax).cast("double") / F.lit(points - 1)
    pred = F.lit(intercept).cast("double") + F.lit(slope).cast("double") * F.col("gdp")
    return grid.withColumn("gdp", gdp).withColumn("predicted_score", pred if ok else F.lit(None).cast("double"))


HAPPINESS_RESPONSE_CURVE_SQL = """
WITH f AS (
  SELECT * FROM country_indicators WHERE cantril_ladder_score IS NOT NULL AND gdp_per_capita_ppp IS NOT NULL
), d AS (
  SELECT arg_max(gdp_per_capita_ppp, row_id) AS x, arg_max(cantril_ladder_score, row_id) AS y
  FROM f GROUP BY entity, year
), s AS (
  SELECT count(*) AS n, max(x) AS xmax, avg(x) AS mx, avg(y) AS my, var_pop(x) AS vx, covar_pop(x, y) AS cxy FROM d
)
SELECT CAST(k AS INTEGER) AS point, k * xmax / 49 AS gdp,
  CASE WHEN n >= 2 AND vx > 0 THEN (my - cxy / vx * mx) + cxy / vx * (k * xmax / 49) END AS predicted_score
FROM s, range(50) t(k)
"""


def happiness_gd_sweep(spark: SparkSession, data_dir: str, seed: int = 5) -> DataFrame:
    """Full-batch gradient descent of standardised life evaluation on standardised income.

    One aggregate gives n and the correlation r; with both variables
    standardised the Gram system is G = I, c = (0, r), so each of the seven
    (rate, steps) settings is computed exactly from those two numbers and
    compared with least squares (b1 = r, mse = 1 - r^2).
    """
    pairs = score_income_pairs(spark, data_dir)
    st = pairs.agg(
        F.count(F.lit(1)).alias("n"),
        safe_corr(F.col(INCOME), F.col(SCORE)).alias("r"),
        F.var_pop(F.col(INCOME)).alias("vx"),
        F.var_pop(F.col(SCORE)).alias("vy"),
    ).first()
    n = int(st["n"] or 0)
    defined = n >= 2 and (st["vx"] or 0) > 0 and (st["vy"] or 0) > 0
    r = float(st["r"]) if defined else float("nan")
    G = np.eye(2)
    c = np.array([0.0, r])
    rng = np.random.default_rng(seed)
    rows = []
    for i, (rate, steps) in enumerate(GD_SETTINGS, start=1):
        start = rng.standard_normal(2)
        b = gradient_descent(G, c, start, rate, steps)
        with np.errstate(all="ignore"):
            mse = float(b @ b - 2 * b[1] * r + 1.0)
        rows.append([i, rate, steps, n, float(start[0]), float(start[1]), float(b[0]), float(b[1]), mse, r, 1.0 - r * r])
    finite = [(row[8], row[0]) for row in rows if np.isfinite(row[8])]
    best = min(finite)[1] if finite else None
    out = []
    for row in rows:
        vals = [None if isinstance(v, float) and not np.isfinite(v) else v for v in row]
        out.append(tuple(vals) + (row[0] == best,))
    schema = (
        "setting int, learning_rate double, steps int, n bigint, start_b0 double, start_b1 double, "
        "b0 double, b1 double, mse double, ols_b1 double, ols_mse double, is_best boolean"
    )
    return spark.createDataFrame(out, schema)


def load_country_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean country panel: one row per (entity, year), continent filled from the 2015 row."""
    df = read_table(spark, data_dir, "country_indicators")
    value_cols = ["code", SCORE, INCOME, "population", "continent"]
    latest = latest_per_entity_year(df, value_cols)
    continent = latest.filter(F.col("year") == 2015).select("entity", F.col("continent").alias("__cont"))
    return latest.join(continent, "entity", "left").select(
        "entity",
        "year",
        "code",
        SCORE,
        INCOME,
        "population",
        F.col("__cont").alias("continent"),
        F.col("row_id").alias("source_row_id"),
        F.col("copies").cast("long").alias("copies"),
    )


LOAD_COUNTRY_PANEL_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY entity, year ORDER BY row_id DESC) AS rn,
    count(*) OVER (PARTITION BY entity, year) AS copies
  FROM country_indicators
), d AS (SELECT * FROM r WHERE rn = 1)
SELECT d.entity, d.year, d.code, d.cantril_ladder_score, d.gdp_per_capita_ppp, d.population,
  c.continent AS continent, d.row_id AS source_row_id, d.copies
FROM d LEFT JOIN (SELECT entity, continent FROM d WHERE year = 2015) c ON d.entity = c.entity
"""


def write_country_panel(panel: DataFrame, out_path: str) -> None:
    """Write the clean panel, replacing any earlier output (never appending twice)."""
    panel.repartition("entity").write.mode("overwrite").parquet(out_path)
