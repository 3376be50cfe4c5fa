"""Pre-trial risk scores: loading, profiling, encoding, score quality and fairness audits.

The label is the recidivism score text: 'High' is 1, 'Low' and 'Medium' are 0.
Score-quality jobs compare that label with actual re-offence (``is_recid``);
fairness jobs compare true and false positive rates across race groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.functions.labels import risk_score_label as score_label, strip
from fathom.functions.numeric import safe_div
from fathom.operators import metrics, profile
from fathom.operators.clean import drop_sparse_columns
from fathom.operators.encoding import (
    apply_category_ranks,
    category_ranks,
    detect_date_columns,
    expand_date_columns,
    parse_date_text,
)
from fathom.operators.fairness import audit_groups, fit_encoded_classifier
from fathom.operators.features import one_hot_long
from fathom.operators.split import balance_groups, stratified_split
from fathom.sources.tables import RISK_SCHEMA_DDL, read_table, read_table_with_schema

CATEGORICAL = ["sex", "age_cat", "race", "c_charge_degree", "c_charge_desc"]
NUMERIC_FOR_CORRELATION = [
    "age",
    "juv_fel_count",
    "decile_score",
    "juv_misd_count",
    "juv_other_count",
    "priors_count",
    "days_b_screening_arrest",
    "c_days_from_compas",
    "is_recid",
    "r_days_from_arrest",
    "is_violent_recid",
    "v_decile_score",
    "decile_score_1",
]
DATE_COLUMNS = [
    "compas_screening_date",
    "dob",
    "c_offense_date",
    "c_arrest_date",
    "r_offense_date",
    "r_jail_in",
    "r_jail_out",
    "vr_offense_date",
    "v_screening_date",
    "screening_date",
]
TIMESTAMP_COLUMNS = ["c_jail_in", "c_jail_out"]
# Identifiers, constants, the violence score and columns that leak the label.
MODEL_DROP = [
    "id",
    "name",
    "first",
    "last",
    "c_case_number",
    "type_of_assessment",
    "v_type_of_assessment",
    "v_score_text",
    "age_cat",
    "is_recid",
    "decile_score_1",
    "v_decile_score",
]


def risk_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "risk_assessments")


def load_risk_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed risk table: text trimmed (empty is null), dates parsed, identical re-screenings collapsed.

    Rows equal in every column but id collapse to the smallest id; ``copies``
    counts them. The grouping is a partial aggregate, so a person repeated many
    times costs one row per task in the shuffle.
    """
    raw = read_table_with_schema(spark, data_dir, "risk_assessments", RISK_SCHEMA_DDL)
    cols = []
    for f in raw.schema.fields:
        c = F.col(f.name)
        if f.dataType.simpleString() == "string":
            t = strip(c)
            t = F.when(t != "", t)
            if f.name in DATE_COLUMNS:
                t = F.try_to_date(t, "yyyy-MM-dd")
            elif f.name in TIMESTAMP_COLUMNS:
                t = F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz")
            cols.append(t.alias(f.name))
        else:
            cols.append(c)
    typed = raw.select(*cols)
    others = [c for c in typed.columns if c != "id"]
    collapsed = typed.groupBy(*others).agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
    return collapsed.select("id", *others, F.col("copies").cast("long"))


def _typed_sql(c: str, t: str) -> str:
    if t != "string":
        return f'"{c}"'
    v = f"nullif(trim(\"{c}\"), '')"
    if c in DATE_COLUMNS:
        return f"CAST(try_strptime({v}, '%Y-%m-%d') AS DATE)"
    if c in TIMESTAMP_COLUMNS:
        return f"try_strptime({v}, '%Y-%m-%d %H:%M:%S')"
    return v


def _load_risk_sql() -> str:
    cols = [tuple(part.strip().split(" ", 1)) for part in RISK_SCHEMA_DDL.split(",")]
    others = [c for c, _ in cols if c != "id"]
    typed = ", ".join(f"{_typed_sql(c, t)} AS \"{c}\"" for c, t in cols)
    keys = ", ".join(f'"{c}"' for c in others)
    return f"""
WITH t AS (SELECT {typed} FROM risk_assessments)
SELECT min(id) AS id, {keys}, count(*) AS copies FROM t GROUP BY ALL
"""


LOAD_RISK_ASSESSMENTS_SQL = _load_risk_sql()


def risk_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date or timestamp column: non-empty values that failed to parse, and their share."""
    raw = read_table_with_schema(spark, data_dir, "risk_assessments", RISK_SCHEMA_DDL)
    structs = []
    for c in DATE_COLUMNS + TIMESTAMP_COLUMNS:
        t = strip(F.col(c))
        present = t.isNotNull() & (t != "")
        fmt = "yyyy-MM-dd" if c in DATE_COLUMNS else "yyyy-MM-dd HH:mm:ss"
        failed = present & F.try_to_timestamp(t, F.lit(fmt)).isNull()
        structs.append(F.struct(F.lit(c).alias("column"), F.count_if(present).alias("values"), F.count_if(failed).alias("failed")))
    out = raw.agg(F.array(*structs).alias("s")).select(F.inline("s"))
    return out.withColumn("share", F.coalesce(F.try_divide(F.col("failed").cast("double"), F.col("values")), F.lit(0.0)))


RISK_PARSE_FAILURES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", count(*) FILTER (WHERE nullif(trim({c}), '') IS NOT NULL) AS values,
  count(*) FILTER (WHERE nullif(trim({c}), '') IS NOT NULL AND try_strptime(trim({c}), '{fmt}') IS NULL) AS failed,
  coalesce(CAST(count(*) FILTER (WHERE nullif(trim({c}), '') IS NOT NULL AND try_strptime(trim({c}), '{fmt}') IS NULL) AS DOUBLE)
    / nullif(count(*) FILTER (WHERE nullif(trim({c}), '') IS NOT NULL), 0), 0.0) AS share
FROM risk_assessments"""
    for c, fmt in [(c, "%Y-%m-%d") for c in DATE_COLUMNS] + [(c, "%Y-%m-%d %H:%M:%S") for c in TIMESTAMP_COLUMNS]
)


def risk_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and share of every column, flagging those above ten percent."""
    return profile.null_profile(risk_rows(spark, data_dir), threshold=0.1)


def _risk_columns() -> list[tuple[str, str]]:
    return [tuple(part.strip().split(" ", 1)) for part in RISK_SCHEMA_DDL.split(",")]


RISK_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", count(*) - count("{c}") AS nulls, CAST(count(*) - count("{c}") AS DOUBLE) / count(*) AS share,
  CAST(count(*) - count("{c}") AS DOUBLE) / count(*) > 0.1 AS dropped FROM risk_assessments"""
    for c, _ in _risk_columns()
)


def risk_uninformative_columns(spark: SparkSession, data_dir: str, identifier_ratio: float = 0.95) -> DataFrame:
    """Constant columns and identifier-like columns (nearly one distinct value per row)."""
    return profile.distinct_profile(risk_rows(spark, data_dir), identifier_ratio=identifier_ratio)


RISK_UNINFORMATIVE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", count("{c}") AS non_null, count(DISTINCT "{c}") AS distinct_values,
  CASE WHEN count(DISTINCT "{c}") <= 1 THEN 'constant' WHEN count(DISTINCT "{c}") >= 0.95 * count("{c}") THEN 'identifier'
  ELSE 'keep' END AS verdict FROM risk_assessments"""
    for c, _ in _risk_columns()
)


def risk_columns_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each column's type, whether it is text, and whether its name names a date part."""
    schema = risk_rows(spark, data_dir).schema
    rows = []
    for f in schema.fields:
        t = f.dataType.simpleString()
        low = f.name.lower()
        rows.append((f.name, t, t == "string", any(w in low for w in ("year", "month", "day", "hour"))))
    return spark.createDataFrame(rows, "column string, data_type string, is_text boolean, date_part_name boolean")


RISK_COLUMNS_BY_TYPE_SQL = """
SELECT column_name AS "column",
  CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
    WHEN 'VARCHAR' THEN 'string' ELSE lower(column_type) END AS data_type,
  column_type = 'VARCHAR' AS is_text,
  regexp_matches(lower(column_name), 'year|month|day|hour') AS date_part_name
FROM (DESCRIBE risk_assessments)
"""


def risk_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month and day of every non-null value of the text columns that hold only dates."""
    df = risk_rows(spark, data_dir)
    date_cols = detect_date_columns(df)
    if not date_cols:
        return spark.createDataFrame([], "id bigint, column string, month int, day int")
    arr = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in date_cols])
    long = df.select("id", F.inline(arr)).filter(F.col("value").isNotNull())
    ts = parse_date_text(F.col("value"))
    return long.select("id", "column", F.month(ts).alias("month"), F.dayofmonth(ts).alias("day"))


def _date_sql(expr: str) -> str:
    return f"coalesce(try_strptime(trim({expr}), '%Y-%m-%d %H:%M:%S'), try_strptime(trim({expr}), '%Y-%m-%d'))"


_TEXT_COLUMNS = [c for c, t in _risk_columns() if t == "string"]

RISK_DATE_PARTS_SQL = f"""
WITH f AS (
  SELECT {", ".join(f"count(*) FILTER (WHERE {c} IS NOT NULL AND {_date_sql(c)} IS NULL) AS {c}_bad, count({c}) AS {c}_n" for c in _TEXT_COLUMNS)}
  FROM risk_assessments
), long AS (
  {" UNION ALL ".join(f"SELECT id, '{c}' AS col, {c} AS v FROM risk_assessments, f WHERE {c} IS NOT NULL AND f.{c}_bad = 0 AND f.{c}_n > 0" for c in _TEXT_COLUMNS)}
)
SELECT id, col AS "column", CAST(month({_date_sql("v")}) AS INTEGER) AS month, CAST(day({_date_sql("v")}) AS INTEGER) AS day FROM long
"""


def risk_score_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The binary label of every row: High is 1, Low and Medium are 0, else null."""
    df = risk_rows(spark, data_dir)
    return df.select("id", "score_text", score_label(F.col("score_text")).alias("score"))


RISK_SCORE_LABEL_SQL = """
SELECT id, score_text, CAST(CASE WHEN trim(score_text) = 'High' THEN 1 WHEN trim(score_text) IN ('Low', 'Medium') THEN 0 END AS INTEGER) AS score
FROM risk_assessments
"""

_SCORE_SQL = "CASE WHEN trim(score_text) = 'High' THEN 1 WHEN trim(score_text) IN ('Low', 'Medium') THEN 0 END"


def _labelled(df: DataFrame) -> DataFrame:
    return df.withColumn("score", score_label(F.col("score_text")))


def risk_high_share_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share of high-risk labels for every value of the categorical columns."""
    df = _labelled(risk_rows(spark, data_dir)).filter(F.col("score").isNotNull())
    return profile.target_mean_by_category(df, CATEGORICAL, "score")


RISK_HIGH_SHARE_BY_CATEGORY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", {c} AS value, count(*) AS rows, avg({_SCORE_SQL}) AS mean_score
FROM risk_assessments WHERE {_SCORE_SQL} IS NOT NULL AND {c} IS NOT NULL GROUP BY {c}"""
    for c in CATEGORICAL
)


def risk_category_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of every categorical value by its share of high-risk labels (ties share the lowest rank)."""
    df = _labelled(risk_rows(spark, data_dir))
    return category_ranks(df, CATEGORICAL, "score").select("column", "value", "mean_score", "rank")


RISK_CATEGORY_RANKS_SQL = f"""
WITH m AS ({RISK_HIGH_SHARE_BY_CATEGORY_SQL})
SELECT "column", value, mean_score, CAST(rank() OVER (PARTITION BY "column" ORDER BY round(mean_score, 12)) AS INTEGER) AS rank FROM m
"""


def risk_target_rank_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row's categorical values replaced by their ranks (null for unseen or null values)."""
    df = _labelled(risk_rows(spark, data_dir))
    ranks = category_ranks(df, CATEGORICAL, "score")
    enc = apply_category_ranks(df.select("id", *CATEGORICAL), ranks, CATEGORICAL, suffix="_rank")
    return enc.select("id", *[F.col(f"{c}_rank").cast("int").alias(f"{c}_rank") for c in CATEGORICAL])


RISK_TARGET_RANK_ENCODE_SQL = f"""
WITH r AS ({RISK_CATEGORY_RANKS_SQL})
SELECT t.id, {", ".join(f"(SELECT rank FROM r WHERE r.\"column\" = '{c}' AND r.value = t.{c}) AS {c}_rank" for c in CATEGORICAL)}
FROM risk_assessments t
"""


def risk_one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One indicator per distinct value of sex, race and charge degree, for every row."""
    return one_hot_long(risk_rows(spark, data_dir), "id", ["sex", "race", "c_charge_degree"])


RISK_ONE_HOT_ENCODE_SQL = "\nUNION ALL\n".join(
    f"""SELECT t.id, '{c}_' || v.value AS feature, CASE WHEN t.{c} = v.value THEN 1 ELSE 0 END AS indicator
FROM risk_assessments t, (SELECT DISTINCT {c} AS value FROM risk_assessments WHERE {c} IS NOT NULL) v"""
    for c in ["sex", "race", "c_charge_degree"]
)


def risk_numeric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of every pair of numeric columns (a before b), over rows where both are present."""
    return profile.correlation_pairs(risk_rows(spark, data_dir), NUMERIC_FOR_CORRELATION, ordered=False)


RISK_NUMERIC_CORRELATIONS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS a, '{b}' AS b, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n,
  CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2
   AND var_pop(CASE WHEN {b} IS NOT NULL THEN {a} END) > 0 AND var_pop(CASE WHEN {a} IS NOT NULL THEN {b} END) > 0
  THEN corr({a}, {b}) END AS r
FROM risk_assessments"""
    for i, a in enumerate(NUMERIC_FOR_CORRELATION)
    for b in NUMERIC_FOR_CORRELATION[i + 1 :]
)


def risk_stratified_split(spark: SparkSession, data_dir: str, seed: int = 42, test_fraction: float = 0.2) -> DataFrame:
    """Exact 80/20 split of labelled rows keeping the high-risk share, seeded."""
    df = _labelled(risk_rows(spark, data_dir)).filter(F.col("score").isNotNull()).select("id", "score")
    return stratified_split(df, "score", ["id"], seed, [("test", test_fraction)])


RISK_STRATIFIED_SPLIT_SQL = f"""
WITH l AS (
  SELECT id, CAST({_SCORE_SQL} AS INTEGER) AS score FROM risk_assessments WHERE {_SCORE_SQL} IS NOT NULL
), c AS (SELECT score, count(*) AS n_c FROM l GROUP BY score),
t AS (SELECT sum(n_c) AS n, (sum(n_c) + 4) // 5 AS take FROM c),
q AS (SELECT c.score, t.take * c.n_c // t.n AS base, (t.take * c.n_c) % t.n AS rem, t.take FROM c, t),
q2 AS (SELECT *, take - sum(base) OVER () AS leftover, row_number() OVER (ORDER BY rem DESC, score) AS rr FROM q),
quota AS (SELECT score, base + CASE WHEN rr <= leftover THEN 1 ELSE 0 END AS quota FROM q2),
r AS (
  SELECT id, score, row_number() OVER (PARTITION BY score ORDER BY md5(concat_ws(':', '42', CAST(id AS VARCHAR))), id) AS pos FROM l
)
SELECT r.id, r.score, CASE WHEN r.pos <= quota.quota THEN 'test' ELSE 'train' END AS split FROM r JOIN quota USING (score)
"""


def risk_balance_groups(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Every race group downsampled to the smallest group's size, keeping its high-risk share."""
    df = _labelled(risk_rows(spark, data_dir)).filter(F.col("score").isNotNull())
    df = df.select("id", strip(F.col("race")).alias("race"), "score")
    return balance_groups(df, "race", "score", ["id"], seed).select("id", "race", "score")


RISK_BALANCE_GROUPS_SQL = f"""
WITH l AS (
  SELECT id, trim(race) AS race, CAST({_SCORE_SQL} AS INTEGER) AS score FROM risk_assessments WHERE {_SCORE_SQL} IS NOT NULL
), c AS (SELECT race, score, count(*) AS n_c, sum(count(*)) OVER (PARTITION BY race) AS s FROM l GROUP BY race, score),
m AS (SELECT min(s) AS m FROM c),
a AS (SELECT c.*, m.m * c.n_c // c.s AS base, (m.m * c.n_c) % c.s AS rem, m.m FROM c, m),
b AS (SELECT *, m - sum(base) OVER (PARTITION BY race) AS leftover,
  row_number() OVER (PARTITION BY race ORDER BY rem DESC, score) AS rr FROM a),
q AS (SELECT race, score, base + CASE WHEN rr <= leftover THEN 1 ELSE 0 END AS quota FROM b),
r AS (
  SELECT id, race, score,
    row_number() OVER (PARTITION BY race, score ORDER BY md5(concat_ws(':', '42', CAST(id AS VARCHAR))), id) AS pos FROM l
)
SELECT r.id, r.race, r.score FROM r JOIN q USING (race, score) WHERE r.pos <= q.quota
"""


def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(truth, predicted, group) pairs: re-offence against the high-risk score."""
    df = risk_rows(spark, data_dir)
    pred = score_label(F.col("score_text"))
    return df.select(
        F.col("is_recid").alias("truth"), pred.alias("predicted"), strip(F.col("race")).alias("group")
    ).filter(F.col("truth").isin(0, 1) & F.col("predicted").isNotNull())


_PAIRS_SQL = f"""SELECT is_recid AS truth, {_SCORE_SQL} AS predicted, trim(race) AS grp FROM risk_assessments
WHERE is_recid IN (0, 1) AND {_SCORE_SQL} IS NOT NULL"""


def risk_score_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the four (truth, predicted) cells, zero cells included."""
    return metrics.confusion_cells(score_pairs(spark, data_dir), "truth", "predicted")


RISK_SCORE_CONFUSION_SQL = f"""
WITH p AS ({_PAIRS_SQL})
SELECT CAST(g.t AS INTEGER) AS truth, CAST(g.q AS INTEGER) AS predicted, count(p.truth) AS count
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) g(t, q) LEFT JOIN p ON p.truth = g.t AND p.predicted = g.q
GROUP BY g.t, g.q
"""


def risk_score_tss(spark: SparkSession, data_dir: str) -> DataFrame:
    """tp, fn, fp, tn and the true skill statistic of the high-risk score."""
    c = metrics.confusion_counts(score_pairs(spark, data_dir), "truth", "predicted")
    return c.select("tp", "fn", "fp", "tn", metrics.tss_expr().alias("tss"))


_COUNTS_SQL = """count(*) FILTER (WHERE truth = 1 AND predicted = 1) AS tp, count(*) FILTER (WHERE truth = 1 AND predicted = 0) AS fn,
  count(*) FILTER (WHERE truth = 0 AND predicted = 1) AS fp, count(*) FILTER (WHERE truth = 0 AND predicted = 0) AS tn"""

RISK_SCORE_TSS_SQL = f"""
WITH p AS ({_PAIRS_SQL}), c AS (SELECT {_COUNTS_SQL} FROM p)
SELECT tp, fn, fp, tn,
  coalesce(CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END, 0) - coalesce(CASE WHEN fp + tn > 0 THEN fp / (fp + tn) END, 0) AS tss
FROM c
"""


def risk_score_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, accuracy, precision and recall of the high-risk score against re-offence."""
    return metrics.classification_metrics(score_pairs(spark, data_dir), "truth", "predicted")


RISK_SCORE_METRICS_SQL = f"""
WITH p AS ({_PAIRS_SQL}), c AS (SELECT {_COUNTS_SQL} FROM p)
SELECT tp + fn + fp + tn AS n,
  coalesce(CASE WHEN tp + fn + fp + tn > 0 THEN (tp + tn) / (tp + fn + fp + tn) END, 0) AS accuracy,
  coalesce(CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END, 0) AS precision,
  coalesce(CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END, 0) AS recall
FROM c
"""


def risk_group_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, TPR and FPR of the high-risk score per race group."""
    return metrics.group_rates(score_pairs(spark, data_dir), "truth", "predicted", "group")


RISK_GROUP_RATES_SQL = f"""
WITH p AS ({_PAIRS_SQL}), c AS (SELECT grp, {_COUNTS_SQL} FROM p GROUP BY grp)
SELECT grp AS "group", tp, fn, fp, tn,
  coalesce(CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END, 0) AS tpr,
  coalesce(CASE WHEN fp + tn > 0 THEN fp / (fp + tn) END, 0) AS fpr
FROM c
"""


def risk_equalized_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each group's distance from the unweighted mean TPR and FPR, with the largest distances."""
    rates = risk_group_rates(spark, data_dir)
    return metrics.equalized_odds(rates).select("group", "tpr", "fpr", "tpr_gap", "fpr_gap", "max_tpr_gap", "max_fpr_gap")


RISK_EQUALIZED_ODDS_SQL = f"""
WITH r AS ({RISK_GROUP_RATES_SQL}),
g AS (SELECT "group", tpr, fpr, abs(tpr - avg(tpr) OVER ()) AS tpr_gap, abs(fpr - avg(fpr) OVER ()) AS fpr_gap FROM r)
SELECT "group", tpr, fpr, tpr_gap, fpr_gap, max(tpr_gap) OVER () AS max_tpr_gap, max(fpr_gap) OVER () AS max_fpr_gap FROM g
"""


def risk_equal_opportunity_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The risk score from which to flag each race group, so that its re-offenders are found as often as all are now.

    ``target_tpr`` is the share of all re-offenders scored 'High'. A group's ``cutoff`` is the largest decile that
    flags at least that share of its own re-offenders; ``fpr`` beside ``old_fpr`` shows the price in false alarms.
    Groups without re-offenders have no cutoff.
    """
    df = _labelled(risk_rows(spark, data_dir)).filter(F.col("is_recid").isin(0, 1) & F.col("decile_score").between(1, 10) & F.col("score").isNotNull())
    again, high, decile = F.col("is_recid") == 1, F.col("score") == 1, F.col("decile_score")

    def flagged(who: Column) -> Column:
        """How many of them each cut-off from 1 to 10 flags."""
        return F.array(*[F.count_if(who & (decile >= t)) for t in range(1, 11)])

    groups = df.groupBy(strip(F.col("race")).alias("group")).agg(
        F.count_if(again & high).alias("tp"), F.count_if(~again & high).alias("fp"), flagged(again).alias("hits"), flagged(~again).alias("alarms")
    )
    overall = Window.partitionBy()
    positives, negatives = F.col("hits")[0], F.col("alarms")[0]
    rated = groups.withColumn("target_tpr", safe_div(F.sum("tp").over(overall), F.sum(positives).over(overall)))
    enough = [F.when(safe_div(F.col("hits")[t - 1], positives) >= F.col("target_tpr"), F.lit(t)) for t in range(1, 11)]
    at = rated.withColumn("cutoff", F.when(positives > 0, F.greatest(*enough)))
    return at.select(
        "group",
        "target_tpr",
        safe_div(F.col("tp"), positives).alias("old_tpr"),
        safe_div(F.col("fp"), negatives).alias("old_fpr"),
        "cutoff",
        *[F.when(F.col("cutoff").isNotNull(), safe_div(F.col(c)[F.col("cutoff") - 1], F.col(c)[0])).alias(name) for c, name in (("hits", "tpr"), ("alarms", "fpr"))],
    )


RISK_EQUAL_OPPORTUNITY_CUTOFFS_SQL = f"""
WITH r AS (
  SELECT trim(race) AS g, is_recid AS again, decile_score AS decile, {_SCORE_SQL} AS high FROM risk_assessments
  WHERE is_recid IN (0, 1) AND decile_score BETWEEN 1 AND 10 AND {_SCORE_SQL} IS NOT NULL
), target AS (SELECT coalesce(avg(high) FILTER (WHERE again = 1), 0) AS tpr FROM r),
old AS (
  SELECT g, coalesce(avg(high) FILTER (WHERE again = 1), 0) AS old_tpr, coalesce(avg(high) FILTER (WHERE again = 0), 0) AS old_fpr
  FROM r GROUP BY g
), c AS (
  SELECT g, t, avg(CAST(decile >= t AS INTEGER)) FILTER (WHERE again = 1) AS tpr,
    coalesce(avg(CAST(decile >= t AS INTEGER)) FILTER (WHERE again = 0), 0) AS fpr
  FROM r, range(1, 11) s(t) GROUP BY g, t
), best AS (SELECT g, max(t) AS t FROM c, target WHERE c.tpr >= target.tpr GROUP BY g)
SELECT old.g AS "group", target.tpr AS target_tpr, old_tpr, old_fpr, CAST(best.t AS INTEGER) AS cutoff, c.tpr, CASE WHEN best.t IS NOT NULL THEN c.fpr END AS fpr
FROM old CROSS JOIN target LEFT JOIN best ON best.g = old.g LEFT JOIN c ON c.g = best.g AND c.t = best.t
"""


# Personal attributes across which a classifier can be audited.
AUDIT_ATTRIBUTES = ["sex", "age_cat", "race"]


def model_table(spark: SparkSession, data_dir: str, null_threshold: float = 0.1) -> tuple[DataFrame, list[str], list[str]]:
    """Cleaned, labelled modelling table for the risk classifier.

    Columns over the null threshold are dropped, then rows with any null; text
    columns holding only dates become month and day; identifiers, constants
    and label-leaking columns are dropped. Keeps ``id``, the trimmed raw
    ``group`` and the trimmed ``attributes`` for auditing. Returns (table, text feature columns, numeric feature columns).
    """
    raw = risk_rows(spark, data_dir)
    df, _ = drop_sparse_columns(raw, null_threshold)
    df = df.na.drop("any")
    df = expand_date_columns(df, detect_date_columns(df))
    df = df.withColumn("label", score_label(F.col("score_text"))).filter(F.col("label").isNotNull())
    df = df.withColumn("__group", strip(F.col("race"))).withColumn("__id", F.col("id"))
    df = df.withColumn("attributes", F.struct(*[strip(F.col(c)).alias(c) for c in AUDIT_ATTRIBUTES]))
    df = df.drop(*[c for c in MODEL_DROP if c in df.columns]).drop("score_text")
    df = df.withColumnRenamed("__id", "id").withColumnRenamed("__group", "group")
    feats = [c for c in df.columns if c not in ("id", "group", "attributes", "label")]
    text = [c for c in feats if dict(df.dtypes)[c] == "string"]
    numeric = [c for c in feats if c not in text]
    return df.cache(), text, numeric


def fit_and_score(df: DataFrame, text: list[str], numeric: list[str], seed: int = 42, test_fraction: float = 0.2):
    """Stratified split, then encoders, scaler and logistic model fitted on the training rows."""
    split = stratified_split(df, "label", ["id"], seed, [("test", test_fraction)]).cache()
    train = split.filter(F.col("split") == "train")
    test = split.filter(F.col("split") == "test")
    clf = fit_encoded_classifier(train, "label", text, numeric)
    return clf, clf.predict(test)


def risk_logistic_scores(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Probability of the high-risk label and the predicted class for every test row."""
    df, text, numeric = model_table(spark, data_dir)
    _, scored = fit_and_score(df, text, numeric, seed)
    return scored.select("id", F.col("group").alias("race"), F.col("label").cast("int"), "probability", F.col("predicted").cast("int"))


def risk_fairness_audit(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Train the risk classifier and audit equalized odds across race groups on its test rows."""
    df, text, numeric = model_table(spark, data_dir)
    _, scored = fit_and_score(df, text, numeric, seed)
    return audit_groups(scored, "label", "predicted", "group")


def risk_fairness_by_attribute(spark: SparkSession, data_dir: str, attributes: list[str] | None = None, seed: int = 42) -> DataFrame:
    """Audit one risk classifier across the groups of several attributes, to see which it treats least evenly."""
    df, text, numeric = model_table(spark, data_dir)
    _, scored = fit_and_score(df, text, numeric, seed)
    groups = [F.struct(F.lit(a).alias("attribute"), F.col(f"attributes.{a}").alias("group")) for a in attributes or AUDIT_ATTRIBUTES]
    members = scored.select("label", "predicted", F.inline(F.array(*groups)))
    counts = metrics.confusion_counts(members, "label", "predicted", ["attribute", "group"])
    rates = counts.select("attribute", "group", sum(F.col(c) for c in ("tp", "fn", "fp", "tn")).cast("long").alias("test_rows"), *metrics.rates_exprs())
    return metrics.equalized_odds(rates, by="attribute")


def risk_rebalanced_audit(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """The fairness audit on all rows and on a sample balanced across race groups, side by side."""
    df, text, numeric = model_table(spark, data_dir)
    df = df.cache()
    _, scored_all = fit_and_score(df, text, numeric, seed)
    balanced = balance_groups(df, "group", "label", ["id"], seed)
    _, scored_bal = fit_and_score(balanced, text, numeric, seed)
    a = audit_groups(scored_all, "label", "predicted", "group").withColumn("variant", F.lit("all"))
    b = audit_groups(scored_bal, "label", "predicted", "group").withColumn("variant", F.lit("balanced"))
    cols = ["variant", "group", "test_rows", "tpr", "fpr", "tpr_gap", "fpr_gap", "accuracy"]
    return a.select(*cols).unionByName(b.select(*cols))


def save_risk_model(spark: SparkSession, data_dir: str, out_dir: str, seed: int = 42) -> None:
    """Fit the risk classifier and write its encoders, scaler and model."""
    df, text, numeric = model_table(spark, data_dir)
    clf, _ = fit_and_score(df, text, numeric, seed)
    clf.save(out_dir)


def write_risk_table(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the typed risk table and its parse-failure report, replacing earlier output."""
    load_risk_assessments(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/risk_assessments")
    risk_parse_failures(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/parse_failures")
