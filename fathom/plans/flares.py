"""Solar-flare samples: ingestion, labelling, order, folds and scaling.

A sample is one region and peak time with four feature sets:

* FS-I   the first 18 values of ``main_timechange`` (the measures 24 h before the peak),
* FS-II  its other 72 values (changes from 48, 42, 36 and 30 h before),
* FS-III ``historical`` (summed activity 24 to 48 h before),
* FS-IV  ``maxmin`` (per-measure range 24 to 48 h before).

The label is 1 for polarity 'pos' (a flare of class M1.0 or above followed
within a day) and 0 for 'neg'. Model jobs use samples that are clean (all
values finite), labelled and listed in their dataset's stored row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.functions.labels import polarity_label
from fathom.functions.numeric import all_finite
from fathom.operators.ranking import checked_broadcast
from fathom.operators.split import ordered_kfold_assign, ordered_split
from fathom.sources.tables import read_table

ARRAYS = ["main_timechange", "historical", "maxmin"]
SET_NAMES = ["FS-I", "FS-II", "FS-III", "FS-IV"]
MAIN_WIDTH = 18
MAIN_TIMECHANGE_WIDTH = 90
MAXMIN_WIDTH = 18


def feature_set(name: str, main_offset: int = MAIN_WIDTH) -> Column:
    """Column expression of one named feature set."""
    if name == "FS-I":
        return F.slice("main_timechange", 1, main_offset)
    if name == "FS-II":
        return F.slice("main_timechange", F.lit(main_offset + 1), F.greatest(F.size("main_timechange") - main_offset, F.lit(0)))
    if name == "FS-III":
        return F.col("historical")
    if name == "FS-IV":
        return F.col("maxmin")
    raise ValueError(f"unknown feature set {name}")


def subset_name(sets: list[str]) -> str:
    """'FS-I, FS-III' style name, sets in increasing order."""
    return ", ".join(sorted(sets, key=SET_NAMES.index))


def parse_subset(subset) -> list[str]:
    if subset is None:
        return list(SET_NAMES)
    if isinstance(subset, str):
        subset = [s.strip() for s in subset.split(",")]
    return sorted(subset, key=SET_NAMES.index)


def labelled_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """All samples with a ``label`` (null when the polarity is not a class) and a ``clean`` flag."""
    s = read_table(spark, data_dir, "flare_samples")
    clean = all_finite(F.col("main_timechange")) & all_finite(F.col("historical")) & all_finite(F.col("maxmin"))
    return s.withColumn("label", polarity_label(F.col("polarity"))).withColumn("clean", clean)


def first_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest stored position of each (sample_id, dataset) in the order table."""
    o = read_table(spark, data_dir, "flare_orders")
    return o.groupBy("sample_id", "dataset").agg(F.min("position").alias("position"))


def listed_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, labelled samples listed in their dataset's order, with ``position``."""
    s = labelled_samples(spark, data_dir).filter(F.col("label").isNotNull() & F.col("clean"))
    return s.join(first_positions(spark, data_dir), ["sample_id", "dataset"], "inner")


def model_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listed samples whose feature arrays have the usual lengths."""
    well_formed = (F.size("main_timechange") == MAIN_TIMECHANGE_WIDTH) & (F.size("maxmin") == MAXMIN_WIDTH)
    return listed_samples(spark, data_dir).filter(well_formed)


def complete_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled samples with all 109 finite values, listed or not, with these as one array ``features``."""
    s = labelled_samples(spark, data_dir).filter(F.col("label").isNotNull() & F.col("clean"))
    sizes = {"main_timechange": MAIN_TIMECHANGE_WIDTH, "historical": 1, "maxmin": MAXMIN_WIDTH}
    for name, size in sizes.items():
        s = s.filter(F.size(name) == size)
    return s.withColumn("features", F.concat(*ARRAYS))


def ingest_flare_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean labelled rows with the four named feature sets, ranked in stored order per dataset."""
    rows = model_samples(spark, data_dir)
    ranked = ordered_split(rows, ["dataset"], "position", ["sample_id"], test_fraction=0.0)
    return ranked.select(
        "dataset",
        "sample_id",
        F.col("order_rank").cast("long"),
        F.col("label").cast("int"),
        F.col("event.harp_id").alias("harp_id"),
        F.col("event.t_peak").alias("t_peak"),
        F.slice("main_timechange", 1, MAIN_WIDTH).alias("main"),
        F.slice("main_timechange", MAIN_WIDTH + 1, MAIN_TIMECHANGE_WIDTH - MAIN_WIDTH).alias("timechange"),
        "historical",
        "maxmin",
    )


def flare_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples set aside by ingestion, with the reason: unclassed, malformed or non-finite."""
    s = labelled_samples(spark, data_dir)
    malformed = (F.size("main_timechange") != MAIN_TIMECHANGE_WIDTH) | (F.size("maxmin") != MAXMIN_WIDTH)
    reason = (
        F.when(F.col("label").isNull(), F.lit("unclassed"))
        .when(F.coalesce(malformed, F.lit(True)), F.lit("malformed"))
        .when(~F.col("clean"), F.lit("non_finite"))
    )
    return s.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select("sample_id", "dataset", "polarity", "reason")


def unlisted_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset, how many samples the stored order does not list."""
    return unordered_flare_samples(spark, data_dir).groupBy("dataset").agg(F.count(F.lit(1)).alias("unlisted"))


def write_flare_ingest(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write clean rows partitioned by dataset, the quarantine and the unlisted counts."""
    ingest_flare_samples(spark, data_dir).write.mode("overwrite").partitionBy("dataset").parquet(f"{out_dir}/samples")
    flare_quarantine(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    unlisted_counts(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/unlisted")


def unordered_flare_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples that the stored order of their own dataset does not list."""
    s = read_table(spark, data_dir, "flare_samples")
    o = read_table(spark, data_dir, "flare_orders").select("sample_id", "dataset")
    return s.join(o, ["sample_id", "dataset"], "left_anti").select("sample_id", "dataset", "polarity")


UNORDERED_FLARE_SAMPLES_SQL = """
SELECT s.sample_id, s.dataset, s.polarity FROM flare_samples s
WHERE NOT EXISTS (SELECT 1 FROM flare_orders o WHERE o.sample_id = s.sample_id AND o.dataset = s.dataset)
"""

_LABEL_SQL = "CASE lower(trim(polarity)) WHEN 'pos' THEN 1 WHEN 'neg' THEN 0 END"
_CLEAN_SQL = " AND ".join(
    f"{a} IS NOT NULL AND len(list_filter({a}, lambda x: x IS NULL OR NOT isfinite(x))) = 0" for a in ARRAYS
)


FLARE_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT sample_id, dataset, polarity,
    CASE WHEN {_LABEL_SQL} IS NULL THEN 'unclassed'
      WHEN coalesce(len(main_timechange) <> 90 OR len(maxmin) <> 18, true) THEN 'malformed'
      WHEN NOT ({_CLEAN_SQL}) THEN 'non_finite' END AS reason
  FROM flare_samples
) WHERE reason IS NOT NULL
"""

FLARE_UNLISTED_COUNTS_SQL = f"""
SELECT dataset, count(*) AS unlisted FROM ({UNORDERED_FLARE_SAMPLES_SQL}) GROUP BY dataset
"""


def flare_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive and negative samples per dataset, their shares, and the minority class."""
    s = labelled_samples(spark, data_dir).filter(F.col("label").isNotNull())
    counts = s.groupBy("dataset", "label").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("dataset")
    return counts.select(
        "dataset",
        F.col("label").cast("int"),
        F.col("rows").cast("long"),
        (F.col("rows") / F.sum("rows").over(w)).alias("share"),
        (F.col("rows") == F.min("rows").over(w)).alias("minority"),
    )


FLARE_CLASS_BALANCE_SQL = f"""
WITH c AS (SELECT dataset, {_LABEL_SQL} AS label, count(*) AS rows FROM flare_samples WHERE {_LABEL_SQL} IS NOT NULL GROUP BY ALL)
SELECT dataset, CAST(label AS INTEGER) AS label, rows, rows / sum(rows) OVER (PARTITION BY dataset) AS share,
  rows = min(rows) OVER (PARTITION BY dataset) AS minority
FROM c
"""


def flare_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weight n / (2 n_c) per dataset and class, over clean labelled samples."""
    s = labelled_samples(spark, data_dir).filter(F.col("label").isNotNull() & F.col("clean"))
    counts = s.groupBy("dataset", "label").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("dataset")
    return counts.select(
        "dataset", F.col("label").cast("int"), F.col("rows").cast("long"), (F.sum("rows").over(w) / (2 * F.col("rows"))).alias("weight")
    )


FLARE_CLASS_WEIGHTS_SQL = f"""
WITH c AS (SELECT dataset, {_LABEL_SQL} AS label, count(*) AS rows FROM flare_samples
  WHERE {_LABEL_SQL} IS NOT NULL AND {_CLEAN_SQL} GROUP BY ALL)
SELECT dataset, CAST(label AS INTEGER) AS label, rows, sum(rows) OVER (PARTITION BY dataset) / (2 * rows) AS weight FROM c
"""


def position_bounds(df: DataFrame, arrays: list[str], group: str = "dataset") -> DataFrame:
    """Per group and array, element-wise minimum and maximum arrays.

    Elements are exploded map-side and partially aggregated, so the shuffle
    carries one row per (group, array, position) per task.
    """
    parts = None
    for a in arrays:
        p = df.select(group, F.lit(a).alias("__arr"), F.posexplode(a).alias("__i", "__x"))
        parts = p if parts is None else parts.unionByName(p)
    agg = parts.groupBy(group, "__arr", "__i").agg(F.min("__x").alias("lo"), F.max("__x").alias("hi"))
    packed = agg.groupBy(group, "__arr").agg(F.array_sort(F.collect_list(F.struct("__i", "lo", "hi"))).alias("b"))
    out = packed.groupBy(group).pivot("__arr", arrays).agg(F.first("b"))
    return out


def minmax_scale_arrays(df: DataFrame, arrays: list[str], group: str = "dataset") -> DataFrame:
    """Scale every array position to [0, 1] by its min and max within the group; a constant position gives 0."""
    bounds = position_bounds(df, arrays, group)
    renamed = bounds.select(group, *[F.col(a).alias(f"__b_{a}") for a in arrays])
    joined = df.join(checked_broadcast(renamed), group, "left")
    out = joined
    for a in arrays:
        b = F.col(f"__b_{a}")
        scaled = F.transform(
            F.col(a),
            lambda x, i: F.when(b[i]["hi"] == b[i]["lo"], F.lit(0.0)).otherwise((x - b[i]["lo"]) / (b[i]["hi"] - b[i]["lo"])),
        )
        out = out.withColumn(a, scaled)
    return out.drop(*[f"__b_{a}" for a in arrays])


def flare_minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature position of the clean labelled samples scaled to [0, 1] within its dataset."""
    s = labelled_samples(spark, data_dir).filter(F.col("label").isNotNull() & F.col("clean"))
    scaled = minmax_scale_arrays(s, ARRAYS)
    return scaled.select("sample_id", "dataset", F.col("label").cast("int"), *ARRAYS)


def _scaled_array_sql(arr: str) -> str:
    return f"""(
  SELECT e.sample_id, list(CASE WHEN b.hi = b.lo THEN 0.0 ELSE (e.v - b.lo) / (b.hi - b.lo) END ORDER BY e.i) AS {arr}
  FROM (SELECT sample_id, dataset, unnest({arr}) AS v, generate_subscripts({arr}, 1) AS i FROM c) e
  JOIN (
    SELECT dataset, i, min(v) AS lo, max(v) AS hi
    FROM (SELECT dataset, unnest({arr}) AS v, generate_subscripts({arr}, 1) AS i FROM c) GROUP BY dataset, i
  ) b ON b.dataset = e.dataset AND b.i = e.i
  GROUP BY e.sample_id
) {arr}_s"""


FLARE_MINMAX_SCALE_SQL = f"""
WITH c AS (
  SELECT sample_id, dataset, CAST({_LABEL_SQL} AS INTEGER) AS label, main_timechange, historical, maxmin
  FROM flare_samples WHERE {_LABEL_SQL} IS NOT NULL AND {_CLEAN_SQL}
)
SELECT c.sample_id, c.dataset, c.label, main_timechange_s.main_timechange, historical_s.historical, maxmin_s.maxmin
FROM c
JOIN {_scaled_array_sql("main_timechange")} USING (sample_id)
JOIN {_scaled_array_sql("historical")} USING (sample_id)
JOIN {_scaled_array_sql("maxmin")} USING (sample_id)
"""


def combine_flare_feature_sets(spark: SparkSession, data_dir: str, subset=None) -> DataFrame:
    """The chosen feature sets of each clean labelled sample, side by side in one array."""
    sets = parse_subset(subset)
    s = labelled_samples(spark, data_dir).filter(F.col("label").isNotNull() & F.col("clean"))
    return s.select(
        "sample_id",
        "dataset",
        F.lit(subset_name(sets)).alias("subset"),
        F.col("label").cast("int"),
        F.concat(*[feature_set(n) for n in sets]).alias("features"),
    )


COMBINE_FLARE_FEATURE_SETS_SQL = f"""
SELECT sample_id, dataset, 'FS-I, FS-II, FS-III, FS-IV' AS subset, CAST({_LABEL_SQL} AS INTEGER) AS label,
  main_timechange || historical || maxmin AS features
FROM flare_samples WHERE {_LABEL_SQL} IS NOT NULL AND {_CLEAN_SQL}
"""


def flare_ordered_split(spark: SparkSession, data_dir: str, test_fraction: float = 0.2) -> DataFrame:
    """Train/test split by stored order: the last ceil(f n) rows of each dataset are 'test'."""
    rows = listed_samples(spark, data_dir).select("sample_id", "dataset", "position")
    return ordered_split(rows, ["dataset"], "position", ["sample_id"], test_fraction).select(
        "sample_id", "dataset", "order_rank", "split"
    )


_LISTED_ROWS_SQL = f"""
SELECT s.sample_id, s.dataset, CAST({_LABEL_SQL} AS INTEGER) AS label, o.position
FROM flare_samples s JOIN (SELECT sample_id, dataset, min(position) AS position FROM flare_orders GROUP BY ALL) o
  ON o.sample_id = s.sample_id AND o.dataset = s.dataset
WHERE {_LABEL_SQL} IS NOT NULL AND {_CLEAN_SQL}
"""

_MODEL_ROWS_SQL = f"{_LISTED_ROWS_SQL} AND len(main_timechange) = 90 AND len(maxmin) = 18"

FLARE_ORDERED_SPLIT_SQL = f"""
WITH m AS ({_LISTED_ROWS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY position, sample_id) AS order_rank,
  count(*) OVER (PARTITION BY dataset) AS n FROM m)
SELECT sample_id, dataset, order_rank, CASE WHEN order_rank > n - ceil(n * 0.2) THEN 'test' ELSE 'train' END AS split FROM r
"""


def flare_stratified_folds(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Unshuffled stratified folds: each dataset's rows of each label, in stored order, cut into k runs."""
    rows = listed_samples(spark, data_dir).select("sample_id", "dataset", "label", "position")
    folded = ordered_kfold_assign(rows, ["dataset", "label"], "position", ["sample_id"], k)
    return folded.select("sample_id", "dataset", F.col("label").cast("int"), "fold")


FLARE_STRATIFIED_FOLDS_SQL = f"""
WITH m AS ({_LISTED_ROWS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY dataset, label ORDER BY position, sample_id) AS p,
  count(*) OVER (PARTITION BY dataset, label) AS n FROM m),
q AS (SELECT *, n // 5 AS q, n % 5 AS rem FROM r)
SELECT sample_id, dataset, label,
  CAST(CASE WHEN p <= rem * (q + 1) THEN ceil(p / (q + 1)) ELSE rem + ceil((p - rem * (q + 1)) / q) END AS INTEGER) AS fold
FROM q
"""

INGEST_FLARE_SAMPLES_SQL = f"""
WITH m AS ({_MODEL_ROWS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY position, sample_id) AS order_rank FROM m)
SELECT r.dataset, r.sample_id, r.order_rank, r.label, s.event.harp_id AS harp_id, s.event.t_peak AS t_peak,
  s.main_timechange[1:18] AS main, s.main_timechange[19:90] AS timechange, s.historical, s.maxmin
FROM r JOIN flare_samples s USING (sample_id)
"""
