"""Region reading quality and distribution profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.functions.numeric import is_finite
from fathom.operators.sketches import column_sketches, merge_sketches, sketch_quantile
from fathom.sources.tables import HARP_MEASURES, read_table


def harp_reading_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily data-quality profile of each region: redeliveries, flagged, incomplete and late readings.

    Two aggregates: first per reading_id (its earliest delivery and copy
    count), then per (region, day). Both are partial aggregates, and the
    second is keyed by day as well as region, so a long-lived region spreads
    over many reducers.
    """
    r = read_table(spark, data_dir, "harp_readings")
    incomplete = ~F.coalesce(
        F.reduce(F.array(*[is_finite(F.col(m)) for m in HARP_MEASURES]), F.lit(True), lambda acc, x: acc & x), F.lit(False)
    )
    packed = F.struct(
        F.col("harp_id"), F.col("t_rec"), F.col("quality"), incomplete.alias("incomplete")
    )
    per_reading = r.groupBy("reading_id").agg(
        F.min_by(packed, F.col("ingested_at")).alias("__r"),
        F.min("ingested_at").alias("first_ingested"),
        F.count(F.lit(1)).alias("deliveries"),
    ).select("reading_id", "__r.*", "first_ingested", "deliveries")
    late = F.col("first_ingested") > F.col("t_rec") + F.expr("INTERVAL 1 HOUR")
    return per_reading.groupBy("harp_id", F.to_date("t_rec").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        (F.sum("deliveries") - F.count(F.lit(1))).alias("copies"),
        F.count_if(F.col("quality") != 0).alias("flagged"),
        F.count_if(F.col("incomplete")).alias("incomplete"),
        F.count_if(late).alias("late"),
        F.min("t_rec").alias("first_t"),
        F.max("t_rec").alias("last_t"),
    ).select("harp_id", "day", *[F.col(c).cast("long") for c in ("readings", "copies", "flagged", "incomplete", "late")], "first_t", "last_t")


_INCOMPLETE_SQL = " OR ".join(f"{m} IS NULL OR NOT isfinite({m})" for m in HARP_MEASURES)

HARP_READING_QUALITY_PROFILE_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY ingested_at) AS rn,
    count(*) OVER (PARTITION BY reading_id) AS deliveries FROM harp_readings
), f AS (SELECT * FROM r WHERE rn = 1)
SELECT harp_id, CAST(t_rec AS DATE) AS day, count(*) AS readings, sum(deliveries) - count(*) AS copies,
  count(*) FILTER (WHERE quality <> 0) AS flagged, count(*) FILTER (WHERE {_INCOMPLETE_SQL}) AS incomplete,
  count(*) FILTER (WHERE ingested_at > t_rec + INTERVAL 1 HOUR) AS late, min(t_rec) AS first_t, max(t_rec) AS last_t
FROM f GROUP BY ALL
"""


def harp_measure_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of total unsigned flux and current helicity per region.

    ``percentile_approx`` keeps a bounded sketch per task and merges sketches,
    so the long-lived region does not hold all its values in one place.
    """
    r = read_table(spark, data_dir, "harp_readings").dropDuplicates(["reading_id"])
    arr = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in ("usflux", "totusjh")])
    long = r.select("harp_id", F.inline(arr)).filter(is_finite(F.col("value")))
    q = F.percentile_approx("value", F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    return long.groupBy("harp_id", "measure").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "harp_id", "measure", F.col("n").cast("long"), F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def monthly_measure_sketches(readings: DataFrame) -> DataFrame:
    """A quantile sketch of every measure for each month of readings: month, column, n and sketch."""
    return column_sketches(readings.dropDuplicates(["reading_id"]).withColumn("month", F.trunc("t_rec", "month")), HARP_MEASURES, ["month"])


def harp_monthly_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of every measure in each month, and over all months (null) from the months' merged sketches."""
    monthly = monthly_measure_sketches(read_table(spark, data_dir, "harp_readings"))
    total = merge_sketches(monthly).withColumn("month", F.lit(None).cast("date"))
    quartiles = [sketch_quantile("sketch", q).alias(name) for q, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))]
    return monthly.unionByName(total).select("month", F.col("column").alias("measure"), "n", *quartiles)


def update_measure_sketches(spark: SparkSession, new_readings: DataFrame, store: str, batch: str) -> DataFrame:
    """Add one delivery's sketches to a stored table and return the merged ones of all deliveries.

    Earlier readings are not read again. A repeated ``batch`` replaces its own sketches.
    """
    own = column_sketches(new_readings, HARP_MEASURES).withColumn("batch", F.lit(batch))
    own.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(store)
    return merge_sketches(spark.read.parquet(store))
