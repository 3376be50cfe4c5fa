"""Flare-sample features maintained from streamed region readings.

The samples are a fixed table. Each micro-batch appends its new readings
(not seen in earlier batches) to a reading log, finds the samples whose
look-back window holds one of them (a bucketed range join), and recomputes
those samples' features from the logged readings of their regions only.
Results are versions keyed by the batch id; the current features of a sample
are its latest version, so late readings update (upsert) exactly the samples
they touch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.operators.windows import events_near_readings, micros
from fathom.plans.region_features import REBUILD_FLARE_FEATURES_SQL, main_array, maxmin_array, sample_window_aggregates, timechange_array
from fathom.sources.tables import HARP_MEASURES, read_table
from fathom.streaming.common import latest_version, read_batches, run_available, run_folder, table_glob, write_batch
from fathom.streaming.harp_dedup import READING_SCHEMA

FEATURE_SCHEMA = "sample_id bigint, main_timechange array<double>, historical array<double>, maxmin array<double>"
# The reading log is partitioned by harp_id modulo this many buckets, so a batch reads only the
# buckets of the regions it touches.
REGION_BUCKETS = 256
LOG_SCHEMA = READING_SCHEMA + ", region_bucket int"


def _features(samples: DataFrame, readings: DataFrame, spark: SparkSession) -> DataFrame:
    a = sample_window_aggregates(spark, "", samples=samples, readings=readings)
    main = F.concat(main_array(), timechange_array(a))
    return a.select("sample_id", main.alias("main_timechange"), F.array(F.col("historical_sum")).alias("historical"), maxmin_array(a).alias("maxmin"))


def start_region_features(spark: SparkSession, samples: DataFrame, source: str, out_dir: str, max_files_per_trigger: int | None = None):
    log_path = os.path.join(out_dir, "readings")
    feat_path = os.path.join(out_dir, "features")
    reader = spark.readStream.schema(READING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    events = samples.select("sample_id", F.col("event.harp_id").alias("harp_id"), micros(F.col("event.t_peak")).alias("__tp"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        earlier = read_batches(spark, log_path, LOG_SCHEMA, before=batch_id).select("reading_id")
        fresh = batch.dropDuplicates(["reading_id"]).join(earlier, "reading_id", "left_anti")
        fresh = fresh.withColumn("region_bucket", F.pmod(F.col("harp_id"), F.lit(REGION_BUCKETS)).cast("int"))
        write_batch(fresh, log_path, batch_id, partition_by="region_bucket")
        log = read_batches(spark, log_path, LOG_SCHEMA)
        new_rd = log.filter(F.col("batch_id") == batch_id).select("harp_id", micros(F.col("t_rec")).alias("__tr"))
        hit = events_near_readings(events, new_rd, "harp_id", "__tp", "__tr", lo_hours=24, hi_hours=49)
        touched = hit.filter(F.col("__tr").isNotNull()).select("sample_id").distinct()
        affected = samples.join(touched, "sample_id", "left_semi").cache()
        regions = affected.select(F.col("event.harp_id").alias("harp_id")).distinct()
        buckets = [r[0] for r in regions.select(F.pmod("harp_id", F.lit(REGION_BUCKETS)).cast("int")).distinct().collect()]
        relevant = (
            log.filter((F.col("batch_id") <= batch_id) & F.col("region_bucket").isin(buckets))
            .drop("batch_id", "region_bucket")
            .join(regions, "harp_id", "left_semi")
        )
        write_batch(_features(affected, relevant, spark), feat_path, batch_id)
        affected.unpersist()

    return run_available(stream.writeStream.foreachBatch(handle), os.path.join(out_dir, "checkpoint"))


def current_features(spark: SparkSession, samples: DataFrame, out_dir: str) -> DataFrame:
    """Latest version of every sample's features; samples never touched get their empty-window features."""
    log = read_batches(spark, os.path.join(out_dir, "features"), FEATURE_SCHEMA)
    latest = latest_version(log, ["sample_id"]).drop("batch_id")
    untouched = samples.join(latest.select("sample_id"), "sample_id", "left_anti")
    empty = spark.createDataFrame([], READING_SCHEMA)
    return latest.unionByName(_features(untouched, empty, spark))


def stream_region_flare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the region readings and return every flare sample's current four feature sets."""
    samples = read_table(spark, data_dir, "flare_samples")
    out = run_folder(spark, "region_flare_features")
    start_region_features(spark, samples, table_glob(data_dir, "harp_readings"), out)
    return current_features(spark, samples, out)


STREAM_REGION_FLARE_FEATURES_SQL = f"""
SELECT sample_id, main_timechange, historical, maxmin FROM ({REBUILD_FLARE_FEATURES_SQL})
"""
