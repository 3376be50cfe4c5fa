"""Streaming ingestion of region readings into a clean table, once per reading_id.

Each micro-batch: rows that do not fit the declared schema's required fields
go to quarantine; NaN and infinite measures become null; copies within the
batch collapse to the earliest delivery; readings already in the clean table
(from earlier batches) are dropped by an anti-join on reading_id; the rest is
written under the batch id. A replayed batch overwrites its own folder and
excludes only earlier batches, so restarts neither lose nor repeat readings.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.functions.numeric import finite_or_null
from fathom.sources.tables import HARP_MEASURES
from fathom.streaming.common import read_batches, run_available, run_folder, table_glob, write_batch

READING_SCHEMA = (
    "reading_id bigint, harp_id bigint, t_rec timestamp_ntz, "
    + ", ".join(f"{m} double" for m in HARP_MEASURES)
    + ", activity double, quality int, ingested_at timestamp_ntz"
)
CLEAN_SCHEMA = (
    "reading_id bigint, harp_id bigint, t_rec timestamp_ntz, "
    + ", ".join(f"{m} double" for m in HARP_MEASURES)
    + ", activity double, quality int, usable boolean, ingested_at timestamp_ntz"
)
REQUIRED = ["reading_id", "harp_id", "t_rec", "quality", "ingested_at"]


def clean_batch(df: DataFrame) -> DataFrame:
    packed = F.struct(*[F.col(c) for c in df.columns if c != "reading_id"])
    first = df.groupBy("reading_id").agg(F.min_by(packed, F.col("ingested_at")).alias("__r")).select("reading_id", "__r.*")
    return first.select(
        "reading_id", "harp_id", "t_rec", *[finite_or_null(F.col(m)).alias(m) for m in HARP_MEASURES],
        "activity", "quality", (F.col("quality") == 0).alias("usable"), "ingested_at",
    )


def start_harp_dedup(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None):
    """Run (or resume) the stream from ``source`` files into ``out_dir``/clean and ``out_dir``/quarantine."""
    clean_path = os.path.join(out_dir, "clean")
    quarantine_path = os.path.join(out_dir, "quarantine")
    reader = spark.readStream.schema(READING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)

    def handle(batch: DataFrame, batch_id: int) -> None:
        ok = F.lit(True)
        for c in REQUIRED:
            ok = ok & F.col(c).isNotNull()
        batch = batch.withColumn("__ok", ok).cache()
        write_batch(batch.filter(~F.col("__ok")).drop("__ok").withColumn("reason", F.lit("missing_required")), quarantine_path, batch_id)
        fresh = clean_batch(batch.filter(F.col("__ok")).drop("__ok"))
        seen = read_batches(spark, clean_path, CLEAN_SCHEMA, before=batch_id).select("reading_id")
        write_batch(fresh.join(seen, "reading_id", "left_anti"), clean_path, batch_id)
        batch.unpersist()

    return run_available(stream.writeStream.foreachBatch(handle), os.path.join(out_dir, "checkpoint"))


def clean_readings(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, os.path.join(out_dir, "clean"), CLEAN_SCHEMA).drop("batch_id")


def stream_harp_readings_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the region readings into a fresh clean table and return it (one row per reading_id)."""
    out = run_folder(spark, "harp_readings_dedup")
    start_harp_dedup(spark, table_glob(data_dir, "harp_readings"), out)
    return clean_readings(spark, out)


STREAM_HARP_READINGS_DEDUP_SQL = f"""
SELECT reading_id, harp_id, t_rec, {", ".join(f"CASE WHEN isfinite({m}) THEN {m} END AS {m}" for m in HARP_MEASURES)},
  activity, quality, quality = 0 AS usable, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY ingested_at) AS rn FROM harp_readings
  WHERE {" AND ".join(f"{c} IS NOT NULL" for c in REQUIRED)})
WHERE rn = 1
"""
