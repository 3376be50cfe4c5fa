"""Streaming decoding of IDX image and label files as they arrive.

Files are appended to a log of seen files. Each micro-batch re-decides only
the (split, batch_no) pairs its files touch, from every file seen so far for
those pairs: an accepted pair writes all its images, any other pair writes a
tombstone (a file waiting for its partner, or a pair made invalid by a
conflicting copy). Writes are versions keyed by the batch id; the result is
the latest version of every pair, so a late partner or copy revises it, and a
replayed batch overwrites its own version.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.plans.clothing import DECODED_IMAGES_CTE
from fathom.sources.idx import decode_images, quarantine_files
from fathom.streaming.common import latest_version, read_batches, run_available, run_folder, table_glob, write_batch

FILE_SCHEMA = "file_id bigint, file_name string, split string, kind string, batch_no bigint, content binary, received_at timestamp_ntz"
IMAGE_SCHEMA = "split string, batch_no bigint, idx int, label int, pixels array<float>"
QUARANTINE_SCHEMA = "file_id bigint, file_name string, split string, kind string, batch_no bigint, reason string"


def start_idx_ingest(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None):
    files_path = os.path.join(out_dir, "files")
    images_path = os.path.join(out_dir, "images")
    quarantine_path = os.path.join(out_dir, "quarantine")
    reader = spark.readStream.schema(FILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, files_path, batch_id)
        touched = batch.select("split", "batch_no").distinct()
        seen = read_batches(spark, files_path, FILE_SCHEMA).filter(F.col("batch_id") <= batch_id).drop("batch_id")
        files = seen.dropDuplicates(["file_id"]).join(touched, ["split", "batch_no"], "left_semi").cache()
        imgs = decode_images(files).select("split", "batch_no", "idx", "label", "pixels")
        tomb = touched.join(imgs.select("split", "batch_no").distinct(), ["split", "batch_no"], "left_anti").select(
            "split", "batch_no", F.lit(None).cast("int").alias("idx"), F.lit(None).cast("int").alias("label"),
            F.lit(None).cast("array<float>").alias("pixels"),
        )
        write_batch(imgs.unionByName(tomb), images_path, batch_id)
        write_batch(quarantine_files(files), quarantine_path, batch_id)
        files.unpersist()

    return run_available(stream.writeStream.foreachBatch(handle), os.path.join(out_dir, "checkpoint"))


def ingested_images(spark: SparkSession, out_dir: str) -> DataFrame:
    log = read_batches(spark, os.path.join(out_dir, "images"), IMAGE_SCHEMA)
    return latest_version(log, ["split", "batch_no"]).filter(F.col("idx").isNotNull()).drop("batch_id")


def stream_idx_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delivered files into a fresh image table and return its current images."""
    out = run_folder(spark, "idx_file_ingest")
    start_idx_ingest(spark, table_glob(data_dir, "idx_files"), out)
    return ingested_images(spark, out)


STREAM_IDX_FILE_INGEST_SQL = f"""WITH {DECODED_IMAGES_CTE}
SELECT split, batch_no, idx, label, pixels FROM img
"""
