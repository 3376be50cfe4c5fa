"""Shared pieces of the streaming jobs: run folders, idempotent batch writes, latest versions."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.session import ensure_checkpoint_dir


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's sink, quarantine and checkpoint, under the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base, "streams", f"{name}-{uuid.uuid4().hex}")


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: str | None = None) -> None:
    """Write one micro-batch's rows under batch_id=<id>, replacing them if the batch is replayed."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(os.path.join(path, f"batch_id={batch_id}"))


def read_batches(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows written by earlier batches (all, or those before a batch id).

    Only a missing folder counts as no rows; a table that cannot be read is an error.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], schema + ", batch_id int")
    df = spark.read.schema(schema + ", batch_id int").parquet(path)
    return df if before is None else df.filter(F.col("batch_id") < before)


def latest_version(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Rows of the latest batch_id of each key (a log read as its last state)."""
    w = Window.partitionBy(*key_cols)
    return df.withColumn("__latest", F.max("batch_id").over(w)).filter(F.col("batch_id") == F.col("__latest")).drop("__latest")


def run_available(writer, checkpoint: str):
    """Process everything available now and stop (also the way to resume after a stop)."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def table_glob(base_dir: str, name: str) -> str:
    """A glob naming one table file, so a file stream source can watch it inside a shared folder."""
    return os.path.join(base_dir, f"{name}.parque[t]")
