"""Spark session settings used by the jobs and their tests."""

from __future__ import annotations

import os
import re
import shutil
import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "fathom", driver_memory: str = "8g") -> SparkSession:
    """A local session for development and tests.

    On a cluster use the session the platform provides; the jobs only rely on
    ``spark.sql.session.timeZone=UTC`` and on ``spark.checkpoint.dir`` naming a
    shared folder when they cut lineage.
    """
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in DEFAULT_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", driver_memory)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder named by ``spark.checkpoint.dir``.

    The cluster's setting always wins. Only a local session without the setting
    gets a fresh folder under the system temporary directory; on a cluster a
    missing setting is an error, because executors do not share local folders.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    path = tempfile.mkdtemp(prefix="fathom-ckpt-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make the ``fathom`` package importable by Python workers on every executor.

    Jobs that run pandas or NumPy code inside tasks pickle references to this
    package. The package is zipped once per Spark context and added with
    ``addPyFile``, from where the driver serves it to the executors.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    target = os.path.realpath(tempfile.mkdtemp(prefix="fathom-code-"))
    sc.addPyFile(shutil.make_archive(os.path.join(target, "fathom"), "zip", root_dir=root, base_dir="fathom"))
    _SHIPPED.add(sc.applicationId)
