"""Headed CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a headed CSV; with a schema the types are declared, otherwise inferred in one extra pass."""
    reader = spark.read.option("header", True)
    if schema:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)
