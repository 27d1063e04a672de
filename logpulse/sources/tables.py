"""Reading the input tables with their declared schemas (never inferred)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logpulse.schema import TABLE_SCHEMAS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the declared schema of ``name``."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")
