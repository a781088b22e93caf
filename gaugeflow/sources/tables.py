"""Read the input tables with their explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.schemas import INPUT_TABLES


def read_input(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(f"{base.rstrip('/')}/{name}.parquet")
