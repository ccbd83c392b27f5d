"""Read the input tables of a data folder with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplyline import schemas


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` with the library's schema for that table."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")
