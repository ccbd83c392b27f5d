"""Stores: tables that jobs replace as a whole, with a record that names the current ones.

Each run writes its tables to a new folder. Once all of them are complete, one more record names
that folder. So readers see the old tables or the new ones, never a part, and a run that stops
halfway changes nothing. Only one job may write to a store at a time. Older folders stay until
their owner deletes them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Store:
    """The tables below one folder, which all executors can reach."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _newest(self) -> tuple[int, str | None]:
        try:
            records = self.spark.read.schema("number long, folder string").parquet(f"{self.root}/records")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0, None
        newest = records.agg(F.max(F.struct("number", "folder")).alias("r")).first()["r"]
        return (newest["number"], newest["folder"]) if newest else (0, None)

    def current(self) -> str | None:
        """The folder of the current tables; none before the first switch."""
        folder = self._newest()[1]
        return folder and f"{self.root}/{folder}"

    def new_folder(self) -> str:
        """An unused folder for the tables of one run."""
        return f"{self.root}/tables-{uuid.uuid4().hex}"

    def switch(self, folder: str) -> None:
        """Make the tables in ``folder`` (from ``new_folder``) the current ones."""
        record = (self._newest()[0] + 1, folder.removeprefix(f"{self.root}/"))
        self.spark.createDataFrame([record], "number long, folder string").coalesce(1).write.mode("append").parquet(f"{self.root}/records")


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
