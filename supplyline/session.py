"""Session settings the library relies on, and where jobs may write intermediate tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: all day buckets and date filters are UTC days.

    JSON objects that repeat a key stay readable, and the last value counts.
    """
    for key, value in (("spark.sql.session.timeZone", UTC), ("spark.sql.variant.allowDuplicateKeys", "true")):
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for intermediate data, which all executors can read.

    This is the folder named by ``spark.checkpoint.dir``. Where that is unset, a folder in
    the warehouse (``spark.sql.warehouse.dir``) serves instead.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    return root or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_intermediate"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Let ``DataFrame.checkpoint()`` write to the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared folder for one run of one job."""
    return f"{checkpoint_root(spark).rstrip('/')}/supplyline/{name}-{uuid.uuid4().hex}"
