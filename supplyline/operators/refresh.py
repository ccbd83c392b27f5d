"""Stored version lists brought up to date from landed registry documents.

Version lists have ``registry`` (``public`` or ``curated``), the package, ``version`` and
``published_at``. PyPI names are compared and returned in normalized form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyline.operators.versions import VK, distinct_versions, public_keyed

PACKAGE = ["registry", "ecosystem", "package_name"]
VERSION_LIST = ["registry", *VK, "published_at"]


def version_list(public: DataFrame, curated: DataFrame) -> DataFrame:
    """The versions of both registries in one list; curated ones have no publish time."""
    public = public_keyed(public).withColumn("registry", F.lit("public"))
    curated = distinct_versions(curated).select("*", F.lit(None).cast("timestamp").alias("published_at"), F.lit("curated").alias("registry"))
    return public.select(*VERSION_LIST).unionByName(curated)


def refreshed(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """Replace the versions of every package that has landed versions; keep all other packages.

    So withdrawn versions disappear, and an unreadable or empty document removes nothing.
    """
    kept = stored.join(landed.select(*PACKAGE).distinct(), PACKAGE, "left_anti")
    return kept.select(*VERSION_LIST).unionByName(landed.select(*VERSION_LIST))


def changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Versions added and withdrawn per registry; registries without versions have no row."""
    sides = before.select("registry", *VK, F.lit(-1).alias("side")).unionByName(after.select("registry", *VK, F.lit(1).alias("side")))
    per_version = sides.groupBy("registry", *VK).agg(F.sum("side").alias("side"))
    return per_version.groupBy("registry").agg(F.count_if(F.col("side") > 0).alias("added"), F.count_if(F.col("side") < 0).alias("withdrawn"))
