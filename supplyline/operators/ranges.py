"""Resolve npm version ranges against lists of versions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from supplyline.functions.npm_ranges import npm_intervals, release_key, semver_key
from supplyline.operators.blocklist import whole_package


def highest_allowed(ranges: DataFrame, versions: dict[str, DataFrame]) -> DataFrame:
    """The highest version that each range allows, in each of several lists of versions.

    ``ranges`` has ``package_name``, ``spec`` and ``intervals`` (see ``npm_intervals``). ``versions``
    gives each list a name; it has ``package_name`` and ``version``. Returns ``package_name``, ``spec``, ``list`` and
    ``version`` where there is one. Of versions that differ in build metadata only, the greatest text
    counts.

    Versions and the upper ends of intervals are sorted together, and each end looks back to the
    last version before it. So a package with many versions and many ranges costs one sort, and
    no range meets every version. Pre-releases are looked up among those of the same release.
    """
    ends = ranges.select("package_name", "spec", F.explode("intervals").alias("i")).select(
        "package_name", "spec", "i.*", F.explode(F.concat(F.array(F.lit("")), "i.prereleases")).alias("release")
    )
    ends = ends.select(
        F.explode(F.lit(list(versions))).alias("list"), "package_name", "release", F.col("high").alias("at"), F.when(F.col("high_open"), 0).otherwise(2).alias("side"),
        "spec", "low", "low_open", F.lit(None).cast("struct<key:string,version:string>").alias("found"),
    )
    key = semver_key(F.col("version"))
    known = reduce(DataFrame.unionByName, (df.select(F.lit(name).alias("list"), "package_name", "version") for name, df in versions.items()))
    known = known.select("list", "package_name", "version", key.alias("key"), release_key(F.col("version")).alias("release")).where("key IS NOT NULL").distinct()
    known = known.select(
        "list", "package_name", F.when(F.endswith("key", F.lit("~")), "").otherwise(F.col("release")).alias("release"), F.col("key").alias("at"),
        F.lit(1).alias("side"), F.lit(None).cast("string").alias("spec"), F.lit(None).cast("string").alias("low"),
        F.lit(None).cast("boolean").alias("low_open"), F.struct("key", "version").alias("found"),
    )
    before = Window.partitionBy("list", "package_name", "release").orderBy("at", "side", "found.version").rowsBetween(Window.unboundedPreceding, 0)
    rows = ends.unionByName(known).withColumn("found", F.last("found", ignorenulls=True).over(before))
    allowed = (F.col("found.key") > F.col("low")) | ((F.col("found.key") == F.col("low")) & ~F.col("low_open"))
    best = rows.where(F.col("spec").isNotNull() & allowed).groupBy("list", "package_name", "spec").agg(F.max("found").alias("best"))
    return best.select("package_name", "spec", "list", F.col("best.version").alias("version"))


def resolve_npm_ranges(dependencies: DataFrame, public: DataFrame, curated: DataFrame, blocklist: DataFrame) -> DataFrame:
    """What each npm range that manifests declare resolves to in both registries.

    One row for each package and range, with the number of manifests, the highest version of
    either registry, and whether the range lets a blocklisted version in. Specs that are no range
    give no row. Names and versions are compared exactly.
    """
    specs = dependencies.groupBy("package_name", "spec").agg(F.count_distinct("manifest_id").alias("n_manifests"))
    parsed = dependencies.select("spec").distinct().withColumn("intervals", npm_intervals(F.col("spec")))
    ranges = specs.join(parsed.where("intervals IS NOT NULL"), "spec").checkpoint()

    entries = blocklist.where("ecosystem = 'npm'")
    lists = {"public": public.where("ecosystem = 'npm'"), "curated": curated.where("ecosystem = 'npm'"), "blocked": entries.where(~whole_package(F.col("version")))}
    best = highest_allowed(ranges, lists)
    best = best.groupBy("package_name", "spec").agg(*(F.max(F.when(F.col("list") == name, F.col("version"))).alias(name) for name in lists))
    whole = entries.where(whole_package(F.col("version"))).select("package_name", F.lit(True).alias("whole")).distinct()
    return ranges.join(best, ["package_name", "spec"], "left").join(whole, "package_name", "left").select(
        "package_name", "spec", "n_manifests", F.col("public").alias("public_version"), F.col("curated").alias("curated_version"),
        (F.col("blocked").isNotNull() | F.col("whole").isNotNull()).alias("admits_blocked"),
    )
