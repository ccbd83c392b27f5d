"""Public versus curated registry versions: comparison, coverage and data checks.

Inputs are version tables keyed by ``(ecosystem, package_name, version)``.  PyPI names
compare (and are output) in normalized form; other names and every version compare as
exact strings.  A curated version is ``built`` when the registry built it from source and
``mirrored`` otherwise.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplyline.functions.names import MAVEN, maven_artifact_id, maven_group_id, package_key
from supplyline.functions.timefmt import days_ago
from supplyline.functions.versions import is_prerelease

VK = ["ecosystem", "package_name", "version"]
PK = ["ecosystem", "package_name"]
#: The default age reference date of the comparison views.
DEFAULT_AS_OF = _dt.date(2026, 3, 1)


def keyed(versions: DataFrame) -> DataFrame:
    """Put the package key (PyPI names normalized) in ``package_name``."""
    return versions.withColumn("package_name", package_key(F.col("ecosystem"), F.col("package_name")))


def public_keyed(public: DataFrame) -> DataFrame:
    """Distinct public versions by key; spellings that normalize alike share their earliest date."""
    return keyed(public).groupBy(*VK).agg(F.min("published_at").alias("published_at"))


def distinct_versions(versions: DataFrame) -> DataFrame:
    """Distinct (ecosystem, package key, version) of a version table."""
    return keyed(versions).select(*VK).distinct()


def compare(public: DataFrame, curated: DataFrame, built: DataFrame) -> DataFrame:
    """Every version in either registry with ``in_public``, ``in_curated``, ``published_at``
    and ``provenance`` (``built``, ``mirrored`` or null when not carried)."""
    pub = public_keyed(public).withColumn("in_public", F.lit(True))
    cur = distinct_versions(curated).withColumn("in_curated", F.lit(True))
    blt = distinct_versions(built).withColumn("is_built", F.lit(True))
    both = pub.join(cur, VK, "full_outer").join(blt, VK, "left")
    in_curated = F.coalesce("in_curated", F.lit(False))
    return both.select(
        *VK,
        F.coalesce("in_public", F.lit(False)).alias("in_public"),
        in_curated.alias("in_curated"),
        F.when(in_curated & F.col("is_built"), F.lit("built"))
        .when(in_curated, F.lit("mirrored"))
        .alias("provenance"),
        "published_at",
    )


def stable_only(versions: DataFrame) -> DataFrame:
    """Drop pre-releases, by each ecosystem's convention."""
    return versions.filter(~is_prerelease(F.col("ecosystem"), F.col("version")))


def most_recent(versions: DataFrame, n: int = 50) -> DataFrame:
    """Keep each package's ``n`` most recent versions: newest publish time first, undated
    last, then version text descending.  Spark limits each group before the shuffle too."""
    w = Window.partitionBy(*PK).orderBy(F.col("published_at").desc_nulls_last(), F.col("version").desc())
    return versions.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= n).drop("_rank")


def with_age(versions: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Add ``days_ago``: whole days from the UTC publish date to ``as_of``."""
    return versions.withColumn("days_ago", days_ago(F.col("published_at"), as_of))


def version_comparison(
    public: DataFrame, curated: DataFrame, built: DataFrame,
    n: int | None = 50, hide_prereleases: bool = True, as_of=DEFAULT_AS_OF,
) -> DataFrame:
    """The side-by-side view: stable versions only and the newest ``n`` per package."""
    rows = compare(public, curated, built)
    if hide_prereleases:
        rows = stable_only(rows)
    if n is not None:
        rows = most_recent(rows, n)
    return with_age(rows, as_of).select(
        *VK, "in_public", "in_curated", "provenance", "published_at", "days_ago"
    )


def coverage_summary(comparison: DataFrame, by=PK) -> DataFrame:
    """Share of public versions carried, split into built and mirrored, per ``by`` group.

    Versions only in the curated registry are not counted.
    """
    pub = comparison.filter(F.col("in_public"))
    counts = pub.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_public"),
        F.count_if(F.col("in_curated")).alias("n_covered"),
        F.count_if(F.col("provenance") == "built").alias("n_built"),
    )
    return with_percentages(counts.withColumn("n_mirrored", F.col("n_covered") - F.col("n_built")))


def _pct(num: str, den: str = "n_public"):
    return F.try_divide(F.col(num).cast("double") * F.lit(100.0), F.col(den).cast("double"))


def with_percentages(counts: DataFrame) -> DataFrame:
    """Add covered, built and mirrored shares of the public versions, in percent."""
    return counts.select(
        "*",
        _pct("n_covered").alias("pct_covered"),
        _pct("n_built").alias("pct_built"),
        _pct("n_mirrored").alias("pct_mirrored"),
    )


def ecosystem_coverage(per_package: DataFrame) -> DataFrame:
    """Per-package coverage rolled up per ecosystem."""
    sums = per_package.groupBy("ecosystem").agg(
        F.count(F.lit(1)).alias("n_packages"),
        F.count_if(F.col("n_covered") > 0).alias("n_carried"),
        *[F.sum(c).alias(c) for c in ("n_public", "n_covered", "n_built", "n_mirrored")],
    )
    return sums.select(
        "ecosystem", "n_packages", "n_carried", "n_public", "n_covered", "n_built", "n_mirrored",
        _pct("n_covered").alias("pct_covered"), _pct("n_built").alias("pct_built"),
    )


def coverage_by_year(comparison: DataFrame) -> DataFrame:
    """Coverage of public versions per ecosystem and UTC publish year (null: undated)."""
    pub = comparison.filter(F.col("in_public"))
    return pub.groupBy("ecosystem", F.year("published_at").alias("year")).agg(
        F.count(F.lit(1)).alias("n_public"),
        F.count_if(F.col("in_curated")).alias("n_covered"),
        F.count_if(F.col("provenance") == "built").alias("n_built"),
    ).withColumn("pct_covered", _pct("n_covered"))


def carried_packages(curated: DataFrame) -> DataFrame:
    """Packages with at least one curated version."""
    return keyed(curated).select(*PK).distinct()


def coverage_gaps(comparison_view: DataFrame, curated: DataFrame) -> DataFrame:
    """Public versions of the comparison view that the curated registry lacks."""
    gaps = comparison_view.filter(F.col("in_public") & ~F.col("in_curated"))
    carried = carried_packages(curated).withColumn("carried_package", F.lit(True))
    return gaps.join(carried, PK, "left").select(
        *VK, "published_at", "days_ago", F.coalesce("carried_package", F.lit(False)).alias("carried_package")
    )


def curated_lag(public: DataFrame, curated: DataFrame) -> DataFrame:
    """How far the curated registry trails the public one, per carried package.

    Considers stable, dated public versions.  ``newest_public`` is the latest published;
    ``newest_carried`` the latest of them the curated registry has; ``n_missing_newer``
    counts versions published after it, and ``lag_days`` the days between the two.
    """
    pub = stable_only(public_keyed(public)).filter(F.col("published_at").isNotNull())
    cur = distinct_versions(curated).withColumn("carried", F.lit(True))
    pub = pub.join(cur, VK, "left").join(carried_packages(curated), PK, "left_semi")
    rank = F.struct("published_at", "version")
    per_package = pub.groupBy(*PK).agg(
        F.max(rank).alias("newest_public"),
        F.max(F.when(F.col("carried"), rank)).alias("newest_carried"),
    )
    limits = per_package.select(*PK, F.col("newest_carried.published_at").alias("_carried_at"))
    missing = (
        pub.join(limits, PK)
        .filter(F.col("_carried_at").isNull() | (F.col("published_at") > F.col("_carried_at")))
        .groupBy(*PK)
        .agg(F.count(F.lit(1)).alias("n_missing_newer"))
    )
    return per_package.join(missing, PK, "left").select(
        *PK,
        F.col("newest_public.version").alias("newest_public"),
        F.col("newest_carried.version").alias("newest_carried"),
        F.coalesce("n_missing_newer", F.lit(0)).cast("long").alias("n_missing_newer"),
        F.datediff(
            F.to_date("newest_public.published_at"), F.to_date("newest_carried.published_at")
        ).alias("lag_days"),
    )


def age_percentiles(public: DataFrame, as_of=DEFAULT_AS_OF, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile version age per ecosystem (GK sketch)."""
    aged = public.filter(F.col("published_at").isNotNull()).withColumn(
        "age", days_ago(F.col("published_at"), as_of)
    )
    return aged.groupBy("ecosystem").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("age", [0.5, 0.9], accuracy).alias("_p"),
    ).select(
        "ecosystem", "n", F.col("_p")[0].cast("int").alias("p50_days"), F.col("_p")[1].cast("int").alias("p90_days")
    )


def provenance_consistency(built: DataFrame, curated: DataFrame) -> DataFrame:
    """Built records the registry does not carry, and versions recorded as built twice."""
    copies = keyed(built).groupBy(*VK).agg(F.count(F.lit(1)).alias("copies"))
    cur = distinct_versions(curated).withColumn("carried", F.lit(True))
    return (
        copies.join(cur, VK, "left")
        .select(*VK, "copies", F.coalesce("carried", F.lit(False)).alias("carried"))
        .filter(~F.col("carried") | (F.col("copies") > 1))
    )


def build_backlog(public: DataFrame, curated: DataFrame, built: DataFrame) -> DataFrame:
    """Per package, its mirrored versions that are newer than the newest one built from source.

    Publish times come from ``public``; versions without one are left out. A package without
    built versions has all its mirrored ones in the backlog. Latest versions come first.
    """
    dated = public_keyed(public).where("published_at IS NOT NULL")
    carried = curated_provenance(curated, built).join(dated, VK)
    version = F.struct("published_at", "version")
    packages = carried.groupBy(*PK).agg(
        F.max(F.when(F.col("provenance") == "built", version)).alias("built"),
        F.collect_list(F.when(F.col("provenance") == "mirrored", version)).alias("mirrored"),
    )
    newest = F.col("built.published_at")
    newer = F.filter("mirrored", lambda v: newest.isNull() | (v["published_at"] > newest))
    versions = F.transform(F.sort_array(newer, asc=False), lambda v: v["version"])
    backlog = packages.select(*PK, F.col("built.version").alias("newest_built"), versions.alias("versions"))
    return backlog.where(F.size("versions") > 0).select(*PK, "newest_built", F.size("versions").cast("long").alias("n_backlog"), "versions")


def maven_coordinates(*version_tables: DataFrame) -> DataFrame:
    """Every distinct Maven package name split into group id and artifact id."""
    names = None
    for table in version_tables:
        part = table.filter(F.col("ecosystem") == MAVEN).select("package_name")
        names = part if names is None else names.unionByName(part)
    names = names.distinct()
    return names.select(
        "package_name",
        maven_group_id(F.col("package_name")).alias("group_id"),
        maven_artifact_id(F.col("package_name")).alias("artifact_id"),
    )


def comparison_report(view: DataFrame, summary: DataFrame) -> DataFrame:
    """Each package's comparison and coverage rendered as shareable plain text.

    ``view`` is the bounded comparison view (newest versions per package), so the lines
    gathered per package are bounded by its per-package limit.
    """
    line = F.format_string(
        "%-24s %-7s %-8s %-9s %-10s %s",
        F.col("version"),
        F.when(F.col("in_public"), "yes").otherwise("-"),
        F.when(F.col("in_curated"), "yes").otherwise("-"),
        F.coalesce(F.col("provenance"), F.lit("-")),
        F.coalesce(F.date_format("published_at", "yyyy-MM-dd"), F.lit("-")),
        F.coalesce(F.concat(F.col("days_ago").cast("string"), F.lit(" days ago")), F.lit("-")),
    )
    lines = view.groupBy(*PK).agg(
        F.array_sort(F.collect_list(F.struct(
            F.coalesce("published_at", F.lit("1970-01-01").cast("timestamp")).alias("t"),
            F.col("version"), line.alias("line"),
        ))).alias("rows")
    )
    count = lambda name: F.coalesce(name, F.lit(0))
    header = F.format_string(
        "%s %s\nCoverage: %d of %d public versions (%.1f%%): %d built, %d mirrored",
        F.col("ecosystem"), F.col("package_name"), count("n_covered"), count("n_public"),
        F.coalesce("pct_covered", F.lit(0.0)), count("n_built"), count("n_mirrored"),
    )
    columns = F.format_string("%-24s %-7s %-8s %-9s %-10s %s", F.lit("VERSION"), F.lit("PUBLIC"),
                              F.lit("CURATED"), F.lit("STATUS"), F.lit("PUBLISHED"), F.lit("AGE"))
    body = F.coalesce(F.array_join(F.reverse(F.transform("rows", lambda r: r["line"])), "\n"), F.lit("(no stable versions)"))
    return summary.join(lines, PK, "full").select(
        *PK, F.concat_ws("\n", header, columns, body).alias("report")
    )


def curated_provenance(curated: DataFrame, built: DataFrame) -> DataFrame:
    """Distinct curated versions marked ``built`` or ``mirrored``."""
    blt = distinct_versions(built).withColumn("is_built", F.lit(True))
    return distinct_versions(curated).join(blt, VK, "left").select(
        *VK, F.when(F.col("is_built"), F.lit("built")).otherwise(F.lit("mirrored")).alias("provenance")
    )
