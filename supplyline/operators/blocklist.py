"""Analytics over the stored blocklist: status, search, timelines, facets and package views.

The blocklist has one row per stored entry: ``ecosystem, package_name, version, scope,
source, blocked_at, reasons``.  A null or empty ``version`` blocks the whole package.
Packages are ``(ecosystem, package_name)`` with PyPI names in normalized form.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplyline.functions.generators import explode_present
from supplyline.functions.names import package_key
from supplyline.functions.reasons import MAL_ID_BUCKET, is_mal_id, reason_bucket
from supplyline.functions.text import join_reasons
from supplyline.functions.timefmt import utc_day
from supplyline.schemas import ENTRY_COLUMNS

#: The service's default source filter: the curated registry's own detections.
DEFAULT_SOURCE = "vendor"


def whole_package(version: Column) -> Column:
    """An entry without a version (null or empty) blocks every version of its package."""
    return version.isNull() | (version == "")


def with_package(blocklist: DataFrame) -> DataFrame:
    """Replace ``package_name`` by the package key (PyPI names normalized)."""
    return blocklist.withColumn("package_name", package_key(F.col("ecosystem"), F.col("package_name")))


def status(blocklist: DataFrame) -> DataFrame:
    """One row: entry count, undated count, block-time range and distinct package count.

    ``max_blocked_at`` is the high-water mark of the incremental sync.
    """
    return blocklist.agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.count_if(F.col("blocked_at").isNull()).alias("n_undated"),
        F.min("blocked_at").alias("min_blocked_at"),
        F.max("blocked_at").alias("max_blocked_at"),
        F.count_distinct(F.col("ecosystem"), package_key(F.col("ecosystem"), F.col("package_name")))
        .alias("n_packages"),
    )


def _as_date(value) -> Column:
    return F.lit(str(value)).cast("date")


def search(
    blocklist: DataFrame,
    name: str | None = None,
    version: str | None = None,
    source: str | None = None,
    reason: str | None = None,
    since: _dt.date | str | None = None,
    until: _dt.date | str | None = None,
) -> DataFrame:
    """Rows matching every given filter (absent filters match everything).

    ``name`` is a case-insensitive literal substring of the package name; ``version`` and
    ``source`` match exactly; ``reason`` matches an element exactly, ``MAL-ID*`` any MAL
    advisory id; ``since``/``until`` bound the UTC date of ``blocked_at``, both inclusive.
    """
    cond = F.lit(True)
    if name is not None:
        cond = cond & F.contains(F.lower("package_name"), F.lower(F.lit(name)))
    if version is not None:
        cond = cond & (F.col("version") == F.lit(version))
    if source is not None:
        cond = cond & (F.col("source") == F.lit(source))
    if reason is not None:
        if reason == MAL_ID_BUCKET:
            cond = cond & F.coalesce(F.exists("reasons", is_mal_id), F.lit(False))
        else:
            cond = cond & F.coalesce(F.array_contains("reasons", F.lit(reason)), F.lit(False))
    if since is not None:
        cond = cond & (F.col("blocked_at") >= _as_date(since).cast("timestamp"))
    if until is not None:
        cond = cond & (F.col("blocked_at") < F.date_add(_as_date(until), 1).cast("timestamp"))
    return blocklist.filter(cond)


def newest_first_order() -> list[Column]:
    """Block time descending (undated last), then the other columns ascending, nulls last.

    Without reasons, an empty list comes before a missing one.
    """
    return [
        F.col("blocked_at").desc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in ("ecosystem", "package_name", "version", "scope", "source")],
        join_reasons(F.col("reasons")).asc_nulls_last(),
        F.col("reasons").isNull(),
    ]


def search_page(matches: DataFrame, limit: int = 50, offset: int = 0) -> DataFrame:
    """One page of matches, newest first, with the 1-based ``row_no`` of each row.

    Spark plans the ordered offset/limit as a top-k, so only ``offset + limit`` rows per
    partition travel to the final task.
    """
    page = matches.orderBy(*newest_first_order()).offset(offset).limit(limit)
    numbered = page.withColumn(
        "row_no", (F.row_number().over(Window.orderBy(*newest_first_order())) + F.lit(offset)).cast("long")
    )
    return numbered.select("row_no", *ENTRY_COLUMNS)


def daily_histogram(matches: DataFrame) -> DataFrame:
    """Entries per UTC day with the peak daily count on every row; undated rows left out."""
    per_day = (
        matches.filter(F.col("blocked_at").isNotNull())
        .groupBy(utc_day(F.col("blocked_at")).alias("day"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # One row per calendar day: the peak is taken over a result bounded by the date range.
    return per_day.withColumn("peak", F.max("n").over(Window.partitionBy()))


def histogram_peak(histogram: DataFrame) -> DataFrame:
    """One row: the highest daily count of a histogram (null when it has no days)."""
    return histogram.agg(F.max("n").alias("peak"))


def daily_by(blocklist: DataFrame, column: str) -> DataFrame:
    """Entries per UTC day and value of ``column`` (a null value is its own group)."""
    return (
        blocklist.filter(F.col("blocked_at").isNotNull())
        .groupBy(utc_day(F.col("blocked_at")).alias("day"), F.col(column))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(whole_package(F.col("version"))).alias("whole_package"))
    )


def _reason_buckets() -> Column:
    return F.array_distinct(F.filter(F.transform("reasons", reason_bucket), lambda r: r.isNotNull()))


def reason_facets(entries: DataFrame) -> DataFrame:
    """Each reason bucket with the number of rows having at least one element in it."""
    return explode_present(entries, [], _reason_buckets(), "reason").groupBy("reason").agg(F.count(F.lit(1)).alias("n"))


def weekly_reasons(blocklist: DataFrame) -> DataFrame:
    """Dated entries per ISO week (by its Monday, UTC) and reason bucket."""
    dated = blocklist.filter(F.col("blocked_at").isNotNull())
    week = F.date_trunc("week", "blocked_at").cast("date").alias("week")
    return explode_present(dated, [week], _reason_buckets(), "reason").groupBy("week", "reason").agg(F.count("*").alias("n"))


def package_summary(blocklist: DataFrame) -> DataFrame:
    """One row per blocked package: entries, versions, whole-package flag, times, sources."""
    version = F.col("version")
    return (
        with_package(blocklist)
        .groupBy("ecosystem", "package_name")
        .agg(
            F.count(F.lit(1)).alias("n_entries"),
            F.count_distinct(F.when(~whole_package(version), version)).alias("n_versions"),
            F.bool_or(whole_package(version)).alias("whole_package"),
            F.min("blocked_at").alias("first_blocked_at"),
            F.max("blocked_at").alias("last_blocked_at"),
            F.array_sort(F.collect_set("source")).alias("sources"),
        )
    )


def top_packages(summary: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` packages with the most entries per ecosystem (ties by name, binary order).

    Spark applies the rank limit before the exchange as well (a group limit), so each
    ecosystem's candidates are cut to ``k`` per partition before they meet in one task.
    """
    w = Window.partitionBy("ecosystem").orderBy(F.col("n_entries").desc(), F.col("package_name").asc())
    return (
        summary.select("ecosystem", "package_name", "n_entries")
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("ecosystem", "rank", "package_name", "n_entries")
    )


def dedup(blocklist: DataFrame) -> DataFrame:
    """Distinct entries (all seven columns, nulls equal) with their number of copies."""
    return blocklist.groupBy(*ENTRY_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def source_overlap(blocklist: DataFrame) -> DataFrame:
    """Packages and entries per combination of detection sources."""
    per_package = with_package(blocklist).groupBy("ecosystem", "package_name").agg(
        F.array_sort(F.collect_set("source")).alias("sources"),
        F.count(F.lit(1)).alias("n_entries"),
    )
    return per_package.groupBy("sources").agg(
        F.count(F.lit(1)).alias("n_packages"), F.sum("n_entries").alias("n_entries")
    )


def daily_new_packages(blocklist: DataFrame) -> DataFrame:
    """Per UTC day: dated entries, and packages whose first block falls on that day."""
    dated = with_package(blocklist).filter(F.col("blocked_at").isNotNull())
    per_day = dated.groupBy(utc_day(F.col("blocked_at")).alias("day")).agg(F.count(F.lit(1)).alias("n_entries"))
    first_days = (
        dated.groupBy("ecosystem", "package_name")
        .agg(utc_day(F.min("blocked_at")).alias("day"))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("n_new_packages"))
    )
    return per_day.join(first_days, "day", "left").select(
        "day", "n_entries", F.coalesce("n_new_packages", F.lit(0)).cast("long").alias("n_new_packages")
    )


def approx_daily_packages(blocklist: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per UTC day: exact entry count and an HLL estimate of distinct packages.

    The HLL sketches (Apache DataSketches, ~1% relative error at ``lg_config_k=14``) are
    mergeable, so per-day sketches can be kept and combined instead of rescanning.  Small
    days stay in the sketch's exact list mode.
    """
    pkg = F.concat_ws("\u0000", F.col("ecosystem"), package_key(F.col("ecosystem"), F.col("package_name")))
    return (
        blocklist.filter(F.col("blocked_at").isNotNull())
        .groupBy(utc_day(F.col("blocked_at")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_entries"),
            F.hll_sketch_estimate(F.hll_sketch_agg(pkg, lg_config_k)).alias("n_packages"),
        )
    )
