"""The landed malware feed: page selection, validation and itemisation.

A feed page is one ``(ecosystem, page_no)``.  It may have been fetched several times; the
latest fetch is its current body.  A body is valid when it parses as a JSON object whose
``items`` key holds an array or null.  Anything else -- an error object, HTML, a bare array,
truncated JSON, ``{"items": "oops"}`` -- is invalid: it yields no entries, is quarantined, and
marks its ecosystem's feed as incomplete, so an upstream failure never reads as "no malware".

Bodies are parsed once into Spark's binary VARIANT form; fields are read from it with
``try_variant_get``, so unknown fields are ignored and kept for raw export.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyline.functions.generators import explode_present
from supplyline.functions.timefmt import parse_iso8601
from supplyline.schemas import ENTRY_COLUMNS


def current_pages(feed_pages: DataFrame) -> DataFrame:
    """One row per page with the body of its latest fetch and the number of fetches.

    Rows tied on the latest ``fetched_at`` are identical landings of the same fetch.
    """
    return feed_pages.groupBy("ecosystem", "page_no").agg(
        F.max_by("body", "fetched_at").alias("body"),
        F.max("fetched_at").alias("fetched_at"),
        F.count(F.lit(1)).alias("attempts"),
    )


def _items_variant(doc: Column) -> Column:
    return F.try_variant_get(doc, "$.items", "array<variant>")


def body_is_valid(doc: Column) -> Column:
    """A parsed body is valid when ``items`` is an array or JSON null (never SQL null)."""
    raw = F.try_variant_get(doc, "$.items", "variant")
    return F.coalesce(_items_variant(doc).isNotNull() | F.is_variant_null(raw), F.lit(False))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add ``doc`` (the parsed body), ``valid``, ``items`` and ``next_token`` to page rows."""
    with_doc = pages.withColumn("doc", F.try_parse_json("body"))
    return with_doc.select(
        "*",
        body_is_valid(F.col("doc")).alias("valid"),
        _items_variant(F.col("doc")).alias("items"),
        F.when(
            F.schema_of_variant(F.try_variant_get("doc", "$.nextPageToken", "variant")) == "STRING",
            F.try_variant_get("doc", "$.nextPageToken", "string"),
        ).alias("next_token"),
    )


def validated_pages(feed_pages: DataFrame) -> DataFrame:
    """Current pages, parsed and validated; input to scanning and quarantine."""
    return parse_pages(current_pages(feed_pages))


def quarantine(pages: DataFrame) -> DataFrame:
    """Invalid current pages with their body, for re-fetching."""
    return pages.filter(~F.col("valid")).select("ecosystem", "page_no", "fetched_at", "attempts", "body")


def page_log(pages: DataFrame) -> DataFrame:
    """Every current page with its validity, and the body of the invalid ones."""
    body = F.when(~F.col("valid"), F.col("body")).alias("body")
    return pages.select("ecosystem", "page_no", "fetched_at", "attempts", "valid", body)


def ecosystem_completeness(pages: DataFrame) -> DataFrame:
    """Per ecosystem: page count, invalid page count and whether its feed is complete."""
    return pages.groupBy("ecosystem").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.count_if(~F.col("valid")).alias("n_invalid"),
    ).withColumn("complete", F.col("n_invalid") == 0)


def explode_items(pages: DataFrame, on_invalid: str = "skip") -> DataFrame:
    """One row per item of every valid page: ``ecosystem, page_no, pos, item``.

    ``on_invalid='raise'`` fails the job on the first invalid page instead of skipping it;
    the check sits inside the exploded expression so that column pruning cannot drop it.
    """
    if on_invalid not in ("skip", "raise"):
        raise ValueError("on_invalid must be 'skip' or 'raise'")
    failure = F.raise_error(F.format_string("invalid feed page %s/%d", "ecosystem", "page_no"))
    items = F.when(F.col("valid"), F.col("items"))
    if on_invalid == "raise":
        items = items.otherwise(failure)
    return explode_present(pages, ["ecosystem", "page_no"], items, "item", position="pos")


def item_fields(items: DataFrame) -> DataFrame:
    """Typed entry columns of exploded items; ``blocked_at_text`` keeps the raw block time."""
    item = F.col("item")

    def text(field: str) -> Column:
        return F.try_variant_get(item, f"$.{field}", "string")

    blocked_text = text("blockedAt")
    return items.select(
        "*",
        text("packageName").alias("package_name"),
        text("version").alias("version"),
        text("scope").alias("scope"),
        text("source").alias("source"),
        blocked_text.alias("blocked_at_text"),
        parse_iso8601(blocked_text).alias("blocked_at"),
        F.try_variant_get(item, "$.reason", "array<string>").alias("reasons"),
    )


SCAN_COLUMNS = ["ecosystem", "page_no", "pos"] + ENTRY_COLUMNS[1:]


def feed_items(pages: DataFrame, on_invalid: str = "skip") -> DataFrame:
    """Items of validated pages with typed fields, raw block time and raw JSON text.

    Columns not selected downstream (such as ``item_json``) are pruned by Catalyst.
    """
    rows = item_fields(explode_items(pages, on_invalid))
    return rows.select(*SCAN_COLUMNS, "blocked_at_text", F.to_json("item").alias("item_json"))


def scan_feed(feed_pages: DataFrame, on_invalid: str = "skip") -> DataFrame:
    """Landed feed pages to one row per feed item (see the module docstring)."""
    return feed_items(validated_pages(feed_pages), on_invalid).select(*SCAN_COLUMNS)


def feed_entries(feed_pages: DataFrame) -> DataFrame:
    """Scanned items reduced to the seven stored blocklist columns (repeats kept)."""
    return scan_feed(feed_pages).select(*ENTRY_COLUMNS)


def items_json(feed_pages: DataFrame) -> DataFrame:
    """Every item of every valid page as JSON text with all its fields, unknown ones kept."""
    rows = explode_items(validated_pages(feed_pages))
    return rows.select("ecosystem", "page_no", "pos", F.to_json("item").alias("item_json"))


def entries_and_incomplete(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct feed entries (seven columns) and the ecosystems that have an invalid page.

    One aggregation over the validated current pages yields both: each page adds a marker
    row carrying its validity, and the results are split on an aggregated flag, which
    Catalyst keeps above the aggregate, so both share one exchange and one parse.
    """
    marker = F.array(F.parse_json(F.lit("{}")))
    elements = F.when(F.col("valid"), F.concat(marker, F.col("items"))).otherwise(marker)
    rows = item_fields(explode_present(pages, ["ecosystem", "page_no", "valid"], elements, "item", position="pos"))
    is_page = F.col("pos") == 0
    entry = [F.when(~is_page, F.col(c)).alias(c) for c in ENTRY_COLUMNS[1:]]
    # One struct of aggregates: column pruning cannot drop parts of it differently in the
    # two branches, which would make their exchanges differ and defeat the reuse.
    groups = rows.groupBy("ecosystem", *entry, is_page.alias("_page")).agg(
        F.struct(F.bool_and("valid").alias("complete"), F.max(is_page).alias("is_page")).alias("_g")
    )
    entries = groups.filter(~F.col("_g.is_page")).select(*ENTRY_COLUMNS)
    incomplete = groups.filter(F.col("_g.is_page") & ~F.col("_g.complete")).select("ecosystem")
    return entries, incomplete


def page_report(feed_pages: DataFrame) -> DataFrame:
    """Every landed page as valid or invalid, with item count, next-page flag and retry flag."""
    per_fetch = parse_pages(feed_pages.select("ecosystem", "page_no", "fetched_at", "body"))
    per_fetch = per_fetch.select(
        "ecosystem", "page_no", "fetched_at", "valid",
        F.when(F.col("valid"), F.coalesce(F.size("items"), F.lit(0)).cast("long")).alias("n_items"),
        F.when(F.col("valid"), F.coalesce(F.length("next_token") > 0, F.lit(False))).alias("has_next"),
    )
    status = F.struct("valid", "n_items", "has_next")
    agg = per_fetch.groupBy("ecosystem", "page_no").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max("fetched_at").alias("latest"),
        F.max_by(status, "fetched_at").alias("status"),
        F.min(F.when(~F.col("valid"), F.col("fetched_at"))).alias("first_invalid"),
    )
    retried = F.coalesce(F.col("first_invalid") < F.col("latest"), F.lit(False))
    return agg.select(
        "ecosystem", "page_no", "attempts",
        F.col("status.valid").alias("valid"),
        F.col("status.n_items").alias("n_items"),
        F.col("status.has_next").alias("has_next"),
        retried.alias("retried"),
    )
