"""Document fingerprints from closed syncmers: word runs chosen by their own content only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from supplyline.llm.common import bound, words

#: Words in a run, and words in the inner runs of which the least must lie at an edge.
RUN = 6
INNER = 2


def anchors(text: Column) -> Column:
    """The closed syncmers of a text: an array of ``hash`` and ``at`` (number of the first word).

    A run of ``RUN`` words is chosen if the least hash among its inner runs of ``INNER`` words
    is the first or the last of them. That depends on the run alone, so two texts that share
    a passage choose the same anchors in it, whatever stands around. A text with fewer words
    is one run. If a short text has no chosen run, all of its runs are anchors.
    """

    def chosen(w: Column) -> Column:
        inner = F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + INNER - 1)))
        last = RUN - INNER

        def pick(h: Column) -> Column:
            at = F.sequence(F.lit(0), F.size(h) - RUN)
            edge = lambda i: F.least(F.get(h, i), F.get(h, i + last)) <= F.least(*(F.get(h, i + k) for k in range(1, last)))
            run = lambda i: F.struct(F.xxhash64(*(F.get(h, i + k) for k in range(0, last + 1, INNER))).alias("hash"), i.alias("at"))
            return bound(F.filter(at, edge), lambda found: F.transform(F.when(F.size(found) > 0, found).otherwise(at), run))

        whole = F.array(F.struct(F.xxhash64(F.concat_ws(" ", w)).alias("hash"), F.lit(0).alias("at")))
        return F.when(F.size(w) >= RUN, bound(inner, pick)).when(F.size(w) > 0, whole).otherwise(F.slice(whole, 1, 0))

    return bound(words(text), chosen)


def links(text: Column) -> Column:
    """The distinct links of a text, in order; empty for a text without words.

    A link stands for an anchor, the anchor behind it and the number of words from one to the
    other. So texts have a link in common where the same anchors stand equally far apart, as in
    any passage that both hold. The last anchor is a link of its own.
    """

    def linked(found: Column) -> Column:
        behind = lambda i: F.get(found, i + 1)
        return F.array_distinct(F.transform(found, lambda a, i: F.xxhash64(a["hash"], behind(i)["hash"], behind(i)["at"] - a["at"])))

    return bound(anchors(text), linked)


def fingerprint(links: Column) -> Column:
    """The links of a text as one text: 16 hexadecimal digits for each."""
    return F.array_join(F.transform(links, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of the links of two texts that both have: 0 to 1, and 1 if neither has any."""
    every = F.size(F.array_union(a, b))
    return F.when(every == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / every)


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Put the given columns of the next document, by ascending ``doc_id``, beside each document.

    They become ``next_<column>``; the last document gets those of the first. Ids must be
    unique; rows without an id are left out. Documents are dealt to ranges of ids, and the
    first document of each range also goes to the range before it. So no single task sees the
    whole order.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.where("doc_id IS NOT NULL").select("doc_id")
    low, cuts = ids.agg(F.min("doc_id"), F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)] or [0.5], 10_000)).first()
    firsts = sorted({low, *(cuts or [])} - {None}) or [0]
    starts = F.array(*(F.lit(x) for x in firsts))
    rows = docs.where("doc_id IS NOT NULL").select("doc_id", *columns, (F.size(F.filter(starts, lambda x: x <= F.col("doc_id"))) - 1).alias("_range"))
    before = F.pmod(F.col("_range") - 1, F.lit(len(firsts)))
    places = F.when(F.array_contains(starts, F.col("doc_id")), F.array(F.struct(F.col("_range").alias("_at"), F.lit(0).alias("_guest")), F.struct(before.alias("_at"), F.lit(1).alias("_guest"))))
    rows = rows.withColumn("_place", F.explode(F.coalesce(places, F.array(F.struct(F.col("_range").alias("_at"), F.lit(0).alias("_guest"))))))
    order = Window.partitionBy("_place._at").orderBy("_place._guest", "doc_id")
    return rows.select("doc_id", *columns, "_place", *(F.lead(c).over(order).alias(f"next_{c}") for c in columns)).where("_place._guest = 0").drop("_place")


def compare_with_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited form of it, and say how alike they are.

    The edited form replaces the last half of the characters by as many from the start of the
    next document. ``docs`` needs ``doc_id`` and ``text``; a null text counts as empty. Returns
    ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next`` (likeness to the edited text and to the next document).
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(texts, ["text"])
    n, half = F.length("text"), F.floor(F.length("text") / 2).cast("int")
    rows = rows.withColumn("edited", F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half)))
    rows = rows.select(
        "doc_id", n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        *(links(F.col(c)).alias(f"{c}_links") for c in ("text", "next_text", "edited")),
    )
    return rows.select(
        "doc_id", "n_chars", "edited_sha256",
        fingerprint(F.col("text_links")).alias("fingerprint"),
        fingerprint(F.col("edited_links")).alias("edited_fingerprint"),
        likeness(F.col("text_links"), F.col("edited_links")).alias("near_edited"),
        likeness(F.col("text_links"), F.col("next_text_links")).alias("near_next"),
    )
