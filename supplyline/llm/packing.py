"""Pack documents into shards of equal bytes, tokens and rows, with equal texts together."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from supplyline.llm.common import stored

#: A group of equal texts with more than this part of all bytes, tokens or rows is placed on its
#: own. There are at most three times 4096 such groups, whatever the size of the input.
OWN_SHARE = 1 / 4096
#: Smaller groups are placed in bundles of groups with texts of like length: this many for each
#: power of two of the length.
BUNDLES = 512
#: A group that would fill more than this part of a shard is dealt out to all shards in equal pieces.
WHOLE = 0.5
#: Lanes that rows are numbered in; they also are the grain that large groups are cut with.
LANES = 4096
MEASURES = ("size", "tokens", "rows")


def pack(items: np.ndarray, shards: int) -> np.ndarray:
    """Place items, each a row of several measures, into shards; returns each item's shard.

    The measures are scaled so that one shard's fair part of each is 1. The largest items come
    first. Each goes to the shard where the dot product of its measures and the capacity left
    is highest, so an item with many bytes but few rows goes where bytes are lacking.
    """
    total = items.sum(axis=0, dtype=float)
    scaled = items * (shards / np.where(total > 0, total, 1.0))
    left, out = np.ones((shards, items.shape[1])), np.zeros(len(items), int)
    for i in np.argsort(-scaled.max(axis=1, initial=0.0), kind="stable"):
        out[i] = np.argmax(left @ scaled[i])
        left[out[i]] -= scaled[i]
    return out


def shard_documents(docs: DataFrame, shards: int = 16, tokens: Column | None = None) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (place in the shard, from 0 without gaps) to ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; its other columns are kept, but for columns named
    ``shard`` and ``slot``, which are replaced. ``tokens`` counts a row's tokens; without it, the
    words between spaces are counted. A null text is as long as an empty one. Rows with equal
    texts go to one shard, unless they would fill more than half of it; such a group is spread over
    all shards by ``doc_id``. Rows that share an id and a text, or have a null id, stay together. An empty
    table stays empty.

    The texts are read twice: to measure them, and to move them to their shards. The number of
    items that the driver places does not grow with the input (see ``OWN_SHARE``, ``BUNDLES``).
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("long") + 1
    if tokens is None:
        tokens = F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit(""))) + 1
    rows = docs.select(
        F.struct("*").alias("doc"), size.alias("length"), tokens.cast("long").alias("tokens"), F.xxhash64(text).alias("group"),
        F.pmod(F.xxhash64("doc_id"), F.lit(LANES)).cast("int").alias("lane"),
    )
    bundle = F.floor(F.log2("length")) * BUNDLES + F.pmod("group", F.lit(BUNDLES))

    cells = rows.groupBy("group", "length", "lane").agg(F.sum("length").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows"))
    cells = stored(cells, "text-sizes")
    total = cells.agg(*(F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in MEASURES)).first()
    groups = cells.groupBy("group").agg(*(F.sum(m).alias(m) for m in MEASURES))
    share = F.greatest(*(F.col(m) / max(total[m], 1) for m in MEASURES))
    own = groups.select("group", share.alias("share")).where(F.col("share") > OWN_SHARE)
    own = own.select("group", F.when(F.col("share") * shards > WHOLE, shards).otherwise(1).cast("long").alias("pieces")).collect()
    own = F.broadcast(spark.createDataFrame(own, "group long, pieces long"))

    def with_item(df: DataFrame) -> DataFrame:
        """Name the item that a row belongs to: a piece of its group, or a bundle."""
        item = F.when(F.col("pieces").isNull(), F.struct(bundle.alias("item"), F.lit(-1).cast("long").alias("piece")))
        item = item.otherwise(F.struct(F.col("group").alias("item"), F.floor(F.col("lane") * F.col("pieces") / LANES).alias("piece")))
        return df.join(own, "group", "left").withColumn("place", item)

    items = with_item(cells).groupBy("place.item", "place.piece").agg(*(F.sum(m).alias(m) for m in MEASURES))
    items = items.orderBy("item", "piece").collect()
    found = pack(np.array([[i[m] for m in MEASURES] for i in items], dtype=float).reshape(-1, len(MEASURES)), shards)
    plan = F.broadcast(spark.createDataFrame([(i["item"], i["piece"], int(s)) for i, s in zip(items, found)], "item long, piece long, shard int"))

    def placed(df: DataFrame) -> DataFrame:
        return with_item(df).join(plan, (F.col("place.item") == plan["item"]) & (F.col("place.piece") == plan["piece"]))

    # one row for each shard and lane
    before = Window.partitionBy("shard").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    lanes = placed(cells).groupBy("shard", "lane").agg(F.sum("rows").alias("rows"))
    firsts = lanes.select("shard", "lane", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    inside = Window.partitionBy("shard", "lane").orderBy("doc.doc_id", "group")
    numbered = placed(rows).select("doc", "shard", "lane", F.row_number().over(inside).alias("number"))
    slot = F.col("first") + F.col("number") - 1
    return numbered.join(F.broadcast(firsts), ["shard", "lane"]).select("doc.*", "shard", slot.cast("long").alias("slot"))
