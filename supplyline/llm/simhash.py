"""Near-duplicate documents by SimHash: fingerprints that differ in a few bits at most."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from supplyline.llm.common import stored
from supplyline.llm.components import connected_components

BITS = 64
SEED = 42
#: Fingerprints under one index key that are compared pair by pair; fuller keys are searched
#: by neighbouring fingerprints instead, which finds the same links.
PAIRED = 32


def simhash(text: str | None, shingle_words: int) -> int:
    """The 64-bit fingerprint of one text, as an unsigned integer.

    A bit is set if it is set in over half of the hashes of the word shingles, repeats
    included. A text with fewer words is one shingle; one without words has fingerprint 0.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens])
    starts = np.concatenate(([0], ends[:-1]))
    n = max(1, len(tokens) - shingle_words + 1)
    last = ends[min(shingle_words, len(tokens)) - 1 :] - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e], SEED) for s, e in zip(starts[:n].tolist(), last.tolist())), np.uint64, n)
    votes = np.zeros(BITS, np.int64)
    for i in range(0, n, 1 << 16):
        part = hashes[i : i + (1 << 16)]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """SimHash of a text column as a signed long with the fingerprint's 64 bits."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return of(text)


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Link distinct fingerprints (column ``print``) that differ in at most ``max_bits`` bits.

    The fingerprint is cut into so few segments that two prints within the distance have a
    segment that differs in one bit at most. Each segment is indexed once as it is and once
    for each of its bits with that bit left out. An equality join on the index finds the
    candidates, and the whole fingerprints are then compared.

    Returns ``a`` and ``b``. Not every pair is listed where very many prints crowd under one
    key, but any two prints within the distance are connected through listed links.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    width = BITS // (max_bits // 2 + 1)
    entries = [
        F.struct(F.lit(BITS + low).alias("slot"), F.col("print").bitwiseAND(_mask(low, low + width)).alias("part"))
        for low in range(0, BITS, width)
    ] + [
        F.struct(F.lit(bit).alias("slot"), F.col("print").bitwiseAND(_mask(bit // width * width, bit // width * width + width, bit)).alias("part"))
        for bit in range(BITS)
    ]
    index = prints.select("print", F.inline(F.array(*entries)))
    shared = stored(index.withColumn("n", F.count("*").over(Window.partitionBy("slot", "part"))).where("n > 1"), "simhash-index")

    few = shared.where(F.col("n") <= PAIRED)
    a, b = few.select("slot", "part", F.col("print").alias("a")), few.select("slot", "part", F.col("print").alias("b"))
    differ = F.col("a").bitwiseXOR(F.col("b"))
    # a slot with a bit left out is for prints that differ there; equal segments have their own slot
    there = (F.col("slot") >= BITS) | F.expr("(shiftrightunsigned(a ^ b, slot) & 1) = 1")
    pairs = a.join(b, ["slot", "part"]).where((F.col("a") < F.col("b")) & there & (F.bit_count(differ) <= max_bits)).select("a", "b")

    # two prints are within two bits exactly if one bit at most leads from each to a common print
    crowded = shared.where(F.col("n") > PAIRED).select("print").distinct()
    around = crowded.select("print", F.explode(F.array(F.col("print"), *(F.col("print").bitwiseXOR(_mask(i, i + 1)) for i in range(BITS)))).alias("common"))
    hubs = around.groupBy("common").agg(F.min("print").alias("b"), F.count("*").alias("n")).where("n > 1")
    return pairs.unionByName(around.join(hubs, "common").where("print != b").select(F.col("print").alias("a"), "b")).distinct()


def _mask(low: int, high: int, without: int | None = None) -> Column:
    bits = sum(1 << i for i in range(low, high) if i != without)
    return F.lit(bits - (1 << BITS) if bits >> (BITS - 1) else bits).cast("long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    ``docs`` needs ``doc_id`` and ``text``; further columns are ignored. Returns one row per
    input row: ``doc_id``, ``fingerprint`` (16 hexadecimal digits), ``component_id`` (smallest
    ``doc_id`` of the group). Null and empty texts have fingerprint zero and are grouped like
    any other. Rows without an id get a null ``component_id`` only if no row of the group has one.

    Equal fingerprints are merged before the search, so exact copies add no work to it.
    """
    prints = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("print")), "simhash")
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    linked = connected_components(near_links(distinct.select("print"), max_bits))
    grouped = distinct.join(linked.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("component", "print"))
    ids = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = stored(grouped.join(ids, "root").select("print", "component_id"), "simhash-groups")
    return prints.join(named, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
