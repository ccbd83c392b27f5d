"""Mix the sources of a corpus so that every stretch of the result holds their target weights."""

from __future__ import annotations

import heapq
import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Least number of characters in a block. A source's documents fill its blocks one after the other.
BLOCK_CHARS = 100_000
#: Most slots in a mix. Larger corpora get larger blocks (100 TB about 100 MB each), so planning
#: takes the same memory and time however large they are.
SLOTS = 1_000_000
#: Parts in which the documents of a source are numbered. Their order depends on it.
PARTS = 65_536
#: Slots of a source that are looked up together.
CHUNK = 256
#: Without given weights a source's weight is its size to this power, which favours small sources.
TEMPER = 0.9


def schedule(weights: Mapping[str, float], blocks: Mapping[str, int]) -> dict[str, list[int]]:
    """The slots of each source, until all have used their number of ``blocks``.

    Block ``k`` of a source with weight ``w`` is released at slot ``floor(k / w)`` and due by
    ``ceil((k + 1) / w)``. Of the released blocks the one due first goes next. As the weights
    add up to one, every block meets its deadline. So after any number of slots a source has
    less than one block more or less than its weight asks for. Whole numbers in the weights'
    ratio keep this exact.
    """
    exact = {s: Fraction(w) for s, w in weights.items()}
    scale = math.lcm(*(w.denominator for w in exact.values()))
    parts = {s: int(w * scale) for s, w in exact.items()}
    total = sum(parts.values())
    waiting = [(0, -(-total // n), source) for source, n in parts.items()]
    heapq.heapify(waiting)
    ready: list[tuple[int, str]] = []
    turns: dict[str, list[int]] = {s: [] for s in parts}
    now, unfinished = 0, len(parts)
    while unfinished:
        while waiting and waiting[0][0] <= now:
            _, due, source = heapq.heappop(waiting)
            heapq.heappush(ready, (due, source))
        _, source = heapq.heappop(ready)
        turns[source].append(now)
        k, n = len(turns[source]), parts[source]
        unfinished -= k == blocks[source]
        heapq.heappush(waiting, (k * total // n, -(-(k + 1) * total // n), source))
        now += 1
    return turns


def plan(sizes: Mapping[str, int], weights: Mapping[str, float], block_chars: int) -> tuple[int, dict[str, int], dict[str, float]]:
    """The block size, and the number of blocks and the share of the mix of each source.

    The mix is as long as the source needs that is largest for its weight. A source that could
    not place all its blocks in that length gets the share which they need. That is less than
    one block more than its weight asks for, or one block for a very small source.
    """
    total = sum(weights.values())
    needed = max((n * total / weights[s] for s, n in sizes.items()), default=0)
    block = max(block_chars, math.ceil(needed / SLOTS))
    blocks = {s: -(-n // block) for s, n in sizes.items()}
    slots = max(1.0, needed / block)
    return block, blocks, {s: max(weights[s] / total, blocks[s] / slots) for s in sizes}


def mix(docs: DataFrame, weights: Mapping[str, float] | None = None, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Give every document its places in a mix of the sources by target weight.

    ``docs`` needs ``doc_id``, ``source`` and ``text``. All its columns are returned, and
    ``mix_slot`` (number of the block in the mix), ``mix_pass`` (0 for the first use of a
    document, then 1 and so on) and ``mix_order`` (place within the block). Sort by ``mix_slot``
    and ``mix_order`` to get the mix; columns of the input with these names are replaced.

    The mix ends once every source has been used in full, so no document is left out. Sources
    that are smaller than their weight asks for start again from their first block. Within a
    source the order is random but fixed. A null source counts as the source ``''``. A source
    without a given weight gets the smallest given one. Without ``weights`` the sources' sizes
    decide (see ``TEMPER``).

    Only one row for each source reaches the driver, which plans one number for each block. There
    are at most ``SLOTS`` of them and one for each source, as blocks grow with the corpus. A
    source's documents are numbered in many parts, so a very large one is no burden.
    """
    spark = docs.sparkSession
    docs = docs.drop("mix_slot", "mix_pass", "mix_order")
    named = docs.select(F.struct("*").alias("doc"), F.coalesce("source", F.lit("")).alias("source"), (F.coalesce(F.length("text"), F.lit(0)) + 1).cast("long").alias("size"), F.xxhash64("doc_id", "text").alias("spot"))
    named = named.withColumn("part", F.pmod("spot", F.lit(PARTS)))

    # where each part of a source starts, from the sizes alone
    sizes = named.groupBy("source", "part").agg(F.sum("size").alias("size"))
    # from the sums of 256 parts each, so that no task gets all parts of a large source
    sizes = sizes.withColumn("group", F.floor(F.col("part") / 256))
    sum_before = lambda keys, at: F.coalesce(F.sum("size").over(Window.partitionBy(*keys).orderBy(at).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    groups = sizes.groupBy("source", "group").agg(F.sum("size").alias("size")).select("source", "group", sum_before(["source"], "group").alias("start"))
    firsts = sizes.select("source", "group", "part", sum_before(["source", "group"], "part").alias("inner")).join(groups, ["source", "group"])
    firsts = firsts.select("source", "part", (F.col("start") + F.col("inner")).alias("first"))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("size")).collect()
    totals = {r["source"]: r["size"] for r in totals}
    if weights is None:
        weights = {s: n**TEMPER for s, n in totals.items()}
    weights = {s: w for s, w in weights.items() if w > 0}
    least = min(weights.values(), default=1.0)
    block, blocks, shares = plan(totals, {s: weights.get(s, least) for s in totals}, block_chars)
    turns = schedule(shares, blocks)
    counts = spark.createDataFrame([(s, blocks[s], len(t)) for s, t in turns.items()], "source string, blocks long, uses long")
    chunks = [(s, i // CHUNK, t[i : i + CHUNK]) for s, t in turns.items() for i in range(0, len(t), CHUNK)]
    places = spark.createDataFrame(chunks, "source string, chunk long, turns array<long>")

    inside = Window.partitionBy("source", "part").orderBy("spot", F.col("doc.doc_id")).rowsBetween(Window.unboundedPreceding, -1)
    rows = named.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    rows = rows.join(firsts, ["source", "part"]).join(F.broadcast(counts), "source")
    start = F.col("first") + F.col("inside")
    rows = rows.select("doc", "source", "blocks", "uses", F.floor(start / block).alias("block"), (start % block).alias("mix_order"))

    passes = F.ceil((F.col("uses") - F.col("block")) / F.col("blocks"))
    rows = rows.withColumn("mix_pass", F.explode(F.sequence(F.lit(0).cast("long"), passes - 1)))
    number = F.col("block") + F.col("mix_pass") * F.col("blocks")
    rows = rows.withColumn("number", number).withColumn("chunk", F.floor(F.col("number") / CHUNK)).join(F.broadcast(places), ["source", "chunk"])
    return rows.select("doc.*", F.get("turns", (F.col("number") % CHUNK).cast("int")).alias("mix_slot"), "mix_pass", "mix_order")
