"""How document filters interact: what each removes, alone and behind others, in every order."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyline.llm.common import slices, stored

#: Documents in one part of the matrix.
SHARD_ROWS = 4096
FILTERS = "ABCDE"
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITALS_PERCENT = 10
SYMBOLS = "[#$%&*|]"


def term_matrix(docs: DataFrame) -> DataFrame:
    """Count the words of each text in a sparse matrix with one row for each document.

    Words are runs of characters other than ASCII white space, case-sensitive. Each row of the
    result is one shard in compressed sparse row form: ``shard``, ``docs`` (all columns of
    ``docs`` but ``text``, in order), ``starts`` (where each document's entries start, and the
    end), ``counts`` and ``terms`` (numbers of the words in one dictionary for the whole table).
    A null text has no words.

    Each shard first numbers its own words. Only its distinct words are then looked up in the
    dictionary of all, so frequent words are no burden.
    """
    others = [c for c in docs.columns if c != "text"]
    kind = docs.select(others).schema.simpleString()
    names = ["shard", "docs", "starts", "counts", "codes", "words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for shard, batch in enumerate(slices(batches, SHARD_ROWS), first):
            starts, counts, codes, words = counted(batch["text"])
            rows = pa.StructArray.from_arrays([batch[c] for c in others], names=others)
            columns = [rows, pa.array(starts, pa.int32()), pa.array(counts, pa.int32()), pa.array(codes, pa.int32()), words]
            lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns]
            yield pa.RecordBatch.from_arrays([pa.array([shard], pa.int64()), *lists], names)

    schema = f"shard long, docs array<{kind}>, starts array<int>, counts array<int>, codes array<int>, words array<string>"
    shards = stored(docs.select(*others, "text").mapInArrow(run, schema), "term-shards")
    vocabulary = shards.select(F.explode("words").alias("word")).distinct()
    vocabulary = stored(vocabulary.withColumn("term", F.monotonically_increasing_id()), "vocabulary")
    found = shards.select("shard", F.posexplode("words").alias("code", "word")).join(vocabulary, "word")
    found = found.groupBy("shard").agg(F.array_sort(F.collect_list(F.struct("code", "term"))).getField("term").alias("numbers"))
    terms = F.transform("codes", lambda c: F.get("numbers", c))
    return shards.join(found, "shard", "left").select("shard", "docs", "starts", "counts", terms.alias("terms"))


def counted(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Row starts, counts and word numbers of the texts' matrix, and the distinct words."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    real = pc.greater(pc.binary_length(split.values), 0)
    row = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))[real.to_numpy(zero_copy_only=False)]
    coded = split.values.filter(real).dictionary_encode()
    width = max(len(coded.dictionary), 1)
    cells, counts = np.unique(row * width + coded.indices.to_numpy(), return_counts=True)
    starts = np.searchsorted(cells, np.arange(len(texts) + 1) * width)
    return starts, counts, cells % width, coded.dictionary


def row_totals(matrix: DataFrame) -> DataFrame:
    """One row for each document of a term matrix: its columns, ``n_words`` and ``n_distinct``."""
    kinds = matrix.schema["docs"].dataType.elementType
    names = [*kinds.names, "n_words", "n_distinct"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                starts = batch["starts"][i].values.to_numpy()
                total = np.concatenate([[0], np.cumsum(batch["counts"][i].values.to_numpy(), dtype=np.int64)])
                rows = batch["docs"][i].values
                columns = [*rows.flatten(), pa.array(np.diff(total[starts])), pa.array(np.diff(starts), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names)

    kind = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kinds)
    return matrix.select("docs", "starts", "counts").mapInArrow(run, f"{kind}, n_words long, n_distinct long")


def failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Count documents by part, failed filters and labels: ``part``, ``fails``, ``good``, ``toxic``, ``n``.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``, ``labels`` needs ``doc_id``, ``quality`` and
    ``toxic``; other columns don't matter. ``fails`` is a text of the letters of the failed
    filters:

    - A: fewer than 100 words
    - B: distinct words are less than 80 % of the words
    - C: capital letters A to Z are more than 10 % of the characters
    - D: holds one of the characters ``#$%&*|``
    - E: the text equals that of a document with a smaller id

    Null texts are empty and a null ``lang`` is the part ``''``. A document without an id is a copy
    of any that has one. If a document has several labels, it counts as good or toxic if one says so.
    """
    text = F.coalesce("text", F.lit(""))
    capitals = 100 * F.regexp_count(text, F.lit("[A-Z]")) > MAX_CAPITALS_PERCENT * F.length(text)
    flagged = docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), capitals.alias("c"), text.rlike(SYMBOLS).alias("d"),
        F.unhex(F.sha2(text, 256)).alias("content"), text.alias("text"),
    )
    rows = row_totals(term_matrix(flagged))
    few, repeated = F.col("n_words") < MIN_WORDS, 100 * F.col("n_distinct") < MIN_DISTINCT_PERCENT * F.col("n_words")
    named = [F.when(failed, letter).otherwise("") for letter, failed in zip("ABCD", (few, repeated, F.col("c"), F.col("d")))]
    labels = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(*(F.coalesce(F.max(F.col(c) == 1), F.lit(False)).alias(c) for c in ("quality", "toxic")))
    rows = rows.withColumn("fails", F.concat(*named)).join(labels, "doc_id", "left")
    good, toxic = (F.coalesce(c, F.lit(False)).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic")))

    # rows of one text are counted before they meet, so that no group of copies is large
    same = ["content", "part", "fails", "good", "toxic"]
    counts = rows.select("doc_id", "content", "part", "fails", good, toxic).groupBy("doc_id", *same).agg(F.count("*").alias("n"))
    counts = counts.groupBy(*same).agg(F.sum("n").alias("n"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "n")).alias("first"))
    counts = stored(counts, "text-counts")
    first = counts.groupBy("content").agg(F.min("first.doc_id").alias("least"))
    counts = counts.join(first, "content")
    originals = F.when(F.col("first.doc_id").eqNullSafe(F.col("least")), F.col("first.n")).otherwise(0)
    kinds = F.explode(F.array(F.struct("fails", originals.alias("n")), F.struct(F.concat("fails", F.lit("E")).alias("fails"), (F.col("n") - originals).alias("n"))))
    return counts.select("part", "good", "toxic", kinds.alias("k")).groupBy("part", "k.fails", "good", "toxic").agg(F.sum("k.n").alias("n"))


def audit(counts: DataFrame) -> DataFrame:
    """Apply the filters one after the other, in all 120 orders, to counts as from ``failures``.

    Returns one row for each ``part``, ``filter_order`` and ``step`` (1 to 5), also where nothing is
    left: documents ``kept`` and ``removed`` by the step, ``redundant`` (failed, but removed
    before), ``unique_fails`` (failed by no other filter), ``good_lost``, ``toxic_lost``, and
    ``shapley``: what the step's filter removes, summed over all orders.
    """
    orders = ["".join(order) for order in itertools.permutations(FILTERS)]
    steps = F.explode(F.array(*(F.lit(i) for i in range(1, len(FILTERS) + 1)))).alias("step")
    rows = counts.select("*", F.explode(F.lit(orders)).alias("filter_order")).select("*", steps)
    letter = F.substring("filter_order", F.col("step"), F.lit(1))
    failed = F.contains("fails", letter)
    # the filters before the step lose letters if the document fails one of them
    gone = F.expr("length(translate(substring(filter_order, 1, step - 1), fails, '')) < step - 1")

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("long")

    removed = failed & ~gone
    sums = rows.groupBy("part", "filter_order", "step").agg(
        total(~failed & ~gone).alias("kept"), total(removed).alias("removed"), total(failed & gone).alias("redundant"),
        total(F.col("fails") == letter).alias("unique_fails"), total(removed & F.col("good")).alias("good_lost"),
        total(removed & F.col("toxic")).alias("toxic_lost"),
    )
    shapley = sums.groupBy("part", letter.alias("letter")).agg(F.sum("removed").alias("shapley"))
    return sums.withColumn("letter", letter).join(shapley, ["part", "letter"]).drop("letter")
