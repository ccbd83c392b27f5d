"""From raw documents to token ids: score, remove copies, cut repeated passages, mix, encode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyline.llm import bpe, jobs, mixing, passages, quality_classifier, simhash
from supplyline.llm.common import discard, read, stored


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    model = quality_classifier.fit(docs, read(spark, sf_dir, "labels"))
    return docs.where(quality_classifier.quality_score(F.col("text"), model) >= quality_classifier.THRESHOLD)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: the one with the smallest id.

    Rows are told apart by number, so rows that repeat an id or have none are reduced as well.
    """
    numbered = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    groups = simhash.near_duplicate_groups(numbered.select(key.alias("doc_id"), "text"), shingle_words=3, max_bits=2)
    kept = groups.select("component_id._row").distinct()
    return numbered.join(kept, "_row", "left_semi").select(*(F.col(f"`{c}`") for c in docs.columns))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has already."""
    return passages.without_repeats(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in the order of the mix; documents of small sources come repeatedly.

    ``mix_slot`` and ``mix_order`` stay, as files are not always read in the order written.
    """
    return mixing.mix(docs).drop("mix_pass").orderBy("mix_slot", "mix_order")


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and its place in the mix."""
    placed = docs.select(F.struct("doc_id", "mix_slot", "mix_order").alias("doc_id"), "text")
    ids = bpe.encode_documents(placed, jobs.tokenizer_file("word_bpe_49k.json"))
    return ids.select("doc_id.*", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", good_quality),
    ("near-duplicate documents", without_copies),
    ("repeated passages", without_repeated_passages),
    ("source mix", mixed_sources),
    ("token ids", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each reads what the one before has written."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        before, docs = docs, stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        discard(before)
    return STAGES[-1][1](spark, docs, sf_dir)
