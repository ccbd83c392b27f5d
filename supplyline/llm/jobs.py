"""Corpus jobs over a data folder, with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyline.llm import alignment, bpe, filter_audit, mixing, packing, passages, quality_classifier, quality_rules, simhash, syncmers, token_files, url_filter
from supplyline.llm.common import read, stored
from supplyline.session import fresh_dir


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage that stands in more than one document, and where it is to be cut."""
    return passages.repeated_passages(read(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents by group of near-equal SimHash fingerprints."""
    return simhash.near_duplicate_groups(read(spark, data_dir, "documents"), shingle_words=3, max_bits=2)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's address, allowed or blocked."""
    return url_filter.judge(read(spark, data_dir, "pages"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The places of every document in a mix of the sources by target weight."""
    return mixing.mix(read(spark, data_dir, "documents")).select("doc_id", "source", "mix_slot", "mix_pass", "mix_order")


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read it back, and give each document's place and checksum."""
    folder = fresh_dir(spark, "token-files")
    index = token_files.write_token_files(read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), folder)
    return token_files.read_token_files(index).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, with checksums of both results."""
    file = tokenizer_file("word_bpe_49k.json")
    decoded = bpe.decode_documents(bpe.encode_documents(read(spark, data_dir, "documents"), file), file)
    return decoded.select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256")
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited form of it, and how alike they are."""
    return syncmers.compare_with_edited(read(spark, data_dir, "documents"))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document and the verdict of the fixed limits and the learned rules."""
    counts = stored(quality_rules.text_counts(read(spark, data_dir, "documents")), "text-counts")
    labels = read(spark, data_dir, "labels").select("doc_id", "quality")
    return quality_rules.apply_rules(counts, quality_rules.learn(counts.join(labels, "doc_id")))


def held_out(doc_id) -> F.Column:
    """Whether a document's label is kept from training, to test the scores with."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labels."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    model = quality_classifier.fit(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_classifier.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality_classifier.THRESHOLD).cast("int"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 16 shards of equal bytes, tokens and rows."""
    placed = packing.shard_documents(read(spark, data_dir, "documents"), shards=16)
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer align in every document."""
    aligned = alignment.align_documents(read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") == 0, "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    columns = ["doc_id", "n_a", "n_b", "n_groups"]
    aligned = stored(aligned.select(F.monotonically_increasing_id().alias("row"), *columns, F.size("links").cast("long").alias("n_links"), digest, "links"), "aligned-tokens")
    scores = alignment.score_links(aligned, stored(alignment.link_counts(aligned), "link-counts"), "row")
    sums = (F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum"))
    return aligned.join(scores, "row", "left").select(*columns, "n_links", *sums, "groups_sha256")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five document filters remove in each language, in every order."""
    counts = filter_audit.failures(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
    return filter_audit.audit(stored(counts, "filter-failures"))
