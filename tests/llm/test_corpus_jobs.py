"""Corpus operators against plain versions of the same rules, on small rows made for the tests."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from supplyline.llm import (
    bpe, components, jobs, mixing, passages, preferences, quality_classifier, quality_rules, simhash, syncmers, token_files, url_filter,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, fingerprint string, at int, size long"
#: Odd texts made up for the tests: null, empty, spaces only, ties, other scripts, special tokens.
TEXTS = [
    None, "", " \n\t ", "one", "One  two", "one two", "a b a b a b a b", "x\n\nx\n x\nx", "É ÜBER ΣΑΣ İ 한국어", "<|endoftext|> it's #1 | $5",
    "word " * 400, " ".join(f"w{i % 97}" for i in range(900)), "y" * 3000, "line one\nline one\nline two\n", "tail space ", "nul\u00a0nb\u2028sep",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "big" if i % 3 else None, "clash", 0, 0) for i, t in enumerate([*TEXTS, *TEXTS[:6]])]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _plain_simhash(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(docs, texts):
    rows = {r["doc_id"]: r for r in simhash.near_duplicate_groups(docs).collect()}
    prints = {i: _plain_simhash(t) for i, t in texts.items()}
    assert {i: int(r["fingerprint"], 16) for i, r in rows.items()} == prints
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
    assert {i: r["component_id"] for i, r in rows.items()} == group


def test_one_row_of_each_group_of_copies_stays(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (2, "a b c d"), (None, "a b c d"), (None, "q r s t u"), (None, "q r s t u"), (5, "v w x y z")]
    kept = corpus_pipeline.without_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r["text"], r["doc_id"]) for r in kept) == [("a b c d", 1), ("q r s t u", None), ("v w x y z", 5)]


def test_near_links_connect_what_all_pairs_connect(spark):
    rng = np.random.default_rng(1)
    center = int(rng.integers(1 << 62))
    prints = {center ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 4), replace=False)) for _ in range(400)}
    signed = {p - (1 << 64) if p >> 63 else p for p in prints}
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "print long"), 2)
    found = {r["node"]: r["component"] for r in components.connected_components(links).collect()}
    group, change = {p: p for p in signed}, True
    near = {p: [q for q in signed if ((p ^ q) & (1 << 64) - 1).bit_count() <= 2] for p in signed}
    while change:
        new = {p: min(group[q] for q in near[p]) for p in signed}
        change, group = new != group, new
    assert {p: found.get(p, p) for p in signed} == group


def test_word_encoding_equals_the_library(docs, texts):
    tool = Tokenizer.from_file(_file("word_bpe_49k.json"))
    rows = bpe.decode_documents(bpe.encode_documents(docs, _file("word_bpe_49k.json")), _file("word_bpe_49k.json")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = tool.encode(texts[r["doc_id"]], add_special_tokens=False).ids
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids
        assert r["text"] == tool.decode(ids, skip_special_tokens=False)


def test_token_files_round_trip(docs, texts, tmp_dir):
    tool = Tokenizer.from_file(_file("byte_bpe_50k.json"))
    index = token_files.write_token_files(docs, _file("byte_bpe_50k.json"), tmp_dir, length=16, rows=4)
    rows, start = {r["doc_id"]: r for r in token_files.read_token_files(index).collect()}, 0
    for i in sorted(texts):
        ids = np.array([*tool.encode(texts[i], add_special_tokens=False).ids, 0], "<u4")
        assert (rows[i]["start"], rows[i]["n_tokens"], bytes(rows[i]["ids"])) == (start, len(ids), ids.tobytes())
        start += len(ids)
    ids, mask = token_files.TokenFile(index.first()["file"]).sequence(0)
    assert len(ids) == len(mask) == 16


def test_byte_level_encoding_learns_each_word_once():
    with open(_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        tool, plain = token_files.ByteLevelEncoder(file.read()), Tokenizer.from_file(_file("byte_bpe_50k.json"))
    # words made up for this test: each stands behind a space and at the start of a line, with all marks
    words = [f"{a}{b}{c}" for a in "bdf" for b in ("an", "él", "ő") for c in "lmnr"]
    texts = ["x " + " ".join(f"{a}{mark}\n{b}{mark}" for a in words for b in words) for mark in (",", ".", "!?", "'s")]
    assert [bytes(ids) for ids in tool.encode(pa.array(texts))] == [np.array(plain.encode(t, add_special_tokens=False).ids, tool.dtype).tobytes() for t in texts]
    assert len(tool.known) <= 2 * len(words) + 10


def test_byte_level_encoding_of_mixed_characters_equals_the_library():
    with open(_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        tool, plain = token_files.ByteLevelEncoder(file.read()), Tokenizer.from_file(_file("byte_bpe_50k.json"))
    rng = np.random.default_rng(3)
    parts = [*"aZ19.,'\"_-ß×÷ªǅɏɐ世½\n\n\t\r\x00\u00a0\u2028      ", "'s", "'ll", "'LL", "the", "Straße", "<|endoftext|>", "\n\n", "e\u0301"]
    texts = [None, "", *("".join(rng.choice(parts, rng.integers(1, 12))) for _ in range(4000))]
    for some in (texts, texts[:2], [" "]):
        found = [np.frombuffer(ids, tool.dtype).tolist() for ids in tool.encode(pa.array(some, pa.string()))]
        assert found == [plain.encode(t or "", add_special_tokens=False).ids for t in some]


def test_text_counts(docs, texts):
    for r in quality_rules.text_counts(docs).collect():
        text = texts[r["doc_id"]]
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(runs)
        repeated = {i + k for i, x in enumerate(runs) if often[x] > 1 for k in range(3)}
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == expected


def test_edited_texts_and_fingerprints(docs, texts):
    rows = {r["doc_id"]: r for r in syncmers.compare_with_edited(docs).collect()}
    ids = sorted(texts)
    assert sorted(rows) == ids
    for i, after in zip(ids, ids[1:] + ids[:1]):
        half = len(texts[i]) // 2
        edited = texts[i][: len(texts[i]) - half] + texts[after][:half]
        assert rows[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[i]["n_chars"] == len(texts[i]) and 0 <= rows[i]["near_edited"] <= 1 and 0 <= rows[i]["near_next"] <= 1
    assert all(rows[i]["fingerprint"] == rows[i + len(TEXTS)]["fingerprint"] for i in range(6))


def test_likeness_equals_a_comparison_of_all_links(docs):
    rows = sorted(syncmers.compare_with_edited(docs).collect(), key=lambda r: r["doc_id"])
    parts = lambda text: {text[i : i + 16] for i in range(0, len(text), 16)}
    same = lambda a, b: len(a & b) / len(a | b) if a | b else 1.0
    for row, after in zip(rows, rows[1:] + rows[:1]):
        own = parts(row["fingerprint"])
        assert row["near_edited"] == pytest.approx(same(own, parts(row["edited_fingerprint"])))
        assert row["near_next"] == pytest.approx(same(own, parts(after["fingerprint"])))


def test_links_are_anchors_at_equal_distances(spark):
    rng = np.random.default_rng(6)
    some = lambda n: [f"w{x}" for x in rng.integers(0, 10**6, n)]
    shared = some(40)
    texts = [[*some(9000), *shared, *some(700)], [*some(300), *shared, *some(12000)], some(9000)]
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "i int, text string")
    found = {r["i"]: r for r in rows.select("i", syncmers.anchors(F.col("text")).alias("a"), syncmers.links(F.col("text")).alias("links")).collect()}
    pairs = {i: {(x["hash"], y["hash"], y["at"] - x["at"]) for x, y in zip(r["a"], r["a"][1:])} for i, r in found.items()}
    for a, b in ((0, 1), (0, 2), (1, 2)):
        assert len(set(found[a]["links"]) & set(found[b]["links"])) == len(pairs[a] & pairs[b])
    assert len(pairs[0] & pairs[1]) >= 8 and not pairs[0] & pairs[2]


def test_url_rules(spark):
    urls = ["http://a.NET/x", "https://m.example.net/en/1?q", "http://example.com/de/", "http://x.org/fr/a#b", "http://net", "none", None, "http://planet/"]
    rows = url_filter.judge(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).orderBy("page_id").collect()
    assert [r["rule"] for r in rows] == ["net/", "example.net/en/", "example.com/de/", "org/fr/", None, None, None, None]
    assert [r["verdict"] for r in rows[:4]] == ["block", "allow", "block", "allow"]
    assert (rows[0]["host"], rows[1]["path"], rows[4]["path"], rows[6]["host"]) == ("a.net", "/en/1", "", "")


def test_scores_on_held_out_labels(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = jobs.quality_scores(spark, sf001).where("held_out").join(labels, "doc_id").collect()
    assert all((zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) and 0 <= r["score"] <= 1 for r in rows)
    assert sum(r["predicted"] == r["quality"] for r in rows) >= 0.95 * len(rows)


def test_rules_keep_good_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = jobs.quality_rule_verdicts(spark, sf001).where("NOT base_failed").join(labels, "doc_id").collect()
    assert sum(r["kept"] == (r["quality"] == 1) for r in rows) >= 0.95 * len(rows)


@pytest.mark.parametrize("weights", [
    {"a": 0.5, "b": 0.3, "c": 0.19, "d": 0.01},
    {"hot": 1.0, "small": 0.00001, **{f"s{i}": 0.01 for i in range(18)}},
    {f"s{i}": 1 + i % 7 for i in range(1500)},
])
def test_schedule_stays_within_one_block(weights):
    turns = mixing.schedule(weights, {s: max(1, int(20_000 * w / sum(weights.values()))) for s, w in weights.items()})
    assert sorted(n for t in turns.values() for n in t) == list(range(sum(map(len, turns.values()))))
    for source, slots in turns.items():
        share = weights[source] / sum(weights.values())
        assert all(abs(k - (n + 1) * share) < 1 + 1e-6 and abs(k - 1 - n * share) < 1 + 1e-6 for k, n in enumerate(slots, 1))


def test_mix_uses_every_document(docs, texts):
    rows = mixing.mix(docs, {"big": 1.0, "": 3.0}, block_chars=500).collect()
    assert {r["doc_id"] for r in rows if r["mix_pass"] == 0} == set(texts)
    assert len({(r["doc_id"], r["mix_pass"]) for r in rows}) == len(rows) > len(texts)


@pytest.mark.parametrize("weights", [None, {"hot": 0.01, "small": 0.98, "tiny": 0.01}])
def test_a_mix_is_planned_in_bounded_size(monkeypatch, weights):
    monkeypatch.setattr(mixing, "SLOTS", 5_000)
    sizes = {"hot": 3 * 10**12, "small": 10**10, "tiny": 100}
    weights = weights or {s: n**mixing.TEMPER for s, n in sizes.items()}
    block, blocks, shares = mixing.plan(sizes, weights, 1000)
    turns = mixing.schedule(shares, blocks)
    slots = sum(map(len, turns.values()))
    assert slots <= 5_000 + len(sizes)
    for source, n in sizes.items():
        assert blocks[source] * block >= n and len(turns[source]) >= blocks[source]
        assert abs(len(turns[source]) - slots * weights[source] / sum(weights.values())) < 2


def test_documents_fill_the_blocks_of_a_source_without_gaps(docs, texts):
    rows = [r for r in mixing.mix(docs.withColumn("source", F.lit("one")), block_chars=500).collect() if r["mix_pass"] == 0]
    starts = sorted((r["mix_slot"] * 500 + r["mix_order"], len(texts[r["doc_id"]]) + 1) for r in rows)
    assert starts[0][0] == 0 and all(a + size == b for (a, size), (b, _) in zip(starts, starts[1:]))


def test_the_mix_does_not_depend_on_the_number_of_partitions(spark, docs):
    places = lambda: sorted((r["doc_id"], r["mix_pass"], r["mix_slot"], r["mix_order"]) for r in mixing.mix(docs, block_chars=500).collect())
    before, usual = places(), spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert places() == before
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)


def test_passages_shared_mid_line_are_cut_once(spark):
    rng = np.random.default_rng(3)
    some = lambda n: " ".join(f"w{x}" for x in rng.integers(0, 10**6, n))
    shared = some(60)
    rows = [(i, f"{some(70)} {shared} {some(40 + i)}") for i in range(40)] + [(100 + i, some(200)) for i in range(20)] + [(200, None), (201, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = passages.repeated_passages(docs).collect()
    assert {r["doc_id"] for r in found} == {r["doc_id"] for r in found if r["component_id"] == 0} == set(range(40))
    after = {r["doc_id"]: r["text"] for r in passages.without_repeats(docs).collect()}
    before = dict(rows)
    assert len(after) == len(rows) and after[0] == before[0] and after[200] is None
    assert all(after[i] == before[i] for i in range(100, 120))
    assert all(len(after[i].split()) < len(before[i].split()) - 20 for i in range(1, 40))


def test_encoded_documents_keep_their_place_in_the_mix(spark, docs):
    mixed = corpus_pipeline.mixed_sources(spark, docs, "")
    places = lambda df: sorted((r["mix_slot"], r["mix_order"], r["doc_id"]) for r in df.select("mix_slot", "mix_order", "doc_id").collect())
    assert places(corpus_pipeline.encoded(spark, mixed.repartition(5), "")) == places(mixed)


def _shared(spark, first, second):
    """Cut runs of documents, made up for this test, that hold ``first`` or ``second`` between own words."""
    rng = np.random.default_rng(4)
    some = lambda n: [f"w{x}" for x in rng.integers(0, 10**6, n)]
    rows, spans = [], []
    for i in range(0, 60, 2):
        mark = lambda words: [f"{w}-{i}" for w in words]
        rows += [(i, " ".join([*some(40), *mark(first), *some(30)])), (i + 1, " ".join([*some(25 + i), *mark(second), *some(20)]))]
        spans.append((i + 1, 25 + i, 25 + i + len(second), i))
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).where("removed").collect()
    return sorted((r["doc_id"], r["first_word"], r["end_word"], r["component_id"]) for r in found), spans


def test_shared_passages_are_found_to_their_ends(spark):
    found, spans = _shared(spark, [f"s{k}" for k in range(51)], [f"s{k}" for k in range(51)])
    assert found == spans


def test_own_words_between_shared_passages_stay(spark):
    # texts made up for this test
    text = lambda own: " ".join([*(f"a{k}" for k in range(40)), *(f"{own}{k}" for k in range(10)), *(f"b{k}" for k in range(40))])
    found = passages.repeated_passages(spark.createDataFrame([(0, text("x")), (1, text("y"))], "doc_id long, text string")).where("removed")
    assert sorted((r["first_word"], r["end_word"]) for r in found.collect()) == [(0, 40), (50, 90)]


def test_no_word_is_both_kept_and_removed(spark):
    # texts made up for this test: the second and third share a word that the first lacks
    text = lambda own: " ".join([*(f"a{k}" for k in range(40)), own, *(f"b{k}" for k in range(40))])
    found = passages.repeated_passages(spark.createDataFrame([(1, text("x")), (2, text("y")), (3, text("y"))], "doc_id long, text string")).collect()
    words = lambda gone: {(r["doc_id"], w) for r in found if r["removed"] == gone for w in range(r["first_word"], r["end_word"])}
    assert words(True) and not words(True) & words(False)
    assert passages.settled([(5, 20, 1, False), (8, 10, 0, True), (12, 30, 0, True)])[2:] == [(5, 8, 1, False), (10, 12, 1, False)]


def test_edited_passages_are_found_as_a_whole(spark):
    words = [f"s{k}" for k in range(60)]
    found, spans = _shared(spark, words, [*words[:30], "edited", *words[31:]])
    assert found == spans


def test_lines_repeated_back_to_back_are_found_in_full(spark):
    found, spans = _shared(spark, [f"s{k}" for k in range(10)] * 50, [f"s{k}" for k in range(10)] * 50)
    assert found == spans


def test_preference_pairs(spark):
    # conversations made up for this test
    turn = lambda role, text: {"role": role, "text": text}
    rows = [
        (1, [turn("user", "hi"), turn("assistant", "yes")], [turn("user", "hi"), turn("assistant", "no")]),
        (2, [turn("user", None)], [turn("user", None)]), (3, None, []),
    ]
    turns = "array<struct<role:string,text:string>>"
    first, second, third = preferences.format_preferences(spark.createDataFrame(rows, f"pair_id long, chosen {turns}, rejected {turns}")).orderBy("pair_id").collect()
    assert first["prompt"] == "<|im_start|>user\nhi<|im_end|>\n" and first["prompt_turns"] == 1
    span = first["chosen_mask"][0]
    assert first["chosen"][span["start"] : span["end"]] == "yes<|im_end|>\n"
    assert (second["prompt_turns"], second["chosen"], third["prompt"], third["rejected"]) == (1, "", "", "")


def test_empty_tables(docs, tmp_dir):
    none = docs.limit(0)
    assert simhash.near_duplicate_groups(none).count() == passages.repeated_passages(none).count() == mixing.mix(none).count() == 0
    assert syncmers.compare_with_edited(none).count() == quality_rules.text_counts(none).count() == 0
    assert token_files.write_token_files(none, _file("byte_bpe_50k.json"), tmp_dir).count() == 0
    assert quality_classifier.fit(none, none.select("doc_id", F.lit(1).alias("quality"))) is None
