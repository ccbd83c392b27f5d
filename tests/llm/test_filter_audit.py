"""The filter audit against a plain version that applies the filters document by document."""

from __future__ import annotations

import itertools
import re
from collections import Counter

import pytest

from supplyline.llm import filter_audit
from tests.llm.odd_texts import TEXTS

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _fails(text, copy):
    words = WORD.findall(text)
    found = [len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), re.search("[#$%&*|]", text), copy]
    return {letter for letter, failed in zip("ABCDE", found) if failed}


def _plain(docs, labels):
    first = {}
    for i, text, _ in docs:
        first[text or ""] = min(first.get(text or "", i), i)
    rows = [(part or "", _fails(text or "", i > first[text or ""]), labels.get(i, (0, 0))) for i, text, part in docs]
    out = {}
    for part in {r[0] for r in rows}:
        every, shapley = [r for r in rows if r[0] == part], Counter()
        for order in itertools.permutations("ABCDE"):
            left = every
            for step, letter in enumerate(order, 1):
                removed = [r for r in left if letter in r[1]]
                left = [r for r in left if letter not in r[1]]
                shapley[letter] += len(removed)
                failed = [r for r in every if letter in r[1]]
                out[part, "".join(order), step] = [
                    len(left), len(removed), len(failed) - len(removed), sum(r[1] == {letter} for r in every),
                    sum(r[2][0] == 1 for r in removed), sum(r[2][1] == 1 for r in removed),
                ]
        for (where, order, step), values in out.items():
            if where == part:
                values.append(shapley[order[step - 1]])
    return out


def test_audit_equals_the_plain_version(spark):
    long = " ".join(f"w{i}" for i in range(150))
    texts = [*TEXTS, *TEXTS[:9], long, long, long + " $", long.upper(), "two words " * 80]
    docs = [(i, t, (None, "en", "fr")[i % 3]) for i, t in enumerate(texts)]
    docs.append(docs[4])  # a repeated row is no copy of itself
    labels = {i: (i % 2, None if i % 5 else 1) for i in range(0, len(texts), 2)} | {1: (1, 1)}
    table = spark.createDataFrame([(*d, "clash", 1) for d in docs], "doc_id long, text string, lang string, fails string, n_words int").repartition(3)
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    rows = filter_audit.audit(filter_audit.failures(table, marks)).collect()
    assert {tuple(r[:3]): list(r[3:]) for r in rows} == _plain(docs, labels)
    assert len(rows) == 3 * 120 * 5


def test_documents_without_id_are_copies_of_those_with_one(spark):
    docs = spark.createDataFrame([(None, "same", "en"), (7, "same", "en"), (None, "alone", "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    counts = {r["fails"]: r["n"] for r in filter_audit.failures(docs, labels).collect() if r["n"]}
    assert counts == {"A": 2, "AE": 1}
    assert filter_audit.audit(filter_audit.failures(docs.limit(0), labels)).collect() == []


@pytest.mark.parametrize("parts", [1, 3])
def test_matrix_holds_every_word_count(spark, parts):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string").repartition(parts)
    expected = {i: sorted(Counter(WORD.findall(t or "")).values()) for i, t in enumerate(TEXTS)}
    numbers = {}
    for shard in filter_audit.term_matrix(docs).collect():
        for row, start, end in zip(shard["docs"], shard["starts"], shard["starts"][1:]):
            counts, terms = shard["counts"][start:end], shard["terms"][start:end]
            assert sorted(counts) == expected[row["doc_id"]]
            words = Counter(WORD.findall(TEXTS[row["doc_id"]] or ""))
            assert len(set(terms)) == len(terms)
            for term, n in zip(terms, counts):
                numbers[term] = numbers.get(term, set(words)) & {w for w, m in words.items() if m == n}
    assert all(numbers.values())  # one word fits each number in all documents
