"""Aligned tokenizers against a plain version that walks over each text's tokens."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from supplyline.llm import alignment
from tests.llm.odd_texts import TEXTS


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def tools():
    a = Tokenizer.from_file(_file("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=_file("piece_bpe_32k.model"))


def _plain(tools, text):
    """Groups and links of one text, token by token."""
    a, b = tools
    whole, groups, links = (" " + (text or "")).encode(), [], []
    if not text:
        return "", links
    encoded = a.encode(" " + text, add_special_tokens=False)
    a_ends = np.cumsum([len(t) for t in encoded.tokens]).tolist()
    pieces = [b.id_to_piece(i) for i in b.encode(text)]
    pieces = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in pieces]
    if b"".join(pieces) != whole:
        return "", links
    b_ends = np.cumsum([len(p) for p in pieces]).tolist()
    left, right = [], []
    b_tokens = iter(zip(b_ends, b.encode(text)))
    for end, i in zip(a_ends, encoded.ids):
        left.append(i)
        while not right or b_end < end:
            b_end, j = next(b_tokens)
            right.append(j)
        if b_end == end:
            groups.append(",".join(map(str, left)) + "|" + ",".join(map(str, right)))
            links.append((i, j))
            left, right = [], []
    return ";".join(groups), links


def test_documents_equal_the_plain_version(spark, tools):
    texts = [*TEXTS, *TEXTS[3:8], "long " + "text of words " * 5000]
    docs = spark.createDataFrame([(i % 20, t, "clash") for i, t in enumerate(texts)], "doc_id int, text string, links string").repartition(2)
    aligned = alignment.align_documents(docs, _file("byte_bpe_50k.json"), _file("piece_bpe_32k.model"))
    expected = [_plain(tools, t) for t in texts]
    found = Counter((r["doc_id"], r["groups"], r["n_groups"]) for r in aligned.collect())
    assert found == Counter((i % 20, g, len(l)) for i, (g, l) in enumerate(expected))

    pairs = Counter(p for _, links in expected for p in links)
    counts = {(r["link"] >> 32, r["link"] & 0xFFFFFFFF): (r["n"], r["best"]) for r in alignment.link_counts(aligned).collect()}
    assert {p: n for p, (n, _) in counts.items()} == pairs
    assert all(best == (n == max(m for (_, b), m in pairs.items() if b == pair[1])) for pair, (n, best) in counts.items())


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    aligned = alignment.align_documents(docs, _file("byte_bpe_50k.json"), _file("piece_bpe_32k.model"))
    assert aligned.collect() == [] and alignment.link_counts(aligned).collect() == []


ranges = st.lists(st.tuples(st.integers(0, 3), st.integers(1, 4)), min_size=1, max_size=12)


def _ranges(steps):
    ends = np.cumsum([gap + length for gap, length in steps])
    return ends - np.array([length for _, length in steps]), ends


@settings(deadline=None, max_examples=200)
@given(ranges, ranges)
def test_groups_and_overlaps_of_ranges_with_gaps(x, y):
    a, b = _ranges(x), _ranges(y)
    pairs = {(i, j) for i in range(len(x)) for j in range(len(y)) if a[0][i] < b[1][j] and b[0][j] < a[1][i]}
    assert set(zip(*(v.tolist() for v in alignment.overlaps(a, b)))) == pairs
    a_group, b_group = alignment.coalesce(a, b)
    assert all(a_group[i] == b_group[j] for i, j in pairs)
    tokens = sorted([*zip(*a, a_group), *zip(*b, b_group)])
    for before, after in zip(tokens, tokens[1:]):
        apart = after[0] >= max(end for start, end, _ in tokens if (start, end) <= before[:2])
        assert (after[2] != before[2]) == apart
