"""Byte-pair encoding of documents with a word-level vocabulary file, and decoding back."""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from supplyline.llm.common import slices

#: Words of more symbols than this are merged with a heap, which gives the same parts.
SHORT = 64
#: Encoded pieces of text that a Python worker remembers.
REMEMBERED = 400_000
NO_RANK = 1 << 60
#: Texts of these characters are split into words here, as the library's splitter is slower.
COMMON = re.compile(r"[\t\n\r\x20-\x7eÀ-ÖØ-öø-ÿ]*")
COMMON_CLASSES = {r"\p{L}": "a-zA-ZÀ-ÖØ-öø-ÿ", r"\p{N}": "0-9"}


class WordEncoder:
    """Encodes text by the merges of a tokenizer file whose words end in a suffix.

    The tokenizers library normalizes a text and splits it into words, by the file's settings.
    """

    def __init__(self, spec: str):
        rules = Tokenizer.from_str(spec)
        self.plain, self.split = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        spec = json.loads(spec)
        model, pattern = spec["model"], spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        for name, characters in COMMON_CLASSES.items():
            pattern = pattern.replace(name, characters)
        self.common_words = re.compile(pattern).findall
        letters = filter(COMMON.fullmatch, map(chr, range(33, 256)))
        self.common_symbols = str.maketrans({c: "".join(symbols for symbols, _ in self.split(c)) for c in letters})
        self.suffix = model["end_of_word_suffix"]
        self.vocab = model["vocab"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.marks = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.tokens = {i: t for t, i in (self.vocab | self.special).items()}
        self.known: dict[str, bytes] = {}
        self.known_words: dict[str, list[int]] = {}

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers.

        No word reaches across a space, so each piece between spaces is encoded on its own and
        remembered.
        """
        known, out = self.known, []
        for piece in (text or "").split(" "):
            ids = known.get(piece)
            if ids is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                ids = known[piece] = np.array(self._ids(piece), "<u4").tobytes()
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The tokens of encoded ids, joined by spaces; ids outside the vocabulary are left out."""
        tokens = self.tokens
        return " ".join([tokens[i] for i in np.frombuffer(ids, "<u4").tolist() if i in tokens])

    def _ids(self, piece: str) -> list[int]:
        out: list[int] = []
        for part in self.marks.split(piece) if self.marks else [piece]:
            if part in self.special:
                out.append(self.special[part])
                continue
            if not COMMON.fullmatch(part):
                for symbols, _ in self.split(self.plain(part)):
                    out += self._merged(symbols)
                continue
            for word in self.common_words(part.lower()):
                ids = self.known_words.get(word)
                if ids is None:
                    if len(self.known_words) >= REMEMBERED:
                        self.known_words.clear()
                    ids = self.known_words[word] = self._merged(word.translate(self.common_symbols))
                out += ids
        return out

    def _merged(self, word: str) -> list[int]:
        parts = [*word[:-1], word[-1] + self.suffix]
        parts = self._merge_short(parts) if len(parts) <= SHORT else self._merge_long(parts)
        return [self.vocab[p] for p in parts if p in self.vocab]

    def _merge_short(self, parts: list[str]) -> list[str]:
        """Keep the rank of each boundary between two parts in a list.

        The boundary with the least rank is deleted, which joins its parts, and the ranks of
        the boundaries beside it are renewed, until no pair of parts has a merge.
        """
        rank = self.ranks.get
        ranks = [rank(pair, NO_RANK) for pair in zip(parts, parts[1:])]
        while ranks:
            least = min(ranks)
            if least == NO_RANK:
                break
            i = ranks.index(least)
            parts[i] += parts[i + 1]
            del parts[i + 1], ranks[i]
            if i < len(ranks):
                ranks[i] = rank((parts[i], parts[i + 1]), NO_RANK)
            if i:
                ranks[i - 1] = rank((parts[i - 1], parts[i]), NO_RANK)
        return parts

    def _merge_long(self, parts: list[str]) -> list[str]:
        """The same merges in n log n steps: parts form a chain, a heap holds the boundaries' ranks."""
        chain = dict(enumerate(parts))
        after, before = {i: i + 1 for i in chain}, {i: i - 1 for i in chain}
        heap: list[tuple[int, int, str, str]] = []

        def push(i: int, j: int) -> None:
            if i in chain and j in chain and (pair := (chain[i], chain[j])) in self.ranks:
                heapq.heappush(heap, (self.ranks[pair], i, *pair))

        for i in range(len(parts) - 1):
            push(i, i + 1)
        while heap:
            _, i, left, right = heapq.heappop(heap)
            j = after.get(i)
            if chain.get(i) != left or chain.get(j) != right:
                continue  # one of its parts has been merged since
            chain[i] += chain.pop(j)
            after[i] = after.pop(j)
            before[after[i]] = i
            push(before[i], i)
            push(i, after[i])
        return list(chain.values())


@lru_cache(maxsize=2)
def encoder(spec: str) -> WordEncoder:
    """The encoder of a tokenizer file's text, built once in each Python worker."""
    return WordEncoder(spec)


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode every whole text: ``doc_id`` and ``ids`` (little-endian unsigned 32-bit integers).

    ``docs`` needs ``doc_id`` and ``text``. Null and empty texts have no ids. The result equals
    what the tokenizers library gives for the same file without added special tokens; special
    tokens that stand in a text are encoded as such. The vocabulary file is read here and sent
    to the executors, so they need no copy of it.
    """
    spec = _sent(docs, tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(spec.value).encode
        for batch in slices(batches):
            ids = pa.array([encode(t) for t in batch["text"].to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], ids], ["doc_id", "ids"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary")


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add the decoded ``text`` to encoded documents (``doc_id``, ``ids``).

    Tokens are joined by spaces and keep their word-end marks, as the tokenizers library
    decodes for files without a decoder. Null ids decode to an empty text.
    """
    spec = _sent(encoded, tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = encoder(spec.value).decode
        for batch in slices(batches):
            text = pa.array([decode(i or b"") for i in batch["ids"].to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], text], ["doc_id", "ids", "text"])

    rows = encoded.select("doc_id", "ids")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary, text string")


def _sent(df: DataFrame, tokenizer_file: str):
    with open(tokenizer_file, encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())
